"""Encode text as token IDs using a ``tokenizers`` file, with a per-word cache.

Most tokenizers never merge across a space, so a text's IDs are the concatenated IDs of its words.
Each worker then only needs to encode a word on a cache miss, which is several times faster.
"""

import re
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from scorecellar.llm.arrays import offsets, batch_slices

ID = np.dtype("<u4")

# Word cache capacity: about 120 MB per worker.
MAX_REMEMBERED_WORDS = 750_000
_LONGEST_REMEMBERED_BYTES = 64

# Limit the batch size: the tokenizer uses on the order of 100 bytes of memory per input byte.
_BYTES_AT_ONCE = 20_000

# Longer runs without spaces are also split before each CJK period or comma that follows a common
# ideograph or kana.
_LONG_RUN_BYTES = 4096
_WIDE_STOP = re.compile(
    rb"(?<=[\xe5-\xe8]..|\xe3\x81[\x81-\xbf])" + "(?:。|、|，)".encode()
)

# Per-word encoding is enabled only if it matches full-text encoding on these probe texts and on
# the tokenizer's added tokens.
_TRIAL_RUN = "数据，数据、です。" * (_LONG_RUN_BYTES // 20)
_TRIAL_TEXT = (
    "It's one of the  best,so far.\nIn the U.S.\n- New York\n\n1 000 km\t é 数据 ... ! "
)


class TokenEncoder:
    """A tokenizer loaded from its JSON definition, without truncation, padding or special tokens."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[bytes, bytes] = {}
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe_texts = pa.array(
            [_TRIAL_TEXT, _TRIAL_RUN, *(f"a {token} a" for token in added_tokens)]
        )
        self.is_by_word = np.array_equal(
            self._by_word(probe_texts)[0], self._whole(probe_texts)[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and per-text token counts, treating null as empty."""
        return (self._by_word if self.is_by_word else self._whole)(texts.fill_null(""))

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = (
            self._tokenizer.encode(t, add_special_tokens=False)
            for t in texts.to_pylist()
        )
        ids_per_text = [np.array(encoding.ids, ID) for encoding in encodings]
        return np.concatenate([np.zeros(0, ID), *ids_per_text]), np.array(
            list(map(len, ids_per_text)), np.int64
        )

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, first_word_indices = _pretokenize(texts)
        dict_encoded = words.dictionary_encode()
        distinct_word_ids = pa.array(
            self._recall(dict_encoded.dictionary.to_pylist()), pa.large_binary()
        )
        byte_offsets, data = _get_offsets_and_bytes(
            distinct_word_ids.take(dict_encoded.indices)
        )
        return data.view(ID), np.diff(byte_offsets[first_word_indices]) // ID.itemsize

    def _recall(self, words: list[bytes]) -> list[bytes]:
        """Return the packed token IDs of each word, encoding only the cache misses."""
        if len(self._known) > MAX_REMEMBERED_WORDS:
            # Evict the newest entries first, since words seen last tend to be the rarest.
            while len(self._known) > MAX_REMEMBERED_WORDS * 3 // 4:
                self._known.popitem()
        packed_ids = list(map(self._known.get, words))
        cache_misses = [i for i, ids in enumerate(packed_ids) if ids is None]
        for batch_slice in batch_slices(
            np.array([len(words[i]) for i in cache_misses], np.int64), _BYTES_AT_ONCE
        ):
            batch = cache_misses[batch_slice]
            for i, ids in zip(
                batch, self._encode_words([words[i].decode() for i in batch])
            ):
                packed_ids[i] = ids
                if len(words[i]) <= _LONGEST_REMEMBERED_BYTES:
                    self._known[words[i]] = ids
        return packed_ids

    def _encode_words(self, words: list[str]) -> list[bytes]:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        packed_ids = np.array(encoding.ids, ID).tobytes()
        token_counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return [
            packed_ids[start:end]
            for start, end in pairwise(offsets(token_counts * ID.itemsize).tolist())
        ]


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> TokenEncoder:
    """Return this worker's encoder, whose word cache is reused across tasks."""
    return TokenEncoder(definition)


def _get_offsets_and_bytes(
    values: pa.LargeBinaryArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based value offsets, including the end offset, and the underlying bytes."""
    _, offsets_buffer, data_buffer = values.buffers()
    byte_offsets = np.frombuffer(offsets_buffer, np.int64)[values.offset :][
        : len(values) + 1
    ]
    return (
        byte_offsets - byte_offsets[0],
        np.frombuffer(data_buffer or b"", np.uint8)[byte_offsets[0] : byte_offsets[-1]],
    )


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into byte segments and return them with the index of each text's first segment.

    A segment starts at the space before a word, at the period or comma after a word, or after a
    single line feed.
    """
    text_offsets, data = _get_offsets_and_bytes(texts.cast(pa.large_binary()))
    # Whitespace is a byte up to 0x20, or a UTF-8 sequence starting with 0xC2 or 0xE1 to 0xE3.
    is_non_space = (data > 0x20) & (data != 0xC2) & ((data < 0xE1) | (data > 0xE3))
    is_letter = (data | 0x20 >= ord("a")) & (data | 0x20 <= ord("z"))
    is_punct = (data == ord(".")) | (data == ord(","))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & is_non_space[1:]
    is_boundary[1:-1] |= is_letter[:-1] & is_punct[1:]
    is_boundary[2:-1] |= (
        (is_letter | is_punct)[:-2] & (data[1:-1] == ord("\n")) & is_non_space[2:]
    )
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    long_runs = (
        boundaries[i : i + 2]
        for i in np.flatnonzero(np.diff(boundaries) > _LONG_RUN_BYTES)
    )
    if cjk_boundaries := [
        match.start() for run in long_runs for match in _WIDE_STOP.finditer(data, *run)
    ]:
        boundaries = np.insert(
            boundaries, boundaries.searchsorted(cjk_boundaries), cjk_boundaries
        )
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    segments = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
    return segments, np.searchsorted(boundaries, text_offsets)
