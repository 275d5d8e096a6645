"""Tokenize a chunk of texts into arrays of word offsets and hashes."""

import sys
from collections.abc import Callable, Iterator
from copy import copy
from functools import cache, cached_property, lru_cache
from typing import Self

import numpy as np
import pyarrow as pa
import regex

from scorecellar.llm.arrays import offsets, parent_indices, concat_ranges, splitmix64
from scorecellar.llm.chunks import CHUNK_BYTES, to_utf8_bytes

_WORD_CHARACTERS = r"[\p{L}\p{M}\p{N}]"
UNSPACED_SCRIPTS = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)
_LAST_WORD_BOUNDARY = regex.compile(
    rf"(?r)[^{_WORD_CHARACTERS}]|{UNSPACED_SCRIPTS}", regex.VERSION1
)
_HASH_BASE = 0x9E3779B97F4A7C15


class TokenizedTexts:
    """Texts tokenized into case-insensitive words: runs of letters, marks and digits.

    In scripts that are written without spaces, each character is a word. A null text has no words.
    Offsets are code point indices into ``text``, which concatenates all texts, each followed by a
    line feed.
    """

    def __init__(self, texts: pa.Array):
        decoded = [
            text.decode(errors="replace") + "\n" for text in to_utf8_bytes(texts)
        ]
        self.text = "".join(decoded)
        self.text_starts = offsets([len(text) for text in decoded])
        self.points = np.frombuffer(self.text.encode("utf-32-le"), np.uint32).astype(
            np.intp
        )
        self._folded = _case_folding_table().take(self.points)

        is_word_char = self._folded != 0
        is_joinable = is_word_char & ~characters(UNSPACED_SCRIPTS).take(self.points)
        joins_next = is_joinable & np.roll(is_joinable, -1)
        starts = np.flatnonzero(is_word_char & ~np.roll(joins_next, 1))
        self._set_spans(starts, np.flatnonzero(is_word_char & ~joins_next) + 1)

    def with_spans(self, starts: np.ndarray, ends: np.ndarray) -> Self:
        """Return a copy that uses the given sorted spans as its words.

        Spans may overlap. Separators within a span are treated as code point 0.
        """
        result = copy(self)
        for name in ("hashes", "vocabulary"):
            vars(result).pop(name, None)
        result._set_spans(starts, ends)
        return result

    def _set_spans(self, starts: np.ndarray, ends: np.ndarray) -> None:
        self.starts, self.ends, self.lengths = starts, ends, ends - starts
        # The words of text t have indices in [first[t], first[t + 1]).
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first)
        self.owner = parent_indices(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """An unsigned 64-bit hash of each word."""
        return self.hash_spans(self.starts, self.ends)

    @cached_property
    def vocabulary(self) -> tuple[np.ndarray, np.ndarray]:
        """The index of one occurrence of each distinct word, and every word's vocabulary ID."""
        encoded = pa.array(self.hashes).dictionary_encode()
        vocab_ids = encoded.indices.to_numpy().astype(np.intp)
        occurrence_indices = np.empty(len(encoded.dictionary), np.intp)
        occurrence_indices[vocab_ids] = np.arange(len(vocab_ids))
        return occurrence_indices, vocab_ids

    def once_per_text(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text index, vocabulary ID) pairs as two parallel arrays."""
        pairs, _ = np.unique(self.owner << 32 | self.vocabulary[1], return_counts=True)
        return pairs >> 32, pairs & 0xFFFFFFFF

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return position-independent hashes of the given word or subword spans."""
        prefix_sums, inverse_powers = self._running_hash
        return splitmix64(
            (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
        )

    def letters(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the concatenated lowercase code points of the selected words."""
        return self._folded[
            concat_ranges(self.starts[word_indices], self.lengths[word_indices])
        ]

    def spell(self, word_index: int) -> str:
        """Return the word at ``word_index`` as a lowercase string."""
        return (
            self._folded[self.starts[word_index] : self.ends[word_index]]
            .tobytes()
            .decode("utf-32-le")
        )

    @cached_property
    def _running_hash(self) -> tuple[np.ndarray, np.ndarray]:
        size = len(self._folded)
        powers, inverse_powers = _hash_powers(max(size, CHUNK_BYTES))
        prefix_sums = np.zeros(size + 1, np.uint64)
        np.multiply(self._folded, powers[:size], out=prefix_sums[1:])
        return np.cumsum(prefix_sums, out=prefix_sums), inverse_powers


def iter_text_windows(text: str, size: int) -> Iterator[slice]:
    """Yield consecutive slices of at most ``size`` code points that cover ``text``.

    Slices end at word boundaries unless a word is longer than ``size``.
    """
    start = 0
    while len(text) - start > size:
        boundary = _LAST_WORD_BOUNDARY.search(text, start, start + size)
        yield slice(start, start := boundary.end() if boundary else start + size)
    yield slice(start, len(text))


def iter_words_for_distinct_counts(
    texts: pa.Array,
    tokenize: Callable[[pa.Array], TokenizedTexts] = TokenizedTexts,
    lookahead: int = 0,
    window: int = CHUNK_BYTES,
) -> Iterator[TokenizedTexts]:
    """Yield a chunk's words for aggregations that count each word once per text.

    A single text longer than ``window`` is yielded in batches, with words deduplicated across them.
    This needs only 8 bytes per distinct word in addition to the text itself. ``tokenize`` may read
    ``lookahead`` characters past the end of a window.
    """
    if (
        len(texts) != 1
        or len(text := to_utf8_bytes(texts)[0].decode(errors="replace")) <= window
    ):
        yield tokenize(texts)
        return
    seen_hashes = np.empty(0, np.uint64)
    for span in iter_text_windows(text, window):
        words = tokenize(pa.array([text[span.start : span.stop + lookahead]]))
        n_in_window = words.starts.searchsorted(span.stop - span.start)
        hashes, first_indices = np.unique(words.hashes[:n_in_window], return_index=True)
        positions = seen_hashes.searchsorted(hashes)
        is_new = positions == seen_hashes.searchsorted(hashes, "right")
        seen_hashes = np.insert(seen_hashes, positions[is_new], hashes[is_new])
        new_indices = np.sort(first_indices[is_new])
        yield words.with_spans(words.starts[new_indices], words.ends[new_indices])


class WordHashes:
    """The word ``hashes`` of :class:`TokenizedTexts` and their mapping to texts.

    A single long text is tokenized in windows to limit memory use.
    """

    def __init__(self, texts: pa.Array, window: int = CHUNK_BYTES):
        batches = [texts]
        if len(texts) == 1:
            text = to_utf8_bytes(texts)[0].decode(errors="replace")
            batches = (
                pa.array([text[span]]) for span in iter_text_windows(text, window)
            )
        hashes, counts = zip(
            *((words.hashes, words.counts) for words in map(TokenizedTexts, batches))
        )
        self.hashes = np.concatenate(hashes)
        self.counts = sum(counts)
        self.first, self.owner = offsets(self.counts), parent_indices(self.counts)


@cache
def characters(character_class: str) -> np.ndarray:
    """Return a boolean mask of the code points in a character class such as ``\\p{Lu}``."""
    return character_kinds((character_class,)) > 0


@cache
def character_kinds(character_classes: tuple[str, ...]) -> np.ndarray:
    """Map each code point to the 1-based index of its last matching class, or 0 if none match."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    all_chars = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    class_ids = np.zeros(len(code_points), np.uint8)
    for class_id, character_class in enumerate(character_classes, 1):
        for match in regex.finditer(f"{character_class}+", all_chars, regex.VERSION1):
            class_ids[match.start() : match.end()] = class_id
    return class_ids


@cache
def _case_folding_table() -> np.ndarray:
    """Map each code point to its lowercase form, or to 0 if it is a word separator."""
    is_word_char = characters(_WORD_CHARACTERS)
    folded = np.arange(len(is_word_char), dtype="<u4") * is_word_char
    for code_point in np.flatnonzero(characters(r"[\p{Lu}\p{Lt}]")):
        folded[code_point] = ord(chr(code_point).lower()[0])
    return folded


@lru_cache(maxsize=1)
def _hash_powers(count: int) -> tuple[np.ndarray, ...]:
    """Return the powers of the hash base and of its inverse, modulo 2**64."""
    bases = _HASH_BASE, pow(_HASH_BASE, -1, 2**64)
    return tuple(np.cumprod(np.full(count, base, np.uint64)) for base in bases)
