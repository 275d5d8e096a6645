"""Tests for tokenization and sequence packing. The prompts and answers are synthetic."""

import os
import random
import zlib
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from scorecellar.llm import queries, token_ids
from scorecellar.llm.packing import (
    SequenceLimits,
    split_examples,
    pack_bins,
    assign_pieces_to_sequences,
    build_training_sequences,
)
from scorecellar.runtime import create_local_frame, pin
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

TOKENIZER_PATH = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
TEXT_FRAGMENTS = [
    *"aÉß'sΣ1.,  \n\t\0\u00a0\u0301\u2003\u3000数😀",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module", params=[queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def both_ways(request):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text(
        encoding="utf-8"
    )
    return token_ids.TokenEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def assert_within_limits(assignments: pd.DataFrame, limits: SequenceLimits) -> None:
    sequences = assignments.sort_values("offset").groupby("sequence_id")
    assert (
        (sequences["length"].cumsum() - assignments["length"])
        .eq(assignments["offset"])
        .all()
    )
    assert sequences["length"].sum().max() <= limits.tokens
    assert sequences.size().max() <= limits.segments


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
    )
)
def test_per_word_encoding_matches_full_text_encoding(both_ways, texts):
    encoder, tokenizer = both_ways
    ids, counts = encoder.encode(pa.array(["cut off", *texts])[1:])
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert encoder.is_by_word and counts.tolist() == list(map(len, expected))
    assert ids.tolist() == sum(expected, [])


def test_word_cache_is_bounded(both_ways, monkeypatch):
    monkeypatch.setattr(token_ids, "MAX_REMEMBERED_WORDS", 100)
    encoder, tokenizer = both_ways
    for text in (generate_text(seed, 50) for seed in range(20)):
        assert (
            encoder.encode(pa.array([text]))[0].tolist() == tokenizer.encode(text).ids
        )
    assert len(encoder._known) <= 150


def test_falls_back_to_full_text_encoding_for_cross_word_merges():
    cross_word_tokenizer = Tokenizer(
        models.BPE({"e": 0, " ": 1, "e ": 2}, [("e", " ")])
    )
    encoder = token_ids.TokenEncoder(cross_word_tokenizer.to_str())
    assert encoder.encode(pa.array(["e e", None]))[0].tolist() == [2, 0]


def test_multiword_added_token_is_not_split():
    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    tokenizer.add_tokens(["ice cream"])
    ids, _ = token_ids.TokenEncoder(tokenizer.to_str()).encode(pa.array(["ice cream"]))
    assert ids.tolist() == [tokenizer.token_to_id("ice cream")]


def test_long_text_without_spaces_is_tokenized_in_chunks(both_ways, monkeypatch):
    encoder, tokenizer = both_ways
    text = "".join(random.Random(0).choices("数据一鸡か\u3099ン・。，、1a", k=60_000))
    chunk_sizes = []

    def encode_words_spy(words: list[str]) -> list[bytes]:
        chunk_sizes.append(len("".join(words).encode()))
        return token_ids.TokenEncoder._encode_words(encoder, words)

    monkeypatch.setattr(encoder, "_encode_words", encode_words_spy)
    ids, _ = encoder.encode(pa.array(["cut off", text])[1:])
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert max(chunk_sizes) <= 20_000


@given(
    st.lists(st.tuples(st.integers(1, 16), st.just(1), st.integers(0, 8)), min_size=1)
)
def test_bin_packing_follows_dot_product_heuristic(items):
    capacity = (16, 4, 8)
    pending = list(range(len(items)))
    expected = []
    weights = [sum(item[d] for item in items) / capacity[d] ** 3 for d in range(3)]
    while pending:
        remaining = list(capacity)
        expected.append([])
        while candidates := [
            i for i in pending if all(items[i][d] <= remaining[d] for d in range(3))
        ]:
            best = max(
                candidates,
                key=lambda i: np.dot(items[i], np.multiply(weights, remaining)),
            )
            remaining = [
                available - used for available, used in zip(remaining, items[best])
            ]
            pending.remove(best)
            expected[-1].append(best)
    assert list(pack_bins(np.array(items).T, np.array(capacity))) == expected


def test_long_prompts_are_paired_with_long_answers():
    demands = np.array([(60, 1, 5)] * 6 + [(40, 1, 35)] * 6).T
    assert len(list(pack_bins(demands, np.array([100, 8, 40])))) == 6


def test_instruction_sequences_respect_limits_and_round_trip_examples(spark, encode):
    rng = random.Random(0)
    limits = SequenceLimits(tokens=128, segments=4, loss_tokens=64)
    sizes = [(rng.randrange(30), rng.randrange(20)) for _ in range(300)] + [(150, 150)]
    rows = [
        (n, generate_text(n, prompt_words) or None, generate_text(~n, answer_words))
        for n, (prompt_words, answer_words) in enumerate(sizes)
    ]
    examples = create_local_frame(
        spark, rows, "doc_id long, question string, text string"
    )
    pieces = pin(split_examples(examples, TOKENIZER_PATH, 1, limits, prompt="question"))
    assignments = assign_pieces_to_sequences(pieces, limits, pool_pieces=100).toPandas()
    sequences = build_training_sequences(
        pieces.repartition(3), 0, limits, pool_pieces=100
    ).collect()
    assert_within_limits(assignments, limits)
    assert (assignments.groupby("doc_id").size()[:-1] == 1).all()
    min_sequences = max(
        assignments["length"].sum() / 128, assignments["loss_tokens"].sum() / 64
    )
    assert len(sequences) < 1.15 * min_sequences

    sequences_by_id = {sequence.sequence_id: sequence for sequence in sequences}
    for doc_id, question, answer in rows:
        ids, mask = [], []
        for piece in (
            assignments[assignments["doc_id"] == doc_id]
            .sort_values("start")
            .itertuples()
        ):
            ids += sequences_by_id[piece.sequence_id].input_ids[piece.offset :][
                : piece.length
            ]
            mask += sequences_by_id[piece.sequence_id].loss_mask[piece.offset :][
                : piece.length
            ]
        assert ids == encode(question) + encode(answer) + [1]
        assert mask == [False] * len(encode(question)) + [True] * (
            len(encode(answer)) + 1
        )
    for sequence in sequences:
        used_tokens = sum(sequence.segment_lengths)
        assert sequence.input_ids[used_tokens:] == [0] * (128 - used_tokens)
        assert sum(sequence.loss_mask) == sum(sequence.loss_mask[:used_tokens]) <= 64


def test_duplicate_pieces_are_distributed_across_pools(spark, as_if_large):
    rows = [(None, 0, 7, 7)] * 600 + [(n, 0, 1 + n % 50, 1) for n in range(1200)]
    pieces = create_local_frame(
        spark, rows, "doc_id long, start long, length long, loss_tokens long"
    )
    assignments = assign_pieces_to_sequences(
        pieces, SequenceLimits(tokens=64), pool_pieces=200
    ).toPandas()
    assert (
        len(assignments) == len(rows)
        and (assignments["sequence_id"] % 9).value_counts().max() < 260
    )
    assert_within_limits(assignments, SequenceLimits(tokens=64))


def test_query_packs_each_token_once_with_little_padding(spark, sample_dir, encode):
    assignments = queries.packed_sequences(spark, sample_dir).toPandas()
    docs = pd.read_parquet(f"{sample_dir}/documents.parquet")
    expected = [
        (
            doc_id,
            start,
            len(piece),
            zlib.crc32(np.array(piece, "<u4").tobytes()),
            len(ids),
        )
        for doc_id, ids in zip(
            docs["doc_id"], (encode(text) + [1] for text in docs["text"])
        )
        for start, piece in (
            (offset, ids[offset : offset + 2048]) for offset in range(0, len(ids), 2048)
        )
    ]
    assert sorted(assignments.iloc[:, :5].itertuples(index=False, name=None)) == sorted(
        expected
    )
    assert_within_limits(assignments, SequenceLimits())
    assert (
        assignments["length"].sum() > 0.99 * 2048 * assignments["sequence_id"].nunique()
    )


def test_edge_case_rows_and_empty_table(odd_docs, no_docs, encode):
    assignments = pin(
        assign_pieces_to_sequences(
            with_conflicting_columns(split_examples(odd_docs, TOKENIZER_PATH, 1))
        )
    )
    expected = [(doc_id, len(encode(text)) + 1) for doc_id, text, *_ in EDGE_CASE_ROWS]
    assert_rows_equal(
        assignments.where("start = 0").select("doc_id", "doc_tokens"), expected
    )
    assert_within_limits(
        assignments.select("sequence_id", "offset", "length").toPandas(),
        SequenceLimits(),
    )
    assert_columns_preserved(assignments)
    assert build_training_sequences(
        split_examples(no_docs, TOKENIZER_PATH, 1), pad_id=0
    ).isEmpty()
    with pytest.raises(ValueError, match="at least 1"):
        SequenceLimits(segments=0)
    with pytest.raises(ValueError, match="exceeds"):
        next(pack_bins(np.array([[9], [1], [1]]), np.array([8, 8, 8])))
