"""Tests for splitting and packing conversations. The turns defined here are synthetic."""

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from scorecellar.llm.conversations import split_conversations
from scorecellar.llm.packing import SequenceLimits, build_training_sequences
from scorecellar.runtime import create_local_frame, pin
from tests.llm.corpora import generate_text, with_conflicting_columns
from tests.support import assert_rows_equal, with_transient_task_failure

TOKENIZER_PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
EOS_TOKEN_ID = 50256
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def split_token_by_token(rows: list, encode, limits: SequenceLimits) -> list[tuple]:
    token_ids = defaultdict(list)
    loss_masks = defaultdict(str)
    segments = []
    for conv_id, _, role, text in sorted(
        rows, key=lambda row: -1 if row[1] is None else row[1]
    ):
        header_ids = encode(f"{role or ''}:")
        content_ids = encode(text) + [EOS_TOKEN_ID]
        token_ids[conv_id] += header_ids + content_ids
        loss_masks[conv_id] += "0" * len(header_ids) + "01"[role == "assistant"] * len(
            content_ids
        )
    for conv_id, mask in loss_masks.items():
        start = 0
        for end in range(1, len(mask) + 1):
            remaining_mask = mask[end : end + -end % limits.tokens]
            loss_tokens = mask[start:end].count("1")
            if not remaining_mask or (
                loss_tokens == limits.loss_tokens and "1" in remaining_mask
            ):
                token_bytes = np.array(token_ids[conv_id][start:end], "<u4").tobytes()
                segments.append(
                    (
                        conv_id,
                        start,
                        end - start,
                        loss_tokens,
                        len(mask),
                        token_bytes,
                        mask[start:end],
                    )
                )
                start = end
    return segments


def test_packed_sequences_preserve_conversations_and_respect_limits(
    spark, sample_dir, encode
):
    turns_df = spark.read.parquet(f"{sample_dir}/conversations.parquet")
    limits = SequenceLimits(tokens=1024, segments=4, loss_tokens=512)
    expected = split_token_by_token(turns_df.collect(), encode, limits)
    segments_df = pin(
        split_conversations(turns_df, TOKENIZER_PATH, EOS_TOKEN_ID, limits)
    )
    assert_rows_equal(segments_df, expected)

    sequences = build_training_sequences(segments_df, 0, limits).collect()
    actual = []
    for sequence in sequences:
        end_offsets = np.cumsum(sequence.segment_lengths)
        assert (
            len(end_offsets) <= 4
            and end_offsets[-1] <= 1024
            and sum(sequence.loss_mask) <= 512
        )
        assert not any(sequence.loss_mask[end_offsets[-1] :])
        for conv_id, start, end in zip(
            sequence.doc_ids, [0, *end_offsets], end_offsets
        ):
            mask = "".join(
                "01"[is_loss_token] for is_loss_token in sequence.loss_mask[start:end]
            )
            actual.append(
                (
                    conv_id,
                    np.array(sequence.input_ids[start:end], "<u4").tobytes(),
                    mask,
                )
            )
    assert sorted(actual) == sorted((segment[0], *segment[-2:]) for segment in expected)
    segment_sizes = np.array([(segment[2], 1, segment[3]) for segment in expected])
    assert len(sequences) < 1.2 * (segment_sizes.sum(axis=0) / (1024, 4, 512)).max()


def test_split_handles_edge_case_turns_and_skewed_conversation(
    spark, encode, as_if_large
):
    rows = [
        (1, n, ["user", "assistant"][n % 2], generate_text(n, n % 9))
        for n in range(900)
    ]
    rows += [(2, 0, "assistant", "again")] * 2 + [
        (2, None, None, None),
        (2, 1, "user", ""),
    ]
    rows += [
        (None, 1, "assistant", generate_text(0, 20_000)),
        (None, 0, "system", "😀 数据"),
    ]
    rows += [(3, 0, "user", generate_text(1, 100))]
    turns_df = with_conflicting_columns(
        with_transient_task_failure(
            create_local_frame(spark, rows[::-1], TURNS_SCHEMA).coalesce(2)
        )
    )
    limits = SequenceLimits(tokens=64, loss_tokens=20)
    segments_df = split_conversations(turns_df, TOKENIZER_PATH, EOS_TOKEN_ID, limits)
    assert_rows_equal(segments_df, split_token_by_token(rows, encode, limits))


def test_split_orders_tied_turns_deterministically_and_handles_empty_input(spark):
    tied_turns = [(0, "user", "one"), (0, "user", "two"), (0, "assistant", "one")]
    rows = [(1, *row) for row in tied_turns] + [
        (2, *row) for row in reversed(tied_turns)
    ]
    turns_df = create_local_frame(spark, rows, TURNS_SCHEMA).coalesce(1)
    forward, backward = (
        split_conversations(turns_df, TOKENIZER_PATH, EOS_TOKEN_ID)
        .drop("doc_id")
        .collect()
    )
    assert forward == backward
    assert split_conversations(
        create_local_frame(spark, [], TURNS_SCHEMA), TOKENIZER_PATH, EOS_TOKEN_ID
    ).isEmpty()
