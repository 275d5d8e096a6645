"""The minimal perfect hash, and removing repeated lines through it."""

import random
from collections import Counter

import numpy as np
import pytest

from scorecellar.llm import line_dedup
from scorecellar.llm.line_dedup import drop_repeated_lines, build_line_index
from scorecellar.llm.perfect_hash import CountTable
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    create_documents_df,
)
from tests.support import assert_rows_equal, get_physical_plan

parametrize_broadcast_limit = pytest.mark.parametrize("limit", [2**20, -1])


def brute_force_line_dedup(rows, min_documents):
    doc_lines = [(row[0], (row[1] or "").encode().split(b"\n")) for row in rows]
    counts = Counter(
        key
        for _, lines in doc_lines
        for key in {x.strip().lower() for x in lines}
        if key
    )
    for doc_id, lines in doc_lines:
        retained_lines = [
            line for line in lines if counts[line.strip().lower()] < min_documents
        ]
        yield doc_id, b"\n".join(retained_lines).decode(), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize("size", [1, 2, 63, 50_000])
def test_hash_is_minimal_perfect_and_rejects_unknown_keys(size):
    high, low, unknown_low = np.random.default_rng(size).integers(
        0, 2**64, (3, size), np.uint64
    )
    high[: size // 2] = 7
    table = CountTable.from_bytes(
        CountTable.build(high, low, np.arange(1, size + 1)).to_bytes()
    )
    assert sorted(table.slots(high, low)) == list(range(size))
    assert table.lookup(high, low).tolist() == list(range(1, size + 1))
    assert not table.lookup(high, unknown_low).any()
    assert 8 * table.bits.nbytes <= 3.5 * size + 512


@parametrize_broadcast_limit
def test_result_matches_brute_force(spark, monkeypatch, limit):
    monkeypatch.setattr(line_dedup, "PROBES_PER_TASK", 200)
    rng = random.Random(1)

    def generate_line():
        word = rng.choice(["Menu", "MENU", "É", "é", "", f"line {rng.randrange(60)}"])
        return rng.choice(["", " ", "\t"]) + word + rng.choice(["", "\r", "\xa0"])

    rows = [
        (doc_id, "\n".join(generate_line() for _ in range(12))) for doc_id in range(300)
    ]
    docs = create_documents_df(spark, rows)
    index = build_line_index(docs, lines_per_shard=16)
    assert index.n_shards > 4
    cleaned = drop_repeated_lines(docs, 7, index, max_broadcast_bytes=limit)
    assert_rows_equal(
        cleaned.select("doc_id", "text", "n_lines", "n_dropped"),
        brute_force_line_dedup(rows, 7),
    )


def test_avoids_shuffle_when_lines_to_drop_fit_broadcast_limit(spark):
    rows = [(n, f"menu {n % 3}\npair {n // 2}\nown {n}") for n in range(400)]
    docs = create_documents_df(spark, rows)
    index = build_line_index(docs)
    assert index.tier(10).size_bytes < 500 < index.size_bytes
    cleaned = drop_repeated_lines(docs, 10, index, max_broadcast_bytes=500)
    assert "Exchange" not in get_physical_plan(cleaned)
    assert_rows_equal(
        cleaned.select("doc_id", "text", "n_lines", "n_dropped"),
        brute_force_line_dedup(rows, 10),
    )


@parametrize_broadcast_limit
def test_edge_case_rows_and_empty_table(odd_docs, no_docs, limit):
    cleaned = drop_repeated_lines(odd_docs, 4, max_broadcast_bytes=limit)
    assert_rows_equal(
        cleaned.select("doc_id", "text", "n_lines", "n_dropped"),
        brute_force_line_dedup(EDGE_CASE_ROWS, 4),
    )
    assert_columns_preserved(cleaned)
    assert drop_repeated_lines(no_docs, max_broadcast_bytes=limit).isEmpty()


def test_rejects_threshold_below_index_min_documents(no_docs):
    with pytest.raises(ValueError, match="at least 5"):
        drop_repeated_lines(no_docs, 3, build_line_index(no_docs, min_documents=5))
