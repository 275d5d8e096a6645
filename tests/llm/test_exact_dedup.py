"""Tests for exact deduplication, with heavy hitters resolved by broadcast."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from scorecellar.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_copies,
    find_heavy_hitter_candidates,
)
from tests.llm.corpora import assert_columns_preserved, create_documents_df
from tests.support import assert_rows_equal


@pytest.mark.parametrize("counters", [4, 1000])
def test_skewed_duplicate_groups_match_brute_force(spark, counters):
    def make_text(doc_id):
        return (
            f"hot{' \t\n'[: 1 + doc_id % 2]}text"
            if doc_id % 3 == 0
            else f"t {doc_id % 97}"
        )

    rows = [(doc_id, make_text(doc_id)) for doc_id in range(600, 0, -1)]
    groups = {}
    for doc_id, raw_text in rows:
        groups.setdefault(" ".join(raw_text.split()), []).append(doc_id)
    expected = [
        (n, min(ids), len(ids), n == min(ids)) for ids in groups.values() for n in ids
    ]

    docs = create_documents_df(spark, rows)
    assert_rows_equal(exact_copies(docs, counters).drop("digest"), expected)
    deduplicated = drop_exact_duplicates(docs, counters).select("doc_id")
    assert_rows_equal(deduplicated, [(min(ids),) for ids in groups.values()])


def test_heavy_hitter_candidates_include_all_frequent_keys(spark):
    key = (
        F.when(F.col("id") % 7 == 0, -1)
        .when(F.col("id") > 85_000, -2)
        .otherwise(F.col("id"))
    )
    candidates = find_heavy_hitter_candidates(
        spark.range(0, 100_000, 1, 3).select(key.alias("key")), 8
    ).collect()
    assert len(candidates) <= 8 and {-1, -2} <= {row.key for row in candidates}


def test_edge_case_rows(odd_docs):
    rows = exact_copies(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert set(Counter(bytes(row.digest) for row in rows if row.kept).values()) == {1}
    assert Counter(
        (row.keep_id, row.group_size) for row in rows if row.group_size > 1
    ) == {
        (1, 4): 4,
        (3, 2): 2,
    }
    deduplicated = drop_exact_duplicates(odd_docs)
    assert Counter(r.doc_id for r in deduplicated.collect()) == Counter(
        r.doc_id for r in rows if r.kept
    )
    assert_columns_preserved(deduplicated)


def test_empty_table(no_docs):
    assert exact_copies(no_docs).isEmpty() and drop_exact_duplicates(no_docs).isEmpty()
