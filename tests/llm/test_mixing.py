"""Tests for weighted source mixing and the underlying histogram-based cutoff search."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from scorecellar.llm.cuts import find_weighted_cutoffs
from scorecellar.llm.mixing import (
    weights_by_name,
    plan_mixture,
    round_robin_weights,
    compute_word_counts,
)
from scorecellar.operators.lookup import Lookup
from scorecellar.runtime import create_local_frame
from tests.llm.corpora import (
    assert_columns_preserved,
    create_documents_df,
    generate_text,
)


def test_weighted_cutoffs_match_sort_based_reference(spark, as_if_large):
    rng = random.Random(0)
    keys = {rng.getrandbits(rng.choice([8, 40])) for _ in range(400)}
    rows = sorted((key, rng.randint(1, 9), rng.choice("aab")) for key in keys)
    searches = [(group, n, 50.3 * n, 0, 2**40) for group in "ab" for n in range(6)]
    schema = "name string, number int, goal double, low long, high long"
    cutoffs = find_weighted_cutoffs(
        create_local_frame(spark, rows, "key long, weight long, name string"),
        F.col("key"),
        Lookup.of(create_local_frame(spark, searches, schema), "name"),
    ).table.collect()
    assert len(cutoffs) == len(searches)
    for group, search_index, cutoff in cutoffs:
        group_rows = [(key, weight) for key, weight, name in rows if name == group]
        expected_weight = min(
            accumulate([0, *(w for _, w in group_rows)]),
            key=lambda total: abs(total - 50.3 * search_index),
        )
        assert (
            sum(weight for key, weight in group_rows if key <= cutoff)
            == expected_weight
        )


def test_targets_are_capped_redistributed_and_met_with_nested_samples(spark):
    rng = random.Random(1)
    counts = {"B": 3000, "a": 1000, "b": 30, "é": 700, None: 400}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [(n, source, rng.randint(0, 200)) for n, source in enumerate(sources)]
    doc_sizes = create_local_frame(spark, rows, "doc_id long, source string, size long")
    mixture = plan_mixture(
        doc_sizes, round_robin_weights([1, 2, 3]), budgets=[0.2, 1.0]
    )
    small_sample, full_sample = (
        mixture.assign(doc_sizes, budget).orderBy("doc_id").collect()
        for budget in (0.2, 1)
    )

    source_sizes, sampled_sizes = Counter(), Counter()
    for row in full_sample:
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.size * row.copies
    size_per_weight = (
        source_sizes.total() - 3 * source_sizes["b"] - 3 * source_sizes[None]
    ) / 4
    targets = {
        "B": size_per_weight,
        "a": 2 * size_per_weight,
        "b": 3 * source_sizes["b"],
        "é": size_per_weight,
        None: 3 * source_sizes[None],
    }
    assert {row.source: row.target for row in full_sample} == pytest.approx(targets)
    assert all(
        abs(sampled_sizes[source] - target) <= 100 for source, target in targets.items()
    )
    assert all(
        small_row.copies <= full_row.copies <= 3
        for small_row, full_row in zip(small_sample, full_sample)
    )
    assert sum(row.size * row.copies for row in small_sample) == pytest.approx(
        source_sizes.total() / 5, abs=500
    )

    copy_counts = Counter(
        row.doc_id for row in mixture.take(doc_sizes.repartition(3)).collect()
    )
    assert copy_counts == Counter({row.doc_id: row.copies for row in full_sample})


def test_targets_are_met_with_null_doc_ids(spark):
    docs = create_documents_df(
        spark, [(None, generate_text(n, 10), "en", "ab"[n % 2]) for n in range(400)]
    )
    mixture = plan_mixture(compute_word_counts(docs), weights_by_name({"a": 1, "b": 3}))
    assert Counter(row.source for row in mixture.take(docs).collect()) == {
        "a": 100,
        "b": 300,
    }


def test_edge_case_rows(odd_docs):
    mixture = plan_mixture(
        compute_word_counts(odd_docs), weights_by_name({"web": 1, None: 2})
    )
    assigned = mixture.assign(odd_docs)
    copies = {
        (row.source, row.copies)
        for row in assigned.select("source", "copies").collect()
    }
    assert copies == {("web", 3), (None, 3), ("books", 0), ("", 0)}
    assert_columns_preserved(assigned)
    assert mixture.take(odd_docs).columns == odd_docs.columns
    with pytest.raises(ValueError, match="planned for"):
        mixture.assign(odd_docs, 0.5)


def test_empty_table(no_docs):
    assert (
        plan_mixture(compute_word_counts(no_docs), round_robin_weights([1]))
        .take(no_docs)
        .isEmpty()
    )
