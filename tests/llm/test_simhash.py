"""Tests for SimHash fingerprints, multi-index search and connected components."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from scorecellar.llm.bloom import BloomFilter
from scorecellar.llm.components import connected_components
from scorecellar.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    simhash_groups,
)
from scorecellar.runtime import create_local_frame
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    create_documents_df,
    generate_text,
)
from tests.support import assert_rows_equal


def signed(value):
    return int(np.uint64(value).view(np.int64))


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = np.array([xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64)
    bit_counts = (int((hashes >> bit & 1).sum()) for bit in range(64))
    return signed(
        sum(1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes))
    )


def classes(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def find_near_pairs(fingerprints, max_distance):
    pairs = combinations(set(fingerprints), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def expected_groups(rows):
    doc_fingerprints = [(row[0], fingerprint(row[1])) for row in rows]
    fingerprints = [value for _, value in doc_fingerprints]
    components = classes(fingerprints, find_near_pairs(fingerprints, 4))
    for doc_id, value in doc_fingerprints:
        ids = [
            other_id
            for other_id, other_value in doc_fingerprints
            if other_value in components[value] and other_id is not None
        ]
        yield doc_id, value, min(ids, default=None)


def test_groups_match_brute_force(spark):
    rows = [
        (3 * n + k, generate_text(n, 1500) + " Änd MORE" * k)
        for n in range(30)
        for k in range(3)
    ]
    rows += [(100, "Two words"), (101, "two\tWORDS "), (102, "a b c d")]
    expected = list(expected_groups(rows))
    assert (
        len({component_id for *_, component_id in expected})
        < len({value for _, value, _ in expected}) - 10
    )
    docs = create_documents_df(spark, rows)
    assert_rows_equal(simhash_groups(docs), expected)
    assert_rows_equal(
        drop_near_duplicates(docs).select("doc_id"), {(row[2],) for row in expected}
    )


@pytest.mark.parametrize(("distance", "segments"), [(4, 3), (4, 2), (7, 3)])
def test_linking_preserves_components_with_sparse_edges(
    spark, as_if_large, distance, segments
):
    rng = random.Random(distance)

    def flip_bits(value, num_bits, positions=range(64)):
        return value ^ sum(1 << bit for bit in rng.sample(positions, num_bits))

    centres = [rng.getrandbits(64) for _ in range(150)]
    fingerprints = {
        *centres,
        *(flip_bits(c, distance + n % 2) for n, c in enumerate(centres)),
    }
    fingerprints |= {
        flip_bits(centres[0], rng.randrange(4), range(40, 64)) for _ in range(500)
    }
    fingerprints = list(map(signed, fingerprints))

    fingerprints_df = create_local_frame(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = (
        link_fingerprints(fingerprints_df, distance, segments, block_size=32)
        .distinct()
        .collect()
    )
    pairs = find_near_pairs(fingerprints, distance)
    assert classes(fingerprints, edges) == classes(fingerprints, pairs)
    assert len(edges) < len(pairs) / 5


def test_connected_components_of_path_and_star_graphs(spark):
    edges = (
        [(n, n + 1) for n in range(200)]
        + [(1000, n) for n in range(1001, 1200)]
        + [(-1, -2)]
    )
    components = connected_components(
        create_local_frame(spark, edges, "a long, b long"), links_per_task=80
    )
    labels = dict(components.table.collect())
    expected = classes({node for edge in edges for node in edge}, edges)
    assert labels.keys() == expected.keys()
    assert all(label in expected[node] for node, label in labels.items())
    assert len(set(labels.values())) == 3


def test_edge_case_rows(odd_docs):
    expected = list(expected_groups(EDGE_CASE_ROWS))
    assert_rows_equal(simhash_groups(odd_docs), expected)
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert_rows_equal(
        deduplicated_df.select("doc_id"),
        [(component_id,) for _, component_id in {r[1:] for r in expected}],
    )
    assert_columns_preserved(deduplicated_df)


def test_bloom_prefilter_keeps_same_rows_without_broadcast(
    odd_docs, no_docs, as_if_large
):
    groups = {row[1:] for row in expected_groups(EDGE_CASE_ROWS)}
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert_rows_equal(
        deduplicated_df.select("doc_id"),
        [(component_id,) for _, component_id in groups],
    )
    assert_columns_preserved(deduplicated_df)
    assert drop_near_duplicates(no_docs).isEmpty()


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df, key = spark.range(20_000), F.xxhash64("id")
    bloom_filter = BloomFilter.of(
        df.where("id < 2000").select(key.alias("key")), "key", 2000
    )
    candidate_ids, unmatched_ids = (
        {row.id for row in split_df.collect()}
        for split_df in bloom_filter.divide(df, key)
    )
    assert candidate_ids >= set(range(2000)) and len(candidate_ids) < 2020
    assert unmatched_ids == set(range(20_000)) - candidate_ids


def test_empty_table(no_docs):
    assert simhash_groups(no_docs).isEmpty()
