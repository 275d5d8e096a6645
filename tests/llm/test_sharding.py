"""Tests for shard assignment using a k-d tree over metadata columns."""

import math
import random
from itertools import accumulate

import pytest

from scorecellar.llm import sharding
from scorecellar.llm.sharding import assign_shards, stored_bytes, write_shards
from scorecellar.runtime import create_local_frame, pin
from tests.llm.corpora import assert_columns_preserved


def assert_contiguous_slots(shards):
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in shards["slot"])


def brute_force_kd_tree_shards(records, first_shard, num_shards):
    """Map IDs to shards with a k-d tree over ``(id, point, size)``, sorting at every node."""
    if num_shards == 1:
        return {doc_id: first_shard for doc_id, _, _ in records}
    widths = [
        max(coords) - min(coords) for coords in zip(*(point for _, point, _ in records))
    ]
    records = sorted(records, key=lambda record: record[1][widths.index(max(widths))])
    prefix_sums = [0, *accumulate(size for _, _, size in records)]
    left_shards = num_shards // 2
    split = min(
        range(len(prefix_sums)),
        key=lambda i: abs(prefix_sums[i] - prefix_sums[-1] * left_shards / num_shards),
    )
    right_assignments = brute_force_kd_tree_shards(
        records[split:], first_shard + left_shards, num_shards - left_shards
    )
    return (
        brute_force_kd_tree_shards(records[:split], first_shard, left_shards)
        | right_assignments
    )


@pytest.mark.parametrize("sorted_parcels", [0, sharding.MAX_SORTED_PARCELS])
def test_shards_match_brute_force_kd_tree(spark, monkeypatch, sorted_parcels):
    monkeypatch.setattr(sharding, "MAX_SORTED_PARCELS", sorted_parcels)
    rng = random.Random(1)
    points = zip(*(rng.sample(range(257), 257) for _ in "xyz"))
    records = [(n, point, rng.randint(50, 999)) for n, point in enumerate(points)]
    rows = [
        (n, *(math.expm1(coord / 20) for coord in point), size)
        for n, point, size in records
    ]
    df = create_local_frame(
        spark, rows, "doc_id long, x double, y double, z double, size long"
    )
    actual = assign_shards(df, ["x", "y", "z"], shards=7).select("doc_id", "shard")
    assert dict(actual.collect()) == brute_force_kd_tree_shards(records, 0, 7)


def test_rows_differing_only_in_null_position_get_unique_slots(spark):
    rows = [(n, *pair, 10) for n in range(50) for pair in (("a", None), (None, "a"))]
    df = create_local_frame(
        spark, rows, "doc_id long, lang string, source string, size long"
    )
    actual = assign_shards(df, ["lang", "source"], shards=2).toPandas()
    assert actual.groupby("shard").size().tolist() == [50, 50]
    assert_contiguous_slots(actual.groupby("shard"))


def test_splits_hot_keys_and_large_groups_but_colocates_small_groups(spark):
    rng = random.Random(0)
    rows = [(n, "hot", 500, 50, "same") for n in range(3000)]
    rows += [
        (n, rng.choice("abc"), rng.randint(1, 9999), rng.randint(1, 99), f"g{n % 1500}")
        for n in range(3000, 9000)
    ]
    df = create_local_frame(
        spark, rows, "doc_id long, source string, n long, size long, copy string"
    )
    actual = assign_shards(df, ["source", "n"], shards=7, together="copy").toPandas()
    sizes = actual.groupby("shard")["size"].sum()
    assert list(sizes.index) == list(range(7)) and sizes.max() < 1.02 * sizes.min()
    assert (
        actual[actual["copy"] != "same"].groupby("copy")["shard"].nunique().max() == 1
    )
    assert len(actual) == len(rows)
    assert_contiguous_slots(actual.groupby("shard"))


@pytest.mark.parametrize("doc_id", [None, 1])
def test_spreads_heavily_duplicated_row_across_shards(spark, doc_id):
    rows = [(doc_id, 500, 50)] * 2000 + [(n, n % 997, 1 + n % 99) for n in range(4000)]
    df = create_local_frame(spark, rows, "doc_id long, n long, size long")
    shards = assign_shards(df, ["n"], shards=8).toPandas().groupby("shard")
    sizes = shards["size"].sum()
    assert len(sizes) == 8 and sizes.max() < 1.02 * sizes.min()
    assert shards.size().sum() == len(rows)
    assert_contiguous_slots(shards)


def test_duplicates_are_spaced_apart_deterministically(spark):
    rows = [(n, n % 50, 10) for n in range(1000) for _ in range(1 + n % 3)]
    df = create_local_frame(spark, rows, "doc_id long, n long, size long")
    actual, repartitioned = (
        assign_shards(input_df, ["n"], shards=2)
        .toPandas()
        .sort_values(["shard", "slot"])
        for input_df in (df, df.repartition(5))
    )
    assert actual["doc_id"].tolist() == repartitioned["doc_id"].tolist()
    assert actual.groupby(["shard", "doc_id"])["slot"].diff().min() > 250
    assert_contiguous_slots(actual.groupby("shard"))


def test_shards_are_rectangular_regions_of_target_size(spark, as_if_large, tmp_path):
    rows = [
        (20 * x + y, 1000 + x, 1000.0 + y, 10) for x in range(20) for y in range(20)
    ]
    df = create_local_frame(spark, rows, "doc_id long, x long, y double, size long")
    write_shards(
        assign_shards(df, ["x", "y"], target_bytes=1100), str(tmp_path / "shards")
    )
    shards = spark.read.parquet(str(tmp_path / "shards")).toPandas().groupby("shard")
    assert shards.size().tolist() == [100] * 4
    assert (shards[["x", "y"]].nunique() == 10).all(axis=None)
    assert_contiguous_slots(shards)


def test_edge_case_rows(odd_docs):
    sized_df = odd_docs.withColumn("size", stored_bytes("text"))
    sharded_df = pin(
        assign_shards(sized_df, ["lang", "n_chars"], shards=3, together="text")
    )
    actual = sharded_df.select("text", "shard", "slot").toPandas()
    assert len(actual) == odd_docs.count() and actual["shard"].between(0, 2).all()
    assert actual.groupby("text")["shard"].nunique().max() == 1
    assert_contiguous_slots(actual.groupby("shard"))
    assert_columns_preserved(sharded_df)


def test_empty_table_and_invalid_arguments(no_docs):
    sized_df = no_docs.withColumn("size", stored_bytes("text"))
    assert assign_shards(sized_df, ["source"], shards=2).isEmpty()
    with pytest.raises(ValueError, match="either"):
        assign_shards(sized_df, ["source"])
