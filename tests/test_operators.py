"""Tests for joins, ordering, quantiles, ranks and chart statistics against Python references."""

import math
import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from scorecellar.operators.lookup import Lookup, get_broadcast_threshold
from scorecellar.operators.ordering import with_row_number, with_running_totals
from scorecellar.operators.quantiles import order_statistics, quantiles
from scorecellar.runtime import collect_at_most, create_local_frame
from tests.support import assert_rows_equal, settings


@pytest.mark.parametrize("hot_key", [7, None])
@pytest.mark.usefixtures("as_if_large")
def test_skewed_join_key_is_spread_across_partitions(spark, hot_key):
    join_key = F.when(F.col("id") % 2 == 0, F.lit(hot_key)).otherwise(
        F.col("id") % 1000
    )
    skewed_df = spark.range(0, 64_000, 1, 32).select(join_key.alias("key"))
    lookup_df = create_local_frame(
        spark, [(k, 1) for k in (None, *range(1000))], "key bigint, found int"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        joined_df = Lookup.of(lookup_df, "key").join(skewed_df)
        partition_counts = (
            joined_df.groupBy(F.spark_partition_id()).agg(F.sum("found")).collect()
        )
    assert sum(count for _, count in partition_counts) == 64_000
    assert max(count for _, count in partition_counts) < 64_000 / 8


def test_lookup_is_broadcast_only_below_size_threshold(spark):
    def make_lookup(width: int) -> Lookup:
        return Lookup.of(
            spark.range(100).withColumn("text", F.repeat(F.lit("x"), width)), "id"
        )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64KB"}):
        assert get_broadcast_threshold(spark) == 65_536
        assert make_lookup(10).is_small
        assert not make_lookup(1000).is_small


def test_small_batch_join_does_not_shuffle_large_lookup(spark, capsys):
    join_key = F.nullif(F.col("id"), F.lit(0)).alias("key")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4KB"}):
        lookup = Lookup.of(spark.range(10_000).select(join_key, "id"), "key")
        joined_df = lookup.join(spark.range(-1, 2).select(join_key))
        joined_df.explain()
        assert not lookup.is_small and "hashpartitioning" not in capsys.readouterr().out
        assert_rows_equal(joined_df, [(-1, None), (None, 0), (1, 1)])


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "ids")) == 3
    with pytest.raises(ValueError, match="at most 3 ids"):
        collect_at_most(spark.range(4), 3, "ids")


@pytest.mark.usefixtures("as_if_large")
def test_row_numbers_and_running_totals_span_range_partitions(spark, capsys):
    groups = {"large": range(500), "small": range(3), None: range(40)}
    rows = [
        (group, value, value % 7)
        for group, values in groups.items()
        for value in values
    ]
    shuffled_rows = random.Random(1).sample(rows, len(rows))
    df = create_local_frame(spark, shuffled_rows, "g string, v int, w bigint")

    numbered_df = with_row_number(df, "place", [F.desc("v")], by=["g"])
    assert_rows_equal(numbered_df, [(g, v, w, len(groups[g]) - v) for g, v, w in rows])

    prefix_sums = list(accumulate((value % 7 for value in range(500)), initial=0))
    totals_df = with_running_totals(df, ["w"], "v", by=["g"])
    totals_df.explain()
    assert capsys.readouterr().out.count("- Exchange") == 1
    assert_rows_equal(totals_df, [(g, v, w, prefix_sums[v]) for g, v, w in rows])
    window_totals_df = with_running_totals(df, ["w"], "v", by=["g"], max_group_rows=500)
    assert_rows_equal(window_totals_df, [(g, v, w, prefix_sums[v]) for g, v, w in rows])


def test_quantiles_are_exact_for_any_distribution(spark):
    rng = np.random.default_rng(2)
    samples = {
        "smooth": rng.normal(size=5001),
        "narrow": 1e9 + rng.random(3000) * 1e-3,
        "adjacent doubles": 1 + np.arange(50) * 2.0**-52,
        "subnormal": np.arange(-20, 300) * 5e-324,
        "wild": np.append(
            10.0 ** rng.uniform(-300, 300, 500), [-1e308, 1e308, 0.0, -0.0]
        ),
        "mostly one value": np.append(np.full(900, 2.5), rng.normal(size=400)),
        "single": np.array([4.0]),
    }
    rows = [
        (name, float(value)) for name, values in samples.items() for value in values
    ]
    df = create_local_frame(
        spark, [*rows, ("smooth", None), ("absent", None)], "g string, v double"
    )
    probabilities = [0, 0.1, 0.25, 0.5, 0.75, 1]
    actual = quantiles(df, "v", ["g"], probabilities)
    assert actual.keys() == {(name,) for name in samples}
    for name, values in samples.items():
        expected = np.quantile(values, probabilities)
        assert actual[(name,)] == pytest.approx(expected, rel=1e-15, abs=1e-323)


def test_order_statistics_preserve_64_bit_precision_and_apply_weights(spark):
    values = [-(2**63), 2**63 - 1, *(2**62 + offset for offset in range(5000))]
    df = create_local_frame(
        spark, [(0, value, 2) for value in values], "g int, v bigint, w bigint"
    )
    actual = order_statistics(df, "v", ["g"], lambda n: [0, 2469, n - 1], weight="w")
    assert actual == {
        (0,): (10_004, {0: -(2**63), 2469: 2**62 + 1233, 10_003: 2**63 - 1})
    }
