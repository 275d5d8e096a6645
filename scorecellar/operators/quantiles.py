"""Exact order statistics and quantiles, computed by histogram refinement instead of sorting.

Each pass counts the rows in a few thousand buckets and keeps the bucket containing the target rank,
until that bucket has a single value. Only bucket counts are shuffled. Discrete columns take one or
two passes, and no column takes more than seven.
"""

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from scorecellar.operators.lookup import null_safe_join
from scorecellar.runtime import collect_at_most, create_local_frame

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

BUCKETS_PER_DOUBLING = 32
BUCKET_BITS = 11

# Maximum number of buckets collected per pass. The default allows about a thousand groups.
MAX_BUCKETS_SETTING = "spark.scorecellar.quantiles.maxBuckets"
MAX_BUCKETS = 2_000_000

Group = tuple


class _Bucket(NamedTuple):
    low: float
    high: float
    n: int


class _RankInterval(NamedTuple):
    """A value interval containing some of a group's target ranks, and the row count below it."""

    group: Group
    low: float
    high: float
    below: int
    ranks: list[int]


def order_statistics(
    df: DataFrame,
    value_col: str,
    by: Sequence[str],
    ranks_fn: Callable[[int], Iterable[int]],
    weight: str | None = None,
) -> dict[Group, tuple[int, dict[int, float]]]:
    """Return each group's size ``n`` and its values at the zero-based ranks ``ranks_fn(n)``.

    ``by`` needs at least one column, and the number of groups must be small. Values must be finite
    or null, and nulls are ignored. ``weight`` names an optional column of frequency weights.
    """
    values_df = df.where(F.col(value_col).isNotNull()).select(
        *by,
        F.col(value_col).alias("_value"),
        (F.col(weight) if weight else F.lit(1)).alias("_weight"),
    )
    magnitude = F.floor(
        F.log2(F.abs(F.col("_value").cast("double"))) * BUCKETS_PER_DOUBLING
    )
    results, intervals = {}, []
    for group, buckets in _collect_histograms(
        values_df, by, F.signum("_value"), magnitude
    ).items():
        n = sum(bucket.n for bucket in buckets)
        results[group] = (n, {})
        intervals += _locate_ranks(group, buckets, 0, set(ranks_fn(n)))

    while True:
        for interval in intervals:
            results[interval.group][1].update(
                dict.fromkeys(interval.ranks, interval.low)
            )
        intervals = [interval for interval in intervals if interval.low < interval.high]
        if not intervals:
            return results
        intervals = _refine_intervals(values_df, by, intervals)


def quantiles(
    df: DataFrame,
    value_col: str,
    by: Sequence[str],
    probabilities: Sequence[float],
    weight: str | None = None,
) -> dict[Group, list[float]]:
    """Return each group's quantiles, linearly interpolated at zero-based rank ``p * (n - 1)``."""

    def get_bounding_ranks(n: int) -> list[int]:
        return [
            round_fn(p * (n - 1))
            for p in probabilities
            for round_fn in (math.floor, math.ceil)
        ]

    def interpolate(position: float, values: dict[int, float]) -> float:
        low = values[math.floor(position)]
        high = values[math.ceil(position)]
        fraction = position % 1
        return float(low) if low == high else (1 - fraction) * low + fraction * high

    return {
        group: [interpolate(p * (n - 1), values) for p in probabilities]
        for group, (n, values) in order_statistics(
            df, value_col, by, get_bounding_ranks, weight
        ).items()
    }


def quartile_table(
    df: DataFrame, value_col: str, by: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return ``q1``, ``median`` and ``q3`` per group, as a DataFrame with a broadcast hint."""
    quartiles_by_group = quantiles(df, value_col, by, list(QUARTILES.values()), weight)
    schema = StructType([df.schema[key] for key in by])
    for name in QUARTILES:
        schema.add(name, "double")
    rows = [(*group, *values) for group, values in quartiles_by_group.items()]
    return F.broadcast(create_local_frame(df.sparkSession, rows, schema))


def _collect_histograms(
    df: DataFrame, by: Sequence[str], *bucket_exprs: Column
) -> dict[Group, list[_Bucket]]:
    counts_df = df.groupBy(*by, *bucket_exprs).agg(
        F.min("_value"), F.max("_value"), F.sum("_weight")
    )
    histograms = defaultdict(list)
    limit = int(df.sparkSession.conf.get(MAX_BUCKETS_SETTING, str(MAX_BUCKETS)))
    for row in collect_at_most(
        counts_df, limit, f"histogram buckets; raise {MAX_BUCKETS_SETTING}"
    ):
        histograms[row[: len(by)]].append(_Bucket(*row[-3:]))
    return {group: sorted(buckets) for group, buckets in histograms.items()}


def _locate_ranks(
    group: Group, buckets: list[_Bucket], rank_offset: int, ranks: Iterable[int]
) -> list[_RankInterval]:
    """Find each rank's bucket. A bucket's first and last ranks resolve to its min and max."""
    start_ranks = list(
        accumulate((bucket.n for bucket in buckets), initial=rank_offset)
    )
    ranks_by_interval = defaultdict(list)
    for rank in ranks:
        index = bisect_right(start_ranks, rank) - 1
        low, high, _ = buckets[index]
        if rank == start_ranks[index]:
            high = low
        elif rank == start_ranks[index + 1] - 1:
            low = high
        ranks_by_interval[low, high, start_ranks[index]].append(rank)
    return [
        _RankInterval(group, *interval, interval_ranks)
        for interval, interval_ranks in ranks_by_interval.items()
    ]


def _refine_intervals(
    df: DataFrame, by: Sequence[str], intervals: list[_RankInterval]
) -> list[_RankInterval]:
    """Split each unresolved interval into buckets. Power-of-two widths keep division exact."""
    value_type = df.schema["_value"].dataType
    if isinstance(value_type, IntegralType):
        bucket_expr, min_exponent = F.expr("shiftright(_value, _exponent)"), 0
    else:
        bucket_expr, min_exponent = F.expr("rint(_value / pow(2, _exponent))"), -1074

    def get_width_exponent(interval: _RankInterval) -> int:
        return max(
            math.frexp(interval.high - interval.low)[1] - BUCKET_BITS, min_exponent
        )

    schema = StructType([df.schema[key] for key in by]).add("_search", "integer")
    schema.add("_low", value_type).add("_high", value_type).add("_exponent", "integer")
    intervals_df = create_local_frame(
        df.sparkSession,
        [
            (
                *interval.group,
                index,
                interval.low,
                interval.high,
                get_width_exponent(interval),
            )
            for index, interval in enumerate(intervals)
        ],
        schema,
    )
    in_range_df = null_safe_join(df, F.broadcast(intervals_df), list(by)).where(
        F.col("_value").between(F.col("_low"), F.col("_high"))
    )
    histograms = _collect_histograms(in_range_df, ["_search"], bucket_expr)
    return [
        refined
        for index, interval in enumerate(intervals)
        for refined in _locate_ranks(
            interval.group, histograms[(index,)], interval.below, interval.ranks
        )
    ]
