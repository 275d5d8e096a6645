"""Per-group weighted quantiles, computed from histograms instead of a sort."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorecellar.operators.lookup import Lookup, estimate_table_bytes
from scorecellar.runtime import pin_with_metrics

KEY_BITS = 62
BUCKETS = 2048


def find_weighted_cutoffs(
    df: DataFrame, key: Column, searches: Lookup, tolerance: float = 0
) -> Lookup:
    """Find each search's ``cut``, so the total weight of ``key <= cut`` is closest to its target.

    ``df`` has the join key of ``searches`` and an integer ``weight``. ``key`` has at most
    ``KEY_BITS`` bits, and may depend on the search. Each search has a target weight ``goal``, from
    0 to its group's total weight, and key bounds ``low`` and ``high``. Its other columns
    distinguish multiple searches within a group, and are included in the result.

    Each pass sums the weights within the bounds by bucket, and narrows the bounds to the bucket in
    which the target is reached. The search stops when that bucket has a single key, or its weight
    is at most ``tolerance``. Only the sums are shuffled, at most ``BUCKETS`` per search, so groups
    may be of any size.
    """
    group_cols = [
        name for name in searches.table.columns if name not in ("goal", "low", "high")
    ]
    target, low, high, bucket_weight = map(F.col, ("goal", "low", "high", "held"))
    bucket = F.expr(f"(key - low) div ((high - low) div {BUCKETS} + 1)")
    bucket_stats = F.array(F.min("key"), F.max("key"), F.sum("weight")).alias(
        "contents"
    )
    boundary = _find_boundary_bucket(
        F.sort_array(F.collect_list("contents")), target
    ).alias("boundary")

    needs_refinement = True
    while needs_refinement:
        boundaries_df = (
            searches.join(df, "inner")
            .withColumn("key", key)
            .where(F.col("key").between(low, high))
            .groupBy(*group_cols, target, bucket)
            .agg(bucket_stats)
            .groupBy(*group_cols, target)
            .agg(boundary)
            .select(*group_cols, "boundary.*")
        )
        unconverged_count = F.count_if((low < high) & (bucket_weight > tolerance))
        materialised_df, metrics = pin_with_metrics(
            boundaries_df,
            size=estimate_table_bytes(boundaries_df),
            wide=unconverged_count,
        )
        searches, needs_refinement = (
            Lookup(materialised_df, searches.key, metrics["size"]),
            metrics["wide"] > 0,
        )

    cutoff = F.when(2 * target > bucket_weight, high).otherwise(low - 1)
    return searches.select(
        *(name for name in group_cols if name != searches.key), cutoff.alias("cut")
    )


def _find_boundary_bucket(histogram: Column, target: Column) -> Column:
    """Find the first bucket whose cumulative weight reaches ``target``.

    Return a struct of the remaining target (``goal``), the bucket's bounds and weight (``held``).
    """

    def make_state(remaining: Column, bucket: Column) -> Column:
        fields = (
            bucket[i].alias(name) for i, name in enumerate(("low", "high", "held"))
        )
        return F.struct(remaining.alias("goal"), *fields)

    def advance(acc: Column, bucket: Column) -> Column:
        return F.when(acc.goal <= acc.held, acc).otherwise(
            make_state(acc.goal - acc.held, bucket)
        )

    return F.aggregate(
        F.slice(histogram, 2, BUCKETS), make_state(target, histogram[0]), advance
    )
