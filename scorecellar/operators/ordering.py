"""Row numbers and running totals over a whole table, without a single-partition sort.

The table is range-partitioned. Only per-partition totals are collected, and their prefix sums are
joined back as offsets. Because the partitions are ordered, there are fewer totals than partitions
plus groups. The number of ``by`` groups must therefore be small, but each may be of any size.
"""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from scorecellar.functions.numbers import literal_array
from scorecellar.operators.lookup import null_safe_join
from scorecellar.runtime import create_local_frame, pin

# A group known to have at most this many rows may be sorted in a single task.
MAX_WINDOW_ROWS = 250_000


def with_row_number(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Number the rows of each group from 1. ``order_by`` must not have ties within a group."""
    sorted_df = df.repartitionByRange(*by, *order_by).sortWithinPartitions(
        *by, *order_by
    )
    partitioned_df = pin(
        sorted_df.withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    running_counts = defaultdict(int)
    offsets = []
    for *group, partition_id, row_count, min_id in _collect_range_totals(
        partitioned_df, by, F.count("*"), F.min("_serial")
    ):
        offsets.append(
            (*group, partition_id, running_counts[tuple(group)] + 1 - min_id)
        )
        running_counts[tuple(group)] += row_count
    joined_df = _join_range_offsets(partitioned_df, by, offsets, ["_shift"])
    return joined_df.select(
        *df.columns, (F.col("_serial") + F.col("_shift")).alias(output_col)
    )


def with_running_totals(
    df: DataFrame,
    count_cols: Sequence[str],
    order_by: str,
    by: Sequence[str] = (),
    max_group_rows: float = math.inf,
) -> DataFrame:
    """Add ``<count>_before``, the sum of each count column over the group's preceding rows.

    ``order_by`` must not have ties within a group. A small ``max_group_rows`` skips range
    partitioning.
    """

    def sum_preceding(count_col: str, *keys: str) -> Column:
        window = Window.partitionBy(*keys).orderBy(order_by)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum(count_col).over(running_window) - F.col(count_col)

    output_cols = [f"{count_col}_before" for count_col in count_cols]
    if max_group_rows <= MAX_WINDOW_ROWS:
        return df.withColumns(
            {
                name: sum_preceding(count_col, *by)
                for name, count_col in zip(output_cols, count_cols)
            }
        )

    partitioned_df = pin(
        df.repartitionByRange(*by, order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    running_sums = defaultdict(lambda: [0] * len(count_cols))
    offsets = []
    for row in _collect_range_totals(partitioned_df, by, *map(F.sum, count_cols)):
        group, sums = row[: len(by)], row[len(by) + 1 :]
        offsets.append((*group, row["_range"], *running_sums[group]))
        running_sums[group] = [acc + x for acc, x in zip(running_sums[group], sums)]

    totals = {
        name: F.col(name) + sum_preceding(count_col, "_range", *by)
        for name, count_col in zip(output_cols, count_cols)
    }
    joined_df = _join_range_offsets(partitioned_df, by, offsets, output_cols)
    max_partition_id = max((offset[len(by)] for offset in offsets), default=0)
    if max_partition_id > 0:
        # Use one task per range; hash partitioning would assign several ranges to some tasks.
        joined_df = joined_df.repartitionById(max_partition_id + 1, "_range")
    return joined_df.withColumns(totals).drop("_range")


def top_n_per_group(
    df: DataFrame, limit: int, order_by: Sequence[Column | str], by: Sequence[str]
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered in ``position``.

    Spark applies the limit in every task before the shuffle, so large groups are not shuffled
    in full.
    """
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("position", position).where(F.col("position") <= limit)


def preview_rows(df: DataFrame, *order_by: str, limit: int = 6) -> DataFrame:
    """Return the first ``limit`` rows by ``order_by``, with a leading ``position`` column."""
    rows = df.orderBy(*order_by).take(limit)
    schema = StructType([StructField("position", IntegerType()), *df.schema])
    return create_local_frame(
        df.sparkSession, [(i, *row) for i, row in enumerate(rows, 1)], schema
    )


def _collect_range_totals(
    partitioned_df: DataFrame, by: Sequence[str], *aggregates: Column
) -> list[Row]:
    totals_df = partitioned_df.groupBy(*by, "_range").agg(*aggregates)
    return sorted(totals_df.collect(), key=lambda row: row["_range"])


def _join_range_offsets(
    partitioned_df: DataFrame,
    by: Sequence[str],
    offset_rows: list[tuple],
    offset_cols: list[str],
) -> DataFrame:
    if not by:
        offsets_by_range = {
            partition_id: offsets for partition_id, *offsets in offset_rows
        }
        dense_offsets = [
            offsets_by_range.get(i, [0] * len(offset_cols))
            for i in range(max(offsets_by_range, default=0) + 1)
        ]
        arrays = (literal_array(offsets, "bigint") for offsets in zip(*dense_offsets))
        return partitioned_df.withColumns(
            {name: F.get(array, "_range") for name, array in zip(offset_cols, arrays)}
        )
    keys = [*by, "_range"]
    fields = [partitioned_df.schema[key] for key in keys] + [
        StructField(name, LongType()) for name in offset_cols
    ]
    offsets_df = create_local_frame(
        partitioned_df.sparkSession, offset_rows, StructType(fields)
    )
    return null_safe_join(partitioned_df, F.broadcast(offsets_df), keys)
