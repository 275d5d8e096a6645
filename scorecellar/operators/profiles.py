"""Summary statistics for numeric columns, categorical columns and groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorecellar.functions.numbers import (
    finite_or_null,
    finite_mean,
    has_multiple_values,
    sample_stddev,
)
from scorecellar.operators.ordering import top_n_per_group, with_row_number
from scorecellar.operators.quantiles import QUARTILES, quartile_table
from scorecellar.operators.reshape import (
    LEVEL_KEY,
    level_order,
    level_text,
    unpivot_categorical,
    unpivot_numeric,
    union_tagged,
)
from scorecellar.runtime import create_local_frame, pin

# Sketch sizes: distinct counts have a standard error of 0.6%, and the rank error is about 0.1%.
HLL_BITS = 15
KLL_ACCURACY = 2048


def numeric_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return finite and missing counts, min, max, mean and exact quartiles per ``feature``."""
    aggregates = []
    for name in columns:
        value = finite_or_null(F.col(name).cast("double"))
        aggregates.append(
            F.struct(
                F.lit(name).alias("feature"),
                F.count(value).alias("n"),
                F.count_if(value.isNull()).alias("n_missing"),
                F.min(value).alias("min_value"),
                finite_mean(value).alias("mean"),
                F.max(value).alias("max_value"),
            )
        )
    stats_df = df.agg(F.array(*aggregates).alias("columns")).select(F.inline("columns"))
    quartiles_df = quartile_table(unpivot_numeric(df, columns), "value", ["feature"])
    return stats_df.join(quartiles_df, "feature", "left").select(
        "feature",
        "n",
        "n_missing",
        "min_value",
        "q1",
        "median",
        "mean",
        "q3",
        "max_value",
    )


def column_summary(
    df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    top_n: int = 6,
) -> DataFrame:
    """Return the :func:`numeric_summary` or the most frequent levels per ``column_name``."""
    levels_df = pin(
        unpivot_categorical(df, categorical_cols).groupBy(*LEVEL_KEY).count()
    )
    row_count = F.col("count")
    is_present = level_text().isNotNull()
    totals_df = levels_df.groupBy("dimension").agg(
        F.sum(F.when(is_present, row_count)).alias("n"),
        F.sum(F.when(~is_present, row_count)).alias("n_missing"),
        F.nullifzero(F.count_if(is_present)).alias("n_levels"),
    )
    top_df = top_n_per_group(
        levels_df.where(is_present),
        top_n,
        [row_count.desc(), *level_order()],
        ["dimension"],
    )
    entries = F.sort_array(
        F.collect_list(F.struct("position", level_text().alias("level"), row_count))
    )
    top_levels_df = top_df.groupBy("dimension").agg(
        entries["level"].alias("top_levels"), entries["count"].alias("top_counts")
    )
    dimensions_df = create_local_frame(
        df.sparkSession, zip(categorical_cols), "dimension string"
    )
    categorical_df = dimensions_df.join(totals_df, "dimension", "left").join(
        top_levels_df, "dimension", "left"
    )
    categorical_df = categorical_df.fillna(0, ["n", "n_missing"]).withColumnRenamed(
        "dimension", "feature"
    )
    summary_df = numeric_summary(df, numeric_cols).unionByName(
        categorical_df, allowMissingColumns=True
    )
    return summary_df.withColumnRenamed("feature", "column_name")


def sketch_summary(
    df: DataFrame, by: str, distinct_cols: Mapping[str, str], quantile_col: str
) -> DataFrame:
    """Return row counts and approximate distinct counts and quartiles, per group and overall.

    ``distinct_cols`` maps output names to the columns to count, and ``quantile_col`` is an integer
    column. One scan builds fixed-size sketches per group, which are merged for the overall row.
    """
    sketches_df = pin(
        df.groupBy(by).agg(
            F.count("*").alias("n"),
            *(
                F.hll_sketch_agg(column, HLL_BITS).alias(name)
                for name, column in distinct_cols.items()
            ),
            F.kll_sketch_agg_bigint(quantile_col, KLL_ACCURACY).alias("ranks"),
        )
    )
    overall_df = sketches_df.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
        *(F.hll_union_agg(name).alias(name) for name in distinct_cols),
        F.kll_merge_agg_bigint("ranks", KLL_ACCURACY).alias("ranks"),
    )
    has_values = F.kll_sketch_get_n_bigint("ranks") > 0
    scopes = {by: sketches_df, "all": overall_df.withColumn(by, F.lit(None))}
    return union_tagged(scopes, "scope").select(
        "scope",
        by,
        "n",
        *(F.hll_sketch_estimate(name).alias(name) for name in distinct_cols),
        *(
            F.when(
                has_values, F.kll_sketch_get_quantile_bigint("ranks", F.lit(p))
            ).alias(name)
            for name, p in QUARTILES.items()
        ),
    )


def skewness(value: Column) -> Column:
    """Return an aggregate expression for population skewness; null if all values are equal."""
    return F.when(has_multiple_values(value), finite_or_null(F.skewness(value)))


def group_profile(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Return ``n``, ``mean_<value_col>`` and ``sd_<value_col>`` per group."""
    return df.groupBy(*by).agg(
        F.count("*").alias("n"),
        F.avg(value_col).alias(f"mean_{value_col}"),
        sample_stddev(value_col).alias(f"sd_{value_col}"),
    )


def encode_levels(levels_df: DataFrame, first_seen_col: str) -> DataFrame:
    """Assign dense codes to each dimension's non-null levels, in sorted and first-seen order."""
    non_null_df = levels_df.where(level_text().isNotNull())
    encoded_df = with_row_number(
        non_null_df, "sorted_code", level_order(), by=["dimension"]
    )
    return with_row_number(
        encoded_df, "first_seen_code", [first_seen_col], by=["dimension"]
    )


def category_summary(level_counts_df: DataFrame, top_n: int = 6) -> DataFrame:
    """Return counts for each dimension's top levels, then ``(Other)`` for the rest, then nulls."""
    levels_df = pin(level_counts_df.select("dimension", "number", "text", "n"))
    is_present = level_text().isNotNull()
    top_df = top_n_per_group(
        levels_df.where(is_present), top_n, [F.desc("n"), *level_order()], ["dimension"]
    )
    entry = F.struct("position", level_text().alias("level"), "n")
    top_levels_df = top_df.groupBy("dimension").agg(
        F.collect_list(entry).alias("entries"), F.sum("n").alias("n_listed")
    )
    totals_df = levels_df.groupBy("dimension").agg(
        F.sum(F.when(is_present, F.col("n"))).alias("n_present"),
        F.sum(F.when(~is_present, F.col("n"))).alias("n_missing"),
    )

    def build_entry(position: int, level: str | None, n: Column) -> Column:
        text = F.lit(level).cast("string")
        return F.struct(
            F.lit(position).alias("position"), text.alias("level"), n.alias("n")
        )

    remainder_entries = F.array(
        build_entry(top_n + 1, "(Other)", F.col("n_present") - F.col("n_listed")),
        build_entry(top_n + 2, None, F.col("n_missing")),
    )
    entries = F.concat(F.coalesce("entries", F.array()), remainder_entries)
    summary_df = totals_df.join(top_levels_df, "dimension", "left").select(
        "dimension", F.inline(entries)
    )
    return summary_df.where(F.col("n") > 0)


def count_ranges(level_counts_df: DataFrame) -> DataFrame:
    """Return each dimension's number of levels and the min, max and range of their row counts."""
    return level_counts_df.groupBy("dimension").agg(
        F.count("*").alias("n_groups"),
        F.min("n").alias("min_count"),
        F.max("n").alias("max_count"),
        (F.max("n") - F.min("n")).alias("count_range"),
    )
