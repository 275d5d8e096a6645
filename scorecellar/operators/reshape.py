"""Unpivot wide tables to long format, so that one aggregation can cover many columns."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from scorecellar.functions.numbers import finite_or_null
from scorecellar.runtime import union_all

LEVEL_KEY = ("dimension", "number", "text")


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into ``feature`` and ``value``, a finite double or null."""
    values = [
        finite_or_null(F.col(name).cast("double")).alias(name) for name in columns
    ]
    return df.select(*keep, *values).unpivot(
        list(keep), list(columns), "feature", "value"
    )


def unpivot_pairs(
    df: DataFrame,
    array_col: str,
    index_pairs: Iterable[tuple[int, int]],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Explode each row into one row per index pair, with the array elements as ``a`` and ``b``.

    ``pair`` numbers the pairs from 0. Output rows with either value null are dropped. For any
    number of pairs, the downstream aggregate stays narrow enough for whole-stage codegen.
    """
    pairs_sql = ", ".join(
        f"({pair_id}, {i}, {j})" for pair_id, (i, j) in enumerate(index_pairs)
    )
    exploded_df = df.select(
        *keep, array_col, F.expr(f"inline(array({pairs_sql})) AS (pair, _i, _j)")
    )
    a = F.get(array_col, "_i").alias("a")
    b = F.get(array_col, "_j").alias("b")
    return exploded_df.select(*keep, "pair", a, b).where(
        "a IS NOT NULL AND b IS NOT NULL"
    )


def unpivot_categorical(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot categorical columns into the ``LEVEL_KEY`` columns.

    Integer levels go in ``number`` and all others in ``text``, so each type keeps its sort order.
    """

    def build_level_struct(name: str) -> Column:
        is_integral = isinstance(df.schema[name].dataType, IntegralType)
        number, text = (
            (F.col(name), F.lit(None)) if is_integral else (F.lit(None), F.col(name))
        )
        return F.struct(
            F.lit(name).alias("dimension"),
            number.cast("bigint").alias("number"),
            text.cast("string").alias("text"),
        )

    return df.select(*keep, F.inline(F.array(*map(build_level_struct, columns))))


def level_text() -> Column:
    """Return the level of an :func:`unpivot_categorical` row as a string; null if missing."""
    return F.coalesce(F.col("number").cast("string"), F.col("text"))


def level_order() -> list[Column]:
    """Return the ascending sort order for levels: integers by value, text bytewise, nulls last."""
    return [F.asc_nulls_last("number"), F.asc_nulls_last("text")]


def union_tagged(dfs: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union the DataFrames, recording each row's source name in a leading ``tag_col`` column."""
    return union_all(
        df.select(F.lit(name).alias(tag_col), "*") for name, df in dfs.items()
    )
