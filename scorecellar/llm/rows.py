"""Helpers for passing input rows through an operator without column name collisions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Space, tab, line feed, vertical tab, form feed and carriage return, for a regex character class.
ASCII_WHITESPACE = r"\x20\x09-\x0D"


def row_key() -> Column:
    """Return a non-null key that distinguishes documents even if their ids are null or repeated."""
    return F.concat_ws(":", F.xxhash64("text"), "doc_id")


def pack_rows(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Select ``columns`` and nest each input row in a ``row`` struct to avoid name collisions."""
    aliased_cols = [column.alias(name) for name, column in columns.items()]
    return rows.select(F.struct("*").alias("row"), *aliased_cols)


def unpack_rows(packed: DataFrame, /, **extra_columns: Column) -> DataFrame:
    """Restore rows nested by :func:`pack_rows`. Extra columns replace those of the same name."""
    field_names = packed.schema["row"].dataType.names
    columns = {name.lower(): F.col("row")[name].alias(name) for name in field_names}
    columns |= {name: column.alias(name) for name, column in extra_columns.items()}
    return packed.select(*columns.values())


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` as a top-level column."""
    packed = pack_rows(rows, result=struct_col)
    field_names = packed.schema["result"].dataType.names
    return unpack_rows(packed, **{name: F.col("result")[name] for name in field_names})


def deduplicate_by_key(packed: DataFrame, key: str) -> DataFrame:
    """Keep the packed row with the smallest id for each ``key``, ordering null ids last.

    Ties are broken deterministically by a hash of the other columns. Spark keeps only one row per
    key in each task before the shuffle.
    """
    other_columns = F.col("row").dropFields("text").cast("string")
    sort_keys = F.col("row.doc_id").asc_nulls_last(), F.xxhash64(
        other_columns, "row.text"
    )
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*sort_keys))
    return (
        packed.withColumn("place", row_number).where(F.col("place") == 1).drop("place")
    )
