"""Many-to-one joins that handle skewed join keys."""

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, NumericType

from scorecellar.runtime import (
    ZSTD_OPTIONS,
    pin,
    pin_with_metrics,
    get_shuffle_partitions,
)

_ROW_OVERHEAD_BYTES = 16
_FIELD_BYTES = 8

# Per-task limit for a hash join, which avoids a sort. Above it, use sort-merge, which can spill.
_HASH_TABLE_BYTES = 64 * 2**20


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are off."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def estimate_row_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of a row, excluding the contents of strings and arrays."""
    return _ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(df.columns)


def estimate_table_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the in-memory size of ``df``."""
    row_bytes = F.lit(estimate_row_bytes(df))
    for field in df.schema:
        data_type = field.dataType
        column = F.col(field.name)
        if isinstance(data_type, ArrayType) and isinstance(
            data_type.elementType, NumericType
        ):
            row_bytes += F.coalesce(_FIELD_BYTES * (F.array_size(column) + 2), F.lit(0))
        elif not isinstance(data_type, NumericType | BooleanType):
            row_bytes += F.coalesce(F.octet_length(column.cast("string")), F.lit(0))
    return F.coalesce(F.sum(row_bytes), F.lit(0))


def find_hot_keys(
    counts_df: DataFrame, key: str, count_col: str, total_rows: int
) -> DataFrame:
    """Return the keys with more than half an average partition's rows, and their salt counts.

    There are fewer such keys than twice the number of partitions, so the result can be broadcast.
    """
    threshold = max(
        total_rows / (2 * get_shuffle_partitions(counts_df.sparkSession)), 1
    )
    num_salts = F.ceil(F.col(count_col) / threshold).cast("int").alias("_salts")
    return counts_df.where(F.col(count_col) > threshold).select(key, num_salts)


@dataclass(frozen=True)
class Lookup:
    """A lookup table with one or a few rows per key and a size estimate. Joins are null-safe.

    The table is broadcast if it fits the session's broadcast threshold. Otherwise it is joined
    with a shuffle, and each hot key is salted in proportion to its row count.
    """

    table: DataFrame
    key: str
    size_bytes: int
    known_hot_keys: DataFrame | None = None

    @classmethod
    def of(cls, table: DataFrame, key: str) -> Self:
        """Materialize ``table`` and estimate its size in the same pass."""
        pinned_df, metrics = pin_with_metrics(table, size=estimate_table_bytes(table))
        return cls(pinned_df, key, metrics["size"])

    @property
    def is_small(self) -> bool:
        return self.size_bytes <= get_broadcast_threshold(self.table.sparkSession)

    def select(self, *columns: Column | str) -> Self:
        """Select the key and ``columns``, which must not be wider than the existing columns."""
        return replace(self, table=self.table.select(self.key, *columns))

    def counted_by(self, count_col: str, total_rows: int) -> Self:
        """Find hot keys from ``count_col``, the rows to be joined per key, to avoid a scan."""
        return replace(
            self,
            known_hot_keys=find_hot_keys(self.table, self.key, count_col, total_rows),
        )

    def join(
        self, df: DataFrame, how: str = "left", keys: DataFrame | None = None
    ) -> DataFrame:
        """Join onto ``df``. ``keys`` may be a cheaper DataFrame with the same key column."""
        if self.is_small:
            return null_safe_join(df, F.broadcast(self.table), [self.key], how)
        if self.known_hot_keys is None:
            (prepared_lookup,) = _prepare_lookups(df if keys is None else keys, [self])
            return prepared_lookup.join(df, how)

        def with_salt_counts(side_df: DataFrame) -> DataFrame:
            return null_safe_join(
                side_df, F.broadcast(self.known_hot_keys), [self.key], "left"
            )

        num_salts = F.coalesce("_salts", F.lit(1))
        # A row is in the same partition when its task is retried, so it gets the same salt.
        row_salt = F.pmod(F.spark_partition_id(), num_salts).alias("_salt")
        exploded_salt = F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("_salt")
        salted_df = with_salt_counts(df).select(*df.columns, row_salt)
        replicated_df = with_salt_counts(self.table).select(
            *self.table.columns, exploded_salt
        )
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        strategy = (
            "shuffle_hash"
            if self.size_bytes <= num_partitions * _HASH_TABLE_BYTES
            else "merge"
        )
        return null_safe_join(
            salted_df, replicated_df.hint(strategy), [self.key, "_salt"], how
        ).drop("_salt")

    def join_for_reuse(self, df: DataFrame, clustered: bool = False) -> DataFrame:
        """Left-join onto ``df``, materializing the result for reuse if the join needs a shuffle.

        ``clustered`` adds a sort by key within partitions, which reduces the size of the
        materialized data and of later shuffles.
        """
        joined_df = self.join(df)
        if self.is_small:
            return joined_df
        return (
            pin(joined_df.sortWithinPartitions(self.key), ZSTD_OPTIONS)
            if clustered
            else pin(joined_df)
        )


def join_lookups(
    df: DataFrame, *lookups: Lookup, keys: DataFrame | None = None
) -> DataFrame:
    """Left-join the lookups in order. A lookup may be keyed by a column from an earlier one.

    ``keys`` may be a cheaper DataFrame that has all the keys of ``df``, with similar frequencies.
    """
    for lookup in _prepare_lookups(df if keys is None else keys, lookups):
        df = lookup.join(df)
    return df


def _prepare_lookups(df: DataFrame, lookups: Sequence[Lookup]) -> list[Lookup]:
    """Find the hot keys in ``df`` for all large lookups in one scan.

    If ``df`` has few distinct keys, as in a micro-batch, also filter those lookups to its keys.
    """

    def needs_counts(lookup: Lookup) -> bool:
        return (
            lookup.known_hot_keys is None
            and not lookup.is_small
            and lookup.key in df.columns
        )

    keys = list(dict.fromkeys(lookup.key for lookup in lookups if needs_counts(lookup)))
    if not keys:
        return list(lookups)
    key_name = F.coalesce(*(F.when(F.grouping(key) == 0, key) for key in keys)).alias(
        "_key"
    )
    counts = df.groupingSets([[key] for key in keys], *keys)
    counts = counts.agg(key_name, F.count("*").alias("_rows"))
    counts, metrics = pin_with_metrics(
        counts, total=F.sum("_rows"), size=estimate_table_bytes(counts)
    )

    def prepare_lookup(lookup: Lookup) -> Lookup:
        key = lookup.key
        key_counts_df = counts.where(F.col("_key") == lookup.key)
        if metrics["size"] <= get_broadcast_threshold(df.sparkSession):
            distinct_keys_df = F.broadcast(key_counts_df.select(key))
            lookup = Lookup.of(
                null_safe_join(lookup.table, distinct_keys_df, [key], "left_semi"), key
            )
        hot_keys_df = find_hot_keys(
            key_counts_df, key, "_rows", (metrics["total"] or 0) // len(keys)
        )
        return replace(lookup, known_hot_keys=hot_keys_df)

    return [
        prepare_lookup(lookup) if needs_counts(lookup) else lookup for lookup in lookups
    ]


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Does not handle skewed keys."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )
