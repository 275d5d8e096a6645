"""Helpers for writing a stream to a table store with exactly-once semantics.

Spark's checkpoint replays an unfinished micro-batch with the same batch id and rows, and the store
writes each version at most once. A job can therefore be stopped at any point and restarted on the
same output directory.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecellar.operators.lookup import null_safe_join
from scorecellar.runtime import (
    run_concurrently,
    create_local_frame,
    pin,
    pin_with_metrics,
    scratch,
)
from scorecellar.sources.store import Store

_STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_QUERY_START_LOCK = Lock()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Make queries started in this context store state in RocksDB instead of the executor heap."""
    with _QUERY_START_LOCK:
        previous_provider = spark.conf.get(_STATE_PROVIDER_KEY)
        spark.conf.set(_STATE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
        try:
            yield
        finally:
            spark.conf.set(_STATE_PROVIDER_KEY, previous_provider)


def empty_batch(stream_df: DataFrame) -> DataFrame:
    """Return an empty batch DataFrame with the stream's schema."""
    return create_local_frame(stream_df.sparkSession, [], stream_df.schema)


def run_available_now(
    stream_df: DataFrame,
    store: Store,
    handler: Callable[[DataFrame, int], None],
    stateful: bool = True,
) -> None:
    """Process all available data, calling ``handler`` with each micro-batch and its 1-based number.

    Data pinned while handling a micro-batch is cleaned up afterwards.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch(batch_df.sparkSession):
            # Materialise the batch so stateful operators run exactly once, however often it is read.
            handler(pin(batch_df) if stateful else batch_df, batch_id + 1)

    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(
        availableNow=True
    )
    with _use_rocksdb_state_store(stream_df.sparkSession):
        query = writer.option(
            "checkpointLocation", store.path("stream_checkpoint")
        ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_stream(
    stream_df: DataFrame,
    store: Store,
    transforms: Mapping[str, Callable[[DataFrame], DataFrame]],
    stateful: bool = True,
) -> dict[str, DataFrame]:
    """Apply each table's transform to every batch, append the results, and return the full tables."""

    def append_batch(batch_df: DataFrame, version: int) -> None:
        writes = [
            partial(store.write, name, transform(batch_df), version)
            for name, transform in transforms.items()
        ]
        run_concurrently(store.spark, writes)

    run_available_now(stream_df, store, append_batch, stateful)
    return {
        name: (
            store.read_appended(name)
            if store.has(name)
            else transform(empty_batch(stream_df))
        )
        for name, transform in transforms.items()
    }


@dataclass(frozen=True)
class RunningAggregateTable:
    """A merge-on-read table of aggregates with one row per key, upserted on each micro-batch.

    ``merge`` maps each column to the aggregate expression that combines its stored and incoming
    values, and ``derived`` defines the columns computed from the merged row. A batch writes only the
    rows it changes; every ``snapshot_every``-th version is a full snapshot, which limits how many
    versions a read has to merge. Rows are sorted by a hash ``bucket`` of their key, so a batch reads
    only the Parquet pages of the affected buckets.
    """

    store: Store
    name: str
    keys: Sequence[str]
    merge: Mapping[str, Column]
    derived: Mapping[str, Column]
    snapshot_every: int = 16
    buckets: int = 4096

    def follow(
        self,
        stream_df: DataFrame,
        aggregate: Callable[[DataFrame], DataFrame],
        initial: DataFrame | None = None,
    ) -> DataFrame:
        """Seed the table with ``initial``, upsert each batch's ``aggregate``, and return the result."""
        self.initialise(
            aggregate(empty_batch(stream_df)) if initial is None else initial
        )
        run_available_now(
            stream_df,
            self.store,
            lambda batch_df, version: self.add(aggregate(batch_df), version),
        )
        return self.read()

    def initialise(self, df: DataFrame) -> None:
        """Write version 0, unless a previous run already wrote it."""
        self._write(df, version=0)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest(self._revisions())

    def revisions_in(self, buckets: Sequence[int]) -> DataFrame:
        """Return all row revisions in the given buckets, from the latest snapshot onwards."""
        return self._revisions().where(
            f"bucket IN ({', '.join(map(str, buckets)) or 'NULL'})"
        )

    def add(self, updates_df: DataFrame, version: int) -> None:
        """Upsert partial aggregates: merge them into existing keys and insert new keys."""
        updates_df, metrics = pin_with_metrics(
            updates_df, buckets=F.collect_set(self._bucket())
        )
        changed_keys_df = updates_df.select(*self.keys)
        candidates_df = self.revisions_in(metrics["buckets"])
        matched_df = null_safe_join(
            candidates_df, changed_keys_df, self.keys, "left_semi"
        )
        combined_df = (
            self._newest(matched_df).drop(*self.derived).unionByName(updates_df)
        )
        merged_df = combined_df.groupBy(*self.keys).agg(
            *(expr.alias(name) for name, expr in self.merge.items())
        )
        if version % self.snapshot_every == 0:
            unchanged_df = null_safe_join(
                self.read(), changed_keys_df, self.keys, "left_anti"
            )
            merged_df = merged_df.unionByName(unchanged_df.drop(*self.derived))
        self._write(merged_df, version)

    def _write(self, df: DataFrame, version: int) -> None:
        versioned_df = df.withColumns(
            {**self.derived, "revision": F.lit(version).cast("bigint")}
        )
        bucketed_df = versioned_df.withColumn("bucket", self._bucket()).repartition(
            "bucket"
        )
        self.store.write(self.name, bucketed_df.sortWithinPartitions("bucket"), version)

    def _bucket(self) -> Column:
        return F.pmod(F.hash(*self.keys), F.lit(self.buckets))

    def _revisions(self) -> DataFrame:
        latest_version = self.store.latest_version(self.name)
        return self.store.read_appended(
            self.name, since=latest_version - latest_version % self.snapshot_every
        )

    def _newest(self, revisions_df: DataFrame) -> DataFrame:
        latest_values = [
            F.max_by(name, "revision").alias(name)
            for name in (*self.merge, *self.derived)
        ]
        return revisions_df.groupBy(*self.keys).agg(*latest_values)
