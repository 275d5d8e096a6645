"""Spark session helpers for shared storage, checkpoints, local DataFrames and concurrency."""

import ctypes
import gc
import math
import sys
import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import reduce
from pathlib import Path
from threading import Lock
from typing import Any, TypeVar
from uuid import uuid4
from weakref import WeakKeyDictionary
from zipfile import ZipFile

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark import SparkFiles, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8

# Write the _SUCCESS marker, and check page sizes from the first row, since a row can be several MB.
_PARQUET_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    "parquet.page.size.row.check.min": "1",
}

# Parquet options for large numeric tables, whose many zero bytes the default codec compresses poorly.
ZSTD_OPTIONS = {"compression": "zstd"}

_SHIP_PACKAGE_LOCK = Lock()

SMALL_BATCH_BYTES = 2 * 2**20
_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Per-session stack of config values saved by active ``small_batches`` blocks, across all threads.
_SAVED_BATCH_BYTES: WeakKeyDictionary[SparkSession, list[str | None]] = (
    WeakKeyDictionary()
)
_BATCH_BYTES_LOCK = Lock()

# Directories of the tables materialized within the innermost ``scratch`` block.
_SCRATCH_DIRS: ContextVar[list[str]] = ContextVar("scratch")


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python tasks, as ``--py-files`` would."""
    with _SHIP_PACKAGE_LOCK:
        archive_path = Path(
            SparkFiles.getRootDirectory(), "outgoing", f"{__package__}-tasks.zip"
        )
        if archive_path.exists():
            return
        archive_path.parent.mkdir(exist_ok=True)
        package_dir = Path(__file__).parent
        with ZipFile(archive_path, "w") as zip_file:
            for source in package_dir.rglob("*.py"):
                zip_file.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        spark.sparkContext.addPyFile(str(archive_path))


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None:
            if sc.master.partition("[")[0] != "local":
                raise ValueError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="scorecellar-")
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    sc = spark.sparkContext
    path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(sc._jsc.hadoopConfiguration()), path


def replace_file(spark: SparkSession, source: JavaObject, target: JavaObject) -> None:
    """Rename ``source`` to overwrite ``target``, atomically if the file system supports it."""
    sc = spark.sparkContext
    hadoop_fs = sc._jvm.org.apache.hadoop.fs
    hadoop_conf = sc._jsc.hadoopConfiguration()
    options = sc._gateway.new_array(hadoop_fs.Options.Rename, 1)
    options[0] = hadoop_fs.Options.Rename.OVERWRITE
    fs_uri = target.getFileSystem(hadoop_conf).getUri()
    hadoop_fs.FileContext.getFileContext(fs_uri, hadoop_conf).rename(
        source, target, options
    )


def large_value_parquet_options(column: str) -> dict[str, str]:
    """Return Parquet options that limit a task to buffering a few megabytes of ``column``.

    Writers and readers both buffer up to a row group, and column statistics retain whole values
    for longer.
    """
    return {
        "parquet.block.size": str(4 * 2**20),
        "parquet.page.size.row.check.max": "1",
        f"parquet.enable.dictionary#{column}": "false",
        f"parquet.column.statistics.enabled#{column}": "false",
    }


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches sent to Python tasks to about ``SMALL_BATCH_BYTES`` within the block.

    An executor holds several off-heap copies of each batch. Blocks may overlap; the session's
    original setting is restored when the last one exits.
    """
    with _BATCH_BYTES_LOCK:
        saved_values = _SAVED_BATCH_BYTES.setdefault(spark, [])
        saved_values.append(spark.conf.get(_BATCH_BYTES_KEY, None))
        spark.conf.set(_BATCH_BYTES_KEY, str(SMALL_BATCH_BYTES))
    try:
        yield
    finally:
        with _BATCH_BYTES_LOCK:
            if (previous := saved_values.pop()) is None:
                spark.conf.unset(_BATCH_BYTES_KEY)
            else:
                spark.conf.set(_BATCH_BYTES_KEY, previous)


def write_parquet(
    frame: DataFrame, output_dir: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write ``frame`` to a new directory with a ``_SUCCESS`` marker and read it back."""
    frame.write.options(**_PARQUET_OPTIONS, **(options or {})).parquet(output_dir)
    return frame.sparkSession.read.schema(frame.schema).parquet(output_dir)


def pin(frame: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Materialize ``frame`` as Parquet in the shared directory, so it survives executor loss.

    Unlike a checkpoint, the table supports column pruning and gives the optimiser accurate size
    statistics. It is deleted when the enclosing :func:`scratch` block exits or, outside such a
    block, when the application ends.
    """
    return _pin(frame, options)[0]


def pin_with_max_rows(frame: DataFrame, max_rows: int) -> DataFrame:
    """Materialize like :func:`pin`, limiting each read task to ``max_rows`` without a shuffle.

    Spark sizes scan partitions by compressed bytes, so a larger table is split into multiple files
    and read through a separate session configured for one task per file.
    """
    pinned_df, table_dir = _pin(frame, {"maxRecordsPerFile": str(max_rows)})
    if pinned_df.count() <= max_rows:
        return pinned_df
    session = frame.sparkSession.newSession()
    for key, value in (
        frame.sparkSession.conf.getAll.items() - session.conf.getAll.items()
    ):
        session.conf.set(key, value)
    session.conf.set("spark.sql.files.openCostInBytes", str(2**40))
    return session.read.schema(pinned_df.schema).parquet(table_dir)


def _pin(frame: DataFrame, options: Mapping[str, str] | None) -> tuple[DataFrame, str]:
    table_dir = f"{get_shared_dir(frame.sparkSession)}/pinned-{uuid4().hex}"
    pinned_df = write_parquet(frame, table_dir, options)
    fs, path = resolve_hadoop_path(frame.sparkSession, table_dir)
    fs.deleteOnExit(path)
    _SCRATCH_DIRS.get([]).append(table_dir)
    return pinned_df, table_dir


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized by :func:`pin` within the block when it exits.

    Only results written to a store are safe to use afterwards.
    """
    scratch_dirs: list[str] = []
    token = _SCRATCH_DIRS.set(scratch_dirs)
    try:
        yield
    finally:
        _SCRATCH_DIRS.reset(token)
        for table_dir in scratch_dirs:
            fs, path = resolve_hadoop_path(spark, table_dir)
            fs.cancelDeleteOnExit(path)
            fs.delete(path, True)


def release_shuffles(spark: SparkSession) -> None:
    """Trigger cleanup of the shuffle files of unreferenced DataFrames.

    Spark only detects them during garbage collection, which an idle driver JVM rarely runs.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def release_memory() -> None:
    """Return freed memory to the OS from within a task, since the worker outlives the task."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def with_memory_release(
    func: Callable[[Iterator[T]], Iterator[T]],
) -> Callable[[Iterator[T]], Iterator[T]]:
    """Wrap a per-partition function to call :func:`release_memory` before and after it runs."""

    def wrapper(batches: Iterator[T]) -> Iterator[T]:
        release_memory()
        yield from func(batches)
        release_memory()

    return wrapper


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame``, preserving partitions. Faster than :func:`pin` for full-row reads.

    Spark deletes it after use if ``spark.cleaner.referenceTracking.cleanCheckpoints`` is set.
    """
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def pin_with_metrics(
    frame: DataFrame,
    keep: Callable[[DataFrame], DataFrame] = pin,
    /,
    **aggregates: Column,
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``frame`` using ``keep`` and compute global ``aggregates`` in the same pass."""
    observation = Observation()
    metric_cols = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return keep(frame.observe(observation, *metric_cols)), observation.get


def observe_metrics(frame: DataFrame, /, **aggregates: Column) -> dict[str, Any]:
    """Compute global ``aggregates`` in the final stage of ``frame``, without a shuffle."""

    def write_noop(observed_df: DataFrame) -> DataFrame:
        observed_df.write.format("noop").mode("append").save()
        return observed_df

    return pin_with_metrics(frame, write_noop, **aggregates)[1]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, or the default parallelism if larger."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, spark.sparkContext.defaultParallelism)


def repartition_by_workload(
    frame: DataFrame, key: str, total_work: int, work_per_task: int
) -> DataFrame:
    """Repartition by an evenly distributed ``key``, capping each task at about ``work_per_task``.

    Spark sizes partitions by compressed bytes, a poor estimate for rows that expand downstream.
    """
    if total_work <= work_per_task:
        return frame.repartition(key)
    parallelism = frame.sparkSession.sparkContext.defaultParallelism
    return frame.repartition(
        max(parallelism, math.ceil(total_work / work_per_task)), key
    )


def collect_at_most(frame: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``frame``, raising ``ValueError`` rather than truncating if it exceeds ``limit`` rows."""
    rows = frame.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} {description}")
    return rows


def create_local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few literal rows, using Arrow so its plan needs no Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate rows."""
    return reduce(DataFrame.unionByName, dfs)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently in the caller's job group and scheduler pool."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        wrapped_actions = (
            inheritable_thread_target(spark)(action) for action in actions
        )
        futures = [
            pool.submit(copy_context().run, action) for action in wrapped_actions
        ]
        return [future.result() for future in futures]
