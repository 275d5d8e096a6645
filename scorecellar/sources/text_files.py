"""Conversion between text files and tables of numbered lines.

Some lines do not survive a round trip through a text file: an embedded line feed splits a line in
two, and Spark's reader strips a byte-order mark from the start of a file. Exports store these
text-unsafe lines in an ``odd_lines`` table next to the ``text`` directory, and the readers restore
them.
"""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from scorecellar.operators.lookup import Lookup
from scorecellar.operators.ordering import with_row_number, with_running_totals
from scorecellar.runtime import resolve_hadoop_path, pin, write_parquet

LINES_PER_PART = 10_000


def export_lines(lines_df: DataFrame, parent_dir: str) -> str:
    """Write lines, unchanged and unordered, to a new directory in ``parent_dir``; return its path."""
    export_dir = f"{parent_dir}/{uuid4().hex}"
    observation = Observation()
    observed_df = lines_df.select("line").observe(
        observation, F.count_if(_is_text_unsafe()).alias("odd")
    )
    observed_df.where(~_is_text_unsafe()).write.text(f"{export_dir}/text", lineSep="\n")
    if observation.get["odd"]:
        write_parquet(
            lines_df.select("line").where(_is_text_unsafe()), f"{export_dir}/odd_lines"
        )
    return export_dir


def read_exported_lines(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the ``line`` column written by :func:`export_lines`."""
    lines_df = read_lines(spark, f"{export_dir}/text", "\n")
    unsafe_df = _read_text_unsafe_lines(spark, export_dir)
    return lines_df if unsafe_df is None else lines_df.unionByName(unsafe_df)


def export_files(
    lines_df: DataFrame, parent_dir: str, lines_per_part: int = LINES_PER_PART
) -> str:
    """Write one text file per ``file_name``, in line order, and return the export directory.

    Each file is written to the partition ``text/file_id=<id>``. The ``names`` table maps ids to file
    names, so names can have any length and any characters. Parts of ``lines_per_part`` lines are
    assembled in parallel; the task that writes a file only concatenates them.
    """
    export_dir = f"{parent_dir}/{uuid4().hex}"
    observation = Observation()
    keyed_df = lines_df.withColumn("file_id", F.md5("file_name"))
    # Write an empty placeholder for any line that contains a line feed.
    line = (
        F.when(F.col("line").contains("\n"), "").otherwise(F.col("line")).alias("line")
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_id", line))).line
    by_part = keyed_df.groupBy(
        "file_id", F.expr(f"line_id div {lines_per_part}").alias("part")
    )
    parts_df = by_part.agg(F.array_join(sorted_lines, "\n").alias("lines")).repartition(
        "file_id"
    )
    # The writer preserves this sort order only if it starts with the partition column itself.
    writer = parts_df.sortWithinPartitions("file_id", "part").drop("part").write
    writer.partitionBy("file_id").text(f"{export_dir}/text", lineSep="\n")

    names_df = keyed_df.groupBy("file_id", "file_name").agg(
        F.count_if(_is_text_unsafe()).alias("n_odd")
    )
    write_parquet(
        names_df.observe(observation, F.sum("n_odd").alias("odd")),
        f"{export_dir}/names",
    )
    if observation.get["odd"]:
        unsafe_df = with_row_number(keyed_df, "place", ["file_id", "line_id"]).where(
            _is_text_unsafe()
        )
        write_parquet(unsafe_df.select("place", "line"), f"{export_dir}/odd_lines")
    return export_dir


def read_exported_files(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the output of :func:`export_files` as ``line_id``, ``file_name`` and ``line``."""
    reader = spark.read.schema("line string")
    text_df = reader.text(f"{export_dir}/text", lineSep="\n", recursiveFileLookup=True)
    lines_df, blocks_df = _compute_block_offsets(text_df)
    file_id = F.regexp_extract("block.path", r"file_id=(\w+)/[^/]+$", 1)
    names_df = spark.read.schema("file_id string, file_name string").parquet(
        f"{export_dir}/names"
    )
    numbered_df = _assign_line_ids(
        lines_df, blocks_df.withColumn("file_id", file_id).join(names_df, "file_id")
    )
    if (unsafe_df := _read_text_unsafe_lines(spark, export_dir)) is None:
        return numbered_df
    restored_df = numbered_df.join(
        unsafe_df.toDF("line_id", "whole"), "line_id", "left"
    )
    return restored_df.select(
        "line_id", "file_name", F.coalesce("whole", "line").alias("line")
    )


def read_lines(
    spark: SparkSession, path: str, line_sep: str | None = None
) -> DataFrame:
    """Read text files into a ``line`` column. By default, split on any standard line ending."""
    return spark.read.schema("line string").text(path, lineSep=line_sep)


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``line_id``, ``file_name`` (the full path) and ``line``."""
    lines_df, blocks_df = _compute_block_offsets(read_lines(spark, path))
    return _assign_line_ids(
        lines_df, blocks_df.withColumn("file_name", F.col("block.path"))
    )


def _is_text_unsafe() -> Column:
    return F.col("line").contains("\n") | F.col("line").startswith("\ufeff")


def _read_text_unsafe_lines(spark: SparkSession, export_dir: str) -> DataFrame | None:
    fs, path = resolve_hadoop_path(spark, f"{export_dir}/odd_lines")
    return spark.read.parquet(f"{export_dir}/odd_lines") if fs.exists(path) else None


def _compute_block_offsets(text_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the lines tagged with their ``block``, and each block's offset, ``shift``.

    Adding the offset to a line's ``serial`` gives its line number in file order. Large files are
    read in parallel blocks, and only the per-block line counts are shuffled.
    """
    path = F.col("_metadata.file_path")
    start = F.col("_metadata.file_block_start").alias("start")
    block = F.struct(path.alias("path"), start).alias("block")
    lines_df = pin(
        text_df.select("line", block, F.monotonically_increasing_id().alias("serial"))
    )
    blocks_df = lines_df.groupBy("block").agg(
        F.count("*").alias("n"), F.min("serial").alias("first")
    )
    offset = (F.col("n_before") + 1 - F.col("first")).alias("shift")
    return lines_df, with_running_totals(blocks_df, ["n"], "block").select(
        "block", offset
    )


def _assign_line_ids(lines_df: DataFrame, blocks_df: DataFrame) -> DataFrame:
    joined_df = Lookup.of(
        blocks_df.select("block", "shift", "file_name"), "block"
    ).join(lines_df)
    return joined_df.select(
        (F.col("serial") + F.col("shift")).alias("line_id"), "file_name", "line"
    )
