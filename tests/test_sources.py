"""Tests for versioned outputs, text file I/O and ingest jobs."""

from hashlib import md5
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from scorecellar.jobs.delimited_load import delimited_files_load
from scorecellar.plans.ratings.ingest import (
    movies_ingest,
    rating_lines_quarantine,
    ratings_ingest,
)
from scorecellar.plans.wine.ingest import wine_ingest
from scorecellar.runtime import create_local_frame
from scorecellar.sources.tables import read_table
from scorecellar.sources.text_files import (
    export_files,
    read_exported_files,
    read_numbered_lines,
)
from tests.awkward_tables import write_tables
from tests.support import assert_rows_equal, settings, table


def test_failed_write_preserves_previous_version(spark, store):
    store.write("numbers", spark.range(3))
    with pytest.raises(PySparkException):
        store.write(
            "numbers",
            spark.range(9).select((F.col("id") / (F.col("id") - 8)).alias("id")),
        )
    assert store.read("numbers").count() == 3
    store.write("numbers", spark.range(5))
    assert store.read("numbers").count() == 5
    assert list(store.versions("numbers")) == [0, 1]
    current_version_dir = Path(store.path("numbers/_CURRENT")).read_text().strip()
    assert spark.read.parquet(store.path(f"numbers/{current_version_dir}")).count() == 5
    assert not list(Path(store.path("numbers")).glob("_CURRENT.*"))


def test_committed_version_is_not_rewritten_or_recomputed(spark, store):
    store.write("numbers", spark.range(3), version=4)
    assert store.write("numbers", spark.range(9), version=4).count() == 3
    assert store.once("numbers", pytest.fail).count() == 3


def test_store_lists_tables_and_raises_on_missing_table(spark, store):
    store.write("outer", spark.range(1))
    store.folder("model").write("inner", spark.range(1))
    assert store.table_names() == ["model/inner", "outer"]
    with pytest.raises(FileNotFoundError):
        store.read("absent")


def test_lines_are_numbered_in_order_across_partitions_and_files(spark, tmp_path):
    lines = [f"line {i}" for i in range(3000)]
    (tmp_path / "a.txt").write_text("\r\n".join(lines[:2500]))
    (tmp_path / "b.txt").write_text("\n".join(lines[2500:]) + "\n")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        numbered_df = read_numbered_lines(spark, str(tmp_path))
    assert_rows_equal(numbered_df.select("line_id", "line"), enumerate(lines, start=1))


def read_exported_text(export_dir: str, file_name: str) -> str:
    (part_file,) = Path(
        export_dir, f"text/file_id={md5(file_name.encode()).hexdigest()}"
    ).glob("part-*")
    return part_file.read_bytes().decode()


def test_export_writes_one_unchanged_file_per_file_name(spark, sample_dir, tmp_path):
    export_dir = export_files(
        read_table(spark, sample_dir, "wine_lines"), str(tmp_path)
    )
    for name, lines in (
        table(sample_dir, "wine_lines").sort_values("line_id").groupby("file_name")
    ):
        assert read_exported_text(export_dir, name) == "".join(lines.line + "\n")


def test_empty_export_round_trips(spark, tmp_path):
    empty_df = create_local_frame(
        spark, [], "line_id bigint, file_name string, line string"
    )
    actual_df = read_exported_files(spark, export_files(empty_df, str(tmp_path)))
    assert (actual_df.dtypes, actual_df.count()) == (empty_df.dtypes, 0)


@pytest.mark.parametrize("step", [1, -1])
def test_ratings_ingest_preserves_boms_and_newlines_in_any_row_order(
    spark, tmp_path, step
):
    # Synthetic lines, deliberately malformed.
    ratings = ["﻿7::1::4::10", "8::1::5::11", "9::2::3\n::12"][::step]
    movies = ["﻿2::Marked::X", "1::Two\nLines (1999)::Y"][::step]
    tables = {
        "rating_lines": list(enumerate(ratings)),
        "movie_lines": list(enumerate(movies)),
    }
    expected = [
        (None, 1, 4.0, 10, "Two\nLines (1999)", "Y"),
        (8, 1, 5.0, 11, "Two\nLines (1999)", "Y"),
        (9, 2, None, 12, None, None),
    ]
    assert_rows_equal(
        ratings_ingest(spark, write_tables(tmp_path / "data", **tables)), expected
    )


def test_wine_ingest_preserves_boms_newlines_and_arbitrary_file_names(spark, tmp_path):
    # Synthetic files, deliberately malformed.
    multibyte_name = "葡萄酒" * 30 + "-red.csv"
    long_name = "a/b=" * 100 + "white.csv"
    lines = [
        (1, multibyte_name, "﻿fixed acidity;quality"),
        (2, long_name, "fixed acidity;quality;no\nte"),
        (3, long_name, "7.1;6;two\nlines"),
        (4, "", "quality"),
        (5, "", "3"),
        (6, long_name, "7.2\n;7"),
        (1_000_001, multibyte_name, "7.4;5"),
    ]
    wines_df = wine_ingest(spark, write_tables(tmp_path / "data", wine_lines=lines))
    expected = [
        (multibyte_name, None, 5),
        (long_name, 7.1, 6),
        (long_name, None, 7),
        ("", None, 3),
    ]
    assert_rows_equal(
        wines_df.select("file_name", "fixed_acidity", "quality"), expected
    )


def test_movies_ingest_treats_quotes_in_titles_as_literal_text(spark, tmp_path, store):
    # Synthetic movie catalogue lines.
    lines = [
        '1::"Quoted" Film, The (1995)::A|B',
        '3::"Whole (1999)::D',
        "4::No Year::",
        "m5::X::Y",
    ]
    data_dir = write_tables(tmp_path / "data", movie_lines=list(enumerate(lines)))
    expected = [
        (1, '"Quoted" Film, The (1995)', "A|B", 1995, "A", 1),
        (3, '"Whole (1999)', "D", 1999, "D", 1),
        (4, "No Year", None, None, None, 1),
    ]
    assert_rows_equal(movies_ingest(spark, data_dir, store.root), expected)
    assert_rows_equal(store.read("movie_line_counts"), [(4, 1)])


def test_rerunning_ingest_overwrites_table(spark, awkward_dir, store):
    for _ in range(2):
        ratings_ingest(spark, awkward_dir, store.root)
    assert store.read("ratings").count() == len(table(awkward_dir, "rating_lines"))


def test_every_input_line_is_either_accepted_or_quarantined(spark, awkward_dir, store):
    quarantined = rating_lines_quarantine(spark, awkward_dir, store.root).toPandas()
    accepted = store.read("accepted").toPandas()
    lines = table(awkward_dir, "rating_lines")
    assert sorted([*quarantined.line_id, *accepted.line_id]) == list(lines.line_id)
    assert (
        dict(store.read("fault_counts").collect())
        == quarantined.fault.value_counts().to_dict()
    )
    assert quarantined.fault.nunique() == 5
