"""Ingestion and validation of the raw laboratory files."""

from pyspark.sql import DataFrame, SparkSession

from scorecellar.sources.store import Store
from scorecellar.sources.tables import read_table
from scorecellar.sources.text_files import export_files, read_exported_files
from scorecellar.sources.wine_files import parse_wine_lines, wine_line_problems


def wine_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the raw text files to the output directory and parse them by header into ``wines``."""
    store = Store.open(spark, output_dir)
    raw_dir = export_files(
        read_table(spark, data_dir, "wine_lines"), store.path("raw/wine_lines")
    )
    wines_df = parse_wine_lines(read_exported_files(spark, raw_dir))
    return store.write("wines", wines_df.drop("line_id"))


def wine_lines_problems(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ``problems`` table, with one row per missing, extra or wrongly typed field."""
    problems_df = wine_line_problems(read_table(spark, data_dir, "wine_lines"))
    return Store.open(spark, output_dir).write("problems", problems_df)
