"""Load both studies' raw files with the generic delimited reader, and profile each column."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from scorecellar.operators.reshape import union_tagged
from scorecellar.runtime import run_concurrently, scratch
from scorecellar.sources import text_files
from scorecellar.sources.delimited import read_delimited
from scorecellar.sources.rating_files import MOVIE_LAYOUT, RATING_LAYOUT
from scorecellar.sources.store import Store
from scorecellar.sources.tables import read_table
from scorecellar.sources.wine_files import WINE_LAYOUT

LAYOUTS = {
    "rating_lines": RATING_LAYOUT,
    "movie_lines": MOVIE_LAYOUT,
    "wine_lines": WINE_LAYOUT,
}


def delimited_files_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each source as text and parse it into a typed table of the same name.

    The column profiles are written to the ``columns`` table and returned.
    """
    store = Store.open(spark, output_dir)

    def load_and_profile(source: str) -> DataFrame:
        source_df = read_table(spark, data_dir, source)
        raw_dir = store.path(f"raw/{source}")
        if LAYOUTS[source].names is None:
            lines = text_files.read_exported_files(
                spark, text_files.export_files(source_df, raw_dir)
            )
        else:
            lines = text_files.read_exported_lines(
                spark, text_files.export_lines(source_df, raw_dir)
            )
        parsed = read_delimited(lines, LAYOUTS[source])
        return replace(parsed, rows=store.write(source, parsed.rows)).profile()

    with scratch(spark):
        profiles = run_concurrently(
            spark, [partial(load_and_profile, source) for source in LAYOUTS]
        )
        return store.write(
            "columns", union_tagged(dict(zip(LAYOUTS, profiles)), "source")
        )
