"""Command-line interface: run an end-to-end job and write its results to an output directory."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from scorecellar.jobs import (
    rating_exploration,
    rating_prediction,
    report_bundle,
    wine_comparison,
    wine_exploration,
    wine_preparation,
    wine_scoring,
)
from scorecellar.jobs.loading import lines_from_tables, lines_from_text
from scorecellar.sources.store import Store

_RATING_INPUTS = ("rating_lines", "movie_lines")
_WINE_INPUTS = ("wine_lines",)

JOBS = {
    "rating-exploration": (rating_exploration, _RATING_INPUTS),
    "rating-prediction": (rating_prediction, _RATING_INPUTS),
    "wine-exploration": (wine_exploration, _WINE_INPUTS),
    "wine-preparation": (wine_preparation, _WINE_INPUTS),
    "wine-comparison": (wine_comparison, _WINE_INPUTS),
    "wine-scoring": (wine_scoring, _WINE_INPUTS),
    "report-bundle": (report_bundle, _RATING_INPUTS + _WINE_INPUTS),
}


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="scorecellar", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True)
    for name, (job, inputs) in JOBS.items():
        subparser = subparsers.add_parser(name, help=job.__doc__.splitlines()[0])
        subparser.add_argument(
            "--output", required=True, help="reuse it to resume a stopped run"
        )
        subparser.add_argument(
            "--tables", help="folder that has the raw lines as Parquet tables"
        )
        for input_name in inputs:
            subparser.add_argument(
                _to_cli_flag(input_name),
                metavar="PATH",
                help="text file, folder or glob",
            )
        if job is wine_scoring:
            subparser.add_argument(
                "--models", required=True, help="the output of wine-comparison"
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    job, inputs = JOBS[args.job]
    paths = {name: getattr(args, name) for name in inputs if getattr(args, name)}
    if len(paths) != (0 if args.tables else len(inputs)):
        parser.error(
            f"give either --tables or {' and '.join(map(_to_cli_flag, inputs))}"
        )

    builder = SparkSession.builder.appName(f"scorecellar {args.job}")
    spark = builder.config(
        "spark.cleaner.referenceTracking.cleanCheckpoints", True
    ).getOrCreate()
    source = (
        lines_from_text(spark, paths)
        if paths
        else lines_from_tables(spark, args.tables)
    )
    store = Store(spark, args.output)
    model_stores = [Store(spark, args.models)] if job is wine_scoring else []
    job.run(source, store, *model_stores)
    for name in store.table_names():
        print(store.versions(name)[store.latest_version(name)])
