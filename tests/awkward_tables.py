"""Small edge-case input tables with skewed keys, ties, nulls, non-finite numbers and malformed lines.

All values are synthetic, including the deliberately corrupted text.
"""

import math
import random
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scorecellar.sources.tables import MEASUREMENTS, SCHEMAS

NON_FINITE_VALUES = (None, math.nan, math.inf, -math.inf)
TITLES = (
    "A (1995)",
    '"Open (2001)',
    "Space (1999) ",
    "Wide (２００９)",
    "(0000)",
    "None",
    "",
    None,
)
GENRES = (
    "Caper|Farce",
    "caper",
    " Caper",
    "|Farce",
    "Épopée|Quest",
    "😀",
    "￮",
    "",
    None,
)
UNPARSEABLE_NUMBERS = ("", "NA", "3,5", "1e999", "0x7", "٣", "7d")
EDGE_CASE_NUMBERS = (*UNPARSEABLE_NUMBERS, " 7\t", "7.9", "-0.5", "1e1", "+.5E1", "4.")
HEADER = ";".join(f'"{name.replace("_", " ")}"' for name in (*MEASUREMENTS, "quality"))


def write_table(path: Path, name: str, rows: Sequence[tuple]) -> None:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_tables(data_dir: Path, **rows: Sequence[tuple]) -> str:
    """Write all input tables as Parquet. Tables omitted from ``rows`` are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, rows.get(name, ()))
    return str(data_dir)


def _maybe_edge_case(
    rng: random.Random, edge_cases: Sequence, default: object, probability: float = 0.1
) -> object:
    return rng.choice(edge_cases) if rng.random() < probability else default


def _generate_ratings(rng: random.Random, count: int, num_ids: int) -> list[tuple]:
    """Generate skewed ratings: movie 7 and user 3 each appear in about a third of the rows."""
    rows = []
    for rating_id in rng.sample(range(-count, 5 * count), count):
        user_id = _maybe_edge_case(rng, [3], rng.randrange(num_ids), 0.35)
        movie_id = _maybe_edge_case(rng, [7], rng.randrange(num_ids), 0.35)
        epoch_s = 1_735_689_600 + rng.randrange(8) * 43_200
        rows.append(
            (
                rating_id,
                _maybe_edge_case(rng, [None, -4, 2**62 + 1, 2**62 + 2], user_id),
                _maybe_edge_case(rng, [None, -1], movie_id),
                _maybe_edge_case(
                    rng, [*NON_FINITE_VALUES, 0.1, -2.0], rng.randint(1, 10) / 2
                ),
                _maybe_edge_case(
                    rng, [None, 0, -1, 253_402_300_799, 253_402_300_800, 2**62], epoch_s
                ),
            )
        )
    return rows


def _generate_rating_feed(rng: random.Random) -> list[tuple]:
    start = datetime(2025, 1, 1, tzinfo=UTC)
    rows = [
        (
            *row,
            start
            + timedelta(hours=12 * rng.randrange(12), microseconds=rng.randrange(2)),
        )
        for row in _generate_ratings(rng, 200, 80)
    ]
    return rows + rng.choices(rows, k=30) + rows[:1] * 100


def _generate_wines(rng: random.Random, count: int) -> list[tuple]:
    """Generate wines with rounded values, so that distances tie, and a constant ``ph``.

    About a third of the rows have identical measurements.
    """
    rows = []
    for sample_id in rng.sample(range(-count, 5 * count), count):
        values = {
            name: float(round(rng.lognormvariate(0, 0.7))) for name in MEASUREMENTS
        }
        values["density"] = 9.0 - values["alcohol"] + rng.randrange(2)
        duplicate_values = dict.fromkeys(MEASUREMENTS, 1.0) | {"density": 8.0}
        values = _maybe_edge_case(rng, [duplicate_values], values, 0.35)
        values["ph"] = 3.3
        edge_cases = {name: (*NON_FINITE_VALUES, -1.0) for name in values} | {
            "ph": NON_FINITE_VALUES
        }
        rows.append(
            (
                sample_id,
                *(
                    _maybe_edge_case(rng, edge_cases[name], value, 0.015)
                    for name, value in values.items()
                ),
                _maybe_edge_case(rng, [None, 9, -1], rng.randint(4, 7), 0.06),
                _maybe_edge_case(
                    rng, [None, "Red", "rosé"], rng.choice(["red", "white"]), 0.06
                ),
            )
        )
    return rows


def _generate_rating_lines(rng: random.Random) -> list[tuple]:
    lines = [
        "",
        " \t",
        "::::::",
        "1:::7::4::9",
        "9223372036854775807.9::7::4::9223372036854775808",
    ]
    for _ in range(400):
        user_id = rng.randrange(25)
        movie_id = rng.randrange(30)
        fields = [user_id, movie_id, rng.randint(0, 11) / 2, rng.randrange(999), 1]
        raw_fields = [
            _maybe_edge_case(rng, EDGE_CASE_NUMBERS, str(field), 0.05)
            for field in fields
        ]
        lines.append("::".join(raw_fields[: _maybe_edge_case(rng, [1, 3, 5], 4)]))
    return [
        (3 * index, line) for index, line in enumerate(lines + ["3::7::4::1\r"] * 200)
    ]


def _generate_movie_lines(rng: random.Random) -> list[tuple]:
    lines = ["", "5", "6::Only a title (1990)", "7::With:: a separator (1991)::Farce"]
    for _ in range(45):
        movie_id = _maybe_edge_case(rng, EDGE_CASE_NUMBERS, rng.randrange(25), 0.25)
        lines.append(
            f"{movie_id}::{rng.choice(TITLES) or ''}::{rng.choice(GENRES) or ''}"
        )
    return list(enumerate(lines))


def _generate_wine_lines(rng: random.Random) -> list[tuple]:
    headers = {
        "a-red.csv": HEADER,
        "côte d'or/50%=white.csv": ";".join(
            reversed(HEADER.replace('"', " ").title().split(";"))
        ),
        "007": "alcohol;Alcohol;quality;remark",
        "": " ",
    }
    edge_cases = (
        *EDGE_CASE_NUMBERS,
        '"5"',
        ' "5" ',
        '" 5"',
        '"',
        '""',
        "<0.4",
        "5.5",
        "2147483648",
    )
    body = [
        (file_name, line)
        for file_name in headers
        for line in ("", " \t", headers[file_name])
    ]
    for _ in range(300):
        fields = [
            _maybe_edge_case(rng, edge_cases, str(rng.randint(3, 8)), 0.02)
            for _ in range(14)
        ]
        file_name = rng.choices(list(headers), [5, 5, 1, 1])[0]
        body.append((file_name, ";".join(fields[: _maybe_edge_case(rng, [3, 14], 12)])))
    rng.shuffle(body)
    lines = [*headers.items(), ("header-only-red.csv", HEADER), *body]
    rows = [(2 * index, *line) for index, line in enumerate(lines)]
    return rng.sample(rows, len(rows))


def write_edge_case_tables(data_dir: Path) -> str:
    rng = random.Random(11)
    wines = _generate_wines(rng, 300)
    sample_ids = [None, 10**9, *(wine[0] for wine in wines)]
    graders = ["panel", "Panel", None]
    titles = [*TITLES, "Feed (1980)\n"]
    grades = [
        (rng.choice(sample_ids), rng.choice(graders), rng.choice([None, *range(3, 10)]))
        for _ in range(400)
    ]
    grades += [(rng.choice(sample_ids), "always six", 6) for _ in range(50)]
    grades += [(rng.choice(sample_ids), "never scored", 66)] * 3
    grades += [(wine[0], "always right", 5) for wine in wines if wine[-2] == 5]
    return write_tables(
        data_dir,
        ratings=_generate_ratings(rng, 900, 60),
        probe_ratings=_generate_ratings(rng, 300, 80),
        rating_feed=_generate_rating_feed(rng),
        movies=[(i, rng.choice(titles), rng.choice(GENRES)) for i in range(5, 70)],
        rating_lines=_generate_rating_lines(rng),
        movie_lines=_generate_movie_lines(rng),
        wines=wines,
        probe_wines=_generate_wines(rng, 100),
        wine_lines=_generate_wine_lines(rng),
        wine_grades=[(grade_id, *grade) for grade_id, grade in enumerate(grades)],
    )
