"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecellar.runtime import create_local_frame

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing".split(),
    "de": "sch ung keit ge be ver ach ein ü ä tz pf".split(),
    "ru": "по ра ст ов ни ко ли да".split(),
}

# Column names that the operators use internally, plus one that needs backtick quoting.
CONFLICTING_COLUMNS = (
    "row row_key result place digest key cut count weight node tie point label metadata names "
    "fingerprint language draw group block _salt a.b"
).split()


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    rng = random.Random(f"{seed}{lang}")
    word_syllables = (
        rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from (id, text) tuples with optional language and source."""
    rows_with_defaults = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    return create_local_frame(
        spark,
        [(*row, len(row[1] or "") or None) for row in rows_with_defaults],
        DOCUMENTS_SCHEMA,
    )


EDGE_CASE_ROWS = [
    (1, generate_text(1, 60), "en", "web"),
    (1, generate_text(1, 60), "en", "web"),
    (1, generate_text(2, 60), "en", "books"),
    (2, generate_text(1, 60), None, None),
    (None, generate_text(3, 60, "de"), "de", "web"),
    (None, generate_text(1, 60), "en", "web"),
    (3, None, "en", "web"),
    (4, "", "de", "books"),
    (5, " \t\r\n", None, "web"),
    (6, "12 345 !!", "en", None),
    (7, generate_text(4, 250_000), "en", "books"),
    (8, "x" * 100_000, "en", "web"),
    (-(2**63), "😀 数据 \0 İß", "de", ""),
    (2**63 - 1, generate_text(5, 60, "de"), "de", "web"),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def assert_columns_preserved(result_df: DataFrame) -> None:
    """Assert that the columns added by :func:`with_conflicting_columns` are unchanged."""
    actual = (
        result_df.select(*(f"`{name}`" for name in CONFLICTING_COLUMNS))
        .distinct()
        .collect()
    )
    assert [list(row) for row in actual] == [CONFLICTING_COLUMNS]
