"""Raw field cleaning, and feature extraction from titles and genre lists."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_blanks(text: Column) -> Column:
    """Trim leading and trailing spaces and tabs."""
    return F.btrim(text, F.lit(" \t"))


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only spaces and tabs."""
    return strip_blanks(text) == ""


def unquote(text: Column) -> Column:
    """Trim spaces and tabs, then remove one enclosing pair of double quotes."""
    stripped = strip_blanks(text)
    unquoted = F.regexp_replace(stripped, r'(?s)\A"(.*)"\z', "$1")
    return F.when(text.contains('"'), unquoted).otherwise(stripped)


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def to_snake_case(name: Column) -> Column:
    """Lowercase a header name and replace spaces with underscores."""
    return F.translate(F.lower(name), " ", "_")


def release_year(title: Column) -> Column:
    """Extract the year from a title ending in ``(dddd)``; return null otherwise."""
    ends_with_year = F.substring(title, -6, 6).rlike(r"\A\([0-9]{4}\)\z")
    return F.when(ends_with_year, F.substring(title, -5, 4).try_cast("int"))


def main_genre(genres: Column) -> Column:
    """Return the first item of a ``|``-separated list verbatim, or null if it is empty."""
    return null_if_empty(F.substring_index(genres, "|", 1))
