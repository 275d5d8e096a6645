"""Detect PII mentions as byte spans using only Spark SQL.

A single regex pass splits each text into tokens: structured values and candidate name words. Each
word is joined to its corpus usage statistics, and window functions over a text's tokens determine
which words form names. The cost is therefore linear in text length, regardless of the name count.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorecellar.llm import pii_names as names
from scorecellar.llm.pii_entities import (
    STRUCTURED_PII_PREFILTER,
    STRUCTURED_PII_PATTERN,
    classify_structured_mention,
)
from scorecellar.llm.rows import row_key

MAX_NAME_WORDS = 4

# In bytes; large enough for three initials and a particle.
_MAX_NAME_SEPARATOR_LENGTH = 32


def may_have_mentions(text: Column) -> Column:
    """Return a prefilter that is true for any text with a :func:`find_mentions` match, false for null."""
    has_structured_pii = text.rlike(STRUCTURED_PII_PREFILTER) & text.rlike(
        STRUCTURED_PII_PATTERN
    )
    return F.coalesce(
        has_structured_pii | text.rlike(names.NAME_PREFILTER), F.lit(False)
    )


def find_mentions(docs: DataFrame, hash_fn: Callable[[Column], Column]) -> DataFrame:
    """Return each ``mention`` in each distinct row, with ``row_key``, ``kind``, ``start`` and ``end``.

    A name starts after a title, at a known given name followed by another word, or at any word
    followed by a known family name. It cannot start with or include ordinary words, except for the
    two words after a title. Once a name is found, other capitalised occurrences of its words in the
    same text are also mentions, unless they are ordinary. So is every listed given name in that
    text: if left unchanged, it could be confused with the person who receives it as a surrogate.
    """
    doc_window = Window.partitionBy("row_key")
    ordered_window = doc_window.orderBy("place")

    def lag_flag(col_name: str) -> Column:
        return F.lag(col_name, 1, False).over(ordered_window)

    def lead_flag(col_name: str) -> Column:
        return F.lead(col_name, 1, False).over(ordered_window)

    word = F.col("word")
    is_name = F.col("is_name")
    has_title = F.col("titled")
    is_ordinary, is_given, is_family, is_listed = map(
        F.col, ("ordinary", "given", "family", "listed")
    )
    tokens_df = _extract_candidate_tokens(docs).withColumn(
        "word", F.when(~F.col("structured"), F.lower("mention"))
    )
    # Structured values have no name statistics; use the row key as their join key to avoid skew.
    tokens_df = tokens_df.withColumn("concealed", hash_fn(F.coalesce(word, "row_key")))
    enriched_df = names.compute_name_statistics(docs, hash_fn).join(tokens_df)
    # Arabic has no letter case, so treat its words as ordinary unless they look like family names.
    is_ordinary_arabic = word.rlike(r"^(?!ال.+ي$)\p{IsArabic}") & ~is_listed
    is_common_word = (
        names.is_in_word_list(word, names.AMBIGUOUS_NAME_WORDS + names.NAME_STOPWORDS)
        | is_ordinary_arabic
    )
    end_offset = F.sum(F.col("skipped") + F.octet_length("mention")).over(
        ordered_window
    )
    tagged_df = (
        enriched_df.drop("concealed", "capitalised")
        .withColumn("listed", names.is_in_word_list(word, names.ALL_GIVEN_NAMES))
        .withColumns(
            {"ordinary": is_ordinary | is_common_word, "given": is_given | is_listed}
        )
        .fillna(False)
        .withColumn("end", end_offset)
    )

    forms_name_pair = lead_flag("family") & (is_given | ~lead_flag("ordinary"))
    forms_name_pair |= is_given & ~lead_flag("ordinary")
    starts_name = (
        has_title
        | word.rlike(r"^\p{IsHan}")
        | (~is_ordinary & lead_flag("linked") & forms_name_pair)
    )
    tagged_df = tagged_df.withColumn("is_name", starts_name & ~F.col("structured"))
    has_name_context = (
        lag_flag("titled") & (word != F.col("mention")) | lag_flag("given") & is_family
    )
    continues_name = (
        F.col("linked") & lag_flag("is_name") & (~is_ordinary | has_name_context)
    )
    for _ in range(MAX_NAME_WORDS - 1):
        tagged_df = tagged_df.withColumn("is_name", is_name | continues_name)

    word_window = Window.partitionBy("row_key", "word")
    is_inferred_name = F.max(is_name).over(word_window) | (
        is_listed & F.max(is_name).over(doc_window)
    )
    is_first_name = lead_flag("linked") & lead_flag("is_name") | word.rlike(
        r"^\p{IsHan}"
    )
    gendered_kind = F.min("first_name_kind").over(word_window)
    name_kind = F.when(is_listed, "given_name").otherwise(
        F.coalesce(gendered_kind, F.lit("family_name"))
    )
    return (
        tagged_df.withColumn("first_name_kind", F.when(is_first_name, F.col("gender")))
        .withColumns(
            {"is_name": is_name | (is_inferred_name & ~is_ordinary), "kind": name_kind}
        )
        .where(is_name | F.col("structured"))
        .select(
            "row_key",
            (F.col("end") - F.octet_length("mention")).cast("int").alias("start"),
            F.col("end").cast("int"),
            "mention",
            F.when(F.col("structured"), classify_structured_mention(F.col("mention")))
            .otherwise(F.col("kind"))
            .alias("kind"),
        )
    )


def _extract_candidate_tokens(docs: DataFrame) -> DataFrame:
    """Return each candidate ``mention`` with its index (``place``) and preceding ``skipped`` byte count.

    The skipped text determines whether the token is ``linked`` to the previous one or follows a
    title (``titled``), and the ``gender`` that the title implies.
    """
    text = F.replace(F.make_valid_utf8("text"), F.lit("\0"), F.lit("\1"))
    name_pattern = f"{names.START}({names.SALUTATION_PATTERN})?({names.NAME_WORD_PATTERN})|({names.HAN_NAME_WORD_PATTERN})"
    replace_args = (
        f"({STRUCTURED_PII_PATTERN})|{names.NAME_START_LOOKAHEAD}(?:{name_pattern})",
        "\0$1\0$2\0$3$4\0",
    )
    delimited = F.when(
        F.col("text").rlike(names.NAME_PREFILTER), F.regexp_replace(text, *replace_args)
    )
    delimited_values = F.regexp_replace(text, STRUCTURED_PII_PATTERN, "\0$0\0\0\0")
    delimited = delimited.when(
        F.col("text").rlike(STRUCTURED_PII_PREFILTER), delimited_values
    )

    def build_token(_: Column, index: Column) -> Column:
        gap, value, salutation, word, next_gap = (
            F.col("pieces")[4 * index + n] for n in range(5)
        )
        is_name_candidate = (word != "") & ~names.is_in_word_list(
            F.lower(word), names.NAME_STOPWORDS
        )
        is_name_separator = (
            F.octet_length(gap) < _MAX_NAME_SEPARATOR_LENGTH
        ) & gap.rlike(rf"^{names.NAME_SEPARATOR_PATTERN}\z")

        def matches_title(prefix_titles: list[str], suffix_titles: list[str]) -> Column:
            has_prefix = (salutation != "") & salutation.rlike(
                rf"{names.START}{names.regex_alternation(prefix_titles)}[. ]"
            )
            return has_prefix | (gap == "") & (index > 0) & F.left(
                next_gap, F.lit(2)
            ).isin(suffix_titles)

        gender = F.when(
            matches_title(names.FEMALE_TITLES, names.HAN_FEMALE_TITLES), "female_name"
        )
        gender = gender.when(
            matches_title(names.MALE_TITLES, names.HAN_MALE_TITLES), "male_name"
        )
        return F.struct(
            index.alias("place"),
            (F.octet_length(gap) + F.octet_length(salutation)).alias("skipped"),
            F.concat(value, word).alias("mention"),
            (value != "").alias("structured"),
            ((salutation == "") & is_name_separator & is_name_candidate).alias(
                "linked"
            ),
            ((salutation != "") & is_name_candidate).alias("titled"),
            gender.alias("gender"),
        )

    tokens = F.transform(
        F.array_repeat(F.lit(0), F.shiftright(F.size("pieces"), 2)), build_token
    )
    split_df = docs.select(
        row_key().alias("row_key"), F.split(delimited, "\0").alias("pieces")
    )
    return split_df.select("row_key", F.inline(tokens)).distinct()
