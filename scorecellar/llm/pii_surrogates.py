"""Replace PII with realistic surrogate values using only Spark SQL.

An entity is identified by the HMAC of its normalised value, so all its mentions get the same
surrogate, regardless of document, case or separators. The surrogate is derived from that HMAC and
preserves the entity's shape: digits for digits, letters of the same script, valid check digits,
and given names of the same gender. A surrogate that collides with another entity's surrogate, or
with any real value in the corpus, is regenerated.

Only HMACs and shapes are written to the shared folder, never the raw values. The key appears in
query plans, so protect event logs as you would the key itself.
"""

import hashlib
import hmac
from collections.abc import Callable
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorecellar.llm.pii_entities import ENTITY_TYPES, EntityType
from scorecellar.llm.pii_mentions import find_mentions, may_have_mentions
from scorecellar.llm.pii_names import ALL_GIVEN_NAMES, GIVEN_NAMES
from scorecellar.llm.rows import pack_rows, row_key, unpack_rows
from scorecellar.operators.lookup import Lookup
from scorecellar.runtime import pin, pin_with_metrics, union_all

# A shape has an upper-case placeholder for each character to generate. Each entry holds the regex
# class it replaces and the alphabets for even and odd positions, so that letters form syllables.
PLACEHOLDERS = {
    "D": (r"\p{N}", "0123456789", "0123456789"),
    "C": (r"\p{IsCyrillic}", "бвгдзклмнпрст", "аеиоу"),
    "G": (r"\p{IsGreek}", "βγδζκλμνπρτ", "αειου"),
    "A": (r"\p{IsArabic}", "بتجدرسفكلمن", "اوي"),
    "B": (r"\p{IsHebrew}", "בגדזלסקרשת", "אוי"),
    "Z": (
        r"\p{IsHan}",
        "袁董潘蒋蔡魏苏吕丁沈姚卢姜崔钟谭陆汪范廖贾夏韦邹孟熊秦邱",
        "文明华平宁晨宇安",
    ),
    "L": (r"\p{L}", "bcdfghjklmnprstvz", "aeiou"),
    "F": (None, "婉淑雅慧秀玉美晓", "婷娟妍玲莉萍霞梅"),
    "M": (None, "俊浩志建国永德振", "鹏刚峰斌辉军龙凯"),
    "N": (None, "123456789", "123456789"),
    "H": (None, "0123456789abcdef", "0123456789abcdef"),
}

# Suffixes for generated given names, keyed by entity type and script placeholder.
NAME_ENDINGS = {
    "female_name": {"L": "ia", "C": "ия", "G": "ια"},
    "male_name": {"L": "on", "C": "ан", "G": "ος"},
}

# Extend an entity's shape by one character after this many attempts without an unused value.
ATTEMPTS_PER_LENGTH = 16

_ALPHANUMERIC_PATTERN = r"[\p{L}\p{N}]"


def replace_pii(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace the PII in ``text``, and add ``n_replaced`` and the ``kinds`` replaced.

    Detects e-mail, IP, MAC and street addresses; phone, card, bank account and social security
    numbers; access and private keys; password assignments; and the names described in
    :func:`find_mentions`. A given name's gender is inferred from a list or from its title. Numbers
    with invalid check digits and all other text are left unchanged, and nulls are preserved.
    Duplicate rows, rows without an id and very long texts are handled like any other. The result
    is deterministic for a given corpus and ``key``.

    Texts are shuffled only if the replacements are too large to broadcast, and then only those
    that pass the mention prefilter.
    """
    mentions_df = pin(
        _normalize_mentions(find_mentions(docs, partial(keyed_digest, key=key)), key)
    )
    mentions_df = mentions_df.where("valid")
    # Prefer a gendered kind if any mention of the name has one.
    canonical_form = F.min(
        F.struct(F.col("kind") == "family_name", "kind", "shape")
    ).alias("form")
    entities_df = (
        mentions_df.groupBy("entity")
        .agg(canonical_form)
        .select("entity", "form.kind", "form.shape")
    )
    surrogates = Lookup.of(_assign_surrogates(entities_df, key), "entity")

    span = F.struct("start", "end", _format_surrogate(F.col("surrogate")).alias("text"))
    spans = F.sort_array(F.collect_list(span))
    kinds = F.sort_array(F.collect_set("kind"))
    mentions_by_row = surrogates.join(mentions_df).groupBy("row_key")
    replacements = Lookup.of(
        mentions_by_row.agg(spans.alias("spans"), kinds.alias("kinds")), "row_key"
    )
    packed_df = pack_rows(docs, row_key=row_key())
    if replacements.is_small:
        joined_df = replacements.join(packed_df)
    else:
        may_have_pii = may_have_mentions(F.col("row.text"))
        joined_df = replacements.join(packed_df.where(may_have_pii), keys=packed_df)
        joined_df = joined_df.unionByName(
            packed_df.where(~may_have_pii), allowMissingColumns=True
        )
    replaced_text = F.when(
        F.isnotnull("spans"), _replace_spans(F.col("row.text"), F.col("spans"))
    )
    return unpack_rows(
        joined_df,
        text=replaced_text.otherwise(F.col("row.text")),
        n_replaced=F.coalesce(F.array_size("spans"), F.lit(0)),
        kinds=F.coalesce("kinds", F.array().cast("array<string>")),
    )


def keyed_digest(value: Column, key: bytes) -> Column:
    """Compute the HMAC-SHA-256 of a string column."""
    padded_key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(
        64, b"\0"
    )
    digest = value.cast("binary")
    for pad in (0x36, 0x5C):
        digest = F.unhex(
            F.sha2(
                F.concat(F.lit(bytes(byte ^ pad for byte in padded_key)), digest), 256
            )
        )
    return digest


def _select_by_entity_type(
    selector: Callable[[EntityType], Column | str | int | None],
) -> Column:
    """Return the result of ``selector`` for the entity type named in the row's ``kind``."""
    values_by_type = {
        name: selector(entity_type) for name, entity_type in ENTITY_TYPES.items()
    }
    return F.coalesce(
        *(
            F.when(F.col("kind") == name, value)
            for name, value in values_by_type.items()
        )
    )


def _with_check_digits(value: Column) -> Column:
    return F.coalesce(
        _select_by_entity_type(
            lambda entity_type: entity_type.with_check and entity_type.with_check(value)
        ),
        value,
    )


def _interleave(gaps: Column, replacements: Column) -> Column:
    return F.array_join(
        F.zip_with(gaps, replacements, lambda a, b: F.concat_ws("", a, b)), ""
    )


def _replace_spans(text: Column, spans: Column) -> Column:
    """Replace each byte range in the sorted ``spans`` with that span's ``text`` field."""

    def extract_gaps(text_bytes: Column) -> Column:
        starts = F.array_prepend(spans.end, 0)
        ends = F.array_append(spans.start, F.length(text_bytes))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substr(text_bytes, start + 1, end - start).cast(
                "string"
            ),
        )

    # Bind the bytes to a lambda argument to compute them once; a column would be copied for each gap.
    return _interleave(
        F.transform(F.array(F.make_valid_utf8(text).cast("binary")), extract_gaps)[0],
        spans.text,
    )


def _normalize_mentions(mentions_df: DataFrame, key: bytes) -> DataFrame:
    """Reduce each mention to its ``entity`` digest, ``shape`` and the formatting for its surrogate."""
    parts_pattern = _select_by_entity_type(
        lambda entity_type: f"(?s)^((?:{entity_type.head})?)(.+?)((?:{entity_type.tail})?)$"
    )
    head, body, tail = (
        F.regexp_extract_all("mention", parts_pattern, group)[0] for group in (1, 2, 3)
    )
    separator_pattern = _select_by_entity_type(
        lambda entity_type: r"[^\p{L}\p{N}]" if entity_type.grouped else "^"
    )
    non_upper_masked = F.regexp_replace("body", r"[\p{L}\p{N}&&\P{Lu}]", "a")
    value = F.col("value")
    return (
        mentions_df.withColumns({"head": head, "body": body, "tail": tail})
        .withColumn(
            "value", F.lower(F.regexp_replace("body", separator_pattern, F.lit("")))
        )
        .select(
            "row_key",
            "start",
            "end",
            "kind",
            "head",
            "tail",
            F.regexp_replace(non_upper_masked, r"\p{Lu}", "A").alias("layout"),
            (_with_check_digits(value) == value).alias("valid"),
            keyed_digest(value, key).alias("entity"),
            _to_placeholder_shape(value, key).alias("shape"),
        )
    )


def _to_placeholder_shape(value: Column, key: bytes) -> Column:
    """Replace the identifying characters of a value with placeholders."""
    prefix_length = _select_by_entity_type(lambda entity_type: entity_type.fixed)

    def to_placeholder(character: Column, index: Column) -> Column:
        char_classes = {
            name: pattern for name, (pattern, *_) in PLACEHOLDERS.items() if pattern
        }
        cases = (
            F.when(character.rlike(pattern), name)
            for name, pattern in char_classes.items()
        )
        return F.coalesce(F.when(index < prefix_length, character), *cases, character)

    octet_shapes = F.lit(["N", "ND", "1DD"])
    octets = F.transform(
        F.split(value, r"\."), lambda octet: octet_shapes[F.length(octet) - 1]
    )
    kind = F.col("kind")
    is_hex = value.rlike("^[0-9a-f:]+$") & value.rlike("[a-f:]")
    default_shape = F.array_join(F.transform(F.split(value, ""), to_placeholder), "")
    return (
        F.when(kind == "given_name", _build_given_name_mapping(key)[value])
        .when(kind == "ipv4", F.array_join(octets, "."))
        .when(
            kind.isin("ipv6", "secret") & is_hex, F.regexp_replace(value, "[^:]", "H")
        )
        .when(kind == "mac_address", F.regexp_replace(value, "[^:]", "H"))
        .when(kind == "street", F.regexp_replace(default_shape, "^D", "N"))
        .when(
            (kind == "female_name") & default_shape.startswith("Z"),
            F.translate(default_shape, "Z", "F"),
        )
        .when(
            (kind == "male_name") & default_shape.startswith("Z"),
            F.translate(default_shape, "Z", "M"),
        )
        .when(
            kind.isin(*NAME_ENDINGS) & (F.col("tail") == ""),
            _with_name_ending(default_shape),
        )
        .otherwise(default_shape)
    )


def _with_name_ending(shape: Column) -> Column:
    """Apply the gendered suffix for the row's ``kind`` to a name shape of three or more letters."""
    endings = ",".join(
        f"{kind}{script * 3}:{ending}"
        for kind, endings_by_script in NAME_ENDINGS.items()
        for script, ending in endings_by_script.items()
    )
    ending = F.str_to_map(F.lit(endings))[F.concat("kind", F.right(shape, F.lit(3)))]
    return F.coalesce(F.regexp_replace(shape, F.lit("..$"), ending), shape)


def _build_given_name_mapping(key: bytes) -> Column:
    """Map each given name to the next in a keyed cyclic shuffle of its list, so that none collide."""
    pairs = []
    for names in GIVEN_NAMES.values():
        shuffled = sorted(
            names.lower().split(), key=lambda n: hmac.digest(key, n.encode(), "sha256")
        )
        pairs += zip(shuffled, shuffled[1:] + shuffled[:1])
    return F.str_to_map(
        F.lit(",".join(f"{name}:{surrogate}" for name, surrogate in pairs))
    )


def _generate_candidate() -> Column:
    """Generate the candidate for the row's ``entity`` and ``attempt`` by filling in its ``shape``."""
    alphabets = F.create_map(
        *(
            F.lit(x)
            for name, (_, *alphabet_pair) in PLACEHOLDERS.items()
            for x in (name, alphabet_pair)
        )
    )

    def fill_placeholder(character: Column, index: Column) -> Column:
        alphabet = alphabets[character][index % 2]
        alphabet_index = F.pmod(
            F.xxhash64("entity", "attempt", index), F.length(alphabet)
        ).cast("int")
        return F.coalesce(F.substr(alphabet, alphabet_index + 1, F.lit(1)), character)

    repeated_placeholder = F.repeat(
        F.lit("$0"), (F.col("attempt") / ATTEMPTS_PER_LENGTH).cast("int") + 1
    )
    extended_shape = F.regexp_replace(
        "shape", F.lit("[A-Z](?=[^A-Z]*+$)"), repeated_placeholder
    )
    return F.array_join(F.transform(F.split(extended_shape, ""), fill_placeholder), "")


def _assign_surrogates(entities_df: DataFrame, key: bytes) -> DataFrame:
    """Assign a unique ``surrogate`` to each ``entity``. Only given names may equal a real value."""
    entities_df = pin(entities_df)
    is_given = F.col("kind") == "given_name"
    assigned_dfs = [
        entities_df.where(is_given).select("entity", F.col("shape").alias("surrogate"))
    ]
    given_name = F.explode(
        F.split(F.lit(" ".join(ALL_GIVEN_NAMES).lower()), " ")
    ).alias("name")
    given_names_df = entities_df.sparkSession.range(1).select(given_name)
    reserved_df = given_names_df.select(keyed_digest(F.col("name"), key))
    used_digests_df = entities_df.select(F.col("entity").alias("digest")).union(
        reserved_df
    )
    pending_df = entities_df.where(~is_given)

    # First attempts rarely collide, so the first round generates only one candidate per entity.
    for round_number in count():
        attempts = F.sequence(*map(F.lit, _attempt_range(round_number)))
        candidates_df = (
            pending_df.withColumn("attempt", F.explode(attempts))
            .withColumn("drawn", _generate_candidate())
            .select(
                "entity",
                "attempt",
                _with_check_digits(F.col("drawn")).alias("surrogate"),
            )
        )
        accepted_df = (
            pin(candidates_df)
            .withColumn("digest", keyed_digest(F.col("surrogate"), key))
            .groupBy("digest", "surrogate")
            .agg(F.min(F.struct("attempt", "entity")).alias("claim"))
            .join(used_digests_df, "digest", "left_anti")
            .groupBy("claim.entity")
            .agg(F.min(F.struct("claim.attempt", "surrogate", "digest")).alias("won"))
        )
        round_df, metrics = pin_with_metrics(
            pending_df.join(accepted_df, "entity", "left"),
            waiting=F.count_if(F.isnull("won")),
        )
        resolved_df = round_df.where(F.isnotnull("won"))
        assigned_dfs.append(resolved_df.select("entity", "won.surrogate"))
        if not metrics["waiting"]:
            return union_all(assigned_dfs)
        used_digests_df = used_digests_df.union(resolved_df.select("won.digest"))
        pending_df = round_df.where(F.isnull("won")).drop("won")


def _attempt_range(round_number: int) -> tuple[int, int]:
    """Return the first and last attempt numbers of a round, inclusive."""
    return max(round_number - 1, 0) * ATTEMPTS_PER_LENGTH, max(
        round_number * ATTEMPTS_PER_LENGTH - 1, 0
    )


def _format_surrogate(surrogate: Column) -> Column:
    """Format the surrogate with the capitalisation and separators of the mention's ``layout``."""
    characters = F.regexp_extract_all(surrogate, F.lit(_ALPHANUMERIC_PATTERN), 0)
    case_flags = F.regexp_extract_all("layout", F.lit("[Aa]"), 0)
    cased_characters = F.zip_with(
        characters,
        case_flags,
        lambda c, flag: F.when(flag == "A", F.upper(c)).otherwise(c),
    )
    return F.concat(
        "head", _interleave(F.split("layout", "[Aa]"), cased_characters), "tail"
    )
