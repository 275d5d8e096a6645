"""PII and credential entity types, with regex patterns for those that have a fixed format."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from scorecellar.llm.pii_names import END, START

# Suffixes of English street addresses.
STREET_TYPES = "Street Avenue Road Lane Boulevard St Ave Rd Blvd".split()

# Suffixes of Cyrillic and Greek family names that indicate gender.
GENDERED_ENDINGS = "ов ова ев ева ин ина ский ская ος ου ης η ας α".split()


def luhn_check_digit(digits: Column) -> Column:
    """Compute the Luhn check digit to append to a payment card number."""

    def weight_digit(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 0, doubled).otherwise(digit).try_cast("int")

    total = F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), weight_digit), F.lit(0), F.try_add
    )
    return F.pmod(-total, F.lit(10)).cast("string")


def with_card_check(number: Column) -> Column:
    """Replace the last digit of a card number with the correct Luhn check digit."""
    payload = F.left(number, F.length(number) - 1)
    return F.concat(payload, luhn_check_digit(payload))


def with_iban_check(number: Column) -> Column:
    """Recompute the check digits (third and fourth characters) of a lower-case IBAN."""

    def update_remainder(acc: Column, character: Column) -> Column:
        return F.concat(acc, F.conv(character, 36, 10)).try_cast("int") % 97

    country = F.left(number, F.lit(2))
    account = F.substr(number, F.lit(5))
    remainder = F.aggregate(
        F.split(F.concat(account, country, F.lit("00")), ""), F.lit(0), update_remainder
    )
    return F.concat(country, F.lpad((98 - remainder).cast("string"), 2, "0"), account)


@dataclass(frozen=True)
class EntityType:
    """Defines how an entity type is detected and which parts of a mention are identifying.

    ``head`` and ``tail`` match a non-identifying prefix and suffix, which are preserved. If
    ``grouped`` is set, separators are ignored when comparing values. ``with_check`` recomputes a
    value's check digits, which also cover the ``fixed`` leading characters that are left unchanged.
    """

    pattern: str | None = None
    head: str = ""
    tail: str = ""
    grouped: bool = False
    fixed: int = 0
    with_check: Callable[[Column], Column] | None = None


_HEX_GROUP_PATTERN = r"\p{XDigit}{1,4}+"
_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_STREET_TYPE_PATTERN = f" (?:{'|'.join(STREET_TYPES)})"
_PEM_BOUNDARY_TEMPLATE = "-----{} [A-Z ]{{0,20}}PRIVATE KEY-----"
_NATIONAL_PHONE_PATTERN = "|".join(
    rf"(?=0[1-9](?:[{sep}]?\d){{8,9}}(?![{sep}]?\d))\d{{2,5}}(?:[{sep}]\d{{2,8}}){{1,4}}"
    for sep in " .-"
)
_UNLISTED_NAME_TYPE = EntityType(tail=f"(?<=...)(?:{'|'.join(GENDERED_ENDINGS)})")

ENTITY_TYPES = {
    "email": EntityType(
        r"[\p{L}\p{N}_][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}\.){1,8}\p{L}{2,24}",
        tail=r"\.\p{L}+",
    ),
    "ipv4": EntityType(
        rf"(?<!\d\.)(?:{_OCTET_PATTERN}\.){{3}}{_OCTET_PATTERN}(?!\.\d)"
    ),
    "ipv6": EntityType(
        rf"(?:{_HEX_GROUP_PATTERN}:){{7}}{_HEX_GROUP_PATTERN}|\p{{XDigit}}{{4}}:(?:{_HEX_GROUP_PATTERN}:){{0,5}}(?::{_HEX_GROUP_PATTERN}){{1,6}}"
    ),
    "mac_address": EntityType(r"(?:\p{XDigit}{2}:){5}\p{XDigit}{2}"),
    "street": EntityType(
        rf"\d{{1,5}}+(?: \p{{Lu}}\p{{Ll}}++){{1,3}}{_STREET_TYPE_PATTERN}",
        tail=_STREET_TYPE_PATTERN,
    ),
    "card": EntityType(
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
        grouped=True,
        fixed=1,
        with_check=with_card_check,
    ),
    "iban": EntityType(
        r"[A-Z]{2}\d{2}(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?)",
        grouped=True,
        fixed=2,
        with_check=with_iban_check,
    ),
    "social_security": EntityType(r"\d{3}-\d{2}-\d{4}", grouped=True),
    "phone": EntityType(
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d(?:[ .()-]{0,2}\d){8,13}"
        rf"|(?=0)(?<!\d[ .-])(?:{_NATIONAL_PHONE_PATTERN})",
        head=r"\+[17]|\+\d{2,3}(?!\d)|\+\d{2}|0",
        grouped=True,
    ),
    "access_key": EntityType(
        r"A[KS]IA[A-Z\d]{16}|gh[pousr]_[A-Za-z\d]{36,}|sk-[\w-]{20,}+",
        head="A[KS]IA|gh._|sk-",
    ),
    "private_key": EntityType(
        rf"{_PEM_BOUNDARY_TEMPLATE.format('BEGIN')}[\sA-Za-z\d+/=]{{16,}}+{_PEM_BOUNDARY_TEMPLATE.format('END')}",
        head=_PEM_BOUNDARY_TEMPLATE.format("BEGIN"),
        tail=_PEM_BOUNDARY_TEMPLATE.format("END"),
    ),
    "secret": EntityType(),
    "given_name": EntityType(),
    "female_name": _UNLISTED_NAME_TYPE,
    "male_name": _UNLISTED_NAME_TYPE,
    "family_name": _UNLISTED_NAME_TYPE,
}

# Matches the value assigned to a password or token. The first lookbehind is only an optimisation:
# it avoids evaluating the more expensive second one at most positions.
_SECRET_PATTERN = (
    r"""(?<=[=:"']|[=:] )"""
    r"""(?<=(?i:password|passwd|secret|token|api[_-]?key)["']? ?(?:= ?["']?|: ?["']|: (?=\S*\d)))"""
    r"""[^\s"']{5,}[\p{L}\p{N}]"""
)
_ENTITY_ALTERNATION = "|".join(
    [
        *(
            entity_type.pattern
            for entity_type in ENTITY_TYPES.values()
            if entity_type.pattern
        ),
        _SECRET_PATTERN,
    ]
)
STRUCTURED_PII_PATTERN = f"{START}(?:{_ENTITY_ALTERNATION}){END}"

# Much cheaper to evaluate, and matches every text that STRUCTURED_PII_PATTERN matches.
STRUCTURED_PII_PREFILTER = r"[0-9:=@_A-](?:(?<!A)|[KS]IA)"


def classify_structured_mention(mention: Column) -> Column:
    """Return the ``ENTITY_TYPES`` key for a mention matched by ``STRUCTURED_PII_PATTERN``."""
    patterns = {
        name: entity_type.pattern
        for name, entity_type in ENTITY_TYPES.items()
        if entity_type.pattern
    }
    return F.coalesce(
        *(
            F.when(mention.rlike(f"^(?:{pattern})$"), name)
            for name, pattern in patterns.items()
        ),
        F.lit("secret"),
    )
