"""PII entity types, with their detection patterns, normalization, surrogate generation and formatting."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    format_string,
    least,
    left,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    repeat,
    split,
    struct,
    substr,
    transform,
    when,
)

from wheelsdown.llm.pii import spelling
from wheelsdown.llm.pii.names import GENDERED_ENDING

# Caseless scripts put no spaces around numbers and addresses, so their letters count as a boundary.
ALPHANUMERIC_CHARS = r"\p{LC}0-9"
OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
HEXTET_PATTERN = "[0-9A-Fa-f]{1,4}+"


@dataclass(frozen=True)
class EntityPattern:
    """Regular expressions for one entity format: a preserved prefix (``lead``) and the part to replace (``body``)."""

    lead: str
    body: str


@dataclass(frozen=True)
class EntityType:
    """A PII entity type. All mentions of an entity normalize to one value, and surrogates use that normalized form."""

    name: str
    forms: Sequence[EntityPattern]
    value_of: Callable[[Column], Column]
    invent: Callable[[Column, Column, Column], Column]
    """Generates a candidate surrogate from the normalized value, a secret seed and the attempt number."""
    respell: Callable[[Column, Column], Column]
    """Takes a mention's body and the surrogate, and formats the surrogate to match the mention."""
    is_valid: Callable[[Column], Column] = lambda value: lit(True)


def _generate_surrogate_email(address: Column, seed: Column, attempt: Column) -> Column:
    tld_pattern = r"\.[^.]+$"
    scrambled = spelling.scramble(
        _pad_for_attempt(regexp_replace(address, tld_pattern, ""), attempt), seed
    )
    return concat(scrambled, regexp_extract(address, tld_pattern, 0))


def _generate_secret(secret: Column, seed: Column, attempt: Column) -> Column:
    scrambled_hex = spelling.scramble(secret, seed, spelling.HEX_DIGITS)
    return when(secret.rlike("^[0-9A-Fa-f-]+$"), scrambled_hex).otherwise(
        spelling.scramble(secret, seed)
    )


def _random_digits(value: Column, start: int, seed: Column) -> Column:
    return spelling.scramble(substr(value, lit(start)), seed, spelling.DIGITS)


def _generate_phone(number: Column, seed: Column, attempt: Column) -> Column:
    """Generate a phone number starting with 2-9, since area codes never start with 0 or 1."""
    return concat(
        (spelling.seeded_index(seed, -1, 8) + 2).cast("string"),
        _random_digits(number, 2, seed),
    )


def _generate_ssn(number: Column, seed: Column, attempt: Column) -> Column:
    area, group, serial = (
        spelling.seeded_index(seed, i, max_value) + 1
        for i, max_value in enumerate([665, 99, 9999])
    )
    return format_string("%03d%02d%04d", area, group, serial)


def _generate_card_number(number: Column, seed: Column, attempt: Column) -> Column:
    """Generate a Luhn-valid card number, preserving the first digit, which identifies the card network."""
    payload = concat(left(number, lit(1)), _random_digits(number, 3, seed))
    check_digit = (10 - spelling.luhn_remainder(concat(payload, lit("0")))) % 10
    return concat(payload, check_digit.cast("string"))


def _generate_iban(iban: Column, seed: Column, attempt: Column) -> Column:
    country = left(iban, lit(2))
    account = spelling.scramble(substr(iban, lit(5)), seed)
    check_digits = 98 - spelling.iban_remainder(concat(country, lit("00"), account))
    return format_string("%s%02d%s", country, check_digits, account)


def _generate_ipv4(address: Column, seed: Column, attempt: Column) -> Column:
    """Generate an IPv4 address with the same octet widths, or any widths after eight attempts in case those run out."""

    def generate_octet(octet: Column, position: Column) -> Column:
        width = when(attempt < 8, least(length(octet), lit(3))).otherwise(0)
        min_value = lit([1, 1, 10, 100])[width]
        n_choices = lit([254, 9, 90, 155])[width]
        return (min_value + spelling.seeded_index(seed, position, n_choices)).cast(
            "string"
        )

    return array_join(transform(split(address, r"\."), generate_octet), ".")


def _generate_ipv6(address: Column, seed: Column, attempt: Column) -> Column:
    return spelling.scramble(address, seed, spelling.HEX_DIGITS)


def _generate_name(name: Column, seed: Column, attempt: Column) -> Column:
    stem = _pad_for_attempt(regexp_replace(name, GENDERED_ENDING, ""), attempt)
    return concat(
        spelling.scramble(stem, seed), regexp_extract(name, GENDERED_ENDING, 0)
    )


def _pad_for_attempt(value: Column, attempt: Column) -> Column:
    """Prepend one copy of the first character per eight attempts, since short values can run out of surrogates."""
    return concat(repeat(left(value, lit(1)), (attempt / 8).cast("int")), value)


def _identity(*columns: Column) -> Column:
    return columns[-1]


EMAIL_LOCAL_PART = f"[{ALPHANUMERIC_CHARS}][{ALPHANUMERIC_CHARS}._%+-]{{0,63}}+"
EMAIL_DOMAIN = rf"(?:[{ALPHANUMERIC_CHARS}-]{{1,63}}\.){{1,8}}\p{{LC}}{{2,24}}"
SECRET_LABEL = r"""(?i:token|secret|passw(?:or)?d|(?:api|access|secret)[_-]?key)["']?\s{0,3}[=:]\s{0,3}["']?"""
COUNTRY_CODE = r"\+(?:[17]|[2-9]\d\d(?=[ .(-])|[2-9]\d)[ .-]?"

# If two patterns match at the same position, the first one listed takes precedence.
PATTERN_ENTITY_TYPES = (
    EntityType(
        "email",
        [EntityPattern("", f"{EMAIL_LOCAL_PART}@{EMAIL_DOMAIN}")],
        lower,
        _generate_surrogate_email,
        spelling.in_case_of,
    ),
    EntityType(
        "secret",
        [
            EntityPattern(SECRET_LABEL, r"(?=[A-Za-z_+/-]{0,64}+\d)[\w+/-]{12,}+"),
            EntityPattern("AKIA|gh[pousr]_|sk-|xox[bp]-", r"[\w-]{16,}+"),
        ],
        _identity,
        _generate_secret,
        _identity,
    ),
    EntityType(
        "ipv4",
        [
            EntityPattern(
                "", rf"(?=\d)(?<!\d\.)(?:{OCTET_PATTERN}\.){{3}}{OCTET_PATTERN}(?!\.\d)"
            )
        ],
        _identity,
        _generate_ipv4,
        _identity,
    ),
    EntityType(
        "ipv6",
        [
            EntityPattern(
                "",
                f"(?:{HEXTET_PATTERN}:){{2}}(?:(?:{HEXTET_PATTERN}:){{5}}{HEXTET_PATTERN}|(?:{HEXTET_PATTERN}:){{0,4}}(?::{HEXTET_PATTERN}){{1,5}})",
            )
        ],
        lower,
        _generate_ipv6,
        spelling.in_case_of,
    ),
    EntityType(
        "phone",
        [
            EntityPattern(
                r"\+1[ .-]?|1[ .-]|", r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
            ),
            EntityPattern(COUNTRY_CODE, r"(?:\(\d{1,4}\) ?)?\d(?:[ -]?\d){6,11}"),
        ],
        spelling.compact,
        _generate_phone,
        spelling.in_layout_of,
    ),
    EntityType(
        "ssn",
        [EntityPattern("", r"(?!000|666)[0-8]\d\d-(?!00)\d\d-(?!0000)\d{4}")],
        spelling.compact,
        _generate_ssn,
        spelling.in_layout_of,
    ),
    EntityType(
        "card",
        [
            # Travel, fuel and national cards use leading digits outside the bank range (2-6). Accept those only at the
            # usual 16 digits; at other lengths, such numbers are more often timestamps or ISBNs.
            EntityPattern(
                "", r"(?=\d)(?<!\d\.)(?!0000[ -]?0000)\d{4}(?:\d{12}|(?:[ -]\d{4}){3})"
            ),
            EntityPattern(
                "", r"(?=[2-6])(?<!\d\.)\d{4}(?:\d{9,15}|[ -]\d{6}[ -]\d{5})"
            ),
        ],
        spelling.compact,
        _generate_card_number,
        spelling.in_layout_of,
        lambda number: spelling.luhn_remainder(number) == 0,
    ),
    EntityType(
        "iban",
        [
            EntityPattern(
                "",
                r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){3}(?: ?\d[A-Z0-9]{3}){0,4}(?: ?\d[A-Z0-9]{0,2})?",
            )
        ],
        spelling.compact,
        _generate_iban,
        spelling.in_layout_of,
        lambda iban: spelling.iban_remainder(iban) == 1,
    ),
)
# A single word of a person's name. These words are detected per document rather than by a fixed pattern.
NAME_ENTITY_TYPE = EntityType("name", [], lower, _generate_name, spelling.in_case_of)
ENTITY_TYPES = (*PATTERN_ENTITY_TYPES, NAME_ENTITY_TYPE)


def dispatch_by_entity_type(build_expr: Callable[[EntityType], Column]) -> Column:
    """Return the expression that ``build_expr`` builds for the entity type named in each row's ``kind`` column."""
    return coalesce(
        *(
            when(col("kind") == entity_type.name, build_expr(entity_type))
            for entity_type in ENTITY_TYPES
        )
    )


def build_entity_pattern() -> str:
    """Build a regex alternation that matches all entity types except names."""
    return "|".join(
        f"(?:{form.lead}){form.body}"
        for entity_type in PATTERN_ENTITY_TYPES
        for form in entity_type.forms
    )


def classify_mention(mention: Column) -> Column:
    """Return a struct with the mention's entity type (``kind``) and preserved prefix (``lead``)."""

    def build_result(entity_type: EntityType, prefix: Column) -> Column:
        return struct(lit(entity_type.name).alias("kind"), prefix.alias("lead"))

    patterns = [
        (entity_type, f"^({form.lead}){form.body}$")
        for entity_type in PATTERN_ENTITY_TYPES
        for form in entity_type.forms
    ]
    cases = [
        when(
            mention.rlike(pattern),
            build_result(entity_type, regexp_extract(mention, pattern, 1)),
        )
        for entity_type, pattern in patterns
    ]
    return coalesce(*cases, build_result(NAME_ENTITY_TYPE, lit("")))
