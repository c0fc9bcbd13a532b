"""Strict parsers for the CSV lines, numbers and dates in the exports. Malformed values become null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    from_csv,
    lit,
    regexp_count,
    regexp_replace,
    substring_index,
    when,
)

DECIMAL_PATTERN = r"\A *([+-]?\d+(?:\.\d+)?) *\z"
INTEGER_PATTERN = r"\A *([+-]?\d+)(?:\.0+)? *\z"

YEAR_PATTERN = r"((?!0000)\d{4})"
US_DATE_PATTERN = rf"(\d\d?)/(\d\d?)/{YEAR_PATTERN}"
ISO_DATE_PATTERN = rf"{YEAR_PATTERN}-(\d\d)-(\d\d)"


def parse_number(text: Column, data_type: str) -> Column:
    """Parse an optional sign, digits and an optional fraction. Integer types require a whole number within range.

    A plain cast would also accept ``1e3``, ``NaN`` and ``.5``, and would reject ``1.00`` as an integer.
    """
    pattern = DECIMAL_PATTERN if data_type == "double" else INTEGER_PATTERN
    digits = text if data_type == "double" else substring_index(text, ".", 1)
    return when(text.rlike(pattern), digits.try_cast(data_type))


def parse_date(text: Column) -> Column:
    """Parse ``M/D/YYYY`` or ``YYYY-MM-DD``, ignoring anything after a following space (usually a time of day)."""
    # The capture groups of the non-matching format are empty; any other input is reduced to "--" and casts to null.
    pattern = rf"(?s)\A(?: *(?:{US_DATE_PATTERN}|{ISO_DATE_PATTERN})(?: .*)?|.*)\z"
    return regexp_replace(text, pattern, "$3$4-$1$5-$2$6").try_cast("date")


def count_csv_fields(line: Column) -> Column:
    """Count the fields in a CSV line, ignoring commas inside quotes."""
    return regexp_count(regexp_replace(line, '"[^"]*"', ""), lit(",")) + 1


def split_csv_line(line: Column, n_fields: int) -> Column:
    """Parse the first ``n_fields`` CSV fields into a struct of unquoted strings. Empty and missing fields are null."""
    return from_csv(
        line, ", ".join(f"field_{i} string" for i in range(n_fields)), {"escape": '"'}
    )
