"""Column expressions that randomize a value while preserving its script, case and format."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    conv,
    flatten,
    left,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    substr,
    substring,
    transform,
    translate,
    upper,
    when,
    xxhash64,
    zip_with,
)

# (pattern, alphabet) pairs: each character is replaced with one from the alphabet of the first pattern it matches.
DIGITS = (("[0-9]", "0123456789"),)
HEX_DIGITS = (*DIGITS, ("[a-f]", "abcdef"))
LETTERS_AND_DIGITS = (
    ("[aeiou]", "aeiou"),
    ("[à-åè-ïò-öù-ü]", "áäéèíóöúü"),
    ("[аеёиоуыэюя]", "аеиоуя"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрстфхчш"),
    ("[άέήίόύώ]", "άέήίόύώ"),
    ("[αεηιουω]", "αεηιουω"),
    (r"\p{IsGreek}", "βγδζθκλμνπρτφχ"),
    ("[աեէըիոօ]", "աեըիոօ"),
    (r"\p{IsArmenian}", "բգդզթլկհմնպսվտր"),
    ("[აეიოუ]", "აეიოუ"),
    (r"\p{IsGeorgian}", "ბგდვზთკლმნპრსტ"),
    ("[ךםןףץ]", "ךםןףץ"),
    (r"[\p{IsHebrew}&&\p{L}]", "אבגדהזחטכלמנסעפצקרשת"),
    ("[اوي]", "اوي"),
    (r"[\p{IsArabic}&&\p{L}]", "بتجحدرزسشصطعفقكلمنه"),
    ("[अ-औ]", "अआइईउएओ"),
    (r"[\p{IsDevanagari}&&\p{L}]", "कगचजतदनपबमयरलवशसह"),
    (r"\p{L}", "bcdfghjklmnprstvwz"),
    (r"\p{N}", "0123456789"),
)


def seeded_index(
    seed: Column, position: Column | int, n_choices: Column | int
) -> Column:
    """Return a pseudorandom index from 0 to ``n_choices - 1``, determined only by the seed and position."""
    return pmod(xxhash64(seed, lit(position)), lit(n_choices)).cast("int")


def split_chars(value: Column) -> Column:
    """Split a string into an array of code points."""
    return regexp_extract_all(value, lit("(?s)."), 0)


def scramble(
    value: Column,
    seed: Column,
    alphabets: Sequence[tuple[str, str]] = LETTERS_AND_DIGITS,
) -> Column:
    """Replace each character with a random one from its alphabet, preserving case. Unmatched characters are kept."""

    def replace_char(char: Column, position: Column) -> Column:
        choices = [
            when(
                char.rlike(pattern),
                substring(
                    lit(alphabet), seeded_index(seed, position, len(alphabet)) + 1, 1
                ),
            )
            for pattern, alphabet in alphabets
        ]
        return coalesce(*choices, char)

    return in_case_of(
        value, array_join(transform(split_chars(lower(value)), replace_char), "")
    )


def in_case_of(model: Column, value: Column) -> Column:
    """Apply the capitalization of ``model`` to the lowercase ``value``, character by character."""
    cased_chars = zip_with(
        split_chars(model),
        split_chars(value),
        lambda old, new: when(old != lower(old), upper(new)).otherwise(new),
    )
    return array_join(cased_chars, "")


def compact(value: Column) -> Column:
    """Strip separators from a number, keeping only digits and uppercase letters."""
    return regexp_replace(value, "[^0-9A-Z]", "")


def in_layout_of(model: Column, value: Column) -> Column:
    """Insert the separators of ``model`` into the compact ``value`` at the same positions."""
    separators = split(model, "[0-9A-Z]")
    return array_join(
        flatten(
            zip_with(separators, split_chars(value), lambda sep, char: array(sep, char))
        ),
        "",
    )


def luhn_remainder(digits: Column) -> Column:
    """Return the Luhn sum modulo 10, which is 0 for a valid card number."""

    def luhn_term(digit: Column, position: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(position % 2 == 1, doubled).otherwise(digit).try_cast("int")

    return (
        aggregate(
            transform(split_chars(reverse(digits)), luhn_term),
            lit(0),
            lambda acc, x: acc + x,
        )
        % 10
    )


def iban_remainder(iban: Column) -> Column:
    """Return the mod-97 checksum of a compact IBAN, which is 1 for a valid IBAN."""
    rotated = split_chars(concat(substr(iban, lit(5)), left(iban, lit(4))))
    numbers = transform(rotated, lambda char: conv(char, 36, 10).cast("int"))
    return aggregate(
        numbers, lit(0), lambda acc, x: (acc * when(x < 10, 10).otherwise(100) + x) % 97
    )
