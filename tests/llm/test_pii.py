"""Surrogates for personal data. All people, addresses, numbers and credentials here are made up for the tests."""

import ipaddress
import re
from itertools import product

import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, random_text, table
from tests.tables import session_settings
from wheelsdown.llm.pii import replace_personal_data
from wheelsdown.llm.pii.names import GIVEN_NAMES, build_name_rotation
from wheelsdown.operators.lookups import BROADCAST_LIMIT_CONF

# Maps each input text to its entity type and a regex that the pseudonymized text must match.
FORMATS = {
    "Ada.Lee7@Mail.example.org": (
        "email",
        r"[A-Z][a-z]{2}\.[A-Z][a-z]{2}\d@[A-Z][a-z]{3}\.[a-z]{7}\.org",
    ),
    "<иван@пример.рф>": ("email", r"<[а-я]{4}@[а-я]{6}\.рф>"),
    "ნინო@ფოსტა.გე": ("email", r"[ა-ჰ]{4}@[ა-ჰ]{5}\.გე"),
    "联系ada@example.com。": ("email", r"联系[a-z]{3}@[a-z]{7}\.com。"),
    "+1 (202) 555-0143": ("phone", r"\+1 \([2-9]\d\d\) \d{3}-\d{4}"),
    "202.555.0143": ("phone", r"[2-9]\d\d\.\d{3}\.\d{4}"),
    "+1 202 555 0143": ("phone", r"\+1 [2-9]\d\d \d{3} \d{4}"),
    "+44 20 7946 0958": ("phone", r"\+44 \d\d \d{4} \d{4}"),
    "192.0.2.17.": ("ipv4", r"\d{3}\.\d\.\d\.\d\d\."),
    "2001:DB8::8A2E:7334": ("ipv6", r"\d{4}:[A-F]{2}\d::\d[A-F]\d[A-F]:\d{4}"),
    "4111 1111 1111 1111": ("card", r"4\d{3}( \d{4}){3}"),
    "4111111111111111": ("card", r"4\d{15}"),
    "3782 822463 10005": ("card", r"3\d{3} \d{6} \d{5}"),
    "9792-0000-0000-0003": ("card", r"9\d{3}(-\d{4}){3}"),
    "0111111111111119": ("card", r"0\d{15}"),
    "DE89 3704 0044 0532 0130 00": ("iban", r"DE\d\d( \d{4}){4} \d\d"),
    "123-45-6789": ("ssn", r"\d{3}-\d\d-\d{4}"),
    'auth_token = "0123456789abcdef"': ("secret", r'auth_token = "\d{10}[a-f]{6}"'),
    "ghp_MadeUpForTheTest00": ("secret", r"ghp_[A-Z][a-z]{3}[A-Z][a-zA-Z]{11}\d\d"),
    "Dr. O'Brien-Smith": ("name", r"Dr\. [A-Z]'[A-Z][a-z]{4}-[A-Z][a-z]{4}"),
    "Ольга Петрова": ("name", "[А-Я][а-я]+ [А-Я][а-я]{3}ова"),
    "Dr. Հակոբյան": ("name", r"Dr\. [Ա-Ֆ][ա-ֆ]{7}"),
    "Γεώργιος Παππάδης": ("name", "[Α-Ω][ά-ώ]+ [Α-Ω][ά-ώ]{5}ης"),
    "מר כהן": ("name", "מר [א-ת]{2}[ךםןףץ]"),
    "السيد الدكتور منصور": ("name", "السيد الدكتور [ء-ي]{5}"),
}
# Hindi for "Mrs Priya Verma came. Priya and Verma", followed by two longer words with those names as suffix and prefix.
CASELESS_SCRIPT_TEXT = "श्रीमती प्रिया वर्मा आईं। प्रिया और वर्मा - सुप्रिया वर्माजी"
TEXT_WITH_NAMES = "Mary Quill met Mr Quill and John Q. Tarn. Later Mary left; Tarn's quill stayed. Maryland is far."
NON_PII_TEXT = "Order 4111111111111112 of 2024-05-17, version 1.2.3.4.5, 999.1.1.1, pi 3.4111111111111111, 12:30:45. Mary"
# A timestamp, an ISBN-like number and a placeholder, all of which happen to pass the Luhn check.
NON_CARD_NUMBERS = "At 1700000000004 see 9780000000008, or type 0000 0000 0000 0000"
# Covers almost every consonant-vowel surname, so most surrogates collide and must fall back to another format.
COLLISION_PRONE_NAMES = [
    consonant + vowel for consonant, vowel in product("BCDFGHJKLNPRSTVW", "aeiou")
]
ROWS = [
    *enumerate(FORMATS),
    *[(100, TEXT_WITH_NAMES)] * 2,
    (101, NON_PII_TEXT),
    (102, f"{NON_PII_TEXT} {random_text(20_000, 0)} ADA.LEE7@MAIL.EXAMPLE.ORG"),
    (103, ", ".join(f"Mrs {surname}" for surname in COLLISION_PRONE_NAMES)),
    (104, NON_CARD_NUMBERS),
    (105, CASELESS_SCRIPT_TEXT),
    (None, "192.0.2.17"),
    *EDGE_CASE_ROWS,
]


def collect_pseudonymized(spark, key, rows=ROWS):
    docs = table(
        spark,
        "documents",
        [(i, text, text) for i, text in rows],
        ["n_replaced", "kind", "value", "row_key"],
    )
    docs = docs.withColumnRenamed("lang", "original")
    return replace_personal_data(docs, key, keep=["original", "n_replaced"]).collect()


@pytest.fixture(scope="module")
def rows(spark):
    return collect_pseudonymized(spark, "first key")


@pytest.fixture(scope="module")
def new(rows):
    return {row.original: row.text for row in rows}


def test_surrogates_preserve_type_script_and_format(rows):
    for row in rows:
        if row.original in FORMATS:
            entity_type, pattern = FORMATS[row.original]
            assert (
                row.text != row.original
                and row.kinds_replaced == [entity_type]
                and re.fullmatch(pattern, row.text)
            ), row


def test_surrogates_are_valid(new):
    digits = [int(digit) for digit in reversed(new["4111111111111111"])]
    assert (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0
    iban = new["DE89 3704 0044 0532 0130 00"].replace(" ", "")
    assert (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )
    assert ipaddress.ip_address(new["192.0.2.17"]) and ipaddress.ip_address(
        new["2001:DB8::8A2E:7334"]
    )


def test_format_variants_of_an_entity_share_a_surrogate(new):
    assert new["4111 1111 1111 1111"].replace(" ", "") == new["4111111111111111"]
    assert re.sub(r"\D", "", new["+1 (202) 555-0143"]) == "1" + new[
        "202.555.0143"
    ].replace(".", "")
    *leading_words, email = dict(ROWS)[102].split(" ")
    assert new[" ".join([*leading_words, email])].split(" ") == [
        *leading_words,
        new["Ada.Lee7@Mail.example.org"].upper(),
    ]


def test_names_preserve_gender_and_coreference(new):
    pattern = r"(\w+) (\w+) met Mr \2 and (\w+) Q\. (\w+)\. Later \1 left; \4's quill stayed\. Maryland is far\."
    female_name, shared_surname, male_name, other_surname = re.fullmatch(
        pattern, new[TEXT_WITH_NAMES]
    ).groups()
    assert female_name in GIVEN_NAMES["female"] and male_name in GIVEN_NAMES["male"]
    assert (
        len(
            {
                female_name,
                shared_surname,
                male_name,
                other_surname,
                "Mary",
                "Quill",
                "John",
                "Tarn",
            }
        )
        == 8
    )


def test_caseless_names_preserve_script_gender_and_coreference(new):
    pattern = r"श्रीमती ([ऀ-ॣ]+) ([ऀ-ॣ]{5}) आईं। \1 और \2 - सुप्रिया वर्माजी"
    female_name, surname = re.fullmatch(pattern, new[CASELESS_SCRIPT_TEXT]).groups()
    assert female_name in GIVEN_NAMES["female"] and not {female_name, surname} & set(
        CASELESS_SCRIPT_TEXT.split()
    )


def test_surrogates_do_not_collide_when_format_is_exhausted(new):
    surrogates = re.findall(r"Mrs (\w+)", new[dict(ROWS)[103]])
    assert len({*surrogates, *COLLISION_PRONE_NAMES}) == 2 * len(COLLISION_PRONE_NAMES)


def test_text_without_pii_is_unchanged(rows):
    non_pii_texts = [
        NON_PII_TEXT,
        NON_CARD_NUMBERS,
        *(text for _, text in EDGE_CASE_ROWS),
    ]
    assert len(rows) == len(ROWS)
    assert [row.n_replaced for row in rows if row.original == TEXT_WITH_NAMES] == [7, 7]
    assert all(
        row[1:] == (row.original, 0, [])
        for row in rows
        if row.original in non_pii_texts
    )


def test_surrogates_depend_on_key_not_row_order_or_join_strategy(spark, new):
    with session_settings(spark, {BROADCAST_LIMIT_CONF: "0"}):
        assert {
            row.original: row.text
            for row in collect_pseudonymized(spark, "first key", ROWS[::-1])
        } == new
    assert all(
        row.text != new[row.original]
        for row in collect_pseudonymized(spark, "second key", list(enumerate(FORMATS)))
    )


def test_empty_input(spark):
    assert collect_pseudonymized(spark, "key", []) == []


def test_given_names_rotate_within_gender_and_script():
    rotation = build_name_rotation(
        {"f": ["Ann", "Eve", "Анна", "Вера", "Kim", "Sam"], "m": ["Kim", "Sam"]}, "key"
    )
    assert rotation == {
        "ann": "eve",
        "eve": "ann",
        "анна": "вера",
        "вера": "анна",
        "kim": "sam",
        "sam": "kim",
    }
    with pytest.raises(ValueError, match="bob"):
        build_name_rotation({"f": ["Ann", "Eve"], "m": ["Bob"]}, "key")
