"""Reading number and date text. The garbled values are made up for the tests."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from wheelsdown.functions.parsing import parse_date, parse_number

INVALID_NUMBERS = dict.fromkeys(
    [None, "", "n/a", "1,204.00", "14:05", "1e3", "NaN", ".5", "5.", "1\n", "\t1", "٣"]
)


def parse_all(spark, texts, parse_expr):
    return dict(
        spark.createDataFrame([(text,) for text in texts], "text string")
        .select("text", parse_expr)
        .collect()
    )


@pytest.mark.parametrize(
    ("data_type", "readable"),
    [
        (
            "int",
            {
                "0605": 605,
                "1.00": 1,
                " -7 ": -7,
                "+3": 3,
                "1.5": None,
                "2147483648": None,
            },
        ),
        (
            "bigint",
            {"9007199254740993.0": 9007199254740993, "9223372036854775808": None},
        ),
        ("double", {"0605": 605.0, " -1.25 ": -1.25, "+3": 3.0}),
    ],
)
def test_parse_number(spark, data_type, readable):
    expected = readable | INVALID_NUMBERS
    assert parse_all(spark, expected, parse_number(col("text"), data_type)) == expected


def test_parse_date(spark):
    leap_days = [
        "2/29/2024 12:00:00 AM",
        "02/29/2024",
        "  2024-02-29  ",
        "2024-02-29 whenever",
    ]
    invalid_dates = [
        None,
        "",
        "2/29/2025",
        "13/1/2024",
        "2024-2-9",
        "2/9/24",
        "2024-02-09T00:00",
        "1/1/0000",
        "2024",
    ]
    expected = dict.fromkeys(leap_days, date(2024, 2, 29)) | dict.fromkeys(
        invalid_dates
    )
    assert parse_all(spark, expected, parse_date(col("text"))) == expected
