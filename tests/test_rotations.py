"""Tests for matching each flight to its aircraft's inbound flight."""

import random

from tests.compare import assert_matches_sql, assert_rows_equal
from tests.tables import write_tables
from wheelsdown.queries.features import inbound_aircraft_delay
from wheelsdown.queries.features_sql import INBOUND_AIRCRAFT_DELAY

COLUMNS = (
    "flight_date",
    "tail_number",
    "origin",
    "dest",
    "crs_dep_time",
    "crs_arr_time",
    "arr_delay",
)


def make_records(rows):
    return [
        {**dict(zip(COLUMNS, row, strict=True)), "airline": f"A{i}"}
        for i, row in enumerate(rows)
    ]


def test_inbound_delay_matches_hand_computed_values(spark, tmp_path):
    rows = [
        ("1/1/2025", "N1", "A", "B", 2300, 100, 45.0),
        ("1/2/2025", "N1", "C", "B", 0, 100, 0.0),
        ("1/2/2025", "N1", "B", "D", 130, 275, -5.0),
        ("3/2/2025", "N1", "D", "D", 315, 300, None),
        ("3/2/2025", "N1", "D", "E", 300, 400, 7.0),
        ("1/1/2025", "UNKNOWN", "A", "B", 100, 200, 1.0),
        ("1/1/2025", "UNKNOWN", "B", "A", 300, 400, 1.0),
    ]
    result = inbound_aircraft_delay(
        spark, write_tables(tmp_path, raw_flights=make_records(rows))
    ).drop("arr_del15")
    matched = [
        (3, 1, 30, False, 30.0),
        (4, 3, 59 * 1440, True, -5.0),
        (5, 4, 0, None, None),
    ]
    assert_rows_equal(
        result,
        [
            *matched,
            *((record_id, None, None, None, None) for record_id in (1, 2, 6, 7)),
        ],
    )


def test_inbound_delay_matches_sql_with_skewed_tail_numbers_and_ties(spark, tmp_path):
    choice = random.Random(2).choice
    times = [0, 30, 100, 1275, 2330, 2359]
    airports = ["A", "A", "B", None]
    days = ["1/1/2025", "1/2/2025", "1/9/2025"]
    tails = ["N1"] * 6 + ["N2", "N3", None]
    delays = [None, 0.0, 30.0, 99.0]
    rows = [
        tuple(map(choice, (days, tails, airports, airports, times, times, delays)))
        for _ in range(300)
    ]
    data_dir = write_tables(tmp_path, raw_flights=make_records(rows))
    assert_matches_sql(
        inbound_aircraft_delay(spark, data_dir), INBOUND_AIRCRAFT_DELAY, data_dir
    )
