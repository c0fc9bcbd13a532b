"""From CSV files to the model dataset. The files, with their deliberate faults, are made up for the tests."""

from pathlib import Path

import pytest

from tests.compare import assert_rows_equal
from tests.tables import table
from wheelsdown.operators.cleaning import clean_records, cleaning_log

HEADER = "FL_DATE,OP_UNIQUE_CARRIER,ORIGIN,DEST,CRS_DEP_TIME,CRS_ARR_TIME,DISTANCE,ARR_DEL15,ARR_DELAY"


def write_exports(folder, contents):
    folder.mkdir(exist_ok=True)
    for name, text in contents.items():
        (folder / name).write_bytes(text.encode())
    return str(folder)


def test_invalid_records_count_under_first_failed_rule_and_do_not_affect_deduplication(
    spark,
):
    rows = [
        {"cancelled": 1, "diverted": 1},
        {"diverted": 1, "arr_del15": None},
        {"arr_del15": None, "flight_date": None},
        {"flight_date": "2/30/2024", "distance": 0.0},
        {"crs_arr_time": None},
        {"cancelled": None, "diverted": None},
        {"flight_date": "2024-01-15"},
    ]
    records = table(spark, "raw_flights", rows)
    assert [step.rows_removed for step in cleaning_log(records).collect()] == [1] * 6
    assert_rows_equal(clean_records(records).select("record_id"), [(6,)])
