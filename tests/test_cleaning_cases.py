"""Hand-built cleaning cases: recodes, calm fill, pooled-year group fill, mode
ties, empty groups, null keys and merging of refiled reports."""

import datetime as dt

import pytest

from sevlab.operators import cleaning as C

SCHEMA = (
    "ID string, Severity int, State string, Start_Time string, End_Time string, "
    "Wind_Direction string, Wind_Speed_mph double"
)

ROWS = [
    ("1", 2, "OH", "2019-01-01 08:00:00", "2019-01-01 09:00:00", "Calm", None),
    ("2", 2, "OH", "2019-01-02 08:00:00", "2019-01-02 09:00:00", "WSW", 9.0),
    ("3", 2, "OH", "2019-01-03 08:00:00", "2019-01-03 09:00:00", "SSW", None),
    ("4", 2, "OH", "2020-01-04 08:00:00", "2020-01-04 09:00:00", "CALM", 3.0),
    ("5", 2, "OH", "2020-01-05 08:00:00", "2020-01-05 09:00:00", None, None),
    ("6", 2, "WY", "2020-01-06 08:00:00", "2020-01-06 09:00:00", "N", None),
    ("7", 2, None, "2020-01-07 08:00:00", "2020-01-07 09:00:00", "N", 5.0),
    ("8", 2, "TX", "2020-02-01 08:00:00", "2020-02-01 09:00:00", "East", 2.0),
    ("9", 2, "TX", "2020-02-01 08:00:00", "2020-02-01 09:00:00", "E", 2.0),
]


def test_clean_hand_worked(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {(r.State, r.Start_Day): (r.Wind_Direction, r.Wind_Speed_mph) for r in C.clean_reports(df).collect()}
    assert got == {
        ("OH", 1): ("CALM", 0.0),
        ("OH", 2): ("SW", 9.0),
        ("OH", 3): ("SW", 4.0),  # mean of 0 (calm fill), 9 and 3, years pooled
        ("OH", 4): ("CALM", 3.0),
        ("OH", 5): ("CALM", 4.0),  # mode tie CALM/SW goes to the smaller value
        ("TX", 1): ("E", 2.0),  # rows 8 and 9 merge once recoded and without ID
    }


def test_clean_keeps_present_values_and_types(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    out = C.clean_reports(df)
    assert dict(out.dtypes)["Start_Time"] == "timestamp_ntz"
    assert out.columns[-5:] == ["Start_Year", "Start_Month", "Start_Day", "Start_Hour", "Start_Weekday"]
    assert "ID" not in out.columns


def test_clean_requires_columns(spark):
    df = spark.createDataFrame([("1", "OH")], "ID string, State string")
    with pytest.raises(ValueError, match="required columns missing"):
        C.clean_reports(df)


def test_unparsable_time_fails(spark):
    df = spark.createDataFrame([("1", "not a time")], "ID string, Start_Time string")
    with pytest.raises(Exception):
        C.parse_report_times(df, ("Start_Time",)).collect()


def test_time_spellings_and_weekday(spark):
    df = spark.createDataFrame(
        [("2024-01-01 10:00:00",), ("2024-01-01T10:00:00",), ("2024-01-01 10:00:00.123456789",)], "Start_Time string"
    )
    rows = C.add_calendar_parts(C.parse_report_times(df, ("Start_Time",))).collect()
    assert [r.Start_Weekday for r in rows] == [0, 0, 0]
    assert rows[2].Start_Time == dt.datetime(2024, 1, 1, 10, 0, 0, 123456)


def test_recode_is_exact(spark):
    df = spark.createDataFrame([("calm",), (" Calm",), ("Calm",), ("NNE",), (None,), ("Q",)], "Wind_Direction string")
    got = [r[0] for r in C.normalize_wind_direction(df).collect()]
    assert got == ["calm", " Calm", "CALM", "NE", None, "Q"]


def test_drop_columns_ignores_absent(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert C.drop_columns(df, ["b", "zz"]).columns == ["a"]


def test_nan_counts_as_missing(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),)], "Temperature_F double")
    assert C.drop_incomplete_rows(df).count() == 1
