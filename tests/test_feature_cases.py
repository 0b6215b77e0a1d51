"""Encoding: indicator names and unseen levels, min-max edge cases, labels."""

import pytest

from sevlab.operators import encoding as E


def test_one_hot_vocabulary_from_train(spark):
    train = spark.createDataFrame([("CALM",), ("E",), ("N",), (None,)], "Wind_Direction string")
    test = spark.createDataFrame([("E",), ("VAR",), (None,)], "Wind_Direction string")
    levels = E.fit_levels(train, ["Wind_Direction"])
    assert levels == {"Wind_Direction": ["CALM", "E", "N"]}
    out = E.one_hot(test, levels)
    assert out.columns == ["Wind_Direction_E", "Wind_Direction_N"]
    assert [tuple(r) for r in out.collect()] == [(1, 0), (0, 0), (0, 0)]


def test_levels_sort_in_binary_order(spark):
    df = spark.createDataFrame([("b",), ("B",), ("a",), (" a",)], "Side string")
    rows = E.level_table(df, ["Side"]).orderBy("level_index").collect()
    assert [r.level for r in rows] == [" a", "B", "a", "b"]
    assert [r.omitted for r in rows] == [True, False, False, False]


def test_minmax_zero_range_and_no_clip(spark):
    train = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0), (None, 5.0)], "x double, c double")
    ranges = E.fit_ranges(train, ["x", "c"])
    assert ranges == {"x": (1.0, 3.0), "c": (5.0, 5.0)}
    test = spark.createDataFrame([(5.0, 7.0), (None, 5.0)], "x double, c double")
    assert [tuple(r) for r in E.apply_ranges(test, ranges).collect()] == [(2.0, 2.0), (None, 0.0)]


def test_label_index_round_trip(spark):
    df = spark.createDataFrame([(4,), (1,), (2,), (4,)], "Severity int")
    levels = E.fit_label_levels(df)
    assert levels == [1, 2, 4]
    out = df.select(E.label_index("Severity", levels).alias("i")).select(E.label_from_index(E.F.col("i"), levels))
    assert [r[0] for r in out.collect()] == [4, 1, 2, 4]


def test_engineered_columns(spark):
    df = spark.createDataFrame(
        [(2, "2020-01-01 00:00:00", "2020-01-01 00:01:30", "R", "Day", "N", True, "x")],
        "Severity int, Start_Time string, End_Time string, Side string, Civil_Twilight string, "
        "Wind_Direction string, Bump boolean, Street string",
    ).selectExpr("Severity", "to_timestamp_ntz(Start_Time) AS Start_Time", "to_timestamp_ntz(End_Time) AS End_Time",
                 "Side", "Civil_Twilight", "Wind_Direction", "Bump", "Street")
    out = E.engineer_features(df, {"Side": ["L", "R"], "Civil_Twilight": ["Day", "Night"], "Wind_Direction": ["CALM", "N"]})
    assert out.columns == ["Severity", "Bump", "Time_Duration_min", "Side_R", "Civil_Twilight_Night", "Wind_Direction_N"]
    assert tuple(out.first()) == (2, 1, pytest.approx(1.5), 1, 0, 1)


def test_duration_signed_across_clock_change(spark):
    df = spark.createDataFrame([("2020-03-08 01:30:00", "2020-03-08 03:30:30")], "a string, b string")
    df = df.selectExpr("to_timestamp_ntz(a) AS a", "to_timestamp_ntz(b) AS b")
    row = df.select(E.duration_minutes("a", "b"), E.duration_minutes("b", "a")).first()
    assert tuple(row) == (120.5, -120.5)


def test_too_many_levels_fail_and_exactly_the_limit_passes(spark):
    df = spark.createDataFrame([(c,) for c in "dbcab"], "kind string")
    assert E.fit_levels(df, ["kind"], max_levels=4) == {"kind": ["a", "b", "c", "d"]}
    with pytest.raises(ValueError, match="more than 3 levels"):
        E.fit_levels(df, ["kind"], max_levels=3)
