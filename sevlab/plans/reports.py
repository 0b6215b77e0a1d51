"""Jobs over ``accident_reports``: the cleaning steps one by one, the whole
cleaning run, and the summaries a data team checks after cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sevlab import presets
from sevlab.functions.columns import duration_minutes, flag_to_int
from sevlab.operators import cleaning as C
from sevlab.session import cut_lineage
from sevlab.sources.tables import read_table

REPORTS = "accident_reports"


def reports(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, REPORTS)


def normalize_wind_direction(spark: SparkSession, folder: str) -> DataFrame:
    """Each report's ID with its wind direction spelled in one of ten codes."""
    return C.normalize_wind_direction(reports(spark, folder)).select("ID", "Wind_Direction")


def drop_unused_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Raw reports without the seven columns no later step uses."""
    return C.drop_columns(reports(spark, folder), presets.EARLY_DROP)


def calm_wind_speed_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Wind speed set to 0 where the recoded direction is calm and no speed was read."""
    df = C.calm_wind_speed_fill(C.normalize_wind_direction(reports(spark, folder)))
    return df.select("ID", "Wind_Direction", "Wind_Speed_mph")


def drop_incomplete_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw reports (less the unused columns) with a value in every column."""
    return C.drop_incomplete_rows(C.drop_columns(reports(spark, folder), presets.EARLY_DROP))


def parse_report_times(spark: SparkSession, folder: str) -> DataFrame:
    """Start and end text parsed to zone-free timestamps."""
    return C.parse_report_times(reports(spark, folder)).select("ID", "Start_Time", "End_Time")


def start_calendar_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Year, month, day, hour and weekday (Monday 0) of each report's start."""
    df = C.add_calendar_parts(C.parse_report_times(reports(spark, folder).select("ID", "Start_Time")))
    return df.select("ID", *presets.CALENDAR_PARTS)


def _prepared(spark: SparkSession, folder: str, keep_id: bool = True) -> DataFrame:
    """Raw reports as the group fill sees them: recoded, parsed, calm-filled.

    With ``keep_id`` the report number survives, so per-report results can be keyed by it.
    """
    df = reports(spark, folder)
    if keep_id:
        df = df.withColumnRenamed("ID", "__report_id")
    df = C.prepare_for_fill(df)
    return df.withColumnRenamed("__report_id", "ID") if keep_id else df


def impute_group_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Missing weather readings filled with their (State, month) mean, years pooled."""
    df = _prepared(spark, folder)
    stats = cut_lineage(C.group_fill_statistics(df, mode_cols=()))
    filled = C.apply_group_fill(df, stats, stats_rows=stats.count())
    return filled.select("ID", *presets.MEAN_FILL)


def impute_group_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Missing categorical readings filled with their (State, month) most frequent value."""
    df = _prepared(spark, folder)
    stats = cut_lineage(C.group_fill_statistics(df, mean_cols=()))
    filled = C.apply_group_fill(df, stats, stats_rows=stats.count())
    return filled.select("ID", *presets.MODE_FILL)


def drop_duplicate_reports(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct report once the unused columns (ID among them) are gone."""
    return C.drop_duplicate_rows(C.drop_columns(reports(spark, folder), presets.EARLY_DROP))


def clean_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The whole cleaning run (see ``sevlab.operators.cleaning``)."""
    return C.clean_reports(reports(spark, folder))


def group_fill_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """The (State, Start_Month) fill values cleaning inserts, to store beside a model."""
    return C.group_fill_statistics(_prepared(spark, folder, keep_id=False))


def road_flags_to_int(spark: SparkSession, folder: str) -> DataFrame:
    """The twelve road-feature flags as 0/1 integers."""
    df = reports(spark, folder)
    return df.select("ID", *[flag_to_int(c).alias(c) for c in presets.ROAD_FLAGS])


def severity_duration_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned reports per severity and their mean duration in minutes (2 decimals)."""
    cleaned = clean_reports(spark, folder)
    return (
        cleaned.groupBy(presets.TARGET)
        .agg(
            F.count(F.lit(1)).alias("reports"),
            F.round(F.avg(duration_minutes("Start_Time", "End_Time")), 2).alias("mean_duration_min"),
        )
        .orderBy(presets.TARGET)
    )


def cleaning_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Rows through cleaning (raw, complete, distinct) and the state-month
    groups cleaning cannot fill: no temperature at all, or a tied wind mode."""
    raw = reports(spark, folder)
    prepared = C.prepare_for_fill(raw)
    stats = cut_lineage(C.group_fill_statistics(prepared))
    filled = C.apply_group_fill(prepared, stats, stats_rows=stats.count())
    complete = cut_lineage(C.drop_incomplete_rows(filled))
    wind_counts = (
        prepared.where(F.col("State").isNotNull() & F.col("Wind_Direction").isNotNull())
        .groupBy("State", "Start_Month", "Wind_Direction")
        .count()
    )
    # The counted table has one row per group and wind value, so a window over it is small.
    per_group = Window.partitionBy("State", "Start_Month")
    tied = (
        wind_counts.withColumn("top", F.max("count").over(per_group))
        .where(F.col("count") == F.col("top"))
        .groupBy("State", "Start_Month")
        .count()
        .where(F.col("count") >= 2)
    )
    values = {
        "raw_rows": raw.count(),
        "complete_rows": complete.count(),
        "cleaned_rows": C.drop_duplicate_rows(complete).count(),
        "empty_temperature_groups": stats.where(F.col("Temperature_F").isNull()).count(),
        "tied_wind_groups": tied.count(),
    }
    schema = ", ".join(f"{k} bigint" for k in values)
    return spark.createDataFrame([tuple(values.values())], schema)


def report_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes from start to end of every report, negative where the end comes first."""
    timed = C.parse_report_times(reports(spark, folder).select("ID", "Start_Time", "End_Time"))
    return timed.select("ID", duration_minutes("Start_Time", "End_Time").alias("Time_Duration_min"))


def accident_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Each state's streets by number of cleaned reports, with their mean severity.

    Only counts per street reach the ranking, so a state's reports never meet in one task."""
    cleaned = clean_reports(spark, folder)
    places = cleaned.groupBy("State", F.trim("City").alias("City"), F.trim("Street").alias("Street")).agg(
        F.count("*").alias("reports"), F.avg("Severity").alias("mean_severity")
    )
    order = Window.partitionBy("State").orderBy(F.desc("reports"), F.desc("mean_severity"), "City", "Street")
    return places.withColumn("rank_in_state", F.row_number().over(order))


def severity_factors(spark: SparkSession, folder: str) -> DataFrame:
    """How severe reports are for each value of place, weather, light, time and road features,
    against all cleaned reports."""
    cleaned = clean_reports(spark, folder)
    levels = [(c, F.col(c).cast("string")) for c in presets.SEVERITY_FACTORS] + [(c, flag_to_int(c).cast("string")) for c in presets.ROAD_FLAGS]
    rows = cleaned.select("Severity", F.inline(F.array(*[F.struct(F.lit(c).alias("factor"), v.alias("level")) for c, v in levels])))
    sums = cut_lineage(rows.groupBy("factor", "level").agg(F.count("*").alias("reports"), F.sum("Severity").alias("total")), "factor-sums")
    whole = sums.where(F.col("factor") == "State").agg(F.sum("total") / F.sum("reports")).first()[0]
    mean = F.col("total") / F.col("reports")
    return sums.select("factor", "level", "reports", mean.alias("mean_severity"), (mean / F.lit(whole)).alias("relative_severity"))
