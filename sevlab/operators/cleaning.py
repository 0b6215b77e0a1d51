"""Cleaning operators for raw accident reports.

The cleaning run is one lazy plan:

    recode wind -> drop unused columns -> parse times -> calendar parts
    -> calm speed fill -> (State, Start_Month) mean and mode fill
    -> drop incomplete rows -> drop duplicate rows

The order matters.  The fill statistics see calm zeros and repeated rows; the
null check sees columns that feature engineering drops later; the duplicate
check runs after the report number is gone, so refiled reports merge.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sevlab import presets
from sevlab.functions.columns import calendar_parts, normalize_values, parse_timestamp
from sevlab.session import cut_lineage, join_lookup


def require_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Fail early, while the plan is built, if a required column is absent."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"required columns missing: {', '.join(missing)}")
    return df


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop the listed columns; names that are not present are ignored."""
    present = [c for c in cols if c in df.columns]
    return df.drop(*present) if present else df


def normalize_wind_direction(
    df: DataFrame, col: str = "Wind_Direction", mapping: Mapping[str, str] = presets.WIND_DIRECTION_MAP
) -> DataFrame:
    """Recode the spellings of one column by exact whole-value match."""
    if col not in df.columns:
        return df
    return df.withColumn(col, normalize_values(col, mapping))


def parse_report_times(df: DataFrame, cols: Sequence[str] = ("Start_Time", "End_Time")) -> DataFrame:
    """Replace ISO 8601 text columns by zone-free timestamps, in place."""
    return df.withColumns({c: parse_timestamp(c) for c in cols if c in df.columns})


def add_calendar_parts(df: DataFrame, ts_col: str = "Start_Time", prefix: str = "Start") -> DataFrame:
    """Append year, month, day, hour and weekday of ``ts_col``."""
    return df.select("*", *calendar_parts(ts_col, prefix))


def calm_wind_speed_fill(
    df: DataFrame, direction: str = "Wind_Direction", speed: str = "Wind_Speed_mph", calm: str = "CALM"
) -> DataFrame:
    """Where the direction is exactly ``calm`` and the speed is missing, the speed is 0."""
    if direction not in df.columns or speed not in df.columns:
        return df
    return df.withColumn(speed, F.coalesce(F.col(speed), F.when(F.col(direction) == calm, F.lit(0.0))))


def nan_to_null(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Treat floating-point NaN as missing in the given double columns."""
    present = [c for c in cols if c in df.columns]
    return df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in present}) if present else df


def group_fill_statistics(
    df: DataFrame,
    keys: Sequence[str] = presets.GROUP_KEYS,
    mean_cols: Sequence[str] = presets.MEAN_FILL,
    mode_cols: Sequence[str] = presets.MODE_FILL,
) -> DataFrame:
    """Per-group fill values: the mean of each reading and the most frequent
    value of each category (ties to the smallest, nulls ignored).

    Readings are summed as decimals, so the means do not depend on the order of
    the rows.  For the categories, each value is counted before the most frequent
    one is taken.  Both are hash aggregates with a map-side stage, so a group
    holding a large share of the rows never reaches a single task whole.  Rows
    with a null key form no group.
    """
    means = [c for c in mean_cols if c in df.columns]
    modes = [c for c in mode_cols if c in df.columns]
    keyed = df.where(F.col(keys[0]).isNotNull()) if keys else df
    for k in keys[1:]:
        keyed = keyed.where(F.col(k).isNotNull())
    exact = {c: F.col(c).try_cast("decimal(28,10)") for c in means}
    aggs = [(F.sum(x).cast("double") / F.count(x)).alias(c) for c, x in exact.items()]
    stats = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), *aggs)
    if not modes:
        return stats
    values = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).alias("value")) for c in modes])
    counts = keyed.select(*keys, F.inline(values)).where("value is not null").groupBy(*keys, "name", "value").count()
    picked = counts.groupBy(*keys).agg(
        *[F.min(F.when(F.col("name") == c, F.struct((-F.col("count")).alias("rank"), "value"))).alias(c) for c in modes]
    )
    named = picked.select(*[F.col(k).alias(f"__{k}") for k in keys], *[F.col(c)["value"].alias(c) for c in modes])
    same = [F.col(k) == F.col(f"__{k}") for k in keys]
    return stats.join(named, same, "left").drop(*[f"__{k}" for k in keys])


def apply_group_fill(
    df: DataFrame,
    stats: DataFrame,
    keys: Sequence[str] = presets.GROUP_KEYS,
    stats_rows: int | None = None,
) -> DataFrame:
    """Fill nulls from a statistics table keyed by ``keys``; present values never change."""
    fill_cols = [c for c in stats.columns if c not in keys and c != "rows" and c in df.columns]
    renamed = stats.select(*keys, *[F.col(c).alias(f"__fill_{c}") for c in fill_cols])
    joined = join_lookup(df, renamed, on=list(keys), how="left", lookup_rows=stats_rows)
    return joined.select(
        *[F.coalesce(F.col(c), F.col(f"__fill_{c}")).alias(c) if c in fill_cols else F.col(c) for c in df.columns]
    )


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Keep rows with a value (not null, not NaN) in every column."""
    return df.na.drop(how="any")


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Keep one copy of rows equal in every column (nulls compare equal).

    Planned as a hash aggregate with a map-side partial stage, so a row
    repeated many times is collapsed before the shuffle.
    """
    return df.distinct()


def prepare_for_fill(df: DataFrame) -> DataFrame:
    """Recode wind, drop the early columns, parse times, add calendar parts and
    fill calm wind speed: everything cleaning does before the group fill."""
    df = normalize_wind_direction(df)
    df = drop_columns(df, presets.EARLY_DROP)
    df = parse_report_times(df)
    df = add_calendar_parts(df)
    df = nan_to_null(df, presets.MEAN_FILL)
    return calm_wind_speed_fill(df)


def complete_reports(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All of cleaning but the removal of duplicates, and the (State, Start_Month)
    fill statistics used."""
    require_columns(df, presets.REQUIRED_FOR_CLEANING)
    prepared = prepare_for_fill(df)
    stats = cut_lineage(group_fill_statistics(prepared), "fill-statistics")
    filled = apply_group_fill(prepared, stats, stats_rows=stats.count())
    return drop_incomplete_rows(filled), stats


def clean_with_statistics(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The whole cleaning run, also returning the fill statistics it used, so they
    can be stored beside a model."""
    complete, stats = complete_reports(df)
    return drop_duplicate_rows(complete), stats


def clean_reports(df: DataFrame) -> DataFrame:
    """The whole cleaning run on raw reports (see the module docstring)."""
    return clean_with_statistics(df)[0]
