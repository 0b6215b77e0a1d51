"""Scalar column expressions used by the cleaning and feature steps."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_values(col: Column | str, mapping: Mapping[str, str]) -> Column:
    """Recode whole values by exact, case-sensitive match; others and nulls pass."""
    c = F.col(col) if isinstance(col, str) else col
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    return F.coalesce(F.element_at(lookup, c), c) if mapping else c


def parse_timestamp(col: Column | str) -> Column:
    """Parse ISO 8601 text (space or ``T`` separator, up to nine fraction digits,
    kept to microseconds, or the compact form 20200308T013000) into a zone-free timestamp.

    Nulls stay null.  Text that is not a timestamp fails the job: under ANSI
    mode the cast raises, and without it a ``raise_error`` guard does.
    """
    c = F.col(col) if isinstance(col, str) else col
    compact = F.regexp_replace(c, r"^(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)(\.\d+)?$", "$1-$2-$3T$4:$5:$6$7")
    parsed = F.to_timestamp_ntz(F.when(c.rlike(r"^\d{8}T"), compact).otherwise(c))
    return F.when(c.isNull(), F.lit(None).cast("timestamp_ntz")).otherwise(
        F.coalesce(parsed, F.raise_error(F.concat(F.lit("unparsable timestamp: "), c)).cast("timestamp_ntz"))
    )


def calendar_parts(ts: Column | str, prefix: str = "Start") -> list[Column]:
    """Year, month, day, hour and weekday (Monday 0 to Sunday 6) of a wall-clock time."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return [
        F.year(t).alias(f"{prefix}_Year"),
        F.month(t).alias(f"{prefix}_Month"),
        F.dayofmonth(t).alias(f"{prefix}_Day"),
        F.hour(t).alias(f"{prefix}_Hour"),
        F.weekday(t).alias(f"{prefix}_Weekday"),
    ]


def duration_minutes(start: Column | str, end: Column | str) -> Column:
    """Signed, fractional minutes from ``start`` to ``end`` on the wall clock."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", s, e) / F.lit(60_000_000.0)


def flag_to_int(col: Column | str) -> Column:
    """A boolean flag as 1 (true) or 0 (false); null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("int")
