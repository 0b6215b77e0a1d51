"""Column-level expressions: every function takes and returns a ``Column``
built from ``pyspark.sql.functions``, so it stays inside whole-stage codegen."""

from sevlab.functions.columns import (
    calendar_parts,
    duration_minutes,
    flag_to_int,
    normalize_values,
    parse_timestamp,
)

__all__ = ["calendar_parts", "duration_minutes", "flag_to_int", "normalize_values", "parse_timestamp"]
