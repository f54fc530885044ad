"""Column-level helpers. Every function takes and returns ``pyspark.sql.Column``."""

from voltstack.functions.columns import (
    batch_id_for,
    format_time,
    join_array,
    normalize_text,
    ratio_half_up,
    surrogate_key,
    zero_to_null,
)

__all__ = [
    "batch_id_for",
    "format_time",
    "join_array",
    "normalize_text",
    "ratio_half_up",
    "surrogate_key",
    "zero_to_null",
]
