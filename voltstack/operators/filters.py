"""Predicates and row filters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def flag_contains_ci(c: str | Column, text: str) -> Column:
    """True unless ``c`` contains ``text`` in any letter case; NULL stays NULL."""
    col = F.col(c) if isinstance(c, str) else c
    escaped = text.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_")
    return ~col.ilike(f"%{escaped}%")


def flag_equals(c: str | Column, value: str) -> Column:
    """Exact equality flag; NULL input gives NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return col == F.lit(value)


def filter_in_recent(
    df: DataFrame, col: str, values: Sequence[str], ts: str, as_of, lookback_seconds: int
) -> DataFrame:
    """Rows whose ``col`` is one of ``values`` and whose ``ts`` is strictly after ``as_of - lookback``."""
    lower = F.timestamp_add("SECOND", F.lit(-int(lookback_seconds)), F.lit(as_of).cast("timestamp_ntz"))
    return df.where(F.col(col).isin(list(values)) & (F.col(ts) > lower))
