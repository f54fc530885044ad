"""Reshaping by aggregates, which Spark combines before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pivot_fill(df: DataFrame, index: Sequence[str], column: str, value: str, values: Sequence | None = None) -> DataFrame:
    """Long to wide: one column per distinct ``column`` value, absent cells 0.

    Pass ``values`` when they are known, so Spark does not need an extra job to
    find them.
    """
    g = df.groupBy(*index)
    p = g.pivot(column, list(values)) if values is not None else g.pivot(column)
    out = p.agg(F.sum(value))
    fill_cols = [c for c in out.columns if c not in index]
    return out.fillna(0, subset=fill_cols)


def merge_single_rows(*frames: DataFrame) -> DataFrame:
    """Combine one-row DataFrames with disjoint columns into a single row.

    A union plus a global ``max`` per column; this attaches scalar results to each
    other without a cross join.
    """
    cols: list[str] = []
    for f in frames:
        cols.extend(c for c in f.columns if c not in cols)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out.agg(*[F.max(c).alias(c) for c in cols])
