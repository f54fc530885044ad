"""Joins: SQL ``NOT IN`` anti join, and broadcasts of a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def anti_join_not_in(df: DataFrame, dim: DataFrame, key: str, dim_key: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``key`` is ``NOT IN`` the ``dim_key`` values, under SQL NULL rules.

    * if ``dim`` holds a NULL key, no row qualifies;
    * if ``dim`` is empty, every row qualifies, NULL keys included;
    * otherwise rows with a NULL key do not qualify.

    Spark plans a literal ``NOT IN`` subquery as a null-aware anti join that must
    broadcast the subquery side. Here the two whole-dimension facts are read
    first by one small aggregate (two numbers reach the driver), and the rows are
    then found with a regular ``left_anti`` join, shuffled or broadcast as the
    measured sizes decide.
    """
    dim_key = dim_key or key
    keys = dim.select(F.col(dim_key).alias("__k"))
    flags = keys.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("__k").isNull()).alias("nulls"),
    ).first()
    if flags["nulls"] > 0:
        return df.where(F.lit(False))
    if flags["rows"] == 0:
        return df
    present = keys.distinct()
    return df.where(F.col(key).isNotNull()).join(present, df[key] == present["__k"], "left_anti")


def bounded_broadcast(df: DataFrame, limit: int) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``limit`` rows, else unchanged.

    The row count is measured (one job), so a broadcast never carries a side
    whose size is not known to be small; above the bound the planner's shuffle
    join is kept.
    """
    return F.broadcast(df) if df.count() <= limit else df
