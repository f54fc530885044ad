"""Window operators over aggregated rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltstack.functions import ratio_half_up


def period_growth(df: DataFrame, period: str, value: str, prev_alias: str, pct_alias: str, digits: int = 1) -> DataFrame:
    """Previous row's value (ascending ``period``, NULL period last) and percent change.

    The previous row is the previous period *present*, not ``period - 1``. The
    percentage is NULL on the first row and when the previous value is 0. Meant
    for one row per period (already aggregated), so the single ordered window
    holds one row per period.
    """
    w = Window.orderBy(F.col(period).asc_nulls_last())
    prev = F.lag(F.col(value)).over(w)
    out = df.withColumn(prev_alias, prev)
    return out.withColumn(
        pct_alias,
        ratio_half_up(F.lit(100) * (F.col(value) - F.col(prev_alias)), F.col(prev_alias), digits),
    )


def rank_by(df: DataFrame, measure: str, alias: str) -> DataFrame:
    """``1 +`` number of rows with a larger ``measure`` (ties share a rank, gaps follow)."""
    return df.withColumn(alias, F.rank().over(Window.orderBy(F.col(measure).desc())))


def share_of_parent(df: DataFrame, parent: Sequence[str], measure: str, alias: str, digits: int) -> DataFrame:
    """``100 * measure / sum(measure) over the parent group``, rounded half-up."""
    total = F.sum(F.col(measure)).over(Window.partitionBy(*parent))
    return df.withColumn(alias, ratio_half_up(F.lit(100) * F.col(measure), total, digits))
