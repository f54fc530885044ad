"""Keep-the-newest-row deduplication and its complement."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).desc() if isinstance(c, str) else c for c in order]


def dedup_latest(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Keep one row per ``keys`` value: the first by ``order`` (column names sort descending).

    NULL keys form one group. Filtering ``row_number() == 1`` lets Spark plan a
    partial ``WindowGroupLimit`` before the shuffle, so each map task forwards at
    most one row per key; a key holding a large share of all rows is reduced
    map-side instead of landing whole in one task.
    """
    w = Window.partitionBy(*keys).orderBy(*_order(order))
    rn = "__rn"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def losers_with_winner(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    winner_cols: dict[str, str],
    null_salts: int = 64,
) -> DataFrame:
    """Every row of ``df`` except one copy of its group's winner, with winner columns attached.

    ``df`` holds ``key`` and the ``order`` columns only (plus anything the caller
    wants carried). Identical rows are first collapsed into one row with a
    multiplicity (a map-side combinable aggregate), the winner is picked per key
    with :func:`dedup_latest`, and the multiplicity is expanded again at the end, so
    identical copies of a row appear once per extra copy. ``winner_cols`` maps an
    output name to the winner column it copies.

    All NULL keys form one group, which dirty input can make arbitrarily large:
    its rows are spread over ``null_salts`` join keys and its single winner row is
    repeated once per salt, so no task receives the whole group. Other hot keys
    are left to adaptive execution's skew-join splitting.
    """
    cols = [key, *[c for c in order if c != key]]
    carried = [c for c in df.columns if c not in cols]
    grouped = df.groupBy(*cols, *carried).agg(F.count(F.lit(1)).alias("__copies"))
    salt = F.when(F.col(key).isNull(), F.pmod(F.xxhash64(*order), F.lit(null_salts))).otherwise(F.lit(0))
    grouped = grouped.withColumn("__salt", salt.cast("int"))
    winners = dedup_latest(grouped.select(*cols), [key], order).select(
        F.col(key).alias("__wkey"),
        *[F.col(c).alias(f"__w_{c}") for c in order],
        F.explode(
            F.when(F.col(key).isNull(), F.sequence(F.lit(0), F.lit(null_salts - 1))).otherwise(F.array(F.lit(0)))
        ).alias("__wsalt"),
    )
    on = grouped[key].eqNullSafe(winners["__wkey"]) & (grouped["__salt"] == winners["__wsalt"])
    joined = grouped.join(winners, on, "inner")
    is_winner = F.lit(True)
    for c in order:
        is_winner = is_winner & F.col(c).eqNullSafe(F.col(f"__w_{c}"))
    extra = F.col("__copies") - F.when(is_winner, 1).otherwise(0)
    out = joined.where(extra > 0).withColumn("__n", F.explode(F.sequence(F.lit(1), extra)))
    return out.select(
        *cols,
        *carried,
        *[F.col(f"__w_{src}").alias(name) for name, src in winner_cols.items()],
    )
