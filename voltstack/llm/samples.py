"""Bounded random samples of labelled documents for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sampled(df: DataFrame, limit: int, *keys: str) -> DataFrame:
    """About ``limit`` rows at most, picked by a hash of ``keys``: the same rows every time."""
    rows = df.count()
    if rows <= limit:
        return df
    # The hash covers all 64-bit integers evenly, so any share of the rows can be taken.
    return df.where(F.xxhash64(F.lit("sample"), *keys) < (limit << 64) // rows - (1 << 63))


def labels_of(labels: DataFrame, label: str, limit: int, id_column: str = "doc_id") -> DataFrame:
    """At most about ``limit`` labelled ids, one row each; of contradicting labels, the larger counts."""
    known = labels.where(F.col(id_column).isNotNull() & F.col(label).isNotNull())
    return sampled(known.groupBy(id_column).agg(F.max(label).cast("double").alias("label")), limit, id_column)


def one_per_id(df: DataFrame) -> DataFrame:
    """One row for each ``id`` of ``df``, picked by a hash of its ``text``: a frequent id weighs no more than others."""
    row = F.min_by(F.struct(*df.columns), F.xxhash64("text")).alias("row")
    return df.groupBy("id").agg(row).select("row.*")


def fold(*keys: str) -> Column:
    """A number in [0, 1) per row for splitting a sample into parts."""
    return F.pmod(F.xxhash64(F.lit("fold"), *keys), F.lit(1000)) / 1000
