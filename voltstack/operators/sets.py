"""Set operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_counts(parts: Sequence[tuple[str, DataFrame, Column]], label: str = "layer", value: str = "row_count") -> DataFrame:
    """``UNION ALL`` of one-row aggregates, each tagged with a label.

    ``parts`` holds ``(label, frame, aggregate)``; each frame is reduced to one
    row by its own aggregate.
    """
    out = None
    for name, frame, agg in parts:
        row = frame.agg(agg.cast("bigint").alias(value)).select(F.lit(name).alias(label), value)
        out = row if out is None else out.unionByName(row)
    return out
