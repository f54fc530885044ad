"""Scalar column expressions used across the pipeline.

All of them compile to built-in Catalyst expressions, so they stay inside
whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(c: ColumnOrName) -> Column:
    """Trim leading and trailing spaces and upper-case (used for vehicle makes)."""
    return F.upper(F.trim(_col(c)))


def zero_to_null(c: ColumnOrName) -> Column:
    """Treat 0 as missing: 0 becomes NULL, everything else is kept."""
    return F.nullif(_col(c), F.lit(0))


def join_array(c: ColumnOrName, sep: str = ", ") -> Column:
    """Array of strings to delimited text; an empty array gives empty text."""
    return F.array_join(_col(c), sep)


def surrogate_key(*cols: ColumnOrName, sep: str = "|") -> Column:
    """MD5 hash (32 lower-case hex digits) of the parts joined by ``sep``.

    Each part is cast to text and a NULL part counts as empty text, so the key is
    never NULL. ``concat_ws`` alone would skip NULL parts and shift the others.
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit("")) for c in cols]
    return F.md5(F.concat_ws(sep, *parts))


def ratio_half_up(num: ColumnOrName, den: ColumnOrName, digits: int) -> Column:
    """``num / den`` rounded half away from zero to ``digits`` decimals, as a double.

    Both inputs are whole numbers (counts, sums of integers); the rounding is done
    in exact integer arithmetic, so a value that is exactly half-way in decimal
    never falls on the wrong side because of binary floating point. NULL when the
    denominator is NULL or 0.
    """
    n = _col(num).cast("bigint")
    d = _col(den).cast("bigint")
    scale = 10**digits
    top = F.abs(n) * F.lit(2 * scale) + F.abs(d)
    bottom = F.abs(d) * F.lit(2)
    mag = ((top - top % bottom) / bottom).cast("bigint")
    signed = F.when((n < 0) != (d < 0), -mag).otherwise(mag)
    return F.when(d.isNull() | (d == 0), F.lit(None).cast("double")).otherwise(
        signed.cast("double") / F.lit(float(scale))
    )


def format_time(ts: ColumnOrName, pattern: str) -> Column:
    """Format a timestamp with a datetime pattern (e.g. ``yyyy-MM-dd HH:mm``)."""
    return F.date_format(_col(ts), pattern)


def batch_id_for(ts: ColumnOrName) -> Column:
    """Load batch id: ``batch_`` followed by the load start as ``yyyyMMdd_HHmmss``."""
    return F.concat(F.lit("batch_"), F.date_format(_col(ts), "yyyyMMdd_HHmmss"))
