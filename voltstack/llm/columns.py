"""Add a column computed in Python, batch by batch and with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

BATCH_BYTES = 8 << 20

_held: dict[str, object] = {}


def held(name: str, make: Callable[[], object]) -> object:
    """``make()``, kept in this Python worker for its next tasks, until one of them needs nothing or something else."""
    if name not in _held:
        _held.clear()
        _held[name] = make()
    return _held[name]


def release() -> None:
    """Let go of what earlier tasks of this Python worker kept."""
    _held.clear()


def free_name(name: str, taken: Iterable[str]) -> str:
    """``name``, with underscores in front if columns in ``taken`` are called so."""
    taken = {t.lower() for t in taken}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def _slices(column: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``BATCH_BYTES`` values each, or one row."""
    lengths = pc.binary_length(column) if pa.types.is_string(column.type) else pc.list_value_length(column)
    start, held = 0, 0
    for i, size in enumerate(pc.fill_null(lengths, 0).to_pylist()):
        if i > start and held + size > BATCH_BYTES:
            yield start, i
            start, held = i, 0
        held += size
    if start < len(column):
        yield start, len(column)


def add_columns(
    df: DataFrame, source: str, added: dict[str, T.DataType], convert: Callable[[pa.Array], list[pa.Array]], keep_source: bool = True, holds: bool = False
) -> DataFrame:
    """``df`` with the columns ``added``: ``convert`` applied to the text or array column ``source``.

    ``convert`` gets Arrow arrays of a few megabytes. Other columns pass unchanged; those that
    are already called like an added one are replaced. ``source`` is dropped unless ``keep_source``.
    ``holds`` says that ``convert`` uses :func:`held`; otherwise what a worker kept is let go first.
    """
    names = [c for c in df.columns if c not in added and (keep_source or c != source)]
    schema = T.StructType([*[df.schema[c] for c in names], *[T.StructField(n, kind) for n, kind in added.items()]])
    at, places = df.columns.index(source), [df.columns.index(c) for c in names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not holds:
            release()
        for batch in batches:
            for start, end in _slices(batch.column(at)):
                part = batch.slice(start, end - start)
                made = convert(part.column(at))
                yield pa.RecordBatch.from_arrays([*[part.column(i) for i in places], *made], [*names, *added])

    return df.mapInArrow(run, schema)


def add_column(
    df: DataFrame, source: str, name: str, kind: T.DataType, convert: Callable[[pa.Array], pa.Array], keep_source: bool = True, holds: bool = False
) -> DataFrame:
    """:func:`add_columns` for a single column."""
    return add_columns(df, source, {name: kind}, lambda column: [convert(column)], keep_source, holds)


def arrays_of(rows: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    """One Arrow list per numpy array."""
    ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(rows) if rows else [], kind))
