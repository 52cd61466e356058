"""Shared pieces: word expressions, Arrow-batch columns and written intermediate tables."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from carelake.session import written

__all__ = ["SPACE", "append_columns", "keep_where", "slices", "texts_of", "words_of", "written"]

# ASCII white space; a word is a longest run of anything else.
SPACE = r"[ \t-\r]+"


def words_of(text: Column) -> Column:
    """The words of a text as an array; empty for null and for blank texts."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def slices(batch: pa.RecordBatch, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """A batch in parts of about ``size`` bytes, to bound what is held at once; a row is never split."""
    rows = max(1, batch.num_rows * size // max(1, batch.nbytes))
    return (batch.slice(i, rows) for i in range(0, batch.num_rows, rows))


def append_columns(df: DataFrame, fields: T.StructType, start: Callable[[], Callable[[pa.RecordBatch], list]]) -> DataFrame:
    """``df`` with columns computed in Python from whole Arrow batches.

    ``start`` runs once per task and returns the function that maps a batch to one
    value list per field, so caches live as long as the task. A column of ``df``
    that has the name of a new one (in any case) is replaced.
    """
    new = {f.name.lower() for f in fields}
    keep = [f for f in df.schema if f.name.lower() not in new]
    names = [f.name for f in keep]
    types = [to_arrow_type(f.dataType) for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in itertools.chain.from_iterable(map(slices, batches)):
            made = [v if isinstance(v, pa.Array) else pa.array(v, t) for v, t in zip(compute(batch), types)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(n) for n in names] + made, names + [f.name for f in fields])

    return df.mapInArrow(run, T.StructType(keep + list(fields)))


def texts_of(batch: pa.RecordBatch, column: str) -> list[str]:
    """A text column of a batch with nulls as empty texts."""
    return [t or "" for t in batch.column(column).to_pylist()]


def keep_where(docs: DataFrame, add: Callable[[DataFrame], DataFrame], condition: str, needs: tuple[str, ...] = ("doc_id", "text")) -> DataFrame:
    """The rows of ``docs`` for which ``condition`` holds on columns that ``add`` appends; the columns stay those of ``docs``.

    All but the columns that ``add`` ``needs`` bear other names meanwhile, so none can clash.
    """
    aside = {c: c if c in needs else f"_own_{n}" for n, c in enumerate(docs.columns)}
    return add(docs.withColumnsRenamed(aside)).where(condition).select(
        *[F.col(f"`{a}`").alias(c) for c, a in aside.items()])
