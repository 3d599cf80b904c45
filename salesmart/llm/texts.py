"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: What separates words beside the blank: tab, line feed, vertical tab, form feed, carriage return.
BLANKS = r"[\x09-\x0D]"
#: Bytes of a batch that Python works on at a time: its lists and indexes take several times the size of their data.
AT_ONCE = 1 << 21


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it.

    Catalyst may copy a plain column expression into every place that names
    it, inside a lambda even once per array element.
    """
    return F.transform(F.array(value), body)[0]


def filled(text: str | Column) -> Column:
    """The text, or an empty one for null."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def words(text: Column) -> Column:
    """The words of a non-null text, in order. Splitting at one character costs far less than at a pattern."""
    return F.array_remove(F.split(F.regexp_replace(text, BLANKS, " "), " "), "")


def parts(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """The batch in consecutive parts that each hold about ``AT_ONCE`` bytes of a column of lists, texts or bytes."""
    values = batch.column(column)
    width = values.type.value_type.bit_width // 8 if pa.types.is_nested(values.type) else 1
    lengths = pc.list_value_length(values) if pa.types.is_nested(values.type) else pc.binary_length(values)
    size = np.cumsum(pc.fill_null(lengths, 0).to_numpy(zero_copy_only=False), dtype=np.int64) * width
    starts = [0, *(np.flatnonzero(np.diff(size // AT_ONCE)) + 1).tolist(), len(size)]
    for start, end in pairwise(starts):
        yield batch.slice(start, end - start)


def map_texts(
    df: DataFrame,
    text: str,
    fields: str,
    start: Callable[[], Callable[[list[bytes]], list[pa.Array]]],
    keep: list[str] | None = None,
) -> DataFrame:
    """Add columns that Python computes from whole texts, one Arrow batch at a time.

    ``start`` runs once in each task and returns the function that turns some
    texts (UTF-8; null gives an empty one) into one array for each of
    ``fields``. ``keep`` names the columns to carry along (all by default).
    """
    new = StructType.fromDDL(fields)
    kept = [c for c in (df.columns if keep is None else keep) if c not in new.fieldNames()]
    source = df.select(*[F.col(f"`{c}`") for c in kept], filled(F.col(f"`{text}`").cast("string")).cast("binary").alias("_text"))
    names = [*kept, *new.fieldNames()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = start()
        for batch in batches:
            for part in parts(batch, batch.num_columns - 1):
                columns = [*part.columns[:-1], *made(part.column(part.num_columns - 1).to_pylist())]
                yield pa.RecordBatch.from_arrays(columns, names)

    return source.mapInArrow(run, StructType([*source.schema.fields[:-1], *new.fields]))
