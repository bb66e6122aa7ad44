"""Python functions over the texts of a table, in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

SLICE_BYTES = 1 << 19
TEXT = "__text"


def _slices(sizes: list[int]) -> Iterator[tuple[int, int]]:
    """Ranges of rows with at most SLICE_BYTES of text each; a longer text stands alone."""
    start = total = 0
    for i, size in enumerate(sizes):
        if i > start and total + size > SLICE_BYTES:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)


def annotate(docs: DataFrame, start: Callable[[], Callable[[list], list]], columns: str, *,
             text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Append columns computed from each row's text.

    ``start`` runs once in every task and returns the function that turns a
    list of UTF-8 texts (None for null) into one list or array per column
    named in the DDL string ``columns``. ``keep`` names the input columns to
    carry along, all of them by default. A new column replaces an input column
    of the same name. Rows never leave their partition.
    """
    added = T.StructType.fromDDL(columns)
    kept = [c for c in (docs.columns if keep is None else keep) if c not in added.names]
    source = docs.select(*(F.col(f"`{c}`") for c in kept))
    if text_col in kept and dict(source.dtypes)[text_col] == "string":
        at = kept.index(text_col)  # the text travels once
    else:
        at = len(kept)
        source = docs.select(*(F.col(f"`{c}`") for c in kept), F.col(f"`{text_col}`").cast("string").alias(TEXT))
    schema = T.StructType([*source.schema.fields[:len(kept)], *added.fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            column = batch.column(at).cast(pa.binary())
            for a, b in _slices(pc.fill_null(pc.binary_length(column), 0).to_pylist()):
                new = [pa.array(values, field.type) for values, field
                       in zip(work(column.slice(a, b - a).to_pylist()), list(arrow)[len(kept):], strict=True)]
                old = [batch.column(i).slice(a, b - a) for i in range(len(kept))]
                yield pa.RecordBatch.from_arrays([*old, *new], names=arrow.names)
        del work
        pa.default_memory_pool().release_unused()  # the worker process lives on for other tasks

    return source.mapInArrow(run, schema)


def number_words(split: list[list[bytes]]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Distinct words of several texts in order of appearance, the number of each word in text order, and words per text."""
    words = list(chain.from_iterable(split))
    table = dict.fromkeys(words)
    table = dict(zip(table, range(len(table)), strict=True))
    return (list(table), np.fromiter(map(table.__getitem__, words), np.int64, len(words)),
            np.fromiter(map(len, split), np.int64, len(split)))
