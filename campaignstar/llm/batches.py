"""Running numpy code over text tables, and folds of their rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 4_000_000


def slices(batch: pa.RecordBatch, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about `limit` bytes of text (first
    column), so that memory follows the longest text and not the batch."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(0)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def map_texts(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema) -> DataFrame:
    """Apply `function` to slices of a frame whose first column is a text."""
    def run(batches):
        for batch in batches:
            for part in slices(batch):
                yield function(part)

    return df.mapInArrow(run, schema)


def filter_texts(df: DataFrame, text: str, accept: Callable[[list], np.ndarray]) -> DataFrame:
    """The rows whose text `accept` marks True. `accept` gets a list of texts
    (None for NULL). Every column passes through unchanged, in one pass."""
    at = df.columns.index(text)

    def run(batches):
        for batch in batches:
            for start, part in _placed(batch, at):
                yield batch.slice(start, part.num_rows).filter(pa.array(accept(part.column(0).to_pylist())))

    return df.mapInArrow(run, df.schema)


def _placed(batch: pa.RecordBatch, at: int) -> Iterator[tuple[int, pa.RecordBatch]]:
    start = 0
    for part in slices(pa.RecordBatch.from_arrays([batch.column(at)], names=["text"])):
        yield start, part
        start += part.num_rows


def fold_of(key: Column, folds: int) -> Column:
    """A row's fold, 0 to folds - 1, from the CRC-32 of its key as text; a NULL
    key counts as an empty text."""
    return (F.crc32(F.coalesce(key.cast("string"), F.lit(""))) % folds).cast("int")
