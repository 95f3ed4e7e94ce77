"""Batches of text on their way to Python."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


#: The C library's way to hand back freed memory, where it has one.
_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)


def release_memory() -> None:
    """Give what is free back to the system. A Python worker lives on beside those of other stages, which need it."""
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)


def bound_text_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Send at most ``rows`` documents at a time to Python, unless the session sets its own number.

    Spark's default of 10,000 suits numbers; as many documents, some of them long, take hundreds of
    megabytes in every Python worker.
    """
    if _ROWS not in spark.conf.getAll:
        spark.conf.set(_ROWS, str(rows))


def text_runs(batches: Iterator[pa.RecordBatch], most: int, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Whole rows with about ``most`` bytes of text; a longer text comes alone."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy().astype(np.int64))
        row = 0
        while row < len(batch):
            end = max(row + 1, int(np.searchsorted(size, (size[row - 1] if row else 0) + most, "right")))
            yield batch[row:end]
            row = end
