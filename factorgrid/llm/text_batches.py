"""Slices of Arrow batches with a bounded amount of text."""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20


def release_memory() -> None:
    """Give back what is freed: Python processes outlive their tasks and share the executor's memory.

    The C library keeps freed memory for later use unless it is asked to return it.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def text_slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES,
                most_rows: int = 1 << 30) -> Iterator[pa.RecordBatch]:
    """The batches in order, cut so that each slice has about ``limit`` bytes in ``column`` or a single row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes.astype(np.int64)) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, stop in zip(cuts[:-1], cuts[1:]):
            for at in range(start, stop, most_rows):
                yield batch.slice(at, min(stop - at, most_rows))
    release_memory()
