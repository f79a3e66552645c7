"""Helpers shared by the operators: saved intermediate tables, objects kept by
Python workers, and text columns seen as one array of bytes."""

from __future__ import annotations

import gc
import sys
import types
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickpulse.session import new_work_dir

#: Text handled at once by the array kernels; a longer single text goes alone.
CHUNK_BYTES, CHUNK_ROWS = 1 << 17, 500

#: Rows that Spark hands to a Python worker at once while a table is saved, so that few texts are in memory.
BATCH_ROWS = 1000


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared work folder, and read back.

    Later steps read only the columns they need, nothing upstream runs twice,
    and a lost executor costs no more than the tasks it was running.
    """
    path = new_work_dir(df.sparkSession, name)
    conf, rows = df.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = conf.get(rows)
    conf.set(rows, BATCH_ROWS)
    try:
        df.write.parquet(path)
    finally:
        conf.set(rows, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def per_worker(key: str, make: Callable[[], object]) -> object:
    """``make()``, called once in each Python worker and kept for its later tasks."""
    kept = sys.modules.setdefault("_clickpulse_kept", types.ModuleType("_clickpulse_kept"))
    if not hasattr(kept, key):
        setattr(kept, key, make())
    return getattr(kept, key)


def free_worker() -> None:
    """Drop what ``per_worker`` keeps, for tasks that need the memory and not those objects."""
    if sys.modules.pop("_clickpulse_kept", None):
        gc.collect()


def text_chunks(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Runs of rows as (rows, bytes, bounds): row ``i`` is ``bytes[bounds[i]:bounds[i + 1]]``.

    A null text is empty.  The bytes are views of the Arrow buffer, not copies.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    wide = texts.cast(pa.large_string())
    if wide.null_count:
        wide = wide.fill_null("")
    n = len(wide)
    if not n:
        return
    _, offsets, data = wide.buffers()
    bounds = np.frombuffer(offsets, np.int64)[wide.offset:wide.offset + n + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(bounds, bounds[first] + CHUNK_BYTES, side="right")) - 1
        last = min(n, first + CHUNK_ROWS, max(last, first + 1))
        yield slice(first, last), raw[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        first = last


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` within each [bounds[i], bounds[i + 1]); empty segments give 0."""
    total = np.concatenate([np.zeros(1, values.dtype if values.dtype.kind == "f" else np.int64), np.cumsum(values)])
    return total[bounds[1:]] - total[bounds[:-1]]


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit values from 64-bit values (the SplitMix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``raw[start:end]``, by one running sum over all bytes.

    Every byte value has a random 64-bit number; a span's hash is the polynomial
    of its numbers in an odd base, modulo 2**64, mixed with its length.
    """
    base, inverse = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)
    numbers = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
    n = len(raw)
    powers = np.full(n + 1, base, np.uint64)
    powers[0] = 1
    np.cumprod(powers, out=powers)
    back = np.full(n + 1, inverse, np.uint64)
    back[0] = 1
    np.cumprod(back, out=back)
    running = np.zeros(n + 1, np.uint64)
    np.cumsum(numbers[raw] * powers[:n], out=running[1:])
    found = (running[ends] - running[starts]) * back[starts]
    return mixed(found + (ends - starts).astype(np.uint64) * np.uint64(0xA0761D6478BD642F))


def is_blank(raw: np.ndarray) -> np.ndarray:
    """True at the white space that separates words: space and U+0009 to U+000D."""
    return (raw == 32) | ((raw >= 9) & (raw <= 13))


def word_spans(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, words before each row's end) of the words in all rows."""
    inside = ~is_blank(raw)
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    filled = bounds[:-1][bounds[:-1] < bounds[1:]]
    begins[filled] = inside[filled]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    last = bounds[1:][bounds[:-1] < bounds[1:]] - 1
    stops[last] = inside[last]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, bounds)
