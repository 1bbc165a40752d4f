"""Whole texts as byte arrays: words, lines and their hashes for many rows at once.

Arrow keeps a column of texts as one UTF-8 buffer, so words are found and
hashed with a few array operations per block instead of a loop per word.
Blocks end at row borders and hold about ``BLOCK_BYTES``, or one longer text.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, StructField, StructType

BLOCK_BYTES = 1 << 20

WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True

LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32

_BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_PLACES = np.random.default_rng(21).integers(1, 2**63, 16, dtype=np.uint64) | np.uint64(1)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def bound_batches(spark: SparkSession, most: str = "8m") -> None:
    """Pass rows to Python tasks in batches of at most ``most`` bytes, since texts can be long.

    Holds for the session from now on.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", most)


def release_memory() -> None:
    """Give memory that is free but still held by this process back to the system."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # not every C library has it
        trim(0)


def releasing(step: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A step on batches that releases its memory at the end of a task.

    Python workers stay for later tasks.  Several wait while others work, and
    each would hold about as much as its largest task took.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from step(batches)
        release_memory()

    return run


def releasing_groups(step: Callable[[pa.Table], pa.Table]) -> Callable[[pa.Table], pa.Table]:
    """Like :func:`releasing`, for a step on groups: it releases memory after each large one."""

    def run(table: pa.Table) -> pa.Table:
        found = step(table)
        if table.nbytes > BLOCK_BYTES:
            release_memory()
        return found

    return run


def utf8_rows(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text or binary column and the row bounds in them; NULL counts as empty."""
    kind = pa.large_binary() if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else pa.large_string()
    column = pc.fill_null(column.cast(kind), pa.scalar("" if kind == pa.large_string() else b"", kind))
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def text_blocks(column: pa.Array, most: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, end row, bytes, row bounds)`` of consecutive blocks of whole rows."""
    data, bounds = utf8_rows(column)
    first, rows = 0, len(bounds) - 1
    while first < rows:
        end = max(first + 1, int(np.searchsorted(bounds, bounds[first] + most, "right")) - 1)
        yield first, end, data[bounds[first] : bounds[end]], bounds[first : end + 1] - bounds[first]
        first = end


def squeeze(rows: DataFrame) -> DataFrame:
    """Rows with their ``text`` compressed, to be shuffled at about half the size; see :func:`unsqueeze`."""

    @releasing
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor()
        for batch in batches:
            packed = [None if text is None else compressor.compress(text.as_buffer()) for text in (x if x.is_valid else None for x in batch.column("text"))]
            yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(packed, pa.binary()))

    fields = [StructField(f.name, BinaryType() if f.name == "text" else f.dataType) for f in rows.schema]
    return rows.mapInArrow(pack, StructType(fields))


def unsqueeze(column: pa.Array) -> pa.Array:
    """The texts of a column that :func:`squeeze` compressed."""
    decompressor = zstandard.ZstdDecompressor()
    return pa.array([None if x is None else decompressor.decompress(x) for x in column.to_pylist()], pa.binary()).cast(pa.string())


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all of them."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, for positions below ``size``."""
    if len(_powers[0]) < size:
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            np.multiply.accumulate(table, out=table)
            _powers[k] = table
    return _powers[0][:size], _powers[1][:size]


class SpanHasher:
    """64-bit hashes of any byte spans of one block, in constant time each."""

    def __init__(self, data: np.ndarray) -> None:
        powers, self._inverse = _power_tables(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * powers[:-1], out=self._sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts] + (ends - starts).astype(np.uint64))


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words of a block, and per row the index of its first word.

    Words are maximal runs without space, tab, line feed, vertical tab, form
    feed and carriage return; the last array has one more entry than rows.
    """
    inner = ~WHITE[data]
    begins, stops = inner.copy(), inner.copy()
    begins[1:] &= ~inner[:-1]
    stops[:-1] &= ~inner[1:]
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inner[edges]
    stops[edges - 1] = inner[edges - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, bounds)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every window of ``size`` consecutive word hashes, row borders ignored."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(count, size, np.uint64)
    for k in range(size):
        total += words[k : k + count] * _PLACES[k]
    return mix(total)


def windows_inside(first_word: np.ndarray, size: int) -> np.ndarray:
    """For each word, whether a window of ``size`` words that starts there stays in its row."""
    inside = np.ones(int(first_word[-1]), bool)
    for k in range(1, size):
        last = first_word[1:] - k
        inside[last[last >= first_word[:-1]]] = False
    return inside
