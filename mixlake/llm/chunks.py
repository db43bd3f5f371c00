"""Contiguous byte buffers of texts for vectorized NumPy processing, and rolling hashes over their spans."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

CHUNK_BYTES = 2**17

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20

WHITESPACE = b" \t\n\x0b\x0c\r"

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)

# From about twice this length, polynomial hashes modulo 2^64 collide for certain strings regardless of the base.
_MAX_SAFE_SPAN_BYTES = 512


def byte_lookup_table(byte_values: Iterable[int]) -> np.ndarray:
    """Build a 256-entry boolean lookup table for membership in ``byte_values``."""
    return np.isin(np.arange(256), list(byte_values))


_NOT_WHITESPACE = ~byte_lookup_table(WHITESPACE)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert segment ``lengths`` to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into a single array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


class TextChunk:
    """A batch of texts concatenated in ``data``, each followed by a newline. Text ``i`` starts at ``offsets[i]``."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        self.data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        self.offsets = lengths_to_offsets([len(text) + 1 for text in texts])
        self.lengths = np.diff(self.offsets) - 1

    def __len__(self) -> int:
        return len(self.lengths)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position. ``positions`` must be in ascending order."""
        return np.repeat(
            np.arange(len(self)), np.diff(np.searchsorted(positions, self.offsets))
        )

    def totals(self, per_byte_counts: np.ndarray) -> np.ndarray:
        """Sum the per-byte counts for each text."""
        return np.add.reduceat(per_byte_counts, self.offsets[:-1], dtype=np.int64)

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and exclusive end offsets of words delimited by ASCII whitespace."""
        boundaries = np.flatnonzero(
            np.diff(_NOT_WHITESPACE.take(self.data), prepend=False)
        )
        return boundaries[::2], boundaries[1::2]


def iter_utf8_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Yield each text as UTF-8 bytes, treating nulls as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    for start in range(0, len(binary), 64):
        yield from binary.slice(start, 64).to_pylist()


def iter_chunks(texts: Iterable[bytes]) -> Iterator[TextChunk]:
    """Batch texts, in order, into chunks sized for the CPU cache. An oversized text ends its chunk and is not split."""
    buffer, size = [], 0
    for text in texts:
        buffer.append(text)
        size += len(text) + 1
        if size >= CHUNK_BYTES:
            yield TextChunk(buffer)
            buffer, size = [], 0
    if buffer:
        yield TextChunk(buffer)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless the session already sets a limit.

    Both the JVM and its Python workers retain buffers several times the size of their largest batch.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def make_text_udf(
    chunk_fn: Callable[[TextChunk], np.ndarray | pa.Array], sql_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from a function that returns one value per text in a chunk."""
    limit_arrow_batch_size(SparkSession.active())

    @arrow_udf(sql_type)
    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [pa.array(chunk_fn(chunk)) for chunk in iter_chunks(iter_utf8_bytes(texts))]
        )

    return apply


class RollingHash:
    """A 64-bit polynomial rolling hash that uses prefix sums to hash spans of ``data`` in constant time."""

    def __init__(self, data: np.ndarray) -> None:
        self._data = data
        self._sums = np.zeros(len(data) + 1, np.uint64)
        terms = np.full(len(data), _HASH_BASE, np.uint64).cumprod()
        terms *= data + np.uint16(1)
        terms.cumsum(out=self._sums[1:])
        self._unshift = np.full(len(data) + 1, _HASH_BASE_INVERSE, np.uint64).cumprod()

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hash of each ``[start, end)`` span."""
        hashes = (self._sums[ends] - self._sums[starts]) * self._unshift[starts]
        for span_idx in np.flatnonzero(ends - starts > _MAX_SAFE_SPAN_BYTES):
            hashes[span_idx] ^= np.uint64(
                zlib.crc32(self._data[starts[span_idx] : ends[span_idx]])
            )
        return mix64(hashes)

    def sliding(self, window_size: int) -> np.ndarray:
        """Return a hash of every sliding window of ``window_size`` bytes."""
        return (self._sums[window_size:] - self._sums[:-window_size]) * self._unshift[
            :-window_size
        ]
