"""Shared helpers of the text operators: byte-bounded Arrow batches, text as
numpy bytes, and results written to the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import ship_package

# Text that one numpy pass works on; a longer document is a slice of its own.
SLICE_BYTES = 4 << 20
# The same for passes whose arrays take up to a hundred times the text.
SMALL_SLICE_BYTES = 1 << 20
# Arrays with a number for each byte cover so many bytes at a time, which bounds the memory for a long text.
STRIDE_BITS = 16
STRIDE = 1 << STRIDE_BITS


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows holding about ``limit`` bytes of ``column``."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)
    pa.default_memory_pool().release_unused()  # the worker lives on, and other tasks need the memory


def raw_texts(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The UTF-8 bytes of each text, empty for null."""
    return [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]


def joined(texts: list[bytes], gap: bytes = b"\0") -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array with ``gap``, one byte, after each, and where each starts
    (one more entry than texts)."""
    starts = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=starts[1:])
    return np.frombuffer(gap.join([*texts, b""]), np.uint8), starts


def word_bounds(data: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of bytes that ``is_word`` (a table of 256) accepts."""
    edges, before = [np.zeros(0, np.int64)], False
    for at in range(0, len(data), STRIDE):
        inside = is_word[data[at : at + STRIDE]]
        edges.append(np.flatnonzero(np.diff(inside, prepend=before)) + at)
        before = inside[-1]
    if before:
        edges.append(np.array([len(data)]))
    found = np.concatenate(edges)
    return found[::2].copy(), found[1::2].copy()


# Words are runs of anything but ASCII white space.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

_BASE = 0x9E3779B97F4A7C15 | 1


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``, from 1 on."""
    steps = np.full(n, base % (1 << 64), np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


_UP, _DOWN = _powers(_BASE, STRIDE), _powers(pow(_BASE, -1, 1 << 64), STRIDE)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits depend on all input bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span: equal spans have equal hashes wherever they lie.
    Both starts and ends must ascend."""
    strides = len(data) // STRIDE + 1
    up, down = (_powers(pow(_BASE, e * STRIDE, 1 << 64), strides) for e in (1, -1))
    low, high, total = np.zeros(len(start), np.uint64), np.zeros(len(start), np.uint64), np.uint64(0)
    for k in range(strides):
        at = k * STRIDE
        part = data[at : at + STRIDE]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part + np.uint64(1)) * _UP[: len(part)], out=sums[1:])
        for places, out in ((start, low), (end, high)):
            a, b = np.searchsorted(places, (at, at + STRIDE))
            out[a:b] = sums[places[a:b] - at] * up[k] + total
        total = (sums[-1:] * up[k] + total)[0]
    return mix((high - low) * _DOWN[start & (STRIDE - 1)] * down[start >> STRIDE_BITS] + (end - start).astype(np.uint64))


def lowered(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    table = np.arange(256, dtype=np.uint8)
    table[0x41:0x5B] += 32
    return table[data]


def with_package(df: DataFrame) -> DataFrame:
    """``df`` itself, after making this package importable on the executors, and bounding
    the batches in which rows go there by bytes, as rows may hold long texts."""
    ship_package(df.sparkSession)
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", SLICE_BYTES)
    return df


def held_out(modulus: int, column: str = "doc_id", remainder: int = 2):
    """Rows kept from training: the CRC-32 of the id's text leaves this remainder."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % modulus == remainder
