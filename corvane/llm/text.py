"""Text columns as byte arrays, and hashes of their substrings.

Arrow hands a task the UTF-8 bytes of many texts in one buffer.  The helpers
here let an operator work on that buffer with numpy instead of on one Python
string at a time.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corvane.session import work_dir

SLICE_BYTES = 1 << 19
CACHE_ENTRIES = 100_000
CACHED_CHARS = 32
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)


class PieceCache(dict):
    """Results by short string, kept by a Python worker from task to task and
    emptied when full."""

    def __init__(self, entries: int = CACHE_ENTRIES):
        super().__init__()
        self._entries = entries

    def learn(self, pieces, results) -> None:
        if len(self) > self._entries:
            self.clear()
        self.update((p, r) for p, r in zip(pieces, results) if len(p) <= CACHED_CHARS)


@functools.lru_cache(maxsize=1)
def worker_cache(purpose: str, vocabulary: int, entries: int = CACHE_ENTRIES) -> PieceCache:
    """The worker's cache for one purpose and vocabulary (by its hash)."""
    return PieceCache(entries)


@dataclass
class TextSlice:
    """Texts of consecutive rows: row ``first + i`` is
    ``data[offsets[i]:offsets[i + 1]]``; a null text has no bytes."""

    first: int
    offsets: np.ndarray
    data: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_slices(texts: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """The rows of a string column in slices of about ``most_bytes`` (a longer
    text is a slice of its own)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    n = len(texts)
    if n == 0:
        return
    _, where, data = texts.buffers()
    offsets = np.frombuffer(where, np.int64)[texts.offset:texts.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    start = 0
    while start < n:
        end = int(np.searchsorted(offsets, offsets[start] + most_bytes, side="right")) - 1
        end = min(max(end, start + 1), n)
        own = offsets[start:end + 1]
        yield TextSlice(start, own - own[0], data[own[0]:own[-1]])
        start = end


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_to(n: int) -> list[np.ndarray]:
    """Powers 0 to n at least of the base and of its inverse, kept for reuse."""
    if len(_powers[0]) <= n:
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full((n >> 16) + 1 << 16, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers


class SubstringHashes:
    """64-bit hashes of any substrings of a sequence, each in constant time.

    Equal substrings have equal hashes wherever they stand, so the hashes of
    different texts, tasks and runs can be compared.
    """

    def __init__(self, codes: np.ndarray):
        up, self._down = _powers_to(len(codes))
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * up[:len(codes)], out=self._sums[1:])

    @classmethod
    def of_bytes(cls, data: np.ndarray) -> SubstringHashes:
        return cls(_BYTE_CODES[data])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self._sums[end] - self._sums[start]) * self._down[start])

    def every(self, length: int) -> np.ndarray:
        """Hashes of all substrings of one length, by start."""
        n = len(self._sums) - length
        if n <= 0:
            return np.empty(0, np.uint64)
        return mixed((self._sums[length:] - self._sums[:n]) * self._down[:n])


def text_tag(text: Column) -> Column:
    """Tells documents apart that share an id."""
    return F.xxhash64(F.coalesce(text.cast("string"), F.lit("")))


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's shared work folder and read it back.
    Columnar files take less room there than a checkpoint's rows."""
    path = work_dir(df.sparkSession, "corpus-step")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_struct(docs: DataFrame, name: str, kind: T.StructType, fill) -> DataFrame:
    """Append a struct column made by ``fill(batch) -> pyarrow array``; a
    column of that name is replaced, all others are carried along."""
    kept = docs.drop(name) if name in docs.columns else docs
    schema = T.StructType([*kept.schema.fields, T.StructField(name, kind)])

    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, fill(batch)],
                                             names=[*batch.schema.names, name])

    return kept.mapInArrow(run, schema)
