"""Bloom filters that Spark builds in segments and broadcasts whole."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

SEGMENT_BITS = 23
PROBES = 4


def _place(hashes: np.ndarray, probe: int) -> np.ndarray:
    """Bit positions within the segment.  All bits of a hash lie in one cache
    line, 512 bits that its lower half picks."""
    low = hashes & np.uint64((1 << SEGMENT_BITS) - 1)
    step = (hashes >> np.uint64(SEGMENT_BITS)) | np.uint64(1)
    return (low & ~np.uint64(511)) | ((low + np.uint64(probe) * step) & np.uint64(511))


class BitTable:
    """Answers whether 64-bit hashes were added; rarely says yes in error."""

    def __init__(self, segments: dict[int, bytes], count: int, probes: int = PROBES):
        self._bits = np.zeros((count, 1 << (SEGMENT_BITS - 3)), np.uint8)
        for k, data in segments.items():
            self._bits[k] = np.frombuffer(data, np.uint8)
        self._probes = probes

    @classmethod
    def over(cls, bits: np.ndarray, probes: int = PROBES) -> BitTable:
        """A table whose segments already lie one after another in ``bits``."""
        table = cls({}, 0, probes)
        table._bits = bits.reshape(-1, 1 << (SEGMENT_BITS - 3))
        return table

    def has(self, hashes: np.ndarray) -> np.ndarray:
        return self.has_in(segment_of(hashes, len(self._bits)).astype(np.int64), hashes)

    def has_in(self, segment: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """The same for hashes that were dealt to segments in another way."""
        found = self._set(segment, hashes, 0)
        on = np.flatnonzero(found)
        for probe in range(1, self._probes):
            here = self._set(segment[on], hashes[on], probe)
            found[on[~here]] = False
            on = on[here]
        return found

    def _set(self, segment: np.ndarray, hashes: np.ndarray, probe: int) -> np.ndarray:
        place = _place(hashes, probe)
        byte = self._bits[segment, (place >> np.uint64(3)).astype(np.int64)]
        return (byte >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def segment_of(hashes: np.ndarray, count: int) -> np.ndarray:
    return (hashes >> np.uint64(40)) % np.uint64(count)


def segment_bits(hashes: np.ndarray, probes: int = PROBES) -> bytes:
    """One segment's bits, packed, with these hashes in it."""
    bits = np.zeros(1 << SEGMENT_BITS, bool)
    for probe in range(probes):
        bits[_place(hashes, probe)] = True
    return np.packbits(bits, bitorder="little").tobytes()


def build(hashes: DataFrame, most_bytes: int, bits_each: int = 10, probes: int = PROBES) -> BitTable:
    """A table of the distinct longs in the only column of ``hashes``, never
    larger than ``most_bytes``.  A fuller table errs more often, so it must
    only serve to skip work that an exact step would also discard."""
    name = hashes.columns[0]
    wanted = hashes.count() * bits_each >> SEGMENT_BITS
    count = max(1, min(wanted + 1, most_bytes >> (SEGMENT_BITS - 3)))

    def fill(group: pd.DataFrame) -> pd.DataFrame:
        own = group[name].to_numpy().view(np.uint64)
        return pd.DataFrame({"segment": [group["segment"].iloc[0]], "bits": [segment_bits(own, probes)]})

    rows = (hashes.selectExpr(f"`{name}`", f"cast(pmod(shiftrightunsigned(`{name}`, 40), {count}) as int) segment")
            .groupBy("segment").applyInPandas(fill, "segment int, bits binary"))
    return BitTable({r.segment: bytes(r.bits) for r in rows.toLocalIterator()}, count, probes)
