"""Byte-level BPE encoding and decoding as a tree reduction.

Token sequences form a monoid: two encoded neighbours can be joined into the
encoding of their concatenation.  A stretch of bytes is encoded by halves, and
a join re-encodes a window around the seam.  The window grows until the tokens
on its two edges fit their outer neighbours.  A sequence in which every two
adjacent tokens encode back to themselves is the encoding of its bytes, so the
tokens outside the window are then final.  Decoding concatenates tokens up the
same tree.
"""

from __future__ import annotations

import base64
import heapq

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from corvane.llm.text import worker_cache

SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
LEAF_CHARS = 24
MOST_HALVINGS = 8
SHORT_BYTES = 200
KNOWN_PAIRS = 400_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token ranks from lines of a base64 token and its rank."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


class ByteBpe:
    """Encodes and decodes by merge ranks; a token's id is its rank."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self._ranks = ranks
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._split = regex.compile(pattern)
        # The leaves: everything given is one piece.
        self._leaf = tiktoken.Encoding("leaf", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})
        self._cache = worker_cache("byte BPE " + pattern, hash(frozenset(ranks.items())))
        self._fits: dict[tuple[int, int], bool] = {}

    def _merged(self, data: bytes) -> list[int]:
        """Merge the lowest-ranked adjacent pair until none is in the ranks."""
        if len(data) > SHORT_BYTES:
            try:
                return self._leaf.encode_ordinary(data.decode())
            except UnicodeDecodeError:  # the window begins or ends inside a character
                return self._merged_by_heap(data)
        ranks = self._ranks
        parts = [data[i:i + 1] for i in range(len(data))]
        pairs = [ranks.get(a + b) for a, b in zip(parts, parts[1:])]
        while found := [r for r in pairs if r is not None]:
            at = pairs.index(min(found))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del pairs[at]
            if at < len(pairs):
                pairs[at] = ranks.get(parts[at] + parts[at + 1])
            if at:
                pairs[at - 1] = ranks.get(parts[at - 1] + parts[at])
        return [ranks[p] for p in parts]

    def _merged_by_heap(self, data: bytes) -> list[int]:
        """The same for a long window, without searching it for every merge."""
        ranks, n = self._ranks, len(data)
        end = list(range(1, n + 1))      # end of the part that starts here; 0: merged away
        before = list(range(-1, n - 1))  # start of the part to the left

        def pair(at: int) -> int | None:
            return ranks.get(data[at:end[end[at]]]) if at >= 0 and end[at] < n else None

        heap = [(r, i) for i in range(n) if (r := pair(i)) is not None]
        heapq.heapify(heap)
        while heap:
            rank, at = heapq.heappop(heap)
            if not end[at] or pair(at) != rank:
                continue
            gone = end[at]
            end[at], end[gone] = end[gone], 0
            if end[at] < n:
                before[end[at]] = at
            for i in (before[at], at):
                if (r := pair(i)) is not None:
                    heapq.heappush(heap, (r, i))
        return [ranks[data[i:end[i]]] for i in range(n) if end[i]]

    def _fit(self, a: int, b: int) -> bool:
        """Whether two adjacent tokens stay as they are when encoded together."""
        known = self._fits.get((a, b))
        if known is None:
            if len(self._fits) > KNOWN_PAIRS:
                self._fits.clear()
            known = self._merged(self._tokens[a] + self._tokens[b]) == [a, b]
            self._fits[a, b] = known
        return known

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of two neighbours' bytes from their encodings."""
        if not left or not right or self._fit(left[-1], right[0]):
            return left + right
        i, j, step = len(left) - 1, 1, 1
        while True:
            window = self._merged(self.decode(left[i:] + right[:j]))
            grow_left = i > 0 and not self._fit(left[i - 1], window[0])
            grow_right = j < len(right) and not self._fit(window[-1], right[j])
            if not grow_left and not grow_right:
                return left[:i] + window + right[j:]
            step *= 2
            i = max(0, i - step * grow_left)
            j = min(len(right), j + step * grow_right)

    def encode_piece(self, piece: str, leaf: int = 0) -> list[int]:
        """Encode one match of the split pattern by halves.  The leaves of a
        very long one are longer, which bounds the height of its tree."""
        leaf = leaf or max(LEAF_CHARS, len(piece) >> MOST_HALVINGS)
        if len(piece) <= leaf:
            return self._leaf.encode_ordinary(piece)
        half = len(piece) // 2
        return self.join(self.encode_piece(piece[:half], leaf), self.encode_piece(piece[half:], leaf))

    def encode_bytes(self, text: str) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers."""
        pieces = self._split.findall(text)
        ids = list(map(self._cache.get, pieces))
        missing = [i for i, own in enumerate(ids) if own is None]
        if missing:
            new = [pieces[i] for i in missing]
            coded = [np.array(self.encode_piece(piece), "<u4").tobytes() for piece in new]
            for i, own in zip(missing, coded):
                ids[i] = own
            self._cache.learn(new, coded)
        return b"".join(ids)

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(self.encode_bytes(text), "<u4").tolist()

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self._tokens.__getitem__, ids))


def encode_documents(docs: DataFrame, ranks_file: str, key: str = "doc_id",
                     text: str = "text", pattern: str = SPLIT_PATTERN, decoded: bool = False) -> DataFrame:
    """(key, n_tokens, ids) of every row; ``ids`` are packed little-endian
    unsigned 32-bit integers.  A null or empty text has no tokens; repeated
    rows and null keys each give a row.  With ``decoded``, a column of that name
    has the bytes that the ids stand for, made in the same pass."""
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_file))
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))

    def run(batches):
        bpe = ByteBpe(shared.value, pattern)
        for batch in batches:
            ids = [bpe.encode_bytes(value.as_py() or "") for value in batch.column(1)]
            columns = [batch.column(0), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())]
            if decoded:
                columns.append(pa.array([bpe.decode(np.frombuffer(x, "<u4").tolist()) for x in ids], pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, names=fields.names)

    fields = T.StructType([
        T.StructField(key, rows.schema["key"].dataType), T.StructField("n_tokens", T.LongType()),
        *(T.StructField(n, T.BinaryType()) for n in ("ids", "decoded")[:1 + decoded])])
    return rows.mapInArrow(run, fields)


def decode_documents(encoded: DataFrame, ranks_file: str, ids: str = "ids",
                     into: str = "decoded") -> DataFrame:
    """Appends the bytes that packed ids stand for; null ids give null.  A
    column named like the result is replaced."""
    shared = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_file))
    kept = encoded.drop(into) if into in encoded.columns else encoded

    def run(batches):
        tokens = {rank: token for token, rank in shared.value.items()}
        for batch in batches:
            packed = batch.column(batch.schema.get_field_index(ids)).to_pylist()
            texts = [None if x is None else
                     b"".join(map(tokens.__getitem__, np.frombuffer(x, "<u4").tolist()))
                     for x in packed]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                             names=[*batch.schema.names, into])

    return kept.mapInArrow(run, T.StructType([*kept.schema.fields,
                                              T.StructField(into, T.BinaryType())]))


