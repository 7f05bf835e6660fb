"""Align the tokens of two tokenizers, and count which tokens end together.

Both encodings of a text are byte ranges.  Where a token of each side ends at
the same byte, the two are linked, and these ends cut the text into groups.

How often two ids are linked in the whole corpus is counted by an external
sort of packed runs.  Documents are gathered in blocks of bounded size; a
block's distinct pairs and their counts are one sorted run, cut by the id of
the second side into parts, compressed and shuffled.  Merging the runs of a
part gives the pairs' totals, ordered by that id, so each id's highest count is
known at once.  The totals then stream back to the blocks that asked, and each
block settles its documents.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable
from operator import itemgetter

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corvane.llm.byte_bpe import SPLIT_PATTERN, read_ranks
from corvane.llm.text import stored, worker_cache

#: A space or line break behind other characters starts a new piece.  No token
#: of either side crosses such a place.
PIECES = re.compile(r"[ \n]\s*\S*(?:[^\S \n]\s*\S*)*")
SPACE = "▁"
BLOCK_LINKS = 1 << 22
PENDING_RUNS = 32
_UNLIKE = -(1 << 62)


class Aligner:
    """Aligns a byte-level BPE, which is given a space in front of each text,
    with a sentencepiece model, which puts one there itself."""

    def __init__(self, ranks: dict[bytes, int], model: bytes):
        self._first = tiktoken.Encoding("first", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._second = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self._second.id_to_piece(i) for i in range(self._second.get_piece_size())]
        if any("\n" in n or re.search(f"[^{SPACE}]{SPACE}", n) for n in names) or max(
                len(names), max(ranks.values()) + 1) > 1 << 16:
            raise ValueError("texts can't be cut at spaces and line breaks, or ids need more than 16 bits")
        self._bytes = [bytes([int(n[3:5], 16)]) if self._second.is_byte(i) else n.replace(SPACE, " ").encode()
                       for i, n in enumerate(names)]
        self._sizes = [np.zeros(max(ranks.values()) + 1, np.int64), np.array([len(b) for b in self._bytes])]
        self._sizes[0][list(ranks.values())] = [len(token) for token in ranks]
        # How an id is written inside a group and at the end of its side.
        ids = [str(i) for i in range(1 << 16)]
        self._written = np.array([i + mark for mark in ",|;" for i in ids], object)
        self._cache = worker_cache("token alignment", zlib.crc32(model, len(ranks)))

    def _aligned(self, pieces: list[str]) -> list[tuple[str, bytes, int]]:
        """Groups, links and token counts (first side << 32 | second side) of
        each piece; only the last one may end in white space."""
        text = " ." + "".join(pieces)  # a piece of its own keeps off what starts a text
        raw = text.encode()
        sides = [np.array(self._first.encode_ordinary(text)),
                 np.array(self._second.encode(text[1:], num_threads=1))]
        if b"".join(map(self._bytes.__getitem__, sides[1].tolist())) != raw:
            if len(pieces) == 1:
                return [("", b"", _UNLIKE)]
            half = len(pieces) // 2
            return self._aligned(pieces[:half]) + self._aligned(pieces[half:])
        ends = [np.cumsum(size[ids]) for size, ids in zip(self._sizes, sides)]
        common = np.intersect1d(*ends, assume_unique=True)
        last = [np.searchsorted(e, common) for e in ends]
        links = (sides[1][last[1]] << 16 | sides[0][last[0]]).astype("<u4").tobytes()

        # Each group's first side, then its second side.
        order = np.empty(len(ends[0]) + len(ends[1]), np.int64)
        group = [np.searchsorted(common, e) for e in ends]
        before = np.concatenate([[0], last[1] + 1])[group[0]], (last[0] + 1)[group[1]]
        for side in (0, 1):
            codes = sides[side] + 0
            codes[last[side]] += (side + 1) << 16
            order[np.arange(len(codes)) + before[side]] = codes
        written = self._written[order].tolist()

        cuts = np.searchsorted(common, np.cumsum([2, *(len(p.encode()) for p in pieces)])) + 1
        tokens = [(side + 1)[cuts - 1] for side in last]
        starts = cuts.tolist(), (tokens[0] + tokens[1]).tolist()
        counts = ((np.diff(tokens[0]) << 32) + np.diff(tokens[1])).tolist()
        return [("".join(written[a:b])[:-1], links[4 * c:4 * d], n) for a, b, c, d, n in zip(
            starts[1], starts[1][1:], starts[0], starts[0][1:], counts)]

    def __call__(self, texts: list[str | None]) -> list[tuple[str, bytes, int, int]]:
        """(groups, links, tokens of the first side, of the second) of each text.
        Links are packed 32-bit integers: the second id, then the first."""
        cut = [PIECES.findall(" " + text) if text else [] for text in texts]
        found = {p: self._cache.get(p) for pieces in cut for p in pieces}
        new = [p for p, known in found.items() if known is None]
        plain = [p for p in new if not p[-1].isspace()]
        results = self._aligned(plain) if plain else []
        plain += (odd := [p for p in new if p[-1].isspace()])
        results += [self._aligned([p])[0] for p in odd]
        found.update(zip(plain, results))
        self._cache.learn(plain, results)
        out = []
        for pieces in cut:
            own = list(map(found.__getitem__, pieces))
            total = sum(map(itemgetter(2), own))
            out.append((";".join(map(itemgetter(0), own)), b"".join(map(itemgetter(1), own)),
                        total >> 32, total & 0xFFFFFFFF) if total > 0 else ("", b"", 0, 0))
        return out


def _pack(values: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(values).tobytes())


def _unpack(data: bytes, kind) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), kind)


def _merge(runs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of several sorted runs in order, with summed counts."""
    pairs, counts = (np.concatenate(x) for x in zip(*runs))
    order = np.argsort(pairs, kind="stable")  # merges what is sorted already
    pairs = pairs[order]
    first = np.flatnonzero(np.diff(pairs.astype(np.int64), prepend=-1))
    return pairs[first], np.add.reduceat(counts[order], first) if len(first) else counts


def _runs(parts: int):
    """Blocks of documents to sorted runs, one row for each part of a run."""
    def rows(block: int, links: list[bytes]):
        pairs, counts = np.unique(np.frombuffer(b"".join(links), "<u4"), return_counts=True)
        part = (pairs >> np.uint32(16)) % np.uint32(parts)
        order = np.argsort(part, kind="stable")
        cuts = np.searchsorted(part[order], np.arange(parts + 1))
        pairs, counts = pairs[order], counts[order].astype("<u4")
        full = np.flatnonzero(np.diff(cuts)).tolist()
        spans = [slice(cuts[k], cuts[k + 1]) for k in full]
        return pa.RecordBatch.from_arrays(
            [pa.array(full, pa.int32()), pa.array([block] * len(full), pa.int64()),
             *(pa.array([_pack(x[s]) for s in spans], pa.binary()) for x in (pairs, counts))],
            names=["part", "block", "pairs", "counts"])

    def run(batches):
        block, links = None, []
        for batch in batches:
            for own, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if own != block:
                    if links:
                        yield rows(block, links)
                    block, links = own, []
                links.append(packed)
        if links:
            yield rows(block, links)
    return run


def _total(batches):
    """Runs in the order of their parts to one row for each part: the pairs,
    their totals, and whether that is the highest of the second side's id."""
    def row(part, pending):
        pairs, counts = _merge(pending)
        ids = np.flatnonzero(np.diff((pairs >> np.uint32(16)).astype(np.int64), prepend=-1))
        highest = np.repeat(np.maximum.reduceat(counts, ids), np.diff(ids, append=len(pairs)))
        return pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int32()), *(pa.array([_pack(x)], pa.binary()) for x in (
                pairs, counts.astype("<i8") * 2 + (counts == highest)))], names=["part", "pairs", "totals"])

    part, pending = None, []
    for batch in batches:
        for own, pairs, counts in zip(*(c.to_pylist() for c in batch.columns)):
            if own != part and pending:
                yield row(part, pending)
                pending = []
            part = own
            pending.append((_unpack(pairs, "<u4"), _unpack(counts, "<u4").astype(np.int64)))
            if len(pending) > PENDING_RUNS:
                pending = [_merge(pending)]
    if pending:
        yield row(part, pending)


def _answer(batches):
    """Each part's totals come first, then the runs that ask for them."""
    known, totals = None, None
    for batch in batches:
        blocks, pairs, answers = [], [], []
        for block, asked, given in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3))):
            if block is None:
                known, totals = _unpack(asked, "<u4"), _unpack(given, "<i8")
            else:
                blocks.append(block)
                pairs.append(asked)
                answers.append(_pack(totals[np.searchsorted(known, _unpack(asked, "<u4"))]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(blocks, pa.int64()), pa.array(pairs, pa.binary()), pa.array(answers, pa.binary())],
            names=["block", "pairs", "totals"])


def _settle(docs: pa.Table, answers: pa.Table) -> pa.Table:
    """Adds up the totals of each document's links."""
    pairs = np.concatenate([np.empty(0, "<u4"), *(_unpack(x, "<u4") for x in answers["pairs"].to_pylist())])
    totals = np.concatenate([np.empty(0, "<i8"), *(_unpack(x, "<i8") for x in answers["totals"].to_pylist())])
    order = np.argsort(pairs)
    pairs, totals = pairs[order], totals[order]
    best, sums = [], []
    for packed in docs["links"].to_pylist():
        own = totals[np.searchsorted(pairs, np.frombuffer(packed, "<u4"))]
        best.append(int((own & 1).sum()))
        sums.append(int((own >> 1).sum()))
    return docs.drop_columns(["block", "links"]).append_column("n_best", pa.array(best, pa.int64())).append_column(
        "count_sum", pa.array(sums, pa.int64()))


def align_documents(docs: DataFrame, ranks_file: str, model_file: str, key: str = "doc_id", text: str = "text",
                    keep: Callable[[str], str] | None = None, block_links: int = BLOCK_LINKS) -> DataFrame:
    """(key, n_a, n_b, n_groups, n_links, groups, n_best, count_sum) of every row.

    ``n_a`` and ``n_b`` are the tokens by the rank file and by the
    sentencepiece model.  ``groups`` lists their ids as ``a1,a2|b1;a3|b2,b3``;
    ``keep`` may turn it into something shorter, such as a digest.  ``n_best``
    counts the links whose pair of ids is linked as often in the corpus as any
    pair with the same second id, ``count_sum`` adds up how often the links' pairs are.

    Null and empty texts have no tokens, nor have texts that the second
    tokenizer doesn't give back byte by byte; repeated rows and null keys each
    give a row.
    """
    with open(model_file, "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast((read_ranks(ranks_file), f.read()))
    kind = docs.schema[key].dataType
    rows = docs.select(docs[key].alias("key"), F.coalesce(docs[text], F.lit("")).alias("text"),
                       F.spark_partition_id().alias("task"))
    figures = ["n_a", "n_b", "n_groups", "n_links"]

    def encode(batches):
        align, block, links = Aligner(*shared.value), 0, 0
        for batch in batches:
            texts, tasks, start = batch.column(1), batch.column(2), 0
            sizes = np.cumsum(pa.compute.binary_length(texts).to_numpy())
            while start < len(texts):
                end = int(np.searchsorted(sizes, (sizes[start - 1] if start else 0) + (1 << 20))) + 1
                own = align(texts.slice(start, end - start).to_pylist())
                n = [len(x[1]) // 4 for x in own]
                blocks = [(tasks[0].as_py() << 32) + block] * len(own)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, end - start), pa.array(blocks, pa.int64()),
                     *(pa.array(x, pa.int64()) for x in ([x[2] for x in own], [x[3] for x in own], n, n)),
                     pa.array([keep(x[0]) if keep and x[0] else x[0] for x in own], pa.string()),
                     pa.array([x[1] for x in own], pa.binary())],
                    names=["key", "block", *figures, "groups", "links"])
                links, start = links + sum(n), end
                if links > block_links:
                    block, links = block + 1, 0

    fields = [T.StructField("key", kind), T.StructField("block", T.LongType()),
              *(T.StructField(n, T.LongType()) for n in figures), T.StructField("groups", T.StringType()),
              T.StructField("links", T.BinaryType())]
    encoded = stored(rows.mapInArrow(encode, T.StructType(fields)))

    links = encoded.agg(F.sum("n_links")).first()[0] or 0
    parts = 1 << max(6, min(15, (links // block_links).bit_length()))
    runs = stored(encoded.where("n_links > 0").select("block", "links").mapInArrow(
        _runs(parts), "part int, block bigint, pairs binary, counts binary"))
    totals = (runs.select("part", "pairs", "counts").repartition("part").sortWithinPartitions("part")
              .mapInArrow(_total, "part int, pairs binary, totals binary"))
    asked = runs.select("part", "block", "pairs", F.lit(None).cast("binary").alias("totals"))
    answers = (totals.select("part", F.lit(None).cast("long").alias("block"), "pairs", "totals").unionByName(asked)
               .repartition("part").sortWithinPartitions("part", F.col("block").asc_nulls_first())
               .mapInArrow(_answer, "block bigint, pairs binary, totals binary"))
    done = T.StructType([f for f in fields if f.name not in ("block", "links")]
                        + [T.StructField(n, T.LongType()) for n in ("n_best", "count_sum")])
    return encoded.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _settle, done).withColumnRenamed("key", key)
