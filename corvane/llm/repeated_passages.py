"""Remove passages of 100 bytes and more that stand earlier in the corpus.

Passages are ranked by hashes at anchors, over lengths that grow until a rank is
unique or covers the whole passage.  Every stretch of 100 bytes picks one
position inside itself: the smallest hash of a 25-byte seed.  Equal stretches
pick the same position, so it is enough to compare the picked positions, one
in about forty:

1. rank 25-byte seeds and drop positions whose seed is unique;
2. rank the whole surroundings that a position answers for.  All but the first
   of equal surroundings are repeats.  Firsts whose seed leads to one kind of
   surroundings only are settled as well;
3. rank 62 bytes to either side of what is left and drop what is unique;
4. rank the 100 bytes from every start that is left.  Again all but the first
   are repeats.

Spark compares the ranks by grouping instead of sorting.  Every step reads the
documents where they lie and shuffles only positions.  Of positions with equal
ranks in one slice of a task only the first goes on, so neither a text that
repeats itself nor a passage that many documents share gathers in one place.
Positions that may matter to the next step are kept in a Bloom filter of
bounded size; where it errs, the step compares a few positions too many.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corvane.llm import bit_table
from corvane.llm.text import SubstringHashes, mixed, stored, text_slices, text_tag

LENGTH = 100
FILTER_BYTES = 64 << 20
_OFFSET = np.uint64((1 << 31) - 1)


class Picks:
    """Picked positions of a slice's texts: ``at`` answers for the stretches
    that start from ``first`` to ``last``."""

    def __init__(self, part, length: int):
        self.hashes = SubstringHashes.of_bytes(part.data)
        self.seed = length // 4
        seeds = self.hashes.every(self.seed)
        n = len(part.data) - length + 1
        starts = np.zeros(0, np.int64)
        if n > 0:
            smallest = (seeds & ~_OFFSET) | np.arange(len(seeds), dtype=np.uint64)
            span, width = length - self.seed + 1, 1
            while width * 2 <= span:  # minima over 2, 4, 8, ... positions
                smallest = np.minimum(smallest[:-width], smallest[width:])
                width *= 2
            smallest = np.minimum(smallest[:n], smallest[span - width:span - width + n])
            at = (smallest & _OFFSET).astype(np.int64)
            text = np.repeat(np.arange(len(part)), np.diff(part.offsets))
            whole = text[:n] == text[length - 1:]
            change = np.flatnonzero((np.diff(at, prepend=-1) != 0) | (np.diff(whole, prepend=False)))
            starts = change[whole[change]]
            ends = np.append(change[1:], n)[whole[change]]
            self.text, self.at, self.first, self.last = text[starts], at[starts], starts, ends - 1
        else:
            self.text = self.at = self.first = self.last = starts
        self.seeds = seeds[self.at]
        self.around = mixed(self.hashes(self.first, self.last + length)
                            ^ mixed((self.at - self.first).astype(np.uint64)))


def _long(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def _marks(batch, part, text: np.ndarray, place: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Keys, and the position in the order of rows with equal keys: the
    text's tag, then the byte in the text."""
    rows = pa.array(part.first + text)
    tags = batch.column(1).take(rows).to_numpy().view(np.uint64)
    return batch.column(0).take(rows), (
        (tags >> np.uint64(33) << np.uint64(31)) | (place - part.offsets[text]).astype(np.uint64)).view(np.int64)


def _scan(rows: DataFrame, fields: str, emit) -> DataFrame:
    """Run ``emit(batch, part)``, which gives columns, over all slices."""
    names = [field.split()[0] for field in fields.split(", ")]

    def run(batches):
        for batch in batches:
            for part in text_slices(batch.column(2)):
                yield pa.RecordBatch.from_arrays(emit(batch, part), names=names)

    return rows.mapInArrow(run, fields)


def _ranked(batch, part, text: np.ndarray, first: np.ndarray, last: np.ndarray, ranks: np.ndarray,
            seeds: np.ndarray) -> list[pa.Array]:
    """(key, mark, more, rank, seed) of the stretches that start from ``first``
    to ``last``.  Those that stand earlier in the slice have no rank: they are
    repeats already, and neighbours among them are one row."""
    keys, marks = _marks(batch, part, text, first)
    place = pc.rank(keys, null_placement="at_start", tiebreaker="dense").to_numpy()
    order = np.lexsort((marks, place, ranks))
    new = order[np.diff(ranks[order], prepend=~ranks[order[:1]]) != 0]
    known = np.ones(len(ranks), bool)
    known[new] = False
    known = np.flatnonzero(known)
    joined = (text[known][1:] == text[known][:-1]) & (first[known][1:] <= last[known][:-1] + 1)
    starts = np.flatnonzero(np.concatenate([[True], ~joined])[:len(known)])
    ends = np.append(starts[1:], len(known))[:len(starts)] - 1
    on = np.concatenate([new, known[starts]])
    more = np.concatenate([(last - first)[new], last[known[ends]] - first[known[starts]]])
    none = pa.array(np.arange(len(on)) >= len(new))
    return [keys.take(pa.array(on)), pa.array(marks[on]), pa.array(more.astype(np.int32)),
            *(pc.if_else(none, pa.scalar(None, pa.int64()), _long(x[on])) for x in (ranks, seeds))]


def _repeated(hashes: DataFrame) -> DataFrame:
    """Those of (hash, n) that occur more than once."""
    return hashes.groupBy("hash").agg(F.sum("n").alias("n")).where("n > 1").select("hash")


def _counts(hashes: np.ndarray) -> list[pa.Array]:
    values, n = np.unique(hashes, return_counts=True)
    return [_long(values), pa.array(n)]


def repeated_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH,
                  filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """(key, tag, first, last): every stretch of ``length`` bytes that starts
    from byte ``first`` to ``last`` of a text also starts earlier.

    Earlier means a smaller key (nulls are smallest), then a smaller tag for
    documents that share a key, then an earlier byte.
    """
    spark = docs.sparkSession
    rows = docs.select(docs[key].alias("key"), text_tag(docs[text]).alias("tag"), docs[text].alias("text"),
                       F.xxhash64(docs[key]).alias("who"))
    fields = f"key {rows.schema['key'].dataType.simpleString()}, mark bigint, more int, rank bigint, seed bigint"

    def numbered(found: DataFrame) -> DataFrame:
        """1 for the first stretch of each rank; null keys sort first."""
        same = Window.partitionBy("rank", F.when(F.col("rank").isNull(), F.col("mark")))
        nth = F.row_number().over(same.orderBy("key", "mark"))
        return found.withColumn("nth", F.when(F.col("rank").isNull(), 2).otherwise(nth))

    def share(hashes):
        return spark.sparkContext.broadcast(bit_table.build(stored(hashes), filter_bytes))

    # 1. Seeds that occur more than once.
    repeated = share(_repeated(_scan(rows, "hash bigint, n bigint",
                                     lambda batch, part: _counts(Picks(part, length).seeds))))

    # 2. Surroundings: the first of each kind, and the repeats.
    def surroundings(batch, part):
        picks = Picks(part, length)
        on = np.flatnonzero(repeated.value.has(picks.seeds))
        return _ranked(batch, part, *(x[on] for x in (picks.text, picks.first, picks.last, picks.around, picks.seeds)))

    around = stored(numbered(_scan(rows, fields, surroundings)))
    firsts = around.where("nth = 1")

    # 3. Sides of the anchors whose seed has several kinds of surroundings.
    several = firsts.groupBy("seed").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1").select("seed")
    left = share(firsts.join(several, "seed").select(F.expr("rank ^ xxhash64(key) ^ mark").alias("run")))
    side = (length - length // 4) // 2

    def unsettled(batch, part) -> tuple[Picks, np.ndarray, np.ndarray, np.ndarray]:
        """The anchors that are left, and the ranks to their right and left."""
        picks = Picks(part, length)
        _, marks = _marks(batch, part, picks.text, picks.first)
        who = batch.column(3).take(pa.array(part.first + picks.text)).to_numpy().view(np.uint64)
        on = np.flatnonzero(left.value.has(picks.around ^ who ^ marks.view(np.uint64)))
        at, end = picks.at[on], part.offsets[picks.text[on] + 1]
        right = picks.hashes(at, np.minimum(at + picks.seed + side, end))
        before = picks.hashes(np.maximum(at - side, part.offsets[picks.text[on]]), at + picks.seed)
        return picks, on, right, before + np.uint64(1)

    def sides(batch, part):
        return _counts(np.concatenate(unsettled(batch, part)[2:]))

    shared = share(_repeated(_scan(rows, "hash bigint, n bigint", sides)))

    # 4. Every start whose side is shared.
    def starts(batch, part):
        picks, on, right, before = unsettled(batch, part)
        right, before = shared.value.has(right), shared.value.has(before)
        sizes = (picks.last - picks.first + 1)[on]
        place = np.repeat(picks.first[on] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        # From here on a stretch covers all of the right side, before it the left.
        covers = place >= np.repeat(picks.at[on] - side, sizes)
        keep = np.where(covers, np.repeat(right, sizes), np.repeat(before, sizes))
        place, text = place[keep], np.repeat(picks.text[on], sizes)[keep]
        ranks = picks.hashes(place, place + length)
        return _ranked(batch, part, text, place, place, ranks, ranks)[:4]

    single = numbered(_scan(rows, fields.removesuffix(", seed bigint"), starts))
    offset = F.col("mark").bitwiseAND(F.lit(int(_OFFSET)))
    return around.drop("seed").unionByName(single).where("nth > 1").select(
        "key", F.shiftrightunsigned("mark", 31).alias("tag"), offset.cast("int").alias("first"),
        (offset + F.col("more")).cast("int").alias("last"))


def _merged(runs: list[dict] | None, length: int) -> list[tuple[int, int]]:
    """Maximal byte ranges that the repeated stretches cover."""
    out: list[tuple[int, int]] = []
    for first, last in sorted((r["first"], r["last"]) for r in runs or ()):
        if out and first <= out[-1][1]:
            out[-1] = out[-1][0], max(out[-1][1], last + length)
        else:
            out.append((first, last + length))
    return out


def _cut(docs: DataFrame, carried, key: str, text: str, length: int, filter_bytes: int,
         readable: bool = False) -> DataFrame:
    """(carried, kept, n_bytes, n_removed, n_spans) of every row.  ``kept`` has
    bytes, or if it is to be ``readable``, the whole characters among them."""
    runs = (repeated_runs(docs, key, text, length, filter_bytes)
            .groupBy("key", "tag").agg(F.collect_list(F.struct("first", "last")).alias("runs")))
    rows = docs.select(carried.alias("carried"), docs[key].alias("key"), docs[text].alias("text"),
                       F.shiftrightunsigned(text_tag(docs[text]), 33).alias("tag"))
    found = (rows.alias("d").join(runs.alias("r"), F.expr("d.key <=> r.key and d.tag = r.tag"), "left")
             .select("carried", "text", "runs"))

    def cut(batches):
        for batch in batches:
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            kept, figures = [], []
            for raw, runs in zip(texts, batch.column(2).to_pylist()):
                raw, spans = raw or b"", _merged(runs, length)
                edges = [0, *(edge for span in spans for edge in span), len(raw)]
                kept.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])))
                figures.append((len(raw), len(raw) - len(kept[-1]), len(spans)))
                if readable:
                    kept[-1] = kept[-1].decode("utf-8", "ignore")
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(kept, pa.string() if readable else pa.binary()),
                 *(pa.array([f[k] for f in figures], pa.int64()) for k in range(3))],
                names=["carried", "kept", "n_bytes", "n_removed", "n_spans"])

    return found.mapInArrow(cut, T.StructType([
        found.schema["carried"], T.StructField("kept", T.StringType() if readable else T.BinaryType()),
        *(T.StructField(n, T.LongType()) for n in ("n_bytes", "n_removed", "n_spans"))]))


def cut_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH,
                filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """(key, kept, n_bytes, n_removed, n_spans) of every row: the UTF-8 bytes
    that are left of its text, and how much went in how many places.

    A byte goes if any ``length`` bytes around it also start earlier (see
    ``repeated_runs``).  Null and short texts are kept whole.  Rows that agree
    in key and text are one document and keep the same bytes.
    """
    return _cut(docs, docs[key], key, text, length, filter_bytes).withColumnRenamed("carried", key)


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH,
                   filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """The documents with shortened texts and otherwise as they came.  Where a
    cut goes through a character, the rest of that character goes too.
    Documents of which nothing is left, though they had a text, are dropped."""
    found = _cut(docs, F.struct(*(docs[c] for c in docs.columns)), key, text, length, filter_bytes, readable=True)
    after = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("carried")[text])
    return found.where((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_bytes"))).select(
        *(after.alias(c) if c == text else F.col("carried")[c].alias(c) for c in docs.columns))
