"""Find and remove benchmark texts that leaked into a training corpus.

The benchmark's windows of 13 consecutive words (an item of fewer words is one
window) are normalised, hashed and broadcast.  One pass over the documents
hashes every window of theirs, looks it up, and compares the words themselves
where a hash is found.  A benchmark too large for one broadcast is split by
hash into blocks of bounded size, with one pass for each.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corvane.llm.text import text_slices, with_struct
from corvane.llm.words import words_of

WINDOW = 13
BLOCK_BYTES = 32 << 20
FILTER_BITS = 22

RUNS = T.ArrayType(T.StructType([T.StructField(n, T.LongType()) for n in
                                 ("first_word", "end_word", "first_byte", "end_byte")]))
FOUND = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()),
                      T.StructField("items", T.ArrayType(T.StringType())), T.StructField("runs", RUNS)])
_RUN = pa.struct([(n, pa.int64()) for n in ("first_word", "end_word", "first_byte", "end_byte")])
_FOUND = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()),
                    ("items", pa.list_(pa.string())), ("runs", pa.list_(_RUN))])


def benchmark_windows(benchmark: DataFrame, item: str = "item_id", text: str = "text",
                      window: int = WINDOW) -> DataFrame:
    """Distinct (words, length, items) of the benchmark's windows."""

    def run(batches):
        for batch in batches:
            items = batch.column(0).to_pylist()
            for part in text_slices(batch.column(1)):
                words, rows = words_of(part), []
                for i, (a, b) in enumerate(zip(words.first, words.first[1:])):
                    size = min(window, b - a)
                    rows += [(words.joined(k, k + size), int(size), items[part.first + i])
                             for k in range(a, b - size + 1) if size]
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows), (pa.binary(), pa.int32(), pa.string()))],
                        names=["words", "length", "item"])

    return (benchmark.select(F.coalesce(benchmark[item].cast("string"), F.lit("")), benchmark[text])
            .mapInArrow(run, "words binary, length int, item string")
            .groupBy("words", "length").agg(F.collect_set("item").alias("items")))


class WindowIndex:
    """Benchmark windows by length, with a small bitmap in front."""

    def __init__(self, rows: list[tuple[bytes, int, list[str]]]):
        self.items = {words: items for words, _, items in rows}
        by_length = defaultdict(list)
        for words, length, _ in rows:
            by_length[length].append(words)
        self.hashes = {}
        for length, texts in by_length.items():
            part = next(text_slices(pa.array(texts, pa.binary()), most_bytes=1 << 62))
            own = np.sort(words_of(part).windows(length)[1])
            seen = np.zeros(1 << FILTER_BITS, bool)
            seen[own >> np.uint64(64 - FILTER_BITS)] = True
            self.hashes[length] = own, np.packbits(seen)

    def find(self, words) -> tuple[np.ndarray, dict[int, set[str]]]:
        """Which words are hit, and the items found in each text."""
        steps = np.zeros(len(words.start) + 1, np.int64)
        items: dict[int, set[str]] = defaultdict(set)
        for length, (own, seen) in self.hashes.items():
            seen = np.unpackbits(seen).view(bool)
            at, hashes = words.windows(length)
            near = np.flatnonzero(seen[hashes >> np.uint64(64 - FILTER_BITS)])
            at, hashes = at[near], hashes[near]
            place = np.minimum(np.searchsorted(own, hashes), len(own) - 1)
            for k in at[own[place] == hashes]:
                found = self.items.get(words.joined(k, k + length))
                if found is not None:
                    steps[k] += 1
                    steps[k + length] -= 1
                    items[int(np.searchsorted(words.first, k, side="right")) - 1].update(found)
        return np.cumsum(steps[:-1]) > 0, items


def _scan(docs: DataFrame, index, text: str, into: str, earlier: str | None) -> DataFrame:
    def fill(batch):
        before = batch.column(batch.schema.get_field_index(earlier)).to_pylist() if earlier else None
        out = []
        for part in text_slices(batch.column(batch.schema.get_field_index(text))):
            words = words_of(part)
            hit, items = index.value.find(words)
            if before:
                for i in range(len(part)):
                    known = before[part.first + i]
                    items[i].update(known["items"])
                    for run in known["runs"]:
                        a = words.first[i]
                        hit[a + run["first_word"]:a + run["end_word"]] = True
            for i, (a, b) in enumerate(zip(words.first, words.first[1:])):
                edges = np.flatnonzero(np.diff(hit[a:b].astype(np.int8), prepend=0, append=0))
                zero = part.offsets[i]
                out.append({"n_words": b - a, "n_hit": int(hit[a:b].sum()), "items": sorted(items.get(i, ())),
                            "runs": [{"first_word": x, "end_word": y, "first_byte": words.start[a + x] - zero,
                                      "end_byte": words.end[a + y - 1] - zero}
                                     for x, y in zip(edges[::2], edges[1::2])]})
        return pa.array(out, _FOUND)

    return with_struct(docs, into, FOUND, fill)


def find_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                       into: str = "contamination", item: str = "item_id",
                       benchmark_text: str = "text", window: int = WINDOW,
                       block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Appends a struct to every document: its words, the words that lie in a
    benchmark window, the items these windows come from, and the runs of such
    words by word and byte position.

    Null and empty texts have no words and null item ids count as one item
    without a name.  A column that is already named ``into`` is replaced.
    """
    spark = docs.sparkSession
    windows = benchmark_windows(benchmark, item, benchmark_text, window).persist()
    size = F.sum(F.length("words") + 64 + F.expr("aggregate(items, 0, (n, i) -> n + length(i) + 64)"))
    total = windows.agg(size.alias("n")).first().n or 0
    blocks = 1 + int(total) // block_bytes
    out = docs.drop(into) if into in docs.columns else docs
    for k in range(blocks):
        own = windows.where(F.expr(f"pmod(xxhash64(words), {blocks}) = {k}")).toLocalIterator()
        index = spark.sparkContext.broadcast(
            WindowIndex([(bytes(r.words), r.length, r.items) for r in own]))
        if k:
            earlier = _unused(out, into)
            out = _scan(out.withColumnRenamed(into, earlier), index, text, into, earlier).drop(earlier)
        else:
            out = _scan(out, index, text, into, None)
    windows.unpersist()
    return out


def contaminated(found: str = "contamination", percent: int = 5):
    """At least ``percent`` of the words, and one at least, are benchmark text."""
    return (F.col(f"{found}.n_hit") > 0) & (
        F.col(f"{found}.n_hit") * 100 >= F.col(f"{found}.n_words") * percent)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                        percent: int = 5, **options) -> DataFrame:
    """Documents without those that are contaminated; columns stay as they were."""
    into = _unused(docs)
    found = find_contamination(docs, benchmark, text, into, **options)
    return found.where(~contaminated(into, percent)).drop(into)


def remove_spans(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """All documents, with the runs of benchmark words cut out of their texts."""
    into = _unused(docs)
    found = find_contamination(docs, benchmark, text, into, **options)
    raw = F.encode(F.col(text), "utf-8")
    starts = F.concat(F.array(F.lit(0).cast("long")), F.col(f"{into}.runs.end_byte"))
    ends = F.concat(F.col(f"{into}.runs.first_byte"), F.array(F.octet_length(text).cast("long")))
    pieces = F.zip_with(starts, ends, lambda a, b: F.substring(raw, (a + 1).cast("int"), (b - a).cast("int")))
    cut = F.aggregate(pieces, F.lit(b""), lambda x, y: F.concat(x, y))
    return found.withColumn(text, F.when(F.size(f"{into}.runs") > 0, F.decode(cut, "utf-8"))
                            .otherwise(F.col(text))).drop(into)


def _unused(docs: DataFrame, name: str = "_contamination") -> str:
    while name in docs.columns:
        name += "_"
    return name
