"""Near-duplicate documents by an exact Jaccard join on word shingles.

Every text gets a MinHash signature, and texts that agree on all values of one
of its bands meet in a bucket.  Within a bucket the signatures are compared a
few values at a time, and a pair is dropped as soon as the posterior
probability that it reaches the threshold falls below a tolerance.  What is
left is verified exactly on the shingle sets.

Equal texts take part once.  Buckets with the same members are kept once, and
a pair is examined only in the first band on which it agrees.  A large bucket
is cut into tiles of bounded size.  A tile reports links per document and a
spanning forest, never its pairs.
"""

from __future__ import annotations

import functools

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvane.llm.text import SubstringHashes, mixed, stored, text_slices, text_tag
from corvane.llm.words import words_of
from corvane.operators.graph import weakly_connected_components

SHINGLE = 5
THRESHOLD = 0.8
HASHES = 128
BAND = 4
STEP = 16
TOLERANCE = 1e-7
TILE_ROWS = 512
CELL_BYTES = 2 << 20

_MULTIPLIERS = np.random.default_rng(7).integers(1, 1 << 63, HASHES, dtype=np.uint64) | np.uint64(1)


def shingles(part, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of a slice's texts and where each text's begin.  A text
    of fewer words is one shingle; a text without words has none."""
    words = words_of(part)
    counts = np.diff(words.first)
    own = SubstringHashes(words.hashes)
    text = np.repeat(np.arange(len(part)), np.maximum(counts - size + 1, np.minimum(counts, 1)))
    first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=len(part)))])
    start = words.first[text] + np.arange(len(text)) - first[text]
    return own(start, np.minimum(start + size, words.first[text + 1])), first


def signatures(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row of 32-bit MinHash values per text that has shingles."""
    full = first[:-1][np.diff(first) > 0]
    out = np.empty((len(full), HASHES), np.uint32)
    for k, a in enumerate(_MULTIPLIERS if len(full) else ()):
        out[:, k] = np.minimum.reduceat(hashes * a, full) >> np.uint64(32)
    return out


@functools.lru_cache(maxsize=8)
def least_matches(threshold: float, tolerance: float) -> tuple[int, ...]:
    """For STEP, 2 * STEP, ... compared values: the fewest matches that leave
    a chance above ``tolerance`` of a similarity of at least ``threshold``,
    given matches ~ Binomial(similarity) and a uniform prior."""
    grid = (np.arange(20_000) + 0.5) / 20_000
    out = []
    for n in range(STEP, HASHES + 1, STEP):
        for m in range(n + 1):
            log = m * np.log(grid) + (n - m) * np.log1p(-grid)
            weight = np.exp(log - log.max())
            if weight[grid >= threshold].sum() > tolerance * weight.sum():
                break
        out.append(m)
    return tuple(out)


def _candidates(left: np.ndarray, right: np.ndarray, band: int, same: bool,
                threshold: float, tolerance: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows that survive the incremental comparison."""
    least = least_matches(threshold, tolerance)
    hits = (left[:, None, :STEP] == right[None, :, :STEP]).sum(axis=2, dtype=np.int16)
    keep = hits >= least[0]
    i, j = np.nonzero(np.triu(keep, 1) if same else keep)
    found = hits[i, j]
    for k, at in enumerate(range(STEP, HASHES, STEP), 1):
        found = found + (left[i, at:at + STEP] == right[j, at:at + STEP]).sum(axis=1)
        alive = found >= least[k]
        i, j, found = i[alive], j[alive], found[alive]
    if band and len(i):
        agree = (left[i, :band * BAND] == right[j, :band * BAND]).reshape(len(i), band, BAND)
        new = ~agree.all(axis=2).any(axis=1)
        i, j = i[new], j[new]
    return i, j


class _Bucket:
    """The texts of one bucket, or one tile of it, in this task."""

    def __init__(self, rows: pd.DataFrame):
        parts = [shingles(part) for part in text_slices(pa.array(rows["text"], pa.string()))]
        hashes = np.concatenate([h for h, _ in parts])
        first = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(f) for _, f in parts]))])
        values, self.ids = np.unique(hashes, return_inverse=True)
        sets = [np.unique(self.ids[a:b]) for a, b in zip(first, first[1:])]
        self.sizes = np.array([len(s) for s in sets])
        self.first = np.concatenate([[0], np.cumsum(self.sizes)])
        self.ids = np.concatenate(sets)
        self.marks = np.zeros(len(values), bool)
        self.signature = np.frombuffer(b"".join(rows["signature"]), np.uint32).reshape(-1, HASHES)

    def verified(self, i: np.ndarray, j: np.ndarray, threshold: float) -> np.ndarray:
        """Which of the pairs reach the threshold exactly; i ascends."""
        out = np.zeros(len(i), bool)
        edges = np.flatnonzero(np.diff(i, prepend=-1, append=-1))
        for a, b in zip(edges, edges[1:]):
            own = self.ids[self.first[i[a]]:self.first[i[a] + 1]]
            self.marks[own] = True
            for c in range(a, b, 64):
                others = j[c:min(c + 64, b)]
                sizes = self.sizes[others]
                starts = np.concatenate([[0], np.cumsum(sizes)])
                flat = np.arange(starts[-1]) + np.repeat(self.first[others] - starts[:-1], sizes)
                both = np.add.reduceat(self.marks[self.ids[flat]], starts[:-1], dtype=np.int64)
                union = len(own) + sizes - both
                out[c:c + len(others)] = both >= threshold * union
            self.marks[own] = False
        return out


def _forest(i: np.ndarray, j: np.ndarray, n: int) -> np.ndarray:
    """For each row, a linked row nearer to its component's root, or itself."""
    root = np.arange(n)
    while True:
        low = root.copy()
        np.minimum.at(low, i, root[j])
        np.minimum.at(low, j, root[i])
        low = low[low]
        if (low == root).all():
            return root
        root = low


def _compare(threshold: float, tolerance: float):
    def run(cell: pd.DataFrame) -> pd.DataFrame:
        out = []
        for (_, band), rows in cell.groupby(["bucket", "band"], sort=False):
            rows = rows.drop_duplicates("tag").sort_values("block", kind="stable")
            bucket, n, across = _Bucket(rows), len(rows), bool(rows["across"].iloc[0])
            # A tile across two blocks compares one with the other only.
            split = int((rows["block"] == rows["block"].iloc[0]).sum()) if across else n
            a, b = [], []
            for x in range(0, split, TILE_ROWS):
                for y in range(split if across else x, n, TILE_ROWS):
                    i, j = _candidates(bucket.signature[x:min(x + TILE_ROWS, split)],
                                       bucket.signature[y:y + TILE_ROWS], band, x == y,
                                       threshold, tolerance)
                    ok = bucket.verified(i + x, j + y, threshold)
                    a.append(i[ok] + x)
                    b.append(j[ok] + y)
            a, b = (np.concatenate(v) if v else np.empty(0, np.int64) for v in (a, b))
            if len(a):
                copies, tags = rows["copies"].to_numpy(), rows["tag"].to_numpy()
                links = (np.bincount(a, copies[b], n) + np.bincount(b, copies[a], n)).astype(np.int64)
                at = np.flatnonzero(links)
                out.append(pd.DataFrame({"src": tags[at], "dst": tags[_forest(a, b, n)[at]], "links": links[at]}))
        return pd.concat(out) if out else pd.DataFrame({"src": [], "dst": [], "links": []}).astype("int64")
    return run


def _sign(batches):
    for batch in batches:
        for part in text_slices(batch.column(1)):
            hashes, first = shingles(part)
            has = np.flatnonzero(np.diff(first))
            values = signatures(hashes, first)
            bands = values.reshape(len(has), HASHES // BAND, BAND).astype(np.uint64)
            keys = mixed(sum(mixed(bands[:, :, k] + np.uint64(k << 32)) for k in range(BAND))
                         + np.arange(HASHES // BAND, dtype=np.uint64)).view(np.int64)
            tags = batch.column(0).slice(part.first, len(part)).take(pa.array(has))
            yield pa.RecordBatch.from_arrays(
                [tags, pa.array([v.tobytes() for v in values], pa.binary()),
                 pa.ListArray.from_arrays(np.arange(0, keys.size + 1, HASHES // BAND, dtype=np.int32), keys.ravel())],
                names=["tag", "signature", "bands"])


def link_documents(docs: DataFrame, key: str = "doc_id", text: str = "text",
                   threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> DataFrame:
    """(tag, class_id, class_tag, n_links) of every different text.

    Two documents are linked if their sets of five-word shingles have a
    Jaccard similarity of at least ``threshold``, or if their texts are equal.
    ``n_links`` counts the other rows a document is linked to.  ``class_id`` is
    the smallest key among all that are connected by links (null only if all
    these keys are null) and ``class_tag`` tells which text has it.  ``tag`` is
    ``text_tag`` of a text.
    """
    texts = docs.select(docs[key].alias("key"), docs[text].alias("text"), text_tag(docs[text]).alias("tag"))
    known = stored(texts.groupBy("tag").agg(F.min("key").alias("key"), F.count(F.lit(1)).alias("copies")))
    signed = stored(texts.select("tag", "text").mapInArrow(
        _sign, "tag bigint, signature binary, bands array<bigint>").dropDuplicates(["tag"]))

    members = signed.select("tag", F.posexplode("bands").alias("band", "bucket"))
    buckets = (members.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n"), F.min("band").alias("band"),
        F.bit_xor(F.xxhash64("tag")).alias("who")).where("n > 1")
        .groupBy("who", "n").agg(F.min(F.struct("band", "bucket")).alias("b"))
        .select("b.bucket", "n", F.ceil(F.col("n") / TILE_ROWS / 2).cast("int").alias("blocks")))
    met = (members.join(buckets, "bucket")
           .withColumn("block", F.expr("cast(pmod(xxhash64(tag), blocks) as int)")))
    tiles = F.transform(F.expr("sequence(0, blocks - 1)"), lambda other: F.struct(
        F.when(F.col("blocks") > 1, F.xxhash64("bucket", F.least("block", other), F.greatest("block", other)))
        .alias("tile"), (F.col("block") != other).alias("across")))
    placed = (met.select("*", F.inline(tiles)).join(signed.select("tag", "signature"), "tag")
              .join(known, "tag"))
    size = docs.agg(F.sum(F.octet_length(text)).alias("n")).first().n or 0
    bundles = 1 + int(size) // CELL_BYTES
    pairs = stored(
        placed.alias("p").join(texts.alias("t"), F.expr("p.tag = t.tag and p.key <=> t.key"))
        .select("p.tag", "bucket", "band", "block", "across", "signature", "copies", "text",
                F.coalesce("tile", F.expr(f"pmod(xxhash64(bucket), {bundles})")).alias("cell"))
        .groupBy("cell").applyInPandas(_compare(threshold, tolerance), "src bigint, dst bigint, links bigint"))

    components = weakly_connected_components(pairs.select("src", "dst"))
    links = pairs.groupBy(F.col("src").alias("tag")).agg(F.sum("links").alias("links"))
    found = (known.join(links, "tag", "left")
             .join(components.select(F.col("node").alias("tag"), "component"), "tag", "left")
             .withColumn("component", F.coalesce("component", "tag")))
    classes = found.groupBy("component").agg(
        F.min(F.struct(F.col("key").isNull().alias("none"), "key", "tag")).alias("first"))
    return found.join(classes, "component").select(
        "tag", F.col("first.key").alias("class_id"), F.col("first.tag").alias("class_tag"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """(key, class_id, n_links) of every row; see ``link_documents``.  Null and
    empty texts are equal texts."""
    own = docs.select(docs[key].alias("key"), text_tag(docs[text]).alias("tag"))
    return own.join(link_documents(docs, key, text, **options), "tag").select(
        F.col("key").alias(key), "class_id", "n_links")


def one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One document of each class, the one whose key is the class id, with the
    columns it came with.  Of rows that agree in key and text one is kept."""
    first = link_documents(docs, key, text, **options).where("tag = class_tag").select("tag", "class_id")
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), docs[key].alias("key"),
                       text_tag(docs[text]).alias("tag"))
    kept = (rows.alias("r").join(first.alias("f"), F.expr("r.tag = f.tag and r.key <=> f.class_id"))
            .select("r.tag", "row").dropDuplicates(["tag"]))
    return kept.select(*(F.col("row")[c].alias(c) for c in docs.columns))
