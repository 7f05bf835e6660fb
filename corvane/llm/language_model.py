"""A bigram language model in a log-frequency Bloom filter.

Counts are quantised to powers of two, and an n-gram with count c is added
once for each level from 1 to 1 + floor(log2 c).  A
worker reads a count back by probing level after level until one is missing.
An n-gram has at most as many levels as occurrences, which bounds the filter.
A word's probability mixes that of its bigram with that of the word alone.
The most frequent words have their counts in a table; the filter has the others.

The filter grows with the corpus.  It is cut by hash into block files of up to
``filter_bytes``, which Spark sends to every machine.  A worker maps one block
at a time into memory, so neither its memory nor the number of passes over the
texts depends on how many blocks there are.

Tokens are words between white space in lower case, and an end after each
text, which is also what the first word follows.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corvane.llm.bit_table import SEGMENT_BITS, BitTable, segment_bits, segment_of
from corvane.llm.text import SLICE_BYTES, mixed, stored, text_slices
from corvane.llm.words import SPACED_LOWER, words_of

END = np.uint64(0x5851F42D4C957F2D)
TABLE_WORDS = 1 << 19
FILTER_BYTES = 128 << 20
BITS_PER_TOKEN = 8
PAIR_WEIGHT = 0.1
ADDED = 0.1
_PRINT = np.uint64((1 << 40) - 1)


class Tokens:
    """Hashes of a slice's tokens in order, the text each is in, and the hash
    of each with the token before it."""

    def __init__(self, part):
        words = words_of(part, SPACED_LOWER)
        self.hashes = np.insert(words.hashes, words.first[1:], END)
        self.text = np.repeat(np.arange(len(part)), np.diff(words.first) + 1)
        self.before = np.append(END, self.hashes[:-1])
        self.pairs = mixed(self.before * np.uint64(3) + self.hashes)

    @staticmethod
    def alone(hashes: np.ndarray) -> np.ndarray:
        """What stands for single words in the filter."""
        return mixed(hashes + np.uint64(1))


def _level_keys(prints: np.ndarray, level: int) -> np.ndarray:
    return mixed(prints + np.uint64(level << 41))


class LevelFilter:
    """Quantised counts from the block files, each with ``step`` of the
    filter's ``count`` segments; the last may have fewer."""

    def __init__(self, files: list[str], step: int, count: int):
        self.files, self.step, self.count = files, step, count

    def counts(self, hashes: np.ndarray) -> np.ndarray:
        """Counts rounded down to a power of two; 0 for what was never seen."""
        out = np.zeros(len(hashes), np.int64)
        segment = segment_of(hashes, self.count).astype(np.int64)
        for k, name in enumerate(self.files):
            on = np.flatnonzero(segment // self.step == k) if len(self.files) > 1 else np.arange(len(hashes))
            if len(on):
                table = BitTable.over(np.asarray(np.memmap(SparkFiles.get(name), np.uint8, "r")))
                self._read(table, out, on, segment - k * self.step, hashes & _PRINT)
        return out

    @staticmethod
    def _read(table: BitTable, out: np.ndarray, on: np.ndarray, segment: np.ndarray, prints: np.ndarray) -> None:
        for level in range(1, 42):
            on = on[table.has_in(segment[on], _level_keys(prints[on], level))]
            if not len(on):
                break
            out[on] = 1 << level - 1


@dataclass
class WordTable:
    """Exact counts of the most frequent words, and the totals of all."""

    hashes: np.ndarray
    counts: np.ndarray
    tokens: int
    distinct: int

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Counts; -1 for words that are not in the table."""
        if not len(self.hashes):
            return np.full(len(hashes), -1)
        place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[place] == hashes, self.counts[place], -1)

    @property
    def scale(self) -> float:
        return max(self.tokens + ADDED * (self.distinct + 1), ADDED)


def _counted(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(hashes, return_counts=True)


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n): how often each token hash occurs in a column of texts."""

    def run(batches):
        for batch in batches:
            for part in text_slices(batch.column(0)):
                words, n = _counted(Tokens(part).hashes)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], names=["word", "n"])

    return texts.mapInArrow(run, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def build_segments(texts: DataFrame, count: int, table) -> DataFrame:
    """(segment, bits) of the filter over the texts' bigrams and the words
    outside the table.  Tasks send sorted counts by the block, not one row for
    each n-gram."""

    def collect(batches):
        for batch in batches:
            for part in text_slices(batch.column(0)):
                tokens = Tokens(part)
                rare = tokens.hashes[table.value.find(tokens.hashes) < 0]
                hashes, n = _counted(np.concatenate([tokens.pairs, tokens.alone(rare)]))
                segment = segment_of(hashes, count)
                order = np.argsort(segment, kind="stable")
                segment, prints, n = segment[order], hashes[order] & _PRINT, n[order].astype(np.uint32)
                edges = np.flatnonzero(np.diff(segment, prepend=segment[0] + np.uint64(1))).tolist() + [len(n)]
                low, high = prints.astype(np.uint32), (prints >> np.uint64(32)).astype(np.uint8)
                cuts = list(zip(edges, edges[1:]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(segment[edges[:-1]].astype(np.int32)),
                     *(pa.array([x[a:b].tobytes() for a, b in cuts], pa.binary()) for x in (low, high, n))],
                    names=["segment", "low", "high", "n"])

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        low, high, n = (np.frombuffer(b"".join(rows[c]), t) for c, t in
                        (("low", np.uint32), ("high", np.uint8), ("n", np.uint32)))
        prints = low | (high.astype(np.uint64) << np.uint64(32))
        order = np.argsort(prints)
        prints = prints[order]
        first = np.flatnonzero(np.diff(prints, prepend=prints[0] + np.uint64(1)))
        levels = 1 + np.log2(np.add.reduceat(n[order].astype(np.int64), first)).astype(np.int64)
        keys = [_level_keys(prints[first][levels >= k], k) for k in range(1, levels.max() + 1)]
        bits = segment_bits(np.concatenate([np.empty(0, np.uint64), *keys]))
        return pd.DataFrame({"segment": [rows["segment"].iloc[0]], "bits": [bits]})

    return (texts.mapInArrow(collect, "segment int, low binary, high binary, n binary")
            .groupBy("segment").applyInPandas(fill, "segment int, bits binary"))


def send_filter(segments: DataFrame, count: int, filter_bytes: int) -> LevelFilter:
    """Write the segments to block files and have Spark send these to all
    executors.  The files lie in the session's own folder for such files, which
    Spark removes when it stops."""
    context = segments.sparkSession.sparkContext
    size = 1 << (SEGMENT_BITS - 3)
    step = min(count, max(1, filter_bytes // size))
    files = [f"levels-{uuid.uuid4().hex}" for _ in range(0, count, step)]
    paths = [os.path.join(SparkFiles.getRootDirectory(), name) for name in files]
    for k, path in enumerate(paths):
        with open(path, "wb") as file:
            file.truncate(min(step, count - k * step) * size)
    for row in segments.toLocalIterator():
        with open(paths[row.segment // step], "r+b") as file:
            file.seek(row.segment % step * size)
            file.write(row.bits)
    for path in paths:
        context.addFile(path)
    return LevelFilter(files, step, count)


def _log_chances(tokens: Tokens, words: WordTable, levels: LevelFilter, weight: float, texts: int) -> np.ndarray:
    """The log-probability of each text."""
    seen = words.find(tokens.hashes)
    outside = seen < 0
    found = levels.counts(np.concatenate([tokens.pairs, tokens.alone(tokens.hashes[outside])]))
    pair, rare = np.split(found, [len(tokens.pairs)])
    # The table rounds as the filter does, so its size doesn't change scores.
    seen = np.where(seen > 0, np.exp2(np.floor(np.log2(np.maximum(seen, 1)))), 0).astype(np.int64)
    seen[outside] = rare
    # The last token is an end, which is also what the first follows.
    before = np.roll(seen, 1)
    chance = (weight * pair / np.maximum(np.maximum(before, pair), 1)
              + (1 - weight) * (seen + ADDED) / words.scale)
    return np.bincount(tokens.text, np.log10(chance), texts)


def _totals(rows: DataFrame, counts: DataFrame, table, levels: LevelFilter, weight: float) -> DataFrame:
    """(key, n_tokens, n_known, logs, score) of each row, where logs sums
    log10(count + 0.1).  Only words outside the table are looked up by a join;
    each of them is rare, so no key of it is hot."""
    kind = rows.schema["key"].dataType
    names = ["key", "row", "word", "times", "known", "logs", "score"]
    # Larger slices map many blocks less often.
    most_bytes = SLICE_BYTES * min(len(levels.files), 4)

    def run(batches):
        for batch in batches:
            column = {n: batch.column(i) for i, n in enumerate(batch.schema.names)}
            for part in text_slices(column["text"], most_bytes):
                tokens, own = Tokens(part), {n: c.slice(part.first, len(part)) for n, c in column.items()}
                score = _log_chances(tokens, table.value, levels, weight, len(part))
                n = table.value.find(tokens.hashes)
                rare = n < 0
                words = np.rec.fromarrays([tokens.text[rare], tokens.hashes[rare].view(np.int64)], names="text,word")
                words, times = np.unique(words, return_counts=True)
                logs = np.bincount(tokens.text[~rare], np.log10(n[~rare] + ADDED), len(part))
                known = np.bincount(tokens.text[~rare], minlength=len(part))
                size = np.bincount(tokens.text, minlength=len(part))
                yield pa.RecordBatch.from_arrays(
                    [own["key"], own["row"], pa.nulls(len(part), pa.int64()), pa.array(size), pa.array(known),
                     pa.array(logs), pa.array(score)], names=names)
                zero = np.zeros(len(words))
                yield pa.RecordBatch.from_arrays(
                    [pa.nulls(len(words), own["key"].type), own["row"].take(pa.array(words["text"])),
                     pa.array(words["word"].copy()), pa.array(times), pa.array(zero.astype(np.int64)),
                     pa.array(zero), pa.array(zero)], names=names)

    types = [kind, *[T.LongType()] * 4, *[T.DoubleType()] * 2]
    found = stored(rows.mapInArrow(run, T.StructType([T.StructField(n, t) for n, t in zip(names, types)])))
    rare = (found.where("word is not null").join(counts, "word", "left").groupBy("row").agg(
        F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("more"),
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + ADDED)).alias("more_logs")))
    return found.where("word is null").join(rare, "row", "left").select(
        "key", F.col("times").alias("n_tokens"), (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0))).alias("logs"), "score")


def score_documents(docs: DataFrame, training: Column, key: str = "doc_id", text: str = "text",
                    table_words: int = TABLE_WORDS, filter_bytes: int = FILTER_BYTES,
                    pair_weight: float = PAIR_WEIGHT) -> DataFrame:
    """(key, n_tokens, n_known, train_tokens, base_score, score) of every row.

    The model learns from the rows where ``training`` is true.  ``score`` is
    the bigram model's log10 probability of the text, ``base_score`` that of
    single words with exact counts; ``n_known`` counts tokens that occur in
    training.  A null or empty text is an end alone.  Texts with no training
    rows at all are scored by a uniform guess.
    """
    context = docs.sparkSession.sparkContext
    rows = docs.select(docs[key].alias("key"), F.monotonically_increasing_id().alias("row"), docs[text].alias("text"))
    learnt = docs.where(training).select(docs[text].alias("text"))

    counts = stored(count_words(learnt))
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count(F.lit(1)).alias("distinct")).first()
    top = counts.orderBy(F.desc("n"), "word").limit(table_words).toArrow()
    hashes = top["word"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    words = WordTable(hashes[order], top["n"].to_numpy()[order], total.tokens, total.distinct)
    table = context.broadcast(words)

    outside = total.tokens - int(words.counts.sum())
    count = 1 + ((total.tokens + outside) * BITS_PER_TOKEN >> SEGMENT_BITS)
    segments = stored(build_segments(learnt, count, table))
    levels = send_filter(segments, count, filter_bytes)
    return _totals(rows, counts, table, levels, pair_weight).select(
        F.col("key").alias(key), "n_tokens", "n_known", F.lit(total.tokens).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * float(np.log10(words.scale))).alias("base_score"), "score")
