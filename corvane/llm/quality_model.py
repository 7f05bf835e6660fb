"""A document quality classifier on random-indexing word vectors.

Every word has a sparse random index vector that follows from its hash, and a
row of a table of fixed size, also by its hash.  A row is the sum of the index
vectors around its words in all documents, as a direction; the fewer words it
has seen, the shorter it is.  A word also counts by its shape: which of
capitals, symbols and digits it holds and how long it is.  A document is the
mean and the spread of its words' vectors; a network with one hidden layer turns
these into a probability, calibrated with a temperature on rows kept out of the
fit.

Word vectors come from all texts and need no labels.  The network is fitted on a
bounded sample of labelled rows; scoring reads every text.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corvane.llm.text import mixed, text_slices
from corvane.llm.words import SPACED, words_of

SAMPLE_ROWS = 4000
DIMENSIONS = 64
WINDOW = 2
WORD_ROWS = 1 << 16
SHAPE_ROWS = 8 * 4 ** 3
BLOCK_ROWS = 1 << 10
FULL_LENGTH = 40
TASKS_AT_ONCE = 500
HIDDEN = 32
EPOCHS = 60


@functools.cache
def index_vectors() -> np.ndarray:
    """For each row of the table a sparse vector of -1, 0 and 1, one quarter of
    it not zero."""
    rows = np.arange(WORD_ROWS + SHAPE_ROWS, dtype=np.uint64)
    bits = [np.unpackbits(mixed(rows + np.uint64(k << 32)).view(np.uint8).reshape(-1, 8), axis=1)
            for k in (1, 2, 3)]
    return (bits[0] & bits[1]).astype(np.int8) * (2 * bits[2].astype(np.int8) - 1)


def _table_rows(part) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Table rows of words and of their shapes, and where each text's begin."""
    words = words_of(part, SPACED)
    kinds = np.zeros((3, len(part.data) + 1), np.int32)
    raw = part.data
    for k, flags in enumerate(((raw >= 65) & (raw <= 90), (raw < 48) | ((raw > 57) & (raw < 65))
                               | ((raw > 90) & (raw < 97)) | ((raw > 122) & (raw < 128)), (raw >= 48) & (raw <= 57))):
        np.cumsum(flags, out=kinds[k, 1:])
    size = words.end - words.start
    shape = np.minimum(size // 4, 7)
    for k in range(3):
        shape = shape * 4 + np.minimum(kinds[k, words.end] - kinds[k, words.start], 3)
    return (words.hashes % np.uint64(WORD_ROWS)).astype(np.int64), WORD_ROWS + shape, words.first


@dataclass
class QualityModel:
    """Word vectors, network weights and temperature."""

    vectors: np.ndarray
    mean: np.ndarray | None = None
    spread: np.ndarray | None = None
    weights: tuple[np.ndarray, ...] = ()
    temperature: float = 1.0
    rate: float = 0.5

    def features(self, part) -> np.ndarray:
        """Mean and spread of the vectors of each text's words and shapes."""
        words, shapes, first = _table_rows(part)
        n = np.diff(first)
        sums = np.zeros((2, 2, len(n), DIMENSIONS), np.float32)
        for text in np.flatnonzero(n):
            vectors = self.vectors[words[first[text]:first[text + 1]]]
            sums[0, 0, text] = vectors.sum(axis=0)
            sums[0, 1, text] = np.einsum("ij,ij->j", vectors, vectors)
        counts = np.bincount(np.repeat(np.arange(len(n)), n) * SHAPE_ROWS + shapes - WORD_ROWS,
                             minlength=len(n) * SHAPE_ROWS).reshape(len(n), SHAPE_ROWS).astype(np.float32)
        sums[1, 0] = counts @ self.vectors[WORD_ROWS:]
        sums[1, 1] = counts @ self.vectors[WORD_ROWS:] ** 2
        mean, square = sums.swapaxes(0, 1) / np.maximum(n, 1)[:, None]
        spread = np.sqrt(np.maximum(square - mean ** 2, 0))
        return np.concatenate([np.log1p(n)[:, None], mean[0], spread[0], mean[1], spread[1]], axis=1)

    def logits(self, features: np.ndarray) -> np.ndarray:
        a, b, c, d = self.weights
        return np.maximum((features - self.mean) / self.spread @ a + b, 0) @ c + d

    def score(self, part) -> np.ndarray:
        if not self.weights:
            return np.full(len(part), self.rate)
        return _sigmoid(self.logits(self.features(part)) / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _add_contexts(sums: np.ndarray, part) -> None:
    """Add to each word's and shape's row the index vectors around it."""
    words, shapes, first = _table_rows(part)
    if not len(words):
        return
    # Empty places before, between and after the texts keep their words apart.
    at = np.arange(len(words)) + WINDOW * np.repeat(np.arange(len(first) - 1), np.diff(first))
    index = np.zeros((at[-1] + 1 + 2 * WINDOW, DIMENSIONS), np.int8)
    index[at + WINDOW] = index_vectors()[words] + index_vectors()[shapes]
    near = sum(index[k:len(index) - 2 * WINDOW + k] for k in range(2 * WINDOW + 1) if k != WINDOW)[at]
    order = np.argsort(words.astype(np.uint16), kind="stable")
    edges = np.flatnonzero(np.diff(words[order], prepend=-1))
    sums[words[order[edges]]] += np.add.reduceat(near[order], edges, axis=0, dtype=np.int32)
    order = np.argsort((shapes - WORD_ROWS).astype(np.uint16), kind="stable")
    edges = np.flatnonzero(np.diff(shapes[order], prepend=-1))
    for own in np.split(order, edges[1:]):
        sums[shapes[own[0]]] += near[own].sum(axis=0, dtype=np.int32)


def _packed(sums: np.ndarray):
    """Rows of the table that are not empty, by block, each in the narrowest
    integers that hold it."""
    most = np.abs(sums).max(axis=1)
    block = np.arange(len(sums)) // BLOCK_ROWS
    low = 0
    for kind in (np.int8, np.int16, np.int32, np.int64):
        high = np.iinfo(kind).max
        chosen = np.flatnonzero((most > low) & (most <= high))
        low = high
        for rows in np.split(chosen, np.flatnonzero(np.diff(block[chosen])) + 1):
            if len(rows):
                yield int(block[rows[0]]), rows.astype(np.int32).tobytes(), sums[rows].astype(kind).tobytes()


_PACKED = "block int, rows binary, sums binary"


def _packed_batch(sums: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [dict(zip(("block", "rows", "sums"), own)) for own in _packed(sums)],
        schema=pa.schema([("block", pa.int32()), ("rows", pa.binary()), ("sums", pa.binary())]))


def _unpack(sums: np.ndarray, batch: pa.RecordBatch) -> None:
    for rows, own in zip(batch.column("rows"), batch.column("sums")):
        rows = np.frombuffer(rows.as_py(), np.int32)
        own = own.as_py()
        sums[rows] += np.frombuffer(own, f"i{len(own) // len(rows) // DIMENSIONS}").reshape(-1, DIMENSIONS)


def word_vectors(texts: DataFrame) -> np.ndarray:
    """The table of word vectors from all rows of a single text column.

    Each task adds up its texts, and sums of many tasks meet by blocks of the
    table.  Sums are whole numbers, so their order does not matter.  The table
    that reaches the driver has the same size for any corpus.
    """
    def learn(batches):
        sums = np.zeros((WORD_ROWS + SHAPE_ROWS, DIMENSIONS), np.int64)
        for batch in batches:
            for part in text_slices(batch.column(0)):
                _add_contexts(sums, part)
        yield _packed_batch(sums)

    def add(batches):
        sums = np.zeros((WORD_ROWS + SHAPE_ROWS, DIMENSIONS), np.int64)
        for batch in batches:
            _unpack(sums, batch)
        yield _packed_batch(sums)

    found = texts.mapInArrow(learn, _PACKED).withColumn("tasks", F.floor(F.spark_partition_id() / TASKS_AT_ONCE))
    some = found.repartition("block", "tasks").select("block", "rows", "sums").mapInArrow(add, _PACKED)
    sums = np.zeros((WORD_ROWS + SHAPE_ROWS, DIMENSIONS), np.int64)
    for batch in some.repartition("block").mapInArrow(add, _PACKED).toArrow().to_batches():
        _unpack(sums, batch)
    return (sums / (np.linalg.norm(sums, axis=1, keepdims=True) + FULL_LENGTH)).astype(np.float32)


def fit(documents: DataFrame, texts: pa.Array, labels: np.ndarray, seed: int = 0) -> QualityModel:
    """Word vectors from all ``documents``, a column of texts, and a network
    fitted on labelled texts; every fifth of them sets the temperature only."""
    rate = float(labels.mean()) if len(labels) else 0.5
    if len(labels) < 10 or rate in (0.0, 1.0):
        return QualityModel(np.zeros((1, DIMENSIONS), np.float32), rate=rate)
    random = np.random.default_rng(seed)
    model = QualityModel(word_vectors(documents), rate=rate)
    x = np.concatenate([model.features(part) for part in text_slices(texts)])
    y = labels.astype(float)
    held = np.arange(len(y)) % 5 == 0
    model = replace(model, mean=x[~held].mean(axis=0), spread=x[~held].std(axis=0) + 1e-3)
    z = (x - model.mean) / model.spread
    weights = [random.normal(0, z.shape[1] ** -0.5, (z.shape[1], HIDDEN)), np.zeros(HIDDEN),
               random.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(())]
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(EPOCHS):
        for rows in np.array_split(random.permutation(np.flatnonzero(~held)), max(1, len(y) // 64)):
            hidden = np.maximum(z[rows] @ weights[0] + weights[1], 0)
            error = (_sigmoid(hidden @ weights[2] + weights[3]) - y[rows]) / len(rows)
            back = np.outer(error, weights[2]) * (hidden > 0)
            slopes = [z[rows].T @ back + 1e-4 * weights[0], back.sum(axis=0), hidden.T @ error, error.sum()]
            step += 1
            for k, slope in enumerate(slopes):
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.999 * second[k] + 0.001 * slope * slope
                weights[k] = weights[k] - 0.003 * (first[k] / (1 - 0.9 ** step)) / (
                    np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
    model = replace(model, weights=tuple(weights))
    logits = model.logits(x[held])

    def loss(temperature: float) -> float:
        p = np.clip(_sigmoid(logits / temperature), 1e-9, 1 - 1e-9)
        return float(-(y[held] * np.log(p) + (1 - y[held]) * np.log(1 - p)).mean())

    return replace(model, temperature=min(np.geomspace(0.25, 16, 49), key=loss))


def labelled_sample(docs: DataFrame, labels: DataFrame, training: Column, key: str, text: str,
                    label: str, rows: int) -> tuple[pa.Array, np.ndarray]:
    """At most ``rows`` labelled training texts, chosen by a hash of the key."""
    chosen = (labels.where(labels[label].isNotNull() & labels[key].isNotNull())
              .select(labels[key].alias("key"), labels[label].cast("int").alias("label"))
              .groupBy("key").agg(F.min("label").alias("label"))
              .join(docs.where(training).select(docs[key].alias("key")).distinct(), "key")
              .orderBy(F.xxhash64("key"), "key").limit(rows))
    found = (docs.select(docs[key].alias("key"), docs[text].alias("text"))
             .join(F.broadcast(chosen), "key").dropDuplicates(["key"]).orderBy("key").toArrow())
    return found["text"].combine_chunks(), found["label"].to_numpy()


def score_quality(docs: DataFrame, labels: DataFrame, training: Column, key: str = "doc_id",
                  text: str = "text", label: str = "quality", threshold: float = 0.3,
                  sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """(key, score, predicted) of every row: the probability of label 1, and 1
    where it reaches ``threshold``.

    Word vectors come from all rows of ``docs``; the network is fitted on at most ``sample_rows`` labelled rows for which
    ``training``, a column over ``docs``, is true.  Null and empty texts are
    scored like any other.  Without both labels in the sample, every score is
    the share of label 1.
    """
    model = docs.sparkSession.sparkContext.broadcast(
        fit(docs.select(text), *labelled_sample(docs, labels, training, key, text, label, sample_rows)))
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))

    def run(batches):
        for batch in batches:
            for part in text_slices(batch.column(1)):
                score = model.value.score(part)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, len(part)), pa.array(score),
                     pa.array((score >= threshold).astype(np.int32))], names=[key, "score", "predicted"])

    return rows.mapInArrow(run, T.StructType([
        T.StructField(key, rows.schema["key"].dataType), T.StructField("score", T.DoubleType()),
        T.StructField("predicted", T.IntegerType())]))
