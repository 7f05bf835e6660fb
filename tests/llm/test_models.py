"""The language model against exact counts, the classifier on held-out rows;
all texts are made up."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corvane.llm import language_model, quality_model
from corvane.llm.text import stored, text_slices


@pytest.mark.parametrize("table_words", [language_model.TABLE_WORDS, 10])
def test_language_model(spark, table_words):
    draw = random.Random(2)
    phrases = [" ".join(f"w{draw.randint(0, 300)}" for _ in range(6)) for _ in range(40)]
    texts = [None, "", "Unseen WORDS"] + [" ".join(draw.choice(phrases) for _ in range(8)) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = language_model.score_documents(docs, F.col("doc_id") % 10 > 2, table_words=table_words,
                                           ).orderBy("doc_id").collect()
    tokens = [[*(t or "").lower().split(), None] for t in texts]
    counts = Counter(w for i, own in enumerate(tokens) if i % 10 > 2 for w in own)
    scale = sum(counts.values()) + 0.1 * (len(counts) + 1)
    for row, own in zip(found, tokens):
        assert (row.n_tokens, row.n_known) == (len(own), sum(w in counts for w in own))
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 0.1) / scale) for w in own))
    held = [r for r in found if r.doc_id % 10 <= 2 and r.doc_id > 2]
    assert sum(r.score for r in held) > 0.8 * sum(r.base_score for r in held)


def test_bigrams_seen_once_count(spark):
    docs = spark.createDataFrame([(0, "a b c d"), (1, "a b"), (2, "b a")], "doc_id int, text string")
    found = language_model.score_documents(docs, F.col("doc_id") == 0).orderBy("doc_id").collect()
    assert found[1].base_score == pytest.approx(found[2].base_score) and found[1].score > found[2].score + 0.1


def test_words_outside_the_table(spark):
    draw = random.Random(4)
    texts = ["never seen", "w1 unseen w2"] + [
        " ".join(f"w{int(draw.paretovariate(0.5)) % 5000}" for _ in range(4000)) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")

    def scores(**sizes):
        found = language_model.score_documents(docs, F.col("doc_id") > 1, **sizes)
        return [r.score for r in found.where("doc_id < 4").orderBy("doc_id").collect()]

    in_table, looked_up = scores(), scores(table_words=10)
    assert looked_up == pytest.approx(in_table, rel=1e-3)  # the filter rarely errs
    assert scores(table_words=10, filter_bytes=1 << 20) == pytest.approx(looked_up)


def test_one_pass_reads_all_blocks_of_the_filter(spark, monkeypatch, capsys):
    docs = spark.range(200).selectExpr(
        "id as doc_id", "array_join(transform(sequence(1, 4000), k -> concat('w', id, 'x', k)), ' ') as text")
    steps = []
    monkeypatch.setattr(language_model, "stored", lambda df: steps.append(df) or stored(df))
    found = language_model.score_documents(docs, F.lit(True), table_words=10, filter_bytes=1 << 20)
    assert found.where("score > base_score").count() == 200
    for step in steps:
        step.explain()
        assert capsys.readouterr().out.count("MapInArrow") <= 1


def test_quality_model(spark):
    draw = random.Random(8)

    def text(good):
        own = [f"w{draw.randint(0, 200)}" for _ in range(draw.randint(20, 80))]
        return " ".join(own if good else [w.upper() + "!!" for w in own])

    labels = [i % 3 > 0 for i in range(300)]
    docs = spark.createDataFrame([(i, text(good)) for i, good in enumerate(labels)] + [(900, None), (901, "")],
                                 "doc_id int, text string")
    marked = spark.createDataFrame([(i, int(good)) for i, good in enumerate(labels)] + [(900, None), (None, 1)],
                                   "doc_id int, quality int")
    found = quality_model.score_quality(docs, marked, F.col("doc_id") % 5 > 0).orderBy("doc_id").collect()
    assert len(found) == 302 and all(0 <= r.score <= 1 for r in found)
    held = [r for r in found if r.doc_id % 5 == 0 and r.doc_id < 900]
    assert sum(r.predicted == labels[r.doc_id] for r in held) >= 0.95 * len(held)
    alone = quality_model.score_quality(docs, marked.limit(0), F.lit(True)).select("score").distinct().collect()
    assert [r.score for r in alone] == [0.5]


def _table_row(word):
    words, shapes, _ = quality_model._table_rows(next(text_slices(pa.array([word]))))
    return int(words[0]), int(shapes[0])


def test_word_vectors_add_up_their_neighbours(spark):
    texts = [None, "", "one", "a b c d A! a", "d 12 a", " ", "a b c d A! a"]
    want = np.zeros((quality_model.WORD_ROWS + quality_model.SHAPE_ROWS, quality_model.DIMENSIONS))
    index = quality_model.index_vectors().astype(int)
    for text in texts:
        rows = [_table_row(w) for w in (text or "").split()]
        for i, own in enumerate(rows):
            for near in rows[max(i - 2, 0):i] + rows[i + 1:i + 3]:
                want[list(own)] += index[list(near)].sum(axis=0)
    want /= np.linalg.norm(want, axis=1, keepdims=True) + quality_model.FULL_LENGTH
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    for parts in (1, 5):
        np.testing.assert_allclose(quality_model.word_vectors(docs.repartition(parts)), want, atol=1e-6)
    assert not quality_model.word_vectors(docs.limit(0)).any()


def test_words_without_labels_count(spark):
    """Two words stand in no labelled text, but among good or bad words elsewhere."""
    draw = random.Random(3)

    def text(*telling):
        """Every other word tells good from bad, the rest stand in both."""
        return " ".join(f"w{draw.randint(0, 30)} {draw.choice(telling)}" for _ in range(40))

    known = [[f"{kind}{n}" for n in range(8)] for kind in ("poor", "good")]
    rows = [(i, text(*known[i % 2])) for i in range(200)]
    rows += [(200 + i, text(*known[i % 2], ("vile", "fine")[i % 2])) for i in range(400)]
    rows += [(900, text("fine")), (901, text("vile"))]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id int, quality int")
    found = quality_model.score_quality(docs, labels, F.lit(True)).where("doc_id >= 900").orderBy("doc_id").collect()
    assert found[0].score > found[1].score + 0.2
