"""Source mixes against plain sums; all texts are made up."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from corvane.llm import curriculum

SCHEDULES = [(None, [1.0, 1.0]), ("a", [4.0, 3.0, 2.0]), ("b", [0.0, 2.0]), ("hot", [1.0, 1.0]), ("none", [2.0, 2.0])]


@pytest.fixture(scope="module")
def documents(spark):
    draw = random.Random(3)
    rows = [(i if i % 50 else None, " ".join("w" * draw.randint(0, 40)), draw.choice(["a", "b", "hot", "hot", None]), 7)
            for i in range(900)] + [(5, "same row", "hot", 7)] * 300 + [(1, None, "none", 7), (2, "", "none", 7)]
    return spark.createDataFrame(rows, "doc_id int, text string, source string, start int")


def plain_targets(sizes, weights, amount, most):
    targets, left = dict.fromkeys(sizes, 0.0), amount * sum(sizes.values())
    while left > 1e-6:
        live = [s for s in sizes if targets[s] < most * sizes[s] - 1e-9]
        share = left / sum(weights[s] for s in live)
        left = 0.0
        for s in live:
            targets[s] += share * weights[s]
            left += max(0.0, targets[s] - most * sizes[s])
            targets[s] = min(targets[s], most * sizes[s])
    return targets


@pytest.mark.parametrize("amount", [0.5, 1.5, 2.0])
def test_mix(spark, documents, amount):
    schedules = spark.createDataFrame(SCHEDULES, "source string, schedule array<double>")
    rows = curriculum.mix_documents(documents, schedules, amount).collect()
    assert len(rows) == documents.count()
    assert Counter((r.doc_id, r.source, r.size) for r in rows) == Counter(
        (r.doc_id, r.source, len((r.text or "").split())) for r in documents.collect())
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert r.taken == sum(d.words for d in r.draws) <= 2 * r.size and all(0 <= d.time <= 1 for d in r.draws)
    weights = {s: float(np.trapezoid(w, dx=1 / (len(w) - 1))) for s, w in SCHEDULES}
    targets = plain_targets(sizes, weights, amount, 2)
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
    assert all(abs(taken[s] - targets[s]) <= 1 for s in sizes)


def test_words_follow_the_schedule(spark, documents):
    schedules = spark.createDataFrame(SCHEDULES, "source string, schedule array<double>")
    mix = curriculum.mix_documents(documents.where("source = 'b'"), schedules)
    order = curriculum.training_order(mix).orderBy("position").collect()
    assert [r.position for r in order] == list(range(1, len(order) + 1))
    assert [r.time for r in order] == sorted(r.time for r in order)
    words = sum(r.words for r in order)
    for time in (0.25, 0.5, 0.9):  # a weight that grows from 0 has asked for the square of the time
        assert sum(r.words for r in order if r.time <= time) == pytest.approx(words * time ** 2, abs=45)


def test_times_invert_the_running_integral(spark):
    shares = np.linspace(0, 1, 21)
    for schedule in ([1.0, 1.0], [0.0, 3.0], [3.0, 0.0], [1.0, 4.0, 0.0, 0.0, 2.0]):
        df = spark.createDataFrame([(float(s), schedule) for s in shares], "share double, schedule array<double>")
        times = [r[0] for r in df.select(curriculum.time_of(F.col("share"), F.col("schedule"))).collect()]
        grid = np.linspace(0, 1, 100_001)
        weight = np.interp(grid, np.linspace(0, 1, len(schedule)), schedule)
        area = np.concatenate([[0], np.cumsum((weight[1:] + weight[:-1]) / 2)])
        assert np.interp(times, grid, area / area[-1]) == pytest.approx(shares, abs=1e-4)


def test_mix_of_an_empty_table(spark, documents):
    schedules = spark.createDataFrame(SCHEDULES, "source string, schedule array<double>")
    assert curriculum.mix_documents(documents.limit(0), schedules).count() == 0
