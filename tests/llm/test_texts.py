"""Operators on whole texts against brute-force versions, on made-up texts."""

import random
import re
from collections import Counter

import pytest

from corvane.llm import decontaminate, quality_rules, repeated_passages, sharding, similarity_join
from corvane.llm.words import WORD, lowered


def frame(spark, texts, source="h"):
    """Documents with a column whose name an operator uses itself."""
    return spark.createDataFrame([(i, t, source, 5) for i, t in enumerate(texts)],
                                 "doc_id int, text string, source string, tag int")


def words(text):
    return WORD.findall(lowered(text or ""))


BENCHMARK = [(1, "quick brown fox jumps over the lazy dog and then runs away from home again today"),
             (2, "A b"), (3, ""), (None, "ärger"), (5, None), (2, "Then runs")]


@pytest.mark.parametrize("block_bytes", [decontaminate.BLOCK_BYTES, 300])
def test_contamination(spark, block_bytes):
    texts = ["The quick Brown fox, jumps over the lazy dog and then runs away from home again today yes",
             "a b", "", "ärger 12ab", None, "brown fox jumps over the lazy dog", "b x a  B c"] * 2

    def brute(text):
        own, hit, items = words(text), set(), set()
        for item, passage in BENCHMARK:
            other = words(passage)
            n = min(13, len(other))
            for k in range(len(other) - n + 1) if n else ():
                for j in range(len(own) - n + 1):
                    if own[j:j + n] == other[k:k + n]:
                        hit |= set(range(j, j + n))
                        items.add("" if item is None else str(item))
        return len(own), len(hit), sorted(items)

    benchmark = spark.createDataFrame(BENCHMARK, "item_id int, text string")
    found = decontaminate.find_contamination(frame(spark, texts), benchmark, block_bytes=block_bytes)
    assert [tuple(r.contamination[:3]) for r in found.orderBy("doc_id").collect()] == [brute(t) for t in texts]


def test_contaminated_documents_or_spans_are_removed(spark):
    docs = frame(spark, ["x a b y", "clean text", None])
    benchmark = spark.createDataFrame([(1, "A b")], "item_id int, text string")
    assert [r.doc_id for r in decontaminate.remove_contaminated(docs, benchmark).collect()] == [1, 2]
    cut = decontaminate.remove_spans(docs, benchmark)
    assert [r.text for r in cut.collect()] == ["x  y", "clean text", None] and cut.columns == docs.columns


def test_repeated_passages(spark):
    draw = random.Random(4)
    passages = ["".join(draw.choice("abcdeé \n") for _ in range(draw.randint(90, 400))) for _ in range(12)]
    texts = [None, "", "x" * 99, "x" * 350, "ab" * 200]
    for _ in range(100):
        texts.append("".join(draw.choice([
            draw.choice(passages)[draw.randint(0, 60):draw.randint(150, 400)],
            "".join(draw.choice("abcdefgh") for _ in range(draw.randint(1, 80)))]) for _ in range(draw.randint(1, 6))))
    texts += texts[20:30]
    seen, expected = set(), []
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        gone = [False] * len(raw)
        for p in range(len(raw) - 99):
            if raw[p:p + 100] in seen:
                gone[p:p + 100] = [True] * 100
            seen.add(raw[p:p + 100])
        runs = sum(g and not before for g, before in zip(gone, [False, *gone]))
        expected.append((i, bytes(b for b, g in zip(raw, gone) if not g), len(raw), sum(gone), runs))
    docs = frame(spark, texts)
    found = repeated_passages.cut_repeats(docs).orderBy("doc_id").collect()
    assert [(r[0], bytes(r[1]), *r[2:]) for r in found] == expected
    assert repeated_passages.remove_repeats(docs).columns == docs.columns


def test_near_duplicates(spark):
    draw = random.Random(5)
    texts = [None, "", "a b", "a b", "A b!", "x y z"]
    for _ in range(30):
        base = [f"w{draw.randint(0, 3000)}" for _ in range(draw.randint(1, 150))]
        for _ in range(draw.randint(1, 6)):
            copy = list(base)
            for _ in range(draw.randint(0, 5)):
                copy[draw.randrange(len(copy))] = f"z{draw.randint(0, 9)}"
            texts.append(" ".join(copy))
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if (w := words(t)) else set() for t in texts]
    links, root = [0] * len(texts), list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (texts[i] or "") == (texts[j] or "") or sets[i] and sets[j] and (
                    len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])):
                links[i] += 1
                links[j] += 1
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    docs = frame(spark, texts)
    found = similarity_join.near_duplicates(docs).orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == list(zip(range(len(texts)), root, links))
    kept = similarity_join.one_of_each(docs.union(docs))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(root)) and kept.columns == docs.columns


def test_quality_figures(spark):
    draw = random.Random(3)
    texts = [None, "", "\n", "a", "a b c", "\n\na b c\na b c\n", "é é é é é"] + [
        "".join(draw.choice(["a", "b", " ", "é", "\n", "#", "\t", "\x1f", "B "]) for _ in range(draw.randint(0, 60)))
        for _ in range(200)]

    def brute(text):
        own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(zip(own, own[1:], own[2:]))
        repeated = {i + k for i in range(len(own) - 2) if windows[tuple(own[i:i + 3])] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")),
                len(lines) - len(set(lines)), len(repeated))

    found = quality_rules.judge_documents(frame(spark, texts)).orderBy("doc_id").collect()
    assert [tuple(r[1:6]) for r in found] == [brute(t) for t in texts]


def test_boilerplate_lines(spark):
    def text(seed, n):
        return " ".join(f"w{random.Random(seed * 1000 + i).randint(0, 10**6)}" for i in range(n))

    pages = [f"Menu  Home About\n{text(i, 60)}\nend{i}" for i in range(30)]  # keep all but the first line
    empty = ["menu home about\n" * 30 + f"own{i}" for i in range(3)]  # mostly boilerplate
    copies = [text(999, 60) + f"\n{i}x" for i in range(40)]  # of edited copies one is left whole
    docs = frame(spark, pages + empty + copies)
    kept = quality_rules.clean_documents(docs).orderBy("doc_id")
    assert kept.columns == docs.columns
    texts = [r.text for r in kept.collect()]
    cut = [p.split("\n", 1)[1] for p in pages]
    assert len(texts) == 31 and texts[30] in copies
    assert sum(t != c for t, c in zip(texts, cut)) <= 1  # the first text that has the menu keeps it
    assert all(t in (c, p) for t, c, p in zip(texts, cut, pages))


def test_boilerplate_of_a_large_host(spark):
    own = [" ".join(f"w{i}x{k}" for k in range(60)) for i in range(600)]
    docs = frame(spark, [f"Home News Contact\n{t}" if i < 30 else t for i, t in enumerate(own)])
    found = quality_rules.judge_documents(docs).orderBy("doc_id").collect()
    assert sorted(r.removed_words for r in found[:30]) == [0] + [3] * 29
    assert [r.removed_words for r in found[30:]] == [0] * 570


def test_long_boilerplate_is_found(spark):
    draw = random.Random(5)

    def text(n):
        return " ".join(f"w{draw.randint(0, 10**6)}" for _ in range(n))

    licence, cookies = text(70), text(60)
    pages = [f"Home News Contact\n{licence}\n{text(60)}\n{cookies}" for _ in range(30)]  # mostly boilerplate
    template = [f"{licence} {cookies}\n{text(8)}" for _ in range(30)]  # nearly nothing else
    found = quality_rules.judge_documents(frame(spark, pages + template)).orderBy("doc_id").collect()
    for rows, removed in ((found[:30], 133), (found[30:], 130)):
        assert sorted((r.removed_words, r.kept) for r in rows) == [(0, True)] + [(removed, False)] * 29


@pytest.mark.parametrize("copies", [0, 300])
def test_shards(spark, copies):
    draw = random.Random(6)
    texts = [None, "", *("t" * draw.randint(0, 400) + str(i) for i in range(600)), *["hot " * 40] * copies]
    rows = sharding.assign_shards(frame(spark, texts), 4).toPandas()
    assert len(rows) == len(texts) and rows["size"].sum() == sum(len(t or "") + 1 for t in texts)
    sizes = rows.groupby("shard")["size"].sum()
    assert len(sizes) == 4 and sizes.max() < 1.05 * sizes.min()
    assert all(sorted(own) == list(range(len(own))) for _, own in rows.groupby("shard")["slot"])


def test_equal_texts_share_a_shard(spark):
    texts = ["same " * 30] * 60 + [f"{i} " * 30 for i in range(300)]  # over half of a shard, under a whole one
    rows = sharding.assign_shards(frame(spark, texts), 4).where("doc_id < 60").collect()
    assert len({r.shard for r in rows}) == 1


@pytest.mark.parametrize("texts", [[None, "", "!!", "- -"], ["..."]])
def test_texts_without_words_are_linked_if_equal_only(spark, texts):
    found = similarity_join.near_duplicates(frame(spark, texts)).orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == ([(0, 0, 1), (1, 0, 1), (2, 2, 0), (3, 3, 0)] if len(texts) > 1 else [(0, 0, 0)])


def test_repetitive_texts(spark):
    docs = frame(spark, ["x" * 400_000, "the same words again, " * 20_000, "x" * 150])
    found = repeated_passages.cut_repeats(docs).orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_removed, r.n_spans) for r in found] == [
        (400_000, 399_999, 1), (440_000, 440_000 - 22, 1), (150, 150, 1)]


def test_empty_tables(spark):
    docs = frame(spark, ["x"]).limit(0)
    for run in (repeated_passages.cut_repeats, similarity_join.near_duplicates, similarity_join.one_of_each,
                quality_rules.judge_documents, quality_rules.clean_documents, sharding.assign_shards):
        assert run(docs).count() == 0
