"""The registered jobs and the whole pipeline on small tables of made-up texts."""

import hashlib
import os
import random
import zlib

import pytest

import corpus_pipeline
from corvane.llm import byte_bpe, queries


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    draw = random.Random(4)

    def text(n):
        return " ".join(f"{draw.choice('abcdefgh')}{draw.randint(0, 10**5)}" for _ in range(n))

    leaked, passage, article = text(30), text(60), text(200)
    texts = [text(100) for _ in range(30)] + [None, "", "too short"]
    texts += [article, article, article + " end"]  # 33 to 35: copies
    texts += [f"{text(80)}\n{passage}\n{text(80)}" for _ in range(3)]  # 36 to 38: share a passage
    texts += [f"{text(60)} {leaked} {text(60)}"]  # 39: holds a benchmark item
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, t, "en", "host", len(t or "")) for i, t in enumerate(texts)],
                          "doc_id bigint, text string, lang string, source string, n_chars bigint"
                          ).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, leaked)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts, passage


def test_pipeline(spark, data_dir):
    folder, texts, passage = data_dir
    rows = {r.doc_id: bytes(r.decoded).decode() for r in corpus_pipeline.run(spark, folder).collect()}
    assert sorted(rows) == [*range(30), 33, 36, 37, 38]
    for i, text in rows.items():
        if i in (37, 38):  # the first document with the passage keeps it
            assert passage not in text and text[:60] == texts[i][:60] and text[-60:] == texts[i][-60:]
        else:
            assert text == texts[i]


def test_digests_of_the_jobs(spark, data_dir):
    folder, texts, _ = data_dir
    raw = [(t or "").encode() for t in texts]

    def found(job):
        return job(spark, folder).orderBy("doc_id").collect()

    contaminated = found(queries.contamination_report)
    assert [r.doc_id for r in contaminated if r.contaminated] == [39]
    assert [r.items_sha256 for r in contaminated] == [
        hashlib.sha256(b"1" if i == 39 else b"").hexdigest() for i in range(len(texts))]
    cut = found(queries.repeated_passage_report)
    assert all(r.kept_sha256 == hashlib.sha256(raw[r.doc_id]).hexdigest() for r in cut if not r.n_removed)
    assert [r.doc_id for r in cut if r.n_removed] == [34, 35, 37, 38] and cut[34].kept_sha256 == hashlib.sha256().hexdigest()
    bpe = byte_bpe.ByteBpe(byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))
    coded = found(queries.byte_bpe_round_trip)
    assert [r.ids_sha256 for r in coded] == [hashlib.sha256(bpe.encode_bytes(t or "")).hexdigest() for t in texts]
    assert [r.decoded_sha256 for r in coded] == [hashlib.sha256(r).hexdigest() for r in raw]
    shards = found(queries.shard_plan)
    assert [(r.text_crc32, r["size"]) for r in shards] == [(zlib.crc32(r), len(r) + 1) for r in raw]
    assert [r.class_id for r in found(queries.near_duplicate_classes)][33:36] == [33] * 3
    kept = {r.doc_id for r in found(queries.quality_rule_report) if r.kept}
    assert kept == set(range(len(texts))) - {30, 31, 32}
    mix = found(queries.source_mix)
    assert abs(sum(r.taken for r in mix) - 1.5 * sum(len((t or "").split()) for t in texts)) <= 1
