"""The corpus operators over the tables of a data set folder.

Each function takes a session and a folder with ``documents.parquet`` (and
``benchmark.parquet`` or ``labels.parquet`` where the job needs them) and
returns one row per document.  Vocabulary files come from ``tokenizers``,
which defaults to the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corvane.llm import (byte_bpe, curriculum, decontaminate, language_model, quality_model, quality_rules,
                         repeated_passages, sharding, similarity_join, token_alignment, token_counts, token_files)
from corvane.operators.ordering import ordered_positions
from corvane.session import work_dir
from corvane.tables import read_table


def _vocabulary(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    found = decontaminate.find_contamination(read_table(spark, data_dir, "documents").select("doc_id", "text"),
                                             read_table(spark, data_dir, "benchmark"))
    items = F.col("contamination.items")
    return found.select("doc_id", "contamination.n_words", "contamination.n_hit",
                        F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
                        decontaminate.contaminated().alias("contaminated"))


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The figures and the verdict of the quality rules for each document."""
    judged = quality_rules.judge_documents(read_table(spark, data_dir, "documents"))
    return judged.select("doc_id", *quality_rules.MEASURES, "base_failed", "kept", "removed_words")


def shard_plan(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Shards of near equal size in bytes, tokens and rows."""
    placed = sharding.assign_shards(read_table(spark, data_dir, "documents"), shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def _fold(folds: int):
    """The fold of a document, by the checksum of its id as text."""
    return F.crc32(F.encode(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "utf-8")) % folds


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each text without passages that stand earlier."""
    cut = repeated_passages.cut_repeats(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of each document and its number of links."""
    return similarity_join.near_duplicates(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probabilities of all documents; a tenth is kept out of training."""
    docs = read_table(spark, data_dir, "documents")
    scores = language_model.score_documents(docs, _fold(10) != 0)
    return scores.select("doc_id", (_fold(10) == 0).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents; a fifth is kept out of training."""
    scores = quality_model.score_quality(read_table(spark, data_dir, "documents"),
                                         read_table(spark, data_dir, "labels"), _fold(5) != 0)
    return scores.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted")


def token_count_report(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Sizes in bytes and tokens, to find documents over the context length."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"),
                                     _vocabulary(tokenizers, "piece_bpe_32k.model"))


def token_file_index(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Writes the corpus as token files and lists what they hold by document."""
    folder = work_dir(spark, "token-files")
    token_files.write_tokens(read_table(spark, data_dir, "documents"),
                             _vocabulary(tokenizers, "word_bpe_49k.json"), folder, end_id=2)
    found = token_files.read_tokens(
        spark, folder, T.StructType([T.StructField("ids_crc32", T.LongType())]), token_files.ids_crc32)
    return found.withColumnRenamed("key", "doc_id")


def byte_bpe_round_trip(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Encodes every text and decodes it again, with digests of both."""
    ranks = _vocabulary(tokenizers, "byte_bpe_50k.tiktoken")
    encoded = byte_bpe.encode_documents(read_table(spark, data_dir, "documents"), ranks)
    decoded = byte_bpe.decode_documents(encoded, ranks)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document a mix of half again all words takes, and when
    it is first read.  Sources in name order weigh 3, 1 and 2 in turn: the
    first kind fades during training, the second grows, the third stays."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    names = ordered_positions(docs.select("source").distinct(), [F.col("source").asc_nulls_last()])
    schedules = names.select("source", F.expr(
        "case position % 3 when 1 then array(4d, 3d, 2d) when 2 then array(0.5d, 1d, 1.5d)"
        " else array(2d, 2d) end").alias("schedule"))
    mix = curriculum.mix_documents(docs, schedules, amount=1.5)
    return mix.select("doc_id", "size", "source_size", "target", "taken",
                      F.get("draws", F.lit(0))["time"].alias("first_read")).orderBy("first_read", "doc_id")


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def token_alignment_report(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Where the tokens of two vocabularies end together in each document, and
    how usual these pairs of tokens are in the corpus."""
    found = token_alignment.align_documents(
        read_table(spark, data_dir, "documents"), _vocabulary(tokenizers, "byte_bpe_50k.tiktoken"),
        _vocabulary(tokenizers, "piece_bpe_32k.model"), keep=_sha256)
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                        F.col("groups").alias("groups_sha256"))
