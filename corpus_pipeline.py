"""From raw documents to token ids, in five stages.

Each stage takes the documents that the one before it kept.  Its result is
written to the session's work folder and read again, so a lost executor costs
one stage's tasks and no stage runs twice.

Null and empty texts count as texts without words, which the first stage drops.
Rows that agree in id and text are one document.  All columns but the text stay
as they came, up to the last stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from corvane.llm import byte_bpe, decontaminate, quality_rules, repeated_passages, similarity_join
from corvane.session import work_dir
from corvane.tables import read_table


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and boilerplate lines.  The
    first text of a host that has a line keeps it."""
    return quality_rules.clean_documents(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the smallest id, and
    one row where rows share it."""
    return similarity_join.one_of_each(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that stand in a document with a smaller id, or earlier in
    the same one.  Documents of which nothing is left go."""
    return repeated_passages.remove_repeats(docs)


def decontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark texts."""
    return decontaminate.remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of what is left, and the bytes that they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return byte_bpe.encode_documents(docs, ranks, decoded=True)


STAGES = [
    ("quality rules", clean),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("decontamination", decontaminated),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data set folder."""
    folder, docs = work_dir(spark, "corpus-pipeline"), read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
