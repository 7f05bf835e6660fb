"""Token counts of whole texts without shuffling a single word.

A text is cut into pieces that no merge of the tokenizer can cross: a run of
spaces with the word behind it, or a line break.  Counts of frequent pieces
come from a small broadcast table, the others from the tokenizer by way of a
cache that each worker keeps.
"""

from __future__ import annotations

import re
import zlib

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from corvane.llm.text import worker_cache

SPACE = "▁"  # how the vocabulary writes a space
PIECES = re.compile(r"\n| *[^ \n]+| +")


class PieceCounter:
    """Counts tokens with a frequent-piece table and a bounded cache."""

    def __init__(self, model: bytes, frequent: dict[str, int]):
        self._tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._frequent = frequent
        self._cache = worker_cache("token counts", zlib.crc32(model))

    def _encoded(self, pieces: list[str]) -> list[int]:
        # The tokenizer puts one space in front of what it is given, so a
        # piece gives up its own.  Only a piece after a line break has none;
        # it goes behind a line break, which costs two tokens: "_" and "\n".
        found = self._tokenizer.encode(
            [p[1:] if p[0] == " " else "\n" + p for p in pieces], num_threads=1)
        return [1 if p == " " else len(ids) - 2 * (p[0] != " ")
                for p, ids in zip(pieces, found)]

    def count(self, text: str) -> int:
        if not text:
            return 0
        pieces = PIECES.findall(" " + text.replace(SPACE, " "))
        total, missed = 0, []
        frequent, cache = self._frequent.get, self._cache.get
        for piece in pieces:
            n = frequent(piece) or cache(piece)
            if n:
                total += n
            else:
                missed.append(piece)
        if missed:
            counts = self._encoded(missed)
            total += sum(counts)
            self._cache.learn(missed, counts)
        return total


def frequent_pieces(model: bytes) -> dict[str, int]:
    """Token counts of the vocabulary's own entries that begin a word: the
    pieces that were frequent enough to earn a token.  The vocabulary bounds
    the table's size."""
    tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
    words = [tokenizer.id_to_piece(i) for i in range(tokenizer.get_piece_size())]
    for word in words:
        if "\n" in word or re.search(f"[^{SPACE}]{SPACE}", word):
            raise ValueError(f"texts can't be cut at spaces and line breaks: the vocabulary has {word!r}")
    words = [w[1:] for w in words if w[:1] == SPACE and w.strip(SPACE)]
    words = [w for w in words if SPACE not in w]
    table = {" " + w: len(ids) for w, ids in zip(words, tokenizer.encode(words, num_threads=1))}
    return table | {"\n": 1}


def count_tokens(docs: DataFrame, model_file: str, key: str = "doc_id", text: str = "text",
                 limit: int = 4096) -> DataFrame:
    """(key, n_bytes, n_tokens, over_limit) of every row.

    ``model_file`` is a sentencepiece BPE model, read on the driver.  A null
    or empty text has no tokens; repeated rows and null keys each give a row.
    """
    with open(model_file, "rb") as f:
        model = f.read()
    shared = docs.sparkSession.sparkContext.broadcast((model, frequent_pieces(model)))
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))

    def run(batches):
        counter = PieceCounter(*shared.value)
        for batch in batches:
            sizes, counts = [], []
            for value in batch.column(1):
                value = value.as_py() or ""
                sizes.append(len(value.encode()))
                counts.append(counter.count(value))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(counts, pa.int64()),
                 pa.array([n > limit for n in counts], pa.bool_())],
                names=[key, "n_bytes", "n_tokens", "over_limit"])

    return rows.mapInArrow(run, T.StructType([
        T.StructField(key, rows.schema["key"].dataType), T.StructField("n_bytes", T.LongType()),
        T.StructField("n_tokens", T.LongType()), T.StructField("over_limit", T.BooleanType())]))
