"""Token ids in flat binary files that readers map into memory.

A written set is a folder of numbered parts.  ``tokens-N.bin`` holds the ids
of the part's documents one after another, as little-endian unsigned integers
of ``width`` bytes; ``offsets-N.bin`` holds one little-endian unsigned 64-bit
integer per document plus one: where its ids start in the whole set.
``documents`` is a Parquet table of (key, part, slot): which document stands
where.  Documents ascend by key through the parts.

The folder must be one that all machines of the cluster mount, since memory
mapping needs a file path.  Files are written under a name of their own and
then renamed, so a task that runs twice leaves one whole file.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Callable
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from corvane.llm.text import text_tag, worker_cache

KNOWN_WORDS = 300_000
SPACES = re.compile(r"[^ \n]+")
WESTERN = re.compile("[ -~\nÀ-ÖØ-öø-ÿ]+")
LETTERS = "a-zß-öø-ÿ"
PIECES = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[0-9]|[^ \\n0-9{LETTERS}]+")


class WordEncoder:
    """Ids of whole texts from a tokenizer that drops white space and never
    merges across it, so every word can be encoded once and remembered.

    The tokenizer writes words in lower case and cuts them where letters,
    digits and symbols meet.  Texts in western letters are cut here, so each
    new piece costs no more than the vocabulary's merges.  All others, and
    those that may hold a special token, take the tokenizer's own way.
    """

    def __init__(self, tokenizer_json: str, width: int):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._merges = self._tokenizer.model.tokenize
        self._type = np.dtype(f"<u{width}")
        self._cache = worker_cache(f"ids of {width} bytes", zlib.crc32(tokenizer_json.encode()),
                                   KNOWN_WORDS)
        self._packed = [i.to_bytes(width, "little") for i in range(self._tokenizer.get_vocab_size())]
        in_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self._written = {c: in_bytes.pre_tokenize_str(chr(c))[0][0] for c in range(0xDF, 0x100)}

    def _merged(self, pieces: list[str]) -> list[bytes]:
        return [b"".join([self._packed[t.id] for t in self._merges(
            p if p.isascii() else p.translate(self._written))]) for p in pieces]

    def _encoded(self, words: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [np.array(own.ids, self._type).tobytes() for own in found]

    def __call__(self, text: str) -> bytes:
        if WESTERN.fullmatch(text) and "<|" not in text:
            words, encode = PIECES.findall(text.lower()), self._merged
        else:
            words, encode = SPACES.findall(text), self._encoded
        ids = list(map(self._cache.get, words))
        missing = [i for i, own in enumerate(ids) if own is None]
        if missing:
            new = [words[i] for i in missing]
            coded = encode(new)
            for i, own in zip(missing, coded):
                ids[i] = own
            self._cache.learn(new, coded)
        return b"".join(ids)


def local_path(folder: str) -> str:
    """The path of a mounted folder given as a path or a file: URI."""
    where = urlparse(folder)
    if where.scheme not in ("", "file"):
        raise ValueError(f"token files need a folder that all machines mount, not {folder}")
    return unquote(where.path)


def _replace(path: str, *chunks) -> None:
    own = f"{path}.{uuid.uuid4().hex}"
    with open(own, "wb") as f:
        for chunk in chunks:
            f.write(chunk)
    os.replace(own, path)


def write_tokens(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int,
                 key: str = "doc_id", text: str = "text", width: int = 2,
                 parts: int | None = None) -> DataFrame:
    """Encode every row, append ``end_id`` and write the set into ``folder``,
    which must not exist yet.  Returns the ``documents`` table.

    A null or empty text becomes the end id alone.  Null keys come first; rows
    with equal keys follow each other in an arbitrary fixed order.
    """
    spark, path = docs.sparkSession, local_path(folder)
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    largest = max(end_id, Tokenizer.from_str(tokenizer_json).get_vocab_size() - 1)
    if largest >= 1 << (8 * width):
        raise ValueError(f"token id {largest} needs more than {width} bytes")
    os.makedirs(path)
    shared = spark.sparkContext.broadcast(tokenizer_json)
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"),
                       text_tag(docs[text]).alias("tag"))
    rows = rows.repartitionByRange(parts, "key", "tag").sortWithinPartitions("key", "tag")

    def write(batches):
        part, encode = TaskContext.get().partitionId(), WordEncoder(shared.value, width)
        end = np.array([end_id], f"<u{width}").tobytes()
        own, lengths = f"{path}/tokens-{part}.bin.{uuid.uuid4().hex}", [np.zeros(1, np.int64)]
        slot = 0
        with open(own, "wb") as f:
            for batch in batches:
                ids = [encode(value.as_py() or "") + end for value in batch.column(1)]
                f.writelines(ids)
                lengths.append(np.array([len(x) // width for x in ids], np.int64))
                n = len(ids)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(np.full(n, part, np.int32)),
                     pa.array(np.arange(slot, slot + n)), pa.array(lengths[-1])],
                    names=["key", "part", "slot", "n_tokens"])
                slot += n
        if slot:
            os.replace(own, f"{path}/tokens-{part}.bin")
            _replace(f"{path}/lengths-{part}.bin", np.concatenate(lengths).astype("<i8"))
        else:
            os.remove(own)

    rows.mapInArrow(write, T.StructType([
        T.StructField("key", rows.schema["key"].dataType), T.StructField("part", T.IntegerType()),
        T.StructField("slot", T.LongType()), T.StructField("n_tokens", T.LongType()),
    ])).write.parquet(f"{folder}/documents")
    documents = spark.read.parquet(f"{folder}/documents")
    _write_offsets(documents, path)
    return documents.select("key", "part", "slot")


def _write_offsets(documents: DataFrame, path: str) -> None:
    """Global offsets: each part starts at the prefix sum of those before it.
    The driver sees one number per part."""
    sizes = documents.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()
    bases = np.concatenate([[0], np.cumsum([r.n for r in sizes])]).astype(np.int64)
    jobs = [(r.part, int(base)) for r, base in zip(sizes, bases)]

    def write(batches):
        for batch in batches:
            for part, base in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                lengths = np.fromfile(f"{path}/lengths-{part}.bin", "<i8")
                _replace(f"{path}/offsets-{part}.bin", (base + np.cumsum(lengths)).astype("<u8"))
            yield batch

    if jobs:
        spark = documents.sparkSession
        (spark.createDataFrame(jobs, "part int, base bigint")
         .repartition(min(len(jobs), 64), "part").mapInArrow(write, "part int, base bigint")
         .write.format("noop").mode("overwrite").save())


def read_tokens(spark: SparkSession, folder: str, columns: T.StructType,
                fill: Callable[[np.ndarray], tuple], width: int = 2) -> DataFrame:
    """One row per document: key, start and n_tokens from the offsets file,
    then the ``columns`` that ``fill(ids)`` makes of its memory-mapped ids."""
    path = local_path(folder)
    documents = spark.read.parquet(f"{folder}/documents").select("key", "part", "slot")
    schema = T.StructType([documents.schema["key"], T.StructField("start", T.LongType()),
                           T.StructField("n_tokens", T.LongType()), *columns.fields])

    def read(batches):
        part, tokens, offsets = None, None, None
        for batch in batches:
            out = []
            for own, slot in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                if own != part:
                    part = own
                    tokens = np.memmap(f"{path}/tokens-{part}.bin", f"<u{width}", "r")
                    offsets = np.memmap(f"{path}/offsets-{part}.bin", "<u8", "r")
                start, end, base = int(offsets[slot]), int(offsets[slot + 1]), int(offsets[0])
                out.append((start, end - start, *fill(tokens[start - base:end - base])))
            if out:
                made = [pa.array(values, to_arrow_type(field.dataType))
                        for values, field in zip(zip(*out), schema.fields[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0), *made], names=schema.names)

    return documents.mapInArrow(read, schema)


def ids_crc32(ids: np.ndarray) -> tuple[int]:
    """CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return (zlib.crc32(np.ascontiguousarray(ids, "<u4")),)
