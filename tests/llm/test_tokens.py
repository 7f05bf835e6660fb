"""Token operators against the public tokenizer libraries."""

import os
import random
import zlib

import numpy as np
import pytest
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import types as T

from corvane.llm import byte_bpe, token_counts, token_files

VOCABULARIES = os.environ["TOKENIZER_DIR"]
TEXTS = [None, "", " ", "\n", "a  b \n c", "▁a\tb", "<s>x</s> <|endoftext|>y", "Don't SHOUT é́ 日本語 ΑΣ",
         "x" * 5000, "word " * 3000, "a b c", "same", "same"]


def path(name):
    return os.path.join(VOCABULARIES, name)


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i if i else None, t, 1) for i, t in enumerate(TEXTS)],
                                 "doc_id int, text string, n_tokens int")


def test_token_counts_equal_the_library(docs):
    library = sentencepiece.SentencePieceProcessor(model_file=path("piece_bpe_32k.model"))
    rows = token_counts.count_tokens(docs, path("piece_bpe_32k.model"), limit=3000).collect()
    assert [r.n_tokens for r in rows] == [len(library.encode(t or "")) for t in TEXTS]
    assert [r.n_bytes for r in rows] == [len((t or "").encode()) for t in TEXTS]
    assert [r.over_limit for r in rows] == [r.n_tokens > 3000 for r in rows]


def test_byte_bpe_equals_the_library_and_decodes(docs):
    ranks = path("byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, special_tokens={},
                                mergeable_ranks=byte_bpe.read_ranks(ranks))
    rows = byte_bpe.decode_documents(byte_bpe.encode_documents(docs, ranks), ranks).collect()
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in rows] == [library.encode_ordinary(t or "") for t in TEXTS]
    assert [bytes(r.decoded).decode() for r in rows] == [t or "" for t in TEXTS]


def test_joined_halves_equal_whole_pieces():
    ranks = byte_bpe.read_ranks(path("byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, special_tokens={}, mergeable_ranks=ranks)
    bpe, draw = byte_bpe.ByteBpe(ranks), random.Random(1)
    for n in range(300):
        parts = ["a", "the", "ing", "é", "日", "x" * 9] if n % 2 else ["=", "-", "==", "."]
        text = "".join(draw.choice(parts) for _ in range(draw.randint(1, 200)))
        assert bpe.encode(text) == library.encode_ordinary(text)


def test_token_files_round_trip(spark, docs, scratch):
    library = tokenizers.Tokenizer.from_file(path("word_bpe_49k.json"))
    folder = f"{scratch}/tokens"
    token_files.write_tokens(docs, path("word_bpe_49k.json"), folder, end_id=2, parts=3)
    found = token_files.read_tokens(spark, folder, T.StructType([T.StructField("crc", T.LongType())]),
                                    token_files.ids_crc32).orderBy("start").collect()
    ids = [library.encode(t or "", add_special_tokens=False).ids + [2] for t in TEXTS]
    assert [r.key for r in found] == [None, *range(1, len(TEXTS))]
    assert [r.n_tokens for r in found] == [len(x) for x in ids]
    assert [r.start for r in found] == [0, *np.cumsum([len(x) for x in ids]).tolist()[:-1]]
    assert [r.crc for r in found] == [zlib.crc32(np.array(x, "<u4").tobytes()) for x in ids]


def test_token_files_of_an_empty_table(spark, docs, scratch):
    folder = f"{scratch}/none"
    assert token_files.write_tokens(docs.limit(0), path("word_bpe_49k.json"), folder, end_id=2).count() == 0


def test_token_ids_must_fit(docs, scratch):
    with pytest.raises(ValueError, match="more than 1 bytes"):
        token_files.write_tokens(docs, path("word_bpe_49k.json"), f"{scratch}/small", end_id=2, width=1)


def test_word_ids_equal_the_library():
    """Western texts are cut here, all others by the library; made-up strings."""
    file = path("word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(file)
    with open(file, encoding="utf-8") as f:
        encode = token_files.WordEncoder(f.read(), 2)
    draw = random.Random(8)
    western = [*"abzAZ019'`.,#<|>&ßÀÿéÉ \n", "'s", "'ll", "'RE", "Str", "ing"]
    others = [*western, *"’×÷ªµİΣς中́\x1c\x85\t\x00​", "<|endoftext|>"]
    for letters in (western, others):
        for _ in range(2000):
            text = "".join(draw.choice(letters) for _ in range(draw.randint(0, 14)))
            ids = library.encode(text, add_special_tokens=False).ids
            assert encode(text) == b"".join(i.to_bytes(2, "little") for i in ids)
