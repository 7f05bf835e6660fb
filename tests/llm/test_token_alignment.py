"""Aligned tokens against the libraries and plain counts; made-up texts."""

import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
import tokenizers

from corvane.llm import token_alignment

VOCABULARIES = os.environ["TOKENIZER_DIR"]
RANKS, MODEL = (os.path.join(VOCABULARIES, n) for n in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))


def plain_groups(texts):
    """(tokens of either side, groups as (first ids, second ids)) of each text."""
    first = tokenizers.Tokenizer.from_file(os.path.join(VOCABULARIES, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        raw = [bytes(byte[c] for c in first.id_to_token(i)) for i in a], [
            bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
            else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or any(b"".join(side) != (" " + text).encode() for side in raw):
            yield 0, 0, []
            continue
        groups, i, j, ends = [], 0, 0, [0, 0]
        while i < len(a):
            start = i, j
            while start == (i, j) or ends[0] != ends[1]:
                if ends[0] <= ends[1]:
                    ends[0] += len(raw[0][i])
                    i += 1
                else:
                    ends[1] += len(raw[1][j])
                    j += 1
            groups.append((a[start[0]:i], b[start[1]:j]))
        yield len(a), len(b), groups


def texts():
    draw = random.Random(5)
    parts = ["the", "Running", "don't", " ", "  ", "\n", "\n\n", "\t", "é", "日本語", "123456", "==", "<s>", "\x00", "\x1c",
             "<|endoftext|>", "\xa0", " ", "x" * 40, "word", "unhappiness", "\r\n", "🙂", ".", "\x85"]
    out = [None, "", " ", "\n", "▁", "a ▁b c", "same text", "same text", "ends in spaces  ", "z" * 3000]
    return out + ["".join(draw.choice(parts) + draw.choice(["", " "]) for _ in range(draw.randint(1, 60)))
                  for _ in range(300)]


@pytest.mark.parametrize("block_links", [50, token_alignment.BLOCK_LINKS])
def test_alignment(spark, block_links):
    own = texts()
    plain = list(plain_groups(own))
    counts, highest = Counter((a[-1], b[-1]) for _, _, groups in plain for a, b in groups), defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    expected = []
    for n_a, n_b, groups in plain:
        linked = [counts[a[-1], b[-1]] for a, b in groups]
        written = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        expected.append((n_a, n_b, len(groups), len(groups), written,
                         sum(n == highest[b[-1]] for n, (_, b) in zip(linked, groups)), sum(linked)))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(own)], "doc_id int, text string, block string")
    found = token_alignment.align_documents(docs, RANKS, MODEL, block_links=block_links).orderBy("doc_id").collect()
    assert [r.doc_id for r in found] == list(range(len(own)))
    for row, want in zip(found, expected):
        assert tuple(row)[1:] == want, own[row.doc_id]


def test_alignment_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id int, text string")
    assert token_alignment.align_documents(docs, RANKS, MODEL).count() == 0
