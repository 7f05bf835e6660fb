"""Quality rules for documents, and boilerplate lines across documents.

Lines are normalised to their words in lower case and hashed.  A line that
stands in many different texts of one host is boilerplate: it is removed, and
a document that loses most of its words with it is rejected.  The first text
that holds a line keeps it, so a passage that a host repeats stays in the
corpus once, and of an article with many edited copies one is left whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvane.llm.text import SubstringHashes, TextSlice, mixed, stored, text_slices, text_tag
from corvane.llm.words import SPACED_LOWER, Words, words_of

SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
HOST_TEXTS = 20
MOST_REMOVED_PERCENT = 50

_SYMBOL = np.zeros(256, bool)
_SYMBOL[[ord(c) for c in SYMBOLS]] = True
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def _repeated(values: np.ndarray, first_too: bool) -> np.ndarray:
    """Which values occur more than once (or: occurred before)."""
    order = np.argsort(values, kind="stable")
    same = values[order][1:] == values[order][:-1]
    out = np.zeros(len(values), bool)
    out[order[1:][same]] = True
    if first_too:
        out[order[:-1][same]] = True
    return out


class Lines:
    """Lines of a slice's texts: byte and word ranges, and the text each is in."""

    def __init__(self, part: TextSlice, words: Words):
        cuts = np.flatnonzero(part.data == 10)
        self.start = np.sort(np.concatenate([part.offsets[:-1], cuts + 1]), kind="stable")
        # A text's last line ends where the text does, the others before "\\n".
        self.end = np.sort(np.concatenate([part.offsets[1:], cuts]), kind="stable")
        self.text = np.cumsum(np.isin(np.arange(len(self.start)), self._firsts(part, cuts))) - 1
        self.first_word = np.searchsorted(words.start, self.start)
        self.end_word = np.maximum(np.searchsorted(words.start, self.end), self.first_word)
        self.hashes = SubstringHashes(words.hashes)(self.first_word, self.end_word)

    @staticmethod
    def _firsts(part: TextSlice, cuts: np.ndarray) -> np.ndarray:
        """Numbers of the lines that begin a text."""
        return np.arange(len(part)) + np.searchsorted(cuts, part.offsets[:-1])


def measure(part: TextSlice) -> tuple[dict[str, np.ndarray], Lines]:
    """The rules' figures for every text of a slice."""
    words = words_of(part, SPACED_LOWER)
    lines = Lines(part, words)
    text = np.repeat(np.arange(len(part)), np.diff(words.first))
    exact = SubstringHashes.of_bytes(part.data)
    spelled = exact(words.start, words.end)

    own = np.zeros(len(text), bool)
    n = len(text) - 2
    if n > 0:
        windows = SubstringHashes(spelled).every(3)
        at = np.flatnonzero(text[:n] == text[2:])
        twice = at[_repeated(mixed(windows[at] ^ mixed(text[at].astype(np.uint64))), first_too=True)]
        for k in range(3):
            own[twice + k] = True

    full = np.flatnonzero(lines.end_word > lines.first_word)
    raw = exact(lines.start[full], lines.end[full]) ^ mixed(lines.text[full].astype(np.uint64))
    starts_char = (part.data & 0xC0) != 0x80
    covered = np.zeros(len(part.data) + 1, np.int8)
    covered[words.start] += 1
    covered[words.end] -= 1
    inside = np.cumsum(covered[:-1], dtype=np.int8) > 0
    figures = {
        "n_words": np.diff(words.first),
        "word_chars": _per_text(starts_char & inside, part.offsets),
        "n_symbols": _per_text(_SYMBOL[part.data], part.offsets),
        "n_dup_lines": np.bincount(lines.text[full][_repeated(mixed(raw), first_too=False)],
                                   minlength=len(part)),
        "n_repeat_words": np.bincount(text[own], minlength=len(part)),
    }
    return figures, lines


def _facts(batches):
    line = pa.struct([("hash", pa.int64()), ("words", pa.int64())])
    for batch in batches:
        for part in text_slices(batch.column(2)):
            figures, lines = measure(part)
            full = lines.end_word > lines.first_word
            kind = np.rec.fromarrays([lines.text[full], lines.hashes[full].view(np.int64)], names="text,hash")
            kinds, back = np.unique(kind, return_inverse=True)
            size = np.bincount(back, (lines.end_word - lines.first_word)[full], len(kinds)).astype(np.int64)
            edges = np.searchsorted(kinds["text"], np.arange(len(part) + 1)).astype(np.int32)
            listed = pa.ListArray.from_arrays(pa.array(edges), pa.StructArray.from_arrays(
                [pa.array(kinds["hash"].copy()), pa.array(size)], fields=list(line)))
            own = batch.slice(part.first, len(part))
            yield pa.RecordBatch.from_arrays(
                [own.column(0), own.column(1), *(pa.array(figures[m].astype(np.int64)) for m in MEASURES), listed],
                names=["host", "tag", *MEASURES, "lines"])


def judge_texts(docs: DataFrame, text: str = "text", host: str = "source",
                host_texts: int = HOST_TEXTS) -> DataFrame:
    """One row for each different text of a host: the figures, ``base_failed``,
    ``boilerplate`` (hashes of the lines to remove) and ``kept``.

    A line is boilerplate if more than ``host_texts`` different texts of the
    host hold it, however many others the host has.  Of these texts the one
    with the smallest tag keeps the line.
    """
    kind = docs.schema[host].dataType.simpleString()
    facts = (docs.select(docs[host].alias("host"), text_tag(docs[text]).alias("tag"), docs[text].alias("text"))
             .mapInArrow(_facts, f"host {kind}, tag bigint, " + ", ".join(f"{m} bigint" for m in MEASURES)
                         + ", lines array<struct<hash: bigint, words: bigint>>"))
    facts = stored(facts.groupBy("host", "tag").agg(
        *(F.first(c).alias(c) for c in (*MEASURES, "lines"))))
    lines = facts.select("host", "tag", F.inline("lines"))
    common = (lines.groupBy("host", "hash").agg(F.count(F.lit(1)).alias("n"), F.min("tag").alias("first"))
              .where(F.col("n") > host_texts))
    removed = (lines.alias("l").join(common.alias("c"), F.expr(
        "l.host <=> c.host and l.hash = c.hash and l.tag <> c.first"))
               .groupBy("l.host", "l.tag").agg(F.collect_list("l.hash").alias("boilerplate"),
                                               F.sum("words").alias("removed_words")))
    base = (F.col("n_words") < LEAST_WORDS) | (
        F.col("n_repeat_words") * 100 > F.col("n_words") * MOST_REPEATED_PERCENT)
    depleted = F.coalesce("removed_words", F.lit(0)) * 100 > F.col("n_words") * MOST_REMOVED_PERCENT
    return (facts.alias("f").join(removed.alias("r"), F.expr("f.host <=> r.host and f.tag = r.tag"), "left")
            .select("f.host", "f.tag", *MEASURES, base.alias("base_failed"), "boilerplate",
                    F.coalesce("removed_words", F.lit(0)).alias("removed_words"),
                    (~base & ~depleted).alias("kept")))


def judge_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source",
                    **limits) -> DataFrame:
    """(key, figures, base_failed, removed_words, kept) of every row.  A null
    or empty text has no words and fails; a null host is a host of its own."""
    own = docs.select(docs[key].alias("key"), docs[host].alias("host"), text_tag(docs[text]).alias("tag"))
    return (own.alias("d").join(judge_texts(docs, text, host, **limits).alias("j"),
                                F.expr("d.host <=> j.host and d.tag = j.tag"))
            .select(F.col("key").alias(key), *MEASURES, "base_failed", "removed_words", "kept"))


def _without_lines(batches):
    for batch in batches:
        for part in text_slices(batch.column(1)):
            rows = batch.slice(part.first, len(part))
            texts, drops = rows.column(1), rows.column(2).to_pylist()
            if any(drops):
                lines, texts = Lines(part, words_of(part, SPACED_LOWER)), texts.to_pylist()
                edges = np.searchsorted(lines.text, np.arange(len(part) + 1))
                for i, a, b in zip(range(len(part)), edges, edges[1:]):
                    if drops[i]:
                        gone = np.isin(lines.hashes[a:b].view(np.int64), drops[i]) & (
                            lines.end_word[a:b] > lines.first_word[a:b])
                        texts[i] = "\n".join(x for x, out in zip(texts[i].split("\n"), gone) if not out)
                texts = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([rows.column(0), texts], names=["row", "text"])


def clean_documents(docs: DataFrame, text: str = "text", host: str = "source", **limits) -> DataFrame:
    """The documents that the rules keep, without their boilerplate lines and
    with the columns they came with."""
    judged = judge_texts(docs, text, host, **limits).where("kept").select("host", "tag", "boilerplate")
    rest = [c for c in docs.columns if c != text]
    rows = docs.select(F.struct(*(docs[c] for c in rest)).alias("row"), docs[text].alias("text"),
                       docs[host].alias("host"), text_tag(docs[text]).alias("tag"))
    kept = (rows.alias("d").join(judged.alias("j"), F.expr("d.host <=> j.host and d.tag = j.tag"))
            .select("row", "text", "boilerplate"))
    done = kept.mapInArrow(_without_lines, kept.select("row", "text").schema)
    return done.select(*(F.col("text").alias(text) if c == text else F.col("row")[c].alias(c)
                         for c in docs.columns))
