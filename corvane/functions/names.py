"""Person names of the form ``Family,Given``.

Grammar: a word is an ASCII capital followed by one or more ASCII letters,
hyphens or apostrophes; a part is one or more words separated by single
spaces; a name is a part, a comma, at most one space, and another part.  The
optional space is not part of the name, so ``Tor,Ana`` and ``Tor, Ana`` are
the same name.  Case matters: ``TOR,ANA`` is another name.

Names order by family, then given, each compared as binary text.  That is
not the order of the joined string (a space sorts below a comma), so
comparisons always use the two parts or the ``name`` struct, never the
canonical text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = "[A-Z][A-Za-z'-]+"
PART = f"{WORD}(?: {WORD})*"
# Whole-string anchors: Java's '$' would also accept a trailing newline.
NAME_PATTERN = rf"\A({PART}), ?({PART})\z"

NAME_TYPE = "struct<family:string,given:string>"


def is_valid_name(raw: Column) -> Column:
    """True or false under the grammar; null for a null input."""
    return raw.rlike(NAME_PATTERN)


def family_of(raw: Column) -> Column:
    """All words before the comma; null when the name is null or invalid."""
    return F.when(is_valid_name(raw), F.regexp_extract(raw, NAME_PATTERN, 1))


def given_of(raw: Column) -> Column:
    """All words after the comma and its optional space; null if invalid."""
    return F.when(is_valid_name(raw), F.regexp_extract(raw, NAME_PATTERN, 2))


def parse_name(raw: Column) -> Column:
    """The typed name ``struct<family, given>``; null when null or invalid."""
    return F.when(is_valid_name(raw),
                  F.struct(F.regexp_extract(raw, NAME_PATTERN, 1).alias("family"),
                           F.regexp_extract(raw, NAME_PATTERN, 2).alias("given")))


def canonical_of(family: Column, given: Column) -> Column:
    """``Family,Given`` with no space after the comma (null in, null out)."""
    return F.concat(family, F.lit(","), given)


def canonical_name(raw: Column) -> Column:
    """The canonical text of a raw name; null when null or invalid."""
    return canonical_of(family_of(raw), given_of(raw))


def display_of(family: Column, given: Column) -> Column:
    """First given name, a space, then the whole family name."""
    return F.concat(F.substring_index(given, " ", 1), F.lit(" "), family)


def compare_parts(family_a: Column, given_a: Column,
                  family_b: Column, given_b: Column) -> Column:
    """-1, 0 or 1 comparing two names by family, then given; null if either is."""
    a = F.struct(family_a.alias("family"), given_a.alias("given"))
    b = F.struct(family_b.alias("family"), given_b.alias("given"))
    either_null = family_a.isNull() | given_a.isNull() | family_b.isNull() | given_b.isNull()
    return (F.when(either_null, F.lit(None).cast("int"))
            .when(a < b, F.lit(-1)).when(a > b, F.lit(1)).otherwise(F.lit(0)))


def is_ascii(text: Column) -> Column:
    """True when every character is in the ASCII range."""
    return ~text.rlike(r"[^\x00-\x7F]")
