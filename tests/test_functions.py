from pyspark.sql import functions as F

from corvane.functions import names as nm
from corvane.functions.numbers import digits_to_int, digits_to_long, signed_digits_to_long, zero_padded

VALID = ["Smith,John", "Smith, John", "Smith,John David", "O'Brien,Mary-Jane",
         "Van Der Berg, Anna Maria", "A-,B'", "ABC,DE"]
INVALID = ["smith,John", "Smith,J", "Smith", "Smith ,John", "Smith,John Jr.", "Smith,John,Paul",
           "de Silva,Ana", "Müller,Hans", "", "Smith,  John", "Smith,John\n", "Smith,Jo|hn",
           "Smith,John ", " Smith,John", "Smith  Jones,Al"]


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "raw string")
    return [r[0] for r in df.select(expr(F.col("raw"))).collect()]


def test_grammar(spark):
    assert _one(spark, VALID, nm.is_valid_name) == [True] * len(VALID)
    assert _one(spark, INVALID, nm.is_valid_name) == [False] * len(INVALID)
    assert _one(spark, [None], nm.is_valid_name) == [None]


def test_parts_and_forms(spark):
    rows = ["Smith,John", "Smith, John", "Smith,John David", "O'Brien,Mary-Jane",
            "Van Der Berg, Anna Maria", "A-,B'", None, "bad"]
    assert _one(spark, rows, nm.canonical_name) == [
        "Smith,John", "Smith,John", "Smith,John David", "O'Brien,Mary-Jane",
        "Van Der Berg,Anna Maria", "A-,B'", None, None]
    assert _one(spark, rows, nm.family_of) == [
        "Smith", "Smith", "Smith", "O'Brien", "Van Der Berg", "A-", None, None]
    assert _one(spark, rows, nm.given_of) == [
        "John", "John", "John David", "Mary-Jane", "Anna Maria", "B'", None, None]
    display = lambda c: nm.display_of(nm.family_of(c), nm.given_of(c))
    assert _one(spark, rows, display) == [
        "John Smith", "John Smith", "John Smith", "Mary-Jane O'Brien", "Anna Van Der Berg",
        "B' A-", None, None]


def test_canonical_is_fixed_point(spark):
    once = _one(spark, VALID, nm.canonical_name)
    assert _one(spark, once, nm.canonical_name) == once


def test_name_order_uses_parts_not_text(spark):
    ordered = ["McB,Al", "Mca,Al", "Smith,John", "Smith,John David", "Smith,Zed", "Smith Jones,Al"]
    df = spark.createDataFrame([(v,) for v in reversed(ordered)], "raw string")
    got = [r[0] for r in df.orderBy(nm.family_of(F.col("raw")), nm.given_of(F.col("raw"))).collect()]
    assert got == ordered


def test_compare_parts(spark):
    df = spark.createDataFrame([("Ab", "Zed", "Ab Cd", "Al"), ("Mca", "X", "McB", "X"),
                                ("A", "B", "A", "B"), (None, "B", "A", "B")],
                               "fa string, ga string, fb string, gb string")
    got = [r[0] for r in df.select(nm.compare_parts(F.col("fa"), F.col("ga"), F.col("fb"), F.col("gb"))).collect()]
    assert got == [-1, 1, 0, None]


def test_numbers(spark):
    vals = ["0114729", "114729", " 3", "3 ", "+3", "-3", "3.0", "", "99999999999999999999",
            "0000000000000000000000000042", "tt12"]
    longs = _one(spark, vals, digits_to_long)
    assert longs == [114729, 114729, None, None, None, None, None, None, None, 42, None]
    assert _one(spark, ["2147483647", "2147483648"], digits_to_int) == [2147483647, None]
    assert _one(spark, ["-4", "--4", "-", "7"], signed_digits_to_long) == [-4, None, None, 7]
    df = spark.createDataFrame([(42,), (12345678,), (None,)], "n bigint")
    assert [r[0] for r in df.select(zero_padded(F.col("n"))).collect()] == ["0000042", "12345678", None]
