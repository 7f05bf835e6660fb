import os
import random
import shutil

import pytest
from corvane.sources.rating_lines import parse_rating_lines, rating_file_quality

from tests.conftest import lines_df


def test_parse_fields(spark):
    text = ["5::0114729::10::1704215425", "5::1::2::x", "5::1::2", "a b::1::2::3::4", "", "5::1::"]
    rows = parse_rating_lines(lines_df(spark, text)).orderBy("line_no").collect()
    assert [(r.user_id, r.item_id, r.item_no, r.rating) for r in rows] == [
        ("5", "0114729", 114729, 10), ("5", "1", 1, 2), ("5", "1", 1, 2), ("a b", "1", 1, 2)]
    assert rows[0].rated_at.timestamp() == 1704215425
    assert rows[1].rated_at is None and rows[3].rated_at.timestamp() == 3


def test_file_quality_counts(spark):
    text = ["u::1::3", "u::1::3", "", "u::1", "::1::2", "u::x::1", "u::1::", "u::1::2::9", ""]
    r = rating_file_quality(lines_df(spark, text)).first().asDict()
    assert r == {"file": "f.dat", "n_lines": 9, "n_blank": 2, "n_valid": 3, "n_short": 1,
                 "n_empty_user": 1, "n_bad_item": 1, "n_bad_rating": 1, "n_repeated": 1,
                 "n_three_field": 2}


def _naive_pairs(rows):
    out = []
    by_user = {}
    for u, i, r in rows:
        by_user.setdefault(u, []).append((i, r))
    for u, xs in by_user.items():
        for a in range(len(xs)):
            for b in range(a + 1, len(xs)):
                (i1, r1), (i2, r2) = xs[a], xs[b]
                if i1 == i2:
                    continue
                if i1 > i2:
                    (i1, r1), (i2, r2) = (i2, r2), (i1, r1)
                out.append((i1, i2, u, r1, r2))
    return sorted(out)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_text_files_read_with_exact_line_numbers(spark, scratch):
    from corvane.sources.text_lines import read_text_lines
    lines = [f"u{i % 7}::{i % 13:07d}::{1 + i % 10}" for i in range(3000)]
    for day in ("day1", "day2"):
        os.mkdir(f"{scratch}/{day}")
    with open(f"{scratch}/day1/ratings.dat", "w") as f:
        f.write("\n".join(lines) + "\n")
    with open(f"{scratch}/day2/ratings.dat", "w") as f:
        f.write("x::1::2\n\ny::2::3")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_text_lines(spark, [f"{scratch}/day1/ratings.dat", f"{scratch}/day2/ratings.dat"])
        assert df.rdd.getNumPartitions() > 3
        got = {(r.file.split(scratch + "/")[-1], r.line_no): r.line for r in df.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = {("day1/ratings.dat", i + 1): l for i, l in enumerate(lines)}
    want.update({("day2/ratings.dat", 1): "x::1::2", ("day2/ratings.dat", 2): "", ("day2/ratings.dat", 3): "y::2::3"})
    assert got == want
