import datetime as dt

import pytest
from pyspark.sql import functions as F

from corvane.operators import names as op
from corvane.plans.names import load_name_registry, merge_current_names, write_bucketed_names, write_clustered_names

T = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)


def people(spark, rows):
    # Made-up person-name registrations for the test.
    data = [(pid, raw, src, T + dt.timedelta(days=d)) for pid, raw, src, d in rows]
    return spark.createDataFrame(data, "person_id bigint, raw_name string, source string, updated_at timestamp")


def test_current_versions_and_merge_idempotence(spark, scratch):
    p = people(spark, [(1, "Tor,Ana", "web", 0), (1, "Tor,Bea", "web", 2), (1, None, "web", 2),
                       (2, "bad name", None, 1), (2, "Lee,Ko", "web", 0)])
    cur = merge_current_names(spark, None, p, f"{scratch}/v0")
    again = merge_current_names(spark, cur, p, f"{scratch}/v1")
    got = sorted((r.person_id, r.raw_name, r.is_valid, r.canonical) for r in again.collect())
    assert got == [(1, "Tor,Bea", True, "Tor,Bea"), (2, "bad name", False, None)]
    older = people(spark, [(1, "Old,Name", "web", -5)])
    after = merge_current_names(spark, again, older, f"{scratch}/v2")
    assert sorted(r.raw_name for r in after.collect()) == ["Tor,Bea", "bad name"]


def test_registry_quarantine_and_strict(spark, scratch):
    p = people(spark, [(1, "Tor, Ana", "web", 0), (1, "Tor, Ana", "web", 0), (2, None, None, 0),
                       (3, "tor,ana", "web", 0)])
    names = load_name_registry(spark, p, f"{scratch}/load")
    assert sorted((r.person_id, r.canonical) for r in names.collect()) == [(1, "Tor,Ana"), (2, None)]
    assert spark.read.parquet(f"{scratch}/load/quarantine").count() == 1
    with pytest.raises(Exception, match='invalid person name: "tor,ana"'):
        load_name_registry(spark, p, f"{scratch}/strict", strict=True)


def test_history_intervals(spark):
    p = people(spark, [(1, "Tor,Ana", "web", 0), (1, "Tor, Ana", "web", 1), (1, "Lee,Ana", "web", 2),
                       (1, "Tor,Ana", "web", 3)])
    rows = op.name_change_history(p).orderBy("valid_from").collect()
    assert [(r.canonical, r.valid_from.day, r.valid_to and r.valid_to.day, r.is_current) for r in rows] == [
        ("Tor,Ana", 1, 3, False), ("Lee,Ana", 3, 4, False), ("Tor,Ana", 4, None, True)]


def test_similar_names_one_edit(spark):
    p = people(spark, [(1, "Tor,Ana", None, 0), (2, "Tor,Anna", None, 0), (3, "Tar,Ana", None, 0),
                       (4, "Tor,Ana", None, 1), (5, "Tor,Anne", None, 0), (6, "Tos,Ab", None, 0)])
    got = sorted(tuple(r) for r in op.similar_names(p).collect())
    assert got == [("Tar,Ana", "Tor,Ana", 1, 2), ("Tor,Ana", "Tor,Anna", 2, 1), ("Tor,Anna", "Tor,Anne", 1, 1)]


def test_similar_names_broadcasts_no_variants(spark, capsys):
    op.similar_names(people(spark, [(1, "Tor,Ana", None, 0), (2, "Tor,Anna", None, 0)])).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_filter_comparisons(spark):
    p = op.valid_names(people(spark, [(i, n, None, 0) for i, n in enumerate(
        ["Ab,Zed", "Ab Cd,Al", "Ka,Al", "Ka,Bo", "Mo,Al", "Ma,Zz"])]))
    pick = lambda o: sorted(r.raw_name for r in op.filter_by_name(p, o, "Ka", "Bo").collect())
    assert pick("<") == ["Ab Cd,Al", "Ab,Zed", "Ka,Al"]
    assert pick("<=") == ["Ab Cd,Al", "Ab,Zed", "Ka,Al", "Ka,Bo"]
    assert pick("=") == ["Ka,Bo"]
    assert pick(">") == ["Ma,Zz", "Mo,Al"]
    assert len(pick("<>")) == 5 and len(pick(">=")) == 3


def test_bucketed_lookup_reads_one_bucket(spark, scratch):
    p = people(spark, [(i, f"Name{chr(65 + i % 20)}x,Given", "web", i) for i in range(200)])
    t = write_bucketed_names(spark, p, "bucket_case", f"{scratch}/bucketed", 64)
    spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")
    try:
        hit = t.filter(F.col("canonical") == "NameCx,Given")
        plan = hit._jdf.queryExecution().executedPlan().toString()
        assert "SelectedBucketsCount: 1 out of 64" in plan
        assert hit.count() == 10
    finally:
        spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "true")


def test_clustered_files_cover_disjoint_ranges(spark, scratch):
    p = people(spark, [(i, f"Fam{chr(97 + i % 26)}{chr(97 + i % 7)},Giv{chr(97 + i % 5)}", "web", i)
                       for i in range(300)])
    t = write_clustered_names(spark, p, f"{scratch}/clustered", 4)
    ranges = (t.groupBy(F.input_file_name().alias("f"))
              .agg(F.min(F.struct("family", "given")).alias("lo"), F.max(F.struct("family", "given")).alias("hi"))
              .orderBy("lo").collect())
    assert len(ranges) >= 2
    for a, b in zip(ranges, ranges[1:]):
        assert tuple(a.hi) < tuple(b.lo)
    assert t.count() == 300
    q = t.filter((F.col("family") >= "Famk") & (F.col("family") < "Famm"))
    assert "PushedFilters: [IsNotNull(family), GreaterThanOrEqual(family,Famk)" in \
        q._jdf.queryExecution().executedPlan().toString()


def test_comparisons_between_name_columns(spark):
    rows = [("Ka,Bo", "Ka, Bo"), ("Ka,Al", "Ka,Bo"), ("Mo,Al", "Ka,Bo"), ("Ka", "Ka,Bo"), (None, "Ka,Bo")]
    df = spark.createDataFrame(rows, "a string, b string")
    want = {"=": [True, False, False], "<>": [False, True, True], "<": [False, True, False],
            "<=": [True, True, False], ">": [False, False, True], ">=": [True, False, True]}
    got = df.select(*(op.raw_name_predicate(o, "a", "b").alias(o) for o in op.COMPARISONS)).collect()
    for o in op.COMPARISONS:
        assert [r[o] for r in got] == want[o] + [None, None]


def test_join_types_on_names(spark):
    p = people(spark, [(1, "Tor,Ana", "web", 0), (1, "Tor, Ana", "web", 1), (2, "Lee,Ko", None, 0), (3, "bad", None, 0)])
    w = spark.createDataFrame([(7, "Tor, Ana"), (8, "Zed,Bo")], "entry_id bigint, raw_name string")
    rows = lambda how: sorted(tuple(r) for r in op.join_on_name(p, w, how).collect())
    assert rows("inner") == [(1, 7, "Tor", "Ana")]
    assert rows("left") == [(1, 7, "Tor", "Ana"), (2, None, "Lee", "Ko")]
    assert rows("left_semi") == [(1, "Tor", "Ana")]
    assert rows("left_anti") == [(2, "Lee", "Ko")]


def test_name_order_both_ways(spark):
    p = people(spark, [(1, "Ka,Bo", None, 0), (2, "Ka,Al", None, 0), (3, "Mo,Al", None, 0), (4, "Ka,Bo", None, 0)])
    ids = lambda **options: [r.person_id for r in op.sort_by_name_topk(p, 3, **options).orderBy("position").collect()]
    assert ids() == [2, 1, 4]
    assert ids(descending=True) == [3, 1, 4]
