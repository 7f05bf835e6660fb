"""Tables that runs merge into; the people are made up."""

import pytest
from pyspark.sql import functions as F

from corvane.persistent import PersistentTable
from corvane.plans.names import bucket_by_name, people_current_names
from tests.test_names_jobs import people


def test_a_second_run_continues_from_the_first(spark, scratch):
    for day, rows in enumerate(([(1, "Tor,Ana", "web", 0), (2, "Lee,Ko", "web", 0)], [(2, "Lee,Kim", "web", 3)])):
        people(spark, rows).write.parquet(f"{scratch}/day{day}/people.parquet")
        found = people_current_names(spark, f"{scratch}/day{day}", f"{scratch}/table")
    assert sorted((r.person_id, r.raw_name) for r in found.collect()) == [(1, "Tor,Ana"), (2, "Lee,Kim")]


def test_versions_become_current_as_a_whole(spark, scratch):
    table = PersistentTable(spark, f"{scratch}/t")
    assert table.read() is None

    def add(n):
        def write(current, path):
            new = spark.range(n, n + 1)
            (new if current is None else current.union(new)).write.parquet(path)
        return write

    def stop(current, path):
        add(7)(current, path)
        raise KeyError("stopped")

    def overtaken(current, path):
        PersistentTable(spark, f"{scratch}/t").update(add(3))
        add(9)(current, path)

    table.update(add(1))
    with pytest.raises(KeyError):
        table.update(stop)
    (lambda path: table._files.create(path).close())(table._path(f"{scratch}/t/manifests/000000002"))  # a torn one
    assert [r.id for r in table.read().collect()] == [1]
    assert sorted(r.id for r in table.update(add(2)).collect()) == [1, 2]
    with pytest.raises(RuntimeError, match="merge again"):
        table.update(overtaken)
    assert sorted(r.id for r in table.read().collect()) == [1, 2, 3]


def test_the_caller_names_the_bucketed_table(spark, scratch):
    people(spark, [(1, "Tor,Ana", "web", 0)]).write.parquet(f"{scratch}/people.parquet")
    for _ in range(2):
        assert bucket_by_name(spark, scratch, "chosen_name").count() == 1
    assert spark.table("chosen_name").count() == 1
    spark.range(1).withColumn("x", F.lit(1)).write.saveAsTable("owns_its_files")
    with pytest.raises(ValueError, match="another name"):
        bucket_by_name(spark, scratch, "owns_its_files")
