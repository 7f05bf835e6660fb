from corvane.operators import catalog as cat


def test_counts_and_signatures(spark):
    b = spark.createDataFrame([(1, 2), (3, 4)], "z int, a int")
    a = spark.createDataFrame([], "id int")
    rows = cat.table_row_counts({"b": b, "a": a}).orderBy("position").collect()
    assert [tuple(r) for r in rows] == [("a", 0, 1), ("b", 2, 2)]
    rep = {r.table_name: r.signature for r in cat.dataset_catalog_report({"b": b, "a": a}).collect()}
    assert rep == {"a": "a(id)", "b": "b(z, a)"}


def test_exported_catalog_reports(spark):
    ns = spark.createDataFrame([(1, "public"), (2, "staging"), (3, "Public")], "namespace_id bigint, namespace string")
    tables = spark.createDataFrame(
        [(10, 1, "b", "r"), (11, 1, "a", "r"), (12, 1, "v", "v"), (13, 2, "b", "r"), (14, 3, "b", "r"),
         (15, 9, "lost", "r"), (16, 1, "empty", "r")],
        "table_id bigint, namespace_id bigint, table_name string, kind string")
    cols = spark.createDataFrame(
        [(10, "z", 1, "int", False), (10, "a", 2, "int", False), (10, "ctid", -1, "tid", False),
         (10, "__dropped_3__", 3, None, True), (11, "id", 1, "int", False), (12, "x", 1, "int", False),
         (13, "z", 1, "int", False), (13, "a", 2, "int", False), (99, "ghost_id", 1, "int", False)],
        "table_id bigint, column_name string, ordinal int, type_name string, is_dropped boolean")
    sig = {r.table_id: r.signature for r in cat.table_signatures(ns, tables, cols).collect()}
    assert sig == {10: "b(z, a)", 11: "a(id)"}
    diff = {r.table_name: (r.n_a, r.n_b, r.same) for r in cat.namespace_schema_diff(ns, tables, cols).collect()}
    assert diff == {"a": (1, 0, False), "b": (1, 1, True), "empty": (1, 0, False)}
    orphans = sorted((r.problem, r.table_id) for r in cat.catalog_orphans(ns, tables, cols).collect())
    assert orphans == [("column", 99), ("relation", 15)]
    roll = {(r.namespace, r.kind, r.level): (r.n_relations, r.n_columns)
            for r in cat.catalog_rollup(ns, tables, cols).collect()}
    assert roll[(None, None, 2)] == (7, 6) and roll[("public", None, 1)] == (4, 4)
    assert roll[(None, "r", 0)] == (1, 0)
    keys = {(r.table_id, r.column_name) for r in cat.key_column_search(ns, tables, cols).collect()}
    assert keys == {(11, "id")}


def test_column_profile_and_references(spark):
    shop = spark.createDataFrame([(1, "a", None), (2, "A", None), (3, "", None)], "id int, code string, note string")
    sale = spark.createDataFrame([(1, "a"), (1, "a"), (7, "b"), (7, None), (None, "a ")], "shop int, code string")
    wide = spark.createDataFrame([(1,)], "id bigint")
    counts = cat.value_counts({"shop": shop, "sale": sale, "wide": wide, "none": shop.limit(0)})
    profile = {(r.table_name, r.column_name): tuple(r)[2:] for r in cat.column_profile(counts).collect()}
    assert profile == {
        ("shop", "id"): (1, 3, 0, 3, 1, True), ("shop", "code"): (2, 3, 0, 3, 1, True),
        ("shop", "note"): (3, 3, 3, 0, 0, False),
        ("sale", "shop"): (1, 5, 1, 2, 2, False), ("sale", "code"): (2, 5, 1, 3, 2, False),
        ("wide", "id"): (1, 1, 0, 1, 1, True),
        ("none", "id"): (1, 0, 0, 0, 0, True), ("none", "code"): (2, 0, 0, 0, 0, True),
        ("none", "note"): (3, 0, 0, 0, 0, True)}
    found = sorted(map(tuple, cat.foreign_key_candidates(counts).collect()))
    # The bigint column is of another type, so it refers to nothing.
    assert found == [("sale", "code", "shop", "code", 3, 1, 2), ("sale", "shop", "shop", "id", 2, 1, 2)]
