import os
import tempfile

import pytest

from corvane.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="corvane-tests-")
    s = build_session("local[4]", app="corvane-tests", shuffle_partitions=8, extra={
        "spark.checkpoint.dir": f"{scratch}/checkpoints",
        "spark.sql.warehouse.dir": f"{scratch}/warehouse",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
    })
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch(spark):
    return tempfile.mkdtemp(prefix="case-")


def lines_df(spark, text_lines, file="f.dat"):
    rows = [(file, i + 1, line) for i, line in enumerate(text_lines)]
    return spark.createDataFrame(rows, "file string, line_no bigint, line string")


def ratings_df(spark, triples):
    """(user, item_id, rating) triples as a ratings event table."""
    import datetime as dt
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(i + 1, u, it, r, t0 + dt.timedelta(hours=i), t0 + dt.timedelta(hours=i, minutes=1))
            for i, (u, it, r) in enumerate(triples)]
    return spark.createDataFrame(
        rows, "rating_id bigint, user_id string, item_id string, rating int, "
              "rated_at timestamp, ingested_at timestamp")


def edges_df(spark, text):
    rows = []
    for e in text.split():
        a, b, w = e.split(",")
        rows.append((a, b, int(w)))
    return spark.createDataFrame(rows, "src string, dst string, weight bigint")
