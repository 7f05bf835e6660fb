"""Session helpers: a configured SparkSession and shared work folders.

Jobs that stage, quarantine or checkpoint data write below the folder that
the cluster names in ``spark.checkpoint.dir``; that folder is shared by all
executors and survives the loss of any of them.  On a cluster, jobs never
pick a machine-local folder on their own.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app: str = "corvane",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs are written for.

    Adaptive execution stays on: it coalesces small shuffle partitions and
    splits skewed join partitions at run time.  The session time zone is UTC;
    the jobs compute calendar days from epoch microseconds and do not depend
    on it, but displayed timestamps do.
    """
    builder = (SparkSession.builder.master(master).appName(app)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false"))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a cluster it must be configured: staging data in a machine-local
    folder would not survive the loss of an executor, so the jobs refuse to
    run without it.  A local-mode session has a single machine, whose own
    folders are shared by all its executor threads; there a fresh temporary
    folder is used when none is set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        import tempfile
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="corvane-checkpoints-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder before running jobs "
            "that stage or checkpoint data")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make DataFrame.checkpoint() usable with the configured folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the checkpoint folder."""
    return f"{checkpoint_root(spark)}/corvane-work/{job}-{uuid.uuid4().hex[:12]}"


def finished_step(spark: SparkSession, folder: str, write: Callable[[str], None]) -> str:
    """Where the output of one step of a restartable job lies.

    ``write(path)`` is called only if no earlier attempt at the step has
    finished.  Every attempt has its own path below ``folder``, so what a
    stopped attempt left behind is neither read nor overwritten.
    """
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks)
    if found:
        return found[0].getPath().getParent().toString()
    path = f"{folder}/{uuid.uuid4().hex[:12]}"
    write(path)
    return path


def checkpointed(df):
    """Materialise ``df`` and cut its lineage in the shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df):
    """Write ``df`` to the shared work folder and read it back: like ``checkpointed``,
    but compressed and by column, so that later steps read only what they need."""
    path = work_dir(df.sparkSession, "step")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
