"""Tables that jobs merge into, run after run.

The data of every version lies in a folder of its own and is never changed.
Numbered manifests name these folders; the highest one is current.  A version
becomes current when its manifest is created, which either succeeds or finds
that another run was first, so readers see whole versions only.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from corvane.session import checkpoint_root


class PersistentTable:
    """One table below ``folder``, in any store that Spark can write to."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.folder).getFileSystem(spark._jsc.hadoopConfiguration())

    def _current(self) -> tuple[int, str | None]:
        """Number of the latest manifest, and the data folder of the latest
        that names one: a run that stopped in between leaves an empty file."""
        found = self._files.globStatus(self._path(f"{self.folder}/manifests/*")) or []
        paths = sorted((f.getPath() for f in found), key=lambda p: p.getName(), reverse=True)
        for path in paths:
            stream = self._files.open(path)
            try:
                data = self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            finally:
                stream.close()
            if data:
                return int(paths[0].getName()), data
        return (int(paths[0].getName()) if paths else 0), None

    def read(self) -> DataFrame | None:
        """The current version; None before the first."""
        data = self._current()[1]
        return None if data is None else self.spark.read.parquet(f"{self.folder}/{data}")

    def update(self, write: Callable[[DataFrame | None, str], object]) -> DataFrame:
        """Make what ``write(current, path)`` writes to ``path`` the current
        version.  Fails, and changes nothing, if another run was first."""
        number, data = self._current()
        current = None if data is None else self.spark.read.parquet(f"{self.folder}/{data}")
        new = f"data/{uuid.uuid4().hex}"
        write(current, f"{self.folder}/{new}")
        manifest = self._path(f"{self.folder}/manifests/{number + 1:09d}")
        if self._files.exists(manifest):
            raise RuntimeError(f"another run has updated {self.folder}; merge again")
        out = self._files.create(manifest, False)  # fails if it exists by now
        try:
            out.write(new.encode())
        finally:
            out.close()
        return self.spark.read.parquet(f"{self.folder}/{new}")


def job_table(spark: SparkSession, job: str, source: str, folder: str | None = None) -> PersistentTable:
    """The table that ``job`` keeps for the data set at ``source``; without a
    ``folder``, below the session's shared checkpoint folder."""
    own = f"{job}-{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:12]}"
    return PersistentTable(spark, folder or f"{checkpoint_root(spark)}/corvane-tables/{own}")
