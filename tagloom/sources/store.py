"""Where jobs keep what they write: versioned tables under one store root.

Plain Parquet has no transactions, so every write goes to a new version
folder and becomes visible only once Spark's commit marker (``_SUCCESS``) is
there.  Readers take the newest committed version.  A job that fails half
way therefore leaves the previous version current, a rerun replaces the
table whole, and no job ever writes over the folder it is reading.  Old
versions are left in place for the operator's retention policy, but for
those that the run that wrote them discards itself.

The root is the session setting ``tagloom.store.dir`` or, when that is unset,
a ``tagloom`` folder inside the cluster's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

STORE_SETTING = "tagloom.store.dir"
_COMMIT_MARKER = "_SUCCESS"
_VERSION_PREFIX = "v="


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names, if any."""
    sc = spark.sparkContext
    named = sc.getConf().get("spark.checkpoint.dir", None)
    if named:
        return named.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    return None


def store_root(spark: SparkSession) -> str:
    explicit = spark.conf.get(STORE_SETTING, None)
    if explicit:
        return explicit.rstrip("/")
    shared = checkpoint_dir(spark)
    if shared:
        return f"{shared}/tagloom"
    raise RuntimeError(
        f"no store location: set the session option {STORE_SETTING!r} or spark.checkpoint.dir "
        "to a folder every executor can reach"
    )


def path_key(path: str) -> str:
    """A short stable name for a source location, to keep stores of different inputs apart."""
    return hashlib.sha1(path.encode("utf-8")).hexdigest()[:12]


class Store:
    """Versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or store_root(spark)).rstrip("/")
        self._written: set[str] = set()

    # -- file system -------------------------------------------------------------------------
    def _fs(self, path: str):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        p, fs = self._fs(path)
        return bool(fs.exists(p))

    def _children(self, path: str) -> list[str]:
        p, fs = self._fs(path)
        if not fs.exists(p):
            return []
        return sorted(str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory())

    # -- versions ----------------------------------------------------------------------------
    def table_dir(self, *name: str) -> str:
        return "/".join([self.root, *name])

    def new_version_path(self, *name: str) -> str:
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        return f"{self.table_dir(*name)}/{_VERSION_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"

    def versions(self, *name: str) -> list[str]:
        """Committed versions of a table, oldest first."""
        base = self.table_dir(*name)
        out = []
        for child in self._children(base):
            if child.startswith(_VERSION_PREFIX) and self.exists(f"{base}/{child}/{_COMMIT_MARKER}"):
                out.append(f"{base}/{child}")
        return out

    def latest(self, *name: str) -> str | None:
        found = self.versions(*name)
        return found[-1] if found else None

    def write(self, df: DataFrame, *name: str, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as a new version of table ``name`` and return its path."""
        path = self.new_version_path(*name)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self._written.add(path)
        return path

    def discard(self, path: str) -> None:
        """Remove a version that this object wrote, and its table's folder if that was all in it."""
        if path not in self._written:
            raise ValueError(f"not written here: {path}")
        version, fs = self._fs(path)
        fs.delete(version, True)
        self._written.remove(path)
        if not fs.listStatus(version.getParent()):
            fs.delete(version.getParent(), False)

    def replace(self, df: DataFrame, base: str | None, *name: str) -> str:
        """Write the successor of version ``base`` (None: the first version); fails if ``base`` is no longer the latest.

        The check comes after the write and right before the commit, so of two
        jobs that started from the same version the slower one fails.
        """
        path = self.new_version_path(*name)
        df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path)
        if self.latest(*name) != base:
            raise RuntimeError(f"table {'/'.join(name)} has changed since it was read; run the job again")
        self.mark_committed(path)
        return path

    def mark_committed(self, path: str) -> None:
        """Commit a version written by something other than a DataFrame writer (a saved model)."""
        p, fs = self._fs(f"{path}/{_COMMIT_MARKER}")
        fs.create(p, False).close()

    def read(self, path: str) -> DataFrame:
        return self.spark.read.parquet(path)

    def read_latest(self, *name: str) -> DataFrame | None:
        path = self.latest(*name)
        return None if path is None else self.read(path)
