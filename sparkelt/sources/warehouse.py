"""Versioned Parquet snapshots for the staging, bronze and silver layers.

No table format with in-place ``MERGE`` is available, so every refresh computes
the next state of a table as a DataFrame and writes it as a new snapshot:

    <root>/<layer>/<table>/<run tag>/<attempt>/part-*.parquet
    <root>/<layer>/<table>/<run tag>/_COMMITTED.<attempt>   (empty marker)

A snapshot is visible only once its commit marker exists, and the marker is
written after Spark's job commit, so a reader never sees a half-written
table and the previous run's snapshot stays intact until the new one commits.
A restarted run finds the committed steps of its own run tag and reuses them;
an unfinished attempt is left where it is and a new attempt is written beside
it.  No snapshot is ever deleted or overwritten.  The commit markers are also the
record of runs: a later run finds the last committed state of every table there.

Writing a snapshot also cuts the lineage: later steps read the Parquet files,
not the plan that produced them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

MARKER = "_COMMITTED"


class FileSystem:
    """Hadoop file system access, so the store works on any cluster URI."""

    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        self._path_cls = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._path_cls(root).getFileSystem(conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._path_cls(path)))

    def touch(self, path: str) -> None:
        self._fs.create(self._path_cls(path), False).close()

    def list_names(self, path: str, dirs: bool) -> list[str]:
        p = self._path_cls(path)
        if not self._fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in self._fs.listStatus(p) if bool(s.isDirectory()) == dirs)

    def delete(self, path: str) -> None:
        """Delete a folder that the caller made itself; a missing one is no error."""
        self._fs.delete(self._path_cls(path), True)

    def glob_parents(self, pattern: str) -> list[str]:
        """Names of the folders holding the files that match ``pattern`` (one listing call)."""
        found = self._fs.globStatus(self._path_cls(pattern))
        return sorted({f.getPath().getParent().getName() for f in (found or [])})


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = FileSystem(spark, self.root)

    def _table_dir(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def _run_dir(self, layer: str, table: str, run_tag: str) -> str:
        return f"{self._table_dir(layer, table)}/{run_tag}"

    def _commit_markers(self, layer: str, table: str, run_tag: str) -> list[str]:
        names = self._fs.list_names(self._run_dir(layer, table, run_tag), dirs=False)
        return [n for n in names if n.startswith(MARKER + ".")]

    def committed(self, layer: str, table: str, run_tag: str) -> bool:
        return bool(self._commit_markers(layer, table, run_tag))

    def snapshot_path(self, layer: str, table: str, run_tag: str) -> str:
        attempt = self._commit_markers(layer, table, run_tag)[0][len(MARKER) + 1:]
        return f"{self._run_dir(layer, table, run_tag)}/{attempt}"

    def read(self, layer: str, table: str, run_tag: str) -> DataFrame:
        return self.spark.read.parquet(self.snapshot_path(layer, table, run_tag))

    def write(self, df: DataFrame, layer: str, table: str, run_tag: str, partitions: int | None = None) -> DataFrame:
        """Write ``df`` as the snapshot of ``table`` for ``run_tag`` and read it back.

        When the run already committed this snapshot (a restart), the committed
        one is returned and ``df`` is not evaluated.
        """
        if self.committed(layer, table, run_tag):
            return self.read(layer, table, run_tag)
        run_dir = self._run_dir(layer, table, run_tag)
        attempt = f"attempt-{uuid.uuid4().hex[:12]}"
        out = df if partitions is None else df.repartition(partitions)
        out.write.mode("errorifexists").parquet(f"{run_dir}/{attempt}")
        self._fs.touch(f"{run_dir}/{MARKER}.{attempt}")
        return self.read(layer, table, run_tag)

    def runs(self, layer: str, table: str) -> list[str]:
        """Committed run tags of a table, oldest first."""
        return self._fs.glob_parents(f"{self._table_dir(layer, table)}/*/{MARKER}.*")

    def latest_before(self, layer: str, table: str, run_tag: str) -> str | None:
        """The newest committed run tag strictly before ``run_tag``."""
        earlier = [t for t in self.runs(layer, table) if t < run_tag]
        return earlier[-1] if earlier else None


def fresh_warehouse(spark: SparkSession, parent: str, name: str = "warehouse") -> Warehouse:
    """A new, empty warehouse folder below ``parent``."""
    return Warehouse(spark, f"{parent.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}")
