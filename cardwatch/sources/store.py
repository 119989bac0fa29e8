"""Where a warehouse keeps its tables between runs.

Parquet has no row-level update, so the store offers only what Parquet can
do safely:

* ``replace`` writes a whole new version of a table (a dimension history,
  the mark table) into its own numbered folder.  A version counts once its
  write has committed (Spark's ``_SUCCESS`` marker); readers take the
  highest committed version, so a run that dies mid-write leaves the
  previous version in force.  Finding it is a file listing, not a job.
* ``write_batches`` writes rows partitioned by a batch column with dynamic
  partition overwrite: retrying a batch replaces exactly that batch's
  partition, which makes fact and staging loads idempotent.
* ``append`` adds files (quarantine, report).
* ``drop`` retires a table without deleting files: later reads see neither
  its versions nor its batches, and later writes start afresh beside them.

Tables not yet written fall back to a seed folder of ``<name>.parquet``
tables, so a job can start from an existing warehouse state.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v(\d{8})(?:-(\d{14}))?(?:\.dropped)?$")
_REACHED = "%Y%m%d%H%M%S"
_TAGGED = re.compile(r"^tag=(\d{12})$")


class WarehouseStore:
    """Tables of one warehouse folder."""

    def __init__(self, spark: SparkSession, root: str, seed_folder: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed_folder = seed_folder.rstrip("/") if seed_folder else None

    # ------------------------------------------------------------ paths
    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _files_path(self, name: str) -> str:
        """Where appended and batch-written rows of ``name`` go since it was last dropped."""
        drops = sum(dropped for _, _, dropped in self._committed_children(name, _VERSION))
        return f"{self.path(name)}/rows{drops:04d}"

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm

    def _committed_children(self, name: str, pattern: re.Pattern) -> list[tuple[int, str, bool]]:
        """(number, path, dropped) of committed version folders of ``name``."""
        fs, hpath, jvm = self._fs(self.path(name))
        if not fs.exists(hpath):
            return []
        out = []
        for status in fs.listStatus(hpath):
            child = status.getPath()
            m = pattern.match(child.getName())
            if not m:
                continue
            if fs.exists(jvm.org.apache.hadoop.fs.Path(child, "_SUCCESS")):
                out.append((int(m.group(1)), child.toString(), child.getName().endswith(".dropped")))
        return sorted(out)

    def _read_parquet(self, path: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(path)
        except AnalysisException:
            return None

    # ------------------------------------------------------------ reads
    def read(self, name: str) -> DataFrame | None:
        """Current version of a replaced table, or the seed table, or None."""
        versions = self._committed_children(name, _VERSION)
        if versions:
            _, path, dropped = versions[-1]
            return None if dropped else self.spark.read.parquet(path)
        return self.read_seed(name)

    def reached(self, name: str) -> dt.datetime | None:
        """The mark that the current version of ``name`` was written with, if any."""
        versions = self._committed_children(name, _VERSION)
        stamp = _VERSION.match(versions[-1][1].rsplit("/", 1)[-1]).group(2) if versions else None
        return dt.datetime.strptime(stamp, _REACHED) if stamp else None

    def read_seed(self, name: str) -> DataFrame | None:
        if self.seed_folder is None:
            return None
        return self._read_parquet(f"{self.seed_folder}/{name}.parquet")

    def read_files(self, name: str, empty: DataFrame | None = None) -> DataFrame | None:
        """An appended or batch-written table.

        When nothing was written yet, returns ``empty.limit(0)`` (an empty
        table with that schema) if given, else None.
        """
        got = self._read_parquet(self._files_path(name))
        if got is None and empty is not None:
            return empty.limit(0)
        return got

    def read_before(self, name: str, tag: int) -> DataFrame | None:
        """The version written by the latest step before ``tag``; else the seed table."""
        tagged = [v for v in self._committed_children(name, _TAGGED) if v[0] < tag]
        if tagged:
            return self.spark.read.parquet(tagged[-1][1])
        return self.read_seed(name)

    # ----------------------------------------------------------- writes
    def _next_version(self, name: str) -> int:
        fs, hpath, _ = self._fs(self.path(name))
        if not fs.exists(hpath):
            return 1
        nums = [int(m.group(1)) for m in (_VERSION.match(s.getPath().getName()) for s in fs.listStatus(hpath)) if m]
        return max(nums, default=0) + 1

    def replace(self, name: str, df: DataFrame, reached: dt.datetime | None = None) -> DataFrame:
        """Write a new version of ``name`` and make it current.

        ``reached`` is the mark up to which the version holds its source.  It
        commits together with the rows, so a load stopped before the mark table
        was written knows where to go on.
        """
        path = f"{self.path(name)}/v{self._next_version(name):08d}" + (f"-{reached:{_REACHED}}" if reached else "")
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def replace_tagged(self, name: str, df: DataFrame, tag: int) -> DataFrame:
        """Write the version of ``name`` produced by step ``tag`` (a streaming batch id).

        Rewriting the same tag replaces that version, so a replayed step is
        idempotent.
        """
        path = f"{self.path(name)}/tag={tag:012d}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def drop(self, name: str) -> None:
        """Retire a table: later reads see no version, no batch and no seed."""
        fs, _, jvm = self._fs(self.path(name))
        marker = jvm.org.apache.hadoop.fs.Path(f"{self.path(name)}/v{self._next_version(name):08d}.dropped")
        fs.mkdirs(marker)
        fs.create(jvm.org.apache.hadoop.fs.Path(marker, "_SUCCESS")).close()

    def replace_files(self, name: str, df: DataFrame, batch_col: str | None = None) -> None:
        """Put ``df`` in the place of all rows appended to ``name``, in one step.

        The rows are written where the table's files go once it is dropped; the drop makes them valid.
        """
        drops = int(self._files_path(name)[-4:])
        df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            f"{self.path(name)}/rows{drops + 1:04d}", partitionBy=batch_col)
        self.drop(name)

    def write_batches(self, name: str, df: DataFrame, batch_col: str) -> None:
        """Write rows partitioned by ``batch_col``; rewriting a batch replaces it."""
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
           .partitionBy(batch_col).parquet(self._files_path(name)))

    def append(self, name: str, df: DataFrame, batch_col: str | None = None) -> None:
        """Add rows; ``batch_col`` partitions them as ``write_batches`` does, replacing nothing."""
        df.write.mode("append").parquet(self._files_path(name), partitionBy=batch_col)
