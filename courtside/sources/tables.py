"""Reading the stored tables, and a small warehouse for the jobs that write.

Input tables live in one folder as ``<name>.parquet`` (a file or a folder of
files).  Jobs that append or replace tables write into a :class:`Warehouse`:
each write becomes one numbered segment folder under ``<root>/<name>/``; a
table is read as its newest *replace* segment plus the appends after it, or,
before any replace, as the read-only base table plus all appends.  Segments
are only read once Spark has committed them (``_SUCCESS`` present), so a write
interrupted by a lost driver is never half-visible.  Nothing is overwritten
or deleted: a re-run of a stream batch writes a new attempt of its segment,
and readers take the newest committed attempt.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Segment folder: <index>.<kind>-<writer> for single writes, so that two writers
# that pick the same index both keep their rows; <index>.<kind> for a stream
# batch, and <index>.<kind>.<attempt> for its re-runs.
_SEGMENT = re.compile(r"^(\d{9})\.(append|replace)(-[0-9a-f]+)?(?:\.(\d+))?$")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of ``<name>.parquet`` tables."""
    return spark.read.parquet(table_path(folder, name))


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


class Warehouse:
    """Tables under ``root`` written by this library, over an optional read-only ``base``.

    ``base`` is a folder of ``<name>.parquet`` tables the warehouse starts from
    (never written).  All writes land under ``root``.
    """

    def __init__(self, spark: SparkSession, root: str, base: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base.rstrip("/") if base else None

    # -- segments -----------------------------------------------------------
    def _segments(self, name: str, before: int | None = None) -> list[tuple[str, str]]:
        """(kind, path) of committed segments from the newest replace on, oldest first; what lies before it is not looked at."""
        folder = f"{self.root}/{name}"
        if not path_exists(self.spark, folder):
            return []
        fs, hpath = _hadoop_fs(self.spark, folder)
        attempts: dict[tuple[int, str], list[tuple[int, str, str]]] = {}
        for status in fs.listStatus(hpath):
            match = _SEGMENT.match(status.getPath().getName())
            if match and (before is None or int(match.group(1)) < before):
                attempt = int(match.group(4) or 0), match.group(2), f"{folder}/{match.group(0)}"
                attempts.setdefault((int(match.group(1)), match.group(3) or ""), []).append(attempt)
        found: list[tuple[str, str]] = []
        for segment in sorted(attempts, reverse=True):
            newest_first = sorted(attempts[segment], reverse=True)
            committed = next(((kind, path) for _, kind, path in newest_first if path_exists(self.spark, f"{path}/_SUCCESS")), None)
            if committed:
                found.insert(0, committed)
                if committed[0] == "replace":
                    break
        return found

    def _attempts(self, name: str, index: int) -> list[int]:
        """Attempt numbers already used for segment ``index``, committed or not."""
        folder = f"{self.root}/{name}"
        if not path_exists(self.spark, folder):
            return []
        fs, hpath = _hadoop_fs(self.spark, folder)
        return [int(m.group(4) or 0) for s in fs.listStatus(hpath)
                if (m := _SEGMENT.match(s.getPath().getName())) and int(m.group(1)) == index]

    def _next_index(self, name: str) -> int:
        folder = f"{self.root}/{name}"
        if not path_exists(self.spark, folder):
            return 0
        fs, hpath = _hadoop_fs(self.spark, folder)
        used = [int(m.group(1)) for s in fs.listStatus(hpath)
                if (m := _SEGMENT.match(s.getPath().getName()))]
        return max(used, default=-1) + 1

    def _live_paths(self, name: str, before: int | None = None) -> list[str]:
        segments = self._segments(name, before)
        paths = [path for _, path in segments]
        replaced = bool(segments) and segments[0][0] == "replace"
        if not replaced and self.base and path_exists(self.spark, table_path(self.base, name)):
            paths.insert(0, table_path(self.base, name))
        return paths

    # -- public -------------------------------------------------------------
    def read(self, name: str, columns: list[tuple[str, str]] | None = None,
             before: int | None = None) -> DataFrame:
        """The table's current rows; an empty frame of ``columns`` if it has none yet.

        ``before`` reads the table as it was before segment ``before`` (a
        re-run of that segment's batch must not read its own output)."""
        paths = self._live_paths(name, before)
        if not paths:
            if columns is None:
                raise FileNotFoundError(f"table {name} has no data in {self.root}")
            return self.spark.range(0).select(*(F.lit(None).cast(kind).alias(column) for column, kind in columns))
        reader = self.spark.read
        if len(paths) > 1:
            reader = reader.option("mergeSchema", "true")
        return reader.parquet(*paths)

    def append(self, df: DataFrame, name: str) -> str:
        return self._write(df, name, "append")

    def replace(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as the table's new content.

        ``df`` may read the table itself: the new segment is written beside the
        old ones, which stay readable until the write commits.  ``partition_by``
        lays the segment out in folders by those columns, so readers that
        filter on them prune whole folders.
        """
        return self._write(df, name, "replace", partition_by)

    def write_segment(self, df: DataFrame, name: str, kind: str, index: int,
                      partition_by: list[str] | None = None) -> str:
        """Write segment ``index``.  Re-running the same index (a stream batch
        retried after a failure) writes a new attempt beside the earlier one;
        readers take the newest committed attempt, so nothing is overwritten."""
        used = self._attempts(name, index)
        suffix = f".{max(used) + 1}" if used else ""
        path = f"{self.root}/{name}/{index:09d}.{kind}{suffix}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def _write(self, df: DataFrame, name: str, kind: str,
               partition_by: list[str] | None = None) -> str:
        return self.write_segment(df, name, f"{kind}-{uuid.uuid4().hex}", self._next_index(name), partition_by)
