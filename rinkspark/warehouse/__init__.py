"""Layered Parquet warehouse with staged, restartable writes.

A warehouse is a root folder on shared storage holding three layers:
``raw`` (typed extracts), ``clean`` (deduplicated and conformed) and ``mart``
(one question each).  Plain Parquet has no transactions, so every write here
is append-only and becomes visible in one step:

* A *versioned table* lives in ``<root>/<layer>/<table>/version=<id>/``.  A
  write produces a new version; readers take the newest version whose
  ``_SUCCESS`` marker exists.  A job that fails or a driver that dies leaves
  an incomplete version that no reader ever sees, and a rerun simply writes
  the next one.  This is the staged swap used for marts and keyed tables.
* A *merged table* is cut into buckets by key.  A merge rewrites only the
  buckets that hold changed keys, under ``<table>/load_id=<id>/bucket=<n>/``;
  a small list written afterwards names this load as their owner, which is
  the atomic step.  The files of all other buckets stay as they are, so a
  small load or micro-batch costs no more than the buckets it touches.
* A *file-replaced table* (the raw shot table) keeps one partition per
  ``(load_id, season, source_file)``; a small manifest written after the data
  commits names the load that currently owns each source file.  Loading a
  file again replaces exactly its rows, other files stay, and a failed load
  leaves the earlier rows readable.

Nothing is ever deleted: superseded versions stay on storage until the
operator's own retention removes them.  This keeps every step safe against
lost executors and restarts without relying on rename or delete semantics
of the underlying store.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LAYERS = ("raw", "clean", "mart")


def new_version_id() -> str:
    """Sortable, unique id: UTC time to the nanosecond plus a random tail."""
    ns = time.time_ns()
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime(ns // 1_000_000_000))
    return f"{stamp}{ns % 1_000_000_000:09d}-{uuid.uuid4().hex[:8]}"


class Warehouse:
    """Handle on one warehouse root.  All paths go through Hadoop's file
    system API so the same code runs on local disk, HDFS or object stores."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(conf)

    # ------------------------------------------------------------------ paths
    def table_path(self, name: str) -> str:
        layer, table = name.split(".", 1)
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r} in {name!r}")
        return f"{self.root}/{layer}/{table}"

    def _exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def _list_dirs(self, path: str) -> list[str]:
        p = self._Path(path)
        if not self._fs.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(p) if s.isDirectory()]

    # -------------------------------------------------------------- bootstrap
    def bootstrap(self, tables: dict[str, T.StructType] | None = None) -> None:
        """Create the three layers and, if absent, empty typed tables."""
        for layer in LAYERS:
            self._fs.mkdirs(self._Path(f"{self.root}/{layer}"))
        for name, schema in (tables or {}).items():
            if not self.exists(name):
                self.write_version(name, self.spark.createDataFrame([], schema))

    def layers_present(self) -> list[str]:
        return [layer for layer in LAYERS if self._exists(f"{self.root}/{layer}")]

    def require_layers(self) -> None:
        missing = [layer for layer in LAYERS if layer not in self.layers_present()]
        if missing:
            raise RuntimeError(f"warehouse {self.root} lacks layers {missing}")

    # ------------------------------------------------------ versioned tables
    def committed_versions(self, name: str, until: str | None = None) -> list[str]:
        """Versions in the order they were written, if need be only those up to a version id."""
        base = self.table_path(name)
        names = [d for d in self._list_dirs(base) if d.startswith("version=")
                 and (until is None or d.removeprefix("version=") <= until)]
        done = [d for d in names if self._exists(f"{base}/{d}/_SUCCESS")]
        return sorted(done)

    def exists(self, name: str) -> bool:
        return bool(self.committed_versions(name) or self.bucket_owners(name))

    def current_path(self, name: str) -> str | None:
        versions = self.committed_versions(name)
        return f"{self.table_path(name)}/{versions[-1]}" if versions else None

    def read(self, name: str) -> DataFrame:
        owners = self.bucket_owners(name)
        if owners:
            return self._read_buckets(name, owners)
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"table {name} does not exist in {self.root}")
        return self.spark.read.parquet(path)

    def read_or_empty(self, name: str, schema: T.StructType) -> DataFrame:
        """The table if it exists, else no rows with the expected columns."""
        owners = self.bucket_owners(name)
        if owners:
            return self._read_buckets(name, owners).select(*schema.names)
        path = self.current_path(name)
        if path is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def write_version(self, name: str, df: DataFrame, partition_by: list[str] | None = None,
                      sort_within: list[str] | None = None) -> str:
        """Write ``df`` as the next version of ``name`` and return its path.

        The version becomes current only when Spark commits the job and
        writes ``_SUCCESS``; until then readers keep the previous version.
        """
        path = f"{self.table_path(name)}/version={new_version_id()}"
        out = df.sortWithinPartitions(*sort_within) if sort_within else df
        writer = out.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    # --------------------------------------------------------- merged tables
    def bucket_owners(self, name: str, until: str | None = None) -> dict[int, str]:
        """Bucket -> path of its current files, for a merged table; empty for any other.

        A version written after the last merge replaces all buckets.  With
        ``until``, the files that were current when that version id was made."""
        owners = f"{self.table_path(name)}/owners"
        versions = self.committed_versions(name, until)
        since = versions[-1].removeprefix("version=") if versions else ""
        loads = [d for d in sorted(self._list_dirs(owners))
                 if d.removeprefix("load_id=") > since and (until is None or d.removeprefix("load_id=") <= until)
                 and self._exists(f"{owners}/{d}/_SUCCESS")]
        if not loads:
            return {}
        # One row per bucket: a short list, however large the table is.
        rows = (self.spark.read.schema("bucket int, filled boolean, load_id string").option("basePath", owners)
                .parquet(*[f"{owners}/{d}" for d in loads])
                .groupBy("bucket").agg(F.max(F.struct("load_id", "filled")).alias("last")).collect())
        return {r.bucket: f"{self.table_path(name)}/load_id={r.last.load_id}/bucket={r.bucket}" if r.last.filled else ""
                for r in rows}

    def _read_buckets(self, name: str, owners: dict[int, str], buckets: list[int] | None = None) -> DataFrame:
        paths = [path for bucket, path in owners.items() if path and (buckets is None or bucket in buckets)]
        any_path = next(path for path in owners.values() if path)
        schema = self.spark.read.parquet(any_path).schema
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def merge(self, name: str, changes: DataFrame, bucket: Column,
              combine: Callable[[DataFrame | None, DataFrame], DataFrame], sort_within: list[str] | None = None) -> list[int]:
        """Merge ``changes`` into a table and return the buckets this touched.

        ``bucket`` maps a row of the table or of ``changes`` to a whole number
        and must depend on the key alone.  ``combine`` gets the stored rows of
        the touched buckets (None if there is no table yet) and the changes,
        and returns these buckets' new rows.  ``changes`` is read several
        times, so it should be a written table."""
        owners, bucket = self.bucket_owners(name), F.coalesce(bucket.cast("int"), F.lit(-1))
        touched = [r[0] for r in changes.select(bucket.alias("bucket")).distinct().collect()]
        if not touched:
            if not owners and not self.committed_versions(name):
                self.write_version(name, combine(None, changes))
            return []
        old = (self._read_buckets(name, owners, touched) if owners
               else self.read(name) if self.committed_versions(name) else None)
        load_id = new_version_id()
        rows = combine(old, changes).withColumn("bucket", bucket).repartition("bucket")
        if sort_within:
            rows = rows.sortWithinPartitions("bucket", *sort_within)
        path = f"{self.table_path(name)}/load_id={load_id}"
        rows.write.partitionBy("bucket").parquet(path)
        filled = {int(d.removeprefix("bucket=")) for d in self._list_dirs(path) if d.startswith("bucket=")}
        if not filled.union(b for b, p in owners.items() if p and b not in touched):
            # No row is left, so no bucket could tell readers the columns.
            self.write_version(name, self.spark.createDataFrame([], rows.drop("bucket").schema))
            return touched
        owned = [(b, b in filled) for b in sorted(filled.union(touched))]
        self.spark.createDataFrame(owned, "bucket int, filled boolean").coalesce(1).write.parquet(
            f"{self.table_path(name)}/owners/load_id={load_id}")
        return [b for b, _ in owned]

    def read_buckets(self, name: str, buckets: list[int]) -> DataFrame:
        """The rows of some buckets of a merged table."""
        return self._read_buckets(name, self.bucket_owners(name), buckets)

    def then_and_now(self, name: str, then: str) -> tuple[DataFrame | None, DataFrame]:
        """A table's rows when the version id ``then`` was made (None if there was no table) and its rows now.

        Buckets of a merged table whose files are still the same are left out of both."""
        before, now = self.bucket_owners(name, then), self.bucket_owners(name)
        if before and now:
            differing = [b for b in before.keys() | now.keys() if before.get(b) != now.get(b)]
            return self._read_buckets(name, before, differing), self._read_buckets(name, now, differing)
        if before:
            return self._read_buckets(name, before), self.read(name)
        versions = self.committed_versions(name, then)
        return self.spark.read.parquet(f"{self.table_path(name)}/{versions[-1]}") if versions else None, self.read(name)

    # ---------------------------------------------------- file-replaced table
    def append_load(self, name: str, df: DataFrame, load_id: str, partition_by: list[str]) -> None:
        """Write one load's rows under ``load_id`` without touching others."""
        path = f"{self.table_path(name)}/load_id={load_id}"
        df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)

    def load_partitions(self, name: str) -> str:
        return self.table_path(name)
