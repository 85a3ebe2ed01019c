"""A folder of tables that are replaced atomically.

Each write of a table goes to a new, uniquely named version folder; only
after Spark has committed all its files does a small marker file declare
the version current.  Readers take the newest committed version, so they
never see a half-written table or a mix of two runs, and a job that stops
part-way can simply be run again: its new attempt writes a new folder and
nothing already written is removed or overwritten.  Files go through the
Hadoop file system API so the store works on any file system the cluster
uses.

Old versions are kept; removing them is left to the store's owner.
"""

from __future__ import annotations

import json
import time
import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARKER_PREFIX = "_committed_"
ATTEMPT_SEPARATOR = "~"


def new_run_id() -> str:
    """Sortable by start time, unique across concurrent runs."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _attempt(run_id: str) -> str:
    """A version folder name: the run id plus a tag unique to this attempt."""
    return f"{run_id}{ATTEMPT_SEPARATOR}{uuid.uuid4().hex[:12]}"


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        hconf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(hconf)

    def _table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def committed_versions(self, folder: str) -> list[str]:
        """Committed version names (run id ~ attempt) in a folder, oldest first."""
        path = self._Path(folder)
        if not self._fs.exists(path):
            return []
        found = []
        for status in self._fs.listStatus(path):
            entry = status.getPath().getName()
            if entry.startswith(MARKER_PREFIX):
                found.append(entry[len(MARKER_PREFIX):])
        return sorted(found)

    @staticmethod
    def _run_of(version: str) -> str:
        return version.split(ATTEMPT_SEPARATOR, 1)[0]

    def current_version(self, folder: str, before: str | None = None, runs: set[str] | None = None) -> str | None:
        """Newest committed version, or the newest from a run older than ``before`` or among ``runs``."""
        versions = [v for v in self.committed_versions(folder)
                    if (before is None or self._run_of(v) < before) and (runs is None or self._run_of(v) in runs)]
        return versions[-1] if versions else None

    def committed_runs(self, name: str) -> list[str]:
        return sorted({self._run_of(v) for v in self.committed_versions(self._table_dir(name))})

    def current_path(self, name: str, before: str | None = None) -> str | None:
        version = self.current_version(self._table_dir(name), before)
        return f"{self._table_dir(name)}/v-{version}" if version else None

    def write(self, name: str, df: DataFrame, run_id: str | None = None,
              partition_by: list[str] | None = None) -> str:
        """Write ``df`` as a new version of ``name`` and make it current."""
        version = _attempt(run_id or new_run_id())
        path = f"{self._table_dir(name)}/v-{version}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self.commit(self._table_dir(name), version)
        return path

    def commit(self, folder: str, version: str, content: str = "") -> None:
        """Declare ``version`` committed in ``folder`` with a new marker file."""
        out = self._fs.create(self._Path(f"{folder}/{MARKER_PREFIX}{version}"), False)
        out.write(bytearray((content or version).encode()))
        out.close()

    def marker(self, folder: str, version: str) -> str:
        """Content of the marker of a committed version."""
        file = self._fs.open(self._Path(f"{folder}/{MARKER_PREFIX}{version}"))
        try:
            return bytes(file.readAllBytes()).decode()
        finally:
            file.close()

    def exists(self, name: str, before: str | None = None) -> bool:
        return self.current_path(name, before) is not None

    def read(self, name: str, before: str | None = None) -> DataFrame:
        path = self.current_path(name, before)
        if path is None:
            raise FileNotFoundError(f"no committed version of table {name!r} under {self.root}")
        return self.spark.read.parquet(path)

    def names(self, prefix: str = "") -> list[str]:
        """Tables (sub-folders) below ``prefix`` that have a committed version."""
        folder = self._Path(f"{self.root}/{prefix}".rstrip("/"))
        if not self._fs.exists(folder):
            return []
        found = []
        for status in self._fs.listStatus(folder):
            if status.isDirectory():
                name = f"{prefix.rstrip('/')}/{status.getPath().getName()}".lstrip("/")
                if self.committed_runs(name):
                    found.append(name)
        return sorted(found)


def write_dated(store: TableStore, table: str, report_date, df: DataFrame) -> str:
    """Replace one date's rows of a date-partitioned table, leaving other dates alone.

    Each date is its own versioned folder (``report_date=YYYY-MM-DD``), so a
    rewrite swaps that date's version in one step and a stopped write leaves
    the previous version current.
    """
    out = df.select(F.lit(report_date).cast("date").alias("report_date"), *df.columns)
    return store.write(f"{table}/report_date={report_date.isoformat()}", out)


def read_dated(store: TableStore, table: str, report_date=None) -> DataFrame:
    """Current rows of one date, or of every stored date."""
    if report_date is not None:
        return store.read(f"{table}/report_date={report_date.isoformat()}")
    paths = [store.current_path(name) for name in store.names(table)]
    if not paths:
        raise FileNotFoundError(f"no dates stored in {table!r}")
    return store.spark.read.parquet(*paths)


class Manifest:
    """The finished runs of a group of tables, and how many rows they took from every arrival date.

    A run that keeps several tables writes them all and then adds one file here.
    Readers use the versions of finished runs only. They see all tables as one run
    left them, and nothing of a run that stopped. Ids of later runs must sort after
    those of earlier ones.
    """

    def __init__(self, store: TableStore):
        self.store, self.folder = store, f"{store.root}/finished_runs"

    def runs(self, before: str | None = None) -> set[str]:
        return {run for run in self.store.committed_versions(self.folder) if before is None or run < before}

    def taken(self) -> dict[date, int]:
        """Rows taken from every arrival date so far."""
        runs = self.store.committed_versions(self.folder)
        rows = json.loads(self.store.marker(self.folder, runs[-1])) if runs else {}
        return {date.fromisoformat(day): n for day, n in rows.items()}

    def finish(self, run_id: str, taken: dict[date, int] | None = None) -> None:
        """Make the tables of a run current. Finishing a run again changes nothing."""
        if run_id not in self.runs():
            rows = {day.isoformat(): n for day, n in sorted({**self.taken(), **(taken or {})}.items())}
            self.store.commit(self.folder, run_id, json.dumps(rows))


class BucketedTable:
    """A table split into hash buckets, each replaced on its own.

    Incremental jobs rewrite only the buckets their new rows fall in.  One
    Spark job writes every affected bucket of a run into a new version
    folder; a marker per bucket then makes that bucket's new version
    current.  A run names its version, and reads the state *before* that
    run, so replaying a run after a stop gives the same result instead of
    applying its rows twice.
    """

    def __init__(self, store: TableStore, name: str, schema, buckets: int = 64):
        self.store, self.name, self.schema, self.buckets = store, name, schema, buckets

    def bucket_of(self, *cols):
        return F.pmod(F.xxhash64(*cols), F.lit(self.buckets)).cast("int")

    def _bucket_folder(self, b: int) -> str:
        return f"{self.store.root}/{self.name}/bucket-{b:05d}"

    def _data_path(self, version: str, b: int) -> str:
        return f"{self.store.root}/{self.name}/v-{version}/__bucket={b}"

    def read(self, buckets=None, before: str | None = None, runs: set[str] | None = None) -> DataFrame:
        """Current rows of some (default all) buckets, as of just before run ``before`` or as ``runs`` left them."""
        paths = []
        for b in (range(self.buckets) if buckets is None else buckets):
            version = self.store.current_version(self._bucket_folder(b), before, runs)
            if version is None:
                continue
            path = self._data_path(version, b)
            if self.store._fs.exists(self.store._Path(path)):
                paths.append(path)
        if not paths:
            return self.store.spark.createDataFrame([], self.schema)
        return self.store.spark.read.schema(self.schema).parquet(*paths)

    def write(self, run_id: str, df: DataFrame, bucket_col: str, buckets) -> None:
        """Replace ``buckets`` with the rows of ``df`` (bucket id in ``bucket_col``)."""
        version = _attempt(run_id)
        path = f"{self.store.root}/{self.name}/v-{version}"
        # One file per bucket: a bucket is read and replaced as a unit.
        (df.withColumnRenamed(bucket_col, "__bucket").repartition("__bucket").write.mode("errorifexists")
         .partitionBy("__bucket").parquet(path))
        for b in buckets:
            self.store.commit(self._bucket_folder(b), version)
