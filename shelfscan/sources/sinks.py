"""Sinks with run-level atomicity on plain Parquet folders.

An appendable table is a base folder (the table as it stands) plus one
sub-folder per load run, ``run={run_id}``. A run writes its folder with
overwrite, so a restarted run replaces its own partial output instead of
adding to it, and only then writes a commit marker. Readers only read runs
that have a marker, so nobody sees a partly written run. Markers go through
the Hadoop file system API, so the same code runs on HDFS and object stores.
Each table has a single writer at a time.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid
from collections.abc import Callable, Collection, Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from shelfscan.functions.columns import ntz_lit


class FileMarks:
    """Small marker files in a folder: commit records of runs and steps."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    def _p(self, key: str):
        return self._Path(f"{self.root}/{key}")

    def exists(self, key: str) -> bool:
        return bool(self._fs.exists(self._p(key)))

    def read(self, key: str) -> dict:
        stream = self._fs.open(self._p(key))
        try:
            reader = self.spark._jvm.java.io.BufferedReader(
                self.spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            return json.loads(reader.readLine() or "{}")
        finally:
            stream.close()

    def write(self, key: str, payload: dict) -> None:
        self._write(self._p(key), payload)

    def _write(self, path, payload: dict) -> None:
        out = self._fs.create(path, True)
        try:
            out.write(bytearray(json.dumps(payload, sort_keys=True).encode("utf-8")))
        finally:
            out.close()

    def create_new(self, key: str, payload: dict) -> bool:
        """Create a marker only if absent; False when it already exists.

        The marker is written in full under a name of its own and then published
        in one step that fails where the key is taken: a hard link on local disks, a
        rename elsewhere (HDFS renames never overwrite). So of several writers one
        succeeds, and readers never see half a marker."""
        draft = self._p(f"_{key}.{uuid.uuid4().hex}")
        self._write(draft, payload)
        real = self._fs.resolvePath(draft).toUri()
        try:
            if real.getScheme() == "file":
                os.link(real.getPath(), os.path.join(os.path.dirname(real.getPath()), key))
                return True
            return bool(self._fs.rename(draft, self._p(key)))
        except FileExistsError:
            return False
        finally:
            self._fs.delete(draft, False)

    def keys(self) -> list[str]:
        if not self._fs.exists(self._Path(self.root)):
            return []
        names = (s.getPath().getName() for s in self._fs.listStatus(self._Path(self.root)))
        return sorted(n for n in names if not n.startswith("_"))


class ConcurrentCommit(RuntimeError):
    """Another writer committed a history version first."""


class AppendableTable:
    """A base table plus committed run folders, read and appended as one table.

    A restatement writes the whole table anew; it takes the place of the base
    table and of the runs it was made from. A reader can ask for some days of the timestamp
    column ``by``. With ``monthly``, for large tables, runs are stored by its month, so that
    only these months are opened."""

    def __init__(self, spark: SparkSession, schema: StructType, root: str,
                 base_path: str | None = None, by: str = "week_end", monthly: bool = False):
        self.spark = spark
        self.schema = schema
        self.root = root.rstrip("/")
        self.base_path = base_path
        self.by = by
        self.monthly = monthly
        self.marks = FileMarks(spark, f"{self.root}/_committed")
        self.restatements = FileMarks(spark, f"{self.root}/_restated")

    def run_path(self, run_id: str) -> str:
        return f"{self.root}/run={run_id}"

    def committed_runs(self) -> list[str]:
        return self.marks.keys()

    def read(self, days: Collection[dt.date] | None = None) -> DataFrame:
        """The table: base rows plus every committed run, never a partial one; with ``days``
        only the rows of these days (so none without a day)."""
        return self._read(self.committed_runs(), self.restatements.keys(), days)

    def _read(self, runs: list[str], restated: list[str], days: Collection[dt.date] | None = None) -> DataFrame:
        base, within = self.base_path, set()
        if restated:
            last = self.restatements.read(restated[-1])
            base, within = None, set(last["within"])
            runs = [last["run"], *runs]
        rows = self._runs([r for r in runs if r not in within], days)
        if base:
            first = self.spark.read.schema(self.schema).parquet(base)
            rows = (first if days is None else first.where(self._on(days))).unionByName(rows)
        return rows

    def _on(self, days: Collection[dt.date]) -> Column:
        if not days:
            return F.lit(False)
        span = F.col(self.by).between(ntz_lit(min(days)), ntz_lit(dt.datetime.combine(max(days), dt.time.max)))
        return span & F.to_date(self.by).isin(list(days))

    def _runs(self, runs: list[str], days: Collection[dt.date] | None) -> DataFrame:
        if not runs:
            return self.spark.createDataFrame([], self.schema)
        schema = StructType([*self.schema.fields, *[StructField("month", DateType())] * self.monthly])
        rows = self.spark.read.schema(schema).option("basePath", self.root).parquet(*[self.run_path(r) for r in runs])
        if days is not None:
            rows = rows.where(self._on(days))
            if self.monthly:
                rows = rows.where(F.col("month").isin(sorted({d.replace(day=1) for d in days})))
        return rows.select(*self.schema.names)

    def _write(self, rows: DataFrame, run_id: str) -> None:
        rows = rows.select(*self.schema.names)
        if self.monthly:
            rows = rows.withColumn("month", F.trunc(F.to_date(self.by), "month")).hint("rebalance", "month")
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
        (writer.partitionBy("month") if self.monthly else writer).parquet(self.run_path(run_id))

    def restate(self, change: Callable[[DataFrame], DataFrame], run_id: str,
                count: Mapping[str, Column]) -> dict:
        """Replace the table by ``change`` of it in one write; returns how many of the
        written rows meet each condition of ``count``.

        Runs committed in the meantime stay, as they are no part of what was
        changed; another restatement in the meantime raises ``ConcurrentCommit``.
        A run that is already committed is not repeated."""
        restated, runs = self.restatements.keys(), self.committed_runs()
        for key in restated:
            done = self.restatements.read(key)
            if done["run"] == run_id:
                return done["counts"]
        obs = Observation(f"restate_{uuid.uuid4().hex}")
        rows = change(self._read(runs, restated)).observe(
            obs, *[F.count(F.when(c, F.lit(1))).alias(name) for name, c in count.items()])
        self._write(rows, run_id)
        counts = {k: int(v) for k, v in obs.get.items()}
        mark = {"run": run_id, "within": runs, "counts": counts}
        if not self.restatements.create_new(f"{len(restated):08d}", mark):
            raise ConcurrentCommit(run_id)
        return counts

    def appended(self) -> DataFrame:
        """Only the rows appended by committed runs."""
        return self._runs(self.committed_runs(), None)

    def append(self, df: DataFrame, run_id: str, count_by: str | None = None,
               before_commit=None) -> dict:
        """Write one run's rows in one write and commit it. Re-running a
        committed run does nothing; re-running a failed one replaces its
        partial output. Returns the row counts recorded with the commit."""
        if self.marks.exists(run_id):
            return self.marks.read(run_id)
        metrics = [F.count(F.lit(1)).alias("rows")]
        obs = Observation(f"append_{abs(hash((self.root, run_id))) % 10**9}")
        observed = df.observe(obs, *metrics, *(self._by_metrics(count_by) if count_by else []))
        self._write(observed, run_id)
        counts = {k: int(v) for k, v in obs.get.items()}
        if before_commit is not None:
            before_commit(run_id)
        self.marks.write(run_id, counts)
        return counts

    @staticmethod
    def _by_metrics(count_by: str):
        from shelfscan.plans.reporting import FEEDS

        return [F.count(F.when(F.col(count_by) == f, F.lit(1))).alias(f) for f in FEEDS]


class HistoryStore:
    """Versions of a whole history table: each refresh writes the complete
    new history once, to its own folder, and commits it with a marker whose
    name orders the versions. The current version is the last committed one."""

    def __init__(self, spark: SparkSession, schema: StructType, root: str,
                 base_path: str | None = None):
        self.spark = spark
        self.schema = schema
        self.root = root.rstrip("/")
        self.base_path = base_path
        self.marks = FileMarks(spark, f"{self.root}/_committed")

    def version_path(self, version: str) -> str:
        return f"{self.root}/version={version}"

    def _marks(self) -> list[tuple[str, str]]:
        """(marker key, version) in commit order. A key is the sequence number
        alone, so that of two writers only one can take it."""
        return [(k, self.marks.read(k)["version"]) for k in self.marks.keys() if k.isdigit()]

    def versions(self) -> list[str]:
        return [v for _, v in self._marks()]

    def _key(self, version: str) -> str | None:
        for k, v in self._marks():
            if v == version:
                return k
        return None

    def has(self, version: str) -> bool:
        return self._key(version) is not None

    def counts(self, version: str) -> dict:
        key = self._key(version)
        return {k: v for k, v in self.marks.read(key).items() if k != "version"} if key else {}

    def read(self, version: str | None = None) -> DataFrame:
        """A committed version, by default the latest; the base table before any."""
        if version is None:
            done = self.versions()
            if not done:
                if not self.base_path:
                    return self.spark.createDataFrame([], self.schema)
                return self.spark.read.schema(self.schema).parquet(self.base_path)
            version = done[-1]
        return self.spark.read.schema(self.schema).parquet(self.version_path(version))

    def head(self) -> int:
        """Number of committed versions; the next commit takes this sequence number."""
        return len(self._marks())

    def write(self, df: DataFrame, version: str, expected_head: int | None = None) -> dict:
        """Write a complete history version in one write, then commit it.

        With ``expected_head`` the commit only succeeds if no other version was
        committed since the caller read the history (the marker is created
        only if absent); otherwise ``ConcurrentCommit`` is raised and the
        written folder stays uncommitted, invisible to readers."""
        if self.has(version):
            return self.counts(version)
        obs = Observation(f"history_{abs(hash((self.root, version))) % 10**9}")
        cols = [f.name for f in self.schema.fields]
        df.observe(obs, F.count(F.lit(1)).alias("rows")).select(*cols) \
            .write.mode("overwrite").parquet(self.version_path(version))
        counts = {k: int(v) for k, v in obs.get.items()}
        seq = self.head() if expected_head is None else expected_head
        if expected_head is not None and self.head() != expected_head:
            raise ConcurrentCommit(version)
        if not self.marks.create_new(f"{seq:08d}", counts | {"version": version}):
            raise ConcurrentCommit(version)
        return counts
