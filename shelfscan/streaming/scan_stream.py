"""Submitter and retail loads as streaming queries.

Both feeds are read as file streams with declared schemas. A delivery may bring
lines of many submission days, and one submission may be split over several
deliveries, while a load never touches a submission again. So the stream only
stages its lines by day (``DayStage``); a day is loaded when it is complete, with
all lines that have come for it, in day order, lines without a submission time
last. Each load runs the batch load on its own lines against the target as grown
by the earlier ones.

Exactly once: the stream's checkpoint records which deliveries are staged. What a
load covers is written down before it runs, and its rows are appended as a run of
that name, which a repeated attempt replaces instead of adding to and which
readers only see once committed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from shelfscan.plans import reporting
from shelfscan.plans.batch import ScanWarehouse, run_retail_load, run_status_refresh, run_submitter_load
from shelfscan.schemas import SCAN_LINE, TABLES
from shelfscan.sources.sinks import FileMarks

FEED_LINE = StructType([*SCAN_LINE.fields]).add("feed", StringType())


def feed_stream(spark: SparkSession, path: str, feed: str, files_per_batch: int | None = None,
                glob: str | None = None) -> DataFrame:
    """One feed as a file stream with the declared scan-line schema."""
    reader = spark.readStream.schema(SCAN_LINE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(path).withColumn("feed", F.lit(feed))


def _run_id(batch: DataFrame, prefix: str, batch_id: int) -> str:
    """The run id of a micro-batch. It holds the stream's own id, which lives in
    its checkpoint: a replayed batch has the same id, while a stream that starts
    with a new checkpoint never takes its batches for finished ones."""
    stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    return f"{prefix}-{stream}-{batch_id:08d}"


def start_refresh_stream(wh: ScanWarehouse, retail_path: str, run_date, user: str,
                         checkpoint: str, glob: str | None = None, prefix: str = "refresh",
                         available_now: bool = True):
    """Refresh the status history whenever new retail reporting files arrive:
    each micro-batch of new rows triggers one refresh at ``run_date`` (or, when
    it is None, at the batch's processing date), committed as its own version."""
    reader = wh.spark.readStream.schema(TABLES["retail_reporting"])
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    arrivals = reader.parquet(retail_path)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        r = run_date or dt.datetime.now()
        run_status_refresh(wh, r, user, _run_id(batch, prefix, batch_id))

    writer = arrivals.writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="5 minutes")
    return writer.start()


class DayStage:
    """Stream lines kept by submission day until their day is loaded."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._deliveries = FileMarks(spark, f"{self.root}/_deliveries")
        self._loads = FileMarks(spark, f"{self.root}/_loads")
        self._done = FileMarks(spark, f"{self.root}/_done")
        own = FileMarks(spark, f"{self.root}/_stage")
        own.create_new("id", {"id": uuid.uuid4().hex[:12]})
        self.id = own.read("id")["id"]

    def add(self, lines: DataFrame, delivery: int) -> None:
        """Stage one micro-batch; a repeated one replaces what it wrote before."""
        key = f"{delivery:08d}"
        if self._deliveries.exists(key):
            return
        path = f"{self.root}/delivery={key}"
        # As dates the days sort by number, far faster than as text. Lines without one get Spark's
        # folder for NULL, whose name comes after all dates.
        (lines.withColumn("day", F.to_date("submitted_at")).hint("rebalance", "day").write.mode("overwrite")
         .option("partitionOverwriteMode", "static").partitionBy("day").parquet(path))
        days = [k.removeprefix("day=") for k in FileMarks(self.spark, path).keys() if k.startswith("day=")]
        self._deliveries.write(key, {"days": days})

    def waiting(self) -> dict[str, list[str]]:
        """Days in order, with the deliveries whose lines of that day no load covers yet."""
        taken = {tuple(part) for key in self._loads.keys() for part in self._loads.read(key)["parts"]}
        days: dict[str, list[str]] = {}
        for key in self._deliveries.keys():
            for day in self._deliveries.read(key)["days"]:
                if (day, key) not in taken:
                    days.setdefault(day, []).append(key)
        return dict(sorted(days.items()))

    def release(self, load: Callable[[DataFrame, str], None], before: str | None = None, days_at_once: int = 1) -> None:
        """Call ``load(lines, run_id)`` for every waiting day in order, up to the day ``before`` (not
        included), and first of all for a load that was stopped. ``days_at_once`` lets
        a long backlog go in fewer loads, each of neighbouring days: the rows are the
        same, as no rule of the loads relates lines of different submission times."""
        days = [(d, keys) for d, keys in self.waiting().items() if before is None or d < before]
        planned = len(self._loads.keys())
        for n, start in enumerate(range(0, len(days), days_at_once)):
            parts = [(day, key) for day, keys in days[start:start + days_at_once] for key in keys]
            self._loads.write(f"{planned + n:08d}", {"parts": parts})
        done = set(self._done.keys())
        for key in self._loads.keys():
            if key not in done:
                load(self._lines(self._loads.read(key)["parts"]), f"{self.id}-{key}")
                self._done.write(key, {})

    def _lines(self, parts: list[tuple[str, str]]) -> DataFrame:
        return self.spark.read.schema(FEED_LINE).parquet(*[f"{self.root}/delivery={key}/day={day}" for day, key in parts])


def day_load(wh: ScanWarehouse, target: str, user: str, prefix: str = "stream", clock=dt.datetime.now,
             before_commit=None) -> Callable[[DataFrame, str], None]:
    """The submitter (``target='submitter_reporting'``) or retail (``'retail_reporting'``) load of staged lines."""

    def load(lines: DataFrame, run_id: str) -> None:
        feeds = tuple(lines.where(F.col("feed") == feed).select(*SCAN_LINE.names) for feed in reporting.FEEDS)
        run = run_submitter_load if target == "submitter_reporting" else run_retail_load
        run(wh, clock(), user, f"{prefix}-{run_id}", feeds=feeds, before_commit=before_commit)

    return load


def start_load_stream(stage: DayStage, lines: DataFrame, checkpoint: str, load: Callable[[DataFrame, str], None],
                      available_now: bool = True):
    """Stage a stream of tagged feed lines. A stream that goes on also loads each day as soon as lines of
    a later day have come; one that ends leaves that to ``run_load_stream``."""

    def take(batch: DataFrame, delivery: int) -> None:
        stage.add(batch, delivery)
        if not available_now:
            dated = [day for day in stage.waiting() if day[0].isdigit()]
            stage.release(load, before=max(dated, default=""))

    writer = lines.writeStream.foreachBatch(take).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def run_load_stream(spark: SparkSession, wh: ScanWarehouse, matched_path: str,
                    unmatched_path: str, target: str, user: str, checkpoint: str,
                    matched_glob: str | None = None, unmatched_glob: str | None = None,
                    prefix: str = "stream", days_at_once: int = 1, files_per_batch: int | None = None,
                    before_commit=None) -> DataFrame:
    """Stream everything available, load all its days and return the rows that the
    stream has appended since it first started."""
    feeds = [feed_stream(spark, path, feed, files_per_batch, glob) for path, feed, glob in
             zip((matched_path, unmatched_path), reporting.FEEDS, (matched_glob, unmatched_glob))]
    stage = DayStage(spark, f"{checkpoint}-days")
    load = day_load(wh, target, user, prefix, before_commit=before_commit)
    start_load_stream(stage, feeds[0].unionByName(feeds[1]), checkpoint, load).awaitTermination()
    stage.release(load, days_at_once=days_at_once)
    table = wh.submitter_reporting if target == "submitter_reporting" else wh.retail_reporting
    return table.appended()
