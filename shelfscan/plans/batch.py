"""Running the jobs against stored tables: loads that append once per run,
the status refresh that writes a new history version, the nightly batch
that resumes after its last finished step, and a backfill over run dates.

Work folders live in the shared folder the cluster names in
``spark.checkpoint.dir`` (``shelfscan.session.shared_work_dir``) or any
other shared path the caller passes; nothing is kept on a machine-local disk.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import traceback
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscan.operators.relational import materialize_small
from shelfscan.params import to_run_date, to_timestamp
from shelfscan.plans import config, reporting, restatement, status, upkeep
from shelfscan.schemas import ERROR_LOG, FIRST_SUBMISSION, TABLES
from shelfscan.sources.sinks import AppendableTable, ConcurrentCommit, FileMarks, HistoryStore
from shelfscan.sources.tables import Tables, table_path

REFRESH_PROCEDURE = "status_history_refresh"


class ScanWarehouse:
    """The stored tables of one deployment: inputs in ``inputs`` (read-only
    Parquet tables), targets and their run folders under ``work``."""

    def __init__(self, spark: SparkSession, inputs: str, work: str):
        self.spark = spark
        self.inputs = inputs
        self.work = work.rstrip("/")
        self.submitter_reporting = AppendableTable(
            spark, TABLES["submitter_reporting"], f"{self.work}/submitter_reporting",
            table_path(inputs, "submitter_reporting"))
        self.retail_reporting = AppendableTable(
            spark, TABLES["retail_reporting"], f"{self.work}/retail_reporting",
            table_path(inputs, "retail_reporting"), monthly=True)
        self.store_attribute = HistoryStore(
            spark, TABLES["store_attribute"], f"{self.work}/store_attribute",
            table_path(inputs, "store_attribute"))
        self.error_log = f"{self.work}/error_log"

    def tables(self) -> Tables:
        """Inputs with the targets as they stand now (committed runs only)."""
        return Tables(self.spark, self.inputs).with_tables(
            submitter_reporting=self.submitter_reporting.read(),
            retail_reporting=self.retail_reporting.read(),
            store_attribute=self.store_attribute.read())


def _delivery(wh: ScanWarehouse, target: AppendableTable,
              feeds: tuple[DataFrame, DataFrame] | None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Both feeds and the target rows that can hold their submissions.

    ``feeds`` are the lines of one delivery, which cover few weeks: only these weeks of the
    target are read. Without them the whole stored feeds are loaded."""
    if feeds is None:
        t = wh.tables()
        return t.scan_matched, t.scan_unmatched, target.read()
    weeks = feeds[0].select("week_end").unionByName(feeds[1].select("week_end")).select(F.to_date("week_end").alias("day"))
    days = [r["day"] for r in weeks.where("day is not null").distinct().collect()]
    return *feeds, target.read(days)


def run_submitter_load(wh: ScanWarehouse, run_time, user: str, run_id: str,
                       feeds: tuple[DataFrame, DataFrame] | None = None,
                       before_commit=None) -> dict:
    """Append one submitter load in one write; counts per feed."""
    matched, unmatched, loaded = _delivery(wh, wh.submitter_reporting, feeds)
    rows = reporting.submitter_reporting_load(matched, unmatched, loaded,
                                              to_timestamp(run_time), user, with_feed=True)
    return wh.submitter_reporting.append(rows, run_id, count_by="feed", before_commit=before_commit)


def run_retail_load(wh: ScanWarehouse, run_time, user: str, run_id: str,
                    feeds: tuple[DataFrame, DataFrame] | None = None,
                    before_commit=None) -> dict:
    """Append one retail load in one write. A restart with the same run id
    replaces whatever a stopped attempt wrote, and readers only see the run
    once it is committed."""
    t = wh.tables()
    matched, unmatched, loaded = _delivery(wh, wh.retail_reporting, feeds)
    cfg = materialize_small(config.placeholder_config(t.system_setting, t.company_object))
    rows = reporting.retail_reporting_load(matched, unmatched, t.sku_detail, cfg, loaded,
                                           to_timestamp(run_time), user)
    return wh.retail_reporting.append(rows, run_id, before_commit=before_commit)


def run_retail_restatement(wh: ScanWarehouse, run_time, user: str, run_id: str) -> dict:
    """Bring the whole retail target in line with today's feeds, products and settings, in
    one write; counts of the rows withdrawn and added. Later loads go on from the result."""
    t = wh.tables()
    cfg = materialize_small(config.placeholder_config(t.system_setting, t.company_object))
    expected = restatement.expected_rows(t.scan_matched, t.scan_unmatched, t.sku_detail, cfg)
    sent = restatement.submissions(t.scan_matched, t.scan_unmatched)
    return wh.retail_reporting.restate(
        lambda target: restatement.restated_retail(target, expected, sent, to_timestamp(run_time), user), run_id,
        count={change: F.col("change") == change for change in ("withdrawn", "added")})


def first_submission_store(wh: ScanWarehouse, scope: DataFrame) -> HistoryStore:
    """The stored first submissions for ``scope``. Another scope (a changed cutoff, say) has a table of its own."""
    key = hashlib.md5(repr(sorted(map(repr, scope.collect()))).encode()).hexdigest()[:12]
    return HistoryStore(wh.spark, FIRST_SUBMISSION, f"{wh.work}/first_submissions-{key}")


def run_first_submission_upkeep(wh: ScanWarehouse, scope: DataFrame, days_at_once: int = 100) -> DataFrame:
    """Bring the stored first submissions up to date with the retail rows loaded since, and return them.

    A delivery is what was loaded on one day. The latest day applied is looked at again, as more
    may have been loaded on it; apart from that only newer rows are read. Each step
    commits a version named after its last day, from which a stopped run goes on."""
    store = first_submission_store(wh, scope)
    rows = status.qualifying_submissions(scope, wh.retail_reporting.read()).withColumn("day", F.to_date("created_at"))
    applied = max((v[:10] for v in store.versions()), default=None)
    if applied:
        rows = rows.where(F.col("created_at") >= F.lit(applied).cast("timestamp_ntz"))
    days = sorted(r["day"] for r in rows.select("day").distinct().collect())
    for start in range(0, len(days), days_at_once):
        part = days[start:start + days_at_once]
        delivered = rows.where(F.col("created_at").between(F.lit(str(part[0])).cast("timestamp_ntz"),
                                                           F.lit(f"{part[-1]} 23:59:59.999999").cast("timestamp_ntz")))
        head = store.head()
        store.write(upkeep.with_deliveries(store.read(), delivered), f"{part[-1]}-{head:08d}", expected_head=head)
    return store.read()


def log_error(spark: SparkSession, path: str, interface: str, procedure: str, message: str,
              user: str, at) -> None:
    """Append one error-log row."""
    row = [(interface, procedure, message, None, None, None, user, to_timestamp(at),
            None, None, None)]
    spark.createDataFrame(row, ERROR_LOG).write.mode("append").parquet(path)


def run_status_refresh(wh: ScanWarehouse, run_date, user: str, run_id: str,
                       interface: str = "scan-status", now=None, retries: int = 5,
                       scope: DataFrame | None = None, first: DataFrame | None = None) -> dict:
    """Write the complete new history of one refresh as a new version. On
    failure one error-log row is written and the error is raised again.

    The commit is a compare-and-set on the history's version sequence: if
    another refresh committed in the meantime, this one recomputes on top of
    the newer history (up to ``retries`` times), so concurrent refreshes
    apply one after the other and none is lost. With ``first``, the stored first
    submissions, the retail rows are not read."""
    r = to_run_date(run_date)
    if wh.store_attribute.has(run_id):
        return wh.store_attribute.counts(run_id)
    try:
        for attempt in range(retries + 1):
            head = wh.store_attribute.head()
            t = wh.tables()
            if scope is None:
                scope = materialize_small(config.status_scope(t.system_setting, t.company_object))
            run = status.StatusRun(t, scope, r, user, run_id=run_id, first=first)
            try:
                return wh.store_attribute.write(run.new_history(), run_id, expected_head=head)
            except ConcurrentCommit:
                if attempt == retries:
                    raise
        raise RuntimeError("unreachable")
    except Exception as exc:
        message = f"{type(exc).__name__}: {exc}"
        log_error(wh.spark, wh.error_log, interface, REFRESH_PROCEDURE, message, user,
                  now or dt.datetime.now())
        traceback.clear_frames(exc.__traceback__)
        raise


def run_nightly_batch(wh: ScanWarehouse, run_time, user: str, batch_id: str | None = None) -> dict:
    """Submitter load, retail load, then status refresh at the run time's date
    on the grown retail table. Each finished step is recorded, so running the
    batch again after a failure repeats only the steps that did not finish."""
    t = to_timestamp(run_time)
    batch_id = batch_id or f"nightly-{t:%Y%m%dT%H%M%S}"
    steps = FileMarks(wh.spark, f"{wh.work}/_batches/{batch_id}")
    counts: dict[str, dict] = {}
    plan = [
        ("1-submitter_reporting", lambda: run_submitter_load(wh, t, user, batch_id)),
        ("2-retail_reporting", lambda: run_retail_load(wh, t, user, batch_id)),
        ("3-store_attribute", lambda: run_status_refresh(wh, t, user, batch_id)),
    ]
    for step, action in plan:
        if steps.exists(step):
            counts[step] = steps.read(step)
            continue
        counts[step] = action()
        steps.write(step, counts[step])
    return counts


def run_backfill(wh: ScanWarehouse, run_dates: Sequence, user: str,
                 prefix: str = "backfill") -> DataFrame:
    """Replay the status refresh over run dates in order, each reading the
    history the previous one wrote. Every intermediate history is kept, so a
    stopped backfill resumes at the next date. Returns the final history."""
    dates = sorted(to_run_date(d) for d in run_dates)
    t = wh.tables()
    # The configuration does not change during a backfill: resolve it once.
    scope = materialize_small(config.status_scope(t.system_setting, t.company_object))
    for r in dates:
        run_status_refresh(wh, r, user, f"{prefix}-{r:%Y%m%d}", scope=scope)
    return wh.store_attribute.read()


def monthly_run_dates(first: dt.date, last: dt.date) -> list[dt.datetime]:
    """The first day of each month from ``first`` to ``last``."""
    out, y, m = [], first.year, first.month
    while (y, m) <= (last.year, last.month):
        out.append(dt.datetime(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


