"""Writes: run-atomic appends, restarts, the resumable nightly batch, the
error log, backfill resume, concurrent refreshes and the streaming loads."""

import datetime as dt
import re
import tempfile
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from compare import normalise
from conftest import data_dir
from shelfscan import jobs
from shelfscan.plans import batch, reporting, status
from shelfscan.plans.batch import ScanWarehouse

RUN = dt.datetime(2026, 1, 5, 2, 0, 0)
NO_AUDIT_TIME = ["created_at", "updated_at"]
USER = jobs.RUN_USER


def warehouse(spark, folder="sf0.001"):
    return ScanWarehouse(spark, data_dir(folder), tempfile.mkdtemp(prefix="wh-", dir="/tmp"))


def rows(df, drop=()):
    return normalise(tuple(r) for r in df.drop(*drop).collect())


def test_append_round_trip_and_rerun_of_committed_run(spark):
    wh = warehouse(spark)
    first = batch.run_retail_load(wh, RUN, USER, "run-1")
    again = batch.run_retail_load(wh, RUN, USER, "run-1")
    assert first == again
    want = rows(jobs.retail_reporting_load(spark, data_dir("sf0.001")), NO_AUDIT_TIME)
    assert rows(wh.retail_reporting.appended(), NO_AUDIT_TIME) == want
    assert wh.retail_reporting.read().count() == wh.retail_reporting.appended().count() + \
        spark.read.parquet(data_dir("sf0.001") + "/retail_reporting.parquet").count()


def test_stopped_retail_load_is_invisible_and_restart_adds_rows_once(spark):
    wh = warehouse(spark)

    def stop(run_id):
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        batch.run_retail_load(wh, RUN, USER, "run-1", before_commit=stop)
    assert wh.retail_reporting.appended().count() == 0
    batch.run_retail_load(wh, RUN, USER, "run-1")
    want = rows(jobs.retail_reporting_load(spark, data_dir("sf0.001")), NO_AUDIT_TIME)
    assert rows(wh.retail_reporting.appended(), NO_AUDIT_TIME) == want


def test_nightly_batch_resumes_after_a_failed_step_and_logs_it(spark, monkeypatch):
    wh = warehouse(spark)
    real = status.StatusRun.new_history

    def broken(self):
        raise ValueError("history unavailable")

    monkeypatch.setattr(status.StatusRun, "new_history", broken)
    with pytest.raises(ValueError):
        batch.run_nightly_batch(wh, RUN, USER, batch_id="b1")
    log = spark.read.parquet(wh.error_log).collect()
    assert len(log) == 1 and "history unavailable" in log[0]["message"]
    assert log[0]["procedure"] == "status_history_refresh" and log[0]["created_by"] == USER
    loaded = wh.retail_reporting.appended().count()
    monkeypatch.setattr(status.StatusRun, "new_history", real)
    counts = batch.run_nightly_batch(wh, RUN, USER, batch_id="b1")
    assert wh.retail_reporting.appended().count() == loaded
    assert counts["2-retail_reporting"]["rows"] == loaded
    want = rows(jobs.nightly_scan_batch(spark, data_dir("sf0.001")), ["row_id"])
    assert rows(wh.store_attribute.read(), ["row_id"]) == want


def test_backfill_resumes_without_repeating_dates(spark):
    wh = warehouse(spark)
    dates = [dt.datetime(2025, 7, 1), dt.datetime(2025, 8, 1), dt.datetime(2025, 9, 1)]
    batch.run_backfill(wh, dates[:2], USER)
    assert len(wh.store_attribute.versions()) == 2
    final = batch.run_backfill(wh, dates, USER)
    assert len(wh.store_attribute.versions()) == 3
    base = spark.read.parquet(data_dir("sf0.001") + "/store_attribute.parquet").count()
    assert final.count() >= base
    assert final.select("row_id").distinct().count() == final.count()


def test_concurrent_refreshes_both_apply(spark):
    dates = {f"refresh-{d:%Y%m%d}": d for d in (jobs.RUN_DATE, jobs.SECOND_RUN_DATE)}
    wh = warehouse(spark)
    with ThreadPoolExecutor(2) as pool:
        list(pool.map(lambda run: batch.run_status_refresh(wh, dates[run], USER, run), dates))
    order = wh.store_attribute.versions()
    assert sorted(order) == sorted(dates)
    one_by_one = warehouse(spark)
    for run in order:
        batch.run_status_refresh(one_by_one, dates[run], USER, run)
    assert rows(wh.store_attribute.read()) == rows(one_by_one.store_attribute.read())


@pytest.mark.parametrize("stream,batch_job", [
    ("scan_stream_submitter_load", "submitter_reporting_load"),
    ("scan_stream_retail_load", "retail_reporting_load"),
    ("scan_stream_restart", "retail_reporting_load"),
])
def test_stream_equals_batch_load(spark, stream, batch_job):
    base = data_dir("sf0.001")
    got = rows(getattr(jobs, stream)(spark, base), NO_AUDIT_TIME)
    want = rows(getattr(jobs, batch_job)(spark, base), NO_AUDIT_TIME)
    assert got == want


def test_history_refresh_keeps_every_old_row(spark):
    base = data_dir("sf0.001")
    old = spark.read.parquet(base + "/store_attribute.parquet")
    new = jobs.status_history_refresh(spark, base)
    changes = jobs.status_changes(spark, base).count()
    assert new.count() == old.count() + changes
    assert new.join(old.select("row_id"), "row_id", "left_semi").count() == old.count()
    assert new.where(F.col("valid_to").isNull()).count() == 0


def test_backfill_equals_chained_refreshes(spark):
    from shelfscan.plans import config
    from shelfscan.sources.tables import Tables

    base = data_dir("sf0.001")
    wh = warehouse(spark)
    dates = [dt.datetime(2025, 5, 1), dt.datetime(2025, 6, 1)]
    final = batch.run_backfill(wh, dates, USER, prefix="bf")
    t = Tables(spark, base)
    scope = config.status_scope(t.system_setting, t.company_object)
    history = t.store_attribute
    for d in dates:
        history = status.StatusRun(t, scope, d, USER, run_id=f"bf-{d:%Y%m%d}",
                                   history=history).new_history()
    assert rows(final) == rows(history)


def test_a_delivery_reads_only_its_weeks_of_the_target(spark):
    wh = warehouse(spark)
    batch.run_retail_load(wh, RUN, USER, "all")
    t = wh.tables()
    late = F.col("week_end") >= dt.datetime(2025, 12, 1)
    keyless = F.col("week_end").isNull() | F.col("store_id").isNull()
    feeds = (t.scan_matched.where(late | keyless), t.scan_unmatched.where(late | keyless))
    _, _, loaded = batch._delivery(wh, wh.retail_reporting, tuple(f.where(late) for f in feeds))
    plan = loaded._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*month", plan), plan
    assert "PushedFilters: [IsNotNull(week_end), GreaterThanOrEqual(week_end" in plan
    assert loaded.count() == wh.retail_reporting.read().where(late).count() > 0
    # Rows with a NULL key part are added again by every load, as if the whole target had been read.
    counts = batch.run_retail_load(wh, RUN, USER, "again", feeds=feeds)
    whole = warehouse(spark)
    batch.run_retail_load(whole, RUN, USER, "all")
    cfg = jobs._config(t)
    want = reporting.retail_reporting_load(*feeds, t.sku_detail, cfg, whole.retail_reporting.read(), RUN, USER)
    assert counts["rows"] == want.count() > 0
