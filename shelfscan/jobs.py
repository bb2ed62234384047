"""Runnable reports: each function takes a SparkSession and the folder that
holds the input tables (``{folder}/{table}.parquet``) and returns the
report's DataFrame, using the default run parameters below. Jobs that write do
so in a new folder of the shared work folder and return what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shelfscan.operators.relational import materialize_small
from shelfscan.plans import activity, calendar, checks, config, deliveries, feeds, optin, reporting, status
from shelfscan.plans.batch import (ScanWarehouse, monthly_run_dates, run_backfill, run_first_submission_upkeep,
                                   run_nightly_batch, run_retail_load, run_retail_restatement, run_status_refresh,
                                   run_submitter_load)
from shelfscan.session import fresh_dir, materialise
from shelfscan.sources.tables import Tables

# Default run parameters of the reports.
RUN_TIME = dt.datetime(2026, 1, 5, 2, 0, 0)          # load run time T
RERUN_TIME = dt.datetime(2026, 1, 6, 2, 0, 0)        # time of a second load run
RUN_DATE = dt.datetime(2025, 9, 15)                  # status refresh run date R
AS_OF = dt.datetime(2025, 9, 15)                     # instant of the as-of reports
RUN_USER = "shelfscan"                               # user stamped on written rows
INTERFACE = "scan-config"                            # error-log interface name
PROCEDURE = "config_conversion_errors"               # error-log procedure name
LATE_DAYS = 14                                       # late-submission threshold
STATUS_RUN_ID = "status-refresh"                     # id seed of new history rows


def _t(spark: SparkSession, base: str) -> Tables:
    return Tables(spark, base)


def _config(t: Tables) -> DataFrame:
    # One setting document: parsed once, then a small local table.
    return materialize_small(config.placeholder_config(t.system_setting, t.company_object))


def _scope(t: Tables) -> DataFrame:
    return materialize_small(config.status_scope(t.system_setting, t.company_object))


def _lines(t: Tables) -> DataFrame:
    return reporting.reporting_lines(t.scan_matched, t.scan_unmatched)


def _stored(rows: DataFrame, table: str) -> DataFrame:
    """``rows``, written to the Parquet table ``table`` in a new folder of the
    shared work folder, and read back from there."""
    path = f"{fresh_dir(rows.sparkSession, 'report')}/{table}"
    rows.write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


# --- configuration ----------------------------------------------------------

def setting_lookup(spark, base):
    return config.setting_lookup(_t(spark, base).system_setting)


def config_xml_shred(spark, base):
    return config.config_xml_shred(_t(spark, base).system_setting)


def placeholder_config(spark, base):
    return _config(_t(spark, base)).drop("node_index")


def status_scope(spark, base):
    return _scope(_t(spark, base))


def category_parent_lookup(spark, base):
    return config.category_parent_lookup(_t(spark, base).company_object)


def config_conversion_errors(spark, base):
    rows = config.config_conversion_errors(_t(spark, base).system_setting, INTERFACE, PROCEDURE,
                                           RUN_USER, RUN_TIME)
    return _stored(rows, "error_log")


def config_placeholder_conflicts(spark, base):
    t = _t(spark, base)
    return config.config_placeholder_conflicts(_config(t), t.sku_detail)


# --- submitter load ---------------------------------------------------------

def feed_submissions_distinct(spark, base):
    t = _t(spark, base)
    return reporting.feed_submissions_distinct(t.scan_matched, t.scan_unmatched)


def submitter_reporting_load(spark, base):
    """One submitter load, appended in one write; the rows it added."""
    wh = _warehouse(spark, base, "submitter-load")
    run_submitter_load(wh, RUN_TIME, RUN_USER, "submitter-load")
    return wh.submitter_reporting.appended()


def submitter_load_rerun(spark, base):
    t = _t(spark, base)
    first = reporting.submitter_reporting_load(t.scan_matched, t.scan_unmatched,
                                               t.submitter_reporting, RUN_TIME, RUN_USER)
    grown = t.submitter_reporting.unionByName(first)
    return reporting.submitter_reporting_load(t.scan_matched, t.scan_unmatched, grown,
                                              RERUN_TIME, RUN_USER)


# --- retail load ------------------------------------------------------------

def scan_reporting_union(spark, base):
    t = _t(spark, base)
    return reporting.scan_reporting_union(t.scan_matched, t.scan_unmatched)


def material_dimension(spark, base):
    return reporting.material_dimension(_t(spark, base).sku_detail)


def matched_flags(spark, base):
    t = _t(spark, base)
    return reporting.matched_flags(_lines(t), t.sku_detail, _config(t))


def placeholder_line_match(spark, base):
    t = _t(spark, base)
    m = reporting.placeholder_line_match(_lines(t), _config(t))
    return m.select(*reporting.LINE_COLUMNS, "code", "category_id", "matched_own", "matched_other")


def placeholder_rows(spark, base):
    t = _t(spark, base)
    return reporting.placeholder_rows(_lines(t), t.sku_detail, _config(t))


def placeholder_flag_upgrade(spark, base):
    t = _t(spark, base)
    return reporting.placeholder_flag_upgrade(_lines(t), t.sku_detail, _config(t))


def retail_reporting_load(spark, base):
    """One retail load, appended in one write; the rows it added."""
    wh = _warehouse(spark, base, "retail-load")
    run_retail_load(wh, RUN_TIME, RUN_USER, "retail-load")
    return wh.retail_reporting.appended()


def retail_reporting_restatement(spark, base):
    """The whole retail target after one restatement."""
    wh = _warehouse(spark, base, "retail-restatement")
    run_retail_restatement(wh, RUN_TIME, RUN_USER, "restatement")
    return wh.retail_reporting.read()


def retail_load_rerun(spark, base):
    t = _t(spark, base)
    cfg = _config(t)
    first = reporting.retail_reporting_load(t.scan_matched, t.scan_unmatched, t.sku_detail,
                                            cfg, t.retail_reporting, RUN_TIME, RUN_USER)
    grown = t.retail_reporting.unionByName(first)
    return reporting.retail_reporting_load(t.scan_matched, t.scan_unmatched, t.sku_detail,
                                           cfg, grown, RERUN_TIME, RUN_USER)


def load_counts_by_feed(spark, base):
    t = _t(spark, base)
    sub = reporting.submitter_reporting_load(t.scan_matched, t.scan_unmatched,
                                             t.submitter_reporting, RUN_TIME, RUN_USER,
                                             with_feed=True)
    ret = retail_reporting_load(spark, base)
    return feeds.load_counts(sub, "submitter_reporting", by="feed").unionByName(
        feeds.load_counts(ret, "retail_reporting"))


def unloaded_submissions(spark, base):
    t = _t(spark, base)
    return feeds.unloaded_submissions(t.scan_matched, t.scan_unmatched, t.retail_reporting)


def late_lines_after_load(spark, base):
    t = _t(spark, base)
    return feeds.late_lines_after_load(t.scan_matched, t.scan_unmatched, t.retail_reporting)


def scan_line_quarantine(spark, base):
    t = _t(spark, base)
    rows = feeds.scan_line_quarantine(t.scan_matched, t.scan_unmatched, t.sku_detail, _config(t))
    return _stored(rows, "quarantined_lines")


def unknown_materials(spark, base):
    t = _t(spark, base)
    return feeds.unknown_materials(t.scan_matched, t.scan_unmatched, t.sku_detail, _config(t))


# --- calendar and status ----------------------------------------------------

def sales_cycle(spark, base):
    t = _t(spark, base)
    return calendar.sales_cycle(t.fiscal_calendar, t.type_code, RUN_DATE)


def adjacent_periods(spark, base):
    t = _t(spark, base)
    return calendar.adjacent_periods(t.fiscal_calendar, t.type_code)


def submission_period(spark, base):
    t = _t(spark, base)
    return calendar.submission_period(t.scan_matched, t.scan_unmatched, t.fiscal_calendar,
                                      t.type_code)


def _status_run(spark, base, run_id: str = STATUS_RUN_ID) -> status.StatusRun:
    t = _t(spark, base)
    return status.StatusRun(t, _scope(t), RUN_DATE, RUN_USER, run_id=run_id)


def first_submissions(spark, base):
    t = _t(spark, base)
    return status.first_submissions(_scope(t), t.retail_reporting)


def optin_stores(spark, base):
    t = _t(spark, base)
    return status.optin_stores(_scope(t), t.initiative, t.type_code, t.store_enrolment, RUN_DATE)


def scan_status(spark, base):
    return _status_run(spark, base).status()


def status_changes(spark, base):
    return _status_run(spark, base).changes()


def status_effective_date(spark, base):
    return _status_run(spark, base).effective()


def status_versions_closed(spark, base):
    return _status_run(spark, base).closed()


def status_versions_opened(spark, base):
    return _status_run(spark, base).opened()


def status_history_refresh(spark, base):
    """One refresh, its complete new history written in one write; that history."""
    wh = _warehouse(spark, base, "status-refresh")
    run_status_refresh(wh, RUN_DATE, RUN_USER, STATUS_RUN_ID)
    return wh.store_attribute.read()


def status_refresh_rerun(spark, base):
    t = _t(spark, base)
    scope = _scope(t)
    first = status.StatusRun(t, scope, RUN_DATE, RUN_USER, run_id=STATUS_RUN_ID + "-1")
    second = status.StatusRun(t, scope, RUN_DATE, RUN_USER, run_id=STATUS_RUN_ID + "-2",
                              history=first.new_history())
    return second.opened()


def store_status_as_of(spark, base):
    t = _t(spark, base)
    return status.store_status_as_of(t.store_attribute, t.type_code, AS_OF)


def enrolments_valid_at(spark, base):
    t = _t(spark, base)
    return status.enrolments_valid_at(t.store_enrolment, t.initiative, t.type_code, AS_OF)


def category_status_summary(spark, base):
    t = _t(spark, base)
    return status.category_status_summary(t.store_attribute, t.type_code, t.company_object, AS_OF)


def onboarding_by_cycle(spark, base):
    t = _t(spark, base)
    first = status.first_submissions(_scope(t), t.retail_reporting)
    return status.onboarding_by_cycle(first, t.fiscal_calendar, t.type_code)


def optin_without_submissions(spark, base):
    return status.optin_without_submissions(optin_stores(spark, base), first_submissions(spark, base),
                                            _t(spark, base).retail_reporting)


def status_history_consolidation(spark, base):
    """The status history as one timeline per store and category, written to its own table."""
    t = _t(spark, base)
    return _stored(status.consolidated_status(t.store_attribute, t.type_code), "status_timeline")


def category_optin_coverage(spark, base):
    """Incentive uptake on the first day of every sales-cycle month."""
    t = _t(spark, base)
    scope = _scope(t)
    first = materialise(status.first_submissions(scope, t.retail_reporting))
    return optin.category_optin_coverage(optin.cycle_starts(t.fiscal_calendar, t.type_code), scope, first,
                                         t.initiative, t.type_code, t.store_enrolment)


def optin_cycle_compliance(spark, base):
    t = _t(spark, base)
    return optin.optin_cycle_compliance(RUN_DATE, _scope(t), t.initiative, t.type_code, t.store_enrolment,
                                        t.fiscal_calendar, t.retail_reporting)


def stale_statuses(spark, base):
    t, run = _t(spark, base), _status_run(spark, base)
    return status.stale_statuses(status.store_status_as_of(t.store_attribute, t.type_code, RUN_DATE), run.status(),
                                 run.scope, run.first())


# --- checks and activity ----------------------------------------------------

def retail_reporting_duplicates(spark, base):
    return checks.retail_reporting_duplicates(_t(spark, base).retail_reporting)


def submitter_reporting_repeats(spark, base):
    return checks.submitter_reporting_repeats(_t(spark, base).submitter_reporting)


def duplicate_scan_lines(spark, base):
    t = _t(spark, base)
    return checks.duplicate_scan_lines(t.scan_matched, t.scan_unmatched)


def status_history_integrity(spark, base):
    t = _t(spark, base)
    return _stored(checks.status_history_integrity(t.store_attribute, t.type_code), "history_faults")


def status_history_overlaps(spark, base):
    return checks.status_history_overlaps(_t(spark, base).store_attribute)


def enrolment_duplicates(spark, base):
    return checks.enrolment_duplicates(_t(spark, base).store_enrolment)


def submitter_weekly_summary(spark, base):
    t = _t(spark, base)
    return activity.submitter_weekly_summary(t.scan_matched, t.scan_unmatched)


def store_first_last_submission(spark, base):
    t = _t(spark, base)
    return activity.store_first_last_submission(t.scan_matched, t.scan_unmatched)


def store_reporting_gaps(spark, base):
    t = _t(spark, base)
    return activity.store_reporting_gaps(t.scan_matched, t.scan_unmatched)


def late_submissions(spark, base):
    t = _t(spark, base)
    return activity.late_submissions(t.scan_matched, t.scan_unmatched, LATE_DAYS)


def resubmitted_weeks(spark, base):
    t = _t(spark, base)
    return activity.resubmitted_weeks(t.scan_matched, t.scan_unmatched)


def multi_submitter_stores(spark, base):
    t = _t(spark, base)
    return activity.multi_submitter_stores(t.scan_matched, t.scan_unmatched)


def category_weekly_coverage(spark, base):
    return activity.category_weekly_coverage(_t(spark, base).retail_reporting)


def status_transition_counts(spark, base):
    t = _t(spark, base)
    return activity.status_transition_counts(t.store_attribute, t.type_code)


def approx_distinct_stores(spark, base):
    t = _t(spark, base)
    return activity.approx_distinct_stores(t.scan_matched, t.scan_unmatched)


def approx_category_reach(spark, base):
    return activity.approx_category_reach(_t(spark, base).retail_reporting)


def submission_lag_quantiles(spark, base):
    t = _t(spark, base)
    return activity.submission_lag_quantiles(t.scan_matched, t.scan_unmatched)


def heavy_materials(spark, base):
    t = _t(spark, base)
    return activity.heavy_materials(t.scan_matched, t.scan_unmatched)


def store_status_timeline(spark, base):
    t = _t(spark, base)
    return status.store_status_timeline(t.store_attribute, t.type_code, t.fiscal_calendar)


def submitter_feed_latency(spark, base):
    t = _t(spark, base)
    return activity.submitter_feed_latency(t.scan_matched, t.scan_unmatched, t.fiscal_calendar,
                                           t.type_code, LATE_DAYS)


def placeholder_share_by_submitter(spark, base):
    t = _t(spark, base)
    return activity.placeholder_share_by_submitter(t.scan_matched, t.scan_unmatched, _config(t))


def current_scan_lines(spark, base):
    """The sales lines that count after all resubmissions, written to their own table."""
    t = _t(spark, base)
    return _stored(deliveries.current_scan_lines(t.scan_matched, t.scan_unmatched, t.sku_detail, _config(t)),
                   "current_scan_lines")


def resubmission_changes(spark, base):
    t = _t(spark, base)
    return deliveries.resubmission_changes(t.scan_matched, t.scan_unmatched)


def incomplete_deliveries(spark, base):
    t = _t(spark, base)
    return deliveries.incomplete_deliveries(t.scan_matched, t.scan_unmatched)


def own_brand_losses(spark, base):
    return deliveries.own_brand_losses(_t(spark, base).retail_reporting)


def nightly_scan_batch(spark, base):
    """Submitter load, retail load and status refresh, each written; the new status history."""
    wh = _warehouse(spark, base, "nightly")
    run_nightly_batch(wh, RUN_TIME, RUN_USER, STATUS_RUN_ID)
    return wh.store_attribute.read()


# --- runs that write: restarts, streams, backfill, concurrent refreshes ------

BACKFILL_FIRST = dt.date(2024, 1, 1)                 # first run date of the backfill
BACKFILL_LAST = dt.date(2025, 12, 1)                 # last run date of the backfill
BACKLOG_DAYS = 250                                   # submission days a stream loads at once when it starts on old feeds
SECOND_RUN_DATE = dt.datetime(2025, 10, 1)           # run date of a concurrent refresh


class _Stop(RuntimeError):
    """Raised to stop a run part way through, after its rows were written."""


def _stop_once():
    state = {"stopped": False}

    def hook(run_id: str) -> None:
        if not state["stopped"]:
            state["stopped"] = True
            raise _Stop(f"stopped {run_id} before its commit")
    return hook


def _warehouse(spark, base, purpose: str) -> ScanWarehouse:
    return ScanWarehouse(spark, base, fresh_dir(spark, purpose))


def retail_load_restart(spark, base):
    """A retail load stopped after writing its rows but before committing,
    then started again with the same run id: the rows one run adds."""
    wh = _warehouse(spark, base, "retail-restart")
    try:
        run_retail_load(wh, RUN_TIME, RUN_USER, "retail-load", before_commit=_stop_once())
    except _Stop:
        pass
    run_retail_load(wh, RUN_TIME, RUN_USER, "retail-load")
    return wh.retail_reporting.appended()


def _stream_source(spark, base, name: str) -> tuple[str, str | None]:
    """(folder, file filter) to stream a table from, be it one file or a folder of part files."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{base}/{name}.parquet")
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return (path.toString(), None) if files.getFileStatus(path).isDirectory() else (base, path.getName())


def _stream_load(spark, base, target: str, stop: bool):
    from shelfscan.streaming.scan_stream import run_load_stream

    wh = _warehouse(spark, base, f"stream-{target}")
    (matched, glob), (unmatched, other) = [_stream_source(spark, base, name) for name in reporting.FEEDS]

    def run(before_commit=None):
        return run_load_stream(spark, wh, matched, unmatched, target, RUN_USER, f"{wh.work}/_stream_checkpoint", glob, other,
                               days_at_once=BACKLOG_DAYS, before_commit=before_commit)

    if stop:
        try:
            return run(_stop_once())
        except _Stop:
            pass  # go on from the saved progress
    return run()


def scan_stream_submitter_load(spark, base):
    return _stream_load(spark, base, "submitter_reporting", stop=False)


def scan_stream_retail_load(spark, base):
    return _stream_load(spark, base, "retail_reporting", stop=False)


def scan_stream_restart(spark, base):
    return _stream_load(spark, base, "retail_reporting", stop=True)


def first_submission_upkeep(spark, base):
    """The first submissions, stored and updated delivery by delivery over all days on which retail rows were loaded."""
    wh = _warehouse(spark, base, "first-submissions")
    return run_first_submission_upkeep(wh, _scope(_t(spark, base)))


def status_refresh_backfill(spark, base):
    wh = _warehouse(spark, base, "backfill")
    return run_backfill(wh, monthly_run_dates(BACKFILL_FIRST, BACKFILL_LAST), RUN_USER)


def scan_stream_status_refresh(spark, base):
    from shelfscan.streaming.scan_stream import start_refresh_stream

    wh = _warehouse(spark, base, "refresh-stream")
    folder, glob = _stream_source(spark, base, "retail_reporting")
    q = start_refresh_stream(wh, folder, RUN_DATE, RUN_USER, wh.work + "/_stream_checkpoint", glob=glob)
    q.awaitTermination()
    return wh.store_attribute.read()


def status_refresh_concurrent_runs(spark, base):
    """Two refreshes for different run dates started together on one
    history; the compare-and-set commit applies them one after the other."""
    from concurrent.futures import ThreadPoolExecutor

    wh = _warehouse(spark, base, "concurrent")
    with ThreadPoolExecutor(max_workers=2) as pool:
        runs = [pool.submit(run_status_refresh, wh, d, RUN_USER, f"refresh-{d:%Y%m%d}")
                for d in (RUN_DATE, SECOND_RUN_DATE)]
        for r in runs:
            r.result()
    return wh.store_attribute.read()


__all__ = [name for name, value in dict(globals()).items()
           if callable(value) and not name.startswith("_") and not isinstance(value, type)
           and getattr(value, "__module__", "") == __name__]
