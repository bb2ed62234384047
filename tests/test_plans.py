"""Plan shape of the loads: no Python function per row on the fact tables,
no nested-loop joins, filters and projections pushed into the scans."""

import pytest

from conftest import data_dir
from shelfscan import jobs
from shelfscan.plans import config, reporting, status
from shelfscan.sources.tables import Tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def submitter_rows(t):
    return reporting.submitter_reporting_load(t.scan_matched, t.scan_unmatched, t.submitter_reporting,
                                              jobs.RUN_TIME, "u")


def retail_rows(t):
    cfg = jobs.materialize_small(config.placeholder_config(t.system_setting, t.company_object))
    return reporting.retail_reporting_load(t.scan_matched, t.scan_unmatched, t.sku_detail, cfg,
                                           t.retail_reporting, jobs.RUN_TIME, "u")


def status_run(t):
    scope = jobs.materialize_small(config.status_scope(t.system_setting, t.company_object))
    return status.StatusRun(t, scope, jobs.RUN_DATE, "u", "run")


@pytest.mark.parametrize("build", [submitter_rows, retail_rows, lambda t: status_run(t).effective(),
                                   lambda t: status_run(t).new_history()])
def test_no_row_python_udf_and_no_nested_loop(spark, build):
    plan = plan_text(build(Tables(spark, data_dir("sf0.001"))))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_retail_load_reads_each_feed_once_with_pushed_filters(spark):
    plan = plan_text(retail_rows(Tables(spark, data_dir("sf0.001"))))
    assert plan.count("scan_matched.parquet") == 1
    assert plan.count("scan_unmatched.parquet") == 1
    assert "PushedFilters: [IsNotNull(active), EqualTo(active,true)" in plan


def test_refresh_reads_history_and_loaded_rows_once_per_step(spark):
    run = status_run(Tables(spark, data_dir("sf0.001")))
    changes, history = plan_text(run.effective()), plan_text(run.new_history())
    assert changes.count("store_attribute.parquet") == changes.count("retail_reporting.parquet") == 1
    assert history.count("store_attribute.parquet") == 1
    assert "retail_reporting.parquet" not in history


def test_shuffled_product_join_gives_the_same_groups(spark):
    t = Tables(spark, data_dir("sf0.001"))
    lines = reporting.reporting_lines(t.scan_matched, t.scan_unmatched)
    cfg = jobs.materialize_small(config.placeholder_config(t.system_setting, t.company_object))
    small = reporting.report_groups(lines, t.sku_detail, cfg)
    large = reporting.report_groups(lines, t.sku_detail, cfg, broadcast_bytes=0)
    assert "SortMergeJoin" in plan_text(large)
    assert small.exceptAll(large).isEmpty() and large.exceptAll(small).isEmpty()
