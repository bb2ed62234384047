"""Incentive reports over many dates against one run of the daily reports per date."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from conftest import data_dir
from shelfscan import jobs
from shelfscan.plans import optin, status
from shelfscan.sources.tables import Tables


def test_opt_ins_of_many_dates_equal_one_run_a_date(spark):
    t = Tables(spark, data_dir("odd"))
    scope = jobs._scope(t)
    weeks = sorted({w for w, _ in optin.period_weeks(t.fiscal_calendar, t.type_code, jobs.RUN_DATE)})
    assert all(w.weekday() == 5 for w in weeks) and weeks[-1] == dt.datetime(2025, 9, 13)
    found = optin.optins_on(weeks, scope, t.initiative, t.type_code, t.store_enrolment).collect()
    by_date = Counter(r.on_date for r in found)
    assert len(found) == len(set(found)) and len(by_date) > 50
    for day in weeks[::12]:
        one = status.optin_stores(scope, t.initiative, t.type_code, t.store_enrolment, day).collect()
        assert {tuple(r) for r in one} == {(r.store_id, r.category_id) for r in found if r.on_date == day}


def test_coverage_reads_the_enrolments_once(spark):
    table = jobs.category_optin_coverage(spark, data_dir("sf0.001"))
    plan = table._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("enrolment_id") <= 1 and plan.count("valid_from") > 0
    sums = table.where("both_by_run_date > both_stores or both_stores > opted_in_stores")
    assert sums.isEmpty() and table.agg(F.sum("both_stores")).first()[0] > 0


def test_stores_opted_in_without_submissions_are_the_difference(spark):
    base = data_dir("odd")
    day = F.lit("2025-09-01").cast("date")
    rows = jobs.category_optin_coverage(spark, base).where(F.col("run_date") == day).collect()
    t = Tables(spark, base)
    opted = status.optin_stores(jobs._scope(t), t.initiative, t.type_code, t.store_enrolment, "2025-09-01")
    missing = status.optin_without_submissions(opted, jobs.first_submissions(spark, base), t.retail_reporting)
    counts = {r["category_id"]: r["count"] for r in missing.groupBy("category_id").count().collect()}
    assert {r.category_id: r.opted_in_stores - r.both_stores for r in rows if r.opted_in_stores > r.both_stores} == counts
