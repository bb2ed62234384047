"""Reports on the scan incentive over many dates at once.

An opt-in holds from when both the initiative's window and the enrolment are open
until one of them ends. These spans are worked out once and laid over a list of
dates, so a report over years reads every table as often as one for a day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscan.functions.columns import norm_code
from shelfscan.operators.relational import active_rows
from shelfscan.operators.temporal import on_dates
from shelfscan.params import to_run_date
from shelfscan.plans.calendar import periods_of_type
from shelfscan.plans.status import SCAN_INCENTIVE_TYPE, USER_OPTIN_SUBTYPE, type_ids


def optin_spans(initiative: DataFrame, types: DataFrame, enrolment: DataFrame) -> DataFrame:
    """(store_id, company_id, opted_from, opted_to): when a store is opted in to a company's scan
    incentive, ends included. Spans of one store and company may overlap or repeat."""
    it = type_ids(types, "INITIATIVE", SCAN_INCENTIVE_TYPE)
    ist = type_ids(types, "INITIATIVE_SUBTYPE", USER_OPTIN_SUBTYPE)
    ini = active_rows(initiative).dropna(subset=["end_sell_at", "end_at"])
    ini = (ini.join(it, ini["type_id"] == it["type_id"], "left_semi")
           .join(ist, ini["subtype_id"] == ist["type_id"], "left_semi")
           .select("initiative_id", "company_id", "end_sell_at", "end_at"))
    enr = active_rows(enrolment).where(norm_code("status") == "VALID").dropna(subset=["valid_from", "valid_to"])
    enr = enr.withColumnRenamed("brand_company_id", "company_id").select(
        "store_id", "initiative_id", "company_id", "valid_from", "valid_to")
    spans = enr.join(ini, ["initiative_id", "company_id"])
    return spans.select("store_id", "company_id", F.greatest("end_sell_at", "valid_from").alias("opted_from"),
                        F.least("end_at", "valid_to").alias("opted_to"))


def optins_on(dates: Sequence[dt.datetime], scope: DataFrame, initiative: DataFrame, types: DataFrame,
              enrolment: DataFrame) -> DataFrame:
    """(store_id, category_id, on_date): the pairs that ``optin_stores`` gives for each of ``dates``, each once."""
    days = on_dates(optin_spans(initiative, types, enrolment), dates, "opted_from", "opted_to", "on_date")
    days = days.select("store_id", "company_id", "on_date").distinct()
    categories = scope.select("category_id", "company_id").distinct()
    return days.join(categories, "company_id").select("store_id", "category_id", "on_date").distinct()


def cycle_starts(calendar: DataFrame, types: DataFrame) -> list[dt.datetime]:
    """The first days of all sales-cycle months, at 00:00."""
    rows = periods_of_type(calendar, types, "MM").select("start_at").distinct().collect()
    return sorted({to_run_date(r["start_at"]) for r in rows})


def category_optin_coverage(dates: Sequence[dt.datetime], scope: DataFrame, first: DataFrame, initiative: DataFrame,
                            types: DataFrame, enrolment: DataFrame) -> DataFrame:
    """Per run date and category in scope: stores opted in, stores with a qualifying submission, stores
    with both, and those of them that had submitted by the run date. All counts may be 0.

    ``first`` is ``status.first_submissions``; it is read twice, so hand over a stored copy."""
    began = first.where(F.col("store_id").isNotNull()).groupBy("store_id", "category_id").agg(
        F.min("first_submitted_at").alias("began"))
    submitting = began.groupBy("category_id").agg(F.count(F.lit(1)).alias("submitting_stores"))
    opted = optins_on(dates, scope, initiative, types, enrolment).where(F.col("store_id").isNotNull())
    counts = opted.join(began, ["store_id", "category_id"], "left").groupBy("on_date", "category_id").agg(
        F.count(F.lit(1)).alias("opted_in_stores"), F.count("began").alias("both_stores"),
        F.count(F.when(F.col("began") <= F.col("on_date"), F.lit(1))).alias("both_by_run_date"))
    spark = scope.sparkSession
    grid = scope.select("category_id").distinct().join(F.broadcast(spark.createDataFrame(
        [(d,) for d in dates], "on_date timestamp_ntz")), how="cross")
    table = grid.join(counts, ["on_date", "category_id"], "left").join(submitting, "category_id", "left")
    return table.select(F.to_date("on_date").alias("run_date"), "category_id", *[
        F.coalesce(c, F.lit(0)).cast("long").alias(c)
        for c in ("opted_in_stores", "submitting_stores", "both_stores", "both_by_run_date")])


def period_weeks(calendar: DataFrame, types: DataFrame, run_date) -> list[tuple[dt.datetime, str]]:
    """(Saturday, period_id) for each Saturday up to ``run_date`` in each sales-cycle month."""
    last = to_run_date(run_date)
    found = []
    for p in periods_of_type(calendar, types, "MM").select("period_id", "start_at", "end_at").distinct().collect():
        day = to_run_date(p["start_at"])
        day += dt.timedelta((5 - day.weekday()) % 7)
        while day <= min(last, to_run_date(p["end_at"])):
            found.append((day, p["period_id"]))
            day += dt.timedelta(7)
    return found


def optin_cycle_compliance(run_date, scope: DataFrame, initiative: DataFrame, types: DataFrame, enrolment: DataFrame,
                           calendar: DataFrame, retail: DataFrame) -> DataFrame:
    """Per store, category and sales cycle: the weeks an opted-in store owed, those it reported, and those
    with both own and other brands. A week is due if the store is opted in on its Saturday;
    who reported it, and how often, makes no difference."""
    weeks = period_weeks(calendar, types, run_date)
    due = optins_on(sorted({w for w, _ in weeks}), scope, initiative, types, enrolment)
    reported = active_rows(retail).groupBy("store_id", "category_id", F.to_date("week_end").alias("week")).agg(
        F.bool_or("own_reported").alias("own"), F.bool_or("other_reported").alias("other"))
    due = due.withColumn("week", F.to_date("on_date")).join(reported, ["store_id", "category_id", "week"], "left")
    placed = due.join(F.broadcast(retail.sparkSession.createDataFrame(weeks, "on_date timestamp_ntz, period_id string")),
                      "on_date")
    counts = placed.groupBy("store_id", "category_id", "period_id").agg(
        F.count(F.lit(1)).alias("due_weeks"), F.count("own").alias("reported_weeks"),
        F.count_if(F.col("own") & F.col("other")).alias("complete_weeks"))
    periods = calendar.select("period_id", F.col("code").alias("period_code"), F.col("start_at").alias("period_start"))
    return counts.join(periods, "period_id").select("store_id", "category_id", "period_id", "period_code", "period_start",
                                                    "due_weeks", "reported_weeks", "complete_weeks")
