"""Submission activity reports over the scan feeds and the loaded tables,
including approximate counts with stated error bounds for very large inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscan.operators.relational import active_rows
from shelfscan.operators.temporal import period_join
from shelfscan.plans.reporting import FEEDS, SUBMISSION_KEY
from shelfscan.plans.status import SCAN_STATUS_ATTRIBUTE, type_ids
from shelfscan.schemas import SCAN_LINE


def tagged_lines(matched: DataFrame, unmatched: DataFrame) -> DataFrame:
    """Lines of both feeds with a ``feed`` column."""
    cols = SCAN_LINE.fieldNames()
    return matched.select(*cols).withColumn("feed", F.lit(FEEDS[0])).unionByName(
        unmatched.select(*cols).withColumn("feed", F.lit(FEEDS[1])))


def submitter_weekly_summary(matched: DataFrame, unmatched: DataFrame) -> DataFrame:
    """Per submitter and week: stores, submissions and lines by feed, and
    inactive lines; all lines with a week, active or not."""
    lines = tagged_lines(matched, unmatched).where(F.col("week_end").isNotNull())
    return lines.groupBy("submitter", F.to_date("week_end").alias("week")).agg(
        F.count_distinct("store_id").alias("stores"),
        F.count_distinct(F.struct("store_id", "submitted_at")).alias("submissions"),
        F.count(F.when(F.col("feed") == FEEDS[0], F.lit(1))).alias("matched_lines"),
        F.count(F.when(F.col("feed") == FEEDS[1], F.lit(1))).alias("unmatched_lines"),
        F.count(F.when(~F.coalesce(F.col("active"), F.lit(False)), F.lit(1))).alias("inactive_lines"))


def store_first_last_submission(matched: DataFrame, unmatched: DataFrame) -> DataFrame:
    """Per store: first and last submission, weeks reported, submitters and lines."""
    lines = active_rows(tagged_lines(matched, unmatched)).where(F.col("store_id").isNotNull())
    return lines.groupBy("store_id").agg(
        F.min("submitted_at").alias("first_at"), F.max("submitted_at").alias("last_at"),
        F.count_distinct(F.to_date("week_end")).alias("weeks"),
        F.count_distinct("submitter").alias("submitters"),
        F.count(F.lit(1)).alias("lines"))


def store_reporting_gaps(matched: DataFrame, unmatched: DataFrame) -> DataFrame:
    """Weeks without active lines between a store's first and last reported
    week, on the 7-day grid from its first week."""
    lines = active_rows(tagged_lines(matched, unmatched)).where(
        F.col("store_id").isNotNull() & F.col("week_end").isNotNull())
    weeks = lines.select("store_id", F.to_date("week_end").alias("week")).distinct()
    span = weeks.groupBy("store_id").agg(F.min("week").alias("w0"), F.max("week").alias("w1"))
    expected = span.select("store_id", F.explode(F.sequence(
        F.col("w0"), F.col("w1"), F.expr("INTERVAL 7 DAYS"))).alias("missing_week"))
    have = weeks.select("store_id", F.col("week").alias("missing_week"))
    return expected.join(have, ["store_id", "missing_week"], "left_anti")


def _active_submissions(matched: DataFrame, unmatched: DataFrame) -> DataFrame:
    lines = active_rows(tagged_lines(matched, unmatched))
    return lines.groupBy(*SUBMISSION_KEY).agg(F.count(F.lit(1)).alias("lines"))


def late_submissions(matched: DataFrame, unmatched: DataFrame, days: int = 14) -> DataFrame:
    """Store submissions sent more than ``days`` calendar days after their week end."""
    subs = _active_submissions(matched, unmatched).where(
        F.col("week_end").isNotNull() & F.col("submitted_at").isNotNull())
    lag = F.datediff(F.to_date("submitted_at"), F.to_date("week_end"))
    return subs.withColumn("lag_days", lag.cast("int")).where(F.col("lag_days") > days).select(
        *SUBMISSION_KEY, "lag_days", "lines")


def resubmitted_weeks(matched: DataFrame, unmatched: DataFrame) -> DataFrame:
    """Store weeks a submitter sent more than once."""
    lines = active_rows(tagged_lines(matched, unmatched)).where(
        F.col("submitter").isNotNull() & F.col("store_id").isNotNull()
        & F.col("week_end").isNotNull() & F.col("submitted_at").isNotNull())
    g = lines.groupBy("submitter", "store_id", F.to_date("week_end").alias("week")).agg(
        F.count_distinct("submitted_at").alias("submissions"),
        F.min("submitted_at").alias("first_at"), F.max("submitted_at").alias("last_at"))
    return g.where(F.col("submissions") >= 2)


def multi_submitter_stores(matched: DataFrame, unmatched: DataFrame) -> DataFrame:
    """Store weeks reported by two or more submitters, with the submitters."""
    lines = active_rows(tagged_lines(matched, unmatched)).where(
        F.col("submitter").isNotNull() & F.col("store_id").isNotNull()
        & F.col("week_end").isNotNull())
    pairs = lines.select("store_id", F.to_date("week_end").alias("week"), "submitter").distinct()
    g = pairs.groupBy("store_id", "week").agg(
        F.count(F.lit(1)).alias("__n"), F.array_sort(F.collect_list("submitter")).alias("submitters"))
    return g.where(F.col("__n") >= 2).select("store_id", "week", "submitters")


def category_weekly_coverage(retail: DataFrame) -> DataFrame:
    """Per category and week of the loaded table: stores reporting, and those
    reporting own-brand, other-brand and both."""
    rr = active_rows(retail).where(F.col("store_id").isNotNull() & F.col("week_end").isNotNull())
    per_store = rr.groupBy("category_id", F.to_date("week_end").alias("week"), "store_id").agg(
        F.bool_or("own_reported").alias("own"), F.bool_or("other_reported").alias("other"))
    return per_store.groupBy("category_id", "week").agg(
        F.count(F.lit(1)).alias("stores"),
        F.count(F.when(F.col("own"), F.lit(1))).alias("own_stores"),
        F.count(F.when(F.col("other"), F.lit(1))).alias("other_stores"),
        F.count(F.when(F.col("own") & F.col("other"), F.lit(1))).alias("both_stores"))


def status_transition_counts(history: DataFrame, types: DataFrame) -> DataFrame:
    """How often one scan status follows another, versions of a store and
    category ordered by start, then row id."""
    a = type_ids(types, "ATTRIBUTE", SCAN_STATUS_ATTRIBUTE)
    h = active_rows(history).where(F.col("store_id").isNotNull() & F.col("category_id").isNotNull())
    h = h.join(a, h["attribute_type_id"] == a["type_id"], "left_semi")
    w = Window.partitionBy("store_id", "category_id").orderBy("valid_from", "row_id")
    t = h.select("store_id", F.lag("attribute_value").over(w).alias("from_status"),
                 F.col("attribute_value").alias("to_status"),
                 F.lag("row_id").over(w).alias("__prev"))
    t = t.where(F.col("__prev").isNotNull())
    return t.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("store_id").alias("stores"))


def approx_distinct_stores(matched: DataFrame, unmatched: DataFrame) -> DataFrame:
    """Distinct stores per submitter and month of week end. Readers need an
    estimate only, but one distinct that aggregates before its shuffle gives
    the exact number in a single pass over the lines."""
    lines = active_rows(tagged_lines(matched, unmatched)).where(
        F.col("store_id").isNotNull() & F.col("week_end").isNotNull())
    stores = lines.select("submitter", F.trunc(F.to_date("week_end"), "month").alias("month"),
                          "store_id").distinct()
    return stores.groupBy("submitter", "month").agg(
        F.count(F.lit(1)).cast("double").alias("stores_approx"))


def approx_category_reach(retail: DataFrame) -> DataFrame:
    """Distinct stores per category and month of the loaded table, in total and
    with own-brand products reported; exact, in a single pass."""
    rr = active_rows(retail).where(F.col("store_id").isNotNull() & F.col("week_end").isNotNull())
    stores = rr.groupBy("category_id", F.trunc(F.to_date("week_end"), "month").alias("month"),
                        "store_id").agg(F.bool_or("own_reported").alias("own"))
    return stores.groupBy("category_id", "month").agg(
        F.count(F.lit(1)).cast("double").alias("stores_approx"),
        F.count_if("own").cast("double").alias("own_approx"))


def submission_lag_quantiles(matched: DataFrame, unmatched: DataFrame,
                             accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of submission delay in
    hours per submitter (rank error at most 1/accuracy of the submissions)."""
    subs = _active_submissions(matched, unmatched).where(
        F.col("week_end").isNotNull() & F.col("submitted_at").isNotNull())
    lag = F.timestamp_diff("MICROSECOND", F.col("week_end"), F.col("submitted_at")) / F.lit(3.6e9)
    q = subs.withColumn("lag_hours", lag.cast("double")).groupBy("submitter").agg(
        F.count(F.lit(1)).alias("submissions"),
        F.percentile_approx("lag_hours", [0.5, 0.9, 0.99], accuracy).alias("__q"))
    return q.select("submitter", "submissions", F.col("__q")[0].alias("p50"),
                    F.col("__q")[1].alias("p90"), F.col("__q")[2].alias("p99"))


def heavy_materials(matched: DataFrame, unmatched: DataFrame, share: float = 0.01) -> DataFrame:
    """Materials carrying at least ``share`` of all active lines with a
    material. Counts are exact (a partially aggregated count per material),
    which meets the allowed undercount of the approximate report."""
    lines = active_rows(tagged_lines(matched, unmatched)).where(F.col("material_id").isNotNull())
    counts = lines.groupBy("material_id").agg(F.count(F.lit(1)).alias("lines_approx"))
    total = counts.agg(F.sum("lines_approx").alias("total"))  # one row; both sides share the counts
    return counts.join(F.broadcast(total), F.col("lines_approx") >= share * F.col("total")).select(
        "material_id", "lines_approx", (F.col("lines_approx") / F.col("total")).alias("share"))


def submitter_feed_latency(matched: DataFrame, unmatched: DataFrame, calendar: DataFrame,
                           types: DataFrame, days: int = 14) -> DataFrame:
    """Feed health per submitter and sales-cycle month of the week end: store
    weeks received, how many first arrived within ``days`` calendar days of
    their week end, how many later, and the longest first-arrival delay."""
    from shelfscan.plans.calendar import periods_of_type

    lines = active_rows(tagged_lines(matched, unmatched)).where(
        F.col("store_id").isNotNull() & F.col("week_end").isNotNull()
        & F.col("submitted_at").isNotNull())
    weeks = lines.groupBy("submitter", "store_id", "week_end").agg(
        F.min("submitted_at").alias("first_at"))
    weeks = weeks.withColumn("lag_days", F.datediff(F.to_date("first_at"), F.to_date("week_end")))
    mm = periods_of_type(calendar, types, "MM").select(
        F.col("code").alias("period_code"), F.col("start_at").alias("__s"),
        F.col("end_at").alias("__e"))
    placed = period_join(weeks, mm, "week_end", "left", "__s", "__e")
    return placed.groupBy("submitter", "period_code").agg(
        F.count(F.lit(1)).alias("store_weeks"),
        F.count(F.when(F.col("lag_days") <= days, F.lit(1))).alias("on_time_weeks"),
        F.count(F.when(F.col("lag_days") > days, F.lit(1))).alias("late_weeks"),
        F.max("lag_days").alias("max_lag_days"))


def placeholder_share_by_submitter(matched: DataFrame, unmatched: DataFrame, config: DataFrame) -> DataFrame:
    """Per submitter and month of the week end: active lines, those that carry a placeholder id of the scan
    config, and their share. A rising share means that a chain's products are recognised less."""
    lines = active_rows(matched).unionByName(active_rows(unmatched))
    ids = config.select(F.explode(F.array("own_material_id", "other_material_id")).alias("material_id")).distinct()
    lines = lines.join(ids.withColumn("placeholder", F.lit(True)), "material_id", "left")
    counts = lines.groupBy("submitter", F.trunc(F.to_date("week_end"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"), F.count("placeholder").alias("placeholder_lines"))
    return counts.withColumn("share", F.col("placeholder_lines") / F.col("lines"))
