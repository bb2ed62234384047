"""Bringing the whole retail target in line with today's scan lines.

An ordinary load never touches a submission again once it is loaded. When
products, categories or placeholder settings change, or lines arrive late, loaded
rows no longer say what a load would say today. A restatement compares
the whole target with the rows that today's inputs give and withdraws or adds
what differs. Nothing is deleted: a withdrawn row stays as an inactive one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscan.functions.columns import ntz_lit
from shelfscan.operators.relational import repeat_rows
from shelfscan.plans.reporting import REPORT_KEY, SUBMISSION_KEY, reporting_lines, retail_candidates
from shelfscan.schemas import RETAIL_REPORTING_COLUMNS

CONTENT = REPORT_KEY + ["own_reported", "other_reported"]
AUDIT = ["created_at", "created_by", "updated_at", "updated_by"]


def expected_rows(matched: DataFrame, unmatched: DataFrame, sku: DataFrame, config: DataFrame) -> DataFrame:
    """The distinct content of all rows that a load of the whole feeds into an empty target gives."""
    return retail_candidates(reporting_lines(matched, unmatched), sku, config, with_source=False)


def submissions(matched: DataFrame, unmatched: DataFrame) -> DataFrame:
    """Every store submission that has a line in either feed, active or not."""
    return matched.select(*SUBMISSION_KEY).unionByName(unmatched.select(*SUBMISSION_KEY)).distinct()


def restated_retail(target: DataFrame, expected: DataFrame, sent: DataFrame, at, user: str) -> DataFrame:
    """The whole target after a restatement at ``at``, with what happened to each row in
    ``change``: ``withdrawn``, ``added`` or NULL.

    Active rows whose submission is in ``sent`` stay if they equal an ``expected`` row, of
    several equal ones the first by its audit columns; the others are withdrawn. Expected
    rows without an equal active row are added. NULLs are equal in all comparisons.

    Repeated rows are counted before they are compared, so a row that
    stands in the target a million times is compared once. All rows are dealt out by
    submission in one shuffle and compared by windows."""
    active = F.coalesce("active", F.lit(False))
    rest = target.where(~active).withColumn("change", F.lit(None).cast("string"))
    rows = target.where(active).groupBy(*RETAIL_REPORTING_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    expected = expected.select(*CONTENT, F.lit(True).alias("expected"))
    sent = sent.select(*SUBMISSION_KEY, F.lit(True).alias("sent"))
    every = (rows.drop("active").unionByName(expected, allowMissingColumns=True)
             .unionByName(sent, allowMissingColumns=True).repartition(*SUBMISSION_KEY))

    missing = F.col("copies").isNull()
    equal = Window.partitionBy(*CONTENT).orderBy(missing, F.col("expected").isNull(), *AUDIT)
    whole = equal.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    known = lambda flag, window: F.coalesce(F.bool_or(flag).over(window), F.lit(False))
    merged = every.select(*CONTENT, *AUDIT, "copies", (F.row_number().over(equal) == 1).alias("first"),
                          F.col("expected").isNotNull().alias("new"), known("expected", whole).alias("expected"),
                          known(F.coalesce("sent", "expected"), Window.partitionBy(*SUBMISSION_KEY)).alias("sent"))

    stay = F.when(~F.col("sent"), F.col("copies")).when(F.col("expected") & F.col("first"), 1).otherwise(0)
    now, by = ntz_lit(at), F.lit(user)
    old = [F.col(c) for c in AUDIT]

    def outcome(times, live: bool, change: str | None, audit):
        return F.struct(times.cast("long").alias("times"), F.lit(live).alias("active"),
                        F.lit(change).cast("string").alias("change"), *[v.alias(c) for c, v in zip(AUDIT, audit)])

    outcomes = F.array(
        outcome(F.when(missing, 0).otherwise(stay), True, None, old),
        outcome(F.when(missing, 0).otherwise(F.col("copies") - stay), False, "withdrawn", [*old[:2], now, by]),
        outcome(F.when(missing & F.col("new") & F.col("first"), 1).otherwise(0), True, "added", [now, by, now, by]))
    changed = repeat_rows(merged.select(*CONTENT, F.inline(outcomes)), "times")
    columns = [*RETAIL_REPORTING_COLUMNS, "change"]
    return rest.select(*columns).unionByName(changed.select(*columns))
