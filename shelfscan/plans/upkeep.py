"""First submissions kept as a stored table and updated from each delivery's own rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscan.plans.status import SUBMISSION_GROUP
from shelfscan.schemas import FIRST_SUBMISSION


def with_deliveries(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """``stored`` after the deliveries in ``delivered``: qualifying rows, each with the ``day`` it came.

    ``found_on`` is the day that brought a group's earliest time, ``revisions`` how many
    days brought an earlier one than all days before. Several days in one call
    give what one call a day gives, and applying a day again changes nothing."""
    days = delivered.groupBy(*SUBMISSION_GROUP, "day").agg(F.min("submitted_at").alias("time"))
    known = stored.select(*SUBMISSION_GROUP, F.lit(None).cast("date").alias("day"), F.col("first_submitted_at").alias("time"),
                          "found_on", "revisions")
    steps = known.unionByName(days.withColumns({"found_on": F.col("day"), "revisions": F.lit(0).cast("long")}))
    before = Window.partitionBy(*SUBMISSION_GROUP).orderBy(F.asc_nulls_first("day")).rowsBetween(Window.unboundedPreceding, -1)
    steps = steps.withColumn("earlier", F.col("time") < F.min("time").over(before))
    best = F.min(F.struct("time", "found_on"))
    return steps.groupBy(*SUBMISSION_GROUP).agg(
        best.alias("best"), (F.sum("revisions") + F.count_if("earlier")).alias("revisions")).select(
        *SUBMISSION_GROUP, F.col("best.time").alias("first_submitted_at"), "best.found_on", "revisions").select(*FIRST_SUBMISSION.names)
