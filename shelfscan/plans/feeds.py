"""Line-level views of the scan feeds around the retail load: what it will
skip, what it cannot use, and what a run adds per feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscan.operators.relational import active_rows
from shelfscan.plans.activity import tagged_lines
from shelfscan.plans.reporting import (
    FEEDS,
    SUBMISSION_KEY,
    _placeholder_ids,
    material_dimension,
    reporting_lines,
    submission_materials,
)
from shelfscan.schemas import SCAN_LINE


def _union_counts(matched: DataFrame, unmatched: DataFrame) -> DataFrame:
    """Per store submission, the number of distinct active lines per feed
    the retail load reads (a line in both feeds counts twice)."""
    materials = submission_materials(reporting_lines(matched, unmatched))
    return materials.groupBy(*SUBMISSION_KEY).agg(F.sum(F.size("values")).alias("lines"))


def unloaded_submissions(matched: DataFrame, unmatched: DataFrame, retail: DataFrame) -> DataFrame:
    """Store submissions in the feeds without an active loaded row (NULL key
    parts never match, so such submissions are always listed)."""
    loaded = active_rows(retail).select(*SUBMISSION_KEY)
    return _union_counts(matched, unmatched).join(loaded, SUBMISSION_KEY, "left_anti")


def late_lines_after_load(matched: DataFrame, unmatched: DataFrame, retail: DataFrame) -> DataFrame:
    """Store submissions whose active lines a retail load ignores because an
    active loaded row already exists, with when that row was loaded."""
    loaded = active_rows(retail).groupBy(*SUBMISSION_KEY).agg(
        F.min("created_at").alias("loaded_at"))
    return _union_counts(matched, unmatched).join(loaded, SUBMISSION_KEY, "inner").select(
        *SUBMISSION_KEY, "lines", "loaded_at")


def known_materials(sku: DataFrame, config: DataFrame) -> DataFrame:
    """Material ids the retail load can use: the product dimension's ids and
    the configured placeholder ids."""
    dim = material_dimension(sku).select("material_id")
    ph = _placeholder_ids(config).select("material_id")
    return dim.unionByName(ph).distinct()


def scan_line_quarantine(matched: DataFrame, unmatched: DataFrame, sku: DataFrame,
                         config: DataFrame) -> DataFrame:
    """Every line the retail load cannot use, with the first reason that
    applies: inactive, no_store (unmatched feed only) or unknown_material."""
    lines = tagged_lines(matched, unmatched)
    known = known_materials(sku, config).withColumnRenamed(
        "material_id", "__known").withColumn("__is_known", F.lit(True))
    flagged = lines.join(known, lines["material_id"] == known["__known"], "left")
    reason = (F.when(~F.coalesce(F.col("active"), F.lit(False)), F.lit("inactive"))
              .when((F.col("feed") == FEEDS[1]) & F.col("store_id").isNull(), F.lit("no_store"))
              .when(F.col("__is_known").isNull(), F.lit("unknown_material")))
    out = flagged.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return out.select("feed", *SCAN_LINE.fieldNames(), "reason")


def unknown_materials(matched: DataFrame, unmatched: DataFrame, sku: DataFrame,
                      config: DataFrame) -> DataFrame:
    """Material ids scanned that are neither a product nor a placeholder,
    with line volume, stores, submitters and first and last submission."""
    lines = active_rows(tagged_lines(matched, unmatched)).where(F.col("material_id").isNotNull())
    known = sku.select("material_id").unionByName(_placeholder_ids(config).select("material_id"))
    known = known.where(F.col("material_id").isNotNull()).distinct()
    rest = lines.join(known, ["material_id"], "left_anti")
    return rest.groupBy("material_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("store_id").alias("stores"),
        F.count_distinct("submitter").alias("submitters"),
        F.min("submitted_at").alias("first_seen"), F.max("submitted_at").alias("last_seen"))


def load_counts(rows: DataFrame, target: str, by: str | None = None) -> DataFrame:
    """Rows a load adds, per feed when ``by`` names the feed column."""
    if by is None:
        return rows.agg(F.count(F.lit(1)).alias("rows_added")).select(
            F.lit(target).alias("target"), F.lit("both").alias("feed"), "rows_added")
    counts = rows.groupBy(F.col(by).alias("feed")).agg(F.count(F.lit(1)).alias("rows_added"))
    feeds = rows.sparkSession.createDataFrame([(f,) for f in FEEDS], "feed string")
    return feeds.join(counts, ["feed"], "left").select(
        F.lit(target).alias("target"), "feed",
        F.coalesce(F.col("rows_added"), F.lit(0)).cast("bigint").alias("rows_added"))
