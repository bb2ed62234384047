"""What the deliveries of a store week add up to: the lines that count after
resubmissions, what each resubmission corrected, and deliveries that look cut off."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscan.operators.bundles import bundle, summed_values
from shelfscan.operators.relational import active_rows, value_bytes
from shelfscan.plans.activity import tagged_lines
from shelfscan.plans.reporting import LOOKUP_BROADCAST_BYTES, material_dimension

# What a submitter sends, and resends, as a whole.
STORE_WEEK = ["submitter", "store_id", "week"]


def store_week_lines(matched: DataFrame, unmatched: DataFrame) -> DataFrame:
    """Active lines of both feeds that name submitter, store and week, with the ``week`` as a date."""
    lines = active_rows(tagged_lines(matched, unmatched)).withColumn("week", F.to_date("week_end"))
    return lines.dropna(subset=STORE_WEEK).select(*STORE_WEEK, "submitted_at", "material_id")


def material_roles(sku: DataFrame, placeholders: DataFrame) -> DataFrame:
    """One row per known material id: what it is (``match``), whether it stands for
    own-brand products, and its categories. An id that is a product is no placeholder."""
    categories = F.sort_array(F.collect_set("category_id")).alias("category_ids")
    products = (material_dimension(sku).where(F.col("material_id").isNotNull()).groupBy("material_id")
                .agg(F.bool_or("own_brand").alias("own_brand"), categories)
                .withColumn("match", F.lit("product")))
    ids = [placeholders.select(F.col(column).alias("material_id"), F.lit(own).alias("own_brand"), "category_id")
           for column, own in (("own_material_id", True), ("other_material_id", False))]
    stand_ins = (ids[0].unionByName(ids[1]).where(F.col("material_id").isNotNull()).groupBy("material_id")
                 .agg(F.bool_or("own_brand").alias("own_brand"), categories)
                 .withColumn("match", F.lit("placeholder")))
    return products.unionByName(stand_ins.join(products, "material_id", "left_anti"))


def current_scan_lines(matched: DataFrame, unmatched: DataFrame, sku: DataFrame, placeholders: DataFrame) -> DataFrame:
    """Each store week as last submitted: one row per material, with its role.

    A later submission replaces the submitter's earlier ones of that store week
    as a whole, from whichever feed. The lines are shuffled once, in bundles of
    counted materials; the roles are broadcast if the product table is small enough.
    """
    lines = store_week_lines(matched, unmatched).where(F.col("submitted_at").isNotNull())
    sent = (bundle(lines, [*STORE_WEEK, "submitted_at"], "material_id").groupBy(*STORE_WEEK)
            .agg(F.max("submitted_at").alias("submitted_at"),
                 F.collect_list(F.struct("submitted_at", "values", "counts")).alias("sent")))
    last = sent.withColumn("last", F.filter("sent", lambda part: part["submitted_at"] == F.col("submitted_at")))
    latest = summed_values(last.select(*STORE_WEEK, "submitted_at", F.flatten("last.values").alias("values"),
                                       F.flatten("last.counts").alias("counts")), "material_id", "lines")
    roles = material_roles(sku, placeholders)
    if value_bytes(sku.select("material_id", "category_id")) <= LOOKUP_BROADCAST_BYTES:
        roles = F.broadcast(roles)
    return latest.join(roles, "material_id", "left").select(
        *STORE_WEEK, "material_id", "submitted_at", "lines",
        F.coalesce("match", F.lit("unknown")).alias("match"), "own_brand",
        F.coalesce("category_ids", F.array().cast("array<string>")).alias("category_ids"))


def resubmission_changes(matched: DataFrame, unmatched: DataFrame) -> DataFrame:
    """The materials that each resubmission of a store week added and dropped
    against the submission before it; one that changed nothing has a row too."""
    submissions = (store_week_lines(matched, unmatched).where(F.col("submitted_at").isNotNull())
                   .groupBy(*STORE_WEEK, "submitted_at").agg(F.collect_set("material_id").alias("now")))
    in_order = Window.partitionBy(*STORE_WEEK).orderBy("submitted_at")
    pairs = submissions.select("*", F.lag("submitted_at").over(in_order).alias("previous_at"),
                               F.lag("now").over(in_order).alias("before")).where(F.col("previous_at").isNotNull())
    return pairs.select(*STORE_WEEK, "submitted_at", "previous_at",
                        F.sort_array(F.array_except("now", "before")).alias("added"),
                        F.sort_array(F.array_except("before", "now")).alias("dropped"),
                        F.size(F.array_intersect("now", "before")).cast("long").alias("kept"))


def incomplete_deliveries(matched: DataFrame, unmatched: DataFrame, weeks: int = 8, share: float = 0.5) -> DataFrame:
    """Stores per submitter and week against the median of up to ``weeks`` earlier
    reported weeks; ``incomplete`` where they are less than ``share`` of it."""
    stores = (store_week_lines(matched, unmatched).groupBy("submitter", "week")
              .agg(F.count_distinct("store_id").alias("stores")))
    earlier = Window.partitionBy("submitter").orderBy("week").rowsBetween(-weeks, -1)
    ranked = stores.withColumn("earlier", F.sort_array(F.collect_list("stores").over(earlier)))
    n = F.size("earlier")
    middle = [F.get("earlier", F.floor(place / 2).cast("int")) for place in (n - 1, n)]
    return ranked.withColumn("usual_stores", (middle[0] + middle[1]) / 2).select(
        "submitter", "week", "stores", "usual_stores",
        F.coalesce(F.col("stores") < share * F.col("usual_stores"), F.lit(False)).alias("incomplete"))


def own_brand_losses(retail: DataFrame) -> DataFrame:
    """Stores and categories that still report other brands after their last week
    with own-brand products, and in how many weeks."""
    week = F.to_date("week_end")
    weeks = (active_rows(retail).dropna(subset=["store_id", "category_id"]).groupBy("store_id", "category_id")
             .agg(F.max(F.when(F.col("own_reported"), week)).alias("last_own_week"),
                  F.collect_set(F.when(F.col("other_reported"), week)).alias("others")))
    later = weeks.withColumn("later", F.filter("others", lambda other: other > F.col("last_own_week")))
    return later.where(F.size("later") > 0).select(
        "store_id", "category_id", "last_own_week", F.array_max("later").alias("last_other_week"),
        F.size("later").cast("long").alias("other_weeks"))
