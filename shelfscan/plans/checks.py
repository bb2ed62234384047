"""Data-quality checks over the targets and inputs. They only read; the
report tables they feed are written by the caller."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscan.functions.columns import OPEN_END, norm_code, ntz_lit
from shelfscan.operators.relational import active_rows
from shelfscan.operators.temporal import overlap_pairs
from shelfscan.plans.reporting import FEEDS, REPORT_KEY, SUBMITTER_KEY
from shelfscan.plans.status import SCAN_STATUS_ATTRIBUTE, STATUS_VALUES, type_ids
from shelfscan.schemas import SCAN_LINE


def retail_reporting_duplicates(retail: DataFrame) -> DataFrame:
    """Store submissions and categories held by several active target rows,
    and whether their flags disagree."""
    g = active_rows(retail).groupBy(*REPORT_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        ((F.min(F.col("own_reported").cast("int")) != F.max(F.col("own_reported").cast("int")))
         | (F.min(F.col("other_reported").cast("int"))
            != F.max(F.col("other_reported").cast("int")))).alias("flags_differ"))
    return g.where(F.col("copies") >= 2).withColumn(
        "flags_differ", F.coalesce(F.col("flags_differ"), F.lit(False)))


def submitter_reporting_repeats(submitter_reporting: DataFrame) -> DataFrame:
    """Submitter-week keys recorded several times, with their active count and
    first and last creation times."""
    g = submitter_reporting.groupBy(*SUBMITTER_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("active"), F.lit(1))).alias("active_rows"),
        F.min("created_at").alias("first_created"), F.max("created_at").alias("last_created"))
    return g.where(F.col("rows") >= 2)


def duplicate_scan_lines(matched: DataFrame, unmatched: DataFrame) -> DataFrame:
    """Identical lines (all six columns, NULLs equal) occurring at least twice
    within a feed, with their number of copies."""
    cols = SCAN_LINE.fieldNames()
    parts = [df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
             .where(F.col("copies") >= 2).withColumn("feed", F.lit(name))
             for name, df in zip(FEEDS, (matched, unmatched))]
    return parts[0].unionByName(parts[1]).select("feed", *cols, "copies")


def _status_versions(history: DataFrame, types: DataFrame) -> DataFrame:
    a = type_ids(types, "ATTRIBUTE", SCAN_STATUS_ATTRIBUTE)
    h = active_rows(history)
    return h.join(a, h["attribute_type_id"] == a["type_id"], "left_semi")


def status_history_integrity(history: DataFrame, types: DataFrame) -> DataFrame:
    """Failing rows of the scan status history, one per row and rule:
    'ends_before_start', 'bad_value' (NULL or not S/O/T/C), and
    'several_open' (another active version of the store and category is
    also open-ended)."""
    h = _status_versions(history, types)
    is_open = F.col("valid_to") == ntz_lit(OPEN_END)
    open_counts = (h.where(is_open).groupBy("store_id", "category_id")
                   .agg(F.count(F.lit(1)).alias("__open")).where(F.col("__open") >= 2))
    several = (h.where(is_open).join(open_counts, ["store_id", "category_id"], "left_semi")
               .select("row_id", "store_id", "category_id", F.lit("several_open").alias("rule")))
    ends = h.where(F.col("valid_to") < F.col("valid_from")).select(
        "row_id", "store_id", "category_id", F.lit("ends_before_start").alias("rule"))
    bad = h.where(F.col("attribute_value").isNull()
                  | ~F.col("attribute_value").isin(*STATUS_VALUES)).select(
        "row_id", "store_id", "category_id", F.lit("bad_value").alias("rule"))
    return ends.unionByName(bad).unionByName(several)


def status_history_overlaps(history: DataFrame) -> DataFrame:
    """Pairs of active versions of one store, category and attribute type
    whose closed validity intervals overlap."""
    h = active_rows(history).select("row_id", "store_id", "category_id", "attribute_type_id",
                                    "attribute_value", "valid_from", "valid_to")
    p = overlap_pairs(h, ["store_id", "category_id", "attribute_type_id"])
    return p.select(
        F.col("a_id").alias("first_row_id"), F.col("b_id").alias("second_row_id"),
        "store_id", "category_id", "attribute_type_id",
        F.col("a_attribute_value").alias("first_value"),
        F.col("b_attribute_value").alias("second_value"),
        F.col("a_from").alias("first_from"), F.col("a_to").alias("first_to"),
        F.col("b_from").alias("second_from"), F.col("b_to").alias("second_to"))


def enrolment_duplicates(enrolment: DataFrame) -> DataFrame:
    """Enrolments entered more than once under different ids with otherwise
    equal content (status compared ignoring case and trailing spaces)."""
    key = ["store_id", "initiative_id", "brand_company_id", "valid_from", "valid_to", "active"]
    g = enrolment.groupBy(*key, norm_code("status").alias("__status")).agg(
        F.count(F.lit(1)).alias("copies"),
        F.array_sort(F.collect_list("enrolment_id")).alias("enrolment_ids"))
    return g.where(F.col("copies") >= 2).select(
        "store_id", "initiative_id", "valid_from", "enrolment_ids", "copies")
