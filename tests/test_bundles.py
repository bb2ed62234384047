"""Values bundled by key before a shuffle, and the reports that rest on it."""

import re

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from fixtures import line, world
from shelfscan import jobs
from shelfscan.operators.bundles import bundle, distinct_values, merge_masks, summed_values, unbundle
from shelfscan.plans import deliveries, feeds, reporting, restatement
from shelfscan.sources.tables import Tables
from test_plans import plan_text, retail_rows

ROWS = [(1, 5), (2, 5), (1, 5), (None, 6), (1, None), (None, 6), (1, 7), (1, None)]


def test_bundles_keep_every_value_and_count(spark):
    df = spark.createDataFrame(ROWS, "k int, v long").repartition(3)
    whole = bundle(df, ["k"], "v").groupBy("k").agg(
        *[F.flatten(F.collect_list(c)).alias(c) for c in ("values", "counts")])
    got = {tuple(r) for r in summed_values(whole, "v", "n").collect()}
    assert got == {(1, 5, 2), (2, 5, 1), (None, 6, 2), (1, None, 2), (1, 7, 1)}
    distinct = unbundle(distinct_values(df, ["k"], "v", ["k"]), "v").collect()
    assert len(distinct) == 5 and {tuple(r) for r in distinct} == set(ROWS)


def test_masks_of_neighbouring_rows_merge(spark):
    rows = [("a", None, 0, 1), ("a", None, 1, 2), ("a", None, 0, 4), (None, None, 0, 1), (None, 1, 0, 1), (None, 1, 0, 2)]
    got = merge_masks(spark.createDataFrame(rows, "k string, l long, part long, mask long").coalesce(1), ["k", "l"], "part", "mask")
    assert [tuple(r) for r in got.collect()] == [("a", None, 0, 5), ("a", None, 1, 2), (None, None, 0, 1), (None, 1, 0, 3)]


def test_evidence_is_the_same_with_a_shuffled_lookup(spark):
    """25 categories, a placeholder without category and lines without a store."""
    config = spark.createDataFrame([(1, "x", "c07", 901, 902), (2, "y", None, 903, 904)],
                                   "node_index int, code string, category_id string, own_material_id long, other_material_id long")
    materials = [*range(25), 901, 903]
    t = world(spark, sku_detail=[{"material_id": i, "category_id": f"c{i:02}", "own_brand": i % 2 == 0} for i in range(25)],
              scan_matched=[line(s, store, m) for s in (1, 2) for store in ("A", None) for m in materials[s - 1::s]])
    lines = reporting.reporting_lines(t.scan_matched, t.scan_unmatched)
    small, large = [reporting.report_groups(lines, t.sku_detail, config, size, evidence=True) for size in (2**20, 0)]
    assert small.count() == large.count() == 2 * (26 + 12) and small.exceptAll(large).isEmpty()
    assert small.where("ev_own").select("category_id", "store_id").distinct().collect() == [("c07", "A")]
    assert "explode(values" not in plan_text(small)


REPORTS = {
    "retail load": retail_rows,
    "restatement": lambda t: restatement.expected_rows(t.scan_matched, t.scan_unmatched, t.sku_detail, jobs._config(t)),
    "current lines": lambda t: deliveries.current_scan_lines(t.scan_matched, t.scan_unmatched, t.sku_detail, jobs._config(t)),
    "distinct lines": lambda t: reporting.scan_reporting_union(t.scan_matched, t.scan_unmatched),
    "unloaded": lambda t: feeds.unloaded_submissions(t.scan_matched, t.scan_unmatched, t.retail_reporting),
    "late lines": lambda t: feeds.late_lines_after_load(t.scan_matched, t.scan_unmatched, t.retail_reporting),
    "placeholders": lambda t: reporting.placeholder_line_match(jobs._lines(t), jobs._config(t)),
}


@pytest.mark.parametrize("report", REPORTS)
def test_lines_are_shuffled_in_bundles_only(spark, report):
    plan = plan_text(REPORTS[report](Tables(spark, data_dir("sf0.001"))))
    assert "MapInArrow" in plan
    assert not re.search(r"hashpartitioning\([^)]*submitter[^)]*(material|category)_id", plan)


def test_counts_of_a_material_add_up_over_both_feeds(spark):
    t = world(spark, scan_matched=[line(1, "A", 5), line(1, "A", 5), line(1, "A", 6, sent="2016-08-07")],
              scan_unmatched=[line(1, "A", 5), line(1, "A", None)])
    got = deliveries.current_scan_lines(t.scan_matched, t.scan_unmatched, t.sku_detail, jobs._config(t))
    assert {(r.material_id, r["lines"]) for r in got.collect()} == {(5, 3), (None, 1)}
