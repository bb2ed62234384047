"""Resubmitted store weeks on small made-up deliveries, and the preview of a changed scan config."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from shelfscan import jobs
from shelfscan.plans import deliveries
from shelfscan.plans.preview import STATUS_ROW, config_change_preview
from shelfscan.schemas import SCAN_LINE
from shelfscan.sources.tables import Tables

WEEK = dt.datetime(2025, 3, 1)


def lines(spark, rows):
    """Made-up scan lines from (store, hour of submission, material)."""
    full = [dict(submitter=1, store_id=s, week_end=WEEK, submitted_at=WEEK + dt.timedelta(hours=h), material_id=m, active=True)
            for s, h, m in rows]
    return spark.createDataFrame([tuple(r.get(c) for c in SCAN_LINE.names) for r in full], SCAN_LINE)


def test_a_resubmission_replaces_the_one_before_in_both_feeds(spark):
    matched = lines(spark, [("a", 1, 10), ("a", 1, 11), ("a", 2, 11), ("a", 2, 11), ("b", 1, 10)])
    unmatched = lines(spark, [("a", 1, 99), ("a", 2, None), ("a", 3, None)])
    sku = spark.createDataFrame([(10, "c2", True), (10, "c1", True), (11, None, False)],
                                "material_id long, category_id string, own_brand boolean")
    config = spark.createDataFrame([(99, 10, "c1")], "own_material_id long, other_material_id long, category_id string")
    current = deliveries.current_scan_lines(matched, unmatched, sku, config).collect()
    assert {(r.store_id, r.material_id, r.lines, r.match, r.own_brand, tuple(r.category_ids)) for r in current} == {
        ("a", None, 1, "unknown", None, ()), ("b", 10, 1, "product", True, ("c1", "c2"))}
    changes = deliveries.resubmission_changes(matched, unmatched).orderBy("submitted_at").collect()
    assert [(r.store_id, r.added, r.dropped, r.kept) for r in changes] == [("a", [], [10, 99], 1), ("a", [], [11], 0)]


def test_preview_leads_from_the_current_to_the_proposed_statuses(spark):
    base = data_dir("sf0.001")
    tables = Tables(spark, base)
    document = jobs.setting_lookup(spark, base).first().xml
    assert config_change_preview(tables, document, jobs.RUN_DATE).isEmpty()
    later = re.sub(r'FirstChainSubmittedDate="[^"]+"', 'FirstChainSubmittedDate="2025-06-01T00:00:00"', document)
    statuses = lambda t: {tuple(r) for r in jobs.status.StatusRun(
        t, jobs._scope(t), jobs.RUN_DATE, "", "x").status().select(*STATUS_ROW).collect()}
    proposed = F.lit(later)
    want = statuses(tables.with_tables(system_setting=tables.system_setting.where("active").withColumn(
        "xml", F.when(F.col("name") == jobs.config.SCAN_CONFIG_SETTING, proposed))))
    rows = config_change_preview(tables, later, jobs.RUN_DATE).collect()
    added, removed = ({tuple(r)[:4] for r in rows if r.change == c} for c in ("added", "removed"))
    now = statuses(tables)
    assert rows and removed <= now and not added & now and now - removed | added == want


@pytest.mark.parametrize("document", [
    "<ScanData><Config></ScanData>",
    '<ScanData><Config CategoryCompanyObjectCode="no such" FirstChainSubmittedDate="soon"/></ScanData>'])
def test_preview_fails_on_a_broken_document(spark, document):
    with pytest.raises(Exception, match="not well-formed|FirstChainSubmittedDate"):
        config_change_preview(Tables(spark, data_dir("sf0.001")), document, jobs.RUN_DATE)
