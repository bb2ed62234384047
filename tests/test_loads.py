"""Hand-worked cases of the submitter and retail loads."""

from pyspark.sql import functions as F

from compare import normalise
from fixtures import config_xml, frame, line, setting, ts, world
from shelfscan.plans import config, reporting


def as_rows(rows):
    return normalise(rows)

RUN = ts("2017-01-01 00:00:00")
K = dict(week="2016-08-06", sent="2016-08-08")


def sub_rows(spark, t):
    return reporting.submitter_reporting_load(t.scan_matched, t.scan_unmatched,
                                              t.submitter_reporting, RUN, "u")


def run_twice(spark, t):
    first = sub_rows(spark, t)
    grown = t.with_tables(submitter_reporting=t.submitter_reporting.unionByName(first))
    second = sub_rows(spark, grown)
    return first.collect(), second.collect()


def target_row(active=True, submitter=1):
    return {"submitter": submitter, "week_end": ts("2016-08-06"), "submitted_at": ts("2016-08-08"),
            "active": active, "created_at": RUN, "created_by": "x", "updated_at": RUN,
            "updated_by": "x"}


def test_key_in_both_feeds_lands_once(spark):
    t = world(spark, scan_matched=[line(1, "S1", 5)], scan_unmatched=[line(1, "S1", 9)])
    first, second = run_twice(spark, t)
    assert len(first) == 1 and len(second) == 0


def test_inactive_key_is_added_from_each_feed_on_every_run(spark):
    t = world(spark, scan_matched=[line(1, "S1", 5, active=False)],
              scan_unmatched=[line(1, "S1", 9, active=False)],
              submitter_reporting=[target_row()])
    first, second = run_twice(spark, t)
    assert len(first) == 2 and all(r["active"] is False for r in first)
    assert len(second) == 2


def test_inactive_target_row_blocks_nothing(spark):
    t = world(spark, scan_matched=[line(1, "S1", 5)],
              submitter_reporting=[target_row(active=False)])
    first, second = run_twice(spark, t)
    assert len(first) == 1 and len(second) == 0


def test_null_submitter_is_added_again(spark):
    t = world(spark, scan_matched=[line(None, "S1", 5)])
    first, second = run_twice(spark, t)
    assert len(first) == 1 and len(second) == 1


def test_null_store_counts_for_submitter_load(spark):
    t = world(spark, scan_unmatched=[line(1, None, 5)])
    first, second = run_twice(spark, t)
    assert len(first) == 1 and len(second) == 0


def test_audit_columns(spark):
    t = world(spark, scan_matched=[line(1, "S1", 5)])
    (row,) = sub_rows(spark, t).collect()
    assert row["created_at"] == RUN and row["updated_at"] == RUN
    assert row["created_by"] == "u" and row["updated_by"] == "u"


# --- retail load --------------------------------------------------------------

COMPANIES = [
    {"company_id": "CAT1", "code": "OPCO001-C1", "object_type": "CATEGORY", "active": True},
    {"company_id": "CAT2", "code": "OPCO001-C2", "object_type": "CATEGORY", "active": True},
]
CONFIG = config_xml(
    {"CategoryCompanyObjectCode": "OPCO001-C1", "OPCOMaterialID": "901", "AOMMaterialID": "902",
     "FirstChainSubmittedDate": "2016-01-01T00:00:00"},
    {"CategoryCompanyObjectCode": "OPCO009-C9", "OPCOMaterialID": "903", "AOMMaterialID": "904",
     "FirstChainSubmittedDate": "2016-01-01T00:00:00"})
SKU = [
    {"material_id": 1, "category_id": "CAT1", "own_brand": True},
    {"material_id": 1, "category_id": "CAT2", "own_brand": False},
    {"material_id": 2, "category_id": "CAT1", "own_brand": False},
    {"material_id": 3, "category_id": "CAT1", "own_brand": False},
    {"material_id": 3, "category_id": "CAT2", "own_brand": False},
    {"material_id": 4, "category_id": "CAT1", "own_brand": None},
]


def retail(spark, matched=(), unmatched=(), target=(), xml=CONFIG):
    t = world(spark, scan_matched=list(matched), scan_unmatched=list(unmatched), sku_detail=SKU,
              company_object=COMPANIES, retail_reporting=list(target),
              system_setting=[setting(xml)] if xml else [])
    cfg = config.placeholder_config(t.system_setting, t.company_object)
    rows = reporting.retail_reporting_load(t.scan_matched, t.scan_unmatched, t.sku_detail, cfg,
                                           t.retail_reporting, RUN, "u")
    return normalise((r["submitter"], r["store_id"], r["category_id"], r["own_reported"],
                      r["other_reported"]) for r in rows.collect())


def test_own_brand_row_hides_other_brand_rows(spark):
    assert retail(spark, [line(10, "S1", 1)]) == as_rows([(10, "S1", "CAT1", True, False)])


def test_other_brand_flag_needs_a_configured_category(spark):
    assert retail(spark, [line(10, "S1", 3)]) == as_rows([
        (10, "S1", "CAT1", False, True), (10, "S1", "CAT2", False, False)])


def test_null_indicator_and_unknown_material_give_nothing(spark):
    assert retail(spark, [line(10, "S1", 4), line(10, "S1", 999)]) == as_rows([])


def test_other_submitters_placeholder_upgrades_and_is_suppressed(spark):
    assert retail(spark, [line(10, "S1", 2), line(20, "S1", 901)]) == as_rows([
        (10, "S1", "CAT1", True, True)])


def test_placeholder_only_rows_do_not_upgrade_each_other(spark):
    assert retail(spark, [line(10, "S1", 901), line(20, "S1", 902)]) == as_rows([
        (10, "S1", "CAT1", True, False), (20, "S1", "CAT1", False, True)])


def test_placeholder_of_a_code_without_company_has_null_category(spark):
    assert retail(spark, [line(10, "S1", 903)]) == as_rows([(10, "S1", None, True, False)])


def test_null_store_rows_come_from_the_matched_feed_only(spark):
    lines = [line(10, None, 2), line(10, None, 901)]
    assert retail(spark, lines) == as_rows([(10, None, "CAT1", False, True), (10, None, "CAT1", True, False)])
    assert retail(spark, unmatched=lines) == as_rows([])


def test_loaded_submission_never_gains_categories(spark):
    target = [{"submitter": 10, "store_id": "S1", "week_end": ts("2016-08-06"),
               "submitted_at": ts("2016-08-08"), "category_id": "CAT2", "own_reported": False,
               "other_reported": False, "active": True}]
    assert retail(spark, [line(10, "S1", 1)], target=target) == as_rows([])


def test_without_active_config_only_matched_rows_without_other_flag(spark):
    assert retail(spark, [line(10, "S1", 3), line(10, "S1", 901)], xml=None) == as_rows([
        (10, "S1", "CAT1", False, False), (10, "S1", "CAT2", False, False)])


def test_repeated_lines_change_nothing(spark):
    lines = [line(10, "S1", 2), line(20, "S1", 901), line(10, "S1", 3)]
    assert retail(spark, lines) == retail(spark, lines * 3)


def test_second_run_only_re_adds_rows_with_null_key_parts(spark):
    lines = [line(10, "S1", 2), line(10, None, 1), line(None, "S2", 1)]
    t = world(spark, scan_matched=lines, sku_detail=SKU, company_object=COMPANIES,
              system_setting=[setting(CONFIG)])
    cfg = config.placeholder_config(t.system_setting, t.company_object)
    first = reporting.retail_reporting_load(t.scan_matched, t.scan_unmatched, t.sku_detail, cfg,
                                            t.retail_reporting, RUN, "u")
    grown = t.retail_reporting.unionByName(first)
    second = reporting.retail_reporting_load(t.scan_matched, t.scan_unmatched, t.sku_detail, cfg,
                                             grown, RUN, "u")
    null_part = (F.col("submitter").isNull() | F.col("store_id").isNull())
    assert normalise(map(tuple, second.drop("created_at", "updated_at").collect())) == normalise(
        map(tuple, first.where(null_part).drop("created_at", "updated_at").collect()))
    assert frame(spark, "retail_reporting", []).count() == 0


def test_partitioning_does_not_change_results(spark):
    from conftest import data_dir
    from shelfscan import jobs

    base = data_dir("sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = normalise(tuple(r) for r in jobs.retail_reporting_load(spark, base).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = normalise(tuple(r) for r in jobs.retail_reporting_load(spark, base).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many
