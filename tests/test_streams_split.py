"""Streams over feeds that lie in several files, unreadable cutoffs and commits by two writers."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from fixtures import config_xml, frame, line, setting, world
from shelfscan import jobs
from shelfscan.functions.columns import require_iso
from shelfscan.plans.batch import ScanWarehouse
from shelfscan.schemas import TABLES
from shelfscan.sources.sinks import ConcurrentCommit, HistoryStore
from shelfscan.streaming.scan_stream import DayStage, day_load


def test_stream_over_split_feeds_equals_the_batch_load(spark, tmp_path):
    source = data_dir("sf0.001")
    for name in TABLES:
        table = spark.read.parquet(f"{source}/{name}.parquet")
        parts = 3 if name.startswith("scan_") else 1
        table.repartition(parts).write.parquet(f"{tmp_path}/{name}.parquet")
    keys = ["submitter", "store_id", "week_end", "submitted_at", "category_id", "own_reported", "other_reported"]
    stream = jobs.scan_stream_restart(spark, str(tmp_path)).select(keys)
    batch = jobs.retail_reporting_load(spark, source).select(keys)
    assert stream.count() == batch.count() > 0 and stream.exceptAll(batch).isEmpty()


def lines(*rows):
    return [line(*r[:3], sent=r[3]) for r in rows]


def test_days_load_in_order_and_split_submissions_whole(spark, tmp_path):
    """Two deliveries; the second brings more of a submission of the first, an older day and a line without a time."""
    xml = config_xml({"CategoryCompanyObjectCode": "AAAAAAA-1", "OPCOMaterialID": "900", "AOMMaterialID": "901"})
    t = world(spark, system_setting=[setting(xml)],
              company_object=[{"company_id": "C1", "code": "AAAAAAA-1", "object_type": "CATEGORY", "active": True}],
              sku_detail=[{"material_id": 1, "category_id": "C1", "own_brand": True},
                          {"material_id": 2, "category_id": "C1", "own_brand": False}])
    for name in TABLES:
        t[name].write.parquet(f"{tmp_path}/in/{name}.parquet")
    first = lines((7, "s1", 1, "2025-02-03"), (7, "s1", 1, "2025-02-05"))
    second = lines((7, "s1", 2, "2025-02-03T00:00:00"), (7, "s0", 2, "2025-01-31"), (7, "s9", 1, None))
    feed = f"{tmp_path}/in/scan_matched.parquet"
    frame(spark, "scan_matched", first).coalesce(1).write.mode("append").parquet(feed)
    wh = ScanWarehouse(spark, f"{tmp_path}/in", f"{tmp_path}/work")
    stage, order = DayStage(spark, f"{tmp_path}/days"), []
    stage.add(frame(spark, "scan_matched", first).withColumn("feed", F.lit("scan_matched")), 0)
    stage.add(frame(spark, "scan_matched", second).withColumn("feed", F.lit("scan_matched")), 1)
    load = day_load(wh, "retail_reporting", "me")

    def watched(rows, run_id):
        order.append(sorted({r.submitted_at and f"{r.submitted_at:%m-%d}" for r in rows.collect()}, key=str))
        if len(order) == 3:
            raise RuntimeError("stopped between two days")
        load(rows, run_id)

    stage.release(watched, before="2025-02-03")
    assert order == [["01-31"]]
    with pytest.raises(RuntimeError):
        stage.release(watched)
    DayStage(spark, f"{tmp_path}/days").release(watched)
    assert order == [["01-31"], ["02-03"], ["02-05"], ["02-05"], [None]] and not stage.waiting()
    found = {(r.store_id, r.submitted_at and r.submitted_at.day): (r.own_reported, r.other_reported)
             for r in wh.retail_reporting.appended().collect()}
    assert found == {("s0", 31): (False, True), ("s1", 3): (True, True), ("s1", 5): (True, False), ("s9", None): (True, False)}
    stage.release(watched)
    assert len(order) == 5


def test_days_are_staged_as_dates(spark, tmp_path):
    stage = DayStage(spark, f"{tmp_path}/days")
    rows = frame(spark, "scan_matched", lines((7, "s1", 1, "2025-02-03"), (7, "s9", 1, None)))
    stage.add(rows.withColumn("feed", F.lit("scan_matched")), 0)
    staged = spark.read.parquet(f"{tmp_path}/days/delivery=00000000")
    assert staged.schema["day"].dataType.typeName() == "date" and staged.where("day is null").count() == 1
    assert [day[:4] for day in stage.waiting()] == ["2025", "__HI"]


def test_unreadable_cutoff_fails(spark):
    frame = spark.createDataFrame([("2016-08-01",), (" ",), (None,)], "t string")
    assert [r[0] is None for r in frame.select(require_iso("t", "cutoff")).collect()] == [False, True, True]
    with pytest.raises(Exception, match="cutoff is not"):
        frame.select(F.lit("01/08/2016").alias("t")).select(require_iso("t", "cutoff")).collect()


def test_only_one_of_two_writers_takes_a_version(spark, tmp_path):
    store = HistoryStore(spark, TABLES["store_attribute"], str(tmp_path))
    rows = spark.createDataFrame([], TABLES["store_attribute"])
    head = store.head
    store.head = lambda: 0  # both writers saw an empty history
    store.write(rows, "one", expected_head=0)
    with pytest.raises(ConcurrentCommit):
        store.write(rows, "two", expected_head=0)
    store.head = head
    assert store.versions() == ["one"] and store.counts("one") == {"rows": 0}
