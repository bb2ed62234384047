"""Restatements of the retail target and commits by several writers."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from compare import normalise
from conftest import data_dir
from shelfscan import jobs
from shelfscan.operators.relational import repeat_rows
from shelfscan.plans import batch, restatement
from shelfscan.schemas import TABLES
from shelfscan.sources.sinks import AppendableTable, ConcurrentCommit, FileMarks
from shelfscan.sources.tables import Tables

CONTENT = restatement.CONTENT


def contents(df):
    return normalise(tuple(r) for r in df.select(*CONTENT).collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_second_restatement_changes_nothing(spark, tmp_path, folder):
    wh = batch.ScanWarehouse(spark, data_dir(folder), str(tmp_path))
    before = wh.retail_reporting.read().count()
    first = batch.run_retail_restatement(wh, jobs.RUN_TIME, "me", "one")
    assert first["added"] > 0 and first["withdrawn"] > 0
    assert batch.run_retail_restatement(wh, jobs.RUN_TIME, "me", "one") == first  # the run is committed already
    target = wh.retail_reporting.read()
    assert target.count() == before + first["added"]
    t = Tables(spark, data_dir(folder))
    sent = restatement.submissions(t.scan_matched, t.scan_unmatched)
    active = target.where("active")
    known = active.join(sent, [active[c].eqNullSafe(sent[c]) for c in restatement.SUBMISSION_KEY], "left_semi")
    expected = restatement.expected_rows(t.scan_matched, t.scan_unmatched, t.sku_detail, jobs._config(t))
    assert contents(known) == contents(expected)
    assert batch.run_retail_restatement(wh, jobs.RERUN_TIME, "me", "two") == {"added": 0, "withdrawn": 0}
    assert target.exceptAll(wh.retail_reporting.read()).isEmpty()


def test_loads_go_on_from_a_restated_table(spark, tmp_path):
    schema = TABLES["retail_reporting"]
    row = {c: None for c in schema.names}
    one, two, three = (spark.createDataFrame([tuple((row | {"submitter": k}).values())], schema) for k in (1, 2, 3))
    table = AppendableTable(spark, schema, str(tmp_path))
    every = {"rows": F.lit(True)}
    table.append(one, "a")

    def change(target):
        table.append(two, "b")  # a load that ends while the table is restated
        return target.unionByName(target)

    assert table.restate(change, "r", every) == {"rows": 2}
    table.append(three, "c")
    assert sorted(r.submitter for r in table.read().collect()) == [1, 1, 2, 3]

    def overtaken(target):
        table.restate(lambda rows: rows, "s", every)
        return target

    with pytest.raises(ConcurrentCommit):
        table.restate(overtaken, "t", every)


def test_rows_repeat_as_often_as_asked(spark):
    df = spark.createDataFrame([("a", 0), ("b", 1), ("c", 7), ("d", 6), ("e", 13)], "k string, n long")
    found = {r["k"]: r["count"] for r in repeat_rows(df, "n", at_once=3).groupBy("k").count().collect()}
    assert found == {"b": 1, "c": 7, "d": 6, "e": 13}


def test_one_of_two_writers_takes_a_marker(spark, tmp_path):
    marks = FileMarks(spark, str(tmp_path))
    marks.write("first", {})
    with ThreadPoolExecutor(2) as pool:
        for n in range(200):
            key = f"{n:08d}"
            won = list(pool.map(lambda writer: marks.create_new(key, {"by": writer}), (0, 1)))
            assert sorted(won) == [False, True] and marks.read(key) == {"by": won.index(True)}
    assert len(marks.keys()) == 201
