"""Tables delivered as text: every unreadable value gives one row, all other records are imported."""

import datetime as dt
import random

import pytest
from pyspark.sql.types import StructType

from shelfscan.plans.imports import import_text_records
from shelfscan.schemas import ERROR_LOG
from shelfscan.sources.text_records import typed_records

# Made-up texts per type: readable ones with their values, and unreadable ones.
TEXTS = {
    "string": ({"x": "x", " ": " ", "é,": "é,"}, []),
    "int": ({"7": 7, "-12": -12, "+3": 3}, ["7.0", "99999999999", " 7", "x", "1e3"]),
    "bigint": ({"99999999999": 99999999999}, ["9" * 20, "0x1", "7 "]),
    "boolean": ({"true": True, "false": False}, ["N", "TRUE", "1"]),
    "double": ({"1.5": 1.5, "-2": -2.0, "1e3": 1000.0}, ["1,5", "NaN", "."]),
    "date": ({"2024-02-29": dt.date(2024, 2, 29)}, ["2023-02-29", "29/02/2024", "2024-02-29T00:00:00"]),
    "timestamp_ntz": ({"2024-03-31T02:30:00": dt.datetime(2024, 3, 31, 2, 30)}, ["31/03/2024 02:30", "2024-13-01T00:00:00"]),
}


def test_every_unreadable_value_is_reported(spark, tmp_path):
    rng = random.Random(1)
    schema = StructType.fromDDL(", ".join(f"c_{kind} {kind}" for kind in TEXTS))
    records, values, faults = [], [], []
    for n in range(400):
        record, value, bad = [], [], []
        for kind, (good, unreadable) in TEXTS.items():
            text = rng.choice([*good, *good, *good, "", None, *unreadable[:1 + n % 3]] if n % 2 else [*good, ""])
            record.append(text)
            value.append(good.get(text))
            if text and text not in good:
                bad.append((n, f"c_{kind}", text))
        records.append([n, *record])
        values += [] if bad else [(n, *value)]
        faults += [(*b, record) for b in bad]
    texts = spark.createDataFrame(records, "n int, " + ", ".join(f"c_{kind} string" for kind in TEXTS))
    rows, rejected = import_text_records(texts, schema, f"{tmp_path}/t", f"{tmp_path}/log", "i", "p", "me", dt.datetime(2025, 1, 1))
    assert sorted(tuple(r) for r in rows.collect()) == values and rows.schema["c_double"].dataType == schema["c_double"].dataType
    assert sorted(map(tuple, rejected.collect()), key=str) == sorted(faults, key=str) and len(faults) > 100
    log = spark.read.parquet(f"{tmp_path}/log")
    assert log.columns == ERROR_LOG.names
    assert sorted((r.attribute, r.value) for r in log.collect()) == sorted(f[1:3] for f in faults)


def test_types_without_a_text_form_fail(spark):
    with pytest.raises(ValueError, match="tags"):
        typed_records(spark.createDataFrame([("x",)], "tags string"), StructType.fromDDL("tags array<int>"))


def test_each_text_is_read_once(spark):
    texts = spark.range(9).selectExpr("string(id) as a", "string(id) as b")
    read = typed_records(texts, StructType().add("a", "long").add("b", "long"))
    plan = read._jdf.queryExecution().optimizedPlan().toString()
    assert plan.upper().count("RLIKE") == 2
