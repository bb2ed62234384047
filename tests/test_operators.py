"""Generic operators against brute-force Python versions on small made-up rows."""

import datetime as dt
import random

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from shelfscan.operators import relational as rel
from shelfscan.operators import temporal as tmp
from shelfscan.sources.settings import scalar_lookup


def test_anti_join_null_keys_always_survive(spark):
    df = spark.createDataFrame([(1, "a"), (None, "a"), (2, None)], "k long, s string")
    other = spark.createDataFrame([(1, "a"), (None, "a"), (2, None)], "k long, s string")
    assert rel.anti_join(df, other, ["k", "s"]).count() == 2


def test_guarded_anti_join_keeps_rows_failing_the_guard(spark):
    df = spark.createDataFrame([(1, True), (1, False), (2, True)], "k long, active boolean")
    other = spark.createDataFrame([(1,), (2,)], "k long")
    got = rel.guarded_anti_join(df, other, ["k"], F.col("active")).collect()
    assert [(r.k, r.active) for r in got] == [(1, False)]


def test_prefer_rows_keeps_ties_and_drops_null_flags(spark):
    df = spark.createDataFrame(
        [(1, "a", True), (1, "b", False), (2, "a", False), (2, "b", False), (3, "a", None),
         (1, "a", True)], "m long, c string, f boolean")
    got = sorted(tuple(r) for r in rel.prefer_rows(df, "m", "f").collect())
    assert got == [(1, "a", True), (1, "a", True), (2, "a", False), (2, "b", False)]


def test_incremental_union_second_feed_sees_first(spark):
    target = spark.createDataFrame([(1, True)], "k long, active boolean")
    f1 = spark.createDataFrame([(1, True), (2, True), (3, False)], "k long, active boolean")
    f2 = spark.createDataFrame([(2, True), (3, False), (4, True)], "k long, active boolean")
    got = rel.incremental_union([f1, f2], target, ["k"], "active", ["a", "b"],
                                guard_target=F.col("active"))
    assert sorted(tuple(r) for r in got.collect()) == [
        (2, True, "a"), (3, False, "a"), (3, False, "b"), (4, True, "b")]


def test_flag_rollup_matches_bool_or(spark):
    rng = random.Random(3)
    rows = [(rng.randint(0, 5), rng.choice([True, False, None]), rng.choice([True, False]))
            for _ in range(200)]
    df = spark.createDataFrame(rows, "k long, a boolean, b boolean")
    got = {r.k: (r.x, r.y) for r in rel.flag_rollup(df, ["k"], {
        "x": F.col("a"), "y": F.col("a") & F.col("b")}).collect()}
    want = {}
    for k, a, b in rows:
        x, y = want.get(k, (False, False))
        want[k] = (x or bool(a), y or bool(a and b))
    assert got == want


def test_any_key_join_reports_each_matching_column(spark):
    df = spark.createDataFrame([(5,), (6,), (7,), (None,)], "m long")
    dim = spark.createDataFrame([("x", 5, 6), ("y", 7, 7), ("z", None, 5)], "n string, a long, b long")
    got = sorted((r.m, r.n, r.matched_a, r.matched_b)
                 for r in rel.any_key_join(df, dim, "m", ["a", "b"], keep=["n"]).collect())
    assert got == [(5, "x", True, False), (5, "z", False, True), (6, "x", False, True),
                   (7, "y", True, True)]


def test_scalar_lookup(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2), ("b", 3)], "n string, v long")
    assert scalar_lookup(df, F.col("n") == "a", "v").first()[0] == 1
    assert scalar_lookup(df, F.col("n") == "c", "v").first()[0] is None
    with pytest.raises((PySparkException, Py4JJavaError)):
        scalar_lookup(df, F.col("n") == "b", "v").collect()


def _periods():
    rows, start = [], dt.datetime(2024, 1, 1)
    for i in range(14):
        end = start + dt.timedelta(days=27 + i % 4)
        if i != 6:  # a gap in the calendar
            rows.append((f"P{i}", "T", start, end))
        start = end + dt.timedelta(days=1)
    return rows


def test_period_join_matches_brute_force(spark):
    periods = _periods()
    rng = random.Random(7)
    instants = [dt.datetime(2024, 1, 1) + dt.timedelta(seconds=rng.randint(0, 400 * 86400))
                for _ in range(300)] + [p[3] for p in periods] + [None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(instants)], "id long, at timestamp_ntz")
    pdf = spark.createDataFrame(periods, "code string, type string, start_at timestamp_ntz, "
                                         "end_at timestamp_ntz")
    got = sorted((r.id, r.code) for r in tmp.period_join(df, pdf, "at").collect())
    want = []
    for i, t in enumerate(instants):
        hits = [c for c, _, s, e in periods if t is not None and s <= t <= e]
        want += [(i, c) for c in hits] or [(i, None)]
    assert got == sorted(want, key=lambda x: (x[0], x[1] or ""))


def test_overlap_pairs_match_brute_force(spark):
    rng = random.Random(11)
    rows = []
    for i in range(120):
        start = dt.datetime(2024, 1, 1) + dt.timedelta(days=rng.randint(0, 500))
        end = start + dt.timedelta(days=rng.randint(-5, 200))
        if rng.random() < 0.15:
            end = dt.datetime(9999, 12, 31, 23, 59, 59)
        rows.append((f"R{i:03d}", rng.choice(["S1", "S2", None]), "C", start, end))
    df = spark.createDataFrame(rows, "row_id string, store string, cat string, "
                                     "valid_from timestamp_ntz, valid_to timestamp_ntz")
    got = sorted((r.a_id, r.b_id) for r in tmp.overlap_pairs(df, ["store", "cat"]).collect())
    want = sorted((a[0], b[0]) for a in rows for b in rows
                  if a[0] < b[0] and a[1] is not None and a[1] == b[1]
                  and a[3] <= b[4] and b[3] <= a[4])
    assert got == want
