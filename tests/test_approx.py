"""Approximate reports against brute-force exact answers."""

from pyspark.sql import functions as F

from conftest import data_dir
from shelfscan import jobs
from shelfscan.plans.activity import tagged_lines
from shelfscan.sources.tables import Tables


def test_distinct_store_estimates_within_bounds(spark):
    base = data_dir("sf0.01")
    t = Tables(spark, base)
    lines = tagged_lines(t.scan_matched, t.scan_unmatched).where(
        F.col("active") & F.col("store_id").isNotNull() & F.col("week_end").isNotNull())
    exact = {(r[0], r[1]): r[2] for r in lines.groupBy(
        "submitter", F.trunc(F.to_date("week_end"), "month")).agg(
        F.count_distinct("store_id")).collect()}
    approx = {(r[0], r[1]): r[2] for r in jobs.approx_distinct_stores(spark, base).collect()}
    assert approx.keys() == exact.keys()
    errs = [abs(approx[k] - v) / v for k, v in exact.items()]
    assert all(approx[k] == v for k, v in exact.items() if v < 100)
    assert max(errs) <= 0.15 and sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_category_reach_counts_every_store_once(spark):
    base = data_dir("sf0.001")
    total, own = {}, {}
    for r in Tables(spark, base).retail_reporting.where("active").collect():
        if r["store_id"] is not None and r["week_end"] is not None:
            key = (r["category_id"], r["week_end"].date().replace(day=1))
            total.setdefault(key, set()).add(r["store_id"])
            if r["own_reported"]:
                own.setdefault(key, set()).add(r["store_id"])
    got = {(r[0], r[1]): (r[2], r[3]) for r in jobs.approx_category_reach(spark, base).collect()}
    assert got == {k: (len(v), len(own.get(k, ()))) for k, v in total.items()}


def test_lag_quantiles_are_actual_values_near_the_rank(spark):
    base = data_dir("sf0.01")
    got = {r["submitter"]: r for r in jobs.submission_lag_quantiles(spark, base).collect()}
    t = Tables(spark, base)
    subs = tagged_lines(t.scan_matched, t.scan_unmatched).where("active").select(
        "submitter", "store_id", "week_end", "submitted_at").distinct().where(
        F.col("week_end").isNotNull() & F.col("submitted_at").isNotNull())
    lags = {}
    for r in subs.collect():
        lags.setdefault(r[0], []).append((r[3] - r[2]).total_seconds() / 3600)
    for sub, values in lags.items():
        values.sort()
        n = len(values)
        assert got[sub]["submissions"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[sub][col]
            ranks = [i for i, x in enumerate(values) if abs(x - v) < 1e-9]
            assert ranks, (sub, col)
            target = q * n
            assert min(abs(i + 1 - target) for i in ranks) <= max(1, 0.01 * n) + 1


def test_heavy_materials_exact_share(spark):
    base = data_dir("sf0.01")
    t = Tables(spark, base)
    lines = tagged_lines(t.scan_matched, t.scan_unmatched).where(
        F.col("active") & F.col("material_id").isNotNull())
    n = lines.count()
    counts = {r[0]: r[1] for r in lines.groupBy("material_id").count().collect()}
    want = {m for m, c in counts.items() if c >= 0.01 * n}
    got = {r["material_id"]: r for r in jobs.heavy_materials(spark, base).collect()}
    assert set(got) == want
    assert all(got[m]["lines_approx"] == counts[m] for m in got)
