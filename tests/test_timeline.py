"""Overlapping versions brought into one timeline, against a second-by-second search."""

import datetime as dt
import random

import pytest

from shelfscan.operators.timeline import consolidate_versions

START = dt.datetime(2025, 1, 1)


def second(k, fraction=0):
    return START + dt.timedelta(seconds=k, microseconds=fraction)


def second_by_second(versions):
    """(key, value, first, last) of every unbroken run of seconds with the same latest decision."""
    runs = []
    for key in {v[0] for v in versions}:
        for now in range(-1, 80):
            covering = [v for v in versions if v[0] == key and v[2] <= now <= v[3]]
            if not covering:
                continue
            value = max(covering, key=lambda v: (v[4], v[2], v[5]))[1]
            if runs and runs[-1][0] == key and runs[-1][1] == value and runs[-1][3] == now - 1:
                runs[-1][3] = now
            else:
                runs.append([key, value, now, now])
    return sorted(runs, key=str)


@pytest.mark.parametrize("most", [100_000, 8])
def test_each_second_has_the_latest_decision(spark, most):
    rng = random.Random(most)  # with few rows a key at most, time is cut into slices
    versions = []
    for key in ("a", "b", "c", "d"):
        for n in range({"a": 60, "b": 30, "c": 9, "d": 3}[key]):
            start = rng.randrange(60)
            end = start + rng.choice([-1, 0, 1, 5, 20, 100])
            versions.append((key, rng.choice(["S", "O", None, "s"]), start, min(end, 79), rng.randrange(6), f"{key}{n}"))
    rows = [(k, 1, v, second(s, rng.randrange(10**6)), second(e, rng.randrange(10**6)), second(d), i) for k, v, s, e, d, i in versions]
    rows += [("a", 1, "S", None, second(3), second(99), "x"), ("a", 1, "S", second(3), None, second(99), "y")]
    df = spark.createDataFrame(rows, "k string, k2 int, value string, valid_from timestamp_ntz, valid_to timestamp_ntz, "
                                     "created_at timestamp_ntz, row_id string")
    found = consolidate_versions(df, ["k", "k2"], "value", most=most).collect()
    got = [[r.k, r.value, (r.valid_from - START).seconds, (r.valid_to - START).seconds] for r in found]
    assert sorted(got, key=str) == second_by_second(versions)
    assert consolidate_versions(df.limit(0), ["k", "k2"], "value").count() == 0
