"""The stored first submissions against a full recomputation, after deliveries in random order."""

import datetime as dt
import random

from compare import normalise
from conftest import data_dir
from fixtures import frame
from shelfscan import jobs
from shelfscan.plans import batch, status
from shelfscan.schemas import FIRST_SUBMISSION
from shelfscan.plans.upkeep import with_deliveries


def rows(df):
    return normalise(tuple(r) for r in df.collect())


def test_upkeep_equals_a_replay_day_by_day(spark):
    rng = random.Random(1)
    day = lambda k: dt.date(2025, 1, 1) + dt.timedelta(k)
    time = lambda k: dt.datetime(2025, 1, 1) + dt.timedelta(hours=k)
    events = [(rng.choice(["s", "t", None]), "c", "k", time(rng.randrange(40)), day(rng.randrange(12))) for _ in range(60)]
    known = {}
    for now in sorted({e[4] for e in events}):
        for store in ("s", "t", None):
            times = [e[3] for e in events if e[0] == store and e[4] == now]
            if times and store not in known:
                known[store] = (min(times), now, 0)
            elif times and min(times) < known[store][0]:
                known[store] = (min(times), now, known[store][2] + 1)
    want = normalise((store, "c", "k", *rest) for store, rest in known.items())
    delivered = spark.createDataFrame(events, "store_id string, company_id string, category_id string, "
                                              "submitted_at timestamp_ntz, day date")
    for cuts in ([0, 12], [0, 3, 7, 12], [0, 5, 4, 12]):  # in one step, in several, and with a day applied again
        stored = spark.createDataFrame([], FIRST_SUBMISSION)
        for low, high in zip(cuts, cuts[1:]) if cuts != [0, 5, 4, 12] else [(0, 5), (4, 12)]:
            stored = with_deliveries(stored, delivered.where(f"day >= '{day(low)}' and day < '{day(high)}'"))
        assert rows(stored) == want


def test_upkeep_goes_on_from_its_last_day_and_serves_the_refresh(spark, tmp_path):
    base = data_dir("sf0.001")
    wh = batch.ScanWarehouse(spark, base, str(tmp_path))
    scope = jobs._scope(wh.tables())
    batch.run_first_submission_upkeep(wh, scope)
    done = len(batch.first_submission_store(wh, scope).versions())
    run = {"submitter": 1, "store_id": "new", "category_id": scope.first()["category_id"], "active": True,
           "submitted_at": dt.datetime(2025, 9, 1), "created_at": dt.datetime(2030, 1, 1)}
    wh.retail_reporting.append(frame(spark, "retail_reporting", [run]), "later")
    first = batch.run_first_submission_upkeep(wh, scope)
    assert len(batch.first_submission_store(wh, scope).versions()) == done + 1
    plain = status.first_submissions(scope, wh.retail_reporting.read())
    assert rows(first.select(*plain.columns)) == rows(plain) and first.where("store_id = 'new'").count() == 1
    other = batch.ScanWarehouse(spark, base, f"{tmp_path}/other")
    other.retail_reporting.append(frame(spark, "retail_reporting", [run]), "later")
    batch.run_status_refresh(wh, jobs.RUN_DATE, "me", "r", first=first)
    batch.run_status_refresh(other, jobs.RUN_DATE, "me", "r")
    assert rows(wh.store_attribute.read()) == rows(other.store_attribute.read())
