"""Hand-worked cases of the status refresh (dates in 2016; all values made up)."""

import datetime as dt

import pytest

from fixtures import config_xml, setting, ts, world
from shelfscan.functions.columns import OPEN_END
from shelfscan.plans import config, status

CUTOFF = "2016-01-01T00:00:00"


def months(year: int, skip: tuple = ()) -> list[dict]:
    rows = []
    for m in range(1, 13):
        if m in skip:
            continue
        start = dt.datetime(year, m, 1)
        end = (dt.datetime(year + (m == 12), m % 12 + 1, 1) - dt.timedelta(days=1))
        rows.append({"period_id": f"M{m}", "period_type_id": "PM", "code": f"M{year}-{m:02d}",
                     "start_at": start, "end_at": end, "active": True})
    for q in range(4):
        start = dt.datetime(year, 3 * q + 1, 1)
        end = dt.datetime(year + (q == 3), (3 * q + 3) % 12 + 1, 1) - dt.timedelta(days=1)
        rows.append({"period_id": f"Q{q + 1}", "period_type_id": "PQ", "code": f"Q{q + 1}",
                     "start_at": start, "end_at": end, "active": True})
    return rows


TYPES = [
    {"type_id": "PM", "kind": "PERIOD", "code": "MM", "active": True},
    {"type_id": "PQ", "kind": "PERIOD", "code": "QTR", "active": True},
    {"type_id": "IT1", "kind": "INITIATIVE", "code": "00017", "active": True},
    {"type_id": "IS1", "kind": "INITIATIVE_SUBTYPE", "code": "00015", "active": True},
    {"type_id": "AT1", "kind": "ATTRIBUTE", "code": "00010", "active": True},
]
COMPANIES = [
    {"company_id": "CO1", "code": "MFR0001", "object_type": "COMPANY", "active": True},
    {"company_id": "CAT1", "code": "MFR0001-C1", "object_type": "CATEGORY", "active": True},
]
INITIATIVES = [{"initiative_id": "I1", "company_id": "CO1", "type_id": "IT1", "subtype_id": "IS1",
                "end_sell_at": ts("2016-01-01"), "end_at": ts("2016-12-31"), "active": True}]


def refresh(spark, run_date, submissions, opted=(), current=None, history=None,
            calendar=None, run_id="r1"):
    """Run one refresh for store S1 in CAT1 and return the store's history rows."""
    xml = config_xml({"CategoryCompanyObjectCode": "MFR0001-C1", "OPCOMaterialID": "1",
                      "AOMMaterialID": "2", "FirstChainSubmittedDate": CUTOFF})
    retail = [{"submitter": 1, "store_id": "S1", "week_end": ts(s), "submitted_at": ts(s),
               "category_id": "CAT1", "own_reported": True, "other_reported": False,
               "active": True} for s in submissions]
    enrol = [{"enrolment_id": "E1", "store_id": "S1", "initiative_id": "I1",
              "brand_company_id": "CO1", "status": "Valid", "valid_from": ts("2016-01-01"),
              "valid_to": ts("2016-12-31"), "active": True}] if opted else []
    hist = history
    if hist is None:
        hist = [] if current is None else [{
            "row_id": "H0", "store_id": "S1", "category_id": "CAT1", "attribute_type_id": "AT1",
            "attribute_value": current, "valid_from": ts("2016-01-01"), "valid_to": OPEN_END,
            "active": True, "created_at": ts("2016-01-01"), "created_by": "x",
            "updated_at": ts("2016-01-01"), "updated_by": "x"}]
    t = world(spark, system_setting=[setting(xml)], company_object=COMPANIES, type_code=TYPES,
              fiscal_calendar=calendar if calendar is not None else months(2016),
              initiative=INITIATIVES, store_enrolment=enrol, retail_reporting=retail,
              store_attribute=hist)
    scope = config.status_scope(t.system_setting, t.company_object)
    run = status.StatusRun(t, scope, run_date, "u", run_id=run_id)
    rows = run.new_history().collect()
    return sorted((r["attribute_value"], r["valid_from"], r["valid_to"]) for r in rows)


E = OPEN_END


def test_not_opted_in_is_submitted_from_run_date(spark):
    assert refresh(spark, "2016-08-15", ["2016-02-01"]) == [("S", ts("2016-08-15"), E)]


def test_first_submission_this_cycle_is_onboarding(spark):
    assert refresh(spark, "2016-08-15", ["2016-08-01"], opted=True, current="S") == [
        ("O", ts("2016-08-15"), E), ("S", ts("2016-01-01"), ts("2016-08-14 23:59:59"))]


def test_earlier_in_the_quarter_gives_no_change(spark):
    assert refresh(spark, "2016-08-15", ["2016-07-15"], opted=True, current="S") == [
        ("S", ts("2016-01-01"), E)]


def test_previous_quarter_last_day_after_midnight_gives_no_change(spark):
    assert refresh(spark, "2016-08-15", ["2016-06-30 10:00:00"], opted=True) == []
    assert refresh(spark, "2016-08-15", ["2016-06-30"], opted=True) == [("T", ts("2016-08-15"), E)]


def test_before_previous_quarter_is_automated_from_next_cycle(spark):
    assert refresh(spark, "2016-08-15", ["2016-03-31"], opted=True, current="T") == [
        ("C", ts("2016-09-01"), E), ("T", ts("2016-01-01"), ts("2016-08-31 23:59:59"))]


def test_automated_on_the_cycle_start_takes_effect_that_day(spark):
    assert refresh(spark, "2016-08-01", ["2016-03-31"], opted=True, current="T") == [
        ("C", ts("2016-08-01"), E), ("T", ts("2016-01-01"), ts("2016-07-31 23:59:59"))]


def test_submissions_after_the_run_date_count(spark):
    assert refresh(spark, "2016-08-15", ["2016-10-01"], opted=True) == [("O", ts("2016-08-15"), E)]


def test_missing_next_cycle_changes_nothing(spark):
    cal = months(2016, skip=(9,))
    assert refresh(spark, "2016-08-15", ["2016-02-01"], calendar=cal) == []


def test_store_without_submissions_is_never_closed(spark):
    assert refresh(spark, "2016-08-15", [], opted=True, current="T") == [("T", ts("2016-01-01"), E)]


def test_rerun_before_a_deferred_automated_adds_it_again(spark):
    first_hist = None
    xml_rows = refresh(spark, "2016-08-15", ["2016-03-31"], opted=True, current="T")
    assert len(xml_rows) == 2
    # second run on 08-16 over the first run's history
    first_hist = [
        {"row_id": "H0", "store_id": "S1", "category_id": "CAT1", "attribute_type_id": "AT1",
         "attribute_value": "T", "valid_from": ts("2016-01-01"), "valid_to": ts("2016-08-31 23:59:59"),
         "active": True, "created_at": ts("2016-01-01"), "created_by": "x",
         "updated_at": ts("2016-08-15"), "updated_by": "u"},
        {"row_id": "N1", "store_id": "S1", "category_id": "CAT1", "attribute_type_id": "AT1",
         "attribute_value": "C", "valid_from": ts("2016-09-01"), "valid_to": E, "active": True,
         "created_at": ts("2016-08-15"), "created_by": "u", "updated_at": ts("2016-08-15"),
         "updated_by": "u"}]
    rows = refresh(spark, "2016-08-16", ["2016-03-31"], opted=True, history=first_hist, run_id="r2")
    assert rows == [("C", ts("2016-09-01"), E), ("C", ts("2016-09-01"), E),
                    ("T", ts("2016-01-01"), ts("2016-08-31 23:59:59"))]


def test_refresh_never_removes_rows(spark):
    rows = refresh(spark, "2016-08-15", ["2016-03-31"], opted=True, current="T")
    assert len(rows) == 2


@pytest.mark.parametrize("run_date", ["2016-08-15", dt.datetime(2016, 8, 15, 13, 30)])
def test_run_date_is_midnight(spark, run_date):
    assert refresh(spark, run_date, ["2016-02-01"]) == [("S", ts("2016-08-15"), E)]
