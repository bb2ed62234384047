"""Scan-data status per store and category, kept as a type-2 history.

For a run date R: categories in scope (configured with a cutoff), each
store's first active loaded submission on or after the cutoff, whether the
store is opted in to its manufacturer's scan incentive on R, and the sales
cycle around R give a status:

    S  not opted in                                   effective R
    O  first submission on or after the cycle start   effective R
    T  first submission within the previous quarter   effective R
    C  first submission before the previous quarter   effective at the cycle
                                                      start if R is that day,
                                                      else the next cycle start
    NULL otherwise: the history is left alone.

A status that differs from the version valid on R closes that version one
second before the new one starts and opens a new, open-ended version. A
deferred C is not yet valid on R, so a rerun before it starts adds it
again, and a pending C is not cancelled by a later change: overlapping
versions are an accepted outcome of these rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscan.functions.columns import OPEN_END, norm_code, ntz_lit, shift_time
from shelfscan.operators.relational import (
    active_rows,
    attach_context,
    changed_rows,
    classify,
    filter_codes,
)
from shelfscan.operators.temporal import as_of_join, period_join, scd2_apply, valid_at
from shelfscan.operators.timeline import consolidate_versions
from shelfscan.params import to_run_date
from shelfscan.plans.calendar import cycle_contexts, periods_of_type
from shelfscan.schemas import STORE_ATTRIBUTE_COLUMNS
from shelfscan.session import materialise

SCAN_INCENTIVE_TYPE = "00017"
USER_OPTIN_SUBTYPE = "00015"
SCAN_STATUS_ATTRIBUTE = "00010"
STATUS_VALUES = ("S", "O", "T", "C")
SUBMISSION_GROUP = ["store_id", "company_id", "category_id"]


def type_ids(types: DataFrame, kind: str, code: str) -> DataFrame:
    """Active type_code ids of a kind and code (codes ignore case and trailing spaces)."""
    t = filter_codes(active_rows(types), "kind", [kind])
    return filter_codes(t, "code", [code]).select("type_id")


def single_type_id(types: DataFrame, kind: str, code: str) -> str | None:
    """The one active type id of a kind and code; None when there is none,
    an error when several are active."""
    rows = type_ids(types, kind, code).limit(2).collect()
    if len(rows) > 1:
        raise ValueError(f"several active {kind} types have code {code}")
    return rows[0]["type_id"] if rows else None


def qualifying_submissions(scope: DataFrame, retail: DataFrame) -> DataFrame:
    """Active loaded rows sent on or after the cutoff of an in-scope category: store, company, category,
    submission time and when they were loaded. No upper bound: submissions after a run date
    count. Scope rows that repeat, or give a category twice, repeat rows."""
    sc = scope.select(F.col("category_id").alias("__cat"), "company_id", "cutoff").distinct()
    rr = active_rows(retail).select("store_id", "category_id", "submitted_at", "created_at")
    joined = rr.join(sc, (rr["category_id"] == sc["__cat"]) & (rr["submitted_at"] >= sc["cutoff"]), "inner")
    return joined.select(*SUBMISSION_GROUP, "submitted_at", "created_at")


def first_submissions(scope: DataFrame, retail: DataFrame) -> DataFrame:
    """Earliest active loaded submission on or after each in-scope category's
    cutoff, per store, company and category. Repeated scope rows change nothing."""
    return qualifying_submissions(scope, retail).groupBy(*SUBMISSION_GROUP).agg(
        F.min("submitted_at").alias("first_submitted_at"))


def optin_stores(scope: DataFrame, initiative: DataFrame, types: DataFrame,
                 enrolment: DataFrame, run_date) -> DataFrame:
    """Store and category pairs opted in on the run date: a Valid, active
    enrolment in force on R, in an active scan incentive (type 00017,
    subtype 00015) initiative of the category's company that is open on R,
    with the enrolment's brand equal to that company. An opt-in covers every
    in-scope category of the company."""
    r = to_run_date(run_date)
    it = type_ids(types, "INITIATIVE", SCAN_INCENTIVE_TYPE)
    ist = type_ids(types, "INITIATIVE_SUBTYPE", USER_OPTIN_SUBTYPE)
    ini = valid_at(active_rows(initiative), r, "end_sell_at", "end_at")
    ini = (ini.join(it, ini["type_id"] == it["type_id"], "left_semi")
           .join(ist, ini["subtype_id"] == ist["type_id"], "left_semi")
           .select("initiative_id", F.col("company_id").alias("__ini_company")))
    enr = valid_at(active_rows(enrolment), r, "valid_from", "valid_to")
    enr = enr.where(norm_code("status") == "VALID")
    opted = enr.join(ini, (enr["initiative_id"] == ini["initiative_id"])
                     & (enr["brand_company_id"] == ini["__ini_company"]), "inner")
    sc = scope.select("category_id", F.col("company_id").alias("__sc_company")).distinct()
    pairs = opted.join(sc, opted["__ini_company"] == sc["__sc_company"], "inner")
    return pairs.select("store_id", "category_id").distinct()


CONTEXT_COLUMNS = ["cycle_start", "prev_quarter_start", "prev_quarter_end", "next_cycle_start"]
# What a status keeps of its sales cycle: the dates on which a C can take effect.
CYCLE_COLUMNS = ["cycle_start", "next_cycle_start"]


def scan_status(first: DataFrame, optins: DataFrame, contexts: list) -> DataFrame:
    """Classify each first-submission row as S, O, T, C or NULL (rules in the
    module docstring). ``contexts`` are the sales-cycle rows of the run date;
    none gives no rows, several give one row each, with its ``CYCLE_COLUMNS``."""
    o = optins.select(F.col("store_id").alias("__o_store"),
                      F.col("category_id").alias("__o_cat")).distinct() \
        .withColumn("__optin", F.lit(True))
    flagged = first.join(o, (first["store_id"] == o["__o_store"])
                         & (first["category_id"] == o["__o_cat"]), "left")
    flagged = attach_context(flagged, contexts, CONTEXT_COLUMNS)
    f = F.col("first_submitted_at")
    rule = classify([
        (~F.coalesce(F.col("__optin"), F.lit(False)), "S"),
        (f >= F.col("cycle_start"), "O"),
        (f.between(F.col("prev_quarter_start"), F.col("prev_quarter_end")), "T"),
        (f < F.col("prev_quarter_start"), "C"),
    ])
    return flagged.select("store_id", "company_id", "category_id", "first_submitted_at",
                          rule.alias("status"), *CYCLE_COLUMNS)


def status_changes(status: DataFrame, history: DataFrame, attribute_type_id: str | None,
                   run_date) -> DataFrame:
    """New or changed statuses against the history versions valid on R, with
    the id of each version they replace (NULL for a new status). A missing
    version or NULL value counts as empty text; n differing valid versions
    give n rows."""
    r = to_run_date(run_date)
    hist = active_rows(history)
    if attribute_type_id is None:
        hist = hist.limit(0)
    else:
        hist = hist.where(F.col("attribute_type_id") == F.lit(attribute_type_id))
    hist = hist.select(F.col("row_id").alias("replaced_row_id"), F.col("store_id").alias("__h_store"),
                       F.col("category_id").alias("__h_cat"), "attribute_value",
                       "valid_from", "valid_to")
    paired = as_of_join(status, hist, [("store_id", "__h_store"), ("category_id", "__h_cat")], r)
    return changed_rows(paired, "status", "attribute_value").select(
        "replaced_row_id", "store_id", "category_id", "status", *CYCLE_COLUMNS)


def status_effective_date(changes: DataFrame, run_date) -> DataFrame:
    """When each change takes effect: R for S, O and T; for C the start of its
    cycle when R is that day, otherwise the next cycle start."""
    r = to_run_date(run_date)
    r_lit = ntz_lit(r)
    automated_from = F.when(F.to_date(F.col("cycle_start")) == F.lit(r.date()),
                            F.col("cycle_start")).otherwise(F.col("next_cycle_start"))
    eff = classify([
        (F.col("status").isin("S", "O", "T"), r_lit),
        (F.col("status") == "C", automated_from),
    ])
    return changes.withColumn("effective_from", eff.cast("timestamp_ntz")).drop(*CYCLE_COLUMNS)


def replaced_versions(effective: DataFrame) -> DataFrame:
    """(row_id, replaced_at): the versions that a change replaces, and its earliest start."""
    return (effective.where(F.col("replaced_row_id").isNotNull())
            .groupBy(F.col("replaced_row_id").alias("row_id"))
            .agg(F.min("effective_from").alias("replaced_at")))


def closing_values(run_date, user: str) -> dict[str, Column]:
    """What closing a version sets: it is valid until one second before its
    replacement starts, and was updated at R by ``user``."""
    return {"valid_to": shift_time(F.col("replaced_at"), seconds=-1),
            "updated_at": ntz_lit(to_run_date(run_date)), "updated_by": F.lit(user)}


def status_versions_closed(history: DataFrame, effective: DataFrame, run_date,
                           user: str) -> DataFrame:
    """Active history versions replaced by a change, in their new form."""
    closed = active_rows(history).join(replaced_versions(effective), ["row_id"], "inner")
    return closed.withColumns(closing_values(run_date, user)).select(*STORE_ATTRIBUTE_COLUMNS)


def new_row_id(run_id: str, *parts: str) -> F.Column:
    """A deterministic id in GUID text form, from the run id and the change's
    identity; recomputing a lost partition gives the same ids."""
    key = F.concat_ws("|", F.lit(run_id), *[F.coalesce(F.col(p), F.lit("<null>")) for p in parts])
    h = F.upper(F.md5(key))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def status_versions_opened(effective: DataFrame, attribute_type_id: str | None, run_date,
                           user: str, run_id: str) -> DataFrame:
    """One new open-ended version per change, with a fresh id."""
    r = ntz_lit(to_run_date(run_date))
    return effective.select(
        new_row_id(run_id, "store_id", "category_id", "replaced_row_id", "status").alias("row_id"),
        "store_id", "category_id",
        F.lit(attribute_type_id).cast("string").alias("attribute_type_id"),
        F.col("status").alias("attribute_value"),
        F.col("effective_from").alias("valid_from"),
        ntz_lit(OPEN_END).alias("valid_to"),
        F.lit(True).alias("active"),
        r.alias("created_at"), F.lit(user).alias("created_by"),
        r.alias("updated_at"), F.lit(user).alias("updated_by"))


class StatusRun:
    """All stages of one status refresh at a run date, built lazily.

    ``tables`` maps table names to DataFrames (see ``shelfscan.sources.tables.Tables``);
    ``scope`` is ``plans.config.status_scope`` of the settings. ``first`` may hold the
    stored first submissions (``plans.upkeep``); else they are read from the retail rows."""

    def __init__(self, tables, scope: DataFrame, run_date, user: str, run_id: str,
                 history: DataFrame | None = None, retail: DataFrame | None = None,
                 first: DataFrame | None = None):
        self.r = to_run_date(run_date)
        self.user = user
        self.run_id = run_id
        self.t = tables
        self.scope = scope
        self.history = history if history is not None else tables["store_attribute"]
        self.retail = retail if retail is not None else tables["retail_reporting"]
        self._first = first
        self.contexts = cycle_contexts(tables["fiscal_calendar"], tables["type_code"], self.r)
        self.attribute_type_id = single_type_id(tables["type_code"], "ATTRIBUTE",
                                                SCAN_STATUS_ATTRIBUTE)

    def first(self) -> DataFrame:
        return first_submissions(self.scope, self.retail) if self._first is None else self._first

    def optins(self) -> DataFrame:
        return optin_stores(self.scope, self.t["initiative"], self.t["type_code"],
                            self.t["store_enrolment"], self.r)

    def _status(self) -> DataFrame:
        return scan_status(self.first(), self.optins(), self.contexts)

    def _changes(self) -> DataFrame:
        return status_changes(self._status(), self.history, self.attribute_type_id, self.r)

    def status(self) -> DataFrame:
        return self._status().drop(*CYCLE_COLUMNS)

    def changes(self) -> DataFrame:
        return self._changes().drop(*CYCLE_COLUMNS)

    def effective(self) -> DataFrame:
        return status_effective_date(self._changes(), self.r)

    def closed(self, effective: DataFrame | None = None) -> DataFrame:
        eff = self.effective() if effective is None else effective
        return status_versions_closed(self.history, eff, self.r, self.user)

    def opened(self, effective: DataFrame | None = None) -> DataFrame:
        eff = self.effective() if effective is None else effective
        return status_versions_opened(eff, self.attribute_type_id, self.r, self.user, self.run_id)

    def new_history(self) -> DataFrame:
        """The whole new history: untouched rows, closed rows in their new
        form and the new versions. The changes are worked out once and kept, as
        both closing and opening versions need them."""
        eff = materialise(self.effective())
        return scd2_apply(self.history, replaced_versions(eff), closing_values(self.r, self.user),
                          self.opened(eff))


def store_status_as_of(history: DataFrame, types: DataFrame, at) -> DataFrame:
    """Each store's scan status versions valid at instant ``at``."""
    a = type_ids(types, "ATTRIBUTE", SCAN_STATUS_ATTRIBUTE)
    h = valid_at(active_rows(history), at)
    h = h.join(a, h["attribute_type_id"] == a["type_id"], "left_semi")
    return h.select("store_id", "category_id", "attribute_value", "valid_from", "valid_to", "row_id")


def category_status_summary(history: DataFrame, types: DataFrame, company: DataFrame,
                            at) -> DataFrame:
    """Stores and versions per category and status valid at ``at``."""
    v = store_status_as_of(history, types, at)
    agg = v.groupBy("category_id", F.col("attribute_value").alias("status")).agg(
        F.count_distinct("store_id").alias("stores"), F.count(F.lit(1)).alias("versions"))
    names = company.select(F.col("company_id").alias("__cid"), F.col("code").alias("category_code"))
    out = agg.join(names, agg["category_id"] == names["__cid"], "left")
    return out.select("category_id", "category_code", "status", "stores", "versions")


def enrolments_valid_at(enrolment: DataFrame, initiative: DataFrame, types: DataFrame,
                        at) -> DataFrame:
    """Active, Valid enrolments in force at ``at`` with their initiative's
    programme codes and whether the initiative's opt-in window is open."""
    e = valid_at(active_rows(enrolment), at).where(norm_code("status") == "VALID")
    ini = initiative.select("initiative_id", F.col("type_id").alias("__t"),
                            F.col("subtype_id").alias("__st"), "end_sell_at",
                            F.col("end_at").alias("__end"))
    j = e.join(ini, ["initiative_id"], "inner")
    codes = types.select(F.col("type_id").alias("__tid"), F.col("code").alias("__code"))
    tc = codes.select(F.col("__tid").alias("__t1"), F.col("__code").alias("type_code"))
    sc = codes.select(F.col("__tid").alias("__t2"), F.col("__code").alias("subtype_code"))
    j = j.join(tc, j["__t"] == tc["__t1"], "left").join(sc, j["__st"] == sc["__t2"], "left")
    instant = ntz_lit(at)
    in_window = F.coalesce(instant.between(F.col("end_sell_at"), F.col("__end")), F.lit(False))
    return j.select("enrolment_id", "store_id", "initiative_id", "brand_company_id",
                    "type_code", "subtype_code", in_window.alias("in_window"))


def onboarding_by_cycle(first: DataFrame, calendar: DataFrame, types: DataFrame) -> DataFrame:
    """Stores per in-scope category by the sales-cycle month of their first
    submission after the cutoff."""
    mm = periods_of_type(calendar, types, "MM").select(
        F.col("code").alias("period_code"), F.col("start_at").alias("period_start"),
        F.col("end_at").alias("__end"))
    f = first.where(F.col("store_id").isNotNull())
    placed = period_join(f, mm, "first_submitted_at", "left", "period_start", "__end")
    return placed.groupBy("category_id", "period_code").agg(
        F.min("period_start").alias("period_start"),
        F.count_distinct("store_id").alias("stores"))


def optin_without_submissions(optins: DataFrame, first: DataFrame, retail: DataFrame) -> DataFrame:
    """Opted-in store and category pairs with no qualifying submission, and
    whether the store has any active loaded row of that category at all."""
    f = first.select(F.col("store_id").alias("__fs"), F.col("category_id").alias("__fc"))
    missing = optins.join(f, (optins["store_id"] == f["__fs"])
                          & (optins["category_id"] == f["__fc"]), "left_anti")
    loaded = (active_rows(retail).select(F.col("store_id").alias("__ls"),
                                         F.col("category_id").alias("__lc"))
              .where(F.col("__ls").isNotNull() & F.col("__lc").isNotNull()).distinct()
              .withColumn("__any", F.lit(True)))
    out = missing.join(loaded, (missing["store_id"] == loaded["__ls"])
                       & (missing["category_id"] == loaded["__lc"]), "left")
    return out.select("store_id", "category_id",
                      F.coalesce(F.col("__any"), F.lit(False)).alias("any_loaded"))


def stale_statuses(versions: DataFrame, status: DataFrame, scope: DataFrame, first: DataFrame) -> DataFrame:
    """Versions in force that a refresh leaves as they are, because it finds no status for their store
    and category, and why: the category is out of scope, the store has no qualifying
    submission, or no status rule applies."""
    pair = ["store_id", "category_id"]
    stale = versions.join(status.where(F.col("status").isNotNull()).select(*pair), pair, "left_anti")
    inside = scope.select("category_id").distinct().withColumn("in_scope", F.lit(True))
    began = first.select(*pair).distinct().withColumn("submitted", F.lit(True))
    judged = stale.join(inside, "category_id", "left").join(began, pair, "left")
    reason = (F.when(F.col("in_scope").isNull(), "out_of_scope").when(F.col("submitted").isNull(), "no_submission")
              .otherwise("unclassified"))
    return judged.select("row_id", *pair, F.col("attribute_value").alias("status"), "valid_from", reason.alias("reason"))


def consolidated_status(history: DataFrame, types: DataFrame) -> DataFrame:
    """The scan status of each store and category as one timeline: where versions
    overlap, the latest decision holds (see ``consolidate_versions``)."""
    a = type_ids(types, "ATTRIBUTE", SCAN_STATUS_ATTRIBUTE)
    h = active_rows(history).join(a, F.col("attribute_type_id") == a["type_id"], "left_semi")
    rows = consolidate_versions(h, ["store_id", "category_id"], "attribute_value")
    return rows.withColumnRenamed("attribute_value", "status")


def store_status_timeline(history: DataFrame, types: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each store's scan status per category on every sales-cycle month start:
    the versions valid at that instant (overlapping versions give several rows).

    Versions are spread over the calendar months they cover, clipped to the
    calendar's span, and joined to the month starts on the month plus the
    exact interval test, so no version is paired with every period."""
    a = type_ids(types, "ATTRIBUTE", SCAN_STATUS_ATTRIBUTE)
    h = active_rows(history).where(F.col("valid_from").isNotNull() & F.col("valid_to").isNotNull())
    h = h.join(a, h["attribute_type_id"] == a["type_id"], "left_semi")
    mm = periods_of_type(calendar, types, "MM").select(
        F.col("code").alias("period_code"), F.col("start_at").alias("period_start"))
    span = mm.agg(F.min("period_start").alias("__lo"), F.max("period_start").alias("__hi"))
    lo_hi = span.first()
    if lo_hi is None or lo_hi["__lo"] is None:
        return h.select("store_id", "category_id", F.lit(None).cast("string").alias("period_code"),
                        F.lit(None).cast("timestamp_ntz").alias("period_start"),
                        F.col("attribute_value").alias("status"), "row_id").limit(0)
    lo, hi = ntz_lit(lo_hi["__lo"]), ntz_lit(lo_hi["__hi"])
    first = F.greatest(F.col("valid_from"), lo)
    last = F.least(F.col("valid_to"), hi)
    spread = h.where(first <= last).withColumn("__month", F.explode(F.sequence(
        F.trunc(F.to_date(first), "month"), F.trunc(F.to_date(last), "month"),
        F.expr("INTERVAL 1 MONTH"))))
    points = mm.withColumn("__pmonth", F.trunc(F.to_date("period_start"), "month"))
    joined = spread.join(points, (spread["__month"] == points["__pmonth"])
                         & points["period_start"].between(spread["valid_from"], spread["valid_to"]),
                         "inner")
    return joined.select("store_id", "category_id", "period_code", "period_start",
                         F.col("attribute_value").alias("status"), "row_id")
