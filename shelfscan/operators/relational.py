"""Filters, joins, rollups and set operations with the NULL rules the
reporting jobs need.

Two equality rules appear throughout and are kept apart on purpose:
plain equality (a NULL key part never matches, used by every "already
loaded?" test) and null-safe equality (NULLs group together, used by
DISTINCT and GROUP BY).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscan.functions.columns import literal, norm_code, ntz_lit


# --- filters and predicates -------------------------------------------------

def active_rows(df: DataFrame, column: str = "active") -> DataFrame:
    """Rows whose active flag is true; false and NULL are both dropped."""
    return df.where(F.col(column))


def filter_codes(df: DataFrame, column: str, codes: Iterable[str]) -> DataFrame:
    """Rows whose code is one of ``codes``, ignoring case and trailing spaces."""
    wanted = sorted({c.upper().rstrip() for c in codes})
    return df.where(norm_code(column).isin(wanted))


def changed_rows(df: DataFrame, new: str, old: str) -> DataFrame:
    """Rows whose new value differs from the old; a NULL old value counts as
    empty text and a NULL new value never counts as a change."""
    return df.where(F.col(new) != F.coalesce(F.col(old), F.lit("")))


def audit_stamp(df: DataFrame, at, user: str) -> DataFrame:
    """Add the four audit columns as constants of one run."""
    ts = ntz_lit(at)
    return df.withColumns({
        "created_at": ts, "created_by": F.lit(user),
        "updated_at": ts, "updated_by": F.lit(user),
    })


def classify(rules: Sequence[tuple[Column, Column | str]]) -> Column:
    """Ordered CASE: the first rule whose condition holds gives the value;
    NULL when none does (there is deliberately no ELSE)."""
    expr = None
    for cond, value in rules:
        val = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    return expr


# --- joins ------------------------------------------------------------------

def hierarchy_lookup(df: DataFrame, dim: DataFrame, code: str, prefix_len: int = 7,
                     id_name: str = "category_id", parent_name: str = "company_id") -> DataFrame:
    """Resolve a code and its prefix parent against active dimension rows
    (codes compare ignoring case and trailing spaces). Rows keep both ids or
    are dropped when either is missing."""
    d = dim.where(F.col("active")).select(F.col("company_id"), norm_code("code").alias("__c"))
    own = d.select(F.col("company_id").alias(id_name), F.col("__c").alias("__own"))
    par = d.select(F.col("company_id").alias(parent_name), F.col("__c").alias("__par"))
    out = df.join(own, norm_code(df[code]) == own["__own"], "inner")
    out = out.join(par, norm_code(F.substring(out[code], 1, prefix_len)) == par["__par"], "inner")
    return out.drop("__own", "__par")


def any_key_join(df: DataFrame, dim: DataFrame, key: str, columns: Sequence[str],
                 keep: Sequence[str]) -> DataFrame:
    """Join rows to dimension rows where ``key`` equals any of ``columns``,
    with one boolean per column telling which matched (``matched_<column>``).

    The dimension is unpivoted to (value, column) and rolled up per
    (dimension row, value), so the join is a plain equi join instead of a
    nested loop over an OR condition; a row matching several columns of one
    dimension row still gives one output row. The dimension must be small: it is broadcast."""
    row_id = "__dim_row"
    d = dim.select(*keep, *columns).withColumn(row_id, F.monotonically_increasing_id())
    longer = d.select(row_id, *keep, F.explode(F.array(*[
        F.struct(F.col(c).alias("v"), F.lit(c).alias("c")) for c in columns])).alias("__u"))
    rolled = (longer.where(F.col("__u.v").isNotNull())
              .groupBy(row_id, *keep, F.col("__u.v").alias("__v"))
              .agg(*[F.bool_or(F.col("__u.c") == c).alias(f"matched_{c}") for c in columns]))
    out = df.join(F.broadcast(rolled), df[key] == rolled["__v"], "inner")
    return out.drop("__v", row_id)


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` with no row of ``other`` of equal keys. A NULL key part
    never matches, so such rows always survive."""
    return df.join(other.select(*keys), list(keys), "left_anti")


def guarded_anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str],
                      guard: Column) -> DataFrame:
    """Anti join whose ON clause also holds a condition on the left row.

    Rows failing ``guard`` can never match, so they always survive; this is
    not the same as filtering them out first."""
    o = other.select(*[F.col(k).alias(f"__o_{k}") for k in keys])
    cond = reduce(lambda a, b: a & b, [df[k] == o[f"__o_{k}"] for k in keys]) & guard
    return df.join(o, cond, "left_anti")


# --- rollups ----------------------------------------------------------------

def flag_rollup(df: DataFrame, keys: Sequence[str],
                conditions: dict[str, Column]) -> DataFrame:
    """Per group, whether any row meets each condition; never NULL.

    The conditions are packed into one integer bit mask per row and rolled up
    with a single ``bit_or``, so the aggregation keeps one small buffer per
    group however many flags it computes (up to 62)."""
    rolled = df.groupBy(*keys).agg(F.bit_or(flag_mask(conditions)).alias("__flags"))
    return rolled.select(*keys, *mask_flags(F.col("__flags"), list(conditions)))


def flag_mask(conditions: dict[str, Column]) -> Column:
    """The conditions as one integer, the first in its lowest bit; a NULL condition is not met."""
    if len(conditions) > 62:
        raise ValueError("at most 62 flags per rollup")
    return reduce(lambda a, b: a.bitwiseOR(b), [
        F.when(F.coalesce(c, F.lit(False)), F.lit(1 << i)).otherwise(F.lit(0)).cast("long")
        for i, c in enumerate(conditions.values())])


def mask_flags(mask: Column, names: Sequence[str]) -> list[Column]:
    """The lowest bits of ``mask`` as boolean columns."""
    return [(mask.bitwiseAND(F.lit(1 << i)) != 0).alias(n) for i, n in enumerate(names)]


# --- set operations ---------------------------------------------------------

def prefer_rows(df: DataFrame, key: str, flag: str) -> DataFrame:
    """All rows of a key's best tier: its ``flag``-true rows if it has any,
    otherwise its ``flag``-false rows. NULL flags are dropped.

    Written as a semi/anti join against the distinct keys that have a true
    row, not as a window: a key holding a large share of the rows is then
    split by adaptive skew handling instead of landing in one task."""
    known = df.where(F.col(flag).isNotNull())
    preferred = known.where(F.col(flag))
    keys_with_preferred = preferred.select(key).distinct()
    rest = known.where(~F.col(flag)).join(keys_with_preferred, [key], "left_anti")
    return preferred.unionByName(rest)


def incremental_union(feeds: Sequence[DataFrame], target: DataFrame, keys: Sequence[str],
                      guard: Column | str, feed_names: Sequence[str] | None = None,
                      guard_target: Column | str | None = None) -> DataFrame:
    """New distinct rows from ordered feeds; each feed is checked against the
    target plus the rows the earlier feeds added.

    ``guard`` is a left-side condition inside the anti join (rows failing it
    always pass). ``guard_target`` filters which target rows can block.
    When ``feed_names`` is given a ``feed`` column tells the source."""
    blockers = target if guard_target is None else target.where(guard_target)
    blockers = blockers.select(*keys)
    added: list[DataFrame] = []
    for i, feed in enumerate(feeds):
        cand = feed.distinct()
        g = F.col(guard) if isinstance(guard, str) else guard
        new = guarded_anti_join(cand, blockers, keys, g)
        if feed_names is not None:
            new = new.withColumn("feed", F.lit(feed_names[i]))
        added.append(new)
        # Later feeds also see what this feed adds. Only rows passing the
        # guard can block, and those either were blocked already or were
        # added, so the feed's own guarded keys are the exact addition.
        blockers = blockers.unionByName(cand.where(g).select(*keys))
    return reduce(lambda a, b: a.unionByName(b), added)


def value_bytes(df: DataFrame) -> int:
    """About how many bytes the values of ``df`` take in memory: 16 a value
    plus the length of texts, added up in one partially aggregated pass."""
    texts = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in df.schema
             if f.dataType.typeName() == "string"]
    width = reduce(lambda a, b: a + b, texts, F.lit(16 * len(df.columns)))
    return df.agg(F.sum(width)).first()[0] or 0


def attach_context(df: DataFrame, contexts: Sequence, columns: Sequence[str]) -> DataFrame:
    """Give every row the values of a small context table's rows (collected),
    as literal columns: each row once per context row, in one pass; no rows
    when the context is empty."""
    if not contexts:
        return df.withColumns({c: F.lit(None) for c in columns}).limit(0)
    rows = [F.struct(*[literal(row[c]).alias(c) for c in columns]) for row in contexts]
    return df.select("*", F.inline(F.array(*rows)))


def same_values(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Join condition: equal in all ``keys``, where NULLs are equal too."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def repeat_rows(df: DataFrame, times: str, at_once: int = 4096) -> DataFrame:
    """Each row as often as its column ``times`` says, which is dropped. Repeated in two
    steps, so that no row ever carries more than a few thousand copies of itself."""
    rounds = df.where(F.col(times) > 0).withColumn(
        "__round", F.explode(F.sequence(F.lit(0), F.expr(f"({times} - 1) div {at_once}"))))
    copies = F.least(F.lit(at_once), F.col(times) - F.col("__round") * at_once).cast("int")
    return rounds.withColumn("__copy", F.explode(F.sequence(F.lit(1), copies))).drop("__round", "__copy", times)


def materialize_small(df: DataFrame) -> DataFrame:
    """Compute a table that one configuration document bounds once, and keep it
    as a local relation that later joins use without recomputing it."""
    return df.sparkSession.createDataFrame(df.collect(), df.schema)
