"""The two reporting loads.

Submitter load: which submitter sent which week, and when. Each feed's
distinct (submitter, week_end, submitted_at, active) tuples are appended
unless an active target row already holds the key (plain equality, so a NULL
key part never matches) and the tuple itself is active; the unmatched feed
also sees what the matched feed added.

Retail load: per store submission and category, whether own-brand and
other-brand products were reported. Lines whose product is known are rolled
up by the product's category (``matched_flags``); lines carrying a configured
placeholder id upgrade those rows or, where a store submission has only
placeholders in a category, add rows of their own (``placeholder_rows``).
Submissions with an active loaded row are skipped, whatever their category.

Key lists differ between steps; they are named once below and never merged.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscan.operators.bundles import distinct_values, merge_masks, unbundle
from shelfscan.operators.relational import (
    active_rows,
    any_key_join,
    audit_stamp,
    flag_mask,
    flag_rollup,
    incremental_union,
    mask_flags,
    prefer_rows,
    value_bytes,
)
from shelfscan.schemas import RETAIL_REPORTING_COLUMNS, SUBMITTER_REPORTING_COLUMNS

# A submitter load tuple.
SUBMITTER_KEY = ["submitter", "week_end", "submitted_at"]
# A store submission, the unit the retail load skips when already loaded.
SUBMISSION_KEY = ["submitter", "store_id", "week_end", "submitted_at"]
# A reporting row: a store submission and category.
REPORT_KEY = SUBMISSION_KEY + ["category_id"]
# Placeholder evidence ignores the submitter: any submitter's placeholder line
# for the same store, week, submission time and category counts.
CROSS_SUBMITTER_KEY = ["store_id", "week_end", "submitted_at", "category_id"]
# What all keys of the retail load share. Rows dealt out by it once need no further shuffle.
SHARED_KEY = ["store_id", "week_end", "submitted_at"]
LINE_COLUMNS = SUBMISSION_KEY + ["material_id"]

FEEDS = ("scan_matched", "scan_unmatched")


# --- submitter load ---------------------------------------------------------

def feed_submissions_distinct(matched: DataFrame, unmatched: DataFrame) -> DataFrame:
    """Per feed, the distinct (submitter, week_end, submitted_at, active)
    tuples the submitter load reads, with how many lines carry each."""
    cols = SUBMITTER_KEY + ["active"]
    parts = [df.groupBy(*cols).agg(F.count(F.lit(1)).alias("lines"))
             .withColumn("feed", F.lit(name))
             for name, df in zip(FEEDS, (matched, unmatched))]
    return parts[0].unionByName(parts[1]).select("feed", *cols, "lines")


def submitter_load_rows(matched: DataFrame, unmatched: DataFrame, target: DataFrame) -> DataFrame:
    """Tuples the submitter load adds, with the ``feed`` that adds each."""
    feeds = [f.select(*SUBMITTER_KEY, "active") for f in (matched, unmatched)]
    return incremental_union(feeds, target, SUBMITTER_KEY, guard="active",
                             feed_names=FEEDS, guard_target=F.col("active"))


def submitter_reporting_load(matched: DataFrame, unmatched: DataFrame, target: DataFrame,
                             at, user: str, with_feed: bool = False) -> DataFrame:
    """Rows the submitter load appends to submitter_reporting at time ``at``."""
    rows = audit_stamp(submitter_load_rows(matched, unmatched, target), at, user)
    cols = SUBMITTER_REPORTING_COLUMNS + (["feed"] if with_feed else [])
    return rows.select(*cols)


# --- retail load ------------------------------------------------------------

def reporting_lines(matched: DataFrame, unmatched: DataFrame) -> DataFrame:
    """Active lines the retail load reads, tagged with their ``feed``: all
    active matched lines, and active unmatched lines that name a store.
    Not made distinct: every rollup below is duplicate-insensitive."""
    m = active_rows(matched).select(*LINE_COLUMNS).withColumn("feed", F.lit(FEEDS[0]))
    u = (active_rows(unmatched).where(F.col("store_id").isNotNull())
         .select(*LINE_COLUMNS).withColumn("feed", F.lit(FEEDS[1])))
    return m.unionByName(u)


def scan_reporting_union(matched: DataFrame, unmatched: DataFrame) -> DataFrame:
    """The distinct active lines of each feed, as one bag (a line sent in
    both feeds appears twice)."""
    return distinct_lines(reporting_lines(matched, unmatched)).select(*LINE_COLUMNS)


def submission_materials(lines: DataFrame) -> DataFrame:
    """Per store submission and feed, the distinct material ids of its lines as ``values``."""
    return distinct_values(lines, [*SUBMISSION_KEY, "feed"], "material_id", SUBMISSION_KEY)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """The distinct lines of each feed."""
    return unbundle(submission_materials(lines), "material_id")


def material_dimension(sku: DataFrame) -> DataFrame:
    """Product rows used for reporting: a material's own-brand rows when it has
    any, otherwise its other-brand rows; NULL own_brand rows are dropped."""
    return prefer_rows(sku.select("material_id", "category_id", "own_brand"),
                       "material_id", "own_brand")


def _configured_categories(config: DataFrame) -> DataFrame:
    return (config.where(F.col("category_id").isNotNull())
            .select(F.col("category_id").alias("__cfg_cat")).distinct()
            .withColumn("__configured", F.lit(True)))


def _placeholder_ids(config: DataFrame) -> DataFrame:
    """Config rows unpivoted to one row per (config row, placeholder id) with
    role flags; an id used for both roles of a row gives one row."""
    longer = config.select("node_index", "code", "category_id", F.explode(F.array(
        F.struct(F.col("own_material_id").alias("pid"), F.lit(True).alias("own"),
                 F.lit(False).alias("other")),
        F.struct(F.col("other_material_id").alias("pid"), F.lit(False).alias("own"),
                 F.lit(True).alias("other")))).alias("p"))
    return (longer.where(F.col("p.pid").isNotNull())
            .groupBy("node_index", "code", "category_id", F.col("p.pid").alias("material_id"))
            .agg(F.bool_or("p.own").alias("matched_own"),
                 F.bool_or("p.other").alias("matched_other")))


# The product lookup is broadcast if the product table's ids take at most so many bytes.
LOOKUP_BROADCAST_BYTES = 64 * 2**20


def material_roles(sku: DataFrame, config: DataFrame) -> DataFrame:
    """What a scanned material id stands for, one row per (material,
    category, kind): ``kind='sku'`` rows come from the product dimension
    (with ``own_brand`` and whether the category is configured),
    ``kind='ph'`` rows from the placeholder ids of the scan config."""
    cfg = _configured_categories(config)
    dim = material_dimension(sku).distinct()  # repeated products would multiply the lines
    dim = dim.join(cfg, dim["category_id"] == cfg["__cfg_cat"], "left").select(
        "material_id", "category_id", F.lit("sku").alias("kind"), "own_brand",
        F.coalesce(F.col("__configured"), F.lit(False)).alias("configured"),
        F.lit(False).alias("ph_own"), F.lit(False).alias("ph_other"))
    ph = (_placeholder_ids(config)
          .groupBy("material_id", "category_id")
          .agg(F.bool_or("matched_own").alias("ph_own"),
               F.bool_or("matched_other").alias("ph_other"))
          .select("material_id", "category_id", F.lit("ph").alias("kind"),
                  F.lit(None).cast("boolean").alias("own_brand"),
                  F.lit(False).alias("configured"), "ph_own", "ph_other"))
    return dim.unionByName(ph)


def _role_flags() -> dict[str, Column]:
    """What one row of ``material_roles`` says about its category."""
    sku_row = F.col("kind") == "sku"
    ph_row = F.col("kind") == "ph"
    return {
        "has_sku": sku_row,
        "own_sku": sku_row & F.col("own_brand"),
        "other_sku": sku_row & ~F.col("own_brand") & F.col("configured"),
        "has_ph": ph_row,
        "ph_own": ph_row & F.col("ph_own"),
        "ph_other": ph_row & F.col("ph_other"),
    }


# So many categories share one bit mask, each with the flags above.
BLOCK_CATEGORIES = 10


def report_groups(lines: DataFrame, sku: DataFrame, config: DataFrame,
                  broadcast_bytes: int = LOOKUP_BROADCAST_BYTES, evidence: bool = False) -> DataFrame:
    """One pass over the scan lines: join each line to what its material
    stands for and roll up per submitter, store submission and category.

    The lookup is broadcast when the measured size of the product table allows
    it. Each line then becomes a bit mask of its categories' flags, and the masks of a
    submission are merged before they are shuffled once, by the key that all later
    steps share. With a larger lookup the join is shuffled, its hot material ids are
    split by adaptive execution, and the rollup aggregates partially before its own shuffle.

    Flags: ``has_sku``/``own_sku``/``other_sku`` describe known products,
    ``has_ph``/``ph_own``/``ph_other`` the placeholder lines. With ``evidence`` come
    those of ``with_cross_submitter_evidence``."""
    roles, flags = material_roles(sku, config), _role_flags()
    if value_bytes(sku.select("material_id", "category_id")) > broadcast_bytes:
        groups = flag_rollup(lines.join(roles.hint("merge"), ["material_id"], "inner"), REPORT_KEY, flags)
        return with_cross_submitter_evidence(groups) if evidence else groups

    number = F.dense_rank().over(Window.orderBy("category_id")) - 1
    numbered = roles.select("material_id", "category_id", flag_mask(flags).alias("flags"), number.alias("number")).select(
        "material_id", "category_id", "flags", F.floor(F.col("number") / BLOCK_CATEGORIES).alias("block"),
        (F.col("number") % BLOCK_CATEGORIES * len(flags)).alias("shift"))
    masks = numbered.groupBy("material_id", "block").agg(
        F.bit_or(F.call_function("shiftleft", F.col("flags"), F.col("shift"))).alias("mask"))
    categories = numbered.select("category_id", "block", "shift").distinct()

    merged = merge_masks(lines.join(F.broadcast(masks), "material_id"), SUBMISSION_KEY, "block", "mask")
    packed = merged.repartition(*SHARED_KEY).groupBy(*SUBMISSION_KEY, "block").agg(F.bit_or("mask").alias("mask"))
    if evidence:
        packed = _with_evidence(packed, [*SHARED_KEY, "block"], [*SUBMISSION_KEY, "block"],
                                {"seen": (F.bit_or, "mask", F.lit(0).cast("long"))})
    found = packed.join(F.broadcast(categories), "block")
    of_category = lambda c: F.call_function("shiftright", F.col(c), F.col("shift"))
    groups = found.where(of_category("mask").bitwiseAND(F.lit((1 << len(flags)) - 1)) != 0)
    seen = []
    if evidence:
        by_name = dict(zip(flags, mask_flags(of_category("seen"), list(flags))))
        seen = [(F.col("category_id").isNotNull() & by_name[flag]).alias(new) for new, flag in EVIDENCE.items()]
    return groups.select(*REPORT_KEY, *mask_flags(of_category("mask"), list(flags)), *seen)


# What any submitter reported, by the flag that says so.
EVIDENCE = {"ev_own": "ph_own", "ev_other": "ph_other", "ev_sku": "has_sku"}


def _with_evidence(rows: DataFrame, shared: list[str], key: list[str], seen: dict[str, tuple]) -> DataFrame:
    """Add (aggregate, column, value without evidence) of all rows that are equal in ``shared``.

    A window replaces a rollup-and-join. Rows with a NULL in ``shared`` get no evidence; they
    are spread over window partitions by a hash of their full ``key`` (two such
    rows sharing a partition is harmless)."""
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in shared])
    g = rows.withColumn("__spread", F.when(~complete, F.xxhash64(*[F.col(c) for c in key])))
    w = Window.partitionBy(*shared, "__spread")
    added = [F.when(F.col("__spread").isNull(), aggregate(column).over(w)).otherwise(none).alias(new)
             for new, (aggregate, column, none) in seen.items()]
    return g.select("*", *added).drop("__spread")


def with_cross_submitter_evidence(groups: DataFrame) -> DataFrame:
    """Add what any submitter reported for the same store submission and
    category: ``ev_own``/``ev_other`` (placeholders seen) and ``ev_sku``
    (a matched row exists). Rows with a NULL key part get no evidence."""
    return _with_evidence(groups, CROSS_SUBMITTER_KEY, REPORT_KEY,
                          {new: (F.bool_or, flag, F.lit(False)) for new, flag in EVIDENCE.items()})


def matched_flags(lines: DataFrame, sku: DataFrame, config: DataFrame) -> DataFrame:
    """Per store submission and category of known products: whether any
    own-brand product was scanned, and whether any other-brand product of a
    configured category was. Placeholder ids play no part."""
    g = report_groups(lines, sku, config).where("has_sku")
    return g.select(*REPORT_KEY, F.col("own_sku").alias("own_reported"),
                    F.col("other_sku").alias("other_reported"))


def placeholder_flag_upgrade(lines: DataFrame, sku: DataFrame, config: DataFrame) -> DataFrame:
    """Matched rows with flags turned on where any submitter scanned the own
    or other placeholder for the same store submission and category."""
    g = report_groups(lines, sku, config, evidence=True).where("has_sku")
    return g.select(*REPORT_KEY, (F.col("own_sku") | F.col("ev_own")).alias("own_reported"),
                    (F.col("other_sku") | F.col("ev_other")).alias("other_reported"))


def placeholder_rows(lines: DataFrame, sku: DataFrame, config: DataFrame) -> DataFrame:
    """Rows for store submissions whose lines in a category are only
    placeholders. A matched row of any submitter for the same store
    submission and category suppresses them (NULL parts never match)."""
    g = report_groups(lines, sku, config, evidence=True)
    g = g.where(F.col("has_ph") & ~F.col("ev_sku"))
    return g.select(*REPORT_KEY, F.col("ph_own").alias("own_reported"),
                    F.col("ph_other").alias("other_reported"))


def placeholder_line_match(lines: DataFrame, config: DataFrame) -> DataFrame:
    """One row per distinct line (per feed) and config row whose own or other
    placeholder id equals the line's material, with which of the two matched.
    The config is bounded by one setting document, so it is broadcast: a placeholder
    id that a large share of the lines carries never gathers in one task. Only
    the lines with a placeholder are made distinct."""
    ids = _placeholder_ids(config).select("material_id").distinct()
    found = distinct_lines(lines.join(F.broadcast(ids), "material_id", "left_semi"))
    hits = any_key_join(found, config.distinct(), "material_id", ["own_material_id", "other_material_id"],
                        keep=["node_index", "code", "category_id"])
    hits = hits.withColumnRenamed("matched_own_material_id", "matched_own") \
        .withColumnRenamed("matched_other_material_id", "matched_other")
    return hits.select("feed", *LINE_COLUMNS, "code", "category_id", "matched_own", "matched_other", "node_index")


def retail_candidates(lines: DataFrame, sku: DataFrame, config: DataFrame, with_source: bool = True) -> DataFrame:
    """All reporting rows of one retail load before the already-loaded test:
    upgraded matched rows and placeholder-only rows, tagged with ``source``, or
    without it the distinct ones. One rollup produces both, so the scan lines are read once."""
    g = report_groups(lines, sku, config, evidence=True)

    def row(source: str, own, other):
        tag = [F.lit(source).alias("source")] if with_source else []
        return F.struct(own.alias("own_reported"), other.alias("other_reported"), *tag)

    m = F.when(F.col("has_sku"), row("matched", F.col("own_sku") | F.col("ev_own"), F.col("other_sku") | F.col("ev_other")))
    p = F.when(F.col("has_ph") & ~F.col("ev_sku"), row("placeholder", F.col("ph_own"), F.col("ph_other")))
    # A group gives at most one row of each kind, so equal rows can only meet here.
    rows = F.array_distinct(F.filter(F.array(m, p), lambda x: x.isNotNull()))
    return g.select(*REPORT_KEY, F.inline(rows))


def skip_loaded(candidates: DataFrame, target: DataFrame) -> DataFrame:
    """Drop candidates whose store submission has an active target row
    (category ignored; a NULL key part never matches).

    Joined on the shared key alone, with the submitters as a list, so that the
    candidates stay where the steps before left them."""
    loaded = active_rows(target).groupBy(*SHARED_KEY).agg(F.collect_set("submitter").alias("__loaded_by"))
    known = F.coalesce(F.array_contains("__loaded_by", F.col("submitter")), F.lit(False))
    return candidates.join(loaded, SHARED_KEY, "left").where(~known).select(*candidates.columns)


def retail_reporting_load(matched: DataFrame, unmatched: DataFrame, sku: DataFrame,
                          config: DataFrame, target: DataFrame, at, user: str,
                          with_source: bool = False) -> DataFrame:
    """Rows the retail load appends to retail_reporting at time ``at``."""
    lines = reporting_lines(matched, unmatched)
    new = skip_loaded(retail_candidates(lines, sku, config), target)
    out = audit_stamp(new.withColumn("active", F.lit(True)), at, user)
    return out.select(*RETAIL_REPORTING_COLUMNS, *(["source"] if with_source else []))
