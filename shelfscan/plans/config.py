"""Scan configuration: the active XML setting that lists, per category, the
placeholder material ids standing for unrecognised own-brand and other-brand
products, and the first submission date from which a category's scan status
is maintained.

Every configuration table here is bounded by one setting document (or by the
small company table), so joins against it are cheap; Spark still chooses the
join strategy from measured sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscan.functions.columns import (
    SIGNED_INTEGER,
    code_prefix,
    is_blank,
    norm_code,
    ntz_lit,
    parse_iso, require_iso,
    to_int_or_zero,
)
from shelfscan.operators.relational import active_rows, hierarchy_lookup
from shelfscan.sources.settings import scalar_lookup
from shelfscan.sources.xml import shred_elements

SCAN_CONFIG_SETTING = "SCAN-UNMATCHED-MATERIALID"

# Attributes of a scan Config element: output column -> attribute name.
CONFIG_ATTRIBUTES = {
    "code": "CategoryCompanyObjectCode",
    "own_text": "OPCOMaterialID",
    "other_text": "AOMMaterialID",
    "cutoff_text": "FirstChainSubmittedDate",
}


def _one_active_setting(settings: DataFrame, name: str) -> DataFrame:
    """The active setting rows named ``name``: one row holding a count, the
    setting id and the document. Fails the job when several rows qualify."""
    rows = active_rows(settings).where(F.col("name") == F.lit(name))
    agg = rows.agg(F.count(F.lit(1)).alias("n"), F.max("setting_id").alias("setting_id"),
                   F.max("xml").alias("xml"))
    guard = F.when(F.col("n") > 1, F.raise_error(F.lit(
        f"several active settings are named {name}")))
    return agg.select(
        F.lit(name).alias("name"),
        F.coalesce(guard.cast("string"), F.col("setting_id")).alias("setting_id"),
        F.col("xml"), F.col("n"))


def setting_lookup(settings: DataFrame, name: str = SCAN_CONFIG_SETTING) -> DataFrame:
    """The XML of the one active setting named ``name``: always one row, with
    NULL xml when there is none; the job fails when several are active."""
    xml = scalar_lookup(settings, F.col("active") & (F.col("name") == F.lit(name)), "xml",
                        f"active setting {name}")
    return xml.select(F.lit(name).alias("name"), "xml")


def config_xml_shred(settings: DataFrame) -> DataFrame:
    """Every ``//ScanData/Config`` element of every stored setting document,
    active or not, as raw attribute text. Broken documents give no rows."""
    docs = settings.where(F.col("xml").isNotNull())
    shredded = shred_elements(docs, "xml", "ScanData", "Config", CONFIG_ATTRIBUTES,
                              keep=["setting_id", "name", "active"])
    return shredded.where(F.col("node_index").isNotNull()).select(
        "setting_id", "name", "active", "node_index",
        "code", "own_text", "other_text", "cutoff_text")


def _active_config_nodes(settings: DataFrame, name: str) -> DataFrame:
    doc = _one_active_setting(settings, name).where(F.col("xml").isNotNull())
    shredded = shred_elements(doc, "xml", "ScanData", "Config", CONFIG_ATTRIBUTES,
                              keep=["setting_id"])
    broken = F.when(~F.col("well_formed"), F.raise_error(F.concat(
        F.lit(f"setting {name} ("), F.col("setting_id"), F.lit(") is not well-formed XML"))))
    return (shredded.withColumn("__ok", F.coalesce(broken.cast("boolean"), F.lit(True)))
            .where(F.col("__ok") & F.col("node_index").isNotNull()).drop("__ok"))


def _material_id(text: str, setting_id: Column, attribute: str) -> Column:
    """Integer placeholder id; missing -> NULL, empty -> 0, anything else
    that is not an integer (blanks too) fails the job naming the setting."""
    value = to_int_or_zero(text)
    bad = F.col(text).isNotNull() & value.isNull()
    return F.when(bad, F.raise_error(F.concat(
        F.lit(f"{SCAN_CONFIG_SETTING} setting "), setting_id,
        F.lit(f": {attribute} is not an integer: '"), F.col(text), F.lit("'")))
    ).otherwise(value).cast("bigint")


def _active_companies(company: DataFrame) -> DataFrame:
    return active_rows(company).select(
        F.col("company_id"), norm_code("code").alias("__code"), F.col("code").alias("__raw"),
        F.col("object_type"))


def placeholder_config(settings: DataFrame, company: DataFrame,
                       name: str = SCAN_CONFIG_SETTING) -> DataFrame:
    """One row per configured category of the active scan config:
    code, own and other placeholder ids, cutoff and the category's company id
    (NULL when no active company object has the code)."""
    nodes = _active_config_nodes(settings, name)
    typed = nodes.select(
        "node_index", "code",
        _material_id("own_text", F.col("setting_id"), "OPCOMaterialID").alias("own_material_id"),
        _material_id("other_text", F.col("setting_id"), "AOMMaterialID").alias("other_material_id"),
        require_iso("cutoff_text", "FirstChainSubmittedDate").alias("cutoff"))
    comp = _active_companies(company).select(F.col("company_id").alias("category_id"), "__code")
    joined = typed.join(comp, norm_code(typed["code"]) == comp["__code"], "left")
    return joined.select("code", "own_material_id", "other_material_id", "cutoff",
                         "category_id", "node_index")


def status_scope(settings: DataFrame, company: DataFrame,
                 name: str = SCAN_CONFIG_SETTING) -> DataFrame:
    """Categories whose scan status is maintained: configured with a cutoff
    and resolvable to an active category and its active parent company (the
    company whose code is the category code's first 7 characters)."""
    nodes = _active_config_nodes(settings, name).where(~is_blank("cutoff_text"))
    out = hierarchy_lookup(nodes, company, "code", 7)
    return out.select("code", "category_id", "company_id",
                      require_iso("cutoff_text", "FirstChainSubmittedDate").alias("cutoff"))


def checked_cutoffs(settings: DataFrame, name: str = SCAN_CONFIG_SETTING) -> DataFrame:
    """The cutoff of every configured category that has one, known or not; an unreadable one fails the job."""
    nodes = _active_config_nodes(settings, name).where(~is_blank("cutoff_text"))
    return nodes.select("code", require_iso("cutoff_text", "FirstChainSubmittedDate").alias("cutoff"))


def category_parent_lookup(company: DataFrame) -> DataFrame:
    """Every active category object with its parent company, found through the
    first 7 characters of the category code."""
    comp = _active_companies(company)
    cats = comp.where(norm_code("object_type") == "CATEGORY")
    parents = comp.where(norm_code("object_type") == "COMPANY").select(
        F.col("company_id").alias("parent_company_id"), F.col("__raw").alias("parent_code"),
        F.col("__code").alias("__pcode"))
    out = cats.join(parents, norm_code(code_prefix(cats["__raw"], 7)) == parents["__pcode"], "left")
    return out.select(F.col("company_id").alias("category_id"),
                      F.col("__raw").alias("category_code"), "parent_company_id", "parent_code")


def config_conversion_errors(settings: DataFrame, interface: str, procedure: str,
                             user: str, at) -> DataFrame:
    """Error-log rows: one per stored document that is not well-formed, and
    one per scan Config value that cannot be converted (a placeholder id that
    is not an integer, a cutoff that is not an ISO 8601 date-time)."""
    docs = settings.where(F.col("xml").isNotNull())
    shredded = shred_elements(docs, "xml", "ScanData", "Config", CONFIG_ATTRIBUTES,
                              keep=["setting_id"])
    broken = shredded.where(~F.col("well_formed")).select(
        "setting_id", F.lit(None).cast("string").alias("attribute"),
        F.lit(None).cast("string").alias("value"),
        F.concat(F.lit("document is not well-formed XML: "), F.col("parse_error")).alias("message"))
    nodes = shredded.where(F.col("node_index").isNotNull())
    values = nodes.select("setting_id", "node_index", F.explode(F.array(
        F.struct(F.lit("OPCOMaterialID").alias("attribute"), F.col("own_text").alias("value"),
                 F.lit("int").alias("kind")),
        F.struct(F.lit("AOMMaterialID").alias("attribute"), F.col("other_text").alias("value"),
                 F.lit("int").alias("kind")),
        F.struct(F.lit("FirstChainSubmittedDate").alias("attribute"),
                 F.col("cutoff_text").alias("value"), F.lit("ts").alias("kind")))).alias("v"))
    v = F.col("v.value")
    bad_int = (F.col("v.kind") == "int") & v.isNotNull() & (v != "") & ~v.rlike(SIGNED_INTEGER)
    bad_int = bad_int | ((F.col("v.kind") == "int") & v.rlike(SIGNED_INTEGER)
                         & F.trim(v).try_cast("bigint").isNull())
    bad_ts = (F.col("v.kind") == "ts") & ~is_blank(v) & parse_iso(v).isNull()
    conv = values.where(bad_int | bad_ts).select(
        "setting_id", F.col("v.attribute").alias("attribute"), v.alias("value"),
        F.concat(F.lit("Config element "), F.col("node_index").cast("string"), F.lit(": "),
                 F.col("v.attribute"), F.lit(" value '"), v,
                 F.when(F.col("v.kind") == "int", F.lit("' is not an integer"))
                 .otherwise(F.lit("' is not an ISO 8601 date-time"))).alias("message"))
    rows = broken.unionByName(conv)
    return rows.select(
        F.lit(interface).alias("interface"), F.lit(procedure).alias("procedure"), "message",
        F.lit(None).cast("int").alias("line"), F.lit(None).cast("int").alias("state"),
        F.lit(None).cast("int").alias("severity"), F.lit(user).alias("created_by"),
        ntz_lit(at).alias("created_at"), "setting_id", "attribute", "value")


def config_placeholder_conflicts(config: DataFrame, sku: DataFrame) -> DataFrame:
    """Placeholder ids of the active config that are real products, or that
    serve more than one (category code, role) pair."""
    uses = config.select(F.explode(F.array(
        F.struct(F.col("own_material_id").alias("material_id"), F.lit("own").alias("role"),
                 F.col("code").alias("code")),
        F.struct(F.col("other_material_id").alias("material_id"), F.lit("other").alias("role"),
                 F.col("code").alias("code")))).alias("u")).select("u.*")
    uses = uses.where(F.col("material_id").isNotNull())
    per_id = uses.groupBy("material_id").agg(
        F.count_distinct(F.struct(norm_code("code"), F.col("role"))).alias("uses"),
        F.array_sort(F.collect_set("code")).alias("codes"))
    skus = sku.select("material_id").where(F.col("material_id").isNotNull()).distinct() \
        .withColumn("__in", F.lit(True))
    out = per_id.join(skus, ["material_id"], "left").withColumn(
        "in_sku", F.coalesce(F.col("__in"), F.lit(False)))
    return out.where(F.col("in_sku") | (F.col("uses") >= 2)).select(
        "material_id", "in_sku", "uses", "codes")
