"""Declared schemas of every input and output table.

Inputs are always read with these schemas, never inferred, so a file with a
drifting type fails at read time instead of changing results downstream.
Timestamps carry no time zone (``timestamp_ntz``).
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, B, TS, I = StringType(), LongType(), BooleanType(), TimestampNTZType(), IntegerType()

AUDIT = (("created_at", TS), ("created_by", S), ("updated_at", TS), ("updated_by", S))

SCAN_LINE = _schema(
    ("submitter", L), ("store_id", S), ("week_end", TS), ("submitted_at", TS),
    ("material_id", L), ("active", B),
)

TABLES: dict[str, StructType] = {
    "scan_matched": SCAN_LINE,
    "scan_unmatched": SCAN_LINE,
    "sku_detail": _schema(("material_id", L), ("category_id", S), ("own_brand", B)),
    "system_setting": _schema(("setting_id", S), ("name", S), ("xml", S), ("active", B)),
    "company_object": _schema(
        ("company_id", S), ("code", S), ("name", S), ("object_type", S), ("active", B)),
    "type_code": _schema(
        ("type_id", S), ("kind", S), ("code", S), ("description", S), ("active", B)),
    "fiscal_calendar": _schema(
        ("period_id", S), ("period_type_id", S), ("code", S), ("start_at", TS),
        ("end_at", TS), ("active", B)),
    "initiative": _schema(
        ("initiative_id", S), ("company_id", S), ("type_id", S), ("subtype_id", S),
        ("name", S), ("end_sell_at", TS), ("end_at", TS), ("active", B)),
    "store_enrolment": _schema(
        ("enrolment_id", S), ("store_id", S), ("initiative_id", S), ("brand_company_id", S),
        ("status", S), ("valid_from", TS), ("valid_to", TS), ("active", B)),
    "store_attribute": _schema(
        ("row_id", S), ("store_id", S), ("category_id", S), ("attribute_type_id", S),
        ("attribute_value", S), ("valid_from", TS), ("valid_to", TS), ("active", B), *AUDIT),
    "submitter_reporting": _schema(
        ("submitter", L), ("week_end", TS), ("submitted_at", TS), ("active", B), *AUDIT),
    "retail_reporting": _schema(
        ("submitter", L), ("store_id", S), ("week_end", TS), ("submitted_at", TS),
        ("category_id", S), ("own_reported", B), ("other_reported", B), ("active", B), *AUDIT),
}

# First submissions as kept up to date between deliveries.
FIRST_SUBMISSION = _schema(("store_id", S), ("company_id", S), ("category_id", S), ("first_submitted_at", TS),
                           ("found_on", DateType()), ("revisions", L))

ERROR_LOG = _schema(
    ("interface", S), ("procedure", S), ("message", S), ("line", I), ("state", I),
    ("severity", I), ("created_by", S), ("created_at", TS), ("setting_id", S),
    ("attribute", S), ("value", S),
)

SUBMITTER_REPORTING_COLUMNS = [f.name for f in TABLES["submitter_reporting"].fields]
RETAIL_REPORTING_COLUMNS = [f.name for f in TABLES["retail_reporting"].fields]
STORE_ATTRIBUTE_COLUMNS = [f.name for f in TABLES["store_attribute"].fields]
