"""Small hand-built tables for the edge-case tests (all values made up)."""

from __future__ import annotations

import datetime as dt

from shelfscan.schemas import TABLES
from shelfscan.sources.tables import Tables


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def frame(spark, name: str, rows: list[dict]):
    schema = TABLES[name]
    cols = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schema)


def world(spark, **tables: list[dict]) -> Tables:
    """A Tables mapping where every table not given is empty."""
    frames = {name: frame(spark, name, tables.get(name, [])) for name in TABLES}
    return Tables(spark, None, frames)


def config_xml(*configs: dict) -> str:
    parts = []
    for c in configs:
        attrs = " ".join(f'{k}="{v}"' for k, v in c.items())
        parts.append(f"<Config {attrs}/>")
    return "<ScanData>" + "".join(parts) + "</ScanData>"


def setting(xml: str, active: bool = True, name: str = "SCAN-UNMATCHED-MATERIALID",
            setting_id: str = "SET1") -> dict:
    return {"setting_id": setting_id, "name": name, "xml": xml, "active": active}


def line(submitter, store, material, week="2016-08-06", sent="2016-08-08", active=True) -> dict:
    return {"submitter": submitter, "store_id": store, "week_end": ts(week) if week else None,
            "submitted_at": ts(sent) if sent else None, "material_id": material,
            "active": active}
