"""Typed rows from records delivered as text, checked against a declared schema."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfscan.functions.columns import ISO_8601

INTEGER = r"^[+-]?[0-9]+$"
DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _matching(pattern: str, kind: str) -> Callable[[Column], Column]:
    return lambda text: F.when(text.rlike(pattern), text.try_cast(kind))


#: Per type: its value as read from a text, NULL where the text is no such value.
READERS: dict[str, Callable[[Column], Column]] = {
    "string": lambda text: text,
    "boolean": lambda text: F.when(text == "true", F.lit(True)).when(text == "false", F.lit(False)),
    **{kind: _matching(INTEGER, kind) for kind in ("int", "bigint")},
    "double": _matching(DECIMAL, "double"),
    "date": _matching(r"^\d{4}-\d{2}-\d{2}$", "date"),
    "timestamp_ntz": _matching(ISO_8601, "timestamp_ntz"),
}


def typed_records(texts: DataFrame, schema: StructType) -> DataFrame:
    """``texts``, whose columns of ``schema`` are all text, with these columns as their declared types.

    Empty text is NULL. Two columns are added: ``record``, the texts as delivered, and
    ``rejected``, which has the name and text of every value that could not be read (it
    becomes NULL). All columns are checked in one pass."""
    values = {}
    for field in schema:
        kind = field.dataType.simpleString()
        if kind not in READERS:
            raise ValueError(f"column {field.name}: {kind} can't be read from text")
        values[field.name] = READERS[kind](F.nullif(F.col(field.name), F.lit(""))).cast(kind)
    others = [c for c in texts.columns if c not in values]
    # The values are columns before they are checked, so that each text is read once.
    read = texts.select(*others, *[value.alias(name) for name, value in values.items()], F.array(*schema.names).alias("record"))
    rejected = [F.when((F.get("record", F.lit(i)) != "") & F.col(name).isNull(), F.struct(
        F.lit(name).alias("column_name"), F.get("record", F.lit(i)).alias("value"))) for i, name in enumerate(schema.names)]
    return read.withColumn("rejected", F.filter(F.array(*rejected), lambda r: r.isNotNull()))
