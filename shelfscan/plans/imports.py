"""Importing tables that are delivered as text: readable records as typed rows, the rest as errors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfscan.functions.columns import ntz_lit
from shelfscan.schemas import ERROR_LOG
from shelfscan.sources.text_records import typed_records


def import_text_records(texts: DataFrame, schema: StructType, folder: str, error_log: str, interface: str,
                        procedure: str, user: str, at) -> tuple[DataFrame, DataFrame]:
    """Import ``texts`` into ``folder``; returns the typed rows and the rejected values.

    The delivery is read and written once. A record with an unreadable value is not
    imported: each such value gives a row (the columns of ``texts`` beyond ``schema``,
    column_name, value, record) and a row appended to the table ``error_log``."""
    spark = texts.sparkSession
    parsed = typed_records(texts, schema).withColumn("readable", F.size("rejected") == 0)
    parsed = parsed.withColumn("record", F.when(~F.col("readable"), F.col("record")))
    parsed.write.partitionBy("readable").parquet(folder)
    stored = spark.read.schema(parsed.schema).parquet(folder)
    others = [c for c in texts.columns if c not in schema.names]
    rows = stored.where("readable").select(*others, *schema.names)
    rejected = stored.where("not readable").select(*others, "record", F.inline("rejected")).select(
        *others, "column_name", "value", "record")
    kinds = F.create_map(*[F.lit(x) for f in schema for x in (f.name, f.dataType.simpleString())])
    known = {"interface": F.lit(interface), "procedure": F.lit(procedure), "created_by": F.lit(user), "created_at": ntz_lit(at),
             "attribute": F.col("column_name"), "value": F.col("value"),
             "message": F.concat(F.col("column_name"), F.lit(" is not a "), kinds[F.col("column_name")], F.lit(": "), F.col("value"))}
    rejected.select(*[known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in ERROR_LOG]).write.mode(
        "append").parquet(error_log)
    return rows, rejected
