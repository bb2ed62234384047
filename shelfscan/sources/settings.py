"""Scalar lookups of one active value by name or code."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def scalar_lookup(df: DataFrame, where: Column, column: str, label: str = "value") -> DataFrame:
    """One row holding ``column`` of the single row meeting ``where``: NULL when
    no row does; the job fails when several do (instead of picking one)."""
    agg = df.where(where).agg(F.count(F.lit(1)).alias("__n"), F.max(column).alias("__v"))
    guard = F.when(F.col("__n") > 1, F.raise_error(F.lit(f"several rows qualify for {label}")))
    return agg.select(F.coalesce(guard.cast(df.schema[column].dataType), F.col("__v")).alias(column))
