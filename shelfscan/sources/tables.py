"""Read the input tables with declared schemas (column pruning and filter
pushdown reach the Parquet scan because every job only selects what it uses)."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from shelfscan.schemas import TABLES


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table from ``{base}/{name}.parquet`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(base, name))


class Tables(Mapping):
    """Lazy name -> DataFrame mapping over a folder of Parquet tables.

    ``with_tables`` returns a copy where some names are replaced by other
    DataFrames, e.g. a target table as grown by an earlier step of a batch.
    """

    def __init__(self, spark: SparkSession, base: str | None,
                 overrides: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.base = base
        self._overrides = dict(overrides or {})
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._overrides:
            return self._overrides[name]
        if name not in TABLES:
            raise KeyError(name)
        if name not in self._cache:
            if self.base is None:
                raise KeyError(f"no folder and no DataFrame given for table {name}")
            self._cache[name] = read_table(self.spark, self.base, name)
        return self._cache[name]

    def __iter__(self):
        return iter(TABLES)

    def __len__(self) -> int:
        return len(TABLES)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        return self[name]

    def with_tables(self, **frames: DataFrame) -> "Tables":
        merged = dict(self._overrides)
        merged.update(frames)
        return Tables(self.spark, self.base, merged)
