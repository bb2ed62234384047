"""Rows bundled by their key before a shuffle, so that a long key travels once for many values.

Scan lines repeat a 60-byte submission key for every product. The lines of a
submission arrive together, so bundling them within each batch that a task reads
leaves little more than the values to shuffle, without any sort or
hash table of the task's rows. Rows that are not next to each other stay apart,
which costs space but changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType


def _bundles(batches: Iterator[pa.RecordBatch], keys: list[str], value: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counted = pa.Table.from_batches([batch]).group_by([*keys, value], use_threads=False).aggregate([([], "count_all")])
        bundles = counted.group_by(keys, use_threads=False).aggregate([(value, "list"), ("count_all", "list")])
        yield from bundles.select([*keys, f"{value}_list", "count_all_list"]).rename_columns(
            [*keys, "values", "counts"]).combine_chunks().to_batches()


def bundle(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """``df`` as one or more rows per key: its distinct ``values`` (NULL is one too) and how many
    rows have each (``counts``). A key has several rows, and a value may be in
    each of them, where its rows stood in several batches."""
    rows = df.select(*keys, value)
    schema = StructType([*[rows.schema[k] for k in keys]]).add("values", ArrayType(rows.schema[value].dataType)) \
        .add("counts", ArrayType(LongType()))
    return rows.mapInArrow(partial(_bundles, keys=list(keys), value=value), schema)


def _changes(column: pa.Array) -> np.ndarray:
    """Whether each value but the first differs from the one before it; NULLs are equal."""
    now, before = column.slice(1), column.slice(0, len(column) - 1)
    differs = pc.fill_null(pc.not_equal(now, before), False)
    return pc.or_(differs, pc.xor(now.is_null(), before.is_null())).to_numpy(zero_copy_only=False)


def _merged_masks(batches: Iterator[pa.RecordBatch], keys: list[str], part: str, mask: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        run = np.zeros(batch.num_rows, "i8")
        run[1:] = np.cumsum(np.logical_or.reduce([_changes(batch.column(k)) for k in keys]))
        parts = batch.column(part).to_numpy()
        order = np.lexsort((parts, run))
        run, parts = run[order], parts[order]
        first = np.flatnonzero(np.r_[True, (run[1:] != run[:-1]) | (parts[1:] != parts[:-1])])
        masks = np.bitwise_or.reduceat(batch.column(mask).to_numpy()[order], first)
        yield batch.select([*keys, part]).take(pa.array(order[first])).append_column(mask, pa.array(masks))


def merge_masks(df: DataFrame, keys: Sequence[str], part: str, mask: str) -> DataFrame:
    """``df`` with neighbouring rows of equal ``keys`` merged into one row for each integer ``part``,
    whose bit masks are joined by OR. Rows of a key that lie apart stay apart."""
    rows = df.select(*keys, part, mask)
    return rows.mapInArrow(partial(_merged_masks, keys=list(keys), part=part, mask=mask), rows.schema)


def distinct_values(df: DataFrame, keys: Sequence[str], value: str, shared: Sequence[str]) -> DataFrame:
    """One row per key with its distinct ``values``, dealt out by the ``shared`` part of the key."""
    bundles = bundle(df, keys, value).drop("counts").repartition(*shared)
    return bundles.groupBy(*keys).agg(F.array_distinct(F.flatten(F.collect_list("values"))).alias("values"))


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for start in range(0, whole.num_rows, 1000):
            batch = whole.slice(start, 1000)
            values, counts = batch.column("values"), batch.column("counts")
            flat = pa.table({"row": pc.list_parent_indices(values), "values": pc.list_flatten(values), "counts": pc.list_flatten(counts)})
            summed = flat.group_by(["row", "values"], use_threads=False).aggregate([("counts", "sum")]).sort_by("row")
            kept = batch.drop_columns(["values", "counts"]).take(summed["row"].combine_chunks())
            columns = [*kept.columns, summed["values"].combine_chunks(), summed["counts_sum"].combine_chunks()]
            yield pa.record_batch(columns, [*kept.schema.names, "value", "count"])


def summed_values(bundles: DataFrame, value: str, count: str) -> DataFrame:
    """One row for each distinct of a row's ``values``, as ``value``, with the sum of its ``counts``, as ``count``."""
    kept = [f for f in bundles.schema if f.name not in ("values", "counts")]
    schema = StructType(kept).add("value", bundles.schema["values"].dataType.elementType).add("count", LongType())
    return bundles.mapInArrow(_summed, schema).withColumnsRenamed({"value": value, "count": count})


def unbundle(bundles: DataFrame, value: str) -> DataFrame:
    """One row per bundled value, under the name ``value``, without the counts."""
    kept = [c for c in bundles.columns if c not in ("values", "counts")]
    return bundles.select(*kept, F.explode("values").alias(value))
