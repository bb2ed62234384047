"""One unambiguous timeline from versions whose validity intervals overlap."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from heapq import heappop, heappush
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from shelfscan.functions.columns import shift_time, whole_second
from shelfscan.session import materialise

SECOND = 1_000_000  # microseconds
_REVERSED = bytes(range(255, -1, -1))

Piece = tuple[int, int, object]  # first microsecond, end (not included), value


def latest_decisions(versions: Iterable[tuple[int, int, tuple, object]]) -> Iterator[Piece]:
    """Sweep over ``versions`` (start, end, rank, value), ordered by start: at any time the
    covering version of least rank holds. Touching pieces of equal value come as one.

    Only the versions open at a time are held in memory."""
    held: list[tuple] = []
    piece, at = None, 0
    for n, (start, end, rank, value) in enumerate(chain(versions, [(None, None, None, None)])):
        while held and (start is None or at < start):
            _, _, until, current = held[0]
            if until <= at:
                heappop(held)
                continue
            until = until if start is None else min(until, start)
            if piece and piece[1] == at and piece[2] == current:
                piece = (piece[0], until, current)
            else:
                if piece:
                    yield piece
                piece = (at, until, current)
            at = until
        if start is not None:
            at = start
            heappush(held, (rank, n, end, value))
    if piece:
        yield piece


def _rows(batches: Iterator[pa.RecordBatch], n_keys: int) -> Iterator[tuple]:
    """Per version: its key and slice, and what the sweep needs, clipped to the slice."""
    for batch in batches:
        keys = [c.to_pylist() for c in batch.columns[:n_keys]]
        times = [c.cast(pa.int64()).to_pylist() for c in batch.columns[n_keys:n_keys + 5]]
        ids, values = (c.to_pylist() for c in batch.columns[n_keys + 5:])
        for key, low, high, start, end, decided, row_id, value in zip(zip(*keys), *times, ids, values):
            # Later decisions, later starts and greater ids come first.
            rank = (-decided, -start, (row_id or "").encode().translate(_REVERSED) + b"\xff")
            end += SECOND
            yield ((key, low, high), start if low is None else max(start, low),
                   end if high is None else min(end, high), rank, value)


def _sweep_batches(batches: Iterator[pa.RecordBatch], n_keys: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    pieces = ((*key, start, end - SECOND, value, low == start or high == end)
              for (key, low, high), versions in groupby(_rows(batches, n_keys), key=lambda row: row[0])
              for start, end, value in latest_decisions(v[1:] for v in versions))
    while some := list(islice(pieces, 10_000)):
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], schema=schema)


def _in_slices(versions: DataFrame, keys: Sequence[str], most: int) -> DataFrame:
    """``versions`` with the slice of time [``low``, ``high``) in which each is swept.

    Most keys have one slice, open at both ends. The time of a key with more than ``most``
    versions is cut where equal shares of them start, so that no task gets them all. Of the
    versions that cover a whole slice only the one that holds is sent there."""
    sizes = versions.groupBy(*keys).count().where(F.col("count") > most).select(*keys)
    shares = [k / 32 for k in range(1, 32)]
    cuts = versions.join(sizes, list(keys)).groupBy(*keys).agg(
        F.array_sort(F.array_distinct(F.percentile_approx("start", shares))).alias("cuts"))
    placed = versions.join(cuts, list(keys), "left")
    open_end = F.lit(None).cast("timestamp_ntz")
    cut = F.coalesce("cuts", F.array().cast("array<timestamp_ntz>"))
    slices = F.zip_with(F.concat(F.array(open_end), cut), F.concat(cut, F.array(open_end)),
                        lambda low, high: F.struct(low.alias("low"), high.alias("high")))
    placed = placed.select("*", F.inline(slices)).drop("cuts").where(
        (F.col("low").isNull() | (F.col("end") >= F.col("low"))) & (F.col("high").isNull() | (F.col("start") < F.col("high"))))
    covers = F.coalesce((F.col("start") <= F.col("low")) & (F.col("end") >= F.col("high")), F.lit(False))
    fields = ["decided", "start", "id", "end", "value"]
    holding = placed.where(covers).groupBy(*keys, "low", "high").agg(F.max(F.struct(*fields)).alias("v"))
    return placed.where(~covers).unionByName(holding.select(*keys, "low", "high", "v.*"))


def consolidate_versions(df: DataFrame, keys: Sequence[str], value: str, decided: str = "created_at",
                         row_id: str = "row_id", start: str = "valid_from", end: str = "valid_to",
                         most: int = 100_000) -> DataFrame:
    """Rows (*keys, value, start, end) that never overlap for one key: each second has the value of the
    covering version that was decided last (ties: the latest start, then the greatest id).

    Intervals are closed and count in whole seconds. A row goes on as long as the value stays
    the same; a NULL value is a value too. Seconds without a version are in no row, and
    versions without a start or end, or ending before they start, cover none."""
    versions = df.select(*keys, whole_second(start).alias("start"), whole_second(end).alias("end"),
                         whole_second(decided).alias("decided"), F.col(row_id).alias("id"), F.col(value).alias("value"))
    versions = _in_slices(versions.where(F.col("start") <= F.col("end")), keys, most)
    versions = versions.select(*keys, "low", "high", "start", "end", "decided", "id", "value")
    part = [*keys, "low", "high"]
    result = versions.select(*keys, "start", "end", "value").withColumn("cut", F.lit(True)).schema
    pieces = materialise(versions.repartition(*part).sortWithinPartitions(*part, "start").mapInArrow(
        partial(_sweep_batches, n_keys=len(keys), schema=to_arrow_schema(result)), result))
    # Pieces that a cut between slices may have parted: at most two a slice.
    w = Window.partitionBy(*keys).orderBy("start")
    goes_on = (shift_time(F.lag("end").over(w), seconds=1) == F.col("start")) & F.lag("value").over(w).eqNullSafe(F.col("value"))
    parted = pieces.where("cut").withColumn("first", F.when(goes_on, 0).otherwise(1))
    joined = parted.withColumn("run", F.sum("first").over(w)).groupBy(*keys, "run", "value").agg(
        F.min("start").alias("start"), F.max("end").alias("end"))
    whole = pieces.where("not cut").drop("cut").unionByName(joined.drop("run"))
    return whole.select(*keys, F.col("value").alias(value), F.col("start").alias(start), F.col("end").alias(end))
