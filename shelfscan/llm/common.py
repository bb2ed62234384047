"""Helpers shared by the corpus operators."""

from __future__ import annotations

import struct
import sys
from array import array
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscan.session import fresh_dir

#: Whether Spark removes a query's shuffle files as soon as the query ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sliced(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, to bound a task's memory."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


class ChunkCache:
    """Token ids of text chunks that encode alike wherever they stand.

    ``encode`` turns a list of chunks into their ids, each as little-endian
    unsigned 32-bit integers. Words repeat, so most chunks are encoded once; all
    are forgotten when more than ``limit`` have gathered, to bound the memory.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], limit: int = 600_000):
        self._encode, self._limit, self._ids = encode, limit, {}

    def ids(self, texts: list[list[str]]) -> list[bytes]:
        """The joined ids of each text, given as its chunks."""
        new = set().union(*texts).difference(self._ids)
        if len(new) + len(self._ids) > self._limit:
            self._ids.clear()
            new = set().union(*texts)
        new = list(new)
        self._ids.update(zip(new, self._encode(new)))
        return [b"".join(map(self._ids.__getitem__, chunks)) for chunks in texts]


def packed_ids(ids: list[int]) -> bytes:
    """Token ids as little-endian unsigned 32-bit integers."""
    return array("I", ids).tobytes() if sys.byteorder == "little" else struct.pack(f"<{len(ids)}I", *ids)


def bounded_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` of ``rows``, chosen by a hash of ``key``; all rows if they are no more."""
    n = rows.count()
    if n <= most:
        return rows
    return rows.where(F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1_000_000)) < int(1_000_000 * most / n))


def written(rows: DataFrame, name: str) -> DataFrame:
    """``rows``, written as Parquet to a new folder of the shared work folder and read from there."""
    return _write(rows, fresh_dir(rows.sparkSession, name))


def _write(rows: DataFrame, path: str, parted_by: tuple[str, ...] = ()) -> DataFrame:
    """The copy replaces the steps before it, so their shuffle files go once it is written."""
    conf = rows.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        rows.write.mode("append").partitionBy(*parted_by).parquet(path)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class Steps:
    """Intermediate results of one run, written as Parquet and removed when no later step reads them."""

    def __init__(self, spark: SparkSession, name: str):
        self._spark, self._folder = spark, fresh_dir(spark, name)
        self._made: set[str] = set()

    def write(self, rows: DataFrame, name: str, last_use_of: tuple[str, ...] = (), parted_by: str | None = None) -> DataFrame:
        """``rows`` as step ``name``, read from its copy; the steps that only ``rows`` still needed go."""
        return self.write_all([rows], name, last_use_of, parted_by)

    def write_all(self, parts: Iterable[DataFrame], name: str, last_use_of: tuple[str, ...] = (),
                  parted_by: str | None = None) -> DataFrame:
        """As ``write``, for rows that come in parts. Each is written before the next begins, so that
        the shuffle files of only one part take up disk."""
        for rows in parts:
            copy = _write(rows, f"{self._folder}/{name}", (parted_by,) if parted_by else ())
        self._made.add(name)
        for spent in self._made.intersection(last_use_of):
            path = self._spark._jvm.org.apache.hadoop.fs.Path(f"{self._folder}/{spent}")
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
            self._made.remove(spent)
        return copy
