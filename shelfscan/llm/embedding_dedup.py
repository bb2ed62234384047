"""Near-duplicate embeddings: Euclidean locality-sensitive hashing, then exact cosines."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscan.llm.components import connected_components, local_roots
from shelfscan.session import materialise

SMALL_BUCKET = 24
COMPARE_ROWS = 512


@dataclass(frozen=True)
class EuclideanHashing:
    """Quantised random projections (p-stable for Euclidean distance).

    A table's bucket is ``projections`` values floor((a.x + b) / width). Unit
    vectors with cosine 0.95 are 0.32 apart and share a value with probability
    0.87, so with these defaults a pair at the limit meets in some table with
    probability 0.99 and a closer pair more often; unrelated vectors (cosine 0)
    share a bucket once in 1,400 tables.
    """

    tables: int = 16
    projections: int = 10
    width: float = 2.0
    seed: int = 7

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """One 64-bit bucket number per vector and table."""
        rng = np.random.default_rng(self.seed)
        n = self.tables * self.projections
        axes = rng.standard_normal((vectors.shape[1], n))
        cells = np.floor((vectors @ axes + rng.uniform(0, self.width, n)) / self.width).astype("i8").view("u8")
        odd = rng.integers(0, 2**63, n, dtype="u8") * np.uint64(2) + np.uint64(1)
        mixed = (cells * odd).reshape(-1, self.tables, self.projections).sum(2, dtype="u8")
        return ((mixed ^ (mixed >> np.uint64(29))) * odd[0]).view("i8")


def unit_vectors(values: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """(positions, unit vectors in double precision) of the usable vectors among ``values``.

    Null, empty and zero vectors and those with null or non-finite components are left out.
    """
    rows, at = [], []
    for k, v in enumerate(values):
        x = np.array(v.values.to_numpy(zero_copy_only=False), "f8") if v.is_valid else np.empty(0)
        top = np.abs(x).max() if x.size else 0.0
        if np.isfinite(top) and top > 0:
            x = x / top
            rows.append(x / np.sqrt(x @ x))
            at.append(k)
    return np.array(at, "i8"), rows


def _hash_batches(batches: Iterator[pa.RecordBatch], hashing: EuclideanHashing) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at, units = unit_vectors(batch.column("embedding"))
        groups: dict[int, list[int]] = {}
        for k, row in enumerate(units):
            groups.setdefault(len(row), []).append(k)
        for picked in groups.values():
            vectors = np.array([units[k] for k in picked])
            rows = pa.array(at[picked])
            yield pa.record_batch(
                [batch.column("rep").take(rows), batch.column("copies").take(rows),
                 pa.array([v.tobytes() for v in vectors], pa.binary()),
                 pa.array(list(hashing.buckets(vectors)), pa.list_(pa.int64()))],
                ["rep", "copies", "unit", "buckets"])


def _same_bucket_pairs(x: dict[str, np.ndarray], threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs i < j of one bucket (rows of a bucket are neighbours) with a high enough cosine."""
    key, unit = x["key"], x["unit"]
    n = len(key)
    starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    ends = np.r_[starts[1:], n]
    left, right = [], []
    small = np.repeat(ends - starts <= SMALL_BUCKET, ends - starts)
    for d in range(1, SMALL_BUCKET):
        i = np.flatnonzero(small[:-d] & (key[d:] == key[:-d])) if d < n else np.empty(0, "i8")
        if not i.size:
            break
        i = i[np.einsum("ij,ij->i", unit[i], unit[i + d]) >= threshold]
        left.append(i)
        right.append(i + d)
    for a, b in zip(starts, ends):
        if b - a > SMALL_BUCKET:
            for s in range(a, b, COMPARE_ROWS):
                i, j = np.nonzero(unit[s:min(b, s + COMPARE_ROWS)] @ unit[s:b].T >= threshold)
                left.append(i[i < j] + s)
                right.append(j[i < j] + s)
    return (np.concatenate(left), np.concatenate(right)) if left else (np.empty(0, "i8"),) * 2


def _compare(rows: list[pa.RecordBatch], threshold: float) -> pa.RecordBatch | None:
    """Links among whole buckets, each counted in the first table where its two vectors meet."""
    t = pa.Table.from_batches(rows)
    x = {c: t.column(c).to_numpy() for c in ("key", "rep", "copies", "table", "block", "one", "other")}
    dims = np.array([len(v) for v in t.column("unit").to_pylist()])
    out = []
    for size in np.unique(dims):
        at = np.flatnonzero(dims == size)
        part = {c: v[at] for c, v in x.items()}
        picked = t.take(pa.array(at))
        part["unit"] = np.frombuffer(b"".join(picked.column("unit").to_pylist()), "f8").reshape(len(at), -1)
        buckets = np.array(picked.column("buckets").to_pylist(), "i8").reshape(len(at), -1)
        i, j = _same_bucket_pairs(part, threshold)
        here = part["one"][i] == part["other"][i]
        here |= part["block"][i] != part["block"][j]
        i, j = i[here], j[here]
        met = buckets[i] == buckets[j]
        first = met.argmax(1) == part["table"][i]
        i, j = i[first], j[first]
        ids, place = np.unique(part["rep"], return_inverse=True)
        links = np.zeros(len(ids), "i8")
        np.add.at(links, place[i], part["copies"][j])
        np.add.at(links, place[j], part["copies"][i])
        root = local_roots(len(ids), place[i], place[j])
        out.append((ids[links > 0], ids[root[links > 0]], links[links > 0]))
    a, b, n = (np.concatenate(c) for c in zip(*out))
    return pa.record_batch([pa.array(a), pa.array(b), pa.array(n)], ["a", "b", "links"])


def _compare_batches(batches: Iterator[pa.RecordBatch], threshold: float, rows: int) -> Iterator[pa.RecordBatch]:
    """Gather sorted rows until a bucket ends and enough have come, then compare."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column("key").to_numpy()
        if held and sum(b.num_rows for b in held) >= rows:
            last = held[-1].column("key")[-1].as_py()
            cut = int(np.argmax(keys != last)) if (keys != last).any() else len(keys)
            held.append(batch.slice(0, cut))
            if cut == len(keys):
                continue
            yield _compare(held, threshold)
            held, batch = [], batch.slice(cut)
        held.append(batch)
    if held:
        yield _compare(held, threshold)


def embedding_groups(vectors: DataFrame, threshold: float = 0.95,
                     hashing: EuclideanHashing = EuclideanHashing(), block_rows: int = 4096) -> DataFrame:
    """Link vectors (vec_id, embedding) with a cosine of at least ``threshold``.

    Returns a row per input row: vec_id, n_links (other vectors linked
    directly), component_id (smallest vec_id reachable, itself included), kept
    (vec_id is the component_id). Equal vectors are compared once and counted
    as often as they occur. Buckets above ``block_rows`` vectors are compared
    block by block in several tasks. Null, empty and zero vectors, those with
    null or non-finite components, and vectors of different lengths link with
    nothing. Rows with a null vec_id are returned without links.
    """
    own = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    distinct = materialise(own.where("vec_id is not null").groupBy("embedding")
                           .agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"))
                           .mapInArrow(partial(_hash_batches, hashing=hashing),
                                       "rep long, copies long, unit binary, buckets array<long>"))
    placed = distinct.select("rep", F.posexplode("buckets").alias("table", "bucket")).select(
        "rep", F.col("table").cast("long").alias("table"), F.xxhash64("table", "bucket").alias("bucket"))
    crowd = placed.groupBy("bucket").count().where("count > 1").select(
        "bucket", F.ceil(F.col("count") / block_rows).alias("blocks"))
    tiles = (placed.join(crowd, "bucket").withColumn("block", F.pmod(F.xxhash64("rep"), "blocks"))
             .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .withColumn("one", F.least("block", "with")).withColumn("other", F.greatest("block", "with"))
             .select(F.xxhash64("bucket", "one", "other").alias("key"), "one", "other", "block", "table", "rep")
             .join(distinct, "rep"))
    found = materialise(tiles.repartition("key").sortWithinPartitions("key").mapInArrow(
        partial(_compare_batches, threshold=threshold, rows=block_rows), "a long, b long, links long"))
    linked = found.groupBy(F.col("a").alias("rep")).agg(F.sum("links").alias("links"))
    roots = connected_components(found.select("a", "b")).withColumnRenamed("node", "rep")
    reps = (distinct.select("rep", "copies").join(linked, "rep", "left").join(roots, "rep", "left")
            .select("rep", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                    F.coalesce("component", "rep").alias("component_id")))
    members = own.where("vec_id is not null").groupBy("embedding").agg(F.min("vec_id").alias("rep"))
    usable = own.join(members, "embedding", "left").join(reps, "rep", "left")
    component = F.coalesce("component_id", "vec_id")
    return usable.select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                         component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
