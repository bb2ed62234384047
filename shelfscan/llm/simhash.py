"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscan.llm.common import sliced
from shelfscan.llm.components import connected_components, local_roots
from shelfscan.session import materialise

HASH_SEED = 42
TILE_ROWS = 32768
#: Rows compared at once: few enough for the results to stay in the processor's cache.
COMPARE_ROWS = 8
#: Links found before they are merged into groups, to bound the memory.
MERGE_LINKS = 500_000


def text_fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit SimHash of one text; 0 for a text without words.

    Words are runs without ASCII white space, with A-Z lower-cased. A bit is
    set if more than half of the shingle hashes have it set.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words])
    line, n = b" ".join(words), max(1, len(words) - shingle + 1)
    starts, stops = [0, *ends[:n - 1].tolist()], (ends[-n:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], HASH_SEED) for a, b in zip(starts, stops)], "<u8")
    set_bits = np.unpackbits(hashes.view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype="u4")
    return int(np.packbits(2 * set_bits > n, bitorder="little").view("<u8")[0])


def _fingerprint_batches(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches, 500):
        prints = np.array([text_fingerprint(t, shingle) for t in batch.column("text").to_pylist()], "u8")
        yield pa.record_batch([batch.column("doc_id").cast("int64"), pa.array(prints.view("i8"))],
                              ["doc_id", "simhash"])


def simhash_fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """(doc_id, simhash): a signed 64-bit fingerprint of every whole text. A null text counts as empty."""
    return docs.select("doc_id", "text").mapInArrow(partial(_fingerprint_batches, shingle=shingle),
                                                    "doc_id long, simhash long")


def plan_tiles(counts: list[tuple[int, int, int]], rows: int) -> list[tuple[int, int, int, int, int]]:
    """Cut fingerprints into tiles by the set bits of their upper and lower halves.

    ``counts``: (upper, lower, number), at most 33 x 33 of them. Returns tiles
    (first tile, tiles sharing it, upper, lower from, lower to). Small
    neighbouring counts share a tile; a count above ``rows`` gets several.
    """
    runs: list[list[int]] = []
    for upper, lower, n in sorted(counts):
        if runs and runs[-1][0] == upper and runs[-1][3] + n <= rows:
            runs[-1][2:] = [lower, runs[-1][3] + n]
        else:
            runs.append([upper, lower, lower, n])
    out, first = [], 0
    for upper, low, high, n in runs:
        out.append((first, -(-n // rows), upper, low, high))
        first += out[-1][1]
    return out


def tile_partners(tiles: list[tuple], radius: int) -> list[tuple[int, list[int]]]:
    """For each run of tiles: the runs whose set-bit counts come within ``radius``."""
    def gap(a, b):
        return abs(a[2] - b[2]) + max(0, a[3] - b[4], b[3] - a[4])

    return [(i, [j for j, b in enumerate(tiles) if gap(a, b) <= radius]) for i, a in enumerate(tiles)]


def _compare_tiles(tiles: pd.DataFrame, radius: int) -> pd.DataFrame:
    """Links within ``radius`` bits between two tiles (or inside one), as stars of each local component."""
    parts = [np.asarray(x, "i8") for x in tiles["prints"]]
    first, second = parts[0].view("u8"), parts[-1].view("u8")
    shift = len(first) if len(parts) > 1 else 0
    root = np.arange(shift + len(second))
    found, waiting = [], 0
    for start in range(0, len(first), COMPARE_ROWS):
        near = np.bitwise_count(first[start:start + COMPARE_ROWS, None] ^ second) <= radius
        i, j = np.divmod(np.flatnonzero(near), len(second))
        found.append((i + start, j + shift))
        waiting += len(i)
        if waiting > MERGE_LINKS or start + COMPARE_ROWS >= len(first):
            i, j = (root[np.concatenate(ends)] for ends in zip(*found))
            root = local_roots(len(root), i, j)[root]
            found, waiting = [], 0
    values = np.concatenate(parts)
    linked = root != np.arange(len(root))
    return pd.DataFrame({"a": values[linked], "b": values[root[linked]]})


def fingerprint_links(prints: DataFrame, radius: int, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links (a, b) that connect the distinct ``simhash`` values at most ``radius`` bits apart.

    Every tile is compared with every tile whose set-bit counts are near enough
    for a link; all others cannot hold one. Of the links found in a pair of
    tiles, as many are returned as connect the same values.
    """
    spark = prints.sparkSession
    upper, lower = F.bit_count(F.shiftrightunsigned("simhash", 32)), F.bit_count(F.col("simhash").bitwiseAND(0xFFFFFFFF))
    cells = prints.select("simhash", upper.alias("upper"), lower.alias("lower"))
    counts = [tuple(r) for r in cells.groupBy("upper", "lower").count().collect()]
    if not counts:
        return spark.createDataFrame([], "a long, b long")
    tiles = plan_tiles(counts, tile_rows)
    run_of = {(u, low): k for k, (_, _, u, a, b) in enumerate(tiles) for low in range(a, b + 1)}
    near = dict(tile_partners(tiles, radius))
    plan = [(u, low, tiles[k][0], tiles[k][1], [tiles[j][:2] for j in near[k]])
            for (u, low), k in run_of.items()]
    plan = spark.createDataFrame(plan, "upper int, lower int, first long, share long, "
                                       "partners array<struct<first:long,share:long>>")
    tile = F.col("first") + F.pmod(F.xxhash64("simhash"), F.col("share"))
    packed = (cells.join(F.broadcast(plan), ["upper", "lower"])  # at most 33 x 33 rows
              .groupBy(tile.alias("tile"))
              .agg(F.collect_list("simhash").alias("prints"), F.first("partners").alias("partners")))
    others = F.flatten(F.transform("partners", lambda p: F.sequence(p["first"], p["first"] + p["share"] - 1)))
    pairs = (packed.select("tile", "prints", F.explode(others).alias("other"))
             .select(F.least("tile", "other").alias("i"), F.greatest("tile", "other").alias("j"), "prints"))

    def compare(pair: pd.DataFrame) -> pd.DataFrame:
        return _compare_tiles(pair, radius)

    return pairs.groupBy("i", "j").applyInPandas(compare, "a long, b long")


def simhash_groups(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """Group near-duplicate documents: (doc_id, simhash, component_id), a row per input row.

    Documents link if their fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the smallest doc_id reachable by links, itself included.
    Null and empty texts have fingerprint 0 and link like any other. A null
    doc_id never becomes a component_id unless its whole group has none.
    """
    prints = materialise(simhash_fingerprints(docs, shingle))
    distinct = materialise(prints.groupBy("simhash").agg(F.min("doc_id").alias("first_doc")))
    roots = connected_components(fingerprint_links(distinct, radius))
    rooted = distinct.join(roots.withColumnRenamed("node", "simhash"), "simhash", "left").select(
        "simhash", "first_doc", F.coalesce("component", "simhash").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    classes = rooted.join(smallest, "root").select("simhash", "component_id")
    return prints.join(classes, "simhash").select("doc_id", "simhash", "component_id")


def drop_near_copies(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """The documents that are the smallest doc_id of their near-duplicate group.

    Rows that repeat a doc_id are kept or dropped together; a null doc_id is kept.
    """
    copies = (simhash_groups(docs, shingle, radius).where("doc_id != component_id")
              .select("doc_id").distinct())
    return docs.join(copies, "doc_id", "left_anti")
