"""Delete passages that repeat across or within documents, wherever they begin, by winnowing word hashes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscan.llm.common import Steps, sliced

#: An odd base of the rolling hash and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
#: Scripts without spaces between words: each Chinese or Japanese character counts as a word,
SINGLE = [(0x3040, 0x3100), (0x3400, 0xA000), (0xF900, 0xFB00), (0x20000, 0x32000)]
#: and about every fourth letter begins one in Thai, Lao, Burmese and Khmer.
JOINED = [(0x0E00, 0x0F00), (0x1000, 0x10A0), (0x1780, 0x1800)]
#: Hashes are looked up, and texts read again, in so many slices, one after another: only one slice is being shuffled at a time.
SLICES = 3


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """For each code point: 0 white space, 1 part of a word, 2 always begins a word."""
    kinds = np.fromiter((not chr(c).isspace() for c in range(0x110000)), "u1", 0x110000)
    for low, high in SINGLE:
        kinds[low:high] = 2
    for low, high in JOINED:
        kinds[[c for c in range(low, high, 4) if chr(c).isalpha()]] = 2
    return kinds


@lru_cache(maxsize=2)
def _many_powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.r_[np.uint64(1), np.full(n - 1, base, "u8")])


def _powers(base: int, n: int) -> np.ndarray:
    return _many_powers(base, 1 << max(n, 2**16).bit_length())[:n]


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(BASE)
    return hashes ^ (hashes >> np.uint64(29))


def _spans(values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A hash of ``values`` from each start to its stop, the same wherever they stand."""
    sums = np.r_[np.uint64(0), np.cumsum(values * _powers(BASE, len(values)), dtype="u8")]
    return _mixed((sums[stops] - sums[starts]) * _powers(INVERSE, len(values) + 1)[starts])


def word_runs(texts: list[str], least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The runs of ``least`` words of all texts: (hash, text, first character, character after the white space behind it).

    White space only parts words; how much there is, and of which kind, makes no difference.
    """
    code = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), "u4")
    places = np.cumsum([0, *[len(t) + 1 for t in texts]])
    kind = _kinds()[code]
    begins = kind == 2
    begins[1:] |= (kind[1:] == 1) & (kind[:-1] == 0)
    begins[:1] |= kind[:1] == 1
    start = np.flatnonzero(begins)
    after = np.r_[start[1:], len(code)]
    words = _spans(code * (kind > 0), start, after)
    bounds = np.searchsorted(start, places)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    first = np.flatnonzero(np.arange(len(start)) + least <= bounds[1:][text])
    text = text[first]
    stop = np.minimum(after[first + least - 1], places[text + 1] - 1)
    return _spans(words, first, first + least), text, start[first] - places[text], stop - places[text]


def winnow(hashes: np.ndarray, text: np.ndarray, width: int) -> np.ndarray:
    """Where the smallest hash of each ``width`` neighbours of one text stands; equal neighbours choose equally."""
    if len(hashes) < width:
        return np.empty(0, "i8")
    start = np.flatnonzero(text[width - 1:] == text[:len(text) - width + 1])
    best, at = hashes[start], start.copy()
    for d in range(1, width):
        lower = hashes[start + d] < best
        best = np.where(lower, hashes[start + d], best)
        at = np.where(lower, start + d, at)
    return np.unique(at)


def _listed(rows: int, owner: np.ndarray, values: np.ndarray) -> pa.ListArray:
    """The values as one list for each of the ``rows`` that own them, in order."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(rows + 1)).astype("i4")), pa.array(values))


def _sliced_lists(rows: int, owner: np.ndarray, hashes: np.ndarray, *others: np.ndarray) -> Iterator[list[pa.Array]]:
    """For each slice of the hashes: its number, its hashes and what belongs to them, as lists of the rows that own them."""
    slices = hashes % np.uint64(SLICES)
    for n in range(SLICES):
        at = np.flatnonzero(slices == n)
        yield [pa.array(np.full(rows, n, "i4")), *[_listed(rows, owner[at], c[at]) for c in (hashes.view("i8"), *others)]]


def _winnow_batches(batches: Iterator[pa.RecordBatch], least: int, sure: int) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches, 100):
        hashes, text, start, _ = word_runs(batch.column("text").to_pylist(), least)
        at = winnow(hashes, text, sure - least + 1)
        own, chosen = text[at], hashes[at]
        link = np.zeros(len(at) + 1, "i4")
        pair = _mixed(chosen[:-1] + _mixed(chosen[1:] + np.diff(at).astype("u8")))
        link[1:-1] = np.where(own[1:] == own[:-1], (pair >> np.uint64(33)).astype("i4") | 1, 0)
        for lists in _sliced_lists(batch.num_rows, own, chosen, start[at].astype("i4"), link[:-1], link[1:]):
            yield pa.record_batch([batch.column("doc_id"), batch.column("version"), *lists],
                                  ["doc_id", "version", "slice", "grams", "starts", "befores", "afters"])


def _places(lists: pa.ListArray) -> np.ndarray:
    """The characters in the lists, each with the number of its row in the upper 32 bits."""
    owner = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
    return owner << 32 | lists.flatten().to_numpy()


def _near_batches(batches: Iterator[pa.RecordBatch], least: int, sure: int) -> Iterator[pa.RecordBatch]:
    """The runs of words at ``later``, as cuts (in the first slice), and those that begin up to ``sure - least`` words
    before or after the other places."""
    for batch in sliced(batches, 100):
        hashes, text, start, stop = word_runs(batch.column("text").to_pylist(), least)
        change = np.zeros(len(hashes) + 1, "i8")
        key = text << 32 | start
        for column, low, high in (("left", least - sure, 0), ("right", 1, sure - least + 1)):
            places = _places(batch.column(column))
            at, owner = np.searchsorted(key, places), places >> 32
            firsts, lasts = np.searchsorted(text, owner), np.searchsorted(text, owner, side="right")
            np.add.at(change, np.clip(at + low, firsts, lasts), 1)
            np.add.at(change, np.clip(at + high, firsts, lasts), -1)
        near = np.flatnonzero(np.cumsum(change)[:-1] > 0)
        later = np.searchsorted(key, np.sort(_places(batch.column("later"))))
        start, stop = start.astype("i4"), stop.astype("i4")
        for n, lists in enumerate(_sliced_lists(batch.num_rows, text[near], hashes[near], start[near], stop[near])):
            cut = later if n == 0 else later[:0]
            yield pa.record_batch([batch.column("doc_id"), batch.column("version"), *lists,
                                   *[_listed(batch.num_rows, text[cut], c[cut]) for c in (start, stop)]],
                                  ["doc_id", "version", "slice", "grams", "starts", "stops", "cut_starts", "cut_stops"])


def _merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's overlapping and touching cuts as one."""
    for batch in sliced(batches, 1000):
        start, stop = _places(batch.column("starts")), _places(batch.column("stops"))
        order = np.argsort(start, kind="stable")
        start, reach = start[order], np.maximum.accumulate(stop[order])
        new = np.flatnonzero(np.r_[True, start[1:] > reach[:-1]][:len(start)])
        first, last = start[new], reach[np.r_[new[1:], len(start)][:len(new)] - 1]
        bounds = np.searchsorted(first >> 32, np.arange(batch.num_rows + 1)).astype("i4")
        merged = pa.StructArray.from_arrays([pa.array((x & 0xFFFFFFFF).astype("i4")) for x in (first, last)], ["start", "stop"])
        yield pa.record_batch([batch.column("doc_id"), batch.column("version"), pa.ListArray.from_arrays(pa.array(bounds), merged)],
                              ["doc_id", "version", "cuts"])


def repeated_runs(docs: DataFrame, least: int = 25, sure: int = 40) -> DataFrame:
    """Where ``docs`` (doc_id, version, text) repeat words of an earlier place.

    Returns (doc_id, version, cuts), the cuts as sorted (start, stop) in
    characters. Earlier is the place with the smaller doc_id, version and
    position, so the first occurrence of every passage stays. A cut has at least
    ``least`` words, and every repeated run of ``sure`` words or more is cut
    from its first to its last word, whichever earlier documents hold its parts.

    Equal runs of ``sure`` words share a fingerprint, a run of ``least`` words.
    Fingerprints that follow each other overlap, so that they cover a repeated
    passage up to its ends. Where the text beside a fingerprint differs between
    its places, all runs of ``least`` words close to it are looked up too, which
    finds the ends to the word. No two documents are compared, so the work grows
    with the places, however many share a passage. Disk holds the steps still
    needed and the shuffle files of one slice.
    """
    key = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, version long"
    place = F.struct("doc_id", "version", "start")
    steps = Steps(docs.sparkSession, "repeats")
    texts = docs.select("doc_id", "version", "text")
    chosen = steps.write(texts.mapInArrow(
        partial(_winnow_batches, least=least, sure=sure),
        f"{key}, slice int, grams array<long>, starts array<int>, befores array<int>, afters array<int>"),
        "fingerprints", parted_by="slice")

    # Sorting each hash's places once costs less than counting them, finding the first and joining both with the places.
    same = Window.partitionBy("gram")
    differs = lambda c: (F.min(c).over(same) != F.max(c).over(same)) | (F.min(c).over(same) == 0)
    starts_where = lambda c: F.collect_list(F.when(F.col(c), F.col("start"))).alias(c)

    def in_several_places(n: int) -> DataFrame:
        prints = _exploded(chosen.where(F.col("slice") == n), ["grams", "starts", "befores", "afters"])
        return (prints.select("doc_id", "version", "start", F.count("*").over(same).alias("n"),
                              (place != F.min(place).over(same)).alias("later"), differs("before").alias("left"),
                              differs("after").alias("right"))
                .where("n > 1").groupBy("doc_id", "version").agg(*map(starts_where, ("later", "left", "right"))))

    known = steps.write_all(map(in_several_places, range(SLICES)), "known_places", last_use_of=("fingerprints",))

    def near_known_places(n: int) -> DataFrame:
        own = F.pmod(F.xxhash64("doc_id", "version"), F.lit(SLICES)) == n
        places = known.where(own).groupBy("doc_id", "version").agg(
            *[F.flatten(F.collect_list(c)).alias(c) for c in ("later", "left", "right")])
        return texts.where(own).join(places, ["doc_id", "version"]).mapInArrow(
            partial(_near_batches, least=least, sure=sure),
            f"{key}, slice int, grams array<long>, starts array<int>, stops array<int>, cut_starts array<int>, cut_stops array<int>")

    near = steps.write_all(map(near_known_places, range(SLICES)), "near_runs", last_use_of=("known_places",), parted_by="slice")

    def later_runs(n: int) -> DataFrame:
        runs = _exploded(near.where(F.col("slice") == n), ["grams", "starts", "stops"])
        return (runs.select("doc_id", "version", "start", "stop", (place != F.min(place).over(same)).alias("later"))
                .where("later").groupBy("doc_id", "version")
                .agg(F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops")))

    later = steps.write_all(map(later_runs, range(SLICES)), "later_runs")
    cuts = near.where("slice = 0 and size(cut_starts) > 0").select("doc_id", "version", "cut_starts", "cut_stops").union(later)
    merged = (cuts.toDF("doc_id", "version", "starts", "stops").groupBy("doc_id", "version")
              .agg(*[F.flatten(F.collect_list(c)).alias(c) for c in ("starts", "stops")])
              .mapInArrow(_merge_batches, f"{key}, cuts array<struct<start: int, stop: int>>"))
    return steps.write(merged, "cuts", last_use_of=("near_runs", "later_runs"))


def _exploded(rows: DataFrame, lists: list[str]) -> DataFrame:
    """A row for each place in the parallel ``lists``, whose names lose their plural s."""
    return (rows.select("doc_id", "version", F.explode(F.arrays_zip(*lists)).alias("run"))
            .select("doc_id", "version", *[F.col(f"run.{c}").alias(c[:-1]) for c in lists]))


def _without(text: Column, cuts: Column) -> Column:
    """``text`` without the characters of the sorted ``cuts``."""
    kept = F.aggregate(
        cuts, F.struct(F.lit("").alias("out"), F.lit(0).alias("at")),
        lambda done, cut: F.struct(
            F.concat(done["out"], F.substr(text, done["at"] + 1, F.greatest(cut["start"] - done["at"], F.lit(0)))).alias("out"),
            F.greatest(done["at"], cut["stop"]).alias("at")))
    return F.concat(kept["out"], F.substr(text, kept["at"] + 1))


def drop_repeated_lines(docs: DataFrame, least: int = 25, sure: int = 40) -> DataFrame:
    """``docs`` with every later copy of a repeated run of words deleted from ``text``.

    All rows and other columns stay; a text that only repeats others becomes
    empty. See ``repeated_runs`` for what counts as repeated. Rows without
    doc_id or text stay as they are, and rows that repeat both doc_id and text
    count as one document.
    """
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1")
    version = F.lit(0).cast("long") if repeated.isEmpty() else F.xxhash64("text")
    texts = (docs.where("doc_id is not null and text is not null")
             .select("doc_id", version.alias("version"), "text"))
    distinct = texts.where("text != ''")
    cuts = repeated_runs(distinct, least, sure).toDF("_cut_doc", "_cut_version", "_cuts")
    joined = docs.join(cuts, (F.col("doc_id") == F.col("_cut_doc")) & (version == F.col("_cut_version")), "left")
    text = F.when(F.col("_cuts").isNull(), F.col("text")).otherwise(_without(F.col("text"), F.col("_cuts")))
    return joined.withColumn("text", text).select(*docs.columns)
