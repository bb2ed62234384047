"""Stretches of text that repeat one passage over and over, found word by word and cut to one copy.

A run is a stretch of words with a period: words ``period`` apart are equal
from its first to its last word. Suffixes that share many words are united
into classes, the longest common beginnings first; each class keeps its
positions in order. Two positions that become neighbours in a class and are no
farther apart than the beginning they share are the seed of a run.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: A run has at least so many words and so many copies of its period.
LEAST_WORDS, LEAST_COPIES = 24, 3
#: Texts are searched together up to so many bytes (or one longer text), to bound a task's memory.
BATCH_BYTES = 4_000_000

_RUN = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
_RUN_SQL = "struct<start: bigint, length: bigint, period: bigint>"


def suffix_ranks(ids: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffixes of ``ids`` in order, and their ranks by their first 1, 2, 4, ... ids.

    Equal ranks mean equal beginnings. Only suffixes that still share their beginning are
    sorted again by the next ids. ``ids`` must end with an id that stands nowhere else.
    """
    order = np.argsort(ids)
    slots, key = np.arange(len(ids)), ids[order]
    suffixes, ranks, rank = order.copy(), [], np.empty(len(ids), "i4")
    while True:
        first = np.r_[True, key[1:] != key[:-1]]
        group = np.maximum.accumulate(np.where(first, slots, 0))
        rank = rank.copy()
        rank[order], suffixes[slots] = group, order
        ranks.append(rank)
        shared = ~(first & np.r_[first[1:], True])
        order, slots, group = order[shared], slots[shared], group[shared]
        if not len(order):
            return suffixes, ranks
        key = group.astype("i8") * len(ids) + rank[order + (1 << (len(ranks) - 1))]
        again = np.argsort(key)
        order, key = order[again], key[again]


def common_words(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many ids the suffixes ``a`` and ``b`` share from their start, pair by pair."""
    common = np.zeros(len(a), "i8")
    for level in reversed(range(len(ranks))):
        common += (ranks[level][a + common] == ranks[level][b + common]).astype("i8") << level
    return common


def neighbours(edges: Iterator[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Positions that become neighbours as their classes are united: (earlier, later, common words).

    ``edges`` link suffixes, the most common words first. Two positions from different
    classes share exactly the words of the edge that unites them. Pairs too far apart to
    repeat a passage ``LEAST_COPIES`` times are left out.
    """
    owner: dict[int, list[int]] = {}
    found = []
    for a, b, common in edges:
        small, large = owner.get(a) or [a], owner.get(b) or [b]
        if len(small) > len(large):
            small, large = large, small
        reach, before = common // (LEAST_COPIES - 1), -1
        owner[large[0]] = large
        for n, x in enumerate(small):
            k = bisect_left(large, x)
            if k and large[k - 1] != before and x - large[k - 1] <= reach:
                found.append((large[k - 1], x, common))
            if k < len(large) and large[k] - x <= reach and (n + 1 == len(small) or small[n + 1] > large[k]):
                found.append((x, large[k], common))
            large.insert(k, x)
            owner[x], before = large, x
    return found


def find_runs(ids: np.ndarray) -> np.ndarray:
    """All runs of ``ids`` as rows (start, length, period), ordered by start, then period.

    Each has its smallest period and goes on as far as that period holds.
    ``ids`` must end with an id that stands nowhere else.
    """
    least = LEAST_WORDS - LEAST_WORDS // LEAST_COPIES
    suffixes, ranks = suffix_ranks(ids)
    level = least.bit_length() - 1
    if len(ranks) <= level:
        return np.zeros((0, 3), "i8")
    near = np.flatnonzero(ranks[level][suffixes[1:]] == ranks[level][suffixes[:-1]])
    a, b = suffixes[near], suffixes[near + 1]
    common = common_words(ranks, a, b)
    order = np.argsort(-common, kind="stable")[:np.count_nonzero(common >= least)]
    seeds = np.array(neighbours(zip(a[order].tolist(), b[order].tolist(), common[order].tolist())), "i8").reshape(-1, 3)
    start, period = seeds[:, 0], seeds[:, 1] - seeds[:, 0]
    runs = np.stack([start, period + seeds[:, 2], period], 1)
    # The seed at a run's first word spans the whole run; at the later ones the period also holds one word before.
    runs = runs[(ids[start - 1] != ids[seeds[:, 1] - 1]) & (runs[:, 1] >= LEAST_WORDS)]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _searched(texts: list[bytes]) -> Iterator[tuple[list[list[int]], bytes]]:
    """The runs of each text and its words without the repeated copies."""
    ids, words, ends = [], [], []
    for text in texts:
        own = text.split()  # at the six ASCII white-space characters, as bytes have no others
        numbers: dict[bytes, int] = defaultdict(lambda first=len(ids): first + len(numbers))
        ids.extend(map(numbers.__getitem__, own))
        ids.append(len(ids))
        words.append(own)
        ends.append(len(ids))
    runs = find_runs(np.array(ids, "i8"))
    bounds = np.searchsorted(runs[:, 0], [0, *ends])
    for own, end, low, high in zip(words, ends, bounds, bounds[1:]):
        found = runs[low:high] - [end - len(own) - 1, 0, 0]
        if len(found):
            cover = np.zeros(len(own) + 1, "i8")
            np.add.at(cover, found[:, 0] + found[:, 2], 1)
            np.add.at(cover, found[:, 0] + found[:, 1], -1)
            own = [own[k] for k in np.flatnonzero(np.cumsum(cover[:-1]) == 0)]
        yield found.tolist(), b" ".join(own)


def _grouped(texts: list[bytes], most: int) -> Iterator[list[bytes]]:
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > most:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def _strongest(runs: list[list[int]]) -> list[int] | None:
    return max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=None)


def _collapse_batches(batches: Iterator[pa.RecordBatch], batch_bytes: int) -> Iterator[pa.RecordBatch]:
    def structs(rows):
        return [r and dict(zip(("start", "length", "period"), r)) for r in rows]

    for batch in batches:
        texts = [(t or "").encode() for t in batch.column("text").to_pylist()]
        done = [row for group in _grouped(texts, batch_bytes) for row in _searched(group)]
        yield pa.record_batch([
            batch.column("doc_id"),
            pa.array([structs(runs) for runs, _ in done], pa.list_(_RUN)),
            pa.array(structs(_strongest(runs) for runs, _ in done), _RUN),
            pa.array([text.decode() for _, text in done], pa.string())], ["doc_id", "runs", "strongest", "text"])


def collapse_runs(docs: DataFrame, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """One row per row of ``docs``: (doc_id, runs, strongest, text).

    ``runs`` has the start (word number from 0), length and smallest period of every run of at
    least ``LEAST_WORDS`` words and ``LEAST_COPIES`` periods, by start and period. ``strongest``
    is the one with most copies (ties: the earliest, then the shortest period), null if there is
    none. ``text`` has the words that are left when each run keeps only its first copy, joined
    by single spaces. Words are what stands between ASCII white space. A null or blank text has
    no runs and becomes empty. Other columns of ``docs`` are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        partial(_collapse_batches, batch_bytes=batch_bytes),
        f"doc_id {kind}, runs array<{_RUN_SQL}>, strongest {_RUN_SQL}, text string")
