"""Pack tokenised documents into training sequences of fixed length."""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscan.llm.common import ChunkCache, packed_ids, sliced
from shelfscan.session import materialise

Pattern = tuple[int, ...]


class WordTokenizer:
    """Ids by a ``tokenizers`` vocabulary that drops white space and marks word ends."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.encode_special_tokens = True
        words = self._tokenizer.get_vocab(with_added_tokens=False)
        self._ends = np.zeros(self._tokenizer.get_vocab_size() + 1, bool)
        self._ends[[i for word, i in words.items() if word.endswith("</w>")]] = True
        self._chunks = ChunkCache(self._encode_chunks)

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        """Words of letters, with or without a stop or comma, go as one text that is cut at the word ends."""
        bare = [c[:-1] if c[-1:] in (".", ",") else c for c in chunks]
        plain = [k for k, word in enumerate(bare) if word.isalpha()]
        joined = " ".join([".", ",", *[bare[k] for k in plain]])
        ids = np.array(self._tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, "<u4")
        cuts = (4 * (np.flatnonzero(self._ends[ids]) + 1)).tolist()
        if len(cuts) != len(plain) + 2:
            plain, cuts = [], cuts[:2]
        raw, out = ids.tobytes(), [b""] * len(chunks)
        marks = {".": raw[:cuts[0]], ",": raw[cuts[0]:cuts[1]]}
        for k, a, b in zip(plain, cuts[1:], cuts[2:]):
            out[k] = raw[a:b] if bare[k] is chunks[k] else raw[a:b] + marks[chunks[k][-1]]
        rest = sorted(set(range(len(chunks))).difference(plain))
        encoded = self._tokenizer.encode_batch_fast([chunks[k] for k in rest], add_special_tokens=False)
        for k, e in zip(rest, encoded):
            out[k] = packed_ids(e.ids)
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers.

        Words never span white space, and the vocabulary lower-cases them; only
        a sigma's lower case depends on its neighbours.
        """
        return self._chunks.ids([(t if "\u03a3" in t else t.lower()).replace("\n", " ").split(" ") for t in texts])


@lru_cache(maxsize=2)
def _tokenizer(vocabulary: str) -> WordTokenizer:
    return WordTokenizer(vocabulary)


def _piece_batches(batches: Iterator[pa.RecordBatch], vocabulary: str, size: int, end_id: int) -> Iterator[pa.RecordBatch]:
    tokenizer, end = _tokenizer(vocabulary), packed_ids([end_id])
    for batch in sliced(batches, 250):
        rows = []
        ids = tokenizer.encode([t or "" for t in batch.column("text").to_pylist()])
        for k, own in enumerate(ids):
            own += end
            for piece, at in enumerate(range(0, len(own), 4 * size)):
                part = own[at:at + 4 * size]
                rows.append((k, piece, at // 4, len(part) // 4, zlib.crc32(part)))
        k, piece, start, length, crc = (np.array(c, "i8") for c in zip(*rows))
        yield pa.record_batch([batch.column("doc_id").take(pa.array(k)), pa.array(piece.astype("i4")),
                               pa.array(start), pa.array(length), pa.array(crc)],
                              ["doc_id", "piece", "start", "length", "ids_crc32"])


def token_pieces(docs: DataFrame, vocabulary: str, size: int = 4096, end_id: int = 1) -> DataFrame:
    """Every document's ids and a closing ``end_id``, cut into pieces of at most ``size`` tokens.

    Columns: doc_id, piece (from 0), start, length, ids_crc32. A null text counts as empty.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        partial(_piece_batches, vocabulary=vocabulary, size=size, end_id=end_id),
        f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def best_pattern(values: np.ndarray, lengths: np.ndarray, limits: np.ndarray, size: int) -> Pattern:
    """The lengths of most total value that fit ``size`` (knapsack by dynamic programming).

    A length may repeat; at the end no more than ``limits`` of one length stay.
    """
    best, take = np.zeros(size + 1), np.zeros(size + 1, "i8")
    for room in range(int(lengths[0]), size + 1):
        n = np.searchsorted(lengths, room, side="right")
        gains = best[room - lengths[:n]] + values[:n]
        k = int(gains.argmax())
        best[room], take[room] = max((gains[k], k + 1), (best[room - 1], 0))
    chosen, room = Counter(), size
    while room > 0:
        if take[room]:
            k = int(take[room]) - 1
            chosen[k] += 1
            room -= int(lengths[k])
        else:
            room -= 1
    return tuple(int(lengths[k]) for k, n in sorted(chosen.items(), reverse=True) for _ in range(min(n, int(limits[k]))))


def solve_patterns(histogram: dict[int, int], size: int, rounds: int, step: float = 0.2,
                   priced: int = 200) -> list[tuple[Pattern, float]]:
    """Fractional numbers of each pattern of lengths that cover the histogram.

    The configuration linear program by multiplicative weights: every round
    prices the lengths, takes the most valuable pattern, and lowers the prices
    of the lengths that it covers, the more the rarer they are. A pattern is
    made of the ``priced`` lengths that are worth most for their size.
    """
    lengths = np.array(sorted(histogram), "i8")
    counts = np.array([histogram[n] for n in lengths.tolist()], "f8")
    place = {n: k for k, n in enumerate(lengths.tolist())}
    weights = lengths / size
    made: Counter[Pattern] = Counter()
    covered = np.zeros(len(lengths))
    for _ in range(rounds):
        dear = np.sort(np.argsort(-weights / lengths, kind="stable")[:priced])
        pattern = best_pattern(weights[dear], lengths[dear], counts[dear], size)
        used = np.zeros(len(lengths))
        for n in pattern:
            used[place[n]] += 1
        held = used > 0
        amount = (counts[held] / used[held]).min()
        made[pattern] += amount
        covered += amount * used
        weights[held] *= np.exp(-step * amount * used[held] / counts[held])
    scale = max((covered / counts).max(), 1.0)
    return [(pattern, amount / scale) for pattern, amount in made.items()]


def pack_lengths(histogram: dict[int, int], size: int = 4096, rounds: int = 100) -> list[tuple[Pattern, int]]:
    """(pattern of lengths, number of sequences) that hold exactly the histogram's pieces.

    The fractional solution is rounded down. What is left, a small share of the
    pieces, is solved again until no pattern is used once in full; the last
    pieces go longest first into the sequence that is being filled.
    """
    left = Counter({n: c for n, c in histogram.items() if c > 0})
    if left and (min(left) < 1 or max(left) > size):
        raise ValueError(f"lengths must lie between 1 and {size}")
    plan: list[tuple[Pattern, int]] = []
    while left:
        used = 0
        for pattern, amount in sorted(solve_patterns(left, size, rounds), key=lambda x: -x[1]):
            need = Counter(pattern)
            times = min([int(amount), *[left[n] // k for n, k in need.items()]])
            if times > 0 and sum(pattern) >= size - size // 256:
                plan.append((pattern, times))
                used += times
                left.subtract({n: k * times for n, k in need.items()})
        left = +left
        if used * 50 < sum(left.values()) or not used:
            break
    return plan + list(_longest_first(left, size))


def _longest_first(left: Counter, size: int) -> Iterator[tuple[Pattern, int]]:
    """Fill a sequence with the longest pieces that still fit, and repeat it while its lengths last."""
    lengths = sorted(left)
    while lengths:
        need, room, k = Counter(), size, len(lengths)
        while k := min(k, bisect_right(lengths, room)):
            n = lengths[k - 1]
            fits = min(left[n], room // n)
            need[n] = fits
            room -= n * fits
            k -= 1
        times = min(left[n] // k for n, k in need.items())
        yield tuple(need.elements()), times
        for n, k in need.items():
            left[n] -= k * times
            if not left[n]:
                lengths.remove(n)


def _slots(plan: list[tuple[Pattern, int]]) -> np.ndarray:
    """Places for pieces, as rows (length, first rank, first sequence, offset), sorted.

    The k-th piece of a length lies in the row with the last first rank <= k:
    in the sequence k - first rank after the row's first one.
    """
    rows, sequence, ranks = [], 0, Counter()
    for pattern, times in plan:
        offset = 0
        for n in pattern:
            rows.append((n, ranks[n], sequence, offset))
            ranks[n] += times
            offset += n
        sequence += times
    return np.array(sorted(rows), "i8").reshape(-1, 4)


def _place_batches(batches: Iterator[pa.RecordBatch], slots: np.ndarray) -> Iterator[pa.RecordBatch]:
    firsts = {int(n): slots[slots[:, 0] == n] for n in np.unique(slots[:, 0])}
    for batch in batches:
        length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
        sequence, offset = np.empty(len(rank), "i8"), np.empty(len(rank), "i8")
        for n in np.unique(length):
            at, own = length == n, firsts[int(n)]
            row = own[np.searchsorted(own[:, 1], rank[at], side="right") - 1]
            sequence[at], offset[at] = row[:, 2] + rank[at] - row[:, 1], row[:, 3]
        out = batch.drop_columns(["rank"])
        yield pa.record_batch([*out.columns, pa.array(sequence), pa.array(offset)],
                              [*out.schema.names, "sequence_id", "offset"])


def pack_documents(docs: DataFrame, vocabulary: str, size: int = 4096, end_id: int = 1) -> DataFrame:
    """Pack all documents (doc_id, text) into few sequences of at most ``size`` tokens.

    Returns a row per piece: doc_id, piece, start, length, ids_crc32,
    sequence_id, offset. Only documents longer than ``size`` are cut. Null texts
    count as empty and still have their closing token; repeated rows are packed
    as often as they occur; a null doc_id is kept. Only the number of pieces of
    each length, at most ``size`` numbers, reaches the driver.
    """
    pieces = materialise(token_pieces(docs, vocabulary, size, end_id))
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = _slots(pack_lengths(histogram, size))
    shares = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shared = pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shares)))
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (shared.groupBy("length", "share").count()
               .select("length", "share", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier")))
    within = Window.partitionBy("length", "share").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (shared.withColumn("nth", F.row_number().over(within)).join(earlier, ["length", "share"])
              .select(*pieces.columns, (F.col("earlier") + F.col("nth") - 1).alias("rank")))
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(partial(_place_batches, slots=slots), f"{fields}, sequence_id long, offset long")
