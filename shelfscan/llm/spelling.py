"""Spelling variants: words one edit apart, grouped under their most frequent form.

Words are near if one inserted, deleted or replaced code point turns one into the
other; then the beginning and the end they share cover all of the longer word but
one code point. Hence they share its first half or the rest of it, and only words
that do are compared, in tiles: padded matrices of code points, block against block.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscan.llm.common import written

#: Words have at least so many code points and occurrences.
LEAST_CHARS, LEAST_COUNT = 7, 2
#: A near word is the form of another if it is so many times as frequent.
DOMINANCE = 10
#: About the most code points in a block of words.
BLOCK_CHARS = 10_000

LETTERS = "[A-Za-zÀ-ÿ]"


def word_occurrences(docs: DataFrame) -> DataFrame:
    """(doc_id, word): every run of ``LEAST_CHARS`` or more Latin letters in the texts, as far as it
    goes, with A to Z in lower case; null texts have none."""
    words = F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{LEAST_CHARS},}}"), F.lit(0))
    runs = docs.select("doc_id", F.explode(words).alias("run"))
    # lower() knows more letters than A to Z, but only beyond ASCII.
    ascii_only = F.octet_length("run") == F.char_length("run")
    lowered = F.when(ascii_only, F.lower("run")).otherwise(F.translate("run", string.ascii_uppercase, string.ascii_lowercase))
    return runs.select("doc_id", lowered.alias("word"))


def word_counts(occurrences: DataFrame) -> DataFrame:
    """(word, n) of the words that are long and frequent enough to have variants."""
    long = occurrences.where(F.char_length("word") >= LEAST_CHARS)
    return long.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= LEAST_COUNT)


def _tiled(counts: DataFrame) -> DataFrame:
    """The words in every tile that has to compare them.

    ``longer`` is the length of the longer word of the pairs sought, ``front`` whether the words of
    a tile share its first half or the rest. What many words share is spread over blocks by a
    hash of the word, and each pair of blocks is a tile.
    """
    def part(n: str, front: bool) -> F.Column:
        half = f"cast({n} div 2 as int)"
        text = f"left(word, {half})" if front else f"right(word, {n} - {half})"
        return F.expr(f"struct({n} as longer, {str(front).lower()} as front, {text} as part)")

    words = counts.withColumn("chars", F.char_length("word"))
    parts = F.array(*[part(n, front) for n in ("chars", "(chars + 1)") for front in (True, False)])
    keyed = words.select("word", "n", F.inline(parts))
    key = ["longer", "front", "part"]
    shared = keyed.groupBy(*key).agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") * F.col("longer") / BLOCK_CHARS).cast("int")
    placed = keyed.join(shared, key).withColumn("blocks", blocks).withColumn(
        "block", F.pmod(F.xxhash64("word"), "blocks").cast("int"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least("block", other).alias("low"), F.greatest("block", other).alias("high")))
    tiles = placed.withColumn("tile", F.explode(pairs))
    return tiles.select("word", "n", "longer", "front", "block", (F.col("tile.low") == F.col("tile.high")).alias("within"),
                        F.xxhash64("part", "tile").alias("tile"))


def near_pairs(words: list[str], longer: int, front: np.ndarray, tile: np.ndarray, block: np.ndarray,
               within: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the words one edit apart, each pair once; the longer of the two has ``longer`` code points.

    All words have that length or one less, and the words of a tile stand together.
    """
    left = np.array(words, f"U{longer}").view("u4").reshape(-1, longer)
    full = left[:, -1] != 0
    right = np.where(full[:, None], left, np.roll(left, 1, 1))[:, ::-1]
    end = np.append(np.flatnonzero((tile[1:] != tile[:-1]) | (front[1:] != front[:-1])) + 1, len(words))
    others = np.repeat(end, np.diff(end, prepend=0)) - np.arange(len(words))
    found = []
    for step in range(1, int(others.max(initial=0))):
        a = np.flatnonzero(others > step)
        a = a[(full[a] | full[a + step]) & (within[a] | (block[a] != block[a + step]))]
        b = a + step
        beginning, ending = (left[a] == left[b]).argmin(1), (right[a] == right[b]).argmin(1)
        # A pair that shares both halves is in two tiles; the one of the first half counts.
        near = (beginning + ending >= longer - 1) & ((beginning >= longer // 2) == front[a])
        found.append((a[near], b[near]))
    return tuple(np.concatenate([np.zeros(0, "i8"), *side]) for side in zip(*found)) if found else (np.zeros(0, "i8"),) * 2


def _near_rows(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """Per word of whole tiles: how many near words they hold and the most frequent of these."""
    columns = {name: table.column(name).to_numpy() for name in ("n", "longer", "front", "tile", "block", "within")}
    words = table.column("word").to_pylist()
    edges = [0, *(np.flatnonzero(np.diff(columns["longer"])) + 1).tolist(), len(words)]
    for start, end in zip(edges, edges[1:]):
        own = {name: values[start:end] for name, values in columns.items()}
        n, texts = own.pop("n"), np.array(words[start:end], object)
        a, b = near_pairs(words[start:end], int(own.pop("longer")[0]), **own)
        if len(a):
            word, near = np.r_[a, b], np.r_[b, a]
            alphabetic = np.empty(len(texts), "i8")
            alphabetic[np.argsort(texts)] = np.arange(len(texts))
            order = np.lexsort((alphabetic[near], -n[near], word))
            word, near = word[order], near[order]
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            yield pa.record_batch([pa.array(texts[word[first]], pa.string()), pa.array(np.diff(np.r_[first, len(word)])),
                                   pa.array(texts[near[first]], pa.string()), pa.array(n[near[first]])],
                                  ["word", "n_near", "form", "form_n"])


def _near_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([waiting, table]) if waiting else table
        tile = table.column("tile").to_numpy()
        whole = int(np.flatnonzero(np.r_[True, tile[1:] != tile[:-1]])[-1])  # the last tile may go on
        if whole:
            yield from _near_rows(table.slice(0, whole))
        waiting = table.slice(whole)
    if waiting:
        yield from _near_rows(waiting)


def near_words(counts: DataFrame) -> DataFrame:
    """(word, n_near, form, form_n) of the words of ``counts`` (word, n) that have near words: how
    many, and the most frequent of them (ties: the first in code-point order)."""
    order = ["longer", "front", "tile"]
    tiles = _tiled(counts).repartition(*order).sortWithinPartitions(*order)
    found = tiles.mapInArrow(_near_batches, "word string, n_near bigint, form string, form_n bigint")
    best = F.min(F.struct((-F.col("form_n")).alias("rank"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", "best.form", (-F.col("best.rank")).alias("form_n"))


def _last_forms(forms: DataFrame, most: int) -> DataFrame:
    """(word, root) from (word, form): where following the forms ends. Each is at least
    ``DOMINANCE`` times as frequent as the one before, so ``most`` occurrences bound the steps."""
    roots = forms.select("word", F.col("form").alias("root"))
    steps = math.log(max(most / LEAST_COUNT, 1), DOMINANCE)
    for _ in range(math.ceil(math.log2(max(steps, 1)))):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = written(roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")
    return roots


def spelling_variants(occurrences: DataFrame) -> DataFrame:
    """Every frequent word of ``occurrences`` (a row with ``word`` per occurrence) and its form.

    Returns (word, form, root, n, n_near, form_n). ``form`` is the most frequent near word if
    that has at least ``DOMINANCE`` times the occurrences ``n``, else null; ``root`` is where
    following the forms ends, the word itself if it has none. Null words and those below
    ``LEAST_CHARS`` code points or ``LEAST_COUNT`` occurrences are left out.
    """
    counts = written(word_counts(occurrences), "word_counts")
    most = counts.agg(F.max("n")).first()[0] or 0
    near = counts.join(near_words(counts), "word", "left")
    dominant = F.col("form_n") >= DOMINANCE * F.col("n")
    near = written(near.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                               F.when(dominant, F.col("form")).alias("form"),
                               F.when(dominant, F.col("form_n")).alias("form_n")), "near_words")
    roots = _last_forms(near.where("form is not null"), most)
    return near.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
