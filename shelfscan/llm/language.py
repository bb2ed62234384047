"""Language identification with hyperdimensional letter n-gram profiles."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscan.llm.common import sliced, written

DIMENSIONS = 1024
NGRAM = 3
SEED = 11
UNKNOWN = "und"
#: Texts are profiled together up to so many characters at a time.
BATCH_CHARS = 400_000


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


@lru_cache(maxsize=20_000)
def letter_vector(code: int) -> np.ndarray:
    """The random vector of -1 and 1 that stands for a letter; code 0 is a gap between words."""
    return np.random.default_rng([SEED, code]).choice(np.array([-1, 1], "f4"), DIMENSIONS)


def text_profiles(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(one profile per text, whether it has a letter).

    Each letter's vector is rotated by its place in the n-gram; the product binds
    the n-gram, and a profile is the sum over all n-grams of the whole text.
    """
    codes = [np.frombuffer(f" {t.lower()} ".encode("utf-32-le", "replace"), "u4") for t in texts]
    text = np.repeat(np.arange(len(texts)), [len(c) for c in codes])
    code = np.concatenate(codes).astype("i8")
    code[~_letters()[code]] = 0
    has = np.bincount(text, code > 0, len(texts)) > 0
    keep = np.r_[True, (code[1:] != 0) | (code[:-1] != 0) | (text[1:] != text[:-1])]
    code, text = code[keep], text[keep]
    profiles = np.zeros((len(texts), DIMENSIONS), "f4")
    if len(code) < NGRAM:
        return profiles, has
    whole = text[NGRAM - 1:] == text[:1 - NGRAM]
    key = sum(code[k:len(code) - NGRAM + 1 + k] << (21 * (NGRAM - 1 - k)) for k in range(NGRAM))[whole]
    grams, which = np.unique(key, return_inverse=True)
    if len(grams):
        counts = np.bincount(text[NGRAM - 1:][whole] * len(grams) + which, minlength=len(texts) * len(grams))
        bound = np.ones((len(grams), DIMENSIONS), "f4")
        for k in range(NGRAM):
            letters, place = np.unique((grams >> (21 * (NGRAM - 1 - k))) & 0x1FFFFF, return_inverse=True)
            bound *= np.array([np.roll(letter_vector(int(c)), NGRAM - 1 - k) for c in letters])[place]
        profiles = counts.reshape(len(texts), -1).astype("f4") @ bound
    return profiles, has


def _unit(profiles: np.ndarray) -> np.ndarray:
    return profiles / np.maximum(np.linalg.norm(profiles, axis=1, keepdims=True), 1e-9)


def _groups(texts: list[str]) -> Iterator[tuple[int, list[str]]]:
    """Neighbouring texts with up to BATCH_CHARS characters together (or one longer text)."""
    start, size = 0, 0
    for k, text in enumerate(texts):
        if size and size + len(text) > BATCH_CHARS:
            yield start, texts[start:k]
            start, size = k, 0
        size += len(text)
    if texts:
        yield start, texts[start:]


def _bundle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        languages = np.array(batch.column("lang").to_pylist(), object)
        for start, texts in _groups(batch.column("text").to_pylist()):
            units = _unit(text_profiles(texts)[0])
            own = languages[start:start + len(texts)]
            for lang in set(own):
                sums[lang] = sums.get(lang, 0.0) + units[own == lang].sum(0, dtype="f8")
    yield pa.record_batch([pa.array(list(sums), pa.string()), pa.array([v for v in sums.values()], pa.list_(pa.float64()))],
                          ["lang", "profile"])


def learn_prototypes(labelled: DataFrame, most: int = 5_000) -> dict[str, np.ndarray]:
    """Each language's prototype: the bundle of the profiles of its labelled texts.

    ``labelled`` has doc_id, text and lang; rows with a null are left out. About
    ``most`` rows of each language are used, chosen by a hash of doc_id, and all rows of a rarer one.
    """
    rows = labelled.where("text is not null and lang is not null")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if large := {lang: most / n for lang, n in counts.items() if n > most}:
        share = F.coalesce(F.create_map(*[F.lit(x) for pair in large.items() for x in pair])[F.col("lang")], F.lit(2.0))
        rows = rows.where(F.xxhash64("doc_id", F.lit("sample")) / 2.0**64 + 0.5 < share)
    sums = (rows.select("text", "lang").mapInArrow(_bundle_batches, "lang string, profile array<double>")
            .select("lang", F.posexplode("profile")).groupBy("lang", "pos").agg(F.sum("col").alias("value")).collect())
    prototypes: dict[str, np.ndarray] = {}
    for lang, pos, value in sums:
        prototypes.setdefault(lang, np.zeros(DIMENSIONS))[pos] = value
    return {lang: _unit(v[None])[0].astype("f4") for lang, v in sorted(prototypes.items())}


def _identify_batches(batches: Iterator[pa.RecordBatch], prototypes: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    names = np.array([*prototypes, UNKNOWN], object)
    known = np.array([*prototypes.values(), np.zeros(DIMENSIONS, "f4")])
    for batch in sliced(batches, 1000):
        best, score = [], []
        for _, texts in _groups([t or "" for t in batch.column("text").to_pylist()]):
            profiles, has = text_profiles(texts)
            likeness = _unit(profiles) @ known[:-1].T if len(prototypes) else np.zeros((len(texts), 1))
            top = likeness.argmax(1)
            score.append(np.where(has, np.clip(likeness[np.arange(len(texts)), top], 0, 1), 0).astype("f8"))
            best.append(np.where(has, top, len(prototypes)))
        yield pa.record_batch([batch.column("doc_id"), pa.array(names[np.concatenate(best)], pa.string()),
                               pa.array(np.concatenate(score))], ["doc_id", "lang_pred", "score"])


def identify_languages(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """(doc_id, lang_pred, score): the prototype nearest to each whole text and the cosine to it, from 0 to 1.

    A null text or one without a letter is ``und`` with score 0.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(partial(_identify_batches, prototypes=prototypes),
                                                    f"doc_id {kind}, lang_pred string, score double")


def in_no_language(texts: DataFrame, prototypes: dict[str, np.ndarray], spread: float = 5.0,
                   share: float = 0.6) -> DataFrame:
    """The rows (doc_id, lang_pred, score) of ``texts`` that are in none of the learnt languages.

    These are texts without a letter, and those far less like their nearest prototype than texts of
    about their length usually are: their cosine is under ``share`` of the median, and below it by
    ``spread`` times what the lowest tenth is. Short texts are always less like a prototype, so lengths are judged
    by powers of two. Random letters, encoded data and languages never learnt fall out."""
    sized = texts.select(F.struct("doc_id", F.floor(F.log2(F.char_length("text") + 1)).alias("size")).alias("doc_id"), "text")
    found = written(identify_languages(sized, prototypes).select("doc_id.*", "lang_pred", "score"), "languages")
    usual = found.where(F.col("lang_pred") != UNKNOWN).groupBy("size").agg(
        F.percentile_approx("score", [0.1, 0.5]).alias("q"))
    low, median = F.col("q")[0], F.col("q")[1]
    limit = F.least(share * median, median - spread * (median - low))
    judged = found.join(F.broadcast(usual), "size", "left")  # a row for each power of two
    return judged.where((F.col("lang_pred") == UNKNOWN) | (F.col("score") < limit)).select("doc_id", "lang_pred", "score")
