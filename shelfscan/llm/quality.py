"""Text quality by a factorisation machine over hashed words, structure and metadata."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfscan.llm.common import bounded_sample, sliced

WORD_BUCKETS = 1024
#: Characters counted by share of the text.
COUNTED = ["!", "?", ".", ",", "|", "#", "$", "%", "&", "*", "{", "<", "/", ":", "-", '"', "\n", " "]
DIGITS = re.compile(rb"[0-9]")
CAPITALS = re.compile(rb"[A-Z]")


def text_features(texts: list[str]) -> np.ndarray:
    """A row per text: hashed words, then structure statistics, then its length as metadata."""
    rows = np.zeros((len(texts), WORD_BUCKETS + len(COUNTED) + 7), "f4")
    for k, text in enumerate(texts):
        raw = text.encode("utf-8", "replace")
        words = raw.lower().split()
        n = max(len(raw), 1)
        counts = np.bincount(np.fromiter(map(crc32, words), "i8", len(words)) % WORD_BUCKETS, minlength=WORD_BUCKETS)
        weights = np.log1p(counts)
        rows[k, :WORD_BUCKETS] = weights / max(np.sqrt(weights @ weights), 1e-9)
        lines = text.split("\n")
        rows[k, WORD_BUCKETS:] = [
            *[text.count(c) / n for c in COUNTED],
            len(CAPITALS.findall(raw)) / n, len(DIGITS.findall(raw)) / n,
            len(set(words)) / max(len(words), 1), len(set(lines)) / len(lines),
            n / max(len(words), 1) / 10, np.log1p(len(words)) / 10, np.log1p(len(text)) / 10]
    return rows


@dataclass
class FactorisationMachine:
    """score = sigmoid(bias + w.x + half of the sum over factors of (v.x)^2 - (v^2).(x^2))."""

    mean: np.ndarray
    scale: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def scaled(self, x: np.ndarray) -> np.ndarray:
        """Features in standard deviations, at most 5, so that no odd text gets an extreme score from one of them."""
        return np.clip((x - self.mean) * self.scale, -5, 5)

    def margins(self, x: np.ndarray) -> np.ndarray:
        x = self.scaled(x)
        pairs = (x @ self.factors) ** 2 - (x * x) @ (self.factors ** 2)
        return self.bias + x @ self.weights + 0.5 * pairs.sum(1)

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(x), -30, 30).astype("f8")))


def fit(x: np.ndarray, y: np.ndarray, rank: int = 8, epochs: int = 30, batch: int = 128, rate: float = 0.01,
        decay: float = 1e-4, seed: int = 5) -> FactorisationMachine:
    """Fit by Adam on the logistic loss; the same rows always give the same machine."""
    rng = np.random.default_rng(seed)
    mean, spread = x.mean(0), x.std(0)
    scale = np.where(spread > 0, 1 / np.maximum(spread, 1e-3), 0).astype("f4")
    scale[:WORD_BUCKETS] = 1
    mean[:WORD_BUCKETS] = 0
    share = np.clip(y.mean(), 0.01, 0.99)
    fm = FactorisationMachine(mean, scale, float(np.log(share / (1 - share))), np.zeros(x.shape[1], "f4"),
                              rng.normal(0, 0.01, (x.shape[1], rank)).astype("f4"))
    state = {k: [0.0, 0.0] for k in ("bias", "weights", "factors")}
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for at in np.split(order, range(batch, len(x), batch)):
            step += 1
            error = ((fm.scores(x[at]) - y[at]) / len(at)).astype("f4")
            z = fm.scaled(x[at])
            sums = z @ fm.factors
            slopes = {"bias": error.sum(), "weights": z.T @ error + decay * fm.weights,
                      "factors": z.T @ (error[:, None] * sums) - ((z * z).T @ error)[:, None] * fm.factors + decay * fm.factors}
            for name, slope in slopes.items():
                state[name] = [0.9 * state[name][0] + 0.1 * slope, 0.99 * state[name][1] + 0.01 * slope * slope]
                first, second = state[name][0] / (1 - 0.9 ** step), state[name][1] / (1 - 0.99 ** step)
                setattr(fm, name, getattr(fm, name) - rate * first / (np.sqrt(second) + 1e-8))
    return fm


def _feature_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches, 500):
        rows = text_features([t or "" for t in batch.column("text").to_pylist()])
        yield pa.record_batch([pa.array([r.tobytes() for r in rows], pa.binary()), batch.column("quality").cast("int32")],
                              ["features", "quality"])


def learn_quality(docs: DataFrame, labels: DataFrame, most: int = 8_000) -> FactorisationMachine:
    """Fit on ``labels`` (doc_id, quality 0 or 1) and the texts of their documents.

    About ``most`` labels are used, chosen by a hash of doc_id; their features
    come to the driver. Rows with a null quality are left out. Without any
    labelled text every score is one half.
    """
    sample = bounded_sample(labels.where("quality is not null and doc_id is not null"), "doc_id", most)
    rows = (docs.select("doc_id", "text").join(sample.select("doc_id", "quality"), "doc_id")
            .mapInArrow(_feature_batches, "features binary, quality int").collect())
    size = text_features([]).shape[1]
    if not rows:
        return FactorisationMachine(np.zeros(size, "f4"), np.zeros(size, "f4"), 0.0, np.zeros(size, "f4"), np.zeros((size, 1), "f4"))
    rows.sort(key=lambda r: (bytes(r[0]), r[1]))
    x = np.frombuffer(b"".join(bytes(r[0]) for r in rows), "f4").reshape(-1, size)
    return fit(x, np.array([r[1] for r in rows], "f8"))


def _score_batches(batches: Iterator[pa.RecordBatch], machine: FactorisationMachine) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches, 500):
        scores = machine.scores(text_features([t or "" for t in batch.column("text").to_pylist()]))
        yield pa.record_batch([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])


def score_quality(docs: DataFrame, machine: FactorisationMachine) -> DataFrame:
    """(doc_id, score): how likely each whole text is of good quality, 0 to 1. A null text counts as empty."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(partial(_score_batches, machine=machine),
                                                    f"doc_id {kind}, score double")
