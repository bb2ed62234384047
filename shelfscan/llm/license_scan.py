"""Which licences a text names or quotes, by ordered signature rules.

A text is reduced to its words, then searched for phrases that always count and
for the signature rules whose keyword it has. Where detections overlap, one that
lies inside another of at least its priority goes, as does one around another of
higher priority: "Apache License, Version 2.0" is found as that version alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame

from shelfscan.llm.common import sliced
from shelfscan.llm.license_rules import PHRASES, SIGNATURES

#: How sure a detection of each priority is.
CERTAINTY = {1: 0.5, 2: 0.8, 3: 1.0}

#: Bytes of words as they are, A-Z in lower case, all others as a space.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

Detection = tuple[int, int, int, str]  # first byte, end, priority, label

_PLACE = pa.struct([("label", pa.string()), ("start", pa.int64())])
_FOUND = pa.struct([("label", pa.string()), ("start", pa.int64()), ("length", pa.int64()), ("certainty", pa.float64())])


@cache
def signature_rules() -> dict[bytes, list[tuple[int, str, re.Pattern]]]:
    """Each keyword's rules: priority, label and expression."""
    rules: dict[bytes, list] = {}
    for line in filter(None, SIGNATURES.splitlines()):
        if line.startswith("["):
            section = rules.setdefault(line.strip("[]").encode(), [])
        else:
            priority, label, expression = line.split(" ", 2)
            section.append((int(priority), label, re.compile(rf"(?<= )(?:{expression})(?= )".encode())))
    return rules


def normalised(text: str) -> tuple[bytes, int]:
    """The words of ``text`` with a space around each, and their number."""
    words = text.encode().translate(_WORD_BYTES).split()
    return b" " + b" ".join(words) + b" ", len(words)


def phrase_places(words: bytes, phrases: dict[str, str] = PHRASES) -> list[tuple[int, str]]:
    """(first byte, label) of every place where a phrase's words stand in a row."""
    places = []
    for phrase, label in phrases.items():
        sought = f" {phrase} ".encode()
        at = words.find(sought)
        while at >= 0:
            places.append((at + 1, label))
            at = words.find(sought, at + 1)
    return sorted(places)


def resolved(found: Iterable[Detection]) -> list[Detection]:
    """The detections that no other one rules out, in the order of the text."""
    inside, reach = [], dict.fromkeys(CERTAINTY, -1)
    for d in sorted(found, key=lambda d: (d[0], -d[1], -d[2])):
        if all(reach[p] < d[1] for p in CERTAINTY if p >= d[2]):
            inside.append(d)
        reach[d[2]] = max(reach[d[2]], d[1])
    kept, nearest = [], dict.fromkeys(CERTAINTY, float("inf"))
    for d in reversed(inside):
        if all(nearest[p] > d[1] for p in CERTAINTY if p > d[2]):
            kept.append(d)
        nearest[d[2]] = min(nearest[d[2]], d[1])
    return kept[::-1]


def detections(words: bytes) -> list[Detection]:
    """What the signature rules find in normalised text, overlaps resolved."""
    return resolved((m.start(), m.end(), priority, label)
                    for keyword, rules in signature_rules().items() if keyword in words
                    for priority, label, expression in rules for m in expression.finditer(words))


def _word_numbers(words: bytes, places: list[int]) -> list[int]:
    """The number of the word that begins at each of the ascending ``places``."""
    numbers, at, n = [], 0, -1
    for place in places:
        n, at = n + words.count(b" ", at, place), place
        numbers.append(n)
    return numbers


def _scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches, 1000):
        n_words, phrases, licenses = [], [], []
        for text in batch.column("text").to_pylist():
            words, n = normalised(text or "")
            places, found = phrase_places(words), detections(words)
            n_words.append(n)
            phrases.append([{"label": label, "start": number} for (_, label), number in
                            zip(places, _word_numbers(words, [p[0] for p in places]))])
            licenses.append([{"label": label, "start": number, "length": words.count(b" ", start, end) + 1,
                              "certainty": CERTAINTY[priority]} for (start, end, priority, label), number in
                             zip(found, _word_numbers(words, [d[0] for d in found]))])
        yield pa.record_batch([batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(phrases, pa.list_(_PLACE)),
                               pa.array(licenses, pa.list_(_FOUND))], ["doc_id", "n_words", "phrases", "licenses"])


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: (doc_id, n_words, phrases, licenses).

    Words are runs of letters, digits and characters beyond ASCII; case does not matter for
    A to Z. ``phrases`` has the label and first word of every place of one of the ``PHRASES``.
    ``licenses`` has what the signature rules find: label, first word, number of words and
    certainty, in the order of the text. A null or empty text has no words and no
    detections. Other columns of ``docs`` are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _scan_batches, f"doc_id {kind}, n_words bigint, phrases array<struct<label: string, start: bigint>>, "
                       "licenses array<struct<label: string, start: bigint, length: bigint, certainty: double>>")
