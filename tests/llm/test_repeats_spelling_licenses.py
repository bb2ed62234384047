"""Periodic runs, spelling variants and licence scans against plain versions. All texts are made up."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from shelfscan.llm import license_scan, periodic_runs, spelling

ODD = [None, "", " \t\r\n", "one", "\x1c a\x85b 　 c", "x" * 5000, "ha " * 40, "Ça  ira,\nça ira! " * 30, "漢字 " * 24]


def documents(spark, texts):
    """Rows with ids that repeat and further columns whose names the operators use themselves."""
    rows = [(k // 2, text, "r", 1, "w") for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, runs string, n int, word string")


def plain_runs(words):
    """Every run, looked for period by period."""
    runs = []
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            stretch = words[start:end + period]
            smaller = any(stretch[p:] == stretch[:-p] for p in range(1, period))
            if len(stretch) >= max(24, 3 * period) and end > start and not smaller:
                runs.append((start, len(stretch), period))
            start = end + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def looped_text(rng):
    words = []
    for _ in range(rng.randint(0, 6)):
        words += [rng.choice("abc") for _ in range(rng.randint(0, 12))] * rng.randint(1, 9)
    return " ".join(words)


def test_periodic_runs_equal_a_search_period_by_period(spark):
    rng = random.Random(1)
    texts = ODD + [looped_text(rng) for _ in range(150)]
    expected = [plain_runs(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for text in texts]
    for batch_bytes in (1, 4_000_000):
        found = periodic_runs.collapse_runs(documents(spark, texts).coalesce(1), batch_bytes).collect()
        assert len(found) == len(texts)
        for text, runs, row in zip(texts, expected, found):
            words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
            assert [tuple(r) for r in row.runs] == runs
            dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
            assert row.text == " ".join(w for k, w in enumerate(words) if k not in dropped)
            best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=None)
            assert (row.strongest and tuple(row.strongest)) == best
    assert periodic_runs.collapse_runs(documents(spark, texts).limit(0)).count() == 0


def test_periodic_runs_of_very_long_texts():
    runs, text = next(periodic_runs._searched([b"again " * 300_000]))
    assert runs == [[0, 300_000, 1]] and text == b"again"
    passage = b" ".join(b"%d" % k for k in range(50_000)) + b" "
    assert next(periodic_runs._searched([b"so " + passage * 3]))[0] == [[1, 150_000, 50_000]]


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same + 1:] == b[same + 1:] if len(a) == len(b) else len(a) + 1 == len(b) and a[same:] == b[same + 1:])


@pytest.mark.parametrize("block_chars", [10_000, 60])
def test_spelling_variants_equal_all_pairs(spark, monkeypatch, block_chars):
    monkeypatch.setattr(spelling, "BLOCK_CHARS", block_chars)  # small: what many words share is spread over several blocks
    rng = random.Random(2)
    stems = ["".join(rng.choices("abé", k=rng.randint(7, 10))) for _ in range(60)] + ["aaaaaaaa", "commonstart"]
    words = Counter({w: rng.choice([1, 2, 3, 30, 400, 5000]) for w in stems})
    for word in stems:
        for _ in range(4):
            k = rng.randrange(len(word))
            words[word[:k] + rng.choice(["", "a", "z", "bé"]) + word[k + rng.randint(0, 1):]] += rng.choice([1, 2, 20])
    words |= {"short": 90, "chainword": 5000, "chainwork": 400, "chinwork": 30, "thinwork": 3}
    rows = spark.createDataFrame(list(words.items()), "word string, n int").selectExpr("word", "explode(array_repeat(n, n)) as n")
    found = {r.word: r for r in spelling.spelling_variants(rows.union(spark.sql("select null, 1"))).collect()}
    kept = {w: n for w, n in words.items() if len(w) >= 7 and n >= 2}
    near = {w: [] for w in kept}
    for a, b in combinations(kept, 2):
        if one_edit(a, b):
            near[a].append(b)
            near[b].append(a)
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda w: (-kept[w], w), default=None)
        forms[word] = best if best and kept[best] >= 10 * kept[word] else None
    assert set(found) == set(kept) and any(forms[f] for f in filter(None, forms.values()))
    for word, row in found.items():
        root = word
        while forms[root]:
            root = forms[root]
        assert (row.form, row.root, row.n, row.n_near, row.form_n) == (
            forms[word], root, kept[word], len(near[word]), kept.get(forms[word]))


def test_words_of_odd_texts(spark):
    texts = ODD + ["ÀÉÎaBCDefg tiny Wonderful-WONDERFUL", "KelvinsKelvins", "İstanbullular"]
    found = Counter(r.word for r in spelling.word_occurrences(documents(spark, texts)).collect())
    runs = [r for t in texts for r in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(r) >= 7]
    assert found == Counter(re.sub("[A-Z]", lambda m: m[0].lower(), r) for r in runs)
    assert spelling.spelling_variants(spelling.word_occurrences(documents(spark, texts).limit(0))).count() == 0


def test_phrases_stand_where_their_words_do(spark):
    rng = random.Random(3)
    parts = ["MIT", "license", "License,", "cc", "BY", "apache", "gnu", "general public", "x", "é", "by-nc", "0"]
    texts = ODD + [rng.choice(" -\n").join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(300)]
    phrases = [p.split() for p in license_scan.PHRASES]
    for text, row in zip(texts, license_scan.scan_licenses(documents(spark, texts).coalesce(1)).collect()):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        places = [(k, license_scan.PHRASES[" ".join(p)]) for k in range(len(words)) for p in phrases if words[k:k + len(p)] == p]
        assert row.n_words == len(words) and [(p.start, p.label) for p in row.phrases] == places
    assert license_scan.scan_licenses(documents(spark, texts).limit(0)).count() == 0


def found_labels(text):
    return [d[3] for d in license_scan.detections(license_scan.normalised(text)[0])]


def test_signatures_name_the_most_exact_licence():
    assert found_labels("Licensed under the Apache License, Version 2.0; see also the MIT License.") == ["apache-2.0", "mit"]
    assert found_labels("GNU Lesser General Public License v2.1 or the GNU General Public License") == ["lgpl-2.1", "gpl"]
    assert found_labels("# SPDX-License-Identifier: GPL-3.0-or-later") == ["gpl-3.0"]
    assert found_labels("Text under CC BY-NC-SA 4.0 (https://creativecommons.org/licenses/by-nc-sa/4.0/).") == ["cc-by-nc-sa-4.0"] * 2
    assert found_labels("She has a driving license and took artistic license with the public domain.") == []
    assert all(rules for rules in license_scan.signature_rules().values())


def test_overlaps_are_resolved_by_priority_and_containment():
    rng = random.Random(4)
    for _ in range(500):
        found = [(s := rng.randint(0, 20), s + rng.randint(1, 9), rng.randint(1, 3), "abc"[k % 3]) for k in range(rng.randint(0, 12))]
        order = sorted(found, key=lambda d: (d[0], -d[1], -d[2]))
        inner = [d for k, d in enumerate(order) if not any(e[0] <= d[0] and e[1] >= d[1] and e[2] >= d[2] for e in order[:k])]
        kept = [d for d in inner if not any(e[0] >= d[0] and e[1] <= d[1] and e[2] > d[2] for e in inner)]
        assert license_scan.resolved(found) == kept
