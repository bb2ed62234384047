"""Corpus operators against brute-force versions, exact round trips and held-out rows. All texts are made up."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from shelfscan.llm import common, fingerprint, html_text, language, line_dedup, packing, quality, sentence_bpe, simhash, url_filter
from shelfscan.llm.components import connected_components, local_roots
from shelfscan.llm.html_blocks import html_blocks
from shelfscan.llm.queries import vocabulary

ODD = [None, "", " ", "\n\n", "a", "Hello, world! It's  fine.\n", "x" * 3000, "Σίσυφος ΟΔΟΣ İstanbul", "漢字 🙂 it's 12³",
       "tab\tand\x1c odd \x85 space 　 end ", "<|endoftext|> ..,, a. b, c!."]


def words(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(1, 7))) for _ in range(n))


def documents(spark, texts, ids=None):
    rows = list(zip(ids or range(len(texts)), texts, ["s"] * len(texts)))
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_main_text_of_pages(spark):
    page = ('<html><head><title>T</title><script>var a="<p>no</p>"</script></head><body><nav><ul><li><a href="/">Menu</a></li></ul></nav>'
            '<div class="ad">Buy this now.</div><article><h1>A &amp; B</h1><p>First\n  paragraph <b>here</b>.<br><p>Second one.</p></article>'
            '<section class="comments"><p>I liked it.</p></section><footer>&copy; site</footer>')
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<p")], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in html_text.extract_main_text(pages).collect()}
    assert found == {1: "A & B\n\nFirst paragraph here.\n\nSecond one.", 2: "", 3: "", 4: ""}
    assert html_text.extract_main_text(pages.limit(0)).count() == 0


def test_formulas_stay_in_their_paragraph():
    formula = ('<math><semantics><mrow><mi>a</mi><mo>=</mo><msup><mi>b</mi><mn>2</mn></msup></mrow>'
               '<annotation encoding="tex">a=b^2</annotation></semantics></math>')
    assert [b.text for b in html_blocks(f"<p>So {formula} holds.</p>")] == ["So a=b2 holds."]


def test_labeller_on_unseen_layouts():
    right = total = 0
    for blocks, marks in html_text.labelled_pages(100, seed=5):
        if blocks:
            margins = html_text.default_labeller().margins(*html_text.padded([html_text.block_vectors(blocks)]))[:, 0]
            right, total = right + int(((margins > 0) == np.array(marks)).sum()), total + len(marks)
    assert right / total > 0.98


def test_packing_keeps_every_piece_and_fills_sequences(spark):
    from tokenizers import Tokenizer

    vocab = vocabulary("word_bpe_49k.json").decode()
    rng = random.Random(1)
    texts = ODD + [words(rng, rng.randint(1, 60)) for _ in range(200)] + ["same text"] * 50
    rows = packing.pack_documents(documents(spark, texts), vocab, size=64).toPandas()
    plain = Tokenizer.from_str(vocab)
    plain.encode_special_tokens = True
    for doc, own in rows.sort_values("piece").groupby("doc_id"):
        ids = plain.encode(texts[doc] or "", add_special_tokens=False).ids + [1]
        parts = [ids[k:k + 64] for k in range(0, len(ids), 64)]
        assert own.start.tolist() == [64 * k for k in range(len(parts))]
        assert own.ids_crc32.tolist() == [zlib.crc32(np.array(p, "<u4").tobytes()) for p in parts]
    assert rows.doc_id.nunique() == len(texts)
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 64
    assert rows.sequence_id.nunique() <= 1.03 * -(-rows.length.sum() // 64)
    assert packing.pack_documents(documents(spark, texts).limit(0), vocab).count() == 0


def test_pack_lengths_is_exact_for_large_counts():
    histogram = {3000: 10**7, 1000: 10**7, 96: 10**7, 4096: 5}
    plan = packing.pack_lengths(histogram)
    back = Counter()
    for pattern, times in plan:
        assert sum(pattern) <= 4096
        back.update({n: k * times for n, k in Counter(pattern).items()})
    assert back == histogram and 10**7 + 5 <= sum(n for _, n in plan) <= 1.01 * 10**7


def test_quality_learns_from_labels_only_where_given(spark):
    rng = random.Random(2)
    texts = [words(rng, 40) if k % 2 else "!! ".join(words(rng, 40).upper().split()) for k in range(300)] + [None, ""]
    labels = spark.createDataFrame([(k, k % 2) for k in range(0, 200)] + [(301, None)], "doc_id long, quality int")
    docs = documents(spark, texts)
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, quality.learn_quality(docs, labels)).collect()}
    assert len(scores) == 302 and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[k] >= 0.5) == bool(k % 2) for k in range(200, 300))
    assert quality.score_quality(docs, quality.learn_quality(docs, labels.limit(0))).first().score == 0.5


def test_line_dedup_deletes_later_copies(spark):
    rng = random.Random(3)
    line = lambda n: words(rng, n).capitalize() + ". "
    passage = "".join(line(9) for _ in range(8))
    texts = [line(20) + passage + line(10), line(12) + line(5), line(30) + passage + line(7), passage, None, "", "Short. " * 3]
    found = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(documents(spark, texts)).collect()}
    assert found[0] == texts[0] and found[1] == texts[1] and found[6] == texts[6]
    assert found[2] == texts[2].replace(passage, "") and found[3] == "" and found[4] is None and found[5] == ""
    assert line_dedup.drop_repeated_lines(documents(spark, texts).limit(0)).count() == 0


@pytest.mark.parametrize("gap, letters", [(" ", "abcdefgh"), ("", "天地玄黄宇宙洪荒日月盈昃辰宿列张寒来暑往秋收冬藏")])
def test_passages_without_sentence_ends(spark, gap, letters):
    rng = random.Random(9)
    text = lambda n: [words(rng, 1, letters) if gap else rng.choice(letters) for _ in range(n)]
    passage = text(50)
    texts = [gap.join([*text(30), *passage, *text(30)]), gap.join([*(head := text(33)), *passage, *(end := text(21))])]
    found = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(documents(spark, texts)).collect()}
    assert found == {0: texts[0], 1: gap.join([*head, *end])}


def test_passages_around_a_common_text(spark):
    rng = random.Random(10)
    common, before, after = words(rng, 45), words(rng, 20), words(rng, 20)
    shared = f" {before} {common} {after} "
    heads = [words(rng, 30) for _ in range(9)]
    texts = [f"{heads[0]} {common} {words(rng, 30)}", *[f"{h}{shared}{h[::-1]}" for h in heads[1:3]],
             *[f"{h} {words(rng, 20)} {common} {words(rng, 20)}" for h in heads[3:]]]
    found = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(documents(spark, texts)).collect()}
    assert found[0] == texts[0] and found[1] == texts[1].replace(f"{common} ", "")
    assert found[2] == f"{heads[2]} {heads[2][::-1]}"
    assert all(found[k] == texts[k].replace(f"{common} ", "") for k in range(3, 9))


def test_line_dedup_shuffles_part_of_the_rows_at_a_time(spark, monkeypatch):
    rng = random.Random(11)
    passages = [words(rng, 60) for _ in range(40)]
    texts = [f"{words(rng, 30)} {passages[k % 40]} {words(rng, 30)}" for k in range(120)]
    seen, write = {}, common._write

    def counted(rows, path, *options):
        seen.setdefault(os.path.basename(path), []).append(rows.select("doc_id").distinct().count())
        return write(rows, path, *options)

    monkeypatch.setattr(common, "_write", counted)
    found = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(documents(spark, texts)).collect()}
    assert all((passages[k % 40] in found[k]) == (k < 40) for k in range(120))
    assert sum(seen["near_runs"]) == 120 and max(seen["near_runs"]) < 60


def test_url_rules_then_classifier(spark):
    urls = [None, "no scheme", "http://WWW.Casino-Bets.example/x?y#z", "https://a.rule.example/keep/1", "https://rule.example/other",
            "http://notrule.example/keep/", "http://library.example/en/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = {"rule.example/": "block", "rule.example/keep/": "allow"}
    rows = url_filter.judge_urls(pages, rules, url_filter.fit_urls(*url_filter.labelled_urls())).collect()
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows}
    assert found[0] == found[1] == ("", "", None, "allow")
    assert found[2] == ("www.casino-bets.example", "/x", None, "block")
    assert found[3][2:] == ("rule.example/keep/", "allow") and found[4][2:] == ("rule.example/", "block")
    assert found[5][2] is None and found[6][3] == "allow"


def plain_fingerprint(text):
    """Number of passages, then how many of their hashes have each bit, three counts of 20 bits to a number."""
    passages = [p for p in re.split(r"(?<=\n)|(?<=[.!?] )", text or "") if p]
    first = np.array([xxhash.xxh64_intdigest(p, seed=42) for p in passages], "u8")
    second = np.array([xxhash.xxh64_intdigest(h.tobytes(), seed=42) for h in first], "u8")
    counts = [[int((h >> np.uint64(k) & np.uint64(1)).sum()) % 2**20 for k in range(63)] for h in (first, second)]
    return [len(passages), *[c[k] + (c[k + 21] << 21) + (c[k + 42] << 42) for c in counts for k in range(21)]]


def test_fingerprints_equal_a_plain_version(spark):
    rng = random.Random(4)
    texts = ODD + [". ".join(words(rng, 6) for _ in range(rng.randint(1, 12))) for _ in range(60)]
    texts += ["A b. C d. ", "C d. A b. ", "\n" * 100_000, "x\n" * 100_000 + "y\n" * 70_000]
    rows = documents(spark, texts).withColumn("f", fingerprint.multiset_fingerprint(F.col("text")))
    found = {r.doc_id: r.f for r in rows.collect()}
    assert all(found[k] == plain_fingerprint(t) for k, t in enumerate(texts))
    assert found[len(texts) - 4] == found[len(texts) - 3]


def test_fingerprints_after_adding_and_removing_passages(spark):
    rng = random.Random(12)
    rows = [("".join(words(rng, 4) + "\n" for _ in range(n)), "".join(words(rng, 3) + "\n" for _ in range(m)))
            for n, m in [(0, 0), (0, 3), (5, 0), (40, 30)]] + [("a\n" * 900_000, "a\n" * 300_000)]
    one, other = (fingerprint.multiset_fingerprint(F.col(c)) for c in ("a", "b"))
    both = spark.createDataFrame(rows, "a string, b string").withColumns(
        {"one": one, "other": other, "all": fingerprint.multiset_fingerprint(F.concat("b", "a"))})
    found = both.select(fingerprint.with_passages(F.col("one"), F.col("other")) == F.col("all"),
                        fingerprint.without_passages(F.col("all"), F.col("other")) == F.col("one"),
                        fingerprint.likeness(F.col("all"), F.col("one")), F.char_length("a"), F.char_length("b")).collect()
    assert all(r[0] and r[1] and 0 <= r[2] <= 1 for r in found)
    assert found[0][2] == found[2][2] == 1 and 0.5 < found[3][2] < 0.95


def test_simhash_groups_match_all_pairs(spark):
    rng = random.Random(5)
    base = [words(rng, 150) for _ in range(30)]
    texts = [*base, *[t + " more" for t in base[:15]], *base[:5], None, "", "one two", "One TWO"]
    rows = {r.doc_id: r for r in simhash.simhash_groups(documents(spark, texts)).collect()}
    prints = [simhash.text_fingerprint(t, 4) for t in texts]
    assert [rows[k].simhash % 2**64 for k in range(len(texts))] == prints
    near = np.bitwise_count(np.array(prints, "u8")[:, None] ^ np.array(prints, "u8")[None]) <= 4
    assert [rows[k].component_id for k in range(len(texts))] == local_roots(len(texts), *np.nonzero(near)).tolist()
    kept = simhash.drop_near_copies(documents(spark, texts)).count()
    assert kept == len({r.component_id for r in rows.values()})


def test_small_tiles_find_the_same_links(spark):
    rng = np.random.default_rng(6)
    values = rng.integers(-2**63, 2**63, 300)
    values = np.unique(np.r_[values, values ^ (1 << rng.integers(0, 62, 300))])
    frame = spark.createDataFrame([(int(v),) for v in values], "simhash long")
    whole, cut = ({tuple(r) for r in connected_components(simhash.fingerprint_links(frame, 4, n)).collect()} for n in (10**6, 20))
    assert whole == cut and len(whole) >= 600


def test_bpe_round_trip_and_ids(spark):
    import base64

    import tiktoken

    raw = vocabulary("byte_bpe_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, raw.splitlines())}
    plain = tiktoken.Encoding("own", pat_str=sentence_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(7)
    texts = ODD + ["".join(rng.choices(" \n\t'sabéB1.,!　", k=30)) for _ in range(300)]
    encoded = sentence_bpe.encode_texts(documents(spark, texts), raw)
    for row in sentence_bpe.decode_ids(encoded, raw).collect():
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == plain.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_languages_on_held_out_texts(spark):
    rng = random.Random(8)
    letters = {"aa": "aeioulmnrs", "bb": "kzwyxgäöüt"}
    texts = [words(rng, 30, letters[("aa", "bb")[k % 2]]) for k in range(80)] + [None, "", "12 !?"]
    docs = documents(spark, texts)
    labelled = spark.createDataFrame([(k, texts[k], ("aa", "bb")[k % 2]) for k in range(40)] + [(99, None, "aa"), (98, "x", None)],
                                     "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language.identify_languages(docs, language.learn_prototypes(labelled)).collect()}
    assert all(found[k].lang_pred == ("aa", "bb")[k % 2] and 0 < found[k].score <= 1 for k in range(80))
    assert all((found[k].lang_pred, found[k].score) == ("und", 0.0) for k in (80, 81, 82))


def test_rare_languages_are_learnt_from_large_tables(spark):
    rng = random.Random(11)
    rows = [(k, words(rng, 10), "aa") for k in range(400)] + [(k, words(rng, 10, "xyzw"), f"rare{k}") for k in range(400, 405)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert set(language.learn_prototypes(labelled, most=10)) == {"aa", *[f"rare{k}" for k in range(400, 405)]}


def test_random_letters_are_in_no_language(spark):
    rng = random.Random(13)
    common = [words(rng, 1, "aeioulmnrs") for _ in range(300)]
    clean = [" ".join(rng.choices(common, k=rng.choice([4, 8, 30, 200]))) for _ in range(600)]
    noise = [words(rng, n, "abcdefghijklmnopqrstuvwxyzäöüß") for n in (30, 200)] + ["12 34", "кто там " * 30]
    docs = documents(spark, clean + noise)
    prototypes = language.learn_prototypes(docs.where("doc_id < 300").withColumn("lang", F.lit("aa")))
    out = {r.doc_id for r in language.in_no_language(docs, prototypes).collect()}
    assert out >= set(range(600, 604)) and len(out) <= 4 + 3
    assert language.in_no_language(docs.limit(0), prototypes).count() == 0


def test_vocabulary_folder_is_a_parameter(tmp_path):
    (tmp_path / "own.txt").write_bytes(b"x")
    assert vocabulary("own.txt", str(tmp_path)) == b"x" and os.environ["TOKENIZER_DIR"]
