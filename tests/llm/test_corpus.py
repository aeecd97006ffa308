"""The corpus operators against brute-force versions and known answers, on small made-up texts."""

from __future__ import annotations

import base64
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from barflow.llm import decontamination, language_id, license_scan, mixing, spot_signatures, substring_dedup, token_counts, toxicity, url_filter

SPACE = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, known string, block string"


def sentence(seed: int, words: int = 60, vocabulary: int = 400) -> str:
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(words))


def odd_texts() -> list[str | None]:
    """Made-up texts: nulls, blanks, copies, near copies, loops and one very long text."""
    base = [sentence(i) for i in range(8)]
    near = [base[0] + " end", "New " + base[0], base[1].replace(" ", "  ", 3), base[2] + "\n" + base[3]]
    return [None, "", " \t\n", "one", "One", "a b", *base, *base[:3], *near, "again " * 90, "x" * 5000, sentence(9, 4000), sentence(9, 4000) + " tail"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "en" if i % 2 else None, "s", None, "k", "b") for i, text in enumerate(odd_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text: str | None, length: int) -> frozenset:
    words = SPACE.findall((text or "").lower())
    return frozenset(tuple(words[i : i + length]) for i in range(max(1, len(words) - length + 1))) if words else frozenset()


def test_repeated_passages_match_a_scan_in_order(docs):
    seen, want = set(), {}
    for i, text in enumerate(odd_texts()):
        words = SPACE.findall(text or "")
        gone = [False] * len(words)
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            if window in seen:
                gone[at : at + 20] = [True] * 20
            seen.add(window)
        want[i] = (len(words), sum(gone), [w for w, g in zip(words, gone) if not g])
    got = {r.doc_id: (r.n_words, r.n_removed, (r.text or "").split()) for r in substring_dedup.remove_repeats(docs).collect()}
    assert got == want


def test_unrepeated_texts_stay_as_they_are(docs):
    rows = substring_dedup.remove_repeats(docs).filter("n_removed = 0").select("doc_id", "text", "known").collect()
    assert rows and all(r.text == odd_texts()[r.doc_id] and r.known == "k" for r in rows)


def distance_to_part(item: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        before, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (a != b)))
    return min(row)


def test_closest_passage_is_the_edit_distance():
    draw = random.Random(5)
    for _ in range(200):
        item, text = ("".join(draw.choice("abc") for _ in range(draw.randrange(1, size))) for size in (12, 40))
        assert decontamination.closest_passage(item, text)[0] == distance_to_part(item, text)


def test_edited_benchmark_items_are_found(spark, docs, empty):
    item = sentence(77, 40)
    leak = "before " + item[:50] + "#" + item[51:90] + item[91:] + " after"
    rows = spark.createDataFrame([(1, "clean " + sentence(78, 40)), (2, leak), (3, None), (None, item.upper())], "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.distance) for r in decontamination.contaminated(rows, items).collect()}
    assert got == {(2, 7, 2), (None, 7, 0)}
    left = decontamination.clean_documents(rows, items).collect()
    assert sorted(r.doc_id for r in left) == [1, 3]
    assert decontamination.contaminated(empty, items).count() == 0
    assert decontamination.contaminated(docs, items.limit(0)).count() == 0


def test_short_benchmark_items_are_found_as_whole_words(spark):
    texts = ["who wrote it? Yes!", "yesterday, who wrote items", "so: is it  HOT in here", None]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "yes"), (2, "Who wrote it"), (3, "is it hot in here"), (4, "")], "item_id long, text string")
    assert {tuple(r)[:3] for r in decontamination.contaminated(docs, items).collect()} == {(0, 1, 0), (0, 2, 0), (2, 3, 0)}
    assert sorted(r.doc_id for r in decontamination.clean_documents(docs, items).collect()) == [0, 1, 3]


def test_values_without_a_target_get_no_weight(spark):
    cells = spark.createDataFrame([("a", 10), ("b", 30), (None, 40)], "source string, tokens long")
    mixing.shared_root(spark)
    raked = mixing.rake(cells, {"source": spark.createDataFrame([("a", 0.5), (None, 0.5)], "value string, share double")}).collect()
    assert {r.source: r.weight for r in raked} == pytest.approx({"a": 0.5, "b": 0, None: 0.5})


def test_documents_without_id_can_be_sampled(spark):
    rows = [(i if i % 2 else None, sentence(i), "en", "a", "k") for i in range(40)]
    drawn = mixing.sampled_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, drawn string")).collect()
    assert 25 < len(drawn) <= 40 and sum(r.doc_id is None for r in drawn) > 10 and {r.text for r in drawn} <= {r[1] for r in rows}


def test_shares_are_raked_to_the_targets(spark):
    cells = spark.createDataFrame([("a", "x", 10), ("a", "y", 30), (None, "x", 40), (None, "y", 20)], "source string, lang string, tokens long")
    shares = {"source": [("a", 0.5), (None, 0.5)], "lang": [("x", 0.2), ("y", 0.8)]}
    mixing.shared_root(spark)
    raked = mixing.rake(cells, {k: spark.createDataFrame(v, "value string, share double") for k, v in shares.items()}).collect()
    for name, wanted in shares.items():
        for value, share in wanted:
            assert sum(r.weight for r in raked if r[name] == value) == pytest.approx(share, abs=2e-3)


def test_mixture_covers_every_row(docs, empty):
    rows = mixing.mix(docs).collect()
    assert len(rows) == len(odd_texts()) and all(0 <= r.probability <= 1 for r in rows)
    assert {r.doc_id for r in rows if r.probability == 0} == {0, 1}
    assert mixing.mix(empty).count() == 0


def test_a_tiny_source_does_not_shrink_the_mixture(spark):
    rows = [(i, sentence(i), "en", "ab"[i % 4 == 0]) for i in range(400)]
    for extra in ([], [(900, "rare words", "xx", "tiny")]):
        drawn = mixing.mix(spark.createDataFrame(rows + extra, "doc_id long, text string, lang string, source string")).collect()
        tokens = sum(r.tokens for r in drawn)
        assert sum(r.tokens * r.probability for r in drawn) == pytest.approx(0.9 * tokens, rel=1e-6)
        assert sum(r.tokens for r in drawn if r.sampled) == pytest.approx(0.9 * tokens, rel=0.05)
        assert all(r.sampled == (r.repeats > 0) for r in drawn)
    assert drawn[-1].repeats > 1


def test_languages_are_told_apart(spark, empty):
    draw = random.Random(3)
    speak = lambda parts, n: " ".join("".join(draw.choice(parts) for _ in range(2)) for _ in range(n))
    kinds = {"aa": ["tha", "ing", "her", "on"], "bb": ["sch", "ung", "ein", "zu"]}
    rows = [(i, speak(kinds[name], 30), name) for i in range(300) for name in [("aa", "bb")[i % 2]]]
    rows += [(900, None, "aa"), (901, "12 !?", "aa"), (902, "ЖЩЖ ЩЖЩ " * 40, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language_id.identify_languages(docs, language_id.learn_languages(docs)).collect()}
    assert all(got[i].lang_pred == name and got[i].accepted for i, _, name in rows[:300])
    assert [got[i].lang_pred for i in (900, 901)] == ["und", "und"] and not got[902].accepted
    assert language_id.identify_languages(empty, language_id.learn_languages(empty)).count() == 0


def test_noisy_labels_do_not_let_foreign_texts_in(spark):
    draw = random.Random(4)
    parts = {"aa": ["tha", "ing", "her", "on"], "bb": ["sch", "ung", "ein", "zu"], "cc": ["owy", "prz", "ska", "je"], "dd": ["жщ", "юда", "ни", "ров"]}
    speak = lambda name: " ".join("".join(draw.choice(parts[name]) for _ in range(2)) for _ in range(30))
    # Made up for the test: one text in fifty is labelled as a language that it is not in.
    rows = [(i, speak("dd" if i % 100 < 2 else name), name) for i in range(1000) for name in [("aa", "bb")[i % 2]]]
    rows += [(i, speak("cc"), None) for i in range(1000, 1100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    accepted = {r.doc_id for r in language_id.identify_languages(docs, language_id.learn_languages(docs)).collect() if r.accepted}
    assert {i for i in accepted if i % 100 >= 2 or i >= 1000} == {i for i in range(1000) if i % 100 >= 2}


def test_fingerprints_follow_the_text(docs, spark):
    prose = "the quick fox was over the lazy dog and that is for some other animals with long tails"
    rows = spark.createDataFrame([(1, prose, prose.upper()), (2, None, ""), (3, prose, "nothing like it")], "doc_id long, text string, other string")
    got = {r.doc_id: r for r in spot_signatures.fingerprints(rows, ["text", "other"]).collect()}
    assert (got[1].near_other, got[2].near_other, got[3].near_other) == (1.0, 1.0, 0.0)
    assert got[1].fingerprint_text == got[1].fingerprint_other and got[2].fingerprint_text == ""


def test_fingerprints_cover_texts_without_common_words():
    words = [f"{a}{b}{c}" for a in "bcdf" for b in "aeiou" for c in "klm"]
    texts = [" ".join([*words[:i], "edited", *words[i + 1 :]]) for i in range(len(words))]
    whole, *edited = spot_signatures.signatures(pa.array([" ".join(words), *texts]))
    near = [spot_signatures.likeness(whole, e) for e in edited]
    assert max(near) < 1 and min(near) > 0.7


def test_similar_fingerprints_match_all_pairs(spark):
    draw, words = random.Random(1), [f"{a}{b}" for a in "bcdfg" for b in "aeiou"]
    texts = [" ".join(draw.choice(["the", "is", "that", *words]) for _ in range(80)) for _ in range(6)]
    texts += [t + " the bold end" for t in texts]
    found = spot_signatures.similar_documents(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"))
    sets = [*spot_signatures.signatures(pa.array(texts))]
    want = {frozenset((i, j)) for i in range(12) for j in range(i) if spot_signatures.likeness(sets[i], sets[j]) >= 0.8}
    assert {frozenset((r.doc_id, r.other)) for r in found.collect()} == want and len(want) >= 6


def test_licence_phrases_are_counted(spark):
    rows = [(1, "The MIT License. the mit-license"), (2, None), (3, "GNU Lesser General Public License"), (4, "permit license"), (5, "Licensed under the Apache License, Version 2.0.")]
    got = {r.doc_id: r for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[1].n_base, got[1].first_word, got[1].last_word, got[1].base_labels) == (2, 1, 4, "mit")
    assert (got[2].n_words, got[2].n_base, got[2].first_word, got[2].labels, got[2].score) == (0, 0, None, "", 0.0)
    assert got[3].base_labels == "gpl" and "lgpl" in got[3].labels and "gpl-family" not in got[3].labels
    assert got[4].n_base == 0 and got[5].base_labels == "apache"


def test_longest_url_rule_decides(spark):
    urls = ["http://A.example.NET/en/1", "http://example.net/de/1?x=/en/", "https://x.org/fr/#a", "http://badexample.com/de/", "http://b.example.com/de/2", "http://x.net", "mailto:x", None, "http://casino.org/"]
    rules = spark.createDataFrame(url_filter.RULES, "rule string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(spark.createDataFrame([*enumerate(urls)], "page_id long, url string"), rules).collect()}
    assert got[0] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert [got[i][2:] for i in (1, 2, 3, 4)] == [("net/", "block"), ("org/fr/", "allow"), (None, "allow"), ("example.com/de/", "block")]
    assert got[5] == ("x.net", "", None, "allow") and got[6][:2] == got[7][:2] == ("", "") and got[8][3] == "block"


def test_toxic_words_are_learned(spark, empty):
    rows = [(i, sentence(i, 40) + (" nasty slur" if i % 5 == 0 else "")) for i in range(600)]  # made up for the test
    docs = spark.createDataFrame([*rows, (900, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(600)], "doc_id long, toxic int")
    got = toxicity.score_toxicity(docs, toxicity.learn_examples(docs, labels)).collect()
    assert len(got) == 601 and all((r.score >= 0.5) == (r.doc_id % 5 == 0 and r.doc_id < 900) for r in got)
    assert toxicity.score_toxicity(docs, toxicity.learn_examples(docs, labels.limit(0))).filter("score >= 0.5").count() == 0


def test_texts_without_toxic_words_find_their_copies(spark):
    letters = str.maketrans("0123456789", "abcdefghij")
    docs = spark.createDataFrame([(i, sentence(i // 2, 40).translate(letters)) for i in range(400)], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 7 == 0).cast("int").alias("toxic"))
    learned = {r.doc_id for r in docs.filter(~toxicity.held_out()).collect()}
    for r in toxicity.score_toxicity(docs, toxicity.learn_examples(docs, labels)).collect():
        if r.doc_id in learned or r.doc_id ^ 1 in learned:
            assert r.evidence[0].similarity == pytest.approx(1) and r.evidence[0].doc_id // 2 == r.doc_id // 2


def test_block_bounds_lose_no_neighbour(spark):
    docs = spark.createDataFrame([(i, sentence(i, 12, 30)) for i in range(900)], "doc_id long, text string")
    labels = docs.select("doc_id", F.col("text").contains("w7 ").cast("int").alias("toxic"))
    index = toxicity.learn_examples(docs, labels)
    vectors = [dict(zip(*v)) for v in index._vectors()]
    for query in vectors[::40]:
        scores = index._nearest(tuple(query), tuple(query.values()))[1]
        every = sorted((sum(w * v.get(s, 0) for s, w in query.items()) for v in vectors), reverse=True)[: len(scores)]
        assert list(scores) == pytest.approx(every)


def test_examples_are_compared_in_tasks(spark, monkeypatch):
    docs = spark.createDataFrame([(i, sentence(i, 12, 30)) for i in range(300)], "doc_id long, text string")
    labels = docs.select("doc_id", F.col("text").contains("w7 ").cast("int").alias("toxic"))

    def refuse(*_):
        raise AssertionError("compared by the driver")

    with monkeypatch.context() as patch:
        for name in ("nearest", "_nearest"):
            patch.setattr(toxicity.ExampleIndex, name, refuse, raising=False)
        index = toxicity.learn_examples(docs, labels)
    assert len(index.ids) > 200 and not np.isnan(index.rates).any()


def test_lists_and_table_of_stems_give_the_same_neighbours(spark, monkeypatch):
    letters = str.maketrans("0123456789", "abcdefghij")
    docs = spark.createDataFrame([(i, sentence(i // 2, 12, 300).translate(letters)) for i in range(400)], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 7 == 0).cast("int").alias("toxic"))
    found = []
    for common in (0, 5, 1000):
        monkeypatch.setattr(toxicity, "COMMON", common)
        index = toxicity.learn_examples(docs, labels)
        found.append([(best.tolist(), scores.tolist()) for best, scores in (index._nearest(*v) for v in index._vectors())])
    assert found[0] == found[1] == found[2] and all(scores[0] == 1 for _, scores in found[0])


def test_section_tokens_add_up(spark, tmp_path, docs):
    tokens = [bytes([b]) for b in range(256)] + [b"ab", b"\n\n", b"abab"]
    path = tmp_path / "ranks"
    path.write_bytes(b"\n".join(base64.b64encode(t) + b" %d" % i for i, t in enumerate(tokens)))
    rows = spark.createDataFrame([(1, "abé\nabab\n\n"), (2, None), (3, "")], "doc_id long, text string")
    got = {r.doc_id: r for r in token_counts.count_tokens(rows, str(path)).collect()}
    assert [tuple(s) for s in got[1].sections] == [(0, 4, 4), (4, 9, 2), (9, 10, 0)] and got[1].n_tokens == 6
    assert (got[2].n_tokens, got[2].sections, got[3].n_tokens) == (0, [], 0)
    assert all(r.n_tokens == sum(s.tokens for s in r.sections) for r in token_counts.count_tokens(docs, str(path)).collect())


def test_long_white_space_has_the_tokens_of_one_piece(tmp_path):
    path = tmp_path / "ranks"
    tokens = [bytes([b]) for b in range(256)] + [b" " * 2**k for k in range(1, 5)] + [b" a"]
    path.write_bytes(b"\n".join(base64.b64encode(t) + b" %d" % i for i, t in enumerate(tokens)))
    whole, spaces, _ = token_counts.load_encoding(str(path))
    for text in [f"b{gap}{end}" for gap in (" " * 999, " " * 1001, "\n" * 1500 + " ") for end in ("", "a", "?", "a" + " " * 3000 + "a")]:
        assert token_counts.encode(text, whole, spaces) == whole.encode_ordinary(text)
    assert len(token_counts.encode(" " * 1_600_001 + "a", whole, spaces)) == 100_001


def test_a_copy_takes_no_other_text_of_its_doc_id_with_it(spark):
    # Made-up rows: a repeated doc_id and rows without one, each with a copy of an earlier text among them.
    texts = [(1, sentence(50)), (2, sentence(50)), (2, sentence(51)), (None, sentence(50)), (None, sentence(52)), (None, None), (None, ""), (3, sentence(52) + " more")]
    rows = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    left = sorted(((r["doc_id"] or 9, r["text"] or "") for r in substring_dedup.remove_repeats(rows).collect()))
    assert left == sorted([(1, sentence(50)), (2, ""), (2, sentence(51)), (9, ""), (9, ""), (9, ""), (9, ""), (3, sentence(52) + " more")])
