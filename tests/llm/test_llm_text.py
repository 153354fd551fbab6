"""Text operators against direct computations, on rows made up for these tests."""

import hashlib
import random
import re

import numpy as np
import pytest

from clearwell.llm import decontaminate, licenses, line_templates, near_text, passages, quality
from clearwell.llm.mixing import mix_report, text_topic, with_mix
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, line string, block string"
OPERATORS = {
    "near": lambda d: near_text.near_texts(d, words=3, percent=90),
    "passages": passages.without_repeats,
    "lines": line_templates.without_boilerplate,
    "licenses": licenses.license_notices,
    "mix": lambda d: with_mix(d.withColumn("topic", text_topic(F.col("text")))),
    "quality": lambda d: quality.with_quality(d, quality.LineField(quality.line_features("")[0].shape[1])),
    "benchmark": lambda d: decontaminate.benchmark_hits(d, d.selectExpr("doc_id item_id", "text").limit(2)),
}


def corpus(seed=1, n=120):
    """Copies, near copies, shared passages, repeats and odd texts."""
    rng = random.Random(seed)
    word = lambda: rng.choice("abcdefgh") + rng.choice("xyzé") + str(rng.randrange(30))
    passage = [word() for _ in range(30)]
    texts = [None, "", " \n\t", "one", "One two", "a " * 90, "Ünï Ünï"]
    base = [word() for _ in range(120)]
    for k in range(n):
        words = [word() for _ in range(rng.randrange(1, 80))]
        if k % 3 == 0:
            words = base[:]
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = word()
        if k % 4 == 0:
            words[5:5] = passage[rng.randrange(8) :]
        texts.append(rng.choice([" ", "\n", "  "]).join(words))
    return [(k * 7 % 1000, t, "en" if k % 2 else None, "s", None, k, "x", "y") for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return corpus()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables_null_ids_and_clashing_names(spark, docs, name):
    assert OPERATORS[name](docs.limit(0)).count() == 0
    odd = docs.limit(20).union(spark.createDataFrame([(None, "no id here", None, None, None, None, None, None)], SCHEMA))
    assert OPERATORS[name](odd).count() == 21


@pytest.mark.parametrize("words,percent", [(3, 90), (5, 80)])
def test_near_texts_equal_all_pairs(docs, rows, words, percent):
    sets = {}
    for row in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), row[1] or ""))
        sets[row[0]] = {tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()
    group = {k: k for k in sets}
    changed = True
    while changed:
        changed = False
        for a, x in sets.items():
            for b, y in sets.items():
                if a < b and x and 100 * len(x & y) >= percent * len(x | y) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    found = near_text.near_texts(docs, words=words, percent=percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {k: (len(s), group[k]) for k, s in sets.items()}


def test_blocks_in_parts_give_the_same_groups(docs):
    whole = near_text.near_texts(docs, words=3, percent=90)
    parts = near_text.near_texts(docs, words=3, percent=90, task_grams=1500)
    assert whole.exceptAll(parts).count() == 0


@pytest.mark.parametrize("crowd", [2000, 3])
def test_passages_equal_a_direct_scan(docs, rows, crowd):
    seen, want = set(), {}
    for key, text, *_ in sorted(rows, key=lambda r: r[0]):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(words)
        for k in range(len(words) - 19):
            part = tuple(words[k : k + 20])
            if part in seen:
                gone[k : k + 20] = [True] * 20
            seen.add(part)
        kept = " ".join(w for w, g in zip(words, gone) if not g)
        want[key] = (len(words), sum(gone), hashlib.sha256(kept.encode()).hexdigest(), kept)
    found = passages.without_repeats(docs, crowd=crowd).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == want
    assert any(w[1] for w in want.values())


def test_benchmark_windows_equal_a_direct_scan(spark, docs, rows):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    items = [(1, " ".join(words(rows[10][1])[3:30])), (2, "One, TWO"), (3, None), (4, " ".join(words(rows[11][1])[:12])), (5, "two"), (6, "a " * 12)]
    windows = {}
    for key, text in items:
        w = words(text)
        size = min(10, len(w))
        for k in range(len(w) - size + 1 if w else 0):
            windows.setdefault(tuple(w[k : k + size]), set()).add(key)
    want = {}
    for key, text, *_ in rows:
        w, hit, names = words(text), set(), set()
        for part, keys in windows.items():
            for k in range(len(w) - len(part) + 1):
                if tuple(w[k : k + len(part)]) == part:
                    hit |= set(range(k, k + len(part)))
                    names |= keys
        want[key] = (len(w), len(hit), sorted(names))
    bench = spark.createDataFrame(items, "item_id long, text string")
    for block_words in (1_000_000, 15):
        found = decontaminate.benchmark_hits(docs, bench, block_words=block_words).collect()
        assert {r[0]: (r["n_words"], sum(e - s for s, e in r["spans"]), sorted(r["items"])) for r in found} == want
    clean = {r["doc_id"]: r["text"] for r in decontaminate.without_benchmark(docs, bench).collect()}
    assert all(clean[r[0]] == r[1] for r in rows if not want[r[0]][1])
    assert all(not any(" ".join(p) in " ".join(words(t)) for p in windows if len(p) == 10) for t in clean.values())


def test_recurring_lines_go_but_copies_and_the_first_place_stay(spark):
    texts = [f"Start {'abcdefgh'[k]} of its own\nPrinted on 2020-01-{k + 10} by the press\nEnd {'stuvwxyz'[k]} alone here" for k in range(8)]
    copied = ["Alpha beta gamma delta\nEpsilon zeta eta theta"] * 8
    docs = spark.createDataFrame([(k, t, k) for k, t in enumerate([*texts, *copied, None, ""])], "doc_id long, text string, n_lines int")
    found = {r["doc_id"]: r for r in line_templates.without_boilerplate(docs).collect()}
    assert found[0]["text"] == texts[0] and found[3]["text"] == texts[3].replace("\nPrinted on 2020-01-13 by the press", "")
    assert [found[k]["n_dropped"] for k in (0, 3, 9, 16, 17)] == [0, 1, 0, 0, 0]
    assert all(found[k]["text"] == copied[0] for k in range(8, 16)) and found[16]["text"] is None


def test_blocks_of_recurring_lines_go_whole_and_copies_do_not_hide_them(spark):
    footer = "Printed by the northern press\nAll copies are numbered by hand"
    texts = [f"Start {'abcdefgh'[k]} of its own\n{footer}" for k in range(8)]
    docs = spark.createDataFrame(list(enumerate(texts + texts[7:] * 20)), "doc_id long, text string")
    found = {r["doc_id"]: r["text"] for r in line_templates.without_boilerplate(docs).collect()}
    assert found[0] == texts[0] and all(found[k] == texts[k].split("\n")[0] for k in range(1, 8))


@pytest.mark.parametrize("large", [20_000, 10])
def test_a_notice_is_found_among_many_lines_and_at_any_length(spark, monkeypatch, large):
    monkeypatch.setattr(line_templates, "_LARGE", large)
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    short = [f"This is a {word()} article and may not be copied without permission." for _ in range(12)]
    long = [f"The views of {word()} are its own " + "and nobody else has to answer for them " * 5 for _ in range(12)]
    other = ["This is a " + " ".join(word() for _ in range(9)) for _ in range(1000)]
    docs = spark.createDataFrame(list(enumerate([f"{a}\n{b}" for a, b in zip(short, long)] + other)), "doc_id long, text string")
    found = {r["doc_id"]: r["n_dropped"] for r in line_templates.without_boilerplate(docs).collect()}
    assert [found[k] for k in range(12)] == [0] + [2] * 11 and not any(found[k] for k in range(12, 1012))


def test_license_phrases_and_notices(spark):
    texts = ["x cc by cc by-nc", "Released under MIT License", "the General Public\nLicense", "mit license", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in licenses.license_notices(docs).collect()}
    assert (found[0]["n_base"], found[0]["first_word"], found[0]["last_word"]) == (2, 1, 3)
    assert [found[k]["labels"] for k in range(1, 5)] == ["mit", "gpl", "", ""]
    assert found[1]["score"] == 0.8 and found[4]["n_words"] == 0 and found[4]["first_word"] is None


def test_large_bands_give_the_templates_of_a_full_scan(monkeypatch):
    rng = random.Random(9)
    lines = [" ".join(["a b c", *(rng.choice("defg") for _ in range(7))]) for _ in range(3000)]
    found = []
    for scanned in (10**9, 4):
        monkeypatch.setattr(line_templates.Band, "SCANNED", scanned)
        leaf = line_templates.Leaf(0.7, 3)
        found.append([leaf.join(k, line) for k, line in enumerate(lines)])
    assert found[0] == found[1]


def test_notices_across_lines(spark):
    texts = [
        "x = 1\n# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that",
        "Released under the Apache License",
        "Licensed under CC BY 4.0",
        "Licensed under CC BY-NC 4.0",
        "the license was released " + "under a tree near the river " * 9 + "by MIT",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["labels"] for r in licenses.license_notices(docs).collect()}
    assert [found[k] for k in range(5)] == ["bsd", "apache", "cc-by", "cc-by,cc-by-nc", ""]


def test_notices_match_every_window():
    rng = random.Random(5)
    vocabulary = sorted({w for _, notice, _ in licenses.TEMPLATES for w in licenses.alnum_words(notice)})
    order = {w: k for k, w in enumerate(rng.sample(vocabulary, len(vocabulary)))}
    index = licenses.notice_index(order, licenses.TEMPLATES, 0.8)
    hits = 0
    for _ in range(400):
        words = []
        for _, notice, _ in rng.sample(licenses.TEMPLATES, 3):
            words += [w if rng.random() < 0.92 else rng.choice([b"x", *vocabulary]) for w in licenses.alnum_words(notice)]
            words[rng.randrange(len(words)) :][:1] = [b"y"] * rng.randrange(3)
        expected = {}
        for label, notice, needed in licenses.TEMPLATES:
            own, span = set(licenses.alnum_words(notice)), int(len(licenses.alnum_words(notice)) / 0.8)
            for start in range(len(words)):
                same = own.intersection(words[start : start + span])
                if len(same) >= 0.8 * len(own) and same.issuperset(licenses.alnum_words(needed)):
                    expected[label] = max(expected.get(label, 0), len(same) / len(own))
        assert licenses.notices(words, index, order) == expected
        hits += len(expected)
    assert hits > 400


def test_line_field_matches_enumeration():
    rng = np.random.default_rng(3)
    field = quality.LineField(2)
    field.weights, field.moves = rng.normal(size=2), rng.normal(size=(2, 2))
    docs = [rng.normal(size=(n, 2)) for n in (1, 4, 3)]
    for lines, got in zip(docs, field.marginals(docs)):
        n, total, good = len(lines), 0.0, np.zeros(len(lines))
        for code in range(2**n):
            y = np.array([code >> k & 1 for k in range(n)])
            weight = np.exp(y @ (lines @ field.weights) + sum(field.moves[a, b] for a, b in zip(y, y[1:])))
            total, good = total + weight, good + weight * y
        assert np.allclose(got, good / total)


def test_quality_on_held_out_documents(spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    rows = quality.quality_scores(spark, data_dir).join(labels, "doc_id").collect()
    assert all(0 <= r["score"] <= 1 for r in rows)
    held = [r["predicted"] == r["quality"] for r in rows if r["held_out"]]
    assert sum(held) >= 0.9 * len(held)


def test_weights_reach_their_target_shares(spark):
    rows = [(k, "w " * (k % 7 + 1), "en" if k % 5 else "de", f"s{k % 3}") for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    goal = {"lang": {"en": 0.4, "de": 0.6}, "source": {"s0": 2.0, "s1": 1.0, "s2": 1.0}}
    mixed = with_mix(docs, ("lang", "source"), goal, tolerance=1e-6).withColumn("w", F.expr("weight * n_tokens"))
    total = mixed.agg(F.sum("w")).first()[0]
    for name, values in goal.items():
        for row in mixed.groupBy(name).agg(F.sum("w").alias("w")).collect():
            assert row["w"] / total == pytest.approx(values[row[name]] / sum(values.values()), abs=1e-4)


def test_expected_sample_has_the_target_shares(spark):
    rows = [(k, "w " * (k % 7 + 1), "de" if k % 20 == 0 else "en", f"s{k % 3}") for k in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    goal = {"lang": {"en": 0.7, "de": 0.3}, "source": {"s0": 2.0, "s1": 1.0, "s2": 1.0}}
    mixed = with_mix(docs, ("lang", "source"), goal).withColumn("w", F.expr("probability * n_tokens"))
    total, most = mixed.agg(F.sum("w"), F.max("probability")).first()
    assert 0.5 < most <= 1
    for name, values in goal.items():
        for row in mixed.groupBy(name).agg(F.sum("w").alias("w")).collect():
            assert row["w"] / total == pytest.approx(values[row[name]] / sum(values.values()), abs=2e-3)


def test_one_stray_text_does_not_shrink_the_sample(spark):
    rows = [(k, "w " * (k % 90 + 10), "de" if k % 4 == 0 else "en", f"s{k % 3}") for k in range(900)]
    stray = (9999, "three stray words", "xx", "s0")
    share = {}
    for name, table in (("without", rows), ("with", [*rows, stray])):
        mixed = with_mix(spark.createDataFrame(table, "doc_id long, text string, lang string, source string"), ("lang", "source"))
        share[name] = mixed.agg(F.sum(F.expr("probability * n_tokens")) / F.sum("n_tokens")).first()[0]
    assert share["without"] == pytest.approx(0.5, abs=0.002) and share["with"] == pytest.approx(share["without"], rel=0.01)
    report = {(r["dimension"], r["value"]): r for r in mix_report(mixed, ("lang", "source")).collect()}
    assert report["lang", "xx"]["tokens"] == 3 and report["lang", "xx"]["expected"] < report["lang", "xx"]["target"] / 5
    assert mixed.where("doc_id = 9999").first()["sampled"]


def test_topics_come_from_the_words(spark):
    texts = ["The court heard the plaintiff.", "A MATCH of tennis; the doctor watched", "match vote", "nothing of the kind", "", None]
    found = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, t string").select("k", text_topic(F.col("t")).alias("x"))
    assert [r["x"] for r in sorted(found.collect())] == ["law", "sport", "politics", "general", "general", "general"]


def test_benchmark_blocks_do_not_change_what_is_cut(spark):
    words = [f"w{k}" for k in range(100)]
    items = [(k, " ".join(words[at : at + 30])) for k, at in enumerate((0, 40, 25))]
    own = [f"x{k}" for k in range(40)]
    texts = [words[:30] + own + words[40:70], words[:12] + own, words[5:50] + own, own]
    docs = spark.createDataFrame([(k, " ".join(t), 1) for k, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = [sorted(map(tuple, decontaminate.without_benchmark(docs, bench, block_words=n).collect())) for n in (10**6, 30, 1)]
    assert found[0] == found[1] == found[2] and [r[0] for r in found[0]] == [1, 3]


def test_lines_with_their_own_figures_or_words_stay(spark):
    places = ["London", "Paris", "bed", "school", "work", "Rome", "sea", "court"]
    lines = lambda k: [
        f"Revenue in {2011 + k} was {80 + k} million", f"{k} {k * k} {k * 3} {k + 9}", f"He went to {places[k]}",
        f"In the year under review the revenue of the group was {500 + k} million euros in all",
    ]
    footer = "Printed on 2020-01-1{} at 10:3{} by the press"
    texts = ["\n".join([*lines(k), footer.format(k, k), "All rights reserved by Acme 2020"]) for k in range(8)]
    docs = spark.createDataFrame([(k, t, k) for k, t in enumerate(texts)], "doc_id long, text string, __id long")
    found = {r["doc_id"]: r["text"] for r in line_templates.without_boilerplate(docs).collect()}
    assert found[0] == texts[0] and all(found[k] == "\n".join(lines(k)) for k in range(1, 8))
