"""The divergence of sources against a direct computation, on texts made up for this test."""

import random
import re
from collections import Counter, defaultdict

import pytest

from clearwell.llm.divergence import divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, docs int"


def texts(seed=3, n=160):
    rng = random.Random(seed)
    words = ["a", "Été", "abcdefgh", "abcdefghi", "ABCDEFGHabcdefgh", "abcdefghabcdefghi", "x" * 40, "x" * 41, "é" * 300, "it", "the", "of"]
    rows = [(None, None, None), ("", "en", "bare"), ("1 2 3", "de", "s1"), ("only here", "fr", "s1"), ("a", "fr", "s2")]
    for k in range(n):
        text = "".join(rng.choice(words[k % 3 :]) + rng.choice([" ", "1", "\0", "-", "\n"]) for _ in range(rng.randrange(40)))
        rows.append((text, rng.choice(["en", "en", "de", None]), rng.choice(["s1", "s1", "s2", "ü", None])))
    return [(k, *row, "t", 1) for k, row in enumerate(rows + rows[20:40])]


def expected(rows, min_docs, top):
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source, *_ in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        lang, source = lang or "", source or ""
        groups.add((lang, source))
        counts[lang, source].update(terms)
        counts[lang].update(terms)
        docs[lang].update(set(terms))
    out = []
    for lang, source in groups:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        use = {}
        for group in [lang, *(g for g in groups if g[0] == lang)]:
            total = sum(counts[group][t] for t in kept)
            use[group] = {t: 1 + 10**9 * (counts[group][t] + 5) // (total + 5 * len(kept)) for t in kept}
        own = use[lang, source]
        pairs = [(sum(abs(own[t] - use[g][t]) for t in kept), g[1]) for g in groups if g[0] == lang and g[1] != source]
        terms = [(own[t] - use[lang][t], t) for t in kept if counts[lang, source][t] and own[t] > use[lang][t]]
        for part, found, most in (("pair", pairs, None), ("term", terms, top)):
            ordered = sorted(found, key=lambda f: (-f[0], f[1].encode()))[:most]
            out += [(lang, source, part, item, value, k) for k, (value, item) in enumerate(ordered, 1)]
    return sorted(out)


@pytest.mark.parametrize("min_docs,top", [(30, 50), (2, 3)])
def test_divergence_equals_a_direct_computation(spark, min_docs, top):
    rows = texts()
    found = divergence(spark.createDataFrame(rows, SCHEMA).repartition(3), min_docs, top).collect()
    assert sorted(map(tuple, found)) == expected(rows, min_docs, top)


def test_no_documents_give_no_rows(spark):
    assert divergence(spark.createDataFrame([], SCHEMA)).count() == 0
