"""Phrase collocations against a direct count, on texts made up for this test."""

import random
import re
from collections import Counter, defaultdict

import pytest

from clearwell.llm import collocations as col

SCHEMA = "doc_id long, text string, lang string, phrase string, n int"


def texts(seed=4, n=250):
    rng = random.Random(seed)
    words = ["a", "Bé", "c(d)", "\0", "of", "the", "0.5", "é x", "ff"]
    rows = [None, "", " ,. ", "\t", "one"] + ["of the same old thing again"] * 60 + ["a  a\ta a a a a a"] * 8
    rows += ["".join(rng.choice(words) + rng.choice([" "] * 6 + ["\t", "  ", ", ", "\n", " ! "]) for _ in range(rng.randrange(60))) for _ in range(n)]
    return [(k, text, rng.choice(["en", "en", "en", "x y", None]), "p", 1) for k, text in enumerate(rows)]


def expected(rows, top):
    f, n = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            w = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(w)
            for size in range(1, 5):
                f[lang or "und"].update(tuple(w[k : k + size]) for k in range(len(w) - size + 1))
    out = []
    for lang, counts in f.items():
        phrases = {p: a for p, a in counts.items() if len(p) > 1 and a >= 30}
        outer = Counter()
        for p, a in phrases.items():
            for size in range(2, len(p)):
                for k in range(len(p) - size + 1):
                    outer[p[k : k + size]] = max(outer[p[k : k + size]], a)
        found = []
        for p, a in phrases.items():
            if 100 * outer[p] < 80 * a:
                score, _, left, right = min((2000000 * a // (counts[p[:k]] + counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, k, p.decode(), -a, left, right, n[lang], -s) for k, (s, a, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("budget,top", [(2_000_000, 2000), (300, 2000), (20, 7)])
def test_collocations_equal_a_direct_count(spark, budget, top):
    rows = texts()
    found = col.collocations(spark.createDataFrame(rows, SCHEMA).repartition(3), top=top, node_budget=budget).collect()
    want = expected(rows, top)
    assert len(want) > 5 and sorted(map(tuple, found)) == want


def test_counts_do_not_depend_on_how_much_is_held_at_once(monkeypatch):
    import pyarrow as pa

    batch = pa.RecordBatch.from_arrays([pa.array(["en"] * 3), pa.array(["a b c a b c, a b " * 30, "b c a", "c"])], ["lang", "text"])
    monkeypatch.setattr(col._words, "__defaults__", (11,))

    def phrases(size):
        rows = [r for b in col._suffixes(1, size)(iter([batch])) for r in b.to_pylist()]
        made = pa.RecordBatch.from_pylist(sorted(rows, key=lambda r: r["grp"]), schema=col._TREE)
        return sorted((r["phrase"] or "", r["f"]) for b in col._merged(2, {})(iter([made])) for r in b.to_pylist())

    merged = phrases(10**6)
    assert ("a b c", 60) in merged and ("", 3 + 1 + 30 * 8) in merged and phrases(7) == merged == phrases(1)


def test_no_documents_give_no_rows(spark):
    assert col.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
