"""Benchmark decontamination: one suffix automaton of the test items, streamed over by every document."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from clearwell.llm.text import alnum_words, batches_of, rows_of
from clearwell.session import cut_lineage
from clearwell.sources.tables import table

#: The words that ``alnum_words`` finds, with their places in the text.
_WORD = re.compile("[0-9A-Za-z\\x80-\U0010FFFF]+")


class ItemAutomaton:
    """A generalised suffix automaton over the words of test items.

    A window is ``window`` consecutive words of an item; an item with fewer
    words is one window. After each word the automaton knows the longest run
    of words ending there that occurs in an item.
    """

    def __init__(self, items: list[tuple[object, list[bytes]]], window: int):
        self.window = window
        self.go: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        seen: list[set] = [set()]
        whole: dict[int, list[tuple[int, object]]] = {}
        for item, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word, seen)
                seen[state].add(item)
            if 0 < len(words) < window:
                whole.setdefault(state, []).append((len(words), item))
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__, reverse=True):
            if self.length[self.link[state]] >= window:
                seen[self.link[state]] |= seen[state]
        #: Per state: the items that hold the window ending here, and the short items ending here.
        self.full: list[frozenset] = [frozenset()] * len(self.length)
        self.short: list[tuple] = [()] * len(self.length)
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__):
            up = self.link[state]
            if self.length[state] >= window:
                self.full[state] = self.full[up] if self.length[up] >= window else frozenset(seen[state])
            self.short[state] = self.short[up] + tuple(whole.get(state, ()))

    def _extend(self, last: int, word: bytes, seen: list[set]) -> int:
        go, link, length = self.go, self.link, self.length

        def add(size: int, up: int, moves: dict) -> int:
            go.append(moves)
            link.append(up)
            length.append(size)
            seen.append(set())
            return len(go) - 1

        def split(state: int, target: int) -> int:
            """The part of ``target`` that is one word longer than ``state``."""
            if length[target] == length[state] + 1:
                return target
            copy = add(length[state] + 1, link[target], dict(go[target]))
            link[target] = copy
            while state >= 0 and go[state].get(word) == target:
                go[state][word] = copy
                state = link[state]
            return copy

        if word in go[last]:
            return split(last, go[last][word])
        new = add(length[last] + 1, 0, {})
        while last >= 0 and word not in go[last]:
            go[last][word] = new
            last = link[last]
        if last >= 0:
            link[new] = split(last, go[last][word])
        return new

    def spans(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Merged ``(start, end)`` word ranges that windows cover, and the items they come from."""
        go, link, length, full, short, window = self.go, self.link, self.length, self.full, self.short, self.window
        state = size = 0
        spans: list[tuple[int, int]] = []
        items: set = set()
        for at, word in enumerate(words, 1):
            target = go[state].get(word)
            while target is None and state:
                state = link[state]
                size = length[state]
                target = go[state].get(word)
            if target is None:
                continue
            state, size = target, size + 1
            start = at
            if size >= window:
                items |= full[state]
                start = at - window
            for words_in, item in short[state]:
                if words_in <= size:
                    items.add(item)
                    start = min(start, at - words_in)
            if start < at:
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, at))
        return spans, items


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its words that repeat ten-word windows of the benchmark items."""
    found = benchmark_hits(table(spark, base, "documents"), table(spark, base, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("items", lambda x: x.cast("string"))), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    block_words: int = 1_000_000,
) -> DataFrame:
    """One row for each document: ``id_col, n_words, spans, items``.

    ``spans`` are the merged word ranges inside occurrences of item windows,
    ``items`` the ids of items with occurring windows. Null and blank texts
    have no words and no spans, and such items match nothing; items without an
    id mark spans but are not listed. Copies of rows are rows of their own, and other columns are ignored.

    The items form blocks of at most ``block_words`` words and each block is one
    automaton, sent to the executors. A test set beyond one block takes one
    more pass over the documents for each block, so memory stays bounded.
    """
    kind = benchmark.schema[item_col].dataType.simpleString()
    schema = f"id long, text string, n_words long, spans array<struct<start:int,end:int>>, items array<{kind}>"
    rows = docs.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(text_col).alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<struct<start:int,end:int>>").alias("spans"),
        F.array().cast(f"array<{kind}>").alias("items"),
    )
    for k, automaton in enumerate(_automata(benchmark.select(item_col, "text"), window, block_words)):
        rows = (cut_lineage(rows) if k else rows).mapInArrow(_scan(rows, automaton), schema)
    return rows.drop("text").withColumnRenamed("id", id_col)


def without_benchmark(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, max_coverage: float = 0.5, block_words: int = 1_000_000
) -> DataFrame:
    """``docs`` with benchmark passages cut out of ``text``.

    A passage is a word range covered by item windows. A document that
    consists of passages for more than ``max_coverage`` of its words goes as a whole. Passages of all blocks of items are
    found in the original text before anything is judged or cut, so ``block_words`` doesn't change the result. All other
    columns stay, with ``n_chars`` brought up to date where there is one, and
    documents without a passage stay exactly as they are.
    """
    spark, width = docs.sparkSession, len(docs.columns)
    at, chars = docs.columns.index("text"), docs.columns.index("n_chars") if "n_chars" in docs.columns else None
    schema = docs.schema
    spans_name = max(docs.columns, key=len) + "_spans"
    marked = StructType([*schema, StructField(spans_name, ArrayType(ArrayType(IntegerType())))])
    blocks = _automata(benchmark.select(F.lit(0), "text"), window, block_words)
    automaton = next(blocks)
    while automaton:
        shared, automaton = spark.sparkContext.broadcast(automaton), next(blocks, None)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared, last=automaton is None):
            for batch in batches:
                texts, keep, found = batch.column(at).to_pylist(), [], []
                earlier = batch.column(width).to_pylist() if batch.num_columns > width else [[]] * len(texts)
                for n, (text, old) in enumerate(zip(texts, earlier)):
                    words = alnum_words(text)
                    spans = _united([*shared.value.spans(words)[0], *map(tuple, old)])
                    found.append(spans)
                    keep.append(sum(e - s for s, e in spans) <= max_coverage * len(words))
                    if last and spans and keep[-1]:
                        texts[n] = _cut(text, spans)
                columns, fields = batch.columns[:width], list(batch.schema)[:width]
                if not last:
                    columns.append(pa.array(found, pa.list_(pa.list_(pa.int32()))))
                    yield pa.RecordBatch.from_arrays(columns, [*(f.name for f in fields), spans_name])
                    continue
                columns[at] = pa.array(texts, fields[at].type)
                if chars is not None:
                    old = batch.column(at).to_pylist()
                    counts = [len(t) if t != o else c for t, o, c in zip(texts, old, batch.column(chars).to_pylist())]
                    columns[chars] = pa.array(counts, fields[chars].type)
                yield pa.RecordBatch.from_arrays(columns, schema=pa.schema(fields)).filter(pa.array(keep, pa.bool_()))

        docs = docs.mapInArrow(clean, marked if automaton else schema)
        docs = cut_lineage(docs) if automaton else docs
    return docs


def _cut(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the given word ranges."""
    words = [m.span() for m in _WORD.finditer(text)]
    parts, at = [], 0
    for start, end in spans:
        parts.append(text[at : words[start][0]])
        at = words[end - 1][1]
    return "".join([*parts, text[at:]])


def _scan(rows: DataFrame, automaton: ItemAutomaton):
    """A function that adds what ``automaton`` finds to rows of ``id, text, n_words, spans, items``."""
    shared = rows.sparkSession.sparkContext.broadcast(automaton)

    def scan(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            found = []
            for key, text, _, old, items in rows_of([batch]):
                words = alnum_words(text)
                spans, new = shared.value.spans(words)
                if old:
                    spans = _united(spans + [(s["start"], s["end"]) for s in old])
                new = sorted({*new, *items} - {None})
                found.append((key, text, len(words), [{"start": s, "end": e} for s, e in spans], new))
            yield from batches_of(iter(found), batch.schema)

    return scan


def _united(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _automata(items: DataFrame, window: int, block_words: int) -> Iterator[ItemAutomaton]:
    """Automata over blocks of items; one without items if there are none."""
    block: list = []
    size, made = 0, False
    for item, text in items.toLocalIterator():
        words = alnum_words(text)
        if block and size + len(words) > block_words:
            yield ItemAutomaton(block, window)
            block, size, made = [], 0, True
        block.append((item, words))
        size += len(words)
    if block or not made:
        yield ItemAutomaton(block, window)
