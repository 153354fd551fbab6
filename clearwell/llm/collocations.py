"""Phrase collocations: counts of all short phrases from truncated suffix trees that are built apart, prefix group by prefix group."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clearwell.llm.text import batches_of, rows_of
from clearwell.session import work_dir
from clearwell.sources.tables import table

#: Words of the longest phrase, and so the depth of the trees.
DEPTH = 4
_END = b"\xff"
#: Lower-cases A-Z and turns whatever ends a piece of text into one byte that UTF-8 has no use for.
_PIECES = bytes(c + 32 if 65 <= c <= 90 else 255 if c in b".,;:!?\n\x0b\x0c\r" else c for c in range(256))
_TREE = pa.schema(
    [("lang", pa.string()), ("grp", pa.int32()), ("part", pa.int32()), ("size", pa.int64()), ("total", pa.int64())]
    + [("words", pa.binary()), ("tree", pa.binary())]
)
_TREE_SQL = "lang string, grp int, part int, size long, total long, words binary, tree binary"


def phrase_collocations(spark: SparkSession, base: str) -> DataFrame:
    """The 2,000 phrases of each language whose words most belong together."""
    return collocations(table(spark, base, "documents"))


def collocations(docs: DataFrame, min_count: int = 30, top: int = 2000, text_col: str = "text", lang_col: str = "lang", node_budget: int = 2_000_000) -> DataFrame:
    """Rows ``lang, rank, phrase, a, l, r, n, score``: the first ``top`` phrases of each language.

    A phrase is 2 to 4 words that follow each other ``a`` times, at least ``min_count``, without punctuation or a line break
    between them; A-Z count as lower case. It can be cut in two after any
    word. ``l`` and ``r`` are the counts of the two parts at the cut where
    2,000,000 * a / (l + r), rounded down, is least, and that is the ``score``. A phrase goes if it stands in a longer one that
    has at least 80 % of its count. ``n`` counts all words of the language. Null texts have no words, a null
    language is ``und``, copies of rows count each, and other columns are ignored.
    """
    counts = phrase_counts(docs, min_count, text_col, lang_col, node_budget)
    counts, totals = counts.where("phrase is not null"), counts.where("phrase is null").select("lang", F.col("f").alias("n"))
    words = F.split("phrase", " ")
    longer = counts.withColumn("w", words).where(F.size("w") > 1)

    sizes = lambda least, w: F.sequence(F.lit(least), F.size(w) - 1)
    runs = F.flatten(F.transform(sizes(2, "w"), lambda k: F.transform(F.sequence(F.lit(1), F.size("w") - k + 1), lambda at: F.array_join(F.slice("w", at, k), " "))))
    inside = longer.where(F.size("w") > 2).select("lang", F.explode(runs).alias("phrase"), F.col("f").alias("outer"))
    inside = inside.groupBy("lang", "phrase").agg(F.max("outer").alias("outer"))

    part = lambda start, size: F.array_join(F.slice("w", start, size), " ")
    cuts = longer.select("lang", "phrase", F.col("f").alias("a"), "w", F.explode(sizes(1, "w")).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.size("w") - F.col("k")).alias("right"))
    lefts, rights = (counts.select("lang", F.col("phrase").alias(side), F.col("f").alias(side[0])) for side in ("left", "right"))
    scored = cuts.join(lefts, ["lang", "left"]).join(rights, ["lang", "right"]).withColumn("score", _ratio(2_000_000, "a", F.col("l") + F.col("r")))
    best = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    kept = best.join(inside, ["lang", "phrase"], "left").where(
        F.col("outer").isNull() | (F.col("outer").cast("decimal(20,0)") * 100 < F.col("a").cast("decimal(20,0)") * 80)
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    return (
        kept.withColumn("rank", rank).where(F.col("rank") <= top).join(totals, "lang")
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )


def phrase_counts(docs: DataFrame, min_count: int = 30, text_col: str = "text", lang_col: str = "lang", node_budget: int = 2_000_000) -> DataFrame:
    """Rows ``lang, phrase, f`` of all phrases of up to four words that occur ``min_count`` times, and one of each language with its words and no phrase.

    Every word begins a suffix, cut off after four words. Suffixes are dealt into groups by their first two words,
    so many that a group's tree is expected to have half of ``node_budget`` leaves.
    Each task sorts and counts its suffixes and writes them group by group. A group that turns out larger, as
    that of a phrase in very many texts can, is divided by whole suffixes, and the counts of its
    shorter phrases are added up afterwards. So a task never holds more than ``node_budget`` leaves and the
    copies of one suffix from each task. The count of a phrase is the sum of the leaves below it.
    """
    spark = docs.sparkSession
    rows = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text")).where("text is not null")
    n_bytes = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    path = work_dir(spark, "suffixes")
    rows.mapInArrow(_suffixes(1 + n_bytes // (3 * node_budget)), _TREE_SQL).write.parquet(path)
    trees = spark.read.parquet(path)

    large = trees.groupBy("lang", "grp").agg(F.sum("size").alias("n")).where(F.col("n") > node_budget).collect()
    parts = {(r["lang"], r["grp"]): 1 + r["n"] // node_budget for r in large}
    trees = trees.mapInArrow(_divided(parts), _TREE_SQL) if parts else trees
    trees = trees.repartition("lang", "grp", "part").sortWithinPartitions("lang", "grp", "part")
    path = work_dir(spark, "phrases")
    trees.mapInArrow(_merged(min_count, parts), "lang string, phrase string, f long").write.parquet(path)
    return spark.read.parquet(path).groupBy("lang", "phrase").agg(F.sum("f").alias("f")).where(F.col("phrase").isNull() | (F.col("f") >= min_count))


def _ratio(factor: int, count: str, total: Column) -> Column:
    """``factor * count / total``, rounded down; decimals, since the product can pass 64 bits."""
    return F.call_function("div", F.lit(factor).cast("decimal(10,0)") * F.col(count).cast("decimal(20,0)"), total.cast("decimal(20,0)"))


class _Codes(dict):
    """Numbers for words as they come, from 1; 0 ends a piece of text."""

    def __init__(self):
        super().__init__({_END: 0})
        self.words = [_END]

    def __missing__(self, word: bytes) -> int:
        self.words.append(word)
        value = self[word] = len(self.words) - 1
        return value


def _suffixes(groups: int, size: int = 2_000_000):
    """A function that counts the suffixes of texts by language, for at most ``size`` words at a time, and deals them into ``groups``."""

    def count(batches: Iterator[pa.RecordBatch]):
        held: dict[str, tuple[_Codes, list[np.ndarray]]] = {}
        n = 0

        def add(lang: str, words: list[bytes]):
            codes, parts = held.setdefault(lang, (_Codes(), []))
            parts.append(np.fromiter(map(codes.__getitem__, words), np.int32, len(words)))

        for lang, text in rows_of(batches):
            for words in _words(text):
                add(lang, words)
                n += len(words)
                if n > size:
                    codes, parts = held[lang]
                    # Suffixes that begin in the last words may go on.
                    rest = [codes.words[c] for c in np.concatenate(parts)[1 - DEPTH :]]
                    yield from batches_of(_dealt(held, groups, lang), _TREE, 64)
                    held, n = {}, 0
                    add(lang, rest)
        yield from batches_of(_dealt(held, groups), _TREE, 64)

    return count


def _words(text: str, size: int = 1 << 22) -> Iterator[list[bytes]]:
    """The words of a text and the ends of its pieces, for about ``size`` bytes at a time."""
    data = text.encode().translate(_PIECES) + _END
    at = 0
    while at < len(data):
        end = data.find(b" ", at + size)
        end = len(data) if end < 0 else end
        yield data[at:end].replace(_END, b" \xff ").split()
        at = end


def _dealt(held: dict[str, tuple[_Codes, list[np.ndarray]]], groups: int, unfinished: str | None = None) -> Iterator[tuple]:
    """A row for each group of counted suffixes of each language, and for each group of counted words.

    The last words of the ``unfinished`` language begin no suffix here.
    """
    for lang, (codes, parts) in held.items():
        text = np.concatenate([*parts, np.zeros(DEPTH - 1, np.int32)])
        n = len(text) - (DEPTH - 1) * (2 if lang == unfinished else 1)
        hashes = _hashes(codes.words)
        times = np.bincount(text[:n], minlength=len(codes.words))
        times[0] = 0
        words = np.flatnonzero(times).astype(np.int32)
        leaves = np.concatenate([words[None], np.zeros((DEPTH - 1, len(words)), np.int32)])
        yield from _parted(lang, codes.words, leaves, times[words], groups + (hashes[words] % np.uint64(groups)).astype(np.int64), int(times.sum()))

        leaves = np.empty((DEPTH, n), np.int32)
        for k in range(DEPTH):
            leaves[k] = np.where(leaves[k - 1] > 0, text[k : k + n], 0) if k else text[:n]
        leaves = leaves[:, leaves[1] > 0]
        leaves, times = _counted(leaves, np.ones(leaves.shape[1], np.int64))
        yield from _parted(lang, codes.words, leaves, times, (_mixed(hashes, leaves[:2]) % np.uint64(groups)).astype(np.int64))


def _parted(
    lang: str, words: list[bytes], leaves: np.ndarray, times: np.ndarray, key: np.ndarray, total: int = 0, grp: int | None = None
) -> Iterator[tuple]:
    """Rows of leaves and their counts, one for each value of ``key``: the group, or the part of group ``grp``."""
    order = np.argsort(key, kind="stable")
    starts = np.flatnonzero(_changes(key[order])).tolist()
    for start, end in zip(starts, [*starts[1:], len(order)]):
        chosen = order[start:end]
        used, codes = np.unique(leaves[:, chosen], return_inverse=True)
        rows = np.concatenate([codes.reshape(DEPTH, -1), times[None, chosen]]).astype(np.int32)
        value = int(key[chosen[0]])
        where = (value, 0) if grp is None else (grp, value)
        # Bytes of equal weight stand together, which compresses them well.
        tree = zstandard.compress(rows.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)
        yield lang, *where, len(chosen), total, zstandard.compress(b" ".join(words[c] for c in used), 1), tree
        total = 0


def _unpacked(words: bytes, tree: bytes) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The words of a row, its leaves as places among them, and the leaves' counts."""
    rows = np.frombuffer(zstandard.decompress(tree), np.uint8).reshape(4, -1).T
    rows = np.ascontiguousarray(rows).view(np.int32).reshape(DEPTH + 1, -1)
    return zstandard.decompress(words).split(b" "), rows[:DEPTH], rows[DEPTH].astype(np.int64)


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _mixed(hashes: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """A hash of the words of each column."""
    out = np.zeros(columns.shape[1], np.uint64)
    for codes in columns:
        out = (out ^ hashes[codes]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def _counted(leaves: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Leaves in order and the sums of their counts, equal ones as one."""
    high, low = ((leaves[k].astype(np.int64) << 32) | leaves[k + 1] for k in (0, 2))
    order = np.lexsort((low, high))
    first = np.flatnonzero(_changes(high[order]) | _changes(low[order]))
    return leaves[:, order[first]], np.add.reduceat(times[order], first) if len(first) else times


def _changes(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it; the first does."""
    return np.concatenate([np.ones(min(1, len(values)), bool), values[1:] != values[:-1]])


def _divided(parts: dict[tuple[str, int], int]):
    """A function that deals the leaves of each group in ``parts`` into so many parts, by all their words."""

    def divide(batches: Iterator[pa.RecordBatch]):
        def rows():
            for batch in batches:
                for k in range(batch.num_rows):
                    for lang, grp, part, size, total, words, tree in rows_of([batch.slice(k, 1)]):
                        if n := parts.get((lang, grp)):
                            names, leaves, times = _unpacked(words, tree)
                            key = (_mixed(_hashes(names), leaves) % np.uint64(n)).astype(np.int64)
                            yield from _parted(lang, names, leaves, times, key, total, grp)
                        else:
                            yield lang, grp, part, size, total, words, tree

        yield from batches_of(rows(), _TREE, 64)

    return divide


def _merged(min_count: int, parts: dict[tuple[str, int], int]):
    """A function that joins the trees of each group and part, which come together, and reads the counts of their phrases."""
    schema = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("f", pa.int64())])

    def merge(batches: Iterator[pa.RecordBatch]):
        single = (row for batch in batches for k in range(batch.num_rows) for row in rows_of([batch.slice(k, 1)]))

        def rows():
            for (lang, grp, _), trees in groupby(single, key=lambda row: row[:3]):
                codes, joined, counts, total = _Codes(), [], [], 0
                for *_, n, words, tree in trees:
                    names, leaves, times = _unpacked(words, tree)
                    joined.append(np.fromiter(map(codes.__getitem__, names), np.int32, len(names))[leaves])
                    counts.append(times)
                    total += n
                if total:
                    yield lang, None, total
                leaves, times = _counted(np.concatenate(joined, axis=1), np.concatenate(counts))
                for phrase, f in _phrases(codes.words, leaves, times, min_count, (lang, grp) in parts):
                    yield lang, phrase, f

        yield from batches_of(rows(), schema, 10_000)

    return merge


def _phrases(words: list[bytes], leaves: np.ndarray, times: np.ndarray, min_count: int, divided: bool) -> Iterator[tuple[str, int]]:
    """Phrases with the sums of the leaves below them: all that are frequent, and those that other parts of a ``divided`` group may have too."""
    change = np.zeros(len(times), bool)
    for size, codes in enumerate(leaves, 1):
        change |= _changes(codes)
        if size == 1 and leaves[1].any():
            continue  # Words are counted in groups of their own.
        first = np.flatnonzero(change)
        sums = np.add.reduceat(times, first)
        kept = (codes[first] > 0) & ((sums >= min_count) | (divided and 1 < size < DEPTH))
        for column, n in zip(leaves[:size, first[kept]].T.tolist(), sums[kept].tolist()):
            yield b" ".join(words[c] for c in column).decode(), n
