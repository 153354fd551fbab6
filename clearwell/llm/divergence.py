"""Source divergence audit: how the word use of each source differs from its language and from other sources."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clearwell.llm.text import batches_of, rows_of
from clearwell.session import work_dir
from clearwell.sources.tables import table

#: Lower-cases A-Z, keeps a-z and every non-ASCII byte, and makes the rest zero.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 0 for c in range(256))


def source_divergence(spark: SparkSession, base: str) -> DataFrame:
    """How far each source of ``documents`` is from the other sources of its language, and its 50 most overused terms."""
    return divergence(table(spark, base, "documents"))


def divergence(docs: DataFrame, min_docs: int = 30, top: int = 50, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Rows ``lang, source, part, item, value, rank`` for each source of each language.

    Terms are runs of letters, A-Z in lower case, that stand in at least ``min_docs`` documents of
    the language. The use of a term is its share of all terms, smoothed by five
    occurrences and counted in billionths from 1. Part ``pair`` has the summed differences
    of use to every other source, part ``term`` the ``top`` terms that the source uses more
    than its language does, with the difference. Both are ranked from the largest value.

    A null text, language or source is an empty one; an empty text has no terms, but its source is listed. Copies of rows count each.
    Other columns are ignored. The result has a row for each pair of sources of a language, and so has each task's
    running sum: sources should be collections, not addresses.
    """
    rows = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    counts = rows.mapInArrow(_counted, "lang string, source string, term string, n long, docs long").repartition("lang", "term")
    terms = (
        counts.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        .groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("by_source"))
        .where(F.col("docs") >= min_docs)
    )
    path = work_dir(docs.sparkSession, "source-terms")
    terms.drop("docs").write.parquet(path)
    terms = docs.sparkSession.read.parquet(path)

    found = terms.select("lang", F.explode("by_source").alias("source", "n")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    kept = terms.groupBy("lang").agg(F.count("*").alias("n_terms"))
    groups = rows.select("lang", "source").distinct().join(found, ["lang", "source"], "left").fillna(0)
    langs = groups.groupBy("lang").agg(
        F.array_sort(F.collect_list(F.struct("source", "total"))).alias("sources"), F.sum("total").alias("total")
    ).join(kept, "lang", "left").fillna(0, ["n_terms"])
    path = work_dir(docs.sparkSession, "source-totals")
    langs.write.parquet(path)
    langs = docs.sparkSession.read.parquet(path)

    count = lambda source: F.coalesce(F.try_element_at("by_source", source), F.lit(0))
    total_count = F.aggregate(F.map_values("by_source"), F.lit(0).cast("long"), lambda a, b: a + b)
    uses = terms.join(langs, "lang").select(
        "lang", "term",
        F.transform("sources", lambda s: _use(count(s["source"]), s["total"], F.col("n_terms"))).alias("uses"),
        F.transform("sources", lambda s: count(s["source"]) > 0).alias("occurs"),
        F.transform("sources", lambda s: s["source"]).alias("names"),
        _use(total_count, F.col("total"), F.col("n_terms")).alias("lang_use"),
    )
    sums = uses.select("lang", "uses").mapInArrow(_differences, "lang string, a int, b int, value long").groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    sources = langs.select("lang", F.posexplode("sources").alias("at", "s")).select("lang", "at", F.col("s.source").alias("source"))
    pairs = (
        sources.withColumnRenamed("at", "a")
        .join(sources.select("lang", F.col("at").alias("b"), F.col("source").alias("item")), "lang").where("a != b")
        .join(sums, ["lang", "a", "b"], "left").fillna(0, ["value"])
        .select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    )
    over = (
        uses.select("lang", "term", "lang_use", F.explode(F.arrays_zip("names", "uses", "occurs")).alias("s"))
        .where(F.col("s.occurs") & (F.col("s.uses") > F.col("lang_use")))
        .select("lang", F.col("s.names").alias("source"), F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("s.uses") - F.col("lang_use")).alias("value"))
    )
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).union(over.withColumn("rank", rank).where(F.col("rank") <= top))


def _use(count: Column, total: Column, n_terms: Column) -> Column:
    """The use of a term in billionths: decimals, since the product can pass 64 bits."""
    share = F.lit(10**9).cast("decimal(10,0)") * (count + 5).cast("decimal(20,0)")
    return F.call_function("div", share, (total + 5 * n_terms).cast("decimal(20,0)")) + 1


def _differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The differences of use between all sources of a language, summed over the terms of a task."""
    schema = pa.schema([("lang", pa.string()), ("a", pa.int32()), ("b", pa.int32()), ("value", pa.int64())])
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        by_lang: dict[str, list] = {}
        for lang, uses in rows_of([batch]):
            by_lang.setdefault(lang, []).append(uses)
        for lang, uses in by_lang.items():
            shares = np.array(uses)
            if lang not in sums:
                sums[lang] = np.zeros((shares.shape[1],) * 2, np.int64)
            for a in range(shares.shape[1]):
                sums[lang][a] += np.abs(shares - shares[:, a : a + 1]).sum(axis=0)
    yield from batches_of(((lang, int(a), int(b), int(v[a, b])) for lang, v in sums.items() for a, b in np.argwhere(v)), schema, 10_000)


def _counted(batches: Iterator[pa.RecordBatch], size: int = 1 << 24) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term and documents with it, by language and source, for about every ``size`` characters of text."""
    groups: dict[tuple[str, str], list[bytes]] = {}
    held = 0
    for lang, source, text in rows_of(batches):
        groups.setdefault((lang, source), []).append(text.encode())
        held += len(text)
        if held > size:
            yield from _group_counts(groups)
            groups, held = {}, 0
    yield from _group_counts(groups)


def _group_counts(groups: dict[tuple[str, str], list[bytes]]) -> Iterator[pa.RecordBatch]:
    langs, sources = (pa.array(list(names), pa.string()) for names in zip(*groups)) if groups else (None, None)
    group_of = np.repeat(np.arange(len(groups)), [len(texts) for texts in groups.values()])
    for terms, group, n, docs in term_counts([text for texts in groups.values() for text in texts], group_of):
        columns = [langs.take(pa.array(group)), sources.take(pa.array(group)), terms, pa.array(n), pa.array(docs)]
        batch = pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])
        yield from (batch.slice(at, 50_000) for at in range(0, batch.num_rows, 50_000))


def term_counts(texts: list[bytes], group_of: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """``(terms, groups, occurrences, texts)`` of each term in each group of texts; texts of a group stand together.

    Terms are packed by length: up to 8 bytes in one integer, up to 16 in two.
    These are radix-sorted, and equal neighbours are counted. Longer terms are sorted as bytes, in buckets of up to 32, 64, 128 bytes and so on.
    """
    joined = b"\0".join([*texts, b""]).translate(_LETTERS)
    data = np.frombuffer(joined, np.uint8)
    edges = np.flatnonzero(np.diff(data != 0, prepend=False, append=False))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    ends = np.cumsum([len(text) + 1 for text in texts])
    text_of = np.searchsorted(ends, starts, "right")
    longest = int(lengths.max(initial=1))
    data = np.concatenate([data, np.zeros(2 * max(16, longest), np.uint8)])
    low, width = 0, 8
    while low < longest:
        chosen = (lengths > low) & (lengths <= width)
        at, size, text = starts[chosen], lengths[chosen], text_of[chosen]
        if len(at):
            if width <= 16:
                keys = [_packed(data, at + skip, size - skip) for skip in range(0, width, 8)]
                order = _radix_order(keys)
            else:
                rows = np.lib.stride_tricks.sliding_window_view(data, width)[at]
                rows[np.arange(width) >= size[:, None]] = 0
                keys = [rows.view(f"S{width}").ravel()]
                order = np.argsort(keys[0], kind="stable")
            text = text[order]
            group = group_of[text]
            new = np.zeros(len(at), bool)
            for values in (*(key[order] for key in keys), group):
                new |= _changes(values)
            first = np.flatnonzero(new)
            found = order[first]
            terms = pa.array([joined[a : a + n].decode() for a, n in zip(at[found].tolist(), size[found].tolist())], pa.string())
            yield terms, group[first], np.diff(first, append=len(at)), np.add.reduceat((new | _changes(text)).astype(np.int64), first)
        low, width = width, 2 * width


def _packed(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Up to 8 bytes from each start as one integer that sorts as they do; shorter terms end in zeros."""
    words = np.lib.stride_tricks.sliding_window_view(data, 8)[starts].view(">u8").ravel().astype(np.uint64)
    spare = (8 * (8 - np.minimum(lengths, 8))).astype(np.uint64)
    return words >> spare << spare


def _radix_order(keys: list[np.ndarray]) -> np.ndarray:
    """A stable order by several integers, the first one most significant, from sorts by 16 bits each."""
    order = np.arange(len(keys[0]))
    for key in reversed(keys):
        for shift in range(0, 64, 16):
            digits = (key >> np.uint64(shift)).astype(np.uint16)[order]
            if digits.min() != digits.max():
                order = order[np.argsort(digits, kind="stable")]
    return order


def _changes(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it; the first does."""
    return np.concatenate([[True], values[1:] != values[:-1]])
