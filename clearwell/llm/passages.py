"""Repeated passages: relative Lempel-Ziv parsing of documents against everything that comes before them."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearwell.llm.text import WordHashes, batches_of, gram_hashes, rows_of, space_words
from clearwell.session import work_dir
from clearwell.sources.tables import table

#: Words of the anchors that bring equal passages together.
ANCHOR = 6


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the words of 20-word passages that occur earlier in the corpus."""
    return without_repeats(table(spark, base, "documents")).drop("text")


def without_repeats(
    docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text", crowd: int = 2_000
) -> DataFrame:
    """One row for each document: ``id_col, n_words, n_removed, kept_sha256, text``.

    A word goes when a run of ``window`` consecutive words around it also starts
    earlier: in a document with a smaller id, or before in the same document.
    Runs are judged on the input. ``text`` holds the kept words joined by a
    space. Null and blank texts have no words. Ids must be unique; rows without an id
    stay whole and are no source for others. Other columns are ignored.

    Whole copies are found by their hash first. In the rest, each run of words has an
    anchor, the least of its ``ANCHOR``-word hashes, so equal runs have equal
    anchors. Stretches whose anchor occurs twice or more are sent to the
    reference block of that anchor, where each is factored greedily against all earlier ones. Equal
    stretches merge before they are sent, which keeps common passages small. Where an
    anchor has over ``crowd`` places, every run of words has a block of its own instead.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("body"))
    # One shuffle of the texts serves both joins below.
    named = texts.where("id is not null")
    marks = _anchors(texts.where("id is not null"), window)
    first = marks.where(F.col("n_words") >= window).groupBy("s1", "s2", "n_words").agg(F.min("id").alias("id"))
    first = first.select("id", F.lit(True).alias("first"))
    places = marks.join(first, "id").select(
        "id", F.explode(F.arrays_zip("anchors", "starts", "runs")).alias("m")
    ).select("id", F.col("m.anchors").alias("anchor"), F.col("m.starts").alias("start"), F.col("m.runs").alias("run"))
    shared = places.groupBy("anchor").agg(F.count("*").alias("found")).where("found > 1")
    runs = (
        places.join(shared, "anchor")
        .groupBy("id")
        .agg(F.collect_list(F.struct("anchor", "start", "run", (F.col("found") > crowd).alias("crowded"))).alias("runs"))
    )
    state = marks.select("id", "n_words").join(first, "id", "left").join(runs, "id", "left")
    path = work_dir(docs.sparkSession, "passage-runs")
    state.write.parquet(path)
    state = docs.sparkSession.read.parquet(path)
    fresh = _factor(named.join(state.where("runs is not null").select("id", "runs"), "id"), window)
    fresh = fresh.groupBy("id").agg(F.flatten(F.collect_list("starts")).alias("fresh"))
    kept = named.join(state.drop("n_words"), "id").join(fresh, "id", "left")
    unnamed = texts.where("id is null").selectExpr("id", "body", "true as first", "null as runs", "null as fresh")
    return _kept(kept.select("id", "body", "first", "runs", "fresh").union(unnamed), window).withColumnRenamed("id", id_col)


def anchor_runs(grams: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, first start and length of each stretch of windows with one anchor.

    ``grams`` are hashes of all runs of ``ANCHOR`` words. The anchor of a window
    is the first of its least hashes, which depends only on the window's words.
    """
    span = window - ANCHOR + 1
    views = np.lib.stride_tricks.sliding_window_view(grams, span)
    at = views.argmin(axis=1) + np.arange(len(views))
    starts = np.flatnonzero(np.diff(at, prepend=-1))
    return grams[at[starts]], starts, np.diff(starts, append=len(at))


def _anchors(texts: DataFrame, window: int) -> DataFrame:
    """Per text: number of words, a 128-bit hash of them, and its anchors."""
    schema = pa.schema(
        [("id", pa.int64()), ("n_words", pa.int64()), ("s1", pa.int64()), ("s2", pa.int64())]
        + [("anchors", pa.list_(pa.int64())), ("starts", pa.list_(pa.int32())), ("runs", pa.list_(pa.int16()))]
    )

    def mark(batches: Iterator[pa.RecordBatch]):
        hashes = WordHashes()

        def rows():
            for key, text in rows_of(batches):
                words = space_words(text)
                whole = np.frombuffer(xxhash.xxh3_128_digest(b" ".join(words)), np.int64).tolist()
                if len(words) < window:
                    yield key, len(words), *whole, [], [], []
                    continue
                anchors, starts, runs = anchor_runs(gram_hashes(hashes.of(words), ANCHOR), window)
                yield key, len(words), *whole, anchors.view(np.int64), starts.astype(np.int32), runs.astype(np.int16)

        yield from batches_of(rows(), schema)

    path = work_dir(texts.sparkSession, "passage-anchors")
    texts.mapInArrow(
        mark, "id long, n_words long, s1 long, s2 long, anchors array<long>, starts array<int>, runs array<short>"
    ).write.parquet(path)
    return texts.sparkSession.read.parquet(path)


def _factor(texts: DataFrame, window: int) -> DataFrame:
    """Rows ``(id, starts)``: the shared windows that start nowhere earlier."""
    sent = pa.schema([("block", pa.int64()), ("words", pa.string()), ("id", pa.int64()), ("start", pa.int32())])
    back = pa.schema([("id", pa.int64()), ("starts", pa.list_(pa.int32()))])

    def send(batches: Iterator[pa.RecordBatch]):
        def rows():
            for key, text, runs in rows_of(batches):
                words = space_words(text)
                for run in runs:
                    start, end = run["start"], run["start"] + run["run"]
                    if not run["crowded"]:
                        yield run["anchor"], b" ".join(words[start : end + window - 1]), key, start
                        continue
                    for at in range(start, end):
                        part = b" ".join(words[at : at + window])
                        yield xxhash.xxh3_64_intdigest(part) - (1 << 63), part, key, at

        yield from batches_of(rows(), sent, 20_000)

    def factor(batches: Iterator[pa.RecordBatch]):
        def rows():
            block, reference = None, None
            for key, words, doc, start in rows_of(batches):
                if key != block:
                    block, reference = key, Reference(window)
                starts = reference.parse(words.split(" "))
                if starts:
                    yield doc, [start + s for s in starts]

        yield from batches_of(rows(), back, 20_000)

    stretches = texts.select("id", "body", "runs").mapInArrow(send, "block long, words string, id long, start int")
    distinct = stretches.groupBy("block", "words").agg(F.min(F.struct("id", "start")).alias("at"))
    return (
        distinct.select("block", "words", "at.id", "at.start")
        .repartition("block")
        .sortWithinPartitions("block", "id", "start")
        .mapInArrow(factor, "id long, starts array<int>")
    )


class Reference:
    """The earlier stretches of one block, indexed by every run of ``window`` words."""

    def __init__(self, window: int):
        self.window = window
        self.index: dict[tuple[str, ...], tuple[list[str], int]] = {}

    def parse(self, words: list[str]) -> list[int]:
        """Factor ``words`` greedily and index them; the starts of windows found nowhere earlier.

        A factor is followed word by word for as long as it agrees with its
        source, which settles every window inside it. Parsing goes on with the
        windows that cross its end, as they may occur elsewhere.
        """
        window, index, fresh, at = self.window, self.index, [], 0
        while at + window <= len(words):
            part = tuple(words[at : at + window])
            source, offset = index.setdefault(part, (words, at))
            if source is words and offset == at:
                fresh.append(at)
                at += 1
                continue
            end, far = at + window, offset + window
            while end < len(words) and far < len(source) and words[end] == source[far]:
                end, far = end + 1, far + 1
            at = end - window + 1
        return fresh


def _kept(texts: DataFrame, window: int) -> DataFrame:
    schema = pa.schema(
        [("id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_sha256", pa.string()), ("text", pa.string())]
    )

    def keep(batches: Iterator[pa.RecordBatch]):
        def rows():
            for key, text, first, runs, fresh in rows_of(batches):
                words = space_words(text)
                n = len(words)
                if n >= window and not first:
                    words = []
                elif runs:
                    again = np.zeros(n + 1, np.int32)
                    for run in runs:
                        again[run["start"] : run["start"] + run["run"]] = 1
                    again[fresh or []] = 0
                    covered = np.cumsum(again)
                    covered[window:] -= covered[:-window].copy()
                    words = [w for w, c in zip(words, covered.tolist()) if not c]
                kept = b" ".join(words)
                yield key, n, n - len(words), hashlib.sha256(kept).hexdigest(), kept.decode()

        yield from batches_of(rows(), schema, 500)

    return texts.mapInArrow(keep, "id long, n_words long, n_removed long, kept_sha256 string, text string")
