"""Boilerplate lines: a log-template tree over all lines of the corpus."""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import ceil
from operator import eq

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearwell.llm.text import batches_of, rows_of
from clearwell.session import work_dir
from clearwell.sources.tables import table

FIELD = "<*>"
_DIGIT = re.compile(r"\d")
#: A date in figures, or a time.
_DATE = re.compile(r"(?<!\d)\d{1,4}([-/.])\d{1,2}\1\d{1,4}(?!\d)|(?<!\d)\d{1,2}:\d\d(?!\d)")
#: Lines with fewer words join a template only if all their words agree.
_SHORT = 8
#: Leaves with more distinct lines are spread over tasks.
_LARGE = 20_000


def boilerplate_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its text freed from lines that recur across the corpus."""
    return without_boilerplate(table(spark, base, "documents")).select("doc_id", "n_lines", "n_dropped", "text")


def without_boilerplate(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_docs: int = 5,
    min_words: int = 3,
    depth: int = 3,
    similarity: float = 0.7,
) -> DataFrame:
    """``docs`` with recurring lines cut from ``text_col``, plus ``n_lines`` and ``n_dropped``.

    Dates and times are variable fields. A line goes down a tree of fixed
    depth, by its number of words, its first ``depth`` words and all its other figures, to a leaf. There it joins
    the templates whose first line it agrees with in ``similarity`` of its words, or in all of them if it has under eight, or starts one.
    So lines that tell different figures, or differ in a word of a short statement, are never one template.
    A template recurs when at least ``min_docs`` different texts hold a line of it. Copies of
    a whole text count once, so lines that only copies share stay. Recurring lines stay
    in the document with the smallest id and are dropped elsewhere.

    Lines under ``min_words`` words always stay. A null text stays null and has no lines.
    Documents without an id, and all without such lines, stay as they are; ids must be unique.
    A text whose lines all go is empty. Existing columns ``n_lines`` and ``n_dropped`` are replaced.
    """
    lines = _lines(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")), min_words, depth)
    held = lines.groupBy("leaf", "key", "copy").agg(F.min("id").alias("first"))
    leaves = (
        held.groupBy("leaf", "key").agg(F.count("*").alias("n"))
        .groupBy("leaf").agg(F.sum("n").alias("n"), F.count("*").alias("size"), F.min("key").alias("only"))
        .where(F.col("n") >= min_docs)
    )
    path = work_dir(docs.sparkSession, "line-leaves")
    leaves.write.parquet(path)
    leaves = docs.sparkSession.read.parquet(path)
    spread = (
        lines.join(leaves.where("size > 1").select("leaf", "size"), "leaf").select("leaf", "key", "line", "size").distinct()
        .mapInArrow(_spread(similarity, depth, _LARGE), "leaf long, part long, line string, key long")
    )
    grown = spread.repartition("leaf", "part").sortWithinPartitions("leaf", "part", "line").mapInArrow(
        _grown(similarity, depth), "leaf long, key long, template long"
    )
    path = work_dir(docs.sparkSession, "line-templates")
    grown.union(leaves.where("size = 1").select("leaf", "only", "only")).distinct().write.parquet(path)
    grown = docs.sparkSession.read.parquet(path)
    recurring = (
        held.join(grown, ["leaf", "key"])
        .groupBy("leaf", "template", "copy").agg(F.min("first").alias("first"))
        .groupBy("leaf", "template").agg(F.count("*").alias("n"), F.min("first").alias("first"))
        .where(F.col("n") >= min_docs)
    )
    dropped = grown.join(recurring, ["leaf", "template"]).groupBy("leaf", "key").agg(F.min("first").alias("first"))
    gone_at, gone_id = (max(docs.columns, key=len) + end for end in ("_at", "_id"))
    gone = (
        lines.join(dropped, ["leaf", "key"])
        .where("id != first")
        .groupBy("id")
        .agg(F.collect_set("at").alias(gone_at))
        .withColumnRenamed("id", gone_id)
    )
    text = F.split(F.col(text_col), "\n")
    kept = F.array_join(F.filter(text, lambda line, at: ~F.array_contains(gone_at, at)), "\n")
    return (
        docs.join(gone, F.col(id_col).cast("long") == F.col(gone_id), "left")
        .withColumn("n_lines", F.when(F.col(text_col).isNull(), 0).otherwise(F.size(text)).cast("long"))
        .withColumn("n_dropped", F.when(F.col(gone_at).isNull(), 0).otherwise(F.size(gone_at)).cast("long"))
        .withColumn(text_col, F.when(F.col(gone_at).isNull(), F.col(text_col)).otherwise(kept))
        .drop(gone_id, gone_at)
    )


def _lines(texts: DataFrame, min_words: int, depth: int) -> DataFrame:
    """Rows ``(id, copy, at, leaf, key, line)``: each line with hashes of its text, leaf and masked words, and these words."""
    schema = pa.schema([(c, pa.int64()) for c in ("id", "copy", "at", "leaf", "key")] + [("line", pa.string())])

    def read(batches: Iterator[pa.RecordBatch]):
        def rows():
            for key, text in rows_of(batches):
                copy = _signed(text)
                for at, line in enumerate(text.split("\n")):
                    words, figures = line.split(), []
                    if _DIGIT.search(line):
                        words = [FIELD if _DATE.search(word) else word for word in words]
                        figures = [word for word in words if _DIGIT.search(word)]
                    if len(words) >= min_words:
                        masked = " ".join(words)
                        yield key, copy, at, _signed(" ".join([str(len(words)), *words[:depth], *figures])), _signed(masked), masked

        yield from batches_of(rows(), schema, 10_000)

    path = work_dir(texts.sparkSession, "lines")
    known = texts.where("id is not null and text is not null")
    known.mapInArrow(read, "id long, copy long, at long, leaf long, key long, line string").write.parquet(path)
    return texts.sparkSession.read.parquet(path)


def _signed(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text) - (1 << 63)


def bands(words: list[str], similarity: float, depth: int) -> list[int]:
    """Hashes of the runs that the words after the first ``depth`` are cut into.

    There is one run more than words that may differ, so two lines of a leaf that agree in ``similarity`` of
    their words share a run.
    """
    runs = int(len(words) * (1 - similarity) + 1e-9) + 1 if len(words) >= _SHORT else 1
    rest = words[depth:]
    cuts = [len(rest) * k // runs for k in range(runs + 1)]
    return [_signed(f"{k} {' '.join(rest[a:b])}") for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]


def _spread(similarity: float, depth: int, large: int):
    """A function that gives lines of a leaf of over ``large`` lines a row for each of their bands, and others one row."""
    schema = pa.schema([("leaf", pa.int64()), ("part", pa.int64()), ("line", pa.string()), ("key", pa.int64())])

    def spread(batches: Iterator[pa.RecordBatch]):
        def rows():
            for leaf, key, line, size in rows_of(batches):
                for part in bands(line.split(" "), similarity, depth) if size > large else [None]:
                    yield leaf, part, line, key

        yield from batches_of(rows(), schema)

    return spread


def _grown(similarity: float, depth: int):
    """A function that finds the templates of each line; rows come sorted by leaf, part and line."""
    schema = pa.schema([(c, pa.int64()) for c in ("leaf", "key", "template")])

    def grow(batches: Iterator[pa.RecordBatch]):
        def rows():
            last, templates = None, Leaf(similarity, depth)
            for leaf, part, line, key in rows_of(batches):
                if (leaf, part) != last:
                    last, templates = (leaf, part), Leaf(similarity, depth)
                for template in templates.join(key, line, part):
                    yield leaf, key, template

        yield from batches_of(rows(), schema, 10_000)

    return grow


class Band:
    """The templates of one band, in the order in which they were started."""

    #: Bands with more templates than this also keep their places by position and word.
    SCANNED = 32

    def __init__(self):
        self.templates: list[tuple[int, list[str]]] = []
        self.places: dict[tuple[int, str], list[int]] = {}

    def add(self, name: int, words: list[str]) -> None:
        self.templates.append((name, words))
        count = len(self.templates)
        if count > self.SCANNED:
            for at in range(0 if count == self.SCANNED + 1 else count - 1, count):
                for place in enumerate(self.templates[at][1]):
                    self.places.setdefault(place, []).append(at)

    def near(self, words: list[str], spare: int) -> list[tuple[int, list[str]]]:
        """All templates that may agree with ``words`` but for ``spare`` of them: those have one of its ``spare + 1`` rarest."""
        if not self.places:
            return self.templates
        rarest = sorted((self.places.get(place, []) for place in enumerate(words)), key=len)[: spare + 1]
        return [self.templates[at] for at in sorted(set().union(*rarest))]


class Leaf:
    """The templates of one leaf, by the bands of their first lines.

    In each of its bands, a line joins the first template it agrees with or
    starts one. Bands do not depend on each other, so a leaf
    gives the same templates whole and with its bands in different tasks.
    """

    def __init__(self, similarity: float, depth: int):
        self.similarity, self.depth = similarity, depth
        self.bands: dict[int, Band] = {}

    def join(self, key: int, line: str, band: int | None = None) -> set[int]:
        """Keys of the first lines of the templates that ``line`` belongs to, in ``band`` or in all."""
        words = line.split(" ")
        least = ceil(self.similarity * len(words) - 1e-9) if len(words) >= _SHORT else len(words)
        agrees: dict[int, bool] = {}
        found = set()
        for part in bands(words, self.similarity, self.depth) if band is None else [band]:
            templates = self.bands.setdefault(part, Band())
            for name, known in templates.near(words, len(words) - least):
                if name not in agrees:
                    agrees[name] = sum(map(eq, words, known)) >= least
                if agrees[name]:
                    found.add(name)
                    break
            else:
                templates.add(key, words)
                found.add(key)
        return found
