"""Text quality: a linear-chain conditional random field over the lines of a document."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clearwell.llm.text import batches_of, rows_of
from clearwell.sources.tables import table

_UPPER = bytes(range(65, 91))
_DIGITS = bytes(range(48, 58))
_STOPS = b".,;:?'\"()-"
_SIGNS = bytes(c for c in range(33, 127) if not chr(c).isalnum() and c not in _STOPS)


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its quality score, learned from the labelled ones that are not held out."""
    docs, labels = table(spark, base, "documents"), table(spark, base, "labels")
    model = fit_quality(docs, training_labels(labels))
    scored = docs.select("doc_id", "text").withColumn("held_out", held_out("doc_id"))
    return with_quality(scored, model).drop("text").withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def held_out(id_col: str) -> Column:
    """Whether a document belongs to the quarter that is kept for testing."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def training_labels(labels: DataFrame) -> DataFrame:
    """The labels of documents that are not held out."""
    return labels.where(~held_out("doc_id"))


def fit_quality(docs: DataFrame, labels: DataFrame, max_docs: int = 6_000) -> LineField:
    """A field trained on at most ``max_docs`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; other values are ignored). Each line
    of a document takes its label. Without a usable label every score is one half.
    """
    chosen = (
        labels.where("quality in (0, 1) and doc_id is not null")
        .select(F.col("doc_id").alias("__id"), "quality")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_docs)
    )
    # At most max_docs pairs of numbers, so they can go to every task.
    labelled = docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("__id")).select("text", F.col("quality").cast("int"))

    def measure(batches: Iterator[pa.RecordBatch]):
        schema = pa.schema([("lines", pa.binary()), ("quality", pa.int32())])
        yield from batches_of(((line_features(t)[0].astype(np.float32).tobytes(), q) for t, q in rows_of(batches)), schema)

    rows = labelled.mapInArrow(measure, "lines binary, quality int").collect()
    width = line_features("")[0].shape[1]
    field = LineField(width)
    if rows:
        field.fit([np.frombuffer(r["lines"], np.float32).reshape(-1, width) for r in rows], [r["quality"] for r in rows])
    return field


def with_quality(docs: DataFrame, field: LineField, text_col: str = "text") -> DataFrame:
    """``docs`` with a ``score`` between 0 and 1: the length-weighted chance that a line is good.

    A null or empty text counts as one empty line. All rows and columns stay; an
    existing column ``score`` is replaced.
    """
    docs = docs.drop("score")
    at = docs.columns.index(text_col)
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def score(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            scores = []
            for start in range(0, batch.num_rows, 500):
                texts = batch.column(at).slice(start, 500).to_pylist()
                lines = [line_features(t) for t in texts]
                good = shared.value.marginals([x for x, _ in lines])
                scores += [float(np.average(p, weights=w)) for p, (_, w) in zip(good, lines)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, "score"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(score, f"{fields}, score double")


def line_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """A row of features for each line that has words, and the lines' lengths as weights.

    A line's own features are followed by those of the lines before and after it.
    """
    rows, weights = [], []
    for line in (text or "").encode().split(b"\n"):
        words = line.split()
        if not words:
            continue
        n, size = len(words), len(line)
        count = lambda chars: (size - len(line.translate(None, chars))) / size
        distinct = len(set(words))
        rows.append(
            (
                np.log1p(n) / 5, size / n / 10, count(_UPPER), count(_DIGITS), count(_STOPS), count(_SIGNS) * 4,
                distinct / n, n / distinct / 10 if distinct < n / 2 else 0.0, float(line[-1] in b".!?"),
            )
        )
        weights.append(size)
    if not rows:
        rows, weights = [(0.0,) * 9], [1]
    own = np.clip(np.array(rows), 0, 5)
    edge = np.zeros((1, own.shape[1]))
    return np.hstack([own, np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge]), np.ones((len(own), 1))]), np.array(weights)


class LineField:
    """A linear-chain conditional random field with two labels, 0 bad and 1 good."""

    def __init__(self, width: int):
        self.weights = np.zeros(width)
        self.moves = np.zeros((2, 2))

    def marginals(self, docs: list[np.ndarray]) -> list[np.ndarray]:
        """The chance that each line is good, by the forward-backward algorithm."""
        return [p[:, 1] for p in self._chances(docs)[0]]

    def _chances(self, docs: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
        """Label chances of each line, and the expected number of moves between labels.

        Runs over all documents at once, longest first, so that those still
        running at any line are the first rows.
        """
        order = sorted(range(len(docs)), key=lambda k: -len(docs[k]))
        sizes = np.array([len(docs[k]) for k in order])
        longest = sizes[0] if len(sizes) else 0
        active = [int(np.searchsorted(-sizes, -t, side="left")) for t in range(longest)]
        starts = np.cumsum(sizes) - sizes
        pull = np.concatenate([docs[k] for k in order]) @ self.weights if docs else np.zeros(0)
        local = np.stack([np.exp(-np.logaddexp(0, pull)), np.exp(-np.logaddexp(0, -pull))], axis=1) + 1e-12
        step = np.exp(self.moves)
        forward, backward = np.empty_like(local), np.ones_like(local)
        for t, n in enumerate(active):
            at = starts[:n] + t
            state = local[at] * (forward[at - 1] @ step if t else 1)
            forward[at] = state / state.sum(axis=1, keepdims=True)
        moved = np.zeros((2, 2))
        for t in range(longest - 1, 0, -1):
            at = starts[: active[t]] + t
            ahead = local[at] * backward[at]
            both = forward[at - 1][:, :, None] * step * ahead[:, None, :]
            moved += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            state = ahead @ step.T
            backward[at - 1] = state / state.sum(axis=1, keepdims=True)
        chances = forward * backward
        chances /= chances.sum(axis=1, keepdims=True)
        out = [chances] * len(docs)
        for k, start, size in zip(order, starts, sizes):
            out[k] = chances[start : start + size]
        return out, moved

    def fit(self, docs: list[np.ndarray], labels: list[int], rounds: int = 200, rate: float = 0.1, ridge: float = 1e-3) -> None:
        """Maximise the likelihood of the labels, each held by all lines of its document, by gradient steps."""
        lines = np.concatenate(docs)
        sizes = np.array([len(d) for d in docs])
        truth = np.repeat(labels, sizes)
        stays = np.diag([float(sum(s - 1 for s, y in zip(sizes, labels) if y == k)) for k in (0, 1)])
        size = len(self.weights)
        value, mean, spread = np.zeros(size + 4), np.zeros(size + 4), np.zeros(size + 4)
        for k in range(1, rounds + 1):
            chances, moved = self._chances(docs)
            slope = np.concatenate([lines.T @ (truth - np.concatenate(chances)[:, 1]), (stays - moved).ravel()]) / len(docs)
            slope -= ridge * value
            mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
            value = value + rate * (mean / (1 - 0.9**k)) / (np.sqrt(spread / (1 - 0.99**k)) + 1e-8)
            self.weights, self.moves = value[:size], value[size:].reshape(2, 2)
