"""Near-duplicate embeddings: exact cosine links, found tile by tile in principal-component order."""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearwell.llm.components import connected_components
from clearwell.session import cut_lineage
from clearwell.sources.tables import table

#: Slack of the bounds against rounding; the last comparison has none.
_SLACK = 1e-9


def embedding_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Vectors of ``embeddings`` with their near-duplicate group, linked at a cosine of 0.95 or more."""
    return near_vectors(table(spark, base, "embeddings"), "vec_id", "embedding")


def near_vectors(
    vectors: DataFrame,
    id_col: str,
    vector_col: str,
    threshold: float = 0.95,
    basis_rows: int = 10_000,
    tile_rows: int = 2_000,
    grid_dims: int = 3,
) -> DataFrame:
    """One row for each vector: ``id_col``, ``n_links``, ``component_id`` and ``kept``.

    Two vectors link when their cosine, in double precision, is at least
    ``threshold`` (over 0). Null, zero and non-finite vectors link with nothing, nor do
    vectors of different lengths or rows without an id; such rows are kept. Repeated rows count as vectors of
    their own. Every other column is ignored, and an empty table gives an empty result.

    Equal vectors are one row with a count from the start, so the size of a
    group of copies does not matter. The rest is rotated onto principal
    components, fitted on at most ``basis_rows`` vectors: the basis decides
    only how early a comparison can stop. Linked unit vectors lie within
    ``sqrt(2 - 2 * threshold)`` of each other, so a grid of that width over the
    first ``grid_dims`` components leaves only neighbouring cells to compare,
    in tiles of about ``tile_rows`` vectors. A tile pair reports link counts
    and a spanning forest, never its pairs.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    norm = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    usable = F.col("id").isNotNull() & F.coalesce((norm > 0) & (norm < float("inf")) & ~F.isnan(norm), F.lit(False))
    distinct = cut_lineage(
        rows.where(usable).groupBy("vector").agg(F.min("id").alias("rep"), F.count("*").alias("copies"))
    )
    tiles = _tiles(distinct, threshold, basis_rows, tile_rows, grid_dims)
    found = cut_lineage(_compare(tiles, threshold))
    groups = connected_components(found.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    classes = (
        distinct.join(links, "rep", "left")
        .join(groups.withColumnRenamed("id", "rep"), "rep", "left")
        .select(
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "rep").alias("component_id"),
        )
    )
    known = rows.where(usable).join(classes, "vector").select("id", "n_links", "component_id")
    alone = rows.where(~usable).select("id", F.lit(0).cast("long"), F.col("id"))
    return known.union(alone).select(
        F.col("id").alias(id_col), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def _basis(distinct: DataFrame, rows: int) -> np.ndarray:
    """Principal axes of a bounded sample of unit vectors, most varying first."""
    sample = [r[0] for r in distinct.select("vector").limit(rows).collect()]
    size = max((len(v) for v in sample), default=1)
    unit = np.array([v for v in sample if len(v) == size] or [[1.0]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    return np.linalg.eigh(unit.T @ unit)[1][:, ::-1]


def _rotated(unit: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Vectors along the axes; those of another length stay as they are, which keeps every product."""
    return unit @ basis if unit.shape[1] == len(basis) else unit


def _tiles(distinct: DataFrame, threshold: float, basis_rows: int, tile_rows: int, grid_dims: int) -> DataFrame:
    """Each vector once for every pair of tiles it takes part in."""
    basis = _basis(distinct, basis_rows)
    width = float(np.sqrt(2 - 2 * threshold)) + 1e-6

    def place(batches):
        for batch in batches:
            for _, part in batch.groupby(batch["vector"].map(len)):
                lead = _rotated(_unit(part["vector"]), basis)[:, :grid_dims]
                lead = np.pad(lead, ((0, 0), (0, grid_dims - lead.shape[1])))
                yield part.assign(cell=list(np.floor(lead / width).astype(np.int32)))

    placed = distinct.mapInPandas(place, "vector array<double>, rep long, copies long, cell array<int>")
    placed = cut_lineage(placed.withColumn("dims", F.size("vector")))
    cells = placed.groupBy("dims", "cell").agg(F.ceil(F.count("*") / tile_rows).alias("parts"))
    cells = cut_lineage(cells)
    # Half of the neighbours, so that each pair of cells meets once.
    steps = [s for s in itertools.product((-1, 0, 1), repeat=grid_dims) if s >= (0,) * grid_dims]
    step = F.explode(F.array(*(F.array(*(F.lit(x) for x in s)) for s in steps))).alias("step")
    near = (
        cells.select("dims", "cell", "parts", step)
        .withColumn("other", F.zip_with("cell", "step", lambda x, y: x + y))
        .join(cells.select("dims", F.col("cell").alias("other"), F.col("parts").alias("other_parts")), ["dims", "other"])
        .withColumn("i", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("j", F.explode(F.sequence(F.lit(0), F.col("other_parts") - 1)))
        .where("cell != other or i <= j")
        .withColumn("task", F.xxhash64("dims", "cell", "other", "i", "j"))
        .withColumn("same", F.expr("cell = other and i = j"))
    )
    near = cut_lineage(near)
    left = near.select("dims", "cell", F.col("i").alias("part"), "task", "same", F.lit(True).alias("left"))
    right = near.where("not same").select("dims", F.col("other").alias("cell"), F.col("j").alias("part"), "task", "same", F.lit(False).alias("left"))
    return (
        placed.join(cells, ["dims", "cell"])
        .withColumn("part", F.pmod(F.xxhash64("rep"), F.col("parts")))
        .join(left.union(right), ["dims", "cell", "part"])
        .select("task", "same", "left", "rep", "copies", "vector")
    )


def _unit(column: pd.Series) -> np.ndarray:
    values = np.array(column.tolist(), dtype=np.float64)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _compare(tiles: DataFrame, threshold: float) -> DataFrame:
    """Link counts and a spanning forest of every tile pair: ``rep, links, root``."""

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        same = bool(part["same"].iloc[0])
        left = part["left"].to_numpy()
        unit, copies, reps = _unit(part["vector"]), part["copies"].to_numpy(), part["rep"].to_numpy()
        a = np.flatnonzero(left)
        b = a if same else np.flatnonzero(~left)
        links, root = np.zeros(len(part), np.int64), np.arange(len(part))
        for x, y in linked_pairs(unit, a, b, threshold):
            if same:
                x, y = x[x != y], y[x != y]
            else:
                np.add.at(links, y, copies[x])
            np.add.at(links, x, copies[y])
            root = merged(root, x, y)
        hit = links > 0
        return pd.DataFrame({"rep": reps[hit], "links": links[hit], "root": reps[root[hit]]})

    return tiles.groupBy("task").applyInPandas(compare, "rep long, links long, root long")


def linked_pairs(unit: np.ndarray, a: np.ndarray, b: np.ndarray, threshold: float, rows: int = 512):
    """Pairs of unit vectors with a cosine of at least ``threshold``, by rows ``a`` and ``b`` of ``unit``.

    Sums products over the leading axes of the tile first; what the other axes
    can add is at most the product of the two suffix norms. Pairs that cannot
    reach the threshold stop there.
    """
    if not len(a) or not len(b):
        return
    axes = np.linalg.eigh(unit.T @ unit)[1][:, ::-1]
    turned = unit @ axes
    ends = sorted({min(16, unit.shape[1]), min(32, unit.shape[1]), unit.shape[1]})
    rest = [np.sqrt(np.maximum(0, 1 - (turned[:, :e] ** 2).sum(axis=1))) for e in ends]
    for start in range(0, len(a), rows):
        p = a[start : start + rows]
        total = turned[p, : ends[0]] @ turned[b, : ends[0]].T
        x, y = np.nonzero(total + np.outer(rest[0][p], rest[0][b]) >= threshold - _SLACK)
        total = total[x, y]
        x, y = p[x], b[y]
        for k in range(1, len(ends)):
            if not len(x):
                break
            for s in range(0, len(x), 100_000):
                u, v = x[s : s + 100_000], y[s : s + 100_000]
                total[s : s + 100_000] += np.einsum("ij,ij->i", turned[u, ends[k - 1] : ends[k]], turned[v, ends[k - 1] : ends[k]])
            alive = total + rest[k][x] * rest[k][y] >= threshold - _SLACK
            x, y, total = x[alive], y[alive], total[alive]
        exact = np.concatenate([np.einsum("ij,ij->i", unit[x[s : s + 100_000]], unit[y[s : s + 100_000]]) for s in range(0, len(x), 100_000)] or [np.zeros(0)])
        yield x[exact >= threshold], y[exact >= threshold]


def merged(root: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Component roots after linking ``x[i]`` with ``y[i]``."""
    x, y = root[x], root[y]
    up = np.arange(len(root))
    while len(x):
        low = np.minimum(x, y)
        np.minimum.at(up, x, low)
        np.minimum.at(up, y, low)
        while not np.array_equal(up, up[up]):
            up = up[up]
        x, y = up[x], up[y]
        x, y = x[x != y], y[x != y]
    return up[root]
