"""Learned models: the per-account candidate classifier.

Each account gets its own candidate classifier. Most accounts have few rows, so
the models of many are fitted together in one task, and all of them in one
Spark job; an account too large for that is fitted by a distributed MLlib job.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import VarianceThresholdSelector, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from clearwell.operators import trees
from clearwell.operators.features import CAND, FEATURES
from clearwell.session import cut_lineage, work_dir
from clearwell.sources.tables import write_partitioned

MAX_DEPTH = 30  # the deepest tree MLlib accepts


@dataclass(frozen=True)
class ModelSpec:
    """A classifier family and its parameters.

    ``forest``: trees, depth, min_leaf, features ('auto', 'sqrt', 'log2',
    'all' or a fraction), subsample. ``boosted``: rounds, step, depth,
    subsample, features. ``weighted`` trains with per-class weights.
    """

    family: str = "forest"
    params: dict = field(default_factory=dict)
    weighted: bool = False

    def __post_init__(self):
        if int(self.params.get("depth", 5)) > MAX_DEPTH:
            raise ValueError(f"trees can be at most {MAX_DEPTH} levels deep")

    def parameters(self) -> dict:
        """The settings with their defaults, as :func:`clearwell.operators.trees.fit` takes them."""
        p = self.params
        return {"size": int(p.get("trees", 50) if self.family == "forest" else p.get("rounds", 20)), "depth": int(p.get("depth", 5)),
                "min_leaf": int(p.get("min_leaf", 1)), "features": str(p.get("features", "auto")), "subsample": float(p.get("subsample", 1.0)), "step": float(p.get("step", 0.1))}

    def estimator(self, features_col: str = "features", label_col: str = "output", seed: int = 42):
        p = self.params
        common = dict(featuresCol=features_col, labelCol=label_col, seed=seed,
                      maxDepth=int(p.get("depth", 5)),
                      featureSubsetStrategy=str(p.get("features", "auto")),
                      subsamplingRate=float(p.get("subsample", 1.0)),
                      minInstancesPerNode=int(p.get("min_leaf", 1)))
        if self.weighted:
            common["weightCol"] = "weight"
        if self.family == "forest":
            return RandomForestClassifier(numTrees=int(p.get("trees", 50)), **common)
        if self.family == "boosted":
            return GBTClassifier(maxIter=int(p.get("rounds", 20)), stepSize=float(p.get("step", 0.1)), **common)
        raise ValueError(f"unknown model family {self.family!r}")


def pipeline(spec: ModelSpec, inputs: list[str] = FEATURES, label_col: str = "output", select: bool = False, seed: int = 42) -> Pipeline:
    """Features assembled as doubles, optional removal of constant features, then the classifier."""
    stages = [VectorAssembler(inputCols=inputs, outputCol="raw_features" if select else "features", handleInvalid="keep")]
    if select:
        stages.append(VarianceThresholdSelector(featuresCol="raw_features", outputCol="features", varianceThreshold=0.0))
    stages.append(spec.estimator(label_col=label_col, seed=seed))
    return Pipeline(stages=stages)


def prepare(df: DataFrame, inputs: list[str] = FEATURES, label_col: str = "output") -> DataFrame:
    """Model inputs and label as doubles."""
    return df.withColumns({c: F.col(c).cast("double") for c in inputs}).withColumn(label_col, F.col(label_col).cast("double"))


def in_stable_order(df: DataFrame, keys: list[str] = CAND, partitions: int | None = None) -> DataFrame:
    """The same rows in the same partitions and order on every run, so that seeded sampling in a fit repeats."""
    partitions = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(partitions, *keys).sortWithinPartitions(*keys)


def with_weights(train: DataFrame, label_col: str = "output") -> DataFrame:
    """Adds balanced per-class weights, n / (2 x class rows), per account.

    The weights come from a grouped count (one row per account and class)
    joined back, so no account is gathered into one task.
    """
    counts = train.groupBy("account_id", label_col).agg(F.count(F.lit(1)).alias("_rows"))
    totals = counts.groupBy("account_id").agg(F.sum("_rows").alias("_n"))
    weights = counts.join(totals, "account_id").select(
        "account_id", label_col, (F.col("_n") / (F.lit(2.0) * F.col("_rows"))).cast("double").alias("weight"))
    return train.join(weights, ["account_id", label_col])


def accounts_of(df: DataFrame) -> list[int]:
    """The distinct accounts of ``df`` (a small dimension)."""
    return sorted(r[0] for r in df.select("account_id").distinct().collect())


def stored_by_account(df: DataFrame, keys: list[str] = CAND) -> DataFrame:
    """The rows of ``df`` from a table with a folder for each account, in the same order on every run.

    A fit of one account then reads that account's files alone. Ranges of keys are written
    together, so a large account is written by several tasks and a small one to one file.
    """
    path = work_dir(df.sparkSession, "rows-by-account")
    write_partitioned(df.repartitionByRange(*keys).sortWithinPartitions(*keys), path, ["account_id"])
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def account_rows(data: DataFrame) -> dict[int, DataFrame]:
    """The rows of each account, in as many partitions as their number needs: a small account's fit then runs few tasks."""
    counts = data.groupBy("account_id").count().collect()
    return {a: data.filter(F.col("account_id") == a).coalesce(1 + n // 100_000) for a, n in sorted(map(tuple, counts))}


@dataclass(frozen=True)
class Ensemble:
    """The fitted model of one account: its rows in a table of :data:`TREES`."""

    account_id: int
    trees: DataFrame


#: Fitted models, a row for each tree: what its splits could draw from, its weight, and its nodes. A node has its children (-1 for none), the
#: place of the tested feature among the model's inputs, its threshold, and ``value``: the share of class 1 in a forest, the prediction in a boosted ensemble.
NODES = "array<struct<left:int,right:int,feature:int,threshold:double,value:double>>"
TREES = f"account_id bigint, fold int, fit int, tree int, boosted boolean, weight double, features array<string>, nodes {NODES}"
MODEL = ["account_id", "fold"]
LARGE = 100_000  # rows of an account from which its model is fitted by a distributed job of its own


def _grown(specs: list[ModelSpec], inputs: list[str], label_col: str, select: bool, seed: int):
    """The function that fits all small accounts of one task."""

    def grow(key: tuple, rows: pa.Table) -> pa.Table:
        spec, own = specs[key[0].as_py()], [c for c in rows.column_names if c not in ("fit", "batch")]
        rows = rows.sort_by([(c, "ascending") for c in dict.fromkeys([*MODEL, *CAND, *own]) if c in own])
        columns = {c: rows[c].to_numpy().astype(float) for c in (*inputs, label_col, "weight")}
        account, fold = (rows[c].to_numpy() for c in MODEL)
        starts = np.flatnonzero(np.concatenate([[True], (account[1:] != account[:-1]) | (fold[1:] != fold[:-1]), [True]]))
        weight, p = columns["weight"] if spec.weighted else np.ones(len(account)), spec.parameters()
        parts = []
        for table, tree, share, usable, nodes in trees.fit(
                np.column_stack([columns[c] for c in inputs]), columns[label_col], weight, starts, spec.family == "boosted", select=select, seed=seed, **p):
            names = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], usable.sum(1).cumsum()]), pa.int32()), pa.array(np.array(inputs, object)[np.nonzero(usable)[1]], pa.string()))
            first, n = starts[table], len(table)
            parts.append(pa.table({
                "account_id": pa.array(account[first], pa.int64()), "fold": pa.array(fold[first], pa.int32()), "fit": pa.array(np.full(n, key[0].as_py()), pa.int32()),
                "tree": pa.array(tree, pa.int32()), "boosted": pa.array(np.full(n, spec.family == "boosted")), "weight": pa.array(share), "features": names, "nodes": nodes}))
        return pa.concat_tables(parts)

    return grow


def fit_trees(rows: DataFrame, specs: list[ModelSpec], inputs: list[str] = FEATURES, label_col: str = "output",
              select: bool = False, seed: int = 42, threads: int = 8) -> DataFrame:
    """The :data:`TREES` of a model for each account, ``fold`` and ``fit`` (the place of its settings in ``specs``) of ``rows``.

    Small accounts are fitted many to a task. An account of more than :data:`LARGE` rows is never
    gathered in one: MLlib fits its models across the cluster.
    """
    spark, key = rows.sparkSession, [*MODEL, "fit"]
    rows = cut_lineage(rows.select(*key, *(c for c in CAND[1:] if c in rows.columns), *inputs, label_col, "weight"))
    sizes = rows.groupBy(*key).count()
    large = sizes.where(F.col("count") > LARGE).collect()
    small = rows.join(F.broadcast(spark.createDataFrame([r[:3] for r in large], "account_id bigint, fold int, fit int")), key, "left_anti") if large else rows
    batches = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1 + rows.count() // 10_000)
    small = small.withColumn("batch", F.pmod(F.xxhash64(*MODEL), F.lit(batches))).repartition(batches, "fit", "batch")
    fitted = small.groupBy("fit", "batch").applyInArrow(_grown(specs, inputs, label_col, select, seed), TREES)

    def fit(r):
        own = rows.filter((F.col("account_id") == r["account_id"]) & (F.col("fold") == r["fold"]) & (F.col("fit") == r["fit"]))
        model, path = pipeline(specs[r["fit"]], inputs, label_col, select, seed).fit(own), work_dir(spark, "large-model")
        return mllib_trees(model, path, inputs).withColumns({c: F.lit(r[c]) for c in key})

    with ThreadPoolExecutor(max(1, threads)) as pool:
        parts = [part.select(*fitted.columns) for part in pool.map(fit, large)]
    return cut_lineage(reduce(DataFrame.union, parts, fitted))


def mllib_trees(model: PipelineModel, path: str, inputs: list[str] = FEATURES) -> DataFrame:
    """The trees of a pipeline fitted by MLlib, which is saved to ``path``, as rows of :data:`TREES` without their key."""
    model.write().save(path)
    kept = [s.selectedFeatures for s in model.stages if hasattr(s, "selectedFeatures")]
    kept = list(kept[0]) if kept else list(range(len(inputs)))
    boosted = isinstance(model.stages[-1], GBTClassificationModel)
    read = lambda part: SparkSession.active().read.parquet(f"{path}/stages/*Classifier_*/{part}")
    n, stats = F.col("nodeData"), F.col("nodeData.impurityStats")
    share = F.coalesce(F.try_divide(F.get(stats, 1), F.aggregate(stats, F.lit(0.0), lambda a, b: a + b)), F.lit(0.0))
    feature = F.coalesce(F.get(F.array(*map(F.lit, kept)), F.when(n["leftChild"] >= 0, n["split"]["featureIndex"])), F.lit(-1))
    nodes = read("data").select(F.col("treeID").alias("tree"), n["id"].alias("id"), F.struct(
        n["leftChild"].alias("left"), n["rightChild"].alias("right"), feature.alias("feature"),
        F.coalesce(F.get(n["split"]["leftCategoriesOrThreshold"], 0), F.lit(0.0)).alias("threshold"), (n["prediction"] if boosted else share).alias("value")).alias("node"))
    lists = nodes.groupBy("tree").agg(F.transform(F.array_sort(F.collect_list(F.struct("id", "node"))), lambda x: x["node"]).cast(NODES).alias("nodes"))
    weights = read("treesMetadata").select(F.col("_1").alias("tree"), F.col("_3").alias("weight"))
    return lists.join(weights, "tree").withColumns({"boosted": F.lit(boosted), "features": F.array(*(F.lit(inputs[i]) for i in kept))})


def tree_scores(df: DataFrame, fitted: DataFrame, uses: dict[int, list[tuple[int, int]]], inputs: list[str] = FEATURES,
                account: str = "account_id", fold: str | None = None) -> DataFrame:
    """The rows of ``df`` with a model in ``fitted``, once for each ``fit``, with its probabilities of class 1 in ``p``.

    ``p`` has one for each of the fit's ``uses``: how many of its trees count, and how many of their levels. The rows of a
    large account are scored in several parts.
    """
    key = ["_account", "_fold", "_part"]
    x = F.array(*(F.coalesce(F.col(c).cast("double"), F.lit(float("nan"))) for c in inputs))
    rows = df.select("*", F.col(account).alias("_account"), (F.col(fold) if fold else F.lit(0)).alias("_fold"), x.alias("_x"))
    parts = cut_lineage(rows.groupBy("_account", "_fold").agg((1 + F.floor(F.count("*") / 50_000)).cast("int").alias("_parts")))
    rows = rows.join(parts, key[:2]).withColumn("_part", F.pmod(F.xxhash64(*df.columns), "_parts").cast("int")).drop("_parts")
    copies = fitted.withColumnsRenamed({"account_id": "_account", "fold": "_fold"}).join(parts, key[:2]).withColumn(
        "_part", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))).drop("_parts", "features")

    def score(own: pa.Table, models: pa.Table) -> pa.Table:
        x = own["_x"].combine_chunks().flatten().to_numpy().reshape(-1, len(inputs)) if len(own) else np.empty((0, len(inputs)))
        own, parts = own.drop_columns([*key, "_x"]), []
        for fit, wanted in uses.items():
            model = models.filter(pc.equal(models["fit"], fit)).sort_by("tree").combine_chunks()
            rows = own if len(model) else own.slice(0, 0)
            p = trees.probabilities(x, model["nodes"].combine_chunks(), model["weight"].to_numpy(), model["boosted"][0].as_py(), wanted) if len(rows) else np.empty((0, len(wanted)))
            offsets = pa.array(np.arange(len(rows) + 1) * len(wanted), pa.int32())
            parts.append(rows.append_column("fit", pa.array(np.full(len(rows), fit), pa.int32())).append_column("p", pa.ListArray.from_arrays(offsets, pa.array(p.ravel()))))
        return pa.concat_tables(parts)

    schema = StructType([*df.schema.fields, StructField("fit", IntegerType()), StructField("p", ArrayType(DoubleType()))])
    return rows.groupBy(*key).cogroup(copies.groupBy(*key)).applyInArrow(score, schema)


def fit_per_account(train: DataFrame, spec: ModelSpec | dict[int, ModelSpec], inputs: list[str] = FEATURES, select: bool = False,
                    seed: int = 42, threads: int = 8) -> dict[int, Ensemble]:
    """One fitted model per account, all with the settings ``spec`` or each with its own."""
    specs = list({repr(s): s for s in (spec.values() if isinstance(spec, dict) else [spec])}.values())
    data = prepare(train, inputs)
    data = with_weights(data) if any(s.weighted for s in specs) else data.withColumn("weight", F.lit(1.0))
    if isinstance(spec, dict):
        places = {repr(s): i for i, s in enumerate(specs)}
        chosen = train.sparkSession.createDataFrame([(a, places[repr(s)]) for a, s in spec.items()], "account_id bigint, fit int")
        data = data.join(F.broadcast(chosen), "account_id")
    else:
        data = data.withColumn("fit", F.lit(0))
    fitted = fit_trees(data.withColumn("fold", F.lit(0)), specs, inputs, select=select, seed=seed, threads=threads).withColumn("fit", F.lit(0))
    return {a: Ensemble(a, fitted) for a in accounts_of(fitted)}


def fit_pooled(train: DataFrame, spec: ModelSpec, inputs: list[str] = FEATURES, seed: int = 42) -> Ensemble | None:
    """One model over the rows of all accounts, for those without a model of their own; None without rows."""
    data = prepare(train, inputs)
    if spec.weighted:
        data = with_weights(data)
    if data.isEmpty():
        return None
    fitted = mllib_trees(pipeline(spec, inputs, seed=seed).fit(data), work_dir(train.sparkSession, "pooled-model"), inputs)
    return Ensemble(-1, fitted.withColumns({"account_id": F.lit(-1).cast("long"), "fold": F.lit(0), "fit": F.lit(0)}))


def all_trees(models: dict[int, Ensemble]) -> DataFrame:
    """The trees of ``models`` in one table."""
    tables: dict[int, tuple[DataFrame, list]] = {}
    for a, m in models.items():
        tables.setdefault(id(m.trees), (m.trees, []))[1].append((m.account_id, a))
    columns = [name.split()[0] for name in TREES.split(", ")]
    return reduce(DataFrame.union, (
        t.withColumnRenamed("account_id", "_of").join(F.broadcast(t.sparkSession.createDataFrame(own, "_of bigint, account_id bigint")), "_of").select(*columns)
        for t, own in tables.values()))


def _scored(df: DataFrame, fitted: DataFrame, inputs: list[str]) -> DataFrame:
    """Rows scored by their account's model, or by that of account -1."""
    known = fitted.select("account_id").distinct().withColumn("_own", F.lit(True))
    rows = df.join(F.broadcast(known), "account_id", "left").select(*df.columns, F.when(F.col("_own"), F.col("account_id")).otherwise(F.lit(-1)).alias("_model"))
    p1 = F.get("p", 0)
    return tree_scores(rows, fitted, {0: [(2**31, MAX_DEPTH)]}, inputs, "_model").select(
        *df.columns, (F.lit(1.0) - p1).alias("pred_proba_0"), p1.alias("pred_proba_1"), (p1 > 0.5).cast("int").alias("predictions"))


def score_per_account(models: dict[int, Ensemble], df: DataFrame, inputs: list[str] = FEATURES, pooled: Ensemble | None = None) -> DataFrame:
    """Rows of accounts with a model, with ``pred_proba_0``, ``pred_proba_1``
    and ``predictions`` (the more probable class).

    With ``pooled``, it scores the rows of all other accounts. A model that was
    trained on one class gives it a probability of 1.
    """
    data = prepare(df, inputs) if "output" in df.columns else df.withColumns({c: F.col(c).cast("double") for c in inputs})
    models = {**models, -1: pooled} if pooled else models
    if not models:
        return df.select(*df.columns).limit(0).withColumns({
            "pred_proba_0": F.lit(None).cast("double"), "pred_proba_1": F.lit(None).cast("double"), "predictions": F.lit(None).cast("int")})
    return _scored(data, all_trees(models), inputs)


def save_models(models: dict[int, Ensemble], path: str) -> None:
    """Writes the models to one table under ``path``, in the order of their accounts; models that are there already are an error."""
    if models:
        all_trees(models).repartitionByRange("account_id", "tree").sortWithinPartitions("account_id", "tree").write.parquet(f"{path}/trees")


def load_models(path: str, accounts: list[int]) -> dict[int, Ensemble]:
    """The saved models of ``accounts``, on any file system; accounts without one are left out."""
    if not accounts:
        return {}
    fitted = SparkSession.active().read.schema(TREES).parquet(f"{path}/trees")
    return {a: Ensemble(a, fitted) for a in accounts_of(fitted) if a in set(accounts)}


def score_saved(df: DataFrame, path: str, inputs: list[str] = FEATURES) -> DataFrame:
    """Rows of accounts with a model saved under ``path``: ``pred_proba_0``, ``pred_proba_1`` and ``predictions``.

    A model saved for account -1 scores the rows of all accounts without one.
    """
    return _scored(df, df.sparkSession.read.schema(TREES).parquet(f"{path}/trees"), inputs)


def account_metrics(scored: DataFrame, train: DataFrame) -> DataFrame:
    """Per account: training rows and test accuracy and recalls, the class being the more probable one.

    The recall of a class without test rows is null, as are all three without any test rows.
    """
    y, p = F.col("output"), F.col("predictions")
    m = scored.groupBy("account_id").agg(
        F.avg((y == p).cast("double")).alias("accuracy"),
        F.try_divide(F.count_if((y == 0) & (p == 0)), F.count_if(y == 0)).alias("recall_0"),
        F.try_divide(F.count_if((y == 1) & (p == 1)), F.count_if(y == 1)).alias("recall_1"),
    )
    n = train.groupBy("account_id").agg(F.count(F.lit(1)).alias("train_rows"))
    return n.join(m, "account_id", "left").select(
        "account_id", "train_rows", *[F.col(c).cast("double").alias(c) for c in ("accuracy", "recall_0", "recall_1")]
    )


def pick_top(scored: DataFrame, keys: list[str] = ["account_id", "payment_id"]) -> DataFrame:
    """``transformed_output`` = 1 for every candidate tied at its payment's highest ``pred_proba_1``."""
    top = F.max("pred_proba_1").over(Window.partitionBy(*keys))
    return scored.withColumn("transformed_output", (F.col("pred_proba_1") == top).cast("int"))


def fold_of(seed: int, k: int = 5):
    """Fold 1..k of a payment by a seeded hash; a payment's rows share a fold."""
    return (F.pmod(F.xxhash64(F.lit(seed), "account_id", "customer", "payment_id"), F.lit(k)) + 1).cast("int")


def cross_validate(train: DataFrame, spec: ModelSpec, k: int = 5, seed: int = 42, threads: int = 8) -> DataFrame:
    """Accuracy per account and fold of models fitted on the other folds.

    Every account has a row for each fold; one without rows of its own, or
    without any in the other folds, has no accuracy.
    """
    return cross_validate_all(train, [spec], k, seed, threads).drop("fit")


def cross_validate_all(train: DataFrame, specs: list[ModelSpec], k: int = 5, seed: int = 42, threads: int = 8) -> DataFrame:
    """:func:`cross_validate` with each of ``specs``; ``fit`` is its place. All models are fitted in one job."""
    data = prepare(train).withColumn("fold", fold_of(seed, k))
    data = cut_lineage(with_weights(data) if any(s.weighted for s in specs) else data.withColumn("weight", F.lit(1.0)))
    folds, fits = F.sequence(F.lit(1), F.lit(k)), F.explode(F.sequence(F.lit(0), F.lit(len(specs) - 1))).alias("fit")
    others = data.withColumn("fold", F.explode(F.array_remove(folds, F.col("fold"))))
    fitted = fit_trees(others.select("*", fits), specs, seed=seed, threads=threads)
    scored = tree_scores(data.select(*MODEL, "output", *FEATURES), fitted, {i: [(2**31, MAX_DEPTH)] for i in range(len(specs))}, fold="fold")
    hit = (F.col("output") == (F.get("p", 0) > 0.5).cast("double")).cast("double")
    accuracy = scored.groupBy(*MODEL, "fit").agg(F.avg(hit).alias("accuracy"))
    sizes = data.groupBy(*MODEL).agg(F.count("*").alias("fold_rows"))
    every = data.select("account_id").distinct().select("account_id", F.explode(folds).alias("fold")).select("*", fits)
    out = every.join(sizes, MODEL, "left").join(accuracy, [*MODEL, "fit"], "left")
    return out.select("account_id", "fold", F.coalesce("fold_rows", F.lit(0)).alias("fold_rows"), "accuracy", "fit").withColumn(
        "mean_pct", F.lit(100.0) * F.avg("accuracy").over(Window.partitionBy("account_id", "fit")))


def sweep_catalogue() -> list[tuple[int, ModelSpec]]:
    """The 64 configurations of a model sweep: 28 forests (trees x depth)
    and 36 boosted ensembles (rounds x step x depth).

    Many are beginnings of others, so five fits an account are enough for all of them.
    """
    out = []
    for trees in (25, 50, 100, 200):
        for depth in (3, 5, 8, 12, 16, 20, 30):
            out.append(ModelSpec("forest", {"trees": trees, "depth": depth}))
    for rounds in (5, 10, 15, 20, 25, 30, 35, 40, 50):
        for step in (0.1, 0.3):
            for depth in (3, 5):
                out.append(ModelSpec("boosted", {"rounds": rounds, "step": step, "depth": depth}))
    return list(enumerate(out, start=1))


def shared_fits(catalogue: list[tuple[int, ModelSpec]]) -> list[tuple[ModelSpec, dict[int, tuple[int, int]]]]:
    """The fits that hold all configurations: each with, by configuration, how many of its trees and levels to use.

    The first trees of a forest are a smaller forest, the upper levels of its trees are
    shallower trees, and the first rounds of a boosted ensemble are a shorter one.
    """
    groups: dict[str, list[tuple[int, ModelSpec]]] = {}
    for model_id, spec in catalogue:
        own = {"trees", "depth"} if spec.family == "forest" else {"rounds"}
        rest = sorted((k, v) for k, v in spec.params.items() if k not in own)
        groups.setdefault(repr((spec.family, spec.weighted, rest)), []).append((model_id, spec))
    fits = []
    for group in groups.values():
        first = group[0][1]
        size = "trees" if first.family == "forest" else "rounds"
        uses = {i: (int(spec.params.get(size, 50 if size == "trees" else 20)), int(spec.params.get("depth", 5))) for i, spec in group}
        largest = {size: max(n for n, _ in uses.values()), "depth": max(d for _, d in uses.values())}
        fits.append((ModelSpec(first.family, {**first.params, **largest}, first.weighted), uses))
    return fits


def sweep_scores(train: DataFrame, test: DataFrame, catalogue=None, seed: int = 42, threads: int = 8) -> DataFrame:
    """The test rows with each configuration's ``model_id``, ``family`` and ``pred_proba_1``, from models fitted on the account's train rows."""
    specs = dict(catalogue or sweep_catalogue())
    fits = shared_fits(list(specs.items()))
    rows = prepare(train.join(test.select("account_id").distinct(), "account_id", "left_semi"))
    rows = with_weights(rows) if any(spec.weighted for spec in specs.values()) else rows.withColumn("weight", F.lit(1.0))
    fitted = fit_trees(rows.select("*", F.lit(0).alias("fold"), F.explode(F.sequence(F.lit(0), F.lit(len(fits) - 1))).alias("fit")),
                       [spec for spec, _ in fits], seed=seed, threads=threads)
    scored = tree_scores(test.select(*CAND, "output", *FEATURES), fitted, {i: list(uses.values()) for i, (_, uses) in enumerate(fits)})
    names = F.array(*(F.array(*(F.struct(F.lit(m).alias("model_id"), F.lit(specs[m].family).alias("family")) for m in uses)) for _, uses in fits))
    each = scored.select(*CAND, "output", F.explode(F.arrays_zip(F.get(names, "fit").alias("m"), "p")).alias("_s"))
    return each.select(*CAND, "output", "_s.m.model_id", "_s.m.family", F.col("_s.p").alias("pred_proba_1"))


def sweep_report(scored: DataFrame, floor: float = 0.60, top: int = 10) -> DataFrame:
    """Each account's and configuration's figures on its test rows, with the ``rank`` of the best.

    Every candidate tied at its payment's highest probability is picked. ``accuracy`` compares picks with the true sets,
    the recalls compare the more probable class. ``percentage`` is the share of payments with a true candidate that had it
    picked. Of configurations with equal ``recall_diff`` and ``percentage`` the first counts; the ``top`` ones by percentage with an accuracy
    of ``floor`` or more are ranked by ``recall_diff``.
    """
    y, p, t = F.col("output"), F.col("pred_proba_1") > 0.5, F.col("transformed_output")
    model, payment = ["account_id", "model_id", "family"], ["account_id", "model_id", "family", "customer", "payment_id"]
    per_payment = pick_top(scored, payment).groupBy(*payment).agg(
        F.count("*").alias("rows"), F.count_if(y == t).alias("hits"), F.max(y).alias("reachable"), F.max(y * t).alias("correct"),
        F.count_if(y == 0).alias("n0"), F.count_if((y == 0) & ~p).alias("hit0"), F.count_if(y == 1).alias("n1"), F.count_if((y == 1) & p).alias("hit1"))
    ratio = lambda a, b: F.coalesce(F.try_divide(F.sum(a), F.sum(b)), F.lit(0.0)).cast("double")
    figures = per_payment.groupBy(*model).agg(
        F.count("*").alias("payments"), F.sum("reachable").cast("long").alias("reachable"), F.sum("correct").cast("long").alias("correct"),
        ratio("hits", "rows").alias("accuracy"), ratio("hit0", "n0").alias("recall_0"), ratio("hit1", "n1").alias("recall_1"))
    figures = figures.withColumn("percentage", F.try_divide("correct", "reachable")).withColumn("recall_diff", F.abs(F.col("recall_0") - F.col("recall_1")))
    account = Window.partitionBy("account_id")
    first = F.row_number().over(Window.partitionBy("account_id", "recall_diff", "percentage").orderBy("model_id")) == 1
    figures = figures.withColumn("_in", first & (F.col("accuracy") >= floor) & F.col("percentage").isNotNull())
    figures = figures.withColumn("_in", F.col("_in") & (F.row_number().over(account.orderBy(F.desc("_in"), F.desc("percentage"), "model_id")) <= top))
    rank = F.when(F.col("_in"), F.row_number().over(account.orderBy(F.desc("_in"), "recall_diff", "model_id")))
    return figures.withColumn("rank", rank.cast("int")).select(
        *model, "payments", "reachable", "correct", "accuracy", "recall_0", "recall_1", "percentage", "recall_diff", "rank")


def ranking(report: DataFrame) -> DataFrame:
    """The ranked rows of a :func:`sweep_report`."""
    return report.where("rank is not null").select(
        "account_id", "rank", "model_id", "family", "accuracy", "percentage", "recall_0", "recall_1", "recall_diff")
