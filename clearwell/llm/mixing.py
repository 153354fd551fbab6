"""Data mixing: token weights raked to target shares by iterative proportional fitting, then sampling."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clearwell.session import work_dir
from clearwell.sources.tables import table

#: The marginals that weights are raked to.
DIMENSIONS = ("source", "lang", "topic")


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its mixing weight, its chance to be sampled and whether it is."""
    docs = table(spark, base, "documents")
    return with_mix(docs.withColumn("topic", text_topic(F.col("text")))).drop("text", "n_chars")


#: Words that tell what a text is about, by topic.
TOPICS = {
    "business": "bank budget company customer economy invoice market price profit revenue sales shares stock tax trade",
    "health": "clinic disease doctor health hospital medicine nurse patient symptoms therapy treatment vaccine virus",
    "law": "attorney clause contract court defendant judge jury law lawsuit legal licence license plaintiff statute",
    "politics": "campaign congress election government minister parliament party policy president senate vote voters",
    "science": "atom biology chemistry energy experiment galaxy hypothesis molecule physics planet research science species theory",
    "sport": "ball championship coach cup football goal league match olympic player race season team tennis tournament",
    "technology": "algorithm app code computer data database developer device internet network server software user web",
}


def text_topic(text: Column, topics: dict[str, str] = TOPICS) -> Column:
    """The topic that most words of a text belong to, the first by name among equals, or ``general`` without such words."""
    known = sorted({word for words in topics.values() for word in words.split()})
    hits = F.filter(F.split(F.lower(text), "[^a-z]+"), lambda word: word.isin(known))
    number = lambda words: F.size(F.filter(hits, lambda word: word.isin(words.split())))
    counts = F.array(*(F.struct((-number(words)).alias("n"), F.lit(name).alias("topic")) for name, words in topics.items()))
    return F.when(F.size(hits) > 0, F.array_min(counts)["topic"]).otherwise("general")


def with_mix(
    docs: DataFrame,
    dimensions: tuple[str, ...] = DIMENSIONS,
    targets: dict[str, dict[str, float]] | None = None,
    temper: float = 0.7,
    share: float = 0.5,
    rounds: int = 25,
    tolerance: float = 1e-3,
    rare: float = 1e-3,
    text_col: str = "text",
    id_col: str = "doc_id",
) -> DataFrame:
    """``docs`` with ``n_tokens``, ``weight``, ``probability`` and ``sampled``.

    Probabilities are raked until the expected tokens of each value of each of ``dimensions`` have
    their target share of a sample of ``share`` of all tokens, within ``tolerance`` or after ``rounds`` rounds. ``targets`` gives
    shares by dimension and value, scaled to one; a dimension without an entry aims at its own token
    shares to the power ``temper``, which lifts small values. Values that a given target leaves out get none.
    A null counts as a value of its own.

    A value with fewer tokens than its target asks for is taken whole, and the other values
    of its dimension make up for it in their proportions; :func:`mix_report` shows what it falls short of. Only shares given in ``targets``
    are kept to where they can be: for them the sample gets smaller than ``share``, unless a value has less than ``rare`` of all tokens.
    ``weight`` is the probability relative to the size of the sample. ``sampled`` compares the probability with a hash of the id, so a run repeats. Documents without tokens
    weigh nothing and are not sampled. Existing columns of these names are replaced.

    The fit runs on one row for each combination of values, and sums over the
    documents are taken before anything is shuffled.
    """
    docs = docs.drop("n_tokens", "weight", "probability", "sampled")
    docs = docs.withColumn("n_tokens", F.coalesce(F.regexp_count(text_col, F.lit(r"\S+")), F.lit(0)).cast("long"))
    keys = {d: f"__{d}" for d in dimensions}
    docs = docs.withColumns({k: F.coalesce(F.col(d).cast("string"), F.lit("\0")) for d, k in keys.items()})
    cells = _written(docs.groupBy(*keys.values()).agg(F.sum("n_tokens").alias("tokens")).where("tokens > 0"))
    share = min([share, *(0.95 * _reach(cells, keys[d], shares, rare) for d, shares in (targets or {}).items())])
    for d, k in keys.items():
        cells = cells.join(_goals(cells.select(k, "tokens"), k, (targets or {}).get(d), temper, share), k)
    fitted, size = _raked(cells.withColumn("p", F.lit(share)), list(keys.values()), rounds, tolerance, bool(targets))
    draw = F.pmod(F.xxhash64(F.lit("mix"), id_col), F.lit(1 << 40)) / float(1 << 40)
    return (
        docs.join(fitted.select(*keys.values(), F.least("p", F.lit(1.0)).alias("probability")), list(keys.values()), "left")
        .withColumn("probability", F.when(F.col("n_tokens") > 0, F.col("probability")).otherwise(0.0))
        .withColumn("weight", F.col("probability") / (size * share))
        .withColumn("sampled", draw < F.col("probability"))
        .select(*(c for c in docs.columns if c not in keys.values()), "weight", "probability", "sampled")
    )


def mix_report(
    mixed: DataFrame, dimensions: tuple[str, ...] = DIMENSIONS, targets: dict[str, dict[str, float]] | None = None, temper: float = 0.7
) -> DataFrame:
    """Rows ``dimension, value, tokens, target, expected``: the share each value should have of the sample of :func:`with_mix`, and has."""
    parts = []
    for d in dimensions:
        found = mixed.groupBy(F.col(d).cast("string").alias("value")).agg(F.sum("n_tokens").alias("tokens"), F.sum(F.col("probability") * F.col("n_tokens")).alias("expected"))
        found = _shares(found.where("tokens > 0"), "value", (targets or {}).get(d), temper)
        total = found.agg(F.sum("expected").alias("sampled"), F.sum("goal").alias("goals"))
        parts.append(found.join(F.broadcast(total)).select(
            F.lit(d).alias("dimension"), "value", "tokens", F.try_divide("goal", "goals").alias("target"), F.try_divide("expected", "sampled").alias("expected")))
    return reduce(DataFrame.union, parts)


def _shares(values: DataFrame, key: str, shares: dict[str, float] | None, temper: float) -> DataFrame:
    """``values`` with ``goal``, in proportion to the share that each should have."""
    if shares is None:
        return values.withColumn("goal", F.pow("tokens", F.lit(temper)))
    given = values.sparkSession.createDataFrame([(str(k), float(v)) for k, v in shares.items()], f"`{key}` string, goal double")
    return values.join(given, key, "left").fillna(0.0, ["goal"])


def _reach(cells: DataFrame, key: str, shares: dict[str, float], rare: float) -> float:
    """The largest sample, as a share of all tokens, in which each value that isn't rare can have its given share."""
    values = _shares(cells.groupBy(key).agg(F.sum("tokens").alias("tokens")), key, shares, 0.0)
    values = values.select("goal", "tokens", F.sum("goal").over(Window.partitionBy()).alias("goals"), F.sum("tokens").over(Window.partitionBy()).alias("total"))
    reach = values.where((F.col("goal") > 0) & (F.col("tokens") >= rare * F.col("total")))
    return reach.agg(F.min(F.col("tokens") / F.col("total") * F.col("goals") / F.col("goal"))).first()[0] or 1.0


def _goals(cells: DataFrame, key: str, shares: dict[str, float] | None, temper: float, share: float) -> DataFrame:
    """Rows ``(key, goal of the key)``: the expected tokens of each value, none above what it has, which add up to ``share`` of all tokens if they can.

    In order of how soon they run out, values are taken whole until the rest can reach their proportions.
    """
    values = _shares(cells.groupBy(key).agg(F.sum("tokens").alias("tokens")), key, shares, temper)
    total = values.agg(F.sum("tokens")).first()[0] or 0
    soonest = Window.orderBy(F.col("tokens") / F.col("goal"), key)
    before, after = soonest.rowsBetween(Window.unboundedPreceding, -1), soonest.rowsBetween(0, Window.unboundedFollowing)
    scale = (share * total - F.coalesce(F.sum("tokens").over(before), F.lit(0))) / F.sum("goal").over(after)
    reach = values.where("goal > 0").withColumn("scale", scale).where(F.col("scale") * F.col("goal") <= F.col("tokens")).agg(F.max("scale")).first()[0]
    goal = F.when(F.col("goal") > 0, F.least("tokens", F.col("goal") * (float("inf") if reach is None else reach))).otherwise(0.0)
    return _written(values.select(key, goal.alias(f"goal{key}")))


def _raked(cells: DataFrame, keys: list[str], rounds: int, tolerance: float, strict: bool, stride: int = 5) -> tuple[DataFrame, float]:
    """``cells`` with probabilities ``p`` fitted to one dimension's goals after the other, those above 1 counting as 1, and the size of the sample.

    Cells at 1 keep it while the others of their value make up for them; their own figure is carried on beyond it, so that they can come back.
    Where that doesn't bring the goals nearer, a ``strict`` fit goes on with a sample of 80 % of the size. The combinations of values are few next to the documents, so
    up to 100,000 of them are fitted in one task, without a shuffle.
    """
    tokens, p = F.col("tokens"), F.col("p")
    cells, size, last = _written(cells), 1.0, 1.0
    parts = 1 + cells.count() // 100_000
    for start in range(0, rounds, stride):
        cells = cells.coalesce(parts)
        for _ in range(min(stride, rounds - start)):
            cells = cells.withColumn("miss", F.lit(0.0))
            for key in keys:
                value, goal = Window.partitionBy(key), F.col(f"goal{key}")
                cells = cells.withColumns({
                    "full": F.sum(F.when(p >= 1, tokens).otherwise(0)).over(value), "free": F.sum(F.when(p < 1, tokens * p).otherwise(0.0)).over(value)})
                now, rest = F.col("full") + F.col("free"), goal - F.col("full")
                factor = F.when((F.col("free") > 0) & (rest > 0), rest / F.col("free")).otherwise(F.coalesce(F.try_divide(goal, now), F.lit(0.0)))
                cells = cells.withColumns({
                    "miss": F.greatest("miss", F.coalesce(F.abs(F.try_divide(now, goal) - 1), F.lit(0.0))), "p": p * factor}).drop("full", "free")
        cells = _written(cells)
        miss = cells.agg(F.max("miss")).first()[0] or 0.0
        if miss < tolerance:
            break
        if strict and miss > last / 30:
            size, cells = 0.8 * size, cells.withColumns({c: 0.8 * F.col(c) for c in ("p", *(f"goal{key}" for key in keys))})
        last = miss
    return cells, size


def _written(df: DataFrame) -> DataFrame:
    """``df`` from a table in the shared folder, so that nothing before it runs again."""
    path = work_dir(df.sparkSession, "mix")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
