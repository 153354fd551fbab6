"""Model jobs: per-account candidate classifiers and OCR line classifiers.

Fitted models are saved under the session's shared checkpoint folder
(``spark.checkpoint.dir``) unless a path is given.
"""

from __future__ import annotations

import random

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearwell.functions.common import ts
from clearwell.operators import candidates as cand
from clearwell.operators import features as feat
from clearwell.operators import history as hist
from clearwell.operators import ledger as led
from clearwell.operators import line_models as lm
from clearwell.operators import models as mdl
from clearwell.operators import ocr
from clearwell.plans.matching import _sources, ledger_and_members, members_and_features
from clearwell.session import cut_lineage, work_dir
from clearwell.sources.tables import Tables, write_partitioned

DEFAULT_FOREST = mdl.ModelSpec("forest", {"trees": 50, "depth": 5}, weighted=True)
DEFAULT_BOOSTED = mdl.ModelSpec("boosted", {"rounds": 20, "step": 0.1, "depth": 3})


def train_test(spark: SparkSession, base: str, ratio: float = 0.7, seed: int = 42):
    """Feature rows of the train and of the test split."""
    f = members_and_features(spark, base)[1]
    rows = cut_lineage(mdl.in_stable_order(f.join(feat.split_train_test(f, ratio, seed), feat.CAND)))
    return rows.filter("split = 'train'"), rows.filter("split = 'test'")


def _fit_and_report(spark, base, spec, path=None):
    train, test = train_test(spark, base)
    models = mdl.fit_per_account(train, spec)
    mdl.save_models(models, path or work_dir(spark, f"models-{spec.family}"))
    return mdl.account_metrics(mdl.score_per_account(models, test), train)


def train_forest(spark: SparkSession, base: str, spec: mdl.ModelSpec = DEFAULT_FOREST, path: str | None = None) -> DataFrame:
    """Per-account random forests on train rows; test accuracy and recalls."""
    return _fit_and_report(spark, base, spec, path)


def train_boosted(spark: SparkSession, base: str, spec: mdl.ModelSpec = DEFAULT_BOOSTED, path: str | None = None) -> DataFrame:
    """Per-account gradient-boosted trees on train rows; test accuracy and recalls."""
    return _fit_and_report(spark, base, spec, path)


def cross_validate(spark: SparkSession, base: str, spec: mdl.ModelSpec = DEFAULT_FOREST, k: int = 5, seed: int = 42) -> DataFrame:
    """Five-fold accuracy per account, folds assigned by payment."""
    train, _ = train_test(spark, base)
    return mdl.cross_validate(train, spec, k, seed)


# Search space of the randomised search: forest parameters sampled per draw.
SEARCH_SPACE = {"trees": [20, 50, 100], "depth": [3, 5, 8, 12], "min_leaf": [1, 2, 5], "features": ["auto", "sqrt", "all"]}


def random_search(spark: SparkSession, base: str, n_iter: int = 7, k: int = 5, seed: int = 42) -> DataFrame:
    """Randomised search over forest settings, scored by k-fold accuracy per
    account; one row per account with the best draw and its mean accuracy."""
    train, _ = train_test(spark, base)
    rng = random.Random(seed)
    draws = [{name: rng.choice(vals) for name, vals in SEARCH_SPACE.items()} for _ in range(n_iter)]
    texts = F.array(*(F.to_json(F.create_map(*(F.lit(str(x)) for kv in params.items() for x in kv))) for params in draws))
    cv = mdl.cross_validate_all(train, [mdl.ModelSpec("forest", params) for params in draws], k, seed)
    allp = cv.groupBy("account_id", "fit").agg(F.avg("accuracy").alias("mean_accuracy")).select(
        "account_id", "mean_accuracy", (F.col("fit") + 1).alias("draw"), F.get(texts, "fit").alias("params"))
    best = allp.groupBy("account_id").agg(F.max_by(F.struct("draw", "params", "mean_accuracy"), F.struct(F.col("mean_accuracy"), -F.col("draw"))).alias("b"))
    return best.select("account_id", F.col("b.draw").alias("best_draw"), F.col("b.params").alias("best_params"),
                       F.col("b.mean_accuracy").alias("mean_accuracy"), F.lit(n_iter).alias("draws"))


def model_sweep_small(spark: SparkSession, base: str, catalogue=None) -> DataFrame:
    """All 64 configurations for each account with test rows: figures on the test rows, and the rank of the best ten."""
    return mdl.sweep_report(cut_lineage(mdl.sweep_scores(*train_test(spark, base), catalogue)))


def model_sweep(spark: SparkSession, base: str, catalogue=None, path: str | None = None) -> DataFrame:
    """The best configurations of each account in order; the ranking is also written to ``path``, by account."""
    path = path or work_dir(spark, "ranking")
    ranked = mdl.ranking(model_sweep_small(spark, base, catalogue))
    write_partitioned(ranked, path, ["account_id"])
    return spark.read.schema(ranked.schema).parquet(path).select(*ranked.columns)


def refit_selected_model(spark: SparkSession, base: str, index: int = 1, catalogue=None, path: str | None = None) -> DataFrame:
    """Refits the ``index``-th ranked configuration per account, without constant features, saves it under ``path`` and scores the test rows.

    Accounts with fewer ranked configurations use their last one, those without any the first forest of the catalogue. The
    saved models are loaded again; other scores than before saving are an error.
    """
    catalogue = catalogue or mdl.sweep_catalogue()
    train, test = train_test(spark, base)
    ranked = mdl.ranking(mdl.sweep_report(mdl.sweep_scores(train, test, catalogue))).where(F.col("rank") <= index)
    chosen = dict.fromkeys(mdl.accounts_of(test), catalogue[0][0])
    chosen |= {r[0]: r[1] for r in ranked.groupBy("account_id").agg(F.max_by("model_id", "rank")).collect()}
    path = path or work_dir(spark, "selected-models")
    specs = dict(catalogue)
    models = mdl.fit_per_account(train, {a: specs[m] for a, m in chosen.items()}, select=True)
    mdl.save_models(models, path)
    scored, again = (cut_lineage(mdl.score_per_account(m, test)) for m in (models, mdl.load_models(path, list(models))))
    if scored.exceptAll(again).count():
        raise ValueError(f"models saved to {path} score differently")
    return mdl.pick_top(again, feat.PAY).select(
        *feat.CAND, F.col("output").cast("int").alias("output"), "predictions", "pred_proba_0", "pred_proba_1", "transformed_output")


def score_candidates(spark: SparkSession, base: str, spec: mdl.ModelSpec = DEFAULT_FOREST, path: str | None = None) -> DataFrame:
    """Scores the candidates of recent payments with each account's saved
    model and picks the likely invoice set per payment.

    Accounts without settled payments to learn from have no model of their
    own; a model of all accounts' payments scores their candidates. Models are saved under ``path``, in ``models``,
    and the scored candidates in ``scored``, by account.
    """
    train, _ = train_test(spark, base)
    path = path or work_dir(spark, "scoring")
    models = mdl.fit_per_account(train, spec)
    if pooled := mdl.fit_pooled(train, spec):
        models[-1] = pooled
    mdl.save_models(models, f"{path}/models")
    src = _sources(spark, base)
    scoring = cand.searchable_history(*hist.scoring_rows(*src), keep_unpaid=True)
    members = cut_lineage(cand.generate_candidates(scoring, keep_unpaid=True))
    rows = hist.matching_rows(led.links(*src))
    profiles = hist.customer_profiles_from_settled(hist.settled_rows(rows))
    f = feat.candidate_features(members, profiles, min_candidates=1, labelled=False)
    scored = mdl.score_saved(f, f"{path}/models") if models else mdl.score_per_account({}, f)
    scored = mdl.pick_top(scored).select(*feat.CAND, "predictions", "pred_proba_0", "pred_proba_1", "transformed_output")
    write_partitioned(scored, f"{path}/scored", ["account_id"])
    return spark.read.schema(scored.schema).parquet(f"{path}/scored").select(*scored.columns)


def backtest_matching(spark: SparkSession, base: str, cutoff="2021-07-01", spec: mdl.ModelSpec = DEFAULT_FOREST) -> DataFrame:
    """How many payments from ``cutoff`` on a matcher would have got right that had only seen those before it.

    One model learns from the earlier payments of all accounts, so an account
    without any is matched too. Customer profiles also stop at the cut-off; a
    customer without earlier payments has zeros. ``by_chance`` is what picking
    a candidate at random would get right.
    """
    rows, members = ledger_and_members(spark, base)
    known = hist.settled_rows(rows).filter(F.col("probe_date") < F.lit(cutoff).cast("date"))
    features = feat.candidate_features(members, hist.customer_profiles_from_settled(known)).fillna(0, mdl.FEATURES)
    features = cut_lineage(mdl.in_stable_order(features.withColumn("is_train", F.col("payment_date") < F.lit(cutoff).cast("date"))))
    train, test = features.filter("is_train"), features.filter("not is_train")
    model = mdl.fit_pooled(train, spec)
    scored = mdl.score_per_account({}, test, pooled=model) if model else test.withColumn("pred_proba_1", F.lit(0.0))
    picks = scored.groupBy(*feat.PAY).agg(
        F.max("output").alias("reachable"), F.avg("output").alias("chance"),
        F.max_by("output", F.struct("pred_proba_1", -F.col("subset_number"))).alias("correct"))
    trained = train.select(*feat.PAY).distinct().groupBy("account_id").agg(F.count(F.lit(1)).alias("train_payments"))
    return picks.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("test_payments"), F.sum("reachable").alias("reachable"),
        F.sum("correct").alias("correct"), F.sum("chance").alias("by_chance"),
    ).join(trained, "account_id", "left").select(
        "account_id", F.coalesce("train_payments", F.lit(0)).alias("train_payments"), "test_payments",
        F.col("reachable").cast("long").alias("reachable"), F.col("correct").cast("long").alias("correct"), "by_chance")


def release_test_files(spark: SparkSession, base: str, path: str | None = None, spec: mdl.ModelSpec = DEFAULT_FOREST) -> DataFrame:
    """Everything a scoring service is tested with before a release, written under ``path``.

    ``payments`` holds the returned rows: each held-out payment's candidates
    with their invoices. ``requests`` has one nested request a payment,
    ``answers`` the model's answer for each candidate, and ``customers`` the profile
    values to look up. A payment of several customers is in ``payments`` only.
    """
    path = path or work_dir(spark, "release")
    src = _sources(spark, base)
    members, features = members_and_features(spark, base)
    split = cut_lineage(mdl.in_stable_order(features.join(feat.split_train_test(features), feat.CAND)))
    test = split.filter("split = 'test'")
    rows = cut_lineage(members.join(test.select(*feat.CAND, "unique_invoice_count", "output"), feat.CAND).select(
        *feat.CAND, "invoice_id", "payment_amount", "payment_date", "invoice_number", "invoice_amount", "invoice_date",
        "unique_invoice_count", "output"))
    write_partitioned(rows, f"{path}/payments", ["account_id"])

    shared = led.multi_customer_payments(led.links(*src)).select("account_id", F.col("payment_hdr_id").alias("payment_id"))
    single = rows.join(shared, ["account_id", "payment_id"], "left_anti")
    feat.nested_requests(single).write.json(f"{path}/requests")
    answers = mdl.score_per_account(mdl.fit_per_account(split.filter("split = 'train'"), spec), test)
    answers.join(shared, ["account_id", "payment_id"], "left_anti").select(
        *feat.CAND, F.col("output").cast("int").alias("actual"), F.col("predictions").alias("output"),
        F.col("pred_proba_0").alias("probability_0"), F.col("pred_proba_1").alias("probability_1"),
    ).write.json(f"{path}/answers")
    hist.customer_feature_table(hist.customer_profiles(*src)).write.json(f"{path}/customers")
    return rows


# ---------------------------------------------------------------------------
# OCR line classifiers
# ---------------------------------------------------------------------------

def _test_lines(spark: SparkSession, base: str, kind: str, kinds: tuple[str, ...], seed: int, path: str | None) -> DataFrame:
    """Fits the classifiers of ``kinds`` on train pages, saves them, and judges the lines of test pages as ``kind``."""
    lines = cut_lineage(lm.split_lines(ocr.page_lines(Tables(spark, base).ocr_pages), seed))
    model = lm.fit_lines(lines.filter("is_train"), kinds, seed)
    model.write().save(path or work_dir(spark, f"{kind}-model"))
    return model.transform(lines.filter("not is_train")).select(
        *ocr.LINE, lm.is_labelled(kind).cast("int").alias("label"), F.col(f"{kind}_pred").alias("predicted"), F.col(f"{kind}_p").alias("p"))


def classify_headings(spark: SparkSession, base: str, seed: int = 42, path: str | None = None) -> DataFrame:
    """Heading-line classifier from ten text flags; test-page predictions."""
    return _test_lines(spark, base, "heading", ("heading",), seed, path)


def classify_totals(spark: SparkSession, base: str, seed: int = 42, path: str | None = None) -> DataFrame:
    """Total-line classifier; test-page predictions with the cheque-amount override.

    ``p`` is the model's probability, also on lines that the override promotes.
    """
    return _test_lines(spark, base, "total", ("total",), seed, path)


def classify_line_items(spark: SparkSession, base: str, seed: int = 42, path: str | None = None) -> DataFrame:
    """Line-item classifier, with the body marked from predicted headings and totals."""
    return _test_lines(spark, base, "item", tuple(lm.INPUTS), seed, path)


def train_line_models(spark: SparkSession, base: str, path: str | None = None, seed: int = 42) -> str:
    """Fits the three line classifiers on train pages and saves them as one pipeline; returns its path."""
    path = path or work_dir(spark, "line-models")
    lines = lm.split_lines(ocr.page_lines(Tables(spark, base).ocr_pages), seed).filter("is_train")
    lines = cut_lineage(lines.drop("words", "text_pipe", "first_heading"))  # no classifier looks at them
    lm.fit_lines(lines, seed=seed).write().save(path)
    return path


def classified_lines(spark: SparkSession, base: str, models: str) -> DataFrame:
    """All page lines with the classes that the pipeline saved at ``models`` gives them."""
    return PipelineModel.load(models).transform(ocr.page_lines(Tables(spark, base).ocr_pages))


def remittance_capture_flow(spark: SparkSession, base: str, models: str | None = None) -> DataFrame:
    """Capture with classified lines: the saved models decide the classes, then numbers and amounts are
    captured and pages reconciled.

    ``models`` is a path that :func:`train_line_models` wrote to; nothing is trained then. Without one, models are trained and saved first.
    """
    return ocr.page_capture_summary(lm.capture_by_model(classified_lines(spark, base, models or train_line_models(spark, base))))


def backtest_capture(spark: SparkSession, base: str, cutoff="2021-07-01", seed: int = 42) -> DataFrame:
    """How capture would have done from ``cutoff`` on with line classifiers that had only seen cheques scanned before it."""
    t = Tables(spark, base)
    scans = t.cheque_scans.select("ocr_header_id", (F.col("created_at") < ts(cutoff)).alias("early"))
    pages = ocr.valid_pages(t.ocr_pages, remittance_only=True).join(scans, "ocr_header_id")
    early, late = (pages.filter(which).drop("early") for which in ("early", "not early"))
    model = lm.fit_lines(cut_lineage(ocr.page_lines(early)), seed=seed)
    return lm.capture_backtest(late, cut_lineage(model.transform(ocr.page_lines(late))))
