"""Per-account models: saved and reloaded models score identically; metrics lie in range."""

import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from clearwell.operators import models as mdl
from clearwell.operators.features import FEATURES
from clearwell.operators.sheet import select_accounts
from clearwell.session import work_dir


def feature_rows(spark, accounts=2, payments=12, seed=3):
    rng = random.Random(seed)
    rows = []
    for a in range(1, accounts + 1):
        for p in range(payments):
            for s in range(3):
                good = s == 0
                vals = [float(rng.randint(0, 3)) if i < 2 else rng.random() for i in range(len(FEATURES))]
                vals[0] = 0.0 if good else float(rng.randint(1, 3))
                rows.append((a, "c", 100 * a + p, s, int(good), *vals))
    schema = "account_id bigint, customer string, payment_id bigint, subset_number int, output int, " + ", ".join(f"{c} double" for c in FEATURES)
    return spark.createDataFrame(rows, schema)


def test_saved_model_scores_equal(spark):
    rows = feature_rows(spark)
    models = mdl.fit_per_account(rows, mdl.ModelSpec("forest", {"trees": 10, "depth": 3}), threads=2)
    path = tempfile.mkdtemp(prefix="models-")
    mdl.save_models(models, path)
    back = mdl.load_models(path, sorted(models))
    a = mdl.score_per_account(models, rows).select("payment_id", "subset_number", "pred_proba_1").toPandas()
    b = mdl.score_per_account(back, rows).select("payment_id", "subset_number", "pred_proba_1").toPandas()
    assert a.sort_values(["payment_id", "subset_number"]).values.tolist() == b.sort_values(["payment_id", "subset_number"]).values.tolist()
    m = mdl.account_metrics(mdl.score_per_account(models, rows), rows).collect()
    assert all(0 <= r[c] <= 1 for r in m for c in ("accuracy", "recall_0", "recall_1"))
    picked = mdl.pick_top(mdl.score_per_account(models, rows))
    assert picked.groupBy("account_id", "payment_id").agg(F.sum("transformed_output").alias("n")).filter("n < 1").count() == 0


def test_unknown_account_ids_fail(spark):
    acc = spark.createDataFrame([(1, "A", "Amber", "prod"), (2, "B", None, "prod")], "account_id bigint, account_name string, owner string, environment string")
    assert select_accounts(acc, ids=[1]).count() == 1
    with pytest.raises(ValueError, match="7, 9"):
        select_accounts(acc, ids=[1, 9, 7])
    assert select_accounts(acc, owner="  amber ").count() == 1


def test_accounts_without_a_usable_model_are_scored(spark):
    rows = feature_rows(spark, accounts=3)
    spec = mdl.ModelSpec("forest", {"trees": 5, "depth": 3})
    train = rows.filter("account_id = 1 or account_id = 2 and output = 0")
    models = mdl.fit_per_account(train, spec)
    scored = mdl.score_per_account(models, rows, pooled=mdl.fit_pooled(train, spec)).collect()
    assert len(scored) == rows.count()
    assert all(r["pred_proba_0"] + r["pred_proba_1"] == pytest.approx(1.0) for r in scored)
    assert {r["pred_proba_1"] for r in scored if r["account_id"] == 2} == {0.0}
    one_class = mdl.account_metrics(mdl.score_per_account(models, train), train).filter("account_id = 2").first()
    assert (one_class["accuracy"], one_class["recall_0"], one_class["recall_1"]) == (1.0, 1.0, None)


def test_every_account_has_a_row_for_each_fold(spark):
    rows = feature_rows(spark, accounts=2, payments=3)
    folds = mdl.cross_validate(rows, mdl.ModelSpec("forest", {"trees": 3, "depth": 2})).collect()
    assert sorted((r["account_id"], r["fold"]) for r in folds) == [(a, f) for a in (1, 2) for f in range(1, 6)]
    assert sum(r["fold_rows"] for r in folds) == rows.count()
    assert all((r["accuracy"] is None) == (r["fold_rows"] == 0) for r in folds)


def test_too_deep_trees_are_an_error():
    with pytest.raises(ValueError, match="30 levels"):
        mdl.ModelSpec("forest", {"depth": 31})


def test_models_load_from_uris_and_skip_missing_accounts(spark):
    path = "file:" + tempfile.mkdtemp(prefix="models-")
    mdl.save_models(mdl.fit_per_account(feature_rows(spark, accounts=1), mdl.ModelSpec("forest", {"trees": 2})), path)
    assert list(mdl.load_models(path, [1, 2])) == [1]
    assert list(mdl.load_models(path.replace("file:", "file://"), [1, 2])) == [1]


def test_saved_models_score_alike_in_one_plan(spark):
    rows = feature_rows(spark, accounts=3)
    for spec in (mdl.ModelSpec("forest", {"trees": 7, "depth": 4}), mdl.ModelSpec("boosted", {"rounds": 6, "depth": 3})):
        models = mdl.fit_per_account(rows.filter("account_id < 3 and (account_id = 1 or output = 0 or payment_id % 2 = 0)"), spec)
        pooled = mdl.fit_pooled(rows, spec)
        path = work_dir(spark, "models")
        mdl.save_models({**models, -1: pooled}, path)
        want, found = (
            {r[:2]: r[2] for r in scored.select("payment_id", "subset_number", "pred_proba_1").collect()}
            for scored in (mdl.score_per_account(models, rows, pooled=pooled), mdl.score_saved(rows, path))
        )
        assert len(want) == rows.count() and found == pytest.approx(want, abs=1e-12)


def test_shared_ensembles_score_like_separate_fits(spark):
    rows = feature_rows(spark, accounts=1, payments=20)
    catalogue = [
        (1, mdl.ModelSpec("forest", {"trees": 6, "depth": 2, "features": "all"})), (2, mdl.ModelSpec("forest", {"trees": 6, "depth": 5, "features": "all"})),
        (3, mdl.ModelSpec("boosted", {"rounds": 3, "depth": 2})), (4, mdl.ModelSpec("boosted", {"rounds": 8, "depth": 2})),
    ]
    assert len(mdl.shared_fits(catalogue)) == 2 and len(mdl.shared_fits(mdl.sweep_catalogue())) == 5
    shared = {r[:3]: r[3] for r in mdl.sweep_scores(rows, rows, catalogue).select("model_id", "payment_id", "subset_number", "pred_proba_1").collect()}
    for model_id, spec in catalogue:
        scored = mdl.score_per_account(mdl.fit_per_account(rows, spec), rows)
        want = {(model_id, *r[:2]): r[2] for r in scored.select("payment_id", "subset_number", "pred_proba_1").collect()}
        assert {k: v for k, v in shared.items() if k[0] == model_id} == pytest.approx(want, abs=1e-12)


def test_sweep_report_by_hand(spark):
    # Made-up scores: payment 1 has its true set picked by model 1, payment 2 has no true set, payment 3 is tied.
    scores = {1: [0.9, 0.1, 0.4, 0.3, 0.5, 0.5], 2: [0.2, 0.6, 0.4, 0.3, 0.7, 0.1], 3: [0.9, 0.1, 0.4, 0.3, 0.5, 0.5]}
    keys = [(1, 1), (1, 0), (2, 0), (2, 0), (3, 1), (3, 0)]
    rows = [(7, "c", pay, k, y, m, "forest", p[k]) for m, p in scores.items() for k, (pay, y) in enumerate(keys)]
    frame = spark.createDataFrame(rows, "account_id long, customer string, payment_id long, subset_number int, output int, model_id int, family string, pred_proba_1 double")
    found = {r["model_id"]: r for r in mdl.sweep_report(frame, floor=0.5).collect()}
    assert tuple(found[1])[3:] == (3, 2, 2, pytest.approx(4 / 6), 1.0, 0.5, 1.0, 0.5, 2)
    assert tuple(found[2])[3:] == (3, 2, 1, pytest.approx(3 / 6), 0.75, 0.5, 0.5, 0.25, 1)
    assert found[3]["rank"] is None


def test_a_fit_reads_the_files_of_its_account(spark, capsys):
    rows = mdl.account_rows(mdl.stored_by_account(mdl.prepare(feature_rows(spark))))
    rows[1].explain("formatted")
    assert "PartitionFilters: [isnotnull(account_id" in capsys.readouterr().out and rows[1].count() == 36


@pytest.fixture
def no_single_fits(monkeypatch):
    """Fails a test in which a model is fitted by Spark jobs of its own."""
    def fail(*_, **__):
        raise AssertionError("a model was fitted by jobs of its own")

    monkeypatch.setattr(mdl.Pipeline, "fit", fail, raising=False)


def test_chosen_settings_of_all_accounts_are_fitted_together(spark, no_single_fits):
    chosen = {1: mdl.ModelSpec("forest", {"trees": 4, "depth": 3}), 2: mdl.ModelSpec("boosted", {"rounds": 6, "depth": 2})}
    rows = feature_rows(spark).withColumn(FEATURES[3], F.lit(1.5))
    trees = mdl.all_trees(mdl.fit_per_account(rows, chosen, select=True)).select("account_id", "boosted", "features").collect()
    assert sorted((r[0], r[1]) for r in trees) == [(1, False)] * 4 + [(2, True)] * 6
    assert all(r["features"] == [c for c in FEATURES if c != FEATURES[3]] for r in trees)


def test_a_sweep_fits_all_accounts_together(spark, no_single_fits):
    rows = feature_rows(spark, accounts=5)
    ranked = mdl.ranking(mdl.sweep_report(mdl.sweep_scores(rows, rows))).groupBy("account_id").agg(F.max("rank").alias("last"), F.count("*").alias("n")).collect()
    assert [r["account_id"] for r in sorted(ranked)] == [1, 2, 3, 4, 5] and all(r["last"] == r["n"] <= 10 for r in ranked)


def test_a_sweep_reports_every_configuration_of_each_account(spark, no_single_fits):
    rows = feature_rows(spark, accounts=3, payments=6)
    found = mdl.sweep_report(mdl.sweep_scores(rows, rows.filter("account_id < 3"))).select("account_id", "model_id").collect()
    assert sorted(map(tuple, found)) == [(a, m) for a in (1, 2) for m in range(1, 65)]


def test_settings_are_cross_validated_together(spark, no_single_fits):
    rows, specs = feature_rows(spark, accounts=3), [mdl.ModelSpec("forest", {"trees": 5, "depth": d}) for d in (1, 4)]
    together = {tuple(r)[:2] + (r["fit"],): r["accuracy"] for r in mdl.cross_validate_all(rows, specs).collect()}
    assert len(together) == 3 * 5 * 2
    alone = {tuple(r)[:2]: r["accuracy"] for r in mdl.cross_validate(rows, specs[1]).collect()}
    assert alone == {k[:2]: v for k, v in together.items() if k[2] == 1}


def test_a_model_does_not_depend_on_other_accounts(spark, no_single_fits):
    rows, specs = feature_rows(spark, accounts=4), {a: mdl.ModelSpec("forest", {"trees": 5, "depth": 2 + a}) for a in range(1, 5)}
    scores = lambda models, df: sorted(map(tuple, mdl.score_per_account(models, df).select("payment_id", "subset_number", "pred_proba_1").collect()))
    one = rows.filter("account_id = 3")
    assert scores(mdl.fit_per_account(rows, specs, select=True), one) == scores(mdl.fit_per_account(one, specs[3], select=True), one)


def test_forests_of_many_accounts_need_no_jobs_of_their_own(spark, no_single_fits):
    rows = feature_rows(spark, accounts=40, payments=8)
    metrics = mdl.account_metrics(mdl.score_per_account(mdl.fit_per_account(rows, mdl.ModelSpec("forest", {"trees": 20}, weighted=True)), rows), rows).collect()
    assert len(metrics) == 40 and all(r["train_rows"] == 24 and r["accuracy"] > 0.9 for r in metrics)


def test_large_accounts_are_fitted_alike_across_the_cluster(spark, monkeypatch):
    rows, spec = feature_rows(spark, payments=10), mdl.ModelSpec("boosted", {"rounds": 8, "depth": 3})
    scores = lambda: {r[:2]: r[2] for r in mdl.score_per_account(mdl.fit_per_account(rows, spec, select=True), rows).select("payment_id", "subset_number", "pred_proba_1").collect()}
    small = scores()
    monkeypatch.setattr(mdl, "LARGE", 29)
    assert scores() == pytest.approx(small, abs=1e-9) and len(small) == 60
