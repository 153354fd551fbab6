"""Jobs that train, hold out or accumulate: what must hold between their results and those of the plain jobs."""

import glob
import json

import pytest

from clearwell.operators import features as feat
from clearwell.operators import history as hist
from clearwell.plans import matching, models

from conftest import normalise


def test_one_increment_gives_the_plain_profiles(spark, data_dir):
    got = matching.profiles_from_increments(spark, data_dir, bounds=()).toPandas()
    assert normalise(got) == normalise(matching.customer_profiles(spark, data_dir).toPandas())


def test_increments_count_what_each_settled(spark, data_dir, tmp_path):
    path = str(tmp_path)
    got = {(r["account_id"], r["customer"]) for r in matching.profiles_from_increments(spark, data_dir, path=path).collect()}
    stored = spark.read.parquet(f"{path}/history").filter("payment_id = payment_hdr_id")
    assert got == {(r[0], r[1]) for r in stored.select("account_id", "customer").distinct().collect()}
    assert len(got) == hist.read_profiles(spark, f"{path}/profiles").count()


def test_backtest_counts(spark, data_dir):
    rows = models.backtest_matching(spark, data_dir, cutoff="2020-07-01").collect()
    pays = matching.candidate_features(spark, data_dir).select(*feat.PAY, "payment_date").distinct().collect()
    late = [r for r in pays if str(r["payment_date"]) >= "2020-07-01"]
    assert sum(r["test_payments"] for r in rows) == len(late) > 0
    assert all(r["correct"] <= r["reachable"] <= r["test_payments"] for r in rows)
    untrained = models.backtest_matching(spark, data_dir, cutoff="1990-01-01").collect()
    assert sum(r["test_payments"] for r in untrained) == len(pays) and not any(r["train_payments"] for r in untrained)


def test_release_files_hold_every_held_out_payment(spark, data_dir, tmp_path):
    path = str(tmp_path / "release")
    rows = models.release_test_files(spark, data_dir, path).toPandas()
    split = matching.split_train_test(spark, data_dir).filter("split = 'test'").toPandas()
    assert set(map(tuple, rows[feat.CAND].values)) == set(map(tuple, split[feat.CAND].values))
    sums = rows.groupby(feat.CAND).agg({"invoice_amount": "sum", "payment_amount": "first"})
    assert (sums.invoice_amount == sums.payment_amount).all()

    def written(name):
        return [json.loads(line) for f in glob.glob(f"{path}/{name}/*.json") for line in open(f)]

    requests, answers = written("requests"), written("answers")
    assert sum(len(r["items"]) for r in requests) == len(answers) <= len(split)
    assert all(a["probability_0"] + a["probability_1"] == pytest.approx(1) for a in answers)
    assert written("customers")
