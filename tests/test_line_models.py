"""Line classifiers: saved as one pipeline, applied without training, and better than guessing."""

import pytest
from pyspark.sql import functions as F

from clearwell.operators import line_models as lm
from clearwell.operators import ocr
from clearwell.plans import capture, models


@pytest.fixture(scope="module")
def saved(spark, data_dir):
    return models.train_line_models(spark, data_dir)


def test_flow_uses_saved_models_only(spark, data_dir, saved, monkeypatch):
    monkeypatch.setattr(lm, "fit_lines", None)
    pages = {r["file_path"]: r for r in models.remittance_capture_flow(spark, data_dir, saved).collect()}
    labelled = {r["file_path"]: r for r in capture.capture_remittance_lines(spark, data_dir).collect()}
    assert pages.keys() == labelled.keys()
    for path, page in pages.items():
        assert page["closed"] == (page["captured_sum"] == page["cheque_amount"])
        assert page["numbered_lines"] <= page["item_lines"]
        assert page["cheque_amount"] == labelled[path]["cheque_amount"]


def test_classes_follow_probabilities(spark, data_dir, saved):
    lines = models.classified_lines(spark, data_dir, saved)
    promoted = ~F.lower("text").contains("total") & ocr.carries_cheque_amount(F.col("text"), F.col("cheque_amount"))
    wrong = [(F.col(f"{k}_pred") == 1) != (F.col(f"{k}_p") > 0.5) for k in ("heading", "item")]
    wrong += [(F.col("total_pred") == 1) != ((F.col("total_p") > 0.5) | promoted), ~F.col("item_p").between(0, 1)]
    assert lines.select(*(F.count_if(w) for w in wrong)).first() == (0, 0, 0, 0)


@pytest.mark.parametrize("job", [models.classify_headings, models.classify_totals, models.classify_line_items])
def test_lines_of_unseen_pages_are_recognised(spark, data_dir, job):
    rows = job(spark, data_dir).collect()
    labelled = [r for r in rows if r["label"] == 1]
    assert labelled and sum(r["predicted"] for r in labelled) > 0.5 * len(labelled)


def test_capture_backtest_counts(spark, data_dir):
    rows = models.backtest_capture(spark, data_dir).collect()
    assert all(r["found"] <= r["item_lines"] and max(r["closed"], r["closed_labels"]) <= r["cheques"] for r in rows)
    assert sum(r["found"] for r in rows) > 0.5 * sum(r["item_lines"] for r in rows) > sum(r["extra"] for r in rows)
