"""Logged scoring requests; the requests here are made up for these tests."""

import json

from clearwell.operators import monitoring as mon
from clearwell.operators.features import FEATURES


def request_log(spark):
    def text(*subsets):
        return json.dumps({"primary_key": 7, "items": [{"subset_id": s, **dict.fromkeys(FEATURES, v)} for s, v in subsets]})

    rows = [
        (1, 1, 7, 1, 10, text((100, 0.5), (101, 0.25)), "2021-01-01 00:00:00"),
        (2, 1, 7, 2, 20, text((100, 0.75)), "2021-01-02 00:00:00"),
        (3, 1, 7, 2, 20, text((100, 1.0)), "2021-01-03 00:00:00"),
        (4, 1, 8, 2, 20, None, "2021-01-03 00:00:00"),
        (5, 1, 9, 1, 30, text((102, 1.0)), "2021-01-03 00:00:00"),
    ]
    schema = "request_id long, account_id long, payment_hdr_id long, model_version int, job_id long, request_json string, created_at string"
    return spark.createDataFrame(rows, schema)


def test_last_request_of_the_latest_job(spark):
    found = {r["payment_hdr_id"]: r["request"] for r in mon.logged_requests(request_log(spark)).collect()}
    assert set(found) == {7, 8} and found[8] is None
    assert [(i["subset_id"], i[FEATURES[0]]) for i in found[7]["items"]] == [(100, 1.0)]


def test_model_inputs_of_a_miss_side_by_side(spark):
    misses = [(1, 7, "ranked_low", 100, 101), (1, 9, "ranked_low", 102, 999), (1, 8, "unbalanced", None, None)]
    schema = "account_id long, payment_hdr_id long, reason string, predicted_subset_id long, true_subset_id long"
    found = mon.compare_features(spark.createDataFrame(misses, schema), request_log(spark)).collect()
    assert sorted((r["payment_hdr_id"], r["feature"]) for r in found) == sorted((p, f) for p in (7, 9) for f in FEATURES)
    assert {(r["payment_hdr_id"], r["predicted_value"], r["true_value"]) for r in found} == {(7, 1.0, 0.25), (9, 1.0, None)}
