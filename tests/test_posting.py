"""Postings and model monitoring on small rows made up for these tests."""

import json
from decimal import Decimal

from clearwell.operators import posting as post
from clearwell.operators.features import FEATURES
from clearwell.plans import posting as jobs


def test_each_decision(spark):
    pred = spark.createDataFrame([
        (1, 10, 0.9, [2, 1, 2]), (1, 10, 0.5, [3]),
        (1, 11, 0.8, [3]), (1, 11, 0.8, [4]),
        (1, 12, 0.8, [99]), (1, 13, 0.8, [3]),
        (1, 14, 0.8, [4]), (2, 15, 0.7, [4]), (1, 16, 0.7, []), (1, 17, 0.7, [5]),
    ], "account_id long, payment_hdr_id long, probability double, invoice_ids array<long>")
    invoices = spark.createDataFrame([(i, Decimal(10 * i)) for i in range(1, 6)], "invoice_id long, invoice_amount decimal(18,2)")
    paid = {10: 30, 11: 30, 12: 5, 13: 31, 14: 40, 15: 40, 16: 0}
    headers = spark.createDataFrame([(2 if p == 15 else 1, p, Decimal(a)) for p, a in paid.items()],
                                    "account_id long, payment_hdr_id long, payment_amount decimal(18,2)")
    rows = {r["payment_hdr_id"]: r for r in post.posting_proposals(pred, invoices, headers).collect()}
    assert {p: r["decision"] for p, r in rows.items()} == {
        10: "post", 11: "tied", 12: "unknown_invoice", 13: "amount_differs", 14: "claimed_twice", 15: "claimed_twice",
        16: "unknown_invoice", 17: "amount_differs"}
    assert rows[10]["invoice_ids"] == [1, 2] and rows[10]["invoice_sum"] == 30 and rows[11]["invoice_sum"] is None


def test_cheques_with_one_invoice_behind_every_line(spark):
    lines = spark.createDataFrame(
        [("a", 1, 1, 7, " N1", 5), ("a", 2, 1, 7, "N2", 5), ("b", 1, 1, 8, "N1", 5), ("b", 2, 1, 8, "N1", 5),
         ("c", 1, 1, 9, "N3", 5), ("c", 2, 1, 9, "N1", 5), ("d", 1, 1, 6, "01", 5), ("d", 2, 1, 6, None, 5)],
        "file_path string, row_no int, account_id long, ocr_header_id long, invoice_number string, amount int")
    invoices = spark.createDataFrame(
        [(1, 1, "N1 ", 5), (2, 1, "N2", 7), (3, 1, "N3", 5), (4, 1, "N3", 5), (5, 2, "01", 5), (6, 1, None, 5)],
        "invoice_id long, account_id long, invoice_number string, invoice_amount int")
    found = {(r["file_path"], r["row_no"]): r for r in post.post_captured_cheques(lines, invoices).collect()}
    assert len(found) == 7
    assert {k for k, r in found.items() if r["postable"]} == {("a", 1), ("a", 2)}
    assert found["a", 2]["difference"] == 2
    assert (found["c", 1]["status"], found["c", 1]["invoice_id"], found["d", 1]["status"]) == ("ambiguous", None, "unknown")


def test_drift_counts_only_numbers_of_whole_requests(spark):
    name = FEATURES[0]
    whole = json.dumps({"items": [{name: 3}, {name: 5.0}, {name: "9"}, {name: None}, {}]})
    texts = [whole, whole, whole[:-1], None, "[1]", whole + " x", "{}", whole + "," + whole]
    log = spark.createDataFrame([(1, "2021-02-03 00:00:00", t) for t in texts], "account_id long, created_at string, request_json string")
    features = spark.createDataFrame([(1, *[float(v)] * len(FEATURES)) for v in (1, 2, 3)],
                                     "account_id long, " + ", ".join(f"{c} double" for c in FEATURES))
    [row] = post.feature_drift(log, features).collect()
    assert (row["feature"], str(row["month"]), row["logged_rows"], row["logged_mean"]) == (name, "2021-02-01", 4, 4.0)
    assert (row["train_rows"], row["train_mean"], row["train_sd"], row["shift"]) == (3, 2.0, 1.0, 2.0)
    assert post.unreadable_requests(log).first()["requests"] == 5


def test_sent_values_are_summed_without_a_row_for_each_feature(spark, capsys):
    log = spark.createDataFrame([(1, "2021-02-03 00:00:00", "{}")], "account_id long, created_at string, request_json string")
    features = spark.createDataFrame([(1, *[1.0] * len(FEATURES))], "account_id long, " + ", ".join(f"{c} double" for c in FEATURES))
    post.feature_drift(log, features).explain()
    assert capsys.readouterr().out.count("Generate explode") == 1


def test_versions_by_first_request(spark):
    pred = spark.createDataFrame([(s, s, 1, p, 0.9, ids) for s, p, ids in [(1, 10, [1]), (2, 11, [2]), (3, 12, [9]), (4, 13, [1])]],
                                 "subset_id long, mapping_id long, account_id long, payment_hdr_id long, probability double, invoice_ids array<long>")
    log = spark.createDataFrame([(1, 1, 10, 1, "2021-01-01"), (2, 1, 10, 2, "2021-01-02"), (4, 1, 11, 3, "2021-01-01"),
                                 (3, 1, 11, 2, "2021-01-01"), (5, 1, 12, 2, "2021-01-01")],
                                "request_id long, account_id long, payment_hdr_id long, model_version int, created_at string")
    headers = spark.createDataFrame([(p, p, 5) for p in (10, 11, 12, 13)], "remittance_id long, payment_hdr_id long, payment_amount int")
    items = spark.createDataFrame([(p, p, i, i, 5) for p, i in ((10, 1), (11, 2), (12, 3), (13, 1))],
                                  "item_id long, remittance_id long, global_invoice_id long, local_invoice_id long, item_amount int")
    invoices = spark.createDataFrame([(i, str(i)) for i in (1, 2, 3)], "invoice_id long, invoice_number string")
    rows = post.model_version_report(log, pred, invoices, items, headers).orderBy("model_version").collect()
    assert [tuple(r) for r in rows] == [(1, 1, 1, 1, 1, 1, 100, None), (1, 2, 2, 1, 1, 1, 50, -50)]


def test_posting_run_needs_claims_to_agree(spark):
    proposals = spark.createDataFrame(
        [(1, 10, "post", [1, 2]), (1, 11, "post", [3]), (1, 12, "tied", None), (1, 13, "post", [5]), (1, 14, "tied", None), (1, 15, "post", [7])],
        "account_id long, payment_hdr_id long, decision string, invoice_ids array<long>")
    headers = spark.createDataFrame([(p, 1, p) for p in range(10, 17)], "remittance_id long, account_id long, payment_hdr_id long")
    scans = spark.createDataFrame([(110, 10), (210, 10), (111, 11), (112, 12), (116, 16)], "ocr_header_id long, remittance_id long")
    pages = scans.select("ocr_header_id")
    lines = spark.createDataFrame(
        [(110, 2, True), (110, 1, True), (210, 1, True), (210, 2, True), (111, 4, True), (112, 5, True), (116, 9, False)],
        "ocr_header_id long, invoice_id long, postable boolean")
    rows = post.posting_run(proposals, lines, pages, scans, headers).orderBy("payment_hdr_id").collect()
    assert [(r["decision"], r["source"], r["invoice_ids"]) for r in rows] == [
        ("post", "both", [1, 2]), ("conflict", "both", None), ("claimed_twice", "cheque", [5]), ("claimed_twice", "prediction", [5]),
        ("no_claim", None, None), ("post", "prediction", [7]), ("no_claim", None, None)]


def test_decisions_are_written_apart(spark, data_dir, tmp_path):
    rows = jobs.posting_run(spark, data_dir, str(tmp_path / "run")).collect()
    posted = spark.read.parquet(str(tmp_path / "run" / "decision=post")).count() if any(r["decision"] == "post" for r in rows) else 0
    assert posted == sum(r["decision"] == "post" for r in rows) < len(rows)
    closed = [i for r in rows if r["decision"] == "post" for i in r["invoice_ids"]]
    assert len(closed) == len(set(closed))
