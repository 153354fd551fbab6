"""Sketch-based distinct counts against exact counts."""

from pyspark.sql import functions as F

from clearwell.operators import monitoring as mon


def test_estimates_close_and_exact_when_small(spark):
    rows = []
    for a, n in ((1, 7), (2, 99), (3, 2500), (4, 40000)):
        rows += [(a, 10_000_000 * a + i % n, "2021-03-05 10:00:00") for i in range(n * 2)]
    pred = spark.createDataFrame(rows, "account_id bigint, payment_hdr_id bigint, created_at string").withColumn(
        "created_at", F.col("created_at").cast("timestamp_ntz"))
    outcomes = pred.withColumn("error_code", F.lit(54)).filter(F.col("payment_hdr_id") % 2 == 0)
    got = {r["account_id"]: r for r in mon.approx_distinct_payments(pred, outcomes).collect()}
    exact = {1: 7, 2: 99, 3: 2500, 4: 40000}
    for a, n in exact.items():
        est = got[a]["predicted_est"]
        if n < 100:
            assert est == n
        else:
            assert abs(est - n) <= 0.05 * n
