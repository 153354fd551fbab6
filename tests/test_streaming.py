"""Streaming jobs give the batch answer whatever the batch boundaries, and
resume after a stop without losing or doubling rows."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from clearwell.operators import cheques
from clearwell.streaming import cheque_monitoring, ledger_ingest
from pyspark.sql import functions as F

from conftest import normalise


def split_copy(src_dir, names, parts, upto=None):
    """Copies tables into a fresh folder as ``parts`` files each (the first ``upto`` only)."""
    dst = tempfile.mkdtemp(prefix="stream-src-")
    for name in names:
        t = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
        pq.write_table(t.slice(0, 0), os.path.join(dst, f"{name}.parquet"))
        step = max(1, -(-t.num_rows // parts))
        for i in range(parts if upto is None else upto):
            pq.write_table(t.slice(i * step, step), os.path.join(dst, f"{name}-{i:03d}.parquet"))
    return dst


def add_parts(src_dir, dst, names, parts, start):
    for name in names:
        t = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
        step = max(1, -(-t.num_rows // parts))
        for i in range(start, parts):
            pq.write_table(t.slice(i * step, step), os.path.join(dst, f"{name}-{i:03d}.parquet"))


def test_cheque_counts_resume(spark, data_dir):
    src = split_copy(data_dir, ["cheque_scans"], 4, upto=2)
    root = tempfile.mkdtemp(prefix="stream-root-")
    cheque_monitoring.start_cheque_monitoring(spark, src, root, max_files=1).awaitTermination()
    add_parts(data_dir, src, ["cheque_scans"], 4, 2)
    cheque_monitoring.start_cheque_monitoring(spark, src, root, max_files=1).awaitTermination()
    got = spark.read.parquet(os.path.join(root, "counts")).select("account_id", "day", "total", "failed")
    scans = spark.read.parquet(os.path.join(data_dir, "cheque_scans.parquet"))
    failed = F.col("upload_status").isNotNull() & ~F.col("upload_status").isin(cheques.ACCEPTED_UPLOAD_STATUSES)
    want = scans.filter(cheques.paper_cheque()).groupBy("account_id", F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("total"), F.count_if(failed).alias("failed"))
    assert normalise(got.toPandas()) == normalise(want.toPandas())


def test_ledger_ingest_is_order_free(spark, data_dir):
    src = split_copy(data_dir, ["ledger_extract"], 3)
    a = ledger_ingest.stream_ledger_ingest(spark, src, tempfile.mkdtemp(prefix="stream-root-")).toPandas()
    whole = ledger_ingest.typed_links(spark.read.parquet(os.path.join(data_dir, "ledger_extract.parquet")))
    whole = whole.filter(F.col("invoice_id").isNotNull() & F.col("remittance_id").isNotNull())
    want = whole.groupBy(*ledger_ingest.KEY).agg(*[F.min(c).alias(c) for c in ledger_ingest.VALUES]).toPandas()
    assert normalise(a) == normalise(want)
