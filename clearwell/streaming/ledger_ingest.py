"""Continuous ingest of ledger export files into a typed ledger table.

Rows are typed as in cleaning (no account-level imputation). A link is keyed
by (invoice_id, remittance_id); repeated links fold into one row holding,
per column, the smallest non-null value seen. That fold is a streaming
aggregation, so the result does not depend on arrival order or batch size,
and each batch's changed keys are upserted into the table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearwell.operators.ledger import parse_ledger
from clearwell.session import work_dir
from clearwell.streaming.common import stream_table, upsert_by_key

KEY = ["invoice_id", "remittance_id"]
VALUES = ["account_id", "customer", "invoice_number", "invoice_amount", "invoice_date", "payment_hdr_id",
          "payment_amount", "item_amount", "effective_date", "item_deleted"]


def typed_links(raw: DataFrame) -> DataFrame:
    p = parse_ledger(raw)
    return p.select(*KEY, *VALUES)


def start_ledger_ingest(spark: SparkSession, folder: str, root: str, max_files: int | None = None):
    """Starts the ingest of ``ledger_extract`` files in ``folder``; state and
    outputs live under ``root``. Returns the two streaming queries."""
    rows = typed_links(stream_table(spark, folder, "ledger_extract", max_files))
    good = rows.filter(F.col("invoice_id").isNotNull() & F.col("remittance_id").isNotNull())
    bad = rows.filter(F.col("invoice_id").isNull() | F.col("remittance_id").isNull()).withColumn(
        "reason", F.when(F.col("invoice_id").isNull(), "null_invoice_id").otherwise("null_remittance_id")
    )
    folded = good.groupBy(*KEY).agg(*[F.min(c).alias(c) for c in VALUES])
    table = os.path.join(root, "ledger")
    q1 = (
        folded.writeStream.outputMode("update")
        .option("checkpointLocation", os.path.join(root, "_ck_ledger"))
        .foreachBatch(lambda df, _: upsert_by_key(df, table, KEY))
        .trigger(availableNow=True).start()
    )
    q2 = (
        bad.writeStream.format("parquet").option("path", os.path.join(root, "quarantine"))
        .option("checkpointLocation", os.path.join(root, "_ck_quarantine"))
        .trigger(availableNow=True).start()
    )
    return q1, q2


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(os.path.join(root, "ledger")).select(*KEY, *VALUES)


def stream_ledger_ingest(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Runs the ingest over the files present and returns the ledger table."""
    root = root or work_dir(spark, "ledger-ingest")
    for q in start_ledger_ingest(spark, folder, root):
        q.awaitTermination()
    return read_ledger(spark, root)
