"""Daily paper-cheque counts per account, kept current as scans arrive.

A streaming aggregation by (account, day) with no watermark: a scan
counts however late it arrives. The state is one row per account and day,
small by construction; changed rows are upserted into the counts table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearwell.operators.cheques import ACCEPTED_UPLOAD_STATUSES, paper_cheque
from clearwell.session import work_dir
from clearwell.streaming.common import stream_table, upsert_by_key

KEY = ["account_id", "day"]


def start_cheque_monitoring(spark: SparkSession, folder: str, root: str, max_files: int | None = None):
    scans = stream_table(spark, folder, "cheque_scans", max_files)
    failed = F.col("upload_status").isNotNull() & ~F.col("upload_status").isin(ACCEPTED_UPLOAD_STATUSES)
    counts = (
        scans.filter(paper_cheque())
        .groupBy("account_id", F.to_date("created_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("total"), F.count_if(failed).alias("failed"))
    )
    table = os.path.join(root, "counts")
    return (
        counts.writeStream.outputMode("update").option("checkpointLocation", os.path.join(root, "_ck"))
        .foreachBatch(lambda df, _: upsert_by_key(df, table, KEY))
        .trigger(availableNow=True).start()
    )


def stream_cheque_monitoring(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Runs the counts over the scan files present; returns the counts table."""
    root = root or work_dir(spark, "cheque-monitoring")
    start_cheque_monitoring(spark, folder, root).awaitTermination()
    return spark.read.parquet(os.path.join(root, "counts")).select("account_id", "day", "total", "failed")
