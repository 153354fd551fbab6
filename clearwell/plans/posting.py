"""Posting jobs over a folder of tables: proposals, thresholds, cheques, and the state of the scoring model behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clearwell.operators import ocr
from clearwell.operators import posting as post
from clearwell.plans import matching
from clearwell.session import work_dir
from clearwell.sources.tables import Tables, write_partitioned


def _written(decided: DataFrame, path: str | None, name: str) -> DataFrame:
    """The rows as written, in one folder for each decision: ``decision=post`` has the postings, the others what is left to a person."""
    path = path or work_dir(decided.sparkSession, name)
    write_partitioned(decided, path, ["decision"])
    return decided.sparkSession.read.schema(decided.schema).parquet(path).select(*decided.columns)


def posting_proposals(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Which invoices each predicted payment closes, and which payments a person must decide; also written to ``path``, by decision."""
    t = Tables(spark, base)
    return _written(post.posting_proposals(t.pred_subsets, t.invoices, t.remit_headers), path, "proposals")


def posting_run(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Which invoices each payment closes by its prediction and its captured cheques together; also written to ``path``, by decision."""
    t = Tables(spark, base)
    proposals = post.posting_proposals(t.pred_subsets, t.invoices, t.remit_headers)
    return _written(post.posting_run(proposals, post_captured_cheques(spark, base), t.ocr_pages, t.cheque_scans, t.remit_headers), path, "postings")


def payment_trail(spark: SparkSession, base: str) -> DataFrame:
    """Every payment traced from its scan to its settlement, and whether it was captured without a person."""
    t = Tables(spark, base)
    return post.payment_trail(t.payments, t.remit_headers, t.cheque_scans, t.remit_items, t.remit_edits, t.pred_subsets, t.request_log, t.match_outcomes)


def posting_thresholds(spark: SparkSession, base: str) -> DataFrame:
    """Payments posted untouched at each probability cut-off, and how many of them rightly."""
    t = Tables(spark, base)
    return post.posting_thresholds(t.pred_subsets, t.invoices, t.remit_items, t.remit_headers)


def post_captured_cheques(spark: SparkSession, base: str) -> DataFrame:
    """The ledger invoice behind every captured line of the cheques that add up."""
    t = Tables(spark, base)
    return post.post_captured_cheques(ocr.closed_lines(ocr.labelled_capture(t.ocr_pages), "cheque"), t.invoices)


def model_version_report(spark: SparkSession, base: str) -> DataFrame:
    """How often each version of an account's model had the true invoices among its top candidates."""
    t = Tables(spark, base)
    return post.model_version_report(t.request_log, t.pred_subsets, t.invoices, t.remit_items, t.remit_headers)


def feature_drift(spark: SparkSession, base: str) -> DataFrame:
    """How far the feature values sent to the model have moved from its training table."""
    return post.feature_drift(Tables(spark, base).request_log, matching.candidate_features(spark, base))
