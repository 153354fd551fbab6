"""Remittance capture and OCR-page jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearwell.operators import ocr
from clearwell.sources.tables import Tables


def _pages(spark, base):
    return Tables(spark, base).ocr_pages


def flatten_ocr_pages(spark: SparkSession, base: str) -> DataFrame:
    """OCR pages flattened to one row per text line."""
    return ocr.flatten_ocr_pages(_pages(spark, base))


def page_words(spark: SparkSession, base: str) -> DataFrame:
    """OCR pages flattened to one row per recognised word."""
    return ocr.page_words(_pages(spark, base))


def line_layout(spark: SparkSession, base: str) -> DataFrame:
    """Word edges, mean top and bottom, section and tag counts per line."""
    return ocr.line_layout(ocr.page_lines(_pages(spark, base)))


def heading_features(spark: SparkSession, base: str) -> DataFrame:
    """The heading classifier's ten text flags per line."""
    return ocr.heading_features(ocr.page_lines(_pages(spark, base)))


def total_features(spark: SparkSession, base: str) -> DataFrame:
    """The total classifier's three features per line."""
    return ocr.total_features(ocr.page_lines(_pages(spark, base)))


def override_totals(spark: SparkSession, base: str) -> DataFrame:
    """Total lines, promoted where a line carries the cheque amount."""
    return ocr.override_totals(ocr.page_lines(_pages(spark, base)))


def mark_body(spark: SparkSession, base: str) -> DataFrame:
    """Lines in the remittance body of each page."""
    return ocr.mark_body(ocr.page_lines(_pages(spark, base)))


def line_item_features(spark: SparkSession, base: str) -> DataFrame:
    """The line-item classifier's inputs per line."""
    return ocr.line_item_features(ocr.page_lines(_pages(spark, base)))


def _remittance_lines(spark, base):
    return ocr.page_lines(_pages(spark, base), remittance_only=True)


def cell_kinds(spark: SparkSession, base: str) -> DataFrame:
    """Every cell of every remittance line, classified."""
    return ocr.cell_kinds(_remittance_lines(spark, base))


def invoice_columns(spark: SparkSession, base: str) -> DataFrame:
    """Per page, the heading cells naming the invoice or reference number."""
    return ocr.invoice_columns(_pages(spark, base))


def credit_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines describing a credit or short payment."""
    return ocr.credit_lines(_remittance_lines(spark, base))


def amount_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Money amounts written on each remittance line."""
    return ocr.amount_tokens(_remittance_lines(spark, base))


def capture_invoice_numbers(spark: SparkSession, base: str) -> DataFrame:
    """The invoice or reference number of each line item."""
    return ocr.capture_invoice_numbers(ocr.labelled_capture(_pages(spark, base)))


def capture_amounts(spark: SparkSession, base: str) -> DataFrame:
    """The paid amount of each line item."""
    return ocr.capture_amounts(ocr.labelled_capture(_pages(spark, base)))


def wrapped_amounts(spark: SparkSession, base: str, carry: bool = False) -> DataFrame:
    """Amounts of line items that wrapped onto the next line."""
    return ocr.wrapped_amounts(ocr.labelled_capture(_pages(spark, base), carry), carry)


def captured_lines(spark: SparkSession, base: str) -> DataFrame:
    """Captured invoice number and amount per remittance line."""
    return ocr.captured_lines(ocr.labelled_capture(_pages(spark, base)))


def reconcile_cheques(spark: SparkSession, base: str, grain: str = "page") -> DataFrame:
    """Captured lines of pages (or cheques) that add up to the cheque amount."""
    return ocr.reconcile_cheques(ocr.labelled_capture(_pages(spark, base)), grain)


def capture_remittance_lines(spark: SparkSession, base: str) -> DataFrame:
    """Per remittance page: item lines, numbered lines, captured sum, closed."""
    return ocr.page_capture_summary(ocr.labelled_capture(_pages(spark, base)))


def unclosed_cheques(spark: SparkSession, base: str) -> DataFrame:
    """Captured cheques that don't add up, and why."""
    pages = _pages(spark, base)
    return ocr.unclosed_cheques(ocr.labelled_capture(pages), pages)


def capture_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Per account, captured lines naming an invoice of the remittance and its amount."""
    t = Tables(spark, base)
    return ocr.capture_accuracy(ocr.labelled_capture(t.ocr_pages), t.ocr_pages, t.cheque_scans, t.remit_items, t.invoices)


def page_manifest(spark: SparkSession, base: str, month: str = "2021-03") -> DataFrame:
    """OCR page files of a month to fetch."""
    t = Tables(spark, base)
    return ocr.page_manifest(t.ocr_pages, t.cheque_scans, t.remit_headers, month)


def page_assets(spark: SparkSession, base: str, month: str = "2021-03") -> DataFrame:
    """Page file and image paths with flat local names for a month's manifest."""
    return ocr.page_assets(page_manifest(spark, base, month))


def replay_agreement(spark: SparkSession, base: str, month: str = "2021-03-01") -> DataFrame:
    """Per account: do replayed captures close as many cheques as the sheet reports cleared?"""
    t = Tables(spark, base)
    man = page_manifest(spark, base, month[:7]).select("file_path")
    pages = t.ocr_pages.join(man, "file_path", "left_semi")
    closed = (
        ocr.page_capture_summary(ocr.labelled_capture(pages)).filter("closed")
        .join(t.ocr_pages.select("file_path", "account_id"), "file_path")
        .groupBy("account_id").agg(F.countDistinct("cheque_number").alias("closed"))
    )
    sheet = t.account_months.filter(F.col("month") == F.lit(month).cast("date")).select("account_id", F.col("cheques_cleared").alias("cleared"))
    return sheet.join(closed, "account_id", "left").select(
        "account_id", F.coalesce("closed", F.lit(0)).cast("bigint").alias("closed"), "cleared",
        F.when(F.coalesce("closed", F.lit(0)) == F.col("cleared"), "Yes").otherwise("No").alias("matched"),
    )
