"""OCR page documents stored as JSON files, one page per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The page document: cheque, page, sections and rows of recognised words.
PAGE_DOCUMENT_SCHEMA = (
    "account_id bigint, ocr_header_id bigint, cheque struct<number:string, amount:decimal(18,2)>, "
    "page struct<number:int, type:string, n_rows:int>, sections array<struct<n_rows:int, n_chars:int>>, "
    "rows array<struct<row_number:int, n_chars:int, distance_from_top:double, distance_from_left:double, "
    "line_class:string, words:array<struct<value:string, resolved_value:string, tag:string, row_number:int, "
    "box:struct<left:int, right:int, top:int, bottom:int>>>>>, _corrupt string"
)


def read_page_documents(spark: SparkSession, root: str, pattern: str = "*.json") -> tuple[DataFrame, DataFrame]:
    """Page documents under ``root`` (searched recursively) and the unreadable files.

    Returns ``(pages, unreadable)``: pages carry ``file_path`` relative to
    ``root``; ``unreadable`` lists the files that did not parse, so a job can
    count and report them instead of failing.
    """
    raw = (
        spark.read.schema(PAGE_DOCUMENT_SCHEMA)
        .option("multiLine", True).option("recursiveFileLookup", True).option("pathGlobFilter", pattern)
        .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_corrupt")
        .json(root)
        .withColumn("_path", F.col("_metadata.file_path"))
    )
    prefix = F.regexp_replace(F.lit(root.rstrip("/")), "^file:", "")
    rel = F.regexp_replace(F.regexp_replace(F.col("_path"), "^file:", ""), F.concat(F.lit("^"), prefix, F.lit("/")), "")
    bad = F.col("_corrupt").isNotNull() | F.col("cheque").isNull() & F.col("rows").isNull()
    pages = raw.filter(~bad).select(rel.alias("file_path"), "account_id", "ocr_header_id", "cheque", "page", "sections", "rows")
    unreadable = raw.filter(bad).select(rel.alias("file_path"))
    return pages, unreadable


def write_page_documents(pages: DataFrame, root: str) -> None:
    """Writes pages as JSON lines partitioned by account (for exchange and tests)."""
    pages.write.partitionBy("account_id").json(root)
