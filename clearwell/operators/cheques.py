"""Cheque monitoring: per account and period, how many paper cheques were
scanned, failed upload, were handled by the line-item model, were cleared
by it, and needed a person to correct them.

Every count is a grouped aggregate over one table, restricted by semi
joins on remittance id, so each count is one shuffle of a narrow key set.
Periods are half-open, ``[start, end)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clearwell.functions.common import in_period

# Upload statuses that do not count as a failed cheque.
ACCEPTED_UPLOAD_STATUSES = ["Success", "Customer Master not found", "AR Check Failed"]
LINE_MODEL = "LINE_MODEL"
LINE_CAPTURE = "ML_LINE"
COUNTS = ["total", "failed", "processed", "cleared", "with_intervention", "complete"]


def paper_cheque() -> Column:
    """A scanned cheque with an amount and no e-mail attachment."""
    return (F.col("cheque_amount") != 0) & F.col("attachment_id").isNull()


def _by(period_col: Column | None, keys: list[str]):
    return keys if period_col is None else [*keys, period_col.alias("month")]


def cheque_counts(scans, headers, items, edits, start=None, end=None, monthly: bool = False) -> DataFrame:
    """The six cheque counts per account (and month when ``monthly``)."""
    def when(df, c="created_at"):
        if monthly:
            return df, F.trunc(F.col(c).cast("date"), "month")
        return df.filter(in_period(c, start, end, "left")), None

    sc, m = when(scans)
    paper = sc.filter(paper_cheque())
    failed = F.col("upload_status").isNotNull() & ~F.col("upload_status").isin(ACCEPTED_UPLOAD_STATUSES)
    c1 = paper.groupBy(*_by(m, ["account_id"])).agg(
        F.count(F.lit(1)).alias("total"), F.count_if(failed).alias("failed")
    )
    hd, m2 = when(headers)
    hd = hd.filter((F.col("lookup_algorithm") == LINE_MODEL) & F.col("attachment_id").isNull() & (F.col("payment_amount") != 0))
    per_rem = scans.filter(F.col("remittance_id").isNotNull()).groupBy("remittance_id").agg(F.count(F.lit(1)).alias("_scans"))
    c2 = hd.join(per_rem, "remittance_id").groupBy(*_by(m2, ["account_id"])).agg(F.sum("_scans").alias("processed"))
    it, m3 = when(items)
    cleared_set = it.filter(F.col("algorithm") == LINE_CAPTURE).select(
        "remittance_id", *([m3.alias("month")] if monthly else [])
    ).distinct()
    c3 = headers.join(cleared_set, "remittance_id").groupBy(*(["account_id", "month"] if monthly else ["account_id"])).agg(
        F.count(F.lit(1)).alias("cleared")
    )
    changed = F.col("old_value").isNotNull() & F.col("new_value").isNotNull() & (F.col("old_value") != F.col("new_value"))
    ed = edits.filter(changed).select("account_id", "remittance_id")
    c4 = ed.join(cleared_set, "remittance_id").groupBy(*(["account_id", "month"] if monthly else ["account_id"])).agg(
        F.countDistinct("remittance_id").alias("with_intervention")
    )
    keys = ["account_id", "month"] if monthly else ["account_id"]
    out = c1.join(c2, keys, "full").join(c3, keys, "full").join(c4, keys, "full")
    out = out.select(*keys, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in COUNTS[:-1]])
    return out.withColumn("complete", F.col("cleared") - F.col("with_intervention"))


def cheque_report(scans, headers, items, edits, start="2021-01-01", end="2021-04-01") -> DataFrame:
    """Per-account cheque counts for ``[start, end)``."""
    return cheque_counts(scans, headers, items, edits, start, end)


def cheque_report_by_month(scans, headers, items, edits) -> DataFrame:
    """The cheque counts for every account and calendar month at once."""
    return cheque_counts(scans, headers, items, edits, monthly=True)


# Equivalent SQL (DuckDB dialect, tables as views under their names), default period.

def cheque_report_sql(start: str = "2021-01-01", end: str = "2021-04-01") -> str:
    """Equivalent SQL of :func:`cheque_report` for ``[start, end)``."""
    return """
WITH period AS (SELECT TIMESTAMP '{start}' AS s, TIMESTAMP '{end}' AS e),
paper AS (
  SELECT c.* FROM cheque_scans c, period
  WHERE c.cheque_amount <> 0 AND c.attachment_id IS NULL AND c.created_at >= s AND c.created_at < e
),
c1 AS (
  SELECT account_id, COUNT(*) AS total,
         COUNT(*) FILTER (WHERE upload_status IS NOT NULL
                          AND upload_status NOT IN ('Success', 'Customer Master not found', 'AR Check Failed')) AS failed
  FROM paper GROUP BY account_id
),
c2 AS (
  SELECT h.account_id, COUNT(*) AS processed
  FROM remit_headers h, period JOIN cheque_scans c ON c.remittance_id = h.remittance_id
  WHERE h.lookup_algorithm = 'LINE_MODEL' AND h.attachment_id IS NULL AND h.payment_amount <> 0
    AND h.created_at >= s AND h.created_at < e
  GROUP BY h.account_id
),
cleared_set AS (
  SELECT DISTINCT remittance_id FROM remit_items, period
  WHERE algorithm = 'ML_LINE' AND created_at >= s AND created_at < e
),
c3 AS (
  SELECT account_id, COUNT(*) AS cleared FROM remit_headers
  WHERE remittance_id IN (SELECT remittance_id FROM cleared_set) GROUP BY account_id
),
c4 AS (
  SELECT account_id, COUNT(DISTINCT remittance_id) AS with_intervention FROM remit_edits
  WHERE old_value <> new_value AND remittance_id IN (SELECT remittance_id FROM cleared_set)
  GROUP BY account_id
),
k AS (SELECT account_id FROM c1 UNION SELECT account_id FROM c2 UNION SELECT account_id FROM c3 UNION SELECT account_id FROM c4)
SELECT k.account_id, COALESCE(total, 0) AS total, COALESCE(failed, 0) AS failed, COALESCE(processed, 0) AS processed,
       COALESCE(cleared, 0) AS cleared, COALESCE(with_intervention, 0) AS with_intervention,
       COALESCE(cleared, 0) - COALESCE(with_intervention, 0) AS complete
FROM k LEFT JOIN c1 USING (account_id) LEFT JOIN c2 USING (account_id) LEFT JOIN c3 USING (account_id) LEFT JOIN c4 USING (account_id)
""".format(start=start, end=end)


CHEQUE_REPORT_SQL = cheque_report_sql()

CHEQUE_REPORT_BY_MONTH_SQL = """
WITH paper AS (
  SELECT *, date_trunc('month', created_at)::DATE AS month FROM cheque_scans
  WHERE cheque_amount <> 0 AND attachment_id IS NULL
),
c1 AS (
  SELECT account_id, month, COUNT(*) AS total,
         COUNT(*) FILTER (WHERE upload_status IS NOT NULL
                          AND upload_status NOT IN ('Success', 'Customer Master not found', 'AR Check Failed')) AS failed
  FROM paper GROUP BY ALL
),
c2 AS (
  SELECT h.account_id, date_trunc('month', h.created_at)::DATE AS month, COUNT(*) AS processed
  FROM remit_headers h JOIN cheque_scans c ON c.remittance_id = h.remittance_id
  WHERE h.lookup_algorithm = 'LINE_MODEL' AND h.attachment_id IS NULL AND h.payment_amount <> 0
  GROUP BY ALL
),
cleared_set AS (
  SELECT DISTINCT remittance_id, date_trunc('month', created_at)::DATE AS month FROM remit_items WHERE algorithm = 'ML_LINE'
),
c3 AS (
  SELECT h.account_id, s.month, COUNT(*) AS cleared FROM remit_headers h JOIN cleared_set s USING (remittance_id) GROUP BY ALL
),
c4 AS (
  SELECT e.account_id, s.month, COUNT(DISTINCT e.remittance_id) AS with_intervention
  FROM remit_edits e JOIN cleared_set s USING (remittance_id) WHERE e.old_value <> e.new_value GROUP BY ALL
),
k AS (SELECT account_id, month FROM c1 UNION SELECT account_id, month FROM c2 UNION SELECT account_id, month FROM c3
      UNION SELECT account_id, month FROM c4)
SELECT k.account_id, k.month, COALESCE(total, 0) AS total, COALESCE(failed, 0) AS failed,
       COALESCE(processed, 0) AS processed, COALESCE(cleared, 0) AS cleared,
       COALESCE(with_intervention, 0) AS with_intervention, COALESCE(cleared, 0) - COALESCE(with_intervention, 0) AS complete
FROM k LEFT JOIN c1 USING (account_id, month) LEFT JOIN c2 USING (account_id, month)
LEFT JOIN c3 USING (account_id, month) LEFT JOIN c4 USING (account_id, month)
"""
