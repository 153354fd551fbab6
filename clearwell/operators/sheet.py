"""The uploaded monthly account sheet: match health, cheque clearance status,
analysis history and the account list.

The sheet holds hand-entered text figures, so percents are parsed
defensively: a value counts only when, trimmed, it reads as a number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sheet_number(c: str | Column) -> Column:
    """A sheet cell as a double when, trimmed, it reads as a decimal number; else null."""
    t = F.trim(F.col(c) if isinstance(c, str) else c)
    return F.when(t.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)$"), t.try_cast("double"))


def match_status(pct: Column) -> Column:
    """Green >= 80, Yellow 50-80, Red above 0 and under 50, White at 0."""
    return (
        F.when(pct >= 80, "Green").when(pct >= 50, "Yellow").when(pct > 0, "Red").when(pct == 0, "White")
    )


def account_health(months: DataFrame) -> DataFrame:
    """Account-months with a numeric top-3 percent, classified by it."""
    pct = sheet_number("pct_top3")
    return months.select("account_id", "month", pct.alias("pct")).filter(F.col("pct").isNotNull()).withColumn(
        "status", match_status(F.col("pct"))
    )


def health_by_month(health: DataFrame) -> DataFrame:
    """Accounts per month in each status, zero-filled, in calendar order."""
    return health.groupBy("month").agg(
        *[F.count_if(F.col("status") == s).alias(s.lower()) for s in ("Green", "Yellow", "Red", "White")]
    ).orderBy("month")


def months_in_range(months: DataFrame, start="2021-02-15", end="2021-05-20") -> DataFrame:
    """Sheet rows of the months touched by ``[start, end]``, both end months included."""
    lo = F.trunc(F.lit(start).cast("date"), "month")
    hi = F.trunc(F.lit(end).cast("date"), "month")
    return months.filter(F.col("month").between(lo, hi)).select("account_id", "month", "payments", "pct_top3")


def health_distribution(health: DataFrame) -> DataFrame:
    """Account-months per status, largest first."""
    return health.groupBy("status").agg(F.count(F.lit(1)).alias("rows")).orderBy(F.desc("rows"), "status")


def monthly_overview(months: DataFrame) -> DataFrame:
    """Per month: accounts in each top-3 band and those without a usable figure."""
    pct = sheet_number("pct_top3")
    return months.select("month", pct.alias("pct")).groupBy("month").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_if(F.col("pct") >= 95).alias("band_95"),
        F.count_if((F.col("pct") >= 80) & (F.col("pct") < 95)).alias("band_80"),
        F.count_if((F.col("pct") >= 50) & (F.col("pct") < 80)).alias("band_50"),
        F.count_if(F.col("pct") < 50).alias("band_low"),
        F.count_if(F.col("pct").isNull()).alias("no_figure"),
    ).orderBy("month")


def owner_matches(owner: str) -> Column:
    return F.lower(F.trim(F.col("owner"))) == owner.strip().lower()


def select_accounts(accounts: DataFrame, owner: str | None = "Amber", ids: list[int] | None = None) -> DataFrame:
    """One owner's accounts (case and surrounding blanks ignored), or the
    accounts of an id list -- failing, with the ids named, on unknown ids."""
    if ids is not None:
        wanted = accounts.sparkSession.createDataFrame([(int(i),) for i in ids], "account_id bigint")
        unknown = [r[0] for r in wanted.join(accounts, "account_id", "left_anti").collect()]
        if unknown:
            raise ValueError(f"unknown account ids: {', '.join(str(i) for i in sorted(unknown))}")
        return accounts.filter(F.col("account_id").isin([int(i) for i in ids]))
    return accounts.filter(owner_matches(owner))


def clearance_pct() -> Column:
    return F.when(F.col("cheques_processed") != 0, F.lit(100.0) * F.col("cheques_cleared") / F.col("cheques_processed"))


def cheque_status(total: Column, pct: Column) -> Column:
    """White with no cheques, Grey with nothing processed, then Green > 2, Yellow 1-2, Red < 1."""
    return (
        F.when(total == 0, "White").when(pct.isNull(), "Grey").when(pct > 2, "Green")
        .when(pct >= 1, "Yellow").otherwise("Red")
    )


def clearance_status(months: DataFrame) -> DataFrame:
    """Each sheet month coloured by the share of processed cheques cleared automatically."""
    return months.select("account_id", "month", "cheques_total", clearance_pct().alias("pct")).select(
        "account_id", "month", "pct", cheque_status(F.col("cheques_total"), F.col("pct")).alias("status")
    )


def last_analysis(accounts: DataFrame, months: DataFrame) -> DataFrame:
    """Per account: the last month its cheque capture was analysed, or a note."""
    last = months.filter(F.col("analysed")).groupBy("account_id").agg(F.max("month").alias("last_month"))
    return accounts.select("account_id").join(last, "account_id", "left").select(
        "account_id", "last_month",
        F.coalesce(F.date_format("last_month", "yyyy-MM"), F.lit("Analysis Not Done")).alias("last_analysis"),
    )


def review_queue(accounts: DataFrame, months: DataFrame, owner: str = "Amber", month="2021-06-01") -> DataFrame:
    """An owner's accounts that were Red in ``month`` and never analysed."""
    red = clearance_status(months).filter((F.col("month") == F.lit(month).cast("date")) & (F.col("status") == "Red"))
    never = last_analysis(accounts, months).filter(F.col("last_analysis") == "Analysis Not Done").select("account_id")
    mine = select_accounts(accounts, owner).select("account_id", "account_name")
    return mine.join(red, "account_id").join(never, "account_id", "left_semi").select("account_id", "account_name", "pct")


# Equivalent SQL (DuckDB dialect, tables as views under their names).

ACCOUNT_HEALTH_SQL = """
WITH s AS (
  SELECT account_id, month,
         CASE WHEN regexp_full_match(trim(pct_top3), '[+-]?(\\d+\\.?\\d*|\\.\\d+)') THEN CAST(trim(pct_top3) AS DOUBLE) END AS pct
  FROM account_months
)
SELECT account_id, month, pct,
       CASE WHEN pct >= 80 THEN 'Green' WHEN pct >= 50 THEN 'Yellow' WHEN pct > 0 THEN 'Red' WHEN pct = 0 THEN 'White' END AS status
FROM s WHERE pct IS NOT NULL
"""

MONTHLY_OVERVIEW_SQL = """
WITH s AS (
  SELECT month,
         CASE WHEN regexp_full_match(trim(pct_top3), '[+-]?(\\d+\\.?\\d*|\\.\\d+)') THEN CAST(trim(pct_top3) AS DOUBLE) END AS pct
  FROM account_months
)
SELECT month, COUNT(*) AS accounts,
       COUNT(*) FILTER (WHERE pct >= 95) AS band_95,
       COUNT(*) FILTER (WHERE pct >= 80 AND pct < 95) AS band_80,
       COUNT(*) FILTER (WHERE pct >= 50 AND pct < 80) AS band_50,
       COUNT(*) FILTER (WHERE pct < 50) AS band_low,
       COUNT(*) FILTER (WHERE pct IS NULL) AS no_figure
FROM s GROUP BY month
"""

CLEARANCE_STATUS_SQL = """
WITH s AS (
  SELECT account_id, month, cheques_total,
         CASE WHEN cheques_processed <> 0 THEN 100.0 * cheques_cleared / cheques_processed END AS pct
  FROM account_months
)
SELECT account_id, month, pct,
       CASE WHEN cheques_total = 0 THEN 'White' WHEN pct IS NULL THEN 'Grey' WHEN pct > 2 THEN 'Green'
            WHEN pct >= 1 THEN 'Yellow' ELSE 'Red' END AS status
FROM s
"""

LAST_ANALYSIS_SQL = """
WITH l AS (SELECT account_id, MAX(month) AS last_month FROM account_months WHERE analysed GROUP BY account_id)
SELECT a.account_id, l.last_month, COALESCE(strftime(l.last_month, '%Y-%m'), 'Analysis Not Done') AS last_analysis
FROM accounts a LEFT JOIN l ON l.account_id = a.account_id
"""

HEALTH_BY_MONTH_SQL = f"""
SELECT month, COUNT(*) FILTER (WHERE status = 'Green') AS green, COUNT(*) FILTER (WHERE status = 'Yellow') AS yellow,
       COUNT(*) FILTER (WHERE status = 'Red') AS red, COUNT(*) FILTER (WHERE status = 'White') AS white
FROM ({ACCOUNT_HEALTH_SQL}) GROUP BY month
"""

HEALTH_DISTRIBUTION_SQL = f"""
SELECT status, COUNT(*) AS rows FROM ({ACCOUNT_HEALTH_SQL}) GROUP BY status
"""

MONTHS_IN_RANGE_SQL = """
SELECT account_id, month, payments, pct_top3 FROM account_months
WHERE month BETWEEN DATE '2021-02-01' AND DATE '2021-05-01'
"""

SELECT_ACCOUNTS_SQL = """
SELECT * FROM accounts WHERE lower(trim(owner)) = 'amber'
"""

REVIEW_QUEUE_SQL = f"""
WITH c AS ({CLEARANCE_STATUS_SQL}), l AS ({LAST_ANALYSIS_SQL})
SELECT a.account_id, a.account_name, c.pct
FROM accounts a JOIN c ON c.account_id = a.account_id AND c.month = DATE '2021-06-01' AND c.status = 'Red'
JOIN l ON l.account_id = a.account_id AND l.last_analysis = 'Analysis Not Done'
WHERE lower(trim(a.owner)) = 'amber'
"""
