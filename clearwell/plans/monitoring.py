"""Match-monitoring, sheet and cheque-monitoring jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearwell.operators import cheques as chq
from clearwell.operators import monitoring as mon
from clearwell.operators import sheet
from clearwell.sources.tables import Tables

P = mon.PERIOD


def _t(spark, base):
    return Tables(spark, base)


def top_predictions(spark: SparkSession, base: str, start=P[0], end=P[1]) -> DataFrame:
    """Candidate sets in the top three probability tiers of each prediction of the period."""
    return mon.top_predictions(_t(spark, base).pred_subsets, start, end)


def actual_settlements(spark: SparkSession, base: str, start=P[0], end=P[1]) -> DataFrame:
    """The invoices that really settled each payment predicted in the period."""
    t = _t(spark, base)
    return mon.actual_settlements(t.pred_subsets, t.invoices, t.remit_items, t.remit_headers, start, end)


def error_payment_counts(spark: SparkSession, base: str, start=P[0], end=P[1]) -> DataFrame:
    """Distinct payments per account the matching service failed with error 54."""
    return mon.error_payment_counts(_t(spark, base).match_outcomes, start, end)


def result_code_counts(spark: SparkSession, base: str, start=P[0], end=P[1]) -> DataFrame:
    """Distinct row-count-limit failures and OP payments per account."""
    return mon.result_code_counts(_t(spark, base).match_outcomes, start, end)


def hit_at_k(spark: SparkSession, base: str, start=P[0], end=P[1]) -> DataFrame:
    """Best rank at which a top candidate held all settled invoices, per payment."""
    t = _t(spark, base)
    return mon.hit_at_k(t.pred_subsets, t.invoices, t.remit_items, t.remit_headers, start, end)


def topk_report(spark: SparkSession, base: str, start=P[0], end=P[1]) -> DataFrame:
    """Per-account top-1/2/3 accuracy report."""
    t = _t(spark, base)
    return mon.topk_report(t.pred_subsets, t.invoices, t.remit_items, t.remit_headers, t.match_outcomes, t.accounts, start, end)


def topk_report_by_month(spark: SparkSession, base: str) -> DataFrame:
    """The top-k report for every account and month."""
    t = _t(spark, base)
    return mon.topk_report_by_month(t.pred_subsets, t.invoices, t.remit_items, t.remit_headers, t.match_outcomes)


def diagnose_accounts(spark: SparkSession, base: str, start=P[0], end=P[1]) -> DataFrame:
    """Why an account's top-k row is missing or weak."""
    t = _t(spark, base)
    return mon.diagnose_accounts(t.pred_subsets, t.invoices, t.remit_items, t.remit_headers, t.match_outcomes, t.accounts, start, end)


def accounts_at_risk(spark: SparkSession, base: str, start=P[0], end=P[1]) -> DataFrame:
    """Accounts under 80 percent top-3 accuracy."""
    return mon.accounts_at_risk(topk_report(spark, base, start, end))


def missed_payments(spark: SparkSession, base: str, start=P[0], end=P[1]) -> DataFrame:
    """Payments missed at k = 3 and whether their amounts balance."""
    t = _t(spark, base)
    return mon.missed_payments(t.pred_subsets, t.invoices, t.remit_items, t.remit_headers, start, end)


def find_true_candidate(spark: SparkSession, base: str, start=P[0], end=P[1]) -> DataFrame:
    """The logged candidate equal to the true set of each balanced miss."""
    t = _t(spark, base)
    missed = mon.missed_payments(t.pred_subsets, t.invoices, t.remit_items, t.remit_headers, start, end)
    return mon.find_true_candidate(missed, t.pred_subsets, t.invoices, t.remit_items, t.remit_headers, start, end)


def tier_representatives(spark: SparkSession, base: str, start=P[0], end=P[1]) -> DataFrame:
    """One representative candidate per probability tier of each payment."""
    return mon.tier_representatives(_t(spark, base).pred_subsets, start, end)


def miss_analysis(spark: SparkSession, base: str, start=P[0], end=P[1]) -> DataFrame:
    """Every top-3 miss of the period with its reason."""
    t = _t(spark, base)
    missed = mon.missed_payments(t.pred_subsets, t.invoices, t.remit_items, t.remit_headers, start, end)
    truth = mon.find_true_candidate(missed, t.pred_subsets, t.invoices, t.remit_items, t.remit_headers, start, end)
    return mon.miss_analysis(missed, truth, mon.tier_representatives(t.pred_subsets, start, end))


def compare_features(spark: SparkSession, base: str, start=P[0], end=P[1]) -> DataFrame:
    """Model inputs of the predicted and the true candidate of each low-ranked miss."""
    return mon.compare_features(miss_analysis(spark, base, start, end), _t(spark, base).request_log)


def approx_distinct_payments(spark: SparkSession, base: str) -> DataFrame:
    """Sketch-based monthly counts of distinct predicted and failed payments."""
    t = _t(spark, base)
    return mon.approx_distinct_payments(t.pred_subsets, t.match_outcomes)


def _labelled(spark, base):
    t = _t(spark, base)
    return mon.labelled_predictions(t.pred_subsets, t.invoices, t.remit_items, t.remit_headers)


def pick_best(spark: SparkSession, base: str) -> DataFrame:
    """Every candidate tied at its payment's highest probability, marked."""
    return mon.pick_best(_t(spark, base).pred_subsets)


def confusion_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Confusion counts of logged predictions before and after picking."""
    return mon.confusion_matrix(_labelled(spark, base))


def classification_report(spark: SparkSession, base: str) -> DataFrame:
    """Per-class precision, recall and F-measure of picked candidates."""
    return mon.classification_report(_labelled(spark, base))


def binary_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy, F-measure and hard-label AUC of picked candidates."""
    return mon.binary_metrics(_labelled(spark, base))


def payment_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Payment-level matching accuracy per account."""
    return mon.payment_accuracy(_labelled(spark, base))


def scoring_requests(spark: SparkSession, base: str) -> DataFrame:
    """One nested scoring request per predicted payment."""
    t = _t(spark, base)
    return mon.scoring_requests(t.pred_subsets, t.invoices, t.remit_headers, t.payments)


def expected_responses(spark: SparkSession, base: str) -> DataFrame:
    """The expected scoring answer of each logged candidate."""
    return mon.expected_responses(_labelled(spark, base), _t(spark, base).pred_subsets)


def account_health(spark: SparkSession, base: str) -> DataFrame:
    """Sheet account-months classified by top-3 accuracy."""
    return sheet.account_health(_t(spark, base).account_months)


def health_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Accounts per month in each health status."""
    return sheet.health_by_month(account_health(spark, base))


def months_in_range(spark: SparkSession, base: str, start="2021-02-15", end="2021-05-20") -> DataFrame:
    """Sheet rows of the months a date range touches."""
    return sheet.months_in_range(_t(spark, base).account_months, start, end)


def health_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Account-months per health status, largest first."""
    return sheet.health_distribution(account_health(spark, base))


def monthly_overview(spark: SparkSession, base: str) -> DataFrame:
    """Per month, accounts in each top-3 accuracy band."""
    return sheet.monthly_overview(_t(spark, base).account_months)


def select_accounts(spark: SparkSession, base: str, owner: str = "Amber", ids=None) -> DataFrame:
    """One owner's accounts, or a list of ids (unknown ids fail)."""
    return sheet.select_accounts(_t(spark, base).accounts, owner, ids)


def clearance_status(spark: SparkSession, base: str) -> DataFrame:
    """Sheet account-months coloured by automatic cheque clearance."""
    return sheet.clearance_status(_t(spark, base).account_months)


def last_analysis(spark: SparkSession, base: str) -> DataFrame:
    """The last month each account's cheque capture was analysed."""
    t = _t(spark, base)
    return sheet.last_analysis(t.accounts, t.account_months)


def review_queue(spark: SparkSession, base: str, owner: str = "Amber", month="2021-06-01") -> DataFrame:
    """An owner's Red, never-analysed accounts of a month."""
    t = _t(spark, base)
    return sheet.review_queue(t.accounts, t.account_months, owner, month)


def cheque_report(spark: SparkSession, base: str, start="2021-01-01", end="2021-04-01") -> DataFrame:
    """Per-account cheque monitoring counts."""
    t = _t(spark, base)
    return chq.cheque_report(t.cheque_scans, t.remit_headers, t.remit_items, t.remit_edits, start, end)


def cheque_report_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Cheque monitoring counts per account and month."""
    t = _t(spark, base)
    return chq.cheque_report_by_month(t.cheque_scans, t.remit_headers, t.remit_items, t.remit_edits)


def account_scorecard(spark: SparkSession, base: str) -> DataFrame:
    """One monitoring row per account: match accuracy, errors, diagnosis and cheque clearance."""
    t = _t(spark, base)
    rep = topk_report(spark, base, "2021-01-01", "2021-07-01").select("account_id", "payments", "pct_top3", "prlf")
    diag = diagnose_accounts(spark, base, "2021-01-01", "2021-07-01").select("account_id", "diagnosis")
    chk = cheque_report(spark, base, "2021-01-01", "2021-07-01").select("account_id", "total", "processed", "cleared", "complete")
    out = t.accounts.select("account_id", "account_name").join(rep, "account_id", "left").join(diag, "account_id", "left").join(chk, "account_id", "left")
    out = out.select(
        "account_id", "account_name", "payments", "pct_top3", "prlf",
        sheet.match_status(F.col("pct_top3")).alias("match_status"), "diagnosis",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("total", "processed", "cleared", "complete")],
    )
    pct = F.when(F.col("processed") != 0, F.lit(100.0) * F.col("cleared") / F.col("processed"))
    return out.select(
        "account_id", "account_name", "payments", "pct_top3", "prlf", "match_status", "diagnosis",
        "processed", "cleared", "complete", pct.alias("cheque_pct"),
        sheet.cheque_status(F.col("total"), pct).alias("cheque_status"),
    )


def logged_requests(spark: SparkSession, base: str) -> DataFrame:
    """The logged scoring request of each payment in its account's latest job, as JSON and parsed."""
    return mon.logged_requests(_t(spark, base).request_log)
