"""Jobs whose result SQL can state exactly, checked against DuckDB on the same tables."""

import pytest

from clearwell.operators import cheques, history, ledger, monitoring, ocr, posting, sheet
from clearwell.plans import capture as cap_jobs
from clearwell.plans import matching, monitoring as mon_jobs, posting as post_jobs

from conftest import normalise

CASES = [
    ("error_payment_counts", mon_jobs.error_payment_counts, monitoring.ERROR_PAYMENT_COUNTS_SQL),
    ("result_code_counts", mon_jobs.result_code_counts, monitoring.RESULT_CODE_COUNTS_SQL),
    ("top_predictions", mon_jobs.top_predictions, monitoring.TOP_PREDICTIONS_SQL),
    ("tier_representatives", mon_jobs.tier_representatives, monitoring.TIER_REPRESENTATIVES_SQL),
    ("pick_best", mon_jobs.pick_best, monitoring.PICK_BEST_SQL),
    ("hit_at_k", mon_jobs.hit_at_k, monitoring.HIT_AT_K_SQL),
    ("account_health", mon_jobs.account_health, sheet.ACCOUNT_HEALTH_SQL),
    ("monthly_overview", mon_jobs.monthly_overview, sheet.MONTHLY_OVERVIEW_SQL),
    ("clearance_status", mon_jobs.clearance_status, sheet.CLEARANCE_STATUS_SQL),
    ("last_analysis", mon_jobs.last_analysis, sheet.LAST_ANALYSIS_SQL),
    ("cheque_report", mon_jobs.cheque_report, cheques.CHEQUE_REPORT_SQL),
    ("cheque_report_by_month", mon_jobs.cheque_report_by_month, cheques.CHEQUE_REPORT_BY_MONTH_SQL),
    ("topk_report_by_month", mon_jobs.topk_report_by_month, monitoring.TOPK_REPORT_BY_MONTH_SQL),
    ("partial_payments", matching.partial_payments, ledger.PARTIAL_PAYMENTS_SQL),
    ("multi_customer_payments", matching.multi_customer_payments, ledger.MULTI_CUSTOMER_PAYMENTS_SQL),
    ("extract_ledger", matching.extract_ledger, ledger.EXTRACT_LEDGER_SQL),
    ("clean_ledger", matching.clean_ledger, ledger.CLEAN_LEDGER_SQL),
    ("actual_settlements", mon_jobs.actual_settlements, monitoring.ACTUAL_SETTLEMENTS_SQL),
    ("topk_report", mon_jobs.topk_report, monitoring.TOPK_REPORT_SQL),
    ("accounts_at_risk", mon_jobs.accounts_at_risk, monitoring.ACCOUNTS_AT_RISK_SQL),
    ("diagnose_accounts", mon_jobs.diagnose_accounts, monitoring.DIAGNOSE_ACCOUNTS_SQL),
    ("missed_payments", mon_jobs.missed_payments, monitoring.MISSED_PAYMENTS_SQL),
    ("payment_accuracy", mon_jobs.payment_accuracy, monitoring.PAYMENT_ACCURACY_SQL),
    ("confusion_matrix", mon_jobs.confusion_matrix, monitoring.CONFUSION_MATRIX_SQL),
    ("binary_metrics", mon_jobs.binary_metrics, monitoring.BINARY_METRICS_SQL),
    ("health_by_month", mon_jobs.health_by_month, sheet.HEALTH_BY_MONTH_SQL),
    ("health_distribution", mon_jobs.health_distribution, sheet.HEALTH_DISTRIBUTION_SQL),
    ("months_in_range", mon_jobs.months_in_range, sheet.MONTHS_IN_RANGE_SQL),
    ("select_accounts", mon_jobs.select_accounts, sheet.SELECT_ACCOUNTS_SQL),
    ("review_queue", mon_jobs.review_queue, sheet.REVIEW_QUEUE_SQL),
    ("expected_responses", mon_jobs.expected_responses, monitoring.EXPECTED_RESPONSES_SQL),
    ("find_true_candidate", mon_jobs.find_true_candidate, monitoring.FIND_TRUE_CANDIDATE_SQL),
    ("miss_analysis", mon_jobs.miss_analysis, monitoring.MISS_ANALYSIS_SQL),
    ("account_scorecard", mon_jobs.account_scorecard, monitoring.ACCOUNT_SCORECARD_SQL),
    ("credit_lines", cap_jobs.credit_lines, ocr.CREDIT_LINES_SQL),
    ("override_totals", cap_jobs.override_totals, ocr.OVERRIDE_TOTALS_SQL),
    ("invoice_columns", cap_jobs.invoice_columns, ocr.INVOICE_COLUMNS_SQL),
    ("heading_features", cap_jobs.heading_features, ocr.HEADING_FEATURES_SQL),
    ("amount_tokens", cap_jobs.amount_tokens, ocr.AMOUNT_TOKENS_SQL),
    ("cell_kinds", cap_jobs.cell_kinds, ocr.CELL_KINDS_SQL),
    ("line_item_features", cap_jobs.line_item_features, ocr.LINE_ITEM_FEATURES_SQL),
    ("capture_amounts", cap_jobs.capture_amounts, ocr.CAPTURE_AMOUNTS_SQL),
    ("capture_invoice_numbers", cap_jobs.capture_invoice_numbers, ocr.CAPTURE_INVOICE_NUMBERS_SQL),
    ("wrapped_amounts", cap_jobs.wrapped_amounts, ocr.WRAPPED_AMOUNTS_SQL),
    ("captured_lines", cap_jobs.captured_lines, ocr.CAPTURED_LINES_SQL),
    ("capture_remittance_lines", cap_jobs.capture_remittance_lines, ocr.CAPTURE_REMITTANCE_LINES_SQL),
    ("reconcile_cheques", cap_jobs.reconcile_cheques, ocr.RECONCILE_CHEQUES_SQL),
    ("replay_agreement", cap_jobs.replay_agreement, ocr.REPLAY_AGREEMENT_SQL),
    ("capture_accuracy", cap_jobs.capture_accuracy, ocr.CAPTURE_ACCURACY_SQL),
    ("flatten_ocr_pages", cap_jobs.flatten_ocr_pages, ocr.FLATTEN_OCR_PAGES_SQL),
    ("page_words", cap_jobs.page_words, ocr.PAGE_WORDS_SQL),
    ("total_features", cap_jobs.total_features, ocr.TOTAL_FEATURES_SQL),
    ("mark_body", cap_jobs.mark_body, ocr.MARK_BODY_SQL),
    ("page_manifest", cap_jobs.page_manifest, ocr.PAGE_MANIFEST_SQL),
    ("page_assets", cap_jobs.page_assets, ocr.PAGE_ASSETS_SQL),
    ("posting_proposals", post_jobs.posting_proposals, posting.POSTING_PROPOSALS_SQL),
    ("posting_thresholds", post_jobs.posting_thresholds, posting.POSTING_THRESHOLDS_SQL),
    ("build_history", matching.build_history, history.BUILD_HISTORY_SQL),
    ("build_scoring_history", matching.build_scoring_history, history.BUILD_SCORING_HISTORY_SQL),
    ("customer_profiles", matching.customer_profiles, history.CUSTOMER_PROFILES_SQL),
    ("customer_feature_table", matching.customer_feature_table, history.CUSTOMER_FEATURE_TABLE_SQL),
    ("sliced_ledger_export", matching.sliced_ledger_export, ledger.SLICED_LEDGER_EXPORT_SQL),
    ("payment_trail", post_jobs.payment_trail, posting.PAYMENT_TRAIL_SQL),
    ("unclosed_cheques", cap_jobs.unclosed_cheques, ocr.UNCLOSED_CHEQUES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, duck, data_dir, name, job, sql):
    got = job(spark, data_dir).toPandas()
    want = duck.execute(sql).fetchdf()
    assert list(got.columns) == list(want.columns)
    assert normalise(got) == normalise(want)


def test_capture_summary_counts_pages(spark, data_dir, duck):
    got = cap_jobs.capture_remittance_lines(spark, data_dir).toPandas()
    want = duck.execute(
        "SELECT COUNT(*) FROM ocr_pages WHERE page.type = 'REMITTANCE_PAGE' AND length(trim(cheque.number)) > 0"
    ).fetchone()[0]
    assert len(got) == want
    assert (got["numbered_lines"] <= got["item_lines"]).all()
    assert (got["closed"] == (got["captured_sum"] == got["cheque_amount"])).all()
