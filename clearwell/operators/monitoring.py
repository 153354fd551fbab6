"""Match monitoring: how often the matching model's top candidates held the
invoices a payment really settled, and why it missed when it did.

Predictions are the logged candidate sets (``pred_subsets``); a candidate's
*tier* is the dense rank of its probability, highest first, within its
payment-customer prediction (``mapping_id``). Actuals are the invoices
linked to a payment through its remittance headers and items. All of it
is grouped per payment, so it partitions by payment and never gathers an
account in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clearwell.functions.common import in_period
from clearwell.operators.features import FEATURES
from clearwell.operators.ledger import unique_items

PAYMENT = ["account_id", "payment_hdr_id"]
PERIOD = ("2021-01-01", "2021-07-01")

# The error code of matching-service failures counted in reports.
FAILED_MATCH_CODE = 54


def predictions_in(pred: DataFrame, start=PERIOD[0], end=PERIOD[1]) -> DataFrame:
    """Prediction rows created in ``(start, end]``."""
    return pred.filter(in_period("created_at", start, end, "right"))


def with_tier(pred: DataFrame, by: list[str] = ["mapping_id"]) -> DataFrame:
    """Adds ``tier``: dense rank of probability, highest first, within ``by``."""
    return pred.withColumn("tier", F.dense_rank().over(Window.partitionBy(*by).orderBy(F.desc("probability"))).cast("int"))


def top_tiers(pred: DataFrame, k: int = 3, by: list[str] = ["mapping_id"]) -> DataFrame:
    """Prediction rows in the top ``k`` distinct probabilities of their prediction."""
    return with_tier(pred, by).filter(F.col("tier") <= k)


def top_predictions(pred: DataFrame, start=PERIOD[0], end=PERIOD[1], k: int = 3) -> DataFrame:
    """Candidate sets in the top three tiers, one row per member invoice id."""
    return top_tiers(predictions_in(pred, start, end), k).select(
        "account_id", "mapping_id", "payment_hdr_id", "customer", "subset_id", "probability", "tier",
        F.explode(F.array_distinct("invoice_ids")).alias("invoice_id"),
    )


def payment_links(payments: DataFrame, headers: DataFrame, items: DataFrame, invoices: DataFrame,
                  invoice_filter: Column | None = None) -> DataFrame:
    """Links (header -> item -> invoice) of the given payments (account_id, payment_hdr_id).

    Items repeated under one item_id count once; the item's global and local
    invoice ids must both name the invoice. Deletion flags are ignored.
    """
    hd = headers.select("remittance_id", "payment_hdr_id", "payment_amount").join(
        payments.select(*PAYMENT), ["payment_hdr_id"]
    )
    it = unique_items(items.filter(F.col("global_invoice_id") == F.col("local_invoice_id"))).select(
        "item_id", "remittance_id", F.col("global_invoice_id").alias("invoice_id"), "item_amount"
    )
    inv = invoices
    if invoice_filter is not None:
        inv = inv.filter(invoice_filter)
    inv = inv.select("invoice_id", "invoice_number")
    return hd.join(it, "remittance_id").join(inv, "invoice_id")


def predicted_payments(pred: DataFrame) -> DataFrame:
    return pred.select(*PAYMENT).distinct()


def actual_settlements(pred, invoices, items, headers, start=PERIOD[0], end=PERIOD[1]) -> DataFrame:
    """The invoices that really settled each payment predicted in the period."""
    pays = predicted_payments(predictions_in(pred, start, end))
    return payment_links(pays, headers, items, invoices, F.col("created_at") > F.lit("2017-06-01").cast("timestamp_ntz")).select(
        "account_id", "payment_hdr_id", "remittance_id", "item_id", "invoice_id", "invoice_number",
        "item_amount", "payment_amount",
    )


def error_payment_counts(outcomes: DataFrame, start=PERIOD[0], end=PERIOD[1], code: int = FAILED_MATCH_CODE) -> DataFrame:
    """Per account: distinct payments failed with ``code`` in ``(start, end]``."""
    return (
        outcomes.filter((F.col("error_code") == code) & in_period("created_at", start, end, "right"))
        .groupBy("account_id").agg(F.countDistinct("payment_hdr_id").alias("prlf"))
    )


def result_code_counts(outcomes: DataFrame, start=PERIOD[0], end=PERIOD[1]) -> DataFrame:
    """Per account: distinct payments failing the row-count limit, and of type OP, in ``[start, end]``."""
    return (
        outcomes.filter(in_period("created_at", start, end, "both"))
        .groupBy("account_id").agg(
            F.countDistinct(F.when(F.col("result") == "NA-ROW_COUNT_FAIL", F.col("payment_hdr_id"))).alias("row_count_failures"),
            F.countDistinct(F.when(F.col("payment_type") == "OP", F.col("payment_hdr_id"))).alias("op_payments"),
        )
    )


def actual_links(pays: DataFrame, invoices, items, headers, extra: list[str] = []) -> DataFrame:
    """Per payment (and ``extra`` keys): its distinct settled invoice ids, one row each."""
    keys = [*PAYMENT, *extra]
    lk = payment_links(pays.select(*PAYMENT).distinct(), headers, items, invoices).select(*PAYMENT, "invoice_id")
    if extra:
        lk = lk.join(pays.select(*keys), PAYMENT)
    return lk.distinct()


def coverage(cands: DataFrame, actual: DataFrame, keys: list[str] = PAYMENT) -> DataFrame:
    """Per candidate row (``subset_id``): how many of its payment's actual
    invoices it holds (``matched``), the actual set's size (``n_actual``) and
    its own distinct size (``n_ids``), for payments with an actual set.

    Containment and equality are decided by counting matches in a join on
    (payment, invoice), so no payment's invoice list is gathered into one
    value, however many invoices it settles.
    """
    n_act = actual.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_actual"))
    ids = cands.select(*keys, "subset_id", F.explode(F.array_distinct("invoice_ids")).alias("invoice_id"))
    matched = ids.join(actual, [*keys, "invoice_id"]).groupBy(*keys, "subset_id").agg(F.count(F.lit(1)).alias("matched"))
    return (
        cands.join(n_act, keys)
        .join(matched, [*keys, "subset_id"], "left")
        .withColumns({"matched": F.coalesce("matched", F.lit(0)), "n_ids": F.size(F.array_distinct("invoice_ids"))})
    )


def hits(top: DataFrame, actual: DataFrame, extra: list[str] = []) -> DataFrame:
    """Per evaluated payment: actual set size, kept candidates and the first
    tier holding a candidate that contains every actual invoice."""
    keys = [*PAYMENT, *extra]
    c = coverage(top, actual, keys)
    return c.groupBy(*keys).agg(
        F.first("n_actual").cast("int").alias("actual_invoices"),
        F.count(F.lit(1)).cast("int").alias("candidates"),
        F.min(F.when(F.col("matched") == F.col("n_actual"), F.col("tier"))).cast("int").alias("first_hit"),
    )


def hit_at_k(pred, invoices, items, headers, start=PERIOD[0], end=PERIOD[1], k: int = 3) -> DataFrame:
    """Best tier (at most ``k``) at which a candidate held all settled invoices."""
    p = predictions_in(pred, start, end)
    top = top_tiers(p, k)
    act = actual_links(predicted_payments(p), invoices, items, headers)
    return hits(top, act)


def topk_counts(h: DataFrame, keys: list[str]) -> DataFrame:
    out = h.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("payments"),
        *[F.count_if(F.col("first_hit") <= k).alias(f"top{k}") for k in (1, 2, 3)],
    )
    return out.select("*", *[F.floor(F.lit(100) * F.col(f"top{k}") / F.col("payments")).cast("bigint").alias(f"pct_top{k}") for k in (1, 2, 3)])


def topk_report(pred, invoices, items, headers, outcomes, accounts, start=PERIOD[0], end=PERIOD[1]) -> DataFrame:
    """Per account: evaluated payments, hits at 1/2/3 and their integer percents,
    failed-payment count and account name."""
    h = hit_at_k(pred, invoices, items, headers, start, end)
    c = topk_counts(h, ["account_id"])
    return (
        c.join(error_payment_counts(outcomes, start, end), "account_id", "left")
        .join(accounts.select("account_id", "account_name"), "account_id", "left")
        .select(
            "account_id", "account_name", "payments", "top1", "top2", "top3", "pct_top1", "pct_top2",
            "pct_top3", "prlf", F.lit("NO").alias("flag"),
        )
    )


def _month_of_period(c: str = "created_at") -> Column:
    """The month m whose period (m-start, next-m-start] holds the timestamp."""
    return F.trunc((F.col(c) - F.expr("interval 1 microsecond")).cast("date"), "month")


def topk_report_by_month(pred, invoices, items, headers, outcomes) -> DataFrame:
    """The top-k report for every account and calendar month at once."""
    p = pred.withColumn("month", _month_of_period())
    top = top_tiers(p, 3, ["mapping_id", "month"])
    act = actual_links(p.select(*PAYMENT, "month").distinct(), invoices, items, headers, ["month"])
    h = hits(top, act, ["month"])
    c = topk_counts(h, ["account_id", "month"])
    errs = (
        outcomes.filter(F.col("error_code") == FAILED_MATCH_CODE)
        .withColumn("month", _month_of_period())
        .groupBy("account_id", "month").agg(F.countDistinct("payment_hdr_id").alias("prlf"))
    )
    return c.join(errs, ["account_id", "month"], "left").select(
        "account_id", "month", "payments", "top1", "top2", "top3", "pct_top1", "pct_top2", "pct_top3", "prlf"
    )


def diagnose_accounts(pred, invoices, items, headers, outcomes, accounts, start=PERIOD[0], end=PERIOD[1]) -> DataFrame:
    """Per account: why a top-k row may be missing or weak."""
    p = predictions_in(pred, start, end)
    has_pred = p.select("account_id").distinct().withColumn("has_predictions", F.lit(True))
    has_act = (
        actual_settlements(pred, invoices, items, headers, start, end)
        .select("account_id").distinct().withColumn("has_actuals", F.lit(True))
    )
    errs = error_payment_counts(outcomes, start, end)
    d = (
        accounts.select("account_id")
        .join(has_act, "account_id", "left").join(has_pred, "account_id", "left").join(errs, "account_id", "left")
        .select(
            "account_id", F.coalesce("has_actuals", F.lit(False)).alias("has_actuals"),
            F.coalesce("has_predictions", F.lit(False)).alias("has_predictions"), "prlf",
        )
    )
    diag = (
        F.when(F.col("prlf").isNull() | (F.col("prlf") == 0), F.lit("No PRLF"))
        .when(~F.col("has_actuals") & ~F.col("has_predictions"), F.lit("Predictions Not Present"))
        .when(~F.col("has_actuals"), F.lit("Predictions Present but no data in q2"))
    )
    return d.withColumn("diagnosis", diag)


def accounts_at_risk(report: DataFrame) -> DataFrame:
    """Accounts with top-3 accuracy under 80: RED below 50, else YELLOW."""
    return report.filter(F.col("pct_top3") < 80).select(
        "account_id", "account_name", "payments", "pct_top3",
        F.when(F.col("pct_top3") < 50, "RED").otherwise("YELLOW").alias("status"),
    )


def missed_payments(pred, invoices, items, headers, start=PERIOD[0], end=PERIOD[1]) -> DataFrame:
    """Evaluated payments missed at k = 3, and whether their amounts balance."""
    h = hit_at_k(pred, invoices, items, headers, start, end).filter(F.col("first_hit").isNull())
    lk = payment_links(h.select(*PAYMENT), headers, items, invoices)
    item_sum = lk.groupBy(*PAYMENT).agg(F.sum("item_amount").cast("decimal(18,2)").alias("item_sum"))
    hdr = headers.join(h.select(*PAYMENT), ["account_id", "payment_hdr_id"], "left_semi").groupBy(*PAYMENT).agg(
        F.max("payment_amount").alias("header_amount")
    )
    return (
        h.select(*PAYMENT).join(item_sum, PAYMENT, "left").join(hdr, PAYMENT, "left")
        .select(*PAYMENT, "item_sum", "header_amount", (F.col("item_sum") == F.col("header_amount")).alias("balanced"))
    )


def find_true_candidate(missed: DataFrame, pred, invoices, items, headers, start=PERIOD[0], end=PERIOD[1]) -> DataFrame:
    """For balanced misses: the logged candidate equal to the true invoice set, if any."""
    miss = missed.filter(F.col("balanced")).select(*PAYMENT)
    lk = payment_links(miss, headers, items, invoices)
    actual = lk.groupBy(*PAYMENT).agg(F.sort_array(F.collect_list("invoice_number")).alias("actual_numbers"))
    p = predictions_in(pred, start, end).join(miss, PAYMENT, "left_semi")
    p = p.withColumn("pay_tier", F.dense_rank().over(Window.partitionBy(*PAYMENT).orderBy(F.desc("probability"))).cast("int"))
    nums = (
        p.select(*PAYMENT, "subset_id", "pay_tier", F.explode("invoice_ids").alias("invoice_id"))
        .join(invoices.select("invoice_id", "invoice_number"), "invoice_id")
        .groupBy(*PAYMENT, "subset_id", "pay_tier").agg(F.sort_array(F.collect_list("invoice_number")).alias("numbers"))
    )
    match = (
        nums.join(actual, PAYMENT).filter(F.col("numbers") == F.col("actual_numbers"))
        .groupBy(*PAYMENT).agg(F.min(F.struct("subset_id", "pay_tier")).alias("t"))
    )
    return (
        miss.join(actual, PAYMENT, "left").join(match, PAYMENT, "left")
        .select(
            *PAYMENT, F.coalesce("actual_numbers", F.array().cast("array<string>")).alias("actual_numbers"),
            F.col("t.subset_id").alias("true_subset_id"), F.col("t").isNotNull().alias("generated"),
            F.col("t.pay_tier").alias("true_tier"),
        )
    )


def tier_representatives(pred, start=PERIOD[0], end=PERIOD[1]) -> DataFrame:
    """Per payment and distinct probability: its tier, smallest subset id and tie count."""
    p = predictions_in(pred, start, end)
    g = p.groupBy(*PAYMENT, "probability").agg(
        F.min("subset_id").alias("subset_id"), F.count(F.lit(1)).cast("int").alias("tied")
    )
    return g.select(
        *PAYMENT, F.dense_rank().over(Window.partitionBy(*PAYMENT).orderBy(F.desc("probability"))).cast("int").alias("tier"),
        "probability", "subset_id", "tied",
    )


def miss_analysis(missed: DataFrame, truth: DataFrame, reps: DataFrame) -> DataFrame:
    """Every top-3 miss with its reason: amounts_differ, not_generated or ranked_low."""
    first = reps.filter(F.col("tier") == 1).select(*PAYMENT, F.col("subset_id").alias("predicted_subset_id"))
    m = missed.join(truth, PAYMENT, "left").join(first, PAYMENT, "left")
    reason = (
        F.when(~F.col("balanced") | F.col("balanced").isNull(), F.lit("amounts_differ"))
        .when(F.col("true_subset_id").isNull(), F.lit("not_generated"))
        .otherwise(F.lit("ranked_low"))
    )
    low = reason == "ranked_low"
    return m.select(
        *PAYMENT, reason.alias("reason"), "predicted_subset_id",
        F.when(low, F.col("true_subset_id")).alias("true_subset_id"),
        F.when(low, F.col("true_tier")).alias("true_tier"),
    )


def compare_features(analysis: DataFrame, log: DataFrame) -> DataFrame:
    """Model inputs of the predicted and the true candidate of each missed payment, side by side.

    For misses whose true set was generated but ranked low: one row for each
    input, with the values last sent to the scoring service. A candidate that
    was never logged has null values.
    """
    low = analysis.filter(F.col("reason") == "ranked_low").select(*PAYMENT, "predicted_subset_id", "true_subset_id")
    sent = (
        log.join(low.select(*PAYMENT), PAYMENT, "left_semi")
        .select("created_at", "request_id", F.explode(F.from_json("request_json", REQUEST_SCHEMA)["items"]).alias("i"))
        .groupBy("i.subset_id").agg(F.max_by("i", F.struct("created_at", "request_id")).alias("i"))
    )
    values = sent.select(F.col("i.subset_id").alias("subset_id"), F.array(*(F.col(f"i.{c}") for c in FEATURES)).alias("v"))
    names = F.explode(F.array(*(F.struct(F.lit(k).alias("k"), F.lit(c).alias("feature")) for k, c in enumerate(FEATURES))))
    return (
        low.join(values.select(F.col("subset_id").alias("predicted_subset_id"), F.col("v").alias("p")), "predicted_subset_id", "left")
        .join(values.select(F.col("subset_id").alias("true_subset_id"), F.col("v").alias("t")), "true_subset_id", "left")
        .withColumn("f", names)
        .select(*PAYMENT, "predicted_subset_id", "true_subset_id", "f.feature",
                F.get("p", F.col("f.k")).alias("predicted_value"), F.get("t", F.col("f.k")).alias("true_value"))
    )


def approx_distinct_payments(pred: DataFrame, outcomes: DataFrame, lg_k: int = 15) -> DataFrame:
    """Approximate distinct predicted and failed payments per account and month.

    Mergeable HyperLogLog sketches (exact in their list mode for small
    counts), so per-day or per-partition sketches can be unioned for long
    periods without re-reading the rows.
    """
    month = F.trunc(F.col("created_at").cast("date"), "month")
    ps = pred.groupBy("account_id", month.alias("month")).agg(F.hll_sketch_agg("payment_hdr_id", lg_k).alias("sp"))
    fs = (
        outcomes.filter(F.col("error_code") == FAILED_MATCH_CODE)
        .groupBy("account_id", month.alias("month")).agg(F.hll_sketch_agg("payment_hdr_id", lg_k).alias("sf"))
    )
    every = (
        pred.select("account_id", month.alias("month"))
        .unionByName(outcomes.select("account_id", month.alias("month")))
        .distinct()
    )
    return every.join(ps, ["account_id", "month"], "left").join(fs, ["account_id", "month"], "left").select(
        "account_id", "month",
        F.coalesce(F.round(F.hll_sketch_estimate("sp")), F.lit(0)).cast("double").alias("predicted_est"),
        F.coalesce(F.round(F.hll_sketch_estimate("sf")), F.lit(0)).cast("double").alias("failed_est"),
    )


# ---------------------------------------------------------------------------
# Logged predictions against true invoice sets
# ---------------------------------------------------------------------------

def labelled_predictions(pred, invoices, items, headers) -> DataFrame:
    """Every logged candidate of a payment with a known actual set, with
    ``label`` (the set equals the actual set), ``picked`` (tied at the
    payment's highest probability) and ``class`` (probability > 0.5)."""
    act = actual_links(predicted_payments(pred), invoices, items, headers)
    top = F.max("probability").over(Window.partitionBy(*PAYMENT))
    equal = (F.col("matched") == F.col("n_actual")) & (F.col("n_ids") == F.col("n_actual"))
    return (
        coverage(pred, act)
        .withColumn("label", equal.cast("int"))
        .withColumn("picked", (F.col("probability") == top).cast("int"))
        .withColumn("class", (F.col("probability") > 0.5).cast("int"))
        .drop("matched", "n_actual", "n_ids")
    )


def pick_best(pred: DataFrame) -> DataFrame:
    """Marks every candidate tied at its payment's highest probability."""
    w = Window.partitionBy(*PAYMENT)
    top = F.col("probability") == F.max("probability").over(w)
    return pred.select(
        "subset_id", "account_id", "payment_hdr_id", "probability", top.cast("int").alias("transformed_output"),
        F.count_if(top).over(w).cast("int").alias("top_ties"),
    )


def confusion_matrix(lab: DataFrame) -> DataFrame:
    """Confusion counts per account for the class (p > 0.5) and picked stages."""
    stages = lab.select(
        "account_id", "label",
        F.explode(F.array(
            F.struct(F.lit("class").alias("stage"), F.col("class").alias("predicted")),
            F.struct(F.lit("picked").alias("stage"), F.col("picked").alias("predicted")),
        )).alias("s"),
    ).select("account_id", "label", "s.*")
    c = stages.groupBy("account_id", "stage", "label", "predicted").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("account_id", "stage")
    acc = F.sum(F.when(F.col("label") == F.col("predicted"), F.col("rows")).otherwise(0)).over(w) / F.sum("rows").over(w)
    return c.select("account_id", "stage", "label", "predicted", "rows", acc.cast("double").alias("accuracy"))


def _ratio(a: Column, b: Column) -> Column:
    return F.when(b != 0, a / b).otherwise(F.lit(0.0)).cast("double")


def classification_report(lab: DataFrame, pred_col: str = "picked") -> DataFrame:
    """Per account: precision, recall, F-measure and support per class and support-weighted."""
    y, p = F.col("label"), F.col(pred_col)
    g = lab.groupBy("account_id").agg(
        *[F.count_if((y == c) & (p == c)).alias(f"tp{c}") for c in (0, 1)],
        *[F.count_if(p == c).alias(f"pp{c}") for c in (0, 1)],
        *[F.count_if(y == c).alias(f"s{c}") for c in (0, 1)],
    )
    rows = []
    for c in (0, 1):
        prec = _ratio(F.col(f"tp{c}"), F.col(f"pp{c}"))
        rec = _ratio(F.col(f"tp{c}"), F.col(f"s{c}"))
        rows.append(F.struct(F.lit(str(c)).alias("cls"), prec.alias("precision"), rec.alias("recall"),
                             _ratio(2 * prec * rec, prec + rec).alias("f1"), F.col(f"s{c}").cast("bigint").alias("support")))
    per = g.select("account_id", F.array(*rows).alias("r"), (F.col("s0") + F.col("s1")).alias("n"))
    cls = per.select("account_id", "n", F.explode("r").alias("x")).select("account_id", "n", "x.*")
    weighted = cls.groupBy("account_id").agg(
        *[_ratio(F.sum(F.col(m) * F.col("support")), F.first("n")).alias(m) for m in ("precision", "recall", "f1")],
        F.first("n").cast("bigint").alias("support"),
    ).select("account_id", F.lit("weighted").alias("cls"), "precision", "recall", "f1", "support")
    return cls.select("account_id", "cls", "precision", "recall", "f1", "support").unionByName(weighted)


def binary_metrics(lab: DataFrame, pred_col: str = "picked") -> DataFrame:
    """Per account: rows, accuracy, F-measure of class 1 and hard-label ROC AUC."""
    y, p = F.col("label"), F.col(pred_col)
    g = lab.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(y == p).alias("ok"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if(p == 1).alias("pp"),
        F.count_if(y == 1).alias("s1"),
        F.count_if(y == 0).alias("s0"),
    )
    prec = _ratio(F.col("tp"), F.col("pp"))
    rec1 = _ratio(F.col("tp"), F.col("s1"))
    rec0 = _ratio(F.col("tn"), F.col("s0"))
    return g.select(
        "account_id", "rows", _ratio(F.col("ok"), F.col("rows")).alias("accuracy"),
        _ratio(2 * prec * rec1, prec + rec1).alias("f1"), ((rec0 + rec1) / 2).cast("double").alias("auc"),
    )


def payment_accuracy(lab: DataFrame, pred_col: str = "picked", keys: list[str] = PAYMENT) -> DataFrame:
    """Per account: payments whose true set was picked, missed, without a
    distinguishing label, and payments with tied picks."""
    per_pay = lab.groupBy(*keys).agg(
        F.count_if((F.col("label") == 1) & (F.col(pred_col) == 1)).alias("c"),
        F.count_if((F.col("label") == 1) & (F.col(pred_col) == 0)).alias("i"),
        (F.min("label") == F.max("label")).alias("same"),
        F.count_if(F.col(pred_col) == 1).alias("np"),
    )
    return per_pay.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("c").cast("bigint").alias("correct"),
        F.sum("i").cast("bigint").alias("incorrect"),
        F.count_if("same").alias("without_subset"),
        F.count_if(F.col("np") > 1).alias("tied_payments"),
    ).select(
        "account_id", "payments", "correct", "incorrect", "without_subset",
        (F.lit(100.0) * F.col("correct") / F.col("payments")).alias("percent"), "tied_payments",
    )


# ---------------------------------------------------------------------------
# Exports for a scoring service
# ---------------------------------------------------------------------------

def single_customer_payments(pred: DataFrame) -> DataFrame:
    """Predicted payments whose rows all share one customer."""
    return pred.groupBy(*PAYMENT).agg(
        F.countDistinct("customer").alias("_c"), F.first("customer").alias("customer_number")
    ).filter(F.col("_c") == 1).drop("_c")


def scoring_requests(pred, invoices, headers, payments) -> DataFrame:
    """One nested scoring request per predicted single-customer payment."""
    pays = single_customer_payments(pred)
    p = pred.join(pays.select(*PAYMENT), PAYMENT, "left_semi")
    inv = invoices.select(
        "invoice_id", "invoice_amount", "invoice_number", F.date_format("invoice_date", "yyyy-MM-dd").alias("invoice_date")
    )
    subsets = (
        p.select(*PAYMENT, "subset_id", F.explode(F.array_distinct("invoice_ids")).alias("invoice_id"))
        .join(inv, "invoice_id", "left")
        .groupBy(*PAYMENT, "subset_id")
        .agg(F.array_sort(F.collect_list(F.struct("invoice_id", "invoice_amount", "invoice_number", "invoice_date"))).alias("_s"))
        .select(*PAYMENT, "subset_id", F.transform("_s", lambda x: F.struct(
            x["invoice_amount"].alias("invoice_amount"), x["invoice_number"].alias("invoice_number"),
            x["invoice_date"].alias("invoice_date"))).alias("subset"))
    )
    items = subsets.groupBy(*PAYMENT).agg(F.array_sort(F.collect_list(F.struct("subset_id", "subset"))).alias("items"))
    uniq = p.select(*PAYMENT, F.explode("invoice_ids").alias("i")).groupBy(*PAYMENT).agg(
        F.countDistinct("i").cast("int").alias("unique_invoice_count")
    )
    amt = headers.groupBy("payment_hdr_id").agg(F.max("payment_amount").alias("payment_amount"))
    dt = payments.select("payment_hdr_id", F.date_format("effective_date", "yyyy-MM-dd").alias("payment_date"))
    return (
        pays.join(items, PAYMENT, "left").join(uniq, PAYMENT, "left")
        .join(amt, "payment_hdr_id", "left").join(dt, "payment_hdr_id", "left")
        .select(
            "account_id", "customer_number", F.col("payment_hdr_id").alias("primary_key"), "payment_amount",
            "payment_date", F.coalesce("unique_invoice_count", F.lit(0)).alias("unique_invoice_count"), "items",
        )
    )


def expected_responses(lab: DataFrame, pred: DataFrame) -> DataFrame:
    """The expected scoring-service answer of each labelled candidate of a request."""
    pays = single_customer_payments(pred).select(*PAYMENT)
    return lab.join(pays, PAYMENT, "left_semi").select(
        F.col("payment_hdr_id").alias("primary_key"), "subset_id", F.col("label").alias("actual"),
        F.col("class").alias("output"), (F.lit(1.0) - F.col("probability")).alias("probability_0"),
        F.col("probability").alias("probability_1"),
    )


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB dialect, tables as views under their names), used to
# check the DataFrame jobs above on the default period.
# ---------------------------------------------------------------------------

ERROR_PAYMENT_COUNTS_SQL = """
SELECT account_id, COUNT(DISTINCT payment_hdr_id) AS prlf
FROM match_outcomes
WHERE error_code = 54 AND created_at > TIMESTAMP '2021-01-01' AND created_at <= TIMESTAMP '2021-07-01'
GROUP BY account_id
"""

RESULT_CODE_COUNTS_SQL = """
SELECT account_id,
       COUNT(DISTINCT CASE WHEN result = 'NA-ROW_COUNT_FAIL' THEN payment_hdr_id END) AS row_count_failures,
       COUNT(DISTINCT CASE WHEN payment_type = 'OP' THEN payment_hdr_id END) AS op_payments
FROM match_outcomes
WHERE created_at >= TIMESTAMP '2021-01-01' AND created_at <= TIMESTAMP '2021-07-01'
GROUP BY account_id
"""

TOP_PREDICTIONS_SQL = """
WITH p AS (
  SELECT *, DENSE_RANK() OVER (PARTITION BY mapping_id ORDER BY probability DESC) AS tier
  FROM pred_subsets
  WHERE created_at > TIMESTAMP '2021-01-01' AND created_at <= TIMESTAMP '2021-07-01'
)
SELECT DISTINCT account_id, mapping_id, payment_hdr_id, customer, subset_id, probability, tier,
       UNNEST(invoice_ids) AS invoice_id
FROM p WHERE tier <= 3
"""

TIER_REPRESENTATIVES_SQL = """
WITH g AS (
  SELECT account_id, payment_hdr_id, probability, MIN(subset_id) AS subset_id, COUNT(*) AS tied
  FROM pred_subsets
  WHERE created_at > TIMESTAMP '2021-01-01' AND created_at <= TIMESTAMP '2021-07-01'
  GROUP BY account_id, payment_hdr_id, probability
)
SELECT account_id, payment_hdr_id,
       DENSE_RANK() OVER (PARTITION BY account_id, payment_hdr_id ORDER BY probability DESC) AS tier,
       probability, subset_id, tied
FROM g
"""

PICK_BEST_SQL = """
WITH m AS (
  SELECT *, MAX(probability) OVER (PARTITION BY account_id, payment_hdr_id) AS top FROM pred_subsets
)
SELECT subset_id, account_id, payment_hdr_id, probability,
       CASE WHEN probability = top THEN 1 ELSE 0 END AS transformed_output,
       SUM(CASE WHEN probability = top THEN 1 ELSE 0 END) OVER (PARTITION BY account_id, payment_hdr_id) AS top_ties
FROM m
"""

HIT_AT_K_SQL = """
WITH p AS (
  SELECT * FROM pred_subsets
  WHERE created_at > TIMESTAMP '2021-01-01' AND created_at <= TIMESTAMP '2021-07-01'
), t AS (
  SELECT *, DENSE_RANK() OVER (PARTITION BY mapping_id ORDER BY probability DESC) AS tier FROM p
), pays AS (SELECT DISTINCT account_id, payment_hdr_id FROM p),
items AS (SELECT DISTINCT ON (item_id) * FROM remit_items),
act AS (
  SELECT y.account_id, y.payment_hdr_id, LIST(DISTINCT i.invoice_id) AS actual
  FROM pays y
  JOIN remit_headers h ON h.payment_hdr_id = y.payment_hdr_id
  JOIN items it ON it.remittance_id = h.remittance_id AND it.global_invoice_id = it.local_invoice_id
  JOIN invoices i ON i.invoice_id = it.global_invoice_id
  GROUP BY y.account_id, y.payment_hdr_id
)
SELECT t.account_id, t.payment_hdr_id, MIN(len(a.actual)) AS actual_invoices, COUNT(*) AS candidates,
       MIN(CASE WHEN list_has_all(t.invoice_ids, a.actual) THEN t.tier END) AS first_hit
FROM t JOIN act a ON a.account_id = t.account_id AND a.payment_hdr_id = t.payment_hdr_id
WHERE t.tier <= 3
GROUP BY t.account_id, t.payment_hdr_id
"""

_PERIOD_PRED = "SELECT * FROM pred_subsets WHERE created_at > TIMESTAMP '2021-01-01' AND created_at <= TIMESTAMP '2021-07-01'"

ACTUAL_SETTLEMENTS_SQL = f"""
WITH pays AS (SELECT DISTINCT account_id, payment_hdr_id FROM ({_PERIOD_PRED})),
items AS (SELECT DISTINCT ON (item_id) * FROM remit_items)
SELECT y.account_id, y.payment_hdr_id, h.remittance_id, it.item_id, i.invoice_id, i.invoice_number, it.item_amount, h.payment_amount
FROM pays y JOIN remit_headers h ON h.payment_hdr_id = y.payment_hdr_id
JOIN items it ON it.remittance_id = h.remittance_id AND it.global_invoice_id = it.local_invoice_id
JOIN invoices i ON i.invoice_id = it.global_invoice_id AND i.created_at > TIMESTAMP '2017-06-01'
"""

TOPK_REPORT_SQL = f"""
WITH h AS ({HIT_AT_K_SQL}),
c AS (
  SELECT account_id, COUNT(*) AS payments, COUNT(*) FILTER (WHERE first_hit <= 1) AS top1,
         COUNT(*) FILTER (WHERE first_hit <= 2) AS top2, COUNT(*) FILTER (WHERE first_hit <= 3) AS top3
  FROM h GROUP BY account_id
),
e AS ({ERROR_PAYMENT_COUNTS_SQL})
SELECT c.account_id, a.account_name, payments, top1, top2, top3, (100 * top1) // payments AS pct_top1,
       (100 * top2) // payments AS pct_top2, (100 * top3) // payments AS pct_top3, e.prlf, 'NO' AS flag
FROM c LEFT JOIN e USING (account_id) LEFT JOIN accounts a USING (account_id)
"""

ACCOUNTS_AT_RISK_SQL = f"""
SELECT account_id, account_name, payments, pct_top3, CASE WHEN pct_top3 < 50 THEN 'RED' ELSE 'YELLOW' END AS status
FROM ({TOPK_REPORT_SQL}) WHERE pct_top3 < 80
"""

DIAGNOSE_ACCOUNTS_SQL = f"""
WITH act AS (SELECT DISTINCT account_id FROM ({ACTUAL_SETTLEMENTS_SQL})),
pr AS (SELECT DISTINCT account_id FROM ({_PERIOD_PRED})),
e AS ({ERROR_PAYMENT_COUNTS_SQL}),
d AS (
  SELECT a.account_id, act.account_id IS NOT NULL AS has_actuals, pr.account_id IS NOT NULL AS has_predictions, e.prlf
  FROM accounts a LEFT JOIN act USING (account_id) LEFT JOIN pr USING (account_id) LEFT JOIN e USING (account_id)
)
SELECT *, CASE WHEN prlf IS NULL OR prlf = 0 THEN 'No PRLF'
               WHEN NOT has_actuals AND NOT has_predictions THEN 'Predictions Not Present'
               WHEN NOT has_actuals THEN 'Predictions Present but no data in q2' END AS diagnosis
FROM d
"""

MISSED_PAYMENTS_SQL = f"""
WITH m AS (SELECT account_id, payment_hdr_id FROM ({HIT_AT_K_SQL}) WHERE first_hit IS NULL),
items AS (SELECT DISTINCT ON (item_id) * FROM remit_items),
s AS (
  SELECT m.account_id, m.payment_hdr_id, SUM(it.item_amount) AS item_sum
  FROM m JOIN remit_headers h ON h.payment_hdr_id = m.payment_hdr_id
  JOIN items it ON it.remittance_id = h.remittance_id AND it.global_invoice_id = it.local_invoice_id
  JOIN invoices i ON i.invoice_id = it.global_invoice_id
  GROUP BY ALL
),
hd AS (SELECT account_id, payment_hdr_id, MAX(payment_amount) AS header_amount FROM remit_headers GROUP BY ALL)
SELECT m.account_id, m.payment_hdr_id, s.item_sum, hd.header_amount, s.item_sum = hd.header_amount AS balanced
FROM m LEFT JOIN s USING (account_id, payment_hdr_id) LEFT JOIN hd USING (account_id, payment_hdr_id)
"""

LABELLED_SQL = """
WITH items AS (SELECT DISTINCT ON (item_id) * FROM remit_items),
pays AS (SELECT DISTINCT account_id, payment_hdr_id FROM pred_subsets),
act AS (
  SELECT y.account_id, y.payment_hdr_id, list_sort(LIST(DISTINCT i.invoice_id)) AS actual
  FROM pays y JOIN remit_headers h ON h.payment_hdr_id = y.payment_hdr_id
  JOIN items it ON it.remittance_id = h.remittance_id AND it.global_invoice_id = it.local_invoice_id
  JOIN invoices i ON i.invoice_id = it.global_invoice_id
  GROUP BY ALL
)
SELECT p.*, CASE WHEN list_sort(list_distinct(p.invoice_ids)) = a.actual THEN 1 ELSE 0 END AS label,
       CASE WHEN p.probability = MAX(p.probability) OVER (PARTITION BY p.account_id, p.payment_hdr_id) THEN 1 ELSE 0 END AS picked,
       CASE WHEN p.probability > 0.5 THEN 1 ELSE 0 END AS class
FROM pred_subsets p JOIN act a ON a.account_id = p.account_id AND a.payment_hdr_id = p.payment_hdr_id
"""

PAYMENT_ACCURACY_SQL = f"""
WITH l AS ({LABELLED_SQL}),
pp AS (
  SELECT account_id, payment_hdr_id, COUNT(*) FILTER (WHERE label = 1 AND picked = 1) AS c,
         COUNT(*) FILTER (WHERE label = 1 AND picked = 0) AS i, MIN(label) = MAX(label) AS same,
         COUNT(*) FILTER (WHERE picked = 1) AS np
  FROM l GROUP BY ALL
)
SELECT account_id, COUNT(*) AS payments, SUM(c) AS correct, SUM(i) AS incorrect,
       COUNT(*) FILTER (WHERE same) AS without_subset, 100.0 * SUM(c) / COUNT(*) AS percent,
       COUNT(*) FILTER (WHERE np > 1) AS tied_payments
FROM pp GROUP BY account_id
"""

CONFUSION_MATRIX_SQL = f"""
WITH l AS ({LABELLED_SQL}),
s AS (
  SELECT account_id, 'class' AS stage, label, class AS predicted FROM l
  UNION ALL SELECT account_id, 'picked', label, picked FROM l
),
c AS (SELECT account_id, stage, label, predicted, COUNT(*) AS rows FROM s GROUP BY ALL)
SELECT *, SUM(CASE WHEN label = predicted THEN rows ELSE 0 END) OVER (PARTITION BY account_id, stage)
          / SUM(rows) OVER (PARTITION BY account_id, stage) AS accuracy
FROM c
"""

BINARY_METRICS_SQL = f"""
WITH l AS ({LABELLED_SQL}),
g AS (
  SELECT account_id, COUNT(*) AS rows, COUNT(*) FILTER (WHERE label = picked) AS ok,
         COUNT(*) FILTER (WHERE label = 1 AND picked = 1) AS tp, COUNT(*) FILTER (WHERE label = 0 AND picked = 0) AS tn,
         COUNT(*) FILTER (WHERE picked = 1) AS pp, COUNT(*) FILTER (WHERE label = 1) AS s1,
         COUNT(*) FILTER (WHERE label = 0) AS s0
  FROM l GROUP BY account_id
),
r AS (
  SELECT *, CASE WHEN pp > 0 THEN tp / pp ELSE 0 END AS prec, CASE WHEN s1 > 0 THEN tp / s1 ELSE 0 END AS rec1,
         CASE WHEN s0 > 0 THEN tn / s0 ELSE 0 END AS rec0
  FROM g
)
SELECT account_id, rows, ok / rows AS accuracy,
       CASE WHEN prec + rec1 > 0 THEN 2 * prec * rec1 / (prec + rec1) ELSE 0 END AS f1, (rec0 + rec1) / 2 AS auc
FROM r
"""

TOPK_REPORT_BY_MONTH_SQL = """
WITH p AS (
  SELECT *, date_trunc('month', created_at - INTERVAL 1 MICROSECOND)::DATE AS month FROM pred_subsets
), t AS (
  SELECT *, DENSE_RANK() OVER (PARTITION BY mapping_id, month ORDER BY probability DESC) AS tier FROM p
), pays AS (SELECT DISTINCT account_id, payment_hdr_id, month FROM p),
items AS (SELECT DISTINCT ON (item_id) * FROM remit_items),
act AS (
  SELECT y.account_id, y.payment_hdr_id, y.month, LIST(DISTINCT i.invoice_id) AS actual
  FROM pays y
  JOIN remit_headers h ON h.payment_hdr_id = y.payment_hdr_id
  JOIN items it ON it.remittance_id = h.remittance_id AND it.global_invoice_id = it.local_invoice_id
  JOIN invoices i ON i.invoice_id = it.global_invoice_id
  GROUP BY ALL
), hk AS (
  SELECT t.account_id, t.payment_hdr_id, t.month,
         MIN(CASE WHEN list_has_all(t.invoice_ids, a.actual) THEN t.tier END) AS first_hit
  FROM t JOIN act a ON a.account_id = t.account_id AND a.payment_hdr_id = t.payment_hdr_id AND a.month = t.month
  WHERE t.tier <= 3 GROUP BY ALL
), c AS (
  SELECT account_id, month, COUNT(*) AS payments, COUNT(*) FILTER (WHERE first_hit <= 1) AS top1,
         COUNT(*) FILTER (WHERE first_hit <= 2) AS top2, COUNT(*) FILTER (WHERE first_hit <= 3) AS top3
  FROM hk GROUP BY ALL
), e AS (
  SELECT account_id, date_trunc('month', created_at - INTERVAL 1 MICROSECOND)::DATE AS month,
         COUNT(DISTINCT payment_hdr_id) AS prlf
  FROM match_outcomes WHERE error_code = 54 GROUP BY ALL
)
SELECT c.account_id, c.month, payments, top1, top2, top3, (100 * top1) // payments AS pct_top1,
       (100 * top2) // payments AS pct_top2, (100 * top3) // payments AS pct_top3, e.prlf
FROM c LEFT JOIN e ON e.account_id = c.account_id AND e.month = c.month
"""


REQUEST_SCHEMA = (
    "struct<primary_key:bigint, customer_number:string, payment_amount:decimal(18,2), items:array<struct<"
    f"subset_id:bigint, customer_number:string, {', '.join(f'{c}:double' for c in FEATURES)}, "
    "unique_invoice_count:int, subset_invoice_count:int, "
    "subset:array<struct<invoice_number:string, invoice_amount:decimal(18,2), invoice_date:date>>>>>"
)


def logged_requests(log: DataFrame) -> DataFrame:
    """The request logged for each payment under its account's latest model version and job, parsed from JSON.

    The latest job is that of the highest version with the highest id. Of
    several sendings of a payment in it, the last counts. ``request`` is null
    where the logged text is missing, and holds what can be read of one that was cut off.
    """
    latest = log.groupBy("account_id").agg(F.max(F.struct("model_version", "job_id")).alias("j"))
    return (
        log.join(latest.select("account_id", "j.*"), ["account_id", "model_version", "job_id"])
        .groupBy("account_id", "payment_hdr_id", "model_version", "job_id")
        .agg(F.max_by("request_json", F.struct("created_at", "request_id")).alias("request_json"))
        .withColumn("request", F.from_json("request_json", REQUEST_SCHEMA))
    )


EXPECTED_RESPONSES_SQL = f"""
WITH l AS ({LABELLED_SQL}),
single AS (SELECT account_id, payment_hdr_id FROM pred_subsets GROUP BY ALL HAVING COUNT(DISTINCT customer) = 1)
SELECT l.payment_hdr_id AS primary_key, l.subset_id, l.label AS actual, l.class AS output,
       1.0 - l.probability AS probability_0, l.probability AS probability_1
FROM l JOIN single s ON s.account_id = l.account_id AND s.payment_hdr_id = l.payment_hdr_id
"""

FIND_TRUE_CANDIDATE_SQL = f"""
WITH miss AS (SELECT account_id, payment_hdr_id FROM ({MISSED_PAYMENTS_SQL}) WHERE balanced),
items AS (SELECT DISTINCT ON (item_id) * FROM remit_items),
act AS (
  SELECT m.account_id, m.payment_hdr_id, list_sort(LIST(i.invoice_number) FILTER (WHERE i.invoice_number IS NOT NULL)) AS actual_numbers
  FROM miss m JOIN remit_headers h ON h.payment_hdr_id = m.payment_hdr_id
  JOIN items it ON it.remittance_id = h.remittance_id AND it.global_invoice_id = it.local_invoice_id
  JOIN invoices i ON i.invoice_id = it.global_invoice_id
  GROUP BY ALL
),
p AS (
  SELECT q.*, DENSE_RANK() OVER (PARTITION BY q.account_id, q.payment_hdr_id ORDER BY q.probability DESC) AS pay_tier
  FROM ({_PERIOD_PRED}) q JOIN miss USING (account_id, payment_hdr_id)
),
nums AS (
  SELECT p.account_id, p.payment_hdr_id, p.subset_id, p.pay_tier,
         list_sort(LIST(i.invoice_number) FILTER (WHERE i.invoice_number IS NOT NULL)) AS numbers
  FROM (SELECT account_id, payment_hdr_id, subset_id, pay_tier, UNNEST(invoice_ids) AS invoice_id FROM p) p
  JOIN invoices i ON i.invoice_id = p.invoice_id
  GROUP BY ALL
),
m AS (
  SELECT n.account_id, n.payment_hdr_id, MIN(n.subset_id) AS true_subset_id, arg_min(n.pay_tier, n.subset_id) AS true_tier
  FROM nums n JOIN act a ON a.account_id = n.account_id AND a.payment_hdr_id = n.payment_hdr_id AND n.numbers = a.actual_numbers
  GROUP BY ALL
)
SELECT miss.account_id, miss.payment_hdr_id, COALESCE(a.actual_numbers, []) AS actual_numbers, m.true_subset_id,
       m.true_subset_id IS NOT NULL AS generated, m.true_tier
FROM miss LEFT JOIN act a USING (account_id, payment_hdr_id) LEFT JOIN m USING (account_id, payment_hdr_id)
"""

MISS_ANALYSIS_SQL = f"""
WITH mp AS ({MISSED_PAYMENTS_SQL}), t AS ({FIND_TRUE_CANDIDATE_SQL}),
r AS (SELECT account_id, payment_hdr_id, subset_id AS predicted_subset_id FROM ({TIER_REPRESENTATIVES_SQL}) WHERE tier = 1),
x AS (
  SELECT mp.account_id, mp.payment_hdr_id,
         CASE WHEN mp.balanced IS NOT TRUE THEN 'amounts_differ' WHEN t.true_subset_id IS NULL THEN 'not_generated'
              ELSE 'ranked_low' END AS reason,
         r.predicted_subset_id, t.true_subset_id, t.true_tier
  FROM mp LEFT JOIN t USING (account_id, payment_hdr_id) LEFT JOIN r USING (account_id, payment_hdr_id)
)
SELECT account_id, payment_hdr_id, reason, predicted_subset_id,
       CASE WHEN reason = 'ranked_low' THEN true_subset_id END AS true_subset_id,
       CASE WHEN reason = 'ranked_low' THEN true_tier END AS true_tier
FROM x
"""


def _account_scorecard_sql() -> str:
    from clearwell.operators.cheques import cheque_report_sql

    return f"""
WITH t AS ({TOPK_REPORT_SQL}), d AS ({DIAGNOSE_ACCOUNTS_SQL}), c AS ({cheque_report_sql("2021-01-01", "2021-07-01")}),
x AS (
  SELECT a.account_id, a.account_name, t.payments, t.pct_top3, t.prlf,
         CASE WHEN t.pct_top3 >= 80 THEN 'Green' WHEN t.pct_top3 >= 50 THEN 'Yellow' WHEN t.pct_top3 > 0 THEN 'Red'
              WHEN t.pct_top3 = 0 THEN 'White' END AS match_status,
         d.diagnosis, COALESCE(c.total, 0) AS total, COALESCE(c.processed, 0) AS processed,
         COALESCE(c.cleared, 0) AS cleared, COALESCE(c.complete, 0) AS complete
  FROM accounts a LEFT JOIN t USING (account_id) LEFT JOIN d USING (account_id) LEFT JOIN c USING (account_id)
)
SELECT account_id, account_name, payments, pct_top3, prlf, match_status, diagnosis, processed, cleared, complete,
       CASE WHEN processed <> 0 THEN 100.0 * cleared / processed END AS cheque_pct,
       CASE WHEN total = 0 THEN 'White' WHEN processed = 0 THEN 'Grey'
            WHEN 100.0 * cleared / processed > 2 THEN 'Green' WHEN 100.0 * cleared / processed >= 1 THEN 'Yellow'
            ELSE 'Red' END AS cheque_status
FROM x
"""


ACCOUNT_SCORECARD_SQL = _account_scorecard_sql()
