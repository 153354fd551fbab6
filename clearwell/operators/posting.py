"""From predictions and captured lines to postings: which invoices a payment
closes without a person, and how far such postings can be trusted."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clearwell.functions.common import cents, money
from clearwell.operators.features import FEATURES
from clearwell.operators.monitoring import (
    LABELLED_SQL, PAYMENT, actual_links, hits, labelled_predictions, predicted_payments, top_tiers, topk_counts,
)


def top_sets(pred: DataFrame) -> DataFrame:
    """Per payment: the invoice set of its most probable candidates, null where they hold different sets."""
    ids = F.array_sort(F.array_distinct(F.array_compact("invoice_ids")))
    tiers = pred.withColumn("ids", ids).groupBy(*PAYMENT, "probability").agg(F.min("ids").alias("lo"), F.max("ids").alias("hi"))
    top = tiers.groupBy(*PAYMENT).agg(F.max(F.struct("probability", "lo", "hi")).alias("t"))
    return top.select(*PAYMENT, F.when(F.col("t.lo") == F.col("t.hi"), F.col("t.lo")).alias("invoice_ids"))


def posting_proposals(pred: DataFrame, invoices: DataFrame, headers: DataFrame) -> DataFrame:
    """One row per predicted payment: the invoices to close, or why a person must decide.

    ``decision`` is the first that applies of ``tied`` (equally probable sets),
    ``unknown_invoice``, ``amount_differs`` (the set does not add up to the
    payment), ``claimed_twice`` (another sound payment wants one of its
    invoices) and ``post``. No invoice is posted twice.
    """
    sets = top_sets(pred)
    amounts = headers.groupBy(*PAYMENT).agg(F.max("payment_amount").alias("payment_amount"))
    wanted = sets.select(*PAYMENT, F.explode("invoice_ids").alias("invoice_id"))
    sums = (
        wanted.join(invoices.select("invoice_id", cents("invoice_amount").alias("c")), "invoice_id", "left")
        .groupBy(*PAYMENT).agg(F.sum("c").alias("c"), F.count_if(F.col("c").isNull()).alias("unknown"))
    )
    judged = sets.join(sums, PAYMENT, "left").join(amounts, PAYMENT, "left").select(
        *PAYMENT, "invoice_ids", "payment_amount",
        F.when(F.col("unknown") == 0, money("c")).alias("invoice_sum"),
    ).withColumn("decision", (
        F.when(F.col("invoice_ids").isNull(), "tied")
        .when(F.col("invoice_sum").isNull(), "unknown_invoice")
        .when(~F.col("invoice_sum").eqNullSafe(F.col("payment_amount")), "amount_differs")
    ))
    sound = judged.filter(F.col("decision").isNull()).select(*PAYMENT, F.explode("invoice_ids").alias("invoice_id"))
    contested = sound.groupBy("invoice_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("invoice_id")
    claimed = sound.join(contested, "invoice_id").select(*PAYMENT).distinct().withColumn("claimed", F.lit("claimed_twice"))
    return judged.join(claimed, PAYMENT, "left").select(
        *PAYMENT, F.coalesce("decision", "claimed", F.lit("post")).alias("decision"), "invoice_ids", "invoice_sum", "payment_amount",
    )


def running_totals(counts: DataFrame, key: str, order: str, columns: list[str], ranges: int = 1024) -> DataFrame:
    """Sums of ``columns`` over the rows of the same ``key`` whose ``order`` (0 to 1) is at least the row's.

    Rows are added up within ``ranges`` slices of the order; the slices above
    come from a small table of slice totals, so no key is sorted in one task.
    """
    sliced = counts.withColumn("_slice", F.floor(F.col(order) * ranges))
    down = Window.partitionBy(key).orderBy(F.desc("_slice")).rowsBetween(Window.unboundedPreceding, -1)
    above = sliced.groupBy(key, "_slice").agg(*(F.sum(c).alias(c) for c in columns)).select(
        key, "_slice", *(F.coalesce(F.sum(c).over(down), F.lit(0)).alias(f"_{c}") for c in columns))
    within = Window.partitionBy(key, "_slice").orderBy(F.desc(order))
    return sliced.join(above, [key, "_slice"]).select(
        key, order, *((F.sum(c).over(within) + F.col(f"_{c}")).alias(c) for c in columns))


def posting_thresholds(pred: DataFrame, invoices: DataFrame, items: DataFrame, headers: DataFrame) -> DataFrame:
    """Per account and probability cut-off: settled payments that would be posted untouched, and how many rightly.

    A payment is right when each of its most probable candidates is the set that it really settled.
    """
    picks = labelled_predictions(pred, invoices, items, headers).filter("picked = 1")
    payments = picks.groupBy(*PAYMENT).agg(F.max("probability").alias("cutoff"), F.min("label").alias("right"))
    counts = payments.groupBy("account_id", "cutoff").agg(F.count(F.lit(1)).alias("payments"), F.sum("right").alias("correct"))
    everything = payments.groupBy("account_id").agg(F.count(F.lit(1)).alias("n"))
    return running_totals(counts, "account_id", "cutoff", ["payments", "correct"]).join(everything, "account_id").select(
        "account_id", "cutoff", "payments", "correct",
        (F.col("correct") / F.col("payments")).alias("precision"), (F.col("payments") / F.col("n")).alias("coverage"),
    )


def post_captured_cheques(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """The ledger invoice behind each numbered line of cheques that add up.

    ``lines`` are captured lines with their account. A cheque is ``postable``
    when every line names exactly one invoice and no invoice is named twice.
    """
    numbers = invoices.groupBy("account_id", F.trim("invoice_number").alias("_number")).agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("invoice_id", "invoice_amount")).alias("i"))
    numbered = lines.filter(F.col("invoice_number").isNotNull()).withColumn("_number", F.trim("invoice_number"))
    one = F.col("n") == 1
    found = numbered.join(numbers, ["account_id", "_number"], "left").select(
        "file_path", "row_no", "ocr_header_id", "invoice_number", "amount",
        F.when(F.col("n").isNull(), "unknown").when(one, "matched").otherwise("ambiguous").alias("status"),
        F.when(one, F.col("i.invoice_id")).alias("invoice_id"),
        F.when(one, F.col("i.invoice_amount") - F.col("amount")).cast("decimal(18,2)").alias("difference"),
    )
    cheques = found.groupBy("ocr_header_id").agg((F.countDistinct("invoice_id") == F.count(F.lit(1))).alias("postable"))
    return found.join(cheques, "ocr_header_id").select(*found.columns, "postable")


def posting_run(proposals: DataFrame, cheque_invoices: DataFrame, pages: DataFrame, scans: DataFrame, headers: DataFrame) -> DataFrame:
    """One row for each payment with a prediction or a cheque: the invoices to close, or why a person must decide.

    Claims come from sound ``proposals`` and from ``cheque_invoices`` whose cheque is postable. ``decision`` is the first that
    applies of ``no_claim``, ``conflict`` (the claims differ), ``claimed_twice`` (another payment
    without a conflict wants one of the invoices) and ``post``. No invoice is posted twice.
    """
    cheques = (
        pages.select("ocr_header_id").distinct().join(scans.select("ocr_header_id", "remittance_id"), "ocr_header_id")
        .join(headers.filter("payment_hdr_id is not null").select("remittance_id", *PAYMENT), "remittance_id")
    )
    captured = cheque_invoices.filter("postable").groupBy("ocr_header_id").agg(F.array_sort(F.collect_set("invoice_id")).alias("ids"))
    claims = proposals.select(*PAYMENT, F.when(F.col("decision") == "post", F.col("invoice_ids")).alias("ids"), F.lit("prediction").alias("source"))
    claims = claims.unionByName(cheques.join(captured, "ocr_header_id", "left").select(*PAYMENT, "ids", F.lit("cheque").alias("source")))
    claimed = F.col("ids").isNotNull()
    paid = claims.groupBy(*PAYMENT).agg(
        F.min("ids").alias("ids"), F.max("ids").alias("other"),
        F.min(F.when(claimed, F.col("source"))).alias("source"), F.max(F.when(claimed, F.col("source"))).alias("other_source"),
    ).select(
        *PAYMENT, F.when(F.col("ids") == F.col("other"), F.col("ids")).alias("invoice_ids"),
        F.when(F.col("source") != F.col("other_source"), "both").otherwise(F.col("source")).alias("source"),
    )
    wanted = paid.select(*PAYMENT, F.explode("invoice_ids").alias("invoice_id"))
    contested = wanted.groupBy("invoice_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("invoice_id")
    twice = wanted.join(contested, "invoice_id").select(*PAYMENT).distinct().withColumn("twice", F.lit(True))
    decision = (
        F.when(F.col("source").isNull(), "no_claim").when(F.col("invoice_ids").isNull(), "conflict")
        .when(F.col("twice"), "claimed_twice").otherwise("post")
    )
    return paid.join(twice, PAYMENT, "left").select(*PAYMENT, decision.alias("decision"), "source", "invoice_ids")


def payment_trail(payments: DataFrame, headers: DataFrame, scans: DataFrame, items: DataFrame, edits: DataFrame,
                  pred: DataFrame, log: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Each payment's way through scanning, capture, correction, prediction and settlement, in counts and dates.

    Rows are counted by remittance or payment before they are joined, so one with very many rows is no burden. ``untouched``
    payments have items read by the line model and no corrected value.
    """
    n, changed = F.count(F.lit(1)), F.col("old_value") != F.col("new_value")
    by_remittance = [
        scans.groupBy("remittance_id").agg(n.alias("scans")),
        items.dropDuplicates(["item_id"]).groupBy("remittance_id").agg(
            n.alias("items"), F.count_if(F.col("algorithm") == "ML_LINE").alias("model_items"), F.max("created_at").alias("settled_at")),
        edits.groupBy("remittance_id").agg(F.count_if(changed).alias("corrections")),
    ]
    remittances = headers.filter("payment_hdr_id is not null").select("remittance_id", "payment_hdr_id", F.lit(1).alias("remittances"))
    for counts in by_remittance:
        remittances = remittances.join(counts, "remittance_id", "left")
    sums = ["remittances", "scans", "items", "model_items", "corrections"]
    trail = payments.select("account_id", "payment_hdr_id")
    for counts in (
        remittances.groupBy("payment_hdr_id").agg(*(F.sum(c).alias(c) for c in sums), F.max("settled_at").alias("settled_at")),
        pred.groupBy("payment_hdr_id").agg(n.alias("candidates"), F.min("created_at").alias("predicted_at")),
        log.groupBy("payment_hdr_id").agg(n.alias("requests")),
        outcomes.filter("error_code = 54").dropDuplicates(["outcome_id"]).groupBy("payment_hdr_id").agg(n.alias("failures")),
    ):
        trail = trail.join(counts, "payment_hdr_id", "left")
    sums += ["candidates", "requests", "failures"]
    return trail.select(
        *PAYMENT, *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in sums), "predicted_at", "settled_at",
    ).withColumn("untouched", (F.col("model_items") > 0) & (F.col("corrections") == 0))


def model_version_report(log: DataFrame, pred: DataFrame, invoices: DataFrame, items: DataFrame, headers: DataFrame) -> DataFrame:
    """Top-1/2/3 hits per account and model version, and the change in top-3 percent since the version before.

    A payment counts for the version that its first logged request was sent to.
    """
    hit = hits(top_tiers(pred), actual_links(predicted_payments(pred), invoices, items, headers))
    first = log.groupBy(*PAYMENT).agg(F.min(F.struct("created_at", "request_id", "model_version")).alias("r"))
    versions = hit.join(first.select(*PAYMENT, "r.model_version"), PAYMENT)
    before = F.lag("pct_top3").over(Window.partitionBy("account_id").orderBy("model_version"))
    return topk_counts(versions, ["account_id", "model_version"]).select(
        "account_id", "model_version", "payments", "top1", "top2", "top3", "pct_top3", (F.col("pct_top3") - before).alias("change"))


def parsed_requests(log: DataFrame) -> DataFrame:
    """Logged requests with ``request``, a variant that is null unless the text is one complete JSON object."""
    # Inside brackets a complete text is a list of one; a cut-off one does not parse.
    whole = F.try_parse_json(F.concat(F.lit("["), "request_json", F.lit("]")))
    alone = F.try_variant_get(whole, "$[1]", "variant").isNull() & F.col("request_json").rlike(r"^\s*\{[\s\S]*\}\s*$")
    return log.withColumn("request", F.when(alone, F.try_variant_get(whole, "$[0]", "variant")))


def unreadable_requests(log: DataFrame) -> DataFrame:
    """Per account: logged requests whose text is missing or not one complete JSON object."""
    return parsed_requests(log).filter(F.col("request").isNull()).groupBy("account_id").agg(F.count(F.lit(1)).alias("requests"))


def feature_drift(log: DataFrame, features: DataFrame) -> DataFrame:
    """How far the model inputs sent in each month lie from those of the training table, in its standard deviations."""
    items = parsed_requests(log).select(
        "account_id", F.trunc(F.col("created_at").cast("date"), "month").alias("month"),
        F.explode(F.try_variant_get("request", "$.items", "array<variant>")).alias("item"),
    )
    values = items.select("account_id", "month", *(F.try_variant_get("item", f"$.{c}", "variant").alias(c) for c in FEATURES))

    def sent(c):
        number = F.schema_of_variant(c).rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")
        mean = F.avg(F.when(number, F.try_variant_get(c, "$", "double")))
        return F.struct(F.lit(c).alias("feature"), F.count_if(number).alias("logged_rows"), mean.alias("logged_mean"))

    logged = values.groupBy("account_id", "month").agg(F.array(*map(sent, FEATURES)).alias("s")).select("account_id", "month", F.inline("s")).filter("logged_rows > 0")

    def summary(c):
        x = F.col(c).cast("double")
        spread = F.when(F.min(x) == F.max(x), F.when(F.count(x) > 1, 0.0)).otherwise(F.stddev_samp(x))
        return F.struct(F.lit(c).alias("feature"), F.count(x).alias("train_rows"), F.avg(x).alias("train_mean"), spread.alias("train_sd"))

    trained = features.groupBy("account_id").agg(F.array(*map(summary, FEATURES)).alias("s")).select("account_id", F.inline("s"))
    shift = F.when(F.col("train_sd") > 0, (F.col("logged_mean") - F.col("train_mean")) / F.col("train_sd"))
    return logged.join(trained, ["account_id", "feature"], "left").select(
        "account_id", "month", "feature", "logged_rows", "logged_mean",
        F.coalesce("train_rows", F.lit(0)).alias("train_rows"), "train_mean", "train_sd", shift.alias("shift"))


# Equivalent SQL (DuckDB dialect, tables as views under their names).

POSTING_PROPOSALS_SQL = """
WITH p AS (
  SELECT account_id, payment_hdr_id, probability, list_sort(list_distinct(invoice_ids)) AS ids,
         MAX(probability) OVER (PARTITION BY account_id, payment_hdr_id) AS best
  FROM pred_subsets
),
s AS (
  SELECT account_id, payment_hdr_id, CASE WHEN COUNT(DISTINCT ids) = 1 THEN ANY_VALUE(ids) END AS ids
  FROM p WHERE probability = best GROUP BY ALL
),
m AS (SELECT s.account_id, s.payment_hdr_id, UNNEST(s.ids) AS invoice_id FROM s),
t AS (
  SELECT m.account_id, m.payment_hdr_id, COUNT(*) = COUNT(i.invoice_id) AS known, SUM(i.invoice_amount) AS total
  FROM m LEFT JOIN invoices i USING (invoice_id) GROUP BY ALL
),
h AS (SELECT account_id, payment_hdr_id, MAX(payment_amount) AS paid FROM remit_headers GROUP BY ALL),
j AS (
  SELECT s.*, CASE WHEN t.known THEN t.total END AS total, h.paid
  FROM s LEFT JOIN t USING (account_id, payment_hdr_id) LEFT JOIN h USING (account_id, payment_hdr_id)
),
sound AS (SELECT m.* FROM m JOIN j USING (account_id, payment_hdr_id) WHERE j.total = j.paid),
twice AS (
  SELECT DISTINCT account_id, payment_hdr_id FROM sound
  WHERE invoice_id IN (SELECT invoice_id FROM sound GROUP BY invoice_id HAVING COUNT(*) > 1)
)
SELECT j.account_id, j.payment_hdr_id,
       CASE WHEN ids IS NULL THEN 'tied' WHEN total IS NULL THEN 'unknown_invoice'
            WHEN paid IS NULL OR total <> paid THEN 'amount_differs'
            WHEN (j.account_id, j.payment_hdr_id) IN (SELECT (account_id, payment_hdr_id) FROM twice) THEN 'claimed_twice'
            ELSE 'post' END AS decision,
       ids AS invoice_ids, total AS invoice_sum, paid AS payment_amount
FROM j
"""

POSTING_THRESHOLDS_SQL = f"""
WITH t AS (
  SELECT account_id, payment_hdr_id, MAX(probability) AS top, MIN(label) AS ok
  FROM ({LABELLED_SQL}) WHERE picked = 1 GROUP BY ALL
),
c AS (SELECT DISTINCT account_id, top FROM t)
SELECT c.account_id, c.top AS cutoff, COUNT(*) AS payments, SUM(t.ok) AS correct, SUM(t.ok) / COUNT(*) AS precision,
       COUNT(*) / (SELECT COUNT(*) FROM t a WHERE a.account_id = c.account_id) AS coverage
FROM c JOIN t ON t.account_id = c.account_id AND t.top >= c.top
GROUP BY c.account_id, c.top
"""


PAYMENT_TRAIL_SQL = """
WITH i AS (SELECT DISTINCT ON (item_id) * FROM remit_items), o AS (SELECT DISTINCT ON (outcome_id) * FROM match_outcomes),
h AS (SELECT remittance_id, payment_hdr_id FROM remit_headers),
c AS (
  SELECT payment_hdr_id, 'remittances' AS what, NULL::TIMESTAMP AS seen FROM h
  UNION ALL SELECT payment_hdr_id, 'scans', NULL FROM cheque_scans JOIN h USING (remittance_id)
  UNION ALL SELECT payment_hdr_id, 'items', created_at FROM i JOIN h USING (remittance_id)
  UNION ALL SELECT payment_hdr_id, 'model_items', NULL FROM i JOIN h USING (remittance_id) WHERE algorithm = 'ML_LINE'
  UNION ALL SELECT payment_hdr_id, 'corrections', NULL FROM remit_edits JOIN h USING (remittance_id) WHERE old_value <> new_value
  UNION ALL SELECT payment_hdr_id, 'candidates', created_at FROM pred_subsets
  UNION ALL SELECT payment_hdr_id, 'requests', NULL FROM request_log
  UNION ALL SELECT payment_hdr_id, 'failures', NULL FROM o WHERE error_code = 54
)
SELECT p.account_id, p.payment_hdr_id,
       COUNT(*) FILTER (WHERE what = 'remittances') AS remittances, COUNT(*) FILTER (WHERE what = 'scans') AS scans,
       COUNT(*) FILTER (WHERE what = 'items') AS items, COUNT(*) FILTER (WHERE what = 'model_items') AS model_items,
       COUNT(*) FILTER (WHERE what = 'corrections') AS corrections, COUNT(*) FILTER (WHERE what = 'candidates') AS candidates,
       COUNT(*) FILTER (WHERE what = 'requests') AS requests, COUNT(*) FILTER (WHERE what = 'failures') AS failures,
       MIN(seen) FILTER (WHERE what = 'candidates') AS predicted_at, MAX(seen) FILTER (WHERE what = 'items') AS settled_at,
       COUNT(*) FILTER (WHERE what = 'model_items') > 0 AND COUNT(*) FILTER (WHERE what = 'corrections') = 0 AS untouched
FROM payments p LEFT JOIN c USING (payment_hdr_id) GROUP BY p.account_id, p.payment_hdr_id
"""
