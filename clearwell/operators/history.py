"""Open-invoice history and customer payment profiles.

The history answers, for every payment (the *probe*), which invoices of the
same customer were open on the payment date. It is a point-in-time
interval join: invoice ``i`` is open for probe ``p`` when
``i.invoice_date <= p.date`` and (``i.is_open = 1`` or
``i.effective_date >= p.date``).

Joining on (account, customer) alone would be quadratic per customer and
would send a large customer to one task. Instead every invoice is spread
over those months of its open interval that have probes, and the join key is
(account, customer, month): each pair meets in exactly one month, the
join output is the same, a large customer is split over its months, and
adaptive execution can split any month that is still skewed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clearwell.operators.ledger import balanced_links, links

PROBE = ["account_id", "customer", "payment_id"]

HISTORY_COLUMNS = [
    "account_id", "customer", "payment_id", "probe_date", "invoice_id", "invoice_number",
    "invoice_amount", "invoice_date", "due_date", "is_open", "payment_hdr_id", "payment_amount",
    "effective_date",
]

_ROW_COLUMNS = [
    "invoice_id", "payment_hdr_id", "invoice_number", "invoice_amount", "invoice_date", "due_date",
    "is_open", "payment_amount", "effective_date",
]


def matching_rows(ledger: DataFrame) -> DataFrame:
    """Ledger rows the matching stages use.

    Balanced payments only; customer trimmed; rows without an invoice number
    dropped; one row per (account, customer, invoice_number), the one with
    the smallest (invoice_id, payment_hdr_id). The choice is a ``min`` of a
    struct, an aggregate with partial combining, so a customer that re-uses
    one number many times costs no single large task.
    """
    rows = (
        balanced_links(ledger)
        .withColumn("customer", F.trim("customer"))
        .filter(F.col("invoice_number").isNotNull())
    )
    first = rows.groupBy("account_id", "customer", "invoice_number").agg(
        F.min(F.struct(*[F.col(c) for c in _ROW_COLUMNS])).alias("r")
    )
    return first.select("account_id", "customer", *[F.col(f"r.{c}").alias(c) for c in _ROW_COLUMNS])


def unpaid_open_invoices(invoices: DataFrame, items: DataFrame, headers: DataFrame, payments: DataFrame) -> DataFrame:
    """Open invoices with no ledger link, shaped as matching rows with null payment columns."""
    linked = links(invoices, items, headers, payments).select("invoice_id")
    return (
        invoices.filter(F.col("is_open") == 1)
        .join(linked, "invoice_id", "left_anti")
        .select(
            "account_id", F.trim("customer").alias("customer"), "invoice_id",
            F.lit(None).cast("bigint").alias("payment_hdr_id"), "invoice_number", "invoice_amount",
            "invoice_date", "due_date", "is_open", F.lit(None).cast("decimal(18,2)").alias("payment_amount"),
            F.lit(None).cast("date").alias("effective_date"),
        )
    )


def payment_probes(rows: DataFrame, start=None, end=None) -> DataFrame:
    """Probes: distinct (account, customer, payment) with a known payment date,
    optionally only those dated in ``[start, end)``."""
    p = rows.filter(F.col("payment_hdr_id").isNotNull() & F.col("effective_date").isNotNull())
    if start is not None:
        p = p.filter(F.col("effective_date") >= F.lit(start).cast("date"))
    if end is not None:
        p = p.filter(F.col("effective_date") < F.lit(end).cast("date"))
    return p.select(
        "account_id", "customer", F.col("payment_hdr_id").alias("payment_id"),
        F.col("effective_date").alias("probe_date"),
    ).distinct()


def open_invoice_history(rows: DataFrame, probes: DataFrame) -> DataFrame:
    """Every (probe, invoice row) of one customer where the invoice was open
    on the probe date; both bounds inclusive, a null fails the test.

    An invoice is spread only over months in which its customer has a probe, so
    neither invoices that never closed nor mistyped dates add copies.
    """
    months = probes.groupBy("account_id", "customer").agg(F.collect_set(F.trunc("probe_date", "month")).alias("_months"))
    still_open = F.col("is_open") == 1
    spread = rows.join(months, ["account_id", "customer"]).withColumn("_month", F.explode(F.filter("_months", lambda m: (
        (m >= F.trunc("invoice_date", "month")) & (still_open | (m <= F.col("effective_date"))))))).drop("_months")
    pr = probes.select(*PROBE, "probe_date", F.trunc("probe_date", "month").alias("_month"))
    cond = (F.col("invoice_date") <= F.col("probe_date")) & (still_open | (F.col("effective_date") >= F.col("probe_date")))
    return pr.join(spread, ["account_id", "customer", "_month"]).filter(cond).select(*HISTORY_COLUMNS)


def with_open_counts(probes: DataFrame, rows: DataFrame, eligible: Column) -> DataFrame:
    """Probes with the number of invoice rows open on their date, ``open_rows``, and of the ``eligible`` among them.

    No pair is built: invoices opened less invoices closed are summed up along
    each customer's days, of which there are few however many invoices it has.
    """
    customer = ["account_id", "customer"]
    still_open = F.coalesce(F.col("is_open") == 1, F.lit(False))
    e = F.coalesce(eligible, F.lit(False)).cast("int").alias("e")
    ever = rows.filter(still_open | (F.col("effective_date") >= F.col("invoice_date"))).filter(F.col("invoice_date").isNotNull())
    opened = ever.select(*customer, F.col("invoice_date").alias("day"), F.lit(1).alias("n"), e)
    closed = ever.filter(~still_open).select(*customer, F.date_add("effective_date", 1).alias("day"), F.lit(-1).alias("n"), (-e).alias("e"))
    asked = probes.select(*customer, F.col("probe_date").alias("day"), F.lit(0).alias("n"), F.lit(0).alias("e"))
    days = opened.unionByName(closed).unionByName(asked).groupBy(*customer, "day").agg(F.sum("n").alias("n"), F.sum("e").alias("e"))
    so_far = Window.partitionBy(*customer).orderBy("day")
    counts = days.select(*customer, F.col("day").alias("probe_date"), F.sum("n").over(so_far).alias("open_rows"),
                         F.sum("e").over(so_far).cast("int").alias("open_invoices"))
    return probes.join(counts, [*customer, "probe_date"])


def build_history(invoices, items, headers, payments) -> DataFrame:
    """Training history: for every settled payment, the customer's invoices
    open on the payment date."""
    rows = matching_rows(links(invoices, items, headers, payments))
    return open_invoice_history(rows, payment_probes(rows))


def scoring_rows(invoices, items, headers, payments, start="2021-11-01", end="2022-01-01") -> tuple[DataFrame, DataFrame]:
    """Prediction mode: the matching rows with the open invoices nobody has paid yet, and the payments dated in ``[start, end)``."""
    rows = matching_rows(links(invoices, items, headers, payments))
    return rows.unionByName(unpaid_open_invoices(invoices, items, headers, payments)), payment_probes(rows, start, end)


def build_scoring_history(invoices, items, headers, payments, start="2021-11-01", end="2022-01-01") -> DataFrame:
    """Prediction-mode history: probes are the payments dated in ``[start, end)``,
    and open invoices nobody has paid yet are candidates too."""
    return open_invoice_history(*scoring_rows(invoices, items, headers, payments, start, end))


# ---------------------------------------------------------------------------
# Customer profiles
# ---------------------------------------------------------------------------

# Amount buckets of the customer profile: name, lower bound (exclusive), upper bound (inclusive).
PROFILE_BUCKETS = [("l1", 0, 100), ("l2", 100, 500), ("l3", 500, 1000), ("m", 1000, 5000), ("h", 5000, 1000000000)]

PROFILE_COLUMNS = [
    "account_id", "customer", "avg_of_invoices_closed", "avg_of_all_delays",
    "l1_count", "l1_perc", "l2_count", "l2_perc", "l3_count", "l3_perc", "m_count", "m_perc", "h_count", "h_perc",
    "payment_count_quarter_q1", "payment_count_quarter_q2", "payment_count_quarter_q3", "payment_count_quarter_q4",
    "invoice_count_quarter_q1", "invoice_count_quarter_q2", "invoice_count_quarter_q3", "invoice_count_quarter_q4",
    "max_payment_window",
]


def settled_rows(rows: DataFrame) -> DataFrame:
    """History rows where the probe is the invoice's own payment.

    Such a row needs no interval join: the probe date is the row's own
    effective date, so the row is settled exactly when its invoice date is
    on or before it. Equal to filtering the full history on
    ``payment_id = payment_hdr_id``.
    """
    return rows.filter(
        F.col("payment_hdr_id").isNotNull() & F.col("effective_date").isNotNull()
        & (F.col("invoice_date") <= F.col("effective_date"))
    ).select(
        "account_id", "customer", F.col("payment_hdr_id").alias("payment_id"),
        F.col("effective_date").alias("probe_date"), "invoice_id", "invoice_amount", "invoice_date",
        "payment_amount",
    )


def customer_profiles_from_settled(settled: DataFrame) -> DataFrame:
    """One profile per (account, customer) from its settled history rows."""
    key = ["account_id", "customer"]
    amt = F.col("invoice_amount")
    bucket_counts = [
        F.count_if((amt > lo) & (amt <= hi)).alias(f"{name}_count") for name, lo, hi in PROFILE_BUCKETS
    ]
    quarter = F.quarter("probe_date")
    base = settled.groupBy(*key).agg(
        (F.count(F.lit(1)) / F.countDistinct("payment_id")).alias("avg_of_invoices_closed"),
        F.avg(F.datediff("probe_date", "invoice_date").cast("double")).alias("avg_of_all_delays"),
        *bucket_counts,
        *[(F.lit(100.0) * F.count_if(quarter == q) / F.count(F.lit(1))).alias(f"invoice_count_quarter_q{q}") for q in range(1, 5)],
    )
    in_any = sum(F.col(f"{n}_count") for n, _, _ in PROFILE_BUCKETS)
    for name, _, _ in PROFILE_BUCKETS:
        base = base.withColumn(
            f"{name}_perc",
            F.when(in_any > 0, F.lit(100.0) * F.col(f"{name}_count") / in_any).otherwise(F.lit(0.0)),
        )
    monthly = settled.groupBy(*key, F.month("probe_date").alias("_m")).agg(
        F.countDistinct("payment_amount").alias("_n")
    )
    quarters = monthly.groupBy(*key).agg(
        *[F.sum(F.when(F.ceil(F.col("_m") / 3) == q, F.col("_n")).otherwise(0)).alias(f"_q{q}") for q in range(1, 5)]
    )
    total = sum(F.col(f"_q{q}") for q in range(1, 5))
    quarters = quarters.select(
        *key,
        *[F.when(total > 0, F.lit(100.0) * F.col(f"_q{q}") / total).otherwise(F.lit(0.0)).alias(f"payment_count_quarter_q{q}") for q in range(1, 5)],
    )
    days = settled.select(*key, "probe_date").distinct()
    w = Window.partitionBy(*key).orderBy("probe_date")
    gaps = (
        days.withColumn("_gap", F.datediff("probe_date", F.lag("probe_date").over(w)))
        .groupBy(*key)
        .agg(F.coalesce(F.max("_gap"), F.lit(0)).cast("int").alias("max_payment_window"))
    )
    return base.join(quarters, key).join(gaps, key).select(*PROFILE_COLUMNS)


def customer_profiles(invoices, items, headers, payments) -> DataFrame:
    """Settled payment behaviour per customer: invoices per payment, delay,
    amount buckets, seasonality and the longest gap between payments."""
    rows = matching_rows(links(invoices, items, headers, payments))
    return customer_profiles_from_settled(settled_rows(rows))


def profiles_from_history(history: DataFrame) -> DataFrame:
    """Profiles over stored history, such as history appended in increments; repeated rows count each time."""
    return customer_profiles_from_settled(history.filter(F.col("payment_id") == F.col("payment_hdr_id")))


def profiles_as_documents(profiles: DataFrame) -> DataFrame:
    """One nested record per customer: buckets and quarters as maps."""
    buckets = F.create_map(*[x for n, _, _ in PROFILE_BUCKETS for x in (
        F.lit(n.upper()), F.struct(F.col(f"{n}_count").alias("count"), F.col(f"{n}_perc").alias("pct")))])
    pay_q = F.create_map(*[x for q in range(1, 5) for x in (F.lit(f"q{q}"), F.col(f"payment_count_quarter_q{q}"))])
    inv_q = F.create_map(*[x for q in range(1, 5) for x in (F.lit(f"q{q}"), F.col(f"invoice_count_quarter_q{q}"))])
    return profiles.select(
        "account_id", "customer", "avg_of_invoices_closed", "avg_of_all_delays",
        buckets.alias("amount_buckets"), pay_q.alias("payment_quarters"), inv_q.alias("invoice_quarters"),
        "max_payment_window",
    )


def write_profiles(profiles: DataFrame, path: str) -> None:
    """One JSON line per customer, partitioned by account."""
    profiles_as_documents(profiles).write.partitionBy("account_id").json(path)


def read_profiles(spark, path: str) -> DataFrame:
    """Profiles written by :func:`write_profiles`, flattened back to columns."""
    d = spark.read.json(path)
    cols = [
        F.col("account_id").cast("bigint"), "customer", "avg_of_invoices_closed", "avg_of_all_delays",
    ]
    for n, _, _ in PROFILE_BUCKETS:
        cols += [F.col("amount_buckets")[n.upper()]["count"].cast("bigint").alias(f"{n}_count"),
                 F.col("amount_buckets")[n.upper()]["pct"].cast("double").alias(f"{n}_perc")]
    cols += [F.col("payment_quarters")[f"q{q}"].cast("double").alias(f"payment_count_quarter_q{q}") for q in range(1, 5)]
    cols += [F.col("invoice_quarters")[f"q{q}"].cast("double").alias(f"invoice_count_quarter_q{q}") for q in range(1, 5)]
    cols += [F.col("max_payment_window").cast("int")]
    return d.select(*cols).select(*PROFILE_COLUMNS)


def customer_feature_table(profiles: DataFrame) -> DataFrame:
    """The per-customer values a scoring service looks up, one row per customer."""
    return profiles.select(
        "account_id", F.col("customer").alias("object_value"), "avg_of_invoices_closed", "avg_of_all_delays",
        *[F.col(f"{n}_perc").alias(n) for n, _, _ in PROFILE_BUCKETS],
        *[f"payment_count_quarter_q{q}" for q in range(1, 5)],
        *[f"invoice_count_quarter_q{q}" for q in range(1, 5)],
    ).dropDuplicates(["account_id", "object_value"])


# Equivalent SQL (DuckDB dialect, tables as views under their names): the
# history as a plain range join per customer.

MATCHING_ROWS_SQL = """
WITH items AS (SELECT DISTINCT ON (item_id) * FROM remit_items),
l AS (
  SELECT i.account_id, trim(i.customer) AS customer, i.invoice_id, i.invoice_number, i.invoice_amount,
         i.invoice_date, i.due_date, i.is_open, h.payment_hdr_id, h.payment_amount, p.effective_date
  FROM invoices i
  JOIN items it ON it.global_invoice_id = i.invoice_id AND it.local_invoice_id = i.invoice_id
  JOIN remit_headers h ON h.remittance_id = it.remittance_id
  JOIN payments p ON p.payment_hdr_id = h.payment_hdr_id
  WHERE i.invoice_amount IS NOT NULL AND h.payment_amount IS NOT NULL
),
ok AS (
  SELECT account_id, payment_hdr_id FROM l GROUP BY account_id, payment_hdr_id
  HAVING SUM(invoice_amount) = MAX(payment_amount)
),
r AS (
  SELECT l.*, ROW_NUMBER() OVER (PARTITION BY l.account_id, l.customer, l.invoice_number
                                 ORDER BY l.invoice_id, l.payment_hdr_id, l.invoice_amount, l.invoice_date,
                                          l.due_date, l.is_open, l.payment_amount, l.effective_date) AS rn
  FROM l JOIN ok ON ok.account_id = l.account_id AND ok.payment_hdr_id = l.payment_hdr_id
  WHERE l.invoice_number IS NOT NULL
)
SELECT * EXCLUDE (rn) FROM r WHERE rn = 1
"""

BUILD_HISTORY_SQL = "WITH m AS (" + MATCHING_ROWS_SQL + """),
probes AS (
  SELECT DISTINCT account_id, customer, payment_hdr_id AS payment_id, effective_date AS probe_date
  FROM m WHERE effective_date IS NOT NULL
)
SELECT p.account_id, p.customer, p.payment_id, p.probe_date, m.invoice_id, m.invoice_number, m.invoice_amount,
       m.invoice_date, m.due_date, m.is_open, m.payment_hdr_id, m.payment_amount, m.effective_date
FROM probes p JOIN m ON m.account_id = p.account_id AND m.customer = p.customer
WHERE m.invoice_date <= p.probe_date AND (m.is_open = 1 OR m.effective_date >= p.probe_date)
"""

CUSTOMER_PROFILES_SQL = "WITH m AS (" + MATCHING_ROWS_SQL + """),
s AS (
  SELECT account_id, customer, payment_hdr_id AS payment_id, effective_date AS probe_date, invoice_amount,
         invoice_date, payment_amount
  FROM m WHERE effective_date IS NOT NULL AND invoice_date <= effective_date
),
b AS (
  SELECT account_id, customer,
         COUNT(*)::DOUBLE / COUNT(DISTINCT payment_id) AS avg_of_invoices_closed,
         AVG(date_diff('day', invoice_date, probe_date))::DOUBLE AS avg_of_all_delays,
         COUNT(*) FILTER (WHERE invoice_amount > 0 AND invoice_amount <= 100) AS l1_count,
         COUNT(*) FILTER (WHERE invoice_amount > 100 AND invoice_amount <= 500) AS l2_count,
         COUNT(*) FILTER (WHERE invoice_amount > 500 AND invoice_amount <= 1000) AS l3_count,
         COUNT(*) FILTER (WHERE invoice_amount > 1000 AND invoice_amount <= 5000) AS m_count,
         COUNT(*) FILTER (WHERE invoice_amount > 5000 AND invoice_amount <= 1000000000) AS h_count,
         100.0 * COUNT(*) FILTER (WHERE quarter(probe_date) = 1) / COUNT(*) AS invoice_count_quarter_q1,
         100.0 * COUNT(*) FILTER (WHERE quarter(probe_date) = 2) / COUNT(*) AS invoice_count_quarter_q2,
         100.0 * COUNT(*) FILTER (WHERE quarter(probe_date) = 3) / COUNT(*) AS invoice_count_quarter_q3,
         100.0 * COUNT(*) FILTER (WHERE quarter(probe_date) = 4) / COUNT(*) AS invoice_count_quarter_q4
  FROM s GROUP BY account_id, customer
),
mq AS (
  SELECT account_id, customer, (month(probe_date) + 2) // 3 AS q, COUNT(DISTINCT payment_amount) AS n
  FROM s GROUP BY account_id, customer, month(probe_date)
),
q AS (
  SELECT account_id, customer,
         SUM(n) FILTER (WHERE q = 1) AS q1, SUM(n) FILTER (WHERE q = 2) AS q2,
         SUM(n) FILTER (WHERE q = 3) AS q3, SUM(n) FILTER (WHERE q = 4) AS q4, SUM(n) AS t
  FROM mq GROUP BY account_id, customer
),
d AS (SELECT DISTINCT account_id, customer, probe_date FROM s),
g AS (
  SELECT account_id, customer,
         COALESCE(MAX(date_diff('day', prev, probe_date)), 0)::INTEGER AS max_payment_window
  FROM (SELECT *, LAG(probe_date) OVER (PARTITION BY account_id, customer ORDER BY probe_date) AS prev FROM d)
  GROUP BY account_id, customer
)
SELECT b.account_id, b.customer, avg_of_invoices_closed, avg_of_all_delays,
       l1_count, CASE WHEN l1_count + l2_count + l3_count + m_count + h_count > 0 THEN 100.0 * l1_count / (l1_count + l2_count + l3_count + m_count + h_count) ELSE 0 END AS l1_perc,
       l2_count, CASE WHEN l1_count + l2_count + l3_count + m_count + h_count > 0 THEN 100.0 * l2_count / (l1_count + l2_count + l3_count + m_count + h_count) ELSE 0 END AS l2_perc,
       l3_count, CASE WHEN l1_count + l2_count + l3_count + m_count + h_count > 0 THEN 100.0 * l3_count / (l1_count + l2_count + l3_count + m_count + h_count) ELSE 0 END AS l3_perc,
       m_count, CASE WHEN l1_count + l2_count + l3_count + m_count + h_count > 0 THEN 100.0 * m_count / (l1_count + l2_count + l3_count + m_count + h_count) ELSE 0 END AS m_perc,
       h_count, CASE WHEN l1_count + l2_count + l3_count + m_count + h_count > 0 THEN 100.0 * h_count / (l1_count + l2_count + l3_count + m_count + h_count) ELSE 0 END AS h_perc,
       100.0 * COALESCE(q1, 0) / t AS payment_count_quarter_q1, 100.0 * COALESCE(q2, 0) / t AS payment_count_quarter_q2,
       100.0 * COALESCE(q3, 0) / t AS payment_count_quarter_q3, 100.0 * COALESCE(q4, 0) / t AS payment_count_quarter_q4,
       invoice_count_quarter_q1, invoice_count_quarter_q2, invoice_count_quarter_q3, invoice_count_quarter_q4,
       max_payment_window
FROM b JOIN q USING (account_id, customer) JOIN g USING (account_id, customer)
"""

BUILD_SCORING_HISTORY_SQL = "WITH m0 AS (" + MATCHING_ROWS_SQL + """),
items AS (SELECT DISTINCT ON (item_id) * FROM remit_items),
linked AS (
  SELECT DISTINCT i.invoice_id FROM invoices i
  JOIN items it ON it.global_invoice_id = i.invoice_id AND it.local_invoice_id = i.invoice_id
  JOIN remit_headers h ON h.remittance_id = it.remittance_id
  JOIN payments p ON p.payment_hdr_id = h.payment_hdr_id
),
m AS (
  SELECT * FROM m0
  UNION ALL
  SELECT account_id, trim(customer), invoice_id, invoice_number, invoice_amount, invoice_date, due_date, is_open,
         NULL, NULL, NULL
  FROM invoices WHERE is_open = 1 AND invoice_id NOT IN (SELECT invoice_id FROM linked)
),
probes AS (
  SELECT DISTINCT account_id, customer, payment_hdr_id AS payment_id, effective_date AS probe_date
  FROM m0 WHERE effective_date >= DATE '2021-11-01' AND effective_date < DATE '2022-01-01'
)
SELECT p.account_id, p.customer, p.payment_id, p.probe_date, m.invoice_id, m.invoice_number, m.invoice_amount,
       m.invoice_date, m.due_date, m.is_open, m.payment_hdr_id, m.payment_amount, m.effective_date
FROM probes p JOIN m ON m.account_id = p.account_id AND m.customer = p.customer
WHERE m.invoice_date <= p.probe_date AND (m.is_open = 1 OR m.effective_date >= p.probe_date)
"""

CUSTOMER_FEATURE_TABLE_SQL = f"""
SELECT account_id, customer AS object_value, avg_of_invoices_closed, avg_of_all_delays, l1_perc AS l1, l2_perc AS l2,
       l3_perc AS l3, m_perc AS m, h_perc AS h, payment_count_quarter_q1, payment_count_quarter_q2,
       payment_count_quarter_q3, payment_count_quarter_q4, invoice_count_quarter_q1, invoice_count_quarter_q2,
       invoice_count_quarter_q3, invoice_count_quarter_q4
FROM ({CUSTOMER_PROFILES_SQL})
"""
