"""The invoice-to-payment ledger: extraction from the operational tables,
cleaning of the raw text export, and the payment-level checks built on it.

A *link* is one invoice settled by one remittance item. Links join four
tables: invoice -> remittance item -> remittance header -> payment. All
joins are equi-joins on ids, so Spark plans them as shuffle or broadcast
hash joins chosen at run time; nothing here collects to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clearwell.functions.common import in_period

LEDGER_COLUMNS = [
    "item_id", "account_id", "invoice_id", "customer", "invoice_number", "invoice_amount",
    "open_amount", "debit_credit", "invoice_date", "due_date", "document_date", "create_date",
    "is_open", "remittance_id", "item_amount", "item_total", "item_deleted", "payment_hdr_id",
    "payment_amount", "header_deleted", "confirmed_amount", "payment_method", "effective_date",
    "payment_create_date", "payment_deleted",
]

PAYMENT = ["account_id", "payment_hdr_id"]


def unique_items(items: DataFrame) -> DataFrame:
    """Remittance items, one row per item_id (delivered copies removed).

    Rows repeated under one item_id are identical copies, so filters on item
    columns may run before this step and shrink its shuffle.
    """
    return items.dropDuplicates(["item_id"])


def links(invoices: DataFrame, items: DataFrame, headers: DataFrame, payments: DataFrame,
          invoice_filter: Column | None = None) -> DataFrame:
    """Every invoice-to-item link whose global and local invoice ids agree.

    Invoice columns come from ``invoices``, item columns from the item,
    header columns from the header and payment columns from the payment;
    the account is the invoice's. ``invoice_filter`` is applied to the
    invoice scan (for example a creation period), where it is pushed down.
    """
    inv = invoices
    if invoice_filter is not None:
        inv = inv.filter(invoice_filter)
    inv = inv.select(
        "invoice_id", "account_id", "customer", "invoice_number", "invoice_amount", "open_amount",
        "debit_credit", "invoice_date", "due_date", "document_date", "create_date", "is_open",
    )
    it = (
        unique_items(items.filter(F.col("global_invoice_id") == F.col("local_invoice_id")))
        .select(
            "item_id", F.col("global_invoice_id").alias("invoice_id"), "remittance_id",
            "item_amount", "item_total", "item_deleted",
        )
    )
    hd = headers.select("remittance_id", "payment_hdr_id", "payment_amount", "header_deleted")
    pm = payments.select(
        "payment_hdr_id", "confirmed_amount", "payment_method", "effective_date",
        "payment_create_date", "payment_deleted",
    )
    return inv.join(it, "invoice_id").join(hd, "remittance_id").join(pm, "payment_hdr_id")


def extract_ledger(invoices: DataFrame, items: DataFrame, headers: DataFrame, payments: DataFrame,
                   accounts: list[int] | None = None, start="2019-01-01", end="2023-01-01") -> DataFrame:
    """The ledger of the chosen accounts for invoices created in ``[start, end)``.

    One row per link; deletion flags are carried, not filtered.
    """
    cond = in_period("created_at", start, end, "left")
    if accounts is not None:
        cond = cond & F.col("account_id").isin(list(accounts))
    return links(invoices, items, headers, payments, cond).select(*LEDGER_COLUMNS)


#: The ledger of invoices created in a period, as a query text with named tables and dates.
LEDGER_QUERY = """
SELECT it.item_id, i.account_id, i.invoice_id, i.customer, i.invoice_number, i.invoice_amount, i.open_amount,
       i.debit_credit, i.invoice_date, i.due_date, i.document_date, i.create_date, i.is_open, it.remittance_id,
       it.item_amount, it.item_total, it.item_deleted, h.payment_hdr_id, h.payment_amount, h.header_deleted,
       p.confirmed_amount, p.payment_method, p.effective_date, p.payment_create_date, p.payment_deleted
FROM {invoices} i
JOIN (
  SELECT DISTINCT item_id, global_invoice_id AS invoice_id, remittance_id, item_amount, item_total, item_deleted
  FROM {remit_items} WHERE global_invoice_id = local_invoice_id
) it ON it.invoice_id = i.invoice_id
JOIN {remit_headers} h ON h.remittance_id = it.remittance_id
JOIN {payments} p ON p.payment_hdr_id = h.payment_hdr_id
WHERE i.created_at >= CAST(:from_date AS TIMESTAMP_NTZ) AND i.created_at < CAST(:to_date AS TIMESTAMP_NTZ)
"""


def slice_totals(ledger: DataFrame, invoices: DataFrame, slices: list[tuple]) -> DataFrame:
    """Control totals for each account and date slice, with zeros where the ledger has no row of ``slice``."""
    bounds = F.array(*(F.struct(F.lit(k).alias("slice"), F.lit(a).alias("from_date"), F.lit(b).alias("to_date")) for k, (a, b) in enumerate(slices, 1)))
    every = invoices.select("account_id").distinct().select("account_id", F.inline(bounds))
    totals = ledger.groupBy("account_id", "slice").agg(
        F.count(F.lit(1)).alias("links"), F.countDistinct("invoice_id").alias("invoices"), F.sum("item_amount").alias("amount"))
    return every.join(totals, ["account_id", "slice"], "left").select(
        "account_id", "slice", "from_date", "to_date", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("links", "invoices")),
        F.coalesce("amount", F.lit(0)).cast("decimal(28,2)").alias("amount"))


def with_period_month(ledger: DataFrame, invoices: DataFrame) -> DataFrame:
    """Adds ``created_month`` (invoice creation month) so a rerun of a period
    can replace exactly that period's partitions when written."""
    months = invoices.select("invoice_id", F.trunc(F.col("created_at").cast("date"), "month").alias("created_month"))
    return ledger.join(months, "invoice_id")


def usable_links(ledger: DataFrame) -> DataFrame:
    """Links that carry an invoice amount, a payment amount and a payment id."""
    return ledger.filter(
        F.col("invoice_amount").isNotNull() & F.col("payment_amount").isNotNull() & F.col("payment_hdr_id").isNotNull()
    )


def payment_balance(ledger: DataFrame) -> DataFrame:
    """Per payment (account, payment_hdr_id): invoice_sum, largest payment_amount,
    link count and distinct customers; grouped across customers.

    A grouped aggregate with map-side partial sums, so a payment with very
    many links does not gather its rows in one task.
    """
    return usable_links(ledger).groupBy(*PAYMENT).agg(
        F.sum("invoice_amount").cast("decimal(18,2)").alias("invoice_sum"),
        F.max("payment_amount").alias("payment_amount"),
        F.count(F.lit(1)).alias("links"),
        F.countDistinct("customer").alias("customers"),
    )


def partial_payments(ledger: DataFrame) -> DataFrame:
    """Payments whose settled invoices do not add up exactly to the remitted amount."""
    return (
        payment_balance(ledger)
        .filter(F.col("invoice_sum") != F.col("payment_amount"))
        .select(
            *PAYMENT, "payment_amount", "invoice_sum",
            (F.col("payment_amount") - F.col("invoice_sum")).cast("decimal(18,2)").alias("shortfall"),
            "links", "customers",
        )
    )


def balanced_links(ledger: DataFrame) -> DataFrame:
    """Usable links of payments whose invoice amounts sum exactly to the payment."""
    ok = payment_balance(ledger).filter(F.col("invoice_sum") == F.col("payment_amount")).select(*PAYMENT)
    return usable_links(ledger).join(ok, PAYMENT, "left_semi")


def multi_customer_payments(ledger: DataFrame) -> DataFrame:
    """Payments settling invoices of more than one (trimmed) customer."""
    return (
        ledger.groupBy(*PAYMENT)
        .agg(
            F.sort_array(F.collect_set(F.trim("customer"))).alias("customers"),
            F.count(F.lit(1)).alias("links"),
        )
        .filter(F.size("customers") > 1)
    )


# ---------------------------------------------------------------------------
# Cleaning the raw text export
# ---------------------------------------------------------------------------

RAW_COLUMNS = [
    "invoice_id", "customer", "due_date", "invoice_number", "invoice_date", "invoice_amount",
    "open_amount", "debit_credit", "document_date", "is_open", "create_date", "payment_create_date",
    "remittance_id", "payment_amount", "item_amount", "confirmed_amount", "item_total",
    "payment_hdr_id", "payment_method", "effective_date", "payment_deleted", "header_deleted",
    "item_deleted",
]

ID_COLUMNS = ["invoice_id", "remittance_id", "payment_hdr_id"]
FLAG_COLUMNS = ["is_open", "payment_deleted", "header_deleted", "item_deleted"]
AMOUNT_COLUMNS = ["invoice_amount", "open_amount", "payment_amount", "item_amount", "confirmed_amount", "item_total"]
DATE_COLUMNS = ["due_date", "invoice_date", "document_date", "create_date", "payment_create_date", "effective_date"]
TEXT_COLUMNS = ["invoice_number", "debit_credit", "payment_method"]

# Whole-cell markers of a missing value in the export (after trimming).
NULL_MARKERS = ["\\N", "", "NULL", "null"]

CLEAN_COLUMNS = [
    "account_id", "invoice_id", "customer", "invoice_number", "invoice_amount", "open_amount",
    "debit_credit", "invoice_date", "due_date", "document_date", "create_date", "is_open",
    "remittance_id", "item_amount", "item_total", "item_deleted", "payment_hdr_id", "payment_amount",
    "header_deleted", "confirmed_amount", "payment_method", "effective_date", "payment_create_date",
    "payment_deleted",
]

REQUIRED = ["invoice_id", "customer", "invoice_number", *AMOUNT_COLUMNS, "is_open", "remittance_id",
            "payment_hdr_id", "payment_deleted", "header_deleted", "item_deleted"]


def validate_columns(raw: DataFrame, expected: list[str] = RAW_COLUMNS) -> None:
    """Fail, naming the absent columns, unless every expected column is present."""
    missing = [c for c in expected if c not in raw.columns]
    if missing:
        raise ValueError(f"ledger export lacks columns: {', '.join(missing)}")


def _cell(name: str) -> Column:
    c = F.trim(F.col(name))
    return F.when(~c.isin(NULL_MARKERS), c)


def parse_integer(c: Column, kind: str = "bigint") -> Column:
    """Integer text, optionally ending in ``.0``; anything else is null."""
    return F.when(c.rlike(r"^[+-]?\d+(\.0)?$"), F.regexp_extract(c, r"^([+-]?\d+)", 1).try_cast(kind))


def parse_amount(c: Column) -> Column:
    """Decimal text as decimal(18,2); anything else is null."""
    return F.when(c.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)$"), c.try_cast("decimal(18,2)"))


def parse_date(c: Column) -> Column:
    """``yyyy-MM-dd`` or ``MM/dd/yyyy``, optionally followed by ``00:00:00``;
    only real calendar days parse, anything else is null."""
    d = F.regexp_replace(c, r"\s+00:00:00$", "")
    return F.coalesce(
        F.when(d.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(d, "yyyy-MM-dd")),
        F.when(d.rlike(r"^\d{2}/\d{2}/\d{4}$"), F.try_to_date(d, "MM/dd/yyyy")),
    )


def parse_ledger(raw: DataFrame) -> DataFrame:
    """Typed values from the text export: trimmed, null markers unified,
    unparsable values null. Keeps ``_bad_<col>`` flags for parse counts."""
    validate_columns(raw)
    cols = [F.col("account_id").cast("bigint").alias("account_id")]
    bad = []
    for name in RAW_COLUMNS:
        cell = _cell(name)
        if name in ID_COLUMNS:
            val = parse_integer(cell, "bigint")
        elif name in FLAG_COLUMNS:
            val = parse_integer(cell, "int")
        elif name in AMOUNT_COLUMNS:
            val = parse_amount(cell)
        elif name in DATE_COLUMNS:
            val = parse_date(cell)
        elif name == "customer":
            val = F.regexp_replace(cell, r"\.0$", "")
        else:
            val = cell
        cols.append(val.alias(name))
        bad.append((cell.isNotNull() & val.isNull()).alias(f"_bad_{name}"))
    return raw.select(*cols, *bad)


def parse_failures(parsed: DataFrame) -> DataFrame:
    """Count of values that failed to parse, per column (one row)."""
    flags = [c for c in parsed.columns if c.startswith("_bad_")]
    return parsed.agg(*[F.count_if(F.col(c)).alias(c[5:]) for c in flags])


def _account_mode(df: DataFrame, col: str, default: str = "C") -> DataFrame:
    counts = df.filter(F.col(col).isNotNull()).groupBy("account_id", col).count()
    best = counts.groupBy("account_id").agg(F.min(F.struct((-F.col("count")).alias("n"), F.col(col).alias("v"))).alias("m"))
    return best.select("account_id", F.col("m.v").alias(f"_mode_{col}"))


def clean_ledger(raw: DataFrame, with_reasons: bool = False) -> DataFrame:
    """The typed, imputed ledger from the raw export.

    Per account: missing debit/credit indicator and payment method take the
    account's most frequent value (smallest text on a tie, ``C`` if none);
    the invoice date column with fewest nulls is the anchor -- rows without
    it are dropped and it fills the other two; effective and payment create
    date fill each other; rows missing a required value are dropped.
    Per-account statistics are small (one row per account) and joined back.
    With ``with_reasons`` the dropped rows are kept with a ``drop_reason``.
    """
    p = parse_ledger(raw)
    p = p.drop(*[c for c in p.columns if c.startswith("_bad_")])
    modes = _account_mode(p, "debit_credit").join(_account_mode(p, "payment_method"), "account_id", "full")
    nulls = p.groupBy("account_id").agg(
        *[F.count_if(F.col(c).isNull()).alias(f"_n_{c}") for c in ("invoice_date", "document_date", "create_date")]
    )
    anchor = (
        F.when((F.col("_n_invoice_date") <= F.col("_n_document_date")) & (F.col("_n_invoice_date") <= F.col("_n_create_date")), F.lit("invoice_date"))
        .when(F.col("_n_document_date") <= F.col("_n_create_date"), F.lit("document_date"))
        .otherwise(F.lit("create_date"))
    )
    stats = nulls.select("account_id", anchor.alias("_anchor")).join(modes, "account_id", "left")
    p = p.join(stats, "account_id", "left")
    anchor_val = (
        F.when(F.col("_anchor") == "invoice_date", F.col("invoice_date"))
        .when(F.col("_anchor") == "document_date", F.col("document_date"))
        .otherwise(F.col("create_date"))
    )
    p = p.withColumn("_anchor_val", anchor_val).withColumns({
        "debit_credit": F.coalesce("debit_credit", "_mode_debit_credit", F.lit("C")),
        "payment_method": F.coalesce("payment_method", "_mode_payment_method", F.lit("C")),
        "invoice_date": F.coalesce("invoice_date", "_anchor_val"),
        "document_date": F.coalesce("document_date", "_anchor_val"),
        "create_date": F.coalesce("create_date", "_anchor_val"),
        "effective_date": F.coalesce("effective_date", "payment_create_date"),
        "payment_create_date": F.coalesce("payment_create_date", "effective_date"),
    })
    reason = F.when(F.col("_anchor_val").isNull(), F.lit("no_anchor_date"))
    for c in REQUIRED:
        reason = reason.when(F.col(c).isNull(), F.lit(f"null_{c}"))
    p = p.withColumn("drop_reason", reason)
    if with_reasons:
        return p.select(*CLEAN_COLUMNS, "drop_reason")
    return p.filter(F.col("drop_reason").isNull()).select(*CLEAN_COLUMNS)


def drop_counts(raw: DataFrame) -> DataFrame:
    """Rows dropped by cleaning, per account and reason."""
    return clean_ledger(raw, with_reasons=True).filter(F.col("drop_reason").isNotNull()).groupBy("account_id", "drop_reason").count()


# Equivalent SQL (DuckDB dialect, tables as views under their names).

PARTIAL_PAYMENTS_SQL = """
WITH items AS (SELECT DISTINCT ON (item_id) * FROM remit_items),
l AS (
  SELECT i.account_id, i.customer, i.invoice_amount, h.payment_hdr_id, h.payment_amount
  FROM invoices i
  JOIN items it ON it.global_invoice_id = i.invoice_id AND it.local_invoice_id = i.invoice_id
  JOIN remit_headers h ON h.remittance_id = it.remittance_id
  JOIN payments p ON p.payment_hdr_id = h.payment_hdr_id
  WHERE i.invoice_amount IS NOT NULL AND h.payment_amount IS NOT NULL
)
SELECT account_id, payment_hdr_id, MAX(payment_amount) AS payment_amount, SUM(invoice_amount) AS invoice_sum,
       MAX(payment_amount) - SUM(invoice_amount) AS shortfall, COUNT(*) AS links, COUNT(DISTINCT customer) AS customers
FROM l GROUP BY account_id, payment_hdr_id
HAVING SUM(invoice_amount) <> MAX(payment_amount)
"""

MULTI_CUSTOMER_PAYMENTS_SQL = """
WITH items AS (SELECT DISTINCT ON (item_id) * FROM remit_items),
l AS (
  SELECT i.account_id, trim(i.customer) AS customer, h.payment_hdr_id
  FROM invoices i
  JOIN items it ON it.global_invoice_id = i.invoice_id AND it.local_invoice_id = i.invoice_id
  JOIN remit_headers h ON h.remittance_id = it.remittance_id
  JOIN payments p ON p.payment_hdr_id = h.payment_hdr_id
)
SELECT account_id, payment_hdr_id, list_sort(LIST(DISTINCT customer)) AS customers, COUNT(*) AS links
FROM l GROUP BY account_id, payment_hdr_id
HAVING COUNT(DISTINCT customer) > 1
"""

EXTRACT_LEDGER_SQL = """
WITH items AS (SELECT DISTINCT ON (item_id) * FROM remit_items)
SELECT it.item_id, i.account_id, i.invoice_id, i.customer, i.invoice_number, i.invoice_amount, i.open_amount,
       i.debit_credit, i.invoice_date, i.due_date, i.document_date, i.create_date, i.is_open, it.remittance_id,
       it.item_amount, it.item_total, it.item_deleted, h.payment_hdr_id, h.payment_amount, h.header_deleted,
       p.confirmed_amount, p.payment_method, p.effective_date, p.payment_create_date, p.payment_deleted
FROM invoices i
JOIN items it ON it.global_invoice_id = i.invoice_id AND it.local_invoice_id = i.invoice_id
JOIN remit_headers h ON h.remittance_id = it.remittance_id
JOIN payments p ON p.payment_hdr_id = h.payment_hdr_id
WHERE i.created_at >= TIMESTAMP '2019-01-01' AND i.created_at < TIMESTAMP '2023-01-01'
"""


SLICED_LEDGER_EXPORT_SQL = f"""
WITH s(slice, from_date, to_date) AS (VALUES
  (1, DATE '2019-01-01', DATE '2020-01-01'), (2, DATE '2020-01-01', DATE '2020-12-31'), (3, DATE '2020-12-31', DATE '2022-01-01')),
l AS (SELECT l.*, i.created_at FROM ({EXTRACT_LEDGER_SQL}) l JOIN invoices i USING (invoice_id))
SELECT a.account_id, s.slice, s.from_date, s.to_date, COUNT(l.item_id) AS links,
       COUNT(DISTINCT l.invoice_id) AS invoices, COALESCE(SUM(l.item_amount), 0)::DECIMAL(28,2) AS amount
FROM (SELECT DISTINCT account_id FROM invoices) a CROSS JOIN s
LEFT JOIN l ON l.account_id = a.account_id AND l.created_at >= s.from_date AND l.created_at < s.to_date
GROUP BY ALL
"""


def _clean_ledger_sql() -> str:
    """Equivalent SQL for :func:`clean_ledger`, one typed expression per export column."""
    def cell(c):
        return f"CASE WHEN trim({c}) IN ('\\N', '', 'NULL', 'null') THEN NULL ELSE trim({c}) END"

    def typed(c):
        x = cell(c)
        if c in ID_COLUMNS or c in FLAG_COLUMNS:
            kind = "BIGINT" if c in ID_COLUMNS else "INTEGER"
            return (f"CASE WHEN regexp_full_match({x}, '[+-]?\\d+(\\.0)?') "
                    f"THEN TRY_CAST(regexp_extract({x}, '^([+-]?\\d+)', 1) AS {kind}) END")
        if c in AMOUNT_COLUMNS:
            return f"CASE WHEN regexp_full_match({x}, '[+-]?(\\d+\\.?\\d*|\\.\\d+)') THEN TRY_CAST({x} AS DECIMAL(18,2)) END"
        if c in DATE_COLUMNS:
            d = f"regexp_replace({x}, '\\s+00:00:00$', '')"
            return (f"CASE WHEN regexp_full_match({d}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN TRY_STRPTIME({d}, '%Y-%m-%d')::DATE "
                    f"WHEN regexp_full_match({d}, '\\d{{2}}/\\d{{2}}/\\d{{4}}') THEN TRY_STRPTIME({d}, '%m/%d/%Y')::DATE END")
        if c == "customer":
            return f"regexp_replace({x}, '\\.0$', '')"
        return x

    parsed = ",\n    ".join(f"{typed(c)} AS {c}" for c in RAW_COLUMNS)
    required = " AND ".join(f"{c} IS NOT NULL" for c in REQUIRED)
    return f"""
WITH p AS (
  SELECT CAST(account_id AS BIGINT) AS account_id,
    {parsed}
  FROM ledger_extract
),
dc AS (SELECT account_id, arg_min(debit_credit, (-n, debit_credit)) AS m FROM (
  SELECT account_id, debit_credit, COUNT(*) AS n FROM p WHERE debit_credit IS NOT NULL GROUP BY ALL) GROUP BY account_id),
pm AS (SELECT account_id, arg_min(payment_method, (-n, payment_method)) AS m FROM (
  SELECT account_id, payment_method, COUNT(*) AS n FROM p WHERE payment_method IS NOT NULL GROUP BY ALL) GROUP BY account_id),
nz AS (
  SELECT account_id,
    CASE WHEN COUNT(*) FILTER (WHERE invoice_date IS NULL) <= COUNT(*) FILTER (WHERE document_date IS NULL)
          AND COUNT(*) FILTER (WHERE invoice_date IS NULL) <= COUNT(*) FILTER (WHERE create_date IS NULL) THEN 'invoice_date'
         WHEN COUNT(*) FILTER (WHERE document_date IS NULL) <= COUNT(*) FILTER (WHERE create_date IS NULL) THEN 'document_date'
         ELSE 'create_date' END AS anchor
  FROM p GROUP BY account_id
),
f AS (
  SELECT p.* REPLACE (
      COALESCE(p.debit_credit, dc.m, 'C') AS debit_credit,
      COALESCE(p.payment_method, pm.m, 'C') AS payment_method,
      COALESCE(p.invoice_date, CASE anchor WHEN 'invoice_date' THEN p.invoice_date WHEN 'document_date' THEN p.document_date ELSE p.create_date END) AS invoice_date,
      COALESCE(p.document_date, CASE anchor WHEN 'invoice_date' THEN p.invoice_date WHEN 'document_date' THEN p.document_date ELSE p.create_date END) AS document_date,
      COALESCE(p.create_date, CASE anchor WHEN 'invoice_date' THEN p.invoice_date WHEN 'document_date' THEN p.document_date ELSE p.create_date END) AS create_date,
      COALESCE(p.effective_date, p.payment_create_date) AS effective_date,
      COALESCE(p.payment_create_date, p.effective_date) AS payment_create_date),
    CASE anchor WHEN 'invoice_date' THEN p.invoice_date WHEN 'document_date' THEN p.document_date ELSE p.create_date END AS anchor_value
  FROM p JOIN nz USING (account_id) LEFT JOIN dc USING (account_id) LEFT JOIN pm USING (account_id)
)
SELECT {", ".join(CLEAN_COLUMNS)}
FROM f WHERE anchor_value IS NOT NULL AND {required}
"""


CLEAN_LEDGER_SQL = _clean_ledger_sql()
