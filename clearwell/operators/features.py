"""Candidate features, the train/test split by payment, and stage sizes.

One feature row per candidate set of an ambiguous payment: how its
members' delays compare with the payment's other candidates, how its
amounts fit the customer's usual amounts, the customer's profile, and
how much of the payment's open invoices it covers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clearwell.operators.history import PROFILE_BUCKETS

PAY = ["account_id", "customer", "payment_id"]
CAND = [*PAY, "subset_number"]

# The 14 model inputs, in the order the models take them.
FEATURES = [
    "avg_delay_categorical", "variance_categorical", "lmh_cumulative", "avg_of_invoices_closed",
    "avg_of_all_delays", "payment_count_quarter_q1", "payment_count_quarter_q2",
    "payment_count_quarter_q3", "payment_count_quarter_q4", "invoice_count_quarter_q1",
    "invoice_count_quarter_q2", "invoice_count_quarter_q3", "invoice_count_quarter_q4",
    "number_invoices_closed",
]

FEATURE_COLUMNS = [
    *CAND, "output", "avg_delay_categorical", "variance_categorical", "lmh_cumulative",
    "avg_of_invoices_closed", "avg_of_all_delays", "payment_count_quarter_q1", "payment_count_quarter_q2",
    "payment_count_quarter_q3", "payment_count_quarter_q4", "invoice_count_quarter_q1",
    "invoice_count_quarter_q2", "invoice_count_quarter_q3", "invoice_count_quarter_q4",
    "number_invoices_closed", "unique_invoice_count", "subset_count", "payment_amount", "payment_date",
]


def round_ratio(num: Column, den: Column, places: int = 5) -> Column:
    """``num / den`` of two integers rounded half-even to ``places``, exactly.

    Integer quotient and remainder decide the rounding, so ties agree with
    any engine that rounds the exact ratio.
    """
    scale = 10 ** places
    n = num.cast("bigint") * F.lit(scale)
    q = F.floor(n / den).cast("bigint")
    r = n - q * den
    up = (F.lit(2) * r > den) | ((F.lit(2) * r == den) & (q % 2 != 0))
    return ((q + F.when(up, 1).otherwise(0)) / F.lit(float(scale))).cast("double")


def amount_bucket(amount: Column) -> Column:
    """The member's amount bucket: <=100 l1, <=500 l2, <=1000 l3, <=5000 m, else h."""
    return (
        F.when(amount <= 100, "l1").when(amount <= 500, "l2").when(amount <= 1000, "l3")
        .when(amount <= 5000, "m").otherwise("h")
    )


def candidate_features(members: DataFrame, profiles: DataFrame, min_candidates: int = 2,
                       labelled: bool = True) -> DataFrame:
    """One labelled feature row per candidate of payments with at least
    ``min_candidates`` candidates.

    ``output`` is 1 when every member was settled by the payment itself;
    with ``labelled=False`` (new payments) it is null.
    """
    prof = profiles.select(
        "account_id", "customer", "avg_of_invoices_closed", "avg_of_all_delays",
        *[f"payment_count_quarter_q{q}" for q in range(1, 5)],
        *[f"invoice_count_quarter_q{q}" for q in range(1, 5)],
        F.create_map(*[x for n, _, _ in PROFILE_BUCKETS for x in (F.lit(n), F.col(f"{n}_perc"))]).alias("_perc"),
    )
    m = members.join(prof, ["account_id", "customer"], "left").withColumn(
        "_d", F.datediff("payment_date", "invoice_date").cast("bigint")
    )
    per_cand = m.groupBy(*CAND).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("_d").alias("_s1"),
        F.sum(F.col("_d") * F.col("_d")).alias("_s2"),
        F.bool_and(F.col("payment_hdr_id").eqNullSafe(F.col("payment_id"))).alias("_own"),
        F.avg(F.coalesce(F.col("_perc")[amount_bucket(F.col("invoice_amount"))], F.lit(0.0))).alias("lmh_cumulative"),
        F.first("payment_amount").alias("payment_amount"),
        F.first("payment_date").alias("payment_date"),
        *[F.first(c).alias(c) for c in prof.columns if c not in ("account_id", "customer", "_perc")],
    )
    per_pay = members.groupBy(*PAY).agg(
        F.countDistinct("invoice_id").cast("int").alias("unique_invoice_count"),
        F.countDistinct("subset_number").cast("int").alias("subset_count"),
    ).filter(F.col("subset_count") >= min_candidates)
    n = F.col("_n")
    f = per_cand.join(per_pay, PAY).select(
        "*",
        round_ratio(F.col("_s1"), n).alias("_mean"),
        F.when(n > 1, round_ratio(n * F.col("_s2") - F.col("_s1") * F.col("_s1"), n * (n - 1))).otherwise(F.lit(0.0)).alias("_var"),
    )
    w = Window.partitionBy(*PAY)
    return f.select(
        *CAND,
        (F.col("_own").cast("int") if labelled else F.lit(None).cast("int")).alias("output"),
        (F.dense_rank().over(w.orderBy(F.desc("_mean"))) - 1).cast("int").alias("avg_delay_categorical"),
        (F.dense_rank().over(w.orderBy("_var")) - 1).cast("int").alias("variance_categorical"),
        "lmh_cumulative", "avg_of_invoices_closed", "avg_of_all_delays",
        *[f"payment_count_quarter_q{q}" for q in range(1, 5)],
        *[f"invoice_count_quarter_q{q}" for q in range(1, 5)],
        (n / F.col("unique_invoice_count")).cast("double").alias("number_invoices_closed"),
        "unique_invoice_count", "subset_count", "payment_amount", "payment_date",
    )


def split_train_test(features: DataFrame, ratio: float = 0.7, seed: int = 42, bucket_bits: int = 10) -> DataFrame:
    """Train or test per payment, per customer, so a payment's candidates stay together.

    A customer's n payments are ordered by a seeded hash of the payment id;
    the k-th goes to train when k = 1 or k / n <= ratio.

    The rank k is computed without sorting a customer in one task: the top
    ``bucket_bits`` bits of the hash cut the hash order into contiguous
    ranges; payments are ranked within (customer, range), and each range's
    offset is the count of the customer's payments in lower ranges, from a
    small (customer, range) count table. A customer holding a large share of
    all payments is therefore ranked across up to 2^bucket_bits tasks.
    """
    h = F.xxhash64(F.lit(seed), "payment_id")
    pays = features.select(*PAY).distinct().withColumns({"_h": h, "_b": F.shiftright(h, 64 - bucket_bits)})
    cust = ["account_id", "customer"]
    counts = pays.groupBy(*cust, "_b").agg(F.count(F.lit(1)).alias("_c"))
    counts = counts.select(
        *cust, "_b",
        (F.sum("_c").over(Window.partitionBy(*cust).orderBy("_b")) - F.col("_c")).alias("_offset"),
        F.sum("_c").over(Window.partitionBy(*cust)).alias("_n"),
    )
    local = F.row_number().over(Window.partitionBy(*cust, "_b").orderBy("_h", "payment_id"))
    ranked = pays.select(*PAY, *["_b", "_h"], local.alias("_local")).join(counts, [*cust, "_b"])
    k = F.col("_offset") + F.col("_local")
    split = ranked.select(*PAY, F.when((k == 1) | (k / F.col("_n") <= F.lit(ratio)), "train").otherwise("test").alias("split"))
    return features.select(*CAND).join(split, PAY).select(*CAND, "split")


def nested_requests(rows: DataFrame) -> DataFrame:
    """One nested scoring request per payment from its candidates' invoice rows."""
    invoice = F.struct("invoice_id", "invoice_number", "invoice_amount", "invoice_date")
    subsets = rows.groupBy(*CAND).agg(
        F.array_sort(F.collect_list(invoice)).alias("subset"),
        *(F.first(c).alias(c) for c in ("payment_amount", "payment_date", "unique_invoice_count")))
    return subsets.groupBy(*PAY, "payment_amount", "payment_date", "unique_invoice_count").agg(
        F.array_sort(F.collect_list(F.struct(F.col("subset_number").alias("subset_id"), "subset"))).alias("items")
    ).withColumnsRenamed({"customer": "customer_number", "payment_id": "primary_key"})


def class_weights(train: DataFrame, spec="balanced") -> DataFrame:
    """Per account and class of ``output``: training rows and weight.

    ``balanced``: n / (2 x rows of the class); a number w: 1 for class 0
    and w for class 1.
    """
    counts = train.groupBy("account_id", "output").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("account_id"))
    if spec == "balanced":
        weight = total / (F.lit(2.0) * F.col("rows"))
    else:
        weight = F.when(F.col("output") == 1, F.lit(float(spec))).otherwise(F.lit(1.0))
    return counts.select("account_id", "output", "rows", weight.cast("double").alias("weight"))


def run_summary(ledger: DataFrame, balanced: DataFrame, members: DataFrame, split: DataFrame) -> DataFrame:
    """Per account: sizes of each matching stage (0 where a stage has nothing)."""
    acc = ledger.groupBy("account_id").agg(F.countDistinct("payment_hdr_id").alias("payments_before"))
    bal = balanced.groupBy("account_id").agg(
        F.countDistinct("payment_hdr_id").alias("payments_after"),
        F.countDistinct(F.trim("customer")).alias("customers"),
    )
    cand = members.groupBy("account_id").agg(
        F.countDistinct("customer").alias("customers_with_candidates"),
        F.count(F.lit(1)).alias("candidate_rows"),
    )
    pay_key = F.struct("customer", "payment_id")
    spl = split.groupBy("account_id").agg(
        F.count_if(F.col("split") == "train").alias("train_rows"),
        F.count_if(F.col("split") == "test").alias("test_rows"),
        F.countDistinct(F.when(F.col("split") == "train", pay_key)).alias("train_payments"),
        F.countDistinct(F.when(F.col("split") == "test", pay_key)).alias("test_payments"),
    )
    out = acc.join(bal, "account_id", "left").join(cand, "account_id", "left").join(spl, "account_id", "left")
    counts = ["payments_before", "payments_after", "customers", "customers_with_candidates", "candidate_rows",
              "train_rows", "test_rows", "train_payments", "test_payments"]
    return out.select("account_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])
