"""Payment-matching jobs over a folder of source tables.

Each function takes a session and the folder holding the tables and
returns the job's DataFrame, lazily; nothing is collected.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearwell.functions.common import ts
from clearwell.operators import candidates as cand
from clearwell.operators import features as feat
from clearwell.operators import history as hist
from clearwell.operators import ledger as led
from clearwell.session import cut_lineage, work_dir
from clearwell.sources.tables import Tables, date_slices, read_sql, write_partitioned


def _sources(spark: SparkSession, base: str):
    t = Tables(spark, base)
    return t.invoices, t.remit_items, t.remit_headers, t.payments


def extract_ledger(spark: SparkSession, base: str, accounts=None, start="2019-01-01", end="2023-01-01") -> DataFrame:
    """Every invoice-to-payment link of the chosen accounts and invoice-creation period."""
    return led.extract_ledger(*_sources(spark, base), accounts=accounts, start=start, end=end)


def sliced_ledger_export(spark: SparkSession, base: str, start=dt.date(2019, 1, 1), end=dt.date(2022, 1, 1), n: int = 3,
                         query: str = led.LEDGER_QUERY, path: str | None = None) -> DataFrame:
    """Exports the ledger of a long period in ``n`` date slices and returns their control totals.

    ``query`` takes its dates as ``:from_date`` and ``:to_date``. The export has one folder for each account under ``path``,
    with the rows of all slices; the totals are counted from what was written.
    """
    path, slices = path or work_dir(spark, "ledger"), date_slices(start, end, n)
    parts = [read_sql(spark, base, query, from_date=a, to_date=b).withColumn("slice", F.lit(k)) for k, (a, b) in enumerate(slices, 1)]
    ledger = reduce(DataFrame.unionByName, parts)
    write_partitioned(ledger, path, ["account_id"])
    return led.slice_totals(spark.read.schema(ledger.schema).parquet(path), Tables(spark, base).invoices, slices)


def clean_ledger(spark: SparkSession, base: str) -> DataFrame:
    """The typed, imputed ledger from the raw text export."""
    return led.clean_ledger(Tables(spark, base).ledger_extract)


def partial_payments(spark: SparkSession, base: str) -> DataFrame:
    """Payments whose settled invoices do not add up to the remitted amount."""
    return led.partial_payments(led.links(*_sources(spark, base)))


def multi_customer_payments(spark: SparkSession, base: str) -> DataFrame:
    """Payments that settle invoices of more than one customer."""
    return led.multi_customer_payments(led.links(*_sources(spark, base)))


def build_history(spark: SparkSession, base: str) -> DataFrame:
    """Training history: each settled payment with the customer's invoices open on its date."""
    return hist.build_history(*_sources(spark, base))


def build_scoring_history(spark: SparkSession, base: str, start="2021-11-01", end="2022-01-01") -> DataFrame:
    """Prediction-mode history for recent payments, unpaid open invoices included."""
    return hist.build_scoring_history(*_sources(spark, base), start=start, end=end)


def customer_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Settled payment behaviour per customer."""
    return hist.customer_profiles(*_sources(spark, base))


def profiles_from_increments(spark: SparkSession, base: str, bounds=("2020-01-01", "2021-01-01"), path: str | None = None) -> DataFrame:
    """Customer profiles over history that was appended increment by increment.

    ``bounds`` cut the invoices by creation time. Each increment's history is
    built from its own invoices alone and appended under ``path``; the profiles
    of all stored history are written beside it as JSON.
    """
    path = path or work_dir(spark, "increments")
    invoices, *rest = _sources(spark, base)
    stored = os.path.join(path, "history")
    for start, end in zip((None, *bounds), (*bounds, None)):
        part = invoices.filter(F.col("created_at") >= ts(start)) if start else invoices
        part = part.filter(F.col("created_at") < ts(end)) if end else part
        history = hist.build_history(part, *rest)
        write_partitioned(history, stored, ["account_id"], "append")
    profiles = cut_lineage(hist.profiles_from_history(spark.read.schema(history.schema).parquet(stored)))
    hist.write_profiles(profiles, os.path.join(path, "profiles"))
    return profiles.select(*hist.PROFILE_COLUMNS)


def customer_feature_table(spark: SparkSession, base: str) -> DataFrame:
    """Per-customer profile values for a scoring service."""
    return hist.customer_feature_table(hist.customer_profiles(*_sources(spark, base)))


def generate_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Every set of a payment's open invoices summing exactly to it."""
    rows = _ledger_rows(spark, base)
    return cand.generate_candidates(cand.searchable_history(rows, hist.payment_probes(rows)))


def rejected_payments(spark: SparkSession, base: str) -> DataFrame:
    """Payments the candidate search skips, and why."""
    rows = _ledger_rows(spark, base)
    return cand.rejected_payments(rows, hist.payment_probes(rows))


def _ledger_rows(spark: SparkSession, base: str) -> DataFrame:
    return cut_lineage(hist.matching_rows(led.links(*_sources(spark, base))))


def ledger_and_members(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """The ledger rows that matching uses and the candidate members, each
    materialised once in the shared checkpoint folder."""
    rows = _ledger_rows(spark, base)
    return rows, cut_lineage(cand.generate_candidates(cand.searchable_history(rows, hist.payment_probes(rows))))


def members_and_features(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """Candidate members and feature rows, each materialised once."""
    rows, members = ledger_and_members(spark, base)
    profiles = hist.customer_profiles_from_settled(hist.settled_rows(rows))
    return members, cut_lineage(feat.candidate_features(members, profiles))


def candidate_features(spark: SparkSession, base: str) -> DataFrame:
    """One labelled feature row per candidate of each ambiguous payment."""
    return members_and_features(spark, base)[1]


def split_train_test(spark: SparkSession, base: str, ratio: float = 0.7, seed: int = 42) -> DataFrame:
    """Train/test assignment of feature rows by payment, per customer."""
    return feat.split_train_test(members_and_features(spark, base)[1], ratio, seed)


def labelled_split(spark: SparkSession, base: str, ratio: float = 0.7, seed: int = 42) -> DataFrame:
    """Feature rows with their split column."""
    f = members_and_features(spark, base)[1]
    return f.join(feat.split_train_test(f, ratio, seed), feat.CAND)


def class_weights(spark: SparkSession, base: str, spec="balanced") -> DataFrame:
    """Per-class training weights of the candidate label."""
    train = labelled_split(spark, base).filter("split = 'train'")
    return feat.class_weights(train, spec)


def run_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per account, the size of each matching stage."""
    src = _sources(spark, base)
    ledger = led.extract_ledger(*src)
    all_links = led.links(*src)
    members, features = members_and_features(spark, base)
    return feat.run_summary(ledger, led.balanced_links(all_links), members, feat.split_train_test(features))
