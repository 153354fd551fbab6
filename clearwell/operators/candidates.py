"""Candidate invoice sets: every set of a probe's open invoices that adds up
exactly to the payment.

The search runs as DataFrame operations over all probes at once:

1. **Baskets.** A probe keeps the history rows whose own payment amount
   covers the invoice amount. Probes with more than ``max_open`` such rows,
   or with none settled by the probe itself, are skipped; the jobs count the
   rows beforehand, so a skipped probe is never joined with its invoices. Up to
   ``max_open`` invoices are gathered per probe, indexed by
   (invoice_id, payment_hdr_id).
2. **Meet in the middle.** The invoices that fit in the payment are split into
   a low and a high half (at most 2^12 and 2^13 subsets for 25 invoices). A set
   that hits the payment is a pair of half sets: the low one adds up to what the
   high one leaves. Half sets that are too large or break the order rule are
   dropped as they arise. Both lists are arrays inside the probe's row, so nothing is
   shuffled, and pairs are *counted* first, so a probe over ``max_subsets``
   is never expanded.
3. **Order rule.** Taking members from the highest index down, each amount
   must fit in what is left of the payment, and the remainder must not
   reach zero before the last member. The high half starts from the payment
   and the low half from its own sum, so each half is checked by itself.

Everything is in cents (bigint), so sums compare exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clearwell.functions.common import cents
from clearwell.operators.history import open_invoice_history, with_open_counts
from clearwell.session import cut_lineage

PROBE = ["account_id", "customer", "payment_id"]

MAX_OPEN_INVOICES = 25
MAX_SUBSETS = 5000

CANDIDATE_COLUMNS = [
    "account_id", "customer", "payment_id", "payment_amount", "payment_date", "subset_number",
    "invoice_id", "invoice_number", "invoice_amount", "invoice_date", "due_date", "payment_hdr_id",
]


def is_eligible(keep_unpaid: bool = False) -> Column:
    """Whether a row's own payment amount is at least the invoice amount.

    With ``keep_unpaid`` (prediction mode) invoices nobody has paid yet --
    no payment amount of their own -- are kept as well.
    """
    ok = F.col("payment_amount") >= F.col("invoice_amount")
    return ok | F.col("payment_amount").isNull() if keep_unpaid else ok


def searchable_history(rows: DataFrame, probes: DataFrame, keep_unpaid: bool = False, max_open: int = MAX_OPEN_INVOICES) -> DataFrame:
    """The eligible open-invoice history of just those probes that have at most ``max_open`` such invoices."""
    counted = with_open_counts(probes, rows, is_eligible(keep_unpaid))
    return open_invoice_history(rows.filter(is_eligible(keep_unpaid)), counted.filter(F.col("open_invoices").between(1, max_open)))


def baskets(eligible: DataFrame, max_open: int = MAX_OPEN_INVOICES) -> DataFrame:
    """One row per searchable probe: its payment, and its open invoices in the order of (invoice_id, payment_hdr_id).

    Amount and date of the payment come from the first invoice that it settles itself.
    """
    invoices = F.sort_array(F.collect_list(F.struct(
        "invoice_id", "payment_hdr_id", cents("invoice_amount").alias("c"), "invoice_number", "invoice_amount",
        "invoice_date", "due_date", "payment_amount", "effective_date",
    )))
    return (
        eligible.groupBy(*PROBE).agg(invoices.alias("inv"))
        .withColumn("_own", F.get(F.filter("inv", lambda x: x["payment_hdr_id"] == F.col("payment_id")), F.lit(0)))
        .filter((F.size("inv") <= max_open) & F.col("_own").isNotNull())
        .select(*PROBE, F.col("_own.payment_amount").alias("payment_amount"), F.col("_own.effective_date").alias("payment_date"), "inv")
    )


def _with(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _sets(amounts: Column, start: Column, fits, then) -> Column:
    """The sets of ``amounts`` that can be part of a candidate, each with its ``sum`` and bitmask, ``mask``.

    The empty set has the sum ``start``. An amount joins the sets whose sum it ``fits``, which make it ``then(sum, amount)``.
    """
    def with_next(sets: Column, x: Column) -> Column:
        return F.concat(sets, F.transform(
            F.filter(sets, lambda s: fits(s["sum"], x["c"])),
            lambda s: F.struct(then(s["sum"], x["c"]).alias("sum"), (s["mask"] + x["bit"]).alias("mask"))))

    return F.aggregate(amounts, F.array(F.struct(start.alias("sum"), F.lit(0).cast("bigint").alias("mask"))), with_next)


def exact_sets(amounts: Column, target: Column, max_subsets: int = MAX_SUBSETS) -> Column:
    """The sets of ``amounts`` (cents) that add up to ``target`` under the order rule: a struct of
    their number, ``candidates``, and their ascending bitmasks, ``masks``, null for none or over ``max_subsets``."""
    zero = F.lit(0).cast("bigint")
    # What is left to settle never exceeds the target by more than the credits (negative amounts) among the invoices.
    most = target - F.aggregate(amounts, zero, lambda n, c: n + F.least(c, zero))
    numbered = F.transform(amounts, lambda c, j: F.struct(c.alias("c"), F.call_function("shiftleft", F.lit(1).cast("bigint"), j).alias("bit")))

    def halves(x: Column) -> Column:
        half = F.floor(F.size(x["usable"]) / 2).cast("int")
        low = _sets(F.slice(x["usable"], F.lit(1), half), zero, lambda s, c: (s >= 0) & (s + c != 0) & (s + c <= x["most"]), lambda s, c: s + c)
        high = _sets(F.reverse(F.slice(x["usable"], half + 1, F.size(x["usable"]) - half)), target, lambda r, c: (r != 0) & (c <= r), lambda r, c: r - c)
        return F.struct(low.alias("low"), high.alias("high"))

    def places(sums: Column, value: Column) -> Column:
        return (F.size(sums) - F.size(F.array_remove(sums, value))).cast("bigint")

    def joined(lows: Column, highs: Column) -> Column:
        pairs = F.transform(lows, lambda a: F.transform(F.filter(highs, lambda b: b["sum"] == a["sum"]), lambda b: a["mask"] + b["mask"]))
        return F.array_sort(F.flatten(pairs))

    def found(x: Column) -> Column:
        met = lambda sets: F.filter(sets, lambda s: F.array_contains(x["shared"], s["sum"]))
        count = F.aggregate(x["shared"], zero, lambda n, s: n + places(x["low"]["sum"], s) * places(x["high"]["sum"], s))
        return _with(count, lambda n: F.struct(n.alias("candidates"), F.when(n.between(1, max_subsets), _with(
            F.struct(met(x["low"]).alias("low"), met(x["high"]).alias("high")), lambda m: joined(m["low"], m["high"]))).alias("masks")))

    usable = _with(most, lambda m: F.struct(m.alias("most"), F.filter(numbered, lambda x: x["c"] <= m).alias("usable")))
    sets = _with(_with(usable, halves), lambda x: _with(
        F.struct(x["low"].alias("low"), x["high"].alias("high"), F.array_intersect(x["low"]["sum"], x["high"]["sum"]).alias("shared")), found))
    # Nothing is left to settle in a payment of zero.
    return F.when(target != 0, sets)


def search(b: DataFrame, max_subsets: int = MAX_SUBSETS) -> DataFrame:
    """Baskets with the sets that settle them, ``found`` (see ``exact_sets``; null for a payment of zero)."""
    return b.withColumn("found", exact_sets(F.transform("inv", lambda x: x["c"]), cents("payment_amount"), max_subsets))


def generate_candidates(history: DataFrame, keep_unpaid: bool = False,
                        max_open: int = MAX_OPEN_INVOICES, max_subsets: int = MAX_SUBSETS) -> DataFrame:
    """One row per (probe, candidate set, member invoice), for probes with
    1 to ``max_subsets`` candidates. ``subset_number`` counts from 0 in
    ascending order of the set's bitmask (bit j = invoice j).

    ``history`` should come from ``searchable_history``, which leaves out probes with too many invoices."""
    found = search(baskets(history.filter(is_eligible(keep_unpaid)), max_open), max_subsets)
    # An outer explode, as the optimizer would run the search once more to leave out empty results beforehand.
    sets = found.select(*PROBE, "payment_amount", "payment_date", "inv", F.posexplode_outer("found.masks").alias("subset_number", "mask"))
    return (
        sets.filter(F.col("mask").isNotNull())
        .withColumn("x", F.explode(F.filter("inv", lambda x, j: F.bit_get("mask", j) == 1)))
        .withColumns({c: F.col(f"x.{c}") for c in ("invoice_id", "invoice_number", "invoice_amount", "invoice_date", "due_date", "payment_hdr_id")})
        .select(*CANDIDATE_COLUMNS)
    )


def rejected_payments(rows: DataFrame, probes: DataFrame, max_open: int = MAX_OPEN_INVOICES, max_subsets: int = MAX_SUBSETS) -> DataFrame:
    """Probes with open invoices that the search yields nothing for, with the reason and sizes."""
    listed = cut_lineage(with_open_counts(probes, rows, is_eligible()).filter("open_rows > 0"))
    few = listed.filter(F.col("open_invoices") <= max_open)
    searched = search(baskets(open_invoice_history(rows.filter(is_eligible()), few), max_open), max_subsets=0)
    counts = searched.select(*PROBE, F.coalesce("found.candidates", F.lit(0).cast("bigint")).alias("candidates"))
    reason = (
        F.when(F.col("open_invoices") > max_open, F.lit("too_many_invoices"))
        .when(F.col("candidates").isNull(), F.lit("no_own_invoice"))
        .when(F.col("candidates") == 0, F.lit("no_candidate"))
        .when(F.col("candidates") > max_subsets, F.lit("too_many_candidates"))
    )
    return listed.join(counts, PROBE, "left").select(*PROBE, reason.alias("reason"), "open_invoices", "candidates").filter(
        F.col("reason").isNotNull())
