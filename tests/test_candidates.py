"""The candidate search against a direct recursive search, on small baskets
built here, including zero, negative and repeated amounts."""

import datetime as dt
import random
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clearwell.operators import candidates as cand
from clearwell.operators import history as hist

HISTORY_SCHEMA = (
    "account_id bigint, customer string, payment_id bigint, probe_date date, invoice_id bigint, "
    "invoice_number string, invoice_amount decimal(18,2), invoice_date date, due_date date, is_open int, "
    "payment_hdr_id bigint, payment_amount decimal(18,2), effective_date date"
)


def history_rows(baskets):
    """One probe per basket: (payment cents, [(invoice cents, own?), ...])."""
    rows = []
    d = dt.date(2021, 3, 1)
    for p, (target, invs) in enumerate(baskets):
        pid = 1000 + p
        for j, (amt, own) in enumerate(invs):
            hdr = pid if own else 5000 + j
            pay = Decimal(target) / 100 if own else Decimal(10 ** 7)
            rows.append((1, "c1", pid, d, 10 * p + j, f"N{j}", Decimal(amt) / 100, d - dt.timedelta(days=j), d,
                         0, hdr, pay, d))
    return rows


def brute(target, amounts):
    """Every set the ordered rule accepts, walking from the last invoice down."""
    out = []

    def walk(i, rem, chosen):
        if rem == 0:
            if chosen:
                out.append(sum(1 << j for j in chosen))
            return
        if i < 0:
            return
        walk(i - 1, rem, chosen)
        if amounts[i] <= rem:
            walk(i - 1, rem - amounts[i], chosen + [i])

    walk(len(amounts) - 1, target, [])
    return sorted(out)


def run(spark, baskets, max_subsets=cand.MAX_SUBSETS):
    h = spark.createDataFrame(history_rows(baskets), HISTORY_SCHEMA)
    got = cand.generate_candidates(h, max_subsets=max_subsets).toPandas()
    res = {}
    for (pid, sn), g in got.groupby(["payment_id", "subset_number"]):
        res.setdefault(pid, []).append((sn, sum(1 << (int(i) % 10) for i in g.invoice_id)))
    return {pid: [m for _, m in sorted(v)] for pid, v in res.items()}


def expected(baskets, max_subsets=cand.MAX_SUBSETS):
    out = {}
    for p, (target, invs) in enumerate(baskets):
        # an invoice is eligible when its own payment covers it
        keep = [(j, a, o) for j, (a, o) in enumerate(invs) if (target if o else 10 ** 9) >= a]
        if len(keep) > cand.MAX_OPEN_INVOICES or not any(o for _, _, o in keep):
            continue
        local = brute(target, [a for _, a, _ in keep])
        masks = sorted(sum(1 << keep[i][0] for i in range(len(keep)) if m >> i & 1) for m in local)
        if 1 <= len(masks) <= max_subsets:
            out[1000 + p] = masks
    return out


def test_hand_worked_baskets(spark):
    baskets = [
        (300, [(100, True), (200, True), (300, False)]),          # {0,1} and {2}
        (500, [(0, True), (500, True), (200, False)]),            # zero amount: {1} and {0,1}
        (100, [(150, True), (-50, True), (100, False)]),          # negative: only orders that fit
        (0, [(0, True), (10, True)]),                              # zero payment: no set
        (700, [(100, True), (200, True)]),                         # nothing adds up
        (200, [(100, True), (100, True), (100, False)]),          # repeated amounts
    ]
    assert run(spark, baskets) == expected(baskets)


def test_limit_drops_whole_payment(spark):
    baskets = [(200, [(100, True)] * 6)]  # C(6,2) = 15 sets
    assert run(spark, baskets, max_subsets=10) == {}
    assert len(run(spark, baskets, max_subsets=15)[1000]) == 15


def test_wide_basket(spark):
    rng = random.Random(7)
    invs = [(rng.choice([100, 200, 300, 500]), True) for _ in range(22)]
    baskets = [(1000, invs)]
    assert run(spark, baskets) == expected(baskets)


def test_only_sets_that_fit_in_the_payment_are_built(spark):
    # All sets of 60 amounts would not fit in memory; a credit of 50 makes room for the 340.
    amounts = [100, 200, 340, -50, 90] + [400] * 55
    df = spark.createDataFrame([(amounts, 300)], "amounts array<bigint>, target bigint")
    found = df.select(cand.exact_sets(F.col("amounts"), F.col("target")).alias("f")).first()["f"]
    assert (found["candidates"], found["masks"]) == (len(brute(300, amounts[:5])), brute(300, amounts[:5]))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 600), st.lists(st.tuples(st.integers(-100, 400), st.booleans()), min_size=1, max_size=9)),
                min_size=1, max_size=6))
def test_matches_direct_search(spark, baskets):
    assert run(spark, baskets) == expected(baskets)


def test_payments_over_the_limit_are_counted_but_not_joined(spark):
    day = dt.date(2021, 3, 1)

    def row(customer, i, header, opened, paid, is_open=0):
        return (1, customer, i, header, f"N{i}", Decimal(1), opened, day, is_open, Decimal(5), paid)

    rows = spark.createDataFrame(
        [row("wide", i, 7, day, day) for i in range(4)]
        + [row("small", 10, 8, day, day), row("small", 11, 9, day, dt.date(9999, 1, 1)), row("small", 12, None, day, None, 1),
           row("small", 13, 6, day, day - dt.timedelta(days=1))],
        "account_id long, customer string, invoice_id long, payment_hdr_id long, invoice_number string, invoice_amount decimal(18,2), "
        "invoice_date date, due_date date, is_open int, payment_amount decimal(18,2), effective_date date")
    probes = hist.payment_probes(rows)
    found = cand.searchable_history(rows, probes, max_open=3).select("payment_id", "invoice_id").collect()
    # The mistyped payment date of invoice 11 is a probe like any other.
    assert sorted(map(tuple, found)) == [(8, 10), (8, 11), (8, 12), (9, 11), (9, 12)]
    rejected = {r["payment_id"]: tuple(r)[3:] for r in cand.rejected_payments(rows, probes, max_open=3).collect()}
    assert rejected[7] == ("too_many_invoices", 4, None) and rejected[8] == ("no_candidate", 3, 0)
