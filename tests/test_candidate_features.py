"""Candidate features recomputed directly in pandas from the same candidates and profiles."""

import numpy as np
import pandas as pd

from clearwell.operators import candidates as cand
from clearwell.operators import features as feat
from clearwell.operators import history as hist
from clearwell.operators import ledger as led
from clearwell.sources.tables import Tables


def bucket(a):
    return "l1" if a <= 100 else "l2" if a <= 500 else "l3" if a <= 1000 else "m" if a <= 5000 else "h"


def test_features_match_direct_computation(spark, data_dir):
    t = Tables(spark, data_dir)
    src = (t.invoices, t.remit_items, t.remit_headers, t.payments)
    rows = hist.matching_rows(led.links(*src)).cache()
    history = hist.open_invoice_history(rows, hist.payment_probes(rows))
    members = cand.generate_candidates(history).cache()
    profiles = hist.customer_profiles_from_settled(hist.settled_rows(rows)).cache()
    got = feat.candidate_features(members, profiles).toPandas()

    m = members.toPandas()
    prof = profiles.toPandas().set_index(["account_id", "customer"])
    m["d"] = (pd.to_datetime(m.payment_date) - pd.to_datetime(m.invoice_date)).dt.days
    out = []
    for (a, c, p), g in m.groupby(["account_id", "customer", "payment_id"]):
        subsets = g.groupby("subset_number")
        if subsets.ngroups < 2:
            continue
        uniq = g.invoice_id.nunique()
        for s, x in subsets:
            n = len(x)
            var = float(np.var(x.d, ddof=1)) if n > 1 else 0.0
            pr = prof.loc[(a, c)] if (a, c) in prof.index else None
            lmh = np.mean([pr[f"{bucket(float(v))}_perc"] if pr is not None else 0.0 for v in x.invoice_amount])
            out.append(dict(account_id=a, customer=c, payment_id=p, subset_number=s,
                            output=int((x.payment_hdr_id == p).all()), mean=round(x.d.mean(), 5), var=round(var, 5),
                            lmh=lmh, closed=n / uniq, uniq=uniq, count=subsets.ngroups))
    want = pd.DataFrame(out)
    want["avg_delay_categorical"] = want.groupby(["account_id", "customer", "payment_id"])["mean"].rank(method="dense", ascending=False).astype(int) - 1
    want["variance_categorical"] = want.groupby(["account_id", "customer", "payment_id"])["var"].rank(method="dense").astype(int) - 1
    key = ["account_id", "customer", "payment_id", "subset_number"]
    j = got.merge(want, on=key, how="outer", indicator=True)
    assert (j["_merge"] == "both").all()
    assert (j.output_x == j.output_y).all()
    assert (j.avg_delay_categorical_x == j.avg_delay_categorical_y).all()
    assert (j.variance_categorical_x == j.variance_categorical_y).all()
    assert np.allclose(j.lmh_cumulative, j.lmh)
    assert np.allclose(j.number_invoices_closed, j.closed)
    assert (j.unique_invoice_count == j.uniq).all() and (j.subset_count == j["count"]).all()
