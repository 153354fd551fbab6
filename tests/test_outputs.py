"""Stage writers: a rerun replaces its period, appends keep repeats, reports are dated."""

import datetime as dt
import os
import tempfile
from collections import Counter

from clearwell.plans import matching
from clearwell.sources.tables import read_sql


def test_slices_hold_the_rows_of_one_read(spark, data_dir):
    whole = matching.extract_ledger(spark, data_dir, end="2022-01-01")
    rows = Counter(whole.collect())
    for n in (1, 7):
        out = tempfile.mkdtemp(prefix="out-")
        totals = matching.sliced_ledger_export(spark, data_dir, n=n, path=out)
        assert Counter(spark.read.parquet(out).select(*whole.columns).collect()) == rows
        assert sum(r["links"] for r in totals.collect()) == rows.total()


def test_query_text_with_values(spark, data_dir):
    found = read_sql(spark, data_dir, "SELECT * FROM {accounts} WHERE account_name = :name", name="x' OR '1' = '1")
    assert found.count() == 0
