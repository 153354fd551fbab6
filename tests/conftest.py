import os

import duckdb
import pytest

from clearwell.session import local_session

TABLES = [
    "accounts", "account_months", "invoices", "payments", "remit_headers", "remit_items", "ledger_extract",
    "pred_subsets", "match_outcomes", "cheque_scans", "remit_edits", "ocr_pages", "request_log",
]


@pytest.fixture(scope="session")
def spark():
    s = local_session("clearwell-tests")
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def duck(data_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def normalise(pdf, ndigits=6):
    """Rows of a pandas frame as a sorted list of tuples, comparable across engines."""
    import datetime as dt
    import decimal

    import numpy as np

    import pandas as pd

    def cell(v):
        if v is None or v is pd.NaT or v is pd.NA:
            return None
        if isinstance(v, (bool, np.bool_)):
            return bool(v)
        if isinstance(v, float) and np.isnan(v):
            return None
        if isinstance(v, (decimal.Decimal, float, int, np.floating, np.integer)):
            return round(float(v), ndigits)
        if isinstance(v, (list, tuple, np.ndarray)):
            return tuple(cell(x) for x in v)
        if isinstance(v, dt.datetime):
            return v.date() if v.time() == dt.time(0) else v
        if hasattr(v, "to_pydatetime"):
            return cell(v.to_pydatetime())
        return v

    rows = [tuple(cell(v) for v in r) for r in pdf.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))
