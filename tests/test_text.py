"""Reading amounts, dates, references and credits from OCR text (lines made up for the test)."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from clearwell.functions import text as tx


def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "t string").select(expr(F.col("t")).alias("x")).first()["x"]


@pytest.mark.parametrize("line,want", [
    ("INV 1001 12/03/2020 $1,234.50", ["1234.50"]),
    ("123,456.78", ["23456.78"]),
    ("amount 45.50- discount -1.25", ["-45.50", "-1.25"]),
    ("12. 50 and 7.125", ["12.50", "7.13"]),
    ("no amounts here 2020", []),
])
def test_amount_tokens(spark, line, want):
    got = one(spark, tx.amount_tokens, line)
    assert [str(x) for x in got] == want


def test_net_and_credit_amounts(spark):
    df = spark.createDataFrame([([Decimal("100.00"), Decimal("2.00")],), ([Decimal("100.00"), Decimal("-5.00")],),
                                ([Decimal("50.00")],), ([],)], "t array<decimal(18,2)>")
    net = [r[0] for r in df.select(tx.net_amount(F.col("t"))).collect()]
    assert net == [Decimal("98.00"), Decimal("95.00"), Decimal("50.00"), Decimal("0.00")]
    credit = [r[0] for r in df.select(tx.credit_amount(F.col("t"))).collect()]
    assert credit == [Decimal("-100.00"), Decimal("-5.00"), Decimal("-50.00"), Decimal("0.00")]


@pytest.mark.parametrize("cell,kind", [
    ("Jan 5 2021", 1), ("July 4", 0), ("March", 1), ("12/31/2020", 1), ("123120", 1), ("12312015", 2),
    ("INV 4455667", 2), ("4455667 010221", 1), ("abc", 0), ("1234", 0),
])
def test_cell_kind(spark, cell, kind):
    assert one(spark, tx.cell_kind, cell) == kind


@pytest.mark.parametrize("line,credit", [
    ("Credit memo 4411", True), ("short paid", True), ("applied credit", True), ("a cred b", True),
    ("incredible", False), ("shortcut", True), ("the shortage", True), ("invoice 1", False),
])
def test_credit(spark, line, credit):
    assert one(spark, tx.is_credit, line) == credit


def test_clean_text(spark):
    assert one(spark, tx.clean_text, "  Inv. No:  Amount/Paid  ") == "inv no amountpaid"
