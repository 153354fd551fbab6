"""Capture on a made-up remittance page whose answers are worked out by hand."""

from decimal import Decimal

from pyspark.sql import functions as F

from clearwell.operators import ocr

PAGE_SCHEMA = (
    "file_path string, account_id bigint, ocr_header_id bigint, cheque struct<number:string, amount:decimal(18,2)>, "
    "page struct<number:int, type:string, n_rows:int>, sections array<struct<n_rows:int, n_chars:int>>, "
    "rows array<struct<row_number:int, n_chars:int, distance_from_top:double, distance_from_left:double, line_class:string, "
    "words:array<struct<value:string, resolved_value:string, tag:string, row_number:int, "
    "box:struct<left:int, right:int, top:int, bottom:int>>>>>"
)


def line(n, cls, *cells):
    words = [(c, None, None, n, (10 * i, 10 * i + 8, 20 * n, 20 * n + 10)) for i, c in enumerate(cells)]
    return (n, sum(len(c) for c in cells), 20.0 * n, 10.0, cls, words)


def page(spark):
    # Made-up remittance page: a heading, three items (one credit, one whose
    # amount wraps to the next line) and a total equal to the cheque amount.
    rows = [
        line(1, "other", "ACME Corp remittance"),
        line(2, "heading", "Date", "Invoice No", "Amount"),
        line(3, "item", "01/05/2021", "INV10001", "$1,200.00"),
        line(4, "item", "01/06/2021", "INV10002", "300.00", "5.00"),
        line(5, "item", "Credit memo", "CM55555", "-50.00"),
        line(6, "item", "01/07/2021", "INV10003"),
        line(7, "other", " 100.00 "),
        line(8, "total", "Total", "1,445.00"),
    ]
    rec = ("remit/7/2021/01/b1/ML/9_1.json", 7, 9, ("C-1", Decimal("1445.00")), (1, "REMITTANCE_PAGE", 8), [(8, 200)], rows)
    return spark.createDataFrame([rec], PAGE_SCHEMA)


def test_hand_worked_page(spark):
    cap = ocr.labelled_capture(page(spark)).toPandas().set_index("row_no")
    assert list(cap.loc[[2, 3, 4, 5], "invoice_number"]) == ["INV10001", "INV10002", "CM55555", "INV10003"]
    assert cap.loc[2, "item_amount"] == Decimal("1200.00")
    assert cap.loc[3, "item_amount"] == Decimal("295.00")
    assert cap.loc[4, "item_amount"] == Decimal("-50.00")
    assert cap.loc[5, "item_amount"] == Decimal("0.00")
    assert bool(cap.loc[5, "wraps_next"]) and cap.loc[5, "wrapped_next"] == Decimal("100.00")
    assert cap.loc[6, "amount"] == Decimal("0.00")
    total = sum(cap["amount"])
    assert total == Decimal("1445.00")
    summary = ocr.page_capture_summary(ocr.labelled_capture(page(spark))).first()
    assert summary["item_lines"] == 4 and summary["numbered_lines"] == 4 and summary["closed"] is True


def test_body_and_totals(spark):
    lines = ocr.page_lines(page(spark))
    body = {r["row_no"]: r["in_body"] for r in ocr.mark_body(lines).collect()}
    assert [body[i] for i in range(8)] == [0, 0, 1, 1, 1, 1, 1, 1]
    tot = {r["row_no"]: (r["predicted"], r["is_total"]) for r in ocr.override_totals(lines).collect()}
    assert tot[7] == (1, 1) and tot[6] == (0, 0)
    cols = ocr.invoice_columns(page(spark)).first()
    assert cols["heading_row_no"] == 1 and list(cols["columns"]) == [1]


def test_found_classes_mark_the_body_as_labels_do(spark):
    lines = ocr.page_lines(page(spark))
    body = lines.select("row_no", ocr.in_body(F.col("line_class") == "heading", F.col("line_class") == "total").alias("in_body"))
    assert sorted(body.collect()) == sorted(ocr.mark_body(lines).select("row_no", "in_body").collect())


def test_invoice_columns_do_not_judge_all_cells_again(spark, capsys):
    lines = spark.createDataFrame(
        [("01/02/2021 | INV-77123 | 5.00", [7, 0, 2, 1]), ("01/02/2021 | abc | 456789", [0, 1]), ("abc", None), (None, [0])], "text_pipe string, columns array<int>")
    found = lines.select(ocr.invoice_number(F.col("text_pipe"), F.col("columns")).alias("number"))
    assert [r[0] for r in found.collect()] == ["INV-77123", "456789", None, None]
    found.explain()
    assert capsys.readouterr().out.count("january|february") == 2  # once for the cells of invoice columns, once for references
