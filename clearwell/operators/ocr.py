"""OCR remittance pages: flattening to lines and words, line features for the
heading, total and line-item classifiers, and the capture of invoice
numbers and amounts that are reconciled against the cheque.

Flattening is a narrow ``explode`` of each page document. Where labelled headings
and totals lie is read from the document before that, so marking the body and
finding the invoice columns shuffle nothing. Capture, and lines that a model has
classified, take windows partitioned by ``file_path``: the line table is shuffled
once by page, and pages are small, so no window partition is large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clearwell.functions import text as tx

PAGE = ["file_path"]
LINE = ["file_path", "row_no"]
REMITTANCE_PAGE = "REMITTANCE_PAGE"


def valid_pages(pages: DataFrame, remittance_only: bool = False) -> DataFrame:
    """Pages with a cheque number that is non-empty after trimming
    (and of type REMITTANCE_PAGE when ``remittance_only``)."""
    p = pages.filter(F.length(F.trim(F.col("cheque.number"))) > 0)
    if remittance_only:
        p = p.filter(F.col("page.type") == REMITTANCE_PAGE)
    return p


def _joined(words: Column, sep: str) -> Column:
    return F.array_join(F.transform(words, lambda w: F.regexp_replace(w["value"], "\r", "")), sep)


def _rows_labelled(label: str) -> Column:
    return F.filter("rows", lambda r: r["line_class"] == label)


def page_lines(pages: DataFrame, remittance_only: bool = False) -> DataFrame:
    """One row per OCR line with its page, cheque and section fields and ids.

    ``first_heading`` (row_no, text_pipe), ``last_total`` and ``last_row`` tell where the page's labelled
    lines are.
    """
    p = valid_pages(pages, remittance_only).withColumns({
        "first_heading": F.array_min(F.transform(_rows_labelled("heading"), lambda r: F.struct(
            (r["row_number"] - 1).alias("row_no"), _joined(r["words"], " | ").alias("text_pipe")))),
        "last_total": F.array_max(F.transform(_rows_labelled("total"), lambda r: r["row_number"] - 1)),
        "last_row": F.array_max(F.transform("rows", lambda r: r["row_number"] - 1)),
    })
    lines = p.select(
        "file_path", "account_id", "ocr_header_id", F.trim(F.col("cheque.number")).alias("cheque_number"),
        F.col("cheque.amount").alias("cheque_amount"), F.col("page.number").alias("page_number"),
        F.col("page.type").alias("page_type"), F.col("page.n_rows").alias("page_rows"), "sections",
        "first_heading", "last_total", "last_row",
        F.regexp_extract("file_path", r"([^/]+)/ML/", 1).alias("batch"),
        F.explode("rows").alias("r"),
    )
    page_id = F.concat_ws("-", F.col("cheque_number"), F.col("page_number").cast("string"))
    return lines.select(
        "file_path", "account_id", "ocr_header_id", (F.col("r.row_number") - 1).alias("row_no"),
        page_id.alias("page_id"), "batch", "cheque_number", "cheque_amount", "page_number", "page_type", "page_rows",
        "sections", _joined(F.col("r.words"), " ").alias("text"), _joined(F.col("r.words"), " | ").alias("text_pipe"),
        F.col("r.n_chars").alias("n_chars"), F.coalesce(F.size("r.words"), F.lit(0)).alias("n_words"),
        F.col("r.distance_from_top").alias("distance_from_top"), F.col("r.distance_from_left").alias("distance_from_left"),
        F.col("r.line_class").alias("line_class"), F.col("r.words").alias("words"),
        "first_heading", "last_total", "last_row",
    ).withColumn(
        "line_id", F.concat_ws("-", F.col("page_id"), F.col("row_no").cast("string"), F.col("batch"))
    )


FLAT_COLUMNS = [
    "file_path", "account_id", "row_no", "line_id", "page_id", "batch", "cheque_number", "cheque_amount",
    "page_number", "page_type", "page_rows", "text", "text_pipe", "n_chars", "n_words", "distance_from_top",
    "distance_from_left", "line_class",
]


def flatten_ocr_pages(pages: DataFrame) -> DataFrame:
    """The line table of pages with a cheque number."""
    return page_lines(pages).select(*FLAT_COLUMNS)


def page_words(pages: DataFrame) -> DataFrame:
    """One row per recognised word with its line, position, tag and box."""
    p = valid_pages(pages).select(
        "file_path", F.concat_ws("-", F.trim(F.col("cheque.number")), F.col("page.number").cast("string")).alias("page_id"),
        F.explode("rows").alias("r"),
    )
    return p.select(
        "file_path", (F.col("r.row_number") - 1).alias("row_no"), "page_id", F.posexplode("r.words").alias("word_no", "w")
    ).select(
        "file_path", "row_no", F.col("word_no").cast("int").alias("word_no"), "page_id",
        F.col("w.value").alias("value"), F.col("w.resolved_value").alias("resolved_value"), F.col("w.tag").alias("tag"),
        F.col("w.box.left").alias("left"), F.col("w.box.right").alias("right"),
        F.col("w.box.top").alias("top"), F.col("w.box.bottom").alias("bottom"),
    )


def section_of(sections: Column, row_number: Column) -> Column:
    """Zero-based index of the first section whose running row count reaches ``row_number``."""
    cum = F.transform(sections, lambda s, i: F.aggregate(F.slice(sections, 1, i + 1), F.lit(0), lambda acc, x: acc + x["n_rows"]))
    return F.array_min(F.transform(cum, lambda c, i: F.when(c >= row_number, i)))


def line_layout(lines: DataFrame) -> DataFrame:
    """Word edges, mean top and bottom, section and words per tag of each line."""
    w = F.col("words")
    n = F.size(w)
    sec = section_of(F.col("sections"), F.col("row_no") + 1)
    tags = F.array_distinct(F.filter(F.transform(w, lambda x: x["tag"]), lambda t: t.isNotNull()))
    return lines.select(
        *LINE,
        F.transform(w, lambda x: x["box"]["left"]).alias("lefts"),
        F.transform(w, lambda x: x["box"]["right"]).alias("rights"),
        F.when(n > 0, F.floor(F.aggregate(w, F.lit(0).cast("bigint"), lambda a, x: a + x["box"]["top"]) / n)).cast("int").alias("top_mean"),
        F.when(n > 0, F.floor(F.aggregate(w, F.lit(0).cast("bigint"), lambda a, x: a + x["box"]["bottom"]) / n)).cast("int").alias("bottom_mean"),
        sec.cast("int").alias("section_no"),
        F.get(F.col("sections"), sec)["n_chars"].alias("section_chars"),
        F.map_from_arrays(tags, F.transform(tags, lambda t: F.size(F.filter(w, lambda x: x["tag"] == t)))).alias("tag_counts"),
    )


def heading_flags() -> dict[str, Column]:
    """The cleaned line text, and the ten flags of a heading-line classifier from it."""
    t = F.col("text")
    letters = F.regexp_count(t, F.lit(r"\p{L}"))
    digits = F.regexp_count(t, F.lit(r"\p{Nd}"))
    ratio = F.when((letters > 0) & (digits / letters < 0.05), 0).otherwise(1)
    clean = tx.clean_text(t)
    return {
        "clean": clean,
        "number_alpha_ratio": ratio.cast("int"),
        "binned_distance_top": F.when(F.col("distance_from_top") <= 30, 0).otherwise(1).cast("int"),
        **{name: tx.contains_any(clean, words).cast("int") for name, words in tx.HEADING_KEYWORDS.items()},
    }


def heading_features(lines: DataFrame) -> DataFrame:
    """The ten flags of a heading-line classifier, from the cleaned line text."""
    return lines.select(*LINE, *(c.alias(name) for name, c in heading_flags().items()))


HEADING_INPUTS = ["number_alpha_ratio", "binned_distance_top", *tx.HEADING_KEYWORDS.keys()]


def total_flags() -> dict[str, Column]:
    """Mentions of total and amount, and rows from the page end."""
    return {
        "contains_total": F.lower("text").contains("total").cast("int"),
        "contains_amount": F.lower("text").contains("amount").cast("int"),
        "rows_from_end": F.col("page_rows") - F.col("row_no"),
    }


def total_features(lines: DataFrame) -> DataFrame:
    """Mentions of total and amount, and rows from the page end."""
    return lines.select(*LINE, *(c.alias(name) for name, c in total_flags().items()))


TOTAL_INPUTS = ["contains_total", "contains_amount", "rows_from_end"]


def carries_cheque_amount(text: Column, cheque_amount: Column) -> Column:
    """After '$' becomes a blank, some STRICT amount equals the cheque amount."""
    vals = tx.strict_amount_values(F.replace(text, F.lit("$"), F.lit(" ")))
    return F.exists(vals, lambda v: v == cheque_amount)


def override_total(predicted: Column, text: Column, cheque_amount: Column) -> Column:
    """Promotes a line predicted 0, without the word total, that carries the cheque amount."""
    promote = (predicted == 0) & ~F.lower(text).contains("total") & carries_cheque_amount(text, cheque_amount)
    return F.when(promote, 1).otherwise(predicted).cast("int")


def override_totals(lines: DataFrame) -> DataFrame:
    """Labelled totals, plus lines that carry the cheque amount."""
    pred = (F.col("line_class") == "total").cast("int")
    return lines.select(*LINE, pred.alias("predicted"), override_total(pred, F.col("text"), F.col("cheque_amount")).alias("is_total"))


def _between(first_heading: Column, last_total: Column, last_row: Column) -> Column:
    """1 for lines after the page's first heading through its last total.

    A page with a total but no heading starts at its first line; one with a
    heading but no total ends at its last line; with neither, no line is in
    the body.
    """
    h = F.coalesce(first_heading, F.when(last_total.isNotNull(), F.lit(0)))
    t = F.coalesce(last_total, F.when(first_heading.isNotNull(), last_row))
    return F.when((F.col("row_no") > h) & (F.col("row_no") <= t), 1).otherwise(0).cast("int")


def in_body(is_heading: Column, is_total: Column) -> Column:
    """Body flag of lines whose headings and totals a model has found."""
    w = Window.partitionBy(*PAGE)
    return _between(F.min(F.when(is_heading, F.col("row_no"))).over(w), F.max(F.when(is_total, F.col("row_no"))).over(w), F.max("row_no").over(w))


def labelled_body() -> Column:
    """Body flag of each line from labelled headings and totals."""
    return _between(F.col("first_heading.row_no"), F.col("last_total"), F.col("last_row"))


def mark_body(lines: DataFrame) -> DataFrame:
    """Body flag of each line from labelled headings and totals."""
    return lines.select(*LINE, labelled_body().alias("in_body"))


def line_item_inputs(lines: DataFrame, body: Column, as_of_year: int = 2021) -> DataFrame:
    """Line-item classifier inputs: body flag, size ratios, amount, date and reference flags."""
    t = F.col("text")
    sec_chars = F.get(F.col("sections"), section_of(F.col("sections"), F.col("row_no") + 1))["n_chars"]
    digits = F.regexp_count(t, F.lit(r"\p{Nd}"))
    non_blank = F.regexp_count(t, F.lit(r"\S"))
    strict = tx.strict_amount_values(F.replace(t, F.lit(", "), F.lit(",")))
    amount = F.contains(t, F.lit("$")) | F.exists(strict, lambda v: (v > 0) & (v <= F.col("cheque_amount")))
    out = lines.select(
        "*", body.alias("in_body"),
        F.when(sec_chars > 0, F.col("n_chars") / sec_chars).otherwise(F.lit(0.0)).cast("double").alias("char_ratio"),
        F.when(non_blank > 0, F.lit(100.0) * digits / non_blank).otherwise(F.lit(0.0)).cast("double").alias("digit_pct"),
        amount.cast("int").alias("amount_flag"),
        tx.has_date(t, as_of_year).cast("int").alias("date_flag"),
        tx.has_reference(t, as_of_year).cast("int").alias("reference_flag"),
    )
    return out.withColumn(
        "count_of_features", F.col("date_flag") + F.col("amount_flag") + F.col("in_body") + F.col("reference_flag")
    )


ITEM_FEATURES = ["in_body", "char_ratio", "digit_pct", "amount_flag", "date_flag", "reference_flag", "count_of_features"]
ITEM_INPUTS = [*ITEM_FEATURES, "n_chars", "distance_from_left", "distance_from_top"]


def line_item_features(lines: DataFrame) -> DataFrame:
    """Line-item classifier inputs, with the body marked from labelled lines."""
    return line_item_inputs(lines, labelled_body()).select(*LINE, *ITEM_FEATURES)


# ---------------------------------------------------------------------------
# Capture of invoice numbers and amounts
# ---------------------------------------------------------------------------

def cells(text_pipe: Column) -> Column:
    """The line's cells: ``text_pipe`` split at '|', each trimmed."""
    return F.transform(F.split(text_pipe, r"\|"), lambda c: F.trim(c))


def cell_flags(cell: Column, as_of_year: int = 2021) -> Column:
    loose = F.size(F.regexp_extract_all(F.replace(cell, F.lit(", "), F.lit(",")), F.lit(tx.LOOSE_AMOUNT), 0)) > 0
    return F.struct(
        cell.alias("cell"),
        (cell.rlike(tx.DATE_PATTERN) | F.exists(tx.digit_runs(cell), lambda r: tx.compact_date(r, as_of_year))).cast("int").alias("is_date"),
        (F.contains(cell, F.lit("$")) | loose).cast("int").alias("is_amount"),
        (~cell.rlike(r"\d")).cast("int").alias("no_digit"),
        tx.cell_kind(cell, as_of_year).alias("kind"),
    )


def cell_kinds(lines: DataFrame, as_of_year: int = 2021) -> DataFrame:
    """Every cell of every line, classified as date, amount, digit-free and by kind."""
    return lines.select(*LINE, F.posexplode(cells(F.col("text_pipe"))).alias("cell_no", "c")).select(
        *LINE, F.col("cell_no").cast("int").alias("cell_no"), cell_flags(F.col("c"), as_of_year).alias("f")
    ).select(*LINE, "cell_no", "f.*")


def _invoice_positions(text_pipe: Column) -> Column:
    cs = cells(text_pipe)
    marked = F.transform(cs, lambda c, i: F.when(F.lower(c).contains("inv") | F.lower(c).contains("ref"), i))
    return F.filter(marked, lambda i: i.isNotNull())


def with_invoice_columns(lines: DataFrame, is_heading: Column) -> DataFrame:
    """Adds the page's first heading row and its invoice/reference column positions."""
    w = Window.partitionBy(*PAGE)
    first = F.min(F.when(is_heading, F.struct(F.col("row_no"), F.col("text_pipe")))).over(w)
    return lines.withColumn("_h", first).withColumns({
        "heading_row_no": F.col("_h.row_no"),
        "invoice_columns": F.when(F.col("_h").isNotNull(), _invoice_positions(F.col("_h.text_pipe"))),
    }).drop("_h")


def invoice_columns(pages: DataFrame) -> DataFrame:
    """Per remittance page with a heading: the heading row and its invoice/reference cell positions."""
    lines = page_lines(pages, remittance_only=True).filter(F.col("row_no") == F.col("first_heading.row_no"))
    return lines.select(*PAGE, F.col("row_no").alias("heading_row_no"), _invoice_positions(F.col("first_heading.text_pipe")).alias("columns"))


def invoice_number(text_pipe: Column, columns: Column, as_of_year: int = 2021) -> Column:
    """From the heading's invoice columns, the first cell that exists and is
    neither date nor amount and has a digit; else the first reference-kind cell."""
    cs = cells(text_pipe)
    named = F.filter(F.transform(F.coalesce(columns, F.array().cast("array<int>")), lambda i: F.get(cs, i)), lambda c: c.isNotNull())

    def is_number(cell: Column) -> Column:
        f = cell_flags(cell, as_of_year)
        return (f["is_date"] == 0) & (f["is_amount"] == 0) & (f["no_digit"] == 0)

    return F.coalesce(F.get(F.filter(named, is_number), 0), F.get(F.filter(cs, lambda c: tx.cell_kind(c, as_of_year) == 2), 0))


def capture_amount(text: Column, tokens: Column, credit: Column) -> Column:
    """A line item's paid amount: 0 on a 'total' line, credit rule for
    credit lines, else the net of its tokens."""
    return (
        F.when(F.contains(text, F.lit("total")), F.lit(0).cast("decimal(18,2)"))
        .when(credit, tx.credit_amount(tokens))
        .otherwise(tx.net_amount(tokens))
    ).cast("decimal(18,2)")


def capture(lines: DataFrame, is_heading: Column, is_item: Column, as_of_year: int = 2021, carry: bool = False) -> DataFrame:
    """All capture columns of remittance lines given heading and item classes.

    Adds ``is_item``, ``tokens``, ``credit``, ``invoice_number`` (items
    only), ``item_amount`` (the line's own capture), ``wrapped`` (an amount
    read for the previous item when it had none) and ``amount`` (what the
    line contributes, zero without an invoice number).
    """
    df = with_invoice_columns(lines, is_heading).withColumns({
        "is_item": is_item,
        "tokens": tx.amount_tokens(F.col("text")),
        "credit": tx.is_credit(F.col("text")),
    })
    df = df.withColumns({
        "invoice_number": F.when(F.col("is_item"), invoice_number(F.col("text_pipe"), F.col("invoice_columns"), as_of_year)),
        "item_amount": F.when(F.col("is_item"), capture_amount(F.col("text"), F.col("tokens"), F.col("credit"))),
    })
    w = Window.partitionBy(*PAGE).orderBy("row_no")
    nxt = F.lead(F.struct("row_no", "is_item", "tokens"), 1).over(w)
    prv = F.lag(F.struct("row_no", "is_item", "credit", "tokens"), 1).over(w)
    wraps_here = (  # this line is the wrapped continuation of the previous item
        prv.isNotNull() & (prv["row_no"] == F.col("row_no") - 1) & prv["is_item"] & ~prv["credit"]
        & (F.size(prv["tokens"]) == 0) & ~F.col("is_item") & (F.size("tokens") > 0)
    )
    wraps_next = (  # this item's amount wrapped onto the next line
        F.col("is_item") & ~F.col("credit") & (F.size("tokens") == 0) & nxt.isNotNull()
        & (nxt["row_no"] == F.col("row_no") + 1) & ~nxt["is_item"] & (F.size(nxt["tokens"]) > 0)
    )
    df = df.withColumns({
        "wraps_here": wraps_here,
        "wraps_next": wraps_next,
        "wrapped": F.when(wraps_here, tx.net_amount(F.col("tokens"))),
        "wrapped_next": F.when(wraps_next, tx.net_amount(nxt["tokens"])),
    })
    stored = F.col("wrapped_next") if carry else F.col("wrapped")
    total = F.coalesce(F.col("item_amount"), F.lit(0).cast("decimal(18,2)")) + F.coalesce(stored, F.lit(0).cast("decimal(18,2)"))
    return df.withColumn("amount", F.when(F.col("invoice_number").isNull(), F.lit(0).cast("decimal(18,2)")).otherwise(total).cast("decimal(18,2)"))


def labelled_capture(pages: DataFrame, carry: bool = False) -> DataFrame:
    """Capture on remittance pages with labelled headings and items standing in for classifiers."""
    lines = page_lines(pages, remittance_only=True)
    heading = F.coalesce(F.col("line_class") == "heading", F.lit(False))
    item = F.coalesce(F.col("line_class") == "item", F.lit(False))
    return capture(lines, heading, item, carry=carry)


def capture_invoice_numbers(cap: DataFrame) -> DataFrame:
    return cap.filter("is_item").select(*LINE, "invoice_number")


def credit_lines(lines: DataFrame) -> DataFrame:
    return lines.select(*LINE, tx.is_credit(F.col("text")).cast("int").alias("credit"))


def amount_tokens(lines: DataFrame) -> DataFrame:
    return lines.select(*LINE, tx.amount_tokens(F.col("text")).alias("tokens"))


def capture_amounts(cap: DataFrame) -> DataFrame:
    return cap.filter("is_item").select(*LINE, F.col("item_amount").alias("amount"))


def wrapped_amounts(cap: DataFrame, carry: bool = False) -> DataFrame:
    """Items whose amount wrapped onto the next line, with the amount read there."""
    return cap.filter("wraps_next").select(
        "file_path", F.col("row_no").alias("item_row_no"),
        (F.col("row_no") if carry else F.col("row_no") + 1).alias("stored_on_row"),
        F.col("wrapped_next").alias("amount"),
    )


def captured_lines(cap: DataFrame) -> DataFrame:
    return cap.select(*LINE, "line_class", "invoice_number", "amount")


def closed_lines(cap: DataFrame, grain: str = "page") -> DataFrame:
    """All columns of the lines of pages (or whole cheques) whose captured amounts add up to the cheque amount."""
    w = Window.partitionBy("file_path" if grain == "page" else "ocr_header_id")
    closed = F.sum("amount").over(w) == F.max("cheque_amount").over(w)
    return cap.withColumn("_closed", closed).filter("_closed").drop("_closed")


def reconcile_cheques(cap: DataFrame, grain: str = "page") -> DataFrame:
    """Lines of pages (or whole cheques) whose captured amounts add up to the cheque amount."""
    return closed_lines(cap, grain).select(*LINE, "ocr_header_id", "invoice_number", "amount", "cheque_amount")


def page_capture_summary(cap: DataFrame) -> DataFrame:
    """Per remittance page: item lines, numbered lines, captured sum, closed."""
    return cap.groupBy("file_path", "ocr_header_id", "cheque_number", "cheque_amount").agg(
        F.count_if("is_item").cast("int").alias("item_lines"),
        F.count_if(F.col("is_item") & F.col("invoice_number").isNotNull()).cast("int").alias("numbered_lines"),
        F.sum("amount").cast("decimal(18,2)").alias("captured_sum"),
    ).withColumn("closed", F.col("captured_sum") == F.col("cheque_amount")).select(
        "file_path", "ocr_header_id", "cheque_number", "cheque_amount", "item_lines", "numbered_lines", "captured_sum", "closed"
    )


def unclosed_cheques(cap: DataFrame, pages: DataFrame) -> DataFrame:
    """Each captured cheque that does not add up, with the likeliest reason.

    ``reason`` is the first that applies of ``no_items``, ``no_number`` (items without an invoice number make up the
    difference), ``wrapped`` (amounts read on the line after an item do), ``cheque_differs`` (a total
    line states what was captured), ``misread`` (a total line states the cheque amount, so lines were misread) and ``unexplained``.
    """
    cheque = ["account_id", "ocr_header_id"]
    none = F.lit(0).cast("decimal(18,2)")
    sums = cap.groupBy(*cheque).agg(
        F.sum("amount").alias("captured"), F.count_if("is_item").alias("items"), F.sum("item_amount").alias("all_items"),
        F.sum(F.when(F.col("is_item") & F.col("invoice_number").isNotNull(), F.col("wrapped_next"))).alias("wrapped"),
    )
    open_cheques = (
        valid_pages(pages, remittance_only=True).groupBy(*cheque).agg(F.max("cheque.amount").alias("cheque_amount"))
        .join(sums, cheque, "left")
        .select(*cheque, "cheque_amount", F.coalesce("captured", none).cast("decimal(18,2)").alias("captured_sum"),
                F.coalesce("items", F.lit(0)).alias("item_lines"), "all_items", "wrapped")
        .filter(~F.col("captured_sum").eqNullSafe(F.col("cheque_amount")))
    )
    stated = cap.filter("line_class = 'total'").select(*cheque, F.explode("tokens").alias("stated"))
    stated = open_cheques.select(*cheque, "captured_sum", "cheque_amount").join(stated, cheque).groupBy(*cheque).agg(
        F.max(F.col("stated") == F.col("captured_sum")).alias("as_captured"), F.max(F.col("stated") == F.col("cheque_amount")).alias("as_cheque"))
    reason = (
        F.when(F.col("item_lines") == 0, "no_items")
        .when(F.col("all_items") == F.col("cheque_amount"), "no_number")
        .when(F.col("captured_sum") + F.col("wrapped") == F.col("cheque_amount"), "wrapped")
        .when(F.col("as_captured"), "cheque_differs").when(F.col("as_cheque"), "misread").otherwise("unexplained")
    )
    return open_cheques.join(stated, cheque, "left").select(*cheque, "cheque_amount", "captured_sum", "item_lines", reason.alias("reason"))


def capture_accuracy(cap: DataFrame, pages: DataFrame, scans: DataFrame, items: DataFrame, invoices: DataFrame) -> DataFrame:
    """Per account: captured item lines naming an invoice of the scanned
    remittance, and those also carrying its remitted amount."""
    rem = scans.select("ocr_header_id", "remittance_id")
    its = (
        items.dropDuplicates(["item_id"]).select("remittance_id", F.col("global_invoice_id").alias("invoice_id"), "item_amount")
        .join(invoices.select("invoice_id", "invoice_number"), "invoice_id")
        .select("remittance_id", F.trim("invoice_number").alias("_num"), "item_amount")
    )
    lines = cap.filter("is_item").join(rem, "ocr_header_id").filter(F.col("remittance_id").isNotNull())
    lines = lines.select("account_id", *LINE, "remittance_id", F.trim("invoice_number").alias("_num"), "amount")
    matched = lines.filter(F.col("_num").isNotNull()).join(its, ["remittance_id", "_num"]).groupBy(*LINE).agg(
        F.max((F.col("amount") == F.col("item_amount")).cast("int")).alias("_amt")
    )
    per_line = lines.join(matched, LINE, "left")
    counts = per_line.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("item_lines"),
        F.count_if(F.col("_num").isNotNull()).alias("numbered"),
        F.count_if(F.col("_amt").isNotNull()).alias("number_found"),
        F.count_if(F.col("_amt") == 1).alias("amount_matched"),
    )
    return pages.select("account_id").distinct().join(counts, "account_id", "left").select(
        "account_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("item_lines", "numbered", "number_found", "amount_matched")]
    )


# ---------------------------------------------------------------------------
# Page manifest
# ---------------------------------------------------------------------------

def page_manifest(pages: DataFrame, scans: DataFrame, headers: DataFrame, month: str = "2021-03") -> DataFrame:
    """Page files of a month to fetch: linked, model-handled paper cheques
    with a cheque number, under the account's folder."""
    handled = headers.filter(F.col("lookup_algorithm").isNotNull()).select("remittance_id")
    linked = scans.filter(F.col("remittance_id").isNotNull()).join(handled, "remittance_id", "left_semi").select("ocr_header_id")
    y, m = month.split("-")[:2]
    return (
        valid_pages(pages)
        .join(linked, "ocr_header_id", "left_semi")
        .filter(
            F.contains("file_path", F.concat(F.lit("/"), F.col("account_id").cast("string"), F.lit("/")))
            & F.contains("file_path", F.lit(f"/{y}/{m}/"))
        )
        .select("file_path", "account_id", "ocr_header_id", F.trim(F.col("cheque.number")).alias("cheque_number"))
    )


def page_assets(manifest: DataFrame, present: DataFrame | None = None) -> DataFrame:
    """Page file and page image of each manifest page, with a flat local name.

    ``present`` (a ``local_name`` column, for example from a ``binaryFile``
    listing of the target folder) removes files already fetched.
    """
    image = F.replace(F.replace(F.col("file_path"), F.lit("/ML/"), F.lit("/images/")), F.lit("json"), F.lit("png"))
    out = manifest.select(
        "file_path",
        F.explode(F.array(
            F.struct(F.lit("json").alias("kind"), F.col("file_path").alias("path")),
            F.struct(F.lit("image").alias("kind"), image.alias("path")),
        )).alias("a"),
    ).select("file_path", "a.kind", "a.path").withColumn("local_name", F.array_join(F.split("path", "/"), "_"))
    if present is not None:
        out = out.join(present.select("local_name"), "local_name", "left_anti")
    return out.select("file_path", "kind", "path", "local_name")


# Equivalent SQL (DuckDB dialect, tables as views under their names).

_LINES_SQL = """
SELECT file_path, account_id, ocr_header_id, trim(cheque.number) AS cheque_number, cheque.amount AS cheque_amount,
       page.number AS page_number, page.type AS page_type, page.n_rows AS page_rows,
       regexp_extract(file_path, '([^/]+)/ML/', 1) AS batch, UNNEST(rows) AS r
FROM ocr_pages WHERE length(trim(cheque.number)) > 0
"""

FLATTEN_OCR_PAGES_SQL = f"""
WITH l AS ({_LINES_SQL})
SELECT file_path, account_id, r.row_number - 1 AS row_no,
       cheque_number || '-' || page_number || '-' || (r.row_number - 1) || '-' || batch AS line_id,
       cheque_number || '-' || page_number AS page_id, batch, cheque_number, cheque_amount, page_number, page_type,
       page_rows, array_to_string(list_transform(r.words, lambda w: replace(w.value, chr(13), '')), ' ') AS text,
       array_to_string(list_transform(r.words, lambda w: replace(w.value, chr(13), '')), ' | ') AS text_pipe,
       r.n_chars, len(r.words) AS n_words, r.distance_from_top, r.distance_from_left, r.line_class
FROM l
"""

PAGE_WORDS_SQL = f"""
WITH l AS ({_LINES_SQL}),
w AS (SELECT file_path, r.row_number - 1 AS row_no, cheque_number || '-' || page_number AS page_id,
             UNNEST(r.words) AS w, generate_subscripts(r.words, 1) - 1 AS word_no FROM l)
SELECT file_path, row_no, word_no, page_id, w.value AS value, w.resolved_value AS resolved_value, w.tag AS tag,
       w.box.left AS "left", w.box.right AS "right", w.box.top AS top, w.box.bottom AS bottom
FROM w
"""

TOTAL_FEATURES_SQL = f"""
WITH l AS ({_LINES_SQL}),
t AS (SELECT file_path, r.row_number - 1 AS row_no, page_rows,
             array_to_string(list_transform(r.words, lambda w: replace(w.value, chr(13), '')), ' ') AS text FROM l)
SELECT file_path, row_no, CASE WHEN contains(lower(text), 'total') THEN 1 ELSE 0 END AS contains_total,
       CASE WHEN contains(lower(text), 'amount') THEN 1 ELSE 0 END AS contains_amount, page_rows - row_no AS rows_from_end
FROM t
"""

MARK_BODY_SQL = f"""
WITH l AS (SELECT file_path, r.row_number - 1 AS row_no, r.line_class FROM ({_LINES_SQL})),
p AS (
  SELECT file_path, MIN(row_no) FILTER (WHERE line_class = 'heading') AS fh,
         MAX(row_no) FILTER (WHERE line_class = 'total') AS lt, MAX(row_no) AS last_row
  FROM l GROUP BY file_path
),
b AS (
  SELECT file_path, COALESCE(fh, CASE WHEN lt IS NOT NULL THEN 0 END) AS h,
         COALESCE(lt, CASE WHEN fh IS NOT NULL THEN last_row END) AS t
  FROM p
)
SELECT l.file_path, l.row_no, CASE WHEN l.row_no > b.h AND l.row_no <= b.t THEN 1 ELSE 0 END AS in_body
FROM l JOIN b USING (file_path)
"""

PAGE_MANIFEST_SQL = """
SELECT o.file_path, o.account_id, o.ocr_header_id, trim(o.cheque.number) AS cheque_number
FROM ocr_pages o
WHERE length(trim(o.cheque.number)) > 0
  AND o.ocr_header_id IN (
    SELECT c.ocr_header_id FROM cheque_scans c JOIN remit_headers h ON h.remittance_id = c.remittance_id
    WHERE h.lookup_algorithm IS NOT NULL)
  AND contains(o.file_path, '/' || o.account_id || '/') AND contains(o.file_path, '/2021/03/')
"""

PAGE_ASSETS_SQL = f"""
WITH m AS ({PAGE_MANIFEST_SQL}),
a AS (
  SELECT file_path, 'json' AS kind, file_path AS path FROM m
  UNION ALL
  SELECT file_path, 'image', replace(replace(file_path, '/ML/', '/images/'), 'json', 'png') FROM m
)
SELECT file_path, kind, path, replace(path, '/', '_') AS local_name FROM a
"""

CREDIT_LINES_SQL = """
WITH l AS (
  SELECT file_path, r.row_number - 1 AS row_no,
         lower(array_to_string(list_transform(r.words, lambda w: replace(w.value, chr(13), '')), ' ')) AS t
  FROM (SELECT file_path, UNNEST(rows) AS r FROM ocr_pages
        WHERE page.type = 'REMITTANCE_PAGE' AND length(trim(cheque.number)) > 0)
)
SELECT file_path, row_no,
       CASE WHEN starts_with(t, 'cred') OR starts_with(t, 'short')
                 OR ends_with(t, 'cred') OR ends_with(t, 'credit') OR ends_with(t, 'short') OR ends_with(t, 'shortage')
                 OR contains(t, ' cred ') OR contains(t, ' credit ') OR contains(t, ' short ') OR contains(t, ' shortage ')
            THEN 1 ELSE 0 END AS credit
FROM l
"""

OVERRIDE_TOTALS_SQL = f"""
WITH l AS (
  SELECT file_path, r.row_number - 1 AS row_no, r.line_class, cheque_amount,
         array_to_string(list_transform(r.words, lambda w: replace(w.value, chr(13), '')), ' ') AS text
  FROM ({_LINES_SQL})
),
v AS (
  SELECT *, CASE WHEN line_class = 'total' THEN 1 ELSE 0 END AS predicted,
         list_transform(regexp_extract_all(replace(text, '$', ' '), '\\s+\\d+\\.\\d+$|\\s+\\d+\\.\\d+\\s+|\\d{{1,2}},\\d{{1,3}}\\.\\d{{1,2}}'),
                        lambda x: TRY_CAST(regexp_replace(x, '[,\\s]', '', 'g') AS DECIMAL(38,6))) AS vals
  FROM l
)
SELECT file_path, row_no, predicted,
       CASE WHEN predicted = 0 AND NOT contains(lower(text), 'total')
                 AND len(list_filter(vals, lambda x: x = cheque_amount)) > 0 THEN 1 ELSE predicted END AS is_total
FROM v
"""

INVOICE_COLUMNS_SQL = """
WITH l AS (
  SELECT file_path, r.row_number - 1 AS row_no, r.line_class,
         array_to_string(list_transform(r.words, lambda w: replace(w.value, chr(13), '')), ' | ') AS text_pipe
  FROM (SELECT file_path, UNNEST(rows) AS r FROM ocr_pages
        WHERE page.type = 'REMITTANCE_PAGE' AND length(trim(cheque.number)) > 0)
),
h AS (
  SELECT file_path, MIN(row_no) AS heading_row_no, arg_min(text_pipe, row_no) AS text_pipe
  FROM l WHERE line_class = 'heading' GROUP BY file_path
)
SELECT file_path, heading_row_no,
       list_filter(list_transform(string_split(text_pipe, '|'),
                                  lambda c, i: CASE WHEN contains(lower(trim(c)), 'inv') OR contains(lower(trim(c)), 'ref') THEN i - 1 END),
                   lambda x: x IS NOT NULL) AS columns
FROM h
"""


def _heading_features_sql() -> str:
    flags = ",\n       ".join(
        "CASE WHEN " + " OR ".join(f"contains(clean, '{w}')" for w in words) + f" THEN 1 ELSE 0 END AS {name}"
        for name, words in tx.HEADING_KEYWORDS.items()
    )
    return f"""
WITH l AS (
  SELECT file_path, r.row_number - 1 AS row_no, r.distance_from_top,
         array_to_string(list_transform(r.words, lambda w: replace(w.value, chr(13), '')), ' ') AS text
  FROM ({_LINES_SQL})
),
c AS (
  SELECT *, trim(regexp_replace(lower(regexp_replace(text, '[!"#$%&''()*+,\\-./:;<=>?@\\[\\\\\\]^_`{{|}}~]', '', 'g')), '\\s+', ' ', 'g')) AS clean,
         len(regexp_extract_all(text, '\\p{{L}}')) AS letters, len(regexp_extract_all(text, '\\p{{Nd}}')) AS digits
  FROM l
)
SELECT file_path, row_no, clean,
       CASE WHEN letters > 0 AND digits / letters < 0.05 THEN 0 ELSE 1 END AS number_alpha_ratio,
       CASE WHEN distance_from_top <= 30 THEN 0 ELSE 1 END AS binned_distance_top,
       {flags}
FROM c
"""


HEADING_FEATURES_SQL = _heading_features_sql()


AMOUNT_TOKENS_SQL = """
WITH l AS (
  SELECT file_path, r.row_number - 1 AS row_no,
         replace(replace(array_to_string(list_transform(r.words, lambda w: replace(w.value, chr(13), '')), ' '), '$', ' '), ', ', ',') AS t
  FROM (SELECT file_path, UNNEST(rows) AS r FROM ocr_pages
        WHERE page.type = 'REMITTANCE_PAGE' AND length(trim(cheque.number)) > 0)
)
SELECT file_path, row_no,
       list_transform(
         list_transform(regexp_extract_all(t, '-?\\d+\\.\\s*\\d+-?|-?\\d{1,2},\\s*\\d{1,3}\\.\\s*\\d{1,2}-?'),
                        lambda x: regexp_replace(x, '[,\\s]', '', 'g')),
         lambda y: CAST(CASE WHEN starts_with(y, '-') OR ends_with(y, '-') THEN -1 ELSE 1 END
                        * ROUND(TRY_CAST(replace(y, '-', '') AS DECIMAL(38,6)), 2) AS DECIMAL(18,2))) AS tokens
FROM l
"""


def _cell_kinds_sql(as_of_year: int = 2021) -> str:
    date = tx.DATE_PATTERN.replace("'", "''")
    loose = tx.LOOSE_AMOUNT.replace("'", "''")
    yy = as_of_year % 100
    compact = (
        "((len(x) = 6 AND {md} AND TRY_CAST(x[5:6] AS INTEGER) BETWEEN 16 AND %d) OR "
        "(len(x) = 8 AND {md} AND TRY_CAST(x[5:8] AS INTEGER) BETWEEN 2016 AND %d))" % (yy, as_of_year)
    ).format(md="((TRY_CAST(x[1:2] AS INTEGER) BETWEEN 1 AND 12 AND TRY_CAST(x[3:4] AS INTEGER) BETWEEN 1 AND 31) OR "
                "(TRY_CAST(x[3:4] AS INTEGER) BETWEEN 1 AND 12 AND TRY_CAST(x[1:2] AS INTEGER) BETWEEN 1 AND 31))")
    return f"""
WITH l AS (
  SELECT file_path, r.row_number - 1 AS row_no,
         list_transform(string_split(array_to_string(list_transform(r.words, lambda w: replace(w.value, chr(13), '')), ' | '), '|'),
                        lambda c: trim(c)) AS cells
  FROM (SELECT file_path, UNNEST(rows) AS r FROM ocr_pages
        WHERE page.type = 'REMITTANCE_PAGE' AND length(trim(cheque.number)) > 0)
),
c AS (SELECT file_path, row_no, UNNEST(cells) AS cell, generate_subscripts(cells, 1) - 1 AS cell_no FROM l),
k AS (
  SELECT *, regexp_extract_all(cell, '[0-9]+') AS runs, regexp_matches(cell, '{date}') AS date_match FROM c
)
SELECT file_path, row_no, cell_no, cell,
       CASE WHEN date_match OR len(list_filter(runs, lambda x: {compact})) > 0 THEN 1 ELSE 0 END AS is_date,
       CASE WHEN contains(cell, '$') OR len(regexp_extract_all(replace(cell, ', ', ','), '{loose}')) > 0 THEN 1 ELSE 0 END AS is_amount,
       CASE WHEN regexp_matches(cell, '\\d') THEN 0 ELSE 1 END AS no_digit,
       COALESCE(list_filter(list_transform(runs, lambda x: CASE WHEN {compact} THEN 1 WHEN len(x) >= 5 THEN 2 ELSE 0 END),
                            lambda y: y > 0)[-1], CASE WHEN date_match THEN 1 ELSE 0 END) AS kind
FROM k
"""


CELL_KINDS_SQL = _cell_kinds_sql()


def _line_item_features_sql(as_of_year: int = 2021) -> str:
    date = tx.DATE_PATTERN.replace("'", "''")
    strict = tx.STRICT_AMOUNT.replace("'", "''")
    yy = as_of_year % 100
    md = ("((TRY_CAST(x[1:2] AS INTEGER) BETWEEN 1 AND 12 AND TRY_CAST(x[3:4] AS INTEGER) BETWEEN 1 AND 31) OR "
          "(TRY_CAST(x[3:4] AS INTEGER) BETWEEN 1 AND 12 AND TRY_CAST(x[1:2] AS INTEGER) BETWEEN 1 AND 31))")
    compact = (f"((len(x) = 6 AND {md} AND TRY_CAST(x[5:6] AS INTEGER) BETWEEN 16 AND {yy}) OR "
               f"(len(x) = 8 AND {md} AND TRY_CAST(x[5:8] AS INTEGER) BETWEEN 2016 AND {as_of_year}))")
    return f"""
WITH l AS (
  SELECT file_path, r.row_number AS rn, r.row_number - 1 AS row_no, r.line_class, r.n_chars, cheque_amount, sections,
         array_to_string(list_transform(r.words, lambda w: replace(w.value, chr(13), '')), ' ') AS text
  FROM (SELECT file_path, cheque.amount AS cheque_amount, sections, UNNEST(rows) AS r FROM ocr_pages
        WHERE length(trim(cheque.number)) > 0)
),
b AS (
  SELECT file_path, MIN(row_no) FILTER (WHERE line_class = 'heading') AS fh,
         MAX(row_no) FILTER (WHERE line_class = 'total') AS lt, MAX(row_no) AS last_row
  FROM l GROUP BY file_path
),
f AS (
  SELECT l.*, COALESCE(fh, CASE WHEN lt IS NOT NULL THEN 0 END) AS h, COALESCE(lt, CASE WHEN fh IS NOT NULL THEN last_row END) AS t,
         list_min(list_filter(list_transform(sections, lambda x, i: CASE WHEN list_sum(list_transform(sections[1:i], lambda y: y.n_rows)) >= rn THEN i - 1 END),
                              lambda z: z IS NOT NULL)) AS sec,
         regexp_extract_all(text, '[0-9]+') AS runs,
         list_transform(regexp_extract_all(replace(text, ', ', ','), '{strict}'),
                        lambda x: TRY_CAST(regexp_replace(x, '[,\\s]', '', 'g') AS DECIMAL(38,6))) AS vals
  FROM l JOIN b USING (file_path)
),
g AS (
  SELECT file_path, row_no,
         CASE WHEN row_no > h AND row_no <= t THEN 1 ELSE 0 END AS in_body,
         CASE WHEN sections[sec + 1].n_chars > 0 THEN n_chars / sections[sec + 1].n_chars ELSE 0.0 END AS char_ratio,
         CASE WHEN len(regexp_extract_all(text, '\\S')) > 0
              THEN 100.0 * len(regexp_extract_all(text, '\\p{{Nd}}')) / len(regexp_extract_all(text, '\\S')) ELSE 0.0 END AS digit_pct,
         CASE WHEN contains(text, '$') OR len(list_filter(vals, lambda v: v > 0 AND v <= cheque_amount)) > 0 THEN 1 ELSE 0 END AS amount_flag,
         CASE WHEN regexp_matches(text, '{date}') OR len(list_filter(runs, lambda x: {compact})) > 0 THEN 1 ELSE 0 END AS date_flag,
         CASE WHEN len(list_filter(runs, lambda x: len(x) >= 5 AND NOT {compact})) > 0 THEN 1 ELSE 0 END AS reference_flag
  FROM f
)
SELECT *, date_flag + amount_flag + in_body + reference_flag AS count_of_features FROM g
"""


LINE_ITEM_FEATURES_SQL = _line_item_features_sql()


CAPTURE_AMOUNTS_SQL = """
WITH t AS (""" + AMOUNT_TOKENS_SQL + """),
l AS (
  SELECT file_path, r.row_number - 1 AS row_no, r.line_class,
         array_to_string(list_transform(r.words, lambda w: replace(w.value, chr(13), '')), ' ') AS text
  FROM (SELECT file_path, UNNEST(rows) AS r FROM ocr_pages
        WHERE page.type = 'REMITTANCE_PAGE' AND length(trim(cheque.number)) > 0)
),
x AS (
  SELECT l.file_path, l.row_no, l.text, t.tokens, lower(l.text) AS lt,
         list_filter(t.tokens, lambda v: v < 0) AS neg, list_filter(t.tokens, lambda v: v > 0) AS pos
  FROM l JOIN t USING (file_path, row_no) WHERE l.line_class = 'item'
),
y AS (
  SELECT *, (starts_with(lt, 'cred') OR starts_with(lt, 'short') OR ends_with(lt, 'cred') OR ends_with(lt, 'credit')
             OR ends_with(lt, 'short') OR ends_with(lt, 'shortage') OR contains(lt, ' cred ') OR contains(lt, ' credit ')
             OR contains(lt, ' short ') OR contains(lt, ' shortage ')) AS credit
  FROM x
)
SELECT file_path, row_no,
       CAST(CASE WHEN contains(text, 'total') THEN 0
                 WHEN credit THEN CASE WHEN len(tokens) = 0 THEN 0 WHEN len(neg) > 0 THEN neg[1] ELSE -list_max(tokens) END
                 WHEN len(tokens) = 0 THEN 0
                 WHEN len(neg) > 0 THEN COALESCE(list_max(pos), 0) + neg[-1]
                 WHEN list_max(tokens) <> list_min(tokens) THEN list_max(tokens) - list_min(tokens)
                 ELSE list_max(tokens) END AS DECIMAL(18,2)) AS amount
FROM y
"""


def _capture_invoice_numbers_sql(as_of_year: int = 2021) -> str:
    date = tx.DATE_PATTERN.replace("'", "''")
    loose = tx.LOOSE_AMOUNT.replace("'", "''")
    yy = as_of_year % 100
    md = ("((TRY_CAST(x[1:2] AS INTEGER) BETWEEN 1 AND 12 AND TRY_CAST(x[3:4] AS INTEGER) BETWEEN 1 AND 31) OR "
          "(TRY_CAST(x[3:4] AS INTEGER) BETWEEN 1 AND 12 AND TRY_CAST(x[1:2] AS INTEGER) BETWEEN 1 AND 31))")
    compact = (f"((len(x) = 6 AND {md} AND TRY_CAST(x[5:6] AS INTEGER) BETWEEN 16 AND {yy}) OR "
               f"(len(x) = 8 AND {md} AND TRY_CAST(x[5:8] AS INTEGER) BETWEEN 2016 AND {as_of_year}))")
    return f"""
WITH h AS ({INVOICE_COLUMNS_SQL}),
l AS (
  SELECT file_path, r.row_number - 1 AS row_no, r.line_class,
         list_transform(string_split(array_to_string(list_transform(r.words, lambda w: replace(w.value, chr(13), '')), ' | '), '|'),
                        lambda c: trim(c)) AS cells
  FROM (SELECT file_path, UNNEST(rows) AS r FROM ocr_pages
        WHERE page.type = 'REMITTANCE_PAGE' AND length(trim(cheque.number)) > 0)
),
f AS (
  SELECT l.file_path, l.row_no, COALESCE(h.columns, []) AS columns,
         list_transform(l.cells, lambda cell: {{
           'cell': cell,
           'ok': NOT (regexp_matches(cell, '{date}') OR len(list_filter(regexp_extract_all(cell, '[0-9]+'), lambda x: {compact})) > 0)
                 AND NOT (contains(cell, '$') OR len(regexp_extract_all(replace(cell, ', ', ','), '{loose}')) > 0)
                 AND regexp_matches(cell, '\\d'),
           'kind': COALESCE(list_filter(list_transform(regexp_extract_all(cell, '[0-9]+'),
                                                       lambda x: CASE WHEN {compact} THEN 1 WHEN len(x) >= 5 THEN 2 ELSE 0 END),
                                        lambda y: y > 0)[-1], CASE WHEN regexp_matches(cell, '{date}') THEN 1 ELSE 0 END)
         }}) AS fl
  FROM l LEFT JOIN h USING (file_path) WHERE l.line_class = 'item'
)
SELECT file_path, row_no,
       COALESCE(list_filter(list_transform(columns, lambda i: fl[i + 1]), lambda c: c IS NOT NULL AND c.ok)[1].cell,
                list_filter(fl, lambda c: c.kind = 2)[1].cell) AS invoice_number
FROM f
"""


CAPTURE_INVOICE_NUMBERS_SQL = _capture_invoice_numbers_sql()


WRAPPED_AMOUNTS_SQL = """
WITH t AS (""" + AMOUNT_TOKENS_SQL + """),
l AS (
  SELECT file_path, r.row_number - 1 AS row_no, r.line_class,
         lower(array_to_string(list_transform(r.words, lambda w: replace(w.value, chr(13), '')), ' ')) AS lt
  FROM (SELECT file_path, UNNEST(rows) AS r FROM ocr_pages
        WHERE page.type = 'REMITTANCE_PAGE' AND length(trim(cheque.number)) > 0)
),
x AS (
  SELECT l.file_path, l.row_no, l.line_class, t.tokens,
         (starts_with(lt, 'cred') OR starts_with(lt, 'short') OR ends_with(lt, 'cred') OR ends_with(lt, 'credit')
          OR ends_with(lt, 'short') OR ends_with(lt, 'shortage') OR contains(lt, ' cred ') OR contains(lt, ' credit ')
          OR contains(lt, ' short ') OR contains(lt, ' shortage ')) AS credit
  FROM l JOIN t USING (file_path, row_no)
),
n AS (
  SELECT a.file_path, a.row_no AS item_row_no, b.row_no AS next_row, b.tokens,
         list_filter(b.tokens, lambda v: v < 0) AS neg, list_filter(b.tokens, lambda v: v > 0) AS pos
  FROM x a JOIN x b ON b.file_path = a.file_path AND b.row_no = a.row_no + 1
  WHERE a.line_class = 'item' AND NOT a.credit AND len(a.tokens) = 0 AND b.line_class IS DISTINCT FROM 'item' AND len(b.tokens) > 0
)
SELECT file_path, item_row_no, next_row AS stored_on_row,
       CAST(CASE WHEN len(neg) > 0 THEN COALESCE(list_max(pos), 0) + neg[-1]
                 WHEN list_max(tokens) <> list_min(tokens) THEN list_max(tokens) - list_min(tokens)
                 ELSE list_max(tokens) END AS DECIMAL(18,2)) AS amount
FROM n
"""


CAPTURED_LINES_SQL = f"""
WITH l AS (
  SELECT file_path, r.row_number - 1 AS row_no, r.line_class
  FROM (SELECT file_path, UNNEST(rows) AS r FROM ocr_pages
        WHERE page.type = 'REMITTANCE_PAGE' AND length(trim(cheque.number)) > 0)
),
num AS ({CAPTURE_INVOICE_NUMBERS_SQL}), amt AS ({CAPTURE_AMOUNTS_SQL}), wr AS ({WRAPPED_AMOUNTS_SQL})
SELECT l.file_path, l.row_no, l.line_class, num.invoice_number,
       CAST(CASE WHEN num.invoice_number IS NULL THEN 0 ELSE COALESCE(amt.amount, 0) + COALESCE(wr.amount, 0) END AS DECIMAL(18,2)) AS amount
FROM l LEFT JOIN num USING (file_path, row_no) LEFT JOIN amt USING (file_path, row_no)
LEFT JOIN wr ON wr.file_path = l.file_path AND wr.stored_on_row = l.row_no
"""

CAPTURE_REMITTANCE_LINES_SQL = f"""
WITH c AS ({CAPTURED_LINES_SQL}),
p AS (
  SELECT c.file_path, COUNT(*) FILTER (WHERE c.line_class = 'item') AS item_lines,
         COUNT(*) FILTER (WHERE c.line_class = 'item' AND c.invoice_number IS NOT NULL) AS numbered_lines,
         SUM(c.amount) AS captured_sum
  FROM c GROUP BY c.file_path
)
SELECT o.file_path, o.ocr_header_id, trim(o.cheque.number) AS cheque_number, o.cheque.amount AS cheque_amount,
       CAST(p.item_lines AS INTEGER) AS item_lines, CAST(p.numbered_lines AS INTEGER) AS numbered_lines,
       CAST(p.captured_sum AS DECIMAL(18,2)) AS captured_sum, p.captured_sum = o.cheque.amount AS closed
FROM ocr_pages o JOIN p USING (file_path)
"""

RECONCILE_CHEQUES_SQL = f"""
WITH c AS ({CAPTURED_LINES_SQL}),
s AS (SELECT file_path, SUM(amount) AS total FROM c GROUP BY file_path)
SELECT c.file_path, c.row_no, o.ocr_header_id, c.invoice_number, c.amount, o.cheque.amount AS cheque_amount
FROM c JOIN s USING (file_path) JOIN ocr_pages o USING (file_path)
WHERE s.total = o.cheque.amount
"""


REPLAY_AGREEMENT_SQL = f"""
WITH man AS ({PAGE_MANIFEST_SQL}), cap AS ({CAPTURE_REMITTANCE_LINES_SQL}),
closed AS (
  SELECT m.account_id, COUNT(DISTINCT c.cheque_number) AS closed
  FROM cap c JOIN man m USING (file_path) WHERE c.closed GROUP BY m.account_id
)
SELECT a.account_id, COALESCE(closed.closed, 0) AS closed, a.cheques_cleared AS cleared,
       CASE WHEN COALESCE(closed.closed, 0) = a.cheques_cleared THEN 'Yes' ELSE 'No' END AS matched
FROM account_months a LEFT JOIN closed USING (account_id)
WHERE a.month = DATE '2021-03-01'
"""

CAPTURE_ACCURACY_SQL = f"""
WITH c AS ({CAPTURED_LINES_SQL}),
items AS (SELECT DISTINCT ON (item_id) * FROM remit_items),
its AS (
  SELECT it.remittance_id, trim(i.invoice_number) AS num, it.item_amount
  FROM items it JOIN invoices i ON i.invoice_id = it.global_invoice_id
),
l AS (
  SELECT o.account_id, c.file_path, c.row_no, s.remittance_id, trim(c.invoice_number) AS num, c.amount
  FROM c JOIN ocr_pages o USING (file_path) JOIN cheque_scans s ON s.ocr_header_id = o.ocr_header_id
  WHERE c.line_class = 'item' AND s.remittance_id IS NOT NULL
),
m AS (
  SELECT l.file_path, l.row_no, MAX(CASE WHEN l.amount = its.item_amount THEN 1 ELSE 0 END) AS amt
  FROM l JOIN its ON its.remittance_id = l.remittance_id AND its.num = l.num GROUP BY ALL
),
k AS (
  SELECT l.account_id, COUNT(*) AS item_lines, COUNT(*) FILTER (WHERE l.num IS NOT NULL) AS numbered,
         COUNT(m.amt) AS number_found, COUNT(*) FILTER (WHERE m.amt = 1) AS amount_matched
  FROM l LEFT JOIN m USING (file_path, row_no) GROUP BY l.account_id
)
SELECT a.account_id, COALESCE(item_lines, 0) AS item_lines, COALESCE(numbered, 0) AS numbered,
       COALESCE(number_found, 0) AS number_found, COALESCE(amount_matched, 0) AS amount_matched
FROM (SELECT DISTINCT account_id FROM ocr_pages) a LEFT JOIN k USING (account_id)
"""


UNCLOSED_CHEQUES_SQL = f"""
WITH pages AS (
  SELECT file_path, account_id, ocr_header_id, cheque.amount AS amount FROM ocr_pages
  WHERE page.type = 'REMITTANCE_PAGE' AND length(trim(cheque.number)) > 0
),
cap AS (SELECT p.account_id, p.ocr_header_id, c.* FROM ({CAPTURED_LINES_SQL}) c JOIN pages p USING (file_path)),
q AS (SELECT account_id, ocr_header_id, MAX(amount) AS cheque_amount FROM pages GROUP BY ALL),
s AS (SELECT account_id, ocr_header_id, SUM(amount) AS captured, COUNT(*) FILTER (WHERE line_class = 'item') AS items FROM cap GROUP BY ALL),
a AS (SELECT account_id, ocr_header_id, SUM(x.amount) AS all_items FROM ({CAPTURE_AMOUNTS_SQL}) x JOIN pages USING (file_path) GROUP BY ALL),
w AS (
  SELECT cap.account_id, cap.ocr_header_id, SUM(x.amount) AS wrapped
  FROM ({WRAPPED_AMOUNTS_SQL}) x JOIN cap ON cap.file_path = x.file_path AND cap.row_no = x.item_row_no
  WHERE cap.invoice_number IS NOT NULL GROUP BY ALL
),
t AS (
  SELECT account_id, ocr_header_id, list(v) AS stated FROM (
    SELECT cap.account_id, cap.ocr_header_id, UNNEST(x.tokens) AS v
    FROM ({AMOUNT_TOKENS_SQL}) x JOIN cap USING (file_path, row_no) WHERE cap.line_class = 'total'
  ) GROUP BY ALL
),
j AS (
  SELECT account_id, ocr_header_id, cheque_amount, COALESCE(captured, 0)::DECIMAL(18,2) AS captured_sum,
         COALESCE(items, 0) AS item_lines, all_items, wrapped, stated
  FROM q LEFT JOIN s USING (account_id, ocr_header_id) LEFT JOIN a USING (account_id, ocr_header_id)
  LEFT JOIN w USING (account_id, ocr_header_id) LEFT JOIN t USING (account_id, ocr_header_id)
)
SELECT account_id, ocr_header_id, cheque_amount, captured_sum, item_lines,
       CASE WHEN item_lines = 0 THEN 'no_items' WHEN all_items = cheque_amount THEN 'no_number'
            WHEN captured_sum + wrapped = cheque_amount THEN 'wrapped'
            WHEN list_contains(stated, captured_sum) THEN 'cheque_differs'
            WHEN list_contains(stated, cheque_amount) THEN 'misread' ELSE 'unexplained' END AS reason
FROM j WHERE captured_sum IS DISTINCT FROM cheque_amount
"""
