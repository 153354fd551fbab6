"""Patterns and column expressions for reading OCR'd remittance text.

The patterns are Java regular expressions evaluated by Spark itself, so
every line is parsed inside the JVM without Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# STRICT amount: digits-dot-digits with whitespace before and whitespace or
# the end after, or a 1-2 digit group, comma, 1-3 digits, dot, 1-2 digits.
STRICT_AMOUNT = r"\s+\d+\.\d+$|\s+\d+\.\d+\s+|\d{1,2},\d{1,3}\.\d{1,2}"

# LOOSE amount: the same two shapes, blanks allowed after the dot or comma,
# an optional minus at either end.
LOOSE_AMOUNT = r"-?\d+\.\s*\d+-?|-?\d{1,2},\s*\d{1,3}\.\s*\d{1,2}-?"

# DATE, any case: a three-letter month (or June) followed by a blank, digit,
# '+', '|', ',', apostrophe, '-' or '/'; a full month name other than May,
# June and July; or day/month/year digit groups.
DATE_PATTERN = (
    r"(?i)(jan|feb|mar|apr|may|jun|june|jul|aug|sep|oct|nov|dec)[\s+|,'\-/\d]"
    r"|january|february|march|april|august|september|october|november|december"
    r"|\d{1,2}[-,/.|]\d{1,2}[-,/.|]\d{2,4}"
)

# Words marking a credit or short-payment line.
CREDIT_WORDS = ["cred", "credit", "short", "shortage"]

# Heading keywords, per flag, searched in the cleaned line text.
HEADING_KEYWORDS = {
    "balance": ["balance"],
    "description": ["descr"],
    "material": ["check", " che", "item", "material", "quantity", "qty"],
    "reference": ["ref"],
    "discount": ["disc"],
    "invoice": ["invoice", "inv no", "inv nu", "invno", "invnu", "invam", "inv am"],
    "amount": ["amou", "amt"],
    "date": ["date"],
}

ASCII_PUNCTUATION = r"""[!"#$%&'()*+,\-./:;<=>?@\[\\\]^_`{|}~]"""


def clean_text(text: Column) -> Column:
    """ASCII punctuation deleted, lower-cased, blank runs collapsed, trimmed."""
    return F.trim(F.regexp_replace(F.lower(F.regexp_replace(text, ASCII_PUNCTUATION, "")), r"\s+", " "))


def contains_any(text: Column, words: list[str]) -> Column:
    out = F.lit(False)
    for w in words:
        out = out | F.contains(text, F.lit(w))
    return out


def amount_tokens(text: Column, pattern: str = LOOSE_AMOUNT) -> Column:
    """Money amounts written on a line, in order, as decimal(18,2).

    '$' becomes a blank and ', ' becomes ','; each match has commas and
    blanks removed, is negative when a '-' stands at either end, and is
    rounded half-up to cents.
    """
    prepared = F.replace(F.replace(text, F.lit("$"), F.lit(" ")), F.lit(", "), F.lit(","))
    raw = F.regexp_extract_all(prepared, F.lit(pattern), 0)

    def one(x):
        t = F.regexp_replace(x, r"[,\s]", "")
        neg = F.startswith(t, F.lit("-")) | F.endswith(t, F.lit("-"))
        v = F.round(F.regexp_replace(t, "-", "").try_cast("decimal(38,6)"), 2)
        return F.when(neg, -v).otherwise(v).cast("decimal(18,2)")

    return F.transform(raw, one)


def strict_amount_values(text: Column) -> Column:
    """STRICT amounts of a line as exact decimals (commas and blanks removed)."""
    raw = F.regexp_extract_all(text, F.lit(STRICT_AMOUNT), 0)
    return F.transform(raw, lambda x: F.regexp_replace(x, r"[,\s]", "").try_cast("decimal(38,6)"))


def compact_date(run: Column, as_of_year: int = 2021) -> Column:
    """A digit run of 6 (mmddyy) or 8 (mmddyyyy) digits whose first two
    pairs are a month and a day in either order, from 2016 to ``as_of_year``."""
    a = F.substring(run, 1, 2).try_cast("int")
    b = F.substring(run, 3, 2).try_cast("int")
    md = ((a >= 1) & (a <= 12) & (b >= 1) & (b <= 31)) | ((b >= 1) & (b <= 12) & (a >= 1) & (a <= 31))
    y6 = F.substring(run, 5, 2).try_cast("int")
    y8 = F.substring(run, 5, 4).try_cast("int")
    return (
        ((F.length(run) == 6) & md & (y6 >= 16) & (y6 <= as_of_year % 100))
        | ((F.length(run) == 8) & md & (y8 >= 2016) & (y8 <= as_of_year))
    )


def digit_runs(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(r"[0-9]+"), 0)


def has_date(text: Column, as_of_year: int = 2021) -> Column:
    """DATE matches or some digit run is a COMPACT date."""
    return text.rlike(DATE_PATTERN) | F.exists(digit_runs(text), lambda r: compact_date(r, as_of_year))


def has_reference(text: Column, as_of_year: int = 2021) -> Column:
    """Some digit run of 5 or more digits is not a COMPACT date."""
    return F.exists(digit_runs(text), lambda r: (F.length(r) >= 5) & ~compact_date(r, as_of_year))


def cell_kind(cell: Column, as_of_year: int = 2021) -> Column:
    """0 none, 1 date, 2 reference: starts from DATE, then each digit run in
    order sets 1 when COMPACT, 2 when 5+ digits long, else leaves it."""
    marks = F.filter(
        F.transform(digit_runs(cell), lambda r: F.when(compact_date(r, as_of_year), 1).when(F.length(r) >= 5, 2).otherwise(0)),
        lambda k: k > 0,
    )
    return F.coalesce(F.try_element_at(marks, F.lit(-1)), F.when(cell.rlike(DATE_PATTERN), 1).otherwise(0)).cast("int")


def is_credit(text: Column) -> Column:
    """Lower-cased text starts with cred/short, ends with one of the credit
    words, or has one as a word with blanks on both sides."""
    t = F.lower(text)
    starts = F.startswith(t, F.lit("cred")) | F.startswith(t, F.lit("short"))
    ends = F.lit(False)
    inner = F.lit(False)
    for w in CREDIT_WORDS:
        ends = ends | F.endswith(t, F.lit(w))
        inner = inner | F.contains(t, F.lit(f" {w} "))
    return starts | ends | inner


def net_amount(tokens: Column) -> Column:
    """A line's paid amount from its tokens: with a negative token, the
    largest positive (or 0) plus the last negative; otherwise largest minus
    smallest when they differ, else the largest; 0 without tokens."""
    neg = F.filter(tokens, lambda x: x < 0)
    pos = F.filter(tokens, lambda x: x > 0)
    largest_pos = F.coalesce(F.array_max(pos), F.lit(0).cast("decimal(18,2)"))
    hi, lo = F.array_max(tokens), F.array_min(tokens)
    return (
        F.when(F.size(tokens) == 0, F.lit(0).cast("decimal(18,2)"))
        .when(F.size(neg) > 0, largest_pos + F.element_at(neg, -1))
        .when(hi != lo, hi - lo)
        .otherwise(hi)
    ).cast("decimal(18,2)")


def credit_amount(tokens: Column) -> Column:
    """A credit line's amount: the first negative token, else minus the largest; 0 without tokens."""
    neg = F.filter(tokens, lambda x: x < 0)
    return (
        F.when(F.size(tokens) == 0, F.lit(0).cast("decimal(18,2)"))
        .when(F.size(neg) > 0, F.element_at(neg, 1))
        .otherwise(-F.array_max(tokens))
    ).cast("decimal(18,2)")
