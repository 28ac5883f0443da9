"""Built-in column expressions for message text.  All run inside whole-stage codegen
or as native higher-order functions; none is a Python UDF."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickertone.functions.binding import let

# A token is an optional '$' and a run of Unicode letters or digits.
TOKEN_PATTERN = r"\$?[\p{L}\p{N}]+"

# A stock symbol: '$' and one to six ASCII letters, not glued to a letter or digit.
CASHTAG_PATTERN = r"(?<![\p{L}\p{N}])\$([A-Za-z]{1,6})(?![\p{L}\p{N}])"

# Delimiter between span fragments in unlabelled microblogs.
SPAN_DELIMITER = ";$;"

# A decimal number, with an exponent or without.
DECIMAL_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

_BLANKS = r"^[\s ]+|[\s ]+$"


def tokenize(text: Column) -> Column:
    """Lower-cased tokens of ``text`` in order; empty, blank or null text gives []."""
    tokens = F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)
    return F.coalesce(tokens, F.array().cast("array<string>"))


def sanitize(text: Column) -> Column:
    """``text`` without '&' and ':' (the sense annotator rejects them)."""
    return F.translate(text, "&:", "")


def join_spans(spans: Column) -> Column:
    """Span fragments joined by single spaces; [] gives ''."""
    return F.array_join(spans, " ")


def clean_delimited_spans(spans: Column) -> Column:
    """Delimited span string with each literal ';$;' replaced by one space."""
    return F.replace(spans, F.lit(SPAN_DELIMITER), F.lit(" "))


def parse_label(raw: Column) -> Column:
    """Textual label as a double: blanks trimmed, null unless a finite decimal number."""
    trimmed = F.regexp_replace(raw, _BLANKS, "")
    value = trimmed.try_cast("double")
    return F.when(trimmed.rlike(DECIMAL_PATTERN) & finite(value), value)


def label_thousandths(label: Column) -> Column:
    """Label times 1000 as an exact integer; a label with more than three decimals is an error."""
    whole = F.round(label * 1000).cast("bigint")
    exact = F.abs(label * 1000 - whole) < 1e-6
    return F.when(label.isNull() | exact, whole).otherwise(
        F.raise_error(F.concat(F.lit("label has more than three decimals: "), label.cast("string"))).cast("bigint"))


def finite(value: Column) -> Column:
    """True when ``value`` is a finite double."""
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))


def cashtags(text: Column) -> Column:
    """Distinct upper-cased stock symbols mentioned in ``text``, with their '$'."""
    found = F.regexp_extract_all(text, F.lit(CASHTAG_PATTERN), 1)
    return F.array_distinct(F.transform(found, lambda s: F.concat(F.lit("$"), F.upper(s))))


def ngrams(terms: Column, n: int) -> Column:
    """Space-joined runs of ``n`` consecutive elements; fewer than n elements give []."""
    def body(arr: Column) -> Column:
        grams = F.transform(arr, lambda _, i: F.array_join(F.slice(arr, i + 1, n), " "))
        return F.filter(grams, lambda _, i: i <= F.size(arr) - n)
    return let(terms, body)
