"""Column expressions that clean raw survey text and numbers into the canonical model values.

All cleaning is expressed with built-in Spark SQL functions, so it runs inside whole-stage codegen
and Catalyst can prune and push around it. Cleaning is idempotent: applying it to an already
clean value returns the same value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical spellings of the categorical predictors, as the model uses them.
CANONICAL_VALUES: dict[str, tuple[str, ...]] = {
    "sex": ("Male", "Female"),
    "workclass": ("Private", "Self-emp", "Gov"),
    "education": ("11th", "HS-grad", "Some-college", "Assoc", "Bachelors", "Masters", "Doctorate"),
}

# Canonical class names of the income label.
CANONICAL_LABELS: tuple[str, ...] = (">50K", "<=50K")

# Valid inclusive ranges of the numeric predictors; None means unbounded on that side.
VALID_RANGES: dict[str, tuple[int | None, int | None]] = {
    "age": (16, 100),
    "hours_per_week": (1, 99),
    "fnlwgt": (1, None),
}

# White space trimmed from both ends of raw text: ASCII white space, every Unicode space separator
# (U+00A0, U+1680, U+2000-U+200A, U+202F, U+205F, U+3000), the line and paragraph separators
# (U+2028, U+2029) and the byte-order mark U+FEFF.
EDGE_SPACE = (
    " \t\n\x0b\x0c\r"
    "\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000\ufeff"
)
# U+2010 HYPHEN, which some senders use in place of '-'.
_UNICODE_HYPHEN = "\u2010"


def strip_text(c: Column) -> Column:
    """Trim white space (no-break space included) from both ends; null stays null."""
    return F.btrim(c, F.lit(EDGE_SPACE))


def is_missing_text(c: Column) -> Column:
    """True when a raw text value is null, empty, blank or '?'."""
    s = strip_text(c)
    return c.isNull() | (s == "") | (s == "?")


def _lookup(vocabulary: tuple[str, ...]) -> Column:
    pairs = []
    for value in vocabulary:
        pairs += [F.lit(value.lower()), F.lit(value)]
    return F.create_map(*pairs)


def _unless_clean(c: Column, vocabulary: tuple[str, ...], cleaned: Column) -> Column:
    """``cleaned``, computed only for values that are not canonical already: most are."""
    return F.when(c.isin(*vocabulary), c).otherwise(cleaned)


def clean_category(c: Column, vocabulary: tuple[str, ...]) -> Column:
    """Match a raw categorical value case-insensitively to its canonical spelling.

    Padding is stripped and U+2010 becomes '-'. '?', empty and unmatched values become null.
    """
    key = F.lower(F.translate(strip_text(c), _UNICODE_HYPHEN, "-"))
    return _unless_clean(c, vocabulary, F.element_at(_lookup(vocabulary), key))


def clean_label(c: Column, vocabulary: tuple[str, ...] = CANONICAL_LABELS) -> Column:
    """Clean a raw label: strip, drop one trailing '.', match case-insensitively, else null."""
    key = F.lower(F.regexp_replace(strip_text(c), r"\.$", ""))
    return _unless_clean(c, vocabulary, F.element_at(_lookup(vocabulary), key))


def clean_in_range(c: Column, low: int | None, high: int | None) -> Column:
    """Keep a number inside [low, high]; values outside become null."""
    ok = F.lit(True)
    if low is not None:
        ok = ok & (c >= low)
    if high is not None:
        ok = ok & (c <= high)
    return F.when(ok, c)


def range_problem(c: Column, low: int | None, high: int | None) -> Column:
    """'null', 'below' or 'above' for a missing or out-of-range number, else null."""
    expr = F.when(c.isNull(), F.lit("null"))
    if low is not None:
        expr = expr.when(c < low, F.lit("below"))
    if high is not None:
        expr = expr.when(c > high, F.lit("above"))
    return expr


def canonical_column(name: str, c: Column | None = None) -> Column:
    """The cleaning expression of one census column, by name."""
    c = F.col(name) if c is None else c
    if name in CANONICAL_VALUES:
        return clean_category(c, CANONICAL_VALUES[name])
    if name == "label":
        return clean_label(c)
    if name in VALID_RANGES:
        low, high = VALID_RANGES[name]
        return clean_in_range(c, low, high)
    return c
