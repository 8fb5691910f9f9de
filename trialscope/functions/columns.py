"""Scalar column helpers.

Spark's defaults differ from the analyses' rules in a few places: membership
tests must never be null, conditionals with a null condition must give null,
and percentages round half to even. Each helper states its rule.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from trialscope.presets import SMALL_WORDS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_in(c: Column | str, values: Iterable | None) -> Column:
    """Literal membership that is never null: a null value is not in the set.

    ``None`` means "no filter" (always true); an empty set matches nothing.
    The bare ``isin`` stays visible to the Parquet reader as a pushed filter.
    """
    if values is None:
        return F.lit(True)
    values = list(values)
    if not values:
        return F.lit(False)
    c = _col(c)
    return c.isNotNull() & c.isin(values)


def not_in(c: Column | str, values: Iterable) -> Column:
    """Negated membership that keeps nulls (SQL ``NOT IN`` would drop them)."""
    values = list(values)
    c = _col(c)
    if not values:
        return F.lit(True)
    return c.isNull() | ~c.isin(values)


def if_else(cond: Column, yes: Column, no: Column) -> Column:
    """Conditional whose null condition gives null rather than the else branch."""
    return F.when(cond, yes).when(~cond, no)


def recode(c: Column | str, mapping: Iterable[tuple[object, object]], default: object = None) -> Column:
    """Map values through ``mapping`` pairs; anything else becomes ``default``."""
    c = _col(c)
    expr = None
    for src, dst in mapping:
        expr = F.when(c == F.lit(src), F.lit(dst)) if expr is None else expr.when(c == F.lit(src), F.lit(dst))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def matches(c: Column | str, pattern: str, lower: bool = False) -> Column:
    """Unanchored regular-expression search; a null input gives null."""
    c = _col(c)
    if lower:
        c = F.lower(c)
    return c.rlike(pattern)


def code_prefix(c: Column | str, n: int) -> Column:
    """The ``n``-character ancestor of a hierarchical drug code."""
    return F.substring(_col(c), 1, n)


def code_length(c: Column | str) -> Column:
    return F.length(_col(c))


def paste(*cols: Column | str, sep: str = " ") -> Column:
    """Concatenate with ``sep``; a null part is written as the text ``NA``."""
    return F.concat_ws(sep, *[F.coalesce(_col(c).cast("string"), F.lit("NA")) for c in cols])


def display_label(c: Column | str, small_words: Iterable[str] = SMALL_WORDS) -> Column:
    """Underscores become spaces and each word is capitalised, except small
    words (``or``, ``and``, ...) that do not come first."""
    small = list(small_words)
    words = F.split(F.regexp_replace(_col(c), "_", " "), " ")

    def cap(w: Column, i: Column) -> Column:
        capped = F.concat(F.upper(F.substring(w, 1, 1)), F.substring(w, 2, 1 << 30))
        return F.when((i > 0) & w.isin(small), w).otherwise(capped)

    return F.array_join(F.transform(words, cap), " ")


def first_number(c: Column | str) -> Column:
    """The first run of ASCII digits as an integer; null when there is none."""
    run = F.regexp_extract(_col(c), r"([0-9]+)", 1)
    return F.when(run != "", run.try_cast("int"))


def last_number(c: Column | str, legacy: bool = True) -> Column:
    """The last run of ASCII digits in a text, as an integer.

    ``legacy=True`` reproduces the established reading, which lost trailing
    zeros (``Week 30`` gives 3, ``Week 100`` gives 1, a run of zeros 0);
    ``legacy=False`` gives the true last number. Null when there is no digit.
    """
    run = F.regexp_extract(_col(c), r"([0-9]+)[^0-9]*$", 1)
    if legacy:
        stripped = F.regexp_replace(run, "0+$", "")
        value = F.when(stripped == "", F.lit(0)).otherwise(stripped.try_cast("int"))
    else:
        value = run.try_cast("int")
    return F.when(run != "", value)


def truncating_divide(a: Column | str, b: Column | str) -> Column:
    """Integer quotient truncated toward zero; null when either side is null or ``b`` is 0."""
    a, b = _col(a), _col(b)
    return F.when(b != 0, F.try_divide(a.cast("long"), b.cast("long")).cast("long").cast("int"))


def percent(n: Column | str, total: Column | str, digits: int = 0) -> Column:
    """``100 * n / total`` rounded half to even; null for a zero or null total."""
    return F.bround(F.try_divide(F.lit(100.0) * _col(n), _col(total)), digits)


def norm_text(c: Column | str) -> Column:
    """Lower-cased, trimmed, runs of white space collapsed to one space."""
    collapsed = F.regexp_replace(F.lower(_col(c)), r"\s+", " ")
    return F.regexp_replace(collapsed, r"^ | $", "")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))
