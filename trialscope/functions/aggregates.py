"""Aggregate expressions with strict and three-valued semantics.

A *strict* sum or mean is null as soon as one input is null; an empty group
sums to 0. The boolean aggregates are three-valued: ``any_true`` is true if
any input is true, else null if any is null, else false.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_sum(c: Column | str) -> Column:
    """Sum that is null when any input is null; 0 for an empty group."""
    c = _col(c)
    return F.when(F.count(c) == F.count(F.lit(1)), F.coalesce(F.sum(c), F.lit(0)))


def strict_mean(c: Column | str) -> Column:
    """Mean that is null when any input is null (or the group is empty)."""
    c = _col(c)
    return F.when(F.count(c) == F.count(F.lit(1)), F.avg(c))


def _encode(c: Column) -> Column:
    # false < null < true, so max gives "any" and min gives "all".
    return F.when(c, F.lit(2)).when(~c, F.lit(0)).otherwise(F.lit(1))


def _decode(code: Column) -> Column:
    return F.when(code == 2, F.lit(True)).when(code == 0, F.lit(False))


def any_true(c: Column | str) -> Column:
    """Three-valued OR over a group: true wins, then null, then false."""
    return _decode(F.max(_encode(_col(c))))


def all_true(c: Column | str) -> Column:
    """Three-valued AND over a group: false wins, then null, then true."""
    return _decode(F.min(_encode(_col(c))))


def count_true(c: Column | str, strict: bool = True) -> Column:
    """Number of true values; with ``strict`` null as soon as one input is null."""
    c = _col(c)
    n = F.count_if(c)
    return F.when(F.count(c) == F.count(F.lit(1)), n) if strict else n


def n_distinct(*cols: Column | str) -> Column:
    """Exact distinct count in which null is a value of its own."""
    return F.count_distinct(F.struct(*[_col(c) for c in cols]))
