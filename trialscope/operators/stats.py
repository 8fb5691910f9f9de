"""Distribution summaries: mean, sample SD, interpolated quantiles, box statistics, bins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialscope.operators.relational import running_total

DEFAULT_PROBS = (0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0)


def quantile_name(p: float) -> str:
    """Column name of a quantile: 0.1 -> q10, 1.0 -> q100, 0.0 -> q00."""
    return "q00" if p == 0 else f"q{round(p * 100):02d}"


def exact_quantiles(df: DataFrame, col: str, probs: Sequence[float], by: Sequence[str] = (),
                    names: Sequence[str] | None = None, bounded_groups: bool = False) -> DataFrame:
    """Exact quantiles interpolated linearly at position ``(n - 1) * p``, per group.

    Equal values are counted first, so a value that many rows share is one row
    from then on. Running totals of the counts in ``(group, value)`` order give
    each value the positions it covers, without gathering a group in one task,
    and only the values at the wanted positions are kept and interpolated.
    """
    names = list(names or [quantile_name(p) for p in probs])
    v = (df.where(F.col(col).isNotNull()).groupBy(*by, F.col(col).cast("double").alias("__v"))
         .agg(F.count(F.lit(1)).alias("__c")))
    ranked = running_total(v, [*by, "__v"], "__c", "__end")
    groups = ranked.groupBy(*by).agg(F.min(F.col("__end") - F.col("__c")).alias("__start"), F.sum("__c").alias("__n"))
    joined = ranked.join(F.broadcast(groups) if bounded_groups else groups, list(by)) if by else \
        ranked.crossJoin(F.broadcast(groups))
    last = F.col("__end") - F.col("__start") - 1
    covers = lambda x: x.between(last - F.col("__c") + 1, last)
    pos = [(F.col("__n") - 1) * F.lit(float(p)) for p in probs]
    lo = [F.floor(x) for x in pos]
    hi = [F.ceil(x) for x in pos]
    keep = None
    for a, b in zip(lo, hi):
        c = covers(a) | covers(b)
        keep = c if keep is None else keep | c
    near = joined.where(keep)
    aggs = []
    for i, (x, a, b) in enumerate(zip(pos, lo, hi)):
        lo_v = F.max(F.when(covers(a), F.col("__v")))
        hi_v = F.max(F.when(covers(b), F.col("__v")))
        frac = F.max(x - a)
        aggs.append((lo_v + (hi_v - lo_v) * frac).alias(names[i]))
    out = near.groupBy(*by).agg(*aggs) if by else near.agg(*aggs)
    return out


def describe_distribution(df: DataFrame, col: str, probs: Sequence[float] = DEFAULT_PROBS,
                          by: Sequence[str] = (), approx: bool = False,
                          accuracy: int = 10_000, bounded_groups: bool = False) -> DataFrame:
    """``n``, ``n_null``, mean, sample SD and quantiles of ``col``, globally or per group.

    Quantiles are interpolated linearly at position ``(n - 1) * p`` of the
    sorted non-null values. Null inputs are counted in ``n_null`` and left out
    of the statistics, which are all null for a group with no value. The exact
    quantiles come from ``exact_quantiles``, which never gathers a group in
    one task; ``approx=True`` uses a bounded-memory sketch instead
    (``percentile_approx``), whose answers are observed values.
    """
    c = F.col(col).cast("double")
    stats = [F.count(c).alias("n"), (F.count(F.lit(1)) - F.count(c)).alias("n_null"),
             F.avg(c).alias("mean"), F.stddev_samp(c).alias("sd")]
    names = [quantile_name(p) for p in probs]
    if approx:
        stats.append(F.percentile_approx(c, list(probs), accuracy).alias("__q"))
    agg = df.groupBy(*by).agg(*stats) if by else df.agg(*stats)
    if approx:
        return agg.select(*by, "n", "n_null", "mean", "sd",
                          *[F.col("__q")[i].cast("double").alias(n) for i, n in enumerate(names)])
    q = exact_quantiles(df, col, probs, by, names, bounded_groups)
    joined = agg.join(q, list(by), "left") if by else agg.crossJoin(q)
    return joined.select(*by, "n", "n_null", "mean", "sd", *[F.col(n).cast("double") for n in names])


def box_stats(df: DataFrame, by: Sequence[str], col: str, bounded_groups: bool = False) -> DataFrame:
    """Quartiles, whiskers at the furthest values within 1.5 IQR, and outlier counts per group.

    The per-group quartiles are joined back to the rows to find whiskers and
    outliers. When the number of groups is bounded (a category vocabulary),
    that one-row-per-group table is broadcast; otherwise it is shuffled.
    """
    c = F.col(col)
    quart = exact_quantiles(df, col, (0.25, 0.5, 0.75), by, ("q1", "median", "q3"), bounded_groups)
    right = F.broadcast(quart) if bounded_groups else quart
    joined = df.join(right, list(by), "inner")
    iqr = F.col("q3") - F.col("q1")
    lo_fence, hi_fence = F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr
    return joined.groupBy(*by).agg(
        F.count(c).alias("rows"), F.first("q1").alias("q1"), F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(c >= lo_fence, c)).cast("double").alias("lower"),
        F.max(F.when(c <= hi_fence, c)).cast("double").alias("upper"),
        F.count_if((c < lo_fence) | (c > hi_fence)).alias("outliers"))


def histogram(df: DataFrame, col: str, width: float = 1, name: str = "bin") -> DataFrame:
    """Row counts per bin of ``width``; each bin is labelled by its lower edge."""
    edge = F.floor(F.col(col) / F.lit(width)) * F.lit(width)
    if float(width).is_integer():
        edge = edge.cast("long")
    return df.where(F.col(col).isNotNull()).groupBy(edge.alias(name)).agg(F.count(F.lit(1)).alias("rows"))
