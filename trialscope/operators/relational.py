"""Relational verbs whose semantics Spark does not give directly.

Joins on keys that may be null match null to null; "first" always means first
under an explicit order; membership flags never fan rows out.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialscope.operators.spread import join_back
from trialscope.session import ensure_checkpoint_dir


def _cols(cols: Iterable[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def natural_join(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on every shared column name, null keys matching each other."""
    shared = [c for c in left.columns if c in right.columns]
    if not shared:
        raise ValueError("natural_join needs at least one shared column")
    r = right.select(*[F.col(c).alias(f"__r_{c}") if c in shared else F.col(c) for c in right.columns])
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(r[f"__r_{c}"]) for c in shared])
    return left.join(r, cond, how).drop(*[f"__r_{c}" for c in shared])


def flag_membership(df: DataFrame, key: str, ids: DataFrame, name: str,
                    id_column: str | None = None, spread: bool = False) -> DataFrame:
    """Add a boolean ``name``: whether ``df[key]`` occurs in ``ids``; never fans out.

    Pass ``spread`` where one key may hold a large share of the rows. They
    are then counted first and dealt over several tasks.
    """
    if spread:
        hits = ids.select(F.col(id_column or key).alias(key)).distinct().withColumn("__hit", F.lit(True))
        counts = df.groupBy(key).agg(F.count("*").alias("__rows"))
        return join_back(df, hits, [key], counts=counts).withColumn(
            name, F.coalesce("__hit", F.lit(False))).drop("__hit")
    k = ids.select(F.col(id_column or key).alias("__id")).distinct().withColumn("__hit", F.lit(True))
    return (df.join(k, df[key] == k["__id"], "left")
            .withColumn(name, F.coalesce(F.col("__hit"), F.lit(False))).drop("__id", "__hit"))


def first_per_group(df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str]) -> DataFrame:
    """The first row of each group under ``order_by`` (end it with a unique tie-break).

    ``row_number() == 1`` lets Spark insert a partial per-group limit before
    the shuffle, so only one candidate per group and partition is moved.
    """
    w = Window.partitionBy(*by).orderBy(*_cols(order_by))
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def distinct_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]) -> DataFrame:
    """First whole row per key under an explicit order (not ``dropDuplicates``, which picks any)."""
    return first_per_group(df, keys, order_by)


def lookup_first(df: DataFrame, dim: DataFrame, on: tuple[str, str], value: str,
                 order_by: Sequence[Column | str], alias: str | None = None,
                 how: str = "left") -> DataFrame:
    """Attach the first ``value`` of ``dim`` per key (null when none matches).

    ``on`` is ``(df_column, dim_column)``. The dimension is reduced to one row
    per key before the join, so the join cannot fan out.
    """
    left_key, dim_key = on
    first = first_per_group(dim, [dim_key], order_by).select(
        F.col(dim_key).alias("__k"), F.col(value).alias(alias or value))
    return df.join(first, df[left_key] == first["__k"], how).drop("__k")


def prefix_join(df: DataFrame, code: str, n: int, dim: DataFrame, dim_code: str,
                value: str, order_by: Sequence[Column | str], prefix_name: str,
                alias: str | None = None) -> DataFrame:
    """Join a code's ``n``-character ancestor to its first label; unlabelled rows drop out."""
    with_prefix = df.withColumn(prefix_name, F.substring(F.col(code), 1, n))
    return lookup_first(with_prefix, dim, (prefix_name, dim_code), value, order_by, alias, how="inner")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Append by column name, filling absent columns with nulls; duplicates kept."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def union_tagged(named: dict[str, DataFrame | None], tag: str) -> DataFrame:
    """Append the inputs and record each row's source name in ``tag``; ``None`` inputs are skipped."""
    parts = [df.withColumn(tag, F.lit(name)) for name, df in named.items() if df is not None]
    return union_by_name(*parts)


def union_distinct(*dfs: DataFrame) -> DataFrame:
    return union_by_name(*dfs).distinct()


def share_of_group(df: DataFrame, by: Sequence[str], col: str, name: str) -> DataFrame:
    """``col`` over its group's strict total (null when a member is null or the total is 0).

    The total comes from an aggregate joined back rather than a window. A
    group holding a large share of the rows is combined map-side first, and
    its rows are then dealt over several tasks.
    """
    totals = df.groupBy(*by).agg(
        F.when(F.count(col) == F.count(F.lit(1)), F.sum(col)).alias("__total"), F.count("*").alias("__rows"))
    return join_back(df, totals, by).withColumn(
        name, F.try_divide(F.col(col), F.col("__total"))).drop("__total")


def share_of_total(df: DataFrame, col: str, name: str, scale: float = 1.0) -> DataFrame:
    """``scale * col / total`` where total is the table's strict sum of ``col``.

    The total is a one-row aggregate, broadcast to every task.
    """
    total = df.agg(F.when(F.count(col) == F.count(F.lit(1)), F.sum(col)).alias("__total"))
    return (df.crossJoin(F.broadcast(total))
            .withColumn(name, F.try_divide(F.lit(float(scale)) * F.col(col), F.col("__total")))
            .drop("__total"))


def count_by(df: DataFrame, by: Sequence[str], name: str = "n", sort: bool = False,
             drop_null: bool = False) -> DataFrame:
    """Frequency table; ``drop_null`` omits groups with a null key, ``sort`` puts the largest first."""
    src = df.dropna(subset=list(by)) if drop_null else df
    out = src.groupBy(*by).agg(F.count(F.lit(1)).alias(name))
    return out.orderBy(F.desc(name), *[F.asc_nulls_last(c) for c in by]) if sort else out


def sorted_values(df: DataFrame, by: Sequence[str], col: str, name: str,
                  sep: str | None = None) -> DataFrame:
    """Sorted distinct non-null values per group, as an array or one joined string."""
    arr = F.array_sort(F.collect_set(F.col(col)))
    return df.groupBy(*by).agg((F.array_join(arr, sep) if sep is not None else arr).alias(name))


def pivot_wide(df: DataFrame, by: Sequence[str], key: str, value: str,
               values: Sequence[str] | None = None) -> DataFrame:
    """Long to wide with sorted key columns; absent cells are null.

    Passing ``values`` avoids the extra job Spark runs to discover them.
    """
    g = df.groupBy(*by)
    keys = sorted(values) if values is not None else None
    return (g.pivot(key, keys) if keys is not None else g.pivot(key)).agg(F.first(value))


def unpivot_long(df: DataFrame, ids: Sequence[str], cols: Sequence[str], variable: str,
                 value: str) -> DataFrame:
    """Wide to long, keeping null values."""
    return df.unpivot(list(ids), list(cols), variable, value)


def dense_index(df: DataFrame, order_by: Sequence[Column | str], name: str,
                num_partitions: int | None = None, kind: str = "int") -> DataFrame:
    """Number the rows 1..N without gaps in ``order_by`` order, without one-task windows.

    Pass ``kind="long"`` where there may be more than 2,147,483,647 rows; an
    ``int`` that can't hold them raises an error.

    The rows are range-partitioned on the sort keys into an explicit number of
    partitions and sorted within each, so partition order is key order. Each
    row's position inside its partition is read off a monotonically
    increasing id. That layout is checkpointed once to the shared checkpoint
    folder: the sampled range boundaries and ids are then fixed, an executor
    lost later re-reads files instead of recomputing the input, and every
    consumer of the numbered rows reads the same files. The row counts of all
    earlier partitions (a table of one row per partition) are broadcast and
    added.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    keys = _cols(order_by)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid_out = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
                .withColumn("__pid", F.spark_partition_id())
                .withColumn("__mid", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    counts = laid_out.groupBy("__pid").agg(F.count(F.lit(1)).alias("__cnt"))
    w = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__pid", F.coalesce(F.sum("__cnt").over(w), F.lit(0)).alias("__off"))
    local = F.col("__mid") - F.shiftleft(F.col("__pid").cast("long"), 33)
    return (laid_out.join(F.broadcast(offsets), "__pid")
            .withColumn(name, (F.col("__off") + local + 1).cast(kind))
            .drop("__pid", "__mid", "__off"))


def running_total(df: DataFrame, order_by: Sequence[Column | str], value: str, name: str) -> DataFrame:
    """Sum of ``value`` over all rows up to and including each, in ``order_by`` order.

    Laid out like ``dense_index``: ranges of rows are summed each for itself,
    and the totals of earlier ranges are added.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    keys = _cols(order_by)
    laid_out = (df.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *keys)
                .withColumn("__pid", F.spark_partition_id()).checkpoint(eager=True))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = laid_out.groupBy("__pid").agg(F.sum(value).alias("__sum")).select(
        "__pid", F.coalesce(F.sum("__sum").over(before), F.lit(0)).alias("__off"))
    upto = Window.partitionBy("__pid").orderBy(*keys).rowsBetween(Window.unboundedPreceding, 0)
    return (laid_out.withColumn(name, F.sum(value).over(upto)).join(F.broadcast(offsets), "__pid")
            .withColumn(name, F.col(name) + F.col("__off")).drop("__pid", "__off"))


def sort_rows(df: DataFrame, *keys: tuple[str, str] | str) -> DataFrame:
    """Multi-key sort with nulls last; a key is a name (ascending) or ``(name, "desc")``.

    End the keys with a unique tie-break where the order must be reproducible.
    """
    cols = []
    for k in keys:
        name, direction = (k, "asc") if isinstance(k, str) else k
        cols.append(F.desc_nulls_last(name) if direction == "desc" else F.asc_nulls_last(name))
    return df.orderBy(*cols)


def group_flag(df: DataFrame, by: Sequence[str], cond: Column, name: str, how: str = "any") -> DataFrame:
    """Put a group's three-valued any/all of ``cond`` on each of its rows.

    An aggregate joined back rather than a window, so a very large group is
    combined map-side and then dealt over several tasks.
    """
    from trialscope.functions.aggregates import all_true, any_true
    agg = (any_true if how == "any" else all_true)(cond)
    return join_back(df, df.groupBy(*by).agg(agg.alias(name), F.count("*").alias("__rows")), by)


def group_label(df: DataFrame, by: Sequence[str], col: str, name: str, sep: str = ", ") -> DataFrame:
    """Put a group's sorted distinct non-null values, joined by ``sep``, on each of its rows."""
    values = F.array_join(F.array_sort(F.collect_set(F.col(col))), sep)
    return join_back(df, df.groupBy(*by).agg(values.alias(name), F.count("*").alias("__rows")), by)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and continue from the files.

    Used where one intermediate feeds several branches of a plan, so the
    branches neither recompute it nor carry its lineage.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
