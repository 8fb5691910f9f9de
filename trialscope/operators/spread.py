"""Joins of one row per key back to many rows, without a task that holds a whole hot key.

A plain join sends all rows of a key to one task. Here, a key that holds more
than its share of the rows is cut into slots. The row that belongs to the key
is copied once for each slot, and the many rows are dealt over the slots.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SLOT, _SLOTS = "__slot", "__slots"
# Slots for each task's share of the rows; several small slots fill tasks more evenly than one.
_FINENESS = 4


def hot_keys(counts: DataFrame, by: Sequence[str], rows: str, tasks: int) -> DataFrame:
    """Keys with over a ``tasks``-th of all rows, and into how many slots each is cut.

    There are fewer than ``tasks`` such keys, so the result can be broadcast.
    ``counts`` has one row per key, with its number of ``rows``.
    """
    total = counts.agg(F.sum(rows).alias("__all_rows"))
    share = F.col(rows) * tasks / F.col("__all_rows")
    return (counts.crossJoin(F.broadcast(total)).where(share > 1)
            .select(*[F.col(c).alias(f"__hot_{c}") for c in by], F.ceil(share * _FINENESS).cast("int").alias(_SLOTS)))


def join_back(df: DataFrame, per_key: DataFrame, by: Sequence[str], how: str = "left", rows: str = "__rows",
              counts: DataFrame | None = None, tasks: int | None = None) -> DataFrame:
    """Join ``per_key``, which has one row per key, to the rows of ``df``.

    ``rows`` is the column with the number of rows that ``df`` has of a key.
    It is in ``per_key``, where it often comes from the same aggregation, or
    in ``counts``, and is dropped. Rows with a null key match nothing, but are
    spread too. ``how`` is ``left`` or ``inner``. ``tasks`` is by default the
    number of shuffle partitions.

    A row's slot depends on its content and on the task that reads it, so it
    is the same when a lost task runs again, and equal rows in different
    tasks are spread too.
    """
    tasks = tasks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot = F.broadcast(hot_keys(per_key if counts is None else counts, by, rows, tasks))
    same = lambda side: reduce(lambda a, b: a & b, [side[c].eqNullSafe(hot[f"__hot_{c}"]) for c in by])
    drop = [f"__hot_{c}" for c in by] + [_SLOTS]
    slots = F.coalesce(F.col(_SLOTS), F.lit(1))
    kept = per_key.drop(rows)
    copies = kept.join(hot, same(kept), "left").withColumn(
        _SLOT, F.explode(F.sequence(F.lit(0), slots - 1))).drop(*drop)
    place = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]) + F.spark_partition_id()
    dealt = df.join(hot, same(df), "left").withColumn(_SLOT, F.pmod(place, slots).cast("int")).drop(*drop)
    return dealt.join(copies, [*by, _SLOT], how).drop(_SLOT)
