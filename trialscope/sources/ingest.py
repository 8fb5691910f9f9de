"""Load a registry snapshot with declared schemas, check it, store it as a typed bundle.

Every table must carry each declared column in a type that reads as the
declared one (equal, or a lossless widening such as int to long); anything
else fails the job before a row is written. Rows breaking a never-null
promise go to a quarantine table with the rule they failed; all other rows,
repeats included, are stored unchanged. Rerunning on the same snapshot
overwrites the bundle with the same tables.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialscope.schemas import REQUIRED, SCHEMAS
from trialscope.sources.files import save_counted

# Source types that read losslessly as a declared type.
WIDENINGS = {
    (T.IntegerType(), T.LongType()), (T.ShortType(), T.IntegerType()), (T.ShortType(), T.LongType()),
    (T.ByteType(), T.IntegerType()), (T.ByteType(), T.LongType()), (T.FloatType(), T.DoubleType()),
    (T.IntegerType(), T.DoubleType()), (T.TimestampNTZType(), T.TimestampType()),
}


class LostRows(RuntimeError):
    """A table was stored with other rows than were read."""


class SchemaMismatch(ValueError):
    """A snapshot table lacks a declared column or holds it in an unreadable type."""


def check_schema(name: str, actual: T.StructType, declared: T.StructType) -> None:
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in declared.fields:
        if f.name not in found:
            problems.append(f"missing column {f.name}")
        elif found[f.name] != f.dataType and (found[f.name], f.dataType) not in WIDENINGS:
            problems.append(f"{f.name} is {found[f.name].simpleString()}, declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def failed_rule(required: tuple[str, ...]) -> Column:
    """The first never-null promise a row breaks, as text; null when it keeps them all."""
    expr = None
    for c in required:
        msg = F.lit(f"{c} is null")
        expr = F.when(F.col(c).isNull(), msg) if expr is None else expr.when(F.col(c).isNull(), msg)
    return expr if expr is not None else F.lit(None).cast("string")


def typed_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    df = spark.read.parquet(path)
    declared = SCHEMAS[name]
    check_schema(name, df.schema, declared)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])


def ingest_snapshot(spark: SparkSession, root: str, bundle: str,
                    names: tuple[str, ...] = tuple(SCHEMAS), parallel: int = 4) -> DataFrame:
    """Check and store each table of the snapshot at ``root`` under ``bundle``.

    Layout: ``bundle/tables/<name>`` and ``bundle/quarantine/<name>`` (with a
    ``failed_rule`` column). All schemas are checked before anything is
    written. Tables are independent, so up to ``parallel`` of them are written
    at once from separate threads (Spark runs their jobs concurrently).
    Returns one row per table with read, stored and quarantined counts. Rows
    are counted as they are read from the snapshot and as they are written, so
    a lost row shows, and raises ``LostRows``.
    """
    root, bundle = root.rstrip("/"), bundle.rstrip("/")
    typed = {n: typed_table(spark, f"{root}/{n}.parquet", n) for n in names}

    def store(name: str) -> tuple[str, int, int, int]:
        rule, read = failed_rule(REQUIRED.get(name, ())), Observation()
        df = typed[name].observe(read, F.count(F.lit(1)).alias("rows"))
        stored = save_counted(df.where(rule.isNull()), f"{bundle}/tables/{name}")
        bad = typed[name].withColumn("failed_rule", rule).where(F.col("failed_rule").isNotNull())
        quarantined = save_counted(bad, f"{bundle}/quarantine/{name}")
        rows = read.get.get("rows", 0)
        if rows != stored + quarantined:
            raise LostRows(f"{name}: {rows} rows read, {stored} stored and {quarantined} set aside")
        return name, rows, stored, quarantined

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        counts = list(pool.map(store, typed))
    return spark.createDataFrame(
        counts, "table_name string, rows_read long, rows_stored long, rows_quarantined long")


def registry_snapshot_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    from trialscope.session import run_folder
    return ingest_snapshot(spark, root, run_folder(spark, "registry_snapshot_ingest"))
