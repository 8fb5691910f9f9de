"""File sources and sinks: headed CSV and TSV, line files, Parquet tables and bundles."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _blank_to_null(df: DataFrame) -> DataFrame:
    """A quoted empty CSV field reads as an empty string; treat it as missing."""
    exprs = [F.when(F.col(f.name) != "", F.col(f.name)).alias(f.name)
             if isinstance(f.dataType, T.StringType) else F.col(f.name)
             for f in df.schema.fields]
    return df.select(*exprs)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             sep: str = ",", null_value: str = "NA", multiline: bool = True,
             corrupt_column: str | None = None) -> DataFrame:
    """Read headed delimited text; empty fields and ``null_value`` become null.

    ``corrupt_column`` names a text column of ``schema`` that takes the whole
    line where the number of fields is wrong. The header must then match the
    schema in every file.

    Pass ``schema`` in production: inference costs an extra pass over the data.
    ``multiline`` keeps quoted free text with line breaks in one record.
    """
    reader = (spark.read.option("header", True).option("sep", sep)
              .option("nullValue", null_value).option("escape", '"')
              .option("multiLine", multiline))
    if corrupt_column:
        reader = reader.option("columnNameOfCorruptRecord", corrupt_column).option("enforceSchema", False)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return _blank_to_null(reader.csv(path))


def read_tsv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             null_value: str = "NA") -> DataFrame:
    """Read tab-separated text, whatever the file extension."""
    return read_csv(spark, path, schema=schema, sep="\t", null_value=null_value)


def _flatten_for_text(df: DataFrame) -> DataFrame:
    """CSV cannot hold arrays: join them with '; ' first."""
    exprs = [F.array_join(F.col(f.name), "; ").alias(f.name)
             if isinstance(f.dataType, T.ArrayType) else F.col(f.name)
             for f in df.schema.fields]
    return df.select(*exprs)


def write_csv(df: DataFrame, path: str, null_value: str = "NA", single_file: bool = False,
              mode: str = "overwrite") -> str:
    """Write a headed CSV folder; nulls are written as ``null_value``.

    ``single_file`` coalesces to one part file for spreadsheet users; use it
    only for report-sized outputs, since one task then writes everything.
    """
    out = _flatten_for_text(df)
    if single_file:
        out = out.coalesce(1)
    (out.write.mode(mode).option("header", True).option("nullValue", null_value)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("emptyValue", "" if null_value == "" else '""').option("escape", '"').csv(path))
    return path


def write_lines(df: DataFrame, column: str, path: str, mode: str = "overwrite") -> str:
    """Write one string per line from ``column``."""
    df.select(F.col(column).cast("string").alias("value")).write.mode(mode).text(path)
    return path


def save_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = (),
               mode: str = "overwrite") -> str:
    """Store a typed snapshot of one table as Parquet, optionally partitioned."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def save_counted(df: DataFrame, path: str, mode: str = "overwrite") -> int:
    """Store one table as Parquet and return its number of rows, counted while they are written."""
    seen = Observation()
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode(mode).parquet(path)
    return seen.get.get("rows", 0)


def load_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def save_bundle(tables: dict[str, DataFrame], root: str, mode: str = "overwrite") -> dict[str, str]:
    """Store several named tables together: one Parquet folder per name."""
    root = root.rstrip("/")
    return {name: save_table(df, f"{root}/{name}", mode=mode) for name, df in tables.items()}


def load_bundle(spark: SparkSession, root: str, names: tuple[str, ...]) -> dict[str, DataFrame]:
    root = root.rstrip("/")
    return {name: spark.read.parquet(f"{root}/{name}") for name in names}


def save_buckets(tables: Mapping[str, DataFrame], root: str, key: str, buckets: int | None = None) -> None:
    """Store tables that share a key in equally many buckets by it, below ``root``.

    Grouping by the key and joining on it then needs no shuffle. Each bucket
    is one file, so choose ``buckets`` (by default the session's shuffle
    partitions) for the largest table.
    """
    root = root.rstrip("/")
    for name, df in tables.items():
        n = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        (df.repartition(n, key).write.bucketBy(n, key).sortBy(key).format("parquet").mode("overwrite")
         .option("path", f"{root}/{name}").saveAsTable(_bucket_table(f"{root}/{name}")))
    layout = next(iter(tables.values())).sparkSession.createDataFrame([(key, n)], "key string, buckets int")
    layout.coalesce(1).write.mode("overwrite").parquet(f"{root}/_layout")


def _bucket_table(path: str) -> str:
    return f"buckets_{hashlib.sha256(path.encode()).hexdigest()[:24]}"


def load_buckets(spark: SparkSession, root: str, names: tuple[str, ...]) -> dict[str, DataFrame]:
    """Tables stored by ``save_buckets``, also by another session.

    Spark keeps bucket layouts in its catalog only, so a session that doesn't
    know the tables yet declares them again.
    """
    root, out = root.rstrip("/"), {}
    key, n = spark.read.parquet(f"{root}/_layout").first()
    for name in names:
        table, path = _bucket_table(f"{root}/{name}"), f"{root}/{name}"
        if not spark.catalog.tableExists(table):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema)
            spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet CLUSTERED BY (`{key}`) SORTED BY (`{key}`) "
                      f"INTO {n} BUCKETS LOCATION '{path}'")
        out[name] = spark.table(table)
    return out
