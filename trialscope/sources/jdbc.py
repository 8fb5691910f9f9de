"""Pull a cohort's rows from a relational database over JDBC."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str],
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """A JDBC table as a DataFrame, read in parallel slices of a numeric column."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in properties.items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions))
    return reader.load()


def fetch_by_keys(source: DataFrame, keys: DataFrame | Sequence[str], on: str = "nct_id",
                  key_column: str | None = None) -> DataFrame:
    """Rows of ``source`` whose ``on`` value is one of ``keys``.

    A short list of values becomes an ``IN`` filter that the JDBC or Parquet
    source evaluates itself. A DataFrame of keys, read from ``key_column``,
    becomes a left semi join, which never brings the keys to the driver.
    """
    if not isinstance(keys, DataFrame):
        return source.where(F.col(on).isin(list(keys)))
    k = keys.select(F.col(key_column or on).alias("__key")).distinct()
    return source.join(k, source[on] == k["__key"], "left_semi")
