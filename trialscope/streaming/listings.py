"""Listing feed jobs: per-month counts, per-repository request totals and a de-duplicated store.

Counts are stateful streaming aggregations preceded by streaming
de-duplication: the de-duplication state holds each key once (listing ids,
or trial keys for distinct counts), so a copy arriving months later is
recognised, and late rows still update their month because no watermark
discards state. Sessions made by ``trialscope.session.build_session`` use
the RocksDB state store, so state beyond memory spills to local disk and is
checkpointed incrementally; a checkpoint must keep the provider it began with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trialscope.functions import utc_date
from trialscope.session import run_folder
from trialscope.streaming.feeds import latest_snapshot, read_feed, run_to_end, snapshot_sink

LISTING_COLUMNS = ("listing_id", "nct_id", "repository", "listed_at", "recorded_at", "requests")


def _month(df: DataFrame) -> DataFrame:
    return df.withColumn("month", F.trunc(utc_date("listed_at"), "month"))


def _start_tally(feed: DataFrame, keys: tuple[str, ...], measures: dict[str, tuple[Column, Column]], name: str,
                 store: str, checkpoint: str, available_now: bool) -> list[StreamingQuery]:
    """Maintain one table with the sums of several measures per ``keys``, each item counted once.

    ``measures`` maps a column to an item and its amount; rows with a null
    item don't count. One stream keeps all measures, so they always show the
    same arrivals, and one de-duplication serves them all.
    """
    counted = F.array(*[F.struct(F.lit(m).alias("measure"), item.cast("string").alias("item"),
                                 amount.cast("long").alias("amount")) for m, (item, amount) in measures.items()])
    items = feed.select(*keys, F.inline(counted)).where(F.col("item").isNotNull())
    sums = items.dropDuplicates([*keys, "measure", "item"]).groupBy(*keys).agg(*[
        F.coalesce(F.sum(F.when(F.col("measure") == m, F.col("amount"))), F.lit(0)).alias(m) for m in measures])
    w = (sums.writeStream.outputMode("complete").option("checkpointLocation", f"{checkpoint}/{name}")
         .foreachBatch(snapshot_sink(f"{store}/{name}")))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return [w.start()]


def _tally_table(spark: SparkSession, store: str, name: str, columns: str) -> DataFrame:
    """The newest snapshot of a tally; empty before the first arrival."""
    newest = latest_snapshot(spark, f"{store}/{name}")
    return spark.createDataFrame([], columns) if newest is None else spark.read.schema(columns).parquet(newest)


def start_listing_counts(feed: DataFrame, store: str, checkpoint: str, available_now: bool = True):
    """Maintain listings and distinct trials per (repository, listing month)."""
    return _start_tally(_month(feed), ("repository", "month"), {
        "listings": (F.col("listing_id"), F.lit(1)), "trials": (F.col("nct_id"), F.lit(1)),
    }, "counts_by_month", store, checkpoint, available_now)


def listing_counts_table(spark: SparkSession, store: str) -> DataFrame:
    return _tally_table(spark, store, "counts_by_month", "repository string, month date, listings long, trials long")


def start_request_totals(feed: DataFrame, store: str, checkpoint: str, available_now: bool = True):
    """Maintain listed trials, data requests and requested trials per repository."""
    return _start_tally(feed, ("repository",), {
        "listed_trials": (F.col("nct_id"), F.lit(1)), "requests": (F.col("listing_id"), F.col("requests")),
        "requested_trials": (F.when(F.col("requests") > 0, F.col("nct_id")), F.lit(1)),
    }, "request_totals", store, checkpoint, available_now)


def request_totals_table(spark: SparkSession, store: str) -> DataFrame:
    return _tally_table(spark, store, "request_totals",
                        "repository string, listed_trials long, requests long, requested_trials long")


def start_monthly_requests(feed: DataFrame, store: str, checkpoint: str, available_now: bool = True):
    """Maintain data requests per (repository, listing month)."""
    return _start_tally(_month(feed), ("repository", "month"), {"requests": (F.col("listing_id"), F.col("requests"))},
                        "requests_by_month", store, checkpoint, available_now)


def monthly_requests_table(spark: SparkSession, store: str) -> DataFrame:
    return _tally_table(spark, store, "requests_by_month", "repository string, month date, requests long")


def start_listing_ingest(feed: DataFrame, store: str, checkpoint: str, available_now: bool = True):
    """Append each listing once to the stored table at ``store``.

    Streaming de-duplication on ``listing_id`` passes every listing once; each
    micro-batch is written to its own ``batch`` partition with overwrite, so
    a batch replayed after a failure replaces its earlier partial output
    instead of appending a second copy.
    """
    unique = feed.dropDuplicates(["listing_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select(*LISTING_COLUMNS).write.mode("overwrite").parquet(f"{store}/batch={batch_id}")

    w = (unique.writeStream.outputMode("append").option("checkpointLocation", f"{checkpoint}/ingest")
         .foreachBatch(write))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return [w.start()]


def stored_listings(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(store).select(*LISTING_COLUMNS)


# ---------------------------------------------------------------- jobs


def _feed(spark: SparkSession, root: str) -> DataFrame:
    return read_feed(spark, f"{root.rstrip('/')}/repo_listings.parquet", "repo_listings", max_files_per_trigger=100)


def listing_stream_counts_job(spark: SparkSession, root: str) -> DataFrame:
    base = run_folder(spark, "listing_stream_counts")
    run_to_end(start_listing_counts(_feed(spark, root), f"{base}/store", f"{base}/checkpoint"))
    return listing_counts_table(spark, f"{base}/store")


def request_totals_stream_job(spark: SparkSession, root: str) -> DataFrame:
    base = run_folder(spark, "request_totals_stream")
    run_to_end(start_request_totals(_feed(spark, root), f"{base}/store", f"{base}/checkpoint"))
    return request_totals_table(spark, f"{base}/store")


def listing_requests_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    base = run_folder(spark, "listing_requests_by_month")
    run_to_end(start_monthly_requests(_feed(spark, root), f"{base}/store", f"{base}/checkpoint"))
    return monthly_requests_table(spark, f"{base}/store")


def listing_ingest_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    base = run_folder(spark, "listing_ingest_dedup")
    run_to_end(start_listing_ingest(_feed(spark, root), f"{base}/store", f"{base}/checkpoint"))
    return stored_listings(spark, f"{base}/store")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over a view of the whole listing feed: what the stored
# tables hold once every row has arrived.

LISTING_STREAM_COUNTS_SQL = """
SELECT repository, CAST(date_trunc('month', timezone('UTC', listed_at)) AS DATE) AS month,
       count(DISTINCT listing_id)::BIGINT AS listings, count(DISTINCT nct_id)::BIGINT AS trials
FROM repo_listings GROUP BY ALL"""
LISTING_REQUESTS_BY_MONTH_SQL = """
SELECT repository, CAST(date_trunc('month', timezone('UTC', listed_at)) AS DATE) AS month,
       coalesce(sum(requests), 0)::BIGINT AS requests
FROM (SELECT DISTINCT ON (listing_id) * FROM repo_listings) GROUP BY ALL"""
REQUEST_TOTALS_STREAM_SQL = """
WITH l AS (SELECT DISTINCT ON (listing_id) * FROM repo_listings)
SELECT repository, count(DISTINCT nct_id)::BIGINT AS listed_trials, coalesce(sum(requests), 0)::BIGINT AS requests,
       count(DISTINCT nct_id) FILTER (WHERE requests > 0)::BIGINT AS requested_trials
FROM l GROUP BY repository"""
LISTING_INGEST_DEDUP_SQL = """
SELECT DISTINCT ON (listing_id) listing_id, nct_id, repository, listed_at, recorded_at, requests FROM repo_listings"""
