"""Streaming jobs stop and resume without counting a row twice or losing one."""

import duckdb
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from trialscope.streaming import listings as L
from trialscope.streaming import reviews as R
from trialscope.streaming.feeds import read_feed, run_to_end


def _split_feed(spark, src, order_col, parts=3):
    """Write the table as ``parts`` arrival files (one folder per arrival), oldest first."""
    df = spark.read.parquet(src)
    ranked = df.withColumn("__part", F.ntile(parts).over(Window.orderBy(order_col, "listing_id")))
    return [ranked.where(F.col("__part") == p).drop("__part") for p in range(1, parts + 1)]


def _write_arrival(df, dest, i):
    df.coalesce(1).write.mode("overwrite").parquet(f"{dest}/arrival_{i}")


def _feed_files(spark, dest):
    return read_feed(spark, f"{dest}/*", "repo_listings", max_files_per_trigger=1)


def test_listing_counts_resume_after_stop(spark, data_dir, scratch):
    src = f"{data_dir}/sf0.001/repo_listings.parquet"
    parts = _split_feed(spark, src, "recorded_at")
    feed_dir, store, ckpt = f"{scratch}/feed", f"{scratch}/store", f"{scratch}/ckpt"
    _write_arrival(parts[0], feed_dir, 0)
    _write_arrival(parts[1], feed_dir, 1)
    run_to_end(L.start_listing_counts(_feed_files(spark, feed_dir), store, ckpt))
    run_to_end(L.start_request_totals(_feed_files(spark, feed_dir), store, ckpt))
    run_to_end(L.start_monthly_requests(_feed_files(spark, feed_dir), store, ckpt))
    run_to_end(L.start_listing_ingest(_feed_files(spark, feed_dir), f"{store}/listings", ckpt))
    # A replayed arrival: the second file again, as a copy, plus the rest.
    _write_arrival(parts[1], feed_dir, 2)
    _write_arrival(parts[2], feed_dir, 3)
    run_to_end(L.start_listing_counts(_feed_files(spark, feed_dir), store, ckpt))
    run_to_end(L.start_request_totals(_feed_files(spark, feed_dir), store, ckpt))
    run_to_end(L.start_monthly_requests(_feed_files(spark, feed_dir), store, ckpt))
    run_to_end(L.start_listing_ingest(_feed_files(spark, feed_dir), f"{store}/listings", ckpt))
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW repo_listings AS SELECT * FROM read_parquet('{src}')")
    got = sorted(tuple(r) for r in L.listing_counts_table(spark, store).collect())
    assert got == sorted(tuple(r) for r in con.sql(L.LISTING_STREAM_COUNTS_SQL).fetchall())
    got = sorted(tuple(r) for r in L.request_totals_table(spark, store).collect())
    assert got == sorted(tuple(r) for r in con.sql(L.REQUEST_TOTALS_STREAM_SQL).fetchall())
    got = sorted(tuple(r) for r in L.monthly_requests_table(spark, store).collect())
    assert got == sorted(tuple(r) for r in con.sql(L.LISTING_REQUESTS_BY_MONTH_SQL).fetchall())
    stored = L.stored_listings(spark, f"{store}/listings")
    assert stored.count() == stored.select("listing_id").distinct().count()
    assert stored.count() == con.sql("SELECT count(DISTINCT listing_id) FROM repo_listings").fetchall()[0][0]


def test_review_upsert_restart_equals_single_run(spark, data_dir, scratch):
    src = f"{data_dir}/sf0.001/review_log.parquet"
    df = spark.read.parquet(src)
    cut = df.approxQuantile("review_id", [0.5], 0.0)[0]
    df.where(F.col("review_id") <= cut).write.parquet(f"{scratch}/feed/a")
    feed = read_feed(spark, f"{scratch}/feed/*", "review_log", max_files_per_trigger=1)
    run_to_end(R.start_decision_upsert(feed, f"{scratch}/store", f"{scratch}/ckpt"))
    df.where(F.col("review_id") > cut).write.parquet(f"{scratch}/feed/b")
    feed = read_feed(spark, f"{scratch}/feed/*", "review_log", max_files_per_trigger=1)
    run_to_end(R.start_decision_upsert(feed, f"{scratch}/store", f"{scratch}/ckpt"))
    resumed = sorted(tuple(r) for r in R.stored_decisions(spark, f"{scratch}/store").collect())
    single = sorted(tuple(r) for r in R.current_decisions(spark.read.parquet(src)).collect())
    assert resumed == single


def test_counts_of_one_feed_always_show_the_same_arrivals(spark, data_dir, scratch):
    parts = _split_feed(spark, f"{data_dir}/sf0.001/repo_listings.parquet", "recorded_at")
    assert L.listing_counts_table(spark, scratch).collect() == []
    for i, part in enumerate(parts):
        _write_arrival(part, f"{scratch}/feed", i)
    run_to_end(L.start_listing_counts(_feed_files(spark, f"{scratch}/feed"), f"{scratch}/store", f"{scratch}/ckpt"))
    folder, seen = f"{scratch}/store/counts_by_month", 0
    for i in range(3):  # every snapshot is a whole table of both counts
        rows = spark.read.parquet(f"{folder}/snapshot={i}").collect()
        assert all(r.listings >= r.trials > 0 for r in rows) and sum(r.listings for r in rows) > seen
        seen = sum(r.listings for r in rows)


def test_a_feed_without_a_declared_column_is_refused(spark, data_dir, scratch):
    spark.read.parquet(f"{data_dir}/sf0.001/repo_listings.parquet").drop("requests").write.parquet(f"{scratch}/feed/a")
    with pytest.raises(ValueError, match="requests"):
        _feed_files(spark, f"{scratch}/feed")
