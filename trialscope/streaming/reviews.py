"""Current review decisions maintained from the review log feed.

Streaming de-duplication on ``review_id`` passes every log row once. Kinds
that keep every decision (comparator reviews) are appended: each micro-batch
writes its rows to ``appended/batch=<id>``. Kinds where the newest decision
wins (one row per subject) are merged with the previous newest-decision table
into a new snapshot, ``latest/snapshot=<id>``, so a batch costs the size of
that small table rather than the whole log. Both outputs of a batch depend
only on earlier batches and on the batch itself, so a batch replayed after a
stop rewrites the same files: a restarted job ends with the same table as an
uninterrupted one. Readers take all appended batches and the newest
completed snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.operators.relational import first_per_group
from trialscope.session import path_exists, run_folder
from trialscope.streaming.feeds import latest_snapshot, read_feed, run_to_end

DECISION_COLUMNS = ("review_id", "kind", "subject", "decision", "arms_looked_up", "note", "reviewed_at")
# Review kinds where only the newest decision per subject stands.
LATEST_WINS_KINDS = ("race_label", "mechanism", "sponsor_policy")


def current_decisions(rows: DataFrame, latest_wins: tuple[str, ...] = LATEST_WINS_KINDS) -> DataFrame:
    """Newest decision per (kind, subject) for the latest-wins kinds (ties to the
    larger review id); every distinct row of the other kinds."""
    once = rows.select(*DECISION_COLUMNS).dropDuplicates(["review_id"])
    keyed = once.where(F.col("kind").isin(list(latest_wins)))
    newest = first_per_group(keyed, ["kind", "subject"], [F.desc("reviewed_at"), F.desc("review_id")])
    others = once.where(~F.col("kind").isin(list(latest_wins)))
    return newest.unionByName(others)


def start_decision_upsert(feed: DataFrame, store: str, checkpoint: str, available_now: bool = True,
                          latest_wins: tuple[str, ...] = LATEST_WINS_KINDS):
    """Upsert each micro-batch of log rows into the current-decisions table at ``store``."""
    spark = feed.sparkSession
    unique = feed.select(*DECISION_COLUMNS).dropDuplicates(["review_id"])

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch.where(~F.col("kind").isin(list(latest_wins))).write.mode("overwrite") \
            .parquet(f"{store}/appended/batch={batch_id}")
        keyed = batch.where(F.col("kind").isin(list(latest_wins)))
        if keyed.isEmpty():
            return
        prior = latest_snapshot(spark, f"{store}/latest", before=batch_id)
        if prior is not None:
            keyed = spark.read.parquet(prior).select(*DECISION_COLUMNS).unionByName(keyed)
        current_decisions(keyed, latest_wins).write.mode("overwrite") \
            .parquet(f"{store}/latest/snapshot={batch_id}")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # two outputs and a test read it
        try:
            merge(batch, batch_id)
        finally:
            batch.unpersist()

    w = unique.writeStream.option("checkpointLocation", f"{checkpoint}/decisions").foreachBatch(upsert)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return [w.start()]


def stored_decisions(spark: SparkSession, store: str) -> DataFrame:
    from trialscope.schemas import SCHEMAS
    empty = spark.createDataFrame([], SCHEMAS["review_log"]).select(*DECISION_COLUMNS)
    parts = []
    if path_exists(spark, f"{store}/appended"):
        parts.append(spark.read.parquet(f"{store}/appended").select(*DECISION_COLUMNS))
    snap = latest_snapshot(spark, f"{store}/latest")
    if snap is not None:
        parts.append(spark.read.parquet(snap).select(*DECISION_COLUMNS))
    out = empty
    for p in parts:
        out = out.unionByName(p)
    return out


def review_decisions_current_job(spark: SparkSession, root: str) -> DataFrame:
    base = run_folder(spark, "review_decisions_current")
    feed = read_feed(spark, f"{root.rstrip('/')}/review_log.parquet", "review_log", max_files_per_trigger=100)
    run_to_end(start_decision_upsert(feed, f"{base}/store", f"{base}/checkpoint"))
    return stored_decisions(spark, f"{base}/store")


# ---------------------------------------------------------------- reference SQL
# DuckDB statement over a view of the whole review log.

REVIEW_DECISIONS_CURRENT_SQL = """
WITH once AS (SELECT DISTINCT ON (review_id) review_id, kind, subject, decision, arms_looked_up, note, reviewed_at
              FROM review_log)
SELECT review_id, kind, subject, decision, arms_looked_up, note, reviewed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY kind, subject ORDER BY reviewed_at DESC, review_id DESC) AS rn
  FROM once WHERE kind IN ('race_label', 'mechanism', 'sponsor_policy')) WHERE rn = 1
UNION ALL
SELECT * FROM once WHERE kind NOT IN ('race_label', 'mechanism', 'sponsor_policy')"""
