"""A text corpus prepared for training: filter, de-duplicate, decontaminate, mix, write tokens.

Each stage takes the documents that the stage before it kept and a folder of
tables with ``documents``, ``labels`` and ``benchmark``. All stages but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialscope.llm import decontamination, mixing, simhash, tokens, toxicity
from trialscope.llm.common import stored, table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def with_row_keys(docs: DataFrame) -> DataFrame:
    """Documents with ``row_key``, which no two rows share.

    It is the ``doc_id`` for the first row of each id. Further rows of an id
    and rows without one get a hash above 2^62, so they rank after the others.
    The keys depend only on the rows, so reruns agree.
    """
    content = F.xxhash64(*COLUMNS)
    same = Window.partitionBy("doc_id", F.when(F.col("doc_id").isNull(), F.col("content"))).orderBy("content")
    hashed = F.shiftrightunsigned(F.xxhash64("content", "doc_id", "nth"), 2).bitwiseOR(F.lit(1 << 62))
    first = F.col("doc_id").isNotNull() & (F.col("nth") == 1)
    return stored(docs.select(*COLUMNS, content.alias("content")).withColumn("nth", F.row_number().over(same))
                  .select(*COLUMNS, F.when(first, F.col("doc_id")).otherwise(hashed).alias("row_key")), "row_keys")


def _by_key(keyed: DataFrame) -> DataFrame:
    """The same rows with their key in place of the id."""
    return keyed.withColumn("doc_id", F.col("row_key")).drop("row_key")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below the threshold."""
    scored = toxicity.score_toxicity(docs.select(*COLUMNS), toxicity.learn_from_tables(spark, sf_dir))
    return scored.where(F.col("score") < toxicity.THRESHOLD).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of every group of near duplicates, the one with the smallest id; rows without an id come last."""
    keyed = with_row_keys(docs)
    first = stored(simhash.near_duplicates(_by_key(keyed)).where(F.col("doc_id") == F.col("component_id"))
                   .select(F.col("doc_id").alias("row_key")), "simhash")
    return keyed.join(first, "row_key", "left_semi").select(*COLUMNS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    keyed = with_row_keys(docs)
    leaks = stored(decontamination.benchmark_matches(_by_key(keyed), table(spark, sf_dir, "benchmark"))
                   .select(F.col("doc_id").alias("row_key")).distinct(), "decontamination")
    return keyed.join(leaks, "row_key", "left_anti").select(*COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, so one that it takes twice is there twice."""
    keyed = with_row_keys(docs)
    taken = stored(mixing.mix_sources(_by_key(keyed)).where(F.col("copies") > 0)
                   .select(F.col("doc_id").alias("row_key"), "copies"), "mixing")
    return (keyed.join(taken, "row_key")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*COLUMNS))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token counts, positions, checksums and shard of every document, read back from the shards."""
    return tokens.token_output(docs, tokens.default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mix", mix_to_weights),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents of ``sf_dir``, each stored before the next begins."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline_{name}")
    return docs
