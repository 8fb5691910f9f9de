"""Frequent word n-grams of planned outcome measures, exact and approximate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.operators.text import frequent_ngram_counts, word_ngrams
from trialscope.sources.tables import RegistryTables

NGRAM_SIZES = tuple(range(2, 9))


def distinct_texts(df: DataFrame, col: str, by: tuple[str, ...] = ()) -> DataFrame:
    """Distinct non-null texts: each exact text counts once however often it repeats.

    The n-gram generator multiplies every text into many rows, which adaptive
    execution cannot foresee from the texts' size, so the distinct texts are
    spread over an explicit number of partitions (never coalesced) before it.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = df.where(F.col(col).isNotNull()).select(*by, F.col(col).alias("text")).distinct()
    return texts.repartition(n)


def frequent_ngrams(df: DataFrame, col: str = "measure", sizes: tuple[int, ...] = NGRAM_SIZES,
                    above: int = 10, by: tuple[str, ...] = ()) -> DataFrame:
    """N-grams occurring more than ``above`` times over the distinct texts.

    ``n`` counts occurrences over all texts; ``m`` is the share of all
    occurrences of that size, taken before the threshold is applied. With
    ``by``, texts are distinct within each group and counts and shares are
    per group.
    """
    return frequent_ngram_counts(distinct_texts(df, col, by), "text", sizes, above, by).select(
        *by, F.col("ngrams").cast("int"), "mygram", F.col("n").cast("long"), "m")


def approx_bigram_counts(df: DataFrame, col: str = "measure", support: float = 0.001,
                         error: float = 0.0005) -> DataFrame:
    """Frequent word pairs with their counts, for a support threshold of ``support * N``.

    ``N`` is the number of bigram occurrences. Counting is a distributed hash
    aggregation with map-side combining, so every reported count is exact and
    well within ``error * N``; a pair is reported when its count reaches
    ``(support + error) / 2 * N``, halfway between the pairs that must appear
    and those that must not.
    """
    grams = word_ngrams(distinct_texts(df, col), "text", (2,))
    counts = grams.groupBy("mygram").agg(F.count(F.lit(1)).alias("n_est"))
    total = counts.agg(F.sum("n_est").alias("__n"))
    cut = (support + error) / 2
    return (counts.crossJoin(F.broadcast(total)).where(F.col("n_est") >= F.col("__n") * F.lit(cut))
            .select("mygram", F.col("n_est").cast("long")))


def frequent_ngrams_job(spark: SparkSession, root: str) -> DataFrame:
    return frequent_ngrams(RegistryTables(spark, root).design_outcomes)


def approx_bigram_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_bigram_counts(RegistryTables(spark, root).design_outcomes)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over views named after the registry tables.

NGRAM_CTES = r"""
WITH texts AS (SELECT DISTINCT measure AS text FROM design_outcomes WHERE measure IS NOT NULL),
w AS (SELECT regexp_extract_all(lower(text), '[\p{L}\p{Nd}]+') AS ws FROM texts),
g AS (
  SELECT n AS ngrams, array_to_string(ws[i:i + n - 1], ' ') AS mygram
  FROM w, range(2, 9) r(n), range(1, 100000) s(i)
  WHERE i + n - 1 <= len(ws)),
c AS (SELECT ngrams, mygram, count(*) AS n FROM g GROUP BY ngrams, mygram),
tot AS (SELECT ngrams, sum(n) AS total FROM c GROUP BY ngrams)
"""

FREQUENT_NGRAMS_SQL = NGRAM_CTES + """
SELECT c.ngrams::INTEGER AS ngrams, c.mygram, c.n::BIGINT AS n, c.n / tot.total AS m
FROM c JOIN tot USING (ngrams) WHERE c.n > 10"""
APPROX_BIGRAM_COUNTS_SQL = NGRAM_CTES + """
SELECT mygram, n::BIGINT AS n_est FROM c
WHERE ngrams = 2 AND n >= (SELECT total FROM tot WHERE ngrams = 2) * 0.00075"""
