"""Registry-wide profiles: conditions by class, repository coverage, listing
lags, enrollment distributions, and their approximate variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.functions import utc_date
from trialscope.operators.relational import flag_membership
from trialscope.operators.stats import describe_distribution, exact_quantiles
from trialscope.sources.tables import RegistryTables


def condition_class_counts(trials: DataFrame, conditions: DataFrame) -> DataFrame:
    """Distinct trials per preferred condition, top-level class and comparator type.

    Both sides are reduced to distinct keys before the join, so the fan-out of
    drugs times conditions never reaches the shuffle.
    """
    t = trials.select("nct_id", "atc_3", "comparator").distinct()
    c = conditions.select("nct_id", "condition_preferred").distinct()
    return (t.join(c, "nct_id").groupBy("condition_preferred", "atc_3", "comparator")
            .agg(F.count_distinct("nct_id").alias("trials")))


def repository_coverage_by_class(trials: DataFrame, listings: DataFrame) -> DataFrame:
    """Per top-level class: trials, those listed in any repository, and the share."""
    t = trials.select("atc_3", "nct_id").distinct()
    t = flag_membership(t, "nct_id", listings.select("nct_id"), "__listed")
    out = t.groupBy("atc_3").agg(F.count(F.lit(1)).alias("trials"), F.count_if("__listed").alias("listed"))
    return out.withColumn("share", F.col("listed") / F.col("trials"))


def listing_lag_by_repository(listings: DataFrame, studies: DataFrame) -> DataFrame:
    """Days from registration to listing per repository: counts, median and 90th percentile."""
    once = listings.dropDuplicates(["listing_id"])
    j = once.join(studies.select("nct_id", "first_received_date"), "nct_id")
    j = j.withColumn("lag", F.datediff(utc_date("listed_at"), F.col("first_received_date")))
    counts = j.groupBy("repository").agg(
        F.count(F.lit(1)).alias("listings"), F.count_distinct("nct_id").alias("trials"))
    # Repositories are a short list, so their per-group table is broadcast.
    q = exact_quantiles(j, "lag", (0.5, 0.9), ("repository",), ("median_lag", "p90_lag"), bounded_groups=True)
    return counts.join(q, "repository", "left").select("repository", "listings", "trials", "median_lag", "p90_lag")


def enrollment_by_class(trials: DataFrame) -> DataFrame:
    """Enrollment distribution of the distinct trials of each 5-character class."""
    t = trials.select("atc_5", "nct_id", "enrollment").distinct()
    counts = t.groupBy("atc_5").agg(
        F.count_distinct("nct_id").alias("trials"),
        F.count_distinct(F.when(F.col("enrollment").isNull(), F.col("nct_id"))).alias("n_null"))
    # Classes come from the fixed drug code list, so their per-group table is broadcast.
    dist = describe_distribution(t, "enrollment", (0.1, 0.5, 0.9), by=("atc_5",), bounded_groups=True)
    return counts.join(dist.drop("n", "n_null"), "atc_5").select(
        "atc_5", "trials", "n_null", "mean", "sd", "q10", "q50", "q90")


def approx_trials_per_class(trials: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct trials per 5-character class (HyperLogLog++, relative error ``rsd``).

    The sketch has a fixed size per group whatever the number of trials, and
    partial sketches merge map-side.
    """
    return trials.groupBy("atc_5").agg(F.approx_count_distinct("nct_id", rsd).cast("long").alias("trials"))


def approx_enrollment_quantiles(trials: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th enrollment percentiles per top-level class.

    ``percentile_approx`` keeps a bounded summary per group (rank error about
    ``1 / accuracy``) and returns observed values.
    """
    t = trials.where(F.col("enrollment").isNotNull()).select("atc_3", "nct_id", "enrollment").distinct()
    q = t.groupBy("atc_3").agg(F.percentile_approx("enrollment", [0.1, 0.5, 0.9], accuracy).alias("__q"))
    return q.select("atc_3", *[F.col("__q")[i].cast("int").alias(n) for i, n in enumerate(("p10", "p50", "p90"))])


def condition_class_counts_job(spark: SparkSession, root: str) -> DataFrame:
    t = RegistryTables(spark, root)
    return condition_class_counts(t.trials, t.conditions_lkp)


def repository_coverage_by_class_job(spark: SparkSession, root: str) -> DataFrame:
    t = RegistryTables(spark, root)
    return repository_coverage_by_class(t.trials, t.repo_listings)


def listing_lag_by_repository_job(spark: SparkSession, root: str) -> DataFrame:
    t = RegistryTables(spark, root)
    return listing_lag_by_repository(t.repo_listings, t.studies)


def enrollment_by_class_job(spark: SparkSession, root: str) -> DataFrame:
    return enrollment_by_class(RegistryTables(spark, root).trials)


def approx_trials_per_class_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_trials_per_class(RegistryTables(spark, root).trials)


def approx_enrollment_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_enrollment_quantiles(RegistryTables(spark, root).trials)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over views named after the registry tables.

CONDITION_CLASS_COUNTS_SQL = """
SELECT c.condition_preferred, t.atc_3, t.comparator, count(DISTINCT t.nct_id)::BIGINT AS trials
FROM trials t JOIN conditions_lkp c ON c.nct_id = t.nct_id GROUP BY ALL"""
REPOSITORY_COVERAGE_BY_CLASS_SQL = """
SELECT atc_3, count(DISTINCT nct_id)::BIGINT AS trials,
       count(DISTINCT nct_id) FILTER (WHERE nct_id IN (SELECT nct_id FROM repo_listings))::BIGINT AS listed,
       count(DISTINCT nct_id) FILTER (WHERE nct_id IN (SELECT nct_id FROM repo_listings))
         / count(DISTINCT nct_id) AS share
FROM trials GROUP BY atc_3"""
LISTING_LAG_BY_REPOSITORY_SQL = """
WITH l AS (SELECT DISTINCT ON (listing_id) * FROM repo_listings),
j AS (SELECT l.repository, l.nct_id,
             date_diff('day', s.first_received_date, CAST(timezone('UTC', l.listed_at) AS DATE)) AS lag
      FROM l JOIN studies s ON s.nct_id = l.nct_id)
SELECT repository, count(*)::BIGINT AS listings, count(DISTINCT nct_id)::BIGINT AS trials,
       quantile_cont(lag, 0.5) AS median_lag, quantile_cont(lag, 0.9) AS p90_lag
FROM j GROUP BY repository"""
ENROLLMENT_BY_CLASS_SQL = """
WITH t AS (SELECT DISTINCT atc_5, nct_id, enrollment FROM trials)
SELECT atc_5, count(DISTINCT nct_id)::BIGINT AS trials,
       count(DISTINCT nct_id) FILTER (WHERE enrollment IS NULL)::BIGINT AS n_null,
       avg(enrollment) AS mean, stddev_samp(enrollment) AS sd, quantile_cont(enrollment, 0.1) AS q10,
       quantile_cont(enrollment, 0.5) AS q50, quantile_cont(enrollment, 0.9) AS q90
FROM t GROUP BY atc_5"""
