"""Race and ethnicity: column search, label totals, vocabulary, rule tags, crosswalk, shares.

The patterns run on the distinct label vocabulary, which is far smaller than
the measurement table, and the result is joined back to the per-trial totals.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope import presets as P
from trialscope.functions import display_label, is_in, percent, strict_sum
from trialscope.operators.relational import dense_index, materialize
from trialscope.operators.stats import box_stats
from trialscope.schemas import TABLE_NAMES
from trialscope.sources.tables import RegistryTables

RACE_FLAGS = tuple(name for name, _ in P.RACE_RULES)


def find_columns(tables: dict[str, DataFrame], pattern: str = P.RACE_COLUMN_PATTERN) -> DataFrame:
    """``(table_name, column_name)`` of every column holding a value that matches ``pattern``.

    Each table is scanned once by a single aggregation of one "any value
    matches" flag per column; the one-row results are unpivoted and united.
    """
    parts = []
    for name, df in tables.items():
        cols = df.columns
        flags = df.agg(*[F.coalesce(F.bool_or(F.col(c).cast("string").rlike(pattern)), F.lit(False)).alias(c)
                         for c in cols])
        long = flags.unpivot([], cols, "column_name", "__hit")
        parts.append(long.where("__hit").select(F.lit(name).alias("table_name"), "column_name"))
    return reduce(lambda a, b: a.unionByName(b), parts)


def category_totals(baseline: DataFrame, title_pattern: str = P.RACE_TITLE_PATTERN) -> DataFrame:
    """Strict participant sum per trial and raw label over measures whose title matches."""
    rows = baseline.where(F.col("title").rlike(title_pattern))
    return rows.groupBy("nct_id", "classification").agg(strict_sum("param_value_num").alias("n"))


def _trial_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("nct_id").agg(strict_sum("n").alias("__s"))


def label_vocabulary(totals: DataFrame, numbered: bool = True) -> DataFrame:
    """Labels with the number of trials using them validly, numbered in binary order (null last).

    A row is valid when its trial's strict total is defined and the share is
    non-negative (for a zero total, when the count itself is positive).
    """
    j = totals.join(_trial_totals(totals), "nct_id")
    s, n = F.col("__s"), F.col("n")
    valid = s.isNotNull() & (((s != 0) & (F.try_divide(n, s) >= 0)) | ((s == 0) & (n > 0)))
    counts = j.where(valid).groupBy("classification").agg(F.count(F.lit(1)).alias("trials"))
    if not numbered:
        return counts
    return dense_index(counts, [F.asc_nulls_last("classification")], "x").select(
        "classification", "trials", "x")


def rule_flag(patterns: tuple[str, ...], col: str = "classification") -> F.Column:
    low = F.lower(F.col(col))
    return reduce(lambda a, b: a & b, [low.rlike(p) for p in patterns])


def tag_labels(vocab: DataFrame, rules=P.RACE_RULES) -> DataFrame:
    """Six independent category flags on the lower-cased label (null label, null flags)."""
    return vocab.select(*vocab.columns, *[rule_flag(pats).alias(name) for name, pats in rules])


def review_queue(tagged: DataFrame, flags: tuple[str, ...] = RACE_FLAGS) -> DataFrame:
    """Labels no rule matches: every flag false."""
    none = reduce(lambda a, b: a & b, [F.col(f) == F.lit(False) for f in flags])
    return tagged.where(none)


def reviewed_labels(review_log: DataFrame) -> DataFrame:
    return (review_log.where((F.col("kind") == "race_label") & F.col("decision").isNotNull())
            .select(F.col("subject").alias("classification"), F.col("decision").alias("assigned_category"))
            .distinct())


def category_crosswalk(tagged: DataFrame, reviewed: DataFrame, flags: tuple[str, ...] = RACE_FLAGS) -> DataFrame:
    """``(classification, assigned_category)``: reviewed labels take their
    reviewed categories, every other label one row per true rule flag."""
    unreviewed = tagged.join(reviewed.select("classification"), "classification", "left_anti")
    by_rule = (unreviewed.unpivot(["classification"], list(flags), "assigned_category", "__hit")
               .where(F.col("__hit")).select("classification", "assigned_category"))
    return by_rule.unionByName(reviewed).distinct()


def category_shares(totals: DataFrame, crosswalk: DataFrame,
                    drop: tuple[str, ...] = P.DROPPED_CATEGORIES,
                    merge: tuple[str, ...] = P.MERGED_CATEGORIES,
                    merged_label: str = P.MERGED_CATEGORY_LABEL) -> DataFrame:
    """Per trial and category: participants ``n`` and their rounded percentage ``prop``.

    A label mapped to two categories counts in both. ``prop`` rounds half to
    even and is null when any of the trial's counts is null or its total is 0.
    """
    j = totals.join(crosswalk, "classification")
    cat = F.when(is_in("assigned_category", merge), F.lit(merged_label)).otherwise(F.col("assigned_category"))
    j = j.where(~is_in("assigned_category", drop)).withColumn("assigned_category", cat)
    per = j.groupBy("nct_id", "assigned_category").agg(strict_sum("n").alias("n"))
    trial = per.groupBy("nct_id").agg(strict_sum("n").alias("__total"))
    out = per.join(trial, "nct_id")
    return out.select("nct_id", "assigned_category", F.col("n").cast("double"),
                      percent("n", F.when(F.col("__total") != 0, F.col("__total"))).cast("double").alias("prop"),
                      display_label("assigned_category").alias("race_category"))


def category_report(shares: DataFrame, studies: DataFrame) -> DataFrame:
    """Box statistics of the percentage per category, with trials reporting and trials overall.

    Categories are a small vocabulary, so the per-category quartiles are
    broadcast back; the two trial counts are one-row aggregates.
    """
    shares = materialize(shares.select("nct_id", "race_category", "prop"))
    stats = box_stats(shares.where(F.col("prop").isNotNull()), ["race_category"], "prop", bounded_groups=True)
    reporting = shares.agg(F.count_distinct("nct_id").alias("trials_reporting"))
    overall = studies.agg(F.count_distinct("nct_id").alias("all_trials"))
    return (stats.crossJoin(F.broadcast(reporting)).crossJoin(F.broadcast(overall))
            .select("race_category", F.col("rows").cast("long"), "q1", "median", "q3", "lower", "upper",
                    F.col("outliers").cast("long"), "trials_reporting", "all_trials"))


# ---------------------------------------------------------------- jobs


def race_column_search_job(spark: SparkSession, root: str) -> DataFrame:
    t = RegistryTables(spark, root)
    return find_columns({name: t[name] for name in TABLE_NAMES})


def category_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return category_totals(RegistryTables(spark, root).baseline_measurements)


def label_vocabulary_job(spark: SparkSession, root: str) -> DataFrame:
    return label_vocabulary(category_totals_job(spark, root))


def tag_labels_job(spark: SparkSession, root: str, queue_out: str | None = None) -> DataFrame:
    """Tagged labels; those no rule matches are written as the review queue (headed CSV)."""
    from trialscope.session import run_folder
    from trialscope.sources.files import write_csv
    tagged = materialize(tag_labels(label_vocabulary_job(spark, root)))
    write_csv(review_queue(tagged), queue_out or run_folder(spark, "label_review_queue"))
    return tagged


def _crosswalk(spark: SparkSession, root: str, totals: DataFrame) -> DataFrame:
    t = RegistryTables(spark, root)
    vocab = label_vocabulary(totals, numbered=False)
    return category_crosswalk(tag_labels(vocab), reviewed_labels(t.review_log))


def category_crosswalk_job(spark: SparkSession, root: str) -> DataFrame:
    return _crosswalk(spark, root, category_totals_job(spark, root))


def category_shares_job(spark: SparkSession, root: str) -> DataFrame:
    totals = category_totals_job(spark, root)
    return category_shares(totals, _crosswalk(spark, root, totals))


def category_report_job(spark: SparkSession, root: str) -> DataFrame:
    return category_report(category_shares_job(spark, root), RegistryTables(spark, root).studies)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over views named after the registry tables.

DEMOGRAPHICS_CTES = """
WITH totals AS (
  SELECT nct_id, classification,
         CASE WHEN count(param_value_num) = count(*) THEN coalesce(sum(param_value_num), 0) END AS n
  FROM baseline_measurements WHERE regexp_matches(title, '^Race|race') GROUP BY nct_id, classification),
trial AS (SELECT nct_id, CASE WHEN count(n) = count(*) THEN coalesce(sum(n), 0) END AS s FROM totals GROUP BY nct_id),
vocab AS (
  SELECT t.classification, count(*)::BIGINT AS trials FROM totals t JOIN trial USING (nct_id)
  WHERE s IS NOT NULL AND ((s <> 0 AND t.n / s >= 0) OR (s = 0 AND t.n > 0))
  GROUP BY t.classification),
numbered AS (SELECT classification, trials, CAST(row_number() OVER (ORDER BY classification NULLS LAST) AS INTEGER) AS x
             FROM vocab),
tagged AS (
  SELECT *, regexp_matches(lower(classification), 'caucasian|white|europe') AS white,
         regexp_matches(lower(classification), 'black|african amer') AS black_or_african_american,
         regexp_matches(lower(classification), 'asian') AS asian,
         regexp_matches(lower(classification), 'hispan|latin') AS hispanic_y_n,
         regexp_matches(lower(classification), 'native|india') AND regexp_matches(lower(classification), 'america|alaska')
           AS american_indian_or_alaska_native,
         regexp_matches(lower(classification), 'pacific|native hawai') AS native_hawaiian_or_other_pacific_islanders
  FROM numbered),
reviewed AS (SELECT DISTINCT subject AS classification, decision AS assigned_category FROM review_log
             WHERE kind = 'race_label' AND decision IS NOT NULL),
crosswalk AS (
  SELECT DISTINCT * FROM (
    SELECT classification, assigned_category FROM (
      UNPIVOT (SELECT * FROM tagged WHERE classification NOT IN (SELECT classification FROM reviewed))
      ON white, black_or_african_american, asian, hispanic_y_n, american_indian_or_alaska_native,
         native_hawaiian_or_other_pacific_islanders INTO NAME assigned_category VALUE hit)
    WHERE hit
    UNION ALL SELECT classification, assigned_category FROM reviewed)),
mapped AS (
  SELECT t.nct_id, CASE WHEN c.assigned_category IN ('Unknown', 'NoRollUp', 'Other')
                        THEN 'Unknown, unable to collapse or other' ELSE c.assigned_category END AS assigned_category, t.n
  FROM totals t JOIN crosswalk c ON c.classification = t.classification
  WHERE c.assigned_category NOT IN ('hispanic_y_n', 'Ethnicity')),
per AS (SELECT nct_id, assigned_category, CASE WHEN count(n) = count(*) THEN coalesce(sum(n), 0) END AS n
        FROM mapped GROUP BY nct_id, assigned_category),
ptot AS (SELECT nct_id, CASE WHEN count(n) = count(*) THEN coalesce(sum(n), 0) END AS total FROM per GROUP BY nct_id),
shares AS (
  SELECT p.nct_id, p.assigned_category, CAST(p.n AS DOUBLE) AS n,
         CAST(round_even(100.0 * p.n / nullif(t.total, 0), 0) AS DOUBLE) AS prop,
         array_to_string(list_transform(string_split(replace(p.assigned_category, '_', ' '), ' '),
           lambda w, i: CASE WHEN i > 1 AND w IN ('or', 'and', 'of', 'the', 'a', 'an', 'in', 'on', 'to', 'for', 'by', 'with')
                          THEN w ELSE upper(substr(w, 1, 1)) || substr(w, 2) END), ' ') AS race_category
  FROM per p JOIN ptot t USING (nct_id))
"""

CATEGORY_TOTALS_SQL = DEMOGRAPHICS_CTES + "SELECT * FROM totals"
LABEL_VOCABULARY_SQL = DEMOGRAPHICS_CTES + "SELECT * FROM numbered"
TAG_LABELS_SQL = DEMOGRAPHICS_CTES + "SELECT * FROM tagged"
CATEGORY_CROSSWALK_SQL = DEMOGRAPHICS_CTES + "SELECT * FROM crosswalk"
CATEGORY_SHARES_SQL = DEMOGRAPHICS_CTES + "SELECT * FROM shares"
CATEGORY_REPORT_SQL = DEMOGRAPHICS_CTES + """
, q AS (SELECT race_category, quantile_cont(prop, 0.25) AS q1, quantile_cont(prop, 0.5) AS median,
               quantile_cont(prop, 0.75) AS q3, count(*)::BIGINT AS rows
        FROM shares WHERE prop IS NOT NULL GROUP BY race_category)
SELECT q.race_category, q.rows, q.q1, q.median, q.q3,
       min(s.prop) FILTER (WHERE s.prop >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower,
       max(s.prop) FILTER (WHERE s.prop <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper,
       count(*) FILTER (WHERE s.prop < q.q1 - 1.5 * (q.q3 - q.q1) OR s.prop > q.q3 + 1.5 * (q.q3 - q.q1))::BIGINT
         AS outliers,
       (SELECT count(DISTINCT nct_id) FROM shares)::BIGINT AS trials_reporting,
       (SELECT count(DISTINCT nct_id) FROM studies)::BIGINT AS all_trials
FROM q JOIN shares s ON s.race_category = q.race_category AND s.prop IS NOT NULL
GROUP BY q.race_category, q.rows, q.q1, q.median, q.q3"""
