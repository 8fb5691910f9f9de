"""Reported and planned outcomes: HbA1c flags, follow-up, effect sizes, cardiovascular endpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope import presets as P
from trialscope.functions import any_true, is_in, last_number, strict_mean, strict_sum
from trialscope.operators.relational import first_per_group, flag_membership, materialize
from trialscope.operators.stats import describe_distribution
from trialscope.sources.tables import RegistryTables

SUMMARY_PROBS = (0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0)


def is_hba1c(title: str = "title", pattern: str = P.HBA1C_PATTERN) -> F.Column:
    """Whether the lower-cased title concerns HbA1c."""
    return F.lower(F.col(title)).rlike(pattern)


def is_change_from_baseline(title: str = "title", pattern: str = P.HBA1C_PATTERN,
                            words: tuple[str, ...] = P.CHANGE_WORDS) -> F.Column:
    """An HbA1c title that also contains every change-from-baseline word."""
    low = F.lower(F.col(title))
    cond = low.rlike(pattern)
    for w in words:
        cond = cond & low.contains(w)
    return cond


def hba1c_outcome_flags(outcomes: DataFrame, pattern: str = P.HBA1C_PATTERN) -> DataFrame:
    """Per trial: any HbA1c outcome (false when none), and the three-valued
    "any HbA1c outcome is primary" (a null type makes its term null)."""
    h = is_hba1c("title", pattern)
    return outcomes.groupBy("nct_id").agg(
        F.coalesce(F.bool_or(h), F.lit(False)).alias("hba1c"),
        any_true(h & (F.col("outcome_type") == "Primary")).alias("hba1c_primary"))


def hba1c_flag_crosstab(flags: DataFrame) -> DataFrame:
    return flags.groupBy("hba1c", "hba1c_primary").agg(F.count(F.lit(1)).alias("trials"))


def outcomes_without_hba1c(outcomes: DataFrame, pattern: str = P.HBA1C_PATTERN) -> DataFrame:
    """Every outcome of trials that report no HbA1c outcome."""
    with_h = outcomes.where(is_hba1c("title", pattern)).select("nct_id")
    return outcomes.join(with_h, "nct_id", "left_anti").select(*outcomes.columns)


def longest_followup(outcomes: DataFrame, legacy: bool = True,
                     pattern: str = P.HBA1C_PATTERN) -> DataFrame:
    """Per trial, the HbA1c change-from-baseline outcome reported as a mean with
    standard deviation at the highest week of its time frame.

    The week is the last number of the time frame. ``legacy=True`` keeps the
    established reading that dropped its trailing zeros (week 30 counts as 3);
    ``legacy=False`` reads the true number. Ties go to the smallest id.
    """
    kept = outcomes.where(is_change_from_baseline("title", pattern)
                          & (F.col("param_type") == "Mean")
                          & (F.col("dispersion_type") == "Standard Deviation"))
    kept = kept.withColumn("week", last_number("time_frame", legacy=legacy))
    best = first_per_group(kept, ["nct_id"], [F.desc_nulls_last("week"), F.asc("id")])
    return best.select("nct_id", "id", "title", "time_frame", "week")


def outcome_followup_weeks(outcomes: DataFrame, trials: DataFrame, pattern: str = P.HBA1C_PATTERN) -> DataFrame:
    """Distribution over trials, per drug class, of the last week named by their HbA1c outcomes.

    Trials that name no week count in ``n_null`` only.
    """
    last = (outcomes.where(is_hba1c("title", pattern)).withColumn("week", last_number("time_frame", legacy=False))
            .groupBy("nct_id").agg(F.max("week").alias("week")))
    rows = trials.select("nct_id", "atc_5").distinct().join(last, "nct_id")
    # Classes come from the fixed drug code list, so their per-class table is broadcast.
    return describe_distribution(rows, "week", SUMMARY_PROBS, by=("atc_5",), bounded_groups=True)


def _summary(per_trial: DataFrame, col: str) -> DataFrame:
    return describe_distribution(per_trial, col, SUMMARY_PROBS)


def dispersion_summary(measurements: DataFrame, chosen: DataFrame) -> DataFrame:
    """Distribution over trials of the strict per-trial mean dispersion of the chosen outcomes."""
    ids = chosen.select(F.col("id").alias("outcome_id"))
    rows = measurements.join(ids, "outcome_id", "left_semi")
    per_trial = rows.groupBy("nct_id").agg(
        strict_mean("param_value_num").alias("mean_value"),
        strict_mean("dispersion_value_num").alias("mean_sd"))
    return _summary(per_trial, "mean_sd")


def effect_summary(analyses: DataFrame, outcomes: DataFrame, pattern: str = P.HBA1C_PATTERN) -> DataFrame:
    """Distribution over trials of the mean reported treatment difference of all
    HbA1c change-from-baseline outcomes (nulls skipped; empty trials dropped)."""
    ids = outcomes.where(is_change_from_baseline("title", pattern)).select(F.col("id").alias("outcome_id"))
    per_trial = (analyses.join(ids, "outcome_id", "left_semi").groupBy("nct_id")
                 .agg(F.avg("param_value").alias("effect")).where(F.col("effect").isNotNull()))
    return _summary(per_trial, "effect")


def pooled_effect_by_class(analyses: DataFrame, outcomes: DataFrame, trials: DataFrame,
                           comparators: tuple[str, ...] = P.POOLED_COMPARATORS,
                           pattern: str = P.HBA1C_PATTERN) -> DataFrame:
    """Pooled HbA1c treatment difference per drug class, by a random-effects model (DerSimonian and Laird).

    Each trial gives its mean reported difference and the mean standard error
    behind its 95% limits, and counts once in every class it tested against
    one of ``comparators``. Trials are weighted by their precision. What they
    differ by beyond their own errors is the variance between trials
    (``tau2``), which evens out the weights. Every step is a sum per class,
    joined back to the trials, so no class is gathered in one task.
    """
    finite = lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)) & ~F.isnan(c)
    change = outcomes.where(is_change_from_baseline("title", pattern)).select(F.col("id").alias("outcome_id"))
    usable = analyses.where(
        F.lower("param_type").contains("mean difference") & finite("param_value") & finite("ci_lower_limit")
        & finite("ci_upper_limit") & (F.col("ci_upper_limit") > F.col("ci_lower_limit")))
    per_trial = usable.join(change, "outcome_id", "left_semi").groupBy("nct_id").agg(
        F.avg("param_value").alias("y"),
        F.pow(F.avg((F.col("ci_upper_limit") - F.col("ci_lower_limit")) / (2 * 1.96)), 2).alias("var"))
    tested = trials.where(is_in("comparator", comparators)).select("nct_id", "atc_5").distinct()
    rows = materialize(tested.join(per_trial, "nct_id").select("atc_5", "y", "var", (1 / F.col("var")).alias("w")))

    fixed = rows.groupBy("atc_5").agg(
        F.count("*").alias("trials"), F.sum("w").alias("sum_w"), F.sum(F.col("w") * F.col("w")).alias("sum_w2"),
        (F.sum(F.col("w") * F.col("y")) / F.sum("w")).alias("mean"))
    spread = rows.join(fixed.select("atc_5", "mean"), "atc_5").groupBy("atc_5").agg(
        F.sum(F.col("w") * F.pow(F.col("y") - F.col("mean"), 2)).alias("q"))
    excess = F.try_divide(F.col("q") - (F.col("trials") - 1), F.col("sum_w") - F.col("sum_w2") / F.col("sum_w"))
    between = fixed.join(spread, "atc_5").select("atc_5", "trials", F.when(F.col("trials") > 1, F.greatest(
        F.coalesce(excess, F.lit(0.0)), F.lit(0.0))).otherwise(0.0).alias("tau2"))
    weight = 1 / (F.col("var") + F.col("tau2"))
    pooled = rows.join(between, "atc_5").groupBy("atc_5", "trials", "tau2").agg(
        (F.sum(weight * F.col("y")) / F.sum(weight)).alias("effect"), (1.96 / F.sqrt(F.sum(weight))).alias("half"))
    return pooled.select("atc_5", "trials", "effect", (F.col("effect") - F.col("half")).alias("ci_lower"),
                         (F.col("effect") + F.col("half")).alias("ci_upper"), "tau2")


def outcome_rows(outcomes: DataFrame, design_outcomes: DataFrame, cohort_ids: DataFrame) -> DataFrame:
    """Reported then planned outcomes of the cohort trials, with their source order."""
    reported = outcomes.select(F.lit(0).alias("source"), "id", "nct_id", "outcome_type", "title", "description")
    planned = design_outcomes.select(F.lit(1).alias("source"), "id", "nct_id", "outcome_type",
                                     F.col("measure").alias("title"), "description")
    ids = cohort_ids.select("nct_id").distinct()
    return reported.unionByName(planned).join(ids, "nct_id", "left_semi")


def cardio_flag(pattern: str = P.CARDIO_PATTERN, ignore_case: bool = False) -> F.Column:
    """Title or description matches, three-valued (a non-match with a null side is null)."""
    p = f"(?i){pattern}" if ignore_case else pattern
    return F.col("title").rlike(p) | F.col("description").rlike(p)


def outcome_catalogue(rows: DataFrame, pattern: str = P.CARDIO_PATTERN, ignore_case: bool = False) -> DataFrame:
    """Distinct outcome titles with their cardiovascular flag and the description
    of the first row (reported before planned, then by id)."""
    flagged = rows.withColumn("cv", cardio_flag(pattern, ignore_case))
    first = flagged.groupBy("title", "cv").agg(
        F.min(F.struct("source", "id", "description")).alias("__first"))
    return first.select("cv", "title", F.col("__first.description").alias("description"))


def endpoint_tiers(rows: DataFrame, pattern: str = P.CARDIO_PATTERN,
                   exclude_title: str = P.CARDIO_EXCLUDE_TITLE) -> DataFrame:
    """Per trial: whether a cardiovascular outcome is primary, secondary or other.

    Each tier is a three-valued "any"; a trial whose primary tier is true has
    its secondary tier cleared, and a null primary makes secondary null.
    """
    kept = rows.where(cardio_flag(pattern) & ~F.col("title").contains(exclude_title))
    t = F.lower(F.col("outcome_type"))
    tiers = kept.groupBy("nct_id").agg(
        any_true(t == "primary").alias("primary"), any_true(t == "secondary").alias("secondary"),
        any_true(t == "other").alias("other"))
    secondary = (F.when(F.col("primary"), F.lit(False))
                 .when(F.col("primary").isNull(), F.lit(None).cast("boolean"))
                 .otherwise(F.col("secondary")))
    return tiers.select("nct_id", "primary", secondary.alias("secondary"), "other")


def endpoint_tier_totals(tiers: DataFrame) -> DataFrame:
    """Trials with a true value in each tier."""
    return tiers.agg(*[F.count_if(F.col(c)).alias(c) for c in ("primary", "secondary", "other")])


def endpoint_summary(sized: DataFrame, sponsors: DataFrame, tiers: DataFrame,
                     classes: tuple[str, ...] = P.ESTABLISHED_CLASSES, by_trial: bool = False) -> DataFrame:
    """Trials, drugs and participants per class and cardiovascular-endpoint flag.

    Rows are made distinct without the trial id, so equal-sized trials of one
    drug merge (``by_trial=True`` keeps the id). Joining every sponsor row and
    then de-duplicating keeps exactly the trials that have a sponsor, so the
    join is a semi join here.
    """
    rows = sized.where(is_in("atc_5", classes)).join(sponsors.select("nct_id"), "nct_id", "left_semi")
    mace_ids = tiers.where(F.col("primary") | F.col("secondary")).select("nct_id")
    rows = flag_membership(rows, "nct_id", mace_ids, "mace")
    keys = ["atc_5", "drug", "mace", "participants"] + (["nct_id"] if by_trial else [])
    rows = rows.select(*[c for c in keys if c != "participants"],
                       (F.col("n_per_grp").cast("long") * 2).alias("participants")).distinct()
    return rows.groupBy("atc_5", "mace").agg(
        F.count(F.lit(1)).alias("trials"), F.count_distinct("drug").alias("drugs"),
        strict_sum("participants").cast("long").alias("participants"))


def outcome_result_gaps(outcomes: DataFrame, measurements: DataFrame) -> DataFrame:
    """Outcomes with no measurement row holding a numeric value, with their row counts."""
    per = measurements.groupBy("outcome_id").agg(
        F.count(F.lit(1)).alias("__rows"), F.count("param_value_num").alias("__numeric"))
    j = outcomes.select("nct_id", F.col("id").alias("outcome_id")).join(per, "outcome_id", "left")
    return j.where(F.coalesce(F.col("__numeric"), F.lit(0)) == 0).select(
        "nct_id", "outcome_id", F.coalesce(F.col("__rows"), F.lit(0)).cast("long").alias("measurements"))


# ---------------------------------------------------------------- jobs


def _established_rows(t: RegistryTables) -> DataFrame:
    from trialscope.plans.cohort import sized_cohort
    sized = sized_cohort(t).where(is_in("atc_5", P.ESTABLISHED_CLASSES))
    return outcome_rows(t.outcomes, t.design_outcomes, sized)


def hba1c_outcome_flags_job(spark: SparkSession, root: str) -> DataFrame:
    return hba1c_outcome_flags(RegistryTables(spark, root).outcomes)


def hba1c_flag_crosstab_job(spark: SparkSession, root: str) -> DataFrame:
    return hba1c_flag_crosstab(hba1c_outcome_flags_job(spark, root))


def outcomes_without_hba1c_job(spark: SparkSession, root: str) -> DataFrame:
    return outcomes_without_hba1c(RegistryTables(spark, root).outcomes)


def longest_followup_job(spark: SparkSession, root: str) -> DataFrame:
    return longest_followup(RegistryTables(spark, root).outcomes, legacy=True)


def longest_followup_corrected_job(spark: SparkSession, root: str) -> DataFrame:
    return longest_followup(RegistryTables(spark, root).outcomes, legacy=False)


def outcome_followup_weeks_job(spark: SparkSession, root: str) -> DataFrame:
    t = RegistryTables(spark, root)
    return outcome_followup_weeks(t.outcomes, t.trials)


def dispersion_summary_job(spark: SparkSession, root: str) -> DataFrame:
    t = RegistryTables(spark, root)
    return dispersion_summary(t.outcome_measurements, longest_followup(t.outcomes))


def effect_summary_job(spark: SparkSession, root: str) -> DataFrame:
    t = RegistryTables(spark, root)
    return effect_summary(t.outcome_analyses, t.outcomes)


def pooled_effect_by_class_job(spark: SparkSession, root: str) -> DataFrame:
    t = RegistryTables(spark, root)
    return pooled_effect_by_class(t.outcome_analyses, t.outcomes, t.trials)


def outcome_catalogue_job(spark: SparkSession, root: str) -> DataFrame:
    return outcome_catalogue(_established_rows(RegistryTables(spark, root)))


def endpoint_tiers_with_totals(spark: SparkSession, root: str,
                               totals_out: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Per-trial tiers, and the stored table with the number of trials in each tier.

    The table goes to ``totals_out``, by default a fresh folder below the
    shared checkpoint root; its ``inputFiles()`` say where it is.
    """
    from trialscope.session import run_folder
    from trialscope.sources.files import load_table, save_table
    tiers = materialize(endpoint_tiers(_established_rows(RegistryTables(spark, root))))
    path = save_table(endpoint_tier_totals(tiers), totals_out or run_folder(spark, "endpoint_tier_totals"))
    return tiers, load_table(spark, path)


def endpoint_tiers_job(spark: SparkSession, root: str) -> DataFrame:
    """Per-trial tiers; ``endpoint_tiers_with_totals`` also returns the stored totals."""
    return endpoint_tiers_with_totals(spark, root)[0]


def endpoint_summary_job(spark: SparkSession, root: str) -> DataFrame:
    from trialscope.plans.cohort import sized_cohort
    t = RegistryTables(spark, root)
    sized = materialize(sized_cohort(t).where(is_in("atc_5", P.ESTABLISHED_CLASSES)))
    rows = outcome_rows(t.outcomes, t.design_outcomes, sized)
    return endpoint_summary(sized, t.sponsors, endpoint_tiers(rows))


def outcome_result_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    t = RegistryTables(spark, root)
    return outcome_result_gaps(t.outcomes, t.outcome_measurements)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over views named after the registry tables.

HBA1C_CTES = """
WITH h AS (
  SELECT *, regexp_matches(lower(title), 'a1c|glycos') AS is_h,
         regexp_matches(lower(title), 'a1c|glycos') AND contains(lower(title), 'change')
           AND contains(lower(title), 'baseline') AS is_change
  FROM outcomes
), flags AS (
  SELECT nct_id, coalesce(bool_or(is_h), false) AS hba1c,
         CASE WHEN bool_or(is_h AND outcome_type = 'Primary') THEN true
              WHEN count(*) > count(is_h AND outcome_type = 'Primary') THEN NULL ELSE false END AS hba1c_primary
  FROM h GROUP BY nct_id
), run AS (
  SELECT *, regexp_extract(time_frame, '([0-9]+)[^0-9]*$', 1) AS digits FROM h
  WHERE is_change AND param_type = 'Mean' AND dispersion_type = 'Standard Deviation'
), weeks AS (
  SELECT *, CASE WHEN digits <> '' THEN
              CASE WHEN rtrim(digits, '0') = '' THEN 0 ELSE TRY_CAST(rtrim(digits, '0') AS INTEGER) END END AS week,
            CASE WHEN digits <> '' THEN TRY_CAST(digits AS INTEGER) END AS week_true
  FROM run
), chosen AS (
  SELECT nct_id, id, title, time_frame, week FROM (
    SELECT *, row_number() OVER (PARTITION BY nct_id ORDER BY week DESC NULLS LAST, id) AS rn FROM weeks)
  WHERE rn = 1
), chosen_true AS (
  SELECT nct_id, id, title, time_frame, week_true AS week FROM (
    SELECT *, row_number() OVER (PARTITION BY nct_id ORDER BY week_true DESC NULLS LAST, id) AS rn FROM weeks)
  WHERE rn = 1
)
"""

SUMMARY_SELECT = """
SELECT count(v)::BIGINT AS n, (count(*) - count(v))::BIGINT AS n_null, avg(v) AS mean, stddev_samp(v) AS sd,
       quantile_cont(v, 0.0) AS q00, quantile_cont(v, 0.1) AS q10, quantile_cont(v, 0.25) AS q25,
       quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, quantile_cont(v, 0.9) AS q90,
       quantile_cont(v, 1.0) AS q100
"""

HBA1C_OUTCOME_FLAGS_SQL = HBA1C_CTES + "SELECT * FROM flags"
HBA1C_FLAG_CROSSTAB_SQL = HBA1C_CTES + """
SELECT hba1c, hba1c_primary, count(*)::BIGINT AS trials FROM flags GROUP BY hba1c, hba1c_primary"""
OUTCOMES_WITHOUT_HBA1C_SQL = HBA1C_CTES + """
SELECT * FROM outcomes WHERE nct_id NOT IN (SELECT nct_id FROM h WHERE is_h)"""
LONGEST_FOLLOWUP_SQL = HBA1C_CTES + "SELECT * FROM chosen"
LONGEST_FOLLOWUP_CORRECTED_SQL = HBA1C_CTES + "SELECT * FROM chosen_true"
OUTCOME_FOLLOWUP_WEEKS_SQL = HBA1C_CTES + """
, last AS (SELECT nct_id, max(TRY_CAST(nullif(regexp_extract(time_frame, '([0-9]+)[^0-9]*$', 1), '') AS INTEGER)) AS v
           FROM h WHERE is_h GROUP BY nct_id)
""" + SUMMARY_SELECT.replace("SELECT", "SELECT atc_5,", 1) + """
FROM (SELECT DISTINCT nct_id, atc_5 FROM trials) JOIN last USING (nct_id) GROUP BY atc_5"""
DISPERSION_SUMMARY_SQL = HBA1C_CTES + """
, per AS (
  SELECT nct_id, CASE WHEN count(dispersion_value_num) = count(*) THEN avg(dispersion_value_num) END AS v
  FROM outcome_measurements WHERE outcome_id IN (SELECT id FROM chosen) GROUP BY nct_id)
""" + SUMMARY_SELECT + " FROM per"
EFFECT_SUMMARY_SQL = HBA1C_CTES + """
, per AS (
  SELECT nct_id, avg(param_value) AS v FROM outcome_analyses
  WHERE outcome_id IN (SELECT id FROM h WHERE is_change) GROUP BY nct_id HAVING avg(param_value) IS NOT NULL)
""" + SUMMARY_SELECT + " FROM per"
POOLED_EFFECT_BY_CLASS_SQL = HBA1C_CTES + """
, per AS (
  SELECT nct_id, avg(param_value) AS y, pow(avg((ci_upper_limit - ci_lower_limit) / 3.92), 2) AS var
  FROM outcome_analyses
  WHERE outcome_id IN (SELECT id FROM h WHERE is_change) AND contains(lower(param_type), 'mean difference')
    AND isfinite(param_value) AND isfinite(ci_lower_limit) AND isfinite(ci_upper_limit)
    AND ci_upper_limit > ci_lower_limit
  GROUP BY nct_id),
r AS (SELECT t.atc_5, y, var, 1 / var AS w FROM (SELECT DISTINCT nct_id, atc_5 FROM trials WHERE comparator = 'plac_stnd') t
      JOIN per USING (nct_id)),
m AS (SELECT atc_5, count(*) AS k, sum(w) AS sw, sum(w * w) AS sw2, sum(w * y) / sum(w) AS m FROM r GROUP BY atc_5),
q AS (SELECT atc_5, sum(w * pow(y - m, 2)) AS q FROM r JOIN m USING (atc_5) GROUP BY atc_5),
b AS (SELECT atc_5, k, CASE WHEN k = 1 THEN 0 ELSE greatest(0, (q - (k - 1)) / (sw - sw2 / sw)) END AS tau2
      FROM m JOIN q USING (atc_5)),
p AS (SELECT atc_5, k, tau2, sum(y / (var + tau2)) / sum(1 / (var + tau2)) AS effect,
             1.96 / sqrt(sum(1 / (var + tau2))) AS half FROM r JOIN b USING (atc_5) GROUP BY atc_5, k, tau2)
SELECT atc_5, k::BIGINT AS trials, effect, effect - half AS ci_lower, effect + half AS ci_upper, tau2::DOUBLE AS tau2 FROM p"""
OUTCOME_RESULT_GAPS_SQL = """
SELECT o.nct_id, o.id AS outcome_id, count(m.id)::BIGINT AS measurements
FROM outcomes o LEFT JOIN outcome_measurements m ON m.outcome_id = o.id
GROUP BY o.nct_id, o.id HAVING count(m.param_value_num) = 0"""


def _cardio_sql(tail: str) -> str:
    from trialscope.plans.cohort import COHORT_CTES
    return COHORT_CTES + r"""
, est AS (SELECT DISTINCT nct_id FROM sized WHERE atc_5 IN ('A10BH', 'A10BJ', 'A10BK'))
, orows AS (
  SELECT 0 AS source, id, nct_id, outcome_type, title, description FROM outcomes
  WHERE nct_id IN (SELECT nct_id FROM est)
  UNION ALL
  SELECT 1, id, nct_id, outcome_type, measure, description FROM design_outcomes
  WHERE nct_id IN (SELECT nct_id FROM est))
, flagged AS (
  SELECT *, regexp_matches(title, '\b(cardio|myocard|mace|cv|heart|coronar|ischaemic)')
            OR regexp_matches(description, '\b(cardio|myocard|mace|cv|heart|coronar|ischaemic)') AS cv
  FROM orows)
, tiers0 AS (
  SELECT nct_id,
    CASE WHEN bool_or(lower(outcome_type) = 'primary') THEN true
         WHEN count(*) > count(lower(outcome_type) = 'primary') THEN NULL ELSE false END AS "primary",
    CASE WHEN bool_or(lower(outcome_type) = 'secondary') THEN true
         WHEN count(*) > count(lower(outcome_type) = 'secondary') THEN NULL ELSE false END AS secondary,
    CASE WHEN bool_or(lower(outcome_type) = 'other') THEN true
         WHEN count(*) > count(lower(outcome_type) = 'other') THEN NULL ELSE false END AS other
  FROM flagged WHERE cv AND NOT contains(title, 'Change From Baseline') GROUP BY nct_id)
, tiers AS (
  SELECT nct_id, "primary",
    CASE WHEN "primary" THEN false WHEN "primary" IS NULL THEN NULL ELSE secondary END AS secondary, other
  FROM tiers0)
""" + tail


OUTCOME_CATALOGUE_SQL = _cardio_sql("""
SELECT cv, title, arg_min(description, (source, id)) AS description FROM flagged GROUP BY title, cv""")
ENDPOINT_TIERS_SQL = _cardio_sql("SELECT * FROM tiers")
ENDPOINT_SUMMARY_SQL = _cardio_sql("""
, d AS (
  SELECT DISTINCT s.atc_5, s.drug, s.nct_id IN (SELECT nct_id FROM tiers WHERE "primary" OR secondary) AS mace,
         2 * CAST(s.n_per_grp AS BIGINT) AS participants
  FROM sized s WHERE s.atc_5 IN ('A10BH', 'A10BJ', 'A10BK') AND s.nct_id IN (SELECT nct_id FROM sponsors))
SELECT atc_5, coalesce(mace, false) AS mace, count(*)::BIGINT AS trials, count(DISTINCT drug)::BIGINT AS drugs,
       CASE WHEN count(participants) = count(*) THEN sum(participants) END::BIGINT AS participants
FROM d GROUP BY atc_5, coalesce(mace, false)""")


def primary_outcome_audit(outcomes: DataFrame, design_outcomes: DataFrame) -> DataFrame:
    """``(nct_id, outcome, status)`` of outcomes planned or reported as primary, in trials with results.

    ``status`` is kept, demoted, missing, promoted or added. Texts are compared
    in lower case, trimmed, with single spaces.
    """
    def side(df: DataFrame, text: str, kind: str) -> DataFrame:
        plain = F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))
        primary = F.coalesce(F.lower("outcome_type") == "primary", F.lit(False))
        return df.where(F.col(text).isNotNull()).select(
            "nct_id", plain.alias("outcome"), F.lit(kind == "planned").alias("planned"), primary.alias("primary"))

    reported = side(outcomes, "title", "reported")
    planned = side(design_outcomes, "measure", "planned").join(outcomes.select("nct_id").distinct(), "nct_id", "left_semi")
    is_planned, primary = F.col("planned"), F.col("primary")
    each = reported.unionByName(planned).groupBy("nct_id", "outcome").agg(
        F.max(is_planned).alias("planned"), F.max(~is_planned).alias("reported"),
        F.max(is_planned & primary).alias("plan_primary"), F.max(~is_planned & primary).alias("report_primary"))
    status = (F.when(F.col("plan_primary") & F.col("report_primary"), "kept")
              .when(F.col("plan_primary") & F.col("reported"), "demoted").when(F.col("plan_primary"), "missing")
              .when(F.col("planned"), "promoted").otherwise("added"))
    return each.where(F.col("plan_primary") | F.col("report_primary")).select("nct_id", "outcome", status.alias("status"))


def primary_outcome_audit_job(spark: SparkSession, root: str) -> DataFrame:
    t = RegistryTables(spark, root)
    return primary_outcome_audit(t.outcomes, t.design_outcomes)
