"""Cohort selection, comparator review, arm sizes and class summaries.

The chain is: select trial-drug rows (groupings, comparators, broad
conditions) -> simplify the condition text -> settle comparators from review
decisions -> attach arm counts -> participants per arm with the drug class ->
summaries. Every step is a lazy plan; only the final action runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope import presets as P
from trialscope.functions import is_in, not_in, strict_sum, truncating_divide
from trialscope.operators.relational import first_per_group, flag_membership
from trialscope.operators.spread import join_back
from trialscope.sources.tables import RegistryTables

COHORT_COLUMNS = ("nct_id", "atc_7", "a", "b", "enrollment", "conditions", "nct_id_link",
                  "official_title", "comparator")
RESOLVED_COLUMNS = ("nct_id", "atc_7", "b", "enrollment", "conditions", "nct_id_link",
                    "official_title", "comparator")
EXPANDED_COLUMNS = ("nct_id", "atc_7", "a", "b", "enrollment", "condition", "comparator")
REVIEW_COLUMNS = ("nct_id", "official_title", "nct_id_link", "a", "b", "comparator")


def select_cohort(trials: DataFrame, conditions: DataFrame,
                  groupings: tuple[str, ...] | None = P.COHORT_GROUPINGS,
                  comparators: tuple[str, ...] | None = P.COHORT_COMPARATORS,
                  broad_conditions: tuple[str, ...] | None = P.COHORT_BROAD_CONDITIONS,
                  distinct: bool = True) -> DataFrame:
    """Trial-drug rows in the chosen groupings and comparator types whose trial
    has a condition with a chosen broad label.

    The membership filters are bare ``IN`` lists, which the Parquet reader
    evaluates; the condition test is a semi join, so a trial with several
    matching conditions is not repeated. ``distinct`` collapses repeated rows.
    """
    rows = trials.where(is_in("wider_grouping", groupings) & is_in("comparator", comparators))
    if broad_conditions is not None:
        cond = conditions.where(is_in("mesh_broad_label", broad_conditions)).select("nct_id")
        rows = rows.join(cond, "nct_id", "left_semi")
    rows = rows.select(*COHORT_COLUMNS)
    return rows.distinct() if distinct else rows


def simplified_condition(col: str = "conditions",
                         rules: tuple[str, ...] = P.SIMPLIFY_RULES) -> F.Column:
    """The last rule text occurring in the condition text, else null."""
    expr = None
    for rule in reversed(rules):
        hit = F.col(col).contains(rule)
        expr = F.when(hit, F.lit(rule)) if expr is None else expr.when(hit, F.lit(rule))
    return expr if expr is not None else F.lit(None).cast("string")


def simplify_conditions(cohort: DataFrame, rules: tuple[str, ...] = P.SIMPLIFY_RULES,
                        exclude: tuple[str, ...] = P.SIMPLIFY_EXCLUDE,
                        fallback: tuple[tuple[str, str], ...] = ()) -> DataFrame:
    """Replace the condition text by one simplified condition.

    Rows with no condition text or an excluded text are dropped. The last
    rule found (as a case-sensitive substring) names the condition; with no
    match it is null, unless ``fallback`` maps the exact text to a condition.
    """
    kept = cohort.where(F.col("conditions").isNotNull() & not_in("conditions", exclude))
    new = simplified_condition("conditions", rules)
    for text, target in fallback:
        new = F.coalesce(new, F.when(F.col("conditions") == text, F.lit(target)))
    return kept.withColumn("conditions", new).distinct()


def review_queue(df: DataFrame, statuses: tuple[str, ...] = P.REVIEW_STATUSES,
                 cols: tuple[str, ...] = REVIEW_COLUMNS, distinct: bool = True) -> DataFrame:
    """Rows whose comparator status needs a manual decision."""
    out = df.where(is_in("comparator", statuses)).select(*cols)
    return out.distinct() if distinct else out


def comparator_decisions(review_log: DataFrame) -> DataFrame:
    """Distinct ``(nct_id, decision)`` pairs of comparator reviews."""
    return (review_log.where(F.col("kind") == "comparator")
            .select(F.col("subject").alias("nct_id"), "decision").distinct())


def split_reviewed(cohort: DataFrame, decisions: DataFrame, atc_names: DataFrame,
                   placebo: tuple[str, ...] = P.PLACEBO_DECISIONS,
                   excluded: tuple[str, ...] = P.EXCLUDING_DECISIONS) -> DataFrame:
    """Reviewed decisions joined back to the cohort rows of their trial.

    A placebo or standard-care decision gives a ``plac_stnd`` row; any other
    non-excluding decision naming a drug exactly gives one
    ``drug_class_not_compared`` row per code of that name (``atc_7_a``);
    unknown names give nothing. The code list is a fixed drug vocabulary and
    is broadcast.
    """
    base = cohort.select("nct_id", "b", "atc_7")
    plac = decisions.where(is_in("decision", placebo)).select("nct_id", F.col("decision").alias("a"))
    plac_rows = base.join(plac, "nct_id").select(
        "nct_id", "a", "b", "atc_7", F.lit(None).cast("string").alias("atc_7_a"),
        F.lit("plac_stnd").alias("comparator"))
    drug_codes = atc_names.where(F.col("kind") == "drug").select(
        F.col("name").alias("__name"), F.col("code").alias("atc_7_a"))
    named = decisions.where(F.col("decision").isNotNull() & not_in("decision", placebo)
                            & not_in("decision", excluded))
    named = named.join(F.broadcast(drug_codes), named["decision"] == drug_codes["__name"]).select(
        "nct_id", F.col("decision").alias("a"), "atc_7_a")
    drug_rows = base.join(named, "nct_id").select(
        "nct_id", "a", "b", "atc_7", "atc_7_a", F.lit("drug_class_not_compared").alias("comparator"))
    return plac_rows.unionByName(drug_rows).distinct()


SIMILARITY_LABELS = ((3, "same_drug"), (2, "same_5"), (1, "same_4"), (0, "diff_class"))


def similarity_level(a: str = "atc_7", b: str = "atc_7_a") -> F.Column:
    """3, 2, 1 when the codes share their first 7, 5 or 4 characters; else 0."""
    def same(n: int) -> F.Column:
        return F.substring(F.col(a), 1, n) == F.substring(F.col(b), 1, n)

    return F.when(same(7), 3).when(same(5), 2).when(same(4), 1).otherwise(0)


def classify_comparator(split: DataFrame, by: tuple[str, ...] = ("a",)) -> DataFrame:
    """Similarity of a named comparator to the studied drugs.

    The best level among a group's rows decides for all of them: by default
    the group is the comparator name across all trials; ``by=("nct_id", "a")``
    decides per trial. The decision is an aggregate joined back, not a window,
    so a comparator named in a large share of trials is combined map-side and
    its rows are dealt over several tasks.
    """
    rows = split.where(F.col("comparator") == "drug_class_not_compared").withColumn(
        "__lvl", similarity_level())
    best = rows.groupBy(*by).agg(F.max("__lvl").alias("__best"), F.count("*").alias("__rows"))
    label = None
    for lvl, name in SIMILARITY_LABELS:
        label = F.when(F.col("__best") == lvl, name) if label is None else label.when(F.col("__best") == lvl, name)
    return (join_back(rows, best, by, "inner").select("nct_id", "a", "b", "atc_7", label.alias("comparator"))
            .distinct())


def resolve_comparators(simplified: DataFrame, decisions: DataFrame,
                        conditions: tuple[str, ...] = P.DIABETES_CONDITIONS,
                        placebo_only: bool = True, promote: tuple[str, ...] = ("undefined",),
                        placebo: tuple[str, ...] = P.PLACEBO_DECISIONS,
                        excluded: tuple[str, ...] = P.EXCLUDING_DECISIONS) -> DataFrame:
    """Settle comparators from review decisions for the chosen conditions.

    A ``promote`` status (by default only ``undefined``) becomes ``plac_stnd``
    when the trial was reviewed as placebo or standard care, else
    ``head to head``; trials with any excluding decision drop out; with
    ``placebo_only`` only ``plac_stnd`` rows remain. Column ``a`` is dropped
    and the rows are kept as they are (no de-duplication).
    """
    rows = simplified.where(is_in("conditions", conditions))
    excluded_ids = decisions.where(is_in("decision", excluded)).select("nct_id")
    rows = rows.join(excluded_ids, "nct_id", "left_anti")
    placebo_ids = decisions.where(is_in("decision", placebo)).select("nct_id")
    rows = flag_membership(rows, "nct_id", placebo_ids, "__reviewed_placebo")
    comparator = (F.when(is_in("comparator", promote),
                         F.when(F.col("__reviewed_placebo"), F.lit("plac_stnd")).otherwise(F.lit("head to head")))
                  .otherwise(F.col("comparator")))
    rows = rows.withColumn("comparator", comparator)
    if placebo_only:
        rows = rows.where(F.col("comparator") == "plac_stnd")
    return rows.select(*RESOLVED_COLUMNS)


def arm_rows(studies: DataFrame, review_log: DataFrame) -> DataFrame:
    """Arm counts from the registry and from manual look-ups, appended (duplicates kept)."""
    registry = (studies.where(F.col("number_of_arms").isNotNull())
                .select("nct_id", F.col("number_of_arms").alias("arms")).distinct()
                .withColumn("__source", F.lit(0)))
    looked_up = (review_log.where((F.col("kind") == "comparator") & F.col("arms_looked_up").isNotNull())
                 .select(F.col("subject").alias("nct_id"), F.col("arms_looked_up").alias("arms"))
                 .distinct().withColumn("__source", F.lit(1)))
    return registry.unionByName(looked_up)


def attach_arms(resolved: DataFrame, studies: DataFrame, review_log: DataFrame,
                prefer: str | None = None) -> DataFrame:
    """Join arm counts to the resolved cohort; trials with none drop out.

    By default a trial with a count in both sources gets two rows, even when
    the counts agree. ``prefer="registry"`` keeps the registry count alone
    when there is one.
    """
    arms = arm_rows(studies, review_log)
    if prefer == "registry":
        registry_ids = arms.where(F.col("__source") == 0).select("nct_id")
        arms = arms.where(F.col("__source") == 0).unionByName(
            arms.where(F.col("__source") == 1).join(registry_ids, "nct_id", "left_anti"))
    return resolved.join(arms.drop("__source"), "nct_id").select(*RESOLVED_COLUMNS, "arms")


def first_drug_names(atc_names: DataFrame) -> DataFrame:
    """``(code, drug_class)``: the first drug name of each code in file order.

    The code list is a fixed vocabulary (a few hundred codes, bounded by the
    drug classification itself), so callers may broadcast it.
    """
    drugs = atc_names.where(F.col("kind") == "drug")
    return first_per_group(drugs, ["code"], ["line_no"]).select("code", F.col("name").alias("drug_class"))


def first_titles(atc_names: DataFrame) -> DataFrame:
    """``(code, title)``: the first class title of each code in file order (bounded vocabulary)."""
    titles = atc_names.where(F.col("kind") == "title")
    return first_per_group(titles, ["code"], ["line_no"]).select("code", F.col("name").alias("title"))


def size_arms(armed: DataFrame, atc_names: DataFrame) -> DataFrame:
    """Participants per arm with the drug's 5-character class and its first class name.

    ``n_per_grp`` truncates enrollment / arms toward zero (null for 0 arms);
    rows whose class has no drug name are dropped.
    """
    names = F.broadcast(first_drug_names(atc_names))
    rows = armed.withColumn("atc_5", F.substring("atc_7", 1, 5))
    return rows.join(names, rows["atc_5"] == names["code"]).select(
        "nct_id", F.col("b").alias("drug"), F.col("atc_7").alias("atc"),
        truncating_divide("enrollment", "arms").alias("n_per_grp"), "atc_5", "drug_class")


def class_summary(sized: DataFrame, distinct_trials: bool = False) -> DataFrame:
    """Classes, drugs, trials and participants overall, per class and per drug.

    One aggregation over grouping sets computes the classes and drugs; the
    overall row is an aggregate of its own, so an empty cohort has one too. ``trials`` counts rows unless ``distinct_trials``; participants
    assume two compared arms (``2 * n_per_grp``) and are null when a group
    holds a null size.
    """
    keys = ["atc_5", "drug_class", "drug", "atc"]
    trials = F.count_distinct("nct_id") if distinct_trials else F.count(F.lit(1))
    totals = [F.count_distinct("drug_class").alias("__classes"), F.count_distinct("drug").alias("__drugs"),
              trials.alias("trials"), strict_sum(F.col("n_per_grp").cast("long") * 2).alias("participants")]
    g = sized.groupingSets([["atc_5", "drug_class"], keys], *keys).agg(F.grouping_id().alias("__gid"), *totals)
    g = g.unionByName(sized.agg(*totals).withColumns(
        {"__gid": F.lit(15).cast("long"), **{k: F.lit(None).cast("string") for k in keys}}))
    level = F.when(F.col("__gid") == 15, "overall").when(F.col("__gid") == 3, "class").otherwise("drug")
    return g.select(
        level.alias("level"), *keys,
        F.when(F.col("__gid") == 15, F.col("__classes")).alias("classes"),
        F.when(F.col("__gid") != 0, F.col("__drugs")).alias("drugs"),
        F.col("trials").cast("long"), F.col("participants").cast("long"))


def coverage_audit(resolved: DataFrame, studies: DataFrame, review_log: DataFrame,
                   design_outcomes: DataFrame) -> DataFrame:
    """``(nct_id, issue)`` for cohort trials with an imputed enrollment, no arm
    count, no planned outcome or no registry record."""
    ids = resolved.select("nct_id").distinct()
    st = studies.groupBy("nct_id").agg(
        F.max(not_in("enrollment_type", ["Actual"]).cast("int")).alias("__imputed"),
        F.max(F.col("number_of_arms").isNotNull().cast("int")).alias("__arms"),
        F.lit(True).alias("__study"))
    looked = (review_log.where((F.col("kind") == "comparator") & F.col("arms_looked_up").isNotNull())
              .select(F.col("subject").alias("nct_id")))
    planned = design_outcomes.select("nct_id")
    j = ids.join(st, "nct_id", "left")
    j = flag_membership(j, "nct_id", looked, "__looked")
    j = flag_membership(j, "nct_id", planned, "__planned")
    issues = F.array(
        F.when(F.col("__imputed") == 1, F.lit("imputed_enrollment")),
        F.when(~F.coalesce(F.col("__arms") == 1, F.lit(False)) & ~F.col("__looked"), F.lit("no_arm_count")),
        F.when(~F.col("__planned"), F.lit("no_planned_outcome")),
        F.when(F.col("__study").isNull(), F.lit("no_study_record")))
    return (j.select("nct_id", F.explode(issues).alias("issue"))
            .where(F.col("issue").isNotNull()))


def results_coverage(cohort: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Cohort trials in total and those with reported results (any reported outcome)."""
    ids = cohort.select("nct_id").distinct()
    with_results = ids.join(outcomes.select("nct_id"), "nct_id", "left_semi")
    return ids.agg(F.count(F.lit(1)).alias("trials")).crossJoin(
        with_results.agg(F.count(F.lit(1)).alias("with_results")))


def expand_cohort_by_condition(trials: DataFrame, conditions: DataFrame,
                               chosen: tuple[str, ...] = P.RHEUMATOLOGY_CONDITIONS,
                               comparators: tuple[str, ...] | None = P.RHEUMATOLOGY_COMPARATORS,
                               groupings: tuple[str, ...] | None = None) -> DataFrame:
    """One row per trial-drug row and matching preferred condition (exact names)."""
    rows = trials.where(is_in("comparator", comparators) & is_in("wider_grouping", groupings))
    cond = conditions.where(is_in("condition_preferred", chosen)).select(
        "nct_id", F.col("condition_preferred").alias("condition"))
    return rows.join(cond, "nct_id").select(*EXPANDED_COLUMNS).distinct()


def arm_count_histogram(cohort: DataFrame, studies: DataFrame) -> DataFrame:
    """Cohort trials per registry arm count."""
    ids = cohort.select("nct_id").distinct()
    arms = studies.where(F.col("number_of_arms").isNotNull()).select("nct_id", F.col("number_of_arms").alias("arms"))
    return (ids.join(arms, "nct_id").groupBy("arms")
            .agg(F.count_distinct("nct_id").alias("trials")))


def design_counts(sized: DataFrame, studies: DataFrame) -> DataFrame:
    """Cohort trials per non-null intervention model."""
    ids = sized.select("nct_id").distinct()
    return (studies.where(F.col("intervention_model").isNotNull())
            .join(ids, "nct_id", "left_semi").groupBy("intervention_model")
            .agg(F.count_distinct("nct_id").alias("trials")))


def detail_extracts(cohort: DataFrame, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The rows of each detail table whose trial is in the cohort, unchanged (semi joins)."""
    ids = cohort.select("nct_id").distinct()
    return {name: df.join(ids, "nct_id", "left_semi") for name, df in tables.items()}


# ---------------------------------------------------------------- jobs


def _simplified(t: RegistryTables, spec: P.CohortSpec = P.CohortSpec()) -> DataFrame:
    cohort = select_cohort(t.trials, t.conditions_lkp, spec.groupings, spec.comparators,
                           spec.broad_conditions, distinct=False)
    return simplify_conditions(cohort, spec.simplify_rules, spec.simplify_exclude)


def _resolved(t: RegistryTables, spec: P.CohortSpec = P.CohortSpec()) -> DataFrame:
    return resolve_comparators(_simplified(t, spec), comparator_decisions(t.review_log),
                               spec.analysis_conditions, spec.placebo_only, spec.promote)


def sized_cohort(t: RegistryTables, spec: P.CohortSpec = P.CohortSpec()) -> DataFrame:
    """The sized cohort of a registry: selection through arm sizes."""
    armed = attach_arms(_resolved(t, spec), t.studies, t.review_log)
    return size_arms(armed, t.atc_names)


def select_cohort_job(spark: SparkSession, root: str) -> DataFrame:
    t = RegistryTables(spark, root)
    return select_cohort(t.trials, t.conditions_lkp)


def simplify_conditions_job(spark: SparkSession, root: str) -> DataFrame:
    return _simplified(RegistryTables(spark, root))


def comparator_review_export_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The comparator review queue, written as a folder of headed CSV files with nulls as ``NA`` to ``out``
    (a fresh folder below the shared checkpoint root by default) for the reviewers."""
    from trialscope.operators.relational import materialize
    from trialscope.session import run_folder
    from trialscope.sources.files import write_csv
    queue = materialize(review_queue(_simplified(RegistryTables(spark, root))))
    write_csv(queue, out or run_folder(spark, "comparator_review_export"), null_value="NA")
    return queue


def split_reviewed_job(spark: SparkSession, root: str) -> DataFrame:
    t = RegistryTables(spark, root)
    return split_reviewed(_simplified(t), comparator_decisions(t.review_log), t.atc_names)


def classify_comparator_job(spark: SparkSession, root: str) -> DataFrame:
    return classify_comparator(split_reviewed_job(spark, root))


def classify_comparator_per_trial_job(spark: SparkSession, root: str) -> DataFrame:
    return classify_comparator(split_reviewed_job(spark, root), by=("nct_id", "a"))


def resolve_comparators_job(spark: SparkSession, root: str) -> DataFrame:
    return _resolved(RegistryTables(spark, root))


def attach_arms_job(spark: SparkSession, root: str) -> DataFrame:
    t = RegistryTables(spark, root)
    return attach_arms(_resolved(t), t.studies, t.review_log)


def size_arms_job(spark: SparkSession, root: str) -> DataFrame:
    return sized_cohort(RegistryTables(spark, root))


def class_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return class_summary(size_arms_job(spark, root))


def class_level(sized: DataFrame) -> DataFrame:
    """Drugs, trials (rows) and participants per drug class: the class level of ``class_summary``
    as one plain aggregation."""
    return sized.groupBy("atc_5", "drug_class").agg(
        F.count_distinct("drug").alias("drugs"), F.count(F.lit(1)).alias("trials"),
        strict_sum(F.col("n_per_grp").cast("long") * 2).cast("long").alias("participants"))


def class_level_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Drugs, trials and participants per drug class of the placebo-controlled cohort."""
    return class_level(size_arms_job(spark, root))


def coverage_audit_job(spark: SparkSession, root: str) -> DataFrame:
    t = RegistryTables(spark, root)
    return coverage_audit(_resolved(t), t.studies, t.review_log, t.design_outcomes)


def results_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    """Trials of the resolved diabetes cohort, and how many of them have reported results."""
    t = RegistryTables(spark, root)
    return results_coverage(_resolved(t), t.outcomes)


def expand_cohort_by_condition_job(spark: SparkSession, root: str) -> DataFrame:
    t = RegistryTables(spark, root)
    return expand_cohort_by_condition(t.trials, t.conditions_lkp)


def arm_count_histogram_job(spark: SparkSession, root: str) -> DataFrame:
    t = RegistryTables(spark, root)
    return arm_count_histogram(expand_cohort_by_condition(t.trials, t.conditions_lkp), t.studies)


def design_counts_job(spark: SparkSession, root: str) -> DataFrame:
    t = RegistryTables(spark, root)
    return design_counts(sized_cohort(t), t.studies)


def cohort_detail_extract_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the rheumatology cohort's rows of four detail tables and count them.

    Each extract is written as its own Parquet table under ``out`` (a fresh
    folder below the shared checkpoint root by default); the counts are read
    back from the stored tables.
    """
    from trialscope.session import run_folder
    from trialscope.sources.files import save_table
    t = RegistryTables(spark, root)
    out = out or run_folder(spark, "cohort_detail_extract")
    cohort = expand_cohort_by_condition(t.trials, t.conditions_lkp)
    names = ("studies", "outcomes", "outcome_analyses", "design_outcomes")
    extracts = detail_extracts(cohort, {n: t[n] for n in names})
    parts = []
    for name, df in extracts.items():
        save_table(df, f"{out}/{name}")
        parts.append(spark.read.parquet(f"{out}/{name}").agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("table_name"), "rows"))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over views named after the registry tables, stating what
# each cohort job returns; tests compare the jobs with them.

COHORT_CTES = """
WITH sel AS (
  SELECT DISTINCT t.nct_id, t.atc_7, t.a, t.b, t.enrollment, t.conditions, t.nct_id_link,
         t.official_title, t.comparator
  FROM trials t
  WHERE t.wider_grouping IN ('A10B ORAL GLUCOSE REGULATORS', 'R03A INHALED ADRENERGIC AGENTS',
                             'R03B OTHER INHALED AIRWAY AGENTS', 'R03D SYSTEMIC AIRWAY AGENTS')
    AND t.comparator IN ('plac_stnd', 'poss_plac_stnd', 'undefined')
    AND EXISTS (SELECT 1 FROM conditions_lkp c WHERE c.nct_id = t.nct_id
                AND c.mesh_broad_label IN ('Lung Diseases, Obstructive', 'Diabetes Mellitus, Type 1',
                                           'Diabetes Mellitus, Type 2', 'Diabetes Mellitus'))
), simp AS (
  SELECT DISTINCT nct_id, atc_7, a, b, enrollment,
    CASE WHEN contains(conditions, 'Diabetes Mellitus, Type 2') THEN 'Diabetes Mellitus, Type 2'
         WHEN contains(conditions, 'Pulmonary Disease, Chronic Obstructive') THEN 'Pulmonary Disease, Chronic Obstructive'
         WHEN contains(conditions, 'Asthma') THEN 'Asthma' END AS conditions,
    nct_id_link, official_title, comparator
  FROM sel WHERE conditions IS NOT NULL AND conditions <> 'Diabetes Mellitus, Type 1'
), dec AS (
  SELECT DISTINCT subject AS nct_id, decision FROM review_log WHERE kind = 'comparator'
), res_all AS (
  SELECT s.nct_id, s.atc_7, s.b, s.enrollment, s.conditions, s.nct_id_link, s.official_title,
    CASE WHEN s.comparator = 'undefined' THEN
      CASE WHEN EXISTS (SELECT 1 FROM dec d WHERE d.nct_id = s.nct_id
                        AND d.decision IN ('placebo', 'standard care')) THEN 'plac_stnd' ELSE 'head to head' END
    ELSE s.comparator END AS comparator
  FROM simp s
  WHERE s.conditions IN ('Diabetes Mellitus, Type 2', 'Diabetes Mellitus, Type 1', 'Diabetes Mellitus')
    AND NOT EXISTS (SELECT 1 FROM dec d WHERE d.nct_id = s.nct_id
                    AND d.decision IN ('non randomised comparison', 'delivery method', 'timing study'))
), res AS (
  SELECT * FROM res_all WHERE comparator = 'plac_stnd'
), arm_rows AS (
  SELECT nct_id, arms FROM (SELECT DISTINCT nct_id, number_of_arms AS arms FROM studies
                            WHERE number_of_arms IS NOT NULL)
  UNION ALL
  SELECT nct_id, arms FROM (SELECT DISTINCT subject AS nct_id, arms_looked_up AS arms FROM review_log
                            WHERE kind = 'comparator' AND arms_looked_up IS NOT NULL)
), attached AS (
  SELECT r.*, a.arms FROM res r JOIN arm_rows a ON a.nct_id = r.nct_id
), drug_name AS (
  SELECT code, arg_min(name, line_no) AS drug_class FROM atc_names WHERE kind = 'drug' GROUP BY code
), title_name AS (
  SELECT code, arg_min(name, line_no) AS title FROM atc_names WHERE kind = 'title' GROUP BY code
), sized AS (
  SELECT a.nct_id, a.b AS drug, a.atc_7 AS atc,
    CAST(CASE WHEN a.arms <> 0 THEN trunc(a.enrollment / a.arms) END AS INTEGER) AS n_per_grp,
    substr(a.atc_7, 1, 5) AS atc_5, n.drug_class
  FROM attached a JOIN drug_name n ON n.code = substr(a.atc_7, 1, 5)
), split AS (
  SELECT DISTINCT * FROM (
    SELECT s.nct_id, d.decision AS a, s.b, s.atc_7, CAST(NULL AS VARCHAR) AS atc_7_a, 'plac_stnd' AS comparator
    FROM simp s JOIN dec d ON d.nct_id = s.nct_id WHERE d.decision IN ('placebo', 'standard care')
    UNION ALL
    SELECT s.nct_id, d.decision AS a, s.b, s.atc_7, n.code AS atc_7_a, 'drug_class_not_compared'
    FROM simp s JOIN dec d ON d.nct_id = s.nct_id
    JOIN atc_names n ON n.kind = 'drug' AND n.name = d.decision
    WHERE d.decision NOT IN ('placebo', 'standard care', 'non randomised comparison', 'delivery method',
                             'timing study'))
), split_lvl AS (
  SELECT *, CASE WHEN substr(atc_7, 1, 7) = substr(atc_7_a, 1, 7) THEN 3
                 WHEN substr(atc_7, 1, 5) = substr(atc_7_a, 1, 5) THEN 2
                 WHEN substr(atc_7, 1, 4) = substr(atc_7_a, 1, 4) THEN 1 ELSE 0 END AS lvl
  FROM split WHERE comparator = 'drug_class_not_compared'
), expanded AS (
  SELECT DISTINCT t.nct_id, t.atc_7, t.a, t.b, t.enrollment, c.condition_preferred AS condition, t.comparator
  FROM trials t JOIN conditions_lkp c ON c.nct_id = t.nct_id
  WHERE c.condition_preferred IN ('Arthritis, Rheumatoid', 'Arthritis, Psoriatic', 'Spondylitis, Ankylosing',
                                  'Psoriasis')
    AND t.comparator IN ('plac_stnd', 'poss_plac_stnd', 'undefined')
)
"""

SIMILARITY_CASE = """CASE max(lvl) WHEN 3 THEN 'same_drug' WHEN 2 THEN 'same_5' WHEN 1 THEN 'same_4'
                          ELSE 'diff_class' END"""

SELECT_COHORT_SQL = COHORT_CTES + "SELECT * FROM sel"
SIMPLIFY_CONDITIONS_SQL = COHORT_CTES + "SELECT * FROM simp"
COMPARATOR_REVIEW_EXPORT_SQL = COHORT_CTES + """
SELECT DISTINCT nct_id, official_title, nct_id_link, a, b, comparator FROM simp
WHERE comparator IN ('undefined', 'poss_plac_stnd')"""
SPLIT_REVIEWED_SQL = COHORT_CTES + "SELECT * FROM split"
CLASSIFY_COMPARATOR_SQL = COHORT_CTES + f"""
SELECT DISTINCT s.nct_id, s.a, s.b, s.atc_7, g.comparator
FROM split_lvl s JOIN (SELECT a, {SIMILARITY_CASE} AS comparator FROM split_lvl GROUP BY a) g ON g.a = s.a"""
CLASSIFY_COMPARATOR_PER_TRIAL_SQL = COHORT_CTES + f"""
SELECT DISTINCT s.nct_id, s.a, s.b, s.atc_7, g.comparator
FROM split_lvl s JOIN (SELECT nct_id, a, {SIMILARITY_CASE} AS comparator FROM split_lvl GROUP BY nct_id, a) g
  ON g.a = s.a AND g.nct_id = s.nct_id"""
RESOLVE_COMPARATORS_SQL = COHORT_CTES + "SELECT * FROM res"
ATTACH_ARMS_SQL = COHORT_CTES + "SELECT * FROM attached"
SIZE_ARMS_SQL = COHORT_CTES + "SELECT * FROM sized"
CLASS_SUMMARY_SQL = COHORT_CTES + """
SELECT 'overall' AS level, NULL::VARCHAR AS atc_5, NULL::VARCHAR AS drug_class, NULL::VARCHAR AS drug,
       NULL::VARCHAR AS atc, count(DISTINCT drug_class)::BIGINT AS classes, count(DISTINCT drug)::BIGINT AS drugs,
       count(*)::BIGINT AS trials,
       CASE WHEN count(n_per_grp) = count(*) THEN coalesce(sum(2 * n_per_grp), 0) END::BIGINT AS participants
FROM sized
UNION ALL
SELECT 'class', atc_5, drug_class, NULL, NULL, NULL, count(DISTINCT drug), count(*),
       CASE WHEN count(n_per_grp) = count(*) THEN sum(2 * n_per_grp) END::BIGINT
FROM sized GROUP BY atc_5, drug_class
UNION ALL
SELECT 'drug', atc_5, drug_class, drug, atc, NULL, NULL, count(*),
       CASE WHEN count(n_per_grp) = count(*) THEN sum(2 * n_per_grp) END::BIGINT
FROM sized GROUP BY atc_5, drug_class, drug, atc"""
CLASS_LEVEL_SUMMARY_SQL = COHORT_CTES + """
SELECT atc_5, drug_class, count(DISTINCT drug)::BIGINT AS drugs, count(*)::BIGINT AS trials,
       CASE WHEN count(n_per_grp) = count(*) THEN sum(2 * n_per_grp) END::BIGINT AS participants
FROM sized GROUP BY atc_5, drug_class"""
COVERAGE_AUDIT_SQL = COHORT_CTES + """
, ids AS (SELECT DISTINCT nct_id FROM res)
SELECT nct_id, 'imputed_enrollment' AS issue FROM ids i
WHERE EXISTS (SELECT 1 FROM studies s WHERE s.nct_id = i.nct_id
              AND (s.enrollment_type IS NULL OR s.enrollment_type <> 'Actual'))
UNION ALL
SELECT nct_id, 'no_arm_count' FROM ids i
WHERE NOT EXISTS (SELECT 1 FROM studies s WHERE s.nct_id = i.nct_id AND s.number_of_arms IS NOT NULL)
  AND NOT EXISTS (SELECT 1 FROM review_log r WHERE r.kind = 'comparator' AND r.subject = i.nct_id
                  AND r.arms_looked_up IS NOT NULL)
UNION ALL
SELECT nct_id, 'no_planned_outcome' FROM ids i
WHERE NOT EXISTS (SELECT 1 FROM design_outcomes d WHERE d.nct_id = i.nct_id)
UNION ALL
SELECT nct_id, 'no_study_record' FROM ids i
WHERE NOT EXISTS (SELECT 1 FROM studies s WHERE s.nct_id = i.nct_id)"""
EXPAND_COHORT_BY_CONDITION_SQL = COHORT_CTES + "SELECT * FROM expanded"
RESULTS_COVERAGE_SQL = COHORT_CTES + """
SELECT count(DISTINCT nct_id)::BIGINT AS trials,
       count(DISTINCT nct_id) FILTER (WHERE nct_id IN (SELECT nct_id FROM outcomes))::BIGINT AS with_results
FROM res"""
ARM_COUNT_HISTOGRAM_SQL = COHORT_CTES + """
SELECT s.number_of_arms AS arms, count(DISTINCT s.nct_id)::BIGINT AS trials
FROM studies s WHERE s.number_of_arms IS NOT NULL AND s.nct_id IN (SELECT nct_id FROM expanded)
GROUP BY s.number_of_arms"""
DESIGN_COUNTS_SQL = COHORT_CTES + """
SELECT intervention_model, count(DISTINCT nct_id)::BIGINT AS trials FROM studies
WHERE intervention_model IS NOT NULL AND nct_id IN (SELECT nct_id FROM sized)
GROUP BY intervention_model"""
COHORT_DETAIL_EXTRACT_SQL = COHORT_CTES + """
, ids AS (SELECT DISTINCT nct_id FROM expanded)
SELECT 'studies' AS table_name, count(*)::BIGINT AS rows FROM studies WHERE nct_id IN (SELECT nct_id FROM ids)
UNION ALL SELECT 'outcomes', count(*) FROM outcomes WHERE nct_id IN (SELECT nct_id FROM ids)
UNION ALL SELECT 'outcome_analyses', count(*) FROM outcome_analyses WHERE nct_id IN (SELECT nct_id FROM ids)
UNION ALL SELECT 'design_outcomes', count(*) FROM design_outcomes WHERE nct_id IN (SELECT nct_id FROM ids)"""
