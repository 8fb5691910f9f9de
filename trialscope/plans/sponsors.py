"""Sponsors, data-sharing repositories and drug availability."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope import presets as P
from trialscope.functions import is_in, not_in, paste
from trialscope.operators.relational import flag_membership
from trialscope.sources.tables import RegistryTables


def requested_trials(listings: DataFrame) -> DataFrame:
    """Trials with a listing that received at least one data request."""
    return listings.where(F.col("requests") > 0).select("nct_id").distinct()


def repository_membership(trials: DataFrame, listings: DataFrame,
                          repositories: tuple[str, ...] = P.REPOSITORIES,
                          other: str = P.OTHER_REPOSITORY) -> DataFrame:
    """``(repository, nct_id)`` for each trial of the table, with ``other`` for trials in none.

    Trials and listings are gathered by trial in one aggregation, so no task
    holds several tables of all trials at once.
    """
    known = trials.select("nct_id", F.lit(True).alias("known"), F.lit(None).cast("string").alias("repository"))
    listed = (listings.where(is_in("repository", repositories) & F.col("nct_id").isNotNull())
              .select("nct_id", F.lit(False).alias("known"), "repository"))
    held = (known.unionByName(listed).groupBy("nct_id")
            .agg(F.max("known").alias("known"), F.collect_set("repository").alias("held")).where("known"))
    return held.select(F.explode(F.when(F.size("held") > 0, F.col("held")).otherwise(F.array(F.lit(other))))
                       .alias("repository"), "nct_id")


def sponsor_requests(sponsors: DataFrame, trials: DataFrame, listings: DataFrame,
                     extra_requested: DataFrame | None = None) -> DataFrame:
    """Per lead sponsor of the table's trials: total, requested and not requested, largest first.

    ``extra_requested`` adds hand-corrected requested trial ids.
    """
    leads = (sponsors.where(F.col("lead_or_collaborator") == "lead")
             .join(trials.select("nct_id"), "nct_id", "left_semi"))
    req = requested_trials(listings)
    if extra_requested is not None:
        req = req.unionByName(extra_requested.select("nct_id"))
    flagged = flag_membership(leads, "nct_id", req, "__req")
    out = flagged.groupBy("name").agg(F.count(F.lit(1)).alias("n_tot"), F.count_if("__req").alias("n_req"))
    return (out.select("name", "n_tot", "n_req", (F.col("n_tot") - F.col("n_req")).alias("n_not"))
            .orderBy(F.desc("n_tot"), F.asc("name")))


def sponsor_policies(review_log: DataFrame, excluded: tuple[str, ...] = P.EXCLUDED_POLICIES) -> DataFrame:
    """Reviewed sharing policies per sponsor name, each with its first review; excluded policies removed, null kept."""
    return (review_log.where(F.col("kind") == "sponsor_policy")
            .groupBy(F.col("subject").alias("__name"), F.col("decision").alias("sponsor_policy"))
            .agg(F.min("review_id").alias("review_id")).where(not_in("sponsor_policy", excluded)))


def sponsor_policy_matrix(sponsors: DataFrame, trials: DataFrame, review_log: DataFrame,
                          classes: tuple[str, ...] = P.POLICY_MATRIX_CLASSES) -> DataFrame:
    """Trials per sharing policy and drug class, with each policy's sponsor names.

    Each trial counts once: of its sponsor rows with a reviewed policy, the one
    with the smallest sponsor id (then class code, then review) is kept. The
    pick is an aggregate of the smallest struct per trial, combined map-side.
    """
    listed = trials.where(is_in("atc_3", classes)).select("nct_id", "atc_5").distinct()
    rows = sponsors.select("nct_id", "id", "name").join(listed, "nct_id")
    policies = sponsor_policies(review_log)
    rows = rows.join(policies, rows["name"] == policies["__name"])
    kept = rows.groupBy("nct_id").agg(F.min(F.struct(
        "id", "atc_5", "review_id", "sponsor_policy", "name")).alias("k"))
    kept = kept.select("nct_id", F.col("k.sponsor_policy").alias("sponsor_policy"),
                       F.col("k.atc_5").alias("atc_5"), F.col("k.name").alias("name"))
    names = kept.groupBy("sponsor_policy").agg(
        F.array_join(F.array_sort(F.collect_set("name")), ", ").alias("names"))
    counts = kept.groupBy("sponsor_policy", "atc_5").agg(F.count(F.lit(1)).alias("n"))
    return counts.join(names, counts["sponsor_policy"].eqNullSafe(names["sponsor_policy"])).select(
        counts["sponsor_policy"], "names", "atc_5", "n")


def policy_matrix_wide(matrix: DataFrame, codes: list[str] | None = None) -> DataFrame:
    """The policy matrix pivoted on class code (one column per code, sorted)."""
    g = matrix.groupBy("sponsor_policy", "names")
    return (g.pivot("atc_5", sorted(codes)) if codes is not None else g.pivot("atc_5")).agg(F.first("n"))


def code_legend(codes: DataFrame, atc_names: DataFrame) -> DataFrame:
    """One line naming each distinct code with its first title (``NA`` when untitled), in code order."""
    from trialscope.plans.cohort import first_titles
    distinct_codes = codes.select(F.col("atc_5").alias("code")).distinct()
    labelled = distinct_codes.join(F.broadcast(first_titles(atc_names)), "code", "left")
    entries = F.array_sort(F.collect_list(F.struct("code", paste("code", "title", sep="-").alias("t"))))
    return labelled.agg(F.array_join(F.transform(entries, lambda e: e["t"]), ", ").alias("legend"))


def sponsored_cohort(sized: DataFrame, sponsors: DataFrame,
                     classes: tuple[str, ...] = P.ESTABLISHED_CLASSES) -> DataFrame:
    """Sized cohort rows of the chosen classes with every sponsor of the trial."""
    rows = sized.where(is_in("atc_5", classes))
    sp = sponsors.select("nct_id", F.col("id").alias("sponsor_id"), "lead_or_collaborator", "name")
    return rows.join(sp, "nct_id")


def sponsored_studies(sponsored: DataFrame, studies: DataFrame) -> DataFrame:
    return studies.join(sponsored.select("nct_id"), "nct_id", "left_semi")


def availability_gap(sponsored: DataFrame, listings: DataFrame,
                     held: tuple[str, ...] = P.HELD_REPOSITORIES) -> DataFrame:
    """Sponsors of trials not yet held, counted over all roles and over leads.

    A trial is held when it has a lead sponsor row and a listing in a held
    repository.
    """
    lead_ids = sponsored.where(F.col("lead_or_collaborator") == "lead").select("nct_id")
    held_ids = listings.where(is_in("repository", held)).select("nct_id").join(lead_ids, "nct_id", "left_semi")
    remaining = sponsored.join(held_ids, "nct_id", "left_anti")
    return remaining.groupBy("name").agg(
        F.count(F.lit(1)).alias("n_all"),
        F.count_if(F.col("lead_or_collaborator") == "lead").alias("n_lead"))


def drug_availability(trials: DataFrame, listings: DataFrame, sponsors: DataFrame,
                      atc_names: DataFrame, classes: tuple[str, ...] = P.IMMUNE_CLASSES) -> DataFrame:
    """Requested trials per drug of the chosen classes, split by whether the data are obtainable now."""
    from trialscope.plans.cohort import first_titles
    req = requested_trials(listings)
    direct = listings.where(F.col("repository") == P.GOT_NOW_REPOSITORY).select("nct_id")
    via_sponsor = (listings.where(F.col("repository") == P.GOT_NOW_SPONSOR_REPOSITORY).select("nct_id")
                   .join(sponsors.where(F.lower("name").contains(P.GOT_NOW_SPONSOR_PATTERN)).select("nct_id"),
                         "nct_id", "left_semi"))
    rows = trials.where(is_in("atc_3", classes)).join(req, "nct_id", "left_semi")
    rows = flag_membership(rows, "nct_id", direct.unionByName(via_sponsor), "got_now")
    counts = rows.groupBy("b", "atc_3", "atc_4", "atc_5", "atc_7", "got_now").agg(
        F.count_distinct("nct_id").alias("trials"))
    titles = F.broadcast(first_titles(atc_names))
    out = counts.join(titles, counts["atc_5"] == titles["code"], "left")
    return out.select(F.col("b").alias("name"), "atc_7", "title", "got_now", F.col("trials").cast("long"))


def mechanism_queue(availability: DataFrame, titles: tuple[str, ...] = P.BROAD_CLASS_TITLES) -> DataFrame:
    """Drugs whose class title is too broad to imply a mechanism."""
    return availability.where(is_in("title", titles)).select("atc_7", "name").distinct()


def attach_mechanisms(availability: DataFrame, review_log: DataFrame) -> DataFrame:
    """Reviewed mechanism and note by exact drug name; one row per distinct review."""
    reviews = (review_log.where(F.col("kind") == "mechanism")
               .select(F.col("subject").alias("__subject"), F.col("decision").alias("mechanism"), "note")
               .distinct())
    return (availability.join(reviews, availability["name"] == reviews["__subject"], "left")
            .drop("__subject"))


# ---------------------------------------------------------------- jobs


def _sized(t: RegistryTables) -> DataFrame:
    from trialscope.plans.cohort import sized_cohort
    return sized_cohort(t)


def repository_membership_job(spark: SparkSession, root: str) -> DataFrame:
    t = RegistryTables(spark, root)
    return repository_membership(t.trials, t.repo_listings)


def _out(spark: SparkSession, out: str | None, name: str) -> str:
    from trialscope.session import run_folder
    return out or run_folder(spark, name)


def sponsor_requests_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Sponsor request table, also written as a folder of headed CSV files (nulls empty)."""
    from trialscope.operators.relational import materialize
    from trialscope.sources.files import write_csv
    t = RegistryTables(spark, root)
    result = materialize(sponsor_requests(t.sponsors, t.trials, t.repo_listings))
    write_csv(result, _out(spark, out, "sponsor_requests"), null_value="")
    return result


def sponsor_policy_matrix_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The long policy matrix; its wide form (one column per class code) is written as CSV, nulls empty."""
    from trialscope.operators.relational import materialize
    from trialscope.sources.files import write_csv
    t = RegistryTables(spark, root)
    matrix = materialize(sponsor_policy_matrix(t.sponsors, t.trials, t.review_log))
    write_csv(policy_matrix_wide(matrix), _out(spark, out, "sponsor_policy_matrix"), null_value="", single_file=True)
    return matrix


def code_legend_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The legend line, also written as a one-line text file."""
    from trialscope.sources.files import write_lines
    t = RegistryTables(spark, root)
    legend = code_legend(sponsor_policy_matrix(t.sponsors, t.trials, t.review_log), t.atc_names)
    write_lines(legend.coalesce(1), "legend", _out(spark, out, "code_legend"))
    return legend


def sponsored_cohort_job(spark: SparkSession, root: str, studies_out: str | None = None) -> DataFrame:
    """Sponsored cohort rows; the studies rows of their trials are saved as a table alongside."""
    from trialscope.operators.relational import materialize
    from trialscope.sources.files import save_table
    t = RegistryTables(spark, root)
    sponsored = materialize(sponsored_cohort(_sized(t), t.sponsors))
    save_table(sponsored_studies(sponsored, t.studies), _out(spark, studies_out, "sponsored_studies"))
    return sponsored


def availability_gap_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Sponsors of trials not yet held; the lead counts are also written as CSV."""
    from trialscope.operators.relational import materialize
    from trialscope.sources.files import write_csv
    t = RegistryTables(spark, root)
    gap = materialize(availability_gap(sponsored_cohort(_sized(t), t.sponsors), t.repo_listings))
    write_csv(gap.where(F.col("n_lead") > 0).select("name", "n_lead"), _out(spark, out, "availability_gap"))
    return gap


def drug_availability_job(spark: SparkSession, root: str) -> DataFrame:
    t = RegistryTables(spark, root)
    return drug_availability(t.trials, t.repo_listings, t.sponsors, t.atc_names)


def mechanism_review_export_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Drugs needing a mechanism look-up, also written as a headed CSV for the reviewers."""
    from trialscope.sources.files import write_csv
    queue = mechanism_queue(drug_availability_job(spark, root))
    write_csv(queue, _out(spark, out, "mechanism_review_export"), single_file=True)
    return queue


def attach_mechanisms_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Drug availability with reviewed mechanisms, also written as a headed CSV for clinical review."""
    from trialscope.sources.files import write_csv
    t = RegistryTables(spark, root)
    result = attach_mechanisms(drug_availability(t.trials, t.repo_listings, t.sponsors, t.atc_names),
                               t.review_log)
    write_csv(result, _out(spark, out, "attach_mechanisms"), single_file=True)
    return result


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over views named after the registry tables.

REQUESTED_CTE = """
WITH req AS (SELECT DISTINCT nct_id FROM repo_listings WHERE requests > 0),
ids AS (SELECT DISTINCT nct_id FROM trials)
"""

REPOSITORY_MEMBERSHIP_SQL = REQUESTED_CTE + """
, held AS (SELECT DISTINCT repository, nct_id FROM repo_listings
           WHERE repository IN ('csdr', 'yoda', 'biolincc') AND nct_id IN (SELECT nct_id FROM ids))
SELECT repository, nct_id FROM held
UNION ALL
SELECT 'other', nct_id FROM ids WHERE nct_id NOT IN (SELECT nct_id FROM held)"""
SPONSOR_REQUESTS_SQL = REQUESTED_CTE + """
SELECT name, count(*)::BIGINT AS n_tot, count(*) FILTER (WHERE nct_id IN (SELECT nct_id FROM req))::BIGINT AS n_req,
       (count(*) - count(*) FILTER (WHERE nct_id IN (SELECT nct_id FROM req)))::BIGINT AS n_not
FROM sponsors WHERE lead_or_collaborator = 'lead' AND nct_id IN (SELECT nct_id FROM ids)
GROUP BY name"""
POLICY_CTES = """
WITH pol AS (SELECT subject, decision AS sponsor_policy, min(review_id) AS review_id FROM review_log
             WHERE kind = 'sponsor_policy'
               AND (decision IS NULL OR decision NOT IN ('No', 'Not reviewed', 'Yes', 'NIH'))
             GROUP BY subject, decision),
listed AS (SELECT DISTINCT nct_id, atc_5 FROM trials WHERE atc_3 IN ('C09', 'A10')),
j AS (SELECT s.nct_id, s.id, s.name, l.atc_5, p.sponsor_policy, p.review_id FROM sponsors s
      JOIN listed l ON l.nct_id = s.nct_id JOIN pol p ON p.subject = s.name),
kept AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY nct_id
                          ORDER BY id, atc_5, review_id) AS rn
                        FROM j) WHERE rn = 1),
names AS (SELECT sponsor_policy, string_agg(DISTINCT name, ', ' ORDER BY name) AS names
          FROM kept GROUP BY sponsor_policy),
matrix AS (SELECT k.sponsor_policy, n.names, k.atc_5, count(*)::BIGINT AS n
           FROM kept k JOIN names n ON n.sponsor_policy IS NOT DISTINCT FROM k.sponsor_policy
           GROUP BY k.sponsor_policy, n.names, k.atc_5)
"""
SPONSOR_POLICY_MATRIX_SQL = POLICY_CTES + "SELECT * FROM matrix"
CODE_LEGEND_SQL = POLICY_CTES + """
, titles AS (SELECT code, arg_min(name, line_no) AS title FROM atc_names WHERE kind = 'title' GROUP BY code)
SELECT string_agg(c.atc_5 || '-' || coalesce(t.title, 'NA'), ', ' ORDER BY c.atc_5) AS legend
FROM (SELECT DISTINCT atc_5 FROM matrix) c LEFT JOIN titles t ON t.code = c.atc_5"""
DRUG_AVAILABILITY_CTES = REQUESTED_CTE + """
, got AS (SELECT nct_id FROM repo_listings WHERE repository = 'yoda'
          UNION SELECT nct_id FROM repo_listings WHERE repository = 'csdr'
            AND nct_id IN (SELECT nct_id FROM sponsors WHERE contains(lower(name), 'novart'))),
titles AS (SELECT code, arg_min(name, line_no) AS title FROM atc_names WHERE kind = 'title' GROUP BY code),
avail AS (
  SELECT c.b AS name, c.atc_7, t.title, c.got_now, c.trials FROM (
    SELECT b, atc_3, atc_4, atc_5, atc_7, nct_id IN (SELECT nct_id FROM got) AS got_now,
           count(DISTINCT nct_id)::BIGINT AS trials
    FROM trials WHERE atc_3 IN ('L04', 'L01') AND nct_id IN (SELECT nct_id FROM req)
    GROUP BY ALL) c LEFT JOIN titles t ON t.code = c.atc_5)
"""
DRUG_AVAILABILITY_SQL = DRUG_AVAILABILITY_CTES + "SELECT * FROM avail"
MECHANISM_REVIEW_EXPORT_SQL = DRUG_AVAILABILITY_CTES + """
SELECT DISTINCT atc_7, name FROM avail
WHERE title IN ('Selective immunosuppressants', 'Other immunosuppressants', 'Interleukin inhibitors')"""
ATTACH_MECHANISMS_SQL = DRUG_AVAILABILITY_CTES + """
, rev AS (SELECT DISTINCT subject, decision AS mechanism, note FROM review_log WHERE kind = 'mechanism')
SELECT a.*, r.mechanism, r.note FROM avail a LEFT JOIN rev r ON r.subject = a.name"""


def _sponsored_sql(tail: str) -> str:
    from trialscope.plans.cohort import COHORT_CTES
    return COHORT_CTES + """
, sponsored AS (
  SELECT s.*, p.id AS sponsor_id, p.lead_or_collaborator, p.name
  FROM sized s JOIN sponsors p ON p.nct_id = s.nct_id WHERE s.atc_5 IN ('A10BH', 'A10BJ', 'A10BK'))
""" + tail


SPONSORED_COHORT_SQL = _sponsored_sql("SELECT * FROM sponsored")
AVAILABILITY_GAP_SQL = _sponsored_sql("""
, held AS (SELECT DISTINCT nct_id FROM repo_listings WHERE repository IN ('csdr', 'yoda', 'biolincc')
           AND nct_id IN (SELECT nct_id FROM sponsored WHERE lead_or_collaborator = 'lead'))
SELECT name, count(*)::BIGINT AS n_all, count(*) FILTER (WHERE lead_or_collaborator = 'lead')::BIGINT AS n_lead
FROM sponsored WHERE nct_id NOT IN (SELECT nct_id FROM held) GROUP BY name""")


def trials_in_repository(sponsored: DataFrame, listings: DataFrame, repository: str = "yoda") -> DataFrame:
    """Sponsored cohort rows of the trials that one data-sharing repository holds."""
    held = listings.where(F.col("repository") == repository).select("nct_id").distinct()
    return sponsored.join(held, "nct_id", "left_semi")


def established_trials_in_repository_job(spark: SparkSession, root: str) -> DataFrame:
    t = RegistryTables(spark, root)
    return trials_in_repository(sponsored_cohort(_sized(t), t.sponsors), t.repo_listings)
