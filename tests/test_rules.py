"""Domain rules on small hand-built tables, with results worked out by hand.

All trials, drugs, sponsors, labels and decisions here are made up for the tests.
"""

import datetime

from pyspark.sql import functions as F

from trialscope import presets as P
from trialscope.plans import cohort as C
from trialscope.plans import demographics as DM
from trialscope.plans import network as N
from trialscope.plans import outcomes as O
from trialscope.plans import sponsors as SP
from trialscope.schemas import SCHEMAS


def table(spark, name, rows):
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def test_condition_rules_last_match_wins(spark):
    conds = ["Diabetes Mellitus, Type 2; Asthma", "Diabetes Mellitus, Type 1", "Diabetes Mellitus",
             "Asthma; Pulmonary Disease, Chronic Obstructive", None]
    trials = table(spark, "trials", [{"nct_id": f"NCT{i}", "b": "x", "atc_7": "A10BH01", "conditions": c,
                                      "comparator": "plac_stnd"} for i, c in enumerate(conds)])
    got = {r.nct_id: r.conditions for r in C.simplify_conditions(trials.select(*C.COHORT_COLUMNS)).collect()}
    assert got == {"NCT0": "Diabetes Mellitus, Type 2", "NCT2": None,
                   "NCT3": "Pulmonary Disease, Chronic Obstructive"}


def test_similarity_per_comparator_and_per_trial(spark):
    split = spark.createDataFrame(
        [("T1", "cmp", "d1", "A10BH02", "A10BH01", "drug_class_not_compared"),
         ("T2", "cmp", "d2", "R03AC02", "A10BH01", "drug_class_not_compared")],
        "nct_id string, a string, b string, atc_7 string, atc_7_a string, comparator string")
    across = {r.nct_id: r.comparator for r in C.classify_comparator(split).collect()}
    per_trial = {r.nct_id: r.comparator for r in C.classify_comparator(split, by=("nct_id", "a")).collect()}
    assert across == {"T1": "same_5", "T2": "same_5"}
    assert per_trial == {"T1": "same_5", "T2": "diff_class"}


def test_only_undefined_is_promoted(spark):
    rows = spark.createDataFrame(
        [("T1", "A10BH01", "d", 10, "Diabetes Mellitus, Type 2", "l", "t", "undefined"),
         ("T2", "A10BH01", "d", 10, "Diabetes Mellitus, Type 2", "l", "t", "poss_plac_stnd"),
         ("T3", "A10BH01", "d", 10, "Diabetes Mellitus, Type 2", "l", "t", "undefined")],
        "nct_id string, atc_7 string, b string, enrollment int, conditions string, nct_id_link string, "
        "official_title string, comparator string").withColumn("a", F.lit(None).cast("string"))
    decisions = spark.createDataFrame([("T1", "placebo"), ("T2", "placebo")], "nct_id string, decision string")
    got = {r.nct_id: r.comparator for r in C.resolve_comparators(rows, decisions, placebo_only=False).collect()}
    assert got == {"T1": "plac_stnd", "T2": "poss_plac_stnd", "T3": "head to head"}
    assert C.resolve_comparators(rows, decisions).count() == 1


def test_two_arm_sources_duplicate_the_trial(spark):
    resolved = spark.createDataFrame(
        [("T1", "A10BH01", "d", 100, "c", "l", "t", "plac_stnd")],
        "nct_id string, atc_7 string, b string, enrollment int, conditions string, nct_id_link string, "
        "official_title string, comparator string")
    studies = table(spark, "studies", [{"nct_id": "T1", "number_of_arms": 2}])
    log = table(spark, "review_log", [{"review_id": 1, "kind": "comparator", "subject": "T1", "arms_looked_up": 2}])
    atc = table(spark, "atc_names", [{"line_no": 1, "code": "A10BH", "name": "class h", "kind": "drug"}])
    sized = C.size_arms(C.attach_arms(resolved, studies, log), atc)
    summary = {r.level: r for r in C.class_summary(sized).collect()}
    assert summary["class"].trials == 2 and summary["class"].participants == 200
    one = C.size_arms(C.attach_arms(resolved, studies, log, prefer="registry"), atc)
    assert one.count() == 1


def test_cardio_flag_keeps_null(spark):
    rows = spark.createDataFrame([("MACE", "x"), ("MACE", None), ("heart failure", None)],
                                 "title string, description string")
    got = [r.f for r in rows.select(O.cardio_flag().alias("f")).collect()]
    assert got == [False, None, True]
    assert [r.f for r in rows.select(O.cardio_flag(ignore_case=True).alias("f")).collect()][0] is True


def test_endpoint_tiers_primary_clears_secondary(spark):
    rows = spark.createDataFrame(
        [(0, 1, "T1", "Primary", "heart attack", None), (0, 2, "T1", "Secondary", "cardiovascular death", None),
         (1, 3, "T1", "other", "myocardial infarction", None),
         (0, 4, "T2", "Secondary", "Change From Baseline in heart rate", None)],
        "source int, id long, nct_id string, outcome_type string, title string, description string")
    got = {r.nct_id: (r.primary, r.secondary, r.other) for r in O.endpoint_tiers(rows).collect()}
    assert got == {"T1": (True, False, True)}


def test_race_shares_count_a_label_twice(spark):
    totals = spark.createDataFrame([("T1", "Caucasian", 80.0), ("T1", "Black", 20.0)],
                                   "nct_id string, classification string, n double")
    vocab = totals.select("classification").withColumn("trials", F.lit(1))
    tagged = DM.tag_labels(vocab)
    reviewed = spark.createDataFrame([], "classification string, assigned_category string")
    shares = {r.assigned_category: r.prop for r in
              DM.category_shares(totals, DM.category_crosswalk(tagged, reviewed)).collect()}
    assert shares == {"white": 44.0, "asian": 44.0, "black_or_african_american": 11.0}
    strict = DM.tag_labels(vocab, P.RACE_RULES_WORD_BOUNDED)
    fixed = {r.assigned_category: r.prop for r in
             DM.category_shares(totals, DM.category_crosswalk(strict, reviewed)).collect()}
    assert fixed == {"white": 80.0, "black_or_african_american": 20.0}


def test_vocabulary_drops_zero_total_trials(spark):
    totals = spark.createDataFrame([("T1", "White", 0.0), ("T1", "Black", 0.0), ("T2", "White", 5.0)],
                                   "nct_id string, classification string, n double")
    got = {r.classification: (r.trials, r.x) for r in DM.label_vocabulary(totals).collect()}
    assert got == {"White": (1, 1)}


def test_trial_node_size_and_untitled_class(spark):
    sel = spark.createDataFrame(
        [(1, "T1", None, "d1", "A10", "A10B", "A10BH", "A10BH01", "G", "plac_stnd", 100, "c", "t", "l",
          datetime.date(2020, 1, 1)),
         (2, "T1", None, "d2", "A10", "A10B", "A10BJ", "A10BJ01", "G", "plac_stnd", 100, "c", "t", "l",
          datetime.date(2020, 1, 1))],
        "seq int, nct_id string, a string, b string, atc_3 string, atc_4 string, atc_5 string, atc_7 string, "
        "wider_grouping string, comparator string, enrollment int, conditions string, official_title string, "
        "nct_id_link string, first_received_date date")
    atc = table(spark, "atc_names", [{"line_no": 1, "code": "A10", "name": "top", "kind": "title"},
                                     {"line_no": 2, "code": "A10BH", "name": "h", "kind": "title"},
                                     {"line_no": 3, "code": "A10BJ", "name": "j", "kind": "title"}])
    nodes = N.hierarchy_nodes(sel, atc).collect()
    trial = [r for r in nodes if r.id == "T1"]
    assert {r.value for r in trial} == {6.25} and {r.shape for r in trial} == {"star"}
    assert not any(r.id == "A10B" for r in nodes)
    kept_nodes, kept_edges = N.dedupe_graph(N.hierarchy_nodes(sel, atc, keep_order=True),
                                            N.hierarchy_edges(sel, keep_order=True))
    numbered, edges = N.index_graph(kept_nodes, kept_edges)
    assert sorted(r.no for r in numbered.collect()) == list(range(1, numbered.count() + 1))
    e34 = [r for r in edges.collect() if r.type_of_edge == "e3_4"][0]
    assert e34.from_no is not None and e34.to_no is None


def test_policy_matrix_keeps_first_sponsor_even_a_collaborator(spark):
    sponsors = table(spark, "sponsors", [
        {"id": 1, "nct_id": "T1", "lead_or_collaborator": "collaborator", "name": "Collab"},
        {"id": 2, "nct_id": "T1", "lead_or_collaborator": "lead", "name": "Lead"}])
    trials = table(spark, "trials", [{"nct_id": "T1", "b": "d", "atc_3": "A10", "atc_5": "A10BH", "atc_7": "A10BH01"}])
    log = table(spark, "review_log", [
        {"review_id": 1, "kind": "sponsor_policy", "subject": "Collab", "decision": "Portal"},
        {"review_id": 2, "kind": "sponsor_policy", "subject": "Lead", "decision": "On request"}])
    got = [(r.sponsor_policy, r.names, r.n) for r in SP.sponsor_policy_matrix(sponsors, trials, log).collect()]
    assert got == [("Portal", "Collab", 1)]


def test_empty_selection_lists_give_no_rows(spark, data_dir):
    from trialscope.sources.tables import RegistryTables
    t = RegistryTables(spark, f"{data_dir}/sf0.001")
    assert C.select_cohort(t.trials, t.conditions_lkp, comparators=()).count() == 0
    assert C.select_cohort(t.trials, t.conditions_lkp, groupings=()).count() == 0
    assert C.select_cohort(t.trials, t.conditions_lkp, broad_conditions=()).count() == 0
    facets = N.condition_facets(t.trials, t.conditions_lkp, t.repo_listings)
    assert N.facet_options(facets, ()).count() == 0
    assert N.facet_options(facets).count() > 0
