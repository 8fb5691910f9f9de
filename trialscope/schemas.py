"""Declared schemas of the registry tables and the columns each promises to fill."""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
DATE, TS, B = T.DateType(), T.TimestampType(), T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "studies": _struct(
        ("nct_id", S), ("brief_title", S), ("official_title", S), ("first_received_date", DATE),
        ("last_changed_at", TS), ("enrollment", I), ("enrollment_type", S), ("phase", S),
        ("overall_status", S), ("number_of_arms", I), ("intervention_model", S)),
    "trials": _struct(
        ("nct_id", S), ("a", S), ("b", S), ("atc_3", S), ("atc_4", S), ("atc_5", S), ("atc_7", S),
        ("wider_grouping", S), ("comparator", S), ("enrollment", I), ("conditions", S),
        ("official_title", S), ("nct_id_link", S), ("first_received_date", DATE)),
    "conditions_lkp": _struct(("nct_id", S), ("condition_preferred", S), ("mesh_broad_label", S)),
    "atc_names": _struct(("line_no", L), ("code", S), ("name", S), ("kind", S)),
    "sponsors": _struct(("id", L), ("nct_id", S), ("agency_class", S),
                        ("lead_or_collaborator", S), ("name", S)),
    "repo_listings": _struct(("listing_id", L), ("nct_id", S), ("repository", S),
                             ("listed_at", TS), ("recorded_at", TS), ("requests", I)),
    "review_log": _struct(("review_id", L), ("kind", S), ("subject", S), ("decision", S),
                          ("arms_looked_up", I), ("note", S), ("reviewed_at", TS),
                          ("entered_at", TS)),
    "outcomes": _struct(("id", L), ("nct_id", S), ("outcome_type", S), ("title", S),
                        ("description", S), ("time_frame", S), ("param_type", S),
                        ("dispersion_type", S), ("units", S)),
    "outcome_measurements": _struct(("id", L), ("outcome_id", L), ("nct_id", S),
                                    ("result_group_code", S), ("classification", S),
                                    ("param_value", S), ("param_value_num", D),
                                    ("dispersion_value_num", D)),
    "outcome_analyses": _struct(("id", L), ("outcome_id", L), ("nct_id", S), ("param_type", S),
                                ("param_value", D), ("p_value", D), ("ci_lower_limit", D),
                                ("ci_upper_limit", D), ("method", S)),
    "design_outcomes": _struct(("id", L), ("nct_id", S), ("outcome_type", S), ("measure", S),
                               ("time_frame", S), ("description", S)),
    "baseline_measurements": _struct(("id", L), ("nct_id", S), ("result_group_code", S),
                                     ("title", S), ("classification", S), ("category", S),
                                     ("param_type", S), ("param_value_num", D), ("units", S)),
}

# Columns each table promises never to leave null; rows breaking a promise
# are quarantined on ingest.
REQUIRED: dict[str, tuple[str, ...]] = {
    "studies": ("nct_id", "brief_title", "first_received_date", "last_changed_at", "overall_status"),
    "trials": ("nct_id", "b", "atc_3", "atc_4", "atc_5", "atc_7", "wider_grouping",
               "first_received_date", "nct_id_link"),
    "conditions_lkp": ("nct_id", "condition_preferred"),
    "atc_names": ("line_no", "code", "name", "kind"),
    "sponsors": ("id", "nct_id", "lead_or_collaborator", "name"),
    "repo_listings": ("listing_id", "nct_id", "repository", "listed_at", "recorded_at"),
    "review_log": ("review_id", "kind", "subject", "reviewed_at", "entered_at"),
    "outcomes": ("id", "nct_id", "title"),
    "outcome_measurements": ("id", "nct_id", "outcome_id", "result_group_code"),
    "outcome_analyses": ("id", "nct_id", "outcome_id"),
    "design_outcomes": ("id", "nct_id", "outcome_type"),
    "baseline_measurements": ("id", "nct_id", "result_group_code", "title"),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)
