"""Vocabularies, patterns and default selections used by the domain operators.

They are parameters everywhere; these values are the defaults.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Drug groupings, comparator types and broad conditions of the diabetes and
# airway cohort.
COHORT_GROUPINGS = ("A10B ORAL GLUCOSE REGULATORS", "R03A INHALED ADRENERGIC AGENTS",
                    "R03B OTHER INHALED AIRWAY AGENTS", "R03D SYSTEMIC AIRWAY AGENTS")
COHORT_COMPARATORS = ("plac_stnd", "poss_plac_stnd", "undefined")
COHORT_BROAD_CONDITIONS = ("Lung Diseases, Obstructive", "Diabetes Mellitus, Type 1",
                           "Diabetes Mellitus, Type 2", "Diabetes Mellitus")

# Condition simplification: excluded texts, then rules in order (the last rule
# found in the text names the condition).
SIMPLIFY_EXCLUDE = ("Diabetes Mellitus, Type 1",)
SIMPLIFY_RULES = ("Asthma", "Pulmonary Disease, Chronic Obstructive", "Diabetes Mellitus, Type 2")

# Condition texts that make up the diabetes analysis.
DIABETES_CONDITIONS = ("Diabetes Mellitus, Type 2", "Diabetes Mellitus, Type 1", "Diabetes Mellitus")

# Comparator statuses that need a manual review.
REVIEW_STATUSES = ("undefined", "poss_plac_stnd")
# Review decisions meaning placebo or standard care, and decisions excluding a trial.
PLACEBO_DECISIONS = ("placebo", "standard care")
EXCLUDING_DECISIONS = ("non randomised comparison", "delivery method", "timing study")

# Established diabetes drug classes.
ESTABLISHED_CLASSES = ("A10BH", "A10BJ", "A10BK")
# Comparator types whose treatment differences are pooled.
POOLED_COMPARATORS = ("plac_stnd",)
# Repositories whose listing means a trial's data are already held.
HELD_REPOSITORIES = ("csdr", "yoda", "biolincc")

# Data-sharing repositories, and the label for trials in none of them.
REPOSITORIES = ("csdr", "yoda", "biolincc")
OTHER_REPOSITORY = "other"

# Cancer and immune drug classes; their data count as obtainable when listed in
# yoda, or in csdr with a sponsor whose name contains the pattern.
IMMUNE_CLASSES = ("L04", "L01")
GOT_NOW_REPOSITORY = "yoda"
GOT_NOW_SPONSOR_REPOSITORY = "csdr"
GOT_NOW_SPONSOR_PATTERN = "novart"

# Sponsor sharing policies excluded from the policy matrix, and the classes it covers.
EXCLUDED_POLICIES = ("No", "Not reviewed", "Yes", "NIH")
POLICY_MATRIX_CLASSES = ("C09", "A10")

# Class titles too broad to imply a mechanism of action.
BROAD_CLASS_TITLES = ("Selective immunosuppressants", "Other immunosuppressants",
                      "Interleukin inhibitors")

# Outcome patterns: HbA1c on the lower-cased title, with the words of a change
# from baseline; the case-sensitive cardiovascular pattern and the title text
# that excludes a row from the endpoint tiers.
HBA1C_PATTERN = "a1c|glycos"
CHANGE_WORDS = ("change", "baseline")
CARDIO_PATTERN = r"\b(cardio|myocard|mace|cv|heart|coronar|ischaemic)"
CARDIO_EXCLUDE_TITLE = "Change From Baseline"

# Demographics: column search and measure-title patterns (case-sensitive).
RACE_COLUMN_PATTERN = "^race|Race"
RACE_TITLE_PATTERN = "^Race|race"

# Race category rules on the lower-cased label: category, then one or more
# patterns that must all match.
RACE_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("white", ("caucasian|white|europe",)),
    ("black_or_african_american", ("black|african amer",)),
    ("asian", ("asian",)),
    ("hispanic_y_n", ("hispan|latin",)),
    ("american_indian_or_alaska_native", ("native|india", "america|alaska")),
    ("native_hawaiian_or_other_pacific_islanders", ("pacific|native hawai",)),
)
# The same categories with word-bounded patterns, so that "caucasian" is not
# asian and negated labels such as "non-white" match nothing.
RACE_RULES_WORD_BOUNDED: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("white", (r"(?<!non[- ])\b(caucasian|white|europe)",)),
    ("black_or_african_american", (r"(?<!non[- ])\b(black|african amer)",)),
    ("asian", (r"(?<!non[- ])\basian",)),
    ("hispanic_y_n", (r"(?<!non[- ])\b(hispan|latin)",)),
    ("american_indian_or_alaska_native", (r"\b(native|india)", r"\b(america|alaska)")),
    ("native_hawaiian_or_other_pacific_islanders", (r"\b(pacific|native hawai)",)),
)
# Categories dropped from the shares, and residual categories merged into one.
DROPPED_CATEGORIES = ("hispanic_y_n", "Ethnicity")
MERGED_CATEGORIES = ("Unknown", "NoRollUp", "Other")
MERGED_CATEGORY_LABEL = "Unknown, unable to collapse or other"
# Words left lower case in display labels unless they come first.
SMALL_WORDS = ("or", "and", "of", "the", "a", "an", "in", "on", "to", "for", "by", "with")

# Node shapes by comparator type in the hierarchy graph; any other type is a diamond.
COMPARATOR_SHAPES = (("plac_stnd", "star"), ("undefined", "dot"), ("diff_class", "square"),
                     ("same_4", "triangle"), ("same_5", "triangleDown"))
DEFAULT_SHAPE = "diamond"
ALL_COMPARATOR_TYPES = ("plac_stnd", "poss_plac_stnd", "diff_class", "same_4", "same_5", "undefined")
ALL_REPOSITORY_CHOICES = ("csdr", "yoda", "biolincc", "other")

# Rheumatology cohort conditions and comparator types.
RHEUMATOLOGY_CONDITIONS = ("Arthritis, Rheumatoid", "Arthritis, Psoriatic",
                           "Spondylitis, Ankylosing", "Psoriasis")
RHEUMATOLOGY_COMPARATORS = ("plac_stnd", "poss_plac_stnd", "undefined")


@dataclass(frozen=True)
class CohortSpec:
    """Parameters of the cohort selection; ``None`` means no filter, an empty tuple no rows."""

    groupings: tuple[str, ...] | None = COHORT_GROUPINGS
    comparators: tuple[str, ...] | None = COHORT_COMPARATORS
    broad_conditions: tuple[str, ...] | None = COHORT_BROAD_CONDITIONS
    simplify_exclude: tuple[str, ...] = SIMPLIFY_EXCLUDE
    simplify_rules: tuple[str, ...] = SIMPLIFY_RULES
    analysis_conditions: tuple[str, ...] = DIABETES_CONDITIONS
    placebo_only: bool = True
    promote: tuple[str, ...] = ("undefined",)


ACTIVE_COHORT = CohortSpec(
    comparators=("plac_stnd", "poss_plac_stnd", "undefined", "same_4"), placebo_only=False)


@dataclass(frozen=True)
class BroadNetworkSpec:
    """Selection behind the graph of a broad condition."""

    groupings: tuple[str, ...] = ("A10A INSULIN PREPARATIONS", "A10B ORAL GLUCOSE REGULATORS")
    types: tuple[str, ...] = ("diff_class", "plac_stnd", "poss_plac_stnd", "undefined")
    broad_conditions: tuple[str, ...] = ("Diabetes Mellitus, Type 2",)


@dataclass(frozen=True)
class NetworkSpec:
    """Selection behind the drug-hierarchy graph."""

    groupings: tuple[str, ...] = ("A10B ORAL GLUCOSE REGULATORS",)
    conditions: tuple[str, ...] = ("Diabetes Mellitus, Type 2",)
    types: tuple[str, ...] = ALL_COMPARATOR_TYPES
    repositories: tuple[str, ...] = ALL_REPOSITORY_CHOICES
    compact: bool = False
    shapes: tuple[tuple[str, str], ...] = field(default=COMPARATOR_SHAPES)
