"""Import of the CSV files that reviewers have edited.

Review queues leave as headed CSV files and come back with decisions filled
in. The import checks each file's columns, sets unusable lines aside with the
reason, and stores the decisions in the columns that ``review_log`` has, so
every step that reads the review log also takes imported decisions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialscope import presets as P
from trialscope.sources.files import load_table, read_csv, save_table

_TEXT, _COUNT = T.StringType(), T.IntegerType()
DECISIONS = T.StructType([T.StructField(name, _COUNT if name == "arms_looked_up" else _TEXT)
                          for name in ("kind", "subject", "decision", "arms_looked_up", "note")])
SET_ASIDE = T.StructType([T.StructField(name, _TEXT) for name in ("kind", "file", "line", "reason")])
_BAD = "__bad_line"


class UnexpectedColumns(ValueError):
    """A reviewed file lacks a column of its kind or has one that nobody knows."""


@dataclass(frozen=True)
class ReviewedFile:
    """Which columns hold the subject and the decision of a kind of review.

    ``extra`` are further columns to import, and ``queue`` the other columns
    of the exported queue, which may stay in the file and are ignored.
    """

    subject: str
    decision: str
    extra: tuple[str, ...] = ()
    queue: tuple[str, ...] = ()

    @property
    def needed(self) -> tuple[str, ...]:
        return self.subject, self.decision, *self.extra


REVIEWED_FILES = {
    "comparator": ReviewedFile("nct_id", "a", ("arms_looked_up",),
                               ("official_title", "nct_id_link", "b", "comparator")),
    "race_label": ReviewedFile("classification", "assigned_category",
                               queue=("x", "trials", *(name for name, _ in P.RACE_RULES))),
    "mechanism": ReviewedFile("name", "mechanism", ("note",), ("atc_7",)),
    "sponsor_policy": ReviewedFile("agency", "policy", queue=("n_tot", "n_req", "n_not")),
}


def _header(spark: SparkSession, path: str) -> list[str]:
    """Column names of a headed CSV file or folder, as written."""
    first = spark.read.option("multiLine", True).option("escape", '"').option("nullValue", "").csv(path).limit(1).collect()
    return [] if not first else [(name or "").removeprefix("\ufeff") for name in first[0]]


def check_columns(kind: str, path: str, found: Sequence[str], spec: ReviewedFile) -> None:
    problems = [f"lacks {c}" for c in spec.needed if c not in found]
    problems += [f"has the unknown column {c or '(without a name)'}" for c in found if c not in spec.needed + spec.queue]
    problems += [f"has {c} more than once" for c in sorted(set(found)) if list(found).count(c) > 1]
    if problems:
        raise UnexpectedColumns(f"{kind} file {path} " + ", ".join(problems))


def _whole_number(text: Column) -> Column:
    """The number as ``int`` where the text is a whole number, as spreadsheets write it too (``3.0``)."""
    return F.when(text.rlike(r"^\s*[+-]?[0-9]+([.]0*)?\s*$"),
                  F.regexp_replace(F.trim(text), r"[.]0*$", "").try_cast("int"))


def reviewed_lines(spark: SparkSession, kind: str, path: str, spec: ReviewedFile) -> DataFrame:
    """Every line of a file in the columns of ``DECISIONS``, with the file, the line's fields and a ``reason``.

    ``reason`` is null for usable lines. Empty fields and ``NA`` are null. All
    other text is kept as it is.
    """
    names = _header(spark, path)
    check_columns(kind, path, names, spec)
    schema = T.StructType([T.StructField(n, T.StringType()) for n in [*names, _BAD]])
    # Files of one folder must agree on their header; a differing one is refused, not read by position.
    lines = read_csv(spark, path, schema, corrupt_column=_BAD).withColumn("file", F.input_file_name())
    get = lambda name: F.col(f"`{name}`") if name in spec.needed else F.lit(None).cast("string")
    arms = get("arms_looked_up")
    reason = (F.when(F.col(_BAD).isNotNull(), "wrong number of fields")
              .when(get(spec.subject).isNull(), f"no {spec.subject}")
              .when(arms.isNotNull() & _whole_number(arms).isNull(), "arms_looked_up is no whole number"))
    whole = F.coalesce(F.col(_BAD), F.to_json(F.struct(*[F.col(f"`{n}`") for n in names])))
    return lines.select(
        F.lit(kind).alias("kind"), get(spec.subject).alias("subject"), get(spec.decision).alias("decision"),
        _whole_number(arms).alias("arms_looked_up"), get("note").alias("note"),
        "file", whole.alias("line"), reason.alias("reason"))


def import_reviewed_files(spark: SparkSession, files: Mapping[str, str | Sequence[str]], out: str,
                          specs: Mapping[str, ReviewedFile] = REVIEWED_FILES) -> tuple[DataFrame, DataFrame]:
    """Import edited review files and store the result below ``out``.

    ``files`` maps a kind of review to its file, folder or list of these. All
    headers are checked before anything is written. Returns the stored
    decisions (``out/decisions``, one row per distinct decision; a subject
    with several keeps them all) and the lines set aside (``out/set_aside``,
    with file, content and reason).
    """
    out = out.rstrip("/")
    unknown = sorted(set(files) - set(specs))
    if unknown:
        raise ValueError(f"unknown kinds of review: {unknown}; known are {sorted(specs)}")
    paths = [(kind, p) for kind, given in files.items() for p in ([given] if isinstance(given, str) else given)]
    parts = [reviewed_lines(spark, kind, path, specs[kind]) for kind, path in paths]
    if not parts:
        raise ValueError("no files to import")
    lines = reduce(DataFrame.unionByName, parts)
    save_table(lines.where(F.col("reason").isNull()).select(*DECISIONS.names).distinct(), f"{out}/decisions")
    save_table(lines.where(F.col("reason").isNotNull()).select(*SET_ASIDE.names), f"{out}/set_aside")
    return load_table(spark, f"{out}/decisions", DECISIONS), load_table(spark, f"{out}/set_aside", SET_ASIDE)
