"""Lazy access to a folder of registry tables stored as Parquet."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from trialscope.schemas import SCHEMAS


class RegistryTables:
    """The registry tables below ``root``, each read as ``<root>/<name>.parquet``.

    Reads are lazy: a DataFrame is only a plan, so Catalyst prunes the columns
    and pushes the filters of each query into the Parquet scan. Tables are read
    with their declared schema, which fixes the column types whatever the
    files' own metadata says. A table that lacks a declared column is refused.
    """

    def __init__(self, spark: SparkSession, root: str, declared: bool = True):
        self.spark = spark
        self.root = root.rstrip("/")
        self.declared = declared

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        reader = self.spark.read
        if self.declared and name in SCHEMAS:
            missing = set(SCHEMAS[name].names) - set(reader.parquet(self.path(name)).columns)
            if missing:
                raise ValueError(f"{self.path(name)} lacks the columns {sorted(missing)}")
            reader = self.spark.read.schema(SCHEMAS[name])
        return reader.parquet(self.path(name))

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name)

    @cached_property
    def studies(self) -> DataFrame:
        return self.table("studies")

    @cached_property
    def trials(self) -> DataFrame:
        return self.table("trials")

    @cached_property
    def conditions_lkp(self) -> DataFrame:
        return self.table("conditions_lkp")

    @cached_property
    def atc_names(self) -> DataFrame:
        return self.table("atc_names")

    @cached_property
    def sponsors(self) -> DataFrame:
        return self.table("sponsors")

    @cached_property
    def repo_listings(self) -> DataFrame:
        return self.table("repo_listings")

    @cached_property
    def review_log(self) -> DataFrame:
        return self.table("review_log")

    @cached_property
    def outcomes(self) -> DataFrame:
        return self.table("outcomes")

    @cached_property
    def outcome_measurements(self) -> DataFrame:
        return self.table("outcome_measurements")

    @cached_property
    def outcome_analyses(self) -> DataFrame:
        return self.table("outcome_analyses")

    @cached_property
    def design_outcomes(self) -> DataFrame:
        return self.table("design_outcomes")

    @cached_property
    def baseline_measurements(self) -> DataFrame:
        return self.table("baseline_measurements")
