"""Readers and writers: registry tables, CSV/TSV/text files, Parquet bundles, JDBC."""

from trialscope.sources.files import (load_bundle, load_table, read_csv, read_tsv, save_bundle,
                                      save_table, write_csv, write_lines)
from trialscope.sources.tables import RegistryTables

__all__ = ["RegistryTables", "read_csv", "read_tsv", "write_csv", "write_lines",
           "save_table", "load_table", "save_bundle", "load_bundle"]
