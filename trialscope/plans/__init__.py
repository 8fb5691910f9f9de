"""Domain operators composed from the general verbs, and the jobs that run them on a registry folder.

Each module holds operators (DataFrames in, DataFrame out) and, at its end,
jobs taking ``(spark, root)``: ``root`` is a folder of registry tables.
"""
