"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface and a
``<name>_job(spark, root)`` that applies it to a folder of Parquet tables.
Nothing outside this package imports it.
"""
