"""trialscope: clinical-trial registry analytics as Spark DataFrame operators.

The library selects trial cohorts by drug class, condition and comparator,
applies manual review decisions, summarises participants, outcomes and
sponsors, harmonises free-text demographic labels, mines frequent phrases,
builds drug-hierarchy graphs as node and edge tables, and maintains listing
and review tables from their feeds with Structured Streaming.

Every operator is a function from DataFrames to a DataFrame built from
built-in Spark expressions, so Catalyst plans, prunes and pushes down the work.
"""

__version__ = "0.1.0"
