"""Tables stored in buckets, and the plans that read them."""

from trialscope.plans import profiles
from trialscope.sources.files import load_buckets


def test_profiles_of_bucketed_tables_move_no_rows(spark, data_dir, scratch):
    tables = profiles.bucketed_tables(spark, f"{data_dir}/sf0.001", f"{scratch}/buckets", 4)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        found = profiles.trial_profiles(tables)
        plan = found._jdf.queryExecution().executedPlan().toString()
        rows = found.count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plan.count("Join") == 6 and "Exchange" not in plan
    assert rows == tables["studies"].count()


def test_another_session_reads_the_same_buckets(spark, data_dir, scratch):
    stored = profiles.bucketed_tables(spark, f"{data_dir}/sf0.001", f"{scratch}/buckets", 3)
    names = [r.tableName for r in spark.sql("SHOW TABLES LIKE 'buckets_*'").collect()]
    for name in names:  # external tables: the files stay
        spark.sql(f"DROP TABLE {name}")
    again = load_buckets(spark, f"{scratch}/buckets", ("trials",))["trials"]
    plan = again.groupBy("nct_id").count()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert again.count() == spark.read.parquet(f"{data_dir}/sf0.001/trials.parquet").count() and stored
