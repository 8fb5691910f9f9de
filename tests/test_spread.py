"""A hot key's rows are dealt over several tasks when a value per key is joined back."""

import pytest
from pyspark.sql import functions as F

from trialscope.operators.relational import flag_membership, group_flag, group_label, share_of_group
from trialscope.operators.spread import join_back

SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "12"}


@pytest.fixture()
def hot(spark):
    before = {k: spark.conf.get(k) for k in SETTINGS}
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    key = F.when(F.col("id") % 10 < 6, "hot").when(F.col("id") % 10 < 9, F.concat(F.lit("k"), F.col("id") % 50))
    yield spark.range(0, 6000, numPartitions=3).select(key.alias("k"), (F.col("id") % 7).alias("v"))
    for k, v in before.items():
        spark.conf.set(k, v)


def _largest_share(df):
    tasks = df.withColumn("task", F.spark_partition_id()).groupBy("task").count().collect()
    return max(r["count"] for r in tasks) / sum(r["count"] for r in tasks)


@pytest.mark.parametrize("joined", [
    lambda df: share_of_group(df, ["k"], "v", "out"),
    lambda df: group_flag(df, ["k"], F.col("v") == 3, "out"),
    lambda df: group_label(df, ["k"], "v", "out"),
    lambda df: flag_membership(df, "k", df.where("v = 1").select("k"), "out", spread=True),
], ids=["share", "flag", "label", "membership"])
def test_no_task_holds_a_hot_group(hot, joined):
    out = joined(hot)
    assert out.columns == ["k", "v", "out"] and out.count() == 6000
    assert _largest_share(out) < 0.3


def test_spread_values_match_a_plain_join(hot):
    per_key = hot.groupBy("k").agg(F.sum("v").alias("s"), F.count("*").alias("__rows"))
    for how in ("left", "inner"):
        got = join_back(hot, per_key, ["k"], how)
        want = hot.join(per_key.drop("__rows"), "k", how)
        assert sorted(got.select("k", "v", "s").collect(), key=repr) == sorted(want.select("k", "v", "s").collect(), key=repr)
    plain, spread = (flag_membership(hot, "k", hot.where("v = 1 and k <> 'hot'").select("k"), "out", spread=s)
                     for s in (False, True))
    assert sorted(plain.collect(), key=repr) == sorted(spread.collect(), key=repr)


def test_an_empty_table_stays_empty(spark):
    assert share_of_group(spark.createDataFrame([], "k string, v int"), ["k"], "v", "s").collect() == []
