"""Rows without an id, and ids that a float can't hold. All texts are made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

from trialscope.llm import chat, linededup, suffixes, tokens, warc

BIG = (1 << 60) + 1
DOCS = "doc_id long, text string"


@pytest.fixture(scope="module")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder with tokenizers")
    return tokens.default_tokenizer()


def test_revisits_refer_to_exact_ids(spark):
    same = "<p>" + "same page " * 30
    rows = [(BIG, "u", same), (BIG + 1, "u", same), (BIG + 2, "u", "other"), (None, "u", "none"), (None, None, None)]
    got = warc.archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r.page_id or 0, r.record_type, r.refers_to) for r in got) == [
        (0, "response", None), (0, "response", None), (BIG, "response", None), (BIG + 1, "revisit", BIG),
        (BIG + 2, "response", None)]


def test_tokens_of_documents_without_an_id_come_last(spark, tokenizer):
    docs = spark.createDataFrame([(None, "no id"), (BIG, "a b"), (BIG + 1, None), (None, None), (3, "three")], DOCS)
    got = tokens.token_output(docs, tokenizer).orderBy("start").collect()
    assert [r.doc_id for r in got] == [3, BIG, BIG + 1, None, None]
    assert got[-1].start + got[-1].n_tokens == sum(r.n_tokens for r in got)


def test_shards_are_read_back_by_several_tasks(spark, tokenizer, tmp_path):
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.lit("a b").alias("text"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)  # else so few rows give one shard
    try:
        index = tokens.write_tokens(docs, tokenizer, str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    files = index.select("file").distinct().count()
    again = tokens.read_tokens(index, str(tmp_path)).withColumn("task", F.spark_partition_id())
    assert 1 < files <= n and again.select("task").distinct().count() > 1 and again.count() == 400


def test_lines_and_passages_of_rows_without_an_id_do_not_count(spark):
    line = "a common line of text"
    docs = spark.createDataFrame([(i, line) for i in (5, 6, 7)] + [(None, line), (None, line)], DOCS)
    got = sorted((r.doc_id or 0, r.n_dropped) for r in linededup.without_repeated_lines(docs).collect())
    assert got == [(0, 0), (0, 0), (5, 0), (6, 1), (7, 1)]
    passage = "".join(chr(97 + i * i % 26) + str(i) for i in range(150))
    docs = spark.createDataFrame([(1, "x" + passage), (2, "y" + passage), (None, "z" + passage)], DOCS)
    got = {r.doc_id: r.n_removed for r in suffixes.repeated_text(docs).collect()}
    assert got == {1: len(passage), 2: len(passage)}


def test_turns_without_a_conversation_are_left_out(spark):
    rows = [(1, 0, "user", "hi"), (None, 0, "user", "hi"), (None, 1, "assistant", "hello")]
    got = chat.format_chats(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert [(r.conv_id, r.n_turns) for r in got] == [(1, 1)]
