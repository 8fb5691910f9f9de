"""Lines that repeat across documents are kept only in the first document that holds them.

Lines are compared by a 128-bit hash of their trimmed, lower-cased text. The
hashes are range-partitioned with a secondary sort by document and position,
so each partition passes over its lines once and sees a line's first document
first. Ranges also run over slices of the documents: a line that is found in a
large share of them is then spread over as many ranges as there are slices,
each of which settles all but its own first document, and a second pass
settles those.

The result per document is a bitmap of kept lines in run-length form, not
text. ``kept_text`` applies it. Everything is a built-in Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialscope.llm.common import ASCII_SPACE, ascii_lower, stored, table

MIN_CHARS = 10


def text_lines(text: Column) -> Column:
    """The lines of a text; null and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _runs(dropped: Column, size: Column) -> Column:
    """Runs ``(start, length)`` of the positions below ``size`` that are not in ``dropped``.

    ``dropped`` is sorted and without repeats. A run lies between each two of
    its neighbours that are not adjacent.
    """
    edges = F.concat(F.array(F.lit(-1)), dropped, F.array(size))
    gaps = F.zip_with(F.slice(edges, 1, F.size(edges) - 1), F.slice(edges, 2, F.size(edges) - 1),
                      lambda a, b: F.struct((a + 1).alias("start"), (b - a - 1).alias("length")))
    return F.filter(gaps, lambda r: r["length"] > 0)


def repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``(doc_id, n_lines, n_dropped, kept)`` of the documents that lose lines.

    A line's key is the line without outer ASCII white space and with A-Z in
    lower case. Lines whose key has at least ``min_chars`` characters and is
    found in at least two documents are dropped everywhere but in the document
    with the smallest id. ``kept`` lists runs of kept line positions as
    ``(start, length)``. Rows without an id lose nothing and don't count as
    documents that hold a line.
    """
    spark = docs.sparkSession
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    lines = docs.where(F.col("doc_id").isNotNull()).select("doc_id", text_lines(F.col("text")).alias("lines"))
    each = lines.select("doc_id", F.size("lines").alias("n_lines"), F.posexplode("lines").alias("pos", "line"))
    key = F.trim(F.col("line"), F.lit(ASCII_SPACE))
    each = each.select("doc_id", "n_lines", "pos", key.alias("key")).where(F.length("key") >= min_chars)
    low = ascii_lower(F.col("key"))
    found = stored(each.select(
        F.xxhash64(low).alias("h1"), F.xxhash64(F.lit(1), low).alias("h2"),
        F.pmod(F.xxhash64("doc_id"), F.lit(slices)).cast("int").alias("slice"), "doc_id", "pos", "n_lines"),
        "lines")

    order = ["h1", "h2", "slice", "doc_id", "pos"]
    in_slice = Window.partitionBy("h1", "h2", "slice").orderBy("doc_id", "pos")
    settled = (found.repartitionByRange("h1", "h2", "slice").sortWithinPartitions(*order)
               .withColumn("later", F.col("doc_id") > F.first("doc_id").over(in_slice)))
    # Lines already settled stay in groups of their own slice, so only each slice's first document meets here.
    across = Window.partitionBy("h1", "h2", F.when(F.col("later"), F.col("slice"))).orderBy("doc_id", "pos")
    dropped = settled.withColumn("first_doc", F.first("doc_id").over(across)).where(
        F.col("later") | (F.col("doc_id") > F.col("first_doc")))
    return (dropped.groupBy("doc_id").agg(F.first("n_lines").alias("n_lines"),
                                          F.array_sort(F.collect_set("pos")).alias("dropped"))
            .select("doc_id", "n_lines", F.size("dropped").alias("n_dropped"),
                    _runs(F.col("dropped"), F.col("n_lines")).alias("kept")))


def kept_text(lines: Column, kept: Column) -> Column:
    """The kept lines joined by line breaks; all of them where ``kept`` is null."""
    runs = F.transform(kept, lambda r: F.array_join(F.slice(lines, r["start"] + 1, r["length"]), "\n"))
    return F.when(kept.isNull(), F.array_join(lines, "\n")).otherwise(F.array_join(runs, "\n"))


def without_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``(doc_id, n_lines, n_dropped, text)`` of every document, ``text`` holding the kept lines.

    Null texts count as empty. Repeated rows of a document are one document.
    Columns other than ``doc_id`` and ``text`` are ignored, and an empty table
    gives an empty result.
    """
    bitmaps = stored(repeated_lines(docs, min_chars).drop("n_lines"), "lines")
    lines = docs.select("doc_id", text_lines(F.col("text")).alias("lines"))
    # Bitmaps grow with the corpus, so they are merged with the documents and never broadcast.
    return lines.join(bitmaps.hint("merge"), "doc_id", "left").select(
        "doc_id", F.size("lines").cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
        kept_text(F.col("lines"), F.col("kept")).alias("text"))


def line_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    """Lines, dropped lines and the SHA-256 of the kept text of every document."""
    return without_repeated_lines(table(spark, root, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
