"""Near-duplicate documents by SimHash fingerprints, found through the anchors of a covering code.

A fingerprint has 64 bits. Two documents are linked when their fingerprints
differ in few bits, and a document's component is everything reachable over
links.

Links are found without comparing all pairs. The anchors are the code words of
the binary Hamming code of length 63, which covers the space with radius 1:
every 63-bit word lies within one bit of exactly one anchor. Two fingerprints
that differ in at most 2 bits have a word half-way between them, within 1 bit
of both, so the anchor that covers that word lies within 1 + 1 bits of both.
Copying each distinct fingerprint to every anchor within 2 bits (at most 32 of
them) therefore brings each linked pair together at some anchor, and only
fingerprints at the same anchor are compared.

However common a text is, its fingerprint is copied once. An anchor can only
be reached from the 2,017 words within 2 bits of it, each with two values of
the 64th bit, so no anchor's list grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.llm.common import stored, table, text_words
from trialscope.operators.graph import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
_CODE_LENGTH = 63
_SEED = 42
_BLOCK = 1 << 16


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles as a signed integer; 0 without words."""
    words = [w.lower() for w in text_words(text)]
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(words))
    spans = zip(starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], _SEED) for a, b in spans], np.uint64)
    votes = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _BLOCK):
        block = hashes[i:i + _BLOCK].astype("<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(votes * 2 > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint)`` of every row, the fingerprint as a signed long."""
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    udf = F.pandas_udf(score, "long")
    return docs.select("doc_id", udf(F.col("text")).alias("fingerprint"))


def _anchor_offsets(spark: SparkSession) -> DataFrame:
    """``(syndrome, offset)``: what turns a 63-bit word into each anchor within 2 bits of it.

    A word's syndrome is the exclusive or of the positions (1 to 63) of its set
    bits, and the anchors are the words with syndrome 0. Flipping positions i
    and j = i xor syndrome, or only i where j is 0, leads to an anchor.
    """
    bit = lambda i: 1 << (i - 1) if i else 0
    rows = [(0, 0)] + [(s, bit(i) | bit(i ^ s)) for s in range(1, 64) for i in range(1, 64) if i > i ^ s]
    return spark.createDataFrame(rows, "syndrome int, offset long")


def near_pairs(prints: DataFrame) -> DataFrame:
    """``(a, b)`` for distinct values of ``fingerprint`` that differ in 1 or 2 bits, ``a < b``.

    ``prints`` must hold each fingerprint once. A pair is listed once for every
    anchor that both reach.
    """
    word = F.col("fingerprint").bitwiseAND(F.lit((1 << _CODE_LENGTH) - 1))
    syndrome = F.lit(0)
    for k in range(6):
        mask = sum(1 << (i - 1) for i in range(1, _CODE_LENGTH + 1) if i >> k & 1)
        syndrome = syndrome + F.bit_count(word.bitwiseAND(F.lit(mask))).bitwiseAND(F.lit(1)) * (1 << k)
    offsets = F.broadcast(_anchor_offsets(prints.sparkSession))  # 2,017 rows
    at_anchor = (prints.select("fingerprint", syndrome.cast("int").alias("syndrome")).join(offsets, "syndrome")
                 .select(word.bitwiseXOR(F.col("offset")).alias("anchor"), "fingerprint"))
    left = at_anchor.select("anchor", F.col("fingerprint").alias("a"))
    right = at_anchor.select("anchor", F.col("fingerprint").alias("b"))
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return left.join(right, "anchor").where((F.col("a") < F.col("b")) & (apart <= MAX_BITS)).select("a", "b")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over links. Null and
    blank texts have fingerprint 0 and link like any other. Texts with fewer
    words than a shingle count as one shingle. Repeated rows stay repeated,
    columns other than ``doc_id`` and ``text`` are ignored, and an empty table
    gives an empty result.
    """
    prints = stored(fingerprints(docs, shingle_words), "simhash")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash")
    first = lambda side: distinct.select(F.col("fingerprint").alias(side), F.col("first_id").alias(f"{side}_id"))
    links = near_pairs(distinct).distinct().join(first("a"), "a").join(first("b"), "b")
    joined = connected_components(links, "a_id", "b_id").select(F.col("node").alias("first_id"), "component")
    classes = stored(
        distinct.join(joined, "first_id", "left")
        .select("fingerprint", F.coalesce("component", "first_id").alias("component_id")), "simhash")
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_classes_job(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint (hexadecimal) and near-duplicate component of every document."""
    found = near_duplicates(table(spark, root, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
