"""Draws documents so that they resemble a target text collection (importance resampling on hashed n-grams).

A document's features are its words and word pairs, each hashed into one of a
fixed number of buckets. A bucket's gain is the log of how much more frequent
it is in the target than in the corpus. A document's weight is the mean gain of
its features, and adding Gumbel noise to the weights and taking the highest
scores draws without replacement.

A bucket is the CRC-32 of the feature's text. The words of many texts go through
it together, one byte of every word at a time, and a pair goes on from the state
that its first word has left.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.llm.common import stored, table
from trialscope.operators.relational import dense_index

BUCKETS = 10_000
MIN_WORDS = 20
DRAWN_PERCENT = 25
SEED = 7
# Words are runs of digits, letters and all characters beyond ASCII.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_IN_WORD = np.array([bool(_WORD.match(bytes([c]))) for c in range(256)])
# Bytes that are hashed together, and the longest word that is; texts with longer ones have few words.
_CHUNK_BYTES, _LONG_WORD = 1_000_000, 64
# What one byte makes of a CRC-32 register, which is the inverted checksum.
_CRC = np.array([zlib.crc32(bytes([c]), 0xFFFFFFFF) ^ 0xFFFFFFFF for c in range(256)], np.uint32)


def text_words(text: str | None) -> list[bytes]:
    """Words of a text with A-Z lower-cased, as UTF-8."""
    return _WORD.findall((text or "").encode("utf-8", "surrogatepass").lower())


def feature_buckets(text: str | None, words: dict, pairs: dict, buckets: int = BUCKETS) -> tuple[int, np.ndarray]:
    """Number of words of a text, and the bucket of each of its words and pairs.

    ``words`` and ``pairs`` may hold checksums that are known already.
    """
    found = text_words(text)
    crc = zlib.crc32
    states = [crc(w) if s is None else s for w, s in zip(found, map(words.get, found))]
    known = map(pairs.get, pairwise(found))
    joined = [crc(b" " + w, s) if k is None else k for k, s, w in zip(known, states, found[1:])]
    return len(found), (np.array(states + joined, np.int64) % buckets).astype(np.uint16 if buckets <= 1 << 16 else np.uint32)


def _go_on(registers: np.ndarray, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 registers after the bytes of one word each."""
    order = np.argsort(-lengths, kind="stable")
    out, at = registers[order], starts[order]
    for k, longer in enumerate((len(lengths) - np.cumsum(np.bincount(lengths)))[:-1].tolist()):
        now = out[:longer]
        out[:longer] = _CRC[(now ^ codes[at[:longer] + k]) & 255] ^ now >> 8
    registers = np.empty_like(out)
    registers[order] = out
    return registers


def _chunk_buckets(texts: list[bytes], buckets: int) -> list[tuple[int, np.ndarray]]:
    """``feature_buckets`` of lower-cased texts that are hashed together."""
    codes = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
    edges = np.flatnonzero(np.diff(_IN_WORD[codes])) + 1
    starts, lengths = edges[::2], (edges[1::2] - edges[::2])
    first = np.searchsorted(starts, np.cumsum([0] + [len(t) + 1 for t in texts]))
    if not len(starts):
        return [(0, np.zeros(0, np.int64)) for _ in texts]
    long = np.flatnonzero(lengths > _LONG_WORD)
    lengths = np.where(lengths > _LONG_WORD, 0, lengths).astype(np.int16)
    words = _go_on(np.full(len(starts), 0xFFFFFFFF, np.uint32), codes, starts, lengths)
    spaced = _CRC[(words[:-1] ^ 32) & 255] ^ words[:-1] >> 8
    found = np.column_stack((words, np.append(_go_on(spaced, codes, starts[1:], lengths[1:]), 0)))
    found = (~found.astype(np.uint32)).ravel() % np.uint32(buckets)
    # A word and the pair that it begins are neighbours, and the last word of a text begins none.
    out = [(b - a, found[2 * a:max(2 * b - 1, 2 * a)]) for a, b in zip(first.tolist(), first[1:].tolist())]
    for i in np.unique(np.searchsorted(first, long, "right") - 1).tolist():
        out[i] = feature_buckets(texts[i].decode("utf-8", "surrogatepass"), {}, {}, buckets)
    return out


def text_buckets(texts: Iterable[str | None], buckets: int = BUCKETS) -> Iterator[tuple[int, np.ndarray]]:
    """``feature_buckets`` of each text, a bounded number of bytes at a time."""
    held, size = [], 0
    for text in texts:
        held.append((text or "").encode("utf-8", "surrogatepass").lower())
        size += len(held[-1])
        if size >= _CHUNK_BYTES:
            yield from _chunk_buckets(held, buckets)
            held, size = [], 0
    yield from _chunk_buckets(held, buckets)


def with_buckets(docs: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """``(doc_id, n_words, features)`` of every row, stored; ``features`` packs the bucket numbers."""
    kind = np.uint16 if buckets <= 1 << 16 else np.uint32

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(n, b.astype(kind).tobytes()) for n, b in text_buckets(batch["text"], buckets)]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_words": [n for n, _ in found],
                                "features": [b for _, b in found]})

    # Ids travel as text, since a column with nulls would turn them into floats.
    return stored(docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(
        hashed, "doc_id string, n_words long, features binary"), "resampling")


def bucket_totals(hashed: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Number of features in each bucket over all rows."""
    kind = np.uint16 if buckets <= 1 << 16 else np.uint32

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for features in batch["features"]:
                total += np.bincount(np.frombuffer(features, kind), minlength=buckets)
        place = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": place, "n": total[place]})

    summed = hashed.select("features").mapInPandas(add, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    found, out = summed.toPandas(), np.zeros(buckets, np.int64)  # one row for each bucket
    out[found["bucket"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousand times the log ratio of each bucket's smoothed shares in the target and the corpus, rounded down."""
    n, s_all, t_all = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1.0) * (s_all + n) / ((s + 1.0) * (t_all + n))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def resample(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, min_words: int = MIN_WORDS,
             seed: int = SEED, buckets: int = BUCKETS) -> DataFrame:
    """``(doc_id, n_features, weight, score, rank)`` of every row of ``docs``; rows with a ``rank`` are drawn.

    ``percent`` of the documents with at least ``min_words`` words are drawn,
    in the order of their scores; ties go to the smaller id, and rows without
    an id come last. The noise depends on ``seed`` and the id alone, so
    reruns agree and repeated rows tie. Null texts have no features and
    weight 0. Further columns are ignored, an empty table gives an empty
    result, and an empty ``target`` favours documents with rare features.
    """
    hashed = with_buckets(docs, buckets)
    gains = bucket_gains(bucket_totals(hashed, buckets), bucket_totals(with_buckets(target.select(
        F.lit(None).alias("doc_id"), "text"), buckets), buckets))
    kind = np.uint16 if buckets <= 1 << 16 else np.uint32

    def weigh(features: pd.Series) -> pd.DataFrame:
        found = [np.frombuffer(f, kind) for f in features]
        return pd.DataFrame({"n_features": [len(f) for f in found],
                             "weight": [int(gains[f].sum()) // max(len(f), 1) for f in found]})

    weigh = F.pandas_udf(weigh, "n_features long, weight long")
    key = F.concat(F.lit(f"{seed}:"), F.coalesce("doc_id", F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    scored = stored(hashed.select(F.col("doc_id").cast("long"), "n_words", weigh("features").alias("w"),
                                  F.floor(-1000 * F.log(-F.log(uniform))).alias("noise"))
                    .select("doc_id", "n_words", "w.*", (F.col("w.weight") + F.col("noise")).alias("score")), "resampling")
    long_enough = F.col("n_words") >= min_words
    drawn = scored.where(long_enough).count() * percent // 100
    ranked = dense_index(scored.where(long_enough), [F.desc("score"), F.asc_nulls_last("doc_id")], "rank", kind="long")
    rank = F.when(F.col("rank") <= drawn, F.col("rank")).cast("long").alias("rank")
    columns = ["doc_id", "n_features", "weight", "score"]
    return ranked.select(*columns, rank).unionByName(
        scored.where(~long_enough).select(*columns, F.lit(None).cast("long").alias("rank")))


def resampled_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Weight, score and rank of every document in a draw that resembles the benchmark items."""
    return resample(table(spark, root, "documents"), table(spark, root, "benchmark"))
