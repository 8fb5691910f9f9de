"""Toxic documents found by how much better a dictionary of toxic text compresses them.

Two Zstandard dictionaries are made from labelled documents. The ordinary one
holds a stretch of ordinary text. The toxic one holds the same stretch and the
passages that are typical of toxic text, so that everyday wording compresses
equally well with both. A text is cut into short windows, and each is
compressed with either dictionary. Windows that the toxic dictionary makes
clearly shorter speak for toxicity. A small logistic curve, fitted on labelled
documents that did not shape the dictionaries, turns their number and share
into a score between 0 and 1.

Learning uses a bounded sample of labelled documents; scoring reads every
window of every text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.llm.common import table

THRESHOLD = 0.7
# Learning takes at most so many labelled documents of either class, none longer than this.
SAMPLE_DOCS = 1500
SAMPLE_DOC_BYTES = 200_000
WINDOW, OVERLAP = 96, 12
_ORDINARY_BYTES = 2000
_PIECE, _CONTEXT = 5, 3
_MIN_CONTEXTS, _MIN_RATIO = 8, 12
# A passage counts as typical from so many different documents on; the best supported ones fill the dictionary.
_MIN_DOCS, _PASSAGE_BYTES = 4, 30_000


@dataclass(frozen=True)
class ToxicityModel:
    """Both dictionaries and the weights of ``window_features``."""
    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...]


def _plain(text: str | None) -> bytes:
    return (text or "").lower().encode("utf-8", "surrogatepass")


def _packed(codes: np.ndarray, start: int, size: int, n: int) -> np.ndarray:
    out = np.zeros(n, np.uint64)
    for i in range(start, start + size):
        out = out << np.uint64(8) | codes[i:i + n]
    return out


def _pieces(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Every piece of ``_PIECE`` bytes and the bytes around it, as integers."""
    pad = b" " * _CONTEXT
    codes = np.frombuffer(pad + text + pad, np.uint8).astype(np.uint64)
    n = max(0, len(text) - _PIECE + 1)
    around = _packed(codes, 0, _CONTEXT, n) << np.uint64(8 * _CONTEXT) | _packed(codes, _CONTEXT + _PIECE, _CONTEXT, n)
    return _packed(codes, _CONTEXT, _PIECE, n), around


def _contexts(texts: list[bytes], among: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Pieces and the number of different surroundings each is found in.

    Copies of a document add no surroundings, so a text that was copied often
    does not look typical.
    """
    if not texts:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    seen = []
    for text in texts:
        piece, around = _pieces(text)
        if among is not None:
            keep = among[np.minimum(np.searchsorted(among, piece), len(among) - 1)] == piece if len(among) else slice(0)
            piece, around = piece[keep], around[keep]
        seen.append(np.column_stack((piece, around)))
    rows = np.concatenate(seen)
    mixed = rows[:, 0] * np.uint64(0x9E3779B97F4A7C15) ^ (rows[:, 1] + np.uint64(1)) * np.uint64(0xC2B2AE3D27D4EB4F)
    first = np.unique(mixed ^ mixed >> np.uint64(29), return_index=True)[1]
    return np.unique(rows[first, 0], return_counts=True)


def toxic_passages(toxic: list[bytes], ordinary: list[bytes]) -> list[bytes]:
    """Short passages typical of toxic texts, those found in most different texts last."""
    pieces, n = _contexts(toxic)
    pieces, n = pieces[n >= _MIN_CONTEXTS], n[n >= _MIN_CONTEXTS]
    there, m = _contexts(ordinary, pieces)
    usual = np.zeros(len(pieces))
    usual[np.searchsorted(pieces, there)] = m
    share = max(1, sum(map(len, ordinary))) / max(1, sum(map(len, toxic)))
    typical = n * share >= _MIN_RATIO * (usual + 1)
    pieces, n = pieces[typical], n[typical]
    if not len(pieces):
        return []
    passages: Counter = Counter()
    for text in set(toxic):
        found = set()
        codes = _pieces(text)[0]
        at = np.minimum(np.searchsorted(pieces, codes), len(pieces) - 1)
        weight = np.where(pieces[at] == codes, n[at], 0)
        marked = np.flatnonzero(weight)
        for run in np.split(marked, np.flatnonzero(np.diff(marked) > 1) + 1) if len(marked) else []:
            # The best-supported piece of a run, widened while its neighbours have half its support.
            own = weight[run]
            low = high = int(own.argmax())
            while low and own[low - 1] * 2 >= own.max():
                low -= 1
            while high + 1 < len(own) and own[high + 1] * 2 >= own.max():
                high += 1
            found.add(text[run[low]:run[high] + _PIECE])
        passages.update(found)
    chosen, size = [], 0
    for passage, docs in sorted(passages.items(), key=lambda x: (-x[1], x[0])):
        size += len(passage) + 1
        if docs < _MIN_DOCS or size > _PASSAGE_BYTES:
            break
        chosen.append(passage)
    return chosen[::-1]


@lru_cache(maxsize=8)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters.from_level(
        3, source_size=WINDOW, dict_size=len(dictionary), strategy=zstandard.STRATEGY_GREEDY, min_match=_PIECE,
        search_log=2, chain_log=15, hash_log=15, write_content_size=0, write_dict_id=0, write_checksum=0)
    data = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    data.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=data, compression_params=settings)


def window_features(text: str | None, ordinary: bytes, toxic: bytes) -> tuple[float, ...]:
    """Constant, saved bytes, saved bytes per window and number of windows, the last three as logarithms."""
    data = _plain(text)
    plain, marked = _compressor(ordinary).compress, _compressor(toxic).compress
    saved, n = 0, 0
    for i in range(0, len(data), WINDOW - OVERLAP):
        window = data[i:i + WINDOW]
        gain = len(plain(window)) - len(marked(window))
        saved += gain if gain > 1 else 0
        n += 1
    return 1.0, float(np.log1p(saved)), float(np.log1p(20 * saved / max(n, 1))), float(np.log1p(n))


def _fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        step = np.linalg.solve(hessian, x.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


def fit_toxicity(toxic: list[str], ordinary: list[str]) -> ToxicityModel:
    """Learn from labelled texts: two thirds shape the dictionaries, the rest fit the curve."""
    part = lambda texts, rest: [t for i, t in enumerate(texts) if (i % 3 == 0) == rest]
    usual = [_plain(t) for t in part(ordinary, False)]
    passages = toxic_passages([_plain(t) for t in part(toxic, False)], usual)
    base = b"".join(sorted(usual)[::max(1, len(usual) // 16)])[:_ORDINARY_BYTES] or b"ordinary"
    full = base + b"\0" + b"\0".join(passages)
    fitted = [(t, 1.0) for t in part(toxic, True)] + [(t, 0.0) for t in part(ordinary, True)]
    if not fitted:
        return ToxicityModel(base, full, (-3.0, 1.0, 0.0, 0.0))
    x = np.array([window_features(t, base, full) for t, _ in fitted])
    return ToxicityModel(base, full, tuple(_fit_logistic(x, np.array([y for _, y in fitted])).tolist()))


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> ToxicityModel:
    """Learn from at most ``sample_docs`` labelled documents of either class, chosen by a hash of their id."""
    usable = docs.select("doc_id", "text").where(F.octet_length("text").between(1, SAMPLE_DOC_BYTES))
    texts = []
    for kind in (1, 0):
        chosen = (labels.where(F.col("toxic") == kind).select("doc_id").distinct()
                  .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs))
        texts.append([r["text"] for r in usable.join(chosen, "doc_id").orderBy(F.xxhash64("doc_id"), "text")
                      .select("text").collect()])
    return fit_toxicity(*texts)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, from 0 to 1, to every row from its ``text`` alone.

    Null and empty texts get the score of a text without windows. All other
    columns are passed through.
    """
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights = np.array(model.weights)
        for texts in batches:
            x = np.array([window_features(t, model.ordinary, model.toxic) for t in texts]).reshape(-1, len(weights))
            yield pd.Series(1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))))

    return docs.withColumn("score", F.pandas_udf(score, "double")(F.col("text")))


def held_out(doc_id="doc_id"):
    """Rows kept back from learning: a third of the ids, by checksum."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def learn_from_tables(spark: SparkSession, root: str) -> ToxicityModel:
    """Learn from the labelled documents of a folder of tables that are not held out."""
    return learn_toxicity(table(spark, root, "documents"), table(spark, root, "labels").where(~held_out()))


def toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score and decision of every document."""
    scored = score_toxicity(table(spark, root, "documents").select("doc_id", "text"), learn_from_tables(spark, root))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
