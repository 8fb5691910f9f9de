"""Quality rules: repetition and length of a text, and its perplexity under a language model of the corpus.

The language model is a modified Kneser-Ney model over character n-grams, one
per language. Characters are taken as they are, so every script is told apart
from its own garbled form, and an n-gram of 6 reaches over word boundaries.
Spark counts the n-grams of all documents and derives the lower orders from
them. A model is stored as sorted n-gram hashes with their log probabilities,
in files that each hold one range of hashes, so no task ever holds a whole
model.

A text must not be judged by a model that learned from it: garbled text would
then predict itself. Texts are therefore dealt into two halves by their hash,
copies into the same one, and each half is judged by the model of the other.

Documents far outside the usual perplexity of their language are rejected on
both sides: very high values are garbled text, very low values are text that
repeats itself.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.llm.common import open_store, pack_numbers, stored, table, unpack_numbers
from trialscope.session import run_folder

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = "#*$%&|<>"
# The bands reach this many interquartile ranges beyond the quartiles of a language.
BAND_WIDTH = 3.0
_ORDER = 6
_CODE_POINTS = 0x110000
# Characters that a task counts or looks up at a time, and model entries in a file.
_CHUNK_CHARS, _FILE_ENTRIES = 1_000_000, 1_000_000
# Different n-grams that a task adds up before it sends them.
_HELD_GRAMS = 1_500_000
# Characters of the corpus for each range of n-gram hashes that one task adds up.
_RANGE_CHARS = 128_000_000
_P, _Q = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
FEATURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, surprise double"


def _codes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts and where each starts; spaces before a text let its first character end an n-gram."""
    padded = [" " * (_ORDER - 1) + (t or "") + " " for t in texts]
    codes = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), np.uint32).copy()
    codes[(codes >= 9) & (codes <= 13)] = 32
    return codes, np.cumsum([0] + [len(t) for t in padded])


def _mixed(codes: np.ndarray) -> np.ndarray:
    own = (codes.astype(np.uint64) + np.uint64(1)) * _Q
    return own ^ own >> np.uint64(31)


def _hashes(codes: np.ndarray) -> list[np.ndarray]:
    """For each order from 0 to ``_ORDER``, a hash of the n-gram that ends at each place."""
    own = _mixed(codes)
    out, factor = [np.zeros(len(codes), np.uint64)], 1
    for k in range(_ORDER):
        longer = out[-1].copy()
        longer[k:] += own[:max(len(own) - k, 0)] * np.uint64(factor)
        out.append(longer)
        factor = factor * int(_P) % (1 << 64)
    return out


def _keys(hashes: np.ndarray, order: int, backoff: bool) -> np.ndarray:
    """Keys of the probabilities of n-grams, or of the weights that contexts of ``order`` give to shorter ones."""
    keys = (hashes + np.uint64(2 * order + backoff + 1) * _Q) * _P
    keys ^= keys >> np.uint64(32)
    return keys * _Q


def _order(keys: np.ndarray) -> np.ndarray:
    """Places of ``keys`` in the order of their highest bits, those that their own numbers leave free."""
    spare = np.uint64(len(keys).bit_length())
    tagged = keys >> spare << spare | np.arange(len(keys), dtype=np.uint64)
    tagged.sort()
    return (tagged & (np.uint64(1) << spare) - np.uint64(1)).astype(np.int64)


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows of one language and half at a time, of about ``_CHUNK_CHARS`` characters."""
    for batch in batches:
        for _, group in batch.groupby(["lang", "half"]):
            size = group["text"].map(lambda t: len(t or "") + _ORDER).cumsum()
            for _, chunk in group.groupby(size // _CHUNK_CHARS):
                yield chunk


def _halves(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"), "text",
                       F.pmod(F.xxhash64("text"), F.lit(2)).cast("int").alias("half"))


def _gram_hashes(grams: np.ndarray) -> np.ndarray:
    """The hashes that ``_hashes`` gives to whole n-grams, one in each row."""
    factors = [pow(int(_P), _ORDER - 1 - k, 1 << 64) for k in range(_ORDER)]
    return _mixed(grams) @ np.array(factors, np.uint64)


def count_ngrams(docs: DataFrame) -> DataFrame:
    """``(lang, half, gram, n)`` over all documents; a null language is a language of its own.

    Tasks send their n-grams packed by hash range, which takes a fraction of
    the space of a row for each, and one task adds up each range.
    """
    chars = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    bits = max(4, (chars // _RANGE_CHARS).bit_length())

    def merged(parts: list[tuple]) -> tuple:
        hashes, grams, n = (np.concatenate(x) for x in zip(*parts))
        hashes, first, where = np.unique(hashes, return_index=True, return_inverse=True)
        return hashes, grams[first], np.bincount(where, n).astype(np.int64)

    def frames(held: dict) -> Iterator[pd.DataFrame]:
        for (lang, half), parts in held.items():
            hashes, grams, n = merged(parts)
            ranges, starts = np.unique(hashes >> np.uint64(64 - bits), return_index=True)
            spans = list(zip(starts.tolist(), [*starts[1:].tolist(), len(n)]))
            yield pd.DataFrame({"lang": lang, "half": half, "range": ranges.astype(np.int64),
                                "grams": [pack_numbers(grams[a:b]) for a, b in spans],
                                "counts": [pack_numbers(n[a:b]) for a, b in spans]})

    def add_up(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        grams = [unpack_numbers(g, np.uint32).reshape(-1, _ORDER) for g in rows["grams"]]
        _, grams, n = merged([(_gram_hashes(g), g, unpack_numbers(c, np.int64)) for g, c in zip(grams, rows["counts"])])
        joined = grams.tobytes().decode("utf-32-le", "replace")
        return pd.DataFrame({"lang": key[0], "half": key[1], "n": n,
                             "gram": [joined[k:k + _ORDER] for k in range(0, len(joined), _ORDER)]})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict = {}
        for chunk in _chunks(batches):
            codes, starts = _codes(chunk["text"].tolist())
            inside = np.ones(len(codes), bool)
            inside[(starts[:-1, None] + np.arange(_ORDER - 1)).ravel()] = False
            ends = np.flatnonzero(inside)
            hashes = _hashes(codes)[_ORDER][ends]
            order = _order(hashes)
            hashes = hashes[order]
            starts = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1])))
            grams = codes[ends[order[starts]][:, None] + np.arange(1 - _ORDER, 1)]
            held.setdefault((chunk["lang"].iloc[0], chunk["half"].iloc[0]), []).append(
                (hashes[starts], grams, np.diff(starts, append=len(hashes))))
            size = lambda: sum(len(part[2]) for parts in held.values() for part in parts)
            if size() > _HELD_GRAMS:
                held = {key: [merged(parts)] for key, parts in held.items()}
                if size() > _HELD_GRAMS // 2:
                    yield from frames(held)
                    held = {}
        yield from frames(held)

    sent = _halves(docs).mapInPandas(count, "lang string, half int, range long, grams binary, counts binary")
    return sent.groupBy("lang", "half", "range").applyInPandas(add_up, "lang string, half int, gram string, n long")


def _with_discounts(level: DataFrame) -> DataFrame:
    """Add ``cut``, the modified Kneser-Ney discount of each n-gram's count."""
    of = ["lang", "half"]
    sizes = level.groupBy(*of).agg(*[F.count_if(F.col("n") == i).alias(f"n{i}") for i in range(1, 5)])
    y = F.coalesce(F.try_divide(F.col("n1"), F.col("n1") + 2 * F.col("n2")), F.lit(0.5))
    # Where too few n-grams are left to estimate a discount, half the count is taken off.
    steps = [F.least(F.greatest(F.when(F.col(f"n{i + 1}") > 0, F.coalesce(
        i - (i + 1) * y * F.try_divide(F.col(f"n{i + 1}"), F.col(f"n{i}")), F.lit(i / 2))).otherwise(i / 2),
        F.lit(0.05)), F.lit(i - 0.05)).alias(f"d{i}") for i in range(1, 4)]
    cut = F.when(F.col("n") == 1, F.col("d1")).when(F.col("n") == 2, F.col("d2")).otherwise(F.col("d3"))
    return level.join(F.broadcast(sizes.select(*of, *steps)), of).select(*of, "gram", "n", cut.alias("cut"))


def kneser_ney(counts: DataFrame) -> DataFrame:
    """``(lang, half, size, backoff, gram, value)``: log probabilities and backoff weights of all orders.

    The highest order uses the counts, and each lower order the number of
    different characters seen before an n-gram.
    """
    of, levels = ["lang", "half"], [counts]
    for _ in range(_ORDER - 1):
        levels.append(stored(levels[-1].groupBy(*of, F.expr("substring(gram, 2)").alias("gram"))
                             .agg(F.count(F.lit(1)).alias("n")), "quality"))
    lower, parts = None, []
    for size, level in enumerate(reversed(levels), 1):
        level = _with_discounts(level).withColumn("context", F.substring("gram", 1, size - 1))
        contexts = stored(level.groupBy(*of, "context").agg(
            F.sum("n").alias("total"), (F.sum("cut") / F.sum("n")).alias("spare")), "quality")
        level = level.join(contexts, [*of, "context"]).withColumn("rest", F.expr("substring(gram, 2)"))
        if lower is None:
            level = level.withColumn("shorter", F.lit(1 / _CODE_POINTS))
        else:
            level = level.join(lower.select(*of, F.col("gram").alias("rest"), F.col("p").alias("shorter")), [*of, "rest"])
        lower = stored(level.select(*of, "gram", (
            (F.col("n") - F.col("cut")) / F.col("total") + F.col("spare") * F.col("shorter")).alias("p")), "quality")
        parts += [lower.select(*of, F.lit(size).alias("size"), F.lit(False).alias("backoff"), "gram",
                               F.log("p").alias("value")),
                  contexts.select(*of, F.lit(size - 1).alias("size"), F.lit(True).alias("backoff"),
                                  F.col("context").alias("gram"), F.log("spare").alias("value"))]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def train_models(docs: DataFrame, folder: str) -> DataFrame:
    """Write the model files to ``folder`` and return their stored list ``(lang, half, least, file)``.

    ``half`` is the half of the documents that a model learned from, and
    ``least`` the smallest key that its file can hold.
    """
    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (size, backoff), rows in batch.groupby(["size", "backoff"]):
                codes = np.frombuffer("".join(rows["gram"]).encode("utf-32-le"), np.uint32)
                ends = _hashes(codes)[size][size - 1::size] if size else np.zeros(len(rows), np.uint64)
                yield rows[["lang", "half"]].assign(value=rows["value"].astype(np.float32),
                                                    key=_keys(ends, size, backoff).view(np.int64))

    def write(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        keys = rows["key"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(keys)
        store, base = open_store(folder)
        store.create_dir(base, recursive=True)
        name, data = f"model-{uuid.uuid4().hex}.npz", io.BytesIO()
        np.savez(data, keys=keys[order], logs=rows["value"].to_numpy(np.float32)[order])
        with store.open_output_stream(f"{base}/{name}", compression=None) as out:
            out.write(data.getvalue())
        return pd.DataFrame({"lang": [key[0]], "half": [key[1]], "range": [key[2]], "file": [name]})

    entries = kneser_ney(stored(count_ngrams(docs), "quality"))
    bits = max(1, (entries.count() // _FILE_ENTRIES).bit_length())
    ranged = entries.mapInPandas(hashed, "lang string, half int, value float, key long").withColumn(
        "range", F.shiftrightunsigned("key", 64 - bits))
    files = ranged.groupBy("lang", "half", "range").applyInPandas(
        write, "lang string, half int, range long, file string")
    return stored(files.select("lang", "half", F.shiftleft("range", 64 - bits).alias("least"), "file"), "quality")


@lru_cache(maxsize=16)
def _model_file(path: str) -> tuple[np.ndarray, np.ndarray]:
    store, name = open_store(path)
    with store.open_input_file(name) as file:
        data = np.load(io.BytesIO(file.read()))
        return data["keys"], data["logs"]


def _look_up(keys: np.ndarray, files: list[tuple[int, str]]) -> np.ndarray:
    """The values of ``keys`` in the files ``(least key, path)``, which are in order; NaN where there is none."""
    order = _order(keys)
    keys, found = keys[order], np.full(len(keys), np.nan)
    edges = [*np.searchsorted(keys, np.array([least for least, _ in files], np.uint64)).tolist(), len(keys)]
    for (_, path), a, b in zip(files, edges, edges[1:]):
        if a < b:
            known, logs = _model_file(path)
            at = np.minimum(np.searchsorted(known, keys[a:b]), len(known) - 1)
            found[a:b] = np.where(known[at] == keys[a:b], logs[at], np.nan)
    out = np.empty_like(found)
    out[order] = found
    return out


def surprises(texts: list[str | None], files: list[tuple[int, str]]) -> list[float]:
    """Mean negative log probability of the characters of each text and of its end."""
    codes, starts = _codes(texts)
    hashes, logs = _hashes(codes), np.zeros(len(codes))
    inside = np.ones(len(codes), bool)
    inside[(starts[:-1, None] + np.arange(_ORDER - 1)).ravel()] = False
    open_ends = np.flatnonzero(inside)
    for size in range(_ORDER, 0, -1):
        found = _look_up(_keys(hashes[size][open_ends], size, False), files)
        known = ~np.isnan(found)
        logs[open_ends[known]] += found[known]
        open_ends = open_ends[~known]
        # An unseen n-gram has the weight that its context leaves to shorter ones; unseen contexts leave all.
        logs[open_ends] += np.nan_to_num(_look_up(_keys(hashes[size - 1][open_ends - 1], size - 1, True), files))
    logs[open_ends] -= np.log(_CODE_POINTS)
    return (-np.add.reduceat(logs, starts[:-1]) / (np.diff(starts) - _ORDER + 1)).tolist()


def repeat_words(words: list[bytes], window: int = REPEAT_WINDOW) -> int:
    """Words that lie in a run of ``window`` words found at least twice in the text, the first included."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    own = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    runs = np.zeros(n, np.uint64)
    for i in range(window):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + own[i:i + n]
        runs ^= runs >> np.uint64(31)
    _, where, times = np.unique(runs, return_inverse=True, return_counts=True)
    edge = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(times[where] > 1)
    edge[starts] += 1
    np.subtract.at(edge, starts + window, 1)
    return int(np.count_nonzero(np.cumsum(edge[:-1])))


def text_features(text: str | None) -> tuple:
    """The values of ``FEATURES`` for one text but the last."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\x0c\r")]
    return (len(words), len(text) - sum(map(text.count, " \t\n\x0b\x0c\r")), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeat_words(words))


def measure(docs: DataFrame, models: DataFrame, folder: str) -> DataFrame:
    """``(doc_id, lang)`` and ``FEATURES`` of every row; ``surprise`` is the mean negative log probability."""
    files: dict = {}
    for r in models.collect():  # one short name per language and million entries
        files.setdefault((r["lang"], r["half"]), []).append((r["least"] % (1 << 64), f"{folder}/{r['file']}"))
    files = {k: sorted(v) for k, v in files.items()}

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in FEATURES.split(", ")]
        for chunk in _chunks(batches):
            texts, lang = chunk["text"].tolist(), chunk["lang"].iloc[0]
            out = pd.DataFrame([text_features(t) for t in texts], columns=names[:-1])
            out[names[-1]] = surprises(texts, files.get((lang, 1 - chunk["half"].iloc[0]), []))
            out.insert(0, "lang", lang)
            out.insert(0, "doc_id", chunk["doc_id"].astype("Int64").to_numpy())
            yield out

    return _halves(docs).mapInPandas(features, f"doc_id long, lang string, {FEATURES}")


def quality_rules(docs: DataFrame, folder: str | None = None, band_width: float = BAND_WIDTH) -> DataFrame:
    """Counts, perplexity, its band and the verdict of every row of ``docs``.

    ``base_failed`` marks texts with fewer than ``MIN_WORDS`` words or with
    more than ``MAX_REPEAT_PERCENT`` of their words in repeated runs. Other
    texts are ``kept`` if their ``perplexity`` lies between ``lower`` and
    ``upper``, the band of their language, widened by one over the square root
    of the length because short texts vary more. Null texts count as empty, repeated
    rows stay repeated, further columns are ignored, and an empty table gives
    an empty result. Models go to ``folder``, by default a fresh one below the
    shared checkpoint folder.
    """
    folder = folder or run_folder(docs.sparkSession, "quality")
    measured = stored(measure(docs, train_models(docs, folder), folder), "quality")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    measured = measured.withColumn("base_failed", failed)
    quarter = F.percentile_approx("surprise", [0.25, 0.75], 10_000)
    bands = stored(measured.where(~F.col("base_failed")).groupBy("lang").agg(quarter.alias("q")).select(
        "lang", (F.col("q")[0] - band_width * (F.col("q")[1] - F.col("q")[0])).alias("low"),
        (F.col("q")[1] + band_width * (F.col("q")[1] - F.col("q")[0])).alias("high")), "quality")
    slack = F.lit(1.0) / F.sqrt(F.greatest("word_chars", F.lit(1)))
    inside = F.coalesce(F.col("surprise").between(F.col("low") - slack, F.col("high") + slack), F.lit(False))
    return measured.join(bands, "lang", "left").withColumn("kept", ~F.col("base_failed") & inside).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        F.exp("surprise").alias("perplexity"), F.exp("low").alias("lower"), F.exp("high").alias("upper"))


def quality_rules_job(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts, perplexity and verdict of every document."""
    return quality_rules(table(spark, root, "documents"))
