"""Scores how likely texts are under a probabilistic suffix tree learned from the corpus.

The tree predicts a word from the words before it. Its nodes are contexts of
one or more words, and the root predicts each word by its frequency alone. A
context becomes a node only if it passes a divergence test: what follows it
must differ clearly from what its shorter context predicts. The test leaves
each occurrence out of the counts that predict it, so rare followers don't
count as evidence. A node's distribution is smoothed with that of its longest
kept suffix (Witten-Bell), and every word is scored by the longest node that
matches the words before it.

The tree grows with the corpus and is never held in one place. Texts are cut
into chunks whose words are stored as numbers. For each context length, every
chunk sends the hashes of its different word runs, packed by hash range. The
task of a range adds up what all chunks sent and returns the totals to them.
A run that is common everywhere is therefore sent once for each chunk, and no
range depends on a single word. What a test needs to know of a context is sent
once for each run, by one of the chunks that hold it.
"""

from __future__ import annotations

import io
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.llm.common import open_store, pack_numbers, shared_folder, stored, table, unpack_numbers

MAX_CONTEXT = 2
# A context is tested from this many occurrences on, and kept from this gain in log probability for each of them.
MIN_OCCURRENCES = 8
MIN_DIVERGENCE = 0.2
# Tokens in a chunk and, about, in a range of hashes.
_CHUNK_TOKENS, _RANGE_TOKENS = 2_000_000, 4_000_000
_STEP = 0x9E3779B97F4A7C15
# No word holds white space, so this can't be one.
_END = b"\n"
_ASKED = "chunk string, range long, keys binary, counts binary, gains binary"
_TOTALS = "chunk string, range long, totals binary, different long"
SCORES = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
          "base_score double, score double")


def _save(folder: str, name: str, arrays: dict[str, np.ndarray]) -> None:
    """Store arrays in one file; a task that runs again replaces its file by an equal one."""
    store, base = open_store(folder)
    store.create_dir(base, recursive=True)
    data = io.BytesIO()
    np.savez(data, **{f"{key}.{v.dtype.str[1:]}": np.frombuffer(pack_numbers(v), np.uint8) for key, v in arrays.items()})
    part = f"{base}/{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(part, compression=None) as out:
        out.write(data.getvalue())
    store.move(part, f"{base}/{name}")


def _load(folder: str, name: str) -> dict[str, np.ndarray]:
    store, base = open_store(folder)
    with store.open_input_file(f"{base}/{name}") as file:
        data = np.load(io.BytesIO(file.read()))
    named = (key.rsplit(".", 1) for key in data.files)
    return {key: unpack_numbers(data[f"{key}.{kind}"].tobytes(), np.dtype(kind)) for key, kind in named}


def text_tokens(text: str | None) -> list[bytes]:
    """The words of a text with A-Z lower-cased, and its end."""
    return [*(text or "").encode("utf-8", "surrogatepass").lower().split(), _END]


def write_chunks(docs: DataFrame, held_out: Column, folder: str) -> DataFrame:
    """Store the texts as numbered words; returns the stored list ``(chunk, tokens, train_tokens)``."""
    def saved(numbers: dict, rows: list[tuple], words: list[np.ndarray]) -> pd.DataFrame:
        ids, held, sizes = zip(*rows)
        missing = np.array([pd.isna(i) for i in ids])
        sizes, held, name = np.array(sizes, np.int64), np.array(held, bool), uuid.uuid4().hex
        _save(folder, name, {
            "words": np.concatenate(words), "sizes": sizes, "held_out": held, "missing": missing,
            "doc_id": np.array([0 if m else i for i, m in zip(ids, missing)], np.int64),
            "hashes": np.array([xxhash.xxh64_intdigest(w) for w in numbers], np.uint64)})
        return pd.DataFrame({"chunk": [name], "tokens": [sizes.sum()], "train_tokens": [sizes[~held].sum()]})

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers, rows, words, size = defaultdict(), [], [], 0
        for batch in batches:
            for doc_id, text, held in zip(batch["doc_id"], batch["text"], batch["held_out"]):
                numbers.default_factory = numbers.__len__  # an unknown word gets the next number
                tokens = text_tokens(text)
                words.append(np.fromiter(map(numbers.__getitem__, tokens), np.int32, len(tokens)))
                rows.append((doc_id, held, len(tokens)))
                size += len(tokens)
                if size >= _CHUNK_TOKENS:
                    yield saved(numbers, rows, words)
                    numbers, rows, words, size = defaultdict(), [], [], 0
        if rows:
            yield saved(numbers, rows, words)

    # Ids travel as text, since a column with nulls would turn them into floats.
    picked = docs.select(F.col("doc_id").cast("string"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    return stored(picked.mapInPandas(write, "chunk string, tokens long, train_tokens long"), "suffix_tree")


def _ask(chunk: str, keys: np.ndarray, counts: list[np.ndarray], low: int, gains: np.ndarray | None = None) -> pd.DataFrame:
    """Rows that send whole numbers and ``gains`` of the sorted, different ``keys`` to the ranges they belong to.

    A range has all keys that are equal but for their ``low`` lowest bits. Keys travel as their distances.
    """
    ranges, starts = np.unique(keys >> np.uint64(low), return_index=True)
    if not len(keys):  # the chunk must stay in the table
        ranges, starts = np.zeros(1, np.uint64), np.zeros(1, np.int64)
    spans = list(zip(starts.tolist(), [*starts[1:].tolist(), len(keys)]))
    table, gains = np.array(counts).astype(np.int64), np.zeros(0) if gains is None else gains
    return pd.DataFrame({"chunk": chunk, "range": ranges.astype(np.int64),
                         "keys": [pack_numbers(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in spans],
                         "counts": [pack_numbers(table[:, a:b].ravel()) for a, b in spans],
                         "gains": [pack_numbers(gains[a:b].astype(np.float32)) for a, b in spans]})


def _add_up(rows: pd.DataFrame, settle: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None) -> pd.DataFrame:
    """What each chunk needs to know about the keys it sent to one range, in the order in which it sent them.

    That is what ``settle`` makes of the totals over all chunks. Without it,
    it is twice the total, and one more for the first chunk that sent the key.
    ``different`` is the number of keys whose first total is above 0.
    """
    rows = rows.sort_values("chunk")  # so that a task that runs again finds the same chunk first
    keys = [np.cumsum(unpack_numbers(k, np.uint64), dtype=np.uint64) for k in rows["keys"]]
    sent = [unpack_numbers(c, np.int64).reshape(-1, len(k)) for c, k in zip(rows["counts"], keys) if len(k)]
    if not sent:
        return rows[["chunk", "range"]].assign(totals=pack_numbers(np.zeros(0, np.int64)), different=0)
    _, first, at = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    totals = np.array([np.bincount(at, column) for column in np.concatenate(sent, axis=1)]).astype(np.int64)
    if settle:
        answers = settle(totals, np.bincount(at, np.concatenate([unpack_numbers(g, np.float32) for g in rows["gains"]])))[at]
    else:
        answers = 2 * totals[0][at]
        answers[first] += 1
    edges = np.cumsum([0] + [len(k) for k in keys])
    return rows[["chunk", "range"]].assign(
        totals=[pack_numbers(answers[a:b]) for a, b in zip(edges, edges[1:])], different=int(np.count_nonzero(totals[0])))


def _answers(rows: pd.DataFrame) -> np.ndarray:
    """What a chunk got back, in the order of its keys."""
    return np.concatenate([unpack_numbers(t, np.int64) for t in rows.sort_values("range")["totals"]])


def _runs(hashes: np.ndarray, ends: np.ndarray, size: int, spare: int) -> np.ndarray:
    """Hash of the ``size`` words that end at each of ``ends``, without its ``spare`` lowest bits."""
    out, factor = np.zeros(len(ends), np.uint64), 1
    for back in range(size):
        out += hashes[ends - back] * np.uint64(factor)
        factor = factor * _STEP % (1 << 64)
    return out >> np.uint64(spare)


def _gain(n: np.ndarray, followers: np.ndarray, single: np.ndarray, repeated: np.ndarray) -> np.ndarray:
    """Gain in log probability of all that follows a context seen ``n`` times over its shorter context.

    Each occurrence is predicted by the others. A follower seen once is then
    left to the shorter context, which gets the weight ``followers - 1`` of
    ``n + followers - 2``. ``repeated`` sums over the other occurrences the
    log of the follower's other occurrences over its shorter probability.
    """
    spare = np.log(np.maximum(followers - 1, 1)) - np.log(np.maximum(n + followers - 2, 1))
    return single * spare + repeated - (n - single) * np.log(np.maximum(n - 1 + followers, 1))


def score_texts(docs: DataFrame, held_out: Column, max_context: int = MAX_CONTEXT,
                min_occurrences: int = MIN_OCCURRENCES, min_divergence: float = MIN_DIVERGENCE) -> DataFrame:
    """``SCORES`` of every row of ``docs``, under a tree learned from the rows where ``held_out`` isn't true.

    A text's tokens are its words and its end. ``score`` is the sum of their
    log10 probabilities under the tree, and ``base_score`` the sum under the
    root alone. ``n_known`` counts tokens seen in training and
    ``train_tokens`` all tokens learned from. Null texts count as empty, so
    they hold only an end. Repeated rows stay repeated and count each time,
    rows without an id are scored like others, further columns are ignored,
    and an empty table gives an empty result. A chunk holds whole texts, so the
    longest text must fit in a task's memory.
    """
    spark = docs.sparkSession
    folder = shared_folder(spark, "suffix_tree")
    chunks = write_chunks(docs, held_out, folder)
    n_chunks, tokens, train_tokens = chunks.agg(
        F.count("*"), F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("train_tokens"), F.lit(0))).first()
    bits = max(4, (tokens // _RANGE_TOKENS).bit_length())
    spare = max(0, 20 - bits)  # the hash of a run has the bits of its range and 44 more

    def totals(asked: DataFrame, settle: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None) -> DataFrame:
        return asked.groupBy("range").applyInPandas(lambda rows: _add_up(rows, settle), _TOTALS)

    def followers_if_kept(counts: np.ndarray, repeated: np.ndarray) -> np.ndarray:
        """How many different tokens follow each context that passes the divergence test, and 0 for others."""
        followers, single, n = counts
        return np.where(_gain(n, followers, single, repeated) >= min_divergence * n, followers, 0)

    def places(chunk: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each token its word's hash, its place in the text and whether it is learned from."""
        sizes = chunk["sizes"]
        place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return chunk["hashes"][chunk["words"]], place, np.repeat(~chunk["held_out"], sizes)

    def ask_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for name in (name for batch in batches for name in batch["chunk"]):
            chunk = _load(folder, name)
            order = np.argsort(chunk["hashes"])
            learned = np.repeat(~chunk["held_out"], chunk["sizes"])
            counts = np.bincount(chunk["words"], learned, len(order))
            yield _ask(name, chunk["hashes"][order], [counts[order]], 64 - bits)

    words = stored(totals(chunks.repartition(max(1, n_chunks)).mapInPandas(ask_words, _ASKED)), "suffix_tree")
    different = words.select("range", "different").distinct().agg(F.coalesce(F.sum("different"), F.lit(0))).first()[0]

    def sums_by_text(chunk: dict, values: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.bincount(np.repeat(np.arange(len(chunk["sizes"])), chunk["sizes"])[at], values, len(chunk["sizes"]))

    def first_state(chunk: dict, counts: np.ndarray) -> dict:
        """Score every token by its frequency; those after a frequent word stay open."""
        seen = counts[chunk["words"]]
        log_p = np.log((seen + 0.5) / (train_tokens + 0.5 * (different + 1)))
        place, every = places(chunk)[1], np.arange(len(seen))
        before = np.concatenate(([0], seen[:-1]))
        is_open = (place > 0) & (before >= min_occurrences)
        return {"at": every[is_open], "log_p": log_p[is_open], "context": before[is_open],
                "base": sums_by_text(chunk, log_p, every), "known": sums_by_text(chunk, seen > 0, every),
                "done": sums_by_text(chunk, log_p[~is_open], every[~is_open])}

    def next_state(chunk: dict, state: dict, size: int, n: np.ndarray, followers: np.ndarray) -> dict:
        """Score open tokens by their context if it is kept; those with a frequent longer context stay open.

        ``n`` counts the different runs of a context and its token, and ``followers`` is 0 for contexts not kept.
        """
        at, context, log_p = state["at"], state["context"], state["log_p"]
        hashes, place, _ = places(chunk)
        n = n[np.unique(_runs(hashes, at, size + 1, spare), return_inverse=True)[1]]
        followers = followers[np.unique(_runs(hashes, at - 1, size, spare), return_inverse=True)[1]]
        log_p = np.where(followers > 0, np.log((n + followers * np.exp(log_p)) / (context + followers)), log_p)
        seen = np.zeros(len(hashes) + 1, np.int64)
        seen[at + 1] = n  # how often the longer context of the next token occurs
        is_open = (place[at] > size) & (seen[at] >= min_occurrences) & (size < max_context)
        return state | {"at": at[is_open], "log_p": log_p[is_open], "context": seen[at[is_open]],
                        "done": state["done"] + sums_by_text(chunk, log_p[~is_open], at[~is_open])}

    def load(name: str, size: int) -> tuple[dict, dict]:
        """A chunk and what is known of its tokens before contexts of ``size`` predict them.

        Only what the chunk was told is stored, since that is much smaller than what follows from it.
        """
        chunk = _load(folder, name)
        state = first_state(chunk, _load(folder, f"{name}-words")["n"])
        for shorter in range(1, size):
            state = next_state(chunk, state, shorter, _load(folder, f"{name}-{shorter}-runs")["n"],
                               _load(folder, f"{name}-{shorter}-contexts")["followers"])
        return chunk, state

    def ask_runs(name: str, chunk: dict, size: int, ends: np.ndarray) -> pd.DataFrame:
        """Ask how often each open token follows its context of ``size``."""
        hashes, _, learned = places(chunk)
        runs, at = np.unique(_runs(hashes, ends, size + 1, spare), return_inverse=True)
        return _ask(name, runs, [np.bincount(at, learned[ends], len(runs))], 64 - bits - spare)

    def start(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        chunk = _load(folder, key[0])
        counts = np.empty(len(chunk["hashes"]), np.int64)
        counts[np.argsort(chunk["hashes"])] = _answers(rows) >> 1
        _save(folder, f"{key[0]}-words", {"n": counts})
        return ask_runs(key[0], chunk, 1, first_state(chunk, counts)["at"])

    def ask_contexts(size: int) -> Callable:
        """Sum over all different runs what the divergence test of each context needs."""
        def ask(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
            chunk, state = load(key[0], size)
            hashes, ends, answers = places(chunk)[0], state["at"], _answers(rows)
            n = answers >> 1
            _save(folder, f"{key[0]}-{size}-runs", {"n": n})
            contexts, at = np.unique(_runs(hashes, ends - 1, size, spare), return_inverse=True)
            # Many chunks may hold a run; the one that sent it first speaks for all.
            own = (answers % 2 == 1) & (n > 0)
            token = np.unique(_runs(hashes, ends, size + 1, spare), return_index=True)[1][own]
            n, at, log_p = n[own], at[token], state["log_p"][token]
            repeated = np.where(n > 1, n * (np.log(np.maximum(n - 1, 1)) - log_p), 0.0)
            sums = [np.bincount(at, x, len(contexts)) for x in (np.ones(len(n)), n == 1, n, repeated)]
            return _ask(key[0], contexts, sums[:3], 64 - bits - spare, sums[3])
        return ask

    def descend(size: int) -> Callable:
        """Go on to contexts one word longer, or return the scores after the longest."""
        def step(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
            chunk, state = load(key[0], size)
            followers = _answers(rows)
            state = next_state(chunk, state, size, _load(folder, f"{key[0]}-{size}-runs")["n"], followers)
            if size < max_context:
                _save(folder, f"{key[0]}-{size}-contexts", {"followers": followers})
                return ask_runs(key[0], chunk, size + 1, state["at"])
            ids = pd.array(chunk["doc_id"], "Int64")
            ids[chunk["missing"]] = pd.NA
            return pd.DataFrame({
                "doc_id": ids, "held_out": chunk["held_out"], "n_tokens": chunk["sizes"],
                "n_known": state["known"].astype(np.int64), "train_tokens": train_tokens,
                "base_score": state["base"] / np.log(10), "score": state["done"] / np.log(10)})
        return step

    asked = words.groupBy("chunk").applyInPandas(start, _ASKED)
    for size in range(1, max_context + 1):
        sums = totals(asked).groupBy("chunk").applyInPandas(ask_contexts(size), _ASKED)
        tested = totals(sums, followers_if_kept)
        asked = tested.groupBy("chunk").applyInPandas(descend(size), _ASKED if size < max_context else SCORES)
    return asked


def text_likelihood_job(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under a tree learned from four fifths of them."""
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5))
    return score_texts(table(spark, root, "documents"), fold == 1)
