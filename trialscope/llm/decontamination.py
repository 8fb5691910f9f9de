"""Benchmark items found in documents, even where some characters were changed.

Edit distance is hard to index, Hamming distance is not. The CGK embedding
(Chakraborty, Goldenberg and Koucky 2016) walks over a text with random steps:
each step writes the current character and then moves on or stays, depending on
that character and a random bit. Two texts that differ in few edits fall back
into step after each edit, so their walks agree in most places.

Windows are slid over the whole of every document. Their size follows that of
the items, from a quarter to half of it, and each begins half a window after the
last. The walk of a window is sampled many times, and each sample makes a key.
Items are walked from every character on, so that each window of a copied
passage has a walk of the item that begins at the same place. Windows and items with a key in common are candidates;
nothing else selects them. Candidates whose whole walks agree are compared by
exact edit distance.

The benchmark is a query set: it is read in blocks of bounded size, and every
block is held against every document. Documents are never shuffled.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.llm.common import table

MAX_EDITS = 0.2
BLOCK_ITEMS = 2_000
# Shorter items say too little to be told apart from chance once they are changed.
MIN_CHANGED_CHARS = 16
# A key samples half of the places of a run of so many steps; runs begin at so many places of a walk.
_RUN, _RUNS = 40, 16
# Least share of two walks that agrees where one text was made from the other by the allowed edits.
_AGREEMENT = 0.35
_CHUNK_CHARS, _CHUNK_WINDOWS = 300_000, 8_192
_ODD = np.uint64(0x9E3779B97F4A7C15)
MATCH_SCHEMA = "doc_id long, item_id long, edits int, start long, item_chars int"


def normal_text(text: str | None) -> str:
    """Lower case with single spaces between words."""
    return " ".join((text or "").lower().split())


def edit_distance_within(pattern: str, text: str, limit: int | None = None) -> tuple[int, int]:
    """The fewest edits that turn ``pattern`` into some passage of ``text``, and where that passage ends.

    Bit-parallel dynamic programming (Myers 1999) on whole-pattern integers.
    Stops as soon as no passage with at most ``limit`` edits can follow.
    """
    where: dict[str, int] = defaultdict(int)
    for i, c in enumerate(pattern):
        where[c] |= 1 << i
    size = len(pattern)
    full, last = (1 << size) - 1, 1 << (size - 1)
    up, down, score = full, 0, size
    best = (size, 0)
    for j, c in enumerate(text, 1):
        equal = where.get(c, 0)
        level = ((equal & up) + up ^ up) | equal | down
        plus, minus = down | ~(level | up) & full, up & level
        score += bool(plus & last) - bool(minus & last)
        plus, minus = plus << 1 & full, minus << 1 & full
        up, down = minus | ~(equal | down | plus) & full, plus & (equal | down)
        if score < best[0]:
            best = (score, j)
        elif limit is not None and score - (len(text) - j) > limit:
            break
    return best


def _codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Characters of all texts folded to 1-255, with a 0 after each text, and where each text starts."""
    points = np.frombuffer("\0".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    starts = np.cumsum([0] + [len(t) + 1 for t in texts])[:-1]
    codes = (points % 255 + 1).astype(np.int64)
    codes[starts + [len(t) for t in texts]] = 0
    return codes, starts


class Walk:
    """The embedding of windows for items of ``least`` to twice as many characters."""

    def __init__(self, least: int):
        self.window = max(least // 2, min(least * 3 // 4, 24))
        # Every item has at least as many places to start from as windows are apart.
        self.stride = 1 << ((min(self.window // 2, least - self.window) or 1).bit_length() - 1)
        self.steps = self.window * 7 // 4
        rng = np.random.default_rng(7)
        self.moves = rng.integers(0, 2, (self.steps, 256), np.int64)
        self.moves[:, 0] = 0  # a walk stays at the end of its text
        self.weights = rng.integers(1, 1 << 63, self.steps, np.uint64) * np.uint64(2) + np.uint64(1)
        self.half = rng.integers(0, 2, self.steps)
        run = min(_RUN, self.steps)
        self.runs = sorted({(int(a), int(a) + run) for a in np.linspace(0, self.steps - run, _RUNS)})

    def places(self, codes: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
        """The character that every walk writes, step by step, in an array that the next step uses again."""
        at = starts.astype(np.int64)
        now, move = np.empty_like(at), np.empty_like(at)
        for moves in self.moves:
            yield codes.take(at, out=now, mode="clip")
            at += moves.take(now, out=move, mode="clip")

    def keys(self, codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """One row for each sample: a hash of the sampled places of each walk, 0 where it had ended."""
        edges, sums = {a for run in self.runs for a in run}, np.zeros((2, len(starts)), np.uint64)
        at_edge, product = {0: sums.copy()}, np.empty(len(starts), np.uint64)
        for step, now in enumerate(self.places(codes, starts)):
            sums[self.half[step]] += np.multiply(now.view(np.uint64), self.weights[step], out=product)
            if step + 1 in edges:
                at_edge[step + 1] = sums.copy()
        return np.concatenate([at_edge[b] - at_edge[a] for a, b in self.runs])

    def agreement(self, codes: np.ndarray, starts: np.ndarray, others: np.ndarray, from_: np.ndarray) -> np.ndarray:
        """Share of steps at which walks over two texts write the same character."""
        same = np.zeros(len(starts), np.int64)
        for one, other in zip(self.places(codes, starts), self.places(others, from_)):
            same += one == other
        return same / self.steps


class ItemIndex:
    """The items of one block and the keys of their walks, by size."""

    def __init__(self, items: tuple[tuple[int, str], ...]):
        self.ids = [i for i, _ in items]
        self.texts = [t for _, t in items]
        self.sizes = np.array([len(t) for t in self.texts], np.int64)
        self.codes, self.starts = _codes(self.texts)
        self.short = ahocorasick.Automaton()
        for text in {t for t in self.texts if len(t) < MIN_CHANGED_CHARS}:
            self.short.add_word(text, [k for k, t in enumerate(self.texts) if t == text])
        if len(self.short):
            self.short.make_automaton()
        least = 1 << (np.frexp(self.sizes)[1] - 1).astype(np.int64)
        self.by_size = [self._keys(Walk(int(size)), np.flatnonzero(least == size))
                        for size in np.unique(least[self.sizes >= MIN_CHANGED_CHARS])]

    def _keys(self, walk: Walk, items: np.ndarray) -> tuple:
        times = self.sizes[items] - walk.window + 1
        item = np.repeat(items, times)
        shift = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        found = []
        for i in range(0, len(item), _CHUNK_WINDOWS):
            part = slice(i, i + _CHUNK_WINDOWS)
            keys = walk.keys(self.codes, self.starts[item[part]] + shift[part])
            found.append((keys.ravel(), np.tile(item[part], len(keys)), np.tile(shift[part], len(keys))))
        key, item, shift = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((shift, item, key))
        key, item, shift = key[order], item[order], shift[order]
        # Where an item repeats itself, its first place stands for all.
        fresh = np.append(True, (key[1:] != key[:-1]) | (item[1:] != item[:-1])) & (key != 0)
        key, item, shift = key[fresh], item[fresh], shift[fresh]
        bits = min(26, max(10, (16 * len(key)).bit_length()))
        known = np.zeros(1 << bits, bool)
        known[_slots(key, bits)] = True
        return walk, key, item, shift, known, bits


def _slots(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys * _ODD >> np.uint64(64 - bits)).view(np.int64)


@lru_cache(maxsize=2)
def _item_index(items: tuple[tuple[int, str], ...]) -> ItemIndex:
    return ItemIndex(items)


def _candidates(codes: np.ndarray, begins: np.ndarray, sizes: np.ndarray, index: ItemIndex) -> np.ndarray:
    """Rows ``(item, place)``: where in ``codes`` an item would begin, for every window that agrees with it."""
    out = [np.zeros((0, 2), np.int64)]
    for walk, key, item, shift, known, bits in index.by_size:
        times = np.maximum(sizes - walk.window, 0) // walk.stride + 1
        nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        windows = np.repeat(begins, times) + nth * walk.stride
        for i in range(0, len(windows), _CHUNK_WINDOWS):
            part = windows[i:i + _CHUNK_WINDOWS]
            keys = walk.keys(codes, part)
            row, column = np.nonzero(known.take(_slots(keys, bits)))
            keys = keys[row, column]
            low = np.searchsorted(key, keys, "left")
            count = np.searchsorted(key, keys, "right") - low
            entry = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            pairs = np.column_stack((np.repeat(part[column], count), item[entry], shift[entry]))
            pairs = np.unique(pairs, axis=0) if len(pairs) else pairs
            start, which, moved = pairs.T
            agree = walk.agreement(codes, start, index.codes, index.starts[which] + moved) >= _AGREEMENT
            out.append(np.column_stack((which, start - moved))[agree])
    return np.unique(np.concatenate(out), axis=0)


def _stands_alone(text: str, start: int, end: int) -> bool:
    """Whether a passage is not a part of longer words; scripts from Thai on set no spaces between words."""
    joined = lambda a, b: a.isalnum() and b.isalnum() and max(a, b) < "\u0e00"
    return not (start and joined(text[start - 1], text[start])) and not (
        end < len(text) and joined(text[end - 1], text[end]))


def _matches(texts: list[str], index: ItemIndex, max_edits: float) -> Iterator[tuple[int, int, int, int]]:
    """``(text, item, edits, start)`` of the best passage for each text and item; texts are in normal form."""
    best: dict[tuple[int, int], tuple[int, int]] = {}
    if len(index.short):
        for d, text in enumerate(texts):
            for last, items in index.short.iter(text):
                start = last + 1 - int(index.sizes[items[0]])
                if (d, items[0]) not in best and _stands_alone(text, start, last + 1):
                    best.update({(d, item): (0, start) for item in items})
    codes, begins = _codes(texts)
    found = _candidates(codes, begins, np.array([len(t) for t in texts], np.int64), index)
    # An item may begin before its text does, where the beginning of the passage was cut off.
    slack = (index.sizes[found[:, 0]] * max_edits).astype(np.int64) + 1
    text = np.searchsorted(begins, found[:, 1] + slack, "right") - 1
    # Neighbouring places of one item are searched together.
    new = np.append(True, (np.diff(found[:, 0]) != 0) | (np.diff(text) != 0) | (np.diff(found[:, 1]) > slack[1:]))
    first = np.flatnonzero(new[:len(found)])
    last = np.append(first[1:], len(found))[:len(first)] - 1
    for d, item, low, high, extra in zip(text[first].tolist(), found[first, 0].tolist(), found[first, 1].tolist(),
                                         found[last, 1].tolist(), slack[first].tolist()):
        size = int(index.sizes[item])
        begin = max(0, low - int(begins[d]) - extra)
        passage = texts[d][begin:high - int(begins[d]) + size + extra]
        exact = passage.find(index.texts[item])
        edits, end = (0, exact + size) if exact >= 0 else edit_distance_within(
            index.texts[item], passage, int(size * max_edits))
        if edits <= size * max_edits:
            best[d, item] = min(best.get((d, item), (size, 0)), (edits, max(0, begin + end - size)))
    for (d, item), (edits, start) in sorted(best.items()):
        yield d, item, edits, start


def _chunks(texts: list[str | None]) -> Iterator[tuple[int, list[str]]]:
    """Texts in normal form, a bounded number of characters at a time, each with the number of texts before it."""
    first, chunk, size = 0, [], 0
    for k, text in enumerate(texts):
        chunk.append(normal_text(text))
        size += len(chunk[-1])
        if size >= _CHUNK_CHARS or k == len(texts) - 1:
            yield first, chunk
            first, chunk, size = k + 1, [], 0


def benchmark_matches(docs: DataFrame, items: DataFrame, max_edits: float = MAX_EDITS) -> DataFrame:
    """``(doc_id, item_id, edits, start, item_chars)`` for every item found in a document.

    A passage counts if it turns into the item, both in lower case with single
    spaces, with at most ``max_edits`` edits per character of the item. Items of
    fewer than ``MIN_CHANGED_CHARS`` characters must be there unchanged, and not
    within longer words.
    ``start`` is the passage's place in the document so written. Null and blank
    texts and items match nothing. Repeated rows give repeated matches, further
    columns are ignored, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    usable = items.where(F.length(F.trim("text")) > 0).select("item_id", "text")
    blocks = max(1, math.ceil(usable.count() / BLOCK_ITEMS))
    parts = []
    for b in range(blocks):
        rows = usable.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).distinct().collect()
        block = tuple(sorted((r["item_id"], t) for r in rows if (t := normal_text(r["text"]))))
        if block:
            parts.append(_match_block(docs, spark.sparkContext.broadcast(block), max_edits))
    if not parts:
        return spark.createDataFrame([], MATCH_SCHEMA)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _match_block(docs: DataFrame, block, max_edits: float) -> DataFrame:
    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = _item_index(block.value)
        for batch in batches:
            ids = batch["doc_id"].astype("Int64")
            rows = [(ids.iloc[first + d], index.ids[item], edits, start, int(index.sizes[item]))
                    for first, texts in _chunks(batch["text"].tolist())
                    for d, item, edits, start in _matches(texts, index, max_edits)]
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in MATCH_SCHEMA.split(", ")])

    return docs.select("doc_id", "text").mapInPandas(match, MATCH_SCHEMA)


def benchmark_leaks_job(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in a document, with the number of edits and the place."""
    return benchmark_matches(table(spark, root, "documents"), table(spark, root, "benchmark"))
