"""Passages of at least 200 bytes that repeat anywhere in the corpus, found with suffix arrays.

Sorting all suffixes of a large corpus in one place is impossible, so texts are
cut into shards first, in such a way that equal passages always meet. Every
window of 200 bytes is named by the smallest hash of the 32-byte strings in it.
Neighbouring windows mostly share that name and form one piece of text. Names
of a single piece cannot repeat elsewhere and go no further. Equal pieces are counted
before anything is moved, so a passage that was copied a million times is
sorted once.

Each shard of pieces gets a suffix array by induced sorting: suffixes are
classed as larger or smaller than their successor, the leftmost smaller ones
are sorted by the names of the strings between them, and two passes over the
buckets derive the order of all others from them. Suffixes that share 200 bytes
are then neighbours, and comparing neighbours tells which windows repeat.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.llm.common import stored, table

WINDOW = 200
_GRAM = 32  # a power of two
_WIDTH = WINDOW - _GRAM + 1
_SHARD_BYTES = 2 << 20
_SEPARATOR = b"\xff"  # no byte of UTF-8
_P, _Q = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _window_names(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``_GRAM``-byte strings, and the smallest of them in each window of ``WINDOW`` bytes."""
    hashes = (np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)) * _Q
    size = 1
    while size < _GRAM:
        hashes = hashes[:-size] * _P + hashes[size:]
        hashes ^= hashes >> np.uint64(31)
        size *= 2
    hashes *= _Q
    size, names = 1, hashes
    while size * 2 <= _WIDTH:
        names = np.minimum(names[:-size], names[size:])
        size *= 2
    rest = _WIDTH - size
    return hashes, np.minimum(names[:-rest], names[rest:])


def text_pieces(text: str | None) -> tuple[np.ndarray, ...]:
    """Names, content hashes, starts, windows and ``inner`` of the pieces that cover every window of a text once.

    ``inner`` marks pieces that hold the string behind their name more than
    once, without which none of their own windows can be equal.
    """
    data = (text or "").encode("utf-8", "surrogatepass")
    if len(data) < WINDOW:
        return tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, np.int32, np.int32, bool))
    hashes, names = _window_names(data)
    starts = np.concatenate(([0], np.flatnonzero(names[1:] != names[:-1]) + 1))
    counts = np.diff(np.append(starts, len(names)))
    names, ordered = names[starts], np.sort(hashes)
    # Few strings occur twice in a text; only pieces named by one of those are searched.
    inner = np.isin(names, ordered[1:][ordered[1:] == ordered[:-1]])
    for k in np.flatnonzero(inner).tolist():
        inner[k] = np.count_nonzero(hashes[starts[k]:starts[k] + counts[k] + _WIDTH - 1] == names[k]) > 1
    content = [xxhash.xxh64_intdigest(data[a:b]) for a, b in zip(starts.tolist(), (starts + counts + WINDOW - 1).tolist())]
    return names.view(np.int64), np.array(content, np.uint64).view(np.int64), starts, counts, inner


def _byte_words(data: bytes, more: int = 0) -> np.ndarray:
    """The 8 bytes from each place on as one number, zeros after the end, for ``more`` places beyond it too."""
    return np.ndarray(len(data) + more + 1, "<u8", data + bytes(more + 8), strides=(1,)).copy()


def _append(sa, edge, chars, found, step) -> None:
    """Put suffixes at the growing edge of their buckets, in order; ``step`` is 1 for heads and -1 for tails."""
    order = np.argsort(chars, kind="stable")
    grouped = chars[order]
    count = np.bincount(grouped, minlength=len(edge))
    rank = np.arange(len(found)) - (np.cumsum(count) - count)[grouped]
    sa[edge[grouped] + rank * step if step > 0 else edge[grouped] - 1 - rank] = found[order]
    edge += count * step


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """The order of all suffixes from the sorted leftmost smaller ones.

    A bucket is passed over in waves: each wave takes what earlier ones have
    appended, which is the order in which a single scan would meet it.
    """
    size = np.bincount(text, minlength=257)
    stop = np.cumsum(size)
    start = stop - size
    seeded = np.bincount(text[seeds], minlength=257)
    sa = np.empty(len(text), np.int32)
    by_char = seeds[np.argsort(text[seeds], kind="stable")]
    seed_at = np.cumsum(seeded) - seeded

    def pull(found, want_smaller, edge, step):
        before = found[found > 0] - 1
        before = before[smaller[before] == want_smaller]
        if len(before):
            _append(sa, edge, text[before], before, step)

    head = start.copy()
    present = np.flatnonzero(size).tolist()
    for c in present:
        done = start[c]
        while done < head[c]:
            upto = head[c]
            pull(sa[done:upto], False, head, 1)
            done = upto
        pull(by_char[seed_at[c]:seed_at[c] + seeded[c]], False, head, 1)
    tail = stop.copy()
    for c in reversed(present):
        done = stop[c]
        while done > tail[c]:
            upto = tail[c]
            pull(sa[upto:done][::-1], True, tail, -1)
            done = upto
        pull(sa[start[c]:head[c]][::-1], True, tail, -1)
    sa[0] = len(text) - 1
    return sa


def _sort_names(names: np.ndarray, depth: int) -> np.ndarray:
    """Order of the suffixes of ``names``, by their first ``depth`` names at least.

    Pairs of neighbouring ranks are named anew, which doubles the length they
    stand for, and the shorter problem is solved the same way.
    """
    rank, reach = names.astype(np.int64), 1
    place, bits = np.arange(len(rank)), len(rank).bit_length()
    while True:
        after = np.zeros_like(rank)
        after[:-reach or None] = rank[reach:] + 1 if reach < len(rank) else 0
        key = rank * (int(rank.max()) + 2) + after
        if int(key.max()).bit_length() + bits < 64:
            # Numbers that carry their place sort much faster than places by their numbers.
            key = np.sort(key << bits | place)
            order = key & (1 << bits) - 1
            fresh = np.diff(key >> bits) != 0
        else:
            order = np.argsort(key, kind="stable")
            fresh = np.diff(key[order]) != 0
        rank = np.empty_like(rank)
        rank[order] = np.concatenate(([0], np.cumsum(fresh)))
        reach *= 2
        if fresh.all() or reach >= min(depth, len(rank)):
            return order


def suffix_array(data: bytes, depth: int = WINDOW) -> np.ndarray:
    """Suffixes of ``data`` in order; suffixes that agree in ``depth`` bytes may stand in any order.

    The empty suffix comes first.
    """
    text = np.concatenate((np.frombuffer(data, np.uint8).astype(np.int16) + 1, [0])).astype(np.int16)
    n = len(text)
    if n == 1:
        return np.zeros(1, np.int32)
    step = np.sign(np.diff(text)).astype(np.int8)
    # Equal neighbours are of the class of the next unequal pair; the end is smaller than anything.
    unequal = np.where(step != 0, np.arange(n - 1, dtype=np.int32), np.int32(n))
    unequal = np.minimum.accumulate(unequal[::-1])[::-1]
    smaller = np.append(step[np.minimum(unequal, n - 2)] > 0, True)
    marks = np.flatnonzero(smaller[1:] & ~smaller[:-1]).astype(np.int32) + 1
    if len(marks) > 1:
        # Strings between neighbouring marks come out sorted when the marks are passed over unsorted.
        order = _induce(text, smaller, marks)
        is_mark = np.zeros(n, bool)
        is_mark[marks] = True
        order = order[is_mark[order]]
        length = np.zeros(n, np.int32)
        length[marks[:-1]] = np.diff(marks)
        a, b = order[:-1], order[1:]
        # The string that reaches the end of the text is like no other.
        same = (length[a] == length[b]) & (length[a] > 0) & (a != marks[-2]) & (b != marks[-2])
        words, alive, at = _byte_words(data), np.flatnonzero(same), 0
        while len(alive):
            left = length[a[alive]] + 1 - at
            unused = (8 * np.maximum(8 - left, 0)).astype(np.uint64)
            differs = (words[a[alive] + at] ^ words[b[alive] + at]) << unused != 0
            same[alive[differs]] = False
            alive = alive[~differs & (left > 8)]
            at += 8
        names = np.empty(n, np.int32)
        names[order] = np.concatenate(([0], np.cumsum(~same)))
        marks = marks[_sort_names(names[marks], depth // 2 + 1)]  # marks are 2 bytes apart at least
    return _induce(text, smaller, marks)


def common_prefixes(data: bytes, sa: np.ndarray, limit: int = WINDOW) -> np.ndarray:
    """Whether each suffix, in text order, shares ``limit`` bytes with a neighbour in the suffix array.

    Where a suffix and its neighbour are followed in the text by another such
    pair, the shared prefix of the one is that of the other and one byte more.
    So only the last pair of each stretch is compared beyond its first byte.
    """
    n = len(data)
    before = np.empty(n + 1, np.int64)
    before[sa[1:]] = sa[:-1]
    before = before[:n]
    codes = np.frombuffer(data + b"\0", np.uint8)
    equal = (codes[:n] == codes[before]) & (before < n)
    last = np.append(np.diff(before) != 1, True)[:n]
    ends = last | ~equal
    differ = np.flatnonzero(ends)
    alive = np.flatnonzero(equal[differ])
    words, a = _byte_words(data, limit + 8), differ.copy()
    b, at = before[a], 0
    while len(alive) and at < limit:
        unlike = words[a[alive] + at] ^ words[b[alive] + at]
        # The lowest bit that differs tells how many bytes of the word agree.
        agree = np.where(unlike == 0, 8, (np.frexp((unlike & -unlike).astype(np.float64))[1] - 1) // 8)
        differ[alive] += agree
        alive, at = alive[agree == 8], at + 8
    differ = np.minimum(differ, n - np.maximum(b - a, 0))
    found = np.flatnonzero(differ[np.cumsum(ends) - ends] - np.arange(n) >= limit)
    shared = np.zeros(n + 1, bool)
    shared[found] = shared[before[found]] = True
    return shared


def _repeated_windows(pieces: pd.DataFrame) -> pd.DataFrame:
    """``(name, content, first, last)``: runs of windows of the pieces of one shard that repeat."""
    data = _SEPARATOR.join(pieces["piece"])
    shared = common_prefixes(data, suffix_array(data))
    size = pieces["piece"].map(len).to_numpy(np.int64)
    start = np.cumsum(size + 1) - size - 1
    # Windows begin at all but the last bytes of a piece, so runs of two pieces never touch.
    own = np.zeros((2, len(shared) + 1), np.int8)
    copied = pieces["copies"].to_numpy() > 1
    for row, chosen in zip(own, (slice(None), copied)):
        row[start[chosen]] = 1
        row[(start + size - WINDOW + 1)[chosen]] = -1
    inside, whole = np.cumsum(own, axis=1, dtype=np.int8)[:, :-1] > 0
    edges = np.flatnonzero(np.diff(np.concatenate(([False], shared & inside | whole, [False]))))
    first, last = edges[::2], edges[1::2] - 1
    piece = np.searchsorted(start, first, "right") - 1
    return pd.DataFrame({"name": pieces["name"].to_numpy()[piece], "content": pieces["content"].to_numpy()[piece],
                         "first": first - start[piece], "last": last - start[piece]})


def _sort_shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Gather whole names, which arrive in order, into shards of about ``_SHARD_BYTES``."""
    held = pd.DataFrame()
    for batch in batches:
        held = pd.concat([held, batch], ignore_index=True)
        if held["piece"].map(len).sum() >= _SHARD_BYTES:
            last = held["name"] == held["name"].iloc[-1]
            if not last.all():
                yield _repeated_windows(held[~last])
                held = held[last]
    if len(held):
        yield _repeated_windows(held)


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Remove the byte ranges listed for each text."""
    for batch in batches:
        rows = []
        for doc_id, text, spans in zip(batch["doc_id"], batch["text"], batch["spans"]):
            data, kept, end, runs, removed = text.encode("utf-8", "surrogatepass"), [], 0, 0, 0
            for first, stop in sorted((s["first"], s["stop"]) for s in spans):
                if first > end or not runs:
                    kept.append(data[end:first])
                    runs, removed, end = runs + 1, removed + stop - first, stop
                elif stop > end:
                    removed, end = removed + stop - end, stop
            kept.append(data[end:])
            rows.append((doc_id, removed, runs, b"".join(kept)))
        yield pd.DataFrame(rows, columns=["doc_id", "n_removed", "n_spans", "kept"])


def repeated_text(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_removed, n_spans, kept)`` of the documents that hold repeated passages.

    Every byte covered by a 200-byte string that starts anywhere else in the
    corpus, the same document included, is removed, and ``kept`` joins what is
    left. Matches never cross documents. Null texts count as empty, further
    columns are ignored, and an empty table gives an empty result. Rows without
    ``doc_id`` are left out: they lose nothing, and a passage that only they
    repeat stays.
    """
    spark, docs = docs.sparkSession, docs.where(F.col("doc_id").isNotNull())

    def cut_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), 500):
                part = batch.iloc[i:i + 500]
                found = [text_pieces(t) for t in part["text"]]
                columns = dict(zip(["name", "content", "start", "windows", "inner"], map(np.concatenate, zip(*found))))
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy().repeat([len(p[0]) for p in found]), **columns})

    pieces = stored(docs.select("doc_id", "text").mapInPandas(
        cut_up, "doc_id long, name long, content long, start int, windows int, inner boolean"), "suffixes")
    names = stored(pieces.groupBy("name").agg(F.count(F.lit(1)).alias("n"), F.min("content").alias("least"),
                                              F.max("content").alias("most"), F.max("inner").alias("inner"))
                   .where((F.col("n") > 1) | F.col("inner"))
                   .select("name", ((F.col("least") != F.col("most")) | F.col("inner")).alias("mixed")), "suffixes")
    found = stored(pieces.drop("inner").join(names.hint("merge"), "name"), "suffixes")

    # One place of each different piece is enough to fetch its text.
    places = (found.where("mixed").groupBy("name", "content")
              .agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc_id", "start", "windows")).alias("at"))
              .select("name", "content", "copies", "at.*"))
    wanted = places.groupBy("doc_id").agg(F.collect_list(F.struct("name", "content", "copies", "start", "windows"))
                                          .alias("wanted"))
    touched = found.select("doc_id").distinct().join(wanted.hint("merge"), "doc_id", "left")
    texts = stored(docs.select("doc_id", "text").join(touched.hint("merge"), "doc_id"), "suffixes")
    fetched = texts.select(F.col("text").cast("binary").alias("data"), F.explode("wanted").alias("w")).select(
        "w.name", "w.content", "w.copies", F.substring("data", F.col("w.start") + 1, F.col("w.windows") + WINDOW - 1)
        .alias("piece"))
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    runs = stored(fetched.dropDuplicates(["name", "content"]).repartition(shards, "name").sortWithinPartitions("name")
                  .mapInPandas(_sort_shards, "name long, content long, first int, last int"), "suffixes")

    span = lambda first, last: F.struct(first.alias("first"), (last + WINDOW).alias("stop"))
    whole = found.where("NOT mixed").select(
        "doc_id", span(F.col("start"), F.col("start") + F.col("windows") - 1).alias("span"))
    partly = found.where("mixed").join(runs.hint("merge"), ["name", "content"]).select(
        "doc_id", span(F.col("start") + F.col("first"), F.col("start") + F.col("last")).alias("span"))
    spans = whole.unionByName(partly).groupBy("doc_id").agg(F.collect_list("span").alias("spans"))
    return texts.select("doc_id", "text").join(spans.hint("merge"), "doc_id").mapInPandas(
        _cut, "doc_id long, n_removed long, n_spans long, kept binary")


def repeated_text_job(spark: SparkSession, root: str) -> DataFrame:
    """Bytes, removed bytes and runs, and the SHA-256 of what is left of every document."""
    docs = table(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    cut = repeated_text(docs).select("doc_id", "n_removed", "n_spans", F.sha2("kept", 256).alias("cut_sha256"))
    sizes = docs.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("sha"))
    return sizes.join(cut.hint("merge"), "doc_id", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0).cast("long")).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0).cast("long")).alias("n_spans"),
        F.coalesce("cut_sha256", "sha").alias("kept_sha256"))
