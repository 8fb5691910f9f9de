"""Short codes for vectors: each vector is cut into parts, and each part becomes the number of its nearest codebook entry.

Codebooks are learned in a few rounds: assign every part to its nearest entry,
then move each entry to the mean of its parts. All values are integers, so
results don't depend on the order in which tasks add them up.

Most distances are never computed (LAESA). A few entries of the first codebook
are fixed as pivots, and the distance from every part to them is computed once
and stored. In each round, only the distances from the pivots to the moved
entries are new. By the triangle inequality, the difference of the two is a
lower bound for the distance from a part to an entry. Entries are tried in the
order of their bounds, and a part is done when the next bound exceeds the best
exact distance found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.llm.common import stored, table

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
PIVOTS = 4
# Larger components are cut to this value, so that sums of squares fit in 64 bits.
_LIMIT = 1 << 24
_BATCH = 4096


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows whose ``embedding`` holds only finite numbers, and as many as that of the smallest ``vec_id``."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    rows = vectors.where(F.col("embedding").isNotNull() & finite & (F.size("embedding") > 0))
    first = rows.select(F.size("embedding")).orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(1).collect()
    return rows.where(F.size("embedding") == first[0][0]) if first else rows


def _parts(values: pa.Array, parts: int, scale: int) -> np.ndarray:
    """Scaled integer components ``(row, part, position)``; zeros fill up the last part."""
    flat = values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)
    whole = np.clip(np.floor(flat * scale), -_LIMIT, _LIMIT).astype(np.int64)
    return np.pad(whole, ((0, 0), (0, -whole.shape[1] % parts))).reshape(len(whole), parts, -1)


def choose_pivots(codebook: np.ndarray, n: int) -> np.ndarray:
    """``n`` entries of one part's codebook that lie far from each other."""
    chosen, apart = [0], np.zeros(len(codebook))
    while len(chosen) < min(n, len(codebook)):
        apart += np.sqrt(((codebook - codebook[chosen[-1]]) ** 2).sum(axis=1))
        left = np.where(np.isin(np.arange(len(codebook)), chosen), -1.0, apart)
        chosen.append(int(np.argmax(left)))
    return codebook[chosen]


def pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """``(point, pivot)`` distances."""
    return np.sqrt(((points[:, None, :] - pivots[None]) ** 2).sum(axis=2))


def nearest_entries(points: np.ndarray, to_pivots: np.ndarray, codebook: np.ndarray,
                    pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Nearest entry and squared distance of each point, ties to the lower index, and the distances computed."""
    bounds = np.abs(to_pivots[:, None, :] - pivot_distances(codebook, pivots)[None]).max(axis=2)
    # Square roots are rounded; the slack keeps an equally near entry from being passed over.
    bounds = np.maximum(bounds * (1 - 1e-9) - 1e-6, 0) ** 2
    order = np.argsort(bounds, axis=1, kind="stable")
    best = np.full(len(points), np.iinfo(np.int64).max)
    entry, rows, computed = np.zeros(len(points), np.int64), np.arange(len(points)), 0
    for turn in range(len(codebook)):
        tried = order[rows, turn]
        open_rows = bounds[rows, tried] <= best[rows]
        rows, tried = rows[open_rows], tried[open_rows]
        if not len(rows):
            break
        apart = ((points[rows] - codebook[tried]) ** 2).sum(axis=1)
        computed += len(rows)
        nearer = (apart < best[rows]) | ((apart == best[rows]) & (tried < entry[rows]))
        best[rows[nearer]], entry[rows[nearer]] = apart[nearer], tried[nearer]
    return entry, best, computed


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
                     scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """``(vec_id, label, code, error)`` of every usable row, and the codebooks ``(part, entry, position)``.

    ``code`` holds one entry number for each part as two hexadecimal digits,
    or more if there are over 256 entries. ``error`` is the squared distance
    between the scaled vector and its code. Codebooks start as the vectors of
    the smallest ids. Rows without a vector, with null or non-finite
    components or with another number of components than the first usable
    vector are left out. A vector that can't be cut evenly is filled up with
    zeros. Repeated rows stay repeated, rows without an id rank last, further
    columns are ignored, and an empty table gives an empty result and
    codebooks without entries.
    """
    kept = usable_vectors(vectors).select("vec_id", "label", "embedding")
    first = kept.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).select("embedding").toArrow()
    schema, digits = "vec_id long, label int, code string, error long", max(2, len(f"{entries - 1:x}"))
    if not first.num_rows:
        return vectors.sparkSession.createDataFrame([], schema), np.zeros((parts, 0, 0), np.int64)
    codebooks = _parts(first.column(0).combine_chunks(), parts, scale).swapaxes(0, 1).copy()
    pivots = np.array([choose_pivots(book, PIVOTS) for book in codebooks])
    n_pivots, length = pivots.shape[1], codebooks.shape[2]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, _BATCH) for b in batches for i in range(0, b.num_rows, _BATCH)):
            points = _parts(batch.column("embedding"), parts, scale)
            apart = np.stack([pivot_distances(points[:, p], pivots[p]) for p in range(parts)], axis=1)
            lists = [pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x[0].size).cast(pa.list_(kind))
                     for x, kind in ((points.astype(np.int32), pa.int32()), (apart, pa.float64()))]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), *lists],
                                             ["vec_id", "label", "points", "apart"])

    measured = stored(kept.mapInArrow(
        measure, "vec_id long, label int, points array<int>, apart array<double>"), "vector_codes")

    def assigned(batch: pa.RecordBatch, books: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        flat = lambda name: batch.column(name).flatten().to_numpy(zero_copy_only=False)
        points = flat("points").astype(np.int64).reshape(-1, parts, length)
        apart = flat("apart").reshape(-1, parts, n_pivots)
        found = [nearest_entries(points[:, p], apart[:, p], books[p], pivots[p]) for p in range(parts)]
        return points, np.stack([f[0] for f in found], axis=1), sum(f[1] for f in found)

    def sums(books: np.ndarray) -> DataFrame:
        """Number of parts per entry and the sums of their components, one row for each sum."""
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((*books.shape[:2], length + 1), np.int64)
            for batch in (b.slice(i, _BATCH) for b in batches for i in range(0, b.num_rows, _BATCH)):
                points, entry, _ = assigned(batch, books)
                for p in range(parts):
                    np.add.at(total[p, :, 0], entry[:, p], 1)
                    np.add.at(total[p, :, 1:], entry[:, p], points[:, p])
            place = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total.ravel()[place])], ["place", "total"])

        return measured.mapInArrow(add, "place long, total long").groupBy("place").agg(F.sum("total").alias("total"))

    for _ in range(rounds):
        total = np.zeros((*codebooks.shape[:2], length + 1), np.int64)
        found = sums(codebooks).toArrow()  # at most one row for each number in the codebooks
        total.ravel()[found["place"].to_numpy()] = found["total"].to_numpy()
        n = total[:, :, :1]
        codebooks = np.where(n > 0, total[:, :, 1:] // np.maximum(n, 1), codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, _BATCH) for b in batches for i in range(0, b.num_rows, _BATCH)):
            _, entry, error = assigned(batch, codebooks)
            codes = ["".join(f"{e:0{digits}x}" for e in row) for row in entry.tolist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array(codes), pa.array(error)],
                ["vec_id", "label", "code", "error"])

    return stored(measured.mapInArrow(encode, schema), "vector_codes"), codebooks


def vector_codes_job(spark: SparkSession, root: str) -> DataFrame:
    """Code and error of every vector, the error summed over its label, and a checksum of the codebooks."""
    coded, codebooks = compress_vectors(table(spark, root, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    by_label = stored(coded.groupBy("label").agg(F.sum("error").alias("label_error")), "vector_codes")
    return (coded.alias("c").join(by_label.alias("l"), F.col("c.label").eqNullSafe(F.col("l.label")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
