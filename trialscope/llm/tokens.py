"""Token ids in binary shards that can be read document by document.

A shard is a sequence of independent Zstandard frames, one per document,
followed by a seek table in the Zstandard seekable format: a skippable frame
with the compressed size, the decompressed size and a checksum of every frame.
A reader that wants one document reads the table at the end of the file and
decompresses only that document's frame. Ordinary Zstandard tools can
decompress a whole shard.

A frame holds the width of an id in bytes (2 or 4), the document id as a
signed 64-bit integer, and the ids, all little-endian.

Documents are range-partitioned by id, so shards and the documents within them
are in ascending order. Writing returns an index with one row per document. A
task that runs again writes a new file, and only files named in the index
belong to the result.
"""

from __future__ import annotations

import json
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialscope.llm.common import open_store, stored, table
from trialscope.session import run_folder

END_ID = 2
# A document's head is the width of its ids, with the highest bit set where it has no doc_id, and the doc_id.
_NO_ID = 0x80
_HEAD, _ENTRY, _FOOTER = "<Bq", "<III", "<IBI"
_HEAD_BYTES, _ENTRY_BYTES, _FOOTER_BYTES = map(struct.calcsize, (_HEAD, _ENTRY, _FOOTER))
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_WITH_CHECKSUMS = 0x80
_CACHE_WORDS = 600_000
_MARK, _BETWEEN, _JOINED_WORDS = b"\x01", b" \x01 ", 200
INDEX_SCHEMA = "doc_id long, shard int, file string, frame long, shard_start long, n_tokens long"


def seek_table(frames: list[tuple[int, int, int]]) -> bytes:
    """The closing skippable frame for frames of ``(compressed size, size, checksum)``."""
    body = b"".join(struct.pack(_ENTRY, *f) for f in frames) + struct.pack(_FOOTER, len(frames), _WITH_CHECKSUMS, _SEEKABLE)
    return struct.pack("<II", _SKIPPABLE, len(body)) + body


def read_seek_table(file, size: int) -> np.ndarray:
    """Rows of ``offset, compressed size, size, checksum`` of a shard's frames."""
    file.seek(size - _FOOTER_BYTES)
    n, flags, magic = struct.unpack(_FOOTER, file.read(_FOOTER_BYTES))
    if magic != _SEEKABLE or flags != _WITH_CHECKSUMS:
        raise ValueError("not a shard with a seek table")
    file.seek(size - _FOOTER_BYTES - n * _ENTRY_BYTES)
    rows = np.frombuffer(file.read(n * _ENTRY_BYTES), "<u4").reshape(n, 3).astype(np.int64)
    return np.column_stack((np.cumsum(rows[:, 0]) - rows[:, 0], rows))


def _only_lowers_ascii(tokenizer) -> bool:
    """Whether all that the tokenizer changes in an ASCII text before it splits it are capitals and white space."""
    first = json.loads(tokenizer.to_str())["normalizer"] or {}
    steps = first.get("normalizers", [first])
    return {"type": "Lowercase"} in steps and all(
        step.get("type") in ("Lowercase", "NFC", "NFD", "NFKC", "NFKD") or step.get("pattern") == {"Regex": "\\s+"}
        for step in steps)


class WordEncoder:
    """Encodes texts with a tokenizer that never joins or tells apart words across white space.

    Each distinct word is encoded once and remembered. Beyond ``_CACHE_WORDS``
    words only short ones, which return most often, stay remembered; that
    changes no result.

    New words are encoded many at a time. Vocabularies that mark the end of a
    unit tell where words of letters alone end, since each is most often one
    unit, and two with a comma or full stop. Where the units differ in number,
    and for all other words, a control character that has an id of its own is
    put between the words. Words that hold this character are encoded singly.
    Texts in ASCII are lower-cased first if the tokenizer does so anyway, unless
    that could make or break one of its special tokens.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.known: dict[bytes, bytes] = {}
        self.lowers = _only_lowers_ascii(self.tokenizer)
        self.special = [t.content.lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        mark = self._ids([_MARK.decode()])[0]
        self.mark_id = mark[0] if len(mark) == 1 else None
        suffix, vocabulary = getattr(self.tokenizer.model, "end_of_word_suffix", None), self.tokenizer.get_vocab()
        self.ends_unit = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_unit[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _folded(self, text: str) -> str:
        lower = text.lower() if self.lowers and text.isascii() else text
        return text if any(token in lower for token in self.special) else lower

    def _remember_units(self, words: list[bytes], size: int) -> list[bytes]:
        """Encode words that are ``size`` units each; returns those that may not be."""
        left = []
        for i in range(0, len(words), _JOINED_WORDS):
            part = words[i:i + _JOINED_WORDS]
            ids = np.array(self._ids([b" ".join(part).decode("utf-8")])[0], f"<u{self.width}")
            stops = ((np.flatnonzero(self.ends_unit[ids]) + 1) * self.width).tolist()
            if len(stops) == len(part) * size:
                data, stops = ids.tobytes(), stops[size - 1::size]
                self.known.update(zip(part, [data[a:b] for a, b in zip([0, *stops], stops)]))
            else:
                left += part
        return left

    def _remember(self, words: list[bytes]) -> None:
        """Encode words that are not known yet."""
        units: dict[int, list[bytes]] = {0: [], 1: [], 2: []}
        for word in words:
            ended = word.endswith((b",", b"."))
            units[1 + ended if (word[:-1] if ended else word).decode("utf-8").isalpha() else 0].append(word)
        words = units[0] + self._remember_units(units[1], 1) + self._remember_units(units[2], 2)
        joined = [w for w in words if _MARK not in w] if self.mark_id is not None else []
        for i in range(0, len(joined), _JOINED_WORDS):
            part = joined[i:i + _JOINED_WORDS]
            ids = np.array(self._ids([_BETWEEN.join(part).decode("utf-8")])[0], f"<u{self.width}")
            marks = np.flatnonzero(ids == self.mark_id)
            data, starts = ids.tobytes(), [0, *((marks + 1) * self.width).tolist()]
            stops = [*(marks * self.width).tolist(), len(data)]
            self.known.update(zip(part, [data[a:b] for a, b in zip(starts, stops, strict=True)], strict=True))
        single = [w for w in words if _MARK in w] if self.mark_id is not None else words
        for i in range(0, len(single), 10_000):
            part = single[i:i + 10_000]
            found = self._ids([w.decode("utf-8") for w in part])
            self.known.update((w, np.array(ids, f"<u{self.width}").tobytes()) for w, ids in zip(part, found))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian integers of ``width`` bytes."""
        split = [self._folded(t).encode("utf-8").split() if t else [] for t in texts]
        if len(self.known) > _CACHE_WORDS:
            self.known = {w: ids for w, ids in self.known.items() if len(w) <= 7}
        self._remember(list(set().union(*split).difference(self.known)))
        ids = self.known.__getitem__
        return [b"".join(map(ids, words)) for words in split]


_encoders: dict[str, WordEncoder] = {}


def _encoder(path: str) -> WordEncoder:
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def write_tokens(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = END_ID) -> DataFrame:
    """Encode every text, write shards to ``folder`` and return their stored index.

    ``tokenizer_file`` is a file of the tokenizers library that every executor
    can read, whose tokens do not depend on white space (see ``WordEncoder``).
    ``end_id`` ends every document. Null and empty texts hold only that id.
    Documents are in the order of their ids, those without one last.
    Repeated rows are written once each, columns other than ``doc_id`` and
    ``text`` are ignored, and an empty table gives an empty index. The index
    has ``doc_id``, ``shard`` (its order), ``file``, ``frame``,
    ``shard_start`` (ids before the document in its shard) and ``n_tokens``.
    """
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, shard = _encoder(tokenizer_file), TaskContext.get().partitionId()
        end = end_id.to_bytes(encoder.width, "little")
        store, base = open_store(folder)
        name = f"tokens-{shard:06d}-{uuid.uuid4().hex}.zst"
        compressor = zstandard.ZstdCompressor(level=1)
        frames: list[tuple[int, int, int]] = []
        out, at = None, 0
        for batch in batches:
            if out is None and len(batch):
                store.create_dir(base, recursive=True)
                out = store.open_output_stream(f"{base}/{name}", compression=None)
            counts = []
            for doc_id, ids in zip(batch["doc_id"], encoder.encode(batch["text"].tolist())):
                head = (encoder.width | _NO_ID, 0) if doc_id is None else (encoder.width, int(doc_id))
                data = struct.pack(_HEAD, *head) + ids + end
                packed = compressor.compress(data)
                out.write(packed)
                frames.append((len(packed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))
                counts.append(len(ids) // encoder.width + 1)
            n = np.array(counts, np.int64)
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("string").astype("Int64"), "shard": shard, "file": name,
                                "frame": np.arange(len(frames) - len(n), len(frames)),
                                "shard_start": at + np.cumsum(n) - n, "n_tokens": n})
            at += int(n.sum())
        if out is not None:
            out.write(seek_table(frames))
            out.close()

    last = F.asc_nulls_last("doc_id")
    ordered = docs.select("doc_id", "text").repartitionByRange(last).sortWithinPartitions(last)
    # Ids travel as text, since a column with nulls would turn them into floats.
    return stored(ordered.select(F.col("doc_id").cast("string"), "text").mapInPandas(write, INDEX_SCHEMA), "tokens")


def read_tokens(index: DataFrame, folder: str) -> DataFrame:
    """``(doc_id, file, frame, ids)`` of the documents in ``index``, read from their shards.

    Pass some rows of an index to read only those documents. Each frame is
    checked against its checksum.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = open_store(folder)
        expand = zstandard.ZstdDecompressor()
        for batch in batches:
            for name, wanted in zip(batch["file"], batch["frames"]):
                path = f"{base}/{name}"
                with store.open_input_file(path) as file:
                    frames = read_seek_table(file, file.size())
                    for part in np.array_split(np.sort(wanted), len(wanted) // 1000 + 1):
                        rows = []
                        for k in part:
                            offset, packed, size, checksum = frames[k].tolist()
                            file.seek(offset)
                            data = expand.decompress(file.read(packed), max_output_size=size)
                            if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != checksum:
                                raise ValueError(f"frame {k} of {path} is damaged")
                            width, doc_id = struct.unpack_from(_HEAD, data)
                            ids = np.frombuffer(data, f"<u{width & ~_NO_ID}", offset=_HEAD_BYTES)
                            rows.append((None if width & _NO_ID else str(doc_id), name, int(k), ids.astype("<u4").tobytes()))
                        yield pd.DataFrame(rows, columns=["doc_id", "file", "frame", "ids"])

    files = index.groupBy("file").agg(F.collect_list("frame").alias("frames"))
    # Dealt out by no key: by file, the grouping's own partitions would be kept, and small ones merged into one task.
    spread = files.repartition(max(1, index.select("file").distinct().count()))
    return spread.mapInPandas(read, "doc_id string, file string, frame long, ids binary").withColumn(
        "doc_id", F.col("doc_id").cast("long"))


def document_starts(index: DataFrame) -> DataFrame:
    """Add ``start``, the number of ids before each document over all shards in order."""
    shards = index.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = shards.select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset"))
    return index.join(F.broadcast(offsets), "shard").withColumn("start", F.col("offset") + F.col("shard_start"))


def token_output(docs: DataFrame, tokenizer_file: str, folder: str | None = None) -> DataFrame:
    """Write all documents and return ``(doc_id, start, n_tokens, ids_crc32)`` as read back.

    The shards go to ``folder``, by default a fresh one below the shared
    checkpoint folder; ``file`` names each document's shard there.
    """
    folder = folder or run_folder(docs.sparkSession, "tokens")
    index = write_tokens(docs, tokenizer_file, folder)
    read = read_tokens(index, folder).select(
        "doc_id", "file", "frame", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
    starts = document_starts(index).select("file", "frame", "start")
    return read.join(starts, ["file", "frame"]).select(
        "doc_id", "start", "n_tokens", "ids_crc32", F.concat(F.lit(folder + "/"), "file").alias("file"))


def token_output_job(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token counts, positions and checksums of every document, read from the written shards."""
    return token_output(table(spark, root, "documents"), tokenizer_file or default_tokenizer())


def default_tokenizer() -> str:
    """The word-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    import os
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
