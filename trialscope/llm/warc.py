"""WARC archives: one record per page, and a reader that splits archives into byte ranges.

Every record is a gzip member of its own. Pages with equal payloads are stored
once: the page with the smallest id is a ``response`` record, the others are
``revisit`` records that name it and hold no payload.

The reader cuts each archive into byte ranges, one task each. A task looks for
the gzip magic number from the start of its range, takes a candidate as a
record only if it decompresses to a WARC header, and from there follows the
members. It owns the records that start inside its range, so it reads past the
end of the range to finish the last one, and each record is read once.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.llm.common import open_store, stored, table
from trialscope.session import run_folder

MIN_SHARED_BYTES = 100
SPLIT_BYTES = 64 << 20
_CHUNK = 1 << 18
_MAGIC = b"\x1f\x8b\x08"
RECORD_SCHEMA = ("page_id long, record_type string, refers_to long, url string, payload_digest string, "
                 "payload_bytes long, payload binary")


def page_records(pages: DataFrame, min_shared_bytes: int = MIN_SHARED_BYTES) -> DataFrame:
    """``(page_id, url, payload, digest, refers_to)``; ``refers_to`` is null for responses.

    The payload is the UTF-8 of ``html``, null counting as empty. Payloads of
    at least ``min_shared_bytes`` that several pages share refer to the page
    with the smallest id.
    """
    digests = stored(pages.select("page_id", F.sha2(F.coalesce("html", F.lit("")), 256).alias("digest"),
                                  F.octet_length(F.coalesce("html", F.lit(""))).alias("size")), "warc")
    shared = stored(digests.where(F.col("size") >= min_shared_bytes).groupBy("digest")
                    .agg(F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id"))
                    .where(F.col("first_id") < F.col("last_id")).select("digest", "first_id"), "warc")
    text = F.coalesce("html", F.lit(""))
    each = pages.select("page_id", "url", text.cast("binary").alias("payload"), F.sha2(text, 256).alias("digest"))
    return each.join(shared, "digest", "left").select(
        "page_id", "url", "payload", "digest",
        F.when(F.col("first_id") < F.col("page_id"), F.col("first_id")).alias("refers_to"))


def _record(page_id: str | None, url: str | None, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """One WARC record; a revisit keeps the response's headers, with the payload's length, but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{page_id or ''}>", f"WARC-Target-URI: {target}",
             "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha256:{digest}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write one archive per partition to ``folder`` and return their stored list ``(file, bytes)``.

    A task that runs again writes a new file; only listed files belong to the result.
    """
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = open_store(folder)
        name, out, size = f"pages-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            if out is None and len(batch):
                store.create_dir(base, recursive=True)
                out = store.open_output_stream(f"{base}/{name}", compression=None)
            for page_id, url, payload, digest, refers_to in zip(
                    *(batch[c] for c in ("page_id", "url", "payload", "digest", "refers_to"))):
                packer = zlib.compressobj(4, zlib.DEFLATED, 31)
                data = packer.compress(_record(page_id, url, payload, digest, refers_to)) + packer.flush()
                out.write(data)
                size += len(data)
        if out is not None:
            out.close()
            yield pd.DataFrame({"file": [name], "bytes": [size]})

    # Ids travel as text, since a column with nulls would turn them into floats.
    ids = {c: F.col(c).cast("string") for c in ("page_id", "refers_to")}
    return stored(records.withColumns(ids).mapInPandas(write, "file string, bytes long"), "warc")


class _Member:
    """One gzip member read from ``start``; ``data`` is None if it is damaged or no member."""

    def __init__(self, file, start: int, size: int, head_only: bool = False):
        unpack, parts, at = zlib.decompressobj(31), [], start
        self.data, self.end = None, start
        try:
            while not unpack.eof and at < size:
                file.seek(at)
                chunk = file.read(4096 if head_only else _CHUNK)
                at += len(chunk)
                parts.append(unpack.decompress(chunk, 64 if head_only else 0))
                if head_only and sum(map(len, parts)) >= 6:
                    break
            if head_only or unpack.eof:
                self.data, self.end = b"".join(parts), at - len(unpack.unused_data)
        except zlib.error:
            pass


def _next_record(file, start: int, stop: int, size: int) -> int | None:
    """Where the first record that starts in ``[start, stop)`` begins."""
    at = start
    while at < stop:
        file.seek(at)
        chunk = file.read(min(_CHUNK, stop - at) + len(_MAGIC) - 1)
        found = chunk.find(_MAGIC)
        while found >= 0:
            head = _Member(file, at + found, size, head_only=True).data
            if head is not None and head.startswith(b"WARC/"):
                return at + found
            found = chunk.find(_MAGIC, found + 1)
        at += _CHUNK
    return None


def parse_record(data: bytes) -> tuple:
    """The fields of ``RECORD_SCHEMA`` of one decompressed record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    length = re.search(rb"(?mi)^Content-Length: (\d+)", http)
    written = lambda name: fields.get(name, "").rpartition(":")[2].rstrip(">")
    number = lambda name: int(written(name)) if written(name) else None
    return (number("WARC-Record-ID"), fields["WARC-Type"], number("WARC-Refers-To"), fields["WARC-Target-URI"],
            fields["WARC-Payload-Digest"].partition(":")[2], int(length[1]) if length else len(payload),
            payload if fields["WARC-Type"] == "response" else None)


def read_archives(archives: DataFrame, folder: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Every record of the listed archives ``(file, bytes)``, read in ranges of ``split_bytes``."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = open_store(folder)
        columns, ids = [c.split()[0] for c in RECORD_SCHEMA.split(", ")], {"page_id": "Int64", "refers_to": "Int64"}
        table = lambda rows: pd.DataFrame(rows, columns=columns, dtype=object).astype(ids)
        for batch in batches:
            for name, size, start in zip(batch["file"], batch["bytes"], batch["start"]):
                stop, rows, held = min(start + split_bytes, size), [], 0
                with store.open_input_file(f"{base}/{name}") as file:
                    at = _next_record(file, start, stop, size)
                    while at is not None and at < stop:
                        member = _Member(file, at, size)
                        if member.data is None or not member.data.startswith(b"WARC/"):
                            at = _next_record(file, at + 1, stop, size)
                            continue
                        rows.append(parse_record(member.data))
                        held, at = held + len(member.data), member.end
                        if held > 16 << 20:
                            yield table(rows)
                            rows, held = [], 0
                if rows:
                    yield table(rows)

    ranges = archives.withColumn("start", F.explode(F.sequence(
        F.lit(0).cast("long"), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(split_bytes).cast("long"))))
    n = ranges.count()
    return ranges.repartition(max(1, n), "file", "start").mapInPandas(read, RECORD_SCHEMA)


def payload_digest(payload: Column) -> Column:
    return F.sha2(payload, 256)


def archive_pages(pages: DataFrame, folder: str | None = None, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Write all pages to archives and return their records as read back.

    Revisits have no payload; their size and digest come from their headers.
    Null and empty pages are responses with an empty payload, repeated rows
    give a record each, pages without an id are responses without one, further columns are ignored, and an empty table gives
    no archive and no record. The archives go to ``folder``, by default a
    fresh one below the shared checkpoint folder.
    """
    folder = folder or run_folder(pages.sparkSession, "warc")
    return read_archives(write_archives(page_records(pages), folder), folder, split_bytes)


def page_archive_job(spark: SparkSession, root: str) -> DataFrame:
    """Payload size, digest, record type and referred page of every page, read from the archives."""
    records = archive_pages(table(spark, root, "pages"))
    digest = F.coalesce(payload_digest(F.col("payload")), F.col("payload_digest"))
    return records.select("page_id", "payload_bytes", digest.alias("payload_digest"), "record_type", "refers_to")
