"""What the corpus operators share: tables, stored intermediates, packed numbers and file access from tasks."""

from __future__ import annotations

from urllib.parse import urlparse

import numpy as np
import zstandard
from pyarrow import fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.session import run_folder

# White space that separates words: the space and the control characters 9 to 13.
ASCII_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder below the shared checkpoint folder and read it back.

    Later steps then neither recompute it nor depend on the executors that
    made it.
    """
    path = run_folder(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shared_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for files that tasks write themselves, with the scheme of the cluster's file system."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(run_folder(spark, job))
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return store.makeQualified(path).toString()


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, _UPPER, _UPPER.lower()))


def text_words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8; splitting bytes uses exactly the ASCII white space above."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


def open_store(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a folder or file and the path within it, for use inside tasks.

    Plain paths and ``file:`` URIs are taken as they are. Other schemes go to
    the matching Arrow file system, so tasks can read byte ranges from the
    store that the cluster shares.
    """
    parts = urlparse(uri)
    if parts.scheme in ("", "file"):
        return pafs.LocalFileSystem(), parts.path
    return pafs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def pack_numbers(values: np.ndarray) -> bytes:
    """Numbers byte by byte, compressed: first the lowest byte of all, then the next."""
    return zstandard.compress(np.ascontiguousarray(values.reshape(-1, 1).view(np.uint8).T).tobytes(), 1)


def unpack_numbers(data: bytes, kind: type) -> np.ndarray:
    """The numbers of one ``kind`` that ``pack_numbers`` packed."""
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.array(planes.T, order="C").view(kind).ravel()
