"""Feed sources and run helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trialscope.schemas import SCHEMAS
from trialscope.session import list_dirs, path_exists


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts.

    A feed is normally a folder that receives new files. A single Parquet file
    is turned into a glob matching exactly that file, since the stream source
    lists folders.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if path_exists(spark, path) and fs.getFileStatus(hpath).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_feed(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over a feed of Parquet files with the table's declared schema.

    Files are taken oldest first; ``max_files_per_trigger`` bounds each
    micro-batch so a backlog is worked off in arrival order. Files that lack a
    declared column are refused; the stream would read nulls for it.
    """
    source = stream_source_path(spark, path)
    if "*" in path or path_exists(spark, path):
        missing = set(SCHEMAS[table].names) - set(spark.read.parquet(source).columns)
        if missing:
            raise ValueError(f"{path} lacks the columns {sorted(missing)}")
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def snapshot_sink(path: str):
    """A ``foreachBatch`` function that writes each batch to ``path/snapshot=<id>`` (for complete-mode results).

    Readers take the newest completed snapshot, so they never find one half written.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/snapshot={batch_id}")
    return write


def latest_snapshot(spark: SparkSession, folder: str, before: int | None = None) -> str | None:
    """The newest completed ``snapshot=<id>`` below ``folder`` (with an id below ``before``)."""
    done = [d for d in list_dirs(spark, folder)
            if d.startswith("snapshot=") and (before is None or int(d.split("=")[1]) < before)
            and path_exists(spark, f"{folder}/{d}/_SUCCESS")]
    return f"{folder}/{max(done, key=lambda d: int(d.split('=')[1]))}" if done else None


def run_to_end(queries: list[StreamingQuery]) -> None:
    """Wait for available-now queries to finish, raising the first failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))
