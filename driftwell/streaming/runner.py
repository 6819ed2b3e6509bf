"""Run a job on each micro-batch of a stream with exactly-once semantics."""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from driftwell.files import HadoopFileSystem, escape_glob
from driftwell.operators.placement import read_with_split_size
from driftwell.session import scratch_scope
from driftwell.tables.versions import BatchId

DEFAULT_INTERVAL = "5 minutes"

type BatchJob = Callable[[DataFrame, BatchId], object]


@dataclass(frozen=True)
class Landing:
    """The input directory, checkpoint location and trigger settings for a file stream.

    Micro-batches run on startup and then once per `interval`, and never overlap. Without an interval, the stream
    processes the available files and stops.
    """

    folder: str
    checkpoint: str
    interval: str | None = DEFAULT_INTERVAL
    max_files_per_batch: int | None = None


def start_stream(
    spark: SparkSession,
    landing: Landing,
    schema: str,
    job: BatchJob,
    file_format: str = "parquet",
    split_bytes: int | None = None,
) -> StreamingQuery:
    """Run `job` on each micro-batch of incoming files. If set, `split_bytes` limits the bytes read per task."""

    def read_stream(session: SparkSession) -> DataFrame:
        reader = (
            session.readStream.format(file_format)
            .schema(schema)
            .option("recursiveFileLookup", True)
        )
        if landing.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", landing.max_files_per_batch)
        return reader.load(landing.folder)

    stream = (
        read_with_split_size(spark, split_bytes, read_stream)
        if split_bytes
        else read_stream(spark)
    )
    return start_foreach_batch(stream, job, landing.checkpoint, landing.interval)


def start_foreach_batch(
    stream: DataFrame, job: BatchJob, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Start a query. Spark may replay a batch after a restart, so `job` must pass the batch ID to every write."""

    def run_batch(df: DataFrame, batch_number: int) -> None:
        with scratch_scope():
            job(
                df,
                BatchId(_read_stream_id(stream.sparkSession, checkpoint), batch_number),
            )

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(run_batch)
        .trigger(**trigger)
        .start(checkpointLocation=checkpoint)
    )


def list_batch_files(
    spark: SparkSession, landing: Landing, batch_id: BatchId
) -> DataFrame:
    """Return the `uri` of every file the checkpoint records for a micro-batch, including files with no rows."""
    file_system = HadoopFileSystem(spark, landing.checkpoint)

    def read_log_offset(batch_number: int) -> int:
        if batch_number < 0:
            return -1
        return json.loads(
            file_system.read_text(
                f"{landing.checkpoint}/offsets/{batch_number}"
            ).splitlines()[-1]
        )["logOffset"]

    offsets = range(
        read_log_offset(batch_id.number - 1) + 1, read_log_offset(batch_id.number) + 1
    )
    # Spark periodically compacts the source log into a file that also contains all earlier entries.
    paths = (
        f"{landing.checkpoint}/sources/0/{offset}{suffix}"
        for offset in offsets
        for suffix in ("", ".compact")
    )
    log = spark.read.json(
        [escape_glob(path) for path in paths if file_system.exists(path)],
        "path string, batchId long",
    )
    return (
        log.filter(f"batchId >= {offsets.start}").selectExpr("path AS uri").distinct()
    )


def _read_stream_id(spark: SparkSession, checkpoint: str) -> str:
    """Read the query ID from the checkpoint. Batch numbers restart with a new checkpoint, even at the same path."""
    return json.loads(
        HadoopFileSystem(spark, checkpoint).read_text(f"{checkpoint}/metadata")
    )["id"]
