"""Helpers for streaming files from a landing folder and running queries once or continuously."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.sources.datasets import READ_OPTIONS
from tallyhouse.sources.storage import is_file

# Split a backlog into micro-batches of this size to limit how much is reprocessed after a restart.
MAX_BYTES_PER_BATCH = 256 * 2**30


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read existing and newly arriving files at ``path`` as a stream with an explicit schema."""
    if is_file(spark, path):
        # The file source requires a directory or glob, so wrap a single file name in a glob.
        folder, separator, file_name = path.rpartition("/")
        path = f"{folder}{separator}{{{file_name}}}"
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": MAX_BYTES_PER_BATCH}
    )
    # The default maxFileAge silently skips files more than a week older than the newest file.
    options = {
        "maxFileAge": "36500d",
        "multiLine": multi_line,
        **rate_limit,
        **READ_OPTIONS[file_format],
    }
    return spark.readStream.load(path, file_format, schema, **options)


def configure_stream_writer(
    writer: DataStreamWriter, checkpoint_folder: str, every: str | None
) -> DataStreamWriter:
    """Set the checkpoint and trigger. ``every`` is an interval such as '10 seconds', or None for ``availableNow``."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint_folder).trigger(**trigger)


def run_stream(writer: DataStreamWriter, output_folder: str, every: str | None) -> None:
    """Start a streaming query, checkpointed under ``output_folder``, and block until it terminates."""
    configure_stream_writer(
        writer, f"{output_folder}/checkpoint", every
    ).start().awaitTermination()
