"""Streaming file sources for the exports, and helpers that write streams to sinks."""

import posixpath
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from sirengrid.sources.files import Files
from sirengrid.sources.output import Output
from sirengrid.sources.schemas import EXPORT_SCHEMAS
from sirengrid.sources.tables import (
    PARQUET,
    TableSchemaError,
    find_export_path,
    detect_format,
    load_table,
    read_options,
)

# By default, Spark ignores files more than a week older than the newest file it has seen.
MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class TriggerConfig:
    """Micro-batch size limit and trigger interval for a streaming query.

    `max_files`, if set, overrides `max_bytes`. If `every` is set (e.g. '1 minute'), the query polls
    for new files until it is stopped. Otherwise, it processes all available files and terminates.
    """

    max_bytes: int = 256 * 2**30
    max_files: int | None = None
    every: str | None = None


DEFAULT_TRIGGER = TriggerConfig()


def read_feed(
    spark: SparkSession, data_dir: str, name: str, trigger: TriggerConfig
) -> DataFrame:
    """Read an export as a file stream, from either a directory or a single file."""
    path = find_export_path(spark, data_dir, name)
    files = Files(spark)
    fmt = detect_format(spark, path)
    is_folder = files.is_folder(path)
    if fmt == PARQUET and (not is_folder or files.count(f"{path}/*.parquet")):
        # CSV headers are validated on read, but a missing Parquet column would be read as nulls.
        actual_columns = {column.lower() for column in spark.read.parquet(path).columns}
        missing_columns = [
            column
            for column in EXPORT_SCHEMAS[name].names
            if column not in actual_columns
        ]
        if missing_columns:
            raise TableSchemaError(f"{path} lacks the columns {missing_columns}")
    if not is_folder:
        # The file source requires a directory or a glob, so use a glob matching only this file.
        folder, file_name = posixpath.split(path)
        path = f"{folder}/{{{file_name}}}"
    if trigger.max_files is None:
        batch_size = {"maxBytesPerTrigger": trigger.max_bytes}
    else:
        batch_size = {"maxFilesPerTrigger": trigger.max_files}
    options = {
        **read_options(spark, EXPORT_SCHEMAS[name], fmt),
        **batch_size,
        "maxFileAge": MAX_FILE_AGE,
    }
    return (
        spark.readStream.format(fmt)
        .schema(EXPORT_SCHEMAS[name])
        .options(**options)
        .load(path)
    )


def _run_query(
    writer: DataStreamWriter, out: Output, name: str, trigger: TriggerConfig
) -> None:
    trigger_options = (
        {"availableNow": True}
        if trigger.every is None
        else {"processingTime": trigger.every}
    )
    writer = writer.option("checkpointLocation", out.path(f"checkpoints/{name}"))
    query = writer.trigger(**trigger_options).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    out: Output,
    name: str,
    trigger: TriggerConfig,
) -> None:
    """Call `process_batch` with each micro-batch and its ID. A restart may replay the last batch."""
    _run_query(stream.writeStream.foreachBatch(process_batch), out, name, trigger)


def append_to_table(
    stream: DataFrame, out: Output, name: str, trigger: TriggerConfig
) -> DataFrame:
    """Append every row exactly once to a Parquet table, and return that table."""
    _run_query(
        stream.writeStream.format(PARQUET).option("path", out.path(name)),
        out,
        name,
        trigger,
    )
    return load_table(out.spark, out.path(name), stream.schema, PARQUET)
