"""Streaming sources. Each starts at the beginning of its input and can cap the size of a micro-batch."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tallylake.sources.csv import LINE_OPTIONS, parse_csv_records
from tallylake.sources.schemas import TABLES, to_ddl
from tallylake.sources.tables import table_path

FILES_PER_BATCH_SETTING = "spark.tallylake.stream.filesPerBatch"
DEFAULT_FILES_PER_BATCH = 10_000
# By default Spark ignores files over a week older than the newest it has seen, which would often skip backfills.
_MAX_FILE_AGE = "36500d"


def read_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    messages_per_batch: int | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Subscribe to a Kafka topic using the ``sensor_messages`` schema. Requires the Kafka connector."""
    kafka_options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        # Without this, a low partition count or a hot partition limits parsing parallelism.
        "minPartitions": str(spark.sparkContext.defaultParallelism),
    }
    if messages_per_batch:
        kafka_options["maxOffsetsPerTrigger"] = str(messages_per_batch)
    return to_message_envelope(
        spark.readStream.format("kafka")
        .options(**{**kafka_options, **(options or {})})
        .load()
    )


def to_message_envelope(kafka_df: DataFrame) -> DataFrame:
    """Map Kafka source columns to the archived topic schema."""
    return kafka_df.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").cast("bigint").alias("msg_partition"),
        F.col("timestamp").alias("broker_time"),
        F.col("value").alias("payload"),
    )


def read_stream(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a raw table, reading its existing files and then new files as they arrive."""
    # The file source rejects a literal path to a single file, but accepts a glob that matches a file or a directory.
    path = table_path(data_dir, table)
    return _build_stream_reader(spark, TABLES[table], files_per_batch).parquet(
        f"{path[:-1]}[{path[-1]}]"
    )


def read_csv_stream(
    spark: SparkSession,
    folder: str,
    columns: Iterable[str],
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream CSV files with headers from under ``folder``, adding each row's file path as ``source_file``."""
    lines_df = (
        _build_stream_reader(spark, {"value": "string"}, files_per_batch)
        .options(**LINE_OPTIONS)
        .text(folder)
    )
    return parse_csv_records(
        lines_df, columns, F.col("_metadata.file_path").alias("source_file")
    )


def _build_stream_reader(
    spark: SparkSession, columns: Mapping[str, str], files_per_batch: int | None
) -> DataStreamReader:
    max_files = files_per_batch or spark.conf.get(
        FILES_PER_BATCH_SETTING, str(DEFAULT_FILES_PER_BATCH)
    )
    return spark.readStream.schema(to_ddl(columns)).options(
        maxFilesPerTrigger=max_files, maxFileAge=_MAX_FILE_AGE
    )
