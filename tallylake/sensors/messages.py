"""Decode, validate and encode sensor messages. The same functions work on batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.functions.evaluation import evaluate_once
from tallylake.functions.text import decode_utf8
from tallylake.functions.times import (
    format_event_time,
    parse_iso_timestamp,
    period_start,
)
from tallylake.operators.documents import with_json_object
from tallylake.operators.frames import all_not_null
from tallylake.sinks.topics import FolderTopic, KafkaTopic
from tallylake.sources.schemas import to_ddl
from tallylake.sources.tables import read_raw
from tallylake.storage import new_scratch_path

# Schemas of a nested sensor message and a flattened reading.
VALUE_FIELDS = {
    "sensor_id": "string",
    "temperature": "double",
    "humidity": "int",
    "pressure": "int",
}
MESSAGE_FIELDS = {
    "id": "string",
    "timestamp": "string",
    "value": f"struct<{to_ddl(VALUE_FIELDS)}>",
}
READING_COLUMNS = {"message_id": "string", "event_time": "string", **VALUE_FIELDS}


def parse_sensor_messages(messages: DataFrame) -> DataFrame:
    """Add the ``READING_COLUMNS`` parsed from ``payload``. No rows are dropped.

    Also adds ``well_formed`` (whether the payload is a JSON object) and ``event_at`` (the event timestamp, truncated
    to seconds). ``event_time`` is the same timestamp formatted as a string.
    """
    decoded = with_json_object(
        messages, "_message", F.col("payload").cast("string"), MESSAGE_FIELDS
    )
    flattened = decoded.select(
        *messages.columns,
        F.col("_message").isNotNull().alias("well_formed"),
        F.col("_message.id").alias("message_id"),
        F.col("_message.timestamp").alias("event_time"),
        "_message.value.*",
    )
    timestamped = flattened.withColumn(
        "event_at",
        evaluate_once(period_start(parse_iso_timestamp(F.col("event_time")), 1)),
    )
    return timestamped.withColumn("event_time", format_event_time(F.col("event_at")))


def is_valid_reading() -> Column:
    """Return a predicate for parsed messages with a non-null ``sensor_id`` and ``temperature``."""
    return all_not_null("sensor_id", "temperature")


def with_debug_info(readings: DataFrame) -> DataFrame:
    """Add ``debug_info``, which flags readings with a missing message ID."""
    label = F.when(F.col("message_id").isNull(), "invalid_format").otherwise(
        "valid_format"
    )
    return readings.withColumn("debug_info", label)


def validate_sensor_readings(messages: DataFrame) -> DataFrame:
    """Return valid parsed readings with ``debug_info``. Duplicate, late and out-of-range readings are retained."""
    return with_debug_info(parse_sensor_messages(messages).filter(is_valid_reading()))


def get_timestamped_readings(messages: DataFrame) -> DataFrame:
    """Return valid readings with a parseable event time."""
    return validate_sensor_readings(messages).filter(F.col("event_at").isNotNull())


def select_raw_messages(messages: DataFrame) -> DataFrame:
    """Return every message as unparsed text, with its partition, offset and broker timestamp."""
    return messages.select(
        "msg_partition",
        F.col("msg_offset").cast("string").alias("offset_text"),
        "broker_time",
        decode_utf8(F.col("payload")).alias("raw_data"),
    )


def encode_sensor_messages(readings: DataFrame) -> DataFrame:
    """Serialize each reading as a single-line UTF-8 JSON ``payload``, the inverse of ``parse_sensor_messages``."""
    message = F.struct(
        F.col("message_id").alias("id"),
        F.replace("event_time", F.lit(" "), F.lit("T")).alias("timestamp"),
        F.struct(*VALUE_FIELDS).alias("value"),
    )
    return readings.select(F.to_json(message).cast("binary").alias("payload"))


def replay_readings(messages: DataFrame, topic: KafkaTopic | FolderTopic) -> None:
    """Republish the valid readings from a message log as keyless messages."""
    topic.publish(encode_sensor_messages(validate_sensor_readings(messages)))


def sensor_messages_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay valid readings to a ``FolderTopic`` as keyless JSON messages, then read them back and parse them."""
    topic = FolderTopic(new_scratch_path(spark, "sensor_topic"))
    replay_readings(read_raw(spark, data_dir, "sensor_messages"), topic)
    published = parse_sensor_messages(topic.read(spark))
    return published.select(
        *READING_COLUMNS, F.col("payload").cast("string").alias("message_json")
    )
