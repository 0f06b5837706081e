"""Tests for the JDBC and Kafka connectors. All addresses and credentials are synthetic."""

from __future__ import annotations

import io
import urllib.error
import urllib.request
from unittest.mock import MagicMock

import pytest
from tallylake.functions.times import utc
from tallylake.sinks.topics import KafkaTopic
from tallylake.sources.jdbc import Database
from tallylake.sources.schemas import TABLES
from tallylake.sources.streams import to_message_envelope, read_topic
from tests.support import make_df, collect_sorted_rows, settings


@pytest.fixture(scope="module")
def database(spark):
    return Database.embedded(spark)


def test_jdbc_config_is_read_from_session_and_hidden_in_repr(spark):
    jdbc_config = {
        "spark.tallylake.jdbc.url": "jdbc:x://db.example/a",
        "spark.tallylake.jdbc.password": "made-up",
    }
    with settings(spark, jdbc_config):
        database = Database.from_session(spark)
    assert database.spark_options == {
        "url": "jdbc:x://db.example/a",
        "password": "made-up",
    }
    assert "made-up" not in repr(database) and "db.example" not in repr(database)


def test_rejects_incomplete_jdbc_config(spark):
    with pytest.raises(ValueError, match="spark.tallylake.jdbc.url"):
        Database.configured(spark)
    with pytest.raises(ValueError, match="jdbc:"):
        Database("db.example")
    with pytest.raises(ValueError, match="password"):
        Database("jdbc:x://db.example/a", {"password": None})


def test_kafka_records_map_to_archive_schema(spark):
    kafka_schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    messages_df = to_message_envelope(
        make_df(
            spark, kafka_schema, [(None, b"{}", "readings", 2, 40, utc(2025, 1, 1))]
        )
    )
    assert dict(messages_df.dtypes) == TABLES["sensor_messages"]
    assert collect_sorted_rows(messages_df) == [(40, 2, utc(2025, 1, 1), b"{}")]


def test_kafka_reads_from_earliest_offset_with_rate_limit_and_writes_to_named_topic(
    spark,
):
    mock_spark = MagicMock(sparkContext=spark.sparkContext)
    mock_payloads_df = MagicMock()
    read_topic(
        mock_spark, "broker.example:9092", "readings", 500, {"kafka.client.id": "shop"}
    )
    KafkaTopic("broker.example:9092", "replay").publish(mock_payloads_df)
    read_calls = str(mock_spark.mock_calls)
    write_calls = str(mock_payloads_df.mock_calls)
    assert all(
        "format('kafka')" in calls and "broker.example:9092" in calls
        for calls in (read_calls, write_calls)
    )
    assert all(
        option in read_calls
        for option in (
            "subscribe='readings'",
            "Offsets='earliest'",
            "PerTrigger='500'",
            "'shop'",
        )
    )
    assert "'replay'" in write_calls
