"""Sinks that publish unkeyed messages to Kafka or to a file-backed topic."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. Requires the Kafka connector."""

    servers: str
    name: str

    def publish(self, messages_df: DataFrame) -> None:
        """Publish each row's ``payload`` as a message value."""
        options = {"kafka.bootstrap.servers": self.servers, "topic": self.name}
        messages_df.select(F.col("payload").alias("value")).write.format(
            "kafka"
        ).options(**options).save()


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by text files with one message per line."""

    folder: str

    def publish(self, messages_df: DataFrame) -> None:
        """Append each row's ``payload``, which must be UTF-8 text without line breaks."""
        messages_df.select(F.col("payload").cast("string")).write.mode("append").text(
            self.folder
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the ``payload`` of every published message."""
        return spark.read.text(self.folder).select(
            F.col("value").cast("binary").alias("payload")
        )
