"""Persistent landing zone that accumulates weather snapshots and client batches across runs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.feeds.clients import (
    parse_batch_timestamp,
    land_client_batches,
    read_client_documents,
)
from tallylake.feeds.weather import WeatherSnapshots
from tallylake.functions.times import utc
from tallylake.operators.frames import union_all
from tallylake.sources.tables import read_raw
from tallylake.storage import new_scratch_path

WEATHER, CLIENTS = "weather", "clients"


@dataclass(frozen=True)
class FeedLanding:
    """A landing zone with one subdirectory per feed. Loads can safely be interrupted and rerun."""

    spark: SparkSession
    root: str

    @property
    def weather(self) -> WeatherSnapshots:
        """The weather snapshot store."""
        return WeatherSnapshots(self.spark, f"{self.root}/{WEATHER}")

    def land_clients(self, intake: DataFrame) -> None:
        """Write batches of flat client records to the landing zone."""
        land_client_batches(intake, f"{self.root}/{CLIENTS}")

    def contents(self) -> DataFrame:
        """List each stored snapshot and batch with its ``feed``, name, records read back, call ID and source time."""
        snapshots = self.weather.read().select(
            F.lit(WEATHER).alias("feed"),
            F.col("url").alias("object_name"),
            F.lit(1).alias("record_count"),
            "call_id",
            F.col("called_at").alias("source_time"),
        )
        clients = read_client_documents(self.spark, f"{self.root}/{CLIENTS}")
        batches = clients.groupBy(F.col("batch_name").alias("object_name")).agg(
            F.count("*").alias("record_count")
        )
        metadata_columns = {
            "feed": F.lit(CLIENTS),
            "source_time": parse_batch_timestamp(F.col("object_name")),
        }
        return union_all([snapshots, batches.withColumns(metadata_columns)])


def feeds_landing_catch_up(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str = "",
    second_run_from: datetime = utc(2025, 6, 30),
) -> DataFrame:
    """Land the weather and client feeds in ``folder`` (default: a scratch path) in two runs, and list its contents.

    The first run loads all records before ``second_run_from``. ``landed_run`` is the run that loaded each object.
    """
    landing = FeedLanding(spark, folder or new_scratch_path(spark, "feeds"))
    responses, intake = (
        read_raw(spark, data_dir, table) for table in ("api_responses", "client_intake")
    )

    def get_run_number(time_col: str) -> Column:
        return F.when(F.col(time_col) < second_run_from, 1).otherwise(2)

    for run_number in (1, 2):
        landing.weather.land(
            responses.filter(get_run_number("called_at") == run_number)
        )
        landing.land_clients(intake.filter(get_run_number("run_time") == run_number))
    return landing.contents().withColumn("landed_run", get_run_number("source_time"))
