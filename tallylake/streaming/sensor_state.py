"""Stateful jobs over the sensor stream: deduplication, windowed statistics, sessions, latest values and alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallylake.functions.times import HOUR, MINUTE, period_number, period_start
from tallylake.operators.incremental import latest_versions
from tallylake.operators.sequences import merge_sessions
from tallylake.sensors.messages import (
    READING_COLUMNS,
    get_timestamped_readings,
    validate_sensor_readings,
)
from tallylake.sinks.files import Partitions
from tallylake.sources.files import read_parquet
from tallylake.sources.streams import read_stream
from tallylake.storage import new_scratch_path
from tallylake.streaming.job import BatchJob, cached
from tallylake.streaming.tables import MergedBatches, PeriodLog

MEASURES = ("temperature", "humidity", "pressure")


class FirstCopies(BatchJob):
    """Deduplicates readings by message ID, keeping the earliest arrival however late a duplicate comes.

    Readings with a null ID are all kept. The output table has one row per ID and also serves as the deduplication
    state. Each batch looks up its IDs there and writes the new ones to its own partition. A rewrite is needed only
    when an incoming row predates the stored one, e.g. from a lagging topic partition, and affects only the partition
    that holds the replaced row.
    """

    ARRIVAL = {
        "broker_time": "timestamp",
        "msg_partition": "bigint",
        "msg_offset": "bigint",
    }
    COLUMNS = {**ARRIVAL, **READING_COLUMNS}

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.stored = Partitions(spark, f"{folder}/readings", "batch")

    def prepare(self, messages: DataFrame) -> DataFrame:
        return validate_sensor_readings(messages).select(*self.COLUMNS)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        partitions = self.stored.current()
        if not partitions:
            self.stored.replace(
                self._earliest(batch).withColumn("batch", F.lit(batch_id))
            )
        elif str(batch_id) not in partitions:
            with cached(self._earliest(batch)) as incoming, cached(
                self._against_stored(incoming)
            ) as upserts:
                updates = upserts.filter(F.col("batch").isNotNull())
                existing = self._scan(updates.agg(F.collect_set("batch")).first()[0])
                unchanged = existing.join(
                    updates.select("message_id"), "message_id", "left_anti"
                )
                self.stored.replace(
                    unchanged.unionByName(upserts.fillna({"batch": str(batch_id)}))
                )

    def read(self) -> DataFrame:
        """Return the deduplicated readings with their topic partition and offset."""
        return self._scan().drop("broker_time", "batch")

    def _scan(self, batch_ids: list[str] | None = None) -> DataFrame:
        folders = self.stored.folders(batch_ids)
        batch_col = (
            F.regexp_extract("_metadata.file_path", r".*/batch=(\d+)/", 1)
            if folders
            else F.lit("")
        )
        return read_parquet(self.spark, folders, self.COLUMNS).withColumn(
            "batch", batch_col
        )

    def _against_stored(self, incoming: DataFrame) -> DataFrame:
        """Return incoming rows that are new or predate their stored duplicate, with that duplicate's ``batch``."""
        has_id = F.col("message_id").isNotNull()
        arrival_order = F.struct(*self.ARRIVAL)
        existing = self._scan().select(
            "message_id", "batch", arrival_order.alias("stored")
        )
        duplicates = existing.join(
            incoming.select("message_id"), "message_id", "left_semi"
        )
        joined = incoming.filter(has_id).join(duplicates, "message_id", "left")
        upserts = joined.filter(
            F.col("stored").isNull() | (arrival_order < F.col("stored"))
        ).drop("stored")
        return upserts.unionByName(incoming.filter(~has_id), allowMissingColumns=True)

    def _earliest(self, readings: DataFrame) -> DataFrame:
        # Group readings with a null ID by partition and offset, which keeps them separate and avoids null-key skew.
        fallback_keys = [
            F.when(F.col("message_id").isNull(), F.col(name))
            for name in ("msg_partition", "msg_offset")
        ]
        earliest = F.min(F.struct(*self.COLUMNS)).alias("earliest")
        return (
            readings.groupBy("message_id", *fallback_keys)
            .agg(earliest)
            .select("earliest.*")
        )


class WindowStats(BatchJob):
    """Maintains count, min, max and mean statistics per sensor and tumbling event-time window."""

    # Partial aggregates stored per window: column name -> (data type, function that merges values across batches).
    PARTIALS = {
        "min_temperature": ("double", F.min),
        "max_temperature": ("double", F.max),
        **{f"{measure}_sum": ("double", F.sum) for measure in MEASURES},
        **{f"{measure}_count": ("bigint", F.sum) for measure in MEASURES},
    }

    def __init__(
        self, spark: SparkSession, folder: str, window_seconds: int = 5 * MINUTE
    ) -> None:
        super().__init__(spark, folder)
        self._window_seconds = window_seconds
        columns = {"sensor_id": "string", "window_start": "timestamp"}
        columns |= {name: data_type for name, (data_type, _) in self.PARTIALS.items()}
        self.stored = MergedBatches(spark, f"{folder}/windows", columns, self._combine)

    def prepare(self, messages: DataFrame) -> DataFrame:
        return get_timestamped_readings(messages).select(
            "sensor_id",
            period_start(F.col("event_at"), self._window_seconds).alias("window_start"),
            F.col("temperature").alias("min_temperature"),
            F.col("temperature").alias("max_temperature"),
            *[
                F.col(measure).cast("double").alias(f"{measure}_sum")
                for measure in MEASURES
            ],
            *[
                F.col(measure).isNotNull().cast("bigint").alias(f"{measure}_count")
                for measure in MEASURES
            ],
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.stored.add(batch, batch_id)

    def read(self) -> DataFrame:
        """Return the statistics for all windows, including open ones."""
        return self.stored.read().select(
            "sensor_id",
            "window_start",
            F.col("temperature_count").alias("reading_count"),
            "min_temperature",
            "max_temperature",
            *[
                F.try_divide(f"{measure}_sum", f"{measure}_count").alias(
                    f"avg_{measure}"
                )
                for measure in MEASURES
            ],
        )

    def _combine(self, partials: DataFrame) -> DataFrame:
        agg_exprs = [
            agg_func(name).alias(name) for name, (_, agg_func) in self.PARTIALS.items()
        ]
        return partials.groupBy("sensor_id", "window_start").agg(*agg_exprs)


class Sessions(BatchJob):
    """Groups each sensor's readings into sessions. A late reading can merge two stored sessions."""

    COLUMNS = {
        "sensor_id": "string",
        "start": "timestamp",
        "end": "timestamp",
        "events": "bigint",
    }

    def __init__(
        self, spark: SparkSession, folder: str, gap_seconds: int = 5 * MINUTE
    ) -> None:
        super().__init__(spark, folder)
        self.stored = MergedBatches(
            spark,
            f"{folder}/sessions",
            self.COLUMNS,
            lambda df: merge_sessions(df, "sensor_id", gap_seconds),
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        spans = get_timestamped_readings(messages).select(
            "sensor_id", "event_at", "event_at", F.lit(1).cast("bigint")
        )
        return spans.toDF(*self.COLUMNS)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.stored.add(batch, batch_id)

    def read(self) -> DataFrame:
        """Return all sessions, including open ones."""
        return self.stored.read().toDF(
            "sensor_id", "session_start", "session_end", "reading_count"
        )


class LatestState(BatchJob):
    """Upserts each sensor's latest reading and reading count into a current-state table.

    The state is only one row per sensor, so it is kept in Spark's state store and only updated sensors are emitted.
    """

    output_mode = "update"
    COLUMNS = {
        "sensor_id": "string",
        "last_event_time": "timestamp",
        **{name: READING_COLUMNS[name] for name in ("message_id", *MEASURES)},
        "reading_count": "bigint",
    }

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.stored = MergedBatches(
            spark,
            f"{folder}/sensors",
            self.COLUMNS,
            lambda df: latest_versions(df, "sensor_id", ["reading_count"]),
            small=True,
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        order_cols = [
            F.col("event_at").alias("last_event_time"),
            "msg_partition",
            "msg_offset",
        ]
        reading = F.struct(*order_cols, "message_id", *MEASURES)
        return (
            get_timestamped_readings(messages)
            .groupBy("sensor_id")
            .agg(F.max(reading).alias("newest"), F.count("*").alias("reading_count"))
            .select("sensor_id", "newest.*", "reading_count")
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Consume the whole batch even if it was already written; otherwise the state store does not commit.
        batch.persist().count()
        try:
            self.stored.add(batch, batch_id)
        finally:
            batch.unpersist()

    def read(self) -> DataFrame:
        """Return the current state of every sensor."""
        return self.stored.read()


class HeatAlerts(BatchJob):
    """Detects runs of at least ``min_points`` consecutive data points in which a sensor exceeds ``threshold``.

    A data point is the maximum temperature in a second that has a reading. All points are stored because a late
    reading can split or merge runs. Each batch recomputes only the affected sensor-hours, grouping their points into
    segments that either exceed the threshold or do not. Interior segments are complete runs; only those at an hour's
    boundaries are sorted across hours, so no task handles more than one hour of a sensor's points.
    """

    HOUR_KEY = {"sensor_id": "string", "hour": "bigint"}
    POINT_COLUMNS = {**HOUR_KEY, "event_at": "timestamp", "temperature": "double"}
    ALERT_COLUMNS = {
        "started_at": "timestamp",
        "ended_at": "timestamp",
        "point_count": "bigint",
        "peak_temperature": "double",
    }
    STRETCH_COLUMNS = {
        **HOUR_KEY,
        **ALERT_COLUMNS,
        "at_edge": "boolean",
        "batch_id": "bigint",
    }

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        threshold: float = 30,
        min_points: int = 3,
    ) -> None:
        super().__init__(spark, folder)
        self._is_hot = F.col("peak_temperature") > threshold
        self._min_points = min_points
        self._points = PeriodLog(spark, f"{folder}/points", self.POINT_COLUMNS, "hour")
        self.stored = MergedBatches(
            spark, f"{folder}/stretches", self.STRETCH_COLUMNS, self._newest
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        hour = period_number(F.col("event_at"), HOUR).alias("hour")
        return get_timestamped_readings(messages).select(
            "sensor_id", hour, "event_at", "temperature"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(self._hottest(batch)) as points:
            affected_hours = points.select(*self.HOUR_KEY).distinct()
            stored_points = self._points.near(points).join(
                affected_hours, list(self.HOUR_KEY), "left_semi"
            )
            segments = self._hourly_stretches(
                self._hottest(points.unionByName(stored_points))
            )
            self.stored.add(
                segments.withColumn("batch_id", F.lit(batch_id).cast("bigint")),
                batch_id,
            )
            self._points.add(points)

    def read(self) -> DataFrame:
        """Return all alerts, including ongoing ones."""
        segments = self.stored.read()
        window = Window.partitionBy("sensor_id").orderBy("started_at")
        # Two boundary segments of the same hour belong to different runs, or they would already have been merged.
        is_new_run = (self._is_hot != F.lag(self._is_hot).over(window)) | (
            F.col("hour") == F.lag("hour").over(window)
        )
        boundary_runs = self._join_stretches(
            segments.filter("at_edge"), ["sensor_id"], is_new_run
        )
        runs = (
            segments.filter(~F.col("at_edge"))
            .select(*boundary_runs.columns)
            .union(boundary_runs)
        )
        return runs.filter(self._is_hot & (F.col("point_count") >= self._min_points))

    def _hourly_stretches(self, points: DataFrame) -> DataFrame:
        spans = points.select(
            *self.HOUR_KEY, "event_at", "event_at", F.lit(1), "temperature"
        )
        window = Window.partitionBy(*self.HOUR_KEY).orderBy("started_at")
        is_new_run = self._is_hot != F.lag(self._is_hot).over(window)
        segments = self._join_stretches(
            spans.toDF(*self.HOUR_KEY, *self.ALERT_COLUMNS),
            list(self.HOUR_KEY),
            is_new_run,
        )
        is_boundary = (
            F.lag("hour").over(window).isNull() | F.lead("hour").over(window).isNull()
        )
        return segments.withColumn("at_edge", is_boundary)

    def _hottest(self, points: DataFrame) -> DataFrame:
        return points.groupBy(*self.HOUR_KEY, "event_at").agg(
            F.max("temperature").alias("temperature")
        )

    def _newest(self, segments: DataFrame) -> DataFrame:
        latest_batch_id = F.max("batch_id").over(Window.partitionBy(*self.HOUR_KEY))
        return segments.withColumn("newest", latest_batch_id).filter(
            F.col("batch_id") == F.col("newest")
        )

    @staticmethod
    def _join_stretches(
        segments: DataFrame, keys: list[str], is_new_run: Column
    ) -> DataFrame:
        return (
            segments.withColumn("breaks", is_new_run)
            .withColumn(
                "run",
                F.count_if("breaks").over(
                    Window.partitionBy(*keys).orderBy("started_at")
                ),
            )
            .groupBy(*keys, "run")
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                F.sum("point_count").alias("point_count"),
                F.max("peak_temperature").alias("peak_temperature"),
            )
            .drop("run")
        )


def sensor_stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the sensor stream by message ID."""
    job = FirstCopies(spark, new_scratch_path(spark, "sensor_dedup"))
    return job.catch_up(read_stream(spark, data_dir, "sensor_messages")).read()


def sensor_stream_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stream into per-sensor statistics over five-minute event-time windows."""
    job = WindowStats(spark, new_scratch_path(spark, "sensor_windows"))
    return job.catch_up(read_stream(spark, data_dir, "sensor_messages")).read()


def sensor_stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the stream by sensor; gaps between sessions indicate outages."""
    job = Sessions(spark, new_scratch_path(spark, "sensor_sessions"))
    return job.catch_up(read_stream(spark, data_dir, "sensor_messages")).read()


def sensor_stream_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each sensor's latest reading from the stream into a current-state table."""
    job = LatestState(spark, new_scratch_path(spark, "sensor_state"))
    return job.catch_up(read_stream(spark, data_dir, "sensor_messages")).read()


def sensor_stream_heat_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert when a sensor exceeds 30 degrees for at least three consecutive readings."""
    job = HeatAlerts(spark, new_scratch_path(spark, "sensor_alerts"))
    return job.catch_up(read_stream(spark, data_dir, "sensor_messages")).read()
