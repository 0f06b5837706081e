"""Audits, resampling, outlier detection and trend analysis over the sensor message log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallylake.functions.times import (
    HOUR,
    MINUTE,
    period_number,
    seconds_between,
    utc_date,
)
from tallylake.operators.json_fields import profile_json_fields
from tallylake.operators.quantiles import with_median
from tallylake.operators.sequences import number_gaps
from tallylake.operators.skew import hot_keys, split_by_keys
from tallylake.sensors.messages import (
    MESSAGE_FIELDS,
    is_valid_reading,
    parse_sensor_messages,
    get_timestamped_readings,
)
from tallylake.sources.tables import read_raw
from tallylake.storage import materialize

# The sensors' measurement range.
MIN_TEMPERATURE, MAX_TEMPERATURE = 18, 32
# Scale factor and recommended threshold for the modified z-score (Iglewicz and Hoaglin, 1993).
MAD_SCALE, OUTLIER_SCORE = 0.6745, 3.5
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def audit_partitions(messages: DataFrame) -> DataFrame:
    """Report each topic partition's offset range, offset gaps, and valid message count and maximum delivery lag."""
    lag = seconds_between(F.col("event_at"), F.col("broker_time"))
    message_stats = (
        parse_sensor_messages(messages)
        .groupBy("msg_partition")
        .agg(
            F.count("*").alias("message_count"),
            F.count_if(is_valid_reading()).alias("usable_count"),
            F.max(F.when(is_valid_reading(), lag)).alias("max_lag_seconds"),
        )
    )
    offset_columns = ["first_offset", "last_offset", "missing_offsets", "gap_count"]
    offset_stats = number_gaps(messages, "msg_partition", "msg_offset").toDF(
        "msg_partition", *offset_columns
    )
    return message_stats.join(offset_stats, "msg_partition").select(
        "msg_partition",
        "message_count",
        *offset_columns,
        "usable_count",
        "max_lag_seconds",
    )


def resample_by_minute(readings: DataFrame, fill_minutes: int = 10) -> DataFrame:
    """Compute the mean temperature per sensor and minute, forward-filling gaps for up to ``fill_minutes``."""
    minute_stats = readings.groupBy(
        "sensor_id", period_number(F.col("event_at"), MINUTE).alias("minute")
    ).agg(
        F.count("*").alias("reading_count"), F.avg("temperature").alias("temperature")
    )
    # Each window partition has at most one row per minute, regardless of the sensor's message volume.
    gap_minutes = (
        F.lead("minute").over(Window.partitionBy("sensor_id").orderBy("minute"))
        - F.col("minute")
        - 1
    )
    is_filled = F.col("step") > 0
    return (
        minute_stats.withColumn(
            "fill", F.least(F.coalesce(gap_minutes, F.lit(0)), F.lit(fill_minutes))
        )
        .withColumn("step", F.explode(F.sequence(F.lit(0), "fill")))
        .select(
            "sensor_id",
            F.timestamp_seconds((F.col("minute") + F.col("step")) * MINUTE).alias(
                "minute_start"
            ),
            F.when(is_filled, 0)
            .otherwise(F.col("reading_count"))
            .alias("reading_count"),
            "temperature",
            is_filled.alias("is_filled"),
        )
    )


def find_outlier_readings(
    readings: DataFrame, threshold: float = OUTLIER_SCORE
) -> DataFrame:
    """Return readings whose absolute modified z-score exceeds ``threshold``.

    The score uses each sensor's exact median and median absolute deviation (MAD). Regular sensors need one shuffle
    for both; hot keys are distributed across many tasks.
    """
    output_columns = [
        "msg_partition",
        "msg_offset",
        "sensor_id",
        "event_time",
        "temperature",
    ]
    readings = materialize(
        readings.withColumn("event_time", F.col("event_at")).select(*output_columns),
        "readings",
    )
    deviation = F.col("temperature") - F.col("median_temperature")

    def with_window_median(
        df: DataFrame, keys: list[str], value: Column, name: str
    ) -> DataFrame:
        return df.withColumn(name, F.median(value).over(Window.partitionBy(*keys)))

    def with_median_and_mad(df: DataFrame, add_median) -> DataFrame:
        median_df = add_median(
            df, ["sensor_id"], F.col("temperature"), "median_temperature"
        )
        return add_median(median_df, ["sensor_id"], F.abs(deviation), "spread")

    hot_sensors = hot_keys(readings, ["sensor_id"])
    if hot_sensors is None:
        with_stats = with_median_and_mad(readings, with_window_median)
    else:
        hot_df, regular_df = split_by_keys(readings, hot_sensors)
        with_stats = with_median_and_mad(regular_df, with_window_median).unionByName(
            with_median_and_mad(hot_df, with_median)
        )
    score = F.try_divide(MAD_SCALE * deviation, "spread")
    return with_stats.filter(F.abs(score) > threshold).select(
        *output_columns, "median_temperature", score.alias("score")
    )


def fit_drift(readings: DataFrame, min_readings: int = 30) -> DataFrame:
    """Fit a least-squares line of temperature over time per sensor, in a single pass over the in-range readings."""
    epoch_seconds = F.unix_seconds("event_at")
    temperature = F.col("temperature")
    moments = (
        readings.filter(temperature.between(MIN_TEMPERATURE, MAX_TEMPERATURE))
        .groupBy("sensor_id")
        .agg(
            F.count("*").alias("reading_count"),
            (F.max(epoch_seconds) - F.min(epoch_seconds)).alias("duration"),
            (F.avg(epoch_seconds) - F.min(epoch_seconds)).alias("mean_elapsed"),
            F.avg(temperature).alias("mean_temperature"),
            F.var_pop(epoch_seconds).alias("time_variance"),
            F.var_pop(temperature).alias("temperature_variance"),
            F.covar_pop(epoch_seconds, temperature).alias("covariance"),
        )
    )
    slope = F.try_divide("covariance", "time_variance")
    residual_variance = F.col("temperature_variance") - slope * F.col("covariance")
    return moments.filter(
        (F.col("reading_count") >= min_readings) & (F.col("duration") > 0)
    ).select(
        "sensor_id",
        "reading_count",
        (slope * HOUR).alias("drift_per_hour"),
        (F.col("mean_temperature") - slope * F.col("mean_elapsed")).alias(
            "start_temperature"
        ),
        F.sqrt(F.greatest(residual_variance, F.lit(0.0))).alias("rmse"),
    )


def compute_daily_quantiles(readings: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate temperature quantiles per sensor and day, with a relative rank error of at most ``1 / accuracy``."""
    daily_stats = readings.groupBy(
        "sensor_id", utc_date(F.col("event_at")).alias("reading_date")
    ).agg(
        F.count("*").alias("reading_count"),
        F.percentile_approx("temperature", list(QUANTILES.values()), accuracy).alias(
            "estimates"
        ),
    )
    return daily_stats.withColumns(
        {name: F.col("estimates")[i] for i, name in enumerate(QUANTILES)}
    ).drop("estimates")


def sensor_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each partition of the sensor topic for offset gaps, invalid messages and delivery lag."""
    return audit_partitions(read_raw(spark, data_dir, "sensor_messages"))


def sensor_payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types in sensor payloads to detect schema drift."""
    messages = read_raw(spark, data_dir, "sensor_messages")
    return profile_json_fields(
        messages, F.col("payload").cast("string"), MESSAGE_FIELDS
    )


def sensor_minute_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each sensor to a one-minute series, forward-filling short gaps."""
    return resample_by_minute(_load_readings(spark, data_dir))


def sensor_outlier_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temperature outliers relative to each sensor's median."""
    return find_outlier_readings(_load_readings(spark, data_dir))


def sensor_drift_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a temperature trend for each sensor to detect drift."""
    return fit_drift(_load_readings(spark, data_dir))


def approx_sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p95 and p99 temperatures per sensor and day."""
    return compute_daily_quantiles(_load_readings(spark, data_dir))


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_timestamped_readings(read_raw(spark, data_dir, "sensor_messages"))
