"""Poll APIs from a table of requests and monitor their health and response schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.operators.json_fields import count_json_values
from tallylake.operators.sequences import longest_gaps
from tallylake.sinks.files import write_parquet
from tallylake.sources.http import HTTP_OK, Fetcher, fetch_json, http_get
from tallylake.sources.tables import read_raw


def land_responses(
    requests: DataFrame, output_dir: str, fetcher: Fetcher = http_get, **options: int
) -> DataFrame:
    """Send the requests and write the results to a new directory, so downstream reads do not call the API again."""
    return write_parquet(fetch_json(requests, fetcher, **options), output_dir)


def summarize_poll_health(responses: DataFrame) -> DataFrame:
    """Summarize calls, requests, failed requests, last success and longest gap between successes for each URL.

    A request counts as failed if none of its calls succeeded.
    """
    is_success = F.col("status_code") == HTTP_OK
    request_stats = responses.groupBy("url", "request_id").agg(
        F.count("*").alias("calls"),
        F.max(F.when(is_success, F.col("called_at"))).alias("good_at"),
    )
    url_stats = request_stats.groupBy("url").agg(
        F.sum("calls").alias("call_count"),
        F.count("*").alias("request_count"),
        F.count_if(F.col("good_at").isNull()).alias("failed_requests"),
        F.max("good_at").alias("last_good_at"),
    )
    return url_stats.join(
        longest_gaps(responses.filter(is_success), "url", "called_at"), "url", "left"
    )


def profile_response_fields(responses: DataFrame) -> DataFrame:
    """Profile successful responses by endpoint, field path and JSON type, with counts and first and last seen times."""
    counts = count_json_values(
        responses.filter(F.col("status_code") == HTTP_OK),
        F.col("body"),
        "endpoint",
        "called_at",
    )
    return counts.groupBy("endpoint", "field_path", "json_type").agg(
        F.sum("value_count").alias("value_count"),
        F.count("*").alias("response_count"),
        F.min("called_at").alias("first_seen_at"),
        F.max("called_at").alias("last_seen_at"),
    )


def weather_payload_fields(
    spark: SparkSession,
    data_dir: str,
    *,
    endpoints: Sequence[str] = ("weather", "ticker"),
) -> DataFrame:
    """Profile the fields and JSON types in weather and ticker responses to detect schema drift."""
    return profile_response_fields(
        read_raw(spark, data_dir, "api_responses").filter(
            F.col("endpoint").isin(*endpoints)
        )
    )


def api_poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failures, retries and the longest gap between successful responses for each polled URL."""
    return summarize_poll_health(read_raw(spark, data_dir, "api_responses"))
