"""Parse and aggregate cryptocurrency prices from a ticker API."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.functions.text import parse_number
from tallylake.functions.times import HOUR, period_start
from tallylake.operators.documents import explode_json_array
from tallylake.operators.frames import all_not_null
from tallylake.sources.http import HTTP_OK
from tallylake.sources.tables import read_raw

COIN_FIELDS = {
    "id": "string",
    "symbol": "string",
    "name": "string",
    "rank": "int",
    "price_usd": "string",
}


def parse_ticker_records(responses: DataFrame) -> DataFrame:
    """Explode successful ticker responses into one row per array element."""
    ticker_responses = responses.filter(
        (F.col("endpoint") == "ticker") & (F.col("status_code") == HTTP_OK)
    )
    return (
        explode_json_array(
            ticker_responses.select("call_id", "called_at", "body"), "body", COIN_FIELDS
        )
        .select("call_id", "element_no", "called_at", *COIN_FIELDS)
        .withColumnsRenamed({"id": "coin_id", "name": "coin_name", "rank": "coin_rank"})
    )


def build_price_candles(records: DataFrame, seconds: int = HOUR) -> DataFrame:
    """Compute open, high, low and close (OHLC) prices per coin and period, ignoring unparseable prices."""
    quotes = records.withColumn("price", parse_number(F.col("price_usd"))).filter(
        all_not_null("coin_id", "price")
    )
    sort_key = F.struct("called_at", "call_id", "element_no")
    return quotes.groupBy(
        "coin_id", period_start(F.col("called_at"), seconds).alias("period_start")
    ).agg(
        F.count("*").alias("quote_count"),
        F.min_by("price", sort_key).alias("open_usd"),
        F.max("price").alias("high_usd"),
        F.min("price").alias("low_usd"),
        F.max_by("price", sort_key).alias("close_usd"),
    )


def coin_ticker_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the coin ticker's JSON array responses into one record per element."""
    return parse_ticker_records(read_raw(spark, data_dir, "api_responses"))


def coin_price_candles(
    spark: SparkSession, data_dir: str, *, seconds: int = HOUR
) -> DataFrame:
    """Aggregate polled coin prices into OHLC candles, hourly by default."""
    return build_price_candles(coin_ticker_records(spark, data_dir), seconds)
