"""Gap detection and sessionization for ordered data.

These operators avoid sorting all rows of a key in one task. Rows are pre-aggregated into small buckets and only the
bucket summaries are sorted, so the sort size depends on the time range covered rather than on the row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    period_number,
    seconds_between,
)

_WORD_BITS = 6
_LAST_BIT = 63


def longest_gaps(df: DataFrame, key: str, time_col: str) -> DataFrame:
    """Return ``longest_gap_seconds`` between consecutive timestamps per key: 0 if all are equal, null if only one."""
    second_spans = df.groupBy(
        key, period_number(F.col(time_col), 1).alias("_second")
    ).agg(
        F.min(time_col).alias("_first"),
        F.max(time_col).alias("_last"),
        F.when(F.count("*") > 1, F.lit(0)).alias("_gap"),
    )
    daily_spans = _merge_spans(
        second_spans.withColumn("_day", F.floor(F.col("_second") / DAY)), [key, "_day"]
    )
    return _merge_spans(daily_spans, [key]).select(
        key, F.col("_gap").alias("longest_gap_seconds")
    )


def _merge_spans(spans: DataFrame, keys: list[str]) -> DataFrame:
    gap_seconds = seconds_between(
        F.lag("_last").over(Window.partitionBy(*keys).orderBy("_first")),
        F.col("_first"),
    )
    return (
        spans.withColumn("_gap", F.greatest("_gap", gap_seconds))
        .groupBy(*keys)
        .agg(
            F.min("_first").alias("_first"),
            F.max("_last").alias("_last"),
            F.max("_gap").alias("_gap"),
        )
    )


def number_gaps(df: DataFrame, key: str, seq_col: str) -> DataFrame:
    """Return each key's ``first`` and ``last`` integer, with counts of ``missing`` values and ``gaps`` between them.

    Each range of 64 integers is packed into one bitmask before the shuffle. A run of consecutive values starts at each
    set bit whose next lower bit is clear. Runs that cross the boundary between two bitmasks are counted only once.
    """
    bit = F.call_function(
        "shiftleft",
        F.lit(1).cast("bigint"),
        F.col(seq_col).bitwiseAND(_LAST_BIT).cast("int"),
    )
    bitmasks_df = df.groupBy(key, F.shiftright(seq_col, _WORD_BITS).alias("word")).agg(
        F.bit_or(bit).alias("bits"),
        F.min(seq_col).alias("first"),
        F.max(seq_col).alias("last"),
    )
    bits = F.col("bits")
    lower_boundary = F.struct(
        F.col("word").alias("seam"),
        F.bit_get(bits, F.lit(0)).alias("touches"),
        F.bit_count(bits).alias("present"),
        F.bit_count(bits.bitwiseAND(F.bitwise_not(F.shiftleft(bits, 1)))).alias("runs"),
    )
    upper_boundary = F.struct(
        (F.col("word") + 1).alias("seam"),
        F.bit_get(bits, F.lit(_LAST_BIT)).alias("touches"),
        F.lit(0).alias("present"),
        F.lit(0).alias("runs"),
    )
    range_aggs = [
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("present").alias("present"),
    ]
    return (
        bitmasks_df.select(
            key, "first", "last", F.inline(F.array(lower_boundary, upper_boundary))
        )
        .groupBy(key, "seam")
        .agg(
            *range_aggs,
            (F.sum("runs") - (F.sum("touches") == 2).cast("int")).alias("runs"),
        )
        .groupBy(key)
        .agg(*range_aggs, (F.sum("runs") - 1).alias("gaps"))
        .withColumn("missing", F.col("last") - F.col("first") - (F.col("present") - 1))
        .select(key, "first", "last", "missing", "gaps")
    )


def merge_sessions(spans: DataFrame, key: str, gap_seconds: int) -> DataFrame:
    """Merge each key's spans (``start``, ``end``, ``events``) that are at most ``gap_seconds`` apart into sessions.

    An event is a zero-length span and sessions are also spans, so results can be merged again in any order.
    """
    span_aggs = [
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.sum("events").alias("events"),
    ]
    # Spans that start within gap_seconds of each other always share a session, so they can be pre-aggregated.
    buckets = spans.groupBy(key, period_number(F.col("start"), gap_seconds)).agg(
        *span_aggs
    )
    window = Window.partitionBy(key).orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_new_session = (
        F.unix_micros("start") - F.unix_micros(prev_max_end)
        > gap_seconds * MICROS_PER_SECOND
    )
    return (
        buckets.withColumn("_opens", is_new_session)
        .withColumn("_session", F.count_if("_opens").over(window))
        .groupBy(key, "_session")
        .agg(*span_aggs)
        .drop("_session")
    )
