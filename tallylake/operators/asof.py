"""As-of joins: point-in-time aggregates of events by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallylake.functions.times import DAY, period_number
from tallylake.operators.frames import all_not_null, union_all
from tallylake.operators.skew import hot_keys, salted_join, split_by_keys
from tallylake.storage import materialize


def as_of_join(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    probe_time_col: str,
    event_time_col: str,
    amount: str | None = None,
) -> DataFrame:
    """Enrich each probe row with aggregates of the events that share its join key and occur at or before its time.

    ``last_event_at`` is the time of the latest matching event. ``running_total`` is the sum of ``amount``, or the
    event count if ``amount`` is omitted. Both are null if no event matches; null keys and timestamps never match.

    To avoid a range join, probes and events are unioned into one sorted timeline per key and aggregated in a single
    window pass. Hot keys are further partitioned by day to limit skew.
    """
    probe_columns = probes.columns
    probes = probes.withColumns(
        {"_at": F.col(probe_time_col), "_is_probe": F.lit(True)}
    )
    events = events.filter(all_not_null(*keys, event_time_col)).select(
        *keys,
        F.col(event_time_col).alias("_at"),
        F.lit(False).alias("_is_probe"),
        F.col(event_time_col).alias("last_event_at"),
        (F.col(amount) if amount else F.lit(1)).alias("running_total"),
    )
    timeline = materialize(union_all([probes, events]), "timeline")
    is_joinable = all_not_null(*keys, "_at")
    results = [timeline.filter(~is_joinable)]
    timeline = timeline.filter(is_joinable)
    if (skewed_keys := hot_keys(timeline, keys)) is not None:
        hot_timeline, timeline = split_by_keys(timeline, skewed_keys)
        results.append(_scan_timeline_by_day(hot_timeline, keys))
    return union_all([_scan_timeline(timeline, keys), *results]).select(
        *probe_columns, "last_event_at", "running_total"
    )


def _scan_timeline(timeline: DataFrame, keys: Sequence[str]) -> DataFrame:
    running_window = (
        Window.partitionBy(*keys)
        .orderBy("_at", "_is_probe")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return _with_running_aggregates(timeline, running_window).filter("_is_probe")


def _scan_timeline_by_day(timeline: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute running aggregates over each day's distinct timestamps, seeded with the totals of all prior days."""
    timestamp_totals = _combine(timeline, [*keys, "_at", "_is_probe"]).withColumn(
        "_day", period_number(F.col("_at"), DAY)
    )
    prior_days_window = (
        Window.partitionBy(*keys)
        .orderBy("_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Opening balance rows have a null timestamp, so they sort first within their day.
    opening_balances = _with_running_aggregates(
        _combine(timestamp_totals, [*keys, "_day"]), prior_days_window
    )
    results = _scan_timeline(
        union_all([timestamp_totals, opening_balances]), [*keys, "_day"]
    ).drop("_is_probe", "_day")
    return salted_join(
        timeline.filter("_is_probe").drop("last_event_at", "running_total"),
        results,
        [*keys, "_at"],
    )


def _combine(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    return events.groupBy(*keys).agg(
        F.max("last_event_at").alias("last_event_at"),
        F.sum("running_total").alias("running_total"),
    )


def _with_running_aggregates(events: DataFrame, window: WindowSpec) -> DataFrame:
    return events.withColumns(
        {
            "last_event_at": F.max("last_event_at").over(window),
            "running_total": F.sum("running_total").over(window),
        }
    )
