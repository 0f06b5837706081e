"""Data quality tests and source freshness checks. A test returns its failing rows and passes when there are none."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.times import seconds_between, utc_date
from tallylake.operators.frames import union_all
from tallylake.operators.skew import salted_join

PASS, WARN, ERROR = "pass", "warn", "error"


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where ``column`` is null."""
    return df.filter(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Return each duplicated non-null value with its row count, ``n_records``."""
    counts = (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias("n_records"))
    )
    return counts.filter(F.col("n_records") > 1)


def check_duplicate_counts(df: DataFrame, column: str) -> DataFrame:
    """Return the row count of each duplicated value without exposing the values."""
    return check_unique(df, column).select("n_records")


def check_relationships(
    child_df: DataFrame,
    foreign_key: str,
    parent_df: DataFrame,
    parent_key: str | None = None,
) -> DataFrame:
    """Return the child rows whose non-null foreign key has no matching parent row."""
    valid_keys = parent_df.select(
        F.col(parent_key or foreign_key).alias(foreign_key)
    ).distinct()
    return salted_join(
        child_df.filter(F.col(foreign_key).isNotNull()),
        valid_keys,
        [foreign_key],
        "left_anti",
    ).select(*child_df.columns)


def relationship_summary(
    child_df: DataFrame,
    foreign_key: str,
    parent_df: DataFrame,
    parent_key: str | None = None,
) -> DataFrame:
    """Summarise referential integrity in one row: ``child_rows``, ``null_rows``, ``orphan_rows`` and ``orphan_keys``.

    Both tables are aggregated to one row per key in a single shuffle, which avoids joining on hot keys.
    """
    child_keys = child_df.select(
        F.col(foreign_key).alias("key"), F.lit(True).alias("in_child")
    )
    parent_keys = parent_df.select(F.col(parent_key or foreign_key), F.lit(False))
    key_stats = (
        child_keys.union(parent_keys)
        .groupBy("key")
        .agg(
            F.count_if("in_child").alias("uses"),
            F.bool_and("in_child").alias("undefined"),
        )
    )
    is_null = F.col("key").isNull()
    child_keys = F.col("uses")
    is_orphan = F.col("undefined") & ~is_null
    return key_stats.agg(
        F.zeroifnull(F.sum(child_keys)).alias("child_rows"),
        F.zeroifnull(F.sum(F.when(is_null, child_keys))).alias("null_rows"),
        F.zeroifnull(F.sum(F.when(is_orphan, child_keys))).alias("orphan_rows"),
        F.count_if(is_orphan).alias("orphan_keys"),
    )


@dataclass(frozen=True)
class DataTest:
    """A named data quality test, with its failing rows and the severity to report if there are any."""

    name: str
    offenders: DataFrame
    severity: str = ERROR


def check_report(tests: Iterable[DataTest]) -> DataFrame:
    """Build a report with one row per test: ``test_name``, ``severity``, ``failures`` and ``status``.

    A failing test does not prevent the others from running.
    """
    failure_counts = union_all(
        test.offenders.agg(
            F.lit(test.name).alias("test_name"),
            F.lit(test.severity).alias("severity"),
            F.count("*").alias("failures"),
        )
        for test in tests
    )
    return failure_counts.withColumn(
        "status", F.when(F.col("failures") == 0, PASS).otherwise(F.col("severity"))
    )


def has_errors(report: DataFrame) -> bool:
    """Return whether a test or freshness report contains a row with status ``error``."""
    return not report.filter(F.col("status") == ERROR).isEmpty()


@dataclass(frozen=True)
class FreshnessRule:
    """Age thresholds for a source's latest row. Only rows under ``lookback_days`` calendar days old are considered."""

    warn_after: timedelta = timedelta(hours=6)
    error_after: timedelta = timedelta(days=1)
    lookback_days: int = 3

    def horizon(self, checked_at: datetime) -> datetime:
        """Return the start of the lookback window for a check run at ``checked_at``."""
        start_date = checked_at.astimezone(UTC).date() - timedelta(
            days=self.lookback_days - 1
        )
        return datetime.combine(start_date, time(), UTC)


DEFAULT_FRESHNESS = FreshnessRule()


def source_freshness(
    df: DataFrame,
    loaded_at_col: str,
    checked_at: datetime,
    rule: FreshnessRule = DEFAULT_FRESHNESS,
) -> DataFrame:
    """Report freshness in one row: ``checked_at``, ``recent_rows``, ``max_loaded_at``, ``age_seconds`` and ``status``.

    The lookback filter is a plain comparison, so the scan skips old files. With no recent rows the status is ``error``.
    """
    recent_df = df.filter(F.col(loaded_at_col) >= rule.horizon(checked_at))
    summary = recent_df.agg(
        F.lit(checked_at).alias("checked_at"),
        F.count("*").alias("recent_rows"),
        F.max(loaded_at_col).alias("max_loaded_at"),
    )
    return _with_freshness_status(summary, rule)


def freshness_timeline(
    df: DataFrame,
    loaded_at_col: str,
    start: datetime,
    end: datetime,
    interval: timedelta,
    rule: FreshnessRule = DEFAULT_FRESHNESS,
) -> DataFrame:
    """Evaluate the freshness check at every ``interval`` from ``start`` through ``end``, using a single scan.

    If any row passes a check's lookback filter, the latest one does, so only the latest load time is needed.
    """
    latest_load = df.filter(F.col(loaded_at_col) >= rule.horizon(start)).agg(
        F.max(loaded_at_col).alias("newest")
    )
    epoch_seconds = F.sequence(
        F.lit(int(start.timestamp())),
        F.lit(int(end.timestamp())),
        F.lit(int(interval.total_seconds())),
    )
    checked_at = F.timestamp_seconds("second")
    is_within_lookback = (
        F.datediff(utc_date(checked_at), utc_date(F.col("newest"))) < rule.lookback_days
    )
    checks = latest_load.withColumn("second", F.explode(epoch_seconds)).select(
        checked_at.alias("checked_at"),
        F.when(is_within_lookback, F.col("newest")).alias("max_loaded_at"),
    )
    return _with_freshness_status(checks, rule)


def _with_freshness_status(checks: DataFrame, rule: FreshnessRule) -> DataFrame:
    age_seconds = seconds_between(F.col("max_loaded_at"), F.col("checked_at"))
    status = (
        F.when(age_seconds <= rule.warn_after.total_seconds(), PASS)
        .when(age_seconds <= rule.error_after.total_seconds(), WARN)
        .otherwise(ERROR)
    )
    return checks.withColumns({"age_seconds": age_seconds, "status": status})
