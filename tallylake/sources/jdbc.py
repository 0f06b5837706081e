"""Database connections and parallel extraction over JDBC."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.storage import new_scratch_path

SETTINGS_PREFIX = "spark.tallylake.jdbc."
_HISTOGRAM_BINS = 1024
# Enough refinement passes to narrow the full 64-bit range down to single values.
_HISTOGRAM_DEPTH = 7


@dataclass(frozen=True)
class Database:
    """A JDBC URL and Spark JDBC ``options``, such as ``user`` and ``password``. All are excluded from ``repr``."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        if not (self.url or "").startswith("jdbc:"):
            raise ValueError("A database needs a url that starts with 'jdbc:'.")
        unset_options = sorted(
            name for name, value in self.options.items() if value is None
        )
        if unset_options:
            raise ValueError(
                f"Database settings without a value: {', '.join(unset_options)}"
            )

    @property
    def spark_options(self) -> dict[str, str]:
        """The options for Spark's JDBC reader and writer."""
        return {**self.options, "url": self.url}

    @classmethod
    def configured(cls, spark: SparkSession) -> Database:
        """The database named by ``spark.tallylake.jdbc.url``. Other settings with that prefix are its options."""
        options = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        if "url" not in options:
            raise ValueError(f"Set {SETTINGS_PREFIX}url to name a database.")
        return cls(options.pop("url"), options)

    @classmethod
    def from_session(cls, spark: SparkSession) -> Database:
        """Return the configured database, falling back to a new embedded one."""
        return (
            cls.configured(spark)
            if spark.conf.get(f"{SETTINGS_PREFIX}url", None)
            else cls.embedded(spark)
        )

    @classmethod
    def embedded(cls, spark: SparkSession) -> Database:
        """Return a new Derby database embedded in the driver JVM. It opens no port, so it works only in local mode."""
        scratch_uri = urlparse(new_scratch_path(spark, "database"))
        if spark.sparkContext.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Executors cannot reach an embedded database. Set {SETTINGS_PREFIX}url."
            )
        # Prevent Derby from writing its log to the working directory.
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        subprotocol = "directory" if scratch_uri.scheme in ("", "file") else "memory"
        return cls(f"jdbc:derby:{subprotocol}:{scratch_uri.path};create=true")


def read_jdbc(
    spark: SparkSession,
    database: Database,
    table: str,
    columns: Mapping[str, str],
    partition_column: str | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
    high_watermark: tuple[str, int | datetime | None] | None = None,
) -> DataFrame:
    """Read a database table and cast its columns to the declared types.

    With a numeric ``partition_column``, the table is read in about ``num_partitions`` parallel ranges. The outer ranges
    are unbounded and nulls have their own partition, so every row is read exactly once regardless of the boundaries.

    ``high_watermark`` is a ``(column, cursor)`` pair for incremental reads. Unless the cursor is ``None``, the filter
    ``column > cursor`` is pushed down to the database, and partitions are balanced over the matching rows.
    """
    dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(database.url)
    if high_watermark and high_watermark[1] is not None:
        cursor_column, cursor = high_watermark
        if isinstance(cursor, datetime):
            instant = spark._jvm.java.time.OffsetDateTime.parse(
                cursor.isoformat()
            ).toInstant()
            cursor = dialect.compileValue(
                getattr(spark._jvm.java.sql.Timestamp, "from")(instant)
            )
        table = f"(SELECT * FROM {table} WHERE {dialect.quoteIdentifier(cursor_column)} > {cursor}) newer"
    predicates = None
    if partition_column:
        column = dialect.quoteIdentifier(partition_column)
        bounds = _compute_partition_bounds(
            spark,
            database,
            table,
            column,
            num_partitions or spark.sparkContext.defaultParallelism,
        )
        lower_clauses = [
            f"{column} IS NOT NULL",
            *[f"{column} >= {bound}" for bound in bounds],
        ]
        upper_clauses = [*[f" AND {column} < {bound}" for bound in bounds], ""]
        predicates = [
            f"{column} IS NULL",
            *map(operator.add, lower_clauses, upper_clauses),
        ]
    properties = {
        name: str(value)
        for name, value in {"fetchsize": fetch_size, **database.options}.items()
    }
    df = spark.read.jdbc(
        database.url, table, predicates=predicates, properties=properties
    )
    return df.select(
        *[
            F.col(name).cast(data_type).alias(name)
            for name, data_type in columns.items()
        ]
    )


def _compute_partition_bounds(
    spark: SparkSession,
    database: Database,
    table: str,
    column: str,
    num_partitions: int,
) -> list[float]:
    """Return boundaries that split a column into ranges with roughly equal row counts.

    With equal-width ranges, one outlier ID could skew all other rows into a single partition. Instead, the database
    computes a histogram, and each refinement pass subdivides all oversized bins in a single query.
    """

    def query_bins(source: str, group_by: str = "") -> list[tuple]:
        query = f"SELECT MIN({column}) AS lo, MAX({column}) AS hi, COUNT({column}) AS n FROM {source} {group_by}"
        return sorted(
            spark.read.format("jdbc")
            .options(**database.spark_options, query=query)
            .load()
            .collect()
        )

    def refine_bins(oversized_bins: list[tuple]) -> list[tuple]:
        spans = [
            (f"{column} BETWEEN {low} AND {high}", _bin_width(high - low))
            for low, high, _ in oversized_bins
        ]
        span_cases = " ".join(
            f"WHEN {predicate} THEN {index}"
            for index, (predicate, _) in enumerate(spans)
        )
        bin_cases = " ".join(
            f"WHEN {predicate} THEN FLOOR({column} / {width})"
            for predicate, width in spans
        )
        span_filter = " OR ".join(predicate for predicate, _ in spans)
        subquery = f"SELECT {column}, CASE {span_cases} END AS span_no, CASE {bin_cases} END AS bar FROM {table} WHERE {span_filter}"
        return query_bins(f"({subquery}) bars", "GROUP BY span_no, bar")

    bins = query_bins(table)
    target_rows = bins[0][2] // num_partitions + 1
    for _ in range(_HISTOGRAM_DEPTH):
        if oversized_bins := [
            (low, high, count)
            for low, high, count in bins
            if count > target_rows and low < high
        ]:
            bins = sorted(
                [
                    *(bin_ for bin_ in bins if bin_ not in oversized_bins),
                    *refine_bins(oversized_bins),
                ]
            )
    bounds, running_count = [], 0
    for low, _, count in bins:
        if running_count >= target_rows:
            bounds.append(low)
            running_count = 0
        running_count += count
    return bounds


def _bin_width(span: float) -> float:
    return (
        span / _HISTOGRAM_BINS
        if isinstance(span, float)
        else span // _HISTOGRAM_BINS + 1
    )
