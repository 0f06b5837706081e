"""Catalog tables partitioned by the month of a date column."""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from datetime import date
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.functions.times import month_label
from tallylake.sinks.catalog import validate_identifier, to_sql_literal, table_location
from tallylake.sources.files import build_file_inventory
from tallylake.sources.schemas import to_ddl
from tallylake.storage import absolute_path, ensure_folder, has_data, unique_name

DEFAULT_FILE_BYTES = 256 * 1024 * 1024
PARTITION_SOURCE_PROPERTY = "partitioned.by.month.of"
# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class MonthlyTable:
    """A single-writer table with an explicit schema, partitioned by a derived ``<date column>_month`` column.

    Partition values are ``yyyy-MM`` strings. Rows with a null date go to the null partition, represented by ``None``.
    """

    spark: SparkSession
    name: str
    folder: str
    columns: Mapping[str, str]
    date_column: str

    @property
    def month_column(self) -> str:
        """The name of the partition column."""
        return f"{self.date_column}_month"

    def create(self) -> MonthlyTable:
        """Create the table if missing. Reject a location that already has data, which would mix with new writes."""
        if self.spark.catalog.tableExists(self.name):
            return self
        if has_data(self.spark, self.folder):
            raise RuntimeError(
                f"{self.folder} holds data, but the catalog does not know the table {self.name}"
            )
        ensure_folder(self.spark, self.folder)
        self.spark.sql(
            f"CREATE TABLE {validate_identifier(self.name)} ({to_ddl({**self.columns, self.month_column: 'string'})}) "
            f"USING parquet PARTITIONED BY ({self.month_column}) LOCATION {to_sql_literal(self.folder)} "
            f"TBLPROPERTIES ({to_sql_literal(PARTITION_SOURCE_PROPERTY)} = {to_sql_literal(self.date_column)})"
        )
        return self

    def read(self) -> DataFrame:
        """Read the full table, including the partition column."""
        return self.spark.table(self.name)

    def read_period(self, start_date: date, end_date: date) -> DataFrame:
        """Read rows from ``start_date`` to ``end_date`` inclusive, pruning partitions outside the range."""
        partition_filter = F.col(self.month_column).between(
            start_date.isoformat()[:7], end_date.isoformat()[:7]
        )
        return self.read().filter(
            partition_filter & F.col(self.date_column).between(start_date, end_date)
        )

    def files(self) -> DataFrame:
        """Return the month, path, size, row count and date range of each data file."""
        return (
            self.read()
            .select(
                self.month_column,
                self.date_column,
                "_metadata.file_path",
                "_metadata.file_size",
            )
            .groupBy(self.month_column, "file_path", "file_size")
            .agg(
                F.count("*").alias("row_count"),
                F.min(self.date_column).alias("first_date"),
                F.max(self.date_column).alias("last_date"),
            )
        )

    def append(self, df: DataFrame) -> None:
        """Append rows to their partitions. Small partitions get one file and large ones are split across tasks."""
        self._by_month(df).write.insertInto(self.name)

    def complete_append(self, df: DataFrame, origin: str) -> None:
        """Resume an ``append`` of ``df`` that may have been interrupted at any point, inserting only missing rows.

        No other append may have written rows with the same values in the ``origin`` column.
        """
        months = [
            month
            for (month,) in df.select(month_label(F.col(self.date_column)))
            .distinct()
            .collect()
        ]
        if months:
            # The interrupted append may have written files to a partition not yet registered in the catalog.
            self._alter(f"ADD IF NOT EXISTS {' '.join(map(self._partition, months))}")
            self.spark.catalog.refreshTable(self.name)
            origins_df = df.select(origin).distinct()
            existing_df = (
                self.read()
                .filter(self._in_months(months))
                .join(origins_df, origin, "left_semi")
            )
            self.append(
                df.select(*self.columns).exceptAll(existing_df.select(*self.columns))
            )

    def expire(self, cutoff_month: str) -> None:
        """Empty all partitions before ``cutoff_month``. Their files stay in storage and appear in ``unused_files``."""
        expired_df = self.read().filter(F.col(self.month_column) < cutoff_month)
        if months := [
            month
            for (month,) in expired_df.select(self.month_column).distinct().collect()
        ]:
            self._swap_in(expired_df.limit(0), months)

    def unused_files(self) -> DataFrame:
        """Return the month, ``path`` and ``size_bytes`` of orphaned data files under the table location.

        These files were expired, replaced or left by an interrupted run. Call only when no write is in progress.
        """
        locations = {
            table_location(self.spark, self.name, self._partition(month))
            for month in self._months()
        }
        # Some catalogs URL-encode locations and others do not.
        active_paths = [
            absolute_path(self.spark, location)
            for location in locations | set(map(unquote, locations))
        ]
        partition_value = F.regexp_extract(
            "path", f"/{self.month_column}=([^/]*)/[^/]*$", 1
        )
        month = F.nullif(partition_value, F.lit(_NULL_PARTITION)).alias(
            self.month_column
        )
        files_df = build_file_inventory(self.spark, self.folder).filter(
            F.col("file_name").endswith(".parquet")
        )
        return files_df.filter(
            ~F.regexp_replace("path", "/[^/]*$", "").isin(active_paths)
        ).select(month, "path", "size_bytes")

    def restate(
        self,
        months: Collection[str | None],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the given months by applying ``transform``, which must not move rows between partitions."""
        current_df = self.read().filter(self._in_months(months))
        self._swap_in(
            transform(current_df).hint("rebalance", self.month_column), months
        )

    def compact(self, target_file_bytes: int = DEFAULT_FILE_BYTES) -> None:
        """Compact partitions that have more files than the target file size requires, without changing their rows."""
        partition_stats = (
            self.files()
            .groupBy(self.month_column)
            .agg(F.count("*"), F.sum("file_size"))
            .collect()
        )
        target_counts = {
            month: math.ceil(size / target_file_bytes)
            for month, _, size in partition_stats
        }
        months_to_compact = [
            month
            for month, file_count, _ in partition_stats
            if file_count > target_counts[month]
        ]
        if not months_to_compact:
            return
        file_counts = [target_counts[month] for month in months_to_compact]
        partition_values = F.lit([month or "" for month in months_to_compact])
        index = (
            F.array_position(partition_values, F.coalesce(self.month_column, F.lit("")))
            - 1
        )
        # Hashing file path and row index spreads even duplicate rows evenly, and is deterministic across task retries.
        row_hash = F.xxhash64("_metadata.file_path", "_metadata.row_index")
        file_id = F.get(F.lit([0, *accumulate(file_counts)]), index) + F.pmod(
            row_hash, F.get(F.lit(file_counts), index)
        )
        df = (
            self.read()
            .filter(self._in_months(months_to_compact))
            .withColumn("_file", file_id.cast("int"))
        )
        self._swap_in(
            df.repartitionById(sum(file_counts), "_file").drop("_file"),
            months_to_compact,
        )

    def _swap_in(self, df: DataFrame, months: Collection[str | None]) -> None:
        """Write partitions to a new location, then update the catalog. The swap is atomic per partition."""
        rewrite_path = f"{self.folder}/{unique_name('_rewrite')}"
        df.write.partitionBy(self.month_column).parquet(rewrite_path)
        existing_months = self._months()
        for month in (month for month in months if month in existing_months):
            # Point an emptied partition at an empty directory. If it were dropped, an append would restore its old files.
            partition_path = (
                f"{rewrite_path}/{self.month_column}={month or _NULL_PARTITION}"
            )
            ensure_folder(self.spark, partition_path)
            self._alter(
                f"{self._partition(month)} SET LOCATION {to_sql_literal(partition_path)}"
            )

    def _months(self) -> set[str | None]:
        return {
            self._month_of(name)
            for (name,) in self.spark.sql(
                f"SHOW PARTITIONS {validate_identifier(self.name)}"
            ).collect()
        }

    def _by_month(self, df: DataFrame) -> DataFrame:
        month = month_label(F.col(self.date_column)).alias(self.month_column)
        return df.select(*self.columns, month).hint("rebalance", self.month_column)

    def _in_months(self, months: Collection[str | None]) -> Column:
        month = F.col(self.month_column)
        predicate = month.isin([value for value in months if value is not None])
        return predicate | month.isNull() if None in months else predicate

    def _partition(self, month: str | None) -> str:
        return f"PARTITION ({self.month_column} = {to_sql_literal(month)})"

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {validate_identifier(self.name)} {clause}")

    @staticmethod
    def _month_of(partition_name: str) -> str | None:
        partition_value = partition_name.partition("=")[2]
        return None if partition_value == _NULL_PARTITION else partition_value
