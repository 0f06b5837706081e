"""Load, inspect, query and maintain the transactions table."""

from __future__ import annotations

import logging
import re
from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.functions.money import MONEY, MONEY_TOTAL
from tallylake.functions.times import utc, utc_date
from tallylake.operators.frames import create_literal_df, union_all
from tallylake.operators.profile import preview
from tallylake.sinks.catalog import (
    Table,
    Warehouse,
    get_column_types,
    drop_table,
    ensure_namespace,
    list_namespaces,
    list_tables,
    table_location,
)
from tallylake.sinks.monthly import (
    DEFAULT_FILE_BYTES,
    PARTITION_SOURCE_PROPERTY,
    MonthlyTable,
)
from tallylake.sources.tables import read_raw
from tallylake.storage import materialize, new_scratch_path, unique_name
from tallylake.transactions.records import (
    ARCHIVE_TABLE,
    MAX_TEXT_LENGTH,
    RECORD_COLUMNS,
    exceeds_max_length,
    normalize_transactions,
    parse_lines,
)

log = logging.getLogger(__name__)

NAMESPACE = "dev"
TABLE_NAME = "transactions"
_TEXT = f"varchar({MAX_TEXT_LENGTH})"
TABLE_COLUMNS = {
    "customer_id": _TEXT,
    "product_purchased": _TEXT,
    "amount": MONEY,
    "payment_method": _TEXT,
    "transaction_status": _TEXT,
    "transaction_type": _TEXT,
    "dt": "date",
}
_DESCRIPTION_COLUMNS = {
    "ordinal": "int",
    "column_name": "string",
    "data_type": "string",
    "partitions_table": "boolean",
    "table_rows": "bigint",
    "table_location": "string",
}


def create_table(
    warehouse: Warehouse,
    name: str = TABLE_NAME,
    extra_columns: Mapping[str, str] | None = None,
) -> MonthlyTable:
    """Return the table, partitioned by the month of ``dt``, creating it and its namespace if they do not exist."""
    table_ref = warehouse.table(NAMESPACE, name)
    columns = {**TABLE_COLUMNS, **(extra_columns or {})}
    return MonthlyTable(
        warehouse.spark, table_ref.name, table_ref.folder, columns, "dt"
    ).create()


def load_transactions(
    warehouse: Warehouse, records_df: DataFrame, name: str = TABLE_NAME
) -> MonthlyTable:
    """Normalize and append records, routing those that exceed the text length limit to ``<name>_rejected``."""
    return _load(warehouse, name, records_df, suspects=records_df)


def load_archive(
    warehouse: Warehouse, lines_df: DataFrame, name: str = TABLE_NAME
) -> MonthlyTable:
    """Parse archived lines and load them as in ``load_transactions``. Only long lines are reparsed to find rejects."""
    long_lines_df = lines_df.filter(F.octet_length("line_text") > MAX_TEXT_LENGTH)
    return _load(
        warehouse, name, parse_lines(lines_df), suspects=parse_lines(long_lines_df)
    )


def describe_columns(table: MonthlyTable) -> DataFrame:
    """Return catalog metadata for each declared column, along with the table's row count and location."""
    spark = table.spark
    properties = dict(spark.sql(f"SHOW TBLPROPERTIES {table.name}").collect())
    column_types = get_column_types(spark, table.name)
    del column_types[table.month_column]
    table_metadata = (table.read().count(), table_location(spark, table.name))
    rows = [
        (
            ordinal,
            name,
            data_type,
            name == properties[PARTITION_SOURCE_PROPERTY],
            *table_metadata,
        )
        for ordinal, (name, data_type) in enumerate(column_types.items(), start=1)
    ]
    return create_literal_df(spark, _DESCRIPTION_COLUMNS, rows)


def build_period_report(
    table: MonthlyTable, start_date: date, end_date: date
) -> DataFrame:
    """Aggregate transaction count, distinct customers and amount in a date range by month, method, status and type."""
    return (
        table.read_period(start_date, end_date)
        .groupBy("dt_month", "payment_method", "transaction_status", "transaction_type")
        .agg(
            F.count("*").alias("transaction_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            total_amount(),
        )
    )


def deduplicate_months(table: MonthlyTable, months: Collection[str]) -> DataFrame:
    """Deduplicate the given month partitions and report every month's row count before and after."""
    before_df = materialize(
        table.read().groupBy("dt_month").agg(F.count("*").alias("rows_before")),
        "month_counts",
    )
    table.restate(months, lambda df: df.distinct())
    after_df = (
        table.read()
        .groupBy("dt_month")
        .agg(F.count("*").alias("rows_after"), total_amount())
    )
    is_restated = F.col("dt_month").isin(*months).eqNullSafe(True)
    report_df = _combine_monthly_reports(before_df, after_df)
    return report_df.select(
        "dt_month",
        is_restated.alias("restated"),
        "rows_before",
        "rows_after",
        "total_amount",
    )


def compact_and_report(
    table: MonthlyTable, file_bytes: int = DEFAULT_FILE_BYTES
) -> DataFrame:
    """Compact the table and report each month's row count, total amount, and file count before and after."""
    before_df = materialize(
        table.files().groupBy("dt_month").agg(F.count("*").alias("files_before")),
        "file_counts",
    )
    table.compact(file_bytes)
    files_after = F.count_distinct("_metadata.file_path").alias("files_after")
    after_df = (
        table.read()
        .groupBy("dt_month")
        .agg(F.count("*").alias("row_count"), total_amount(), files_after)
    )
    return _combine_monthly_reports(before_df, after_df).select(
        "dt_month", "row_count", "total_amount", "files_before", "files_after"
    )


def expire_and_report(
    table: MonthlyTable, cutoff_month: str, unused_files_table: Table
) -> DataFrame:
    """Expire partitions before ``cutoff_month``, save the list of unused files, and return a per-month report."""
    if not re.fullmatch(r"\d{4}-\d\d", cutoff_month):
        raise ValueError(f"A month is written yyyy-MM, not {cutoff_month!r}")
    before_df = materialize(
        table.read().groupBy("dt_month").agg(F.count("*").alias("rows_before")),
        "month_counts",
    )
    table.expire(cutoff_month)
    after_df = (
        table.read()
        .groupBy("dt_month")
        .agg(F.count("*").alias("rows_after"), total_amount())
    )
    unused_by_month = unused_files_table.replace(table.unused_files()).groupBy(
        "dt_month"
    )
    report_df = _combine_monthly_reports(
        before_df,
        after_df,
        unused_by_month.agg(
            F.count("*").alias("files"), F.sum("size_bytes").alias("bytes")
        ),
    )
    return report_df.filter(F.col("rows_before").isNotNull()).select(
        "dt_month",
        (F.col("dt_month") < cutoff_month).eqNullSafe(True).alias("expired"),
        "rows_before",
        F.zeroifnull("rows_after").alias("rows_after"),
        "total_amount",
        F.zeroifnull("files").alias("unused_files"),
        F.zeroifnull("bytes").alias("unused_bytes"),
    )


def total_amount() -> Column:
    """Return an aggregate expression for the exact sum of ``amount``."""
    return F.sum("amount").cast(MONEY_TOTAL).alias("total_amount")


def lakehouse_table_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create, load, list, describe and drop a transactions table in namespace ``dev``, and return its description."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "lakehouse"))
    name = unique_name(TABLE_NAME)
    # The namespace outlives this run, so it must not be located in the run's scratch directory.
    ensure_namespace(spark, NAMESPACE)
    try:
        table = load_archive(warehouse, read_raw(spark, data_dir, ARCHIVE_TABLE), name)
        log.info(
            "Namespaces: %s; tables in %s: %s",
            list_namespaces(spark),
            NAMESPACE,
            list_tables(spark, NAMESPACE),
        )
        description_df = describe_columns(table)
    finally:
        for table_name in (name, f"{name}_rejected"):
            drop_table(spark, f"{NAMESPACE}.{table_name}")
    if name in list_tables(spark, NAMESPACE):
        raise RuntimeError(f"{table.name} is still listed after it was dropped")
    return description_df


def transactions_preview(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Load the transactions table and return ``count`` arbitrary rows without a full table scan."""
    return preview(
        _load_scratch_table(spark, data_dir).read().select(*TABLE_COLUMNS), count
    )


def transactions_table_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the transactions table and summarize the data files in each month partition."""
    return (
        _load_scratch_table(spark, data_dir)
        .files()
        .groupBy("dt_month")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.min("first_date").alias("min_dt"),
            F.max("last_date").alias("max_dt"),
            F.count("*").alias("file_count"),
            F.sum("file_size").alias("total_bytes"),
            F.sort_array(F.collect_list("file_path")).alias("file_paths"),
        )
    )


def transactions_period_report(
    spark: SparkSession,
    data_dir: str,
    *,
    start_date: date = date(2024, 11, 15),
    end_date: date = date(2025, 2, 14),
) -> DataFrame:
    """Load the transactions table and aggregate a date range, pruning month partitions outside it."""
    return build_period_report(
        _load_scratch_table(spark, data_dir), start_date, end_date
    )


def transactions_month_restatement(
    spark: SparkSession,
    data_dir: str,
    *,
    months: Collection[str] = ("2025-01", "2025-02", "2025-03"),
) -> DataFrame:
    """Load the transactions table and deduplicate the given month partitions, leaving the others untouched."""
    return deduplicate_months(_load_scratch_table(spark, data_dir), months)


def transactions_table_compaction(
    spark: SparkSession, data_dir: str, *, file_bytes: int = DEFAULT_FILE_BYTES
) -> DataFrame:
    """Load the archive in quarterly batches, then compact the small files late-arriving rows leave in old months."""
    table = _load_by_quarter(
        Warehouse.scratch(spark), read_raw(spark, data_dir, ARCHIVE_TABLE)
    )
    return compact_and_report(table, file_bytes)


def transactions_table_retention(
    spark: SparkSession, data_dir: str, *, cutoff_month: str = "2024-07"
) -> DataFrame:
    """Load and compact the transactions table, expire old partitions, and list the files that can be reclaimed."""
    warehouse = Warehouse.scratch(spark)
    table = _load_by_quarter(warehouse, read_raw(spark, data_dir, ARCHIVE_TABLE))
    table.compact()
    return expire_and_report(
        table, cutoff_month, warehouse.table(NAMESPACE, f"{TABLE_NAME}_unused_files")
    )


def _load_by_quarter(warehouse: Warehouse, lines_df: DataFrame) -> MonthlyTable:
    landed_at = F.col("landed_at")
    quarters = (
        lines_df.select(F.trunc(utc_date(landed_at), "quarter")).distinct().collect()
    )
    for (first_day,) in sorted(quarters):
        year_offset, month_index = divmod(first_day.month + 2, 12)
        start = utc(first_day.year, first_day.month, 1)
        end = utc(first_day.year + year_offset, month_index + 1, 1)
        load_archive(
            warehouse, lines_df.filter((landed_at >= start) & (landed_at < end))
        )
    return create_table(warehouse)


def _load(
    warehouse: Warehouse, name: str, records_df: DataFrame, suspects: DataFrame
) -> MonthlyTable:
    table = create_table(warehouse, name)
    warehouse.table(NAMESPACE, f"{name}_rejected").append(
        suspects.filter(exceeds_max_length()).select(*RECORD_COLUMNS)
    )
    table.append(normalize_transactions(records_df.filter(~exceeds_max_length())))
    return table


def _load_scratch_table(spark: SparkSession, data_dir: str) -> MonthlyTable:
    return load_archive(
        Warehouse.scratch(spark), read_raw(spark, data_dir, ARCHIVE_TABLE)
    )


def _combine_monthly_reports(*report_dfs: DataFrame) -> DataFrame:
    """Merge per-month reports into one row per ``dt_month``, including the null month."""
    union_df = union_all(report_dfs)
    return union_df.groupBy("dt_month").agg(
        *[F.max(name).alias(name) for name in union_df.columns if name != "dt_month"]
    )
