"""Read, parse and profile transaction records.

Source data is read either from CSV files or from their archive, the ``transaction_lines`` table. Both produce the same
records, with the date as an unparsed string and the amount as a double.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.functions.money import to_money
from tallylake.functions.text import csv_field_count, parse_number
from tallylake.functions.times import parse_date
from tallylake.operators.profile import column_summary
from tallylake.operators.quality import check_not_null
from tallylake.sinks.catalog import Table
from tallylake.sources.csv import is_blank, read_csv, with_csv_fields
from tallylake.sources.files import build_file_inventory
from tallylake.sources.tables import read_raw

ARCHIVE_TABLE = "transaction_lines"
# Maps source CSV headers to column names.
HEADER_FIELDS = {
    "Customer ID": "customer_id",
    "Transaction Date": "transaction_date",
    "Product Purchased": "product_purchased",
    "Transaction Amount": "transaction_amount",
    "Payment Method": "payment_method",
    "Transaction Status": "transaction_status",
    "Transaction Type": "transaction_type",
}
CSV_COLUMNS = dict.fromkeys(HEADER_FIELDS, "string")
RECORD_COLUMNS = dict.fromkeys(HEADER_FIELDS.values(), "string") | {
    "transaction_amount": "double"
}
TEXT_COLUMNS = (
    "customer_id",
    "product_purchased",
    "payment_method",
    "transaction_status",
    "transaction_type",
)
MAX_TEXT_LENGTH = 128


def to_records(raw_df: DataFrame) -> DataFrame:
    """Rename the ``CSV_COLUMNS`` and parse the amount. A non-numeric amount becomes null; other fields are kept."""
    renamed_df = raw_df.withColumnsRenamed(HEADER_FIELDS)
    return renamed_df.withColumn(
        "transaction_amount", parse_number(F.col("transaction_amount"))
    )


def land_inbox_files(inbox_dir: str, landing_table: Table) -> DataFrame:
    """Overwrite the Parquet ``landing_table`` with the CSV records under ``inbox_dir`` and return its contents."""
    return landing_table.replace(
        to_records(read_csv(landing_table.spark, inbox_dir, CSV_COLUMNS))
    )


def build_delivery_inventory(spark: SparkSession, root_dir: str) -> DataFrame:
    """List the source files under ``root_dir`` with their size and the landing date parsed from their path.

    A file in a Spark-style ``file_name=...`` partition folder is listed under that partition value.
    """
    partition_value = F.regexp_extract("path", "/file_name=([^/]*)/", 1)
    decoded_name = F.url_decode(F.replace(partition_value, F.lit("+"), F.lit("%2B")))
    return build_file_inventory(spark, root_dir).select(
        F.coalesce(F.nullif(decoded_name, F.lit("")), "file_name").alias("file_name"),
        parse_date(F.regexp_extract("path", r".*[/=](\d{4}-\d\d-\d\d)/", 1)).alias(
            "landed_date"
        ),
        "size_bytes",
        "path",
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse archived CSV lines into records, keeping the input columns. Headers and blank lines are skipped."""
    return _split_fields(lines.filter(_is_record()))


def normalize_transactions(records: DataFrame) -> DataFrame:
    """Add the parsed date ``dt`` and the decimal ``amount``. Each is null if its source value is invalid."""
    return records.withColumns(
        {
            "dt": parse_date(F.col("transaction_date")),
            "amount": to_money(F.col("transaction_amount")),
        }
    )


def exceeds_max_length() -> Column:
    """Return a predicate that is true if any text column exceeds the table's length limit."""
    return F.greatest(F.lit(0), *map(F.length, TEXT_COLUMNS)) > MAX_TEXT_LENGTH


def profile_file_quality(lines: DataFrame) -> DataFrame:
    """Count the total, malformed, invalid and duplicate records in each file.

    Identical lines are grouped first, which counts the duplicates and avoids parsing the same line twice.
    """
    distinct_lines = lines.groupBy(
        "file_name", F.when(_is_record(), F.col("line_text")).alias("line_text")
    ).agg(F.count_if(_is_record()).alias("copies"))

    def count_records_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("copies")).otherwise(0))

    return (
        normalize_transactions(_split_fields(distinct_lines))
        .groupBy("file_name")
        .agg(
            F.sum("copies").alias("record_count"),
            count_records_if(
                csv_field_count(F.col("line_text")) != len(CSV_COLUMNS)
            ).alias("wrong_width_rows"),
            count_records_if(F.col("dt").isNull()).alias("undated_rows"),
            count_records_if(F.col("amount").isNull()).alias("no_amount_rows"),
            count_records_if(exceeds_max_length()).alias("overlong_rows"),
            (F.sum("copies") - F.count("line_text")).alias("repeated_rows"),
        )
    )


def transactions_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the transactions before loading: row count, counts with and without a valid date, and date range."""
    records = parse_lines(read_raw(spark, data_dir, ARCHIVE_TABLE))
    summary = column_summary(normalize_transactions(records), "dt")
    return summary.toDF("row_count", "dated_rows", "undated_rows", "min_dt", "max_dt")


def transactions_undated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the transactions whose date is missing or unparseable, including the raw date string."""
    records = parse_lines(read_raw(spark, data_dir, ARCHIVE_TABLE))
    undated_records = check_not_null(normalize_transactions(records), "dt")
    reason = F.when(F.col("transaction_date").isNull(), "missing").otherwise(
        "unreadable"
    )
    output_cols = [
        "customer_id",
        "transaction_date",
        "product_purchased",
        "transaction_amount",
    ]
    return undated_records.select(*output_cols, reason.alias("reason"))


def transactions_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per source file, the malformed lines and the values that would be lost in casting or loading."""
    return profile_file_quality(read_raw(spark, data_dir, ARCHIVE_TABLE))


def _is_record() -> Column:
    return (F.col("line_no") != 1) & ~is_blank(F.col("line_text"))


def _split_fields(lines: DataFrame) -> DataFrame:
    return to_records(with_csv_fields(lines, F.col("line_text"), CSV_COLUMNS))
