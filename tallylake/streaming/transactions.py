"""Streaming ingestion of transaction files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.sinks.catalog import Warehouse
from tallylake.sources.streams import read_csv_stream
from tallylake.storage import ensure_folder, exists
from tallylake.streaming.job import BatchJob, cached
from tallylake.streaming.tables import AppendedBatches
from tallylake.transactions.records import (
    CSV_COLUMNS,
    RECORD_COLUMNS,
    to_records,
    exceeds_max_length,
    normalize_transactions,
)
from tallylake.transactions.table import create_table, total_amount

_LINEAGE_COLUMNS = {"source_file": "string"}


def read_inbox_stream(
    spark: SparkSession, inbox_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the transaction CSV files arriving under ``inbox_dir`` as a stream of raw fields."""
    return read_csv_stream(spark, inbox_dir, CSV_COLUMNS, files_per_batch)


class TransactionFileLoader(BatchJob):
    """Appends each input file exactly once to a month-partitioned table, tracking lineage in ``source_file``.

    Records that exceed the maximum text length are written to ``rejected``.
    """

    def __init__(
        self, warehouse: Warehouse, name: str = "delivered_transactions"
    ) -> None:
        self.table = create_table(warehouse, name, _LINEAGE_COLUMNS)
        super().__init__(warehouse.spark, f"{self.table.folder}_load")
        self.rejected = AppendedBatches(
            self.spark, f"{self.folder}/rejected", RECORD_COLUMNS | _LINEAGE_COLUMNS
        )

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        return to_records(raw_df)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        start_marker = f"{self.folder}/begun/{batch_id}"
        with cached(batch):
            self.rejected.add(batch.filter(exceeds_max_length()), batch_id)
            valid_df = normalize_transactions(batch.filter(~exceeds_max_length()))
            if exists(self.spark, start_marker):
                self.table.complete_append(valid_df, origin="source_file")
            else:
                ensure_folder(self.spark, start_marker)
                self.table.append(valid_df)
        # The batch is written in the stream's own SparkSession, so refresh the job session's stale file listing.
        self.spark.catalog.refreshTable(self.table.name)

    def read(self) -> DataFrame:
        """Return the loaded transactions."""
        return self.table.read()

    def summary(self) -> DataFrame:
        """Return the row count, source file count and total amount per month."""
        file_count = F.count_distinct("source_file").alias("source_files")
        return (
            self.read()
            .groupBy("dt_month")
            .agg(F.count("*").alias("row_count"), file_count, total_amount())
        )
