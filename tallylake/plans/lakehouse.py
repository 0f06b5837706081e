"""Pipeline that ingests incoming CSV files into the transactions table."""

from __future__ import annotations

from tallylake.sinks.catalog import Warehouse
from tallylake.sinks.monthly import MonthlyTable
from tallylake.transactions.records import land_inbox_files
from tallylake.transactions.table import TABLE_NAME, load_transactions


def load_inbox_files(warehouse: Warehouse, inbox_dir: str) -> MonthlyTable:
    """Land all CSV files under ``inbox_dir`` as Parquet, then cast the records and append them to the table.

    Every call appends the entire inbox. For incremental ingestion, use ``streaming.transactions``.
    """
    landed = land_inbox_files(inbox_dir, warehouse.table("landing", TABLE_NAME))
    return load_transactions(warehouse, landed)
