"""Readers for raw tables, each stored in the data directory as a file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallylake.sources.files import read_parquet
from tallylake.sources.schemas import TABLES


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a raw table."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return read_parquet(spark, table_path(data_dir, table), TABLES[table])
