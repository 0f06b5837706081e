"""Parquet and JSON readers, and file inventories for landing directories."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.operators.frames import create_literal_df, create_empty_df
from tallylake.sources.schemas import to_ddl
from tallylake.storage import (
    SUCCESS_MARKER,
    ensure_folder,
    list_files_recursive,
    new_scratch_path,
)

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_LISTING_BATCH_SIZE = 100_000


def read_parquet(
    spark: SparkSession, path: str | list[str], columns: Mapping[str, str]
) -> DataFrame:
    """Read Parquet files or directories with an explicit schema. An empty path list returns an empty DataFrame."""
    paths = path if isinstance(path, list) else [path]
    return (
        spark.read.schema(to_ddl(columns)).parquet(*paths)
        if paths
        else create_empty_df(spark, columns)
    )


def read_json_documents(
    spark: SparkSession, path: str | list[str], columns: Mapping[str, str]
) -> DataFrame:
    """Read multiline JSON files that each contain one object or one array of objects.

    ``columns`` may be a subset of the fields.
    """
    return (
        spark.read.schema(to_ddl(columns))
        .options(multiLine=True, encoding="UTF-8", **STRICT_JSON_OPTIONS)
        .json(path)
    )


def read_json_lines(
    spark: SparkSession, path: str | list[str], columns: Mapping[str, str]
) -> DataFrame:
    """Read JSON Lines files. Unlike multiline JSON, these are splittable across tasks."""
    return spark.read.schema(to_ddl(columns)).options(**STRICT_JSON_OPTIONS).json(path)


def build_file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list the files under ``root`` with ``path``, ``file_name``, ``size_bytes`` and ``modified_at``.

    File contents are not read. Only success markers and checksum files are excluded, whereas Spark's own listing also
    skips empty files and underscore-prefixed names. The listing is written to shared storage in bounded batches.
    """
    columns = {"path": "string", "size_bytes": "bigint", "millis": "bigint"}
    listing_path = new_scratch_path(spark, "listing")
    ensure_folder(spark, listing_path)
    files = list_files_recursive(spark, root)
    while batch := list(islice(files, _LISTING_BATCH_SIZE)):
        create_literal_df(spark, columns, batch).write.mode("append").parquet(
            listing_path
        )
    file_name = F.substring_index("path", "/", -1)
    files_df = read_parquet(spark, listing_path, columns).filter(
        (file_name != SUCCESS_MARKER) & ~file_name.like(".%.crc")
    )
    modified_at = F.timestamp_millis("millis").alias("modified_at")
    return files_df.select(
        "path", file_name.alias("file_name"), "size_bytes", modified_at
    )
