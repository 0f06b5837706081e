"""Permissive CSV parsing with one record per line.

Spark's CSV reader drops tab-only lines, ends a record at a bare carriage return and fails on too many fields. This
module reads files as text lines, so each non-blank line yields exactly one row, whether from a file or from a table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.functions.evaluation import evaluate_once
from tallylake.functions.text import split_csv_line

LINE_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}


def read_csv(spark: SparkSession, path: str, columns: Iterable[str]) -> DataFrame:
    """Recursively read the CSV files under ``path`` into string columns. Each file must start with a header."""
    return parse_csv_records(spark.read.options(**LINE_OPTIONS).text(path), columns)


def parse_csv_records(
    lines_df: DataFrame, columns: Iterable[str], *metadata_columns: Column
) -> DataFrame:
    """Parse CSV records from a batch or streaming text source, adding ``metadata_columns`` from the file metadata."""
    first_split_id = F.when(
        F.col("_metadata.file_block_start") == 0, F.xxhash64("_metadata.file_path")
    ).otherwise(0)
    tagged_df = lines_df.select(
        first_split_id.alias("_opening"), "value", *metadata_columns
    )
    data_df = tagged_df.mapInArrow(_drop_headers, tagged_df.drop("_opening").schema)
    line = F.when(
        F.col("value").endswith("\r"), F.left("value", F.length("value") - 1)
    ).otherwise(F.col("value"))
    return with_csv_fields(data_df.filter(~is_blank(line)), line, columns).drop("value")


def is_blank(line: Column) -> Column:
    """Return whether a line is empty or contains only spaces."""
    return F.trim(line) == ""


def with_csv_fields(
    lines_df: DataFrame, line: Column, columns: Iterable[str]
) -> DataFrame:
    """Add the fields of ``line`` as columns by position. Empty and missing fields are null; extra ones are ignored."""
    fields = [
        F.nullif(F.get("_fields", index), F.lit("")).alias(name)
        for index, name in enumerate(columns)
    ]
    return lines_df.withColumn("_fields", evaluate_once(split_csv_line(line))).select(
        *lines_df.columns, *fields
    )


def _drop_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the first line of each file's first split. Spark has no built-in function for line numbers within a file."""
    previous_id = 0
    for batch in batches:
        split_ids = np.concatenate(([previous_id], batch["_opening"].to_numpy()))
        previous_id = split_ids[-1]
        yield batch.drop_columns("_opening").filter(
            (split_ids[1:] == 0) | (split_ids[1:] == split_ids[:-1])
        )
