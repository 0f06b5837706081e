"""Helpers for creating, combining and filtering DataFrames."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallylake.sources.schemas import to_ddl


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def all_not_null(*columns: str) -> Column:
    """Build a predicate that all columns are non-null. Unlike ``dropna``, it is pushed down to the scan."""
    return reduce(operator.and_, (F.col(name).isNotNull() for name in columns))


def create_literal_df(
    spark: SparkSession, columns: Mapping[str, str], rows: Sequence[Sequence]
) -> DataFrame:
    """Create a small DataFrame, such as a run log, from local values without requiring a Python worker."""
    schema = StructType.fromDDL(to_ddl(columns))
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    ).coalesce(1)


def create_empty_df(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .selectExpr(
            *[
                f"CAST(NULL AS {data_type}) AS `{name}`"
                for name, data_type in columns.items()
            ]
        )
        .limit(0)
    )
