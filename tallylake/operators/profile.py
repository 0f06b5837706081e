"""Data profiling: row counts, null counts, value ranges and distinct counts."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.times import utc_date
from tallylake.operators.frames import create_literal_df, union_all


def preview(df: DataFrame, num_rows: int = 10) -> DataFrame:
    """Return up to ``num_rows`` arbitrary rows. There is no sort, so the scan can stop early."""
    return df.limit(num_rows)


def column_summary(df: DataFrame, column: str) -> DataFrame:
    """Aggregate ``row_count``, ``filled_rows``, ``null_rows``, ``min_value`` and ``max_value`` in a single pass."""
    return df.agg(
        F.count("*").alias("row_count"),
        F.count(column).alias("filled_rows"),
        (F.count("*") - F.count(column)).alias("null_rows"),
        F.min(column).alias("min_value"),
        F.max(column).alias("max_value"),
    )


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each table's columns: row, null and exact distinct counts, plus the UTC date range of temporal columns.

    A ``count(distinct)`` per column would duplicate every full-width row once per column. Instead, columns of the
    same type are unpivoted into narrow (slot, value) rows, which are partially aggregated before the shuffle.
    """
    columns = [
        (table, name, data_type)
        for table, df in tables.items()
        for name, data_type in df.dtypes
    ]
    columns_by_type = defaultdict(lambda: defaultdict(list))
    for column_id, (table, name, data_type) in enumerate(columns):
        columns_by_type[data_type][table].append(
            tables[table][name].alias(str(column_id))
        )
    summaries = [
        _summarise_cells(
            union_all(
                tables[table].unpivot([], columns_by_table[table], "slot", "value")
                for table in columns_by_table
            ),
            data_type,
        )
        for data_type, columns_by_table in columns_by_type.items()
    ]
    lookup_rows = [
        (str(column_id), table, name)
        for column_id, (table, name, _) in enumerate(columns)
    ]
    lookup_schema = dict.fromkeys(("slot", "table_name", "column_name"), "string")
    profile = create_literal_df(
        summaries[0].sparkSession, lookup_schema, lookup_rows
    ).join(union_all(summaries), "slot", "left")
    return profile.drop("slot").fillna(0)


def _summarise_cells(unpivoted_df: DataFrame, data_type: str) -> DataFrame:
    value = F.col("value")
    date = {"date": value, "timestamp": utc_date(value)}.get(
        data_type, F.lit(None).cast("date")
    )
    return (
        unpivoted_df.groupBy("slot", "value")
        .count()
        .groupBy("slot")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(value.isNull(), F.col("count"))).alias("null_count"),
            F.count(value).alias("distinct_count"),
            F.min(date).alias("min_date"),
            F.max(date).alias("max_date"),
        )
    )
