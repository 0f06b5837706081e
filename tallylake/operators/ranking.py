"""Row numbers for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.storage import materialize


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group. The keys must not be null, and ``order_by`` must leave no ties.

    A window function would sort each group in one task. Instead, a range-partitioned sort distributes a large group
    across many partitions. Rows are numbered per partition, then offset by the group's row count in earlier partitions.
    """
    position_cols = {
        "_slice": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(
        df.orderBy(*keys, *order_by).withColumns(position_cols), "sorted"
    )
    preceding_partitions = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        sorted_df.groupBy(*keys, "_slice")
        .agg(F.count("*").alias("_rows"), F.min("_place").alias("_first"))
        .withColumn(
            "_shift",
            F.coalesce(F.sum("_rows").over(preceding_partitions), F.lit(0))
            - F.col("_first"),
        )
    )
    row_number = F.col("_place") + F.col("_shift") + 1
    return sorted_df.join(offsets, [*keys, "_slice"]).select(
        *df.columns, row_number.alias(output_col)
    )
