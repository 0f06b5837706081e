"""Approximate aggregations using fixed-size sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MERGE_GROUPS = 256


def find_frequent_items(
    df: DataFrame, column: str, share: float, tolerance: float
) -> DataFrame:
    """Return values found in at least ``share`` of the non-null rows, with their ``estimate`` and the exact ``total``.

    Estimates are accurate to ``tolerance / 2`` times the total, so there are no false negatives, and no value more
    than ``tolerance`` below ``share`` is reported. Memory use depends only on the tolerance. The per-task
    frequent-items sketches are merged in two stages, so no single task has to read them all.
    """
    # A sketch with m counters has a maximum error of 3.5 / m times the row count.
    num_counters = F.lit(math.ceil(7 / tolerance))
    threshold = share - tolerance / 2
    partial_sketches = (
        df.filter(F.col(column).isNotNull())
        .select(column, (F.spark_partition_id() % _MERGE_GROUPS).alias("group"))
        .groupBy("group")
        .agg(
            F.call_function("approx_top_k_accumulate", column, num_counters).alias(
                "sketch"
            ),
            F.count("*").alias("total"),
        )
    )
    # Spark fails when combining zero sketches. Grouping by a constant yields no groups for empty input.
    merged_sketch = partial_sketches.groupBy(F.lit(True)).agg(
        F.call_function("approx_top_k_combine", "sketch", num_counters).alias("sketch"),
        F.sum("total").alias("total"),
    )
    candidates = F.call_function(
        "approx_top_k_estimate", "sketch", F.lit(math.ceil(1 / (share - tolerance)))
    )
    return (
        merged_sketch.select(F.inline(candidates), "total")
        .filter(F.col("count") >= threshold * F.col("total"))
        .select(F.col("item").alias(column), F.col("count").alias("estimate"), "total")
    )
