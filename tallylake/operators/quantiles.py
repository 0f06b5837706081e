"""Exact order statistics for groups of any size."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.operators.skew import hide_partitioning
from tallylake.storage import materialize

NUM_VALUE_BUCKETS = 1000


def order_statistics(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    ranks_fn: Callable[[Column], Sequence[Column]],
) -> DataFrame:
    """Return the values at the requested ranks of each group, without sorting any group in full.

    ``ranks_fn`` maps a group's non-null count to the target ranks (1-based, ascending). The result contains the keys
    (which must not be null), ``position`` (the 0-based index into the target ranks) and the value.

    The distinct values are split into buckets of roughly equal size. Cumulative row counts identify the bucket that
    contains each rank, and only that bucket is sorted. Bucket boundaries are approximate but do not affect the result.
    """
    value_counts = (
        rows.filter(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.count("*").alias("_rows"))
    )
    value_counts = _with_value_bucket(materialize(value_counts, "value_counts"), value)

    window = Window.partitionBy(*keys)
    bucket_counts = (
        value_counts.groupBy(*keys, "_range")
        .agg(F.sum("_rows").alias("_size"))
        .withColumns(
            {
                "_through": F.sum("_size").over(window.orderBy("_range")),
                "_total": F.sum("_size").over(window),
            }
        )
    )
    target_ranks = (
        bucket_counts.select(
            "*",
            F.posexplode(F.array(*ranks_fn(F.col("_total")))).alias(
                "position", "_rank"
            ),
        )
        .withColumn("_rank", F.col("_rank") - F.col("_through") + F.col("_size"))
        .filter(F.col("_rank").between(1, F.col("_size")))
        .select(*keys, "_range", "position", "_rank")
    )
    cumulative_count = F.sum("_rows").over(
        Window.partitionBy(*keys, "position").orderBy(value)
    )
    return (
        value_counts.join(target_ranks, [*keys, "_range"])
        .withColumn("_seen", cumulative_count)
        .filter(
            F.col("_rank").between(F.col("_seen") - F.col("_rows") + 1, F.col("_seen"))
        )
        .select(*keys, "position", value)
    )


def with_median(
    rows: DataFrame, keys: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Add the exact median of ``value`` within each row's group. Suited to groups too large for a window function."""
    middle_values = order_statistics(
        rows.select(*keys, value.alias(name)),
        keys,
        name,
        lambda n: [F.shiftright(n + 1, 1), F.shiftright(n, 1) + 1],
    )
    medians = materialize(
        middle_values.groupBy(*keys).agg(F.avg(name).alias(name)), "medians"
    )
    return hide_partitioning(rows.join(medians, list(keys), "left"), *keys)


def _with_value_bucket(value_counts: DataFrame, value: str) -> DataFrame:
    value_counts = value_counts.withColumn("_number", F.col(value).cast("double"))
    probabilities = [i / NUM_VALUE_BUCKETS for i in range(1, NUM_VALUE_BUCKETS)]
    quantiles = value_counts.agg(
        F.percentile_approx(
            "_number", F.expr(f"array({', '.join(map(str, probabilities))})")
        )
    ).first()[0]
    splits = sorted(
        {
            -math.inf,
            0.0,
            math.inf,
            *(quantile for quantile in quantiles or [] if math.isfinite(quantile)),
        }
    )
    return Bucketizer(
        splits=splits, inputCol="_number", outputCol="_range", handleInvalid="keep"
    ).transform(value_counts)
