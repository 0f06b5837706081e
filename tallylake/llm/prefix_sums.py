"""Distributed prefix sums over arbitrarily large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_exclusive_prefix_sum(
    df: DataFrame,
    key: str,
    sort_key: Column,
    tiebreakers: Sequence[str],
    amount: Column,
) -> DataFrame:
    """Add ``before``: the sum of ``amount`` over the preceding rows with the same ``key``, which must not be null.

    Rows are ordered by ``sort_key``, a number spanning one or a few unit intervals, and then by ``tiebreakers``. Within
    a group, each unit interval is split into one range per shuffle partition. Each task sorts only its own ranges and
    adds the totals of the preceding ranges as an offset. ``df`` is read twice.
    """
    num_ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucketed = df.withColumn("_place", sort_key).withColumn(
        "_range", F.floor(F.col("_place") * num_ranges)
    )

    def sum_preceding(
        value: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum(value).over(window), F.lit(0))

    totals = bucketed.groupBy(key, "_range").agg(F.sum(amount).alias("_total"))
    offsets = totals.select(
        key, "_range", sum_preceding(F.col("_total"), [key], ["_range"]).alias("_start")
    )
    prefix_sum = F.col("_start") + sum_preceding(
        amount, [key, "_range"], ["_place", *tiebreakers]
    )
    return bucketed.join(offsets, [key, "_range"]).select(
        *df.columns, prefix_sum.alias("before")
    )
