"""Helpers for mitigating data skew caused by hot keys.

Aggregations need no special handling, as Spark partially aggregates before the shuffle. Use ``salted_join`` for raw
rows. Joins of already distinct rows rely on adaptive query execution (AQE), with ``aggregate_by_key`` preparing the
other side. Window partitions cannot be split, so ``hot_keys`` finds the keys that must be processed separately.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.storage import materialize, unique_name

HOT_KEY_ROWS_SETTING = "spark.tallylake.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000
# Sample fraction for hot key detection, and the minimum count a key needs in the sample to be salted. Sampling only
# affects partitioning: an unsalted key is still joined in full.
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLE_COUNT = 50
_MAX_SALTED_KEYS = 1000


class KeySample:
    """A sample of a table's key columns, reused to detect hot keys across multiple joins.

    The table is scanned once, on first use, and not at all if every join can be broadcast.
    """

    def __init__(self, table: DataFrame, *keys: str) -> None:
        self._keys = table.select(*keys)

    @cached_property
    def rows(self) -> DataFrame:
        """The materialized sample."""
        return materialize(_sample(self._keys), "key_sample")

    def hot_filter(self, key: str) -> Column | None:
        """Return a non-nullable predicate for the ``key`` values that ``salted_join`` would salt, or ``None``."""
        key_hash = F.xxhash64(F.col(key).try_cast(self._keys.schema[key].dataType))
        num_partitions = int(
            self._keys.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        hot_hashes = _find_skewed_values(self, key_hash, num_partitions)
        return key_hash.isin(*hot_hashes) if hot_hashes else None


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    left_like: DataFrame | KeySample | None = None,
    right_repeats: bool = False,
    may_broadcast: bool = True,
) -> DataFrame:
    """Run ``left.join(right, keys, how)`` for inner and left joins, salting hot keys across all shuffle partitions.

    AQE detects skew by compressed size, so it misses large numbers of identical rows. This function uses row counts
    instead. Rows with a hot key are salted with their source partition ID, which distributes even identical rows and
    is stable across task retries. Matching rows on the other side are replicated for every salt value. All other
    rows, and joins with a table small enough to broadcast, are unaffected.

    ``left_like`` is a cheaper DataFrame to sample instead of ``left``, such as its input before an earlier join, or a
    ``KeySample`` of one. ``right_repeats`` also detects hot keys on the right side and requires an inner join.
    If ``may_broadcast`` is false, both sides are shuffled regardless of estimated size, so neither is collected.
    """
    if how not in (
        ("inner",) if right_repeats else ("inner", "left", "left_semi", "left_anti")
    ):
        raise ValueError(f"This {how} join cannot be salted")
    keys = list(keys)
    if not may_broadcast:
        right = right.hint("merge")
    elif is_broadcastable(right):
        return left.join(right, keys, how)
    num_salts = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = F.xxhash64(
        *[F.col(key).try_cast(left.schema[key].dataType) for key in keys]
    )
    left_hot = _find_skewed_values(
        left if left_like is None else left_like, key_hash, num_salts
    )
    right_hot = (
        _find_skewed_values(right, key_hash, num_salts) - left_hot
        if right_repeats
        else set()
    )
    if not left_hot and not right_hot:
        return left.join(right, keys, how)

    salt_column = unique_name("_salt")

    def add_salt(df: DataFrame, to_salt: set[int], to_replicate: set[int]) -> DataFrame:
        salt = F.when(
            key_hash.isin(*to_salt), F.spark_partition_id() % num_salts
        ).otherwise(0)
        all_salts = F.when(
            key_hash.isin(*to_replicate), F.sequence(F.lit(0), F.lit(num_salts - 1))
        )
        return df.withColumn(
            salt_column,
            F.explode(all_salts.otherwise(F.array(salt))) if to_replicate else salt,
        )

    joined = add_salt(left, left_hot, right_hot).join(
        add_salt(right, right_hot, left_hot), [*keys, salt_column], how
    )
    return joined.drop(salt_column)


def hide_partitioning(df: DataFrame, *keys: str) -> DataFrame:
    """Return the same rows with their partitioning on ``keys`` hidden from the query planner.

    AQE splits a skewed join only if both sides come directly from a shuffle and no downstream operator relies on the
    join's partitioning. Apply this between a join and an operator on the same keys to keep that optimization possible.
    """
    return df.withColumns({key: F.greatest(key, key) for key in keys})


def aggregate_by_key(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate to one row per key, hiding the partitioning so that AQE can optimize a join with a skewed table."""
    aggregated = (
        df.groupBy(*keys).agg(*aggregates)
        if aggregates
        else df.select(*keys).distinct()
    )
    return hide_partitioning(aggregated, *keys)


def hot_key_rows(spark: SparkSession) -> int:
    """Return the row count above which a key is considered too large for a single task."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def hot_keys(
    df: DataFrame, keys: Sequence[str], threshold: int | None = None
) -> DataFrame | None:
    """Return the keys with more than ``threshold`` rows, or ``None`` if there are none.

    The result is materialized rather than collected, so Spark uses its actual size to decide whether to broadcast it.
    """
    threshold = threshold or hot_key_rows(df.sparkSession)
    hot_keys_df = materialize(
        df.groupBy(*keys).count().filter(F.col("count") > threshold).select(*keys),
        "hot_keys",
    )
    return None if hot_keys_df.isEmpty() else hot_keys_df


def split_by_keys(df: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the rows whose key is in ``keys_df`` and all remaining rows."""
    keys = keys_df.columns
    matched_df, unmatched_df = (
        df.join(keys_df, keys, how).select(*df.columns)
        for how in ("left_semi", "left_anti")
    )
    return hide_partitioning(matched_df, *keys), hide_partitioning(unmatched_df, *keys)


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the total size of a DataFrame's source tables is within the session's broadcast threshold."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    size_bytes = sum(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )
    return (
        size_bytes
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _sample(source: DataFrame | KeySample) -> DataFrame:
    return (
        source.rows
        if isinstance(source, KeySample)
        else source.sample(_SAMPLE_FRACTION, seed=0)
    )


def _find_skewed_values(
    source: DataFrame | KeySample, key_hash: Column, num_partitions: int
) -> set[int]:
    """Return the key hashes that would each fill at least half of an average partition, estimated from a sample."""
    counts = _sample(source).select(key_hash.alias("value")).rollup("value").count()
    frequent = counts.filter(F.col("count") >= _MIN_SAMPLE_COUNT).orderBy(
        F.desc("count")
    )
    value_counts = dict(frequent.take(_MAX_SALTED_KEYS + 1))
    total = value_counts.pop(None, 0)
    return {
        value
        for value, count in value_counts.items()
        if 2 * num_partitions * count >= total
    }
