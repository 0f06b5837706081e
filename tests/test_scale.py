"""Tests for query plan properties that matter at scale: column pruning, predicate pushdown and skew handling."""

from __future__ import annotations

import re
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallylake.functions.times import utc
from tallylake.operators.quality import source_freshness
from tallylake.operators.skew import (
    HOT_KEY_ROWS_SETTING,
    KeySample,
    aggregate_by_key,
    salted_join,
)
from tallylake.retail import crosscheck_sql as retail_sql
from tallylake.retail.inventory import stock_at_order_time
from tallylake.retail.reports import category_month_rollup, top_products_per_category
from tallylake.retail.reviews import review_purchase_check
from tallylake.retail.sales import (
    SalesTables,
    build_daily_sales,
    build_order_details,
    aggregate_sales_by_day,
)
from tallylake.sensors.analytics import sensor_outlier_readings
from tallylake.sensors.crosscheck_sql import OUTLIER_READINGS
from tallylake.sources.schemas import RETAIL_TABLES
from tallylake.sources.tables import read_raw
from tests.support import (
    assert_matches_sql,
    get_executed_plan,
    collect_sorted_rows,
    run_sql,
    settings,
    write_tables,
)

# Lower Spark's thresholds so small tables are planned like large ones, without forcing skew join optimization.
SIMULATED_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
}
NO_BROADCAST_NO_AQE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": False,
}
SALES_ROW_COUNT = 30_000
# Hot key values assigned to one third of the order lines in each scenario.
SKEW_SCENARIOS = {
    "product": {"product_id": 1},
    "order": {"order_id": 1},
    "both": {"order_id": 1, "product_id": 1},
    "no_order": {"order_id": None},
}


def make_skewed_keys(spark, hot_key, num_rows=30_000):
    """Return a DataFrame with a single ``key`` column, set to ``hot_key`` in one third of the rows."""
    row_id = F.col("id")
    return spark.range(num_rows, numPartitions=32).select(
        F.when(row_id % 3 == 0, hot_key).otherwise(row_id).alias("key")
    )


def get_max_partition_share(df):
    partition_sizes = [
        count
        for _, count in collect_sorted_rows(df.groupBy(F.spark_partition_id()).count())
    ]
    return max(partition_sizes) / sum(partition_sizes)


def count_shuffled_rows(df):
    """Execute ``df`` and return the number of shuffle records written. It must be planned with AQE disabled."""

    def sum_shuffle_records(node):
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_total = sum(
            sum_shuffle_records(children.apply(index))
            for index in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def write_skewed_sales(output_dir, scenario):
    """Write skewed synthetic sales with some nulls. Order 1 appears on several dates, and product 1 in two categories."""
    order_dates = [(i, utc(2025, 1 + i % 3, 1)) for i in range(1000)]
    order_dates += [
        (1, day) for day in (utc(2025, 2, 1), utc(2025, 2, 2), utc(2025, 3, 1), None)
    ]
    product_categories = [(i, i % 40) for i in range(100)] + [(1, 1), (1, 2)]
    lines = [
        {"order_id": i // 29, "product_id": i % 101, "quantity": i % 5 or None}
        | {"unit_price": Decimal(i % 7) or None}
        | (SKEW_SCENARIOS[scenario] if i % 3 == 0 else {})
        for i in range(SALES_ROW_COUNT)
    ]
    return write_tables(
        output_dir,
        raw_orders=[
            {"order_id": order, "order_date": day, "status": "Completed"}
            for order, day in order_dates
        ],
        raw_order_items=lines,
        raw_products=[
            {"product_id": product, "category_id": category}
            for product, category in product_categories
        ],
        raw_categories=[
            {"category_id": key, "category_name": f"c{key}" if key else None}
            for key in range(40)
        ],
    )


@pytest.mark.parametrize(
    ("how", "copied"),
    [("inner", 1), ("left", 1), ("left", None), ("left_semi", 1), ("left_anti", -1)],
)
def test_salted_join_matches_unsalted_join_and_reduces_skew(spark, how, copied):
    left = make_skewed_keys(spark, copied)
    right = spark.range(40_000).select(
        (F.col("id") % 20_000).cast("int").alias("key"), "id"
    )
    with settings(
        spark, NO_BROADCAST_NO_AQE_CONF | {"spark.sql.shuffle.partitions": 32}
    ):
        unsalted = left.join(right, "key", how)
        salted = salted_join(left, right, ["key"], how)
        assert collect_sorted_rows(salted) == collect_sorted_rows(unsalted)
        assert get_max_partition_share(salted) < min(
            0.15, get_max_partition_share(unsalted) / 2
        )


def test_small_tables_are_shuffled_and_salted_when_broadcast_is_disabled(spark):
    left = make_skewed_keys(spark, 1)
    right = spark.range(30_000).toDF("key")
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        },
    ):
        joined = salted_join(left, right, ["key"], may_broadcast=False)
        assert "Broadcast" not in get_executed_plan(joined)
        assert collect_sorted_rows(joined) == collect_sorted_rows(
            left.join(right, "key")
        )
        assert get_max_partition_share(joined) < 0.15


def test_key_sample_detects_hot_keys_for_two_joins_in_one_scan(spark):
    scanned_rows = spark.sparkContext.accumulator(0)

    def count_scanned_rows(batches):
        for batch in batches:
            scanned_rows.add(len(batch))
            yield batch

    df = spark.range(60_000).selectExpr(
        "IF(id % 3 = 0, 1, id) AS a", "IF(id % 3 = 1, 2, id) AS b"
    )
    df = df.mapInArrow(count_scanned_rows, df.schema)
    key_sample, joined = KeySample(df, "a", "b"), df
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        for key in ("a", "b"):
            joined = salted_join(
                joined, spark.range(60_000).toDF(key), [key], left_like=key_sample
            )
        assert scanned_rows.value == 60_000
        assert (
            len(set(re.findall(r"_salt_[0-9a-f]{12}", get_executed_plan(joined)))) == 2
        )
        assert joined.count() == 60_000


def test_salting_handles_hot_keys_on_both_sides(spark):
    left = make_skewed_keys(spark, 1)
    right = make_skewed_keys(spark, 2)
    with settings(
        spark, NO_BROADCAST_NO_AQE_CONF | {"spark.sql.shuffle.partitions": 32}
    ):
        salted = salted_join(left, right, ["key"], right_repeats=True)
        assert collect_sorted_rows(salted) == collect_sorted_rows(
            left.join(right, "key")
        )
        assert get_max_partition_share(salted) < 0.15
    with pytest.raises(ValueError, match="cannot be salted"):
        salted_join(left, right, ["key"], "left", right_repeats=True)


def test_salted_partitioning_is_deterministic_after_executor_loss(spark):
    spark_env = spark.sparkContext._jsc.sc().env()
    with settings(spark, NO_BROADCAST_NO_AQE_CONF):
        salted = salted_join(
            make_skewed_keys(spark, 1),
            make_skewed_keys(spark, 2),
            ["key"],
            right_repeats=True,
        )
        with_partition_id = salted.withColumn("task", F.spark_partition_id())
        expected = sorted(with_partition_id.collect())
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        assert sorted(with_partition_id.collect()) == expected
        assert (
            with_partition_id._jdf.queryExecution()
            .toRdd()
            .outputDeterministicLevel()
            .toString()
            != "INDETERMINATE"
        )


def test_aggregate_by_key_allows_aqe_skew_join_unlike_plain_group_by(spark):
    df = make_skewed_keys(spark, 1).withColumn("noise", F.rand(1))
    count_expr = F.count("*").alias("count")
    with settings(spark, SIMULATED_SCALE_CONF):
        assert "skew=true" not in get_executed_plan(
            df.join(df.groupBy("key").agg(count_expr), "key")
        )
        assert "skew=true" in get_executed_plan(
            df.join(aggregate_by_key(df, ["key"], count_expr), "key")
        )


def test_salted_sales_joins_match_sql_and_prune_columns(spark, small_data, tmp_path):
    tables = {
        name: pq.read_table(f"{small_data}/{name}.parquet").to_pylist()
        for name in RETAIL_TABLES
    }
    order_ids = run_sql(
        f"SELECT DISTINCT order_id FROM ({retail_sql.SALES_LINES}) ORDER BY 1",
        small_data,
    )["order_id"]
    for name, order_id in zip(("raw_orders", "raw_order_items"), order_ids.to_pylist()):
        tables[name] += [
            next(row for row in tables[name] if row["order_id"] == order_id)
        ] * 10_000
    data_dir = write_tables(tmp_path, **tables)
    with settings(
        spark, NO_BROADCAST_NO_AQE_CONF | {"spark.sql.maxMetadataStringLength": 1000}
    ):
        sales = SalesTables.read(spark, data_dir)
        for mart in (
            build_daily_sales(build_order_details(sales)),
            aggregate_sales_by_day(sales.sold_lines()),
        ):
            plan = get_executed_plan(mart)
            assert (
                "_salt" in plan
                and "shipping_address" not in plan
                and "discount_amount" not in plan
            )
            assert_matches_sql(mart, retail_sql.DAILY_SALES, data_dir)


@pytest.mark.parametrize("crowd", list(SKEW_SCENARIOS))
def test_rollup_shuffles_order_lines_only_twice(spark, tmp_path, crowd):
    data_dir = write_skewed_sales(tmp_path, crowd)
    category_fanout_rows = SALES_ROW_COUNT // 3 if crowd == "product" else 0
    with settings(spark, NO_BROADCAST_NO_AQE_CONF):
        rollup = category_month_rollup(spark, data_dir)
        assert (
            count_shuffled_rows(rollup) < 2.2 * SALES_ROW_COUNT + category_fanout_rows
        )
        assert_matches_sql(rollup, retail_sql.CATEGORY_MONTH_TOTALS, data_dir)


@pytest.mark.parametrize("crowd", list(SKEW_SCENARIOS))
def test_top_products_shuffles_order_lines_only_once(spark, tmp_path, crowd):
    data_dir = write_skewed_sales(tmp_path, crowd)
    with settings(spark, NO_BROADCAST_NO_AQE_CONF):
        ranking = top_products_per_category(spark, data_dir)
        assert count_shuffled_rows(ranking) < 1.2 * SALES_ROW_COUNT
        assert_matches_sql(ranking, retail_sql.TOP_PRODUCTS, data_dir)


def test_sold_lines_with_mark_by_spreads_hot_order_across_partitions(spark, tmp_path):
    with settings(
        spark, NO_BROADCAST_NO_AQE_CONF | {"spark.sql.shuffle.partitions": 32}
    ):
        sales = SalesTables.read(spark, write_skewed_sales(tmp_path, "order"))
        assert (
            get_max_partition_share(
                sales.sold_lines("category_name", mark_by="category_name")
            )
            < 0.15
        )


@pytest.mark.parametrize(
    ("job", "sql", "hot_key_rows"),
    [
        (stock_at_order_time, retail_sql.STOCK_AT_ORDER_TIME, 200),
        (review_purchase_check, retail_sql.REVIEW_VERDICTS, 3),
        (sensor_outlier_readings, OUTLIER_READINGS, 150),
    ],
    ids=["stock", "reviews", "outliers"],
)
def test_hot_key_code_path_matches_sql(spark, rough_data, job, sql, hot_key_rows):
    with settings(spark, {HOT_KEY_ROWS_SETTING: hot_key_rows}):
        assert_matches_sql(job(spark, rough_data), sql, rough_data)


def test_sales_reports_prune_columns_push_down_filters_and_rank_before_shuffle(
    spark, small_data
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_executed_plan(top_products_per_category(spark, small_data))
    assert "EqualTo(status,Completed)" in plan
    assert (
        "ReadSchema: struct<order_id:bigint,product_id:bigint,quantity:int,unit_price:decimal(18,2)>"
        in plan
    )
    assert "shipping_address" not in plan and "description" not in plan
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_freshness_lookback_filter_is_pushed_down(spark, small_data):
    check = source_freshness(
        read_raw(spark, small_data, "raw_orders"), "created_at", utc(2025, 7, 1, 4)
    )
    assert "GreaterThanOrEqual(created_at" in get_executed_plan(check)
