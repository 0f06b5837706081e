"""Cross-check jobs expressible in SQL against reference queries, on tables with nulls, duplicates and skewed keys."""

from __future__ import annotations

import pytest
from tallylake.plans.freshness import platform_freshness_report
from tallylake.plans.landing import feeds_landing_catch_up
from tallylake.plans.warehouse import retail_warehouse_build
from tallylake.retail import checks, products
from tallylake.retail import crosscheck_sql as retail_sql
from tallylake.streaming import orders
from tallylake.transactions import table
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    "spoil",
    [
        lambda df: df.withColumn("n_records", df.n_records + 1),
        lambda df: df.withColumn("n_records", df.n_records.cast("int")),
        lambda df: df.union(df.orderBy(df.order_id.desc()).limit(1)),
    ],
    ids=["value", "type", "extra row"],
)
def test_assert_matches_sql_detects_mismatches(spark, small_data, spoil):
    with pytest.raises(AssertionError):
        corrupted_df = spoil(checks.orders_duplicate_ids(spark, small_data))
        assert_matches_sql(corrupted_df, retail_sql.DUPLICATE_ORDER_IDS, small_data)
