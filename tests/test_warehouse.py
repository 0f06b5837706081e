from __future__ import annotations

from decimal import Decimal

import pytest

from tallylake.functions.times import utc
from tallylake.plans.warehouse import MODELS, build_models, check_warehouse
from tests.support import uri_to_path, collect_sorted_rows, write_tables

LOADED_AT = utc(2025, 1, 1)
RAW_SHOP_TABLES = {
    "raw_customers": [{"customer_id": 1}, {}],
    "raw_orders": [
        {
            "order_id": 1,
            "customer_id": 1,
            "status": "Completed",
            "order_date": LOADED_AT,
        }
    ],
    "raw_order_items": [
        {"order_id": 1, "product_id": 1, "quantity": 2, "unit_price": Decimal(3)}
    ]
    * 2,
    "raw_products": [{"product_id": 1, "category_id": 1}],
    "raw_categories": [{"category_id": 1, "created_at": LOADED_AT}],
    "category_extracts": [{"updated_at": LOADED_AT, "extract_no": 1}],
}


def test_failed_build_is_recorded_and_can_be_rerun(warehouse, tmp_path):
    data_dir = write_tables(tmp_path, **RAW_SHOP_TABLES)
    # Simulate corrupt source files.
    (tmp_path / "raw_inventory_logs.parquet").write_text("not a Parquet file")
    (tmp_path / "category_extracts.parquet").write_text("not a Parquet file")
    with pytest.raises(Exception, match="building the model stg_inventory_logs"):
        build_models(warehouse, data_dir)
    results_table = warehouse.table("audit", "run_results")
    assert collect_sorted_rows(
        results_table.read()
        .filter("status != 'success'")
        .select("model_name", "status")
    ) == [
        ("stg_categories_merge", "error"),
        ("stg_inventory_logs", "error"),
    ]
    assert not warehouse.table("staging", "stg_categories_merge").exists()

    write_tables(tmp_path, **RAW_SHOP_TABLES)
    retry_summary, rerun_summary = (
        collect_sorted_rows(build_models(warehouse, data_dir)) for _ in range(2)
    )
    assert retry_summary == rerun_summary and len(retry_summary) == len(MODELS)
    row_counts = {
        name: count
        for name, _, materialization, count in retry_summary
        if materialization != "view"
    }
    assert row_counts == {
        "stg_customers_append": 2,
        "stg_categories_merge": 1,
        "int_order_details": 2,
        "mart_daily_sales": 1,
    }
    assert results_table.read().count() == 3 * len(MODELS)

    assert collect_sorted_rows(
        build_models(warehouse, data_dir, ["mart_daily_sales"])
    ) == [("mart_daily_sales", "mart", "table", 1)]
    assert not check_warehouse(warehouse, utc(2025, 1, 1, 7)).failed
    assert collect_sorted_rows(
        warehouse.table("audit", "source_freshness").read().select("status")
    ) == [("warn",)]
    assert check_warehouse(warehouse, utc(2025, 1, 3)).failed


def test_model_failure_skips_only_downstream_models(warehouse, tmp_path):
    data_dir = write_tables(tmp_path, **RAW_SHOP_TABLES)
    # Simulate a corrupt source file.
    (tmp_path / "raw_products.parquet").write_text("not a Parquet file")
    with pytest.raises(Exception, match="building the model stg_products"):
        build_models(warehouse, data_dir)
    results_df = warehouse.table("audit", "run_results").read()
    assert collect_sorted_rows(
        results_df.filter("status != 'success'").select("model_name", "status")
    ) == [
        ("int_order_details", "skipped"),
        ("mart_daily_sales", "skipped"),
        ("stg_products", "error"),
    ]


def test_rebuild_with_unchanged_sources_adds_no_null_id_customers_or_category_files(
    warehouse, tmp_path
):
    def run_build():
        counts_df = build_models(
            warehouse, data_dir, ["stg_customers_append", "stg_categories_merge"]
        ).select("row_count")
        return collect_sorted_rows(counts_df), sorted(
            uri_to_path(warehouse.root).glob("staging/*categories*/**/*.parquet")
        )

    data_dir = write_tables(tmp_path, **RAW_SHOP_TABLES | {"raw_customers": [{}, {}]})
    first_build = run_build()
    assert (
        first_build[0] == [(1,), (2,)] and first_build[1] and run_build() == first_build
    )


def test_build_rejects_unknown_model(warehouse, tmp_path):
    with pytest.raises(ValueError, match="stg_nothing"):
        build_models(warehouse, str(tmp_path), ["stg_nothing"])
