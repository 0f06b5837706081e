from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest

from tallylake.sinks.catalog import Warehouse
from tallylake.sources.schemas import RETAIL_TABLES, TABLES
from tests.support import sample_data_dir, start_session, write_tables

# Columns that the source feeds always populate. All other columns are nullable.
NON_NULL_COLUMNS = {
    "category_extracts": {"extract_no"},
    "transaction_lines": set(TABLES["transaction_lines"]),
    "sensor_messages": {"msg_offset", "msg_partition", "broker_time"},
    "api_responses": {"call_id", "request_id", "endpoint", "url", "called_at"},
    "client_intake": {"run_time", "record_no"},
    "account_transactions": {"transaction_id"},
    "transaction_disputes": {"dispute_id"},
}
SKEWED_COLUMNS = {
    "raw_orders": "customer_id",
    "raw_order_items": "order_id",
    "raw_inventory_logs": "product_id",
    "raw_reviews": "product_id",
    "raw_customers": "phone",
    "category_extracts": "parent_category",
    "api_responses": "url",
    "sensor_messages": "payload",
    "client_intake": "email",
    "account_transactions": "customer_id",
    "transaction_disputes": "transaction_id",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(tmp_path_factory.mktemp("spark"))
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)


@pytest.fixture(scope="session")
def small_data():
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_data():
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def rough_data(tmp_path_factory, sample_data):
    """Write the sample tables with extra nulls, duplicate rows and keys, and a hot key in a third of the rows."""
    rng = random.Random(7)
    tables = {}
    for name, columns in TABLES.items():
        rows = pq.read_table(f"{sample_data}/{name}.parquet").to_pylist()
        if skewed_column := SKEWED_COLUMNS.get(name):
            hot_key = next(row[skewed_column] for row in rows if row[skewed_column])
            rows = [
                row | {skewed_column: hot_key} if rng.random() < 1 / 3 else row
                for row in rows
            ]
        nullable_columns = [
            column for column in columns if column not in NON_NULL_COLUMNS.get(name, ())
        ]
        rows = [
            row | {column: None for column in nullable_columns if rng.random() < 0.03}
            for row in rows
        ]
        if name in RETAIL_TABLES:
            key_column = next(iter(columns))
            rows += rng.sample(rows, len(rows) // 30)
            rows += [
                row | {key_column: rng.choice(rows)[key_column]}
                for row in rng.sample(rows, len(rows) // 30)
            ]
        rng.shuffle(rows)
        tables[name] = rows
    return write_tables(tmp_path_factory.mktemp("rough"), **tables)
