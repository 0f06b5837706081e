"""Schema definitions for the raw tables."""

from __future__ import annotations

from collections.abc import Mapping

from tallylake.functions.money import MONEY

_CATEGORY_COLUMNS = {
    "category_id": "bigint",
    "category_name": "string",
    "parent_category": "string",
    "created_at": "timestamp",
}

RETAIL_TABLES = {
    "raw_categories": _CATEGORY_COLUMNS,
    "category_extracts": {
        **_CATEGORY_COLUMNS,
        "updated_at": "timestamp",
        "extract_no": "int",
    },
    "raw_customers": {
        "customer_id": "bigint",
        "email": "string",
        "first_name": "string",
        "last_name": "string",
        "phone": "string",
        "date_of_birth": "date",
        "gender": "string",
        "country": "string",
        "city": "string",
        "postal_code": "string",
        "address": "string",
        "registration_date": "timestamp",
        "last_login": "timestamp",
        "is_active": "boolean",
        "customer_segment": "string",
        "marketing_consent": "boolean",
    },
    "raw_products": {
        "product_id": "bigint",
        "product_name": "string",
        "category_id": "bigint",
        "brand": "string",
        "price": MONEY,
        "cost": MONEY,
        "stock_quantity": "int",
        "weight_kg": "double",
        "dimensions": "string",
        "description": "string",
        "is_active": "boolean",
        "created_at": "timestamp",
    },
    "raw_orders": {
        "order_id": "bigint",
        "customer_id": "bigint",
        "order_date": "timestamp",
        "status": "string",
        "payment_method": "string",
        "shipping_address": "string",
        "billing_address": "string",
        "discount_amount": MONEY,
        "tax_amount": MONEY,
        "shipping_cost": MONEY,
        "total_amount": MONEY,
        "currency": "string",
        "created_at": "timestamp",
        "updated_at": "timestamp",
        "subtotal": MONEY,
    },
    "raw_order_items": {
        "order_item_id": "bigint",
        "order_id": "bigint",
        "product_id": "bigint",
        "quantity": "int",
        "unit_price": MONEY,
        "line_total": MONEY,
        "discount_amount": MONEY,
    },
    "raw_reviews": {
        "review_id": "bigint",
        "customer_id": "bigint",
        "product_id": "bigint",
        "rating": "int",
        "title": "string",
        "comment_text": "string",
        "is_verified_purchase": "boolean",
        "helpful_votes": "int",
        "created_at": "timestamp",
    },
    "raw_inventory_logs": {
        "log_id": "bigint",
        "product_id": "bigint",
        "movement_type": "string",
        "quantity_change": "int",
        "reason": "string",
        "log_timestamp": "timestamp",
        "reference_id": "string",
        "notes": "string",
    },
}

FEED_TABLES = {
    "transaction_lines": {
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
        "landed_at": "timestamp",
    },
    "sensor_messages": {
        "msg_offset": "bigint",
        "msg_partition": "bigint",
        "broker_time": "timestamp",
        "payload": "binary",
    },
    "api_responses": {
        "call_id": "bigint",
        "request_id": "bigint",
        "endpoint": "string",
        "url": "string",
        "called_at": "timestamp",
        "status_code": "int",
        "body": "string",
        "error_text": "string",
    },
    "client_intake": {
        "run_time": "timestamp",
        "record_no": "bigint",
        "first_name": "string",
        "last_name": "string",
        "username": "string",
        "birthday": "string",
        "email": "string",
        "telephone_number": "string",
        "is_active": "boolean",
        "verified": "boolean",
        "country": "string",
        "city": "string",
        "street": "string",
        "postal_code": "string",
        "company_name": "string",
        "company_type": "string",
        "bank": "string",
        "bank_account": "string",
        "registration_date": "string",
    },
}

PAYMENT_TABLES = {
    "account_transactions": {
        "transaction_id": "bigint",
        "customer_id": "bigint",
        "transacted_at": "timestamp",
        "product_purchased": "string",
        "amount": "decimal(18,2)",
        "payment_method": "string",
        "transaction_status": "string",
        "transaction_type": "string",
    },
    "transaction_disputes": {
        "dispute_id": "bigint",
        "transaction_id": "bigint",
        "reported_at": "timestamp",
        "reason": "string",
    },
}

TABLES = {**RETAIL_TABLES, **FEED_TABLES, **PAYMENT_TABLES}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string for Spark readers and SQL."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
