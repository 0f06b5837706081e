"""Pipeline that builds the retail warehouse's staging, fact and mart models, then runs the data tests."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Collection, Sequence
from concurrent.futures import Future, ThreadPoolExecutor, wait
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.operators.frames import create_literal_df, union_all
from tallylake.operators.quality import has_errors, source_freshness
from tallylake.retail import staging
from tallylake.retail.categories import MERGED_TABLE, merge_extracts
from tallylake.retail.checks import AUDIT, run_order_tests
from tallylake.retail.loads import CUSTOMERS_TABLE, append_unseen_customers
from tallylake.retail.sales import (
    DAILY_SALES_TABLE,
    FACT_TABLE,
    INTERMEDIATE,
    MART,
    SalesTables,
    rebuild_daily_sales,
    rebuild_fact,
)
from tallylake.retail.staging import STAGING
from tallylake.sinks.catalog import Warehouse
from tallylake.sources.tables import read_raw

log = logging.getLogger(__name__)

RUN_RESULTS_TABLE = "run_results"
FRESHNESS_TABLE = "source_freshness"
_SALES_VIEWS = [
    view.name
    for view in (
        staging.stg_orders,
        staging.stg_order_items,
        staging.stg_products,
        staging.stg_categories,
    )
]
_RUN_RESULT_COLUMNS = {
    "run_started_at": "timestamp",
    "model_name": "string",
    "status": "string",
    "seconds": "double",
    "message": "string",
}


@dataclass(frozen=True)
class Model:
    """A published view or table, its build function (taking a warehouse and a data directory) and its dependencies."""

    name: str
    layer: str
    kind: str
    build: Callable[[Warehouse, str], object]
    reads: Sequence[str] = ()


@dataclass(frozen=True)
class CheckResult:
    """The stored data test and freshness reports, and whether either contains an error."""

    tests: DataFrame
    freshness: DataFrame
    failed: bool


def _append_customers(warehouse: Warehouse, data_dir: str) -> None:
    customers = staging.stg_customers.read(warehouse.spark, data_dir)
    append_unseen_customers(warehouse.table(STAGING, CUSTOMERS_TABLE), customers)


def _merge_categories(warehouse: Warehouse, data_dir: str) -> None:
    merge_extracts(warehouse, read_raw(warehouse.spark, data_dir, "category_extracts"))


def _rebuild_fact(warehouse: Warehouse, _: str) -> None:
    rebuild_fact(
        warehouse,
        SalesTables(*[warehouse.table(STAGING, name).read() for name in _SALES_VIEWS]),
    )


# Topological order: each model must be listed after its dependencies.
MODELS = (
    *[Model(view.name, STAGING, "view", view.publish) for view in staging.VIEWS],
    Model(FACT_TABLE, INTERMEDIATE, "table", _rebuild_fact, _SALES_VIEWS),
    Model(
        DAILY_SALES_TABLE,
        MART,
        "table",
        lambda warehouse, _: rebuild_daily_sales(warehouse),
        [FACT_TABLE],
    ),
    Model(CUSTOMERS_TABLE, STAGING, "incremental", _append_customers),
    Model(MERGED_TABLE, STAGING, "incremental", _merge_categories),
)


def build_models(
    warehouse: Warehouse, data_dir: str, select: Collection[str] = ()
) -> DataFrame:
    """Build all models, or only those named in ``select``, and return their layer, kind and row count.

    Each model's status and duration are appended to ``audit.run_results``. A failed model is left unchanged and only
    its downstream models are skipped; the error is raised after the others finish. Every step is safe to rerun.
    """
    if unknown_names := set(select) - {model.name for model in MODELS}:
        raise ValueError(f"Unknown models: {', '.join(sorted(unknown_names))}")
    selected_models = [model for model in MODELS if not select or model.name in select]
    run_started_at = datetime.now(UTC)
    outcomes = {model.name: ("skipped", None, None) for model in selected_models}

    def build_model(model: Model, upstream: dict[str, Future]) -> None:
        wait(upstream.values())
        if any(outcomes[name][0] != "success" for name in upstream):
            return
        start_time = time.monotonic()
        try:
            model.build(warehouse, data_dir)
        except Exception as error:
            outcomes[model.name] = ("error", time.monotonic() - start_time, str(error))
            error.add_note(f"While building the model {model.name}")
            raise
        outcomes[model.name] = ("success", time.monotonic() - start_time, None)
        log.info("Built %s in %.1f s", model.name, outcomes[model.name][1])

    for layer in {model.layer for model in selected_models}:
        warehouse.namespace(layer)
    futures: dict[str, Future] = {}
    with ThreadPoolExecutor(len(MODELS)) as pool:
        for model in selected_models:
            upstream = {name: futures[name] for name in model.reads if name in futures}
            futures[model.name] = pool.submit(
                inheritable_thread_target(warehouse.spark)(build_model), model, upstream
            )
    results = [(run_started_at, name, *outcome) for name, outcome in outcomes.items()]
    warehouse.table(AUDIT, RUN_RESULTS_TABLE).append(
        create_literal_df(warehouse.spark, _RUN_RESULT_COLUMNS, results)
    )
    for future in futures.values():
        future.result()
    return union_all(_count_model_rows(warehouse, model) for model in selected_models)


def check_warehouse(
    warehouse: Warehouse, checked_at: datetime | None = None
) -> CheckResult:
    """Run the order tests and the freshness check, and write their results to the ``audit`` layer."""
    table_names = (
        staging.stg_orders.name,
        CUSTOMERS_TABLE,
        staging.stg_categories.name,
    )
    orders, customers, categories = (
        warehouse.table(STAGING, name).read() for name in table_names
    )
    test_report, tests_failed = run_order_tests(warehouse, orders, customers)
    freshness = source_freshness(
        categories, "created_at", checked_at or datetime.now(UTC)
    )
    freshness = warehouse.table(AUDIT, FRESHNESS_TABLE).replace(freshness)
    if is_stale := has_errors(freshness):
        log.warning(
            "The category source is stale; see %s",
            warehouse.qualify(AUDIT, FRESHNESS_TABLE),
        )
    return CheckResult(test_report, freshness, tests_failed or is_stale)


def retail_warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the retail warehouse from the eight raw tables, run its checks, and return each model's row count."""
    warehouse = Warehouse.scratch(spark)
    row_counts = build_models(warehouse, data_dir)
    check_warehouse(warehouse)
    return row_counts


def _count_model_rows(warehouse: Warehouse, model: Model) -> DataFrame:
    return (
        warehouse.table(model.layer, model.name)
        .read()
        .agg(
            F.lit(model.name).alias("model_name"),
            F.lit(model.layer).alias("layer"),
            F.lit(model.kind).alias("kind"),
            F.count("*").alias("row_count"),
        )
    )
