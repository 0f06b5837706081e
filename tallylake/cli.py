"""Command-line interface to list and run jobs, extract sources, build the warehouse and run streaming queries."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

import tallylake
from tallylake.plans.landing import FeedLanding
from tallylake.plans.warehouse import MODELS, build_models, check_warehouse
from tallylake.plans.weather import poll_weather
from tallylake.retail.extract import extract_table
from tallylake.retail.sync import sync_categories, sync_customers
from tallylake.session import build_session
from tallylake.sinks.catalog import Warehouse, drop_scratch_namespaces
from tallylake.sources.jdbc import Database
from tallylake.sources.schemas import RETAIL_TABLES
from tallylake.sources.streams import read_stream, read_topic
from tallylake.sources.tables import read_raw
from tallylake.storage import cleanup_scratch
from tallylake.streaming import sensor_delivery, sensor_state
from tallylake.streaming.transactions import TransactionFileLoader, read_inbox_stream

JOB_PACKAGES = (
    "feeds",
    "learning",
    "plans",
    "retail",
    "sensors",
    "streaming",
    "transactions",
)
SYNCS = {"customers": sync_customers, "categories": sync_categories}
SENSOR_STREAMS = {
    "ingest": sensor_delivery.ReadingIngest,
    "tap": sensor_delivery.RawTap,
    "samples": sensor_delivery.BatchSampler,
    "quarantine": sensor_delivery.Quarantine,
    "dedup": sensor_state.FirstCopies,
    "windows": sensor_state.WindowStats,
    "sessions": sensor_state.Sessions,
    "latest": sensor_state.LatestState,
    "alerts": sensor_state.HeatAlerts,
}


def discover_jobs(
    package_names: Sequence[str] = JOB_PACKAGES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public ``(spark, data_dir) -> DataFrame`` functions in the given packages, keyed by name."""
    packages = [importlib.import_module(f"tallylake.{name}") for name in package_names]
    module_infos = [
        info
        for pkg in packages
        for info in pkgutil.iter_modules(pkg.__path__, f"{pkg.__name__}.")
    ]
    modules = [importlib.import_module(info.name) for info in module_infos]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.getfullargspec(function).args == ["spark", "data_dir"]
        and function.__annotations__.get("return") == "DataFrame"
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallylake").setLevel(logging.INFO)
    return arguments.command(arguments) or 0


def _list_jobs(arguments: argparse.Namespace) -> None:
    for name, job in discover_jobs(arguments.package).items():
        print(f"{name:33}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(arguments: argparse.Namespace) -> None:
    job = discover_jobs(arguments.package).get(arguments.job)
    if job is None:
        raise SystemExit(
            f"There is no job {arguments.job!r}; the command 'jobs' lists them."
        )
    defaults = {
        name: value
        for name, value in (job.__kwdefaults__ or {}).items()
        if value is not None
    }
    if unknown := [name for name, _ in arguments.set if name not in defaults]:
        raise SystemExit(
            f"{arguments.job} has no parameter {unknown[0]!r}; it takes: {', '.join(defaults) or 'none'}"
        )
    try:
        parameters = {
            name: _parse_as_type_of(defaults[name], text)
            for name, text in arguments.set
        }
    except ValueError as error:
        raise SystemExit(f"Unreadable parameter: {error}") from None
    with _session_cleanup(_session(arguments)) as spark:
        result = job(spark, arguments.data, **parameters)
        if arguments.output:
            result.write.parquet(arguments.output)
        else:
            result.show(truncate=40)


def _extract(arguments: argparse.Namespace) -> None:
    spark = _session(arguments)
    database = Database.configured(spark)
    renames = dict(arguments.column)
    extract_table(
        spark,
        database,
        arguments.source,
        arguments.table,
        arguments.data,
        arguments.slices,
        renames,
    )


def _sync(arguments: argparse.Namespace) -> None:
    warehouse = _open_warehouse(arguments)
    with _session_cleanup(warehouse.spark) as spark:
        SYNCS[arguments.model](
            warehouse, Database.configured(spark), arguments.source, arguments.slices
        ).show()


def _land_weather(arguments: argparse.Namespace) -> None:
    with _session_cleanup(_session(arguments)) as spark:
        if arguments.requests:
            responses = poll_weather(spark.read.parquet(arguments.requests))
        else:
            responses = read_raw(spark, arguments.data, "api_responses")
        FeedLanding(spark, arguments.folder).weather.land(responses).show(
            truncate=False
        )


def _land_clients(arguments: argparse.Namespace) -> None:
    with _session_cleanup(_session(arguments)) as spark:
        FeedLanding(spark, arguments.folder).land_clients(
            read_raw(spark, arguments.data, "client_intake")
        )


def _build(arguments: argparse.Namespace) -> None:
    warehouse = _open_warehouse(arguments)
    with _session_cleanup(warehouse.spark):
        build_models(warehouse, arguments.data, arguments.select).show(truncate=False)


def _test(arguments: argparse.Namespace) -> int:
    results = check_warehouse(_open_warehouse(arguments))
    results.tests.show(truncate=False)
    results.freshness.show(truncate=False)
    return int(results.failed)


def _load_transactions(arguments: argparse.Namespace) -> None:
    warehouse = _open_warehouse(arguments)
    file_stream = read_inbox_stream(
        warehouse.spark, arguments.inbox, arguments.batch_size
    )
    TransactionFileLoader(warehouse).catch_up(file_stream, interval=arguments.every)


def _stream_sensors(arguments: argparse.Namespace) -> None:
    spark = _session(arguments)
    if arguments.kafka:
        messages = read_topic(spark, *arguments.kafka, arguments.batch_size)
    else:
        messages = read_stream(
            spark, arguments.data, "sensor_messages", arguments.batch_size
        )
    if arguments.job == "database":
        destination = Database.configured(spark), arguments.table
        job = sensor_delivery.DatabaseDelivery(
            spark, arguments.folder, *destination, arguments.usable_only
        )
    else:
        job = SENSOR_STREAMS[arguments.job](spark, arguments.folder)
    job.catch_up(messages, interval=arguments.every)


@contextmanager
def _session_cleanup(spark: SparkSession) -> Iterator[SparkSession]:
    """On exit, drop the scratch namespaces and delete the intermediate data they reference."""
    try:
        yield spark
    finally:
        drop_scratch_namespaces(spark)
        cleanup_scratch(spark)


def _session(arguments: argparse.Namespace, **default_conf: str) -> SparkSession:
    return build_session(arguments.master, default_conf | dict(arguments.conf))


def _open_warehouse(arguments: argparse.Namespace) -> Warehouse:
    # Warehouse tables must persist across runs, so use the Hive metastore instead of Spark's in-memory catalog.
    spark = _session(arguments, **{"spark.sql.catalogImplementation": "hive"})
    return Warehouse.at(spark, arguments.warehouse, arguments.prefix)


def _parse_as_type_of(default: object, text: str) -> object:
    """Parse a job parameter into the type of its default value."""
    if isinstance(default, tuple):
        return tuple(_parse_as_type_of(default[0], part) for part in text.split(","))
    if isinstance(default, datetime):
        timestamp = datetime.fromisoformat(text)
        return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    return (
        date.fromisoformat(text) if isinstance(default, date) else type(default)(text)
    )


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    key_value_options = {
        "type": _assignment,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    jobs, session, data, warehouse, stream, landing = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    jobs.add_argument(
        "--package",
        nargs=1,
        default=JOB_PACKAGES,
        help="take the jobs of this subpackage only",
    )
    session.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    session.add_argument("--conf", help="a Spark setting", **key_value_options)
    data.add_argument("--data", required=True, help="folder with the raw tables")
    warehouse.add_argument(
        "--warehouse", required=True, help="folder with the warehouse's tables"
    )
    warehouse.add_argument(
        "--prefix",
        default="",
        help="put before the names of the warehouse's namespaces",
    )
    landing.add_argument(
        "--folder", required=True, help="folder that keeps the landed feeds"
    )
    stream.add_argument(
        "--every",
        help="keep running with this interval, such as '1 minute'; by default catch up",
    )
    stream.add_argument(
        "--batch-size", type=int, help="most files, or Kafka messages, in one batch"
    )

    parser = argparse.ArgumentParser(prog="tallylake", description=tallylake.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, help_text: str, *parents: argparse.ArgumentParser
    ):
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=list(parents)
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("jobs", _list_jobs, "list the jobs that 'run' knows", jobs)

    run = add_command(
        "run", _run_job, "run one job on a data folder", jobs, session, data
    )
    run.add_argument("job")
    run.add_argument("--set", help="a parameter of the job", **key_value_options)
    run.add_argument(
        "--output",
        help="write the result as Parquet to this new folder instead of showing its start",
    )

    extract = add_command(
        "extract", _extract, "copy a database table into a data folder", session, data
    )
    extract.add_argument("source", help="the table's name in the database")
    extract.add_argument("table", choices=RETAIL_TABLES)
    extract.add_argument("--slices", type=int, help="number of parallel reads")
    extract.add_argument(
        "--column",
        help="a raw column and its other name in the database",
        **key_value_options,
    )

    sync = add_command(
        "sync",
        _sync,
        "load a staging table's new rows straight from the database",
        session,
        warehouse,
    )
    sync.add_argument("model", choices=SYNCS)
    sync.add_argument("source", help="the table's name in the database")
    sync.add_argument("--slices", type=int, help="number of parallel reads")

    add_command(
        "land-clients",
        _land_clients,
        "land client records as JSON batches",
        session,
        data,
        landing,
    )
    weather = add_command(
        "land-weather",
        _land_weather,
        "keep the latest weather of each place",
        session,
        landing,
    )
    weather_source = weather.add_mutually_exclusive_group(required=True)
    weather_source.add_argument(
        "--data", help="land the recorded responses in this data folder"
    )
    weather_source.add_argument(
        "--requests",
        help="poll the service for each request_id and url in this Parquet table",
    )

    build = add_command(
        "build", _build, "build the retail warehouse", session, data, warehouse
    )
    build.add_argument(
        "--select",
        nargs="+",
        default=[],
        choices=[model.name for model in MODELS],
        metavar="MODEL",
    )

    add_command(
        "test",
        _test,
        "run the warehouse's data tests; exits with 1 if one is in error",
        session,
        warehouse,
    )

    load = add_command(
        "load-transactions",
        _load_transactions,
        "load each new CSV file once",
        session,
        warehouse,
        stream,
    )
    load.add_argument("--inbox", required=True, help="folder in which the files arrive")

    sensors = add_command(
        "stream-sensors",
        _stream_sensors,
        "run a job on the sensor stream",
        session,
        stream,
    )
    sensors.add_argument("job", choices=[*SENSOR_STREAMS, "database"])
    sensors.add_argument(
        "--folder", required=True, help="folder for the job's checkpoint and tables"
    )
    sensors.add_argument(
        "--table",
        default="sensor_readings",
        help="the table that the job 'database' appends to",
    )
    sensors.add_argument(
        "--usable-only",
        action="store_true",
        help="let the job 'database' drop unusable messages",
    )
    sensor_source = sensors.add_mutually_exclusive_group(required=True)
    sensor_source.add_argument(
        "--data", help="read the archived messages in this data folder"
    )
    sensor_source.add_argument(
        "--kafka", nargs=2, metavar=("SERVERS", "TOPIC"), help="read a Kafka topic"
    )
    return parser
