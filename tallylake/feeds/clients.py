"""Land client intake records as nested JSON batches, read them back and match them to customer accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallylake.functions.text import email_key
from tallylake.functions.times import (
    format_event_time,
    parse_date,
    parse_iso_timestamp,
    parse_rfc3339,
)
from tallylake.operators.skew import salted_join
from tallylake.sinks.files import Partitions, land_json_arrays
from tallylake.sources.files import read_json_documents
from tallylake.sources.schemas import TABLES, to_ddl
from tallylake.sources.tables import read_raw
from tallylake.storage import ensure_folder, glob_paths, materialize, new_scratch_path

BATCH_PREFIX = "clients_data_"
# Client document layout: struct name -> {nested field name: flat source column}.
DOCUMENT_LAYOUT = {
    "personal_info": {
        "name": "first_name",
        "last_name": "last_name",
        "username": "username",
        "birthday": "birthday",
        "email": "email",
        "telephone_number": "telephone_number",
        "is_active": "is_active",
        "verified": "verified",
    },
    "address": {
        "country": "country",
        "city": "city",
        "street": "street",
        "postal_code": "postal_code",
    },
    "company": {"name": "company_name", "type": "company_type"},
    "finance": {"bank": "bank", "bank_account": "bank_account"},
    "metadata": {"registration_date": "registration_date"},
}
DOCUMENT_FIELDS = {
    struct_name: f"struct<{to_ddl({field: TABLES['client_intake'][column] for field, column in fields.items()})}>"
    for struct_name, fields in DOCUMENT_LAYOUT.items()
}


def batch_name(run_time: Column) -> Column:
    """Build a batch name from ``BATCH_PREFIX`` and the UTC run time formatted as ``yyyyMMdd_HHmmss``."""
    return F.concat(
        F.lit(BATCH_PREFIX), F.translate(format_event_time(run_time), " -:", "_")
    )


def build_client_documents(intake: DataFrame) -> DataFrame:
    """Convert flat records to nested documents, with ``batch_name`` and ``record_no`` as the leading columns.

    If several runs share a batch name, only the latest is kept.
    """
    records = intake.withColumn("batch_name", batch_name(F.col("run_time")))
    # Batch name collisions are rare, so an anti join against the superseded runs usually avoids shuffling the records.
    latest_run_time = F.max("run_time").over(Window.partitionBy("batch_name"))
    runs = (
        records.select("batch_name", "run_time")
        .distinct()
        .withColumn("latest", latest_run_time)
    )
    superseded_runs = materialize(
        runs.filter(F.col("run_time") < F.col("latest")).select("run_time"),
        "replaced_runs",
    )
    struct_cols = [
        F.struct(
            *[F.col(column).alias(field) for field, column in fields.items()]
        ).alias(struct_name)
        for struct_name, fields in DOCUMENT_LAYOUT.items()
    ]
    return records.join(superseded_runs, "run_time", "left_anti").select(
        "batch_name", "record_no", *struct_cols
    )


def parse_batch_timestamp(name: Column) -> Column:
    """Parse the UTC timestamp, at second precision, from a batch name."""
    return parse_iso_timestamp(
        F.translate(F.substr(name, F.lit(len(BATCH_PREFIX) + 1)), "_", "T")
    )


def land_client_batches(intake: DataFrame, root: str) -> DataFrame:
    """Write each run as JSON arrays, overwriting any batch of the same name, and return all batches under ``root``.

    Empty input writes nothing, and an interrupted write leaves all existing batches unchanged.
    """
    spark = intake.sparkSession
    ensure_folder(spark, root)
    if not intake.isEmpty():
        land_json_arrays(
            build_client_documents(intake),
            Partitions(spark, root, "batch_name"),
            "record_no",
        )
    return read_client_documents(spark, root)


def read_client_documents(spark: SparkSession, root: str) -> DataFrame:
    """Read the nested records under ``root``, with ``batch_name`` as the first column.

    In addition to landed batches, this reads externally written JSON array files that follow the batch naming scheme.
    """
    external_paths = glob_paths(spark, f"{root}/{BATCH_PREFIX}*")
    batch_paths = {
        path.rpartition("/")[2].removesuffix(".json"): path for path in external_paths
    }
    batch_paths |= Partitions(spark, root, "batch_name").current()
    name_col = F.regexp_extract(
        "_metadata.file_path", rf".*({BATCH_PREFIX}\d+_\d+)", 1
    ).alias("batch_name")
    return read_json_documents(
        spark, list(batch_paths.values()), DOCUMENT_FIELDS
    ).select(name_col, *DOCUMENT_FIELDS)


def read_flattened_clients(spark: SparkSession, root: str) -> DataFrame:
    """Read the batches under ``root`` and flatten them into typed rows."""
    flattened = read_client_documents(spark, root).select(
        "batch_name",
        *[
            F.col(struct_name)[field].alias(column)
            for struct_name, fields in DOCUMENT_LAYOUT.items()
            for field, column in fields.items()
        ],
    )
    return flattened.withColumns(
        {
            "birthday": parse_date(F.col("birthday")),
            "registration_date": parse_rfc3339(F.col("registration_date")),
        }
    )


def match_customers(intake: DataFrame, customers: DataFrame) -> DataFrame:
    """Match each client record to accounts by email, returning the match count and the lowest customer id.

    Accounts are aggregated by email before the join, so a shared address does not cause fan-out.
    """
    join_key = email_key(F.col("email")).alias("email_key")
    accounts = customers.groupBy(join_key).agg(
        F.count_distinct("customer_id").alias("match_count"),
        F.min("customer_id").alias("customer_id"),
    )
    return salted_join(
        intake.select("run_time", "record_no", join_key),
        accounts,
        ["email_key"],
        "left",
    ).select(
        "run_time",
        "record_no",
        "email_key",
        F.zeroifnull("match_count").alias("match_count"),
        "customer_id",
    )


def client_batch_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert flat client records to nested documents and land each run as a timestamped JSON batch."""
    return land_client_batches(
        read_raw(spark, data_dir, "client_intake"), new_scratch_path(spark, "clients")
    )


def client_batches_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the client batches and read their JSON arrays back into one flat typed table."""
    root = new_scratch_path(spark, "clients")
    land_client_batches(read_raw(spark, data_dir, "client_intake"), root)
    return read_flattened_clients(spark, root)


def client_customer_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match client intake records to existing customer accounts by email."""
    return match_customers(
        read_raw(spark, data_dir, "client_intake"),
        read_raw(spark, data_dir, "raw_customers"),
    )
