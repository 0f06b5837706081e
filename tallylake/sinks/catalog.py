"""Namespaces, views and Parquet tables in Spark's catalog.

Plain Parquet has no transactions, so tables are never modified in place. New rows are written to a new directory and
committed with a single catalog statement. A run that fails before the commit leaves the table unchanged. All tables
are external: replacing or dropping one does not delete its files.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.sources.schemas import to_ddl
from tallylake.storage import absolute_path, glob_paths, new_scratch_path, unique_name

# Internal partition columns for appended and upserted tables.
_LOAD_COLUMN, RANGE_COLUMN = "_load", "_range"
_NEXT_VERSION_SUFFIX = "__next"
_IDENTIFIER_PATTERN = re.compile(r"\w+(\.\w+)*", re.ASCII)

_scratch_prefixes: set[str] = set()


def validate_identifier(name: str) -> str:
    """Check that a dot-separated catalog identifier is safe to interpolate into SQL, and return it."""
    if not _IDENTIFIER_PATTERN.fullmatch(name):
        raise ValueError(f"Not a valid catalog name: {name!r}")
    return name


def to_sql_literal(value: str | None) -> str:
    """Quote and escape a string as a SQL literal. ``None`` becomes ``NULL``."""
    return (
        "NULL"
        if value is None
        else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )


def ensure_namespace(spark: SparkSession, name: str, folder: str | None = None) -> None:
    """Create a namespace if it does not exist."""
    location_clause = f" LOCATION {to_sql_literal(folder)}" if folder else ""
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {validate_identifier(name)}{location_clause}"
    )


def list_namespaces(spark: SparkSession) -> list[str]:
    """List the namespaces in the current catalog."""
    return [row.namespace for row in spark.sql("SHOW NAMESPACES").collect()]


def drop_scratch_namespaces(spark: SparkSession) -> None:
    """Drop the scratch warehouse namespaces created by this process, including their tables."""
    for namespace in list_namespaces(spark):
        if namespace.startswith(tuple(_scratch_prefixes)):
            spark.sql(f"DROP NAMESPACE {validate_identifier(namespace)} CASCADE")
    _scratch_prefixes.clear()


def list_tables(spark: SparkSession, namespace: str) -> list[str]:
    """List the tables and views in a namespace, excluding temporary views."""
    tables = spark.sql(f"SHOW TABLES IN {validate_identifier(namespace)}")
    return [row.tableName for row in tables.collect() if not row.isTemporary]


def describe_table(spark: SparkSession, name: str, partition: str = "") -> DataFrame:
    """Return catalog metadata for a table or one ``PARTITION (...)``: columns, followed by properties."""
    return spark.sql(f"DESCRIBE TABLE EXTENDED {validate_identifier(name)} {partition}")


def get_column_types(spark: SparkSession, name: str) -> dict[str, str]:
    """Return a table's declared column types. A DataFrame schema would report ``varchar(n)`` as ``string``."""
    columns = takewhile(
        lambda row: row.data_type, describe_table(spark, name).collect()
    )
    return {row.col_name: row.data_type for row in columns}


def table_location(spark: SparkSession, name: str, partition: str = "") -> str:
    """Return the storage location of a table or one of its partitions."""
    metadata = describe_table(spark, name, partition).collect()
    details_start = next(
        i for i, row in enumerate(metadata) if row.col_name.startswith("# Detailed")
    )
    return next(
        row.data_type for row in metadata[details_start:] if row.col_name == "Location"
    )


def create_table_like(rows: DataFrame, name: str, layout_ddl: str) -> None:
    """Create a Parquet table with the schema of ``rows``. ``layout_ddl`` holds its partition and location clauses."""
    rows.sparkSession.sql(
        f"CREATE TABLE {validate_identifier(name)} ({to_ddl(dict(rows.dtypes))}) USING parquet {layout_ddl}"
    )


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table from the catalog if it exists."""
    spark.sql(f"DROP TABLE IF EXISTS {validate_identifier(name)}")


def materialize_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Create or replace a named view from ``query`` and return it as a DataFrame."""
    spark.sql(f"CREATE OR REPLACE VIEW {validate_identifier(name)} AS {query}")
    return spark.table(name)


@dataclass(frozen=True)
class Table:
    """A single-writer catalog table that is either replace-only or append-only."""

    spark: SparkSession
    name: str
    folder: str

    def exists(self) -> bool:
        """Return whether the table exists. As a side effect, this completes an interrupted schema change."""
        if self.spark.catalog.tableExists(self.name):
            return True
        if has_next_version := self.spark.catalog.tableExists(
            self.name + _NEXT_VERSION_SUFFIX
        ):
            self.spark.sql(
                f"ALTER TABLE {validate_identifier(self.name + _NEXT_VERSION_SUFFIX)} RENAME TO {self.name}"
            )
        return has_next_version

    def read(self) -> DataFrame:
        """Read the table. A later ``replace`` does not affect the returned DataFrame."""
        return self.spark.table(self.name).drop(_LOAD_COLUMN, RANGE_COLUMN)

    def read_if_exists(self) -> DataFrame | None:
        """Read the table, or return ``None`` before the initial load."""
        return self.read() if self.exists() else None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows``, which may be derived from the table itself, and return the stored rows."""
        version_path = f"{self.folder}/{unique_name('version')}"
        rows.write.parquet(version_path)
        existing_df = self.read_if_exists()
        if existing_df is None:
            create_table_like(
                rows, self.name, f"LOCATION {to_sql_literal(version_path)}"
            )
        elif existing_df.dtypes == rows.dtypes:
            self.spark.sql(
                f"ALTER TABLE {validate_identifier(self.name)} SET LOCATION {to_sql_literal(version_path)}"
            )
        else:
            drop_table(self.spark, self.name + _NEXT_VERSION_SUFFIX)
            create_table_like(
                rows,
                self.name + _NEXT_VERSION_SUFFIX,
                f"LOCATION {to_sql_literal(version_path)}",
            )
            drop_table(self.spark, self.name)
        return self.read_if_exists()

    def append(self, rows: DataFrame, load_id: str | None = None) -> None:
        """Atomically append ``rows`` as a new partition, leaving existing files unchanged.

        Passing a ``load_id`` makes the append idempotent: each ID is added only once.
        """
        partition_dir = unique_name("load")
        rows.write.parquet(f"{self.folder}/{partition_dir}")
        self.attach(rows, f"{self.folder}/{partition_dir}", load_id or partition_dir)

    def attach(self, rows: DataFrame, folder: str, load_id: str) -> None:
        """Register ``rows`` already written to ``folder`` as a partition, unless one exists for ``load_id``."""
        if not self.exists():
            layout_ddl = f"PARTITIONED BY ({_LOAD_COLUMN}) LOCATION {to_sql_literal(self.folder)}"
            create_table_like(
                rows.withColumn(_LOAD_COLUMN, F.lit(load_id)), self.name, layout_ddl
            )
        partition = f"PARTITION ({_LOAD_COLUMN} = {to_sql_literal(load_id)}) LOCATION {to_sql_literal(folder)}"
        self.spark.sql(
            f"ALTER TABLE {validate_identifier(self.name)} ADD IF NOT EXISTS {partition}"
        )

    def loads(self) -> set[str]:
        """Return the IDs of all appended loads."""
        partitions = (
            self.spark.sql(
                f"SHOW PARTITIONS {validate_identifier(self.name)}"
            ).collect()
            if self.exists()
            else []
        )
        return {name.partition("=")[2] for (name,) in partitions}

    def retired_folders(self) -> list[str]:
        """List superseded and orphaned version directories, which a retention policy may delete once unused."""
        current_version = table_location(self.spark, self.name).rsplit("/", 1)[-1]
        return [
            path
            for path in glob_paths(self.spark, f"{self.folder}/version_*")
            if not path.endswith(current_version)
        ]


@dataclass(frozen=True)
class Warehouse:
    """Tables organized into layers under one root directory. Each layer maps to the namespace ``prefix + layer``."""

    spark: SparkSession
    root: str
    prefix: str = ""

    @classmethod
    def at(cls, spark: SparkSession, root: str, prefix: str = "") -> Warehouse:
        """Return the warehouse at ``root``, made absolute as the catalog would resolve a relative path incorrectly."""
        return cls(spark, absolute_path(spark, root), prefix)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty, isolated warehouse in the shared scratch directory."""
        prefix = f"{unique_name('run')}_"
        _scratch_prefixes.add(prefix)
        return cls(spark, new_scratch_path(spark, "warehouse"), prefix)

    def namespace(self, layer: str) -> str:
        """Return a layer's namespace, creating it if it does not exist."""
        ensure_namespace(self.spark, self.prefix + layer, f"{self.root}/{layer}")
        return self.prefix + layer

    def qualify(self, layer: str, name: str) -> str:
        """Return the qualified name of a table or view in a layer."""
        return f"{self.namespace(layer)}.{name}"

    def table(self, layer: str, name: str) -> Table:
        """Return a handle to a table in a layer, whether or not the table exists yet."""
        return Table(
            self.spark, self.qualify(layer, name), f"{self.root}/{layer}/{name}"
        )
