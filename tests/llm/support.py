"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallylake.llm.tables import CORPUS_TABLES
from tests.support import make_arrow_table, assert_same_rows, collect_sorted_rows

# Column names used by the operators. Every test DataFrame includes them to expose name collisions.
CONFLICTING_COLUMN_NAMES = """
    _digest _place _range _salt before bucket component component_id copies count doc_tokens grade group_size head ids
    keep_id kept key lang_pred length lines n_lines n_shingles offset origin owner pivot positions quota score
    sequence_id severity signature size sketch slot spans start taken target term toxic verdict version weight
""".split()
NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": -1}


def make_corpus_table(table_name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from tuples of leading column values, filling the remaining columns with nulls."""
    return make_arrow_table(
        CORPUS_TABLES[table_name],
        [dict(zip(CORPUS_TABLES[table_name], row)) for row in rows],
    )


def make_corpus_df(
    spark: SparkSession, rows: Iterable[tuple], table_name: str = "documents"
) -> DataFrame:
    """Build a corpus DataFrame with extra columns whose names collide with those used by the operators."""
    arrow_table = make_corpus_table(table_name, rows)
    for name in CONFLICTING_COLUMN_NAMES:
        arrow_table = arrow_table.append_column(
            name, pa.repeat("extra", len(arrow_table))
        )
    return spark.createDataFrame(arrow_table).coalesce(2)


def write_corpus(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write all corpus tables as Parquet and return the directory. Omitted tables are written empty."""
    for table_name in CORPUS_TABLES:
        pq.write_table(
            make_corpus_table(table_name, tables.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def read_stored_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    """Read all rows of a Parquet table as dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def assert_matches_corpus_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match the result of running ``sql`` in DuckDB on the stored documents."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS SELECT * FROM '{data_dir}/documents.parquet'"
        )
        actual = result_df.toArrow()
        expected = pa.table(connection.sql(sql))
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))


def generate_random_words(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    """Generate random seven-character words. Duplicates are rare but possible."""
    return ["".join(rng.choices(alphabet, k=7)) for _ in range(count)]


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
