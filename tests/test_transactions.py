"""Tests for transaction file ingestion and table maintenance. The customers and malformed lines here are synthetic."""

from __future__ import annotations

import os
from collections import Counter
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from tallylake.functions.times import utc
from tallylake.plans.lakehouse import load_inbox_files
from tallylake.sinks import monthly
from tallylake.sinks.catalog import drop_table, list_tables
from tallylake.sources.schemas import TABLES
from tallylake.streaming.transactions import TransactionFileLoader, read_inbox_stream
from tallylake.transactions import crosscheck_sql, records, table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    uri_to_path,
    collect_sorted_rows,
    run_sql,
    settings,
    inject_failure_at_call,
)

HEADER = ",".join(records.HEADER_FIELDS)
EXPECTED_RECORDS_BY_LINE = {
    "C1,2024-01-31,Lamp,1.005,Card,Done,Sale": (
        "C1",
        "2024-01-31",
        "Lamp",
        1.005,
        "Card",
        "Done",
        "Sale",
    ),
    'C2,2024-02-30,"Lamp, 27"" tall","1,299.00","", ,': (
        "C2",
        "2024-02-30",
        'Lamp, 27" tall',
        None,
        None,
        " ",
        None,
    ),
    "#3,2024-02-01, a\\b ,1e17": ("#3", "2024-02-01", " a\\b ", 1e17, None, None, None),
    f"C4,2024-02-29,{'📦' * 128},-2,a,b,c,surplus": (
        "C4",
        "2024-02-29",
        "📦" * 128,
        -2.0,
        "a",
        "b",
        "c",
    ),
    f"C5,2024-03-01,{'x' * 128} ,NaN,,,": (
        "C5",
        "2024-03-01",
        "x" * 128 + " ",
        None,
        None,
        None,
        None,
    ),
    ",,,,,,": (None,) * 7,
}


def write_csv(path: Path, *lines: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join([HEADER, *lines]) + "\n", encoding="utf-8")


def make_transaction_lines(spark, *lines, file_name="a.csv"):
    rows = [
        (file_name, line_number, text, utc(2024, 1, 1))
        for line_number, text in enumerate([HEADER, *lines], start=1)
    ]
    return make_df(spark, TABLES["transaction_lines"], rows)


def make_sale_line(sale_date):
    return f"C1,{sale_date},Lamp,1,Card,Done,Sale"


def count_files_by_month(monthly_table):
    return Counter(month for month, *_ in collect_sorted_rows(monthly_table.files()))


@pytest.fixture
def loaded_twice(spark, warehouse):
    lines_df = make_transaction_lines(
        spark,
        make_sale_line("2024-01-01"),
        make_sale_line("2024-02-01"),
        make_sale_line("2024-02-20"),
        make_sale_line("2024-03-01"),
        make_sale_line("?"),
    )
    table.load_transactions(warehouse, records.parse_lines(lines_df))
    return table.load_transactions(warehouse, records.parse_lines(lines_df))


def test_inbox_files_and_archived_lines_yield_same_records(spark, warehouse, tmp_path):
    lines = [*EXPECTED_RECORDS_BY_LINE, "", "   ", *EXPECTED_RECORDS_BY_LINE]
    write_csv(tmp_path / "inbox" / "deep" / "a.csv", *lines)
    write_csv(tmp_path / "inbox" / "only_header.csv")
    for _ in range(2):
        landed_df = records.land_inbox_files(
            f"{tmp_path}/inbox", warehouse.table("landing", "transactions")
        )
    assert_same_rows(
        collect_sorted_rows(landed_df), [*EXPECTED_RECORDS_BY_LINE.values()] * 2
    )
    assert collect_sorted_rows(
        records.parse_lines(make_transaction_lines(spark, *lines)).select(
            *landed_df.columns
        )
    ) == collect_sorted_rows(landed_df)


def test_malformed_lines_yield_one_row_each_in_landing_stream_and_archive(
    spark, warehouse, tmp_path
):
    lines = [
        "\t",
        "C1,2024-01-01,a\rb",
        "C2" + "," * 30_000,
        HEADER,
        *[make_sale_line("2024-01-02")] * 200,
    ]
    expected = [
        ("\t", None),
        ("C1", "a\rb"),
        ("C2", None),
        ("Customer ID", "Product Purchased"),
    ]
    expected += [("C1", "Lamp")] * 200
    (tmp_path / "a.csv").write_bytes(
        "\r\n".join(["another header", *lines, "", ""]).encode()
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 5000}):
        landed_df = records.land_inbox_files(
            str(tmp_path), warehouse.table("landing", "transactions")
        )
    streamed_df = (
        TransactionFileLoader(warehouse)
        .catch_up(read_inbox_stream(spark, str(tmp_path)))
        .read()
    )
    for df in (
        landed_df,
        streamed_df,
        records.parse_lines(make_transaction_lines(spark, *lines)),
    ):
        assert_same_rows(
            collect_sorted_rows(df.select("customer_id", "product_purchased")), expected
        )
        assert df.filter("transaction_type = 'Sale'").count() == 200


def test_every_record_is_either_loaded_or_rejected(warehouse, tmp_path):
    write_csv(tmp_path / "a.csv", *EXPECTED_RECORDS_BY_LINE)
    monthly_table = load_inbox_files(warehouse, str(tmp_path))
    assert collect_sorted_rows(
        monthly_table.read().select("customer_id", "amount", "dt", "dt_month")
    ) == [
        (None, None, None, None),
        ("#3", None, date(2024, 2, 1), "2024-02"),
        ("C1", Decimal("1.01"), date(2024, 1, 31), "2024-01"),
        ("C2", None, None, None),
        ("C4", Decimal("-2.00"), date(2024, 2, 29), "2024-02"),
    ]
    assert collect_sorted_rows(
        warehouse.table("dev", "transactions_rejected").read().select("customer_id")
    ) == [("C5",)]


def test_file_quality_lists_files_without_records(spark):
    lines_df = make_transaction_lines(
        spark, *EXPECTED_RECORDS_BY_LINE, "", ",,,,,,"
    ).union(make_transaction_lines(spark, file_name="b.csv"))
    assert collect_sorted_rows(records.profile_file_quality(lines_df)) == [
        ("a.csv", 7, 2, 3, 5, 1, 1),
        ("b.csv", 0, 0, 0, 0, 0, 0),
    ]


def test_delivery_inventory_lists_files_recursively_and_skips_markers(spark, tmp_path):
    write_csv(tmp_path / "2024-01-02" / "late" / "a b.csv", "é")
    write_csv(tmp_path / "day=2024-03-04" / "file_name=b+c%3Dd.csv" / "part-0.txt")
    write_csv(tmp_path / "2024-01-02" / "_SUCCESS")
    write_csv(tmp_path / "2024-01-02" / ".a.csv.crc")
    write_csv(tmp_path / "2024-01-02" / "_late" / "_resent.csv")
    (tmp_path / "2024-01-02" / "0.csv").touch()
    assert collect_sorted_rows(
        records.build_delivery_inventory(spark, str(tmp_path)).drop("path")
    ) == [
        ("0.csv", date(2024, 1, 2), 0),
        ("_resent.csv", date(2024, 1, 2), len(HEADER) + 1),
        ("a b.csv", date(2024, 1, 2), len(HEADER) + 4),
        ("b+c=d.csv", date(2024, 3, 4), len(HEADER) + 1),
    ]


def test_period_report_prunes_partitions_outside_date_range(loaded_twice):
    for month, path, *_ in collect_sorted_rows(loaded_twice.files()):
        if month != "2024-02":
            uri_to_path(path).write_text("damaged on purpose")
    report_df = table.build_period_report(
        loaded_twice, date(2024, 2, 2), date(2024, 2, 20)
    )
    assert collect_sorted_rows(report_df) == [
        ("2024-02", "Card", "Done", "Sale", 2, 1, 2)
    ]


def test_interrupted_restatement_preserves_all_partitions_and_unaffected_files(
    loaded_twice, monkeypatch
):
    months = ["2024-01", "2024-02", "2030-01"]
    unaffected_files = [
        file
        for file in collect_sorted_rows(loaded_twice.files())
        if file[0] not in months
    ]
    inject_failure_at_call(monkeypatch, monthly.MonthlyTable, "_alter", 2)
    with pytest.raises(RuntimeError, match="stopped"):
        table.deduplicate_months(loaded_twice, months)
    assert collect_sorted_rows(table.deduplicate_months(loaded_twice, months)) == [
        (None, False, 2, 2, 2),
        ("2024-01", True, 1, 1, 1),
        ("2024-02", True, 4, 2, 2),
        ("2024-03", False, 2, 2, 2),
    ]
    assert [
        file
        for file in collect_sorted_rows(loaded_twice.files())
        if file[0] not in months
    ] == unaffected_files


def test_append_does_not_restore_rows_removed_by_restatement(
    spark, warehouse, loaded_twice
):
    loaded_twice.restate(["2024-01", None], lambda df: df.limit(0))
    table.load_archive(
        warehouse,
        make_transaction_lines(
            spark, make_sale_line("2024-01-09"), make_sale_line("?")
        ),
    )
    counts = collect_sorted_rows(loaded_twice.read().groupBy("dt_month").count())
    assert counts == [(None, 1), ("2024-01", 1), ("2024-02", 4), ("2024-03", 2)]


def test_interrupted_compaction_preserves_rows_and_allows_later_appends(
    spark, warehouse, loaded_twice, monkeypatch
):
    rows_before = collect_sorted_rows(loaded_twice.read())
    inject_failure_at_call(monkeypatch, monthly.MonthlyTable, "_alter", 2)
    with pytest.raises(RuntimeError, match="stopped"):
        loaded_twice.compact()
    assert collect_sorted_rows(loaded_twice.read()) == rows_before
    loaded_twice.compact()
    assert collect_sorted_rows(loaded_twice.read()) == rows_before
    assert count_files_by_month(loaded_twice) == {
        None: 1,
        "2024-01": 1,
        "2024-02": 1,
        "2024-03": 1,
    }

    table.load_transactions(
        warehouse,
        records.parse_lines(
            make_transaction_lines(
                spark, make_sale_line("2024-01-09"), make_sale_line("?")
            )
        ),
    )
    assert count_files_by_month(loaded_twice) == {
        None: 2,
        "2024-01": 2,
        "2024-02": 1,
        "2024-03": 1,
    }


def test_compaction_splits_large_partition_into_multiple_files(spark, warehouse):
    for _ in range(4):
        monthly_table = table.load_transactions(
            warehouse,
            records.parse_lines(
                make_transaction_lines(spark, *[make_sale_line("2024-01-01")] * 100)
            ),
        )
    total_bytes = sum(
        size for _, _, size, *_ in collect_sorted_rows(monthly_table.files())
    )
    assert collect_sorted_rows(
        table.compact_and_report(monthly_table, total_bytes // 2 + 1)
    ) == [("2024-01", 400, 400, 4, 2)]


def test_create_table_rejects_location_with_orphaned_files(
    spark, warehouse, loaded_twice
):
    drop_table(spark, loaded_twice.name)
    with pytest.raises(RuntimeError, match="does not know"):
        table.create_table(warehouse)


def test_backdated_file_is_loaded_exactly_once_after_mid_batch_failure(
    spark, warehouse, tmp_path, monkeypatch
):
    def run_loader():
        return TransactionFileLoader(warehouse).catch_up(
            read_inbox_stream(spark, str(tmp_path))
        )

    def append_partially_and_fail(monthly_table, df):
        partial_df = monthly_table._by_month(df.filter("dt IS NOT NULL").distinct())
        partial_df.write.mode("append").partitionBy("dt_month").parquet(
            monthly_table.folder
        )
        raise RuntimeError("stopped")

    write_csv(
        tmp_path / "a.csv", make_sale_line("2024-01-01"), make_sale_line("2024-01-01")
    )
    run_loader()
    write_csv(
        tmp_path / "b.csv",
        make_sale_line("2024-01-05"),
        *[make_sale_line("2024-02-01")] * 2,
        make_sale_line("?"),
        "x" * 129,
    )
    os.utime(
        tmp_path / "b.csv", ((tmp_path / "a.csv").stat().st_mtime - 365 * 86_400,) * 2
    )
    with monkeypatch.context() as patcher, pytest.raises(Exception, match="stopped"):
        patcher.setattr(monthly.MonthlyTable, "append", append_partially_and_fail)
        run_loader()
    for _ in range(2):
        job = run_loader()
        assert collect_sorted_rows(job.summary()) == [
            (None, 1, 1, 1),
            ("2024-01", 3, 2, 3),
            ("2024-02", 2, 1, 2),
        ]
        assert job.rejected.read().count() == 1


def test_table_lifecycle_reports_schema_and_cleans_up(spark, small_data):
    description = collect_sorted_rows(
        table.lakehouse_table_lifecycle(spark, small_data)
    )
    row_count = run_sql(crosscheck_sql.LOADED_TRANSACTIONS, small_data).num_rows
    declared_columns = enumerate(table.TABLE_COLUMNS.items(), start=1)
    expected = [
        (position, name, data_type, name == "dt", row_count)
        for position, (name, data_type) in declared_columns
    ]
    assert [row[:5] for row in description] == expected
    assert description[0][5].startswith("file:")
    assert list_tables(spark, "dev") == []
    assert (
        spark.conf.get("spark.checkpoint.dir")
        not in spark.catalog.getDatabase("dev").locationUri
    )


def test_preview_returns_ten_loaded_rows(spark, small_data):
    preview_counts = Counter(
        collect_sorted_rows(table.transactions_preview(spark, small_data))
    )
    assert preview_counts.total() == 10
    assert preview_counts <= Counter(
        row[:7]
        for row in collect_sorted_rows(
            run_sql(crosscheck_sql.LOADED_TRANSACTIONS, small_data)
        )
    )


def test_table_file_metadata_matches_files_on_disk(spark, small_data):
    monthly_stats = collect_sorted_rows(
        table.transactions_table_files(spark, small_data)
    )
    expected = collect_sorted_rows(run_sql(crosscheck_sql.MONTH_SUMMARY, small_data))
    assert [row[:4] for row in monthly_stats] == [row[:4] for row in expected]
    for *_, file_count, total_bytes, paths in monthly_stats:
        sizes = [uri_to_path(path).stat().st_size for path in paths]
        assert (file_count, total_bytes) == (len(sizes), sum(sizes))


def test_quarterly_loads_compact_to_one_file_per_month(spark, sample_data):
    monthly_stats = collect_sorted_rows(
        table.transactions_table_compaction(spark, sample_data)
    )
    expected = collect_sorted_rows(run_sql(crosscheck_sql.MONTH_SUMMARY, sample_data))
    assert [row[:3] for row in monthly_stats] == [
        (month, count, total) for month, count, _, _, total in expected
    ]
    assert max(row[3] for row in monthly_stats) > 1 and {
        row[4] for row in monthly_stats
    } == {1}


def test_partition_expiry_is_retryable_and_lists_only_unused_files(
    warehouse, loaded_twice, monkeypatch
):
    unused_files_table = warehouse.table("dev", "unused")
    loaded_twice.restate(["2024-03"], lambda df: df)
    inject_failure_at_call(monkeypatch, monthly.MonthlyTable, "_alter", 2)
    with pytest.raises(RuntimeError, match="stopped"):
        loaded_twice.expire("2024-03")
    loaded_twice.expire("2024-03")
    report_df = table.expire_and_report(loaded_twice, "2024-03", unused_files_table)
    assert collect_sorted_rows(report_df.drop("unused_bytes")) == [
        (None, False, 2, 2, 2, 0),
        ("2024-03", False, 2, 2, 2, 2),
    ]
    active_files = {
        uri_to_path(path) for _, path, *_ in collect_sorted_rows(loaded_twice.files())
    }
    files_on_disk = set(uri_to_path(loaded_twice.folder).rglob("*.parquet"))
    unused_file_sizes = {
        file: file.stat().st_size for file in files_on_disk - active_files
    }
    assert {
        uri_to_path(path): size
        for _, path, size in collect_sorted_rows(unused_files_table.read())
    } == unused_file_sizes


def test_retention_matches_crosscheck_sql(spark, small_data):
    report_df = table.transactions_table_retention(spark, small_data)
    assert_matches_sql(
        report_df.drop("unused_files", "unused_bytes"),
        crosscheck_sql.MONTHS_AFTER_EXPIRY,
        small_data,
    )
    assert report_df.filter(
        "expired AND (unused_files = 0 OR unused_bytes = 0)"
    ).isEmpty()
