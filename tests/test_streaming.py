"""Tests that streaming results match batch results regardless of arrival order, micro-batch boundaries and restarts."""

from __future__ import annotations

import logging
import os
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallylake.retail.sales import SalesTables
from tallylake.retail.staging import stg_orders
from tallylake.sources.streams import read_stream
from tallylake.streaming import orders, sensor_state
from tallylake.streaming.tables import MergedBatches
from tests.support import (
    SENSOR_START,
    append_table_file,
    with_task_failure,
    make_df,
    uri_to_path,
    collect_sorted_rows,
    make_sensor_message,
)

NUM_CHUNKS = 3


def append_table_chunk(
    target_dir: Path, source_dir: str, table_name: str, chunk_index: int
) -> None:
    """Append one third of the source table's unordered rows as a new file."""
    source_table = pq.read_table(f"{source_dir}/{table_name}.parquet")
    append_table_file(
        target_dir,
        table_name,
        source_table.take(list(range(chunk_index, source_table.num_rows, NUM_CHUNKS))),
    )


def run_batches(spark, job_cls, data_dir: Path, *batches):
    for batch in batches:
        append_table_file(data_dir, "sensor_messages", batch)
    stream_df = read_stream(spark, str(data_dir), "sensor_messages", files_per_batch=1)
    return job_cls(spark, f"{data_dir}/job").catch_up(stream_df)


def second(offset_seconds):
    return SENSOR_START + timedelta(seconds=offset_seconds)


def test_dispatch_join_requires_exact_order_reference_within_three_days(
    spark, tmp_path
):
    movements = [
        ("ORD-7", 0),
        ("ORD-7", 259_200),
        ("ORD-7", 259_200.001),
        ("ORD-7", -0.001),
    ]
    movements += [("ORD-07", 1), ("ORD- 7", 2), ("PO--7", 3), ("ORD-?", 4)]
    logs = [
        {
            "movement_type": "OUT",
            "reference_id": reference_id,
            "log_timestamp": second(delay),
        }
        for reference_id, delay in movements
    ]
    append_table_file(tmp_path, "raw_inventory_logs", logs)
    append_table_file(
        tmp_path, "raw_orders", [{"order_id": 7, "order_date": second(0)}]
    )
    matched_df = orders.orders_dispatch_stream_match(spark, str(tmp_path))
    assert collect_sorted_rows(matched_df.select("delay_seconds")) == [(0,), (259_200,)]


def test_late_reading_merges_two_sessions(spark, tmp_path):
    job = run_batches(
        spark,
        sensor_state.Sessions,
        tmp_path,
        [make_sensor_message(0, 0, 20), make_sensor_message(1, 600, 20)],
    )
    assert job.read().count() == 2
    job = run_batches(
        spark,
        sensor_state.Sessions,
        tmp_path,
        [make_sensor_message(2, 300, 20), make_sensor_message(3, 901, 20)],
    )
    assert collect_sorted_rows(job.read()) == [
        ("s", second(0), second(600), 3),
        ("s", second(901), second(901), 1),
    ]


def test_late_readings_split_and_restore_multi_hour_alert(spark, tmp_path):
    def ingest_and_collect_alerts(*readings):
        batch = [
            make_sensor_message(offset, *reading)
            for offset, reading in enumerate(readings)
        ]
        return collect_sorted_rows(
            run_batches(spark, sensor_state.HeatAlerts, tmp_path, batch).read()
        )

    assert ingest_and_collect_alerts((3599, 31), (3600, 32), (90_000, 31)) == [
        ("s", second(3599), second(90_000), 3, 32.0)
    ]
    assert ingest_and_collect_alerts((3700, 30), (3800, 31)) == []
    assert ingest_and_collect_alerts((3700, 35)) == [
        ("s", second(3599), second(90_000), 5, 35.0)
    ]


def test_merged_batches_compact_count_each_batch_once_and_ignore_incomplete_writes(
    spark, tmp_path
):
    def open_table():
        return MergedBatches(
            spark,
            str(tmp_path),
            {"n": "bigint"},
            lambda df: df.agg(F.sum("n").alias("n")),
        )

    batch_df = make_df(spark, "n bigint", [(1,)])
    totals = open_table()
    assert totals.read().count() == 0
    for batch_id in range(11):
        totals.add(batch_df, batch_id)
        totals.add(batch_df, batch_id)
    with pytest.raises(Exception, match="stopped"):
        totals.add(with_task_failure(batch_df), 11)
    assert collect_sorted_rows(open_table().read()) == [(11,)]
    assert sorted(
        path.parent.name.split("_")[1:3] for path in tmp_path.glob("*/_SUCCESS")
    ) == [
        ["0", "7"],
        ["10", "10"],
        ["8", "9"],
    ]
    open_table().add(batch_df, 11)
    assert collect_sorted_rows(open_table().read()) == [(12,)]
    retired_paths = [uri_to_path(folder) for folder in open_table().retired_folders()]
    assert sorted(
        path.name.split("_")[1:3]
        for path in tmp_path.iterdir()
        if path not in retired_paths
    ) == [
        ["0", "7"],
        ["8", "11"],
    ]
    with pytest.raises(RuntimeError, match="ahead of the stream"):
        open_table().add(batch_df, 0)


def test_deduplicator_stores_unique_ids_and_rewrites_only_for_earlier_duplicate(
    spark, tmp_path
):
    def make_message(message_id, offset, delay):
        return offset, *make_sensor_message(message_id, 0, 20, delay)[1:]

    initial_batches = [make_message(1, 0, 5), make_message(2, 1, 5)], [
        make_message(3, 2, 5)
    ]
    job = run_batches(spark, sensor_state.FirstCopies, tmp_path, *initial_batches)
    paths_before = job.stored.current()
    assert (
        run_batches(
            spark, sensor_state.FirstCopies, tmp_path, [make_message(1, 3, 9)]
        ).stored.current()
        == paths_before
    )
    paths_after = run_batches(
        spark, sensor_state.FirstCopies, tmp_path, [make_message(1, 4, 0)]
    ).stored.current()
    assert [
        batch_id
        for batch_id in paths_after
        if paths_after[batch_id] != paths_before[batch_id]
    ] == ["0"]
    stored_df = spark.read.parquet(*paths_after.values()).select(
        "message_id", "msg_offset"
    )
    assert collect_sorted_rows(stored_df) == [("1", 4), ("2", 1), ("3", 2)]


def test_batch_with_late_reading_scans_only_affected_hourly_partitions(spark, tmp_path):
    def make_hot_readings(hour, *seconds):
        return [
            make_sensor_message(3600 * hour + second, 3600 * hour + second, 35)
            for second in seconds
        ]

    run_batches(
        spark,
        sensor_state.HeatAlerts,
        tmp_path,
        *[
            make_hot_readings(hour, 0) + make_hot_readings(hour + 1, 0)
            for hour in range(0, 8, 2)
        ],
    )
    for partition_dir in sorted((tmp_path / "job" / "points").glob("slot=*"))[1:-1]:
        for file in partition_dir.glob("*.parquet"):
            file.write_text("damaged on purpose")
    job = run_batches(
        spark,
        sensor_state.HeatAlerts,
        tmp_path,
        make_hot_readings(0, 1) + make_hot_readings(7, 1),
    )
    assert collect_sorted_rows(job.read()) == [
        ("s", second(0), second(7 * 3600 + 1), 10, 35.0)
    ]
