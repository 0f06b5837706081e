from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallylake import storage
from tallylake.sinks import catalog
from tests.support import (
    with_task_failure,
    make_df,
    collect_sorted_rows,
    settings,
    inject_failure_at_call,
)


def numbers(spark, *values):
    return make_df(spark, "n bigint", [(value,) for value in values])


def make_session_without_shared_dir(master):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf={}, sparkContext=context)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df = storage.materialize(numbers(spark, 1, 2), "numbers")
    assert collect_sorted_rows(materialized_df) == [(1,), (2,)]
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


def test_cleanup_scratch_preserves_shared_folder_and_other_process_data(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(storage, "shared_folder", lambda _: str(tmp_path))
    (tmp_path / "tallylake_of_another_process").mkdir()
    storage.materialize(numbers(spark, 1), "numbers")
    assert len(list(tmp_path.iterdir())) == 2
    storage.cleanup_scratch(spark)
    assert [path.name for path in tmp_path.iterdir()] == [
        "tallylake_of_another_process"
    ]


def test_shared_folder_falls_back_to_temp_dir_only_in_local_mode(monkeypatch):
    monkeypatch.setattr(storage, "absolute_path", lambda _, path: path)
    assert Path(
        storage.shared_folder(make_session_without_shared_dir("local[2]"))
    ).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_folder(make_session_without_shared_dir("yarn"))


def test_release_deletes_only_tracked_folders(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    writer = storage.TrackedFolderWriter(spark)
    writer.write(numbers(spark, 1), f"{tmp_path}/ours")
    for name in ("ours", "theirs"):
        writer.release(f"{tmp_path}/{name}")
    assert [path.name for path in tmp_path.iterdir()] == ["theirs"]


def test_success_marker_is_written_even_when_disabled_in_config(spark, tmp_path):
    with settings(spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}):
        storage.writer_with_success_marker(numbers(spark, 1)).parquet(f"{tmp_path}/out")
    assert storage.list_completed_folders(spark, f"{tmp_path}/out")


def test_replace_accepts_rows_derived_from_target_table(spark, warehouse):
    table = warehouse.table("mart", "numbers")
    assert table.read_if_exists() is None
    original_df = table.replace(numbers(spark, 1, 2))
    table.replace(original_df.select((F.col("n") * 10).alias("n")))
    assert collect_sorted_rows(spark.table(table.name)) == [(10,), (20,)]
    assert collect_sorted_rows(original_df) == [(1,), (2,)]
    assert len(table.retired_folders()) == 1


def test_replace_allows_schema_change(spark, warehouse):
    table = warehouse.table("mart", "numbers")
    table.replace(numbers(spark, 1))
    assert collect_sorted_rows(
        table.replace(make_df(spark, "n int, word string", [(2, "two")]))
    ) == [(2, "two")]


@pytest.mark.parametrize(
    ("step", "rows"),
    [
        ((catalog, "drop_table"), [(1,)]),
        ((catalog.Table, "read_if_exists"), [("two",)]),
    ],
)
def test_interrupted_schema_change_leaves_old_or_new_table(
    spark, warehouse, monkeypatch, step, rows
):
    table = warehouse.table("mart", "numbers")
    words_df = make_df(spark, "word string", [("two",)])
    table.replace(numbers(spark, 1))
    inject_failure_at_call(monkeypatch, *step, 2)
    with pytest.raises(RuntimeError, match="stopped"):
        table.replace(words_df)
    assert collect_sorted_rows(table.read_if_exists()) == rows
    assert collect_sorted_rows(table.replace(words_df)) == [("two",)]
    assert catalog.list_tables(spark, warehouse.namespace("mart")) == ["numbers"]


@pytest.mark.parametrize("write", [catalog.Table.replace, catalog.Table.append])
def test_failed_write_leaves_table_unchanged(spark, warehouse, write):
    table = warehouse.table("mart", "numbers")
    with pytest.raises(Exception, match="stopped"):
        write(table, with_task_failure(numbers(spark, 7)))
    assert not table.exists()
    write(table, numbers(spark, 1))
    with pytest.raises(Exception, match="stopped"):
        write(table, numbers(spark, 8).union(with_task_failure(numbers(spark, 9))))
    assert collect_sorted_rows(table.read()) == [(1,)]


def test_append_preserves_existing_files(spark, warehouse):
    table = warehouse.table("staging", "numbers")
    table.append(numbers(spark, 1))
    original_files = set(table.read().inputFiles())
    table.append(numbers(spark, 1, 2))
    table.append(numbers(spark))
    assert collect_sorted_rows(table.read()) == [(1,), (1,), (2,)]
    assert original_files < set(table.read().inputFiles())


def test_catalog_operations_handle_special_characters_in_warehouse_path(
    spark, tmp_path
):
    warehouse = catalog.Warehouse.at(
        spark, f"{tmp_path}/o'clock shop", storage.unique_name("test")
    )
    table = warehouse.table("mart", "numbers")
    namespace = f"{warehouse.prefix}mart"
    table.replace(numbers(spark, 1))
    assert collect_sorted_rows(table.replace(numbers(spark, 2))) == [(2,)]
    catalog.ensure_namespace(spark, namespace)
    assert namespace in catalog.list_namespaces(spark)
    assert catalog.list_tables(spark, namespace) == ["numbers"]
    location = catalog.table_location(spark, table.name)
    catalog.drop_table(spark, table.name)
    assert catalog.list_tables(spark, namespace) == []
    assert storage.has_data(spark, location)


def test_rejects_sql_injection_in_table_name(spark):
    with pytest.raises(ValueError, match="Not a valid catalog name"):
        catalog.drop_table(spark, "a PURGE")
