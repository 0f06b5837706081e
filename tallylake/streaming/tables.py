"""Parquet sinks for ``foreachBatch``, which has at-least-once semantics and may replay a batch."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.operators.frames import create_empty_df
from tallylake.sources.files import read_parquet
from tallylake.sources.schemas import to_ddl
from tallylake.storage import (
    TrackedFolderWriter,
    list_completed_folders,
    writer_with_success_marker,
    glob_paths,
    unique_name,
)

NUM_PERIOD_PARTITIONS = 4096


class AppendedBatches:
    """A Parquet dataset with one ``batch_id=N`` partition per batch. Reads include only completed writes."""

    def __init__(
        self, spark: SparkSession, folder: str, columns: Mapping[str, str]
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._columns = columns

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has already been committed."""
        return bool(
            list_completed_folders(self._spark, f"{self._folder}/batch_id={batch_id}/*")
        )

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Write the declared columns of a batch, unless it has already been committed."""
        if not self.has(batch_id):
            attempt_path = (
                f"{self._folder}/batch_id={batch_id}/attempt={unique_name('write')}"
            )
            writer_with_success_marker(df.select(*self._columns)).parquet(attempt_path)

    def read(self, with_batch_id: bool = False) -> DataFrame:
        """Return the rows of all committed batches."""
        columns = (
            {**self._columns, "batch_id": "bigint"} if with_batch_id else self._columns
        )
        if folders := list_completed_folders(
            self._spark, f"{self._folder}/batch_id=*/*"
        ):
            reader = self._spark.read.schema(to_ddl(columns)).option(
                "basePath", self._folder
            )
            return reader.parquet(*folders).select(*columns)
        return create_empty_df(self._spark, columns)


class PeriodLog:
    """An append-only log partitioned by ``period``, so a batch reads only the periods it needs, even for late data.

    The partition key is the period number modulo ``NUM_PERIOD_PARTITIONS``. A replayed batch is appended again, so
    duplicate rows must be harmless or removable on read.
    """

    def __init__(
        self, spark: SparkSession, folder: str, columns: Mapping[str, str], period: str
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._columns = columns
        self._period = period

    def add(self, df: DataFrame) -> None:
        """Append the declared columns of ``df`` to the log."""
        partitioned_df = df.select(*self._columns, self._slot().alias("slot")).hint(
            "rebalance", "slot"
        )
        partitioned_df.write.mode("append").partitionBy("slot").parquet(self._folder)

    def near(self, df: DataFrame, distances: Collection[int] = (0,)) -> DataFrame:
        """Read the partitions that hold the periods in ``df``, offset by each of ``distances``."""
        stored_folders = glob_paths(self._spark, f"{self._folder}/slot=*")
        input_slots = (
            df.agg(F.collect_set(self._slot())).first()[0] if stored_folders else []
        )
        target_slots = {
            (slot + distance) % NUM_PERIOD_PARTITIONS
            for slot in input_slots
            for distance in distances
        }
        folders = [
            folder
            for folder in stored_folders
            if int(folder.rpartition("=")[2]) in target_slots
        ]
        return read_parquet(self._spark, folders, self._columns)

    def _slot(self) -> Column:
        return F.pmod(self._period, F.lit(NUM_PERIOD_PARTITIONS))


class _PartialResult(NamedTuple):
    first_batch: int
    last_batch: int
    folder: str


class MergedBatches:
    """An incremental aggregate built from per-batch partial results, such as sums, maxima or sessions.

    ``merge_func`` aggregates rows while preserving their columns, and must be associative and commutative. Each batch
    is compacted with the most recent parts, as long as the next part spans no more batches than are already being
    compacted. After n batches there are therefore at most log n parts, and each row has been rewritten at most
    log n times. If ``small`` is set, the whole result is rewritten on every batch instead.

    A part is committed once its success marker is written, so an interruption at any point leaves a consistent result.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        columns: Mapping[str, str],
        merge_func: Callable[[DataFrame], DataFrame],
        small: bool = False,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._columns = columns
        self._merge = merge_func
        self._small = small
        self._own_folders = TrackedFolderWriter(spark)
        self._superseded: list[_PartialResult] = []

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Merge a batch into the result, unless it has already been committed."""
        parts = self._parts()
        if parts and parts[-1].last_batch > batch_id:
            raise RuntimeError(
                f"{self._folder} is ahead of the stream's checkpoint; restart from an empty folder"
            )
        if parts and parts[-1].last_batch == batch_id:
            return
        first_batch, parts_to_compact = batch_id, []
        while parts and (
            self._small
            or parts[-1].last_batch - parts[-1].first_batch <= batch_id - first_batch
        ):
            parts_to_compact.append(parts.pop())
            first_batch = parts_to_compact[-1].first_batch
        merged_df = self._merge(
            df.select(*self._columns).union(self._scan(parts_to_compact))
        )
        part_name = unique_name(f"batches_{first_batch}_{batch_id}")
        self._own_folders.write(
            merged_df.select(*self._columns), f"{self._folder}/{part_name}"
        )
        # Delete superseded parts one batch after compaction so that in-flight reads can finish.
        for part in self._superseded:
            self._own_folders.release(part.folder)
        self._superseded = parts_to_compact

    def read(
        self, pre_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Return the merged result of all batches. ``pre_filter`` is applied to the stored rows before merging."""
        parts = self._parts()
        df = self._scan(parts) if pre_filter is None else pre_filter(self._scan(parts))
        return (self._merge(df) if len(parts) > 1 else df).select(*self._columns)

    def retired_folders(self) -> list[str]:
        """List superseded and orphaned part folders from earlier runs. They can be deleted while the job is idle."""
        active_names = {part.folder.rsplit("/", 1)[1] for part in self._parts()}
        all_folders = glob_paths(self._spark, f"{self._folder}/batches_*")
        return [
            folder
            for folder in all_folders
            if folder.rsplit("/", 1)[1] not in active_names
        ]

    def _parts(self) -> list[_PartialResult]:
        """Return the committed parts that have not been superseded by compaction, oldest first."""
        names = [
            folder.rsplit("/", 1)[1]
            for folder in list_completed_folders(
                self._spark, f"{self._folder}/batches_*"
            )
        ]
        committed_parts = [
            _PartialResult(*map(int, name.split("_")[1:3]), f"{self._folder}/{name}")
            for name in names
        ]
        active_parts: list[_PartialResult] = []
        for part in sorted(
            committed_parts, key=lambda part: (part.first_batch, -part.last_batch)
        ):
            if not active_parts or part.first_batch > active_parts[-1].last_batch:
                active_parts.append(part)
        return active_parts

    def _scan(self, parts: Sequence[_PartialResult]) -> DataFrame:
        return read_parquet(self._spark, [part.folder for part in parts], self._columns)
