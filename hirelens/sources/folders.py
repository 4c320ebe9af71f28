"""Versioned Parquet tables with atomic writes that are safe to interrupt and retry.

Spark's save modes lack these guarantees: an interrupted append leaves partial data, a retry duplicates rows, and
an overwrite deletes the old files before the new ones are in place. Each write here is therefore a regular Spark write
to a new folder, committed by renaming a small manifest of the active folders into place::

    metrics/load=7-3f9c.../month=2024-06-01/part-....parquet
    metrics/_versions/0000000007.json

Concurrent writers are not supported. Files are never deleted, so previously read DataFrames remain valid.
"""

import json
import logging
from bisect import bisect_left
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import Literal
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hirelens.sources import files
from hirelens.sources.schemas import conform_to_schema

log = logging.getLogger(__name__)

# Spark's partition name for null values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# FolderTable.accumulate compacts the table before it exceeds this many loads.
MAX_LOADS = 8


@dataclass
class _Version:
    number: int = 0
    folders: list[str] = field(default_factory=list)
    named_loads: dict[str, str] = field(default_factory=dict)
    progress: int | None = None


@dataclass(frozen=True)
class FolderTable:
    """A Parquet table at ``path`` with atomic writes, created on first write.

    ``partition_by`` names a date column. Partitions are daily unless a longer ``period`` is set, which avoids small
    files for aggregate tables. Adaptive query execution splits large partitions across multiple write tasks.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: str | None = None
    period: Literal["week", "month"] | None = None

    def exists(self) -> bool:
        """Return whether any version has been committed at ``path``."""
        return files.exists(self.spark, self._version_file(1))

    def read(self, start_dates: Iterable[date | None] | None = None) -> DataFrame:
        """Read a snapshot unaffected by later writes, optionally limited to partitions that begin on ``start_dates``."""
        version = self._current()
        return self._scan(
            version.folders
            if start_dates is None
            else self._stored_beside(version, [], start_dates)
        )

    def read_checked(self) -> DataFrame:
        """Like :meth:`read`, but validate the files against the declared schema. Use for externally written tables."""
        folders = self._current().folders
        return (
            conform_to_schema(
                self._load(self.spark.read, folders), self.schema, self.path
            )
            if folders
            else self._scan([])
        )

    def progress(self) -> int | None:
        """Return the offset that an incremental job committed with its last write."""
        return self._current().progress

    def has_load(self, load_id: str) -> bool:
        """Return whether ``load_id`` has already been committed."""
        return load_id in self._current().named_loads

    def append(
        self, rows: DataFrame, load_id: str | None = None, completes: Sequence[str] = ()
    ) -> DataFrame:
        """Append ``rows`` and return them as stored. The write is skipped if ``load_id`` has already been committed.

        Load IDs in ``completes`` are also recorded as committed, as in :meth:`merge`.
        """
        version = self._current()
        if load_id in version.named_loads:
            log.info("%s already has the load %s", self.path, load_id)
            return self._scan(self._folders_of(version.named_loads[load_id]))
        new_folders = self._folders_of(
            self._write(version, rows, [load_id, *completes] if load_id else completes)
        )
        self._publish(version, new_folders, [])
        return self._scan(new_folders)

    def accumulate(
        self,
        rows: DataFrame,
        aggregate: Callable[[DataFrame], DataFrame],
        progress: int,
    ) -> None:
        """Append a batch of materialized ``rows`` to an unpartitioned table, unless it is already at ``progress``.

        Each batch applies ``aggregate`` only to its own rows, and readers aggregate across loads. To limit the number
        of loads, the table is periodically compacted first. Compaction commits separately, so the batch can be retried.
        """
        version = self._current()
        if version.progress == progress or rows.isEmpty():
            return
        if len(version.folders) >= MAX_LOADS:
            self.overwrite(aggregate(self.read()))
            version = self._current()
        self._publish(version, [self._write(version, aggregate(rows))], [], progress)

    def overwrite(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return them as stored."""
        version = self._current()
        new_folders = self._folders_of(self._write(version, rows))
        self._publish(version, new_folders, version.folders)
        return self._scan(new_folders)

    def replace_partitions(
        self, rows: DataFrame, progress: int | None = None
    ) -> DataFrame:
        """Overwrite the partitions present in ``rows`` without reading existing data, and return the rows as stored."""
        version = self._current()
        new_folders = self._folders_of(self._write(version, rows))
        self._publish(
            version, new_folders, self._stored_beside(version, new_folders), progress
        )
        return self._scan(new_folders)

    def replace_day(
        self, rows: DataFrame, day: date, completes: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite ``day`` with ``rows``, which must all have that date. Empty input clears the day."""
        retired = self.spark.range(1, numPartitions=1).select(
            F.lit(day).alias(self.partition_by)
        )
        return self.merge(rows, [self.partition_by], retired, completes=completes)

    def merge(
        self,
        rows: DataFrame,
        key: Sequence[str],
        retired: DataFrame | None = None,
        progress: int | None = None,
        completes: Sequence[str] = (),
    ) -> DataFrame:
        """Upsert ``rows``, replacing all existing rows with the same ``key``, and return them as stored.

        Existing rows whose key appears in ``retired`` are also deleted. The key must determine the partition, because
        only affected partitions are rewritten.
        """
        version = self._current()
        new_folders = self._folders_of(self._write(version, rows, completes))
        upserted_rows = self._scan(new_folders)
        delete_keys = upserted_rows.select(*key)
        retired_partitions = []
        if retired is not None and version.folders:
            delete_keys = delete_keys.union(retired.select(*key))
            retired_partitions = [
                start
                for (start,) in retired.select(self._partition_start())
                .distinct()
                .collect()
            ]
        affected_folders = self._stored_beside(version, new_folders, retired_partitions)
        if affected_folders:
            delete_keys = delete_keys.distinct().toDF(
                *(f"outdated_{column}" for column in key)
            )
            join_condition = " AND ".join(
                f"`{column}` <=> `outdated_{column}`" for column in key
            )
            unchanged_rows = self._scan(affected_folders).join(
                delete_keys, F.expr(join_condition), "anti"
            )
            new_folders = new_folders + self._folders_of(
                self._write(version, unchanged_rows)
            )
        self._publish(version, new_folders, affected_folders, progress)
        return upserted_rows

    def unused_folders(self) -> list[str]:
        """List superseded folders and those orphaned by failed writes, for cleanup by the owner's retention policy."""
        active_folders, all_folders = set(self._current().folders), []
        for load_folder in files.list_names(self.spark, self.path):
            if load_folder.startswith("load="):
                partitions = [
                    name
                    for name in files.list_names(
                        self.spark, f"{self.path}/{load_folder}"
                    )
                    if "=" in name
                ]
                all_folders += [
                    f"{load_folder}/{partition}" for partition in partitions
                ] or [load_folder]
        return [
            f"{self.path}/{folder}"
            for folder in all_folders
            if folder not in active_folders
        ]

    def _version_file(self, number: int) -> str:
        return f"{self.path}/_versions/{number:010d}.json"

    def _current(self) -> _Version:
        """Find the latest version by exponential search: numbers are contiguous and streams create too many to list."""

        def is_missing(number: int) -> bool:
            return not files.exists(self.spark, self._version_file(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest = bisect_left(range(1, upper_bound), True, key=is_missing)
        manifest = (
            json.loads(files.read_text(self.spark, self._version_file(latest)))
            if latest
            else {}
        )
        # Ignore the per-load row counts in legacy manifests.
        manifest.pop("sizes", None)
        return _Version(**manifest)

    def _publish(
        self,
        base: _Version,
        added: list[str],
        removed: list[str],
        progress: int | None = None,
    ) -> None:
        version = _Version(
            number=base.number + 1,
            folders=sorted(set(base.folders).difference(removed).union(added)),
            named_loads=base.named_loads,
            progress=base.progress if progress is None else progress,
        )
        files.write_text(
            self.spark, self._version_file(version.number), json.dumps(asdict(version))
        )
        log.info("committed version %d of %s", version.number, self.path)

    def _write(
        self, base: _Version, rows: DataFrame, load_ids: Sequence[str] = ()
    ) -> str:
        rows = conform_to_schema(rows, self.schema, self.path)
        partition_columns = []
        if self.partition_by is not None:
            partition_columns = [self.period or self.partition_by]
            rows = rows.withColumn(partition_columns[0], self._partition_start()).hint(
                "rebalance", *partition_columns
            )
        load_folder = f"load={base.number + 1}-{uuid4().hex}"
        rows.write.parquet(f"{self.path}/{load_folder}", partitionBy=partition_columns)
        base.named_loads |= dict.fromkeys(load_ids, load_folder)
        return load_folder

    def _partition_start(self) -> Column:
        return (
            F.trunc(self.partition_by, self.period)
            if self.period
            else F.col(self.partition_by)
        )

    def _folders_of(self, load_folder: str) -> list[str]:
        if self.partition_by is None:
            return [load_folder]
        return [
            f"{load_folder}/{partition}"
            for partition in files.list_names(self.spark, f"{self.path}/{load_folder}")
        ]

    def _stored_beside(
        self,
        version: _Version,
        new_folders: list[str],
        start_dates: Iterable[date | None] = (),
    ) -> list[str]:
        """Return the active folders for partitions that appear in ``new_folders`` or begin on ``start_dates``."""
        partitions = {folder.partition("/")[2] for folder in new_folders}
        partitions.update(
            f"{self.period or self.partition_by}={start or NULL_PARTITION}"
            for start in start_dates
        )
        return [
            folder
            for folder in version.folders
            if folder.partition("/")[2] in partitions
        ]

    def _scan(self, folders: list[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema)
        if not folders:
            return reader.parquet().limit(0)
        return self._load(reader, folders).selectExpr(
            *(f"`{name}`" for name in self.schema.names)
        )

    def _load(self, reader: DataFrameReader, folders: list[str]) -> DataFrame:
        return reader.option("basePath", self.path).parquet(
            *(f"{self.path}/{folder}" for folder in folders)
        )
