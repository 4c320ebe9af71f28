"""Shared streaming helpers for opening sources, starting queries and replaying stored tables."""

import math
import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from hirelens.sources import (
    Database,
    FolderTable,
    Location,
    files,
    read_table,
    scratch_folder,
)
from hirelens.sources.schemas import TABLES
from hirelens.sources.scratch import short_lived_scratch

# State is never evicted and would outgrow the heap, so keep it in RocksDB with changelog checkpointing.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# By default Spark skips files over a week older than the newest one, which can affect restored or copied files.
MAX_FILE_AGE = "36500d"

# Files present at startup are split into this many batches. A persistent stream's per-batch file limit is at least
# MIN_FILES_PER_BATCH, so it can keep up with a folder that starts small.
REPLAY_BATCHES = 3
MIN_FILES_PER_BATCH = 100
MAX_FILES_PER_BATCH = 1000

# Serialize query startup so that one query cannot unset session settings while another is starting.
_start_lock = threading.Lock()


def watch_folder(
    spark: SparkSession, folder: str, schema: StructType, files_per_batch: int
) -> DataFrame:
    """Read the Parquet files arriving in ``folder`` as a stream with the given ``schema``."""
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE
    )
    return reader.parquet(folder).select(*schema.names)


def open_stream(
    spark: SparkSession,
    source: Location,
    table: str,
    target: str | None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Validate a table's ``columns`` and open them as a multi-batch stream that can resume from ``target``.

    A folder is streamed in place. A single file is first split into parts staged in ``target``, and must not change
    afterwards. Databases and versioned tables are not append-only, so they are supported only in dry runs, where
    ``target`` is ``None``.
    """
    schema = StructType(
        [TABLES[table][name] for name in columns or TABLES[table].names]
    )
    path = f"{source}/{table}.parquet"
    if isinstance(source, Database) or FolderTable(spark, path, schema).exists():
        if target is not None:
            raise ValueError(
                f"{table}: only plain Parquet files can be watched for new rows"
            )
        return _split_and_stream(
            read_table(spark, source, table, schema), scratch_folder(spark, table)
        )
    if files.exists(spark, path) and not files.list_names(spark, path):
        return watch_folder(spark, path, schema, MAX_FILES_PER_BATCH)

    df = read_table(spark, source, table, schema)
    input_files = df.inputFiles()
    if target is None and len(input_files) < REPLAY_BATCHES:
        return _split_and_stream(df, scratch_folder(spark, table))
    if files.is_file(spark, path):
        staging_folder = f"{target}/input/{table}"
        fingerprint = f"{files.size(spark, input_files[0])}-bytes"
        if set(files.list_names(spark, staging_folder)) - {fingerprint}:
            raise ValueError(
                f"{path} has changed since the stream began; add new rows as files in a folder"
            )
        return _split_and_stream(df, f"{staging_folder}/{fingerprint}")
    files_per_batch = min(
        math.ceil(len(input_files) / REPLAY_BATCHES), MAX_FILES_PER_BATCH
    )
    return watch_folder(
        spark,
        path,
        schema,
        (
            files_per_batch
            if target is None
            else max(files_per_batch, MIN_FILES_PER_BATCH)
        ),
    )


def start(
    spark: SparkSession, writer: DataStreamWriter, target: str, every: str | None
) -> StreamingQuery:
    """Start a streaming query with its checkpoint in ``target``.

    ``every`` is the trigger interval, such as "5 minutes". If unset, the query processes available files and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with _start_lock, _session_defaults(spark, LARGE_STATE_SETTINGS):
        return (
            writer.option("checkpointLocation", f"{target}/checkpoint")
            .trigger(**trigger)
            .start()
        )


def start_updates(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    target: str,
    every: str | None,
    mode: str = "update",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each batch's new or changed rows and the batch id.

    The last batch may be replayed after a restart, so ``process_batch`` must be idempotent.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    return start(
        stream.sparkSession,
        stream.writeStream.outputMode(mode).foreachBatch(run_batch),
        target,
        every,
    )


def deduplicate_stream(stream: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep the first row to arrive for each key, no matter how late its duplicates arrive.

    Streaming deduplication has no partial aggregation, so a hot key would overload one task. Each Arrow batch is
    therefore deduplicated before the shuffle.
    """
    key = list(key)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.table(batch.select(key)).append_column(
                "row", pa.array(np.arange(batch.num_rows))
            )
            yield batch.take(
                keys.group_by(key, use_threads=False)
                .aggregate([("row", "min")])["row_min"]
                .to_numpy()
            )

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(key)


def _split_and_stream(df: DataFrame, folder: str) -> DataFrame:
    """Split ``df`` into files in ``folder``, unless the folder already exists, and read them as a stream."""
    spark = df.sparkSession
    if not files.exists(spark, folder):
        rows_per_file = math.ceil(
            df.count() / (REPLAY_BATCHES * spark.sparkContext.defaultParallelism)
        )
        files.publish(
            spark, folder, df.write.option("maxRecordsPerFile", rows_per_file).parquet
        )
    return watch_folder(
        spark,
        folder,
        df.schema,
        math.ceil(len(files.list_names(spark, folder)) / REPLAY_BATCHES),
    )


@contextmanager
def _session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` not already set on the session, so that a starting query inherits them."""
    unset_names = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_names:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset_names:
            spark.conf.unset(name)
