"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from hirelens.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_application_folders: dict[str, str] = {}
_block_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)
_step_folders: WeakKeyDictionary[DataFrame, files.TemporaryFolder] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).as_uri()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder. Its contents are deleted at application exit at the latest."""
    return f"{_get_scratch_root(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so that long-running streams do not leak storage."""
    folder = files.TemporaryFolder(spark, get_shared_folder(spark))
    token = _block_folder.set(folder.path)
    try:
        yield
    finally:
        _block_folder.reset(token)
        folder.remove()


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back in ``spark`` (by default, the DataFrame's own session).

    This truncates the lineage and survives executor loss. Unlike an RDD checkpoint, the Parquet copy also gives
    downstream steps column pruning and accurate size statistics.
    """
    spark = spark or rows.sparkSession
    folder = files.TemporaryFolder(spark, _get_scratch_root(spark), "step")
    rows.write.parquet(f"{folder.path}/rows")
    materialized_df = spark.read.schema(rows.schema).parquet(f"{folder.path}/rows")
    _step_folders[materialized_df] = folder
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files of :func:`materialize` results that will not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _step_folders.pop(df, None):
            folder.remove()


def advance(current_df: DataFrame, next_df: DataFrame) -> DataFrame:
    """Materialize ``next_df`` for the next loop iteration, then release ``current_df``."""
    materialized_df = materialize(next_df)
    release(current_df)
    return materialized_df


def _get_scratch_root(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        _application_folders[app_id] = files.TemporaryFolder(
            spark, get_shared_folder(spark)
        ).path
    return _block_folder.get() or _application_folders[app_id]
