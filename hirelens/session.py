"""Spark session setup for the CLI. Jobs produce the same results in any other session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from io import BytesIO
from pathlib import Path
from threading import Lock
from zipfile import ZipFile

from pyspark.sql import SparkSession

from hirelens.sources import files
from hirelens.sources.scratch import get_shared_folder

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every expression slows down building the wide aggregates.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs and micro-batches reuse the same generated code, so cache and share the compiled classes.
    "spark.sql.codegen.cache.maxEntries": "3000",
    "spark.sql.artifact.isolation.enabled": "false",
}

_ship_lock = Lock()
_shipped_app_ids: set[str] = set()


def build_session(
    app_name: str, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session from :data:`SETTINGS` and ``overrides``. Master and resources are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(overrides or {})})
        .getOrCreate()
    )


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so tasks can import it where it is not installed."""
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = BytesIO()
        with ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        zip_path = f"{files.TemporaryFolder(spark, get_shared_folder(spark)).path}/{package_dir.name}-modules.zip"
        files.write_bytes(spark, zip_path, buffer.getvalue())
        sc.addPyFile(files.qualify_path(spark, zip_path))
        _shipped_app_ids.add(sc.applicationId)
