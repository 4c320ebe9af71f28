"""Maintenance jobs for importing and exporting marts and finding unused table folders."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.sources import Database, FolderTable, Location, open_mart, read_table
from hirelens.sources.schemas import MARTS, struct_of


def import_marts(spark: SparkSession, source: Location, target: Location) -> DataFrame:
    """Seed ``target`` with the existing marts in ``source`` and return their row counts. The import is idempotent."""
    if isinstance(source, Database) and source == target:
        raise ValueError("a database already holds its own marts")

    def import_mart(mart: str) -> DataFrame:
        rows = open_mart(spark, target, mart).append(
            read_table(spark, source, f"{mart}_mart"), load_id="import"
        )
        return rows.groupBy(F.lit(mart).alias("mart")).agg(
            F.count("*").alias("row_cnt")
        )

    return DataFrame.union(*map(import_mart, MARTS))


def read_mart(
    spark: SparkSession, target: Location, mart: Literal["metrics", "skills"]
) -> DataFrame:
    """Read the current rows of a mart, for example to export them as plain Parquet."""
    return open_mart(spark, target, mart).read()


def unused_folders(spark: SparkSession, table: str) -> DataFrame:
    """List the folders that ``table`` no longer needs. Delete them only while no job reads or writes the table."""
    folders = FolderTable(spark, table, struct_of()).unused_folders()
    return spark.createDataFrame([(folder,) for folder in folders], "folder string")
