"""Read and write tables by name in a database or a folder on any Spark-supported file system."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hirelens.periods import DateRange
from hirelens.sources import files, schemas
from hirelens.sources.database import Database, DatabaseTable
from hirelens.sources.folders import FolderTable
from hirelens.sources.scratch import scratch_folder

Location = str | Database
Table = FolderTable | DatabaseTable

# Partition granularity of each mart. Skills are overwritten per run, so each run gets its own partition.
MART_PARTITION_PERIODS = {"metrics": "month", "skills": "week"}


def read_table(
    spark: SparkSession,
    source: Location,
    name: str,
    schema: StructType | None = None,
    days: DateRange | None = None,
) -> DataFrame:
    """Read an input table and validate its schema, optionally filtering to the date range ``days``.

    For a folder source, the table is ``<name>.parquet``: a file, a folder of files, or a :class:`FolderTable`.
    """
    schema = schema or schemas.TABLES[name]
    if isinstance(source, Database):
        df = DatabaseTable(spark, source, source.table_name(name), schema).read(days)
        # Postings are fetched over only a few connections, so rebalance to use all cores downstream.
        return df.hint("rebalance") if name == "vacancies" else df
    table = FolderTable(spark, f"{source}/{name}.parquet", schema)
    if table.exists() or is_empty_output(spark, table.path):
        df = table.read_checked()
    else:
        df = schemas.conform_to_schema(spark.read.parquet(table.path), schema, name)
    return df.where(F.col("dt").between(*days)) if days else df


def is_empty_output(spark: SparkSession, folder: str) -> bool:
    """Return whether a successful write left no data files in ``folder``, as with an empty partitioned table."""
    return files.exists(spark, f"{folder}/_SUCCESS") and not files.list_names(
        spark, folder
    )


def read_vacancies(
    spark: SparkSession, source: Location, days: DateRange | None = None
) -> DataFrame:
    """Read postings without ``loaded_at``, optionally filtering to collection dates within ``days``."""
    return read_table(spark, source, "vacancies", schemas.POSTING, days)


def read_postings(
    spark: SparkSession, source: Location, days: DateRange | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read the two inputs most jobs need: the postings and the professions to report on."""
    return read_vacancies(spark, source, days), read_table(spark, source, "professions")


def open_mart(spark: SparkSession, target: Location, name: str) -> Table:
    """Open the ``metrics`` or ``skills`` mart at ``target``. The mart is empty until its first write."""
    if isinstance(target, Database):
        table = DatabaseTable(
            spark, target, target.table_name(f"{name}_mart"), schemas.MARTS[name]
        )
        table.create()
        return table
    return FolderTable(
        spark,
        f"{target}/{name}",
        schemas.MARTS[name],
        partition_by="dt",
        period=MART_PARTITION_PERIODS[name],
    )


def working_copy(spark: SparkSession, source: Location, *marts: str) -> str:
    """Copy the named marts from ``source`` to a scratch target for a dry run and return its path."""
    target = scratch_folder(spark, "marts")
    for name in marts:
        open_mart(spark, target, name).append(read_table(spark, source, f"{name}_mart"))
    return target


def save_table(df: DataFrame, folder: str | None) -> DataFrame:
    """Overwrite the table in ``folder`` with ``df`` and read it back. Use a scratch folder if none is given."""
    spark = df.sparkSession
    return FolderTable(
        spark, folder or scratch_folder(spark, "table"), df.schema
    ).overwrite(df)
