"""JDBC tables with parallel reads and atomic writes."""

import logging
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, field
from datetime import date
from itertools import pairwise
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from hirelens.periods import DateRange
from hirelens.sources.schemas import conform_to_schema
from hirelens.sources.scratch import materialize

log = logging.getLogger(__name__)

# Tracks the load IDs committed to each table.
LOAD_LOG_TABLE = "hirelens_loads"

# Rows per round trip; by default, JDBC drivers fetch either the entire result set or only a few rows at a time.
TRANSFER_OPTIONS = {"fetchsize": "10000", "batchsize": "10000"}

# Maps logical table names, as used in data folders, to database table names where they differ.
TABLE_NAMES = {
    "professions": "profession",
    "metrics_mart": "metrics",
    "skills_mart": "skills",
}


@dataclass(frozen=True)
class Database:
    """Connection settings for PostgreSQL or another database that follows standard SQL.

    ``properties`` holds Spark's JDBC options, such as ``user`` and ``password``. ``connections`` limits concurrent
    connections per job, and ``slice_rows`` is the approximate maximum number of postings fetched per query.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    slice_rows: int = 2_000_000
    table_names: Mapping[str, str] = field(default_factory=TABLE_NAMES.copy)

    def table_name(self, name: str) -> str:
        """Resolve a logical table ``name`` to its name in the database."""
        return self.table_names.get(name, name)


@dataclass(frozen=True)
class DatabaseTable:
    """A database table that is validated against ``schema`` on read and created on first write."""

    spark: SparkSession
    database: Database
    name: str
    schema: StructType

    def read(self, date_range: DateRange | None = None) -> DataFrame:
        """Read the columns declared in the schema. Filters and projections are pushed down to the database."""
        return conform_to_schema(
            self.read_all_columns(date_range), self.schema, self.name
        )

    def read_all_columns(self, date_range: DateRange | None = None) -> DataFrame:
        """Read the table with the schema reported by the database, optionally filtered to ``date_range``.

        Arrays stored as JSON strings are parsed. Postings tables are read in parallel, in partitions of similar size.
        """
        df = self._query(self.name)
        if {"dt", "vacancy_id"} <= set(df.columns):
            df = self._query(self.name, self._posting_slices(date_range)).coalesce(
                self.database.connections
            )
        if date_range:
            df = df.where(F.col("dt").between(*date_range))
        stored_types = dict(df.dtypes)
        for column in self.schema:
            if (
                isinstance(column.dataType, ArrayType)
                and stored_types.get(column.name) == "string"
            ):
                df = df.withColumn(
                    column.name,
                    F.from_json(column.name, column.dataType, {"mode": "FAILFAST"}),
                )
        return df

    def has_load(self, load_id: str) -> bool:
        """Return whether ``load_id`` has already been committed."""
        with self._connection() as connection:
            log_key = f"{self.name}/{load_id}"
            return (
                _has_table(connection, LOAD_LOG_TABLE)
                and _count(connection, f"{LOAD_LOG_TABLE} WHERE load_id = ?", log_key)
                > 0
            )

    def append(
        self, rows: DataFrame, load_id: str | None = None, completes: Sequence[str] = ()
    ) -> DataFrame:
        """Append ``rows`` and return them. The write is skipped if ``load_id`` has already been committed.

        Load IDs in ``completes`` are also recorded as committed, as in :meth:`merge`.
        """
        if load_id is not None and self.has_load(load_id):
            log.info("%s already has the load %s", self.name, load_id)
            return conform_to_schema(rows, self.schema, self.name)

        def record_load(connection: JavaObject, _staging: str) -> None:
            _create_load_log_table(connection)
            _execute(
                connection,
                f"INSERT INTO {LOAD_LOG_TABLE} VALUES (?)",
                f"{self.name}/{load_id}",
            )

        return self._load(rows, None if load_id is None else record_load, completes)

    def overwrite(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return them."""

        def delete_all(connection: JavaObject, _staging: str) -> None:
            _execute(connection, f"DELETE FROM {self.name}")

        return self._load(rows, delete_all)

    def replace_day(
        self, rows: DataFrame, day: date, completes: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite ``day`` with ``rows``, which must all have that date. Empty input clears the day."""

        def delete_day(connection: JavaObject, _staging: str) -> None:
            _execute(
                connection,
                f'DELETE FROM {self.name} WHERE "dt" = CAST(? AS DATE)',
                day.isoformat(),
            )

        return self._load(rows, delete_day, completes)

    def merge(
        self,
        rows: DataFrame,
        key: Sequence[str],
        retired: DataFrame | None = None,
        completes: Sequence[str] = (),
    ) -> DataFrame:
        """Upsert ``rows``, replacing all existing rows with the same ``key``, and return them.

        Key columns must not contain nulls. Existing rows whose key appears in ``retired`` are also deleted.
        """
        join_condition = " AND ".join(
            f'staged."{column}" = {self.name}."{column}"' for column in key
        )
        with (
            nullcontext()
            if retired is None
            else self._staging_table(retired.select(*key))
        ) as retired_staging:

            def delete_matching(connection: JavaObject, staging: str) -> None:
                for key_table in filter(None, (staging, retired_staging)):
                    has_match = f"EXISTS (SELECT 1 FROM {key_table} staged WHERE {join_condition})"
                    _execute(connection, f"DELETE FROM {self.name} WHERE {has_match}")

            return self._load(rows, delete_matching, completes)

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        self._insert(self.spark.createDataFrame([], self.schema).limit(0), self.name)

    def _query(self, table: str, predicates: list[str] | None = None) -> DataFrame:
        options = {**TRANSFER_OPTIONS, **self.database.properties}
        return self.spark.read.jdbc(
            self.database.url, table, predicates=predicates, properties=options
        )

    def _insert(self, rows: DataFrame, table: str) -> None:
        options = {
            **TRANSFER_OPTIONS,
            "numPartitions": str(self.database.connections),
            **self.database.properties,
        }
        rows.write.jdbc(self.database.url, table, mode="append", properties=options)

    def _posting_slices(self, date_range: DateRange | None) -> list[str]:
        where_clause = (
            f"""WHERE "dt" BETWEEN '{date_range[0]}' AND '{date_range[1]}'"""
            if date_range
            else ""
        )
        daily_stats = self._query(
            '(SELECT "dt", COUNT(*) AS "row_cnt", MIN("vacancy_id") AS "min_id", MAX("vacancy_id") AS "max_id"'
            f' FROM {self.name} {where_clause} GROUP BY "dt") day_sizes'
        ).collect()
        rows_per_connection = math.ceil(
            sum(day.row_cnt for day in daily_stats) / self.database.connections
        )
        return build_partition_predicates(
            daily_stats, max(1, min(rows_per_connection, self.database.slice_rows))
        )

    @contextmanager
    def _connection(self) -> Iterator[JavaObject]:
        """Open a JDBC connection for a single transaction, which Spark's JDBC writer does not support."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.database.properties.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.database.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()

    @contextmanager
    def _staging_table(self, rows: DataFrame) -> Iterator[str]:
        staging = f"{self.name}_stage_{uuid4().hex[:12]}"
        self._insert(rows.limit(0), staging)
        try:
            self._insert(rows, staging)
            yield staging
        finally:
            with self._connection() as connection:
                _execute(connection, f"DROP TABLE {staging}")

    def _load(
        self,
        rows: DataFrame,
        before_insert: Callable[[JavaObject, str], None] | None,
        completes: Sequence[str] = (),
    ) -> DataFrame:
        """Call ``before_insert`` with the connection and staging table, then insert ``rows`` in the same transaction.

        Spark commits each task separately, so a failed job would leave a partial write and a retried task could
        insert duplicates. Tasks therefore write rows with unique IDs to a staging table, and a single statement
        copies each row to the target exactly once.
        """
        rows = materialize(
            conform_to_schema(rows, self.schema, self.name).withColumn(
                "row_no", F.monotonically_increasing_id()
            )
        )
        row_cnt = rows.count()
        columns = ", ".join(f'"{name}"' for name in self.schema.names)
        self.create()
        with self._staging_table(rows) as staging, self._connection() as connection:
            if before_insert:
                before_insert(connection, staging)
            for log_key in (f"{self.name}/{load_id}" for load_id in completes):
                _create_load_log_table(connection)
                _execute(
                    connection,
                    f"DELETE FROM {LOAD_LOG_TABLE} WHERE load_id = ?",
                    log_key,
                )
                _execute(
                    connection, f"INSERT INTO {LOAD_LOG_TABLE} VALUES (?)", log_key
                )
            deduplicated = (
                f"(SELECT DISTINCT * FROM {staging}) staged"
                if _count(connection, staging) > row_cnt
                else staging
            )
            _execute(
                connection,
                f"INSERT INTO {self.name} ({columns}) SELECT {columns} FROM {deduplicated}",
            )
        log.info("committed %d rows to %s", row_cnt, self.name)
        return rows.drop("row_no")


def build_partition_predicates(
    daily_stats: Sequence[Row], slice_rows: int
) -> list[str]:
    """Build SQL predicates that split a postings table into partitions of about ``slice_rows`` rows.

    ``daily_stats`` holds each day's ``row_cnt``, ``min_id`` and ``max_id``. Small days share a partition and large days
    are split by ID range, so neither outlier dates nor one very large day skew the read. Every row matches exactly one
    predicate, including rows inserted after the statistics were collected.
    """
    day_groups: list[list[Row]] = [[]]
    for day in sorted(
        (day for day in daily_stats if day.dt is not None), key=lambda day: day.dt
    ):
        if (
            day_groups[-1]
            and sum(prev_day.row_cnt for prev_day in day_groups[-1]) + day.row_cnt
            > slice_rows
        ):
            day_groups.append([])
        day_groups[-1].append(day)
    date_predicates = _build_range_predicates(
        "dt", [f"'{group[0].dt}'" for group in day_groups[1:]]
    )
    day_groups.append([day for day in daily_stats if day.dt is None])

    predicates = []
    for date_predicate, group in zip(date_predicates, day_groups, strict=True):
        boundaries = (
            _compute_id_boundaries(group[0], slice_rows) if len(group) == 1 else []
        )
        predicates += (
            [
                f"{date_predicate} AND {id_predicate}"
                for id_predicate in _build_range_predicates("vacancy_id", boundaries)
            ]
            if boundaries
            else [date_predicate]
        )
    return predicates


def _compute_id_boundaries(day: Row, slice_rows: int) -> list[int]:
    if day.min_id is None:
        return []
    num_partitions = math.ceil(day.row_cnt / slice_rows)
    return sorted(
        {
            day.min_id + (day.max_id - day.min_id + 1) * i // num_partitions
            for i in range(1, num_partitions)
        }
    )


def _build_range_predicates(column: str, boundaries: Sequence) -> list[str]:
    """Build predicates for the ranges below, between and above ascending ``boundaries``, followed by one for nulls."""
    if not boundaries:
        return [f'"{column}" IS NOT NULL', f'"{column}" IS NULL']
    inner_ranges = [
        f'"{column}" >= {low} AND "{column}" < {high}'
        for low, high in pairwise(boundaries)
    ]
    return [
        f'"{column}" < {boundaries[0]}',
        *inner_ranges,
        f'"{column}" >= {boundaries[-1]}',
        f'"{column}" IS NULL',
    ]


def _execute(connection: JavaObject, sql: str, *parameters: str) -> JavaObject | None:
    statement = connection.prepareStatement(sql)
    for position, value in enumerate(parameters, start=1):
        statement.setString(position, value)
    statement.execute()
    return statement.getResultSet()


def _count(connection: JavaObject, source: str, *parameters: str) -> int:
    result = _execute(connection, f"SELECT COUNT(*) FROM {source}", *parameters)
    result.next()
    return result.getLong(1)


def _create_load_log_table(connection: JavaObject) -> None:
    if not _has_table(connection, LOAD_LOG_TABLE):
        _execute(
            connection,
            f"CREATE TABLE {LOAD_LOG_TABLE} (load_id VARCHAR(500) PRIMARY KEY)",
        )


def _has_table(connection: JavaObject, name: str) -> bool:
    metadata = connection.getMetaData()
    stored_name = name.upper() if metadata.storesUpperCaseIdentifiers() else name
    return metadata.getTables(None, connection.getSchema(), stored_name, None).next()
