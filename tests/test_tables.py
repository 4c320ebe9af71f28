"""Tests for folder tables, database tables and scratch storage."""

import json
import re
import sqlite3
from collections import Counter
from contextlib import closing
from datetime import date
from pathlib import Path
from unittest import mock
from uuid import uuid4

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from hirelens.periods import DAY
from hirelens.sources import (
    Database,
    DatabaseTable,
    FolderTable,
    SchemaError,
    files,
    open_mart,
    read_table,
)
from hirelens.sources.database import build_partition_predicates
from hirelens.sources.folders import MAX_LOADS
from hirelens.sources.schemas import BIGINT, DOUBLE, conform_to_schema, struct_of
from hirelens.sources.scratch import (
    advance,
    materialize,
    release,
    get_shared_folder,
    short_lived_scratch,
)
from tests.compare import to_multiset, list_input_files, list_parquet_files
from tests.samples import make_table_df, make_mart_row, posting

MAY, JUNE = date(2024, 5, 6), date(2024, 6, 3)


@pytest.fixture
def database(spark) -> Database:
    """Return an empty in-memory Derby database embedded in Spark's JVM, so no server is needed."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return Database(
        f"jdbc:derby:memory:{uuid4().hex};create=true", connections=3, slice_rows=150
    )


@pytest.fixture
def filled_database(spark, database, odd_source) -> Database:
    vacancies_df = read_table(spark, odd_source, "vacancies").withColumn(
        "skills", F.to_json("skills")
    )
    vacancies_df.write.jdbc(database.url, "vacancies")
    read_table(spark, odd_source, "professions").write.jdbc(database.url, "profession")
    return database


@pytest.fixture(params=["target", "database"])
def mart(request, spark):
    return open_mart(spark, request.getfixturevalue(request.param), "metrics")


@pytest.fixture
def rows(spark):
    """Return a factory that builds a metrics mart DataFrame from (profession_id, dt, cnt) tuples."""
    return lambda *records: make_table_df(
        spark,
        "metrics_mart",
        [
            make_mart_row(profession_id, dt, cnt=cnt)
            for profession_id, dt, cnt in records
        ],
    )


def read_table_rows(table) -> list[tuple]:
    return sorted(
        to_multiset(table.read().select("profession_id", "dt", "cnt")).elements()
    )


def test_append_keeps_duplicates_but_is_idempotent_per_load_id(mart, rows):
    assert read_table_rows(mart) == [] and not mart.has_load("first")
    mart.append(rows((1, MAY, 5), (1, MAY, 5)))
    for _ in range(2):
        assert mart.append(rows((2, JUNE, 6)), load_id="first").count() == 1
    assert read_table_rows(mart) == [
        (1, MAY, 5),
        (1, MAY, 5),
        (2, JUNE, 6),
    ] and mart.has_load("first")


def test_merge_replace_day_and_overwrite_replace_expected_rows(mart, rows):
    mart.append(
        rows((1, MAY, 1), (1, JUNE, 1), (1, JUNE, 2), (2, JUNE, 1), (2, JUNE + DAY, 1))
    )

    mart.merge(rows((1, JUNE, 7), (3, JUNE, 7)), ["profession_id", "dt"])
    assert read_table_rows(mart) == [
        (1, MAY, 1),
        (1, JUNE, 7),
        (2, JUNE, 1),
        (2, JUNE + DAY, 1),
        (3, JUNE, 7),
    ]

    mart.replace_day(rows(), JUNE)
    assert read_table_rows(mart) == [(1, MAY, 1), (2, JUNE + DAY, 1)]

    mart.overwrite(rows((4, MAY, 4)))
    assert read_table_rows(mart) == [(4, MAY, 4)]


def test_task_failure_leaves_table_unchanged(mart, rows):
    mart.append(rows((1, MAY, 1)))
    failing_df = (
        rows((2, MAY, 1), (3, MAY, 0))
        .repartition(2)
        .withColumn("cnt", F.expr("1 div cnt"))
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        mart.overwrite(failing_df)
    assert read_table_rows(mart) == [(1, MAY, 1)]


def test_merge_preserves_other_partitions_and_earlier_snapshots(spark, target, rows):
    mart = open_mart(spark, target, "metrics")
    mart.append(rows((1, MAY, 1), (1, JUNE, 1)))
    snapshot_df = mart.read()

    mart.merge(rows((1, JUNE, 2)), ["profession_id", "dt"])

    [unchanged_file] = set(snapshot_df.inputFiles()) & set(mart.read().inputFiles())
    [unused_file] = list_parquet_files(*mart.unused_folders())
    assert "month=2024-05-01" in unchanged_file and unused_file.startswith(
        "month=2024-06-01"
    )
    assert list_parquet_files(mart.path) - list_input_files(mart.read()) == {
        unused_file
    }
    assert to_multiset(snapshot_df.select("cnt")) == {(1,): 2}


def test_only_latest_overwrite_is_in_use(spark, target):
    table = FolderTable(spark, target, struct_of(id=BIGINT))
    for size in range(1, 7):
        table.overwrite(spark.range(size))
        assert (table.read().count(), len(table.unused_folders())) == (size, size - 1)


def test_task_retry_does_not_duplicate_database_rows(spark, database, rows):
    original_insert = DatabaseTable._insert

    def insert_twice(*args):
        original_insert(*args)
        original_insert(*args)

    mart = open_mart(spark, database, "metrics")
    with mock.patch.object(DatabaseTable, "_insert", insert_twice):
        mart.append(rows((1, MAY, 1), (1, MAY, 1), (2, MAY, 1)))
    assert read_table_rows(mart) == [(1, MAY, 1), (1, MAY, 1), (2, MAY, 1)]


@pytest.mark.parametrize(
    "sizes",
    [
        [],
        [(None, 500, 1, 50)],
        [(MAY, 500, 7, 7), (JUNE, 500, None, None)],
        [
            (date(1970, 1, 1), 1, 3, 3),
            (MAY, 60, 1, 9),
            (MAY + DAY, 900, -20, 40),
            (JUNE, 60, 2, 8),
            (None, 5, 1, 2),
        ],
    ],
)
def test_every_row_matches_exactly_one_partition_predicate(sizes):
    DayStats = Row("dt", "row_cnt", "min_id", "max_id")
    days = [
        None,
        "1900-01-01",
        "1970-01-01",
        str(MAY),
        str(MAY + DAY),
        str(MAY + 2 * DAY),
        str(JUNE),
        "2042-01-01",
    ]
    inserted_rows = [
        (day, vacancy_id) for day in days for vacancy_id in (None, *range(-25, 60))
    ]
    with closing(sqlite3.connect(":memory:")) as connection:
        connection.execute("CREATE TABLE vacancies (dt TEXT, vacancy_id INTEGER)")
        connection.executemany("INSERT INTO vacancies VALUES (?, ?)", inserted_rows)
        predicates = build_partition_predicates(
            [DayStats(*stats) for stats in sizes], slice_rows=100
        )
        matched_rows = [
            row
            for predicate in predicates
            for row in connection.execute(f"SELECT * FROM vacancies WHERE {predicate}")
        ]
    assert Counter(matched_rows) == Counter(inserted_rows)


def test_database_repr_hides_credentials():
    # The URL and password are dummy test values.
    database = Database(
        "jdbc:postgresql://db.invalid/jobs?password=made-up", {"password": "made-up"}
    )
    assert "made-up" not in repr(database)


def test_numeric_types_are_widened_but_never_narrowed(spark):
    schema = struct_of(id=BIGINT, pay=DOUBLE)
    assert conform_to_schema(
        spark.sql("SELECT 1.50 AS pay, 2 AS id, 3 AS other"), schema, "t"
    ).collect() == [(2, 1.5)]
    with pytest.raises(SchemaError, match="id is double, not bigint"):
        conform_to_schema(spark.sql("SELECT 1.5D AS id, 2 AS pay"), schema, "t")


def test_failed_publish_does_not_expose_partial_output(spark, target):
    def fail_mid_write(staging_dir: str) -> None:
        files.write_text(spark, f"{staging_dir}/part", "half")
        raise OSError("stopped")

    with pytest.raises(OSError, match="stopped"):
        files.publish(spark, target, fail_mid_write)
    assert not files.exists(spark, target)


def test_short_lived_scratch_deletes_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with short_lived_scratch(spark):
        temp_files = materialize(spark.range(3)).inputFiles()
    assert temp_files and not any(files.exists(spark, uri) for uri in temp_files)
    assert outer_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = mock.Mock(
        conf={}, sparkContext=mock.Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)

    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///scratch"
    assert get_shared_folder(cluster_session) == "hdfs:///scratch"


def test_merge_can_delete_keys_and_mark_loads_complete(spark, database, target, rows):
    for location in (database, target):
        mart = open_mart(spark, location, "metrics")
        mart.append(rows((1, MAY, 1), (2, MAY, 1), (1, JUNE, 1)), completes=["first"])
        mart.merge(
            rows((3, JUNE, 2)),
            ["dt"],
            retired=rows((9, MAY, 9)),
            completes=["first", "second"],
        )
        mart.append(rows((4, JUNE, 4)), load_id="second")
        assert read_table_rows(mart) == [(3, JUNE, 2)]


def test_accumulate_bounds_load_count_and_is_idempotent_per_step(spark, target):
    table = FolderTable(spark, target, struct_of(id=BIGINT))
    for step in (0, 1, 2, 3, 3, 4, 5, 6, 7, 8):
        table.accumulate(
            spark.range(step, step + 1, numPartitions=1),
            lambda df: df.coalesce(1),
            step,
        )
    assert sorted(row.id for row in table.read().collect()) == list(range(9))
    assert len(table.read().inputFiles()) <= 3


def test_accumulate_keeps_earlier_loads_until_compaction(spark, target):
    table = FolderTable(spark, target, struct_of(id=BIGINT))
    load_counts = []
    for step in range(MAX_LOADS + 1):
        table.accumulate(
            spark.range(step, step + 1, numPartitions=1),
            lambda df: df.coalesce(1),
            step,
        )
        load_counts.append(len(table.read().inputFiles()))
    assert load_counts == [*range(1, MAX_LOADS + 1), 2]
    assert not any(
        "sizes" in json.loads(manifest_path.read_text())
        for manifest_path in Path(target).glob("_versions/*.json")
    )


def test_accumulate_resumes_from_manifest_with_row_counts(spark, target):
    spark.range(2).write.parquet(f"{target}/load=1-a")
    manifest = {
        "number": 1,
        "folders": ["load=1-a"],
        "named_loads": {},
        "sizes": {"load=1-a": 2},
        "progress": 0,
    }
    files.write_text(spark, f"{target}/_versions/0000000001.json", json.dumps(manifest))
    table = FolderTable(spark, target, struct_of(id=BIGINT))
    for step, batch_df in enumerate([spark.range(2), spark.range(2, 3)]):
        table.accumulate(batch_df, lambda df: df, step)
    assert sorted(row.id for row in table.read().collect()) == [0, 1, 2]


def test_validates_schema_of_versioned_source(spark, tmp_path):
    invalid_df = make_table_df(spark, "vacancies", [posting()]).drop("salary_currency")
    FolderTable(
        spark, f"{tmp_path}/vacancies.parquet", invalid_df.schema, partition_by="dt"
    ).append(invalid_df)
    with pytest.raises(SchemaError, match="salary_currency is missing"):
        read_table(spark, str(tmp_path), "vacancies")


def test_advance_deletes_previous_iteration_and_release_ignores_other_dataframes(
    spark, odd_source
):
    source_df = read_table(spark, odd_source, "areas")
    first_df = advance(source_df, source_df)
    first_files = first_df.inputFiles()
    second_df = advance(first_df, first_df)
    release(source_df, second_df.select("name"))
    assert not any(files.exists(spark, uri) for uri in first_files)
    assert second_df.count() == source_df.count() > 0
