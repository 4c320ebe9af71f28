"""Tests that range partitioning bounds partition size and preserves the results of jobs that use it."""

import pytest
from pyspark.sql import functions as F

from hirelens.catalog import JOBS
from hirelens.crosscheck import get_crosscheck_sql
from hirelens.operators import ranges
from tests.compare import assert_matches_sql, to_multiset
from tests.samples import posting

RANGE_PARTITIONED_JOBS = ["top_skills_per_city"]


@pytest.mark.parametrize("tasks_per_core", [1, 4])
def test_partition_count_scales_with_input_and_size_stays_bounded(
    spark, monkeypatch, tasks_per_core
):
    monkeypatch.setattr(ranges, "ITEMS_PER_TASK", 1000)
    row_cnt = 500 * tasks_per_core * spark.sparkContext.defaultParallelism
    partitioned_df, hot_key_df = ranges.partition_by_key_ranges(
        spark.range(row_cnt).selectExpr("id div 4 AS key"), ["key"], F.lit(2)
    )

    partition_sizes = to_multiset(partitioned_df.select(F.spark_partition_id()))

    assert hot_key_df is None and partition_sizes.total() == row_cnt
    assert (
        len(partition_sizes) == row_cnt // 500 and max(partition_sizes.values()) < 1000
    )


@pytest.mark.usefixtures("either_join")
def test_hot_keys_exceeding_task_limit_are_returned_separately(spark, monkeypatch):
    monkeypatch.setattr(ranges, "ITEMS_PER_TASK", 10)
    df = spark.range(42).selectExpr(
        "CASE WHEN id < 11 THEN NULL WHEN id < 22 THEN 0 ELSE id % 2 + 1 END AS key"
    )

    partitioned_df, hot_key_df = ranges.partition_by_key_ranges(df, ["key"], F.lit(1))

    assert (to_multiset(partitioned_df), to_multiset(hot_key_df)) == (
        {(1,): 10, (2,): 10},
        {(None,): 11, (0,): 11},
    )


@pytest.mark.parametrize("name", RANGE_PARTITIONED_JOBS)
def test_edge_cases_match_sql_with_many_partitions_and_hot_keys(
    spark, odd_source, monkeypatch, name
):
    monkeypatch.setattr(ranges, "ITEMS_PER_TASK", 40)
    assert_matches_sql(
        JOBS[name](spark, odd_source), odd_source, get_crosscheck_sql(name)
    )


@pytest.mark.usefixtures("either_join")
@pytest.mark.parametrize("items_per_task", [3, 100])
def test_posting_is_deduplicated_per_city_across_title_and_skill_edits(
    spark, source_of, monkeypatch, items_per_task
):
    monkeypatch.setattr(ranges, "ITEMS_PER_TASK", items_per_task)
    edited_rows = [
        posting(1, skills=["SQL", "git"]),
        posting(1, "Senior Data-Engineer", skills=[" sql", None, ""]),
    ]
    excluded_rows = [
        posting(None),
        posting(3, skills=None),
        posting(4, skills=[]),
        posting(5, None),
    ]
    source = source_of(
        vacancies=[
            *edited_rows * 2,
            posting(1, city_id=None),
            posting(2),
            *excluded_rows,
        ]
    )

    top_skills_df = JOBS["top_skills_per_city"](spark, source)

    assert to_multiset(top_skills_df) == {
        (1, 1, "sql", 1, 2): 1,
        (1, 1, "git", 2, 1): 1,
        (None, 1, "sql", 1, 1): 1,
    }


def test_top_skills_per_city_is_empty_when_postings_have_no_skills(spark, source_of):
    source = source_of(vacancies=[posting(1, skills=None), posting(2, skills=[])])
    assert JOBS["top_skills_per_city"](spark, source).isEmpty()
