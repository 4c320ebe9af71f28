"""Physical plan tests for the optimizations that keep jobs efficient on large tables."""

import re
from unittest import mock

import pytest
from pyspark.sql import functions as F

from hirelens.catalog import JOBS
from hirelens.operators import joins
from hirelens.periods import DAY, RUN_DATE, WEEK
from hirelens.plans import metrics_mart, read_history, read_week, skills_mart
from hirelens.sources import FolderTable, materialize
from tests.samples import posting, make_profession, write_tables

SLOW_OPERATOR_PATTERN = (
    "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|SinglePartition"
)


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)
    yield explain
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def posting_scans(plan: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "vacancies.parquet" in line
    ]


def test_metrics_mart_uses_one_scan_and_one_shuffle(spark, odd_source, plan_of):
    plan = plan_of(metrics_mart(*read_week(spark, odd_source, RUN_DATE)))
    [scan] = posting_scans(plan)
    assert (
        "GreaterThanOrEqual(dt,2024-05-27)" in scan
        and "LessThan(dt,2024-06-03)" in scan
    )
    assert "skills" not in scan
    assert plan.count("Exchange hashpartitioning") == 1
    assert "BroadcastHashJoin" in plan and not re.search(SLOW_OPERATOR_PATTERN, plan)


def test_skills_mart_applies_window_group_limit_before_profession_shuffle(
    spark, odd_source, plan_of
):
    plan = plan_of(skills_mart(*read_history(spark, odd_source)))
    [scan] = posting_scans(plan)
    assert "IsNotNull(dt_t)" in scan and "salary" not in scan
    assert re.search(r"WindowGroupLimit .* 50, Partial", plan)
    assert not re.search(SLOW_OPERATOR_PATTERN, plan)


def test_top_skills_per_city_shuffles_postings_before_exploding_skills(
    spark, odd_source, plan_of
):
    plan = plan_of(JOBS["top_skills_per_city"](spark, odd_source))
    [scan] = posting_scans(plan)
    [posting_exchange] = re.findall(r"Exchange .*vacancy_id.*", plan)
    assert (
        "rangepartitioning" in posting_exchange
        and "Generate" not in plan[plan.index(posting_exchange) : plan.index(scan)]
    )
    assert "salary" not in scan
    assert not re.search(SLOW_OPERATOR_PATTERN, plan)


@pytest.mark.parametrize(
    "name",
    [
        "city_pay_index",
        "city_specialisation",
        "collection_gaps",
        "collector_match_agreement",
        "demand_forecast",
        "market_cube",
        "metrics_coverage_loss",
        "misspelt_title_matches",
        "one_sided_salary_estimate",
        "open_postings_daily",
        "profession_overlap",
        "profession_similarity",
        "skill_rank_moves",
        "trailing_week_daily",
    ],
)
def test_report_scans_postings_once(spark, odd_source, plan_of, name):
    plan = plan_of(JOBS[name](spark, odd_source))
    assert len(posting_scans(plan)) == 1
    assert not re.search(SLOW_OPERATOR_PATTERN, plan)


def test_lookup_is_broadcast_only_within_byte_and_row_limits(spark, monkeypatch):
    # Repeated text compresses well, so it is much larger in memory than on disk.
    lookup_df = materialize(
        spark.range(2000, numPartitions=1).withColumn("text", F.lit("x" * 500))
    )
    assert joins.fits_broadcast(lookup_df)

    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100_000)
    assert joins.fits_broadcast(lookup_df.drop("text"))
    assert not joins.fits_broadcast(lookup_df)

    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 1999)
    assert not joins.fits_broadcast(lookup_df.drop("text"))


def test_skew_join_is_used_when_lookup_is_too_large_to_broadcast(
    spark, monkeypatch, plan_of
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = session.range(60_000).selectExpr(
        "id AS value", "if(id % 20 = 0, id, 0) AS key"
    )

    joined_df = joins.lookup_join(
        skewed_df, materialize(session.range(60_000).toDF("key")), ["key"]
    )

    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in plan_of(joined_df)


def test_small_file_with_large_uncompressed_size_is_not_broadcast(spark):
    lookup_df = materialize(
        spark.range(100_000, numPartitions=1).select(F.lit("x" * 10_000).alias("text"))
    )
    assert joins._get_input_file_bytes(lookup_df) < 2**20
    assert not joins.fits_broadcast(lookup_df)


@pytest.mark.parametrize("mart", ["metrics", "skills"])
def test_backfill_scans_only_the_missed_week(spark, source_of, target, plan_of, mart):
    # The second profession has no postings, so it never appears in the mart.
    source = source_of(
        vacancies=[
            posting(dt=RUN_DATE - DAY - weeks_ago * WEEK) for weeks_ago in range(3)
        ]
    )
    for run_date in (RUN_DATE - 2 * WEEK, RUN_DATE):
        JOBS[f"weekly_{mart}"](spark, source, target, run_date)

    def run_backfill() -> list:
        return [
            row.dt
            for row in JOBS[f"missed_weeks_{mart}"](
                spark, source, target, RUN_DATE - 2 * WEEK
            ).collect()
        ]

    with mock.patch.object(
        FolderTable, "append", autospec=True, side_effect=FolderTable.append
    ) as append_spy:
        assert (run_backfill(), run_backfill()) == ([RUN_DATE - WEEK], [])
    [append_call] = append_spy.call_args_list
    [scan] = posting_scans(plan_of(append_call.args[1]))
    assert (
        "GreaterThanOrEqual(dt,2024-05-20)" in scan
        and "LessThan(dt,2024-05-27)" in scan
    )

    write_tables(source, professions=[make_profession(3, "engineer")])
    assert len(run_backfill()) == 3


def test_misspelt_title_matches_sorts_by_pattern(spark, odd_source, plan_of):
    assert re.search(
        r"Sort \[pattern", plan_of(JOBS["misspelt_title_matches"](spark, odd_source))
    )
