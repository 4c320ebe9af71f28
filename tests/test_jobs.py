"""Tests for mart job output, failure recovery and idempotency."""

import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hirelens.jobs.audit import mart_run_audit, metrics_mart_repair
from hirelens.jobs.backfill import backfill_run, new_profession_backfill
from hirelens.jobs.housekeeping import import_marts, read_mart, unused_folders
from hirelens.jobs.recovery import (
    missed_weeks_metrics,
    missed_weeks_skills,
    weekly_metrics_upsert,
    weekly_run_resume,
    weekly_skills_replace,
)
from hirelens.jobs.refresh import open_daily_metrics_table, refresh_daily_metrics
from hirelens.jobs.restatement import profession_change_restatement
from hirelens.periods import DAY, RUN_DATE, WEEK
from hirelens.plans import metrics_mart, read_history
from hirelens.sources import FolderTable, open_mart, working_copy
from hirelens.sources.schemas import METRICS
from tests.compare import (
    assert_same_rows,
    to_multiset,
    list_input_files,
    list_parquet_files,
)
from tests.faults import stopped_at_commit
from tests.samples import (
    make_mart_row,
    midnight,
    posting,
    make_profession,
    write_tables,
)


@pytest.fixture
def source(source_of) -> str:
    """Create a source with one posting per profession and two existing runs for profession 1 in each mart."""
    mart_rows = [
        make_mart_row(1, RUN_DATE - WEEK, name="old"),
        make_mart_row(1, RUN_DATE, name="old"),
    ]
    return source_of(
        vacancies=[posting(1), posting(2, "java")],
        metrics_mart=mart_rows,
        skills_mart=mart_rows,
    )


def read_mart_rows(spark, target: str, mart: str) -> list[tuple]:
    return sorted(
        to_multiset(
            read_mart(spark, target, mart).select("profession_id", "dt", "cnt")
        ).elements()
    )


def test_restarted_backfill_matches_uninterrupted_run(spark, source):
    target = working_copy(spark, source, "metrics", "skills")
    with stopped_at_commit("skills"):
        backfill_run(spark, source, target)

    report_df = backfill_run(spark, source, target)

    assert set(to_multiset(report_df)) == {
        (mart, *stats)
        for mart in ("metrics", "skills")
        for stats in ((1, 2, 1, 1, 3), (2, 0, 1, 1, 1))
    }


def test_resume_adds_only_missing_professions(spark, source):
    target = working_copy(spark, source, "metrics", "skills")
    for _ in range(2):
        weekly_run_resume(spark, source, target)
    expected = [(1, RUN_DATE - WEEK, 99), (1, RUN_DATE, 99), (2, RUN_DATE, 1)]
    assert (
        read_mart_rows(spark, target, "metrics")
        == read_mart_rows(spark, target, "skills")
        == expected
    )


@pytest.mark.parametrize(
    ("redo", "mart"),
    [(weekly_metrics_upsert, "metrics"), (weekly_skills_replace, "skills")],
)
def test_weekly_rerun_is_atomic_and_idempotent(spark, source, redo, mart):
    target = working_copy(spark, source, mart)
    with stopped_at_commit(mart):
        redo(spark, source, target)
    assert read_mart_rows(spark, target, mart) == [
        (1, RUN_DATE - WEEK, 99),
        (1, RUN_DATE, 99),
    ]

    for _ in range(2):
        redo(spark, source, target)
    assert read_mart_rows(spark, target, mart) == [
        (1, RUN_DATE - WEEK, 99),
        (1, RUN_DATE, 1),
        (2, RUN_DATE, 1),
    ]


@pytest.mark.parametrize(
    ("catch_up", "mart"),
    [
        (missed_weeks_metrics, "metrics"),
        (missed_weeks_skills, "skills"),
        (new_profession_backfill, "metrics"),
    ],
)
def test_catch_up_is_idempotent(spark, source, catch_up, mart):
    target = working_copy(spark, source, mart)
    assert [row.profession_id for row in catch_up(spark, source, target).collect()] == [
        2
    ]
    assert catch_up(spark, source, target).isEmpty()
    assert len(read_mart_rows(spark, target, mart)) == 3


def test_catch_up_requires_monday_run_dates(spark, source, target):
    with pytest.raises(ValueError, match="not a range of Mondays"):
        missed_weeks_metrics(spark, source, target, first_run=RUN_DATE - DAY)


def test_incremental_refreshes_match_full_backfill_after_failure(
    spark, odd_source, target
):
    refresh_daily_metrics(
        spark, odd_source, target, loaded_before=midnight(RUN_DATE - WEEK)
    )
    with stopped_at_commit("daily_metrics"):
        refresh_daily_metrics(
            spark, odd_source, target, loaded_before=midnight(RUN_DATE)
        )
    refresh_daily_metrics(spark, odd_source, target)

    assert refresh_daily_metrics(spark, odd_source, target).isEmpty()
    assert_same_rows(
        open_daily_metrics_table(spark, target).read(),
        metrics_mart(*read_history(spark, odd_source)),
    )


def test_late_arriving_home_currency_row_emits_previously_excluded_group(
    spark, source_of, target
):
    source = source_of(vacancies=[posting(1, salary_currency="USD")])
    assert refresh_daily_metrics(spark, source, target).isEmpty()

    write_tables(
        source, vacancies=[posting(2, loaded_at=midnight(RUN_DATE + 5 * WEEK))]
    )
    assert [
        row.cnt for row in refresh_daily_metrics(spark, source, target).collect()
    ] == [2]


def test_repair_quarantines_exactly_the_removed_rows(spark, odd_source, tmp_path):
    target = working_copy(spark, odd_source, "metrics")
    mart = open_mart(spark, target, "metrics")
    original_df = mart.read()
    with pytest.raises(ValueError, match="set the removed rows aside"):
        metrics_mart_repair(spark, odd_source, target)

    with stopped_at_commit("metrics"):
        metrics_mart_repair(spark, odd_source, target, str(tmp_path))
    metrics_mart_repair(spark, odd_source, target, str(tmp_path))

    assert to_multiset(mart.read()) + to_multiset(
        FolderTable(spark, str(tmp_path), METRICS).read()
    ) == to_multiset(original_df)
    assert (
        mart_run_audit(spark, odd_source, target).where("metrics_surplus > 0").isEmpty()
    )


def test_mart_import_is_idempotent_and_replaced_folders_are_listed_as_unused(
    spark, source, target
):
    for _ in range(2):
        assert sorted(import_marts(spark, source, target).collect()) == [
            ("metrics", 2),
            ("skills", 2),
        ]
    assert len(read_mart_rows(spark, target, "skills")) == 2

    skills_df = weekly_skills_replace(spark, source, target)

    [unused_file] = list_parquet_files(
        *(row.folder for row in unused_folders(spark, f"{target}/skills").collect())
    )
    assert unused_file.startswith(f"week={RUN_DATE}")
    assert list_parquet_files(f"{target}/skills") - list_input_files(skills_df) == {
        unused_file
    }


def test_restatement_replaces_only_stale_runs_after_failure(spark, source_of, target):
    previous_run = RUN_DATE - WEEK
    titles = {1: "data engineer", 2: "cook"}
    days = (previous_run - DAY, RUN_DATE - DAY)
    source = source_of(
        vacancies=[
            posting(1, titles[city], city_id=city, dt=day)
            for city in titles
            for day in days
        ],
        profession_versions=[
            {
                "version_id": 1,
                **make_profession(1, "cook"),
                "valid_from": previous_run,
                "valid_to": RUN_DATE,
            }
        ],
    )
    assert set(to_multiset(profession_change_restatement(spark, source))) == {
        (mart, 1, previous_run, city, skill, *counts)
        for mart, skill in (("metrics", None), ("skills", "sql"))
        for city, counts in ((1, (None, 1)), (2, (1, None)))
    }

    for fail_after_commit in (False, True):
        with stopped_at_commit("skills", fail_after_commit):
            profession_change_restatement(spark, source, target)
    profession_change_restatement(spark, source, target)
    for mart in ("metrics", "skills"):
        assert to_multiset(read_mart(spark, target, mart).select("dt", "city_id")) == {
            (previous_run, 1): 1,
            (RUN_DATE, 1): 1,
        }
