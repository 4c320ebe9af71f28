"""Test that streams recover from failures without losing or duplicating rows, and count late-arriving data."""

import os
from datetime import timedelta
from pathlib import Path
from unittest import mock

import pytest

from hirelens.crosscheck import get_crosscheck_sql, render_sql_template
from hirelens.periods import DAY, RUN_DATE, WEEK
from hirelens.sources import FolderTable, SchemaError, folders
from hirelens.sources.schemas import VACANCIES
from hirelens.streaming.collector import stream_feed_health, stream_request_deliveries
from hirelens.streaming.marts import stream_weekly_metrics, stream_weekly_skills
from hirelens.streaming.postings import stream_listing_spells, stream_new_postings
from hirelens.streaming.runtime import REPLAY_BATCHES, open_stream, start
from tests.compare import assert_matches_sql, to_multiset, list_parquet_files, run_sql
from tests.faults import stopped_at_commit
from tests.samples import (
    NOON,
    make_table_df,
    make_feed_line,
    posting,
    request,
    write_tables,
)

HOUR = timedelta(hours=1)


def test_late_posting_updates_its_week_exactly_once(spark, source_of, target):
    source = source_of(
        vacancies=[
            posting(1, salary_currency="USD"),
            posting(2, dt=RUN_DATE + 9 * WEEK),
        ]
    )
    with stopped_at_commit("metrics", after=True):
        stream_weekly_metrics(spark, source, target)

    write_tables(source, vacancies=[posting(3, salary_to=400.0), posting(4, dt=None)])
    metrics_df = stream_weekly_metrics(spark, source, target).select(
        "dt", "cnt", "avg_salary"
    )

    assert sorted(metrics_df.collect()) == [
        (RUN_DATE, 2, 200.0),
        (RUN_DATE + 10 * WEEK, 1, 150.0),
    ]


def test_skill_outside_top_n_keeps_its_count_and_can_enter_later(
    spark, source_of, target
):
    top_skills = [f"skill {number:02}" for number in range(50)]
    source = source_of(vacancies=[posting(skills=[*top_skills, "wanted late"] * 2)])
    with stopped_at_commit("skills", after=True):
        stream_weekly_skills(spark, source, target)

    write_tables(source, vacancies=[posting(skills=["wanted late"])])
    skills_df = stream_weekly_skills(spark, source, target).select("name", "cnt")

    assert sorted(skills_df.collect()) == [
        *((name, 2) for name in top_skills[:49]),
        ("wanted late", 3),
    ]
    assert len(skills_df.inputFiles()) == 1


@pytest.mark.parametrize("after", [False, True])
def test_mentions_are_counted_exactly_once_after_failure_at_skill_counts_commit(
    spark, source_of, target, after
):
    source = source_of(vacancies=[posting(city_id=None, skills=["sql", "sql", None])])
    with stopped_at_commit("skill_counts", after):
        stream_weekly_skills(spark, source, target)

    skills_df = stream_weekly_skills(spark, source, target).select(
        "city_id", "name", "cnt"
    )

    assert skills_df.orderBy("cnt").collect() == [(None, None, 1), (None, "sql", 2)]


@pytest.mark.usefixtures("either_join")
def test_skill_counts_use_no_state_store_and_update_only_affected_weeks(
    spark, source_of, target
):
    source = source_of(
        vacancies=[posting(skills=["sql"]), posting(skills=["git"], dt=RUN_DATE)]
    )
    stream_weekly_skills(spark, source, target)
    for late_skills in ([], ["sql"]):
        write_tables(source, vacancies=[posting(skills=late_skills)])
        skills_df = stream_weekly_skills(spark, source, target).select(
            "dt", "name", "cnt"
        )

    assert sorted(skills_df.collect()) == [
        (RUN_DATE, "sql", 2),
        (RUN_DATE + WEEK, "git", 1),
    ]
    assert not Path(target, "checkpoint/state").exists()
    assert len(list(Path(target).glob(f"skill_counts/*/week={RUN_DATE + WEEK}"))) == 1


def test_rejects_checkpoint_without_skill_counts(spark, source_of, target):
    source = source_of(vacancies=[posting(skills=["sql"])])
    stream_weekly_skills(spark, source, target)
    write_tables(source, vacancies=[posting(skills=["sql"])])

    with mock.patch.object(FolderTable, "progress", return_value=None), pytest.raises(
        Exception, match="new target"
    ):
        stream_weekly_skills(spark, source, target)


@pytest.mark.usefixtures("either_join")
def test_new_posting_match_is_emitted_once_and_never_updated(spark, source_of, target):
    source = source_of(
        vacancies=[posting(1, "Java"), posting(1, "Java"), posting(None, "Java")]
    )
    stream_new_postings(spark, source, target)

    write_tables(
        source,
        vacancies=[posting(1, "Java data engineer", loaded_at=NOON + 500 * WEEK)],
    )
    emitted_df = stream_new_postings(spark, source, target).select(
        "vacancy_id", "profession_id", "title"
    )

    assert sorted(emitted_df.collect()) == [
        (1, 1, "Java data engineer"),
        (1, 2, "Java"),
    ]


def test_processes_file_with_old_modification_time(spark, source_of, target):
    source = source_of(vacancies=[posting(1)])
    stream_new_postings(spark, source, target)

    processed_files = set(Path(source).glob("*/*.parquet"))
    write_tables(source, vacancies=[posting(2)])
    [backdated_file] = set(Path(source).glob("*/*.parquet")) - processed_files
    os.utime(backdated_file, (1e9, 1e9))

    assert sorted(
        row.vacancy_id for row in stream_new_postings(spark, source, target).collect()
    ) == [1, 2]


def test_every_match_is_emitted_with_values_from_one_source_row(spark, odd_source):
    sql = "SELECT vacancy_id, profession_id, profession, city_id, loaded_at FROM ({{matched_postings}})"
    matched_rows = {
        row
        for row in to_multiset(run_sql(odd_source, render_sql_template(sql)))
        if row[0] is not None
    }
    emitted_rows = to_multiset(stream_new_postings(spark, odd_source))
    assert set(emitted_rows) <= matched_rows
    assert sorted(row[:2] for row in emitted_rows.elements()) == sorted(
        {row[:2] for row in matched_rows}
    )


@pytest.mark.parametrize(
    "after", [False, True], ids=["before the commit", "after the commit"]
)
def test_late_row_merges_two_listing_spells_after_restart(
    spark, source_of, target, after
):
    source = source_of(
        vacancies=[posting(dt=RUN_DATE - days_ago * DAY) for days_ago in (0, 0, 28, 43)]
    )
    with stopped_at_commit("spells", after):
        stream_listing_spells(spark, source, target)

    write_tables(source, vacancies=[posting(dt=RUN_DATE - 14 * DAY)])
    spells_df = stream_listing_spells(spark, source, target).select(
        "last_dt", "listed_days", "sightings"
    )

    assert sorted(spells_df.collect()) == [
        (RUN_DATE - 43 * DAY, 1, 1),
        (RUN_DATE, 29, 4),
    ]


def test_deduplicates_late_redelivery_of_feed_line(spark, source_of, target):
    # The malformed payload is synthetic test data.
    source = source_of(
        vacancy_feed=[
            make_feed_line(1, "{broken"),
            make_feed_line(2, received_at=NOON + WEEK),
        ]
    )
    with stopped_at_commit("health", after=True):
        stream_feed_health(spark, source, target)

    write_tables(
        source,
        vacancy_feed=[
            make_feed_line(1, "{broken"),
            make_feed_line(3, "{}", received_at=NOON + 0.99 * HOUR),
        ],
    )
    health_df = stream_feed_health(spark, source, target)

    assert sorted(to_multiset(health_df).elements()) == [
        (NOON, 3, 2, 1, 1),
        (NOON + WEEK, 1, 1, 0, 0),
    ]


def test_joins_requests_and_feed_lines_in_any_arrival_order(spark, source_of, target):
    late_evening = NOON + 11.5 * HOUR
    source = source_of(
        collector_requests=[
            request(1, requested_at=late_evening),
            request(3, status_code=None),
        ],
        vacancy_feed=[
            make_feed_line(20, request_id=2),
            make_feed_line(30, request_id=3, received_at=NOON + 1.001 * HOUR),
        ],
    )
    with stopped_at_commit("deliveries", after=True):
        stream_request_deliveries(spark, source, target)

    feed_lines = [
        make_feed_line(10, request_id=1, received_at=late_evening + HOUR),
        make_feed_line(20, request_id=2),
    ]
    write_tables(source, collector_requests=[request(2)], vacancy_feed=feed_lines)
    deliveries_df = stream_request_deliveries(spark, source, target)

    assert sorted(deliveries_df.collect()) == [
        (1, 10, 200, 3600),
        (2, 20, 200, 0),
        (3, None, None, None),
    ]


@pytest.mark.parametrize("file_cnt", [1, 6])
def test_replay_delivers_all_rows_in_multiple_batches(
    spark, tmp_path, target, file_cnt
):
    for file_index in range(file_cnt):
        write_tables(
            tmp_path,
            vacancies=[
                posting(vacancy_id) for vacancy_id in range(file_index, 600, file_cnt)
            ],
        )
    batches = []

    stream_df = open_stream(spark, str(tmp_path), "vacancies", None, ["vacancy_id"])
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: batches.append(batch_df.collect())
    )
    start(spark, writer, target, every=None).awaitTermination()

    assert len(batches) == REPLAY_BATCHES
    assert sorted(row.vacancy_id for batch in batches for row in batch) == list(
        range(600)
    )


@pytest.mark.parametrize(
    ("stream", "table"),
    [
        (stream_weekly_metrics, "metrics"),
        (stream_weekly_skills, "skills"),
        (stream_listing_spells, "spells"),
        (stream_feed_health, "health"),
        (stream_request_deliveries, "deliveries"),
    ],
)
def test_stream_over_single_file_sources_resumes_after_failure(
    spark, data_dir, target, stream, table
):
    source = str(data_dir / "sf0.001")
    with stopped_at_commit(table, after=True):
        stream(spark, source, target)

    assert_matches_sql(
        stream(spark, source, target), source, get_crosscheck_sql(stream.__name__)
    )
    assert len(list(Path(target).glob("checkpoint/commits/[0-9]*"))) == REPLAY_BATCHES


def test_new_postings_stream_over_single_file_resumes_after_failure(
    spark, data_dir, target
):
    source = str(data_dir / "sf0.001")
    emitted_rows = to_multiset(stream_new_postings(spark, source, target))
    # Without its commit log entry, the last batch is treated as incomplete and reprocessed.
    for commit_file in Path(target).glob(f"checkpoint/commits/*{REPLAY_BATCHES - 1}*"):
        commit_file.unlink()

    assert to_multiset(stream_new_postings(spark, source, target)) == emitted_rows
    assert len({row[:2] for row in emitted_rows}) == emitted_rows.total() > 0


def test_stream_rejects_invalid_schema_or_versioned_source(spark, source_of, target):
    vacancies_df = make_table_df(spark, "vacancies", [posting()])
    invalid_source = source_of()
    versioned_source = source_of()
    vacancies_df.drop("salary_currency").write.parquet(
        f"{invalid_source}/vacancies.parquet"
    )
    with pytest.raises(SchemaError, match="salary_currency is missing"):
        stream_weekly_metrics(spark, invalid_source, target)

    FolderTable(spark, f"{versioned_source}/vacancies.parquet", VACANCIES).append(
        vacancies_df
    )
    with pytest.raises(ValueError, match="only plain Parquet"):
        stream_weekly_metrics(spark, versioned_source, target)


@pytest.mark.parametrize("stream", [stream_listing_spells, stream_request_deliveries])
def test_single_row_batch_does_not_read_or_rewrite_history(
    spark, source_of, target, stream
):
    source = source_of(
        vacancies=map(posting, range(200)),
        collector_requests=map(request, range(200)),
        vacancy_feed=[
            make_feed_line(number, request_id=number) for number in range(1, 200)
        ],
    )
    stream(spark, source, target)
    existing_files = list_parquet_files(target)
    write_tables(
        source,
        vacancies=[posting(0, dt=RUN_DATE)],
        vacancy_feed=[make_feed_line(0, request_id=0)],
    )

    with mock.patch.object(
        FolderTable, "_scan", autospec=True, side_effect=FolderTable._scan
    ) as scan_spy:
        result_df = stream(spark, source, target)

    *batch_scans, result_scan = (call.args[1] for call in scan_spy.call_args_list)
    assert not any(batch_scans) and len(result_scan) == 2
    [added_file] = list_parquet_files(target) ^ existing_files
    assert spark.read.parquet(f"{target}/*/{added_file}").count() == 1
    assert result_df.dropna().count() == result_df.count() == 200


@pytest.mark.parametrize(
    ("stream", "table"),
    [(stream_listing_spells, "spells"), (stream_request_deliveries, "deliveries")],
)
def test_failure_between_compaction_and_batch_commit_loses_no_data(
    spark, data_dir, target, monkeypatch, stream, table
):
    monkeypatch.setattr(folders, "MAX_LOADS", REPLAY_BATCHES - 1)
    source = str(data_dir / "sf0.001")
    # Each run advances by one commit; the last run commits the compaction that precedes the final batch.
    for _ in range(REPLAY_BATCHES):
        with stopped_at_commit(table, after=True):
            stream(spark, source, target)

    assert_matches_sql(
        stream(spark, source, target), source, get_crosscheck_sql(stream.__name__)
    )
    assert (
        len(list(Path(target).glob(f"{table}/_versions/*.json"))) == REPLAY_BATCHES + 1
    )
