"""Tests for loading, validating and archiving postings. All payloads are synthetic; most are deliberately corrupt."""

import json
import random
from collections import Counter
from datetime import date, timedelta
from pathlib import Path
from unittest import mock

import pytest

from hirelens.crosscheck import get_crosscheck_sql
from hirelens.ingest import history
from hirelens.ingest.collector import collector_retry_list
from hirelens.ingest.feed import (
    REJECTED_LINES_SCHEMA,
    feed_upsert,
    profile_json_fields,
    load_feed,
)
from hirelens.ingest.payloads import decode_postings
from hirelens.ingest.validation import vacancies_validation
from hirelens.ingest.warehouse import (
    SCHEMAS,
    load_batch,
    postings_warehouse_load,
    read_warehouse,
    restore_vacancies,
)
from hirelens.periods import DAY, RUN_DATE, WEEK
from hirelens.sources import FolderTable, files, read_table
from hirelens.sources.schemas import COLLECTED_POSTING, VACANCIES
from tests import brute_force
from tests.compare import assert_matches_sql, to_multiset
from tests.faults import stopped_at_commit
from tests.samples import (
    NOON,
    make_table_df,
    make_feed_line,
    midnight,
    posting,
    request,
    write_tables,
)

PAYLOADS_BY_REJECT_REASON = {
    None: [
        '{"vacancy_id": 9223372036854775807}',
        ' \n{"vacancy_id": -1, "salary_from": 1e3, "salary_to": 99999999999999999999}\t',
        '{"vacancy_id": 1, "skills": [], "dt": "2024-02-29", "CITY_ID": "x", "other": {"city_id": "x"}}',
        '{"vacancy_id": 1, "skills": [null], "city_id": null}',
        '{"vacancy_id": 1, "schedule": "remote", "shedule": 5}',
        '{"vacancy_id": "x", "vacancy_id": 1}',
        r'{"vacancy_id": 1}',
    ],
    "not_object": [
        None,
        "",
        "null",
        '"{}"',
        '[{"vacancy_id": 1}]',
        '{"vacancy_id": 1',
        '{"vacancy_id": 1,}',
        '{"vacancy_id": 1} x',
        '{"vacancy_id": 1}{"vacancy_id": 2}',
        '{"vacancy_id": 1}, 5',
        '{"vacancy_id": 1}]',
        "{'vacancy_id': 1}",
        '{"vacancy_id": 01}',
        '{"vacancy_id": 1, "salary_to": NaN}',
    ],
    "no_id": [
        "{}",
        '{"vacancy_id": null, "dt": 5}',
        '{"Vacancy_Id": 1}',
        '{"inner": {"vacancy_id": 1}}',
    ],
    "bad_field": [
        '{"vacancy_id": "1"}',
        '{"vacancy_id": 1.0}',
        '{"vacancy_id": 1e2}',
        '{"vacancy_id": true}',
        '{"vacancy_id": 9223372036854775808}',
        '{"vacancy_id": 1, "salary_from": "100"}',
        '{"vacancy_id": 1, "profession": 5}',
        '{"vacancy_id": 1, "schedule": null, "shedule": 5}',
        '{"vacancy_id": 1, "skills": "sql"}',
        '{"vacancy_id": 1, "skills": ["sql", 1]}',
        '{"vacancy_id": 1, "skills": [["sql"]]}',
        '{"vacancy_id": 1, "dt": "2023-02-29"}',
        '{"vacancy_id": 1, "dt": "2024-6-5"}',
        '{"vacancy_id": 1, "dt": "2024-06-05T10:00"}',
        r'{"vacancy_id": 1, "dt": "2024-06-05\n"}',
        '{"vacancy_id": 1, "dt": 20240605}',
    ],
}


def make_feed_df(spark, *payloads):
    return make_table_df(
        spark,
        "vacancy_feed",
        [make_feed_line(line_id, payload) for line_id, payload in enumerate(payloads)],
    )


def test_assigns_first_matching_reject_reason(spark):
    expected = {
        payload: reason
        for reason, payloads in PAYLOADS_BY_REJECT_REASON.items()
        for payload in payloads
    }
    assert (
        dict(
            decode_postings(make_feed_df(spark, *expected))
            .select("payload", "reject_reason")
            .collect()
        )
        == expected
    )


def test_reject_reasons_match_strict_parser_on_fuzzed_payloads(spark):
    rng = random.Random(1)
    valid_json = json.dumps(
        {**posting(skills=["a", None]), "x": {"y": [1, {"Y": 2}, {"y": ""}]}},
        default=str,
    )
    fuzz_tokens = [
        *'{}[],:"\\0-.e \n\f\x00﻿я/',
        "null",
        "true",
        "1e999",
        '"shedule": 1, ',
        "",
        "",
    ]

    def mutate(text: str) -> str:
        pos = rng.randrange(len(text) + 1)
        return (
            text[:pos]
            + rng.choice(fuzz_tokens)
            + text[pos + rng.choice([0, 0, 1, 5]) :]
        )

    payloads = {
        mutate(mutate(valid_json) if rng.random() < 0.3 else valid_json)
        for _ in range(6000)
    }
    reject_reasons = dict(
        decode_postings(make_feed_df(spark, *payloads))
        .select("payload", "reject_reason")
        .collect()
    )
    assert reject_reasons == {
        payload: brute_force.reject_reason(payload) for payload in payloads
    }
    assert set(reject_reasons.values()) == set(PAYLOADS_BY_REJECT_REASON)


def test_accepted_values_are_decoded_without_normalization(spark):
    fields = {
        "vacancy_id": 2**40,
        "profession": " Повар 🚀",
        "salary_from": 0.1,
        "skills": ["b ", None, "a", "a"],
    }
    payload = json.dumps({**fields, "shedule": "shift", "dt": "2024-06-05"})
    [row] = (
        decode_postings(make_feed_df(spark, payload))
        .select(*COLLECTED_POSTING.names)
        .collect()
    )
    null_defaults = dict.fromkeys(COLLECTED_POSTING.names)
    assert row.asDict() == null_defaults | fields | {
        "schedule": "shift",
        "dt": date(2024, 6, 5),
    }


def test_json_profile_counts_top_level_fields_using_last_duplicate_key(spark):
    feed_df = make_feed_df(
        spark,
        '{"a": 1, "a": "1", "A": {"b": 1}}',
        '{"a": null, "": [], "x.y": false}',
        "{}",
        "{}",
        "[1]",
    )
    assert set(
        to_multiset(profile_json_fields(feed_df).select("field", "json_type", "share"))
    ) == {
        (*entry, 0.25)
        for entry in (
            ("a", "string"),
            ("A", "object"),
            ("a", "null"),
            ("", "array"),
            ("x.y", "boolean"),
        )
    }


def test_interrupted_or_repeated_load_writes_each_line_exactly_once(spark, target):
    feed_df = make_feed_df(spark, '{"vacancy_id": 1}', '{"vacancy_id": 1}', "oops")
    with stopped_at_commit("quarantine"):
        load_feed(feed_df, target)
    load_feed(feed_df.union(feed_df), target)

    result_df = load_feed(feed_df, target)

    assert to_multiset(result_df.select("line_id", "reject_reason")) == {
        (0, None): 1,
        (1, None): 1,
        (2, "not_object"): 1,
    }
    quarantine_df = FolderTable(
        spark, f"{target}/quarantine", REJECTED_LINES_SCHEMA
    ).read()
    assert quarantine_df.select("payload", "reject_reason").collect() == [
        ("oops", "not_object")
    ]


def test_upsert_keeps_entire_latest_record_and_is_idempotent(spark, source_of, target):
    load_times = {1: NOON - 10 * WEEK, 2: NOON, 3: NOON + DAY, 4: NOON - 10 * WEEK}
    source = source_of(
        vacancies=[
            posting(vacancy_id, loaded_at=loaded_at)
            for vacancy_id, loaded_at in load_times.items()
        ],
        vacancy_feed=[
            make_feed_line(
                n, json.dumps({"vacancy_id": n, "dt": 0 if n == 4 else None})
            )
            for n in range(1, 6)
        ],
    )
    expected = [
        (1, "feed", None),
        (2, "feed", None),
        (3, "stored", 1),
        (4, "stored", 1),
        (5, "feed", None),
    ]
    for _ in range(2):
        merged_df = feed_upsert(spark, source, target)
        assert (
            sorted(merged_df.select("vacancy_id", "source", "city_id").collect())
            == expected
        )


def test_validation_splits_rows_into_clean_and_quarantine_without_loss(
    spark, odd_source, target
):
    report = vacancies_validation(spark, odd_source, target).collect()
    clean_df, quarantine_df = (
        FolderTable(spark, f"{target}/{name}", VACANCIES).read()
        for name in ("clean", "quarantine")
    )
    assert to_multiset(clean_df) + to_multiset(quarantine_df) == to_multiset(
        read_table(spark, odd_source, "vacancies")
    )
    assert (
        clean_df.count()
        == sum(row.row_cnt for row in report if row.reasons == "ok")
        > 0
    )


@pytest.mark.parametrize(
    "sorted_rows", [2, 100], ids=["hot posting", "ordinary posting"]
)
def test_reverting_to_earlier_offer_starts_new_version(spark, monkeypatch, sorted_rows):
    monkeypatch.setattr(history, "MAX_SORTED_ROWS", sorted_rows)
    offers = [(0, 1.0), (1, 1.0), (2, None), (3, None), (4, None), (4, 1.0), (5, 1.0)]
    rows = [
        posting(salary_to=salary, loaded_at=NOON + timedelta(minutes=25 * step))
        for step, salary in offers
    ]

    versions_df = history.build_offer_versions(make_table_df(spark, "vacancies", rows))

    v2_start = NOON + timedelta(minutes=50)
    v3_start = NOON + timedelta(minutes=100)
    expected = [
        (1, 1.0, NOON, v2_start),
        (2, None, v2_start, v3_start),
        (3, 1.0, v3_start, None),
    ]
    assert (
        sorted(
            to_multiset(
                versions_df.select("version", "salary_to", "valid_from", "valid_to")
            ).elements()
        )
        == expected
    )


def test_salary_history_matches_sql_for_hot_and_regular_keys(
    spark, odd_source, monkeypatch
):
    monkeypatch.setattr(history, "MAX_SORTED_ROWS", 4)
    versions_df = history.vacancy_salary_history(spark, odd_source)
    assert_matches_sql(
        versions_df, odd_source, get_crosscheck_sql("vacancy_salary_history")
    )


def test_retry_list_contains_searches_that_never_succeeded(spark, source_of, target):
    request_log = [
        request(1, status_code=500),
        request(2),
        request(3, profession=None, city_id=5, status_code=None),
    ]
    collector_retry_list(spark, source_of(collector_requests=request_log), target)
    retries = [
        json.loads(line)
        for file in Path(target).glob("*/*.json")
        for line in file.read_bytes().splitlines()
    ]
    assert retries == [{"profession": None, "city_id": "5", "date": "2024-06-05"}]


def test_returns_latest_saved_retry_list(spark, source_of, target):
    source = source_of(collector_requests=[request(1, status_code=500)])
    collector_retry_list(spark, source, target)
    write_tables(
        source, collector_requests=[request(2), request(3, city_id=3, status_code=500)]
    )
    for _ in range(2):
        assert [
            row.city_id for row in collector_retry_list(spark, source, target).collect()
        ] == [3]

    retry_folders = sorted(Path(target).glob("*-retries-*"))
    assert [
        [row.city_id for row in spark.read.json(str(folder)).collect()]
        for folder in retry_folders
    ] == [["1"], ["3"]]


def test_warehouse_round_trips_postings_and_preserves_surrogate_keys_after_failure(
    spark, odd_source, target
):
    vacancies_df = read_table(spark, odd_source, "vacancies")
    load_batch(
        vacancies_df.where(vacancies_df.loaded_at < midnight(RUN_DATE)), target, 1
    )
    initial_skill_rows = to_multiset(read_warehouse(spark, target, "skill"))
    with mock.patch.object(
        files, "move", side_effect=OSError("stopped")
    ), pytest.raises(OSError, match="stopped"):
        postings_warehouse_load(spark, odd_source, target)
    postings_warehouse_load(spark, odd_source, target)
    late_df = make_table_df(
        spark, "vacancies", [posting(title="New", skills=["new", "new", "SQL"])]
    )
    for _ in range(2):
        load_batch(late_df, target, 3)

    report = postings_warehouse_load(spark, odd_source, target).collect()

    assert to_multiset(restore_vacancies(spark, target)) == to_multiset(
        vacancies_df
    ) + to_multiset(late_df)
    assert initial_skill_rows < to_multiset(read_warehouse(spark, target, "skill"))
    assert not any("array" in schema.simpleString() for schema in SCHEMAS.values())
    assert len({(row.dimension, row.value_id) for row in report}) == len(report)
    new_dimension_rows = {row[:2] + row[4:] for row in report if row.first_batch == 3}
    assert new_dimension_rows == {("title", "New", 1, 1), ("skill", "new", 1, 2)}
    skill_counts = Counter(
        skill
        for row in vacancies_df.union(late_df).collect()
        for skill in row.skills or ()
    )
    del skill_counts[None]
    assert {
        row.value: row.use_cnt for row in report if row.dimension == "skill"
    } == skill_counts
