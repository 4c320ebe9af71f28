"""Tests for per-site line deduplication."""

import re

import duckdb
from pyspark.sql import functions as F

from hirelens.crosscheck import get_crosscheck_sql
from hirelens.llm.boilerplate import drop_boilerplate_lines
from hirelens.llm.queries import documents_without_boilerplate
from tests.compare import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS


def clean_pages(spark, pages: list[tuple], **options) -> list[str]:
    rows = [(doc_id, *page) for doc_id, page in enumerate(pages)]
    result_df = drop_boilerplate_lines(
        spark.createDataFrame(rows, "doc_id long, source string, text string"),
        **options,
    )
    return [row.text for row in sorted(result_df.collect())]


def test_query_matches_crosscheck_sql_and_uses_no_python_udfs(spark, tables):
    result_df = documents_without_boilerplate(spark, tables)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{tables}/documents.parquet").create_view("documents")
        assert_same_rows(
            result_df,
            connection.sql(
                get_crosscheck_sql("documents_without_boilerplate")
            ).to_arrow_table(),
        )
    assert not result_df.where("n_removed > 0").isEmpty()
    assert not re.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().executedPlan().toString()
    )


def test_line_frequency_ratio_is_computed_per_site(spark, either_join):
    small_site = [("small", f"menu\nstory {k}") for k in range(3)]
    large_site = [("large", f"menu\nstory {k}") for k in range(3)] + [
        ("large", f"story {k}") for k in range(3, 6)
    ]
    null_site = [(None, f" menu\t\r\n\nnote {k}\nmenu") for k in range(3)]
    texts = clean_pages(spark, small_site + large_site + null_site, ratio=0.5)
    assert texts == [f"story {k}" for k in range(3)] + [
        text for _, text in large_site
    ] + [f"\nnote {k}" for k in range(3)]


def test_repeated_lines_within_a_page_count_once(spark):
    assert clean_pages(spark, [("a", "la\nla\nla\nla"), ("a", "la")]) == [
        "la\nla\nla\nla",
        "la",
    ]


def test_duplicate_pages_optionally_count_once(spark):
    pages = [("a", "menu\ncopied")] * 5 + [("a", "menu\nsecond"), ("a", "menu")]
    assert clean_pages(spark, pages) == [""] * 5 + ["second", ""]
    assert clean_pages(spark, pages, copies_count_once=True) == ["copied"] * 5 + [
        "second",
        "",
    ]


def test_handles_page_with_many_lines(spark):
    pages = [
        ("a", "\n".join(f"menu\n{k}" for k in range(100_000))),
        ("a", "menu"),
        ("a", "menu"),
    ]
    assert clean_pages(spark, pages) == ["\n".join(map(str, range(100_000))), "", ""]


def test_edge_case_rows(odd_documents):
    rows = drop_boilerplate_lines(odd_documents, F.lit(None).cast("string")).collect()
    assert sorted((row.doc_id, row.text) for row in rows) == sorted(
        {**EDGE_CASE_TEXTS, 1: None}.items()
    )
    assert {(row.original.site, row.n_removed) for row in rows} == {("own site", 0)}


def test_empty_input(spark):
    assert clean_pages(spark, []) == []
