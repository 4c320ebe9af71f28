"""Tests for the pipeline stages, from raw documents to packed sequences."""

import pytest

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.llm.test_packing import validate_and_get_sequence_lengths

ITEM = generate_text(-1, 30)
CLEAN_TEXTS = {
    doc_id: generate_text(doc_id, 150 + doc_id) for doc_id in range(100, 160)
}


def as_documents(df):
    return df.selectExpr(
        "*", "string(NULL) AS lang", "'a' AS source", "bigint(length(text)) AS n_chars"
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Input directory with clean documents and one defect type per stage. Low-quality text is corrupted on purpose."""
    low_quality_texts = {
        doc_id: generate_text(doc_id, 150).upper().replace(" ", "!!$$ ")
        for doc_id in range(200, 230)
    }
    texts = {
        doc_id: text + "\nsee our other pages" * (doc_id % 3 == 0)
        for doc_id, text in CLEAN_TEXTS.items()
    } | low_quality_texts
    texts |= dict.fromkeys(range(300, 310), CLEAN_TEXTS[100]) | {
        310: CLEAN_TEXTS[101] + " more",
        400: f"{generate_text(400, 150)} {ITEM}",
    }
    labels = [
        (doc_id, int(doc_id in CLEAN_TEXTS))
        for doc_id in [*CLEAN_TEXTS, *low_quality_texts]
        if doc_id % 4
    ]
    path = tmp_path_factory.mktemp("pipeline")
    as_documents(make_documents_df(spark, texts.items())).write.parquet(
        str(path / "documents.parquet")
    )
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        str(path / "labels.parquet")
    )
    make_documents_df(spark, [(1, ITEM)], "item_id").write.parquet(
        str(path / "benchmark.parquet")
    )
    return str(path)


def test_only_clean_texts_are_packed(spark, folder):
    validate_and_get_sequence_lengths(
        corpus_pipeline.run(spark, folder).collect(), CLEAN_TEXTS
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_passes_through_edge_case_rows_and_extra_columns(
    spark, folder, odd_documents, name, stage
):
    documents_df = as_documents(odd_documents)
    result_df = stage(spark, documents_df, folder)
    assert result_df.dtypes == documents_df.dtypes
    expected = {
        doc_id: text
        for doc_id, text in EDGE_CASE_TEXTS.items()
        if name != "near_duplicates" or doc_id != 6
    }
    assert sorted(
        (row.doc_id, row.text or "", row.score) for row in result_df.collect()
    ) == [(doc_id, text, "own score") for doc_id, text in expected.items()]


def test_strip_boilerplate_updates_n_chars(spark, folder):
    stripped_df = corpus_pipeline.strip_boilerplate(
        spark, spark.read.parquet(f"{folder}/documents.parquet"), folder
    )
    assert stripped_df.where(
        "n_chars != length(text) OR contains(text, 'other pages')"
    ).isEmpty()


def test_empty_input(spark, folder, no_documents, tmp_path):
    as_documents(no_documents).write.parquet(str(tmp_path / "documents.parquet"))
    for name in ("labels", "benchmark"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{folder}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
