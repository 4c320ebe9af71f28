"""Tests for the document quality classifier."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hirelens.llm import quality
from hirelens.llm.quality import (
    FeatureMap,
    compute_document_statistics,
    fit_isotonic_curve,
    predict_quality_scores,
    train_quality_model,
)
from hirelens.llm.queries import document_quality
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_text


def train_and_score(stats_df, labels: list[tuple]) -> dict[int, float]:
    labels = stats_df.sparkSession.createDataFrame(labels, "doc_id long, quality int")
    return dict(
        predict_quality_scores(
            stats_df, train_quality_model(stats_df, labels)
        ).collect()
    )


def test_feature_map_approximates_gaussian_kernel():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(20, 3))
    features = FeatureMap(np.zeros(3), rng.normal(size=(3, 5000)))(
        pa.array(points.tolist())
    )[:, :-1]
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 2)
    assert np.abs(features @ features.T - kernel).max() < 0.05


def test_isotonic_fit_pools_adjacent_violators_by_weight():
    knots, values = fit_isotonic_curve([(1, 0, 1), (2, 1, 1), (9, 0, 3), (4, 1, 1)])
    assert (knots.tolist(), values.tolist()) == ([1, 2.75, 4], [0, 0.25, 1])


def test_learns_nonlinear_boundary_regardless_of_partitioning(spark, monkeypatch):
    lengths = {doc_id: [8, 80, 800][doc_id % 3] + doc_id % 7 for doc_id in range(300)}
    stats_df = compute_document_statistics(
        make_documents_df(
            spark, [(key, generate_text(key, words)) for key, words in lengths.items()]
        )
    )
    labels = [(doc_id, int(doc_id % 3 == 1)) for doc_id in range(200)]
    scores = train_and_score(stats_df, labels)
    assert all(
        (scores[doc_id] > 0.5) == (doc_id % 3 == 1) for doc_id in range(200, 300)
    )
    monkeypatch.setattr(quality, "EXAMPLES_PER_TASK", 25)
    assert train_and_score(stats_df, labels) == pytest.approx(scores, abs=1e-6)


def test_predicts_held_out_labels_without_leakage(spark, tables, tmp_path):
    labels_df = spark.read.parquet(f"{tables}/labels.parquet")
    rows = {row.doc_id: row for row in document_quality(spark, tables).collect()}
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in rows.items()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in rows.values()
    )
    assert (
        np.mean(
            [
                rows[k].predicted == label
                for k, label, _ in labels_df.collect()
                if rows[k].held_out
            ]
        )
        > 0.93
    )

    is_held_out = F.col("doc_id").isin(
        [doc_id for doc_id, row in rows.items() if row.held_out]
    )
    flipped_df = labels_df.withColumn(
        "quality", F.when(is_held_out, 1 - F.col("quality")).otherwise(F.col("quality"))
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{tables}/documents.parquet")
    retrained_scores = dict(
        document_quality(spark, str(tmp_path)).select("doc_id", "score").collect()
    )
    assert retrained_scores == pytest.approx(
        {doc_id: row.score for doc_id, row in rows.items()}, abs=1e-6
    )


def test_handles_edge_case_documents_and_labels(odd_documents):
    stats_df = compute_document_statistics(odd_documents)
    scores = train_and_score(
        stats_df,
        [
            (1, 0),
            (6, 1),
            (6, 1),
            (7, 0),
            (7, 1),
            (9, None),
            (None, 1),
            (10, 0),
            (11, 5),
        ],
    )
    assert scores.keys() == EDGE_CASE_TEXTS.keys() and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[1] == scores[2] and scores[6] == scores[-(2**63)]
    assert train_and_score(stats_df, [(6, 1)]) == pytest.approx(
        dict.fromkeys(EDGE_CASE_TEXTS, 1), abs=1e-3
    )
    assert train_and_score(stats_df, [(99, 1)]) == pytest.approx(
        dict.fromkeys(EDGE_CASE_TEXTS, 0.5), abs=1e-3
    )


def test_handles_empty_input(no_documents):
    assert train_and_score(compute_document_statistics(no_documents), []) == {}
