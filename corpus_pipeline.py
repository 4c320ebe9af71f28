"""Pipeline that turns raw documents into packed training sequences.

Every stage takes the session, the previous stage's output, and the directory containing the auxiliary tables. All
stages except the last return one row per retained document and preserve the input columns, regardless of their names.

Every stage treats null text as empty, drops rows with a null id, deduplicates by id (keeping the maximum text), and
returns no rows for empty input. Nulls in other columns are passed through.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.boilerplate import drop_boilerplate_lines
from hirelens.llm.corpus import read_corpus_table, exclude_documents
from hirelens.llm.decontamination import find_benchmark_overlaps
from hirelens.llm.near_duplicates import find_near_duplicate_groups
from hirelens.llm.quality import (
    compute_document_statistics,
    predict_quality_scores,
    train_quality_model,
)
from hirelens.llm.queries import MIN_QUALITY, build_packing_manifest
from hirelens.sources import advance

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality model on the labelled documents and drop low-scoring ones. Keep all if there are no labels."""
    statistics = compute_document_statistics(docs)
    scores = predict_quality_scores(
        statistics,
        train_quality_model(statistics, read_corpus_table(spark, sf_dir, "labels")),
    )
    return exclude_documents(docs, scores.where(F.col("score") < MIN_QUALITY))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and recompute ``n_chars``. The next stage handles duplicate documents."""
    cleaned = drop_boilerplate_lines(docs, copies_count_once=True)
    n_chars = F.when(F.col("n_removed") > 0, F.length("text").cast("bigint")).otherwise(
        F.col("original.n_chars")
    )
    updated = (
        F.col("original").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    return cleaned.select(updated.alias("row")).select("row.*")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group. Documents with no words are not grouped."""
    return exclude_documents(
        docs,
        find_near_duplicate_groups(docs).where(
            F.col("doc_id") != F.col("component_id")
        ),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item. Keep all if the benchmark is empty."""
    return exclude_documents(
        docs,
        find_benchmark_overlaps(docs, read_corpus_table(spark, sf_dir, "benchmark")),
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents, and return the position of every chunk. An empty text takes one token."""
    return build_packing_manifest(docs)


STAGES: list[tuple[str, Stage]] = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", strip_boilerplate),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` in ``sf_dir``. Each stage's output is written as Parquet and read back."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = advance(docs, stage(spark, docs, sf_dir))
    return docs
