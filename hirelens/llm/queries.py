"""Queries that run the corpus operators with production settings on the full tables in a folder."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.boilerplate import drop_boilerplate_lines
from hirelens.llm.corpus import prepare_documents, read_corpus_table
from hirelens.llm.decontamination import find_benchmark_overlaps, flag_contaminated
from hirelens.llm.extraction import extract_main_text
from hirelens.llm.fingerprints import fingerprint_documents
from hirelens.llm.language_model import score_documents, train_language_model
from hirelens.llm.near_duplicates import find_near_duplicate_groups, similarity_join
from hirelens.llm.packing import CAPACITY, place_pieces
from hirelens.llm.quality import (
    compute_document_statistics,
    predict_quality_scores,
    train_quality_model,
)
from hirelens.llm.repeats import remove_duplicate_substrings
from hirelens.llm.sharding import shard_documents
from hirelens.llm.tokens import tokenize_into_pieces

# The tokenizer used for sequence packing, which splits on whitespace, and its end-of-document token id.
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1

MIN_QUALITY = 0.3

# Documents are split into five folds, and each model holds one out for evaluation.
FOLDS = 5
QUALITY_TEST_FOLD = 0
LANGUAGE_MODEL_TEST_FOLD = 1


def in_fold(fold: int) -> Column:
    """Return whether a document belongs to ``fold``, based on the CRC-32 of its id cast to a string."""
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == fold


def build_training_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize ``documents`` into pieces of token ids. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenize_into_pieces(
        documents, tokenizer_file, END_ID, CAPACITY, by_word=True
    )


def build_packing_manifest(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed sequences, with a checksum in place of its token ids."""
    pieces = build_training_pieces(documents, tokenizer_dir)
    return place_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def packed_documents(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Bin-pack all documents into 4,096-token sequences and return the position of every piece."""
    return build_packing_manifest(
        read_corpus_table(spark, source, "documents"), tokenizer_dir
    )


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document with an n-gram model trained on all but the ``held_out`` fold."""
    documents = read_corpus_table(spark, source, "documents")
    is_held_out = in_fold(LANGUAGE_MODEL_TEST_FOLD)
    model = train_language_model(documents.where(~is_held_out))
    train_tokens = F.lit(model.totals.tokens).cast("bigint").alias("train_tokens")
    return score_documents(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def documents_without_boilerplate(spark: SparkSession, source: str) -> DataFrame:
    """Remove from each document the lines that appear in over 1% of the documents from the same source."""
    cleaned = drop_boilerplate_lines(read_corpus_table(spark, source, "documents"))
    return cleaned.select(
        "doc_id", F.col("site").alias("source"), "text", "n_lines", "n_removed"
    )


def document_shards(spark: SparkSession, source: str) -> DataFrame:
    """Partition all documents into eight shards of nearly equal byte size, co-locating exact duplicates."""
    documents = read_corpus_table(spark, source, "documents")
    checksums = prepare_documents(documents).select(
        "doc_id", F.crc32("text").alias("text_crc32")
    )
    assignment = (
        shard_documents(documents)
        .join(checksums, "doc_id")
        .withColumn("law", F.lit("bytes"))
    )
    return assignment.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def document_fingerprints(spark: SparkSession, source: str) -> DataFrame:
    """Compute the fingerprint of every document."""
    return fingerprint_documents(read_corpus_table(spark, source, "documents"))


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Flag whether each document contains at least half of a benchmark item, in any order."""
    documents = read_corpus_table(spark, source, "documents")
    return flag_contaminated(
        documents,
        find_benchmark_overlaps(
            documents, read_corpus_table(spark, source, "benchmark")
        ),
    )


def page_articles(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of every web page."""
    articles = extract_main_text(read_corpus_table(spark, source, "pages"))
    return articles.withColumn("n_chars", F.length("text").cast("bigint"))


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Return per-document statistics from removing all 200-byte substrings that occur more than once."""
    return remove_duplicate_substrings(
        read_corpus_table(spark, source, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Score every document's quality with a classifier trained on all labels outside the ``held_out`` fold."""
    statistics = compute_document_statistics(
        read_corpus_table(spark, source, "documents")
    )
    is_held_out = in_fold(QUALITY_TEST_FOLD)
    model = train_quality_model(
        statistics, read_corpus_table(spark, source, "labels").where(~is_held_out)
    )
    predicted = (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return predict_quality_scores(statistics, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def near_duplicate_components(spark: SparkSession, source: str) -> DataFrame:
    """Group documents into connected components, linking pairs with five-word shingle Jaccard similarity >= 0.8."""
    return find_near_duplicate_groups(read_corpus_table(spark, source, "documents"))


def near_duplicate_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's near-duplicates: other documents with Jaccard similarity >= 0.8."""
    return similarity_join(read_corpus_table(spark, source, "documents")).link_counts()
