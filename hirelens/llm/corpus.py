"""Corpus table schemas and shared document preparation helpers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.operators.joins import lookup_join
from hirelens.session import setting, ship_library
from hirelens.sources import materialize, read_table
from hirelens.sources.schemas import BIGINT, INT, STRING, struct_of

TABLES = {
    "documents": struct_of(
        doc_id=BIGINT, text=STRING, lang=STRING, source=STRING, n_chars=BIGINT
    ),
    "labels": struct_of(doc_id=BIGINT, quality=INT),
    "benchmark": struct_of(item_id=BIGINT, text=STRING),
    "pages": struct_of(page_id=BIGINT, url=STRING, html=STRING),
}

# Lower than Spark's 64 MB default, because a task holds several copies of each batch off-heap and in Python.
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 8 * 1024 * 1024


def prepare_session(spark: SparkSession) -> None:
    """Ship this package to the executors and lower the Arrow batch size unless it is already configured."""
    ship_library(spark)
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def read_corpus_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from the ``source`` folder and validate its schema."""
    return read_table(spark, source, name, TABLES[name])


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Drop rows with a null ``key`` and keep the row with the maximum ``content`` for each key.

    Only the keys are shuffled to detect duplicates, and only rows with duplicate keys are shuffled to resolve them.
    """
    df = df.where(F.col(key).isNotNull())
    duplicate_keys = df.select(key).groupBy(key).count().where("count > 1").select(key)
    if duplicate_keys.isEmpty():
        return df
    duplicate_keys = materialize(duplicate_keys)
    packed = df.select(key, F.struct("*").alias("row"))
    max_row = F.max_by("row", F.struct(F.col("row")[content], F.to_json("row"))).alias(
        "row"
    )
    deduplicated = (
        lookup_join(packed, duplicate_keys, [key], "semi").groupBy(key).agg(max_row)
    )
    return (
        lookup_join(packed, duplicate_keys, [key], "anti")
        .union(deduplicated)
        .select("row.*")
    )


def prepare_documents(
    df: DataFrame, *extra_columns: Column, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Return the ``doc_id``, ``text`` and any ``extra_columns`` for each document in ``df``.

    Every operator calls this first, so edge cases are handled consistently:

    - Null text becomes an empty string.
    - Rows with a null ID are dropped, since results could not reference them.
    - Rows are deduplicated by ID, keeping the lexicographically greatest text.
    - Other columns are ignored, regardless of their names.
    - Empty input gives an empty result.
    """
    prepare_session(df.sparkSession)
    text = F.coalesce(F.col(content).cast("string"), F.lit("")).alias(content)
    return deduplicate_by_key(
        df.select(F.col(key).cast("bigint").alias(key), text, *extra_columns),
        key,
        content,
    )


def exclude_documents(df: DataFrame, excluded: DataFrame) -> DataFrame:
    """Deduplicate ``df`` by ``doc_id`` and drop the documents in ``excluded``, preserving all columns."""
    packed = deduplicate_by_key(df).select("doc_id", F.struct("*").alias("row"))
    return lookup_join(
        packed, materialize(excluded.select("doc_id")), ["doc_id"], "anti"
    ).select("row.*")


def count_text_bytes(documents: DataFrame) -> int:
    """Return the total size of the ``text`` column in UTF-8 bytes."""
    return documents.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()[0]


def materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and have Spark delete its shuffle files immediately. Intended for corpus-sized steps."""
    with setting(
        df.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "true",
    ):
        return materialize(df)
