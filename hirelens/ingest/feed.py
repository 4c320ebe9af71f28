"""Load the collector's raw JSON lines feed, monitor schema drift, and merge it into the stored postings.

Lines may be delivered more than once; rows with the same ``line_id`` are duplicates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hirelens.functions.dates import utc_day
from hirelens.ingest.payloads import decode_postings, json_type, with_parsed_payload
from hirelens.operators.joins import prepare_lookup, lookup_join, with_group_totals
from hirelens.sources import (
    FolderTable,
    Location,
    materialize,
    read_table,
    scratch_folder,
)
from hirelens.sources.schemas import (
    BIGINT,
    COLLECTED_POSTING,
    DATE,
    STRING,
    TABLES,
    TIMESTAMP,
    extend_schema,
    struct_of,
)

ACCEPTED_LINES_SCHEMA = StructType(
    [
        *struct_of(line_id=BIGINT, request_id=BIGINT, received_at=TIMESTAMP),
        *COLLECTED_POSTING,
    ]
)
REJECTED_LINES_SCHEMA = extend_schema(TABLES["vacancy_feed"], reject_reason=STRING)

TRACKED_COLUMNS = (
    "city_id",
    "profession",
    "salary_currency",
    "salary_from",
    "salary_to",
    "dt",
)

# Columns after the id are in order of precedence. Stored rows have a null line_id, so the feed wins ties on seen_at.
VERSION_SCHEMA = StructType(
    [
        *struct_of(vacancy_id=BIGINT, seen_at=TIMESTAMP, line_id=BIGINT),
        *(COLLECTED_POSTING[name] for name in TRACKED_COLUMNS),
    ]
)


def load_feed(feed: DataFrame, target: str) -> DataFrame:
    """Append new lines to the ``postings`` table in ``target``, or to ``quarantine`` with a rejection reason.

    Lines already in either table are skipped, so a load that fails between the two writes is safe to rerun.
    Returns the outcome of every line loaded so far.
    """
    spark = feed.sparkSession
    postings = FolderTable(spark, f"{target}/postings", ACCEPTED_LINES_SCHEMA)
    quarantine = FolderTable(spark, f"{target}/quarantine", REJECTED_LINES_SCHEMA)

    def read_loaded_lines() -> DataFrame:
        return postings.read().unionByName(quarantine.read(), allowMissingColumns=True)

    new_lines = feed.dropDuplicates(["line_id"]).join(
        read_loaded_lines().select("line_id"), "line_id", "anti"
    )
    is_rejected = F.col("reject_reason").isNotNull()
    decoded = materialize(
        decode_postings(new_lines).withColumn(
            "payload", F.when(is_rejected, F.col("payload"))
        )
    )
    postings.append(decoded.where(~is_rejected))
    quarantine.append(decoded.where(is_rejected))
    return read_loaded_lines().select(
        "line_id", "reject_reason", *COLLECTED_POSTING.names
    )


def feed_load(
    spark: SparkSession, source: Location, target: str | None = None
) -> DataFrame:
    """Parse the collector's feed into typed postings and quarantine invalid lines."""
    return load_feed(
        read_table(spark, source, "vacancy_feed"),
        target or scratch_folder(spark, "feed"),
    )


def profile_json_fields(feed: DataFrame) -> DataFrame:
    """Compute the daily count and share of JSON objects containing each top-level field, by JSON type."""
    parsed = with_parsed_payload(feed.dropDuplicates(["line_id"]))
    entries = F.map_entries(F.try_variant_get("document", "$", "map<string,variant>"))
    counts = (
        parsed.select("received_at", F.inline(F.array_append(entries, None)))
        .groupBy(
            utc_day("received_at").alias("received_date"),
            F.col("key").alias("field"),
            json_type("value").alias("json_type"),
        )
        .agg(F.count("*").alias("line_cnt"))
    )
    with_totals = with_group_totals(
        counts, ["received_date"], "field", day_lines="line_cnt"
    )
    return with_totals.withColumn("share", F.col("line_cnt") / F.col("day_lines")).drop(
        "day_lines"
    )


def feed_field_census(spark: SparkSession, source: Location) -> DataFrame:
    """Report schema drift in the feed: the fields and types received each day."""
    return profile_json_fields(read_table(spark, source, "vacancy_feed"))


def open_current_postings(spark: SparkSession, path: str) -> FolderTable:
    """Open the table of latest posting versions, partitioned by month of ``seen_on`` (the date of ``seen_at``)."""
    return FolderTable(
        spark,
        path,
        extend_schema(VERSION_SCHEMA, seen_on=DATE),
        partition_by="seen_on",
        period="month",
    )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the entire latest row for each posting. Using ``max`` allows partial aggregation before the shuffle."""
    latest = versions.groupBy("vacancy_id").agg(
        F.max(F.struct(*VERSION_SCHEMA.names[1:])).alias("winner")
    )
    return latest.select("vacancy_id", "winner.*").withColumn(
        "seen_on", utc_day("seen_at")
    )


def merge_feed(feed: DataFrame, current_table: FolderTable) -> None:
    """Upsert postings from the accepted feed lines.

    Only stored rows with matching ids are compared, and only their old and new month partitions are rewritten.
    """
    decoded = decode_postings(feed).withColumnRenamed("received_at", "seen_at")
    incoming = materialize(decoded.select(*VERSION_SCHEMA.names)).where(
        F.col("vacancy_id").isNotNull()
    )
    incoming_ids = prepare_lookup(incoming.select("vacancy_id").distinct())
    matched = materialize(
        lookup_join(current_table.read(), incoming_ids, ["vacancy_id"], "semi")
    )
    current_table.merge(
        get_latest_versions(incoming.unionByName(matched.drop("seen_on"))),
        ["vacancy_id"],
        retired=matched,
    )


def feed_upsert(
    spark: SparkSession, source: Location, target: str | None = None
) -> DataFrame:
    """Maintain the latest version of every posting: seed the table once from stored postings, then upsert the feed."""
    current_table = open_current_postings(
        spark, target or scratch_folder(spark, "current")
    )
    stored = (
        read_table(spark, source, "vacancies")
        .where(F.col("vacancy_id").isNotNull())
        .withColumns(
            {"seen_at": F.col("loaded_at"), "line_id": F.lit(None).cast(BIGINT)}
        )
    )
    current_table.append(get_latest_versions(stored), load_id="stored postings")
    merge_feed(read_table(spark, source, "vacancy_feed"), current_table)
    record_source = F.when(F.col("line_id").isNull(), "stored").otherwise("feed")
    return current_table.read().select(
        "vacancy_id", record_source.alias("source"), "seen_at", *TRACKED_COLUMNS
    )
