"""Posting lifecycle tracking: when postings first appear and how long they stay listed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hirelens.operators.matching import match_professions
from hirelens.sources import (
    FolderTable,
    Location,
    materialize,
    read_table,
    scratch_folder,
)
from hirelens.sources.schemas import BIGINT, DATE, STRING, TIMESTAMP, struct_of
from hirelens.streaming.runtime import (
    deduplicate_stream,
    open_stream,
    start,
    start_updates,
)

ANNOUNCEMENTS_SCHEMA = struct_of(
    vacancy_id=BIGINT,
    profession_id=BIGINT,
    title=STRING,
    city_id=BIGINT,
    loaded_at=TIMESTAMP,
)
LISTING_SESSIONS_SCHEMA = struct_of(
    vacancy_id=BIGINT, first_dt=DATE, last_dt=DATE, sightings=BIGINT
)

# Observations more than this many days apart belong to different listing sessions.
MAX_GAP_DAYS = 14


def start_announcements(
    vacancies: DataFrame, professions: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that appends one row to ``<target>/announcements`` when a posting first matches a profession."""
    matches = match_professions(
        vacancies.where(F.col("vacancy_id").isNotNull()), professions
    )
    observations = matches.withColumnRenamed("profession", "title").select(
        *ANNOUNCEMENTS_SCHEMA.names
    )
    writer = deduplicate_stream(
        observations, ["vacancy_id", "profession_id"]
    ).writeStream.format("parquet")
    return start(
        vacancies.sparkSession,
        writer.option("path", f"{target}/announcements"),
        target,
        every,
    )


def read_announcements(spark: SparkSession, target: str) -> DataFrame:
    """Read the announcements from all committed batches."""
    return spark.read.schema(ANNOUNCEMENTS_SCHEMA).parquet(f"{target}/announcements")


def stream_new_postings(
    spark: SparkSession,
    source: Location,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Emit each incoming posting once per profession, even if it is collected repeatedly."""
    vacancies = open_stream(
        spark,
        source,
        "vacancies",
        target,
        ["vacancy_id", "profession", "city_id", "loaded_at"],
    )
    target = target or scratch_folder(spark, "stream")
    start_announcements(
        vacancies, read_table(spark, source, "professions"), target, every
    ).awaitTermination()
    return read_announcements(spark, target)


def join_spells(pieces: DataFrame) -> DataFrame:
    """Merge each posting's ``[first_dt, last_dt]`` intervals that overlap or are at most ``MAX_GAP_DAYS`` apart."""
    window = Window.partitionBy("vacancy_id").orderBy("first_dt", "last_dt")
    previous_max_dt = F.max("last_dt").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        pieces.withColumn(
            "after_gap", F.datediff("first_dt", previous_max_dt) > MAX_GAP_DAYS
        )
        .withColumn("spell", F.count_if("after_gap").over(window))
        .groupBy("vacancy_id", "spell")
        .agg(F.min("first_dt"), F.max("last_dt"), F.sum("sightings"))
        .drop("spell")
        .toDF(*LISTING_SESSIONS_SCHEMA.names)
    )


def start_listing_sessions(
    vacancies: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains the listing sessions table in ``target``.

    A late row can bridge two sessions of any age, which a session window would already have finalized. Sessions can
    be merged in any order, so each batch appends its own partial sessions and :func:`read_listing_sessions` merges
    them on read. Only occasional compaction rewrites the history. The batch id is committed with the rows, so a
    replayed batch is not counted twice.
    """
    table = _listing_sessions_table(vacancies.sparkSession, target)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        daily_counts = batch_df.groupBy(
            "vacancy_id", F.col("dt").alias("first_dt")
        ).agg(F.count("*").alias("sightings"))
        table.accumulate(
            materialize(
                daily_counts.withColumn("last_dt", F.col("first_dt")), table.spark
            ),
            join_spells,
            batch_id,
        )

    return start_updates(
        vacancies.select("vacancy_id", "dt").dropna(), process_batch, target, every
    )


def read_listing_sessions(spark: SparkSession, target: str) -> DataFrame:
    """Read all listing sessions, including open ones, with their duration in days."""
    listed_days = (F.datediff("last_dt", "first_dt") + 1).alias("listed_days")
    sessions = join_spells(_listing_sessions_table(spark, target).read())
    return sessions.select(
        "vacancy_id", "first_dt", "last_dt", listed_days, "sightings"
    )


def stream_listing_spells(
    spark: SparkSession,
    source: Location,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track how long incoming postings stay listed, as sessions that end after a gap of more than two weeks."""
    vacancies = open_stream(spark, source, "vacancies", target, ["vacancy_id", "dt"])
    target = target or scratch_folder(spark, "stream")
    start_listing_sessions(vacancies, target, every).awaitTermination()
    return read_listing_sessions(spark, target)


def _listing_sessions_table(spark: SparkSession, target: str) -> FolderTable:
    return FolderTable(spark, f"{target}/spells", LISTING_SESSIONS_SCHEMA)
