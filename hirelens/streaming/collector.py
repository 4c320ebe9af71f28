"""Collector monitoring: feed health metrics and request-to-response matching."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hirelens.functions.dates import MICROSECOND, utc_hour
from hirelens.ingest.payloads import get_json_field, with_parsed_payload
from hirelens.sources import FolderTable, Location, materialize, scratch_folder
from hirelens.sources.schemas import BIGINT, INT, TIMESTAMP, struct_of
from hirelens.streaming.runtime import deduplicate_stream, open_stream, start_updates

HEALTH_SCHEMA = struct_of(
    hour_start=TIMESTAMP,
    delivery_cnt=BIGINT,
    line_cnt=BIGINT,
    broken_cnt=BIGINT,
    no_id_cnt=BIGINT,
)
DELIVERIES_SCHEMA = struct_of(
    request_id=BIGINT, line_id=BIGINT, status_code=INT, delay_seconds=BIGINT
)

# Maximum delay after a request for a feed line to count as its response.
RESPONSE_WINDOW = timedelta(hours=1)

# Number of salt buckets used to spread one request's lines across the join's state keys.
REQUEST_SALT_BUCKETS = 8


def compute_hourly_health(feed: DataFrame) -> DataFrame:
    """Count deliveries, distinct lines, lines that are not JSON objects and lines without a posting id, per hour."""
    hour = utc_hour("received_at").alias("hour_start")
    status = (
        F.when(F.col("document").isNull(), "broken")
        .when(get_json_field("vacancy_id").isNull(), "no_id")
        .otherwise("usable")
    )
    lines = deduplicate_stream(
        with_parsed_payload(feed).select(hour, "line_id", status.alias("state")),
        ["line_id"],
    )
    return (
        lines.unionByName(feed.select(hour), allowMissingColumns=True)
        .groupBy("hour_start")
        .agg(
            F.count_if(F.col("state").isNull()).alias("delivery_cnt"),
            F.count("state").alias("line_cnt"),
            F.count_if(F.col("state") == "broken").alias("broken_cnt"),
            F.count_if(F.col("state") == "no_id").alias("no_id_cnt"),
        )
    )


def health_table(spark: SparkSession, target: str) -> FolderTable:
    """Return the output table of :func:`start_feed_health`."""
    return FolderTable(spark, f"{target}/health", HEALTH_SCHEMA)


def start_feed_health(
    feed: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that upserts hourly metrics into the health table in ``target``."""
    table = health_table(feed.sparkSession, target)

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.merge(batch_df, ["hour_start"])

    return start_updates(compute_hourly_health(feed), upsert_batch, target, every)


def stream_feed_health(
    spark: SparkSession,
    source: Location,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Monitor hourly feed volume, duplicate deliveries and invalid lines."""
    feed = open_stream(spark, source, "vacancy_feed", target)
    target = target or scratch_folder(spark, "stream")
    start_feed_health(feed, target, every).awaitTermination()
    return health_table(spark, target).read()


def join_requests_to_responses(requests: DataFrame, feed: DataFrame) -> DataFrame:
    """Join each request to its deduplicated feed lines received within ``RESPONSE_WINDOW``."""
    lines = deduplicate_stream(
        feed.dropna(subset="request_id").select("request_id", "line_id", "received_at"),
        ["line_id"],
    )
    lines = lines.withColumn(
        "lane", F.pmod(F.hash("line_id"), F.lit(REQUEST_SALT_BUCKETS))
    )
    requests = requests.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.lit(REQUEST_SALT_BUCKETS - 1)))
    )
    delay_us = F.unix_micros("received_at") - F.unix_micros("requested_at")
    responses = requests.join(lines, ["request_id", "lane"]).where(
        delay_us.between(0, RESPONSE_WINDOW // MICROSECOND)
    )
    return responses.select(
        "request_id",
        "line_id",
        "status_code",
        F.floor(delay_us / 1_000_000).alias("delay_seconds"),
    )


def without_answered_placeholders(deliveries: DataFrame) -> DataFrame:
    """Drop placeholder rows (null ``line_id``) for requests that have at least one response."""
    responses = deliveries.where("line_id IS NOT NULL")
    placeholders = deliveries.where("line_id IS NULL")
    return responses.unionByName(
        placeholders.join(
            responses.select("request_id").distinct(), "request_id", "anti"
        )
    )


def start_request_deliveries(
    requests: DataFrame, feed: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains the table of requests and their feed lines in ``target``.

    A stream-stream outer join would require a watermark, drop late rows and delay the latest requests. An inner join
    needs no watermark: both sides stay in keyed state, and each batch looks up only its own keys. In addition to the
    matched pairs, every request gets a placeholder row with a null ``line_id``, which applies until a line arrives.
    """
    table = _deliveries_table(requests.sparkSession, target)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.accumulate(
            materialize(batch_df, table.spark), without_answered_placeholders, batch_id
        )

    placeholders = requests.select("request_id", "status_code")
    deliveries = join_requests_to_responses(requests, feed).unionByName(
        placeholders, allowMissingColumns=True
    )
    return start_updates(deliveries, process_batch, target, every, mode="append")


def read_deliveries(spark: SparkSession, target: str) -> DataFrame:
    """Read the output of :func:`start_request_deliveries`."""
    return without_answered_placeholders(_deliveries_table(spark, target).read())


def stream_request_deliveries(
    spark: SparkSession,
    source: Location,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Match incoming requests to their feed lines, exposing successful requests that returned no data."""
    requests = open_stream(
        spark,
        source,
        "collector_requests",
        target,
        ["request_id", "requested_at", "status_code"],
    )
    feed = open_stream(
        spark, source, "vacancy_feed", target, ["request_id", "line_id", "received_at"]
    )
    target = target or scratch_folder(spark, "stream")
    start_request_deliveries(requests, feed, target, every).awaitTermination()
    return read_deliveries(spark, target)


def _deliveries_table(spark: SparkSession, target: str) -> FolderTable:
    return FolderTable(spark, f"{target}/deliveries", DELIVERIES_SCHEMA)
