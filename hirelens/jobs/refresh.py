"""Incremental refresh of the daily metrics, including late-arriving postings."""

from datetime import UTC, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.periods import RUN_DATE
from hirelens.plans import by_publication_day
from hirelens.plans.metrics import (
    METRICS_KEY,
    merge_totals,
    finalize_metrics,
    compute_metric_totals,
)
from hirelens.sources import FolderTable, Location, read_table, scratch_folder
from hirelens.sources.schemas import BIGINT, METRIC_TOTALS, METRICS, extend_schema

RUN_START = datetime.combine(RUN_DATE, time(), UTC)

# ``restated_at`` is the load-time watermark, in microseconds, of the last refresh that updated the row.
STORED_TOTALS_SCHEMA = extend_schema(METRIC_TOTALS, restated_at=BIGINT)


def open_daily_metrics_table(spark: SparkSession, target: str) -> FolderTable:
    """Open the metrics by publication date, stored separately since daily and weekly keys would collide on Mondays."""
    return FolderTable(
        spark, f"{target}/daily_metrics", METRICS, partition_by="dt", period="month"
    )


def refresh_daily_metrics(
    spark: SparkSession,
    source: Location,
    target: str,
    loaded_before: datetime | None = None,
) -> DataFrame:
    """Merge postings loaded since the last refresh into the daily metrics at ``target`` and return the restated rows.

    The intermediate totals are stored alongside the metrics, so a refresh reads only new postings, regardless of their
    publication date. Each table commits its load-time watermark together with its rows: after a failure the metrics
    catch up with the totals, and after a success a rerun is a no-op.

    If the source is still being loaded, pass a ``loaded_before`` cutoff such that all earlier rows have arrived.
    """
    metrics = open_daily_metrics_table(spark, target)
    totals = FolderTable(
        spark,
        f"{target}/metric_totals",
        STORED_TOTALS_SCHEMA,
        partition_by="dt",
        period="month",
    )
    postings = by_publication_day(read_table(spark, source, "vacancies"))
    if loaded_before is not None:
        postings = postings.where(F.col("loaded_at") < loaded_before)
    _merge_new_postings(totals, postings, read_table(spark, source, "professions"))

    metrics_watermark = metrics.progress()
    totals_watermark = totals.progress()
    if metrics_watermark == totals_watermark:
        return metrics.read().limit(0)
    restated = (
        totals.read()
        if metrics_watermark is None
        else totals.read().where(F.col("restated_at") > metrics_watermark)
    )
    return metrics.merge(
        finalize_metrics(restated), METRICS_KEY, progress=totals_watermark
    )


def _merge_new_postings(
    totals: FolderTable, postings: DataFrame, professions: DataFrame
) -> None:
    if (watermark := totals.progress()) is not None:
        postings = postings.where(
            F.col("loaded_at") > F.timestamp_micros(F.lit(watermark))
        )
    [(new_watermark, *date_range)] = postings.agg(
        F.unix_micros(F.max("loaded_at")), F.min("dt"), F.max("dt")
    ).collect()
    if new_watermark is None:
        return

    restated = compute_metric_totals(
        postings.where(F.col("loaded_at") <= F.timestamp_micros(F.lit(new_watermark))),
        professions,
    )
    if watermark is not None:
        stored = (
            totals.read().where(F.col("dt").between(*date_range)).drop("restated_at")
        )
        combined = merge_totals(
            restated.withColumn("touched", F.lit(1)).unionByName(
                stored, allowMissingColumns=True
            )
        )
        restated = combined.where(F.col("touched") > 0)
    totals.merge(
        restated.withColumn("restated_at", F.lit(new_watermark)),
        METRICS_KEY,
        progress=new_watermark,
    )


def backfill_metrics_refresh(
    spark: SparkSession, source: Location, new_from: datetime = RUN_START
) -> DataFrame:
    """Dry-run a refresh: build the daily metrics from rows loaded before ``new_from``, then merge in the rest."""
    target = scratch_folder(spark, "daily")
    refresh_daily_metrics(spark, source, target, loaded_before=new_from)
    return refresh_daily_metrics(spark, source, target)
