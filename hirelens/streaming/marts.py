"""Incremental updates of the weekly marts from micro-batches of postings.

A stateful query runs its batches in a session with adaptive query execution disabled, where every task would write
separate files to every mart partition. These batches are therefore materialized in the mart's session first.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hirelens.functions.dates import month_start
from hirelens.operators.matching import get_validated_professions
from hirelens.operators.ranking import top_counts_with_ties
from hirelens.plans import by_reporting_week, metrics_mart
from hirelens.plans.metrics import METRICS_KEY
from hirelens.plans.skills import (
    TOP_SKILLS,
    has_skills,
    select_top_skills,
    count_skill_mentions,
)
from hirelens.sources import (
    Location,
    materialize,
    open_mart,
    read_table,
    scratch_folder,
)
from hirelens.streaming.runtime import open_stream, start_updates


def start_weekly_metrics(
    vacancies: DataFrame, professions: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains the metrics mart in ``target``.

    The state holds one set of totals per mart row. Each batch emits the full values of the rows it changed, so the
    upsert is idempotent.
    """
    mart = open_mart(vacancies.sparkSession, target, "metrics")

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        batch_df = materialize(batch_df, mart.spark)
        months = [
            month for (month,) in batch_df.select(month_start()).distinct().collect()
        ]
        mart.replace_partitions(
            batch_df.unionByName(
                mart.read(months).join(batch_df, list(METRICS_KEY), "anti")
            )
        )

    return start_updates(
        metrics_mart(by_reporting_week(vacancies), professions),
        upsert_batch,
        target,
        every,
    )


def stream_weekly_metrics(
    spark: SparkSession,
    source: Location,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the weekly metrics as postings arrive, including late-arriving ones."""
    columns = [
        "vacancy_id",
        "city_id",
        "profession",
        "salary_currency",
        "salary_from",
        "salary_to",
    ]
    vacancies = open_stream(
        spark, source, "vacancies", target, [*columns, "experience", "schedule", "dt"]
    )
    target = target or scratch_folder(spark, "stream")
    start_weekly_metrics(
        vacancies, read_table(spark, source, "professions"), target, every
    ).awaitTermination()
    return open_mart(spark, target, "metrics").read()


def start_weekly_skills(
    vacancies: DataFrame, professions: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains the skills mart in ``target``.

    There are nearly as many grouping keys as mentions, too many to update individually in a state store. Counts are
    stored in a ``skill_counts`` table next to the mart instead, and each batch reads and rewrites only the affected
    weeks. The batch id is committed with the counts, so a replayed batch only re-ranks its weeks without recounting.
    """
    mart = open_mart(vacancies.sparkSession, target, "skills")
    counts_table = replace(mart, path=f"{target}/skill_counts")
    get_validated_professions(professions)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = counts_table.progress()
        if last_batch_id not in (batch_id, batch_id - 1 if batch_id else None):
            raise ValueError(
                f"{counts_table.path} does not belong to the stream's checkpoint; start with a new target"
            )
        weeks = [week for (week,) in batch_df.select("dt").distinct().collect()]
        totals = counts_table.read(weeks)
        if last_batch_id != batch_id:
            totals = counts_table.replace_partitions(
                count_skill_mentions(batch_df, professions, earlier=totals), batch_id
            )
        candidates = top_counts_with_ties(
            totals, ["profession_id", "dt"], "cnt", TOP_SKILLS
        )
        mart.replace_partitions(select_top_skills(candidates, per_date=True))

    return start_updates(
        by_reporting_week(vacancies).where(has_skills()), process_batch, target, every
    )


def stream_weekly_skills(
    spark: SparkSession,
    source: Location,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the top 50 skills per profession and week as postings arrive."""
    vacancies = open_stream(
        spark, source, "vacancies", target, ["city_id", "profession", "skills", "dt"]
    )
    target = target or scratch_folder(spark, "stream")
    start_weekly_skills(
        vacancies, read_table(spark, source, "professions"), target, every
    ).awaitTermination()
    return open_mart(spark, target, "skills").read()
