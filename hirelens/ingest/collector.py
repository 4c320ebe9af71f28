"""Build search requests for the collector. Requests are saved as JSON lines; its operator must send them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelens.periods import DAY, FIRST_COLLECTED_DAY, LAST_COLLECTED_DAY, RUN_DATE
from hirelens.sources import (
    Location,
    files,
    materialize,
    read_table,
    read_vacancies,
    scratch_folder,
)

# Default area for the daily searches.
DEFAULT_CITY_ID = 1


def build_daily_requests(
    professions: DataFrame, run_date: date, city_id: int = DEFAULT_CITY_ID
) -> DataFrame:
    """Build one search per profession for the day before ``run_date``, with ``profession`` as the search phrase."""
    return professions.select(
        "profession_id",
        F.col("name").alias("profession"),
        F.lit(city_id).alias("city_id"),
        F.lit(run_date - DAY).alias("dt"),
    )


def save_requests(searches: DataFrame, path: str) -> None:
    """Atomically write one request body per search to ``path``. Skip the write if the path already exists."""
    spark = searches.sparkSession
    if not files.exists(spark, path):
        request_bodies = searches.select(
            "profession", F.col("city_id").cast("string"), F.col("dt").alias("date")
        )
        files.publish(
            spark, path, request_bodies.write.option("ignoreNullFields", False).json
        )


def find_failed_searches(requests: DataFrame) -> DataFrame:
    """Return the searches that never received a 2xx response, each with its latest attempt."""
    return (
        requests.groupBy("profession", "city_id", "dt")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(F.col("status_code").between(200, 299)).alias("successes"),
            F.max(F.struct("requested_at", "request_id", "status_code")).alias("last"),
        )
        .where(F.col("successes") == 0)
        .select(
            "profession",
            "city_id",
            "dt",
            "attempts",
            *(
                F.col("last")[name].alias(f"last_{name}")
                for name in ("request_id", "requested_at", "status_code")
            ),
        )
    )


def collector_retry_list(
    spark: SparkSession,
    source: Location,
    outbox: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """List the searches that never succeeded and save a retry request for each.

    If the list differs from the latest one for ``run_date``, it is saved as ``<date>-retries-<next number>-<digest>``.
    """
    failed_searches = materialize(
        find_failed_searches(read_table(spark, source, "collector_requests"))
    )
    [(digest,)] = failed_searches.selectExpr(
        "hex(zeroifnull(bit_xor(xxhash64(profession, city_id, dt))))"
    ).collect()
    outbox, prefix = outbox or scratch_folder(spark, "outbox"), f"{run_date}-retries-"
    previous_lists = [
        name for name in files.list_names(spark, outbox) if name.startswith(prefix)
    ]
    if not previous_lists or not previous_lists[-1].endswith(f"-{digest}"):
        save_requests(
            failed_searches, f"{outbox}/{prefix}{len(previous_lists) + 1:04}-{digest}"
        )
    return failed_searches


def find_collection_gaps(
    vacancies: DataFrame, first: date, last: date, min_expected_rows: int = 10
) -> DataFrame:
    """Find each city's consecutive days with no postings in a date range, estimating missing rows from its daily mean.

    Small cities often have gaps by chance, so a gap is reported only if the estimate reaches ``min_expected_rows``.
    """
    city_window = Window.partitionBy("city_id")
    day = F.col("dt")
    previous_day = F.coalesce(
        F.lag(day).over(city_window.orderBy(day)), F.lit(first - DAY)
    )
    is_last = day == F.max(day).over(city_window)
    gap_days = F.datediff("last_dt", "first_dt") + 1
    return (
        vacancies.where(day.between(first, last) & F.col("city_id").isNotNull())
        .groupBy("city_id", "dt")
        .count()
        .select(
            "*",
            previous_day.alias("before"),
            is_last.alias("is_last"),
            F.sum("count").over(city_window).alias("city_rows"),
        )
        .select(
            "city_id",
            "city_rows",
            F.stack(
                F.lit(2),
                F.col("before") + 1,
                day - 1,
                day + 1,
                F.when(F.col("is_last"), last),
            ),
        )
        .toDF("city_id", "city_rows", "first_dt", "last_dt")
        .withColumns(
            {
                "silent_days": gap_days,
                "expected_rows": gap_days
                * F.col("city_rows")
                / (last + DAY - first).days,
            }
        )
        .where(F.col("expected_rows") >= min_expected_rows)
        .drop("city_rows")
    )


def collection_gaps(
    spark: SparkSession,
    source: Location,
    first: date = FIRST_COLLECTED_DAY,
    last: date = LAST_COLLECTED_DAY,
) -> DataFrame:
    """Find likely collection gaps by city and date, including those with no failed request on record."""
    return find_collection_gaps(read_vacancies(spark, source), first, last)
