"""Salary history for each posting, as versions with validity periods (SCD Type 2)."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelens.operators.joins import prepare_lookup, lookup_join, split_hot_keys
from hirelens.operators.ranking import with_row_numbers
from hirelens.sources import Location, read_table, save_table

# A posting with more rows than this is treated as a hot key and is not sorted in a single task.
MAX_SORTED_ROWS = 10_000


def build_offer_versions(vacancies: DataFrame) -> DataFrame:
    """Create a new ``version`` whenever a posting's currency or salary bounds differ from the previous load.

    Ties on load timestamp are resolved by taking the maximum offer. The latest version has a null ``valid_to``.
    """
    observations = vacancies.where(F.col("vacancy_id").isNotNull()).select(
        "vacancy_id",
        F.col("loaded_at").alias("valid_from"),
        F.struct("salary_currency", "salary_from", "salary_to").alias("offer"),
    )
    regular_rows, hot_key_rows = split_hot_keys(
        observations, "vacancy_id", F.count("*"), MAX_SORTED_ROWS
    )
    versions = _versions_by_window(regular_rows)
    if hot_key_rows is not None:
        versions = versions.unionByName(_versions_by_position(hot_key_rows))
    return versions.select("vacancy_id", "version", "offer.*", "valid_from", "valid_to")


def _versions_by_window(sightings: DataFrame) -> DataFrame:
    """Build versions with window functions. All three window operations share one shuffle and one sort."""
    window = Window.partitionBy("vacancy_id").orderBy("valid_from", F.desc("offer"))

    def filter_changed_rows(df: DataFrame, column: str) -> DataFrame:
        has_changed = ~F.col(column).eqNullSafe(F.lag(column).over(window))
        return df.withColumn("changed", has_changed).where("changed").drop("changed")

    starts = filter_changed_rows(filter_changed_rows(sightings, "valid_from"), "offer")
    return starts.withColumns(
        {
            "version": F.row_number().over(window),
            "valid_to": F.lead("valid_from").over(window),
        }
    )


def _versions_by_position(sightings: DataFrame) -> DataFrame:
    """Build versions for hot keys: number rows with a distributed sort, then self-join on adjacent row numbers."""
    sort_keys = ["vacancy_id", "valid_from"]
    offers = with_row_numbers(
        sightings.groupBy(*sort_keys).agg(F.max("offer").alias("offer")), sort_keys
    )
    previous_offers = offers.selectExpr(
        "vacancy_id", "position + 1 AS position", "offer"
    )
    starts = with_row_numbers(
        offers.join(previous_offers, previous_offers.columns, "anti").drop("position"),
        sort_keys,
    )
    ends = starts.selectExpr(
        "vacancy_id", "position - 1 AS position", "valid_from AS valid_to"
    )
    first_positions = prepare_lookup(
        starts.groupBy("vacancy_id").agg(F.min("position").alias("first_position"))
    )
    versions = lookup_join(
        starts.join(ends, ["vacancy_id", "position"], "left"),
        first_positions,
        ["vacancy_id"],
    )
    version = (F.col("position") - F.col("first_position") + 1).cast("int")
    return versions.withColumn("version", version).drop("position", "first_position")


def vacancy_salary_history(
    spark: SparkSession, source: Location, target: str | None = None
) -> DataFrame:
    """Overwrite the target table with each posting's salary history and return it."""
    return save_table(
        build_offer_versions(read_table(spark, source, "vacancies")), target
    )
