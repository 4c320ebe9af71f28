"""Title matching diagnostics: tagged postings, double counting and agreement with the collector's labels."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelens.functions.counts import sum_if
from hirelens.functions.dates import week_start
from hirelens.functions.pay import midpoint
from hirelens.operators.cooccurrence import compute_profession_dot_products
from hirelens.operators.matching import match_professions, title_contains
from hirelens.sources import Location, read_postings, save_table


def tag_postings(vacancies: DataFrame, professions: DataFrame) -> DataFrame:
    """Return one row per posting row and matched profession, indicating which of its two phrases matched."""
    matches_name = title_contains("name")
    matches_en_name = title_contains("en_name")
    return match_professions(vacancies, professions).select(
        "vacancy_id",
        "city_id",
        "dt",
        "profession_id",
        "lower_name",
        F.when(matches_name & matches_en_name, "both")
        .when(matches_name, "name")
        .otherwise("en_name")
        .alias("matched_by"),
        "salary_currency",
        midpoint().alias("salary"),
    )


def profession_match(
    spark: SparkSession, source: Location, target: str | None = None
) -> DataFrame:
    """Write a table that tags every posting with all professions its title matches, and return it."""
    return save_table(tag_postings(*read_postings(spark, source)), target)


def compute_profession_overlap(
    vacancies: DataFrame, professions: DataFrame
) -> DataFrame:
    """Compute the shared row count and Jaccard similarity for each pair of overlapping professions."""
    title_counts = vacancies.groupBy("profession").agg(F.count("*").alias("row_cnt"))
    profession_vectors = (
        match_professions(title_counts, professions)
        .groupBy("profession", "row_cnt")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("profession_id", F.lit(1).alias("value")))
            ).alias("entries")
        )
        .groupBy("entries")
        .agg(F.sum("row_cnt").alias("weight"))
    )
    shared_rows = F.col("shared")
    rows_a = F.col("square_a")
    rows_b = F.col("square_b")
    return compute_profession_dot_products(profession_vectors).select(
        "profession_a",
        "profession_b",
        shared_rows.alias("shared_rows"),
        rows_a.alias("rows_a"),
        rows_b.alias("rows_b"),
        (shared_rows / (rows_a + rows_b - shared_rows)).alias("jaccard"),
    )


def profession_overlap(spark: SparkSession, source: Location) -> DataFrame:
    """Measure double counting as the posting rows shared by each pair of professions."""
    return compute_profession_overlap(*read_postings(spark, source))


def compute_primary_demand(vacancies: DataFrame, professions: DataFrame) -> DataFrame:
    """Count all matched rows and primary matches per week and profession.

    A row's primary match is the profession with the longest phrase in its title. Ties are broken by lowest id.
    """
    title_counts = (
        vacancies.where(F.col("dt").isNotNull())
        .groupBy("profession", week_start().alias("week_start"))
        .agg(F.count("*").alias("row_cnt"))
    )
    max_phrase_length = F.greatest(
        *(
            F.when(title_contains(field), F.length(field))
            for field in ("name", "en_name")
        )
    )
    specificity_window = Window.partitionBy("profession", "week_start").orderBy(
        max_phrase_length.desc(), "profession_id"
    )
    return (
        match_professions(title_counts, professions)
        .withColumn("is_primary", F.row_number().over(specificity_window) == 1)
        .groupBy("week_start", "profession_id")
        .agg(
            F.sum("row_cnt").alias("matched_rows"),
            sum_if(F.col("is_primary"), "row_cnt").alias("primary_rows"),
        )
    )


def primary_profession_counts(spark: SparkSession, source: Location) -> DataFrame:
    """Report weekly demand that is additive across professions, assigning each posting to its primary match."""
    return compute_primary_demand(*read_postings(spark, source))


def evaluate_title_matching(vacancies: DataFrame, professions: DataFrame) -> DataFrame:
    """Compute title matching precision and recall, using the collector's search profession as ground truth."""
    title_counts = vacancies.groupBy(
        "profession", F.col("profession_id").alias("label")
    ).agg(F.count("*").alias("row_cnt"))
    is_match = F.col("profession_id").isNotNull()
    has_label = F.col("label").isNotNull()
    # Market rows have a null profession_id, so group them by the collector's label to count the collected rows.
    counts = (
        match_professions(title_counts, professions, with_market=True)
        .groupBy(F.coalesce("profession_id", "label").alias("listed_id"))
        .agg(
            sum_if(~is_match, "row_cnt").alias("collected_rows"),
            sum_if(is_match & has_label, "row_cnt").alias("matched_rows"),
            sum_if(is_match & ~has_label, "row_cnt").alias("unlabelled_rows"),
            sum_if(F.col("profession_id") == F.col("label"), "row_cnt").alias(
                "both_rows"
            ),
        )
        .withColumnRenamed("listed_id", "profession_id")
    )
    return (
        professions.select("profession_id")
        .join(counts, "profession_id", "left")
        .fillna(0)
        .withColumn("match_precision", F.try_divide("both_rows", "matched_rows"))
        .withColumn("match_recall", F.try_divide("both_rows", "collected_rows"))
    )


def collector_match_agreement(spark: SparkSession, source: Location) -> DataFrame:
    """Compare the profession that each posting was collected for with those that its title matches."""
    return evaluate_title_matching(*read_postings(spark, source))
