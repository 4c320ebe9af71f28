"""Validate stored postings against the data quality rules that the marts rely on."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions.dates import utc_day
from hirelens.sources import FolderTable, Location, read_table, scratch_folder
from hirelens.sources.schemas import STRING, VACANCIES, extend_schema
from hirelens.vocabulary import EXPERIENCE_LEVELS, SCHEDULES

MIN_VALID_DATE = date(2000, 1, 1)


def build_violation_conditions() -> dict[str, Column]:
    """Return the violation condition for each rule, in reporting order. A null result means no violation."""
    salary_from = F.col("salary_from")
    salary_to = F.col("salary_to")

    def is_false_or_null(condition: Column) -> Column:
        return ~F.coalesce(condition, F.lit(False))

    return {
        "no_id": F.col("vacancy_id").isNull(),
        "no_city": F.col("city_id").isNull(),
        "no_title": is_false_or_null(F.trim("profession") != ""),
        "bad_date": is_false_or_null(
            F.col("dt").between(MIN_VALID_DATE, utc_day("loaded_at"))
        ),
        "bad_experience": is_false_or_null(
            F.col("experience").isin(*EXPERIENCE_LEVELS)
        ),
        "bad_schedule": is_false_or_null(F.col("schedule").isin(*SCHEDULES)),
        "bad_salary": (salary_from <= 0) | (salary_to <= 0) | (salary_from > salary_to),
        "no_currency": F.coalesce(salary_from, salary_to).isNotNull()
        & F.col("salary_currency").isNull(),
    }


def with_validation_reasons(vacancies: DataFrame) -> DataFrame:
    """Add ``reasons``: a comma-separated list of violated rules, or "ok" if there are none."""
    violations = F.concat_ws(
        ",",
        *(
            F.when(condition, name)
            for name, condition in build_violation_conditions().items()
        ),
    )
    return vacancies.withColumn(
        "reasons", F.when(violations == "", "ok").otherwise(violations)
    )


def vacancies_validation(
    spark: SparkSession, source: Location, target: str | None = None
) -> DataFrame:
    """Split the postings into ``clean`` and ``quarantine`` tables, and count validation results per load date."""
    target = target or scratch_folder(spark, "validation")
    clean = FolderTable(spark, f"{target}/clean", VACANCIES)
    quarantine = FolderTable(
        spark, f"{target}/quarantine", extend_schema(VACANCIES, reasons=STRING)
    )

    validated = with_validation_reasons(read_table(spark, source, "vacancies"))
    clean.overwrite(validated.where(F.col("reasons") == "ok"))
    quarantine.overwrite(validated.where(F.col("reasons") != "ok"))

    written = (
        clean.read().withColumn("reasons", F.lit("ok")).unionByName(quarantine.read())
    )
    return written.groupBy(utc_day("loaded_at").alias("load_date"), "reasons").agg(
        F.count("*").alias("row_cnt")
    )
