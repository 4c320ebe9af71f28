"""Audit and repair append-only marts left inconsistent by failed or repeated runs."""

import calendar
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions.dates import explode_date_range
from hirelens.periods import FIRST_FULL_RUN, FIRST_MART_RUN, RUN_DATE, WEEK
from hirelens.plans.metrics import METRICS_KEY, metrics_mart
from hirelens.plans.selection import read_weeks
from hirelens.plans.skills import SKILLS_KEY
from hirelens.sources import (
    FolderTable,
    Location,
    materialize,
    open_mart,
    read_table,
    scratch_folder,
)
from hirelens.sources.schemas import METRICS


def deduplicate_metrics(metrics: DataFrame) -> DataFrame:
    """Return one row per key, with the key's row count (``copies``) and whether its rows differed (``conflicting``).

    Keeps the row with the highest ``cnt``, since a later run has seen more postings. The remaining columns break ties.
    """
    measures = F.struct(*(name for name in METRICS.names if name not in METRICS_KEY))
    return (
        metrics.groupBy(*METRICS_KEY)
        .agg(
            F.max(measures).alias("kept"),
            F.min(measures).alias("least"),
            F.count("*").alias("copies"),
        )
        .select(
            *METRICS_KEY,
            "kept.*",
            "copies",
            (F.col("kept") != F.col("least")).alias("conflicting"),
        )
    )


def metrics_mart_repair(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    set_aside: str | None = None,
) -> DataFrame:
    """Deduplicate the metrics mart by key, after backing up the rows to be removed to the ``set_aside`` folder.

    The mart at ``target`` is repaired in place. Without a target, this is a dry run that reads the mart from
    ``source`` and writes the result to a scratch folder.
    """
    if target and not set_aside:
        raise ValueError(
            "repairing a mart in place needs a folder to set the removed rows aside in"
        )
    stored = _read_mart(spark, source, target, "metrics")
    dedup_report = materialize(deduplicate_metrics(stored))
    deduplicated = dedup_report.select(*METRICS.names)
    backup_table = FolderTable(
        spark, set_aside or scratch_folder(spark, "removed"), METRICS
    )
    # Skip rows already backed up by an earlier repair that failed before overwriting the mart.
    backup_table.append(stored.exceptAll(deduplicated.union(backup_table.read())))
    open_mart(spark, target or scratch_folder(spark, "marts"), "metrics").overwrite(
        deduplicated
    )
    return dedup_report


def audit_runs(
    professions: DataFrame,
    metrics: DataFrame,
    skills: DataFrame,
    first_run: date,
    last_run: date,
) -> DataFrame:
    """Return each mart's row counts and the run status (missing, partial, doubled or ok) per profession and Monday."""
    run_key = ["profession_id", "dt"]
    audit = professions.select(
        "profession_id", explode_date_range(first_run, last_run, WEEK).alias("dt")
    )
    for mart, rows, key in (
        ("metrics", metrics, METRICS_KEY),
        ("skills", skills, SKILLS_KEY),
    ):
        duplicates = F.count("*") - F.count_distinct(F.struct(*key))
        counts = rows.groupBy(*run_key).agg(
            F.count("*").alias(f"{mart}_rows"), duplicates.alias(f"{mart}_surplus")
        )
        audit = audit.join(counts, run_key, "left")
    status = (
        F.when(F.greatest("metrics_rows", "skills_rows") == 0, "missing")
        .when(F.least("metrics_rows", "skills_rows") == 0, "partial")
        .when(F.greatest("metrics_surplus", "skills_surplus") > 0, "doubled")
        .otherwise("ok")
    )
    count_columns = ["metrics_rows", "skills_rows", "metrics_surplus", "skills_surplus"]
    return audit.fillna(0, count_columns).select(
        *run_key, *count_columns, status.alias("status")
    )


def mart_run_audit(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    first_run: date = FIRST_MART_RUN,
    last_run: date = RUN_DATE,
) -> DataFrame:
    """Find missing, partial and duplicated weekly runs in ``target``, or in ``source`` if no target is given."""
    metrics = _read_mart(spark, source, target, "metrics")
    skills = _read_mart(spark, source, target, "skills")
    return audit_runs(
        read_table(spark, source, "professions"), metrics, skills, first_run, last_run
    )


def reconcile(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Count the matching, stale, missing and unexpected cities in the ``stored`` metrics per profession and date.

    ``cnt_shortfall`` is the recomputed posting count minus the stored one. Duplicate keys use their highest ``cnt``.
    """
    inputs = stored.withColumnRenamed("cnt", "stored"), recomputed.withColumnRenamed(
        "cnt", "due"
    )
    actual, expected = F.col("stored"), F.col("due")
    return (
        DataFrame.unionByName(*inputs, allowMissingColumns=True)
        .groupBy(*METRICS_KEY)
        .agg(F.max(actual).alias("stored"), F.max(expected).alias("due"))
        .groupBy("profession_id", "dt")
        .agg(
            F.count_if(actual == expected).alias("agreeing_cities"),
            F.count_if(actual != expected).alias("stale_cities"),
            F.count_if(actual.isNull()).alias("missing_cities"),
            F.count_if(expected.isNull()).alias("unfounded_cities"),
            F.sum(F.zeroifnull(expected) - F.zeroifnull(actual)).alias("cnt_shortfall"),
        )
    )


def metrics_mart_reconciliation(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    first_run: date = FIRST_FULL_RUN,
    last_run: date = RUN_DATE,
) -> DataFrame:
    """Compare stored weekly metrics with metrics recomputed from current postings to find runs worth reprocessing."""
    is_run_date = F.col("dt").between(first_run, last_run) & (
        F.weekday("dt") == calendar.MONDAY
    )
    recomputed = metrics_mart(*read_weeks(spark, source, first_run, last_run))
    return reconcile(
        _read_mart(spark, source, target, "metrics").where(is_run_date), recomputed
    )


def _read_mart(
    spark: SparkSession, source: Location, target: Location | None, mart: str
) -> DataFrame:
    return (
        open_mart(spark, target, mart).read()
        if target
        else read_table(spark, source, f"{mart}_mart")
    )
