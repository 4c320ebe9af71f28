"""Restate weekly runs whose profession search phrases have since changed."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.operators.joins import lookup_join
from hirelens.operators.matching import RUN_KEY
from hirelens.periods import FIRST_FULL_RUN, RUN_DATE
from hirelens.plans import MANY_RUN_PLANS
from hirelens.plans.selection import expand_by_run_date, get_weekly_run_dates, read_runs
from hirelens.sources import (
    Location,
    Table,
    materialize,
    open_mart,
    read_table,
    scratch_folder,
)


def resolve_phrase_versions(
    professions: DataFrame, versions: DataFrame, run_dates: list[date]
) -> DataFrame:
    """Return the ``outdated_version`` used for each ``profession_id`` and ``dt``, or null if its phrases are current.

    If several versions were valid on a date, the most recently recorded one is used.
    """
    valid_versions = expand_by_run_date(versions, run_dates).where(
        "valid_from <= dt AND dt < valid_to"
    )
    latest = valid_versions.groupBy(*RUN_KEY).agg(
        F.max(F.struct("version_id", "name", "en_name")).alias("used")
    )
    outdated_expr = "if(used.name <=> name AND used.en_name <=> en_name, NULL, used.version_id) AS outdated_version"
    return (
        expand_by_run_date(professions, run_dates)
        .join(latest, list(RUN_KEY), "left")
        .selectExpr(*RUN_KEY, outdated_expr)
    )


def write_history(
    spark: SparkSession, source: Location, target: Location, runs: DataFrame
) -> None:
    """Replay ``runs`` from :func:`resolve_phrase_versions` with their original phrases and append to both marts."""
    professions = read_table(spark, source, "professions")
    postings = read_runs(spark, source, runs)
    # Match each version as a separate profession, then map its rows back to the real profession ID.
    versions = read_table(spark, source, "profession_versions")
    versions = versions.selectExpr("version_id AS profession_id", "name", "en_name")
    outdated_runs = runs.dropna().selectExpr(
        "outdated_version AS profession_id", "dt", "profession_id AS real_id"
    )
    for mart, plan in MANY_RUN_PLANS.items():
        outdated_rows = lookup_join(
            plan(postings, versions, outdated_runs), outdated_runs, RUN_KEY
        )
        outdated_rows = outdated_rows.withColumn(
            "profession_id", F.col("real_id")
        ).drop("real_id")
        current_rows = plan(
            postings, professions, runs.where("outdated_version IS NULL")
        )
        open_mart(spark, target, mart).append(
            current_rows.unionByName(outdated_rows), load_id="history"
        )


def profession_change_restatement(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    first_run: date = FIRST_FULL_RUN,
    last_run: date = RUN_DATE,
) -> DataFrame:
    """Restate weekly runs that used outdated phrases in both marts and report their counts before and after.

    All rows of the restated runs are replaced in one commit per mart, and other runs are unchanged. If the target has
    no history yet, it is first populated by replaying the runs with their original phrases.
    """
    target = target or scratch_folder(spark, "marts")
    professions, versions = (
        read_table(spark, source, name)
        for name in ("professions", "profession_versions")
    )
    runs = materialize(
        resolve_phrase_versions(
            professions, versions, get_weekly_run_dates(first_run, last_run)
        )
    )
    tables = {mart: open_mart(spark, target, mart) for mart in MANY_RUN_PLANS}
    if all(
        table.has_load("history") or table.read().isEmpty() for table in tables.values()
    ):
        write_history(spark, source, target, runs)

    outdated_runs = runs.dropna().select(*RUN_KEY)
    postings = read_runs(spark, source, outdated_runs)
    counts = []
    for mart, table in tables.items():
        counts.append(
            materialize(_select_mart_counts(table, mart, outdated_runs, is_after=False))
        )
        table.merge(
            MANY_RUN_PLANS[mart](postings, professions, outdated_runs),
            RUN_KEY,
            retired=outdated_runs,
        )
        counts.append(_select_mart_counts(table, mart, outdated_runs, is_after=True))
    before, after = (
        F.sum(F.when(F.col("is_after") == is_after, F.col("cnt")))
        for is_after in (False, True)
    )
    grouped = reduce(DataFrame.union, counts).groupBy(
        "mart", *RUN_KEY, "city_id", "skill"
    )
    return grouped.agg(before.alias("cnt_before"), after.alias("cnt_after"))


def _select_mart_counts(
    table: Table, mart: str, runs: DataFrame, is_after: bool
) -> DataFrame:
    rows = lookup_join(table.read(), runs, RUN_KEY, "semi")
    skill_expr = "name" if "name" in rows.columns else "string(NULL)"
    return rows.selectExpr(
        f"'{mart}' mart",
        *RUN_KEY,
        "city_id",
        f"{skill_expr} skill",
        "cnt",
        f"{is_after} is_after",
    )
