"""Skill learning paths: the recommended order in which to learn each profession's skills."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelens.functions.counts import sums
from hirelens.functions.text import clean_skills
from hirelens.operators.joins import fits_broadcast, lookup_join
from hirelens.operators.matching import match_professions
from hirelens.operators.ranking import with_ordered_id, top_k
from hirelens.sources import Location, materialize, read_postings

PATH_STEPS = 20


def build_learning_paths(
    vacancies: DataFrame, professions: DataFrame, steps: int = PATH_STEPS
) -> DataFrame:
    """Greedily select up to ``steps`` skills per profession, maximising the newly covered rows at each step.

    A row is covered once all its skills are selected. Ties are broken by descending row count, then by skill name.
    Each step processes all professions at once, using their distinct skill sets with skills encoded as integer IDs
    in tie-break order.
    """
    vacancies_with_skills = vacancies.withColumn(
        "skills", F.sort_array(clean_skills())
    ).where(F.size("skills") > 0)
    skill_sets = (
        match_professions(vacancies_with_skills, professions)
        .groupBy("profession_id", "skills")
        .agg(F.count("*").alias("row_cnt"))
    )
    skill_sets = materialize(
        skill_sets.withColumn("set_no", F.monotonically_increasing_id())
    )
    set_members = (
        skill_sets.withColumn("size", F.size("skills"))
        .withColumn("skill", F.explode("skills"))
        .drop("skills")
    )
    skills = set_members.groupBy("profession_id", "skill").agg(*sums("row_cnt"))
    skills = with_ordered_id(
        skills, "number", F.desc("row_cnt"), "skill", "profession_id"
    )

    coverable = lookup_join(
        set_members.where(F.col("size") <= steps),
        skills.drop("row_cnt"),
        ["profession_id", "skill"],
    )
    coverable = coverable.groupBy("profession_id", "set_no", "row_cnt").agg(
        F.collect_list("number").alias("numbers")
    )
    # Add the most frequent skills as zero-weight singleton sets, to be selected when no skill covers a new row.
    fallbacks = top_k(skills, ["profession_id"], ["number"], steps)
    fallbacks = fallbacks.selectExpr(
        "profession_id", "0L AS row_cnt", "array(number) AS numbers"
    )
    totals = materialize(
        skill_sets.groupBy("profession_id").agg(F.sum("row_cnt").alias("total_rows"))
    )

    selected = _select_skills_greedily(
        materialize(coverable.drop("set_no").unionByName(fallbacks)), totals, steps
    )
    covered_rows = F.sum("gained_rows").over(
        Window.partitionBy("profession_id").orderBy("step")
    )
    paths = selected.join(skills, ["profession_id", "number"]).join(
        totals, "profession_id"
    )
    coverage_cols = covered_rows.alias("covered_rows"), (
        covered_rows / F.col("total_rows")
    ).alias("covered_share")
    return paths.select(
        "profession_id", "step", "skill", "row_cnt", "gained_rows", *coverage_cols
    )


def skill_learning_path(
    spark: SparkSession, source: Location, steps: int = PATH_STEPS
) -> DataFrame:
    """Report a learning path per profession, where each added skill fully covers the most additional postings."""
    return build_learning_paths(*read_postings(spark, source), steps)


def _select_skills_greedily(
    skill_sets: DataFrame, professions: DataFrame, steps: int
) -> DataFrame:
    """Return the selected skill ID (``number``) and its ``gained_rows`` for each profession and ``step``."""
    can_broadcast = fits_broadcast(
        professions.select(
            "profession_id", F.array_repeat(F.lit(2**62), steps).alias("learnt")
        )
    )
    paths = [
        professions.selectExpr(
            "profession_id", "CAST(array() AS array<bigint>) AS learnt"
        )
    ]
    for _ in range(steps):
        learnt_skills = paths[-1].select("profession_id", "learnt")
        joined = skill_sets.join(
            F.broadcast(learnt_skills) if can_broadcast else learnt_skills,
            "profession_id",
        )
        candidates = joined.withColumn(
            "lacking", F.array_except("numbers", "learnt")
        ).where("size(lacking) = 1")
        gains = candidates.groupBy("profession_id", F.expr("lacking[0] AS number")).agg(
            F.expr("-sum(row_cnt) AS loss")
        )
        best_skills = gains.groupBy("profession_id").agg(
            F.expr("min(struct(loss, number)) AS best")
        )
        next_path_exprs = (
            "profession_id",
            "array_append(learnt, best.number) AS learnt",
            "best.*",
        )
        paths.append(
            materialize(
                best_skills.join(learnt_skills, "profession_id").selectExpr(
                    *next_path_exprs
                )
            )
        )
    all_steps = reduce(DataFrame.union, paths[1:])
    return all_steps.selectExpr(
        "profession_id", "size(learnt) AS step", "number", "-loss AS gained_rows"
    )
