"""Normalization of misspelled skills to their canonical spelling."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelens.functions.counts import sums
from hirelens.functions.text import clean_skill
from hirelens.operators.components import find_roots
from hirelens.operators.joins import lookup_join, repartition_across_cores
from hirelens.operators.ranking import with_ordered_id
from hirelens.periods import RUN_DATE
from hirelens.plans import read_week
from hirelens.plans.skills import SKILLS_KEY, select_top_skills, count_skill_mentions
from hirelens.reports.skills.lists import explode_skills
from hirelens.sources import Location, materialize, read_vacancies, save_table


def find_variant_candidates(
    counts: DataFrame, min_length: int, min_ratio: int
) -> DataFrame:
    """Return skills that share their first or last half with a skill of similar length and very different frequency.

    A single edit leaves one half intact, so this blocking step has no false negatives. It avoids running the expensive
    comparison on long free text.
    """
    blocking_keys = (
        counts.where(F.length("skill") >= min_length)
        .selectExpr("*", "explode(array(length(skill) - 1, length(skill))) AS shorter")
        .selectExpr(
            "*",
            "posexplode(array(left(skill, shorter div 2), right(skill, shorter div 2))) AS (side, text)",
        )
        .select("node", "row_cnt", F.xxhash64("shorter", "side", "text").alias("half"))
    )
    blocks = blocking_keys.groupBy("half").agg(
        (F.max("row_cnt") >= min_ratio * F.min("row_cnt")).alias("is_uneven")
    )
    candidate_keys = materialize(blocks.where("is_uneven").select("half"))
    return counts.join(
        lookup_join(blocking_keys, candidate_keys, ["half"], "semi"), "node", "semi"
    )


def build_edit_join_keys(skills: DataFrame) -> DataFrame:
    """Build join keys from the prefix hash (``before``) and suffix hash (``after``) at every gap of 0 or 1 characters.

    Each row keeps its ``node`` and ``row_cnt``. A prefix or suffix hash is the XOR of its characters, each hashed with
    its offset from that end of the skill, so two cumulative XORs produce all the keys in linear time.
    """
    skills = skills.withColumn("size", F.length("skill"))
    characters = skills.selectExpr(
        "node", "row_cnt", "size", "posexplode(split(skill, '')) AS (at, ch)"
    )
    char_hashes = characters.selectExpr(
        "node",
        "row_cnt",
        "at",
        "xxhash64(at, ch) AS head",
        "xxhash64(at - size, ch) AS tail",
    )
    node_window = Window.partitionBy("node")
    running_window = node_window.orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    suffix_hash = (
        F.bit_xor("tail")
        .over(node_window)
        .bitwiseXOR(F.bit_xor("tail").over(running_window))
    )
    affix_hashes = char_hashes.withColumns(
        {"through": F.bit_xor("head").over(running_window), "rest": suffix_hash}
    )
    keys_expr = "stack(3, through ^ head, rest, through, rest, if(at = 0, 0L, NULL), rest ^ tail) AS (before, after)"
    return affix_hashes.selectExpr("node", "row_cnt", keys_expr).where(
        "before IS NOT NULL"
    )


def find_spelling_corrections(
    counts: DataFrame, min_length: int = 6, min_ratio: int = 3
) -> DataFrame:
    """Map each ``node`` to the most frequent skill at edit distance 1 (``target``), if that is far more frequent.

    ``counts`` has ``skill``, ``row_cnt`` and ``node``, a numeric ID ordered by skill. Two skills are at edit distance 1
    if and only if they have the same prefix and suffix around a gap of one character in one and at most one in the
    other. Skills sharing such a key are all neighbours, and only the most frequent can be a target, so no pairwise
    join is needed. Skills shorter than ``min_length`` are excluded: "c#" is not a misspelling of "c".
    """
    edit_keys = materialize(
        build_edit_join_keys(
            repartition_across_cores(
                find_variant_candidates(counts, min_length, min_ratio), "node"
            )
        )
    )
    most_frequent = F.min(F.struct((-F.col("row_cnt")).alias("rarity"), "node")).alias(
        "leader"
    )
    key_stats = edit_keys.groupBy("before", "after").agg(
        most_frequent, F.min("row_cnt").alias("row_cnt")
    )
    meets_min_ratio = -F.col("leader.rarity") >= min_ratio * F.col("row_cnt")
    matches = lookup_join(
        edit_keys,
        materialize(key_stats.where(meets_min_ratio).drop("row_cnt")),
        ["before", "after"],
    )
    return (
        matches.where(meets_min_ratio)
        .groupBy("node")
        .agg(F.min("leader")["node"].alias("target"))
    )


def build_spelling_map(vacancies: DataFrame) -> DataFrame:
    """Return each skill's row count, ``canonical`` spelling and number of corrections (``hops``) needed to reach it."""
    counts = (
        explode_skills(vacancies).groupBy("skill").agg(F.count("*").alias("row_cnt"))
    )
    counts = with_ordered_id(counts, "node", "skill")
    target_names = counts.selectExpr("node AS target", "skill AS canonical")
    roots = materialize(
        lookup_join(
            find_roots(find_spelling_corrections(counts)), target_names, ["target"]
        )
    )
    return lookup_join(counts, roots, ["node"], "left").select(
        "skill",
        "row_cnt",
        F.coalesce("canonical", "skill").alias("canonical"),
        F.zeroifnull("hops").alias("hops"),
    )


def skill_spelling_map(
    spark: SparkSession, source: Location, target: str | None = None
) -> DataFrame:
    """Write a table that maps misspelled skills to their canonical spelling, so variants can be counted together."""
    return save_table(build_spelling_map(read_vacancies(spark, source)), target)


def merge_spelling_variants(mentions: DataFrame, spelling_map: DataFrame) -> DataFrame:
    """Aggregate counts in the skills mart schema by canonical spelling, dropping blank skills."""
    cleaned = mentions.withColumn("skill", clean_skill("name"))
    with_canonical = lookup_join(
        cleaned, spelling_map.select("skill", "canonical"), ["skill"]
    )
    return (
        with_canonical.withColumn("name", F.col("canonical"))
        .groupBy(*SKILLS_KEY)
        .agg(*sums("cnt"))
    )


def canonical_weekly_skills(
    spark: SparkSession, source: Location, run_date: date = RUN_DATE
) -> DataFrame:
    """Build last week's skills mart, counting case, whitespace and spelling variants as one skill."""
    spelling_map = materialize(build_spelling_map(read_vacancies(spark, source)))
    return select_top_skills(
        merge_spelling_variants(
            count_skill_mentions(*read_week(spark, source, run_date)), spelling_map
        )
    )
