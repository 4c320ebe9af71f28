"""Match postings to professions by title.

A posting matches every profession whose ``name`` or ``en_name`` is a substring of its normalized title. Phrases are
not normalized and word boundaries are ignored: "java" matches "JavaScript developer", while a phrase containing an
uppercase letter or a hyphen never matches.
"""

from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.functions.text import normalized_title
from hirelens.operators.joins import lookup_join
from hirelens.operators.phrases import PhraseIndex, join_phrases

RUN_KEY = ("profession_id", "dt")


class ProfessionList(NamedTuple):
    """A validated profession list: its content hash (``digest``) and its phrase ``index``."""

    digest: str
    index: PhraseIndex


_profession_list_cache: WeakKeyDictionary[DataFrame, ProfessionList] = (
    WeakKeyDictionary()
)


def get_validated_professions(professions: DataFrame) -> ProfessionList:
    """Validate and index ``professions``, caching the result per DataFrame.

    Raises ``ValueError`` on a duplicate id, which would otherwise silently double-count its postings.
    """
    if professions not in _profession_list_cache:
        index = PhraseIndex.of(_explode_distinct_phrases(professions))
        entries = professions.coalesce(1) if index.is_small else professions
        entries = entries.groupBy("profession_id").agg(
            F.expr("count(*) AS uses"), F.expr("max(xxhash64(*)) AS hash")
        )
        summary = entries.selectExpr(
            "min(if(uses > 1, array(profession_id), NULL))", "bit_xor(hash)"
        )
        [(duplicate_id, digest)] = summary.collect()
        if duplicate_id:
            raise ValueError(f"professions: repeated profession_id {duplicate_id}")
        _profession_list_cache[professions] = ProfessionList(
            f"{(digest or 0) % 2**64:016x}", index
        )
    return _profession_list_cache[professions]


def explode_search_phrases(professions: DataFrame) -> DataFrame:
    """Unpivot to two rows per profession, with ``profession_id``, ``field`` ("name" or "en_name") and ``phrase``."""
    return professions.unpivot("profession_id", ["name", "en_name"], "field", "phrase")


def title_contains(phrase: Column | str) -> Column:
    """Return whether the normalized title (``lower_name``) contains ``phrase``; false if either is null."""
    return F.coalesce(F.contains("lower_name", phrase), F.lit(False))


def match_professions(
    vacancies: DataFrame, professions: DataFrame, with_market: bool = False
) -> DataFrame:
    """Return one row per posting row and matching profession, matching all professions in a single pass.

    Replaces ``profession_id`` with the matched profession's id, and adds its ``name`` and ``en_name`` and the
    normalized title ``lower_name``. ``with_market`` adds an extra row with a null ``profession_id`` for every posting
    row, matched or not, so that the same aggregation also produces market-wide totals.
    """
    phrases = get_validated_professions(professions).index
    normalized = vacancies.drop("profession_id").withColumn(
        "lower_name", F.coalesce(normalized_title(), F.lit(""))
    )
    # If both of a profession's phrases match, keep only the match on name to avoid a duplicate row.
    condition = "profession IS NOT NULL AND (phrase <=> name OR contains(lower_name, name) IS NOT TRUE)"
    if with_market:
        phrases = _add_catch_all_phrase(_explode_distinct_phrases(professions))
        condition = f"profession_id IS NULL OR {condition}"
    return join_phrases(normalized, "lower_name", phrases, condition).drop("phrase")


def match_professions_for_runs(
    postings: DataFrame, professions: DataFrame, runs: DataFrame | None
) -> DataFrame:
    """Apply :func:`match_professions`, filtered to the persisted ``(profession_id, dt)`` pairs in ``runs`` if given."""
    matches = match_professions(postings, professions)
    return (
        matches
        if runs is None
        else lookup_join(matches, runs.select(*RUN_KEY), RUN_KEY, "semi")
    )


def count_titles(vacancies: DataFrame) -> DataFrame:
    """Count rows (``row_cnt``) per normalized title (``lower_name``), so duplicate titles are searched only once."""
    with_title = vacancies.where(F.col("profession").isNotNull())
    return with_title.groupBy(normalized_title().alias("lower_name")).agg(
        F.count("*").alias("row_cnt")
    )


def compute_title_coverage(vacancies: DataFrame, professions: DataFrame) -> DataFrame:
    """Return :func:`count_titles` with a ``covered`` flag for titles that contain any non-empty phrase."""
    matches = join_phrases(
        count_titles(vacancies),
        "lower_name",
        _add_catch_all_phrase(explode_search_phrases(professions)),
    )
    return matches.groupBy("lower_name", "row_cnt").agg(
        F.bool_or(F.col("phrase") != "").alias("covered")
    )


def _explode_distinct_phrases(professions: DataFrame) -> DataFrame:
    return professions.selectExpr(
        "*", "explode(array_distinct(array(name, en_name))) AS phrase"
    )


def _add_catch_all_phrase(phrases: DataFrame) -> DataFrame:
    """Append an empty phrase, which matches every title, with a null ``profession_id``."""
    catch_all = phrases.sparkSession.sql("VALUES ('') AS catch_all(phrase)")
    return phrases.unionByName(catch_all, allowMissingColumns=True)
