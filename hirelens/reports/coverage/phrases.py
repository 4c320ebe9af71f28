"""Reports for maintaining the profession list: invalid phrases, unmatched titles and suggested phrases."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelens.functions.counts import sum_if
from hirelens.functions.text import normalized_title, regex_literal, bigrams, words
from hirelens.operators.joins import lookup_join
from hirelens.operators.matching import (
    explode_search_phrases,
    count_titles,
    compute_title_coverage,
)
from hirelens.operators.phrases import join_phrases
from hirelens.operators.ranking import top_k
from hirelens.sources import Location, materialize, read_postings

NON_WORD_CHAR_PATTERN = r"[^\p{L}\p{Nd}]"


def audit_phrases(vacancies: DataFrame, professions: DataFrame) -> DataFrame:
    """Flag issues with each phrase and count the rows it matches as written, as a whole word and after repair.

    A phrase is repaired by applying title normalization and trimming it. Null and blank phrases get null counts.
    """
    phrase = F.col("phrase")
    phrase_window = Window.partitionBy("phrase")
    issue = (
        F.when(phrase.isNull(), "missing")
        .when(F.trim(phrase) == "", "blank")
        .when(normalized_title(phrase) != phrase, "unmatchable")
        .when(F.trim(phrase) != phrase, "padded")
        .when(
            F.min("profession_id").over(phrase_window)
            != F.max("profession_id").over(phrase_window),
            "shared",
        )
        .otherwise("ok")
    )
    has_text = F.trim(phrase) != ""
    profession_phrases = explode_search_phrases(professions).withColumn(
        "repaired", F.trim(normalized_title(phrase))
    )
    search_patterns = (
        profession_phrases.where(has_text)
        .select(F.explode(F.array("phrase", "repaired")).alias("phrase"))
        .distinct()
        .withColumn(
            "pattern",
            F.format_string(
                f"(?:^|{NON_WORD_CHAR_PATTERN})%s(?:$|{NON_WORD_CHAR_PATTERN})",
                regex_literal(phrase),
            ),
        )
    )
    match_counts = materialize(
        _with_regex_match(
            join_phrases(count_titles(vacancies), "lower_name", search_patterns)
        )
        .groupBy("phrase")
        .agg(
            F.sum("row_cnt").alias("matched_rows"),
            sum_if(F.col("fits"), "row_cnt").alias("whole_word_rows"),
        )
    )
    repaired_counts = match_counts.select(
        phrase.alias("repaired"), F.col("matched_rows").alias("repaired_rows")
    )
    count_cols = ("matched_rows", "whole_word_rows", "repaired_rows")
    return (
        profession_phrases.withColumn("issue", issue)
        .join(match_counts, "phrase", "left")
        .join(repaired_counts, "repaired", "left")
        .withColumns(
            {name: F.when(has_text, F.zeroifnull(name)) for name in count_cols}
        )
        .select("profession_id", "field", "phrase", "issue", *count_cols)
    )


def profession_phrase_audit(spark: SparkSession, source: Location) -> DataFrame:
    """Check every search phrase against all titles, to see which are worth repairing."""
    return audit_phrases(*read_postings(spark, source))


def find_uncovered_titles(vacancies: DataFrame, professions: DataFrame) -> DataFrame:
    """Return counts and the date range for each normalized title that matches no non-empty phrase."""
    uncovered_titles = materialize(
        compute_title_coverage(vacancies, professions)
        .where(~F.col("covered"))
        .select("lower_name")
    )
    return (
        lookup_join(
            vacancies.withColumn("lower_name", normalized_title()),
            uncovered_titles,
            ["lower_name"],
            "semi",
        )
        .groupBy("lower_name")
        .agg(
            F.count("*").alias("row_cnt"),
            F.count_distinct("vacancy_id").alias("posting_cnt"),
            F.count_distinct("city_id").alias("city_cnt"),
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
        )
    )


def unmatched_titles(spark: SparkSession, source: Location) -> DataFrame:
    """List the titles that match no profession and are therefore missing from the marts."""
    return find_uncovered_titles(*read_postings(spark, source))


def suggest_phrases(
    vacancies: DataFrame, professions: DataFrame, top_n: int = 200
) -> DataFrame:
    """Return the top words and bigrams by uncovered row count, among those that are less frequent in covered rows."""
    candidates = (
        compute_title_coverage(vacancies, professions)
        .withColumn("words", words("lower_name"))
        .withColumn("phrase", F.explode(F.array_union("words", bigrams("words"))))
        .groupBy("phrase")
        .agg(
            sum_if(~F.col("covered"), "row_cnt").alias("unmatched_rows"),
            sum_if(F.col("covered"), "row_cnt").alias("matched_rows"),
        )
        .where(F.col("unmatched_rows") > F.col("matched_rows"))
    )
    return top_k(candidates, [], [F.desc("unmatched_rows"), "phrase"], top_n).select(
        "rank", *candidates.columns
    )


def new_phrase_candidates(spark: SparkSession, source: Location) -> DataFrame:
    """Suggest search phrases that would cover many of the currently unmatched titles."""
    return suggest_phrases(*read_postings(spark, source))


def find_fuzzy_matches(
    vacancies: DataFrame, professions: DataFrame, min_length: int = 6
) -> DataFrame:
    """Find uncovered titles that contain a profession's phrase with one character inserted, deleted or replaced.

    A single edit leaves one half of a phrase intact, so searching for each half finds every candidate. Phrases
    shorter than ``min_length`` are skipped because too many words are within edit distance 1 of them.
    """
    phrase = F.col("phrase")
    half_length = (F.length(phrase) / 2).cast("int")
    phrase_halves = (
        explode_search_phrases(professions)
        .where(F.length(phrase) >= min_length)
        .select(
            "profession_id",
            _build_one_edit_pattern(phrase).alias("pattern"),
            F.explode(
                F.array(F.left(phrase, half_length), F.substr(phrase, half_length + 1))
            ).alias("phrase"),
        )
    )
    uncovered_titles = compute_title_coverage(vacancies, professions).where(
        ~F.col("covered")
    )
    return (
        _with_regex_match(join_phrases(uncovered_titles, "lower_name", phrase_halves))
        .groupBy("lower_name", "profession_id", "row_cnt")
        .agg(F.bool_or("fits").alias("fits"))
        .where("fits")
        .drop("fits")
    )


def misspelt_title_matches(spark: SparkSession, source: Location) -> DataFrame:
    """Find titles that fail to match a profession because of a single typo, homoglyph or irregular space."""
    return find_fuzzy_matches(*read_postings(spark, source))


def _build_one_edit_pattern(phrase: Column) -> Column:
    """Build a regex that matches ``phrase`` with any one character inserted, deleted or replaced."""

    def build_pattern_at(position: Column) -> Column:
        parts = (
            F.left(phrase, position - 1),
            F.substring(phrase, position, 1),
            F.substr(phrase, position + 1),
        )
        return F.format_string("%s(?:.%s|.|)%s", *map(regex_literal, parts))

    return F.concat(
        F.lit("(?s)"),
        F.array_join(
            F.transform(F.sequence(F.lit(1), F.length(phrase)), build_pattern_at), "|"
        ),
    )


def _with_regex_match(candidates: DataFrame) -> DataFrame:
    """Add a ``fits`` column indicating whether a row's ``pattern`` occurs in its title.

    Spark caches only the last compiled regex, so each partition is sorted by pattern to avoid recompilation. The
    always-true ``spark_partition_id`` condition prevents the optimizer from eliminating that sort.
    """
    is_match = (F.regexp_count("lower_name", F.col("pattern")) > 0) & (
        F.spark_partition_id() >= 0
    )
    return candidates.sortWithinPartitions("pattern").withColumn("fits", is_match)
