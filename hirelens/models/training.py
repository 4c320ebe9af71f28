"""Shared helpers for feature extraction, model training and evaluation."""

import json
import logging
import re
from collections.abc import Sequence
from datetime import date

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions.text import clean_skill, normalized_title, words
from hirelens.sources import files, scratch_folder

log = logging.getLogger(__name__)

# Letters, digits, and the symbols that distinguish "c++" and "c#" from "c".
TITLE_WORD_CHARACTERS = r"\p{L}\p{N}+#"


def with_tokens(
    postings: DataFrame, fields: Sequence[str] = (), title_weight: int = 1
) -> DataFrame:
    """Add a non-null ``tokens`` array of hashed title unigrams and bigrams, skills and ``fields``.

    Hashing keeps the model size fixed as the free-text vocabulary grows. Text is uppercased first,
    so that "Straße" and "STRASSE" produce the same token.
    """

    def hash_skill(skill: Column) -> Column:
        return F.hash(F.lit("skills"), clean_skill(F.upper(skill)))

    title_words = words(normalized_title(F.upper("profession")), TITLE_WORD_CHARACTERS)
    unigrams = F.transform("title_words", lambda word: F.hash(word))
    bigrams = F.transform(
        "title_words", lambda word, index: F.hash(F.get("title_words", index - 1), word)
    )
    title_tokens = F.flatten(
        F.array_repeat(F.array_union(unigrams, bigrams), title_weight)
    )
    skill_tokens = F.array_distinct(
        F.transform(F.coalesce("skills", F.array()), hash_skill)
    )
    field_tokens = F.array(*(F.hash(F.lit(field), field) for field in fields))
    return (
        postings.withColumn("title_words", F.coalesce(title_words, F.array()))
        .withColumn("tokens", F.concat(title_tokens, skill_tokens, field_tokens))
        .drop("title_words")
    )


def split_by_day(
    postings: DataFrame, holdout_start: date
) -> tuple[DataFrame, DataFrame]:
    """Split into training and holdout sets. The holdout set spans only a few recent files, so it is rebalanced."""
    return postings.where(F.col("dt") < holdout_start), postings.where(
        F.col("dt") >= holdout_start
    ).hint("rebalance")


def create_run_folder(spark: SparkSession, target: str | None) -> str:
    """Return the path for a run's model and metrics: the next ``run-<number>`` in ``target``, or a scratch folder."""
    if target is None:
        return scratch_folder(spark, "model")
    run_ids = [
        int(match[1])
        for name in files.list_names(spark, target)
        if (match := re.fullmatch(r"run-(\d+)", name))
    ]
    return f"{target}/run-{max(run_ids, default=0) + 1:04}"


def fit(stages: list[Estimator | Transformer], examples: DataFrame) -> PipelineModel:
    """Fit a pipeline on ``examples``, raising ``ValueError`` if there are none."""
    if examples.isEmpty():
        raise ValueError("there are no labelled rows to learn from")
    return Pipeline(stages=stages).fit(examples)


def fit_and_reload(
    stages: list[Estimator | Transformer], examples: DataFrame, target: str
) -> PipelineModel:
    """Fit a pipeline, save it to ``<target>/model`` and reload it, so that scoring uses the saved model."""
    fit(stages, examples).save(f"{target}/model")
    return PipelineModel.load(f"{target}/model")


def report_metrics(scored: DataFrame, target: str, **metrics: Column) -> None:
    """Aggregate ``metrics`` over the scored rows, log them and save them to ``<target>/evaluation.json``."""
    [values] = scored.agg(
        *(metric.alias(name) for name, metric in metrics.items())
    ).collect()
    log.info("evaluation of %s: %s", target, values.asDict())
    files.write_text(
        scored.sparkSession,
        f"{target}/evaluation.json",
        json.dumps(values.asDict(), indent=2),
    )


def fraction_where(condition: Column) -> Column:
    """Return the fraction of rows where ``condition`` is true, ignoring rows where it is null."""
    return F.avg(condition.cast("double"))
