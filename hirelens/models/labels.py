"""Predict a posting's profession and experience level from its title and skills."""

from datetime import date

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.models.training import (
    fit_and_reload,
    create_run_folder,
    report_metrics,
    fraction_where,
    split_by_day,
    with_tokens,
)
from hirelens.periods import HOLDOUT_START
from hirelens.sources import Location, materialize, read_vacancies
from hirelens.vocabulary import EXPERIENCE_LEVELS


def train_classifier(
    postings: DataFrame, label: str, estimator: Estimator, target: str
) -> PipelineModel:
    """Fit ``estimator`` on the ``tokens`` of postings with a non-null ``label`` and save the model.

    Examples are deduplicated so that repeatedly collected postings do not outweigh the rest.
    """
    examples = postings.where(F.col(label).isNotNull()).select(
        "tokens", F.col(label).cast("string").alias("class")
    )
    stages = [
        StringIndexer(inputCol="class", outputCol="label"),
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=2**15),
        estimator,
    ]
    return fit_and_reload(stages, materialize(examples.distinct()), target)


def classify(postings: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the most likely label for each posting's ``tokens`` as the string ``predicted``, with its ``confidence``."""
    indexer, *scoring_stages = model.stages
    return (
        PipelineModel(scoring_stages)
        .transform(postings)
        .select(
            *postings.columns,
            F.lit(indexer.labels)[F.col("prediction").cast("int")].alias("predicted"),
            F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
        )
    )


def profession_classifier(
    spark: SparkSession,
    source: Location,
    target: str | None = None,
    holdout_start: date = HOLDOUT_START,
) -> DataFrame:
    """Train and evaluate a profession classifier, using the search that returned each posting as its label.

    The model catches synonyms and typos that phrase matching misses. Naive Bayes needs a single pass over the data
    regardless of the number of professions.
    """
    target = create_run_folder(spark, target)
    splits = split_by_day(read_vacancies(spark, source), holdout_start)
    train_df, holdout_df = (with_tokens(split, title_weight=2) for split in splits)
    model = train_classifier(
        train_df, "profession_id", NaiveBayes(smoothing=0.1), target
    )
    predicted = F.col("predicted").cast("bigint").alias("predicted_profession_id")
    classified = classify(holdout_df, model)
    scored = materialize(
        classified.select("vacancy_id", "dt", "profession_id", predicted, "confidence")
    )
    _report_accuracy(
        train_df, scored, "profession_id", "predicted_profession_id", target
    )
    return scored


def experience_classifier(
    spark: SparkSession,
    source: Location,
    target: str | None = None,
    holdout_start: date = HOLDOUT_START,
) -> DataFrame:
    """Train a classifier for the four experience levels and impute missing or unknown levels in the holdout set."""
    target = create_run_folder(spark, target)
    level = F.when(F.col("experience").isin(*EXPERIENCE_LEVELS), F.col("experience"))
    splits = split_by_day(
        read_vacancies(spark, source).withColumn("level", level), holdout_start
    )
    train_df, holdout_df = map(with_tokens, splits)
    estimator = LogisticRegression(maxIter=20, regParam=0.01, elasticNetParam=0.5)
    model = train_classifier(train_df, "level", estimator, target)
    scored = materialize(
        classify(holdout_df, model).select(
            "vacancy_id",
            "dt",
            "experience",
            "level",
            F.col("predicted").alias("predicted_experience"),
            F.coalesce("level", "predicted").alias("filled_experience"),
        )
    )
    _report_accuracy(train_df, scored, "level", "predicted_experience", target)
    return scored.drop("level")


def _report_accuracy(
    train_df: DataFrame, scored: DataFrame, label: str, prediction: str, target: str
) -> None:
    """Report model accuracy against a baseline that always predicts the training set's majority class."""
    majority = (
        train_df.groupBy(label)
        .agg(F.count(label).alias("rows"))
        .orderBy(F.desc("rows"), label)
        .first()[label]
    )
    accuracy = fraction_where(F.col(label) == F.col(prediction))
    baseline = fraction_where(F.col(label) == majority)
    report_metrics(
        scored,
        target,
        rows=F.count(label),
        accuracy=accuracy,
        baseline_accuracy=baseline,
    )
