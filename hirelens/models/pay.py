"""Estimate a posting's pay from its other fields."""

import math
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions.pay import has_pay, pay
from hirelens.models.training import (
    fit,
    fit_and_reload,
    create_run_folder,
    report_metrics,
    split_by_day,
    with_tokens,
)
from hirelens.periods import HOLDOUT_START
from hirelens.sources import Location, materialize, read_vacancies

FIELDS = ("city_id", "experience", "schedule")

# Log-pay residual of the initial fit at which an example gets half weight. Weight decays quadratically beyond it.
OUTLIER_SCALE = 0.5

# Predictions are clipped to this range, however many tokens a posting has.
LOWEST_ESTIMATE, HIGHEST_ESTIMATE = 1e-2, 1e12


def train_pay_model(postings: DataFrame, target: str) -> PipelineModel:
    """Fit and save a sparse linear model of log pay, in which each token has a multiplicative effect on pay.

    All rows with pay are used for training. Least squares is sensitive to outliers such as mistyped amounts, so the
    final fit weights each example by its residual from an initial fit, as in the Cauchy loss.
    """
    examples = with_tokens(postings.where(has_pay()), FIELDS).select(
        "tokens", F.log(pay()).alias("label")
    )
    examples = materialize(examples.distinct())
    hasher = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=2**16, binary=True
    )
    initial = fit(
        [
            hasher,
            LinearRegression(
                solver="l-bfgs", maxIter=5, regParam=0.05, elasticNetParam=0.5
            ),
        ],
        examples,
    )
    residual = (F.col("label") - F.col("prediction")) / OUTLIER_SCALE
    weighted = initial.transform(examples).select(
        *examples.columns, (1 / (1 + residual * residual)).alias("weight")
    )
    regressor = LinearRegression(
        solver="l-bfgs",
        maxIter=30,
        regParam=0.002,
        elasticNetParam=0.5,
        weightCol="weight",
    )
    return fit_and_reload([hasher, regressor], materialize(weighted), target)


def estimate_pay(postings: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``predicted_pay``, in the home currency."""
    log_pay = F.greatest(
        F.least("prediction", F.lit(math.log(HIGHEST_ESTIMATE))),
        F.lit(math.log(LOWEST_ESTIMATE)),
    )
    scored = model.transform(with_tokens(postings, FIELDS))
    return scored.select(*postings.columns, F.exp(log_pay).alias("predicted_pay"))


def salary_model(
    spark: SparkSession,
    source: Location,
    target: str | None = None,
    holdout_start: date = HOLDOUT_START,
) -> DataFrame:
    """Train a pay model on title, city, experience, schedule and skills, and score every holdout posting.

    Reports the median absolute log error against a baseline that always predicts the training median.
    """
    target = create_run_folder(spark, target)
    train_df, holdout_df = split_by_day(read_vacancies(spark, source), holdout_start)
    [(median_pay,)] = train_df.agg(F.percentile_approx(pay(), 0.5)).collect()
    model = train_pay_model(train_df, target)
    scored = materialize(
        estimate_pay(holdout_df, model).select(
            "vacancy_id", "dt", pay().alias("pay"), "predicted_pay"
        )
    )

    def median_error(prediction: Column) -> Column:
        return F.percentile_approx(F.abs(F.log(prediction / F.col("pay"))), 0.5)

    baseline = median_error(F.lit(median_pay))
    report_metrics(
        scored,
        target,
        rows=F.count("pay"),
        error=median_error(F.col("predicted_pay")),
        baseline_error=baseline,
    )
    return scored
