"""Pay observations, the shared input to the pay reports."""

from pyspark.sql import DataFrame

from hirelens.functions.pay import has_pay, midpoint
from hirelens.operators.matching import match_professions

# Peers share a profession and raw experience value. Null experience forms its own group.
PEER_GROUP_KEY = ("profession_id", "experience")


def get_pay_observations(vacancies: DataFrame, professions: DataFrame) -> DataFrame:
    """Return posting rows with comparable pay, once per matched profession, with the salary midpoint as ``pay``."""
    return match_professions(
        vacancies.where(has_pay()).withColumn("pay", midpoint()), professions
    )
