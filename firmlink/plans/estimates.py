"""Approximate analytics jobs. Each underlying function documents its error bound."""

from pyspark.sql import DataFrame, SparkSession

from firmlink.analysis import estimates
from firmlink.learning import duplicates
from firmlink.model import EMPLOYMENT
from firmlink.plans.inputs import TODAY, Inputs, create_store


def approx_people_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct employee counts across both loads, per company and overall."""
    inputs = Inputs(spark, data_dir)
    store = create_store(spark)
    estimates.summarize_people(store, "first", inputs.records(EMPLOYMENT))
    estimates.summarize_people(
        store, "second", inputs.second_load(EMPLOYMENT)[EMPLOYMENT]
    )
    return estimates.estimate_people_counts(store)


def approx_tenure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate job tenure quantiles per company: quartile, median and 90th percentile."""
    return estimates.estimate_tenure_quantiles(
        Inputs(spark, data_dir).graph().stints, TODAY
    )


def approx_frequent_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find job titles that account for roughly 0.2% or more of employment records."""
    return estimates.find_frequent_titles(Inputs(spark, data_dir).records(EMPLOYMENT))


def approx_related_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of other companies within three acquisition hops of each company."""
    return estimates.related_counts(Inputs(spark, data_dir).graph())


def similar_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of near-duplicate company names."""
    return duplicates.find_similar_names(Inputs(spark, data_dir).graph().organizations)
