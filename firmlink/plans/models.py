"""Machine learning jobs on the graph. Prediction jobs reserve a holdout set for evaluation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlink.analysis import network
from firmlink.learning import (
    acquirer,
    duplicates,
    headcount,
    next_employer,
    occupations,
)
from firmlink.model import EMPLOYMENT
from firmlink.plans.inputs import Inputs
from firmlink.scratch import new_output_path, write_table

HOLDOUT_MODULUS = 5
TRAINING_CUTOFF = date(2022, 1, 1)


def impute_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every organization's headcount, excluding IDs divisible by 5 from training."""
    is_holdout = F.col("company_id") % HOLDOUT_MODULUS == 0
    return headcount.impute_headcount(Inputs(spark, data_dir).graph(), is_holdout)


def predict_next_employer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each person's five most likely next employers from jobs started before 2022."""
    inputs = Inputs(spark, data_dir)
    company_ids_df = inputs.graph().company_ids
    return next_employer.predict_next_employer(
        company_ids_df, inputs.records(EMPLOYMENT), TRAINING_CUTOFF
    )


def predict_acquirer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out acquired companies with IDs divisible by 5 and predict five acquirers for each."""
    graph = Inputs(spark, data_dir).graph()
    deals_df = graph.deals.where("parent_company_id != acquired_company_id")
    is_holdout = F.col("acquired_company_id") % HOLDOUT_MODULUS == 0
    targets_df = deals_df.where(is_holdout).select("acquired_company_id")
    return acquirer.predict_acquirer(
        targets_df, deals_df.where(~is_holdout), graph.company_ids, graph.stints
    )


def company_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each organization's labour market community and measure its job moves within it."""
    return network.labour_markets(Inputs(spark, data_dir).graph())


def resolve_duplicate_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each organization's canonical ID and write the edges remapped to those IDs."""
    graph = Inputs(spark, data_dir).graph()
    output_dir = new_output_path(spark, "resolved")
    resolved_df = write_table(
        duplicates.resolve_companies(graph), f"{output_dir}/companies"
    )
    duplicates.repoint_edges(graph.edges, resolved_df).write.parquet(
        f"{output_dir}/edges"
    )
    return resolved_df


def cluster_job_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster distinct job titles into occupations."""
    return occupations.cluster_titles(Inputs(spark, data_dir).records(EMPLOYMENT))


def staff_by_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current staff per organization and occupation for comparison across companies."""
    graph = Inputs(spark, data_dir).graph()
    return occupations.staff_by_occupation(graph, cluster_job_titles(spark, data_dir))


def occupation_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between occupations and how often they involve a change of employer."""
    stints_df = Inputs(spark, data_dir).graph().stints
    return occupations.occupation_moves(stints_df, cluster_job_titles(spark, data_dir))
