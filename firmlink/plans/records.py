"""Data quality, indexing and name graph jobs on the raw records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlink.analysis import name_graph, nodes, quality
from firmlink.graph import get_latest_nodes
from firmlink.model import ACQUISITION, EMPLOYMENT, STANDARD_TOPICS
from firmlink.operators.rows import union_all
from firmlink.plans.inputs import TODAY, Inputs
from firmlink.scratch import new_output_path, write_table


def employment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employment record's parsed dates and status (current, ended or invalid)."""
    status_df = quality.with_employment_status(
        Inputs(spark, data_dir).records(EMPLOYMENT), TODAY
    )
    return status_df.select("seq", "start_day", "end_day", "status")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that violate each quality rule on keys, headcounts, dates and ownership."""
    return quality.build_quality_report(*Inputs(spark, data_dir).first_load().values())


def orphan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records that reference an unknown company, and write them out for reprocessing."""
    orphans_df = quality.find_orphan_records(
        *Inputs(spark, data_dir).first_load().values()
    )
    return write_table(orphans_df, new_output_path(spark, "orphans")).drop("record")


def conflicting_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys whose latest record overwrites a conflicting record in the same load."""
    return quality.find_conflicting_records(
        *Inputs(spark, data_dir).first_load().values()
    )


def node_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes inserted or modified by the second load, with their changed fields."""
    inputs = Inputs(spark, data_dir)
    initial = inputs.first_load()
    updates = inputs.second_load()
    changes_df = union_all(
        nodes.diff_nodes(
            get_latest_nodes(initial[e], e), get_latest_nodes(updates[e], e), e
        ).select(
            F.lit(e.label).alias("label"),
            F.col(e.key[0]).alias("id"),
            "outcome",
            F.array_join("changed_fields", ",").alias("changed_fields"),
        )
        for e in STANDARD_TOPICS
    )
    return changes_df.where("outcome != 'unchanged'")


def name_graph_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the graph of company names and employee labels; return paginated adjacency lists."""
    record_dfs = Inputs(spark, data_dir).first_load().values()
    return name_graph.write_name_graph(
        spark, new_output_path(spark, "name-graph"), *record_dfs
    )


def name_graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name graph as a deduplicated, undirected edge list for visualization tools."""
    inputs = Inputs(spark, data_dir)
    names_df = name_graph.build_company_vertices(inputs.graph().organizations)
    return name_graph.build_name_edges(
        names_df, *inputs.first_load(ACQUISITION, EMPLOYMENT).values()
    )


def name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct companies that map to the same vertex in the name graph."""
    return name_graph.find_name_collisions(
        Inputs(spark, data_dir).graph().organizations
    )


def isolated_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find companies that made no acquisitions and have no employment records."""
    inputs = Inputs(spark, data_dir)
    relationship_dfs = inputs.first_load(ACQUISITION, EMPLOYMENT).values()
    return name_graph.find_isolated_companies(
        inputs.graph().organizations, *relationship_dfs
    )


def acquisitions_by_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the list and count of acquisition records per parent company."""
    inputs = Inputs(spark, data_dir)
    return name_graph.group_acquisitions_by_parent(
        inputs.graph().company_ids, inputs.records(ACQUISITION)
    )


def acquisition_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate each company's acquisition records to support acquirers of any size."""
    inputs = Inputs(spark, data_dir)
    return name_graph.paginate_acquisitions(
        inputs.graph().company_ids, inputs.records(ACQUISITION)
    )


def employees_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate and count each company's employment records."""
    inputs = Inputs(spark, data_dir)
    return name_graph.paginate_employees(
        inputs.graph().company_ids, inputs.records(EMPLOYMENT)
    )
