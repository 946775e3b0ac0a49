"""Network analysis of the graph's structure and the employment links between companies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlink.analysis.careers import get_job_changes
from firmlink.graph import Graph
from firmlink.model import JOB_KEY
from firmlink.operators.communities import detect_communities
from firmlink.operators.components import connected_components
from firmlink.operators.joins import skew_join, tiled_join
from firmlink.operators.ordered import row_number, scan_groups
from firmlink.operators.pagerank import pagerank
from firmlink.operators.rows import symmetrize_edges, fan_out
from firmlink.operators.traversal import shortest_path_tree
from firmlink.scratch import run_concurrently, materialize


def degree_distribution(graph: Graph) -> DataFrame:
    """Count nodes by edge type, direction and degree, with the lowest node id as an example."""
    endpoints = fan_out(
        {"direction": F.lit("out"), "id": "src_id"},
        {"direction": F.lit("in"), "id": "dst_id"},
    )
    return (
        graph.edges.select("edge_type", endpoints)
        .groupBy("edge_type", "direction", "id")
        .agg(F.count("*").alias("degree"))
        .groupBy("edge_type", "direction", "degree")
        .agg(F.count("*").alias("node_count"), F.min("id").alias("example_id"))
    )


def count_people_flows(graph: Graph) -> DataFrame:
    """Count people for each (former employer, current employer) pair of different organizations."""
    jobs = materialize(graph.jobs)
    former = jobs.where("is_former").selectExpr(
        "person_id", "company_id AS former_company_id"
    )
    current = jobs.where("is_current").selectExpr(
        "person_id", "company_id AS current_company_id"
    )
    return (
        tiled_join(former, current, "person_id")
        .where("former_company_id != current_company_id")
        .groupBy("former_company_id", "current_company_id")
        .agg(F.count("*").alias("people"))
    )


def talent_flows(graph: Graph) -> DataFrame:
    """Return `count_people_flows` with a `source_rank` within each current employer.

    Rank 1 is the largest source. Ties are broken by lowest company id.
    """
    flows = materialize(count_people_flows(graph)).withColumn("fewer", -F.col("people"))
    order_cols = ["fewer", "former_company_id"]
    return scan_groups(
        flows, ["current_company_id"], order_cols, source_rank=row_number()
    ).drop("fewer")


def shared_people_pairs(graph: Graph) -> DataFrame:
    """Compute the shared person count and Jaccard similarity for pairs of organizations.

    The self-join is on person rather than company, so a large employer's cost is linear in its
    staff. Each generated pair contributes to an output row.
    """
    jobs = materialize(graph.jobs.select(*JOB_KEY))
    jobs_a, jobs_b = (jobs.toDF("person_id", f"company_{side}") for side in "ab")
    pairs = (
        tiled_join(jobs_a, jobs_b, "person_id")
        .where("company_a < company_b")
        .groupBy("company_a", "company_b")
        .agg(F.count("*").alias("shared_people"))
    )
    sizes = jobs.groupBy("company_id").count()
    for side in "ab":
        pairs = skew_join(
            pairs, sizes.toDF(f"company_{side}", f"size_{side}"), f"company_{side}"
        )
    jaccard = F.expr("shared_people / (size_a + size_b - shared_people)").alias(
        "overlap"
    )
    return pairs.select("company_a", "company_b", "shared_people", jaccard)


def employer_rank(
    graph: Graph, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over organizations, weighted by `count_people_flows`. Scores sum to 1."""
    edges = count_people_flows(graph).toDF("src", "dst", "weight")
    return pagerank(graph.company_ids, edges, iterations, damping).toDF(
        "company_id", "score"
    )


def connection_paths(graph: Graph, origin_id: int | None = None) -> DataFrame:
    """Build a shortest-path tree over jobs and deals from `origin_id` (default: largest employer).

    Returns one row per reachable company or person: (kind, id, hops, via_kind, via_id). The `via_*`
    columns identify the predecessor. Ties prefer companies over people, then the lowest id.
    """
    jobs, deals = run_concurrently(
        graph.deals.sparkSession,
        materialize,
        [graph.jobs.select(*JOB_KEY), graph.deals],
    )
    if origin_id is None:
        origin = (
            jobs.groupBy("company_id")
            .count()
            .orderBy(F.desc("count"), "company_id")
            .limit(1)
        )
    else:
        origin = graph.company_ids.where(F.col("company_id") == origin_id)
    edges = jobs.selectExpr(
        "'person' AS src_kind", "person_id AS src", "company_id AS dst"
    ).union(deals.selectExpr("'company'", "*"))
    return shortest_path_tree(
        origin.selectExpr("'company' AS kind", "company_id AS id"),
        edges.withColumn("dst_kind", F.lit("company")),
    )


def graph_components(graph: Graph) -> DataFrame:
    """Return (component_id, company_count, person_count) for each connected component.

    Each person is first replaced by edges from their lowest-id employer to their other employers.
    This preserves connectivity and leaves only company nodes to iterate over.
    """
    jobs = materialize(graph.jobs.select(*JOB_KEY))
    min_employers = jobs.groupBy("person_id").agg(F.min("company_id").alias("node"))
    employer_edges = (
        skew_join(jobs, min_employers, "person_id")
        .where("node != company_id")
        .drop("person_id")
    )
    components = connected_components(
        employer_edges.union(graph.deals).toDF("src", "dst").distinct()
    )
    return (
        graph.company_ids.toDF("node")
        .join(min_employers.groupBy("node").count(), "node", "left")
        .join(components, "node", "full")
        .groupBy(F.coalesce("component", "node").alias("component_id"))
        .agg(
            F.expr("count(*) AS company_count"),
            F.expr("sum(coalesce(count, 0)) AS person_count"),
        )
    )


def labour_markets(graph: Graph) -> DataFrame:
    """Detect communities of organizations that exchange far more people than their sizes predict.

    Returns one row per organization with `community_id` (the lowest id in its community),
    `community_size`, `moves` (job changes to or from other organizations) and `internal_moves`
    (those within the community).
    """
    job_changes = get_job_changes(graph.at_known_company(graph.stints))
    moves = (
        job_changes.groupBy("from_company_id", "to_company_id")
        .count()
        .toDF("src", "dst", "weight")
    )
    moves = materialize(moves)
    members = materialize(detect_communities(moves))
    community_stats = members.groupBy("community").agg(
        F.min("node").alias("least"), F.count("*").alias("size")
    )

    edges = skew_join(
        symmetrize_edges(moves), members.toDF("dst", "dst_community"), "dst"
    )
    move_counts = (
        skew_join(edges, members.toDF("src", "community"), "src")
        .groupBy(F.col("src").alias("company_id"), "community")
        .agg(
            F.expr("sum(weight) AS moves"),
            F.expr("sum(if(community = dst_community, weight, 0)) AS internal"),
        )
    )
    company_stats = skew_join(move_counts, community_stats, "community")
    return graph.company_ids.join(company_stats, "company_id", "left").selectExpr(
        "company_id",
        "coalesce(least, company_id) AS community_id",
        "coalesce(size, 1) AS community_size",
        "coalesce(moves, 0) AS moves",
        "coalesce(internal, 0) AS internal_moves",
    )
