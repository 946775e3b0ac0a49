"""Direct and indirect company ownership.

Acquisitions are interpreted in two ways. Deals are all purchases ever made by a known company,
including resales. A company's owner is the acquirer in its latest record, whether known or not.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlink.functions.dates import has_ended
from firmlink.graph import Graph
from firmlink.model import ACQUISITION_KEY, JOB_KEY
from firmlink.operators.components import connected_components, cyclic_components
from firmlink.operators.joins import skew_join
from firmlink.operators.rows import latest_per_key
from firmlink.operators.traversal import (
    transitive_closure,
    find_roots,
    multi_source_bfs,
)
from firmlink.scratch import materialize


def get_owners(graph: Graph) -> DataFrame:
    """Return the latest (company_id, owner_id, is_merged) per company, ignoring self-acquisitions."""
    acquisitions = graph.acquisitions.where("parent_company_id != acquired_company_id")
    return latest_per_key(acquisitions, ["acquired_company_id"]).selectExpr(
        "acquired_company_id AS company_id",
        "parent_company_id AS owner_id",
        "merged_into_parent_company IS TRUE AS is_merged",
    )


def acquisition_chains(graph: Graph) -> DataFrame:
    """Return (company_id, acquirer_id, hops) for every company's direct and indirect acquirers."""
    return transitive_closure(graph.deals.toDF("dst", "src")).toDF(
        "company_id", "acquirer_id", "hops"
    )


def find_acquirers(
    graph: Graph, company_ids: DataFrame, max_hops: int | None = None
) -> DataFrame:
    """Return `acquisition_chains` for the companies in the single-column `company_ids` DataFrame."""
    origins = materialize(company_ids.toDF("origin").distinct())
    start_nodes = origins.selectExpr("origin", "origin AS node")
    acquirers = multi_source_bfs(
        start_nodes, graph.deals.toDF("dst", "src"), max_hops
    ).where("hops > 0")
    return acquirers.toDF("company_id", "acquirer_id", "hops")


def ultimate_parents(graph: Graph) -> DataFrame:
    """Return each owned company's direct owner and ultimate parent (null in or below a cycle)."""
    direct_owners = get_owners(graph).select("company_id", "owner_id")
    roots = find_roots(direct_owners.toDF("node", "parent"))
    return direct_owners.join(
        roots.toDF("company_id", "ultimate_parent_id", "hops"), "company_id"
    )


def corporate_families(graph: Graph) -> DataFrame:
    """Return (company_id, family_id, family_size) from the deal graph's connected components."""
    families = connected_components(graph.deals.toDF("src", "dst"))
    return (
        graph.company_ids.toDF("node")
        .join(families, "node", "full")
        .selectExpr(
            "node AS company_id",
            "coalesce(component, node) AS family_id",
            "coalesce(size, 1) AS family_size",
        )
    )


def acquisition_cycles(graph: Graph) -> DataFrame:
    """Return (company_id, ring_id, ring_size) for companies in a cycle, using all acquisitions."""
    cycles = cyclic_components(
        graph.acquisitions.select(*ACQUISITION_KEY).toDF("src", "dst")
    )
    return cycles.toDF("company_id", "ring_id", "ring_size")


def group_workforce(graph: Graph) -> DataFrame:
    """Roll up organization count, reported headcount and distinct current staff by ultimate parent.

    An organization with no owner, or whose ownership chain reaches a cycle, forms its own group.
    """
    roots = find_roots(
        get_owners(graph).selectExpr("company_id AS node", "owner_id AS parent")
    )
    members = graph.organizations.join(
        roots.selectExpr("node AS company_id", "root"), "company_id", "left"
    ).selectExpr("company_id", "coalesce(root, company_id) AS group_id", "headcount")
    staff_counts = (
        skew_join(graph.all_jobs.where("is_current"), members, "company_id")
        .groupBy("group_id")
        .agg(F.count_distinct("person_id").alias("current_people"))
    )
    totals = members.groupBy("group_id").agg(
        F.expr("count(*) AS member_count"),
        F.expr("sum(greatest(headcount, 0)) AS total_headcount"),
    )
    return totals.join(staff_counts, "group_id", "left").fillna(0, "current_people")


def merged_employers(graph: Graph) -> DataFrame:
    """Map current staff of merged companies to the surviving entity, the nearest unmerged owner."""
    mergers = (
        get_owners(graph)
        .where("is_merged")
        .selectExpr("company_id AS node", "owner_id AS parent")
    )
    survivors = find_roots(mergers).toDF("company_id", "survivor_id", "hops")
    affected_stints = graph.stints_of(survivors.select("company_id"))
    staff = (
        affected_stints.where(~has_ended("end_day", graph.today))
        .select(*JOB_KEY)
        .distinct()
    )
    return skew_join(staff, survivors, "company_id")
