"""Connected and strongly connected components of an edge table (src, dst)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlink.operators.joins import with_membership_flag, skew_join
from firmlink.operators.rows import symmetrize_edges, union_all
from firmlink.operators.traversal import transitive_closure, multi_source_bfs
from firmlink.scratch import Snapshot, run_concurrently, materialize, snapshot

LEADER_JUMPS = 3
FIRST_SEARCH_ROWS = 16_000_000
PIVOT_GROWTH_FACTOR = 16


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component, size) per node, labelling each component by its minimum node.

    Each iteration merges every node with a neighbour and continues on the contracted graph, which
    shrinks by a constant factor whether it consists of hubs or of long chains.
    """
    remaining = snapshot(edges.select("src", "dst"))
    leader_maps = []
    while remaining.count or not leader_maps:
        leader_maps.append(_find_leaders(remaining.rows, salt=len(leader_maps)))
        remaining = remaining.replaced_by(
            relabel(remaining.rows, leader_maps[-1])
            .where("src != dst")
            .selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
            .distinct()
        )

    resolved = leader_maps.pop()
    for mapping in reversed(leader_maps):
        resolved = skew_join(
            mapping, resolved.toDF("leader", "final"), "leader", "left"
        ).selectExpr("node", "coalesce(final, leader) AS leader")
    return _label_components(resolved)


def constrained_components(edges: DataFrame, apart: DataFrame) -> DataFrame:
    """Compute `connected_components` of weighted edges under the cannot-link pairs in `apart`.

    The nodes of a cannot-link pair conflict if they share a component. Conflicting nodes are
    removed, and each remaining subcomponent is reattached only to the conflicting node to which it
    has the edge with the highest `weight`.
    """
    components = materialize(connected_components(edges))
    pairs = apart.toDF("src", "dst").where("src != dst")
    for side in ("src", "dst"):
        pairs = skew_join(
            pairs, components.drop("size").toDF(side, f"{side}_component"), side
        )
    violations = pairs.where("src_component = dst_component")
    conflict_nodes = snapshot(
        violations.selectExpr("explode(array(src, dst)) AS src").distinct()
    )
    if not conflict_nodes.count:
        return components

    adjacency = skew_join(
        symmetrize_edges(edges), conflict_nodes.rows, "src", "left_anti"
    )
    adjacency = materialize(
        with_membership_flag(adjacency, "dst", conflict_nodes.rows, "to_rival")
    )
    subcomponents = connected_components(
        adjacency.selectExpr("src", "if(to_rival, src, dst) AS dst")
    )
    subcomponents = materialize(subcomponents.selectExpr("node AS src", "component"))
    assignments = (
        skew_join(adjacency.where("to_rival"), subcomponents, "src")
        .groupBy("component")
        .agg(F.expr("max(struct(weight, dst)).dst AS rival"))
    )
    members = skew_join(subcomponents, assignments, "component", "left").selectExpr(
        "src AS node", "coalesce(rival, component) AS leader"
    )
    return _label_components(members.union(conflict_nodes.rows.select("src", "src")))


def cyclic_components(
    edges: DataFrame, first_search_rows: int = FIRST_SEARCH_ROWS
) -> DataFrame:
    """Return (node, component, size) for every node that lies on a directed cycle.

    Each strongly connected component is labelled by its minimum node. A pivot's component is the
    intersection of its forward and backward reachable sets. Pivots are searched in growing random
    batches, so a large component is found and removed after searching from only a few of its nodes
    (Blelloch, Gu, Shun and Sun, "Parallelism in Randomized Incremental Algorithms", 2016).
    """
    members = [edges.where("src = dst").selectExpr("src AS node", "NULL AS origin")]
    remaining = _trim_sources_and_sinks(
        snapshot(edges.where("src != dst").select("src", "dst").distinct())
    )
    for batch in count():
        if not remaining.count:
            break
        target_pivots = (
            max(1, first_search_rows // remaining.count) * PIVOT_GROWTH_FACTOR**batch
        )
        sample_modulus = max(1, remaining.count // target_pivots)
        reachability = _search_forward_backward(
            remaining.rows, sample_modulus, salt=batch
        )
        mutually_reachable = reachability.where(
            "forwards AND backwards AND origin != node"
        )
        members.append(
            mutually_reachable.selectExpr(
                "explode(array(origin, node)) AS node", "origin"
            )
        )
        if sample_modulus == 1:
            break
        remaining = _trim_sources_and_sinks(
            remaining.replaced_by(
                _filter_cycle_candidates(remaining.rows, reachability)
            )
        )

    leader = F.expr("coalesce(min(origin), node) AS leader")
    return _label_components(union_all(members).groupBy("node").agg(leader))


def relabel(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Remap edge endpoints using `labels`, a two-column mapping from old to new node ids."""
    columns = edges.columns
    for side in ("src", "dst"):
        edges = skew_join(edges, labels.toDF(side, f"new_{side}"), side, "left")
    return edges.selectExpr(
        *(
            f"coalesce(new_{c}, {c}) AS {c}" if c in ("src", "dst") else c
            for c in columns
        )
    )


def _label_components(members: DataFrame) -> DataFrame:
    """Convert (node, leader) assignments to (node, component, size)."""
    components = members.groupBy("leader").agg(
        F.expr("min(node) AS component"), F.expr("count(*) AS size")
    )
    return skew_join(members, components, "leader").drop("leader")


def _find_leaders(edges: DataFrame, salt: int) -> DataFrame:
    """Return (node, leader) by repeatedly following each node's minimum-hash neighbour.

    Each walk quickly converges to a two-node cycle, and the smaller of its last two nodes is the
    leader. A walk that has not converged only leaves more work for the next iteration.
    """
    pointers = snapshot(
        symmetrize_edges(edges)
        .groupBy(F.col("src").alias("node"))
        .agg(F.min_by("dst", F.xxhash64("dst", F.lit(str(salt)))).alias("last"))
    )
    walks = pointers.rows
    successors = pointers.rows.toDF("last", "next")
    for _ in range(LEADER_JUMPS):
        walks = skew_join(walks, successors, "last").selectExpr(
            "node", "last AS before", "next AS last"
        )
    return pointers.replaced_by(
        walks.selectExpr("node", "least(before, last) AS leader")
    ).rows


def _trim_sources_and_sinks(edges: Snapshot) -> Snapshot:
    """Drop the edges of source and sink nodes, repeating while the edge count at least halves."""
    while True:
        endpoints = "inline(array(struct(src AS node, 1 AS side), struct(dst AS node, 2 AS side)))"
        masks = (
            edges.rows.selectExpr(endpoints)
            .groupBy("node")
            .agg(F.bit_or("side").alias("sides"))
        )
        trimmed = edges.rows
        for side in ("src", "dst"):
            trimmed = skew_join(
                trimmed, masks.where("sides = 3").toDF(side, "sides"), side, "left_semi"
            )
        previous_count = edges.count
        edges = edges.replaced_by(trimmed)
        if not edges.count or 2 * edges.count > previous_count:
            return edges


def _search_forward_backward(
    edges: DataFrame, sample_modulus: int, salt: int
) -> DataFrame:
    """Return (origin, node, forwards, backwards), using 1 in `sample_modulus` nodes as origins."""
    if sample_modulus == 1:
        forward = transitive_closure(edges)
        backward = forward.toDF("node", "origin", "hops")
    else:
        pivots = edges.where(
            F.pmod(F.xxhash64("src", F.lit(salt)), F.lit(sample_modulus)) == 0
        )
        starts = materialize(
            pivots.selectExpr("src AS origin", "src AS node").distinct()
        )
        forward, backward = run_concurrently(
            edges.sparkSession,
            lambda graph: multi_source_bfs(starts, graph),
            [edges, edges.toDF("dst", "src")],
        )
    return (
        forward.withColumn("ahead", F.lit(True))
        .unionByName(backward.withColumn("ahead", F.lit(False)))
        .groupBy("origin", "node")
        .agg(
            F.expr("bool_or(ahead) AS forwards"),
            F.expr("bool_or(NOT ahead) AS backwards"),
        )
    )


def _filter_cycle_candidates(edges: DataFrame, reachability: DataFrame) -> DataFrame:
    """Keep possible cycle edges: both endpoints are unassigned and match in pivot reachability."""
    signatures = reachability.groupBy("node").agg(
        F.bit_xor(F.xxhash64("origin", "forwards")).alias("view"),
        F.expr("bool_or(forwards AND backwards) AS settled"),
    )
    for side in ("src", "dst"):
        edges = skew_join(
            edges,
            signatures.toDF(side, f"{side}_view", f"{side}_settled"),
            side,
            "left",
        )
    return edges.where(
        "src_view <=> dst_view AND src_settled IS NOT TRUE AND dst_settled IS NOT TRUE"
    ).select("src", "dst")
