"""Community detection on a weighted undirected graph by greedy modularity optimization.

Modularity (Newman and Girvan, 2004) is the weight within communities minus its expected value in a
random graph. The gain from merging two sets of nodes is the weight between them, minus the product
of their volumes divided by the total volume; a node's volume is its weighted degree.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlink.operators.joins import skew_join
from firmlink.operators.rows import symmetrize_edges, union_all
from firmlink.operators.traversal import find_roots
from firmlink.scratch import Snapshot, discard, materialize, snapshot

TOLERANCE = 0.001
MOVE_FRACTION = 0.8

# A community may only merge into a neighbour with a larger volume; ties go to the smaller id.
_LARGER_DST_CONDITION = (
    "src_volume < dst_volume OR src_volume = dst_volume AND dst < src"
)


def detect_communities(edges: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Return (node, community) for the nodes of `edges`: (src, dst, weight) without self-loops.

    Communities are first merged in parallel, contracting the graph after each pass, until no merge
    improves modularity. Individual nodes then move to their best neighbouring community, until the
    total gain of the available moves is at most `tolerance`. The result is deterministic.
    """
    if tolerance <= 0:
        raise ValueError("the tolerance must be positive")
    arcs = snapshot(_sum_arc_weights(symmetrize_edges(edges)), volume=F.sum("weight"))
    total_volume = float(arcs.totals["volume"] or 1)
    volumes = materialize(arcs.rows.groupBy("src").sum("weight").toDF("node", "volume"))
    arcs = arcs.replaced_by(_with_volumes(arcs.rows, volumes))
    roots = find_roots(
        _find_merges(arcs.rows.where(_LARGER_DST_CONDITION), total_volume)
    )
    members = volumes.join(roots, "node", "left").selectExpr(
        "node", "volume", "coalesce(root, node) AS community"
    )
    refined = _refine_communities(
        materialize(members), arcs.rows, total_volume, tolerance
    )
    arcs.discard()
    return refined.select("node", "community")


def _sum_arc_weights(arcs: DataFrame, *extra_cols: str) -> DataFrame:
    return arcs.groupBy("src", "dst", *extra_cols).agg(F.sum("weight").alias("weight"))


def _with_volumes(arcs: DataFrame, volumes: DataFrame) -> DataFrame:
    for endpoint in ("src", "dst"):
        arcs = skew_join(arcs, volumes.toDF(endpoint, f"{endpoint}_volume"), endpoint)
    return arcs


def _find_merges(arcs: DataFrame, total_volume: float) -> DataFrame:
    """Return (node, parent) for every community merged into another, across all passes.

    `arcs` holds each edge once, with its endpoint volumes, directed towards the larger volume.
    """
    merges = [arcs.selectExpr("src AS node", "dst AS parent").limit(0)]
    contracted = []
    while (
        candidates := snapshot(_find_best_larger_neighbours(arcs, total_volume))
    ).count:
        merged = candidates.replaced_by(_resolve_merges(candidates.rows)).rows
        merges.append(merged.where("node != parent").select("node", "parent"))
        superseded = contracted
        contracted = [snapshot(_contract_graph(arcs, merged))]
        discard(superseded)
        arcs = contracted[0].rows
    discard([candidates, *contracted])
    return union_all(merges)


def _resolve_merges(candidates: DataFrame) -> DataFrame:
    """Return (node, parent, volume) for every node in a merge, with the combined volume."""
    # A merge target must not move, or the nodes merging into it would be grouped without it.
    merges = candidates.join(
        candidates.selectExpr("parent AS node").distinct(), "node", "left_anti"
    )
    merged_volumes = merges.groupBy("parent").agg(
        F.expr("max(parent_volume) + sum(volume) AS volume")
    )
    children = skew_join(merges.select("node", "parent"), merged_volumes, "parent")
    return children.union(merged_volumes.select("parent", "parent", "volume"))


def _contract_graph(arcs: DataFrame, merged: DataFrame) -> DataFrame:
    """Return the arcs between communities after merging, directed towards the larger volume."""
    for endpoint in ("src", "dst"):
        volume_col = f"{endpoint}_volume"
        replacements = {
            endpoint: F.coalesce("parent", endpoint),
            volume_col: F.coalesce("volume", volume_col),
        }
        arcs = skew_join(
            arcs, merged.withColumnRenamed("node", endpoint), endpoint, "left"
        )
        arcs = arcs.withColumns(replacements).drop("parent", "volume")
    opposite = {
        "src": "dst",
        "dst": "src",
        "src_volume": "dst_volume",
        "dst_volume": "src_volume",
    }
    oriented_cols = (
        f"if({_LARGER_DST_CONDITION}, {name}, {other}) AS {name}"
        for name, other in opposite.items()
    )
    inter_community_arcs = arcs.where("src != dst").selectExpr(*oriented_cols, "weight")
    return _sum_arc_weights(inter_community_arcs, "src_volume", "dst_volume")


def _find_best_larger_neighbours(arcs: DataFrame, total_volume: float) -> DataFrame:
    """Return (node, volume, parent, parent_volume) for each node's best merge with positive gain."""
    gain = F.col("weight") - F.col("src_volume") / total_volume * F.col("dst_volume")
    return (
        arcs.withColumn("gain", gain)
        .where("gain > 0")
        .groupBy("src", "src_volume")
        .agg(F.expr("max(struct(gain, dst, dst_volume)) AS best"))
        .select("src", "src_volume", "best.dst", "best.dst_volume")
        .toDF("node", "volume", "parent", "parent_volume")
    )


def _refine_communities(
    members: DataFrame, arcs: DataFrame, total_volume: float, tolerance: float
) -> DataFrame:
    """Move nodes to their best communities, sampling a fraction of them in each iteration.

    Simultaneous moves can cancel out. An iteration that does not improve modularity is rolled back
    and the fraction is halved. The best move is always included; alone, it is sure to improve it.
    """
    state = _find_best_moves(members, arcs, total_volume)
    move_fraction = MOVE_FRACTION
    for iteration in count():
        if not state.count or state.totals["on_offer"] <= tolerance:
            return state.rows
        is_sampled = F.pmod(
            F.xxhash64("node", F.lit(str(iteration))), F.lit(1 << 62)
        ) < int(move_fraction * 2**62)
        should_move = is_sampled | (F.col("node") == state.totals["keenest"])
        community = (
            F.when(should_move, F.col("option"))
            .otherwise(F.col("community"))
            .alias("community")
        )
        trial = _find_best_moves(
            state.rows.select("node", "volume", community), arcs, total_volume
        )
        if trial.totals["quality"] > state.totals["quality"]:
            state, trial = trial, state
        else:
            move_fraction /= 2
        trial.discard()


def _find_best_moves(
    members: DataFrame, arcs: DataFrame, total_volume: float
) -> Snapshot:
    """Add each node's best community as `option`; `quality` is current modularity up to a constant."""
    community_volumes = (
        members.groupBy("community").sum("volume").toDF("option", "option_volume")
    )
    assignments = snapshot(
        skew_join(
            members.withColumnRenamed("community", "option"),
            community_volumes,
            "option",
        )
    )
    group_cols = ("node", "volume", "option", "option_volume")
    neighbours = skew_join(
        arcs, assignments.rows.drop("volume").withColumnRenamed("node", "dst"), "dst"
    )
    volume_without_node = F.expr("option_volume - if(is_home, volume, 0)")
    best_moves = (
        neighbours.withColumnsRenamed({"src": "node", "src_volume": "volume"})
        .selectExpr(*group_cols, "weight", "false AS is_home")
        .union(assignments.rows.selectExpr(*group_cols, "0", "true"))
        .groupBy(*group_cols)
        .agg(F.sum("weight").alias("weight"), F.bool_or("is_home").alias("is_home"))
        .withColumn(
            "fit",
            (F.col("weight") - F.col("volume") / total_volume * volume_without_node)
            / total_volume,
        )
        .groupBy("node", "volume")
        .agg(
            F.expr("max(struct(fit, is_home, option)) AS best"),
            F.expr("max(if(is_home, option, NULL)) AS community"),
            F.expr("max(if(is_home, fit, NULL)) AS fit"),
        )
        .selectExpr(
            *members.columns, "best.option", "fit", "2 * (best.fit - fit) AS gain"
        )
    )
    max_gain_node = F.expr("max(struct(gain, node)).node")
    return assignments.replaced_by(
        best_moves, quality=F.sum("fit"), on_offer=F.sum("gain"), keenest=max_gain_node
    )
