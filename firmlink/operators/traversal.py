"""Graph traversals of arbitrary depth over an edge table (src, dst).

Each iteration writes only the newly visited nodes. The planner therefore knows the size of the
frontier, and while it is small the edges are scanned but not shuffled.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlink.operators.joins import skew_join
from firmlink.operators.rows import fan_out, union_all
from firmlink.scratch import Snapshot, materialize, snapshot

JUMPS_PER_PASS = 4
MAX_LEVEL_TABLES = 16
VISITED_TO_FRONTIER_RATIO = 8
SHORTCUTS_FROM_DEPTH = 16
SHORTCUTS_PER_ARC = 64


def multi_source_bfs(
    starts: DataFrame, edges: DataFrame, max_hops: int | None = None
) -> DataFrame:
    """Run a breadth-first search from multiple origins at once.

    `starts` holds distinct (origin, node) rows; an origin may start at several nodes. Returns
    (origin, node, hops) with the minimum hop count, 0 for start nodes. Deep searches switch to
    shortcuts of doubling length, as long as there are at most SHORTCUTS_PER_ARC of them per edge.
    """
    paths = snapshot(edges.selectExpr("src", "dst", "1 AS length"))
    shortcut_budget = SHORTCUTS_PER_ARC * paths.count
    frontier = starts.selectExpr("origin", "node", "0 AS hops")
    visited, depth, stride = [frontier], 0, 1
    while max_hops is None or depth < max_hops:
        if shortcut_budget and depth >= SHORTCUTS_FROM_DEPTH:
            if (
                paths.count + _compute_doubling_cost(paths.rows, stride)
                <= shortcut_budget
            ):
                paths = _double_paths(paths.rows, stride)
                stride = 2 * stride
            else:
                shortcut_budget = 0
        level = _expand_frontier(frontier, paths.rows, visited)
        visited = _append_level(visited, level.rows)
        depth = depth + stride
        if level.totals["deepest"] != depth:
            break
        frontier = (
            level.rows if stride == 1 else level.rows.where(F.col("hops") == depth)
        )
    reachable = union_all(visited)
    return reachable if max_hops is None else reachable.where(F.col("hops") <= max_hops)


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return (origin, node, hops) with the minimum hops for each reachable pair of distinct nodes.

    The paths found so far serve as shortcuts, so the depth doubles with each iteration as long as
    there are at most SHORTCUTS_PER_ARC of them per edge.
    """
    one_hop = edges.where("src != dst").selectExpr(
        "src AS origin", "dst AS node", "1 AS hops"
    )
    level = snapshot(one_hop.distinct(), deepest=F.max("hops"))
    shortcut_budget = SHORTCUTS_PER_ARC * level.count
    visited, depth = [level.rows], 1
    while level.totals["deepest"] == depth:
        shortcut_budget -= level.count
        if shortcut_budget >= 0:
            paths = union_all(visited).toDF("src", "dst", "length")
            stride = depth
        level = _expand_frontier(
            level.rows.where(F.col("hops") == depth), paths, visited, "origin != node"
        )
        visited = _append_level(visited, level.rows)
        depth = depth + stride
    return union_all(visited)


def shortest_path_tree(origins: DataFrame, edges: DataFrame) -> DataFrame:
    """Build a BFS tree of undirected `edges` (src_kind, src, dst_kind, dst) from (kind, id) rows.

    Returns (kind, id, hops, via_kind, via_id), where the last two identify the parent: the smallest
    neighbour one hop closer to an origin. A level's neighbours lie within one hop of it, so only
    two levels are checked for visited vertices. Once the frontier is small relative to the visited
    set, edges into visited vertices are pruned, and again each time the depth doubles, so that a
    long tail of levels reads only the remaining edges.
    """
    adjacency = edges.select(
        fan_out(
            {"via_kind": "src_kind", "via_id": "src", "kind": "dst_kind", "id": "dst"},
            {"via_kind": "dst_kind", "via_id": "dst", "kind": "src_kind", "id": "src"},
        )
    )
    vertex_key = ["id", "kind"]
    parent_key = ["via_id", "via_kind"]
    level = snapshot(
        origins.selectExpr(
            *vertex_key, "string(NULL) AS via_kind", "bigint(NULL) AS via_id"
        )
    )
    visited = [level.rows.withColumn("hops", F.lit(0))]
    previous = []
    visited_count = 0
    pruned_at = 0
    snapshot_edges = snapshot
    for hops in count(1):
        visited_count += level.count
        if (
            visited_count > VISITED_TO_FRONTIER_RATIO * level.count
            and hops >= 2 * pruned_at
        ):
            visited_keys = union_all(visited).select(*vertex_key)
            remaining = snapshot_edges(
                skew_join(adjacency, visited_keys, vertex_key, "left_anti")
            )
            adjacency = remaining.rows
            pruned_at = hops
            snapshot_edges = remaining.replaced_by
        frontier = level.rows.select(*vertex_key)
        level = snapshot(
            skew_join(adjacency, frontier.toDF(*parent_key), parent_key, "left_semi")
            .groupBy(*vertex_key)
            .agg(F.min(F.struct("via_kind", "via_id")).alias("via"))
            .join(union_all([frontier, *previous]), vertex_key, "left_anti")
            .select(*vertex_key, "via.*")
        )
        if not level.count:
            return union_all(visited).select("kind", "id", "hops", "via_kind", "via_id")
        visited = _append_level(visited, level.rows.withColumn("hops", F.lit(hops)))
        previous = [frontier]


def find_roots(pointers: DataFrame) -> DataFrame:
    """Resolve (node, parent) rows, one per node, to (node, root, hops).

    `root` and `hops` are null for a node in or below a cycle. Pointer jumping multiplies the
    distance covered in every pass, so the number of passes is logarithmic in the longest chain.
    """
    state = snapshot(
        pointers.selectExpr("node", "parent AS root", "1L AS hops", "false AS done")
    )
    resolved_count = 0
    while True:
        successors = state.rows.toDF("root", "next_root", "next_hops", "next_done")
        next_state = state.rows.where("NOT done")
        for _ in range(JUMPS_PER_PASS):
            next_state = skew_join(next_state, successors, "root", "left").selectExpr(
                "node",
                "coalesce(next_root, root) AS root",
                "hops + coalesce(next_hops, 0) AS hops",
                "coalesce(next_done, true) AS done",
            )
        next_state = next_state.union(state.rows.where("done"))
        state = state.replaced_by(next_state, finished=F.count_if("done"))
        # Every pass resolves at least one node until only nodes in or below a cycle remain.
        if state.totals["finished"] in (resolved_count, state.count):
            return state.rows.selectExpr(
                "node",
                "if(done, root, NULL) AS root",
                "int(if(done, hops, NULL)) AS hops",
            )
        resolved_count = state.totals["finished"]


def _expand_frontier(
    frontier: DataFrame,
    paths: DataFrame,
    visited: list[DataFrame],
    predicate: str = "true",
) -> Snapshot:
    """Return the unvisited nodes reachable from the frontier by following one path."""
    next_level = (
        skew_join(paths, frontier.withColumnRenamed("node", "src"), "src")
        .groupBy("origin", F.col("dst").alias("node"))
        .agg(F.expr("min(hops + length) AS hops"))
        .where(predicate)
        .join(union_all(visited), ["origin", "node"], "left_anti")
    )
    return snapshot(next_level, deepest=F.max("hops"))


def _append_level(visited: list[DataFrame], level: DataFrame) -> list[DataFrame]:
    """Append a level, periodically compacting the tables to keep query plans small."""
    levels = [*visited, level]
    return (
        levels if len(levels) < MAX_LEVEL_TABLES else [materialize(union_all(levels))]
    )


def _compute_doubling_cost(paths: DataFrame, stride: int) -> float:
    """Return the number of rows that the join in `_double_paths` would produce."""
    in_degrees = (
        paths.where(F.col("length") == stride)
        .groupBy("dst")
        .count()
        .toDF("node", "ins")
    )
    out_degrees = paths.groupBy("src").count().toDF("node", "outs")
    return (
        in_degrees.join(out_degrees, "node")
        .agg(F.expr("sum(double(ins) * outs)"))
        .first()[0]
        or 0
    )


def _double_paths(paths: DataFrame, stride: int) -> Snapshot:
    """Extend all shortest paths of up to `stride` edges to those of up to `2 * stride` edges."""
    longest = paths.where(F.col("length") == stride).selectExpr(
        "src AS start", "dst AS src"
    )
    extended = skew_join(longest, paths, "src").select(
        "start", "dst", F.col("length") + stride
    )
    return snapshot(
        paths.union(extended).groupBy("src", "dst").agg(F.min("length").alias("length"))
    )
