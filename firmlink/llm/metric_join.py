"""Exact similarity self-join of sets in the metric space of Jaccard distance.

Pivots partition a large region into Voronoi cells, plus an outer cell for sets far from all pivots.
By the triangle inequality, a set can have a match in another cell only if that cell's pivot is at
most twice the join radius farther away than its own. The set is replicated to such cells. Cells are
partitioned recursively until they are small, and then joined directly (Jacox and Samet, "Metric
Space Similarity Joins", 2008). A region compares its primary rows (`residents`) with each other and
with its replicas (`guests`). Replication is one-directional, so each pair is evaluated exactly once.

One pivot is the region's centroid: the elements that occur in most of its sets. The sets within
half the radius of it form a separate cell, the core. By the triangle inequality they all match each
other, so links in a dense cluster of near-duplicates are counted without pairwise comparison.

Pivots cannot partition a region whose sets are nearly all far from each other. Such a region is
split into its candidate blocks (`circles`): small overlapping groups such that every matching pair
shares at least one.
"""

from fractions import Fraction
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlink.llm.arrays import (
    run_start_mask,
    flatten_list_array,
    offsets_to_segment_ids,
    run_offsets,
)
from firmlink.llm.runtime import Columns, checkpoint, map_whole_groups
from firmlink.operators.joins import skew_join
from firmlink.operators.rows import spread, union_all, with_column_once
from firmlink.scratch import Snapshot

NUM_PIVOTS = 6
OUTER_DISTANCE = 0.5
REGION_WEIGHT = 1 << 18

# A set's weight is its element count plus this overhead, to bound a region's rows as well as bytes.
_ROW_WEIGHT = 256
_MAX_SPLIT_RATIO = 0.75
_SPARSE_THRESHOLD = 0.25
_MATRIX_CELLS = 1 << 22
_EPSILON = 1e-9
_SET_COLUMNS = (
    "node",
    "size",
    "copies",
    "elements",
    "circles",
    "circle_sizes",
    "met_in",
)


def join_similar_sets(
    sets_df: DataFrame, threshold: Fraction, region_weight: int = REGION_WEIGHT
) -> DataFrame:
    """Join the sets of each `region` whose Jaccard similarity is at least `threshold`.

    `sets_df` has the long columns `region`, `node`, `size` and `copies`, and `elements`, which must
    include every element shared with another set. `circles` lists the set's candidate block ids in
    ascending order, and `circle_sizes` is the total size of those blocks.

    Pairs are never materialized. Each output row (node, leader, links) connects `node` to `leader`
    and holds a partial count of its matches, including their copies. Summing over a node's rows
    gives its total match count, and the (node, leader) edges span the connected components.
    """
    initial_state = ("false AS guest", "false AS in_core", "double('inf') AS parent")
    initial_df = sets_df.withColumn("met_in", F.array().cast("array<long>"))
    members_df = checkpoint(
        initial_df.selectExpr("region", *_SET_COLUMNS, *initial_state)
    ).rows
    tile_dfs, core_link_dfs = [], []
    for depth in count():
        large_regions = _find_large_regions(members_df, region_weight)
        sized_df = skew_join(members_df, large_regions.rows, "region", "left")
        tile_dfs.append(
            _assign_tiles(sized_df.where("step IS NULL AND NOT residents <=> 0"))
        )
        subregion_dfs = []
        if "divide" in large_regions.totals["steps"]:
            subregion_dfs.append(
                _partition_by_pivots(
                    sized_df.where("step = 'divide'"), float(1 - threshold), depth
                )
            )
        if "scatter" in large_regions.totals["steps"]:
            subregion_dfs.append(
                _partition_by_circle(sized_df.where("step = 'scatter'"))
            )
        if not subregion_dfs:
            break
        members_df = checkpoint(union_all(subregion_dfs)).rows
        core_link_dfs.append(_find_core_links(members_df.where("in_core")))
        members_df = members_df.where("NOT (in_core AND guest)")

    schema = "node long, leader long, links long"
    join_fn = partial(_join_tiles, threshold)
    return union_all(
        [map_whole_groups(union_all(tile_dfs), "tile", schema, join_fn), *core_link_dfs]
    )


def _find_large_regions(members_df: DataFrame, region_weight: int) -> Snapshot:
    """Return the weights (in tiles) and `step` of regions that exceed a tile or lack primary rows."""
    weight_sql = f"least(size(elements) + {_ROW_WEIGHT}, {region_weight})"
    step_sql = f"""CASE
        WHEN residents <= 1 OR is_core THEN NULL
        WHEN residents <= {_MAX_SPLIT_RATIO} * before THEN 'divide'
        WHEN density <= {_SPARSE_THRESHOLD} THEN 'scatter' END"""
    return checkpoint(
        members_df.groupBy("region")
        .agg(
            F.expr(f"sum(if(guest, 0, {weight_sql})) / {region_weight} AS residents"),
            F.expr(f"sum(if(guest, {weight_sql}, 0)) / {region_weight} AS guests"),
            F.expr("max(parent) AS before"),
            F.expr("bool_or(in_core) AS is_core"),
            F.expr("avg(circle_sizes) / count(*) AS density"),
        )
        .where("residents = 0 OR greatest(residents, guests) > 1")
        .selectExpr("region", "residents", "guests", f"{step_sql} AS step"),
        steps=F.concat_ws(" ", F.collect_set("step")),
    )


def _select_pivots(primary_df: DataFrame, depth: int) -> DataFrame:
    """Return each region's `pivots`: its centroid, then a hash-based sample of its primary rows."""
    hash_sql = f"xxhash64(node, {depth})"
    sampled_df = (
        primary_df.groupBy("region", F.expr(f"pmod({hash_sql}, {NUM_PIVOTS})"))
        .agg(
            F.expr(f"min_by(struct(node, size, elements), {hash_sql}) AS pivot"),
            F.expr("count(*) n"),
        )
        .groupBy("region")
        .agg(
            F.expr("sort_array(collect_list(pivot)) AS drawn"), F.expr("sum(n) AS sets")
        )
    )
    sampled_df = checkpoint(sampled_df).rows
    elements_df = primary_df.select("region", F.explode("elements").alias("element"))
    # The centroid is bounded: majority elements number at most twice the average set size.
    centroids_df = (
        skew_join(
            elements_df.groupBy("region", "element").count(),
            sampled_df.drop("drawn"),
            "region",
        )
        .where("2 * count > sets")
        .groupBy("region")
        .agg(F.collect_list("element").alias("common"))
    )
    centroid_sql = (
        "struct(bigint(NULL) AS node, bigint(size(elements)) AS size, elements)"
    )
    return (
        sampled_df.join(centroids_df, "region", "left")
        .withColumn("elements", F.coalesce("common", F.array()))
        .selectExpr("region", f"array_prepend(drawn, {centroid_sql}) AS pivots")
    )


def _partition_by_pivots(members_df: DataFrame, radius: float, depth: int) -> DataFrame:
    """Partition each region into Voronoi cells, replicating the sets in the boundary windows.

    Cell 0 is the core. The last is the outer cell, which acts as a pivot at a constant distance from
    every set, so that distance bounds the radius of all other cells.
    """
    pivots_df = checkpoint(_select_pivots(members_df.where("NOT guest"), depth)).rows
    overlap_sql = "if(p.node = node, size, size(array_intersect(elements, p.elements)))"
    pivot_distances_sql = f"""zip_with(pivots, transform(pivots, p -> {overlap_sql}),
        (p, both) -> 1 - both / (size + p.size - both))"""
    distances = F.array_append(F.expr(pivot_distances_sql), OUTER_DISTANCE)
    joined_df = skew_join(spread(members_df, "node"), pivots_df, "region")

    centroid_distance = F.col("distances")[0]
    min_distance = F.array_min("distances")
    in_core = (centroid_distance <= radius / 2 - _EPSILON) & (F.size("met_in") == 0)
    primary_cell = F.when(in_core, 0).otherwise(
        F.expr("array_position(distances, array_min(distances))")
    )
    window_limit = F.least(min_distance + 2 * radius, F.lit(OUTER_DISTANCE + radius))
    distance_limit = (
        F.when(F.col("cell") == 0, 1.5 * radius).otherwise(window_limit) + _EPSILON
    )
    cells = F.posexplode(F.array_prepend("distances", centroid_distance)).alias(
        "cell", "distance"
    )
    return (
        with_column_once(joined_df, "distances", distances)
        .select("*", primary_cell.alias("home"), cells)
        .where((F.col("distance") <= distance_limit) & F.expr("guest OR cell <= home"))
        .selectExpr(
            "xxhash64(region, cell) AS region",
            *_SET_COLUMNS,
            "guest OR cell != home AS guest",
            "home = 0 AND cell = 0 AS in_core",
            "residents AS parent",
        )
    )


def _partition_by_circle(members_df: DataFrame) -> DataFrame:
    """Make each candidate block a region. A pair is counted only in the first block it shares."""
    column_updates = {
        "region": F.xxhash64("region", "circle"),
        "met_in": F.expr("slice(circles, 1, earlier)"),
        "circles": F.array("circle"),
        "circle_sizes": F.lit(None).cast("long"),
        "parent": F.lit(float("inf")),
    }
    exploded_df = members_df.selectExpr("*", "posexplode(circles) AS (earlier, circle)")
    return exploded_df.withColumns(column_updates).select(
        "region", *_SET_COLUMNS, "guest", "in_core", "parent"
    )


def _find_core_links(members_df: DataFrame) -> DataFrame:
    """Count the links among each core's primary rows, and between them and replicas in the core."""
    core_stats_df = members_df.groupBy("region").agg(
        F.expr("min(node) AS leader"),
        F.expr("sum(if(guest, 0, copies)) AS at_home"),
        F.expr("sum(copies) AS total"),
    )
    links_sql = "if(guest, at_home, total - copies) AS links"
    links_df = skew_join(members_df, core_stats_df, "region").selectExpr(
        "node", "leader", links_sql
    )
    return links_df.where("links > 0")


def _assign_tiles(members_df: DataFrame) -> DataFrame:
    """Hash-partition each region into slices and pair them into tiles; a small region is one tile.

    This distributes regions that pivots cannot split, such as many near-duplicates about one join
    radius apart. Primary rows go to the first `homes` slices, and replicas to the next `visits`.
    """
    slice_sql = "if(guest AND visits > 0, homes + pmod(hash(node), visits), pmod(hash(node), homes))"
    first_sql = "if(in_core AND residents IS NOT NULL, homes, 0)"
    last_sql = "homes - 1 + if(guest, 0, visits)"
    paired_slices_sql = f"explode(if({first_sql} <= {last_sql}, sequence({first_sql}, {last_sql}), NULL))"
    return (
        members_df.withColumn("homes", F.expr("coalesce(ceil(residents), 1)"))
        .withColumn("visits", F.expr("coalesce(ceil(guests), 0)"))
        .selectExpr("*", f"{slice_sql} AS slice", f"{paired_slices_sql} AS other")
        .selectExpr(
            "xxhash64(region, least(slice, other), greatest(slice, other)) AS tile",
            *_SET_COLUMNS,
            "slice <= other AND NOT guest AS is_row",
            "slice >= other AND NOT in_core AS is_column",
        )
    )


def _join_tiles(threshold: Fraction, batch: pa.RecordBatch) -> Columns:
    nodes, sizes, copies, is_row, is_column = (
        batch[name].to_numpy(zero_copy_only=False)
        for name in ("node", "size", "copies", "is_row", "is_column")
    )
    roots = np.arange(len(batch))
    link_counts = np.zeros(len(batch), np.int64)
    for start, end in pairwise(run_offsets(batch["tile"].to_numpy())):
        row_idx = np.flatnonzero(is_row[start:end])
        col_idx = np.flatnonzero(is_column[start:end])
        intersection_sizes = _count_intersections(
            batch["elements"][start:end], row_idx, col_idx
        )
        already_compared = (
            _count_intersections(batch["met_in"][start:end], row_idx, col_idx) > 0
        )
        row_idx = start + row_idx
        col_idx = start + col_idx
        union_sizes = sizes[row_idx, None] + sizes[col_idx] - intersection_sizes
        is_match = (
            intersection_sizes * threshold.denominator
            >= union_sizes * threshold.numerator
        )
        is_match &= (
            (row_idx[:, None] < col_idx) | ~is_row[col_idx]
        ) & ~already_compared
        link_counts[row_idx] += is_match @ copies[col_idx]
        link_counts[col_idx] += copies[row_idx] @ is_match
        src, dst = np.nonzero(is_match)
        roots[start:end] = start + _find_connected_components(
            row_idx[src] - start, col_idx[dst] - start, end - start
        )
    has_links = link_counts > 0
    return {
        "node": nodes[has_links],
        "leader": nodes[roots[has_links]],
        "links": link_counts[has_links],
    }


def _count_intersections(
    sets: pa.Array, row_idx: np.ndarray, col_idx: np.ndarray
) -> np.ndarray:
    """Return the `row_idx` by `col_idx` matrix of intersection sizes. Not valid for self-pairs."""
    elements, offsets = flatten_list_array(sets)
    order = np.argsort(elements)
    is_run_start = np.append(run_start_mask(elements[order]), True)
    is_shared = ~(is_run_start[:-1] & is_run_start[1:])
    set_ids = offsets_to_segment_ids(offsets)[order[is_shared]]
    element_ids = np.cumsum(is_run_start[:-1][is_shared]) - 1

    intersection_sizes = np.zeros((len(row_idx), len(col_idx)), np.int64)
    chunk_width = max(1, _MATRIX_CELLS // len(offsets))
    for start, end in pairwise(run_offsets(element_ids // chunk_width)):
        local_ids = element_ids[start:end] % chunk_width
        incidence = np.zeros((len(offsets) - 1, local_ids[-1] + 1), np.float32)
        incidence[set_ids[start:end], local_ids] = 1
        intersection_sizes += (incidence[row_idx] @ incidence[col_idx].T).astype(
            np.int64
        )
    return intersection_sizes


def _find_connected_components(
    src: np.ndarray, dst: np.ndarray, num_vertices: int
) -> np.ndarray:
    """Label each vertex with the smallest vertex in its connected component."""
    parents = np.arange(num_vertices)
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
        src, dst = parents[src], parents[dst]
        src, dst = src[src != dst], dst[src != dst]
    return parents
