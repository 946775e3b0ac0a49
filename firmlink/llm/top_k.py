"""Exact top-k maximum inner product search (MIPS), with one KD-tree per vector shard.

Each query block searches one shard first. Its kth-best scores then serve as thresholds on all other
shards, pruning nodes from the start and filtering out low-scoring candidates before the shuffle.
"""

import heapq
import math
import pickle
from dataclasses import dataclass
from functools import cache, partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlink.llm.arrays import (
    flatten_list_array,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
)
from firmlink.llm.runtime import Columns, checkpoint, map_chunks, map_whole_groups
from firmlink.operators.ordered import top_per_group
from firmlink.operators.rows import spread

SHARD_ROWS = 8_192
LEAF_ROWS = 128
BLOCK_QUERIES = 512

_INT64_INFO = np.iinfo(np.int64)
_SENTINEL_SCORE = _INT64_INFO.min + 1
_SENTINEL_ID = _INT64_INFO.max
_OVERFLOW_MESSAGE = "an inner product among the best overflows a long"


@dataclass(frozen=True)
class Box:
    """A KD-tree node with a tight bounding box and either two children or, in a leaf, vectors."""

    low: np.ndarray
    high: np.ndarray
    least_id: int
    halves: tuple["Box", ...] = ()
    ids: np.ndarray | None = None
    vectors: np.ndarray | None = None

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int = LEAF_ROWS
    ) -> "Box":
        """Split at the median of the widest dimension until leaves hold at most `leaf_rows` rows."""
        low = vectors.min(axis=0)
        high = vectors.max(axis=0)
        if len(ids) <= leaf_rows:
            compact_dtype = np.min_scalar_type(-int(np.abs(vectors).max()) - 1)
            return cls(
                low, high, ids.min(), ids=ids, vectors=vectors.astype(compact_dtype)
            )
        order = np.lexsort((ids, vectors[:, np.argmax(high - low)]))
        children = (
            cls.build(ids[indices], vectors[indices], leaf_rows)
            for indices in np.array_split(order, 2)
        )
        return cls(low, high, ids.min(), tuple(children))


class TreeSearch:
    """Best-first search of one KD-tree for a block of queries.

    Nodes are visited in descending order of their score upper bound. A query skips nodes that
    cannot improve on its kth-best result or its score threshold from another shard.
    """

    def __init__(
        self, ids: np.ndarray, queries: np.ndarray, thresholds: np.ndarray, k: int
    ) -> None:
        self._ids, self._queries = ids, queries
        self.scores = np.repeat(thresholds[:, None], k, axis=1)
        self.hits = np.full((len(ids), k), _SENTINEL_ID)
        self.found = np.zeros((len(ids), k), bool)
        self.compared = 0

    def run(self, root: Box) -> "TreeSearch":
        max_l1_norm = np.abs(self._queries).sum(axis=1, dtype=object).max()

        def get_exact_dtype(node: Box) -> type:
            # Doubles are fastest, and exact for integers below 2^53.
            max_abs_value = max(int(node.high.max()), -int(node.low.min()))
            return np.float64 if max_abs_value * max_l1_norm < 2**53 else object

        @cache
        def cast_queries(dtype: type) -> tuple[np.ndarray, ...]:
            queries = self._queries.astype(dtype)
            return queries, np.maximum(queries, 0), np.minimum(queries, 0)

        if get_exact_dtype(root) is object:
            self.scores = np.where(
                self.scores == _SENTINEL_SCORE, -math.inf, self.scores.astype(object)
            )
        frontier, insertion_counter = [], count()

        def push(node: Box, active_queries: np.ndarray) -> None:
            _, positive_parts, negative_parts = cast_queries(
                dtype := get_exact_dtype(node)
            )
            high = node.high.astype(dtype)
            low = node.low.astype(dtype)
            upper_bounds = (
                positive_parts[active_queries] @ high
                + negative_parts[active_queries] @ low
            )
            priority = (-upper_bounds.max(), node.least_id, next(insertion_counter))
            heapq.heappush(frontier, (*priority, node, active_queries, upper_bounds))

        push(root, np.arange(len(self._ids)))
        while frontier:
            *_, node, active_queries, upper_bounds = heapq.heappop(frontier)
            kth_scores = self.scores[active_queries, -1]
            can_win_tie = (upper_bounds == kth_scores) & (
                node.least_id <= self.hits[active_queries, -1]
            )
            active_queries = active_queries[(upper_bounds > kth_scores) | can_win_tie]
            if not len(active_queries):
                continue
            for child in node.halves:
                push(child, active_queries)
            if not node.halves:
                queries, *_ = cast_queries(dtype := get_exact_dtype(node))
                scores = queries[active_queries] @ node.vectors.astype(dtype).T
                self._offer(
                    active_queries,
                    node.ids,
                    scores if dtype is object else scores.astype(np.int64),
                )
        return self

    def _offer(
        self, active_queries: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        self.compared += scores.size
        is_candidate = (scores >= self.scores[active_queries, -1:]) & (
            ids != self._ids[active_queries, None]
        )
        rows, columns = np.nonzero(is_candidate)
        updated_queries, rows = np.unique(active_queries[rows], return_inverse=True)
        k = self.scores.shape[1]
        group_ids = np.concatenate(
            [rows, np.repeat(np.arange(len(updated_queries)), k)]
        )
        merged_scores = np.concatenate(
            [scores[is_candidate], self.scores[updated_queries].ravel()]
        )
        merged_ids = np.concatenate([ids[columns], self.hits[updated_queries].ravel()])
        merged_found = np.concatenate(
            [np.ones(len(rows), bool), self.found[updated_queries].ravel()]
        )
        order = np.lexsort((merged_ids, -merged_scores, group_ids))
        group_starts = np.searchsorted(
            group_ids[order], np.arange(len(updated_queries))
        )
        top_k = order[group_starts[:, None] + np.arange(k)]
        self.scores[updated_queries], self.hits[updated_queries] = (
            merged_scores[top_k],
            merged_ids[top_k],
        )
        self.found[updated_queries] = merged_found[top_k]


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    shard_rows: int = SHARD_ROWS,
    leaf_rows: int = LEAF_ROWS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for the `k` largest inner products of each query.

    Both inputs need an integer `id_col` and an integer array `vector_col`, whose components may be
    stored as finite doubles of any magnitude; other columns are ignored. A query never matches its
    own id. Ties go to the smaller id, and `rank` starts at 1.

    Rows with a null id, vector or component are dropped. Vectors that share an id are separate
    candidates, and queries that share an id share one ranking. Shorter vectors are zero-padded.
    If either input is empty, so is the result. The job fails if a top-`k` score overflows a long.
    """
    if min(k, shard_rows, leaf_rows, block_queries) < 1:
        raise ValueError("k and all sizes must be positive")
    num_shards = max(1, math.ceil(vectors.count() / shard_rows))
    trees = checkpoint(
        _build_trees(
            _prepare_vectors(vectors, id_col, vector_col, k), num_shards, leaf_rows
        )
    ).rows
    prepared_queries = checkpoint(_prepare_vectors(queries, id_col, vector_col, k))
    num_blocks = max(1, math.ceil(prepared_queries.count / block_queries))

    def search_shards(queries_with_thresholds: DataFrame, shards_sql: str) -> DataFrame:
        query_blocks = (
            queries_with_thresholds.groupBy(
                F.expr(f"pmod(row_key, {num_blocks}) AS block")
            )
            .agg(F.collect_list(F.struct("id", "vector", "floor")).alias("queries"))
            .selectExpr("queries", f"explode({shards_sql}) AS shard")
        )
        joined = spread(query_blocks, "shard").join(
            spread(trees, "shard").hint("merge"), "shard"
        )
        return map_chunks(
            joined,
            "query_id long, vec_id long, score long",
            partial(_search_batch, k=k),
        )

    initial_shard_sql = f"array(block % {num_shards})"
    initial_hits = checkpoint(
        search_shards(
            prepared_queries.rows.withColumn("floor", F.lit(_SENTINEL_SCORE)),
            initial_shard_sql,
        )
    ).rows
    thresholds = initial_hits.groupBy(F.col("query_id").alias("id")).agg(
        F.when(F.count("score") >= k, F.min("score")).alias("floor")
    )
    queries_with_thresholds = prepared_queries.rows.join(
        thresholds, "id", "left"
    ).withColumn("floor", F.coalesce("floor", F.lit(_SENTINEL_SCORE)))
    remaining_hits = search_shards(
        queries_with_thresholds,
        f"array_except(sequence(0L, {num_shards - 1}L), {initial_shard_sql})",
    )
    top_hits = top_per_group(
        initial_hits.union(remaining_hits), "query_id", [F.desc("score"), "vec_id"], k
    )
    overflow_check = F.expr(
        f"assert_true(score IS NOT NULL OR rank_no > {k}, '{_OVERFLOW_MESSAGE}') IS NULL"
    )
    return top_hits.where(overflow_check).selectExpr(
        "query_id", "rank_no AS rank", "vec_id", "score"
    )


def _prepare_vectors(df: DataFrame, id_col: str, vector_col: str, k: int) -> DataFrame:
    """Return (id, vector, row_key), dropping rows that contain nulls.

    Duplicate rows are capped at `k` copies, since no ranking can include more.
    """
    renamed = df.select(F.col(id_col).cast("long"), vector_col).toDF("id", "vector")
    is_floating = dict(renamed.dtypes)["vector"] in ("array<float>", "array<double>")
    cast_vector = F.col("vector").cast(
        "array<double>" if is_floating else "array<long>"
    )
    return (
        renamed.withColumn("vector", cast_vector)
        .where("id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
        .groupBy("id", "vector")
        .count()
        .withColumn("copy", F.expr(f"explode(sequence(1, least(count, {k})))"))
        .selectExpr("id", "vector", "xxhash64(id, vector, copy) AS row_key")
    )


def _to_padded_matrix(lists: pa.Array, width: int | None = None) -> np.ndarray:
    """Convert lists to matrix rows, zero-padded or truncated to `width` (default: longest list).

    Uses Python integers if the difference between two components could overflow a long.
    """
    values, offsets = flatten_list_array(lists)
    if ((values > -(2**62)) & (values < 2**62)).all():
        values = values.astype(np.int64)
    else:
        values = np.array(list(map(int, values.tolist())), object)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lists), max(width or 1, lengths.max())), values.dtype)
    matrix[offsets_to_segment_ids(offsets), concat_ranges(0, lengths)] = values
    return matrix[:, :width]


def _build_trees(vectors: DataFrame, num_shards: int, leaf_rows: int) -> DataFrame:
    def build_shard_trees(batch: pa.RecordBatch) -> Columns:
        shard_ids = batch["shard"].to_numpy()
        offsets = run_offsets(shard_ids)
        trees = [
            Box.build(
                batch["id"][start:end].to_numpy(),
                _to_padded_matrix(batch["vector"][start:end]),
                leaf_rows,
            )
            for start, end in pairwise(offsets)
        ]
        return {
            "shard": shard_ids[offsets[:-1]],
            "tree": list(map(pickle.dumps, trees)),
        }

    sharded = vectors.withColumn("shard", F.expr(f"pmod(row_key, {num_shards})"))
    return map_whole_groups(
        sharded, "shard", "shard long, tree binary", build_shard_trees
    )


def _search_batch(batch: pa.RecordBatch, k: int) -> Columns:
    results = []
    for tree, query_block in zip(batch["tree"], batch["queries"], strict=True):
        root = pickle.loads(tree.as_py())
        ids, vectors, thresholds = query_block.values.flatten()
        queries = _to_padded_matrix(vectors, len(root.low))
        search = TreeSearch(ids.to_numpy(), queries, thresholds.to_numpy(), k).run(root)
        query_ids = np.repeat(ids.to_numpy(), search.found.sum(axis=1))
        results.append(
            [query_ids, search.hits[search.found], search.scores[search.found]]
        )
    query_ids, hit_ids, scores = map(np.concatenate, zip(*results, strict=True))
    return {
        "query_id": query_ids,
        "vec_id": hit_ids,
        "score": _to_nullable_longs(scores),
    }


def _to_nullable_longs(scores: np.ndarray) -> np.ndarray | list[int | None]:
    """Convert scores to nullable longs, raising if any exceeds the int64 maximum.

    Scores below the int64 minimum become null and rank last, as other shards may still have
    better results.
    """
    if scores.dtype != object:
        return scores
    if (scores > _INT64_INFO.max).any():
        raise OverflowError(_OVERFLOW_MESSAGE)
    return [score if score >= _INT64_INFO.min else None for score in scores]
