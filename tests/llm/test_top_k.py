"""Test tree-based top-k inner product search against a brute-force ranking."""

import math

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from firmlink.llm import definitions, queries
from firmlink.llm.top_k import Box, TreeSearch, top_inner_products
from tests.helpers import create_df, rows
from tests.llm import plain
from tests.sql_check import assert_matches_statement

VECTORS_SCHEMA = "vec_id long, vector array<long>"


@pytest.mark.parametrize(
    "spread", [2, 300, 10**9], ids=["many ties", "usual", "beyond doubles"]
)
def test_sharded_search_matches_brute_force(spark, spread):
    components = np.random.default_rng(0).integers(-spread, spread, (400, 5)).tolist()
    data = list(enumerate(components + components[:1] * 200, -100))
    vectors = create_df(spark, VECTORS_SCHEMA, data)
    query_vectors = create_df(spark, VECTORS_SCHEMA, data[::7])
    result = top_inner_products(
        vectors, query_vectors, 4, shard_rows=90, leaf_rows=4, block_queries=16
    )
    assert rows(result) == plain.top_inner_products(data, data[::7], 4)


def test_bounding_boxes_prune_most_vectors_and_high_threshold_prunes_all():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-999, 999, (20_000, 3))
    query_vectors = rng.integers(-999, 999, (10, 3))
    tree = Box.build(np.arange(20_000), vectors, leaf_rows=16)
    query_ids = np.arange(-10, 0)
    search = TreeSearch(query_ids, query_vectors, np.full(10, -(10**12)), k=3).run(tree)
    assert (search.scores == np.sort(query_vectors @ vectors.T)[:, :-4:-1]).all()
    assert search.compared < 0.02 * len(query_vectors) * len(vectors)

    pruned_search = TreeSearch(query_ids, query_vectors, np.full(10, 10**7), k=3).run(
        tree
    )
    assert pruned_search.compared == 0 and not pruned_search.found.any()


def test_excludes_only_rows_with_nulls(spark):
    valid_rows = [
        (1, [2, 1]),
        (2, [3]),
        (3, []),
        (4, [1, 5, 9]),
        (7, [2**61, 0]),
        (2, [0, 9]),
    ]
    valid_rows += [(1, [2, 1])] * 7
    null_rows = [(None, [9, 9]), (5, None), (6, [9, None])]
    data = [(*row, "own", "own") for row in valid_rows + null_rows]
    vectors = create_df(spark, f"{VECTORS_SCHEMA}, score string, id string", data)
    expected = plain.top_inner_products(valid_rows, valid_rows, 5)
    assert rows(top_inner_products(vectors, vectors, 5)) == expected


@pytest.mark.parametrize("component", [2**62, -(2**62) - 1])
def test_raises_when_top_k_score_overflows(spark, component):
    vectors = create_df(spark, VECTORS_SCHEMA, [(1, [2, 1]), (7, [component, 0])])
    with pytest.raises(Exception, match="overflows a long"):
        top_inner_products(vectors, vectors, 5).collect()


def test_allows_int64_boundary_scores_and_ignores_overflow_outside_top_k(spark):
    data = [
        (1, [2, 1]),
        (2, [2**62, -1]),
        (3, [-(2**62), 0]),
        (4, [-(2**63), 0]),
        (5, [1, 1]),
    ]
    vectors = create_df(spark, VECTORS_SCHEMA, data)
    result = top_inner_products(
        vectors, vectors.where("vec_id = 1"), 3, shard_rows=3, leaf_rows=1
    )
    assert rows(result) == [(1, 1, 2, 2**63 - 1), (1, 2, 5, 3), (1, 3, 3, -(2**63))]


def test_job_matches_sql_definition_on_large_values_and_duplicate_ids(spark, tmp_path):
    data = [
        (0, [1, 1, 0]),
        (0, [0, 3, 0]),
        (1, [2.0**30, 0, 0]),
        (2, [1, 2, 0]),
        (2, [2, 2, 0]),
    ]
    ids, vectors = zip(*data, (50, [0, 1, 2.0**100]), (3, [-1, 0, 0]), strict=True)
    table = pa.table(
        {"vec_id": ids, "embedding": pa.array(vectors, pa.list_(pa.float32()))}
    )
    pq.write_table(table, tmp_path / "embeddings.parquet")
    expected = (
        duckdb.connect()
        .register("embeddings", table)
        .execute(definitions.NEAREST_VECTORS)
    )
    assert rows(queries.nearest_vectors(spark, str(tmp_path))) == sorted(
        expected.fetchall()
    )


def test_empty_input_or_self_match_returns_no_rows(spark):
    single_df = create_df(spark, VECTORS_SCHEMA, [(1, [1])])
    empty_df = create_df(spark, VECTORS_SCHEMA, [])
    for vectors, query_vectors in (
        (empty_df, single_df),
        (single_df, empty_df),
        (single_df, single_df),
    ):
        assert top_inner_products(vectors, query_vectors, 5).isEmpty()


def test_job_matches_sql_definition(spark, medium_dir):
    result = queries.nearest_vectors(spark, medium_dir).toArrow()
    assert_matches_statement(result, definitions.NEAREST_VECTORS, medium_dir)


def test_job_rounds_down_and_excludes_non_finite_embeddings(spark, tmp_path):
    invalid_embeddings = [[math.nan, 1], [math.inf, 1], [-math.inf, 1], [None, 1], None]
    embeddings = pa.array(
        [[1, 1], [-0.001, 0.5], *invalid_embeddings], pa.list_(pa.float32())
    )
    table = pa.table(
        {"vec_id": [0, 1, 50, 100, 150, 200, 250], "embedding": embeddings}
    )
    pq.write_table(table, tmp_path / "embeddings.parquet")
    assert rows(queries.nearest_vectors(spark, str(tmp_path))) == [
        (0, 1, 1, 256 * (128 - 1))
    ]
