"""Tests for shuffle volume, output size and partition skew. All names and records are synthetic."""

import gzip
import json
import random
from collections import Counter
from datetime import date
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from firmlink import tables
from firmlink.analysis.quality import detect_edge_drift, find_orphan_records
from firmlink.learning.duplicates import repoint_edges
from firmlink.learning.next_employer import predict_next_employer
from firmlink.loading.batch import build_graph, update_graph
from firmlink.loading.export import export_json
from firmlink.model import COMPANY, InputError
from firmlink.operators import joins
from firmlink.operators.communities import detect_communities
from firmlink.operators.similarity import NUM_BANDS, find_similar_texts
from firmlink.sources.files import read_files, read_records
from firmlink.sources.store import Store, Table
from tests.helpers import (
    create_df,
    rows,
    collect_with_shuffle_count,
    collect_stage_metrics,
)
from tests.story import EVENING, MORNING, company


@pytest.fixture
def large(spark):
    """Return a session that mimics large-table plans: no auto-broadcast or partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("words", [1, joins.FILTER_WORDS])
def test_sparse_join_matches_join_regardless_of_filter_saturation(
    spark, monkeypatch, how, words
):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    left = spark.range(-300, 300).selectExpr(
        "nullif(id div 2, 7) AS key", "id AS value"
    )
    right = spark.range(-40, 40).selectExpr(
        "int(nullif(id div 2 * 5, 10)) AS key", "id AS other"
    )
    assert rows(joins.sparse_join(left, right, "key", how)) == rows(
        left.join(right, "key", how)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("words", [79, 80])
def test_sparse_join_broadcasts_only_if_keys_fit_filter_size(
    large, monkeypatch, how, words
):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    left = large.range(-300, 300).selectExpr(
        "nullif(id div 2, 7) AS key", "id AS value"
    )
    right = large.range(-40, 40).selectExpr(
        "int(nullif(id div 2 * 5, 10)) AS key", "id AS other"
    )
    actual, shuffled_rows = collect_with_shuffle_count(
        large, lambda: joins.sparse_join(left, right, "key", how, 80)
    )
    assert actual == rows(left.join(right, "key", how))
    assert (shuffled_rows == 0) == (words == 80)


def test_skewed_bucket_does_not_reshuffle_other_texts(large):
    names = large.range(2000).selectExpr(
        "md5(string(id % 1999)) || if(id = 0, 'x', '')"
    )
    actual, shuffled_rows = collect_with_shuffle_count(
        large, lambda: find_similar_texts(names, crowded_bucket=1)
    )
    assert [a + "x" == b for a, b, _ in actual] == [True]
    assert shuffled_rows < 3.5 * NUM_BANDS * 2000


def test_repoint_edges_shuffles_only_edges_of_merged_companies(large):
    edge_type_expr = "if(id < 3, 'ACQUIRED', 'WORKS_AT') AS edge_type"
    edges = large.range(5000).selectExpr(
        edge_type_expr, "id AS src_id", "id % 1000 AS dst_id"
    )
    resolved = large.range(1000).selectExpr(
        "id AS company_id", "if(id = 1, 0, id) AS canonical_id"
    )
    actual, shuffled_rows = collect_with_shuffle_count(
        large, lambda: repoint_edges(edges, resolved)
    )
    repointed = [
        ("ACQUIRED", 0, 0, 1),
        *(("WORKS_AT", n, 0, 1) for n in range(1001, 5000, 1000)),
    ]
    assert len(actual) == 4999 and [edge for edge in actual if edge[3]] == repointed
    assert shuffled_rows < 1.5 * 5000


def test_many_small_files_are_read_by_few_tasks(spark, tmp_path):
    slots = max(spark.sparkContext.defaultParallelism, 8)
    for file_id in range(128 * slots):
        (tmp_path / f"{file_id:06d}.json").write_text(f"[{file_id}]")
    files = read_files(spark, str(tmp_path), "companies")
    actual = []
    stages = collect_stage_metrics(
        spark, lambda: actual.extend(rows(files, "file_id", "payload"))
    )
    assert dict(actual) == {
        file_id: b"[%d]" % file_id for file_id in range(128 * slots)
    }
    assert max(stage.numTasks() for stage in stages) <= 2 * slots


def companies(spark, *ids):
    data = [(key, key, f"Works {key}", 1) for key in ids]
    return create_df(
        spark, "seq long, company_id long, company_name string, headcount long", data
    )


def test_gzip_export_preserves_lines_and_reduces_size(spark, tmp_path):
    graph = build_graph(spark, str(tmp_path / "graph"), companies(spark, *range(500)))
    export_json(graph, str(tmp_path / "plain"))
    export_json(graph, str(tmp_path / "packed"), "gzip")
    uncompressed, compressed = (
        b"".join(file.read_bytes() for file in (tmp_path / name).glob("part-*"))
        for name in ("plain", "packed")
    )
    assert sorted(gzip.decompress(compressed).splitlines()) == sorted(
        uncompressed.splitlines()
    )
    assert 5 * len(compressed) < len(uncompressed)


def test_mixed_gzip_and_uncompressed_files_are_read_in_order(spark, tmp_path):
    contents = [
        json.dumps([company(n, "Söhne")], ensure_ascii=False).encode() for n in range(3)
    ]
    (tmp_path / "a.json").write_bytes(contents[0])
    (tmp_path / "b.json.gz").write_bytes(gzip.compress(contents[1]))
    (tmp_path / "c-not-packed.gz").write_bytes(contents[2])
    records = read_records(spark, str(tmp_path), COMPANY)
    actual = rows(records, "seq.file_id", "company_id", "company_name")
    assert actual == [(n, n, "Söhne") for n in range(3)]


def test_corrupt_gzip_file_fails_load(spark, tmp_path):
    compressed = gzip.compress(
        json.dumps([company(n, "Works") for n in range(50)]).encode()
    )
    (tmp_path / "a.json.gz").write_bytes(compressed)
    # Deliberately truncate this file to simulate corruption.
    (tmp_path / "b.json.gz").write_bytes(compressed[:-30])
    with pytest.raises(InputError, match="b.json.gz: invalid_json"):
        read_records(spark, str(tmp_path), COMPANY)


def test_lookup_does_not_shuffle_unmatched_stored_rows(large, tmp_path):
    store = Store(large, str(tmp_path))
    table = Table("items", ("id",))
    with store.commit() as commit:
        commit.merge(table, large.range(5000).withColumn("seq", F.lit(1)))
    lookup_keys = large.range(0, 6000, 1000)
    actual, shuffled_rows = collect_with_shuffle_count(
        large, lambda: store.read(table, matching=lookup_keys)
    )
    assert actual == [(key, 1) for key in range(0, 5000, 1000)]
    assert shuffled_rows < 100


def test_merge_on_read_of_large_table_bounds_rows_per_task(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("firmlink.operators.rows.TASK_ROWS", 250)
    store = Store(spark, str(tmp_path))
    table = Table("items", ("id",))
    for seq, keys in enumerate(
        [spark.range(0, 4000, 1, 1), spark.range(3500, 4500, 1, 1)]
    ):
        with store.commit() as commit:
            commit.merge(table, keys.withColumn("seq", F.lit(seq)))
    merged_df = store.read(table).select("id", "seq", F.spark_partition_id())
    actual = []
    stages = collect_stage_metrics(spark, lambda: actual.extend(rows(merged_df)))
    assert [row[:2] for row in actual] == [
        (key, int(key >= 3500)) for key in range(4500)
    ]
    assert {
        stage.peakExecutionMemory() for stage in stages if stage.inputRecords()
    } == {0}
    assert max(Counter(partition_id for *_, partition_id in actual).values()) < 300


def make_employment_records(spark, start_id=0):
    """Return 4,000 skewed employment records: the first at company 9, the rest at company 1."""
    return spark.range(start_id, start_id + 4000).selectExpr(
        *("id AS seq", f"if(id = {start_id}, 9L, 1L) AS company_id", "id AS person_id"),
        *(
            "'Cook' AS employment_title",
            "'2020-01-01' AS start_date",
            "string(NULL) AS end_date",
        ),
    )


def test_orphan_detection_does_not_shuffle_records_of_known_companies(large):
    acquisitions = create_df(
        large, "seq long, parent_company_id long, acquired_company_id long", [(5, 1, 8)]
    )
    orphans = find_orphan_records(
        companies(large, 1), acquisitions, make_employment_records(large)
    ).drop("record")
    actual, shuffled_rows = collect_with_shuffle_count(large, lambda: orphans)
    assert actual == [
        ("acquisitions", 5, "unknown_acquired", 8),
        ("employments", 0, "unknown_employer", 9),
    ]
    assert shuffled_rows < 400


def test_community_detection_has_bounded_shuffle_volume(brisk):
    rng = random.Random(5)
    pairs = combinations(range(120), 2)
    edges = [
        (a, b, 1)
        for a, b in pairs
        if rng.random() < (0.6 if a // 6 == b // 6 else 0.04)
    ]
    edges_df = create_df(brisk, "src long, dst long, weight long", edges)
    actual, shuffled_rows = collect_with_shuffle_count(
        brisk, lambda: detect_communities(edges_df, tolerance=0.05)
    )
    assert {node for node, _ in actual} == {node for edge in edges for node in edge[:2]}
    assert shuffled_rows < 35 * len(edges)


def test_employer_predictions_are_shuffled_only_once(large):
    rng = random.Random(2)
    careers = [rng.sample(range(40), 3) for _ in range(1000)] + [list(range(35))]
    employments = [
        (person, employer, "2020-01-01")
        for person, career in enumerate(careers)
        for employer in career
    ]
    employments_df = create_df(
        large, "person_id long, company_id long, start_date string", employments
    )
    companies_df = large.range(40).toDF("company_id")
    actual, shuffled_rows = collect_with_shuffle_count(
        large,
        lambda: predict_next_employer(companies_df, employments_df, date(2022, 1, 1)),
    )
    assert len(actual) == 5 * len(careers)
    assert {employer for person, _, employer in actual if person == 1000} == set(
        range(35, 40)
    )
    assert shuffled_rows < 25 * len(employments)


def max_partition_fraction(df, partition_col):
    sizes = [size for (size,) in rows(df.groupBy(partition_col).count(), "count")]
    return max(sizes) / sum(sizes)


def test_rebuild_spreads_skewed_employer_across_partitions(large, tmp_path):
    graph = build_graph(
        large,
        str(tmp_path),
        companies(large, 1),
        None,
        make_employment_records(large),
        MORNING,
    )
    assert max_partition_fraction(graph.derived_edges, F.spark_partition_id()) < 0.25
    graph = update_graph(large, str(tmp_path), companies(large, 9), now=EVENING)
    assert rows(detect_edge_drift(graph)) == [("WORKS_AT", 0, 9, "missing")]


def max_new_edge_file_fraction(graph):
    latest_edges = graph.store.spark.read.parquet(graph.store.paths(tables.EDGES)[-1])
    return max_partition_fraction(latest_edges, F.input_file_name())


def test_update_spreads_edges_of_existing_employer_across_files(large, tmp_path):
    build_graph(
        large,
        str(tmp_path),
        companies(large, 1),
        None,
        make_employment_records(large),
        MORNING,
    )
    graph = update_graph(
        large,
        str(tmp_path),
        employments=make_employment_records(large, 3000),
        now=EVENING,
    )
    assert max_new_edge_file_fraction(graph) < 0.25
    assert rows(graph.edges, "src_id", "dst_id") == [
        (person, 1) for person in range(1, 7000)
    ]


def test_load_computes_edges_and_unknown_companies_only_once(large, tmp_path):
    base_dir = str(tmp_path)
    companies(large, 1).write.parquet(f"{base_dir}/companies")
    make_employment_records(large).write.parquet(f"{base_dir}/staff")
    companies_df, employments_df = (
        large.read.parquet(f"{base_dir}/{name}") for name in ("companies", "staff")
    )
    stages = collect_stage_metrics(
        large,
        lambda: build_graph(
            large, f"{base_dir}/graph", companies_df, None, employments_df
        ),
    )
    # Records are scanned for rejects, persons and stints; stints for employers and edges.
    assert sum(stage.inputRecords() for stage in stages) < 6.5 * 4000
    shuffle_rows_written = sum(stage.shuffleWriteRecords() for stage in stages)
    assert sum(stage.shuffleReadRecords() for stage in stages) <= shuffle_rows_written


@pytest.mark.parametrize("words", [1, joins.FILTER_WORDS])
def test_edges_to_unknown_companies_are_held_regardless_of_filter_size(
    large, tmp_path, monkeypatch, words
):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    id_pairs = [(1, 1), (1, 1), (8, 2), (8, 2), (9, 1), (None, 3), (9, None)]
    ids_df = create_df(
        large,
        "seq long, company_id long, person_id long",
        [(0, *pair) for pair in id_pairs],
    )
    employments_df = ids_df.selectExpr(
        "*", "'' AS start_date", "string(NULL) AS end_date"
    )
    graph = build_graph(
        large, str(tmp_path), companies(large, 1), None, employments_df, MORNING
    )
    stored_edges = rows(graph.store.read(tables.EDGES), "src_id", "dst_id", "held")
    assert stored_edges == [(1, 1, False), (1, 9, True), (2, 8, True)]


def test_edge_derivation_task_count_scales_with_input_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("firmlink.operators.rows.TASK_ROWS", 250)
    graph = build_graph(
        spark,
        str(tmp_path),
        companies(spark, 1),
        None,
        make_employment_records(spark),
        MORNING,
    )
    assert max_new_edge_file_fraction(graph) < 320 / 4000
    assert rows(graph.edges, "src_id", "dst_id") == [
        (person, 1) for person in range(1, 4000)
    ]
