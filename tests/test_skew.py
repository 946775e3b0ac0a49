"""Test that skew-aware operators return the same results as their standard equivalents."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from firmlink import RecordGraph
from firmlink.operators import ordered
from firmlink.operators.intervals import overlap_counts, overlapping_pairs
from firmlink.operators.joins import skew_join, tiled_join
from firmlink.operators.rows import latest_per_key
from firmlink.plans.inputs import TODAY, Inputs
from firmlink.plans.reports import find_nodes
from tests.helpers import get_executed_plan, create_df, rows


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where key 0 and the null key each hold about a third of the rows."""
    rng = random.Random(0)
    data = [
        (
            rng.choice([0, None, rng.randrange(200)]),
            seq,
            rng.choice([None, rng.randrange(1000)]),
        )
        for seq in rng.sample(range(-5000, 5000), 3000)
    ]
    return create_df(spark, "key long, seq long, value long", data)


@pytest.fixture
def splitting(spark):
    """Return a session with auto-broadcast off and AQE set to split even small skewed partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    return session


@pytest.mark.parametrize("slice_rows", [1, 40, 10**9])
def test_scan_groups_matches_window_functions_for_any_slice_size(skewed, slice_rows):
    scanned_df = ordered.scan_groups(
        skewed,
        ["key"],
        ["seq"],
        slice_rows,
        number=ordered.row_number(),
        greatest=ordered.running_max("value"),
        before=ordered.lag_row("value"),
        after=ordered.lead_row("value"),
        size=ordered.group_size(),
    )
    window = Window.partitionBy("key").orderBy("seq")
    window_funcs = [F.row_number(), F.max("value"), F.lag("value"), F.lead("value")]
    expected_df = skewed.select(
        "seq",
        *(f.over(window) for f in window_funcs),
        F.count("*").over(Window.partitionBy("key")),
    )
    columns = (
        "seq",
        "number",
        "greatest",
        "before.value AS b",
        "after.value AS a",
        "size",
    )
    assert rows(scanned_df.selectExpr(*columns)) == rows(expected_df)


def test_scan_groups_bounds_window_partition_size(skewed):
    size_scan = ordered.group_size()
    slice_size_scan = ordered.Scan(
        size_scan.within,
        size_scan.summary,
        size_scan.across,
        lambda local, total: local,
    )
    scanned_df = ordered.scan_groups(skewed, ["key"], ["seq"], 20, seen=slice_size_scan)
    assert scanned_df.agg(F.max("seen")).first()[0] < 200


def test_scan_groups_shuffles_rows_once(splitting):
    df = splitting.range(2000).selectExpr("id % 2 AS key", "id AS seq")
    plan = get_executed_plan(
        ordered.scan_groups(df, ["key"], ["seq"], 50, number=ordered.row_number())
    )
    assert "_slice" in plan and "SortMergeJoin" not in plan


def test_paginate_returns_all_non_null_items_in_order(skewed):
    items_by_key = {}
    for key, _, value in sorted(rows(skewed), key=lambda row: row[1]):
        items_by_key.setdefault(key, []).extend([] if value is None else [value])
    expected = {
        (key, start // 100): (len(items), items[start : start + 100])
        for key, items in items_by_key.items()
        for start in range(0, max(len(items), 1), 100)
    }
    pages = rows(ordered.paginate(skewed, ["key"], ["seq"], "value", 100))
    assert {
        (key, page): (total, items) for key, page, total, items in pages
    } == expected
    assert len(pages) == len(expected)


def test_latest_per_key_preserves_nulls_and_uses_partial_aggregation(skewed):
    latest_df = latest_per_key(skewed, ["key"])
    expected = {row[0]: row for row in sorted(rows(skewed), key=lambda row: row[1])}
    assert set(rows(latest_df)) == set(expected.values())
    assert "partial_max_by" in get_executed_plan(latest_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_standard_join(spark, skewed, how):
    names_df = create_df(
        spark, "key long, name string", [(0, "a"), (0, "b"), (7, "c"), (None, "d")]
    )
    assert rows(skew_join(skewed, names_df, "key", how)) == rows(
        skewed.join(names_df, "key", how)
    )


def test_skew_join_splits_hot_key_when_standard_join_does_not(splitting):
    facts_df = splitting.range(0, 100_000, 1, 8).selectExpr(
        "if(id % 10 = 0, id, 0) AS key", "id AS value"
    )
    lookup_df = splitting.range(1000).groupBy(F.expr("id div 2").alias("key")).count()

    def get_aggregation_plan(joined_df):
        return get_executed_plan(
            joined_df.groupBy("key").agg(F.sum("value"), F.max("count"))
        )

    assert "skew=true" not in get_aggregation_plan(facts_df.join(lookup_df, "key"))
    assert "skew=true" in get_aggregation_plan(skew_join(facts_df, lookup_df, "key"))
    chained_df = skew_join(
        skew_join(facts_df, lookup_df, "key", "left_semi"), lookup_df, "key", "left"
    )
    assert get_aggregation_plan(chained_df).count("skew=true") == 2


def test_tiled_join_matches_standard_join(skewed):
    right_df = skewed.where("seq % 40 = 0").selectExpr("key", "seq AS other")
    assert rows(tiled_join(skewed, right_df, "key", tile_rows=50)) == rows(
        skewed.join(right_df, "key")
    )


def test_company_filter_is_pushed_down_to_job_and_company_scans(spark, small_dir):
    jobs_df = Inputs(spark, small_dir).graph().jobs.where("company_id = 5")
    assert (
        jobs_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("EqualTo(company_id,5)")
        == 2
    )


def test_jobs_join_splits_skewed_company_partition(splitting):
    splitting.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    companies_df = splitting.range(1000).selectExpr("id AS seq", "id AS company_id")
    employments_df = splitting.range(0, 100_000, 1, 8).selectExpr(
        *("id AS seq", "id AS person_id", "if(id % 10 = 0, id % 999, 0) AS company_id"),
        *("string(NULL) AS start_date", "string(NULL) AS end_date"),
    )
    jobs_df = RecordGraph(companies_df, None, employments_df, TODAY).jobs
    assert "skew=true" in get_executed_plan(
        jobs_df.groupBy("company_id").agg(F.max("person_id"))
    )


def test_find_nodes_filters_to_candidates_before_shuffle(spark, small_dir):
    plan_lines = get_executed_plan(find_nodes(spark, small_dir)).splitlines()
    (scan_index,) = (
        n for n, line in enumerate(plan_lines) if "employments.parquet" in line
    )
    joins_and_exchanges = [
        line for line in plan_lines[:scan_index] if "Join" in line or "Exchange" in line
    ]
    assert (
        "BroadcastHashJoin" in joins_and_exchanges[-1]
        and "LeftSemi" in joins_and_exchanges[-1]
    )


def test_overlaps_match_brute_force_comparison(spark):
    rng = random.Random(1)
    start_dates = [date(2020, 1, 1) + timedelta(rng.randrange(60)) for _ in range(120)]
    data = [
        (rng.randrange(3), n, day, day + timedelta(rng.randrange(6)))
        for n, day in enumerate(start_dates)
    ]
    ranges_df = create_df(
        spark, "key long, item long, first_day date, last_day date", data
    )
    expected_pairs = [
        (a[0], a[1], b[1], b[2], min(a[3], b[3]))
        for a, b in combinations(sorted(data, key=lambda row: (row[2], row[1])), 2)
        if a[0] == b[0] and b[2] <= a[3]
    ]
    assert rows(overlapping_pairs(ranges_df, "key", "item")) == sorted(expected_pairs)
    expected_counts = Counter(item for pair in expected_pairs for item in pair[1:3])
    actual_counts = rows(overlap_counts(ranges_df, "key", "others"), "item", "others")
    assert actual_counts == [(item, expected_counts[item]) for item in range(len(data))]
