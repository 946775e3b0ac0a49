"""Test that overlap counts are consistent across group sizes and need little shuffling."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from firmlink.operators import intervals
from firmlink.operators.intervals import overlap_counts
from firmlink.operators.ordered import SLICE_ROWS
from tests.helpers import create_df, rows, collect_with_shuffle_count

DATE_RANGE_SCHEMA = "key long, item long, first_day date, last_day date"


def generate_two_day_ranges(spark, num_rows, key, day):
    first_day_expr = f"date_add(DATE'2000-01-01', int({day}))"
    return spark.range(0, num_rows, 1, 4).selectExpr(
        f"{key} AS key",
        "id AS item",
        f"{first_day_expr} AS first_day",
        f"{first_day_expr} + 1 AS last_day",
    )


def get_max_rows_per_task(counts_df):
    partition_rows = rows(counts_df, "others", F.spark_partition_id())
    return max(Counter(partition_id for _, partition_id in partition_rows).values())


@pytest.mark.parametrize("slice_rows", [0, 4, 100])
def test_handles_null_duplicate_and_reversed_ranges(spark, monkeypatch, slice_rows):
    monkeypatch.setattr(intervals, "SLICE_ROWS", slice_rows)
    duplicate_cases = [
        (1, 1, 1, 3),
        (1, 1, 1, 3),
        (1, None, 3, 3),
        (1, 2, 3, 5),
        (1, 3, 6, 6),
    ]
    null_date_cases = [
        (2, 4, None, 9),
        (2, 5, 1, None),
        (2, 6, None, None),
        (2, 7, 2, 4),
    ]
    null_key_and_reversed_cases = [
        (None, 8, 1, 3),
        (None, 9, 1, 3),
        (3, 10, 5, 2),
        (3, 11, 1, 9),
        (3, 12, 3, 4),
    ]
    data = [
        (key, item, *(day and date(2020, 1, day) for day in days))
        for key, item, *days in duplicate_cases
        + null_date_cases
        + null_key_and_reversed_cases
    ]
    counts_df = overlap_counts(
        create_df(spark, DATE_RANGE_SCHEMA, data), "key", "others"
    )
    assert counts_df.columns == ["key", "item", "first_day", "last_day", "others"]
    assert rows(counts_df, "item", "others") == [
        (None, 3),
        (1, 3),
        (1, 3),
        (2, 3),
        (3, 0),
        (7, 1),
        (10, -2),
        (11, 2),
        (12, 0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        rows(overlap_counts(create_df(spark, DATE_RANGE_SCHEMA, []), "key", "others"))
        == []
    )


def test_small_groups_are_shuffled_once(brisk):
    ranges_df = generate_two_day_ranges(brisk, 4000, key="id div 40", day="id")
    result, rows_shuffled = collect_with_shuffle_count(
        brisk, lambda: overlap_counts(ranges_df, "key", "others")
    )
    assert [row[-1] for row in result] == [1, *[2] * 38, 1] * 100
    assert rows_shuffled < 1.1 * 4000


def test_large_group_is_split_across_tasks(spark):
    num_rows = 2 * SLICE_ROWS
    ranges_df = generate_two_day_ranges(
        spark, num_rows, key=f"id div {num_rows}", day="id % 64 * 2"
    )
    counts_df = overlap_counts(ranges_df, "key", "others")
    assert rows(counts_df, "others") == [(num_rows // 64 - 1,)] * num_rows
    assert get_max_rows_per_task(counts_df) < num_rows / 3


def test_sweep_parallelism_scales_with_input_size(brisk, monkeypatch):
    monkeypatch.setattr(intervals, "SWEEP_ROWS", 200)
    counts_df = overlap_counts(
        generate_two_day_ranges(brisk, 4000, "id div 2", "id"), "key", "others"
    )
    assert get_max_rows_per_task(counts_df) < 300
