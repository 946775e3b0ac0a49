"""Overlap detection for the date ranges in a group, without an all-pairs comparison.

A range runs from `first_day` to `last_day`, inclusive.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmlink.operators.joins import skew_join, sparse_join
from firmlink.operators.ordered import SLICE_ROWS, running_sum, scan_groups
from firmlink.operators.rows import fan_out, spread
from firmlink.scratch import materialize, snapshot

# Ranges per sweep-line task. A task holds both endpoints of each range in two sorts at once.
SWEEP_ROWS = 100_000


def overlap_counts(ranges: DataFrame, key: str, name: str) -> DataFrame:
    """Add the column `name`, counting the other ranges in the group that overlap each row.

    This counts the ranges that start by the row's last day, minus those that end before its first.
    A group of up to SLICE_ROWS ranges is shuffled once and swept in a single task. Larger groups
    stay distributed and look up both counts by day. `ranges` is read more than once, so materialize
    it first if it is expensive to compute. Rows with a null key or day are dropped.
    """
    keyed = ranges.where(F.isnotnull(key))
    is_large = F.col("_size") > SLICE_ROWS
    sizes = snapshot(
        keyed.groupBy(key).agg(F.count("*").alias("_size")),
        large_groups=F.count_if(is_large),
        other_ranges=F.sum(F.when(~is_large, F.col("_size"))),
    )
    large_keys = sizes.rows.where(is_large).select(key)
    num_large = sizes.totals["large_groups"]
    num_tasks = math.ceil((sizes.totals["other_ranges"] or 0) / SWEEP_ROWS)

    small_groups = sparse_join(keyed, large_keys, key, "left_anti", num_large)
    with_counts = _count_by_sweep_line(
        spread(small_groups, key, at_least=num_tasks), key
    )
    if num_large:
        large_groups = materialize(
            sparse_join(keyed, large_keys, key, "left_semi", num_large)
        )
        with_counts = with_counts.unionByName(_count_by_day(large_groups, key))
    return with_counts.select(*ranges.columns, F.expr("begun - gone - 1").alias(name))


def overlapping_pairs(ranges: DataFrame, key: str, item: str) -> DataFrame:
    """Return (key, earlier, later, first_day, last_day) for each overlapping pair in a group.

    `earlier` and `later` are the two ranges' items, and the days bound their intersection. An item
    may start only one range per day. With ranges numbered in start order, each overlaps exactly the
    later ones that start while it is open, so a sweep line generates only the overlapping pairs.
    """
    events = materialize(ranges).select(key, item, "first_day", "last_day", _ends())
    start_count = running_sum(F.expr("int(NOT closes)"))
    numbered = materialize(
        scan_groups(
            events, [key], ["day", "closes", item, "first_day"], opened=start_count
        )
        .groupBy(key, item, "first_day", "last_day")
        .agg(F.min("opened").alias("number"), F.max("opened").alias("last_partner"))
    )
    earlier = spread(numbered.where("last_partner > number"), key, "number").selectExpr(
        key,
        f"{item} AS earlier",
        "last_day AS earlier_last_day",
        "explode(sequence(number + 1, last_partner)) AS number",
    )
    # Force a sort-merge join: the planner underestimates the exploded side and might broadcast it.
    return skew_join(earlier.hint("merge"), numbered, [key, "number"]).selectExpr(
        key,
        "earlier",
        f"{item} AS later",
        "first_day",
        "least(last_day, earlier_last_day) AS last_day",
    )


def _count_by_sweep_line(ranges: DataFrame, key: str) -> DataFrame:
    """Add `begun` and `gone` as running counts of each group's start and end events."""
    event_window = Window.partitionBy(key).orderBy("day", "closes")
    cumulative_window = event_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_end = F.col("closes")
    # An end event needs the number of preceding starts, and a start event that of preceding ends.
    running_count = F.when(is_end, F.count_if(~is_end).over(cumulative_window))
    running_count = running_count.otherwise(F.count_if(is_end).over(cumulative_window))
    ended_count = F.max(F.when(~is_end, F.col("passed"))).over(
        Window.partitionBy(key, "first_day")
    )
    return (
        ranges.select("*", _ends())
        .withColumn("passed", running_count)
        .withColumn("gone", ended_count)
        .where("closes AND first_day IS NOT NULL AND last_day IS NOT NULL")
        .select(*ranges.columns, F.col("passed").alias("begun"), "gone")
    )


def _count_by_day(ranges: DataFrame, key: str) -> DataFrame:
    """Add `begun` and `gone` as running sums of daily start and end counts."""
    day_window = Window.partitionBy(key).orderBy("day")
    daily_totals = materialize(
        ranges.select(key, _ends())
        .groupBy(key, "day")
        .agg(
            F.expr("count_if(NOT closes) AS opening"),
            F.expr("count_if(closes) AS closing"),
        )
        .select(
            key,
            "day",
            F.sum("opening").over(day_window).alias("begun"),
            (F.sum("closing").over(day_window) - F.col("closing")).alias("gone"),
        )
    )
    result = ranges
    for day, total in (("last_day", "begun"), ("first_day", "gone")):
        result = skew_join(
            result, daily_totals.selectExpr(key, f"day AS {day}", total), [key, day]
        )
    return result


def _ends():
    return fan_out(
        {"day": "first_day", "closes": F.lit(False)},
        {"day": "last_day", "closes": F.lit(True)},
    )
