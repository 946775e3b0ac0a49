"""Window functions over groups that may be too large for one task.

A plain window sorts each group in a single task. `scan_groups` splits large groups into slices of
consecutive rows, evaluates the window per slice, and combines the results using one summary row per
slice. The split points are sampled, which affects only load balancing and never the result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from firmlink.scratch import Snapshot, snapshot

SLICE_ROWS = 16_384
MAX_SPLIT_POINTS = 65_535


@dataclass(frozen=True)
class Scan:
    """A window function decomposed so that it can be computed per slice.

    Attributes:
        within: Evaluates the function over the rows of one slice.
        summary: The per-slice aggregate that other slices need.
        across: Computes a slice's carry value from the summaries of the group's slices.
        combine: Merges the `within` and `across` values; the latter is null in unsplit groups.
    """

    within: Callable[[WindowSpec], Column]
    summary: Column
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> Scan:
    """Return a scan for the cumulative sum up to and including the current row."""
    return Scan(
        within=lambda window: F.sum(value).over(_with_cumulative_frame(window, 0)),
        summary=F.sum(value),
        across=lambda total, window: F.sum(total).over(
            _with_cumulative_frame(window, -1)
        ),
        combine=lambda local_sum, offset: local_sum + F.coalesce(offset, F.lit(0)),
    )


def row_number() -> Scan:
    """Return a scan for the 1-based row number within each group."""
    return running_sum(F.lit(1))


def running_max(column: str) -> Scan:
    """Return a scan for the cumulative maximum up to and including the current row."""
    return Scan(
        within=lambda window: F.max(column).over(_with_cumulative_frame(window, 0)),
        summary=F.max(column),
        across=lambda slice_max, window: F.max(slice_max).over(
            _with_cumulative_frame(window, -1)
        ),
        combine=F.greatest,
    )


def lag_row(*columns: str) -> Scan:
    """Return a scan for the previous row's `columns` as a struct, or null for the first row."""
    value = F.struct(*columns)
    return Scan(
        within=lambda window: F.lag(value).over(window),
        summary=F.max_by(value, "_place"),
        across=lambda last_row, window: F.lag(last_row).over(window),
        combine=F.coalesce,
    )


def lead_row(*columns: str) -> Scan:
    """Return a scan for the next row's `columns` as a struct, or null for the last row."""
    value = F.struct(*columns)
    return Scan(
        within=lambda window: F.lead(value).over(window),
        summary=F.min_by(value, "_place"),
        across=lambda first_row, window: F.lead(first_row).over(window),
        combine=F.coalesce,
    )


def group_sum(value: Column) -> Scan:
    """Return a scan for the sum over the whole group."""
    return Scan(
        within=lambda window: F.sum(value).over(
            _with_cumulative_frame(window, Window.unboundedFollowing)
        ),
        summary=F.sum(value),
        across=lambda total, window: F.sum(total).over(
            _with_cumulative_frame(window, Window.unboundedFollowing)
        ),
        combine=lambda local_sum, group_total: F.coalesce(group_total, local_sum),
    )


def group_size() -> Scan:
    """Return a scan for the row count of the whole group."""
    return group_sum(F.lit(1))


def scan_groups(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    slice_rows: int = SLICE_ROWS,
    **scans: Scan,
) -> DataFrame:
    """Add one column per scan, partitioned by `key` and sorted ascending by `order_by`.

    `order_by` must be unique within a group. Null keys form a group. `df` is read more than once,
    so materialize it first if it is expensive to compute.
    """
    keyed = df.withColumns({"_group": F.struct(*key), "_place": F.struct(*order_by)})
    split_points = _sample_split_points(keyed, slice_rows)
    if not split_points.count:
        group_window = Window.partitionBy(*key).orderBy(*order_by)
        return df.withColumns(
            {name: scan.within(group_window) for name, scan in scans.items()}
        )

    slice_window = Window.partitionBy(*key, "_slice").orderBy(*order_by)
    partial_results = _assign_slices(keyed, split_points, "left").select(
        *df.columns,
        "_slice",
        *(scan.within(slice_window).alias(n) for n, scan in scans.items()),
    )
    # There are fewer than 2 * MAX_SPLIT_POINTS slices, which bounds this window and the broadcast.
    carry_window = Window.partitionBy("_group").orderBy("_slice")
    carry_cols = [
        scan.across(F.col(name), carry_window).alias(name)
        for name, scan in scans.items()
    ]
    carry_values = (
        _assign_slices(keyed, split_points, "inner")
        .groupBy("_group", "_slice")
        .agg(*(scan.summary.alias(name) for name, scan in scans.items()))
        .select("_group", "_slice", F.struct(*carry_cols).alias("_carried"))
    )
    results = [
        scan.combine(F.col(n), F.col("_carried")[n]).alias(n)
        for n, scan in scans.items()
    ]
    return (
        partial_results.withColumn("_group", F.struct(*key))
        .join(F.broadcast(carry_values), ["_group", "_slice"], "left")
        .select(*df.columns, *results)
    )


def paginate(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    item: str,
    page_size: int,
    render: Callable[[str], Column] = F.col,
) -> DataFrame:
    """Paginate each group's `item` values, sorted by `order_by`, as (key, page_no, total, items).

    Pages are numbered from 0 and hold at most `page_size` items; `total` is the group's item count.
    Null items are omitted, and a group with only null items gets one empty page. `render` maps the
    item column to its output value after the shuffle.
    """
    if page_size < 1:
        raise ValueError("a page must hold at least one item")
    has_item = F.isnotnull(item)
    increment = has_item.cast("int")
    numbered = scan_groups(
        df, key, order_by, _number=running_sum(increment), total=group_sum(increment)
    )
    page_no = F.expr(f"greatest(_number - 1, 0) div {page_size}").alias("page_no")
    entry = F.when(has_item, F.struct("_number", render(item).alias("item")))
    items = F.sort_array(F.collect_list(entry))["item"]
    return numbered.groupBy(*key, page_no, "total").agg(items.alias("items"))


def top_per_group(
    df: DataFrame, key: str, order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered by `rank_no`.

    Spark also applies this limit before the shuffle, so large groups need no slicing.
    """
    rank_no = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("rank_no", rank_no).where(F.col("rank_no") <= limit)


def _with_cumulative_frame(window: WindowSpec, frame_end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def _sample_split_points(df: DataFrame, slice_rows: int) -> Snapshot:
    """Sample sorted split points for each large group, at most MAX_SPLIT_POINTS in total.

    One row in `slice_rows` is sampled. A group sampled only once is likely small and is not split.
    """
    sample_hash = F.xxhash64("_group", "_place")
    split_points = (
        df.select("_group", "_place", sample_hash.alias("_draw"))
        .where(F.pmod("_draw", F.lit(slice_rows)) == 0)
        .orderBy("_draw")
        .limit(MAX_SPLIT_POINTS)
        .groupBy("_group")
        .agg(F.sort_array(F.collect_list("_place")).alias("_cuts"))
        .where(F.size("_cuts") > 1)
    )
    return snapshot(split_points, most=F.max(F.size("_cuts")))


def _assign_slices(df: DataFrame, split_points: Snapshot, how: str) -> DataFrame:
    """Add `_slice`, counting the group's split points at or before the row by binary search."""
    sliced = df.join(F.broadcast(split_points.rows), "_group", how).withColumn(
        "_slice", F.lit(0)
    )
    for bit in reversed(range(split_points.totals["most"].bit_length())):
        step = 1 << bit
        next_slice = (
            f"if(get(_cuts, _slice + {step - 1}) <= _place, _slice + {step}, _slice)"
        )
        sliced = sliced.withColumn("_slice", F.expr(next_slice))
    return sliced.drop("_cuts")
