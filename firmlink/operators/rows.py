"""Helpers for deduplicating, combining, reshaping and repartitioning DataFrames."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TASK_ROWS = 1_000_000


def latest_per_key(
    rows: DataFrame, key: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the row with the highest `seq` for each key, preserving its null values.

    `aggregates` add columns or override how existing ones are aggregated. Using an aggregation
    rather than a window combines duplicate keys before the shuffle and allows column pruning.
    """
    latest = {name: F.max_by(name, "seq") for name in rows.columns if name not in key}
    if "seq" in latest:
        latest["seq"] = F.max("seq")
    agg_exprs = [expr.alias(name) for name, expr in (latest | aggregates).items()]
    return rows.groupBy(*key).agg(*agg_exprs) if agg_exprs else rows.distinct()


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def fan_out(*projections: dict[str, Column | str]) -> Column:
    """Return a generator column that expands each input row into one row per projection.

    Unlike a union of projections, this reads the input once. Strings are treated as column names.
    """

    def to_struct(fields: dict[str, Column | str]) -> Column:
        return F.named_struct(
            *(arg for name in fields for arg in (F.lit(name), fields[name]))
        )

    return F.inline(F.array(*map(to_struct, projections)))


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each (src, dst) edge and its reverse, preserving any other columns."""
    other_columns = [name for name in edges.columns if name not in ("src", "dst")]
    endpoints = fan_out({"src": "src", "dst": "dst"}, {"src": "dst", "dst": "src"})
    return edges.select(endpoints, *other_columns)


def with_column_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column through a generator so that downstream filters do not re-evaluate `value`."""
    return rows.withColumn(name, F.explode(F.array(value)))


def spread(rows: DataFrame, *key: str, at_least: int = 1) -> DataFrame:
    """Repartition by an evenly distributed key, for work that is expensive for its input size.

    An explicit partition count stops adaptive query execution from coalescing the partitions.
    The count is the greater of `spark.sql.shuffle.partitions` and `at_least`.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(num_partitions, at_least), *key)


def compute_task_count(row_count: int) -> int:
    """Return the number of tasks needed for `row_count` rows at TASK_ROWS rows per task."""
    return math.ceil(row_count / TASK_ROWS)
