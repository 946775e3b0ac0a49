"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss. Unlike `DataFrame.checkpoint`, it also gives the
planner accurate size statistics, so downstream joins broadcast it only if it is actually small.
"""

import re
import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from dataclasses import dataclass
from functools import cache
from typing import Any
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from firmlink.filesystem import Location

_PROCESS_ID = uuid4().hex
_scoped_paths: ContextVar[list[str] | None] = ContextVar("made_in_block", default=None)


@dataclass(frozen=True)
class Snapshot:
    """A materialized DataFrame with aggregate metrics observed during the write."""

    rows: DataFrame
    count: int
    totals: dict[str, Any]
    path: str

    def discard(self) -> None:
        """Delete the table. Call this only when nothing still needs to read it."""
        Location(self.rows.sparkSession, self.path).remove()

    def replaced_by(self, rows: DataFrame, **totals: Column) -> "Snapshot":
        """Snapshot the next iteration's state, then delete this table."""
        next_snapshot = snapshot(rows, **totals)
        self.discard()
        return next_snapshot


def discard(snapshots: Iterable[Snapshot]) -> None:
    for table in snapshots:
        table.discard()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names. Only a local session may go without it."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _create_local_temp_folder()


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory for output with no explicit destination."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid4().hex}"


def write_table(
    rows: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    """Write `rows` as Parquet to a new directory and read them back."""
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to an intermediate table and read them back, truncating their lineage.

    The table is deleted when the enclosing `temporary_tables` block exits, or else at process exit.
    """
    return write_table(rows, _new_intermediate_path(rows.sparkSession))


def snapshot(
    rows: DataFrame, compression: str | None = None, **totals: Column
) -> Snapshot:
    """Materialize `rows`, computing the row count and the given aggregates in the same job."""
    observation = Observation()
    agg_exprs = [expr.alias(name) for name, expr in totals.items()]
    path = _new_intermediate_path(rows.sparkSession)
    observed_df = rows.observe(observation, F.expr("count(*) AS _rows"), *agg_exprs)
    materialized_df = write_table(observed_df, path, compression)
    metrics = dict(observation.get)
    return Snapshot(materialized_df, metrics.pop("_rows"), metrics, path)


@contextmanager
def temporary_tables(spark: SparkSession, keep_last: bool = False) -> Iterator[None]:
    """Delete the tables materialized within the block when it exits.

    With `keep_last`, the last table is kept as the result and takes the enclosing scope's lifetime.
    """
    outer_paths = _scoped_paths.get()
    created_paths = []
    token = _scoped_paths.set(created_paths)
    try:
        yield
        if keep_last:
            result_path = created_paths.pop()
            if outer_paths is not None:
                outer_paths.append(result_path)
    finally:
        _scoped_paths.reset(token)
        for path in created_paths:
            Location(spark, path).remove()


def run_concurrently(spark: SparkSession, func: Callable, items: Iterable) -> list:
    """Apply `func` to each item in a thread pool so that their Spark jobs run concurrently."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


@cache
def _create_local_temp_folder() -> str:
    return "file:" + tempfile.mkdtemp(prefix="firmlink-")


def _new_intermediate_path(spark: SparkSession) -> str:
    """Return a unique path in a per-process subdirectory that is deleted at process exit."""
    process_dir = f"{get_shared_folder(spark)}/intermediate-{_PROCESS_ID}"
    Location(spark, process_dir).create_until_exit()
    path = f"{process_dir}/{uuid4().hex}"
    if (created_paths := _scoped_paths.get()) is not None:
        created_paths.append(path)
    return path
