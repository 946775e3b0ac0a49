"""Helpers to build small DataFrames and speed up tests by running Spark jobs concurrently."""

from collections.abc import Callable, Hashable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.sql_check import collect_normalized_rows, sortable


def create_df(spark: SparkSession, schema: str, data: Iterable[tuple]) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in data]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    selected_df = df.select(*columns) if columns else df
    return sorted(collect_normalized_rows(selected_df.toArrow()), key=sortable)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run `action` and return its per-stage metrics. No other jobs may run concurrently."""
    jvm_context = spark.sparkContext._jsc.sc()
    first_job_id = jvm_context.dagScheduler().nextJobId()
    action()
    jvm_context.listenerBus().waitUntilEmpty()
    job_ids = range(first_job_id, jvm_context.dagScheduler().nextJobId())
    tracker = spark.sparkContext.statusTracker()
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [
        jvm_context.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
    ]


def count_input_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the rows that `action` reads from files. No other jobs may run concurrently."""
    return sum(stage.inputRecords() for stage in collect_stage_metrics(spark, action))


def collect_with_shuffle_count(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> tuple[list[tuple], int]:
    """Run `job` and return its sorted rows and the number of shuffle records written."""
    result_rows = []
    stages = collect_stage_metrics(spark, lambda: result_rows.extend(rows(job())))
    return result_rows, sum(stage.shuffleWriteRecords() for stage in stages)


def run_all(action: Callable, cases: Iterable[Hashable]) -> dict[Hashable, Future]:
    """Run cases concurrently and return completed futures. `result()` re-raises any failure."""
    with ThreadPoolExecutor(6) as pool:
        return {case: pool.submit(action, case) for case in cases}
