"""Run vectorized Python on the executors over size-bounded Arrow chunks."""

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import suppress
from pathlib import Path
from typing import Any
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from py4j.protocol import Py4JError
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firmlink.filesystem import Location
from firmlink.llm.columns import quoted_col
from firmlink.operators.rows import spread
from firmlink.scratch import Snapshot, new_output_path, snapshot

CHUNK_BYTES = 1 << 20

Columns = Mapping[str, Any]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors via a zip archive in shared storage."""
    package_dir = Path(__file__).parents[1]
    if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = new_output_path(spark, package_dir.name) + ".zip"
    Location(spark, path).write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _shipped_contexts.add(spark.sparkContext)


def checkpoint(
    rows: DataFrame, compression: str | None = None, **aggregates: Column
) -> Snapshot:
    """Write `rows` to shared storage and have Spark clean up their shuffle files immediately."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return snapshot(rows, compression, **aggregates)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
        release_freed_memory(rows.sparkSession)


def release_freed_memory(spark: SparkSession) -> str | None:
    """Trim the driver JVM's native heap and return the diagnostic command's output.

    JIT compilation uses off-heap memory that is otherwise not returned to the OS, so a job with
    many query plans can exceed its container's memory limit. Returns None if the JVM does not
    support the command.
    """
    jvm = spark._jvm
    lang = jvm.java.lang
    management = jvm.javax.management

    def to_java_array(element_type: Any, *items: Any) -> Any:
        java_array = spark.sparkContext._gateway.new_array(element_type, len(items))
        for i, item in enumerate(items):
            java_array[i] = item
        return java_array

    with suppress(Py4JError):
        # The MBean server's implementation class is not public, so call it through its interface.
        methods = lang.Class.forName("javax.management.MBeanServer").getMethods()
        invoke_method = next(
            method for method in methods if method.getName() == "invoke"
        )
        mbean_name = management.ObjectName("com.sun.management:type=DiagnosticCommand")
        args = (
            mbean_name,
            "systemTrimNativeHeap",
            to_java_array(lang.Object),
            to_java_array(lang.String),
        )
        server = lang.management.ManagementFactory.getPlatformMBeanServer()
        return invoke_method.invoke(server, to_java_array(lang.Object, *args))
    return None


def iter_chunks[T: (pa.Array, pa.RecordBatch)](
    rows: T, max_bytes: int = CHUNK_BYTES
) -> Iterator[T]:
    """Yield consecutive non-empty slices of at most `max_bytes`; oversized rows are yielded alone."""
    if len(rows) > 1 and rows.nbytes > max_bytes:
        mid = len(rows) // 2
        yield from iter_chunks(rows.slice(0, mid), max_bytes)
        yield from iter_chunks(rows.slice(mid), max_bytes)
    elif len(rows):
        yield rows


def with_computed(
    rows: DataFrame,
    source: Column,
    schema: str,
    func: Callable[[pa.Array], Columns],
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in `schema` by applying the row-wise `func` to `source` in an Arrow UDF.

    Existing columns with the same names are replaced. Only `source` is serialized to Python.
    """
    ship_library(rows.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @F.arrow_udf(spark_schema)
    def compute_columns(values: pa.Array) -> pa.Array:
        batches = [
            _to_record_batch(func(chunk), arrow_schema)
            for chunk in iter_chunks(values, chunk_bytes)
        ]
        return pa.concat_batches(batches).to_struct_array()

    output_names = {name.lower() for name in spark_schema.names}
    passthrough_cols = [
        quoted_col(name) for name in rows.columns if name.lower() not in output_names
    ]
    return rows.select(*passthrough_cols, F.inline(F.array(compute_columns(source))))


def map_chunks(
    rows: DataFrame,
    schema: str,
    func: Callable[[pa.RecordBatch], Columns],
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to each chunk of `rows` and return a DataFrame with the given `schema`."""
    return _map_arrow_chunks(
        rows,
        schema,
        func,
        lambda batches: (c for b in batches for c in iter_chunks(b, chunk_bytes)),
    )


def map_whole_groups(
    rows: DataFrame,
    key: str,
    schema: str,
    func: Callable[[pa.RecordBatch], Columns],
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Like `map_chunks`, but chunks are sorted by the integer `key` and never split a group.

    Small groups are batched into one call to `func`. The caller must bound the group size.
    """

    def iter_group_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for chunk in (c for batch in batches for c in iter_chunks(batch, chunk_bytes)):
            keys = chunk[key].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            if last_group_start or (pending and pending[-1][key][0].as_py() != keys[0]):
                yield pa.concat_batches([*pending, chunk.slice(0, last_group_start)])
                pending = []
            pending.append(chunk.slice(last_group_start))
        if pending:
            yield pa.concat_batches(pending)

    return _map_arrow_chunks(
        spread(rows, key).sortWithinPartitions(key), schema, func, iter_group_chunks
    )


def _map_arrow_chunks(
    rows: DataFrame, schema: str, func: Callable, rechunk: Callable
) -> DataFrame:
    ship_library(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk(batches):
            yield _to_record_batch(func(chunk), arrow_schema)

    return rows.mapInArrow(map_partition, schema)


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [columns[name] for name in arrow_schema.names], schema=arrow_schema
    )
