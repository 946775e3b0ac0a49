"""Merge-on-read Parquet table store with atomic multi-table commits.

Parquet has no MERGE, and rewriting a large table for every small change would dominate the cost of
a load. A commit therefore writes only its own rows, as a new part of each table, and then lists the
parts in a versioned manifest. Reads merge a table's parts by key. A commit is invisible to readers
until its manifest is published, so a failed job leaves the tables consistent.
"""

import json
import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from typing import Any
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firmlink.filesystem import Location
from firmlink.model import InputError
from firmlink.operators.joins import sparse_join
from firmlink.operators.rows import latest_per_key, spread, compute_task_count
from firmlink.scratch import run_concurrently

BUCKET_ROWS = 1_000_000
MAX_BUCKETS = 65_536
PARALLEL_WRITES = 8

# Bucket for rows added since the table was last compacted.
_MIXED_BUCKET = -1


class ConcurrentCommitError(RuntimeError):
    """Raised when another job commits first. No changes were applied, so it is safe to retry."""


@dataclass(frozen=True)
class Table:
    """Merge rules and physical layout of a stored table.

    Attributes:
        name: Table name, also used as its directory name.
        key: Merge key columns. A table without a key is append-only.
        rules: SQL aggregate per column. Other columns come from the row with the highest `seq`.
        label: Node label, if this is a node table.
        partitioned_by: Partition columns of each part.
        looked_up_by: Lookup column that `Store.compact` hashes to bucket the table.
    """

    name: str
    key: tuple[str, ...] = ()
    rules: dict[str, str] = field(default_factory=dict)
    label: str | None = None
    partitioned_by: tuple[str, ...] = ()
    looked_up_by: str | None = None

    def combine(self, df: DataFrame) -> DataFrame:
        if not self.key:
            return df
        agg_exprs = {column: F.expr(rule) for column, rule in self.rules.items()}
        return latest_per_key(df, self.key, **agg_exprs)


@dataclass(frozen=True)
class _Listing:
    """Manifest entry for a table, including its parts (oldest first) and their row counts."""

    table: Table
    schema: StructType
    parts: tuple[str, ...] = ()
    buckets: int = 1
    row_counts: dict[str, int] = field(default_factory=dict)

    def to_json(self) -> dict:
        return vars(self) | {
            "table": asdict(self.table),
            "schema": self.schema.jsonValue(),
        }

    @classmethod
    def from_json(cls, entry: dict) -> "_Listing":
        table_kwargs = {
            k: tuple(v) if isinstance(v, list) else v for k, v in entry["table"].items()
        }
        schema = StructType.fromJson(entry["schema"])
        row_counts = entry.get("row_counts", {})
        return cls(
            Table(**table_kwargs),
            schema,
            tuple(entry["parts"]),
            entry["buckets"],
            row_counts,
        )

    def bucket(self) -> Column:
        column = self.schema[self.table.looked_up_by]
        return F.pmod(
            F.xxhash64(F.col(column.name).cast(column.dataType)), F.lit(self.buckets)
        )

    def scan(
        self, store: "Store", parts: Sequence[str], keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Read the given parts, pruning buckets by `keys_df` where possible."""
        table_path = f"{store.folder}/{self.table.name}"
        reader = store.spark.read.schema(self.schema).option("basePath", table_path)
        df = reader.parquet(*(f"{table_path}/{part}" for part in parts))
        if (
            keys_df is not None
            and self.buckets > 1
            and self.table.looked_up_by in keys_df.columns
        ):
            buckets_df = keys_df.select(
                F.explode(F.array(self.bucket(), F.lit(_MIXED_BUCKET))).alias("_bucket")
            )
            # Dynamic partition pruning requires the other join side to be broadcast and filtered.
            buckets_df = buckets_df.where(F.col("_bucket") >= _MIXED_BUCKET).distinct()
            df = df.join(F.broadcast(buckets_df), "_bucket", "left_semi")
        return df.select(*self.schema.names)

    def row_count(self, store: "Store") -> int:
        """Return the total row count, scanning only parts that have no recorded count."""
        uncounted_parts = [part for part in self.parts if part not in self.row_counts]
        scanned_count = (
            self.scan(store, uncounted_parts).count() if uncounted_parts else 0
        )
        return sum(self.row_counts.values()) + scanned_count


class Store:
    """The tables in `folder`, as of the latest commit when the store was opened."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._open(0)
        self.refresh()

    def refresh(self) -> None:
        """Advance to the latest commit. Versions are contiguous, so binary search can find it."""

        def is_past_latest(step: int) -> bool:
            return not self._manifest(self.version + step).exists()

        step = 1
        while not is_past_latest(step):
            step *= 2
        if versions_behind := bisect_left(range(1, step), True, key=is_past_latest):
            self._open(self.version + versions_behind)

    def __contains__(self, table: Table) -> bool:
        return table.name in self._listings

    def tables(self) -> list[Table]:
        return [listing.table for listing in self._listings.values()]

    def read(self, table: Table, matching: DataFrame | None = None) -> DataFrame:
        """Read the merged table, optionally semi-joined on the (key) columns of `matching`."""
        df = self.scan(table, matching)
        if len(self.paths(table)) == 1 or not table.key:
            return df
        if (
            matching is None
            and (task_count := compute_task_count(self.row_count(table))) > 1
        ):
            # A file split holds millions of compressed rows with few duplicate keys. Map-side
            # aggregation would keep them all in memory without reducing the shuffle.
            df = spread(df, *table.key, at_least=task_count)
        return table.combine(df)

    def scan(self, table: Table, matching: DataFrame | None = None) -> DataFrame:
        """Return rows like `read`, without merging parts. Non-matching buckets are pruned."""
        if table not in self:
            raise InputError(f"{self.folder} has no table {table.name}")
        listing = self._listings[table.name]
        df = listing.scan(self, listing.parts, matching)
        if matching is None:
            return df
        return sparse_join(df, matching.distinct(), matching.columns, "left_semi")

    def row_count(self, table: Table) -> int:
        """Return the number of rows in a full `scan` of the table, before merging."""
        return self._listings[table.name].row_count(self)

    @contextmanager
    def commit(self) -> Iterator["Commit"]:
        """Stage changes to any tables and publish them atomically if the block succeeds."""
        with ThreadPoolExecutor(PARALLEL_WRITES) as pool:
            commit = Commit(self, self._listings, pool)
            yield commit
            listings = self._listings | commit.wait()
        manifest = {
            "properties": commit.properties,
            "tables": [t.to_json() for t in listings.values()],
        }
        temp_file = Location(self.spark, f"{self.folder}/_commits/{uuid4().hex}.draft")
        temp_file.write_text(json.dumps(manifest, indent=1))
        if not temp_file.rename_unless_taken(self._manifest(commit.version)):
            raise ConcurrentCommitError(
                f"{self.folder} already has version {commit.version}"
            )
        self._open(commit.version)

    def compact(self, bucket_rows: int = BUCKET_ROWS) -> None:
        """Rewrite every table as a single part that any Parquet reader can use directly.

        Tables with a lookup column are partitioned into buckets of about `bucket_rows` rows, so a
        small load reads only the buckets that contain its keys, regardless of table size.
        """

        def compute_bucket_count(table: Table) -> int:
            row_count = self.row_count(table) if table.looked_up_by else 0
            return min(max(math.ceil(row_count / bucket_rows), 1), MAX_BUCKETS)

        bucket_counts = run_concurrently(
            self.spark, compute_bucket_count, self.tables()
        )
        with self.commit() as commit:
            for listing, buckets in zip(
                self._listings.values(), bucket_counts, strict=True
            ):
                if len(listing.parts) > 1 or buckets > listing.buckets:
                    commit.replace(listing.table, self.read(listing.table), buckets)

    def paths(self, table: Table) -> list[str]:
        """Return the Parquet directories that make up the table, oldest first."""
        return [
            f"{self.folder}/{table.name}/{part}"
            for part in self._listings[table.name].parts
        ]

    def unused_paths(self) -> list[str]:
        """List superseded or uncommitted parts. The caller is responsible for deleting them."""
        orphaned_paths = []
        for table in self.tables():
            table_path = f"{self.folder}/{table.name}"
            existing_paths = {
                f"{table_path}/{name}"
                for name in Location(self.spark, table_path).children()
            }
            orphaned_paths += sorted(existing_paths - set(self.paths(table)))
        return orphaned_paths

    def _open(self, version: int) -> None:
        manifest = json.loads(self._manifest(version).read_text()) if version else {}
        self.version = version
        self.properties: dict[str, Any] = manifest.get("properties", {})
        listings = map(_Listing.from_json, manifest.get("tables", []))
        self._listings = {listing.table.name: listing for listing in listings}

    def _manifest(self, version: int) -> Location:
        return Location(self.spark, f"{self.folder}/_commits/{version:010d}.json")


class Commit:
    """An in-progress commit. Each table can be staged once, and its write starts immediately."""

    def __init__(
        self, store: Store, listings: dict[str, _Listing], pool: ThreadPoolExecutor
    ) -> None:
        self.store = store
        self.version = store.version + 1
        self.properties = dict(store.properties)
        self._stored = listings
        self._pool = pool
        self._writes: dict[str, Future[_Listing]] = {}

    def merge(self, table: Table, df: DataFrame) -> None:
        """Merge `df` into the table. The first write to a table must have unique keys."""
        existing = self._stored.get(table.name, _Listing(table, df.schema))
        listing = replace(existing, schema=_evolve_schema(existing, table, df.schema))
        self._start(listing, df)

    def replace(self, table: Table, df: DataFrame, buckets: int = 1) -> None:
        """Overwrite the table with `df`."""
        listing = _Listing(table, df.schema, buckets=buckets)
        if buckets > 1:
            df = df.withColumn("_bucket", listing.bucket()).hint("rebalance", "_bucket")
        self._start(listing, df)

    def written(self, table: Table) -> DataFrame:
        """Read back the rows this commit wrote to the table, to avoid recomputing them."""
        listing = self._writes[table.name].result()
        return listing.scan(self.store, listing.parts[-1:])

    def written_count(self, table: Table) -> int:
        """Return the number of rows this commit wrote to the table."""
        listing = self._writes[table.name].result()
        return listing.row_counts[listing.parts[-1]]

    def wait(self) -> dict[str, _Listing]:
        return {name: future.result() for name, future in self._writes.items()}

    def _start(self, listing: _Listing, df: DataFrame) -> None:
        if listing.table.name in self._writes:
            raise ValueError(f"{listing.table.name} is already part of this commit")
        write_fn = inheritable_thread_target(self.store.spark)(self._write)
        self._writes[listing.table.name] = self._pool.submit(write_fn, listing, df)

    def _write(self, listing: _Listing, df: DataFrame) -> _Listing:
        table = listing.table
        part = f"_part={self.version:010d}-{uuid4().hex[:12]}"
        partition_columns = ["_bucket"] * (listing.buckets > 1) + list(
            table.partitioned_by
        )
        path = f"{self.store.folder}/{table.name}/{part}"
        # Observe before sorting, or the writer would not see the sort order and would sort again.
        observation = Observation()
        df = df.observe(observation, F.count("*").alias("rows"))
        if listing.buckets > 1 and listing.parts:
            df = df.withColumn("_bucket", F.lit(_MIXED_BUCKET))
        elif listing.buckets > 1:
            # The writer sorts by partition columns anyway, and sorting by id improves compression.
            df = df.sortWithinPartitions(*partition_columns, table.looked_up_by)
        df.write.parquet(path, partitionBy=partition_columns, compression="zstd")
        row_counts = listing.row_counts | {part: observation.get["rows"]}
        return replace(listing, parts=(*listing.parts, part), row_counts=row_counts)


def _evolve_schema(
    existing: _Listing, table: Table, incoming_schema: StructType
) -> StructType:
    """Return the existing schema plus any new columns. Keys and column types cannot change."""
    if existing.table.key != table.key:
        raise ValueError(
            f"{table.name} is keyed by {existing.table.key}, not {table.key}"
        )
    columns = {column.name: column for column in existing.schema}
    for column in incoming_schema:
        existing_type = columns.setdefault(column.name, column).dataType.simpleString()
        if existing_type != column.dataType.simpleString():
            raise ValueError(f"{table.name}.{column.name} is stored as {existing_type}")
    return StructType(list(columns.values()))
