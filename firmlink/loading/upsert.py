"""Keyed upserts with audit timestamps, shared by batch loads and micro-batches."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firmlink.functions.dates import resolve_utc_now
from firmlink.operators.rows import latest_per_key
from firmlink.sources.store import Commit, Table


@dataclass(frozen=True)
class Load:
    """A write of one batch or micro-batch to a store, with a single load timestamp.

    Records carry `seq`: in a batch a number or a struct of (file_id, element_no), in a stream a
    struct of (partition_no, offset_no, element_no). A batch takes precedence over stored records.
    Streamed records take precedence over earlier batches and are ordered among themselves by `seq`,
    so the result does not depend on which micro-batch they arrive in.
    """

    commit: Commit
    now: datetime
    streamed: bool

    @classmethod
    def of_batch(cls, commit: Commit, now: datetime | None) -> "Load":
        commit.properties["loads"] = commit.properties.get("loads", 0) + 1
        return cls(commit, resolve_utc_now(now), streamed=False)

    @classmethod
    def of_stream(cls, commit: Commit, now: datetime | None) -> "Load":
        return cls(commit, resolve_utc_now(now), streamed=True)

    def arrival(self, records: DataFrame) -> Column:
        """Convert `seq` to the stored struct, which also orders records across loads."""
        if self.streamed:
            seq_fields = "seq.partition_no, seq.offset_no, seq.element_no"
        elif isinstance(records.schema["seq"].dataType, StructType):
            seq_fields = (
                "int(NULL) AS partition_no, seq.file_id AS offset_no, seq.element_no"
            )
        else:
            seq_fields = (
                "int(NULL) AS partition_no, bigint(seq) AS offset_no, 0 AS element_no"
            )
        return F.expr(
            f"struct({self.commit.properties.get('loads', 0)} AS load_no, {seq_fields})"
        )

    def upsert(self, table: Table, records: DataFrame) -> None:
        """Insert new keys and fully replace existing rows, so incoming nulls overwrite values."""
        self.commit.merge(table, self._stamped(table, records))

    def patch(self, table: Table, records: DataFrame) -> None:
        """Upsert `records`, keeping the stored values of any columns they do not include."""
        updates = self._stamped(table, records)
        if table in self.commit.store:
            stored = self.commit.store.read(table, matching=records.select(*table.key))
            missing_cols = [
                name for name in stored.columns if name not in updates.columns
            ]
            updates = updates.join(
                stored.select(*table.key, *missing_cols), list(table.key), "left"
            )
        self.commit.merge(table, updates)

    def stamps(self, has_duplicates: Column) -> dict[str, Column]:
        """Return this load's `created` and `updated`; merge rules reconcile them with stored values."""
        now = F.lit(self.now)
        return {
            "created": now,
            "updated": now if self.streamed else F.when(has_duplicates, now),
        }

    def _stamped(self, table: Table, records: DataFrame) -> DataFrame:
        latest = latest_per_key(records, table.key, record_count=F.count("*"))
        audit_cols = self.stamps(F.expr("record_count > 1"))
        return latest.withColumns({"seq": self.arrival(records), **audit_cols})
