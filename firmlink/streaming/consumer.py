"""Exactly-once processing of messages into a store.

Spark's checkpoint tracks where to resume, but a micro-batch can be replayed and a log can contain
duplicates arbitrarily far apart. Each consumer therefore stores its processed offsets as bitmaps,
in the same commit as its output. Unlike a watermark, this never drops late messages. Unlike Spark's
stateful operators, it keeps adaptive query execution enabled, which is needed to split skewed keys.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from firmlink.scratch import temporary_tables
from firmlink.sources.messages import deduplicate_messages
from firmlink.sources.store import Commit, Store, Table

_BLOCK_KEY = ("topic", "partition_no", "block")


@dataclass(frozen=True)
class Consumer:
    """A streaming job that applies messages to a store.

    Attributes:
        name: Identifies the consumer's processed offsets. Use a different name for each log.
        store: Target store.
        apply: Callback that stages the changes from new, deduplicated messages in a commit.
        topics: Topics to consume, or None for all topics.
        compact_every: If set, the number of micro-batches between store compactions.
    """

    name: str
    store: Store
    apply: Callable[[Commit, DataFrame], None]
    topics: list[str] | None = None
    compact_every: int | None = None

    def start(
        self, messages_df: DataFrame, checkpoint: str, follow: bool = False
    ) -> StreamingQuery:
        """Resume the stream from `checkpoint`, process all available messages and stop.

        If `follow` is true, return the active query instead. It runs until the caller stops it.
        """
        writer = messages_df.writeStream.foreachBatch(
            lambda batch_df, _: self.process(batch_df)
        )
        writer = writer.option("checkpointLocation", checkpoint)
        if follow:
            return writer.start()
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query

    def process(self, messages_df: DataFrame) -> None:
        """Apply the unprocessed messages in a batch. Can also be used for backfills."""
        if self.topics is not None:
            messages_df = messages_df.where(F.col("topic").isin(self.topics))
        merge_rules = {"bits": "bit_or(bits)"}
        offsets_table = Table(
            f"{self.name}_offsets", _BLOCK_KEY, merge_rules, looked_up_by="block"
        )
        batch_df = messages_df.withColumn("block", F.shiftright("offset_no", 6))
        offset_bitmap = F.expr("bit_or(shiftleft(1L, int(offset_no & 63))) AS bits")

        self.store.refresh()
        with temporary_tables(self.store.spark), self.store.commit() as commit:
            commit.merge(
                offsets_table, batch_df.groupBy(*_BLOCK_KEY).agg(offset_bitmap)
            )
            new_df = deduplicate_messages(batch_df)
            if offsets_table in self.store:
                processed_df = self.store.read(
                    offsets_table, matching=commit.written(offsets_table).drop("bits")
                )
                new_df = new_df.join(processed_df, list(_BLOCK_KEY), "left").where(
                    "bits IS NULL OR bit_get(bits, int(offset_no & 63)) = 0"
                )
            self.apply(commit, new_df.select(*messages_df.columns))
        if (
            self.compact_every
            and len(self.store.paths(offsets_table)) > self.compact_every
        ):
            self.store.compact()
