"""Consumers that load messages into the graph, reusing the batch loading code.

`now` sets a fixed timestamp for all micro-batches. By default, each uses its processing time.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlink.loading.batch import Records, apply_to_graph, apply_to_nodes
from firmlink.loading.upsert import Load
from firmlink.model import MESSAGE_KEY, STANDARD_TOPICS, TopicMapping
from firmlink.scratch import snapshot
from firmlink.sources.decoding import decode, record_columns
from firmlink.sources.store import Commit, Store
from firmlink.streaming.consumer import Consumer
from firmlink.tables import QUARANTINE, node_table


def node_loader(
    store: Store,
    mapping: TopicMapping,
    now: datetime | None = None,
    name: str = "node_loader",
) -> Consumer:
    """Create a consumer that upserts nodes but not edges. Unmapped topics are ignored."""
    return Consumer(
        name, store, _make_batch_handler(apply_to_nodes, mapping, now), mapping.topics
    )


def graph_loader(
    store: Store,
    mapping: TopicMapping = STANDARD_TOPICS,
    now: datetime | None = None,
    name: str = "graph_loader",
) -> Consumer:
    """Create a consumer that upserts nodes and edges, resolving pending edges as companies arrive.

    Messages from unmapped topics are quarantined.
    """
    return Consumer(name, store, _make_batch_handler(apply_to_graph, mapping, now))


def dry_run_validator(
    store: Store, mapping: TopicMapping = STANDARD_TOPICS
) -> Consumer:
    """Create a dry-run consumer that quarantines rejects like `graph_loader` but loads nothing."""
    return Consumer(
        "screener",
        store,
        _make_batch_handler(lambda load, records: None, mapping, None),
    )


def read_quarantined_messages(store: Store, reason: str = "unknown_topic") -> DataFrame:
    """Read message-level rejects from the quarantine table in their original format.

    Once their topic is mapped, they can be replayed with `process` on a differently named consumer.
    """
    messages_df = store.read(QUARANTINE).where(
        (F.col("element_no") < 0) & (F.col("reason") == reason)
    )
    return messages_df.select(*MESSAGE_KEY, "sent_at", F.col("raw").alias("payload"))


def _make_batch_handler(
    apply_fn: Callable[[Load, Records], None],
    mapping: TopicMapping,
    now: datetime | None,
) -> Callable[[Commit, DataFrame], None]:
    """Build a handler that parses a micro-batch once, quarantines rejects and applies the rest.

    Tables with no new rows are not written, except by the first micro-batch, which creates them.
    """

    def load_messages(commit: Commit, messages_df: DataFrame) -> None:
        valid_filters = {
            e.label: F.isnull("reason") & (F.col("topic") == e.topic) for e in mapping
        }
        valid_counts = {
            label: F.count_if(condition) for label, condition in valid_filters.items()
        }
        decoded = snapshot(decode(messages_df, mapping, keep_raw=True), **valid_counts)

        if (
            decoded.count > sum(decoded.totals.values())
            or QUARANTINE not in commit.store
        ):
            columns = (*MESSAGE_KEY, "element_no", "sent_at", "reason", "raw")
            commit.merge(
                QUARANTINE, decoded.rows.where("reason IS NOT NULL").select(*columns)
            )

        seq = F.struct("partition_no", "offset_no", "element_no").alias("seq")
        records = {
            entity: decoded.rows.where(valid_filters[entity.label]).select(
                *record_columns(entity), seq
            )
            for entity in mapping
            if decoded.totals[entity.label] or node_table(entity) not in commit.store
        }
        apply_fn(Load.of_stream(commit, now), records)

    return load_messages
