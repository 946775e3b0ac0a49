"""Lookup and change tracking for nodes of any label."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlink.functions.dates import minutes_since
from firmlink.graph import Graph
from firmlink.model import COMPANY, STANDARD_TOPICS, Entity, InputError, TopicMapping
from firmlink.operators.joins import skew_join
from firmlink.operators.ordered import (
    lead_row,
    lag_row,
    row_number,
    running_max,
    scan_groups,
)
from firmlink.scratch import materialize
from firmlink.sources.messages import decode_message_records


def find_nodes(graph: Graph, lookup_df: DataFrame, property_name: str) -> DataFrame:
    """Join the graph's nodes to `lookup_df` on `property_name`."""
    candidates = graph.nodes_ever_holding(lookup_df.select(property_name))
    return skew_join(candidates, lookup_df, property_name)


def filter_by_property(nodes: DataFrame, name: str, value: str) -> DataFrame:
    """Return nodes whose declared or dynamic property equals `value` cast to the property's type."""
    if name in nodes.columns:
        return nodes.where(
            F.col(name) == F.lit(value).try_cast(nodes.schema[name].dataType)
        )
    if "properties" in nodes.columns:
        return nodes.where(F.col("properties")[name] == value)
    raise InputError(f"no node has the property {name}")


def filter_recent_nodes(
    nodes: DataFrame, now: datetime, minutes: int = 15, include_created: bool = True
) -> DataFrame:
    """Return timestamped nodes that changed at most `minutes` whole minutes before `now`, or later.

    Adds `changed_at` and `minutes_ago`. If `include_created` is False, only updates count.
    """
    changed_at = (
        F.coalesce("updated", "created") if include_created else F.col("updated")
    )
    nodes_with_age = nodes.withColumns(
        {"changed_at": changed_at, "minutes_ago": minutes_since(changed_at, now)}
    )
    return nodes_with_age.where(F.col("minutes_ago") <= minutes)


def get_recent_nodes_from_log(
    messages: DataFrame,
    now: datetime,
    minutes: int = 15,
    mapping: TopicMapping = STANDARD_TOPICS,
) -> DataFrame:
    """Apply `filter_recent_nodes` to the log by producer timestamp. Older messages are not parsed."""
    recent_messages = messages.where(minutes_since(F.col("sent_at"), now) <= minutes)
    node_id = F.coalesce(
        *(F.when(F.col("label") == e.label, F.col(e.key[0])) for e in mapping)
    )
    nodes = (
        decode_message_records(recent_messages, mapping)
        .groupBy("label", node_id.alias("id"))
        .agg(F.max("sent_at").alias("updated"))
    )
    return filter_recent_nodes(nodes, now, minutes, include_created=False).drop(
        "updated"
    )


def diff_nodes(before: DataFrame, after: DataFrame, entity: Entity) -> DataFrame:
    """Compare two snapshots of an entity's nodes, returning one row per node in `after`.

    Adds `outcome` (inserted, changed or unchanged), the sorted `changed_fields`, and an `old`
    struct with the previous values. Comparisons are null-safe, and strings must match exactly.
    """
    fields = sorted(set(entity.schema.names) - set(entity.key))
    old_values = before.select(*entity.key, F.struct(*fields).alias("old"))
    diff_exprs = [
        F.when(~F.col(name).eqNullSafe(F.col("old")[name]), name) for name in fields
    ]
    changed_fields = F.when(F.isnotnull("old"), F.array_compact(F.array(*diff_exprs)))
    outcome = (
        F.when(F.isnull("old"), "inserted")
        .when(F.array_size("changed_fields") > 0, "changed")
        .otherwise("unchanged")
    )
    return (
        after.join(old_values, list(entity.key), "left")
        .withColumn("changed_fields", changed_fields)
        .withColumn("outcome", outcome)
    )


def build_node_history(
    nodes: DataFrame, messages: DataFrame, entity: Entity = COMPANY
) -> DataFrame:
    """Build each node's SCD Type 2 history from its loaded state and the entity's log records.

    A record starts a new version if it differs from the previous state. `valid_from` is the running
    maximum of `sent_at`, so clock skew cannot reorder versions; it is null for the loaded state.
    """
    key = entity.key
    order_cols = ["partition_no", "offset_no", "element_no"]
    fields = [name for name in entity.schema.names if name not in key]
    records = decode_message_records(messages, TopicMapping(entity)).drop(
        "label", "properties"
    )
    # The loaded state has a null log position, so it sorts first.
    states = materialize(
        records.unionByName(nodes.select(*key, *fields), allowMissingColumns=True)
    )
    with_previous = scan_groups(
        states,
        key,
        order_cols,
        before=lag_row(*fields),
        valid_from=running_max("sent_at"),
    )
    is_unchanged = F.col("before").eqNullSafe(F.struct(*fields))
    changes = with_previous.where(~is_unchanged).drop("before", "sent_at")
    versions = scan_groups(
        materialize(changes),
        key,
        order_cols,
        version_no=row_number(),
        after=lead_row("valid_from"),
    )
    return versions.select(
        *key,
        F.col("version_no").cast("int"),
        *fields,
        "valid_from",
        F.col("after.valid_from").alias("valid_to"),
    )
