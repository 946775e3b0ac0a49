"""Message log audits covering both mapped and unmapped topics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlink.functions.json_text import is_object, parse_object_fields
from firmlink.model import MESSAGE_KEY
from firmlink.operators.ordered import lag_row, running_max, scan_groups
from firmlink.scratch import materialize
from firmlink.sources.decoding import split_arrays
from firmlink.sources.messages import deduplicate_messages


def profile_fields(messages: DataFrame) -> DataFrame:
    """Return record counts and first/last seen timestamps per topic, field and JSON type."""
    fields = F.inline(parse_object_fields(F.col("element")))
    return (
        split_arrays(deduplicate_messages(messages))
        .select("topic", "sent_at", F.explode("elements").alias("element"))
        .where(is_object(F.col("element")))
        .select("topic", "sent_at", fields)
        .groupBy("topic", F.col("name").alias("field_name"), "json_type")
        .agg(
            F.count("*").alias("record_count"),
            F.min("sent_at").alias("first_seen"),
            F.max("sent_at").alias("last_seen"),
        )
    )


def audit_offsets(messages: DataFrame) -> DataFrame:
    """Report each partition's offset range and its missing, redelivered, retried and late counts.

    A retry has the same payload as the previous message. A late message was sent before one with a
    lower offset. Payloads are compared by SHA-256 digest to avoid shuffling them.
    """
    digest = F.sha2("payload", 256).alias("digest")
    delivery_counts = materialize(
        messages.groupBy(*MESSAGE_KEY, "sent_at", digest).count()
    )
    partition_cols = ["topic", "partition_no"]
    with_previous = scan_groups(
        delivery_counts,
        partition_cols,
        ["offset_no"],
        before=lag_row("digest"),
        latest=running_max("sent_at"),
    )
    return with_previous.groupBy(*partition_cols).agg(
        F.expr("min(offset_no) AS first_offset"),
        F.expr("max(offset_no) AS last_offset"),
        F.expr("count(*) AS messages"),
        F.expr("sum(count - 1) AS redelivered"),
        F.expr("max(offset_no) - min(offset_no) - (count(*) - 1) AS missing_offsets"),
        F.expr("count_if(digest = before.digest) AS retries"),
        F.expr("count_if(sent_at < latest) AS late_messages"),
    )
