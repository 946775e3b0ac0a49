"""Parquet and Kafka message transports. Both return MESSAGE_SCHEMA rows as a batch or a stream."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlink.filesystem import Location
from firmlink.functions.dates import resolve_utc_now
from firmlink.model import MESSAGE_KEY, STANDARD_TOPICS, TopicMapping
from firmlink.operators.joins import skew_join
from firmlink.scratch import materialize
from firmlink.sources.decoding import decode, has_record, record_columns

MESSAGE_SCHEMA = "topic string, partition_no int, offset_no bigint, sent_at timestamp, payload binary"
MESSAGES_PER_MICRO_BATCH = 100_000

_PARTITION_KEY = ("topic", "partition_no")


@dataclass(frozen=True)
class MessageLog:
    """Parquet-backed message log. Only one producer may append at a time."""

    spark: SparkSession
    path: str
    bytes_per_micro_batch: int = 8 << 30

    def read(self, from_offset: int | None = None) -> DataFrame:
        """Read all messages, optionally starting at `from_offset` in each partition."""
        log_df = self.spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)
        return (
            log_df
            if from_offset is None
            else log_df.where(F.col("offset_no") >= from_offset)
        )

    def stream(self) -> DataFrame:
        """Stream messages starting from the earliest offset."""
        reader = self.spark.readStream.schema(MESSAGE_SCHEMA)
        reader = reader.option("maxBytesPerTrigger", self.bytes_per_micro_batch)
        # File streams require a directory or glob, so wrap a single file name in a glob.
        parent, separator, name = self.path.rpartition("/")
        is_file = Location(self.spark, self.path).is_file()
        return reader.parquet(
            f"{parent}{separator}{{{name}}}" if is_file else self.path
        )

    def stream_from_latest(self, checkpoint: str) -> DataFrame:
        """Stream messages from the end offsets recorded when `checkpoint` was first used."""
        offsets_path = f"{checkpoint}/log_ends"
        if not Location(self.spark, f"{offsets_path}/_SUCCESS").exists():
            self._ends().write.mode("append").parquet(offsets_path)
        end_offsets_df = self.spark.read.parquet(offsets_path)
        joined_df = self.stream().join(end_offsets_df, list(_PARTITION_KEY), "left")
        return joined_df.where("next_offset IS NULL OR offset_no >= next_offset").drop(
            "next_offset"
        )

    def send(self, outgoing_df: DataFrame, now: datetime | None = None) -> DataFrame:
        """Append rows of (topic, partition_no, position, payload) and return them with `offset_no`.

        `position` is zero-based per partition. Offsets continue from each partition's end offset.
        """
        offset = F.col("position").cast("long")
        if Location(self.spark, self.path).exists():
            outgoing_df = skew_join(
                outgoing_df, materialize(self._ends()), _PARTITION_KEY, "left"
            )
            offset += F.coalesce("next_offset", F.lit(0))
        sent_df = outgoing_df.withColumns(
            {"offset_no": offset, "sent_at": F.lit(resolve_utc_now(now))}
        )
        sent_df.select(*MESSAGE_KEY, "sent_at", "payload").write.mode("append").parquet(
            self.path
        )
        return sent_df

    def _ends(self) -> DataFrame:
        return (
            self.read()
            .groupBy(*_PARTITION_KEY)
            .agg(F.expr("max(offset_no) + 1 AS next_offset"))
        )


@dataclass(frozen=True)
class KafkaTopics:
    """Kafka message transport. Requires the spark-sql-kafka package on the classpath.

    Attributes:
        options: Connector options, which override the defaults set by this class.
        partitions: Number of partitions per topic. The connector needs this to start at an offset.
    """

    spark: SparkSession
    servers: str
    topics: Sequence[str] = tuple(STANDARD_TOPICS.topics)
    options: Mapping[str, str] = field(default_factory=dict)
    partitions: int = 1
    messages_per_micro_batch: int = MESSAGES_PER_MICRO_BATCH

    def read(self, from_offset: int | None = None) -> DataFrame:
        """Read all messages, or fetch only those at or after `from_offset` in each partition."""
        offsets = dict.fromkeys(
            self.topics, dict.fromkeys(range(self.partitions), from_offset)
        )
        return self._subscribe(
            self.spark.read, json.dumps(offsets) if from_offset else "earliest"
        )

    def stream(self) -> DataFrame:
        """Stream messages starting from the earliest offset."""
        return self._stream("earliest")

    def stream_from_latest(self, checkpoint: str) -> DataFrame:
        """Stream from the latest offsets, which Spark itself records in the checkpoint."""
        return self._stream("latest")

    def send(self, outgoing_df: DataFrame, now: datetime | None = None) -> DataFrame:
        """Publish rows like `MessageLog.send`.

        The broker assigns timestamps and offsets, so the returned `offset_no` is null.
        """
        to_kafka(outgoing_df).write.format("kafka").options(**self._connection()).save()
        return outgoing_df.withColumn("offset_no", F.lit(None).cast("long"))

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def _stream(self, starting_offsets: str) -> DataFrame:
        limit = self.messages_per_micro_batch
        return self._subscribe(
            self.spark.readStream, starting_offsets, maxOffsetsPerTrigger=limit
        )

    def _subscribe(self, reader, starting_offsets: str, **limits: int) -> DataFrame:
        options = {
            "subscribe": ",".join(self.topics),
            "startingOffsets": starting_offsets,
            **limits,
        }
        return from_kafka(
            reader.format("kafka").options(**options | self._connection()).load()
        )


Transport = MessageLog | KafkaTopics


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Map the Kafka source columns to MESSAGE_SCHEMA."""
    return kafka_df.select("topic", "partition", "offset", "timestamp", "value").toDF(
        *MESSAGE_KEY, "sent_at", "payload"
    )


def to_kafka(outgoing_df: DataFrame) -> DataFrame:
    """Build unkeyed rows for the Kafka sink. Per-partition ordering requires a single producer."""
    return (
        outgoing_df.repartition("topic", "partition_no")
        .sortWithinPartitions("topic", "partition_no", "position")
        .selectExpr("topic", "partition_no AS partition", "payload AS value")
    )


def deduplicate_messages(messages_df: DataFrame) -> DataFrame:
    """Deduplicate redelivered messages by topic, partition and offset."""
    return messages_df.dropDuplicates(list(MESSAGE_KEY))


def read_topic(
    messages_df: DataFrame,
    topic: str,
    from_offset: int = 0,
    mapping: TopicMapping = STANDARD_TOPICS,
) -> DataFrame:
    """Decode a topic's objects, valid or not, starting at `from_offset` in each partition."""
    entity = mapping[topic]
    topic_df = messages_df.where(
        (F.col("topic") == topic) & (F.col("offset_no") >= from_offset)
    )
    return (
        decode(deduplicate_messages(topic_df), TopicMapping(entity))
        .where(has_record(entity))
        .select(
            "partition_no",
            "offset_no",
            "element_no",
            "sent_at",
            *record_columns(entity),
        )
    )


def decode_message_records(
    messages_df: DataFrame, mapping: TopicMapping = STANDARD_TOPICS
) -> DataFrame:
    """Return the valid records of all mapped topics with their node label and log position."""
    topic_to_label = F.create_map(
        *(F.lit(name) for e in mapping for name in (e.topic, e.label))
    )
    deduplicated_df = deduplicate_messages(
        messages_df.where(F.col("topic").isin(mapping.topics))
    )
    return (
        decode(deduplicated_df, mapping)
        .where("reason IS NULL")
        .select(
            topic_to_label[F.col("topic")].alias("label"),
            "partition_no",
            "offset_no",
            "element_no",
            "sent_at",
            *record_columns(*mapping),
        )
    )
