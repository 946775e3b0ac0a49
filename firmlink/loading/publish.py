"""Publish files and tables as keyless messages, each containing one UTF-8 JSON array."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlink.filesystem import Location
from firmlink.functions.json_text import encode
from firmlink.model import STANDARD_TOPICS, Entity, TopicMapping
from firmlink.operators.ordered import paginate, row_number, scan_groups
from firmlink.scratch import materialize, write_table
from firmlink.sources.files import validate_files, is_readable
from firmlink.sources.messages import Transport


def publish_files(
    files: DataFrame,
    destination: Transport,
    report_path: str,
    now: datetime | None = None,
    mapping: TopicMapping = STANDARD_TOPICS,
) -> DataFrame:
    """Send each readable file, unchanged, as one message to partition 0 of its topic.

    Messages are ordered by `file_id`. Writes and returns a report with each file's `status`,
    `element_count` and `offset_no`; for a rejected file the status is the rejection reason.
    """
    # Fail fast: if writing the report failed after sending, a retry would duplicate every message.
    if Location(files.sparkSession, report_path).exists():
        raise FileExistsError(f"{report_path} already exists")
    validated = materialize(validate_files(files, mapping).drop("keyless_count"))
    numbered = scan_groups(
        validated.where(is_readable()), ["topic"], ["file_id"], number=row_number()
    )
    messages = numbered.withColumns(
        {
            "partition_no": F.lit(0),
            "position": F.col("number") - 1,
            "payload": F.col("payload").cast("binary"),
        }
    )
    report_cols = [name for name in validated.columns if name != "payload"]
    sent = destination.send(messages, now).select(*report_cols, "offset_no")
    rejected = validated.where(~is_readable()).select(*report_cols)
    return write_table(
        sent.unionByName(rejected, allowMissingColumns=True), report_path
    )


def publish_records(
    records: DataFrame,
    entity: Entity,
    destination: Transport,
    num_partitions: int = 8,
    records_per_message: int = 1000,
    now: datetime | None = None,
) -> None:
    """Send all records, valid or not, to the entity's topic in messages of bounded size.

    Records are partitioned by key and sent in `seq` order, so consumers see the same latest record.
    """
    fields = [name for name in records.columns if name != "seq"]
    partitioned = records.select(
        F.pmod(F.xxhash64(*entity.key), F.lit(num_partitions))
        .cast("int")
        .alias("partition_no"),
        "seq",
        F.struct(*fields).alias("record"),
    )
    pages = paginate(
        partitioned, ["partition_no"], ["seq"], "record", records_per_message, encode
    )
    payload = F.concat(F.lit("["), F.array_join("items", ","), F.lit("]"))
    messages = pages.select(
        F.lit(entity.topic).alias("topic"),
        "partition_no",
        F.col("page_no").alias("position"),
        payload.cast("binary").alias("payload"),
    )
    destination.send(messages, now)
