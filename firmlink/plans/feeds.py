"""Batch jobs that process incoming change files and the message log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlink.analysis import log_audit, nodes
from firmlink.loading import publish
from firmlink.model import EMPLOYMENT
from firmlink.operators.ordered import row_number, scan_groups
from firmlink.plans.inputs import LOG_END, SECOND_LOAD_TIME, Inputs
from firmlink.scratch import materialize, new_output_path
from firmlink.sources import messages
from firmlink.sources.files import validate_files
from firmlink.sources.messages import MessageLog

RESUME_OFFSET = 10


def validate_change_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each change file's validation status and its count of records with no ID."""
    validated_df = validate_files(Inputs(spark, data_dir).files())
    return validated_df.select("file_id", "status", "element_count", "keyless_count")


def publish_change_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each readable file as one message, then read the messages back from the log."""
    output_dir = new_output_path(spark, "published")
    log = MessageLog(spark, f"{output_dir}/log")
    report_df = publish.publish_files(
        Inputs(spark, data_dir).files(), log, f"{output_dir}/report", SECOND_LOAD_TIME
    )
    return (
        log.read()
        .join(report_df, ["topic", "offset_no"])
        .select(
            "file_id",
            "topic",
            "offset_no",
            "element_count",
            F.col("payload").cast("string"),
        )
    )


def publish_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all employment records, decode the messages, and assign row numbers per person."""
    log = MessageLog(spark, new_output_path(spark, "published"))
    records_df = Inputs(spark, data_dir).records(EMPLOYMENT)
    publish.publish_records(records_df, EMPLOYMENT, log, now=SECOND_LOAD_TIME)
    decoded_df = materialize(messages.read_topic(log.read(), EMPLOYMENT.topic))
    numbered_df = scan_groups(
        decoded_df, ["person_id"], ["offset_no", "element_no"], record_no=row_number()
    )
    value_columns = [name for name in EMPLOYMENT.fields if name != "person_id"]
    return numbered_df.select(
        "person_id", "record_no", *value_columns, "partition_no", "offset_no"
    )


def read_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read employment records from every log partition, starting at RESUME_OFFSET."""
    log = Inputs(spark, data_dir).log()
    return messages.read_topic(log.read(), EMPLOYMENT.topic, RESUME_OFFSET)


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the log using each topic's schema and return valid records with their node labels."""
    return messages.decode_message_records(Inputs(spark, data_dir).log().read()).drop(
        "sent_at"
    )


def field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types on each topic to detect schema drift."""
    return log_audit.profile_fields(Inputs(spark, data_dir).log().read())


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lost, redelivered, retried and late messages per log partition."""
    return log_audit.audit_offsets(Inputs(spark, data_dir).log().read())


def recent_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes changed in the last 15 minutes of the log."""
    return nodes.get_recent_nodes_from_log(
        Inputs(spark, data_dir).log().read(), LOG_END
    )


def company_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each company's version history from the first load and the log."""
    inputs = Inputs(spark, data_dir)
    return nodes.build_node_history(inputs.graph().organizations, inputs.log().read())
