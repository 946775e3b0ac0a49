"""Streaming jobs that consume all available log messages and return the stored results."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from firmlink import tables
from firmlink.analysis.nodes import diff_nodes
from firmlink.graph import StoredGraph
from firmlink.loading.batch import load_graph, load_nodes
from firmlink.loading.publish import publish_files
from firmlink.model import (
    ACQUISITION,
    COMPANY,
    ACQUISITION_KEY,
    EMPLOYMENT,
    MESSAGE_KEY,
    Entity,
    Link,
    TopicMapping,
)
from firmlink.operators.rows import union_all
from firmlink.plans.inputs import (
    FIRST_LOAD_TIME,
    SECOND_LOAD_TIME,
    TODAY,
    Inputs,
    create_store,
)
from firmlink.scratch import new_output_path
from firmlink.sources.messages import MessageLog
from firmlink.sources.store import Store
from firmlink.streaming import monitors
from firmlink.streaming.consumer import Consumer
from firmlink.streaming.loaders import (
    graph_loader,
    node_loader,
    read_quarantined_messages,
    dry_run_validator,
)

OFFICE = Entity(
    topic="offices",
    label="Office",
    key=("company_id", "office_code"),
    schema=StructType()
    .add("company_id", LongType())
    .add("office_code", StringType())
    .add("city", StringType())
    .add("floor_area", DoubleType())
    .add("geo", StructType().add("lat", DoubleType()).add("lon", DoubleType())),
    links=(Link("OFFICE_OF", "company_id"),),
)


def stream_company_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed organizations from the first load, then upsert updates from the company topic."""
    inputs = Inputs(spark, data_dir)
    store = create_store(spark)
    load_nodes(store, inputs.first_load(COMPANY), FIRST_LOAD_TIME)
    _consume_log(node_loader(store, TopicMapping(COMPANY)), inputs.log())
    is_streamed = F.isnotnull("seq.partition_no").alias("streamed")
    return store.read(tables.ORGANIZATIONS).select(
        *COMPANY.fields, is_streamed, "updated"
    )


def seed_publish_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed organizations, publish and consume the company files, and diff against the seed."""
    inputs = Inputs(spark, data_dir)
    store = create_store(spark)
    load_nodes(store, inputs.first_load(COMPANY), FIRST_LOAD_TIME)
    seed_df = store.read(tables.ORGANIZATIONS)

    path = new_output_path(spark, "published")
    log = MessageLog(spark, f"{path}/log")
    publish_files(
        inputs.files().where(F.col("topic") == COMPANY.topic), log, f"{path}/report"
    )
    _consume_log(node_loader(store, TopicMapping(COMPANY)), log)

    streamed_df = store.read(tables.ORGANIZATIONS).where("seq.partition_no IS NOT NULL")
    old_headcount = F.col("old.headcount").alias("old_headcount")
    return diff_nodes(seed_df, streamed_df, COMPANY).select(
        *COMPANY.fields, old_headcount, "outcome"
    )


def stream_nodes_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each topic into its own node table, with subsidiaries keyed by both company IDs."""
    mapping = TopicMapping(
        COMPANY, replace(ACQUISITION, key=ACQUISITION_KEY), EMPLOYMENT
    )
    store = _consume_log(
        node_loader(create_store(spark), mapping), Inputs(spark, data_dir).log()
    )
    return union_all(
        store.read(tables.node_table(entity)).select(
            F.lit(entity.label).alias("label"),
            F.concat_ws(",", *entity.key).alias("node_key"),
            *entity.fields,
        )
        for entity in mapping
    )


def custom_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load offices as a custom entity, using only the `OFFICE` definition."""
    loader = node_loader(create_store(spark), TopicMapping(OFFICE))
    return _read_offices(_consume_log(loader, Inputs(spark, data_dir).log()))


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine office messages as an unknown topic, then map the topic and replay them."""
    store = _consume_log(
        dry_run_validator(create_store(spark)), Inputs(spark, data_dir).log()
    )
    node_loader(store, TopicMapping(OFFICE)).process(read_quarantined_messages(store))
    return _read_offices(store)


def stream_all_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the full graph from the first load, apply updates from the log, and return its edges."""
    inputs = Inputs(spark, data_dir)
    store = create_store(spark)
    load_graph(store, inputs.first_load(), FIRST_LOAD_TIME)
    store.compact()
    _consume_log(graph_loader(store, now=SECOND_LOAD_TIME), inputs.log())
    return StoredGraph(spark, store.folder).edges.select(*tables.EDGE_KEY)


def reject_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid messages and elements, and return them with rejection reasons."""
    store = _consume_log(
        dry_run_validator(create_store(spark)), Inputs(spark, data_dir).log()
    )
    return store.read(tables.QUARANTINE).select(*MESSAGE_KEY, "element_no", "reason")


def stream_topic_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, malformed messages, elements and bytes per topic and hour."""
    monitor = monitors.traffic_monitor(create_store(spark))
    return _consume_log(monitor, Inputs(spark, data_dir).log()).read(monitors.TRAFFIC)


def stream_pending_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return relationships that arrived before a referenced company, with resolution status."""
    inputs = Inputs(spark, data_dir)
    monitor = monitors.link_monitor(create_store(spark), inputs.graph().company_ids)
    links_df = _consume_log(monitor, inputs.log()).read(monitors.LINKS)
    return links_df.select(
        "topic", "company_id", "other_id", "record_count", "link_state"
    )


def stream_staff_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain current and former staff counts per company using only employment messages."""
    monitor = monitors.staff_monitor(create_store(spark), TODAY)
    return _consume_log(monitor, Inputs(spark, data_dir).log()).read(
        monitors.STAFF_COUNTS
    )


def stream_acquirer_hires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts raised when an acquirer hires a former employee of a company it acquired."""
    inputs = Inputs(spark, data_dir)
    monitor = monitors.hire_monitor(create_store(spark), inputs.graph())
    return _consume_log(monitor, inputs.log()).read(monitors.ALERTS)


def _read_offices(store: Store) -> DataFrame:
    offices_df = store.read(tables.node_table(OFFICE))
    return offices_df.select(*OFFICE.key, "city", "floor_area", "geo.lat", "geo.lon")


def _consume_log(consumer: Consumer, log: MessageLog) -> Store:
    consumer.start(log.stream(), new_output_path(log.spark, "checkpoint"))
    return consumer.store
