"""Test that streaming output is unaffected by batching, reordering, redelivery and restarts."""

import json
import random
from dataclasses import replace
from functools import partial
from pathlib import Path
from unittest.mock import MagicMock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from firmlink import (
    COMPANY,
    STANDARD_TOPICS,
    KafkaTopics,
    MessageLog,
    RecordGraph,
    Store,
    StoredGraph,
    TopicMapping,
    tables,
)
from firmlink.loading.batch import load_graph, load_nodes
from firmlink.loading.publish import publish_records
from firmlink.model import MESSAGE_KEY
from firmlink.plans.inputs import FIRST_LOAD_TIME, SECOND_LOAD_TIME, TODAY, Inputs
from firmlink.sources import messages
from firmlink.streaming import monitors
from firmlink.streaming.consumer import Consumer
from firmlink.streaming.loaders import graph_loader, node_loader
from tests.helpers import create_df, rows, count_input_rows, run_all
from tests.sql_check import assert_matches_definition
from tests.story import company, make_stint

COMPANY_SCHEMA = "seq long, company_id long, company_name string, headcount long"


@pytest.fixture(scope="module")
def interrupted(spark, awkward_dir, tmp_path_factory):
    """Run each consumer on three overlapping, out-of-order batches, restarting between them.

    Return a function that opens a consumer's output store by name.
    """
    root = tmp_path_factory.mktemp("streams")
    inputs = Inputs(spark, awkward_dir)
    log = MessageLog(spark, str(root / "log"))
    load_graph(Store(spark, str(root / "graph")), inputs.first_load(), FIRST_LOAD_TIME)
    consumer_factories = {
        "graph": lambda store: graph_loader(store, now=SECOND_LOAD_TIME),
        "companies": lambda store: node_loader(store, TopicMapping(COMPANY)),
        "traffic": monitors.traffic_monitor,
        "links": lambda store: monitors.link_monitor(store, inputs.graph().company_ids),
        "staff": lambda store: monitors.staff_monitor(store, TODAY),
        "alerts": lambda store: monitors.hire_monitor(store, inputs.graph()),
    }

    def resume_consumer(name):
        folder = str(root / name)
        checkpoint = str(root / f"{name}-checkpoint")
        consumer_factories[name](Store(spark, folder)).start(log.stream(), checkpoint)

    all_messages = pq.read_table(f"{awkward_dir}/topic_messages.parquet")
    permutation = random.Random(0).sample(range(len(all_messages)), len(all_messages))
    Path(log.path).mkdir()
    for part in range(3):
        pq.write_table(
            all_messages.take(permutation[part::3] + permutation[:30]),
            f"{log.path}/{part}.parquet",
        )
        for future in run_all(resume_consumer, consumer_factories).values():
            future.result()
    return lambda name: Store(spark, str(root / name))


def test_edges_match_reference_sql(spark, interrupted, awkward_dir):
    edges_df = StoredGraph(spark, interrupted("graph").folder).edges.select(
        *tables.EDGE_KEY
    )
    assert_matches_definition(edges_df.toArrow(), "stream_all_topics", awkward_dir)


def test_malformed_records_are_quarantined(interrupted, awkward_dir):
    quarantine_df = interrupted("graph").read(tables.QUARANTINE)
    actual_df = quarantine_df.select(*MESSAGE_KEY, "element_no", "reason")
    assert_matches_definition(actual_df.toArrow(), "reject_malformed", awkward_dir)
    rejected_records = set(rows(quarantine_df, "reason", "raw"))
    assert {
        ("not_array", b"17"),
        ("not_object", b"17"),
        ("null_key", b"{}"),
    } <= rejected_records


def test_traffic_matches_reference_sql(interrupted, awkward_dir):
    traffic_df = interrupted("traffic").read(monitors.TRAFFIC)
    assert_matches_definition(traffic_df.toArrow(), "stream_topic_traffic", awkward_dir)


def test_pending_links_match_reference_sql(interrupted, awkward_dir):
    links_df = interrupted("links").read(monitors.LINKS)
    actual_df = links_df.select(
        "topic", "company_id", "other_id", "record_count", "link_state"
    )
    assert_matches_definition(actual_df.toArrow(), "stream_pending_links", awkward_dir)


def test_staff_counts_match_reference_sql(interrupted, awkward_dir):
    counts_df = interrupted("staff").read(monitors.STAFF_COUNTS)
    assert_matches_definition(counts_df.toArrow(), "stream_staff_counts", awkward_dir)


def test_alerts_match_reference_sql(interrupted, awkward_dir):
    alerts_df = interrupted("alerts").read(monitors.ALERTS)
    assert_matches_definition(alerts_df.toArrow(), "stream_acquirer_hires", awkward_dir)


def test_full_replay_is_idempotent_and_only_writes_offsets(
    spark, interrupted, awkward_dir
):
    store = interrupted("graph")
    paths_before = {table.name: store.paths(table) for table in store.tables()}
    graph_loader(store).process(Inputs(spark, awkward_dir).log().read())
    changed_tables = [
        table.name
        for table in store.tables()
        if store.paths(table) != paths_before[table.name]
    ]
    assert changed_tables == ["graph_loader_offsets"]


def test_processes_exactly_once_across_crash_and_restart(spark, tmp_path):
    log = MessageLog(spark, str(tmp_path / "log"))
    store = Store(spark, str(tmp_path / "graph"))
    publish_records(create_df(spark, COMPANY_SCHEMA, [(1, 1, "Oak", 5)]), COMPANY, log)
    loader = node_loader(store, TopicMapping(COMPANY))
    checkpoint = str(tmp_path / "checkpoint")

    def crash_after_writing(commit, batch_df):
        loader.apply(commit, batch_df)
        commit.wait()
        raise OSError("connection lost")

    with pytest.raises(StreamingQueryException):
        replace(loader, apply=crash_after_writing).start(log.stream(), checkpoint)
    assert Store(spark, store.folder).version == 0

    for _ in range(2):
        loader.start(log.stream(), checkpoint)
    assert rows(store.read(tables.ORGANIZATIONS), "company_name", "record_count") == [
        ("Oak", 1)
    ]
    assert store.version == 1


def test_last_write_wins_between_batch_and_streaming_loads(spark, tmp_path):
    log = MessageLog(spark, str(tmp_path / "log"))
    folder = str(tmp_path / "graph")

    def create_company_df(name):
        return create_df(spark, COMPANY_SCHEMA, [(1, 1, name, None)])

    def read_company_name():
        return Store(spark, folder).read(tables.ORGANIZATIONS).first().company_name

    publish_records(create_company_df("streamed"), COMPANY, log)
    loader = node_loader(Store(spark, folder), TopicMapping(COMPANY))
    query = loader.start(log.stream(), str(tmp_path / "checkpoint"), follow=True)
    try:
        query.processAllAvailable()
        load_nodes(Store(spark, folder), {COMPANY: create_company_df("loaded")})
        assert read_company_name() == "loaded"
        publish_records(create_company_df("streamed again"), COMPANY, log)
        query.processAllAvailable()
    finally:
        query.stop()
    assert read_company_name() == "streamed again"
    assert rows(log.read(), "offset_no") == [(0,), (1,)]


def test_stream_from_latest_skips_only_messages_before_first_start(spark, tmp_path):
    log = MessageLog(spark, str(tmp_path / "log"))
    store = Store(spark, str(tmp_path / "graph"))
    loader = replace(node_loader(store, TopicMapping(COMPANY)), compact_every=1)
    checkpoint = str(tmp_path / "checkpoint")
    for company_id in (1, 2):
        publish_records(
            create_df(spark, COMPANY_SCHEMA, [(1, company_id, "Oak", 5)]),
            COMPANY,
            log,
            1,
        )
        loader.start(log.stream_from_latest(checkpoint), checkpoint)
    assert rows(store.read(tables.ORGANIZATIONS), "company_id") == [(2,)]
    assert len(store.paths(tables.ORGANIZATIONS)) == 1


def create_messages_df(spark, first_offset, **records_by_topic):
    payloads = [
        (topic, json.dumps(records).encode())
        for topic, records in records_by_topic.items()
    ]
    data = [
        (topic, 0, first_offset, SECOND_LOAD_TIME, payload)
        for topic, payload in payloads
    ]
    return create_df(spark, messages.MESSAGE_SCHEMA, data)


STATEFUL_HANDLER_FACTORIES = {
    "graph": lambda store, graph: graph_loader(store, now=SECOND_LOAD_TIME),
    "links": lambda store, graph: monitors.link_monitor(store, graph.company_ids),
    "staff": lambda store, graph: monitors.staff_monitor(store, TODAY),
    "alerts": monitors.hire_monitor,
}


@pytest.fixture(scope="module")
def compacted(spark, tmp_path_factory):
    """Seed each consumer with 2,000 or 20,000 hires and compact its store.

    Both sizes fill at least one bucket of every table.
    """
    root = tmp_path_factory.mktemp("sizes")

    def seed_consumer(case):
        name, size = case
        ids_df = spark.range(0, size, 2).selectExpr("id AS seq", "id AS company_id")
        acquisitions_df = ids_df.selectExpr(
            "seq", "seq + 2 AS parent_company_id", "seq AS acquired_company_id"
        )
        date_exprs = ("'2010-01-01' AS start_date", "'2011-01-01' AS end_date")
        graph = RecordGraph(
            ids_df,
            acquisitions_df,
            ids_df.selectExpr("*", "seq + 2 AS person_id", *date_exprs),
            TODAY,
        )
        consumer = STATEFUL_HANDLER_FACTORIES[name](
            Store(spark, str(root / f"{name}-{size}")), graph
        )
        hires = [make_stint(n, n, "2020-01-01") for n in range(size)]
        companies = [company(n, "Oak") for n in range(size)]
        consumer.process(
            create_messages_df(spark, 0, persons=hires, companies=companies)
        )
        consumer.store.compact(bucket_rows=1000)
        return consumer

    return run_all(
        seed_consumer,
        [
            (name, size)
            for name in STATEFUL_HANDLER_FACTORIES
            for size in (2_000, 20_000)
        ],
    )


@pytest.mark.parametrize("name", STATEFUL_HANDLER_FACTORIES)
def test_small_batch_read_volume_does_not_scale_with_store_size(spark, compacted, name):
    # A batch reads one bucket per key, so use a single company: an acquirer for alerts,
    # otherwise a late-arriving company.
    company_id = 4 if name == "alerts" else 5
    batch_df = create_messages_df(
        spark,
        1,
        persons=[make_stint(4, company_id, None)],
        companies=[company(company_id, "Elm")],
    )
    rows_read_small, rows_read_large = (
        count_input_rows(
            spark, partial(compacted[name, size].result().process, batch_df)
        )
        for size in (2_000, 20_000)
    )
    assert 0 < rows_read_large < 1.5 * rows_read_small


def test_micro_batches_use_aqe_for_skew_handling(spark, small_dir, tmp_path):
    plans = []

    def capture_plan(commit, batch_df):
        plans.append(batch_df._jdf.queryExecution().executedPlan().toString())

    consumer = Consumer("planner", Store(spark, str(tmp_path / "store")), capture_plan)
    consumer.start(
        Inputs(spark, small_dir).log().stream(), str(tmp_path / "checkpoint")
    )
    assert plans and all(plan.startswith("AdaptiveSparkPlan") for plan in plans)


def test_topic_mappings_and_entities_are_validated_on_construction():
    with pytest.raises(ValueError, match="at least one"):
        TopicMapping()
    with pytest.raises(ValueError, match="only once"):
        TopicMapping(COMPANY, replace(COMPANY, topic="firms"))
    with pytest.raises(ValueError, match="not mapped"):
        STANDARD_TOPICS.only("offices")
    with pytest.raises(ValueError, match="no field"):
        replace(COMPANY, key=("code",))


def test_converts_messages_to_and_from_kafka_rows(spark):
    outgoing_df = create_df(
        spark,
        "topic string, partition_no int, position long, payload binary",
        [("companies", 3, position, b"[%d]" % position) for position in (2, 0, 1)],
    )
    produced_df = messages.to_kafka(outgoing_df)
    assert produced_df.columns == ["topic", "partition", "value"]
    assert [bytes(row.value) for row in produced_df.collect()] == [
        b"[0]",
        b"[1]",
        b"[2]",
    ]

    consumed_df = produced_df.selectExpr(
        "*", "binary(NULL) key", "7L offset", "now() timestamp"
    )
    assert (
        messages.from_kafka(consumed_df).dtypes
        == create_df(spark, messages.MESSAGE_SCHEMA, []).dtypes
    )


def test_kafka_source_sets_rate_limit_and_starting_offsets():
    session = MagicMock()
    stream_options, batch_options = (
        reader.format().options for reader in (session.readStream, session.read)
    )
    kafka = KafkaTopics(session, "broker.example:9092", ["persons"], partitions=2)

    kafka.stream()
    assert stream_options.call_args.kwargs == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "persons",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": 100_000,
    }
    replace(kafka, options={"maxOffsetsPerTrigger": "7"}).stream_from_latest(
        "checkpoint"
    )
    assert stream_options.call_args.kwargs["startingOffsets"] == "latest"
    assert stream_options.call_args.kwargs["maxOffsetsPerTrigger"] == "7"
    kafka.read(from_offset=10)
    assert json.loads(batch_options.call_args.kwargs["startingOffsets"]) == {
        "persons": {"0": 10, "1": 10}
    }
