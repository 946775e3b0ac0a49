"""Batch jobs that build, update and query a stored graph."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlink import tables
from firmlink.analysis import quality
from firmlink.graph import StoredGraph
from firmlink.loading import batch
from firmlink.loading.edges import advance_day, replay_held_edges
from firmlink.loading.export import export_json
from firmlink.model import (
    ACQUISITION,
    COMPANY,
    ACQUISITION_KEY,
    EMPLOYMENT,
    JOB_KEY,
    STINT_KEY,
    Entity,
    TopicMapping,
)
from firmlink.plans.inputs import (
    FIRST_LOAD_TIME,
    SIX_MONTHS_LATER,
    SECOND_LOAD_TIME,
    Inputs,
    create_store,
)
from firmlink.scratch import new_output_path
from firmlink.sources.files import file_record_seq, decode_file_records
from firmlink.sources.store import Store

_AUDIT_COLUMNS = ("created", "updated")


def build_graph_latest_stint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the graph without job history and return each person's latest record and edge type."""
    inputs = Inputs(spark, data_dir)
    graph = batch.build_graph(
        spark,
        new_output_path(spark, "graph"),
        companies=inputs.records(COMPANY),
        employments=inputs.records(EMPLOYMENT),
        now=FIRST_LOAD_TIME,
        job_history=False,
    )
    edges_df = graph.edges.selectExpr("src_id AS person_id", "edge_type")
    return graph.persons.select(*JOB_KEY, "employment_title").join(
        edges_df, "person_id", "left"
    )


def update_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the graph, apply the second load, and return the edges with creation timestamps."""
    inputs = Inputs(spark, data_dir)
    path = new_output_path(spark, "graph")
    batch.build_graph(spark, path, *inputs.first_load().values(), now=FIRST_LOAD_TIME)
    graph = batch.update_graph(
        spark, path, *inputs.second_load().values(), now=SECOND_LOAD_TIME
    )
    return graph.edges.select(*tables.EDGE_KEY, "created")


def upsert_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert organizations from both loads and return them with audit timestamps."""
    return _nodes_after_both_loads(Inputs(spark, data_dir), COMPANY)


def upsert_subsidiaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert subsidiaries from both loads and return each with its latest parent."""
    return _nodes_after_both_loads(Inputs(spark, data_dir), ACQUISITION)


def upsert_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert persons from both loads and return the last employment record received for each."""
    return _nodes_after_both_loads(Inputs(spark, data_dir), EMPLOYMENT)


def upsert_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert stints from both loads, keeping the latest per person, company and start date."""
    inputs = Inputs(spark, data_dir)
    store = create_store(spark)
    batch.load_stints(store, inputs.records(EMPLOYMENT), FIRST_LOAD_TIME)
    batch.load_stints(
        store, inputs.second_load(EMPLOYMENT)[EMPLOYMENT], SECOND_LOAD_TIME
    )
    return store.read(tables.STINTS).select(
        *STINT_KEY, "employment_title", "end_day", *_AUDIT_COLUMNS
    )


def upsert_open_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load company files with arbitrary fields as properties and return the stored properties."""
    entity = replace(COMPANY, open_properties=True)
    store = create_store(spark)
    files_df = Inputs(spark, data_dir).files().where(F.col("topic") == entity.topic)
    records_df = decode_file_records(files_df, TopicMapping(entity)).select(
        *entity.fields, file_record_seq()
    )
    batch.load_nodes(store, {entity: records_df}, FIRST_LOAD_TIME)
    properties = F.explode("properties").alias("property_name", "property_value")
    return store.read(tables.ORGANIZATIONS).select("company_id", properties)


def patch_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patch only the headcounts from the second load and return the outcome per organization."""
    inputs = Inputs(spark, data_dir)
    store = create_store(spark)
    batch.load_nodes(store, inputs.first_load(COMPANY), FIRST_LOAD_TIME)
    headcounts_df = inputs.second_load(COMPANY)[COMPANY].select(
        "seq", "company_id", "headcount"
    )
    batch.patch_nodes(store, COMPANY, headcounts_df, SECOND_LOAD_TIME)
    outcome = (
        F.when(F.col("created") == SECOND_LOAD_TIME, "inserted")
        .when(F.col("updated") == SECOND_LOAD_TIME, "patched")
        .otherwise("untouched")
    )
    return store.read(tables.ORGANIZATIONS).select(
        *COMPANY.fields, outcome.alias("outcome")
    )


def merge_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge ACQUIRED edges from both loads and return them with audit timestamps."""
    inputs = Inputs(spark, data_dir)
    store = _load_initial_graph(inputs, COMPANY, ACQUISITION)
    batch.load_graph(store, inputs.second_load(COMPANY, ACQUISITION), SECOND_LOAD_TIME)
    edges_df = StoredGraph(spark, store.folder).edges
    return edges_df.select("src_id", "dst_id", *_AUDIT_COLUMNS).toDF(
        *ACQUISITION_KEY, *_AUDIT_COLUMNS
    )


def retire_works_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance the graph's as-of date by six months and return the jobs whose edges changed."""
    store = _load_initial_graph(Inputs(spark, data_dir), COMPANY, EMPLOYMENT)
    initial_version = store.version
    advance_day(store, SIX_MONTHS_LATER)
    return (
        StoredGraph(spark, store.folder)
        .edge_changes(initial_version)
        .groupBy("src_id", "dst_id")
        .agg(F.expr("bool_or(NOT live)"), F.expr("bool_or(live)"))
        .toDF(*JOB_KEY, "works_at_removed", "ex_employee_added")
    )


def replay_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the company updates, replay pending orphan edges, and return the added edges."""
    inputs = Inputs(spark, data_dir)
    store = _load_initial_graph(inputs)
    initial_version = store.version
    batch.load_graph(store, inputs.second_load(COMPANY), SECOND_LOAD_TIME)
    replay_held_edges(store, SECOND_LOAD_TIME)
    return (
        StoredGraph(spark, store.folder)
        .edge_changes(initial_version)
        .select(*tables.EDGE_KEY)
    )


def edge_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply both loads and diff the stored graph's edges against a full rebuild."""
    inputs = Inputs(spark, data_dir)
    store = _load_initial_graph(inputs)
    batch.load_graph(store, inputs.second_load(), SECOND_LOAD_TIME)
    return quality.detect_edge_drift(StoredGraph(spark, store.folder))


def export_graph_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored graph as gzipped JSON Lines, then read the export back."""
    export_dir = new_output_path(spark, "export")
    export_json(
        StoredGraph(spark, _load_initial_graph(Inputs(spark, data_dir)).folder),
        export_dir,
        "gzip",
    )
    line_schema = (
        "kind string, label string, id bigint, source struct<id bigint>, target struct<id bigint>,"
        " properties struct<company_name string, employment_title string>"
    )
    return (
        spark.read.text(export_dir)
        .withColumn("line", F.from_json("value", line_schema))
        .selectExpr(
            "line.kind",
            "line.label",
            "coalesce(line.id, line.source.id) AS id",
            "line.target.id AS target_id",
            "coalesce(line.properties.company_name, line.properties.employment_title) AS caption",
            "value AS json_line",
        )
    )


def _load_initial_graph(inputs: Inputs, *entities: Entity) -> Store:
    store = create_store(inputs.spark)
    batch.load_graph(store, inputs.first_load(*entities), FIRST_LOAD_TIME)
    return store


def _nodes_after_both_loads(inputs: Inputs, entity: Entity) -> DataFrame:
    store = create_store(inputs.spark)
    batch.load_nodes(store, inputs.first_load(entity), FIRST_LOAD_TIME)
    batch.load_nodes(store, inputs.second_load(entity), SECOND_LOAD_TIME)
    properties = [name for name in entity.fields if name not in entity.key]
    return store.read(tables.node_table(entity)).select(
        *entity.key, *properties, *_AUDIT_COLUMNS
    )
