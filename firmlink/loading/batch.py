"""Batch loads. Each load is a single atomic commit across all of its tables."""

from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlink import tables
from firmlink.functions.json_text import encode
from firmlink.graph import StoredGraph, filter_valid_records, as_stints
from firmlink.loading import edges
from firmlink.loading.upsert import Load
from firmlink.model import ACQUISITION, COMPANY, EMPLOYMENT, Entity, InputError
from firmlink.operators.rows import latest_per_key, union_all
from firmlink.scratch import run_concurrently, temporary_tables
from firmlink.sources.decoding import reject_reason
from firmlink.sources.files import REJECT_COLUMN, read_records
from firmlink.sources.store import Store

# A path to JSON-array files, or records with their entity's fields and the arrival order `seq`.
Batch = str | DataFrame
Records = Mapping[Entity, DataFrame]


def build_graph(
    spark: SparkSession,
    path: str,
    companies: Batch,
    acquisitions: Batch | None = None,
    employments: Batch | None = None,
    now: datetime | None = None,
    job_history: bool = True,
    open_properties: bool = False,
    custom_batches: Mapping[Entity, Batch] | None = None,
) -> StoredGraph:
    """Write a new graph to `path`, using `now` for both audit timestamps and date comparisons.

    Without `job_history` a person keeps only the last record received, and so at most one edge.
    With `open_properties` the undeclared fields in files are kept too, in a map named `properties`.
    `custom_batches` holds the batches of any additional entities, loaded with their links.
    Raises InputError if an input is missing, empty or not valid JSON.
    """
    store = Store(spark, path)
    if store.version:
        raise FileExistsError(f"{path} already holds a graph")
    with temporary_tables(spark):
        standard_batches = (companies, acquisitions, employments)
        records = read_batches(
            spark, *standard_batches, open_properties, custom_batches
        )
        load_graph(store, records, now, job_history)
    return StoredGraph(spark, path)


def update_graph(
    spark: SparkSession,
    path: str,
    companies: Batch | None = None,
    acquisitions: Batch | None = None,
    employments: Batch | None = None,
    now: datetime | None = None,
    open_properties: bool = False,
    custom_batches: Mapping[Entity, Batch] | None = None,
) -> StoredGraph:
    """Apply an incremental load to the graph at `path`. On failure, the graph is unchanged."""
    store = StoredGraph(spark, path).store
    with temporary_tables(spark):
        standard_batches = (companies, acquisitions, employments)
        load_graph(
            store,
            read_batches(spark, *standard_batches, open_properties, custom_batches),
            now,
        )
    return StoredGraph(spark, path)


def load_graph(
    store: Store,
    records: Records,
    now: datetime | None = None,
    job_history: bool = True,
) -> None:
    """Merge raw records into the nodes, record tables and edges, and quarantine invalid ones."""
    with temporary_tables(store.spark), store.commit() as commit:
        load = Load.of_batch(commit, now)
        apply_to_graph(load, _quarantine_invalid_records(load, records), job_history)


def load_nodes(store: Store, records: Records, now: datetime | None = None) -> None:
    """Upsert the nodes of any entities, without deriving edges."""
    with store.commit() as commit:
        load = Load.of_batch(commit, now)
        apply_to_nodes(load, _quarantine_invalid_records(load, records))


def load_stints(
    store: Store, employments: DataFrame, now: datetime | None = None
) -> None:
    """Merge employment records into the job history only, for a store without nodes and edges."""
    with store.commit() as commit:
        load = Load.of_batch(commit, now)
        load.upsert(
            tables.STINTS,
            as_stints(
                _quarantine_invalid_records(load, {EMPLOYMENT: employments})[EMPLOYMENT]
            ),
        )


def patch_nodes(
    store: Store, entity: Entity, updates: DataFrame, now: datetime | None = None
) -> None:
    """Overwrite only the columns present in `updates`, which must include the key and `seq`."""
    partial_entity = entity.narrowed_to(updates.columns)
    with store.commit() as commit:
        load = Load.of_batch(commit, now)
        load.patch(
            tables.node_table(entity),
            _quarantine_invalid_records(load, {partial_entity: updates})[
                partial_entity
            ],
        )


def apply_to_nodes(load: Load, records: Records) -> None:
    """Upsert valid records as nodes."""
    for entity, df in records.items():
        load.upsert(tables.node_table(entity), df)


def apply_to_graph(load: Load, records: Records, job_history: bool = True) -> None:
    """Upsert valid records as nodes and derive their edges.

    Companies in the same load count as known. A streaming load also resolves their pending edges.
    """
    by_label = {entity.label: df for entity, df in records.items()}
    if (employments := by_label.get(EMPLOYMENT.label)) is not None:
        stint_records = (
            employments if job_history else latest_per_key(employments, EMPLOYMENT.key)
        )
        stints = as_stints(stint_records)
        load.upsert(tables.STINTS, stints)
    apply_to_nodes(load, records)

    decisions, upserted_company_ids = [], None
    if ACQUISITION.label in by_label:
        load.upsert(tables.ACQUISITIONS, by_label[ACQUISITION.label])
        decisions.append(edges.acquisition_decisions(load))
    if employments is not None:
        decisions.append(edges.employment_decisions(load, stints))
    for entity, df in records.items():
        decisions += [
            edges.link_decisions(load, entity, link, df) for link in entity.links
        ]
    if COMPANY.label in by_label:
        upserted_company_ids = load.commit.written(tables.ORGANIZATIONS).select(
            "company_id"
        )
    edges.store_edges(load, decisions, upserted_company_ids)


def read_batches(
    spark: SparkSession,
    companies: Batch | None,
    acquisitions: Batch | None,
    employments: Batch | None,
    open_properties: bool = False,
    custom_batches: Mapping[Entity, Batch] | None = None,
) -> Records:
    """Read the given batches by entity. Raises InputError if one is missing, empty or invalid."""
    standard_batches = {
        COMPANY: companies,
        ACQUISITION: acquisitions,
        EMPLOYMENT: employments,
    }
    batches = {
        entity: batch for entity, batch in standard_batches.items() if batch is not None
    }
    batches |= custom_batches or {}
    if not batches:
        raise InputError("a load needs at least one batch")

    def read_batch(entity: Entity) -> DataFrame:
        batch = batches[entity]
        if isinstance(batch, str):
            keep_all_fields = open_properties or entity.open_properties
            return read_records(
                spark, batch, replace(entity, open_properties=keep_all_fields)
            )
        if batch.isEmpty():
            raise InputError(f"the batch of {entity.topic} is empty")
        return batch

    return dict(zip(batches, run_concurrently(spark, read_batch, batches)))


def _quarantine_invalid_records(load: Load, records: Records) -> Records:
    """Write invalid records to the rejects table and return the valid ones."""
    rejects = union_all(
        _format_rejects(load, entity, df) for entity, df in records.items()
    )
    load.commit.merge(tables.REJECTS, rejects.hint("rebalance"))
    return {
        entity: filter_valid_records(df, entity).drop(REJECT_COLUMN)
        for entity, df in records.items()
    }


def _format_rejects(load: Load, entity: Entity, df: DataFrame) -> DataFrame:
    """Format invalid records as JSON: the raw text for file input, otherwise the serialized row."""
    if REJECT_COLUMN in df.columns:
        reason = F.col(REJECT_COLUMN)["reason"]
        record = F.col(REJECT_COLUMN)["raw"].cast("string")
    else:
        reason = reject_reason(entity)
        record = encode(F.struct(*df.drop("seq").columns))
    return df.where(reason.isNotNull()).select(
        F.lit(entity.topic).alias("topic"),
        load.arrival(df).alias("seq"),
        reason.alias("reason"),
        record.alias("record"),
        F.lit(load.now).alias("rejected_at"),
    )
