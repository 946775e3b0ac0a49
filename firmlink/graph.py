"""DataFrame representation of the graph, built from raw records or read from a store."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from firmlink import tables
from firmlink.functions.dates import parse_date, has_ended, resolve_utc_now
from firmlink.model import (
    ACQUIRED,
    ACQUISITION,
    COMPANY,
    ACQUISITION_KEY,
    EMPLOYMENT,
    EX_EMPLOYEE_OF,
    JOB_KEY,
    STANDARD_TOPICS,
    WORKS_AT,
    Entity,
    InputError,
)
from firmlink.operators.joins import skew_join, sparse_join
from firmlink.operators.rows import fan_out, latest_per_key, union_all
from firmlink.scratch import materialize
from firmlink.sources.decoding import reject_reason
from firmlink.sources.store import Store, Table


def filter_valid_records(records: DataFrame, entity: Entity) -> DataFrame:
    """Return the records that pass the entity's validation rules."""
    return records.where(reject_reason(entity).isNull())


def get_latest_nodes(records: DataFrame, entity: Entity) -> DataFrame:
    """Return the latest valid record for each entity key."""
    return latest_per_key(filter_valid_records(records, entity), entity.key)


def node_id(records: DataFrame, key_cols: Sequence[str]) -> Column:
    """Return the node ID used by edges: the key if it is a single integer, else a 64-bit hash."""
    is_integer_key = len(key_cols) == 1 and isinstance(
        records.schema[key_cols[0]].dataType, IntegralType
    )
    return F.col(key_cols[0]).cast("long") if is_integer_key else F.xxhash64(*key_cols)


def with_parsed_dates(employments: DataFrame) -> DataFrame:
    """Add `start_day` and `end_day` parsed from the date strings, or null if unparseable."""
    date_cols = {
        "start_day": parse_date("start_date"),
        "end_day": parse_date("end_date"),
    }
    return employments.withColumns(date_cols)


def as_stints(employments: DataFrame) -> DataFrame:
    """Replace the date strings in employment records with parsed dates."""
    return with_parsed_dates(employments).drop("start_date", "end_date")


def aggregate_job_status(
    stints: DataFrame, today: date, *extra_aggs: Column
) -> DataFrame:
    """Flag whether any stint is current and whether any has ended, per person and company."""
    is_ended = has_ended("end_day", today)
    return stints.groupBy(*JOB_KEY).agg(
        F.bool_or(~is_ended).alias("is_current"),
        F.bool_or(is_ended).alias("is_former"),
        *extra_aggs,
    )


def build_job_edges(jobs: DataFrame) -> DataFrame:
    """Expand each job into both edge types, setting `live` by status and keeping input columns."""
    edge_types = fan_out(
        {"edge_type": F.lit(WORKS_AT), "live": "is_current"},
        {"edge_type": F.lit(EX_EMPLOYEE_OF), "live": "is_former"},
    )
    return jobs.select(
        "*", edge_types, F.expr("person_id AS src_id"), F.expr("company_id AS dst_id")
    )


class Graph(ABC):
    """Graph interface used by all analyses. Each table is a lazy plan built on first access.

    Attributes:
        today: The as-of date that determines whether a job is current or has ended.
        entities: The node types in the graph.
    """

    today: date
    entities: Iterable[Entity] = STANDARD_TOPICS

    @abstractmethod
    def _records(self, entity: Entity) -> DataFrame:
        """Return all records for the entity, including superseded versions."""

    @abstractmethod
    def _table(
        self, table: Table, entity: Entity, key_filter: DataFrame | None = None
    ) -> DataFrame:
        """Return the entity's latest record per table key, optionally limited to `key_filter`."""

    @cached_property
    def organizations(self) -> DataFrame:
        """The latest record per company_id."""
        return self._table(tables.ORGANIZATIONS, COMPANY)

    @cached_property
    def subsidiaries(self) -> DataFrame:
        """The last record per acquired_company_id."""
        return self._table(tables.SUBSIDIARIES, ACQUISITION)

    @cached_property
    def persons(self) -> DataFrame:
        """The latest record per person_id."""
        return self._table(tables.PERSONS, EMPLOYMENT)

    @cached_property
    def acquisitions(self) -> DataFrame:
        """The latest record and its `seq` per (parent, acquired) pair, known companies or not."""
        return self._table(tables.ACQUISITIONS, ACQUISITION)

    @cached_property
    def stints(self) -> DataFrame:
        """The latest record per person, company and start date, including unknown companies."""
        return self._table(tables.STINTS, EMPLOYMENT)

    @cached_property
    def company_ids(self) -> DataFrame:
        """The IDs of all organizations."""
        return self.organizations.select("company_id")

    @cached_property
    def deals(self) -> DataFrame:
        """(parent_company_id, acquired_company_id) for every purchase by an organization."""
        return self.at_known_company(
            self.acquisitions.select(*ACQUISITION_KEY), "parent_company_id"
        )

    @cached_property
    def all_jobs(self) -> DataFrame:
        """Jobs as (person_id, company_id, is_current, is_former), including unknown companies."""
        return aggregate_job_status(self.stints, self.today)

    @cached_property
    def jobs(self) -> DataFrame:
        """`all_jobs` filtered to known organizations."""
        return self.at_known_company(self.all_jobs)

    @cached_property
    def derived_edges(self) -> DataFrame:
        """The edges derived from `deals` and `jobs`, as (edge_type, src_id, dst_id)."""
        deal_edges = self.deals.select(F.lit(ACQUIRED), *ACQUISITION_KEY).toDF(
            *tables.EDGE_KEY
        )
        return deal_edges.union(
            build_job_edges(self.jobs).where("live").select(*tables.EDGE_KEY)
        )

    @cached_property
    def edges(self) -> DataFrame:
        """All edges, with (edge_type, src_id, dst_id) as the leading columns."""
        return self.derived_edges

    @cached_property
    def nodes(self) -> DataFrame:
        """All nodes with their label, id and properties. Properties of other labels are null."""
        return union_all(map(self._nodes, self.entities))

    def nodes_ever_holding(self, values: DataFrame) -> DataFrame:
        """Return the `nodes` with any current or superseded record that matches `values`.

        `values` has one column, named after the property to match. Only the matching nodes'
        records are deduplicated to their latest version.
        """
        (property_name,) = values.columns
        node_dfs = [self.nodes.limit(0)]
        for entity in self.entities:
            records = self._records(entity)
            if entity.key == (property_name,):
                node_dfs.append(self._nodes(entity, values))
            elif property_name in records.columns:
                keys = skew_join(records, values, property_name, "left_semi").select(
                    *entity.key
                )
                node_dfs.append(self._nodes(entity, materialize(keys)))
        return union_all(node_dfs)

    def stints_of(self, ids: DataFrame) -> DataFrame:
        """Return `stints` for the given company_id or person_id values, filtered pre-shuffle."""
        return self._table(tables.STINTS, EMPLOYMENT, ids)

    def at_known_company(self, df: DataFrame, id_col: str = "company_id") -> DataFrame:
        """Return the rows whose `id_col` references a known organization."""
        return skew_join(df, self.company_ids.toDF(id_col), id_col, "left_semi")

    def with_name(self, df: DataFrame, id_col: str, name_col: str) -> DataFrame:
        """Add the organization name for `id_col` as `name_col`, or null if there is no match."""
        names = self.organizations.select("company_id", "company_name")
        return skew_join(df, names.toDF(id_col, name_col), id_col, "left")

    def register_views(self) -> None:
        """Register the graph's tables as temporary views under their attribute names."""
        view_names = "nodes edges organizations subsidiaries persons acquisitions stints deals jobs"
        for name in view_names.split():
            getattr(self, name).createOrReplaceTempView(name)

    def _nodes(self, entity: Entity, key_filter: DataFrame | None = None) -> DataFrame:
        df = self._table(tables.node_table(entity), entity, key_filter)
        extra_cols = df.drop("seq", "record_count", *entity.fields).columns
        return df.select(
            F.lit(entity.label).alias("label"),
            node_id(df, entity.key).alias("id"),
            *(
                name
                for name in (*entity.fields, *extra_cols)
                if name not in ("label", "id")
            ),
        )


class RecordGraph(Graph):
    """A graph built from a single batch of raw records, without persisting anything.

    Each input has its entity's fields and a `seq` column giving the arrival order.
    """

    def __init__(
        self,
        companies: DataFrame,
        acquisitions: DataFrame,
        employments: DataFrame,
        today: date,
    ) -> None:
        self._inputs = {
            COMPANY: companies,
            ACQUISITION: acquisitions,
            EMPLOYMENT: employments,
        }
        self.today = today

    def _records(self, entity: Entity) -> DataFrame:
        return self._inputs[entity]

    def _table(
        self, table: Table, entity: Entity, key_filter: DataFrame | None = None
    ) -> DataFrame:
        records = self._records(entity)
        if key_filter is not None:
            records = skew_join(
                records, key_filter.distinct(), key_filter.columns, "left_semi"
            )
        return _deduplicate_valid_records(records, table, entity)


class StoredGraph(Graph):
    """A graph written by batch or streaming loads, as of one commit, with audit timestamps.

    `today` defaults to the date of the latest employment load. Analyses evaluate stored records as
    of that date, so they are correct even before held edges are replayed or edges are refreshed
    to that date.
    """

    def __init__(
        self, spark: SparkSession, path: str, today: date | None = None
    ) -> None:
        self.store = Store(spark, path)
        if not self.store.version:
            raise InputError(f"{path} holds no graph")
        load_date = self.store.properties.get("today")
        self.today = today or (
            date.fromisoformat(load_date) if load_date else resolve_utc_now().date()
        )

    @cached_property
    def edges(self) -> DataFrame:
        """The stored edges, with `created` and `updated` timestamps."""
        if tables.EDGES not in self.store:
            return _with_null_timestamps(self.derived_edges.limit(0))
        active_edges = self.store.read(tables.EDGES).where("live AND NOT held")
        return active_edges.select(*tables.EDGE_KEY, "created", "updated")

    @cached_property
    def jobs(self) -> DataFrame:
        """`all_jobs` filtered to known organizations, without shuffling jobs by employer."""
        if tables.STINTS not in self.store:
            return self.all_jobs
        employer_ids = self.store.scan(tables.STINTS).select("company_id").distinct()
        unknown_ids = employer_ids.join(self.company_ids, "company_id", "left_anti")
        return sparse_join(self.all_jobs, unknown_ids, "company_id", "left_anti")

    @cached_property
    def entities(self) -> list[Entity]:
        """The standard entities, plus user-defined entities inferred from their stored tables."""
        entities = {entity.label: entity for entity in STANDARD_TOPICS}
        for table in self.store.tables():
            if table.label and table.label not in entities:
                schema = self.store.scan(table).drop("seq", "record_count").schema
                entities[table.label] = Entity(
                    table.name, table.label, table.key, schema
                )
        return list(entities.values())

    def edge_changes(self, since_version: int) -> DataFrame:
        """Return the edges upserted (`live`) or deleted (not `live`) after `since_version`."""
        linked_edges = (
            self.store.read(tables.EDGES)
            .where("NOT held")
            .drop("held", "company_id", "seq")
        )
        return linked_edges.where(F.col("commit_no") > since_version)

    def _records(self, entity: Entity) -> DataFrame:
        table = tables.node_table(entity)
        return (
            self.store.scan(table)
            if table in self.store
            else self._table(table, entity)
        )

    def _table(
        self, table: Table, entity: Entity, key_filter: DataFrame | None = None
    ) -> DataFrame:
        if table in self.store:
            return self.store.read(table, key_filter)
        empty_df = self.store.spark.createDataFrame([], entity.schema).limit(0)
        return _with_null_timestamps(
            _deduplicate_valid_records(
                empty_df.withColumn("seq", F.lit(0)), table, entity
            )
        )


def _deduplicate_valid_records(
    records: DataFrame, table: Table, entity: Entity
) -> DataFrame:
    valid_df = filter_valid_records(records, entity)
    return latest_per_key(
        as_stints(valid_df) if table is tables.STINTS else valid_df, table.key
    )


def _with_null_timestamps(df: DataFrame) -> DataFrame:
    return df.withColumns(
        dict.fromkeys(("created", "updated"), F.lit(None).cast("timestamp"))
    )
