"""Streaming monitors for traffic, pending links, staff counts and hiring alerts.

Each micro-batch looks up only its own keys in the stored state. After the store is compacted,
these lookups scan only the buckets that contain those keys.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlink.analysis.workforce import AlumniWatchlist
from firmlink.functions.dates import has_ended, resolve_utc_now
from firmlink.graph import Graph, as_stints
from firmlink.model import (
    ACQUISITION,
    COMPANY,
    EMPLOYMENT,
    JOB_KEY,
    STANDARD_TOPICS,
    STINT_KEY,
)
from firmlink.operators.joins import with_membership_flag, skew_join
from firmlink.operators.rows import latest_per_key, union_all
from firmlink.scratch import materialize
from firmlink.sources.decoding import decode, record_columns, split_arrays
from firmlink.sources.store import Commit, Store, Table
from firmlink.streaming.consumer import Consumer


def _build_sum_rules(*columns: str) -> dict[str, str]:
    return {name: f"sum({name})" for name in columns}


TRAFFIC = Table(
    "traffic",
    ("topic", "hour_start"),
    _build_sum_rules("messages", "malformed", "elements", "payload_bytes"),
)
STAFF_COUNTS = Table(
    "staff_counts", ("company_id",), _build_sum_rules("current_people", "former_people")
)
# 'linked' sorts before 'pending', so min() never reverts a resolved link to pending.
LINKS = Table(
    "links",
    ("company_id", "topic", "other_id"),
    {"record_count": "sum(record_count)", "link_state": "min(link_state)"},
    looked_up_by="company_id",
)
ALERTS = Table("alerts", looked_up_by="person_id")

_KNOWN_COMPANIES = Table("known_companies", looked_up_by="company_id")
_ARRIVED_COMPANIES = Table(
    "arrived_companies", ("company_id",), looked_up_by="company_id"
)
_COUNTED_STINTS = Table("counted_stints", STINT_KEY, looked_up_by="person_id")
_WATCHED_ALUMNI = Table("watched_alumni", looked_up_by="person_id")
_WATCHED_ACQUISITIONS = Table("watched_deals", looked_up_by="current_company_id")


def traffic_monitor(store: Store) -> Consumer:
    """Create a consumer that aggregates TRAFFIC by UTC event-time hour, including all late data."""

    def update_traffic(commit: Commit, messages_df: DataFrame) -> None:
        hour_start = F.window("sent_at", "1 hour")["start"].alias("hour_start")
        traffic_df = (
            split_arrays(messages_df)
            .groupBy("topic", hour_start)
            .agg(
                F.expr("count(*) AS messages"),
                F.expr("count_if(elements IS NULL) AS malformed"),
                F.expr("sum(coalesce(array_size(elements), 0)) AS elements"),
                F.expr("sum(coalesce(octet_length(payload), 0)) AS payload_bytes"),
            )
        )
        commit.merge(TRAFFIC, traffic_df)

    return Consumer("traffic_monitor", store, update_traffic)


def link_monitor(store: Store, known_company_ids_df: DataFrame) -> Consumer:
    """Create a consumer that tracks relationships with an unknown parent or employer in LINKS.

    A link stays 'pending', with no expiry, until its company appears on the stream. It then becomes
    'linked'. `known_company_ids_df` is read only once, when the store is initialized.
    """
    if _KNOWN_COMPANIES not in store:
        with store.commit() as commit:
            commit.replace(_KNOWN_COMPANIES, known_company_ids_df)
        store.compact()

    def update_links(commit: Commit, messages_df: DataFrame) -> None:
        records_df = _decode_valid_records(
            messages_df, *STANDARD_TOPICS.topics
        ).selectExpr(
            "coalesce(parent_company_id, company_id) AS company_id",
            "topic",
            "coalesce(acquired_company_id, person_id) AS other_id",
        )
        counts_df = materialize(
            records_df.groupBy(*LINKS.key).agg(F.count("*").alias("record_count"))
        )
        known_df = store.read(_KNOWN_COMPANIES, matching=counts_df.select("company_id"))
        unmatched_df = materialize(
            skew_join(counts_df, known_df, "company_id", "left_anti")
        )
        new_companies_df = unmatched_df.where(F.col("topic") == COMPANY.topic).select(
            "company_id"
        )
        commit.merge(_ARRIVED_COMPANIES, new_companies_df)

        arrived_companies_df = new_companies_df
        links_df = unmatched_df.where(
            F.col("topic").isin(ACQUISITION.topic, EMPLOYMENT.topic)
        )
        if LINKS in store:
            existing_companies_df = store.read(
                _ARRIVED_COMPANIES, matching=links_df.select("company_id")
            )
            arrived_companies_df = new_companies_df.union(
                existing_companies_df
            ).distinct()
            pending_df = store.read(LINKS, matching=new_companies_df).where(
                "link_state = 'pending'"
            )
            links_df = links_df.union(pending_df.select(*LINKS.key, F.lit(0)))
        link_state = F.expr("if(has_arrived, 'linked', 'pending') AS link_state")
        flagged_df = with_membership_flag(
            links_df, "company_id", arrived_companies_df, "has_arrived"
        )
        commit.merge(
            LINKS, LINKS.combine(flagged_df.select(*links_df.columns, link_state))
        )

    return Consumer("link_monitor", store, update_links, STANDARD_TOPICS.topics)


def staff_monitor(store: Store, today: date | None = None) -> Consumer:
    """Create a consumer that counts current and former employees per company in STAFF_COUNTS.

    A person is a former employee if all their stints at the company have ended. Each micro-batch
    adds deltas for only the jobs it contains, so a large employer is never fully recounted. A
    stint's status is evaluated on arrival, as of `today` (default: the processing date).
    """

    def update_staff_counts(commit: Commit, messages_df: DataFrame) -> None:
        stints_df = as_stints(
            _decode_valid_records(messages_df, EMPLOYMENT.topic)
        ).select(
            *STINT_KEY,
            (~has_ended("end_day", today or resolve_utc_now().date())).alias(
                "is_current"
            ),
            F.struct("partition_no", "offset_no", "element_no").alias("seq"),
        )
        commit.merge(_COUNTED_STINTS, _COUNTED_STINTS.combine(stints_df))
        incoming_df = commit.written(_COUNTED_STINTS)

        version_dfs = [
            incoming_df.withColumn("was_current", F.lit(None).cast("boolean"))
        ]
        if _COUNTED_STINTS in store:
            existing_df = store.read(
                _COUNTED_STINTS, matching=incoming_df.select(*JOB_KEY)
            )
            version_dfs.append(
                existing_df.withColumn("was_current", F.col("is_current"))
            )
        deltas_df = (
            latest_per_key(
                union_all(version_dfs), STINT_KEY, was_current=F.bool_or("was_current")
            )
            .groupBy(*JOB_KEY)
            .agg(
                F.bool_or("was_current").alias("before"),
                F.bool_or("is_current").alias("after"),
            )
            .groupBy("company_id")
            .agg(
                F.expr("count_if(after) - count_if(before) AS current_people"),
                F.expr("count_if(NOT after) - count_if(NOT before) AS former_people"),
            )
        )
        commit.merge(STAFF_COUNTS, deltas_df)

    return Consumer("staff_monitor", store, update_staff_counts, [EMPLOYMENT.topic])


def hire_monitor(store: Store, graph: Graph) -> Consumer:
    """Create a consumer that alerts when a company hires a former employee of one it acquired.

    `graph` is read only once, when the store is initialized. Each alert is appended to ALERTS
    exactly once, even across restarts.
    """
    if _WATCHED_ALUMNI not in store:
        full_watchlist = AlumniWatchlist.of(graph)
        with store.commit() as commit:
            commit.replace(_WATCHED_ALUMNI, full_watchlist.entries)
            commit.replace(_WATCHED_ACQUISITIONS, full_watchlist.deals)
        store.compact()

    def emit_alerts(commit: Commit, messages_df: DataFrame) -> None:
        stints_df = as_stints(_decode_valid_records(messages_df, EMPLOYMENT.topic))
        hires_df = (
            stints_df.where(~has_ended("end_day", graph.today))
            .select(*JOB_KEY)
            .distinct()
        )
        hires_df = materialize(hires_df)
        watchlist = AlumniWatchlist(
            store.read(_WATCHED_ALUMNI, hires_df.select("person_id")),
            store.read(
                _WATCHED_ACQUISITIONS,
                hires_df.selectExpr("company_id AS current_company_id"),
            ),
        )
        alerts_df = watchlist.matches(hires_df)
        if ALERTS in store:
            alerts_df = materialize(alerts_df)
            alerts_df = alerts_df.join(
                store.read(ALERTS, matching=alerts_df), alerts_df.columns, "left_anti"
            )
        commit.merge(ALERTS, alerts_df)

    return Consumer("hire_monitor", store, emit_alerts, [EMPLOYMENT.topic])


def _decode_valid_records(messages_df: DataFrame, *topics: str) -> DataFrame:
    mapping = STANDARD_TOPICS.only(*topics)
    return (
        decode(messages_df.where(F.col("topic").isin(*topics)), mapping)
        .where("reason IS NULL")
        .select(
            "topic",
            "partition_no",
            "offset_no",
            "element_no",
            *record_columns(*mapping),
        )
    )
