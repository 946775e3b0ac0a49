"""Data quality checks for raw input records and stored edges."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlink.functions.dates import has_ended
from firmlink.functions.json_text import encode
from firmlink.graph import (
    StoredGraph,
    filter_valid_records,
    as_stints,
    with_parsed_dates,
)
from firmlink.model import (
    ACQUISITION,
    COMPANY,
    ACQUISITION_KEY,
    EMPLOYMENT,
    STANDARD_EDGES,
    STINT_KEY,
)
from firmlink.operators.joins import with_membership_flag, skew_join, sparse_join
from firmlink.operators.rows import fan_out, spread, union_all
from firmlink.tables import EDGE_KEY


def with_employment_status(employments: DataFrame, today: date) -> DataFrame:
    """Add `start_day`, `end_day` and `status`: invalid (unparseable end date), ended or current."""
    status = (
        F.when(F.expr("end_date IS NOT NULL AND end_day IS NULL"), "invalid")
        .when(has_ended("end_day", today), "ended")
        .otherwise("current")
    )
    return with_parsed_dates(employments).withColumn("status", status)


def build_quality_report(
    companies: DataFrame, acquisitions: DataFrame, employments: DataFrame
) -> DataFrame:
    """Return (source_table, rule_name, bad_rows, total_rows) for each data quality rule.

    An input row may violate more than one rule.
    """
    known_ids = _get_company_ids(companies)
    return union_all(
        [
            _check_company_rules(companies),
            _check_acquisition_rules(acquisitions, known_ids),
            _check_employment_rules(employments, known_ids),
        ]
    )


def find_orphan_records(
    companies: DataFrame, acquisitions: DataFrame, employments: DataFrame
) -> DataFrame:
    """Return one row per reference to an unknown company, with the full `record` as JSON."""

    def find_orphans(
        source_table: str, records: DataFrame, **foreign_keys: str
    ) -> DataFrame:
        projections = (
            {"reason": F.lit(r), "missing_company_id": c}
            for r, c in foreign_keys.items()
        )
        refs = records.select("*", fan_out(*projections)).where(
            "missing_company_id IS NOT NULL"
        )
        record_json = encode(F.struct(*records.drop("seq").columns))
        unknown_ids = (
            refs.select(*known_ids.columns)
            .distinct()
            .join(known_ids, known_ids.columns, "left_anti")
        )
        return sparse_join(refs, unknown_ids, "missing_company_id", "left_semi").select(
            F.lit(source_table).alias("source_table"),
            "seq",
            "reason",
            "missing_company_id",
            record_json.alias("record"),
        )

    known_ids = _get_company_ids(companies).toDF("missing_company_id")
    orphan_acquisitions = find_orphans(
        "acquisitions",
        acquisitions,
        unknown_parent="parent_company_id",
        unknown_acquired="acquired_company_id",
    )
    return orphan_acquisitions.union(
        find_orphans("employments", employments, unknown_employer="company_id")
    )


def find_conflicting_records(
    companies: DataFrame, acquisitions: DataFrame, employments: DataFrame
) -> DataFrame:
    """Find keys whose latest record overrides a different one, with record and version counts."""

    def find_conflicts(
        source_table: str, records: DataFrame, key: tuple[str, ...]
    ) -> DataFrame:
        versions = records.groupBy(*records.drop("seq").columns).agg(
            F.max("seq").alias("seq"), F.count("*").alias("records")
        )
        return (
            versions.groupBy(*key)
            .agg(
                F.max("seq").alias("winning_seq"),
                F.sum("records").alias("record_count"),
                F.count("*").alias("version_count"),
            )
            .where("version_count > 1")
            .select(
                F.lit(source_table).alias("source_table"),
                "winning_seq",
                F.col(key[0]).alias("id"),
                "record_count",
                "version_count",
            )
        )

    return union_all(
        [
            find_conflicts(
                "companies", filter_valid_records(companies, COMPANY), COMPANY.key
            ),
            find_conflicts(
                "acquisitions",
                filter_valid_records(acquisitions, ACQUISITION),
                ACQUISITION.key,
            ),
            find_conflicts(
                "employments",
                as_stints(filter_valid_records(employments, EMPLOYMENT)),
                STINT_KEY,
            ),
        ]
    )


def detect_edge_drift(graph: StoredGraph) -> DataFrame:
    """Find differences between the stored edges and those derived from the stored records.

    `drift` is 'missing' for an edge that requires a replay or a later as-of date to be stored. It
    is 'unsupported' for an edge no longer backed by a record, e.g. after an ended job is reopened.
    """
    standard_edges = graph.edges.where(F.col("edge_type").isin(*STANDARD_EDGES))
    stored_edges = standard_edges.select(*EDGE_KEY, F.lit(True).alias("is_stored"))
    return (
        stored_edges.union(graph.derived_edges.withColumn("is_stored", F.lit(False)))
        .transform(spread, *EDGE_KEY)
        .groupBy(*EDGE_KEY)
        .agg(F.bool_or("is_stored").alias("is_stored"), F.count("*").alias("sides"))
        .where("sides = 1")
        .selectExpr(*EDGE_KEY, "if(is_stored, 'unsupported', 'missing') AS drift")
    )


def _get_company_ids(companies: DataFrame) -> DataFrame:
    return companies.select("company_id").dropna().distinct()


def _check_company_rules(companies: DataFrame) -> DataFrame:
    counts_by_id = companies.groupBy("company_id").agg(
        F.expr("count(*) AS n"), F.expr("count_if(headcount < 0) AS negative")
    )
    return _count_violations(
        "companies",
        counts_by_id,
        null_key="if(company_id IS NULL, n, 0)",
        repeated_key="if(company_id IS NULL, 0, n - 1)",
        negative_headcount="negative",
    )


def _check_acquisition_rules(
    acquisitions: DataFrame, known_ids: DataFrame
) -> DataFrame:
    pairs = (
        acquisitions.groupBy(*ACQUISITION_KEY).count().toDF("parent", "acquired", "n")
    )
    parent_counts = pairs.groupBy("acquired").agg(F.count("parent").alias("parents"))
    pairs = skew_join(pairs, parent_counts, "acquired", "left")
    for side in ("parent", "acquired"):
        pairs = with_membership_flag(pairs, side, known_ids, f"{side}_known")
    return _count_violations(
        "acquisitions",
        pairs,
        null_key="if(parent IS NULL OR acquired IS NULL, n, 0)",
        repeated_key="if(parent IS NULL OR acquired IS NULL, 0, n - 1)",
        self_acquisition="if(parent = acquired, n, 0)",
        several_parents="if(parents > 1, n, 0)",
        orphan="if(parent IS NOT NULL AND NOT parent_known"
        " OR acquired IS NOT NULL AND NOT acquired_known, n, 0)",
    )


def _check_employment_rules(employments: DataFrame, known_ids: DataFrame) -> DataFrame:
    has_invalid_date = "start_date IS NOT NULL AND start_day IS NULL OR end_date IS NOT NULL AND end_day IS NULL"
    counts_by_key = (
        with_parsed_dates(employments)
        .groupBy(*STINT_KEY)
        .agg(
            F.expr("count(*) AS n"),
            F.expr(f"count_if({has_invalid_date}) AS unreadable"),
            F.expr("count_if(end_day < start_day) AS backwards"),
        )
    )
    has_null_key = F.expr("person_id IS NULL OR company_id IS NULL AS keyless")
    sums = (F.sum(name).alias(name) for name in ("n", "unreadable", "backwards"))
    counts_by_company = counts_by_key.groupBy("company_id", has_null_key).agg(
        F.count("*").alias("keys"), *sums
    )
    return _count_violations(
        "employments",
        with_membership_flag(
            counts_by_company, "company_id", known_ids, "employer_known"
        ),
        null_key="if(keyless, n, 0)",
        repeated_key="if(keyless, 0, n - keys)",
        bad_date="unreadable",
        end_before_start="backwards",
        orphan="if(company_id IS NOT NULL AND NOT employer_known, n, 0)",
    )


def _count_violations(
    source_table: str, group_counts: DataFrame, **rules: str
) -> DataFrame:
    """Return one report row per rule.

    Each rule is a SQL expression that counts the violations among a group's `n` rows.
    """
    sums = [
        F.expr(f"coalesce(sum({expr}), 0) AS {name}") for name, expr in rules.items()
    ]
    return (
        group_counts.agg(F.expr("coalesce(sum(n), 0) AS total_rows"), *sums)
        .unpivot("total_rows", list(rules), "rule_name", "bad_rows")
        .select(
            F.lit(source_table).alias("source_table"),
            "rule_name",
            "bad_rows",
            "total_rows",
        )
    )
