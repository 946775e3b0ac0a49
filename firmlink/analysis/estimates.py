"""Approximate aggregations that use mergeable sketches to avoid large shuffles."""

from datetime import date
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlink.functions.dates import has_ended
from firmlink.functions.text import normalize_text
from firmlink.graph import Graph
from firmlink.operators.joins import skew_join
from firmlink.operators.rows import symmetrize_edges
from firmlink.scratch import materialize
from firmlink.sources.store import Store, Table

# HyperLogLog precision: 14 gives a standard error of 0.8%; 11 gives 2.3% using at most 2 KB.
PEOPLE_PRECISION = 14
RELATED_PRECISION = 11
QUANTILE_ACCURACY = 1000
SKETCH_MERGE_TASKS = 256

PEOPLE_SUMMARIES_TABLE = Table("people_summaries", ("load_name", "company_id"))


def summarize_people(store: Store, load_name: str, employments: DataFrame) -> None:
    """Upsert a load's record count and HyperLogLog sketch of person ids for each company."""
    with store.commit() as commit:
        summaries = (
            employments.dropna(subset=["company_id", "person_id"])
            .groupBy("company_id")
            .agg(
                F.count("*").alias("record_count"),
                F.hll_sketch_agg("person_id", PEOPLE_PRECISION).alias("people"),
            )
            .withColumns({"load_name": F.lit(load_name), "seq": F.lit(commit.version)})
        )
        commit.merge(PEOPLE_SUMMARIES_TABLE, summaries)


def estimate_people_counts(store: Store) -> DataFrame:
    """Return record counts and approximate distinct person counts across all summarized loads.

    The result has one row per company, plus a grand total row with a null `company_id`.
    """
    summaries = store.read(PEOPLE_SUMMARIES_TABLE)
    agg_exprs = (
        F.expr("coalesce(sum(record_count), 0) AS record_count"),
        F.hll_sketch_estimate(F.hll_union_agg("people")).alias("people_estimate"),
    )
    per_company = summaries.groupBy("company_id").agg(*agg_exprs)
    return per_company.unionByName(summaries.agg(*agg_exprs), allowMissingColumns=True)


def estimate_tenure_quantiles(stints: DataFrame, today: date) -> DataFrame:
    """Estimate the p25, p50 and p90 duration of ended stints per company, in days."""
    ended_stints = stints.where(
        has_ended("end_day", today) & F.expr("start_day <= end_day")
    )
    quantiles = F.percentile_approx(
        F.datediff("end_day", "start_day"), [0.25, 0.5, 0.9], QUANTILE_ACCURACY
    )
    return (
        ended_stints.groupBy("company_id")
        .agg(F.count("*").alias("stint_count"), quantiles.alias("days"))
        .selectExpr(
            "company_id",
            "stint_count",
            "days[0] AS p25_days",
            "days[1] AS p50_days",
            "days[2] AS p90_days",
        )
    )


def find_frequent_titles(
    employments: DataFrame, min_support: float = 0.002
) -> DataFrame:
    """Return (title, count_estimate) for frequent job titles, normalizing case and whitespace.

    Includes every title found in at least a `min_support` fraction of the records with a title,
    and none below half that fraction. Each task builds one frequent-items sketch, so the long tail
    is never shuffled.
    """
    # This sketch size keeps the error below `min_support` / 8.
    sketch_size = ceil(24 / min_support)
    top_k = ceil(2 / min_support)
    titles = employments.select(
        normalize_text("employment_title").alias("title")
    ).where("title != ''")
    return (
        titles.select(
            "title", (F.spark_partition_id() % SKETCH_MERGE_TASKS).alias("task")
        )
        .groupBy("task")
        .agg(
            F.expr(f"approx_top_k_accumulate(title, {sketch_size}) AS top"),
            F.expr("count(*) AS n"),
        )
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(top, {sketch_size}) AS top"),
            F.expr("sum(n) AS n"),
        )
        .selectExpr("n", f"inline(approx_top_k_estimate(top, {top_k}))")
        .where(F.col("count") >= F.col("n") * (0.75 * min_support))
        .selectExpr("item AS title", "count AS count_estimate")
    )


def related_counts(graph: Graph, max_hops: int = 3) -> DataFrame:
    """Count each organization's direct deal neighbours and estimate those within `max_hops`.

    Each hop merges the neighbourhood sketches of adjacent nodes, so the cost of a serial acquirer
    is linear rather than quadratic in its deal count (Boldi, Rosa and Vigna, "HyperANF", 2011).
    """
    deals = graph.deals.toDF("src", "dst").where("src != dst")
    adjacency = symmetrize_edges(deals).selectExpr(
        "src", "explode(array(src, dst)) AS dst"
    )
    adjacency = materialize(adjacency.distinct())
    direct_count = F.expr("count(*) - 1 AS direct_count")
    initial_sketch = F.hll_sketch_agg("dst", RELATED_PRECISION).alias("ball")
    sketches = adjacency.groupBy("src").agg(direct_count, initial_sketch)
    for _ in range(max_hops - 1):
        neighbour_sketches = skew_join(
            adjacency, sketches.selectExpr("src AS dst", "ball"), "dst"
        )
        sketches = neighbour_sketches.groupBy("src").agg(
            direct_count, F.hll_union_agg("ball").alias("ball")
        )
    counts = sketches.selectExpr(
        "src AS company_id",
        "direct_count",
        "greatest(hll_sketch_estimate(ball) - 1, direct_count) AS related_estimate",
    )
    return graph.company_ids.join(counts, "company_id", "left").fillna(
        0, counts.columns[1:]
    )
