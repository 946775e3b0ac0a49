"""Next-employer prediction based on other people's job transitions.

A candidate company is scored by its share of the transitions into or out of one of the person's
employers, with decaying weights for older employers. Shares based on few transitions are smoothed
toward global popularity, which is also a candidate source of its own so that every list is filled.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlink.functions.dates import parse_date
from firmlink.model import JOB_KEY
from firmlink.operators.joins import skew_join
from firmlink.operators.ordered import (
    group_size,
    lag_row,
    row_number,
    scan_groups,
    top_per_group,
)
from firmlink.operators.rows import symmetrize_edges, spread
from firmlink.scratch import Snapshot, materialize, snapshot

# A suggestion source is either an employer or global popularity.
_SOURCE_KEY = ("source_id", "is_general")

# These settings affect performance only.
_PAGE_SIZE = 16
_BROADCAST_PAGES = 4_096
_EMPLOYERS_PER_BUCKET = 1_024


@dataclass(frozen=True)
class Weights:
    """Source weights, relative to a weight of 1 for the most recent employer.

    Attributes:
        decay: The weight multiplier for each step back in the employment history.
        popularity: The weight of global popularity. Must be positive.
        prior_moves: The pseudocount that smooths an employer's transition shares toward popularity.
    """

    decay: float = 0.9
    popularity: float = 1.0
    prior_moves: float = 30.0


def predict_next_employer(
    company_ids: DataFrame,
    employments: DataFrame,
    cutoff_date: date,
    count: int = 5,
    weights: Weights = Weights(),
) -> DataFrame:
    """Return each person's top `count` new employers as (person_id, rank_no, company_id).

    Uses only the IDs and start dates of raw records that start before `cutoff_date` at a known
    company. End dates are ignored because they would leak future information.
    """
    job_starts = employments.select(
        *JOB_KEY, parse_date("start_date").alias("start_day")
    ).dropna()
    before_cutoff = job_starts.where(F.col("start_day") < cutoff_date)
    history = (
        skew_join(before_cutoff, company_ids, "company_id", "left_semi")
        .groupBy(*JOB_KEY)
        .agg(F.max("start_day").alias("start_day"))
    )
    careers = snapshot(
        scan_groups(
            materialize(history),
            ["person_id"],
            ["start_day", "company_id"],
            came_from=lag_row("company_id"),
            number=row_number(),
            employers=group_size(),
        )
    )
    suggestions = materialize(_rank_suggestions(careers, weights.prior_moves))

    # A company's score is its maximum over all sources, and only the person's own employers are
    # excluded, so the top `count + employers` suggestions per source contain the top `count`.
    # The kth suggestion has a share of at most 1 / k and can be pruned once that cannot beat the
    # popularity of a single job, so only O(log n) of a person's employers need long lists.
    max_useful_rank = (
        F.floor(F.col("weight") * (careers.count / weights.popularity)) + 1
    )
    depth = F.least(F.col("employers") + count, max_useful_rank)
    candidates = _join_suggestions(
        _get_weighted_sources(careers.rows, weights).withColumn("depth", depth),
        suggestions,
    )

    # Partition by person so each task emits only its top candidates. Salt long careers to split
    # them across several tasks.
    salt = F.expr(
        f"pmod(hash(company_id), ceil(employers / {_EMPLOYERS_PER_BUCKET})) AS lane"
    )
    scored = (
        candidates.select(*JOB_KEY, salt, F.expr("weight * share AS score"))
        .union(careers.rows.select(*JOB_KEY, salt, F.lit(None)))
        .transform(spread, "person_id", "lane")
        .groupBy(*JOB_KEY, "lane")
        .agg(F.max("score").alias("score"), F.expr("bool_or(score IS NULL) AS is_own"))
        .where("NOT is_own")
    )
    top_candidates = top_per_group(
        scored, "person_id", [F.desc("score"), "company_id"], count
    )
    return top_candidates.select("person_id", "rank_no", "company_id")


def _join_suggestions(sources: DataFrame, suggestions: DataFrame) -> DataFrame:
    """Join each row of `sources` to the top `depth` suggestions for its source.

    Suggestions are joined in pages. The first pages of the longest lists are broadcast because
    most people need them.
    """
    join_key = [*_SOURCE_KEY, "page"]
    items = F.expr(
        "sort_array(collect_list(struct(position, company_id, share))) AS items"
    )
    paged = suggestions.withColumn("page", F.expr(f"(position - 1) div {_PAGE_SIZE}"))
    pages = materialize(paged.groupBy(*join_key, "length").agg(items))
    first_pages = pages.where("page = 0")
    hot_pages = first_pages.orderBy(F.desc("length"), *_SOURCE_KEY).limit(
        _BROADCAST_PAGES
    )
    broadcast_pages = F.broadcast(materialize(hot_pages.drop("length")))

    lengths = first_pages.where(F.col("length") > _PAGE_SIZE).select(
        *_SOURCE_KEY, "length"
    )
    multi_page = skew_join(
        sources.where(F.col("depth") > _PAGE_SIZE), lengths, _SOURCE_KEY
    )
    extra_pages_sql = (
        f"explode(sequence(1, (least(depth, length) - 1) div {_PAGE_SIZE}))"
    )
    lookups = sources.selectExpr("*", "0L AS page").union(
        multi_page.selectExpr(*sources.columns, extra_pages_sql)
    )
    cold_matches = skew_join(
        lookups.join(broadcast_pages, join_key, "left_anti"),
        pages.drop("length"),
        join_key,
    )
    joined = lookups.join(broadcast_pages, join_key).unionByName(cold_matches)
    return joined.select(*sources.columns, F.inline("items")).where("position <= depth")


def _rank_suggestions(careers: Snapshot, prior_moves: float) -> DataFrame:
    """Rank each source's companies by `share`, adding their `position` and the list's `length`."""
    popularity = careers.rows.groupBy("company_id").agg(
        (F.count("*") / max(careers.count, 1)).alias("popularity")
    )
    transitions = careers.rows.selectExpr(
        "came_from.company_id AS src", "company_id AS dst"
    ).dropna()
    move_counts = (
        symmetrize_edges(transitions)
        .groupBy("src", "dst")
        .count()
        .toDF("id", "company_id", "moves")
    )
    move_counts = materialize(move_counts)
    totals = move_counts.groupBy("id").agg(F.sum("moves").alias("total"))
    employer_shares = skew_join(
        skew_join(move_counts, totals, "id"), popularity, "company_id"
    ).selectExpr(
        "id AS source_id",
        "false AS is_general",
        "company_id",
        f"(moves + {prior_moves}D * popularity) / (total + {prior_moves}D) AS share",
    )
    global_shares = popularity.selectExpr("0L", "true", "company_id", "popularity")
    shares = materialize(employer_shares.union(global_shares)).withColumn(
        "descending", -F.col("share")
    )
    return scan_groups(
        shares,
        _SOURCE_KEY,
        ["descending", "company_id"],
        position=row_number(),
        length=group_size(),
    ).drop("descending")


def _get_weighted_sources(careers: DataFrame, weights: Weights) -> DataFrame:
    """Return each person's suggestion sources with their `weight`."""
    recency_rank = F.expr("employers - number")
    employer_sources = careers.select(
        "person_id",
        "employers",
        F.col("company_id").alias("source_id"),
        F.lit(False).alias("is_general"),
        F.pow(weights.decay, recency_rank).alias("weight"),
    )
    global_sources = careers.where(recency_rank == 0).select(
        "person_id", "employers", F.lit(0), F.lit(True), F.lit(weights.popularity)
    )
    return employer_sources.union(global_sources)
