"""Entity resolution: find company IDs that refer to the same real company.

Organizations are blocked by identical or similar name, ignoring legal suffixes. Every potential
match within a block is scored. Candidate pairs must share an employee or fall within a narrow
headcount band, which avoids a full cross join on common names. The score is the sum of:

    name                up to 1.5; lower for less similar or more frequent names
    shared employees    up to 4, based on their share of the smaller company's employees
    headcount           from 1.5 if both are large and equal, down to -1 at a ratio of 5

The match threshold is 2, so a name alone is never enough. Matched IDs are merged, subject to a
cannot-link constraint between a buyer and any company it acquired.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlink.functions.text import normalize_text, normalize_words
from firmlink.graph import Graph
from firmlink.model import ACQUIRED, JOB_KEY
from firmlink.operators.components import constrained_components
from firmlink.operators.joins import skew_join, sparse_join, tiled_join
from firmlink.operators.rows import symmetrize_edges, union_all
from firmlink.operators.similarity import find_similar_texts
from firmlink.scratch import materialize
from firmlink.tables import EDGE_KEY

# Legal suffixes as they appear after punctuation is replaced with spaces.
LEGAL_FORMS = (
    "ab",
    "ag",
    "b v",
    "bv",
    "co",
    "company",
    "corp",
    "corporation",
    "gmbh",
    "inc",
    "incorporated",
    "limited",
    "llc",
    "llp",
    "ltd",
    "n v",
    "nv",
    "oy",
    "plc",
    "s a",
    "sa",
    "sarl",
)
# Placeholder values used when the employer is not named.
PLACEHOLDER_NAMES = (
    "confidential",
    "freelance",
    "n a",
    "none",
    "private practice",
    "self employed",
    "undisclosed",
    "unknown",
)
MERGE_THRESHOLD = 2.0

# Bucket width for the band join, in ln(headcount). Affects performance only.
_BUCKET_WIDTH = 0.02
_EPSILON = 1e-9


def find_similar_names(organizations: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return near-duplicate names as (name_a, name_b, similarity), ignoring case and separators."""
    names = organizations.select(normalize_text("company_name", r"[ \t_]+"))
    return find_similar_texts(names, threshold).toDF("name_a", "name_b", "similarity")


def resolve_companies(graph: Graph, merge_score: float = MERGE_THRESHOLD) -> DataFrame:
    """Return one row per organization with the `canonical_id` of its duplicate cluster.

    The ID with the most employees is canonical, with ties broken by lowest ID. Merged organizations
    also include their best match: `matched_id`, `name_similarity`, `shared_people` and `score`.
    """
    jobs = materialize(graph.all_jobs.select(*JOB_KEY))
    with_counts = graph.organizations.join(
        jobs.groupBy("company_id").count(), "company_id", "left"
    )
    name = _normalize_company_name("company_name").alias("name")
    people = F.expr("coalesce(count, 0) AS people")
    companies = materialize(
        with_counts.select("company_id", "company_name", "headcount", name, people)
    )
    matches = materialize(
        _find_matching_pairs(materialize(_assign_blocks(companies)), jobs, merge_score)
    )

    components = constrained_components(matches, apart=graph.deals)
    components = materialize(components.selectExpr("node AS company_id", "component"))
    canonical_expr = F.expr("min(struct(-people, company_id)).company_id AS leader")
    canonical_ids = (
        companies.join(components, "company_id")
        .groupBy("component")
        .agg(canonical_expr)
    )
    match_edges = skew_join(
        symmetrize_edges(matches), components.toDF("dst", "their_component"), "dst"
    )
    match_struct = (
        "struct(weight AS score, dst AS matched_id, name_similarity, shared_people)"
    )
    best_matches = (
        skew_join(
            match_edges.withColumnRenamed("src", "company_id"), components, "company_id"
        )
        .where("component = their_component")
        .groupBy("company_id", "component")
        .agg(F.expr(f"max({match_struct}) AS best"))
    )
    return companies.join(
        skew_join(best_matches, canonical_ids, "component"), "company_id", "left"
    ).selectExpr(
        "company_id",
        "company_name",
        "coalesce(leader, company_id) AS canonical_id",
        "best.*",
    )


def repoint_edges(edges: DataFrame, resolved: DataFrame) -> DataFrame:
    """Replace every company ID in the edges with its `canonical_id`.

    The result is deduplicated; `repointed` counts the remapped input edges behind each output edge.
    """
    id_mapping = resolved.where("canonical_id != company_id").select(
        "company_id", "canonical_id"
    )
    edges = materialize(edges.select(*EDGE_KEY))
    is_deal = F.col("edge_type").eqNullSafe(ACQUIRED)
    deals = skew_join(
        edges.where(is_deal), id_mapping.toDF("src_id", "new_src"), "src_id", "left"
    )
    edges = union_all([deals, edges.where(~is_deal)])
    edges = sparse_join(edges, id_mapping.toDF("dst_id", "new_dst"), "dst_id", "left")
    return (
        edges.groupBy(
            "edge_type",
            F.coalesce("new_src", "src_id"),
            F.coalesce("new_dst", "dst_id"),
        )
        .agg(F.count(F.coalesce("new_src", "new_dst")))
        .toDF(*EDGE_KEY, "repointed")
    )


def _normalize_company_name(name_col: str) -> Column:
    return F.regexp_replace(
        normalize_words(name_col), f"(?: (?:{'|'.join(LEGAL_FORMS)})){{1,4}}$", ""
    )


def _assign_blocks(companies: DataFrame) -> DataFrame:
    """Assign each company (struct `own`) to blocks for its name and similar, more common names."""
    named_companies = companies.where(~F.col("name").isin("", *PLACEHOLDER_NAMES))
    name_counts = materialize(named_companies.groupBy("name").count())
    name_pairs = materialize(find_similar_texts(name_counts.select("name")))
    paired_names = name_pairs.select(F.explode(F.array("a", "b")).alias("name"))
    paired_name_counts = materialize(
        sparse_join(name_counts, paired_names, "name", "left_semi")
    )
    for side in "ab":
        name_pairs = skew_join(
            name_pairs, paired_name_counts.toDF(side, f"{side}_bearers"), side
        )
    blocks = name_pairs.selectExpr(
        "if(a_bearers < b_bearers, a, b) AS name",
        "if(a_bearers < b_bearers, b, a) AS block",
        "similarity",
        "a_bearers + b_bearers AS bearers",
    ).union(name_counts.selectExpr("name", "name", "1D", "count"))
    attributes = F.struct(
        "people", "company_id", "headcount", "name", "similarity", "bearers"
    )
    members = skew_join(named_companies, blocks, "name")
    return members.select("block", "company_id", "headcount", attributes.alias("own"))


def _find_matching_pairs(
    members: DataFrame, jobs: DataFrame, merge_score: float
) -> DataFrame:
    """Return all (src, dst) pairs within a block whose score (`weight`) reaches `merge_score`."""
    candidate_blocks = (
        members.groupBy("block").count().where("count > 1").select("block")
    )
    members = materialize(
        sparse_join(members, materialize(candidate_blocks), "block", "left_semi")
    )
    pairs = (
        _find_pairs_by_people(members, jobs)
        .union(
            _find_pairs_by_name_and_size(members, merge_score).withColumn(
                "count", F.lit(0)
            )
        )
        .groupBy("src", "dst")
        .agg(F.max("count").alias("shared_people"))
    )
    return _score_pairs(materialize(pairs), members).where(
        F.col("weight") >= merge_score
    )


def _find_pairs_by_people(members: DataFrame, jobs: DataFrame) -> DataFrame:
    """Count shared employees per pair and block, as (src, dst, count) with `src` < `dst`."""
    staff = materialize(
        sparse_join(jobs, members.select("block", "company_id"), "company_id")
    )
    left, right = (
        staff.withColumnRenamed("company_id", endpoint) for endpoint in ("src", "dst")
    )
    shared_staff = tiled_join(left, right, "person_id", "block").where("src < dst")
    return shared_staff.groupBy("block", "src", "dst").count().drop("block")


def _find_pairs_by_name_and_size(members: DataFrame, merge_score: float) -> DataFrame:
    """Return a superset of the pairs that reach `merge_score` on name and headcount alone.

    Pairs are (src, dst) with `src` < `dst`. An exact name match gives an upper bound on the name
    score, and the headcount score must cover the remainder (`lacking`). That score peaks at `most`
    for equal headcounts and falls as they diverge, which bounds the gap between them.
    """
    required_score = (
        merge_score
        - _EPSILON
        - F.expr(_name_score_sql("1", "greatest(own.bearers, 2)"))
    )
    with_bounds = members.selectExpr(
        "*", "ln(headcount) AS size", f"{_headcount_score_sql('headcount')} AS most"
    ).withColumn("lacking", required_score)
    eligible = with_bounds.where("headcount > 0 AND most >= lacking")
    max_gap = (
        "least((ln(most) - ln(lacking)) / 10, (most - greatest(lacking, 0)) * ln(5))"
    )
    smaller = eligible.selectExpr(
        "block", "company_id AS a", "size AS low", f"size + {max_gap} AS high"
    ).withColumn(
        "cell",
        F.expr(
            f"explode(sequence(floor(low / {_BUCKET_WIDTH}), floor(high / {_BUCKET_WIDTH})))"
        ),
    )
    larger = eligible.selectExpr(
        "block", "company_id AS b", "size", f"floor(size / {_BUCKET_WIDTH}) AS cell"
    )
    band_pairs = tiled_join(smaller, larger, "block", "cell").where(
        "size BETWEEN low AND high"
    )

    # With a low `merge_score`, the name alone can be enough, even if a headcount is missing.
    name_only = with_bounds.where("lacking <= 0").select("block", "company_id")
    name_pairs = tiled_join(
        name_only.toDF("block", "a"), name_only.toDF("block", "b"), "block"
    )
    pairs = (
        band_pairs.select("a", "b").union(name_pairs.select("a", "b")).where("a != b")
    )
    return pairs.selectExpr("least(a, b) AS src", "greatest(a, b) AS dst")


def _name_score_sql(similarity: str, name_frequency: str) -> str:
    return f"1.5 * {similarity} / (1 + log10({name_frequency} / 2))"


def _headcount_score_sql(headcount: str) -> str:
    return f"least(log10({headcount}) / 2, 1.5)"


def _score_pairs(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Add `name_similarity` and the score (`weight`), each the maximum over the pair's blocks."""
    attributes = members.select("company_id", "block", "own")
    pairs = skew_join(pairs, attributes.toDF("src", "block", "a"), "src")
    pairs = skew_join(pairs, attributes.toDF("dst", "block", "b"), ["dst", "block"])

    similarity = "if(a.name = b.name, 1, a.similarity * b.similarity)"
    name_score = _name_score_sql(similarity, "greatest(a.bearers, b.bearers)")
    log_gap = "abs(ln(a.headcount) - ln(b.headcount))"
    headcount_bonus = f"{_headcount_score_sql('least(a.headcount, b.headcount)')} * exp(-10 * {log_gap})"
    headcount_score = f"coalesce({headcount_bonus} - least({log_gap} / ln(5), 1), 0)"
    overlap_score = "4 * sqrt(shared_people / (least(a.people, b.people) + 3))"
    return pairs.groupBy("src", "dst", "shared_people").agg(
        F.expr(f"max({similarity}) AS name_similarity"),
        F.expr(f"max({name_score} + {headcount_score} + {overlap_score}) AS weight"),
    )
