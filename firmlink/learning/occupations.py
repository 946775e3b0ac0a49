"""Clustering of free-text job titles into occupations.

Titles often include a seniority level, team or shift, but many records use just the base title.
Each title is therefore mapped to the phrase within it that occurs most often as a complete title.
Occupations are derived from the data, so this works for any language with word separators.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlink.analysis.workforce import get_current_titles
from firmlink.functions.text import normalize_words
from firmlink.graph import Graph
from firmlink.operators.joins import skew_join
from firmlink.operators.ordered import lag_row, scan_groups
from firmlink.scratch import materialize

# Seniority terms, which are not occupations even when they are common as standalone titles.
SENIORITY_WORDS = (
    "intern",
    "jr",
    "junior",
    "lead",
    "principal",
    "senior",
    "sr",
    "trainee",
)


def cluster_titles(employments: DataFrame) -> DataFrame:
    """Return (employment_title, occupation, records) for each distinct title containing a word."""
    normalized = normalize_words("employment_title")
    base_title = F.trim(
        F.regexp_replace(
            normalized, f"(?<![^ ])(?:{'|'.join(SENIORITY_WORDS)})(?: |$)", ""
        )
    )
    titles = materialize(
        employments.groupBy("employment_title")
        .agg(F.count("*").alias("records"))
        .withColumn("phrase", F.coalesce(F.nullif(base_title, F.lit("")), normalized))
    ).where("phrase != ''")
    # Key phrases by digest to avoid copying a long title for each of its words.
    titles = titles.withColumn("digest", F.unhex(F.md5("phrase")))
    phrases = materialize(
        titles.groupBy("digest", "phrase").agg(F.sum("records").alias("uses"))
    )
    occupations = (
        skew_join(
            _find_candidate_phrases(phrases),
            phrases.withColumnRenamed("digest", "run"),
            "run",
        )
        .groupBy("digest")
        .agg(F.expr("max(struct(uses, -length(phrase), phrase)).phrase AS occupation"))
    )
    clustered = skew_join(titles, occupations, "digest")
    return clustered.select("employment_title", "occupation", "records")


def _find_candidate_phrases(phrases: DataFrame) -> DataFrame:
    """Return each phrase's `digest` with the digest (`run`) of each of its candidate word n-grams.

    An n-gram of any length is a candidate if some phrase has the same first word and word count.
    """
    tokenized = phrases.select("digest", F.split("phrase", " ").alias("words"))
    lengths = tokenized.groupBy(F.expr("words[0] AS word")).agg(
        F.collect_set(F.size("words"))
    )
    positions = tokenized.selectExpr(
        "digest", "size(words) AS size", "posexplode(words) AS (at, word)"
    )
    ngram_spans = (
        skew_join(positions, lengths.toDF("word", "lengths"), "word")
        .withColumn("length", F.explode("lengths"))
        .where("at + length <= size")
    )
    ngram_digest = "unhex(md5(array_join(slice(words, at + 1, length), ' '))) AS run"
    return ngram_spans.join(tokenized, "digest").selectExpr("digest", ngram_digest)


def staff_by_occupation(graph: Graph, occupations: DataFrame) -> DataFrame:
    """Count current `people` per organization and occupation, and their `share` of titled staff."""
    staff = graph.at_known_company(get_current_titles(graph.stints, graph.today))
    counts = (
        skew_join(staff, occupations, "employment_title")
        .groupBy("company_id", "occupation")
        .agg(F.count("*").alias("people"))
    )
    totals = counts.groupBy("company_id").agg(F.sum("people").alias("total"))
    return skew_join(counts, totals, "company_id").selectExpr(
        *counts.columns, "people / total AS share"
    )


def occupation_moves(stints: DataFrame, occupations: DataFrame) -> DataFrame:
    """Count occupation transitions between consecutive titled stints, including self-transitions.

    `employer_changes` counts the transitions that also change company.
    """
    titled_stints = skew_join(
        stints.where("start_day IS NOT NULL"), occupations, "employment_title"
    )
    careers = materialize(
        titled_stints.select("person_id", "start_day", "company_id", "occupation")
    )
    previous_stint = lag_row("occupation", "company_id")
    return (
        scan_groups(
            careers, ["person_id"], ["start_day", "company_id"], before=previous_stint
        )
        .where("before IS NOT NULL")
        .groupBy(
            F.expr("before.occupation AS from_occupation"),
            F.expr("occupation AS to_occupation"),
        )
        .agg(
            F.expr("count(*) AS moves"),
            F.expr("count_if(before.company_id != company_id) AS employer_changes"),
        )
    )
