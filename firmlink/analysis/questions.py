"""Batch queries about companies identified by id or name.

`questions` has question_id, company_id, company_name and is_partial. A question matches on
company_id if it is set, and otherwise on company_name: by equality, or by substring if is_partial.
Name matching is case-insensitive, with no trimming and no wildcards.
"""

from operator import call

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlink.analysis.ownership import find_acquirers
from firmlink.analysis.workforce import get_current_titles
from firmlink.graph import Graph, aggregate_job_status
from firmlink.operators.joins import skew_join, tiled_join
from firmlink.operators.rows import symmetrize_edges, union_all
from firmlink.operators.similarity import substring_join
from firmlink.operators.traversal import multi_source_bfs
from firmlink.scratch import run_concurrently, materialize

_QUESTION_PERSON_KEY = ("question_id", "person_id")
_QUESTION_SCHEMA = pa.schema(
    {
        "question_id": pa.int64(),
        "company_id": pa.int64(),
        "company_name": pa.string(),
        "former_name": pa.string(),
        "is_partial": pa.bool_(),
    }
)


def create_question(
    spark: SparkSession,
    company: int | str,
    former_name: str | None = None,
    is_partial: bool = False,
) -> DataFrame:
    """Create a single-row questions DataFrame from a company id or name."""
    lookup_col = "company_name" if isinstance(company, str) else "company_id"
    question = {
        "question_id": 0,
        lookup_col: company,
        "former_name": former_name,
        "is_partial": is_partial,
    }
    return spark.createDataFrame(pa.Table.from_pylist([question], _QUESTION_SCHEMA))


def match_companies(graph: Graph, questions: DataFrame) -> DataFrame:
    """Return (question_id, company_id) for every organization that matches a question."""
    names = graph.organizations.select(
        "company_id", F.lower("company_name").alias("text")
    )
    name_queries = questions.where("company_id IS NULL AND company_name != ''").select(
        "question_id", "is_partial", F.lower("company_name").alias("fragment")
    )
    exact_queries = name_queries.where("is_partial IS NOT TRUE").withColumnRenamed(
        "fragment", "text"
    )
    partial_queries = name_queries.where("is_partial")
    matches = [
        graph.at_known_company(questions),
        skew_join(names, exact_queries, "text"),
        skew_join(substring_join(names, partial_queries), partial_queries, "fragment"),
    ]
    return union_all(df.select("question_id", "company_id") for df in matches)


def related_companies(
    graph: Graph, questions: DataFrame, max_hops: int = 3, via_people: bool = True
) -> DataFrame:
    """Find companies within `max_hops` acquisitions of a match, or that share a person with one.

    Returns one row per question, company and relation ('acquisition' or 'person'), with the
    minimum hop count.
    """
    matches = materialize(match_companies(graph, questions))

    def find_by_acquisition() -> DataFrame:
        edges = symmetrize_edges(graph.deals.toDF("src", "dst"))
        return multi_source_bfs(
            matches.toDF("origin", "node"), edges, max_hops
        ).selectExpr(
            "origin AS question_id",
            "node AS company_id",
            "'acquisition' AS relation",
            "hops",
        )

    def find_by_person() -> DataFrame:
        people = materialize(
            _get_jobs_for_companies(graph, matches)
            .select(*_QUESTION_PERSON_KEY)
            .distinct()
        )
        employers = (
            _get_jobs_for_people(graph, people).select(*matches.columns).distinct()
        )
        return employers.selectExpr("*", "'person' AS relation", "1 AS hops")

    searches = (
        [find_by_acquisition, find_by_person] if via_people else [find_by_acquisition]
    )
    related = union_all(run_concurrently(questions.sparkSession, call, searches))
    other_companies = related.join(matches, matches.columns, "left_anti")
    return graph.with_name(other_companies, "company_id", "company_name")


def acquirer_of(
    graph: Graph, questions: DataFrame, max_hops: int | None = None
) -> DataFrame:
    """Find the direct (1 hop) and transitive acquirers of each match, including past owners."""
    matches = materialize(match_companies(graph, questions))
    acquirers = find_acquirers(graph, matches.select("company_id"), max_hops)
    chains = skew_join(acquirers, matches, "company_id")
    named_chains = graph.with_name(chains, "acquirer_id", "acquirer_name")
    return named_chains.select(
        "question_id", "company_id", "acquirer_id", "acquirer_name", "hops"
    )


def ex_employees_at(graph: Graph, questions: DataFrame) -> DataFrame:
    """Find current employees of each match who have left a company matching `former_name`.

    A null `former_name` matches any other organization.
    """
    former_questions = questions.withColumns(
        {"company_id": F.lit(None).cast("long"), "company_name": F.col("former_name")}
    )
    current_matches, former_matches = run_concurrently(
        questions.sparkSession,
        lambda df: materialize(match_companies(graph, df)),
        [questions, former_questions],
    )
    employees = _get_jobs_for_companies(graph, current_matches).where("is_current")
    employees = materialize(
        employees.selectExpr(*_QUESTION_PERSON_KEY, "company_id AS current_company_id")
    )
    past_jobs = _get_jobs_for_people(
        graph, employees.select(*_QUESTION_PERSON_KEY).distinct()
    ).where("is_former")
    past_jobs = skew_join(
        past_jobs,
        former_matches.withColumn("is_named", F.lit(True)),
        former_matches.columns,
        "left",
    )
    matching_past_jobs = (
        skew_join(
            past_jobs, questions.select("question_id", "former_name"), "question_id"
        )
        .where("is_named OR former_name IS NULL")
        .selectExpr(*_QUESTION_PERSON_KEY, "company_id AS former_company_id")
    )
    return (
        tiled_join(employees, matching_past_jobs, *_QUESTION_PERSON_KEY)
        .where("former_company_id != current_company_id")
        .select(*_QUESTION_PERSON_KEY, "former_company_id", "current_company_id")
    )


def current_employees(graph: Graph, questions: DataFrame) -> DataFrame:
    """Return each match's current employees, with the title of their latest current stint."""
    matches = materialize(match_companies(graph, questions))
    employees = get_current_titles(
        graph.stints_of(matches.select("company_id")), graph.today
    )
    return skew_join(employees, matches, "company_id").select(
        "question_id", "company_id", "person_id", "employment_title", "start_day"
    )


def _get_jobs_for_companies(graph: Graph, companies: DataFrame) -> DataFrame:
    jobs = aggregate_job_status(
        graph.stints_of(companies.select("company_id")), graph.today
    )
    return skew_join(jobs, companies, "company_id")


def _get_jobs_for_people(graph: Graph, people: DataFrame) -> DataFrame:
    jobs = aggregate_job_status(
        graph.stints_of(people.select("person_id")), graph.today
    )
    return skew_join(graph.at_known_company(jobs), people, "person_id")
