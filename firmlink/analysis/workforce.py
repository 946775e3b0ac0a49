"""Workforce reports across all organizations."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlink.functions.dates import has_ended
from firmlink.graph import Graph
from firmlink.model import JOB_KEY
from firmlink.operators.joins import skew_join
from firmlink.operators.rows import fan_out

FEW_BUYERS = 16


def get_current_titles(stints: DataFrame, today: date) -> DataFrame:
    """Return the latest current stint per person and company by start date; nulls rank lowest."""
    latest = F.max(F.struct("start_day", "employment_title")).alias("latest")
    return (
        stints.where(~has_ended("end_day", today))
        .groupBy(*JOB_KEY)
        .agg(latest)
        .select(*JOB_KEY, "latest.employment_title", "latest.start_day")
    )


def current_rosters(graph: Graph) -> DataFrame:
    """Return the current employees of every organization, with their title and start date."""
    names = graph.organizations.select("company_id", "company_name")
    return skew_join(
        get_current_titles(graph.stints, graph.today), names, "company_id"
    ).select("company_id", "person_id", "company_name", "employment_title", "start_day")


def company_profiles(graph: Graph) -> DataFrame:
    """Count current and former employees, acquisitions and acquirers per organization.

    `over_headcount` flags organizations with more current employees than their reported headcount.
    """
    employee_counts = graph.all_jobs.groupBy("company_id").agg(
        F.count_if("is_current").alias("current_people"),
        F.count_if("is_former").alias("former_people"),
    )
    deal_parties = fan_out(
        {"company_id": "parent_company_id", "buys": F.lit(True)},
        {"company_id": "acquired_company_id", "buys": F.lit(False)},
    )
    deal_counts = (
        graph.deals.select(deal_parties)
        .groupBy("company_id")
        .agg(
            F.expr("count_if(buys) AS acquired_count"),
            F.expr("count_if(NOT buys) AS acquirer_count"),
        )
    )
    return (
        graph.organizations.select("company_id", "company_name", "headcount")
        .join(employee_counts, "company_id", "left")
        .join(deal_counts, "company_id", "left")
        .fillna(0, employee_counts.columns[1:] + deal_counts.columns[1:])
        .withColumn("over_headcount", F.expr("current_people > headcount"))
    )


def ex_employees_at_acquirer(graph: Graph) -> DataFrame:
    """Find former employees of an acquired organization who now work at one of its acquirers."""
    moves = AlumniWatchlist.of(graph).matches(
        graph.all_jobs.where("is_current").select(*JOB_KEY)
    )
    moves = graph.with_name(moves, "former_company_id", "former_name")
    return graph.with_name(moves, "current_company_id", "current_name")


@dataclass(frozen=True)
class AlumniWatchlist:
    """Lookup table for detecting people who work at the acquirer of a former employer.

    Former employees of an acquired company get one entry per acquirer, so a job is checked with one
    lookup instead of a self-join on the person's jobs. To avoid row explosion, alumni of a company
    with many acquirers get a single entry with a null buyer as a wildcard. Candidate matches are
    then verified against the deals.
    """

    entries: DataFrame
    deals: DataFrame

    @classmethod
    def of(cls, graph: Graph, few_buyers: int = FEW_BUYERS) -> "AlumniWatchlist":
        deals = (
            graph.at_known_company(graph.deals, "acquired_company_id")
            .toDF("current_company_id", "former_company_id")
            .where("current_company_id != former_company_id")
        )
        hot_keys = (
            deals.groupBy("former_company_id")
            .count()
            .where(F.col("count") > few_buyers)
        )
        buyers = (
            skew_join(deals, hot_keys, "former_company_id", "left")
            .selectExpr(
                "former_company_id",
                "if(count IS NULL, current_company_id, NULL) AS buyer",
            )
            .distinct()
        )
        alumni = graph.all_jobs.where("is_former").selectExpr(
            "person_id", "company_id AS former_company_id"
        )
        return cls(skew_join(alumni, buyers, "former_company_id"), deals)

    def matches(self, jobs: DataFrame) -> DataFrame:
        """Return (person_id, former_company_id, current_company_id) for jobs on the watchlist.

        `jobs` can be a batch or streaming DataFrame.
        """
        probes = jobs.selectExpr(
            "person_id",
            "company_id AS current_company_id",
            "explode(array(company_id, NULL)) AS buyer",
        ).withColumn("job", F.struct("person_id", "buyer"))
        entries = self.entries.selectExpr(
            "struct(person_id, buyer) AS job", "former_company_id"
        )
        candidates = skew_join(probes, entries, "job")
        confirmed = skew_join(candidates, self.deals, self.deals.columns, "left_semi")
        return confirmed.select("person_id", "former_company_id", "current_company_id")
