"""Career history analysis over a graph's `stints`. Employers need not be known organizations.

A stint runs from its start date through its end date or today, whichever is earlier. The standard
window functions here process at most one row per calendar day in each partition, regardless of
company size.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmlink.model import JOB_KEY
from firmlink.operators.intervals import overlap_counts, overlapping_pairs
from firmlink.operators.ordered import lag_row, row_number, scan_groups
from firmlink.operators.rows import fan_out
from firmlink.scratch import materialize

_CAREER_ORDER = ("move_day", "to_company_id")


def get_job_changes(stints: DataFrame) -> DataFrame:
    """Return each person's pairs of consecutive stints (by start date) at different companies.

    `gap_days` is the second stint's start minus the first stint's end; negative values mean overlap.
    """
    dated_stints = stints.where("start_day IS NOT NULL").selectExpr(
        "person_id", "company_id AS to_company_id", "start_day AS move_day", "end_day"
    )
    previous_stint = lag_row("to_company_id", "end_day")
    return (
        scan_groups(
            materialize(dated_stints),
            ["person_id"],
            _CAREER_ORDER,
            before=previous_stint,
        )
        .where("before.to_company_id != to_company_id")
        .selectExpr(
            "person_id",
            "before.to_company_id AS from_company_id",
            "to_company_id",
            "move_day",
            "datediff(move_day, before.end_day) AS gap_days",
        )
    )


def career_moves(stints: DataFrame) -> DataFrame:
    """Return the rows of `get_job_changes`, numbered from 1 per person."""
    moves = materialize(get_job_changes(stints))
    numbered = scan_groups(moves, ["person_id"], _CAREER_ORDER, move_no=row_number())
    return numbered.select(
        "person_id", F.col("move_no").cast("int"), *moves.columns[1:]
    )


def employment_spells(stints: DataFrame, today: date) -> DataFrame:
    """Merge overlapping or adjacent stints per person and company. `spell_no` > 1 is a rehire."""
    is_new_spell = F.expr(
        "int(covered_until IS NULL OR datediff(first_day, covered_until) > 1)"
    )
    spell_no = F.sum(is_new_spell).over(
        Window.partitionBy(*JOB_KEY).orderBy("first_day")
    )
    return (
        _with_covered_until(stints, today)
        .withColumn("spell_no", spell_no.cast("int"))
        .groupBy(*JOB_KEY, "spell_no")
        .agg(*_date_range_aggs(), F.count("*").alias("stint_count"))
    )


def concurrent_jobs(stints: DataFrame, today: date, min_days: int = 2) -> DataFrame:
    """Find people employed by two companies at once. A one-day overlap is a normal job change."""
    spells = employment_spells(stints, today).select(*JOB_KEY, "first_day", "last_day")
    # Spells at the same company never overlap, so shared days are not double-counted.
    return (
        overlapping_pairs(spells, "person_id", "company_id")
        .groupBy(
            "person_id",
            F.least("earlier", "later").alias("company_a"),
            F.greatest("earlier", "later").alias("company_b"),
        )
        .agg(
            *_date_range_aggs(),
            F.expr("sum(datediff(last_day, first_day) + 1) AS shared_days")
        )
        .where(F.col("shared_days") >= min_days)
    )


def colleague_counts(stints: DataFrame, today: date) -> DataFrame:
    """Count colleagues with overlapping tenure (including gaps) per person and company."""
    tenures = _get_date_ranges(stints, today).groupBy(*JOB_KEY).agg(*_date_range_aggs())
    return overlap_counts(materialize(tenures), "company_id", "colleagues")


def staff_timeline(stints: DataFrame, today: date) -> DataFrame:
    """Count starts, departures and distinct year-end staff per company for each year with a change.

    The current year is cut off at `today`. Headcount is a running sum of +1/-1 events, so the cost
    of processing a stint is independent of its duration.
    """

    def build_event(
        year_expr: str, starts: int = 0, departures: int = 0, staff: int = 0
    ) -> dict:
        counts = {
            "starts": F.lit(starts),
            "departures": F.lit(departures),
            "staff": F.lit(staff),
        }
        return {"calendar_year": F.expr(year_expr), **counts}

    # Exclude days covered by the person's earlier stints to avoid double-counting staff.
    date_ranges = _with_covered_until(stints, today).withColumns(
        {
            "new_from": F.greatest("first_day", F.date_add("covered_until", 1)),
            "ended": F.col("last_day") < F.lit(today),
        }
    )
    events = fan_out(
        build_event("year(first_day)", starts=1),
        build_event("if(ended, year(last_day), NULL)", departures=1),
        build_event("if(new_from <= last_day, year(new_from), NULL)", staff=1),
        build_event(
            "if(new_from <= last_day AND ended, year(last_day + 1), NULL)", staff=-1
        ),
    )
    year_window = Window.partitionBy("company_id").orderBy("calendar_year")
    return (
        date_ranges.select("company_id", events)
        .where("calendar_year IS NOT NULL")
        .groupBy("company_id", "calendar_year")
        .agg(*(F.sum(name).alias(name) for name in ("starts", "departures", "staff")))
        .withColumn("year_end_staff", F.sum("staff").over(year_window))
        .where("starts + departures > 0")
        .drop("staff")
    )


def _get_date_ranges(stints: DataFrame, today: date) -> DataFrame:
    last_day = F.least("end_day", F.lit(today)).alias("last_day")
    date_ranges = stints.select(
        *JOB_KEY, F.col("start_day").alias("first_day"), last_day
    )
    return date_ranges.where("first_day <= last_day")


def _with_covered_until(stints: DataFrame, today: date) -> DataFrame:
    """Add `covered_until`, the last day covered by earlier stints with the same job key."""
    job_window = Window.partitionBy(*JOB_KEY).orderBy("first_day")
    covered_until = F.max("last_day").over(
        job_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return _get_date_ranges(stints, today).withColumn("covered_until", covered_until)


def _date_range_aggs() -> list:
    return [F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day")]
