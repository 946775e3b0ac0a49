"""Queries and reports on the graph built from the first load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlink.analysis import careers, network, nodes, ownership, questions, workforce
from firmlink.plans.inputs import TODAY, Inputs


def all_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes of all labels with their properties."""
    return Inputs(spark, data_dir).graph().nodes


def all_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ACQUIRED, WORKS_AT and EX_EMPLOYEE_OF edges without storing a graph."""
    return Inputs(spark, data_dir).graph().edges


def find_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the organization and person nodes matching each 'find' question's company_id."""
    inputs = Inputs(spark, data_dir)
    lookup_df = inputs.questions("find").select("question_id", "company_id")
    caption = F.coalesce("company_name", "employment_title").alias("caption")
    matched_df = nodes.find_nodes(inputs.graph(), lookup_df, "company_id")
    return matched_df.select("question_id", "label", "id", caption)


def related_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find companies within three acquisition hops or sharing a person, per 'related' question."""
    inputs = Inputs(spark, data_dir)
    return questions.related_companies(inputs.graph(), inputs.questions("related"))


def acquirer_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company's direct and indirect acquirers for each 'acquirer' question."""
    inputs = Inputs(spark, data_dir)
    return questions.acquirer_of(inputs.graph(), inputs.questions("acquirer"))


def ex_employees_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find one company's former employees now at the other, per 'ex_employees' question."""
    inputs = Inputs(spark, data_dir)
    return questions.ex_employees_at(inputs.graph(), inputs.questions("ex_employees"))


def current_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company's current employees and their titles for each 'employees' question."""
    inputs = Inputs(spark, data_dir)
    return questions.current_employees(inputs.graph(), inputs.questions("employees"))


def current_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each organization's current staff list."""
    return workforce.current_rosters(Inputs(spark, data_dir).graph())


def ex_employees_at_acquirer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find former employees of each acquired company who now work at its acquirer."""
    return workforce.ex_employees_at_acquirer(Inputs(spark, data_dir).graph())


def company_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize staff, former staff, acquisitions and acquirers in one row per organization."""
    return workforce.company_profiles(Inputs(spark, data_dir).graph())


def career_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's employer changes in chronological order."""
    return careers.career_moves(Inputs(spark, data_dir).graph().stints)


def employment_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return continuous periods at one employer, distinguishing promotions from rehires."""
    return careers.employment_spells(Inputs(spark, data_dir).graph().stints, TODAY)


def concurrent_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people with overlapping jobs at two employers."""
    return careers.concurrent_jobs(Inputs(spark, data_dir).graph().stints, TODAY)


def staff_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count job starts, departures and year-end staff per company and year."""
    return careers.staff_timeline(Inputs(spark, data_dir).graph().stints, TODAY)


def colleague_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count colleagues with overlapping employment for each person and employer."""
    return careers.colleague_counts(Inputs(spark, data_dir).graph().stints, TODAY)


def acquisition_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's direct and indirect acquirers, including past owners."""
    return ownership.acquisition_chains(Inputs(spark, data_dir).graph())


def ultimate_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each acquired company's current parent and ultimate parent."""
    return ownership.ultimate_parents(Inputs(spark, data_dir).graph())


def corporate_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group companies into connected components of the acquisition graph."""
    return ownership.corporate_families(Inputs(spark, data_dir).graph())


def acquisition_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find companies in an acquisition cycle, including self-acquisitions."""
    return ownership.acquisition_cycles(Inputs(spark, data_dir).graph())


def group_workforce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up headcounts and current staff to each ultimate parent."""
    return ownership.group_workforce(Inputs(spark, data_dir).graph())


def merged_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the effective employer for people whose recorded employer merged into its parent."""
    return ownership.merged_employers(Inputs(spark, data_dir).graph())


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the node degree distribution for each edge type."""
    return network.degree_distribution(Inputs(spark, data_dir).graph())


def talent_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each company's former employees by current employer, ranked per source company."""
    return network.talent_flows(Inputs(spark, data_dir).graph())


def shared_people_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find company pairs with a person in common and measure their overlap."""
    return network.shared_people_pairs(Inputs(spark, data_dir).graph())


def employer_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score employers by their hires from other high-scoring employers."""
    return network.employer_rank(Inputs(spark, data_dir).graph())


def connection_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distance from the largest employer and path predecessor per company and person."""
    return network.connection_paths(Inputs(spark, data_dir).graph())


def graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the graph of companies and people."""
    return network.graph_components(Inputs(spark, data_dir).graph())
