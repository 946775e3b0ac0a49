"""Build a graph keyed by display name, and per-company indexes of the raw records.

These functions read raw records, including duplicates and invalid dates. Long lists are paginated
so that a large employer's records never have to fit in a single row.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlink.functions.text import display_name, employee_label
from firmlink.graph import get_latest_nodes
from firmlink.loading.batch import Batch, read_batches
from firmlink.model import ACQUISITION, COMPANY, EMPLOYMENT
from firmlink.operators.joins import skew_join
from firmlink.operators.ordered import paginate
from firmlink.operators.rows import fan_out, union_all
from firmlink.scratch import materialize, temporary_tables, write_table

PAGE_SIZE = 1000


def write_name_graph(
    spark: SparkSession,
    output_dir: str,
    companies: Batch,
    acquisitions: Batch,
    employments: Batch,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Write `vertices`, `edges` and `adjacency` as Parquet under `output_dir`.

    Returns the adjacency pages. Raises InputError if an input is missing or empty.
    """
    records = read_batches(spark, companies, acquisitions, employments)
    with temporary_tables(spark):
        vertices = materialize(
            build_company_vertices(get_latest_nodes(records[COMPANY], COMPANY))
        )
        edges = build_name_edges(vertices, records[ACQUISITION], records[EMPLOYMENT])
        edges = write_table(edges, f"{output_dir}/edges")
        pages = write_table(
            build_adjacency_pages(vertices, edges, page_size), f"{output_dir}/adjacency"
        )
    pages.where("page_no = 0").select("vertex").write.parquet(f"{output_dir}/vertices")
    return pages


def build_company_vertices(organizations: DataFrame) -> DataFrame:
    """Return (company_id, vertex) for every organization with a non-null name."""
    named = organizations.where("company_name IS NOT NULL")
    return named.select("company_id", display_name("company_name").alias("vertex"))


def build_name_edges(
    vertices: DataFrame, acquisitions: DataFrame, employments: DataFrame
) -> DataFrame:
    """Return distinct acquirer-target and employer-employee edges as (a, b) with a <= b."""

    def with_vertex(df: DataFrame, id_col: str, output_col: str) -> DataFrame:
        # Alias the join key on `df` so that all lookups reuse one shuffle of `vertices`.
        joined = skew_join(
            df.withColumn("company_id", F.col(id_col)), vertices, "company_id"
        )
        return joined.withColumnRenamed("vertex", output_col)

    deals = with_vertex(acquisitions, "parent_company_id", "a")
    deals = with_vertex(deals, "acquired_company_id", "b")
    employees = with_vertex(
        employments.where("person_id IS NOT NULL"), "company_id", "a"
    )
    edges = deals.select("a", "b").union(employees.select("a", employee_label()))
    return edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()


def build_adjacency_pages(
    vertices: DataFrame, edges: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Paginate each vertex's sorted adjacency list. Isolated vertices get one empty page."""
    both_directions = fan_out(
        {"vertex": "a", "neighbour": "b", "forward": F.lit(True)},
        {"vertex": "b", "neighbour": "a", "forward": F.lit(False)},
    )
    directed_edges = (
        edges.select(both_directions)
        .where("forward OR vertex != neighbour")
        .drop("forward")
    )
    entries = union_all([directed_edges, vertices.select("vertex").distinct()])
    pages = paginate(entries, ["vertex"], ["neighbour"], "neighbour", page_size)
    return pages.selectExpr(
        "vertex", "int(page_no)", "total AS degree", "items AS neighbours"
    )


def paginate_employees(
    company_ids: DataFrame, employments: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Paginate each company's employment records as employee labels, in arrival order."""
    records = employments.where("person_id IS NOT NULL").select(
        "company_id", "seq", employee_label()
    )
    pages = _paginate_by_company(company_ids, records, page_size)
    return pages.toDF("company_id", "page_no", "record_count", "employees")


def paginate_acquisitions(
    company_ids: DataFrame, acquisitions: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Paginate the acquired company ids in each company's acquisition records, in arrival order."""
    records = acquisitions.select("parent_company_id", "seq", "acquired_company_id")
    pages = _paginate_by_company(company_ids, records, page_size)
    return pages.toDF("company_id", "page_no", "acquisition_count", "acquired_ids")


def group_acquisitions_by_parent(
    company_ids: DataFrame, acquisitions: DataFrame
) -> DataFrame:
    """Concatenate the pages from `paginate_acquisitions` into one list per company.

    Sorting is distributed across pages, but the final list is a single value that takes 8 bytes per
    record. Use `paginate_acquisitions` directly if an acquirer has tens of millions of records.
    """
    sorted_pages = F.sort_array(F.collect_list(F.struct("page_no", "acquired_ids")))
    return (
        paginate_acquisitions(company_ids, acquisitions)
        .groupBy("company_id", "acquisition_count")
        .agg(F.flatten(sorted_pages["acquired_ids"]).alias("acquired_ids"))
    )


def find_isolated_companies(
    organizations: DataFrame, acquisitions: DataFrame, employments: DataFrame
) -> DataFrame:
    """Find organizations never referenced as an acquirer or employer, including acquired ones."""
    referenced_ids = employments.select("company_id").union(
        acquisitions.select("parent_company_id")
    )
    return organizations.join(
        referenced_ids.distinct(), "company_id", "left_anti"
    ).select(
        "company_id", "company_name", display_name("company_name").alias("display_name")
    )


def find_name_collisions(organizations: DataFrame) -> DataFrame:
    """Find organizations that share a display name, with each group's size and lowest id."""
    vertices = build_company_vertices(organizations)
    collisions = (
        vertices.groupBy("vertex")
        .agg(
            F.count("*").alias("company_count"),
            F.min("company_id").alias("first_company_id"),
        )
        .where("company_count > 1")
    )
    return skew_join(vertices, collisions, "vertex")


def _paginate_by_company(
    company_ids: DataFrame, records: DataFrame, page_size: int
) -> DataFrame:
    """Paginate (company, seq, item) records for the given companies, with at least one page each."""
    entries = union_all(
        [records.toDF("company_id", "seq", "item").dropna(), company_ids]
    )
    pages = paginate(entries, ["company_id"], ["seq"], "item", page_size)
    matched_pages = skew_join(pages, company_ids, "company_id", "left_semi")
    return matched_pages.selectExpr("company_id", "int(page_no)", "total", "items")
