"""Test the name graph's output and its read and shuffle volume. All test data is fictional."""

from firmlink.analysis.name_graph import build_name_edges, write_name_graph
from firmlink.scratch import write_table
from tests.helpers import create_df, rows, count_input_rows, collect_with_shuffle_count

COMPANY_SCHEMA = "seq long, company_id long, company_name string"
ACQUISITION_SCHEMA = "parent_company_id long, acquired_company_id long"
EMPLOYMENT_SCHEMA = "company_id long, person_id long, employment_title string"


def test_handles_nulls_duplicates_and_self_loops(spark, tmp_path):
    company_rows = [(1, "Old"), (1, "Oak Co"), (2, "Oak_Co"), (5, "Elm")]
    company_rows += [(3, None), (None, "Ash"), (4, "")]
    companies_df = create_df(
        spark, COMPANY_SCHEMA, [(seq, *row) for seq, row in enumerate(company_rows)]
    )
    acquisitions_df = create_df(
        spark,
        ACQUISITION_SCHEMA,
        [(1, 2), (1, 4), (4, 1), (1, 4), (1, 3), (None, 5), (5, None)],
    )
    jobs = [(1, 7, "Head Cook"), (2, 7, "Head Cook")]
    jobs += [(4, 7, None), (5, None, "Cook"), (None, 8, "")]
    pages_df = write_name_graph(
        spark,
        str(tmp_path),
        companies_df,
        acquisitions_df,
        create_df(spark, EMPLOYMENT_SCHEMA, jobs),
        2,
    )
    assert rows(pages_df) == [
        ("", 0, 2, ["7:", "Oak_Co"]),
        ("7:", 0, 1, [""]),
        ("7:Head_Cook", 0, 1, ["Oak_Co"]),
        ("Elm", 0, 0, []),
        ("Oak_Co", 0, 3, ["", "7:Head_Cook"]),
        ("Oak_Co", 1, 3, ["Oak_Co"]),
    ]
    vertices_df, edges_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("vertices", "edges")
    )
    assert rows(vertices_df) == [
        ("",),
        ("7:",),
        ("7:Head_Cook",),
        ("Elm",),
        ("Oak_Co",),
    ]
    assert rows(edges_df) == [
        ("", "7:"),
        ("", "Oak_Co"),
        ("7:Head_Cook", "Oak_Co"),
        ("Oak_Co", "Oak_Co"),
    ]


def test_builds_both_edge_directions_in_single_scan(spark, tmp_path):
    companies_df = create_df(spark, COMPANY_SCHEMA, [(1, 1, "Oak")])
    acquisitions_df = create_df(spark, ACQUISITION_SCHEMA, [(1, 2)])
    jobs_df = spark.range(4000).selectExpr(
        "1L company_id", "id person_id", "'Cook' employment_title"
    )
    inputs = (
        companies_df,
        acquisitions_df,
        write_table(jobs_df.coalesce(1), str(tmp_path / "jobs")),
    )
    rows_read = count_input_rows(
        spark, lambda: write_name_graph(spark, str(tmp_path / "graph"), *inputs)
    )
    # Expect five scans: jobs twice (validation, edge building), edges twice (sampling,
    # adjacency lists) and pages once (vertices).
    assert rows_read < 5.5 * 4000


def test_names_are_shuffled_once_for_all_lookups(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    names_df = session.range(4000).selectExpr(
        "id AS company_id", "'Works_' || id AS vertex"
    )
    acquisitions_df = create_df(session, ACQUISITION_SCHEMA, [(2, 1)])
    jobs_df = create_df(session, EMPLOYMENT_SCHEMA, [(3, 7, "Cook")])
    edges, rows_shuffled = collect_with_shuffle_count(
        session, lambda: build_name_edges(names_df, acquisitions_df, jobs_df)
    )
    assert edges == [("7:Cook", "Works_3"), ("Works_1", "Works_2")]
    assert rows_shuffled < 1.5 * 4000
