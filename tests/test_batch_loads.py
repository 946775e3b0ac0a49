"""Test building and updating a graph from JSON files. The malformed files are synthetic."""

import json
import shutil
from dataclasses import replace
from pathlib import Path

import pytest

from firmlink import (
    ACQUISITION,
    COMPANY,
    InputError,
    Store,
    StoredGraph,
    build_graph,
    tables,
    update_graph,
)
from firmlink.analysis import ownership, workforce
from firmlink.analysis.nodes import filter_by_property, filter_recent_nodes
from firmlink.loading.batch import load_nodes, patch_nodes
from firmlink.model import ACQUISITION_KEY, JOB_KEY
from firmlink.sources.files import (
    REJECT_COLUMN,
    import_delivery,
    read_json_lines,
    read_records,
)
from tests.helpers import get_executed_plan, create_df, rows
from tests.story import (
    ALDER,
    BIRCH,
    CEDAR,
    EVENING,
    LATE,
    MORNING,
    company,
    make_stint,
    write_inputs,
    write_json,
)

INITIAL_EDGES = {
    ("ACQUIRED", ALDER, BIRCH),
    ("ACQUIRED", BIRCH, CEDAR),
    ("EX_EMPLOYEE_OF", 1, BIRCH),
    ("WORKS_AT", 1, ALDER),
    ("WORKS_AT", 2, ALDER),
    ("WORKS_AT", 2, CEDAR),
}


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("story")
    return build_graph(
        spark, str(folder / "graph"), **write_inputs(folder), now=MORNING
    )


@pytest.fixture
def folder(built, tmp_path):
    """Return the path to a copy of the built graph that a test can safely modify."""
    return str(shutil.copytree(built.store.folder, tmp_path / "graph"))


def edges(spark, folder):
    return set(rows(StoredGraph(spark, folder).edges, *tables.EDGE_KEY))


def test_build_stores_latest_records_edges_and_rejects(built):
    assert rows(built.organizations, *COMPANY.fields, "created", "updated") == [
        (ALDER, "Alder Works", None, MORNING, MORNING),
        (BIRCH, "Birch | Söhne", 2, MORNING, None),
        (CEDAR, "Cedar.example", 1, MORNING, None),
    ]
    assert rows(built.subsidiaries, *ACQUISITION_KEY) == [(ALDER, BIRCH), (LATE, CEDAR)]
    assert rows(built.persons, *JOB_KEY) == [
        (1, BIRCH),
        (2, CEDAR),
        (3, LATE),
        (4, LATE),
    ]
    assert set(rows(built.edges)) == {(*edge, MORNING, None) for edge in INITIAL_EDGES}
    rejects = rows(built.store.read(tables.REJECTS), "reason", "record")
    assert [(reason, json.loads(record)) for reason, record in rejects] == [
        ("bad_end_date", make_stint(5, ALDER, "2020-01-01", "2020-02-30")),
        ("null_key", company(None, "No Id")),
    ]


def test_analyses_run_on_stored_graph(built):
    ex_employees = rows(workforce.ex_employees_at_acquirer(built))
    assert ex_employees == [(1, BIRCH, ALDER, "Birch | Söhne", "Alder Works")]
    assert rows(ownership.ultimate_parents(built)) == [
        (BIRCH, ALDER, ALDER, 1),
        (CEDAR, LATE, LATE, 1),
    ]


def test_watchlist_matches_alumni_of_company_with_many_acquirers(built):
    watchlist = workforce.AlumniWatchlist.of(built, few_buyers=0)
    employments_df = create_df(
        built.store.spark,
        "person_id long, company_id long",
        [(1, ALDER), (1, CEDAR), (2, ALDER)],
    )
    assert rows(watchlist.matches(employments_df)) == [(1, BIRCH, ALDER)]


def test_ending_employment_replaces_only_its_edge(spark, folder, tmp_path):
    update_path = write_json(
        tmp_path / "e.json", [make_stint(2, CEDAR, "no date", "2024-01-31")]
    )
    graph = update_graph(spark, folder, employments=update_path, now=EVENING)
    changed_edges = {("WORKS_AT", 2, CEDAR), ("EX_EMPLOYEE_OF", 2, CEDAR)}
    assert edges(spark, folder) ^ INITIAL_EDGES == changed_edges
    assert rows(
        filter_recent_nodes(graph.nodes, EVENING), "label", "id", "created"
    ) == [("Person", 2, MORNING)]


@pytest.mark.parametrize(
    "text", [None, "", "[]", '[{"company_id": 1},]', '{"company_id": 1}']
)
def test_load_fails_on_missing_empty_or_invalid_file(spark, folder, tmp_path, text):
    if text is not None:
        write_json(tmp_path / "in" / "good.json", [company(LATE, "Larch")])
        (tmp_path / "in" / "bad.json").write_text(text)
    with pytest.raises(InputError, match="bad.json|does not exist"):
        update_graph(spark, folder, companies=str(tmp_path / "in"))
    assert Store(spark, folder).version == 1


def test_load_requires_non_empty_batch_and_valid_target_folder(spark, folder, tmp_path):
    with pytest.raises(InputError, match="at least one"):
        update_graph(spark, folder)
    with pytest.raises(InputError, match="empty"):
        update_graph(spark, folder, companies=spark.range(0))
    with pytest.raises(InputError, match="no graph"):
        update_graph(spark, str(tmp_path / "nowhere"), companies=spark.range(1))
    with pytest.raises(FileExistsError):
        build_graph(spark, folder, companies=spark.range(1))


def test_reads_files_in_name_order_with_special_characters(spark, tmp_path):
    for name in ("b 100%.data", "a.json", "c#1"):
        write_json(
            tmp_path / name, [company(1, f"{name} first"), company(1, f"{name} second")]
        )
    records = read_records(spark, str(tmp_path), COMPANY).orderBy("seq").collect()
    assert [r.company_name for r in records] == sorted(r.company_name for r in records)
    assert len(records) == 6


def test_read_json_lines_preserves_order_across_splits_and_fails_on_malformed_line(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    for name, ids in (("a.jsonl", range(100)), ("b.jsonl", range(100, 300))):
        (tmp_path / name).write_text(
            "".join(f"{json.dumps(company(n, 'Oak'))}\n\n" for n in ids)
        )
    records = read_json_lines(session, str(tmp_path), COMPANY).orderBy("seq").collect()
    assert [record.company_id for record in records] == list(range(300))

    (tmp_path / "c.jsonl").write_text('{"company_id": 1}, {"company_id": 2}')
    with pytest.raises(InputError, match="c.jsonl: invalid_json"):
        read_json_lines(session, str(tmp_path), COMPANY)


def test_rejects_preserve_raw_values(spark, tmp_path):
    (tmp_path / "in.json").write_text(
        '[{"company_id": "42", "note": 1.50}, 17, {"company_id": 1}]'
    )
    graph = build_graph(spark, str(tmp_path / "graph"), str(tmp_path / "in.json"))
    assert rows(graph.store.read(tables.REJECTS), "reason", "record") == [
        ("not_object", "17"),
        ("null_key", '{"company_id":"42","note":1.50}'),
    ]
    assert REJECT_COLUMN not in graph.organizations.columns


@pytest.mark.parametrize(
    "read, path",
    [(read_records, ""), (read_records, "/day/*.json"), (read_json_lines, "/day")],
)
def test_load_fails_on_hidden_file_but_ignores_success_marker(
    spark, tmp_path, read, path
):
    for name in ("a.json", "_b.json", "_SUCCESS"):
        (tmp_path / "day").mkdir(exist_ok=True)
        (tmp_path / "day" / name).write_text('[{"company_id": 1}]')
    with pytest.raises(
        InputError, match=r"1 fault\(s\), such as .*_b.json: hidden_name"
    ):
        read(spark, f"{tmp_path}{path}", COMPANY)


def test_property_filter_is_pushed_down_to_stored_tables(built):
    assert "EqualTo(company_id,3)" in get_executed_plan(
        filter_by_property(built.nodes, "company_id", "3")
    )


def test_edges_are_partitioned_by_type(built):
    (edges_path,) = built.store.paths(tables.EDGES)
    assert {
        partition_dir.name for partition_dir in Path(edges_path).glob("held=false/*")
    } == {f"edge_type={edge_type}" for edge_type, _, _ in INITIAL_EDGES}


def test_import_delivery_reports_unreadable_files(spark, tmp_path):
    write_json(tmp_path / "in" / "companies" / "good", [company(1, "Oak")])
    write_json(tmp_path / "in" / "ships" / "unknown", [])
    write_json(tmp_path / "in" / "companies" / "_skipped", [company(2, "Elm")])
    (tmp_path / "in" / "companies" / "blank").touch()
    records = import_delivery(spark, str(tmp_path / "in"), str(tmp_path / "report"))
    assert rows(records, "topic", "company_name") == [("companies", "Oak")]
    report = rows(spark.read.parquet(str(tmp_path / "report")), "topic", "reason")
    assert report == [
        ("companies", "hidden_name"),
        ("companies", "invalid_json"),
        ("ships", "unknown_topic"),
    ]


def test_patch_by_composite_key_preserves_other_columns_and_is_idempotent(
    spark, tmp_path
):
    entity = replace(ACQUISITION, key=ACQUISITION_KEY)
    store = Store(spark, str(tmp_path))
    base_schema = "seq long, parent_company_id long, acquired_company_id long"
    initial_df = create_df(
        spark,
        f"{base_schema}, merged_into_parent_company boolean",
        [(1, 1, 2, True), (2, 3, 2, False)],
    )
    load_nodes(store, {entity: initial_df})
    for _ in range(2):
        patch_nodes(
            store,
            entity,
            create_df(
                spark, f"{base_schema}, price long", [(1, 1, 2, 50), (2, 1, 4, 60)]
            ),
        )
    patched = rows(store.read(tables.node_table(entity)), *entity.fields, "price")
    assert patched == [(1, 2, True, 50), (1, 4, None, 60), (3, 2, False, None)]
