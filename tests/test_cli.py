"""End-to-end CLI tests, from input files to query results. The malformed file is synthetic."""

import json

import pytest

from firmlink.cli import main
from tests.helpers import rows, run_all
from tests.story import (
    ALDER,
    BIRCH,
    CEDAR,
    EVENING,
    LATE,
    MORNING,
    company,
    write_inputs,
    write_json,
)

EXPECTED_ANSWERS = {
    ("ask", "acquirer", "--name", "cedar", "--partial"): [
        (CEDAR, ALDER, "Alder Works", 2),
        (CEDAR, BIRCH, "Birch | Söhne", 1),
        (CEDAR, LATE, "Larch", 1),
    ],
    ("ask", "related", "--id", "0"): [
        (BIRCH, "acquisition", 1, "Birch | Söhne"),
        (BIRCH, "person", 1, "Birch | Söhne"),
        (CEDAR, "acquisition", 2, "Cedar.example"),
        (CEDAR, "person", 1, "Cedar.example"),
        (LATE, "acquisition", 3, "Larch"),
    ],
    ("ask", "ex-employees", "--id", "0", "--former", "BIRCH | SÖHNE"): [
        (1, BIRCH, ALDER)
    ],
    ("ask", "employees", "--name", "cedar.example"): [(CEDAR, 2, "Cook", None)],
    ("find", "--property", "company_id", "3"): [("Organization", CEDAR), ("Person", 2)],
    ("find", "--property", "sector", "Timber"): [("Organization", BIRCH)],
    ("find", "--minutes", "15", "--now", EVENING.isoformat()): [("Organization", LATE)],
    ("report", "ultimate_parents"): [(BIRCH, ALDER, ALDER, 1), (CEDAR, LATE, LATE, 1)],
    ("sql", "SELECT src_id FROM edges WHERE edge_type = 'WORKS_AT' AND dst_id = 9"): [
        (3,),
        (4,),
    ],
}


def run(*args, **options) -> int:
    return main([*args, *(f"--{name}={value}" for name, value in options.items())])


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Build a graph from files, stream in a published change file, and return the base path."""
    root = tmp_path_factory.mktemp("cli")
    write_json(root / "changes" / "1.data", [company(LATE, "Larch", 7)])
    (root / "changes" / "2.data").write_text('[{"company_id": 2},]')
    graph = root / "graph"
    log = root / "log"
    changes = root / "changes"
    assert (
        run(
            "build", "--open-properties", graph=graph, now=MORNING, **write_inputs(root)
        )
        == 0
    )
    assert (
        run("publish", files=changes, topic="companies", log=log, out=root / "sent")
        == 0
    )
    assert (
        run("stream", graph=graph, log=log, checkpoint=root / "checkpoint", now=EVENING)
        == 0
    )
    assert run("compact", graph=graph) == 0
    return root


@pytest.fixture(scope="module")
def answers(spark, root):
    def run_command(command):
        out_dir = root / f"answer-{list(EXPECTED_ANSWERS).index(command)}"
        run(*command, graph=root / "graph", out=out_dir)
        result_df = spark.read.parquet(str(out_dir))
        return rows(result_df, *result_df.columns[: len(EXPECTED_ANSWERS[command][0])])

    return run_all(run_command, EXPECTED_ANSWERS)


@pytest.mark.parametrize(
    "command", EXPECTED_ANSWERS, ids=lambda command: " ".join(command[:3])
)
def test_queries_on_stored_graph_return_expected_rows(answers, command):
    assert answers[command].result() == EXPECTED_ANSWERS[command]


def test_publish_reports_status_per_file_and_topic_is_readable(spark, root, capsys):
    report_df = spark.read.parquet(str(root / "sent"))
    assert rows(report_df, "status", "offset_no") == [("invalid_json", None), ("ok", 0)]
    run("read-topic", topic="companies", log=root / "log")
    assert "Larch" in capsys.readouterr().out


def test_publish_sends_nothing_if_report_cannot_be_written(spark, root):
    options = {"files": root / "changes", "log": root / "log", "out": root / "sent"}
    assert run("publish", topic="companies", **options) == 1
    assert spark.read.parquet(str(root / "log")).count() == 1


def test_export_writes_json_lines_with_all_properties(root):
    run("export", graph=root / "graph", out=root / "export")
    text = "".join(file.read_text("utf-8") for file in (root / "export").glob("part-*"))
    elements = [json.loads(line) for line in text.splitlines()]
    (birch,) = (
        e for e in elements if e["label"] == "Organization" and e["id"] == BIRCH
    )
    assert birch["properties"]["properties"]["sector"] == "Timber"
    assert sum(element["kind"] == "relationship" for element in elements) == 9


def test_missing_input_prints_error_and_exits_nonzero(spark, tmp_path, capsys):
    assert (
        run("build", graph=tmp_path / "graph", companies=tmp_path / "absent.json") == 1
    )
    assert "absent.json does not exist" in capsys.readouterr().err
