"""Check the built-in jobs against their SQL definitions on generated and edge-case tables."""

import json
from collections import Counter

import pytest

from firmlink.plans.catalog import JOBS
from firmlink.plans.definitions import list_defined_jobs
from tests.helpers import run_all
from tests.sql_check import assert_matches_definition, collect_normalized_rows

DEFINED_JOB_NAMES = [name for name in list_defined_jobs() if name in JOBS]
PARTIALLY_DEFINED_JOB_NAMES = [
    "export_graph_json",
    "publish_records",
    "replay_quarantine",
    "stream_company_updates",
]


@pytest.fixture(scope="module", params=["small_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def runs(request, spark, data_dir):
    """Run only the jobs required by the selected tests."""
    callspecs = (getattr(item, "callspec", None) for item in request.session.items)
    selected_jobs = {callspec.params.get("job") for callspec in callspecs if callspec}
    job_names = [
        name
        for name in DEFINED_JOB_NAMES + PARTIALLY_DEFINED_JOB_NAMES
        if name in selected_jobs
    ]
    return run_all(lambda name: JOBS[name](spark, data_dir).toArrow(), job_names)


@pytest.fixture
def result(runs, job):
    return runs[job].result()


@pytest.mark.parametrize("job", DEFINED_JOB_NAMES)
def test_job_matches_sql_definition(result, job, data_dir):
    assert_matches_definition(result, job, data_dir)


@pytest.mark.parametrize("job", ["replay_quarantine"])
def test_quarantine_replay_matches_load_from_mapped_topic(result, data_dir):
    assert_matches_definition(result, "custom_entity", data_dir)


@pytest.mark.parametrize("job", ["stream_company_updates"])
def test_streamed_companies_are_upserted_with_updated_timestamp(result, data_dir):
    comparable = result.drop_columns("updated")
    assert_matches_definition(comparable, "partial/streamed_companies", data_dir)
    assert all(row["updated"] for row in result.to_pylist() if row["streamed"])


@pytest.mark.parametrize("job", ["publish_records"])
def test_published_records_round_trip_in_order(result, data_dir):
    comparable = result.drop_columns(["partition_no", "offset_no"])
    assert_matches_definition(comparable, "partial/published_records", data_dir)
    person_partitions = set(
        collect_normalized_rows(result.select(["person_id", "partition_no"]))
    )
    assert len(person_partitions) == len({person for person, _ in person_partitions})
    assert (
        max(
            Counter(
                collect_normalized_rows(result.select(["partition_no", "offset_no"]))
            ).values()
        )
        <= 1000
    )


@pytest.mark.parametrize("job", ["export_graph_json"])
def test_export_writes_one_line_per_element_and_preserves_text(result, data_dir):
    comparable = result.drop_columns("json_line")
    assert_matches_definition(comparable, "partial/exported_elements", data_dir)
    for element in map(json.loads, result["json_line"].to_pylist()):
        assert element["properties"]["created"] == "2024-02-01T06:00:00.000000Z"
        assert "updated" in element["properties"]
