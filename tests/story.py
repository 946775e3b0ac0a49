"""Synthetic test data: Alder acquired Birch, which had acquired Cedar. Company 9 is late-arriving."""

import json
from datetime import UTC, datetime
from pathlib import Path

MORNING = datetime(2024, 2, 1, 6, tzinfo=UTC)
EVENING = datetime(2024, 2, 1, 18, tzinfo=UTC)
NIGHT = datetime(2024, 2, 1, 23, tzinfo=UTC)
SUMMER = datetime(2024, 8, 1, tzinfo=UTC)
ALDER, BIRCH, CEDAR, LATE = 0, 2, 3, 9


def company(company_id, name, headcount=None, **extra_fields):
    return {
        "company_id": company_id,
        "company_name": name,
        "headcount": headcount,
        **extra_fields,
    }


def make_acquisition(parent_id, acquired_id):
    return {"parent_company_id": parent_id, "acquired_company_id": acquired_id}


def make_stint(person_id, company_id, start_date, end_date=None, title="Cook"):
    employment = {
        "company_id": company_id,
        "person_id": person_id,
        "employment_title": title,
    }
    return employment | {"start_date": start_date, "end_date": end_date}


COMPANIES = [
    company(ALDER, "Alder Works", 5),
    company(BIRCH, "Birch | Söhne", 2, sector="Timber"),
    company(CEDAR, "Cedar.example", 1),
    company(None, "No Id"),
    company(ALDER, "Alder Works"),
]
ACQUISITIONS = [
    make_acquisition(ALDER, BIRCH),
    make_acquisition(BIRCH, CEDAR),
    make_acquisition(LATE, CEDAR),
]
EMPLOYMENTS = [
    make_stint(1, ALDER, "2022-01-01 00:00:00", title="Head Cook"),
    make_stint(1, BIRCH, "2019-01-01", "2021-12-31"),
    make_stint(2, ALDER, "2020-01-01", "2024-05-01"),
    make_stint(2, CEDAR, None),
    make_stint(3, LATE, "2020-01-01"),
    make_stint(4, LATE, "2020-01-01"),
    make_stint(5, ALDER, "2020-01-01", "2020-02-30"),
]


def write_json(path: Path, records: list[dict]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(json.dumps(records, indent=2, ensure_ascii=False), "utf-8")
    return str(path)


def write_inputs(folder: Path) -> dict[str, str]:
    inputs = {
        "companies": COMPANIES,
        "acquisitions": ACQUISITIONS,
        "employments": EMPLOYMENTS,
    }
    return {
        name: write_json(folder / f"{name}.data", records)
        for name, records in inputs.items()
    }
