"""Small input tables in which nearly every row is an edge case.

All names and the malformed JSON are synthetic. Values are sampled from short lists to produce
duplicate keys and overlapping ranges.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

MAX_LONG = 2**63 - 1
KNOWN_COMPANY_IDS = [0, 1, 2, 3, 4, 5, 6, 7, 10, 15, -5, MAX_LONG, -MAX_LONG - 1]
LATE_COMPANY_IDS = [20, 21, 2**40]
MISSING_COMPANY_IDS = [30, 35]
CHAIN_COMPANY_IDS = list(range(100, 124))
PERSON_IDS = [*range(45), -1, MAX_LONG]

NAMES = [
    None,
    "",
    " ",
    "Alder Works",
    "Alder_Works",
    "alder works",
    "Alder Works ",
    "Alder Works Ltd",
    "Birch | Sons",
    'The "Q" \\ Co',
    "Tab\there",
    "ÉLAN Söhne",
    "Берёза",
    "100% Oak",
    "3:Cook",
    "\U0001f680 Rockets",
    "Ａ Wide",
    "Two\nLines",
    "{}",
    "null",
]
TITLES = [
    None,
    "",
    "Cook",
    "cook ",
    "Senior  Cook",
    "Night\tPorter",
    'A "B" | C',
    "調理師",
    "x" * 3000,
]
VALID_DATES = [
    "1900-01-01",
    "2019-12-31",
    "2020-01-01",
    "2020-01-01 09:00:00",
    "2020-01-02",
    "2020-02-29",
    "2021-12-30",
    "2021-12-31 23:59:59",
    "2022-01-01",
    "2023-12-31",
    "2024-01-31 23:59:59",
    "2024-02-01",
    "2024-02-02",
    "2024-07-31",
    "2024-08-01 00:00:00",
    "9999-12-31",
]
INVALID_DATES = [
    "",
    "present",
    "2021-02-29",
    "0000-00-00 00:00:00",
    " 2020-01-01",
    "2020-01-01\n",
    "2020-1-1",
    "2020-01-01T00:00:00",
    "2020-01-01 24:00:00",
    "2020-01-01 00:00:60",
    "２０２０-01-01",
    "2020",
]
EDGE_CASE_VALUES = [
    "7",
    7.5,
    7.0,
    True,
    None,
    [1, "a"],
    {"company_id": 1},
    2**63,
    "",
    "NaN",
]
EDGE_CASE_ELEMENTS = [
    None,
    17,
    "ping",
    [],
    [{"company_id": 1}],
    {},
    '{"company_id": 1, "person_id": 1}',
]
INVALID_PAYLOADS = [
    None,
    "",
    " ",
    "[]",
    " [ ] ",
    "null",
    "17",
    '"[]"',
    '{"company_id": 1}',
    '[{"company_id": 1},]',
    '[{"company_id": 1}],',
    '[{"company_id": 1}] x',
    '[{"company_id": 1}]]',
    '[{"company_id": 1}][]',
    '[{"company_id": 1}],[2]',
    "[{'company_id': 1}]",
    '[{"company_id": 1',
    '[{"company_id": 01}]',
    '[{"company_id": 1, "headcount": NaN}]',
    "[{company_id: 1}]",
    '[{"company_id": 1 /* a */}]',
    '[{"company_id": 2, "person_id": 2, "company_name": "raw\ttab", "employment_title": "a\nb"}]',
]

_LONG, _TEXT = pa.int64(), pa.string()
_COMPANY_SCHEMA = {
    "seq": _LONG,
    "company_id": _LONG,
    "company_name": _TEXT,
    "headcount": _LONG,
}
_ACQUISITION_SCHEMA = {
    "seq": _LONG,
    "parent_company_id": _LONG,
    "acquired_company_id": _LONG,
    "merged_into_parent_company": pa.bool_(),
}
_EMPLOYMENT_SCHEMA = {
    "seq": _LONG,
    "company_id": _LONG,
    "person_id": _LONG,
    "employment_title": _TEXT,
    "start_date": _TEXT,
    "end_date": _TEXT,
}
SCHEMAS = {
    "companies": _COMPANY_SCHEMA,
    "company_updates": _COMPANY_SCHEMA,
    "acquisitions": _ACQUISITION_SCHEMA,
    "acquisition_updates": _ACQUISITION_SCHEMA,
    "employments": _EMPLOYMENT_SCHEMA,
    "employment_updates": _EMPLOYMENT_SCHEMA,
    "topic_messages": {
        "topic": _TEXT,
        "partition_no": pa.int32(),
        "offset_no": _LONG,
        "sent_at": pa.timestamp("us", "UTC"),
        "payload": pa.binary(),
    },
    "change_files": {
        "file_id": _LONG,
        "file_name": _TEXT,
        "entity": _TEXT,
        "file_text": _TEXT,
    },
    "questions": {
        "question_id": _LONG,
        "kind": _TEXT,
        "company_id": _LONG,
        "company_name": _TEXT,
        "former_name": _TEXT,
        "is_partial": pa.bool_(),
    },
}


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table as Parquet. Tables missing from `tables` are written empty."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), pa.schema(schema))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


class EdgeCaseTableGenerator(random.Random):
    """Seeded random generator for the edge-case input tables."""

    def tables(self) -> dict[str, list[dict]]:
        chain = [
            self.acquisition() | _deal(a, b)
            for a, b in zip([1, *CHAIN_COMPANY_IDS], CHAIN_COMPANY_IDS)
        ]
        cycles = [
            _deal(*pair) for pair in [(50, 51), (51, 52), (52, 50), (52, 53), (54, 54)]
        ]
        chain_companies = [
            {"company_id": n, "company_name": f"Link {n}", "headcount": n}
            for n in CHAIN_COMPANY_IDS
        ]
        return {
            "companies": self.numbered(
                [self.company(KNOWN_COMPANY_IDS) for _ in range(40)] + chain_companies
            ),
            "acquisitions": self.numbered(
                [self.acquisition() for _ in range(30)] + chain + cycles
            ),
            "employments": self.numbered([self.employment() for _ in range(500)]),
            "company_updates": self.numbered(
                [self.company(KNOWN_COMPANY_IDS + LATE_COMPANY_IDS) for _ in range(30)]
            ),
            "acquisition_updates": self.numbered(
                [self.acquisition() for _ in range(40)]
            ),
            "employment_updates": self.numbered(
                [self.employment() for _ in range(400)]
            ),
            "topic_messages": self.messages(),
            "change_files": self.files(),
            "questions": self.questions(),
        }

    def numbered(self, rows: list[dict], column: str = "seq") -> list[dict]:
        row_ids = self.sample(range(-50, 10 * len(rows)), len(rows))
        return [row | {column: row_id} for row, row_id in zip(rows, row_ids)]

    def any_company(self) -> int | None:
        return self.choice(
            [
                1,
                1,
                1,
                2,
                2,
                None,
                *KNOWN_COMPANY_IDS,
                *LATE_COMPANY_IDS,
                *MISSING_COMPANY_IDS,
            ]
        )

    def company(self, ids: list[int] = KNOWN_COMPANY_IDS + LATE_COMPANY_IDS) -> dict:
        return {
            "company_id": self.choice([None, *ids]),
            "company_name": self.choice(NAMES),
            "headcount": self.choice([None, -1, 0, 3, 3, 40, 10**12]),
        }

    def acquisition(self) -> dict:
        is_merged = self.choice([None, False, True, True])
        return _deal(self.any_company(), self.any_company()) | {
            "merged_into_parent_company": is_merged
        }

    def employment(self) -> dict:
        return {
            "company_id": self.any_company(),
            "person_id": self.choice([None, *PERSON_IDS[:4] * 8, *PERSON_IDS]),
            "employment_title": self.choice(TITLES),
            "start_date": self.choice([None, *VALID_DATES * 3, *INVALID_DATES]),
            "end_date": self.choice([*[None] * 15, *VALID_DATES * 3, *INVALID_DATES]),
        }

    def office(self) -> dict:
        return {
            "company_id": self.any_company(),
            "office_code": self.choice([None, "HQ", "hq", "HQ ", 1]),
            "city": self.choice(NAMES),
            "floor_area": self.choice([12, 80.5, *EDGE_CASE_VALUES]),
            "geo": {"lat": self.choice([1.5, *EDGE_CASE_VALUES]), "lon": -3},
        }

    def element(self, topic: str):
        if self.random() < 0.1:
            return self.choice(EDGE_CASE_ELEMENTS)
        factories = {
            "persons": self.employment,
            "acq_companies": self.acquisition,
            "offices": self.office,
        }
        record = factories.get(topic, self.company)()
        field = self.choice(list(record))
        corruption_draw = self.random()
        if corruption_draw < 0.15:
            record[field] = self.choice(EDGE_CASE_VALUES)
        elif corruption_draw < 0.2:
            record[field.upper()] = record.pop(field)
        elif corruption_draw < 0.4:
            record[self.choice(["extra", "a.b", 'q":"', ""])] = self.choice(
                EDGE_CASE_VALUES
            )
        return record

    def texts(self) -> list[tuple[str, str | None]]:
        topics = (
            ["companies"] * 3
            + ["persons"] * 5
            + ["acq_companies", "offices", "Companies"]
        )
        payloads = [
            (topic, text)
            for topic in ("companies", "persons")
            for text in INVALID_PAYLOADS
        ]
        for topic in self.choices(topics, k=220):
            elements = [self.element(topic) for _ in range(self.randint(1, 7))]
            json_options = {
                "ensure_ascii": self.random() < 0.5,
                "indent": self.choice([None, "\t"]),
            }
            payloads.append((topic, json.dumps(elements, **json_options)))
        self.shuffle(payloads)
        return payloads

    def messages(self) -> list[dict]:
        payloads = [
            (topic, None if text is None else text.encode())
            for topic, text in self.texts()
        ]
        payloads.append(
            ("companies", b'[{"company_id": 1, "company_name": "caf\xe9"}]')
        )
        ages_seconds = [-90, -30, 0, 959, 959.999999, 960, 3600, 86_400, 200_000]
        rows = []
        for i, (topic, payload) in enumerate(payloads):
            sent_at = datetime(2024, 2, 1, tzinfo=UTC) - timedelta(
                seconds=self.choice(ages_seconds)
            )
            position = {"partition_no": self.choice([0, 2, 10]), "offset_no": 3 * i}
            rows.append(
                {"topic": topic, **position, "sent_at": sent_at, "payload": payload}
            )
        retries = [
            row | {"offset_no": row["offset_no"] + 1} for row in self.sample(rows, 30)
        ]
        return rows + retries + self.choices(rows, k=40)

    def files(self) -> list[dict]:
        rows = [
            {"file_name": "a b.data", "entity": entity, "file_text": text}
            for entity, text in self.texts()
        ]
        return self.numbered(rows, "file_id")

    def questions(self) -> list[dict]:
        search_terms = [
            *NAMES,
            "ALDER",
            "élan",
            "%",
            "_",
            "r w",
            "link 123",
            "\U0001f680",
            "o",
            "nowhere",
        ]
        rows = [
            {
                "kind": kind,
                "company_id": (
                    self.any_company()
                    if kind == "find" or self.random() < 0.3
                    else None
                ),
                "company_name": name,
                "former_name": self.choice(
                    [None, None, "o", "alder", self.choice(search_terms)]
                ),
                "is_partial": self.choice([None, False, True, True]),
            }
            for kind in ("related", "acquirer", "ex_employees", "employees", "find")
            for name in search_terms
        ]
        return self.numbered(rows, "question_id")


def _deal(parent_id: int | None, acquired_id: int | None) -> dict:
    return {"parent_company_id": parent_id, "acquired_company_id": acquired_id}
