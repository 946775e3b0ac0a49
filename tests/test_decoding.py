"""Fuzz the decoder against Python's JSON parser using randomly corrupted synthetic payloads."""

import json
import random

import pytest

from firmlink import COMPANY, TopicMapping
from firmlink.sources.decoding import decode, record_columns
from tests.helpers import create_df, rows

VALID_PAYLOADS = [
    '[{"company_id": 1, "company_name": "A\\"b\\\\", "headcount": 20}, {"company_id": -7}]',
    '[{"note": ["x", {"y": null}], "company_name": "\\u00e9 | ü", "company_id": 0}, 5, "{}"]',
    '[\n\t{"company_id": 9223372036854775807, "headcount": true},\n\tnull\n]',
]
CORRUPTION_TOKENS = [*"\"\\,:[]{} \t\n0-.e'x/", "", "", "", "null", "],[", '""']


def make_corrupt_payload(rng: random.Random) -> str:
    payload = rng.choice(VALID_PAYLOADS)
    for _ in range(rng.randint(1, 3)):
        pos = rng.randint(0, len(payload))
        payload = (
            payload[:pos]
            + rng.choice(CORRUPTION_TOKENS)
            + payload[pos + rng.choice([0, 0, 1, 1, 8]) :]
        )
    return payload


def as_long(value):
    return value if type(value) is int and -(2**63) <= value < 2**63 else None


def reference_decode(payload: str, strict: bool):
    try:
        elements = json.loads(payload, strict=strict)
    except ValueError:
        return [(-1, "invalid_json", None, None, None)]
    if not isinstance(elements, list):
        return [(-1, "not_array", None, None, None)]
    decoded = []
    for element_no, element in enumerate(elements):
        if not isinstance(element, dict):
            decoded.append((element_no, "not_object", None, None, None))
            continue
        key, name, headcount = map(element.get, COMPANY.fields)
        reason = "null_key" if as_long(key) is None else None
        decoded.append((element_no, reason, as_long(key), name, as_long(headcount)))
    return decoded


@pytest.mark.parametrize("strict", [True, False])
def test_decode_matches_python_json_on_corrupt_payloads(spark, strict):
    rng = random.Random(0)
    payloads = sorted({make_corrupt_payload(rng) for _ in range(10_000)})
    batches = create_df(
        spark,
        "given string, topic string, payload string",
        [(p, "companies", p) for p in payloads],
    )
    decoded = decode(batches, TopicMapping(COMPANY), strict)
    actual = rows(
        decoded.select("given", "element_no", "reason", *record_columns(COMPANY))
    )
    expected = [
        (payload, *row)
        for payload in payloads
        for row in reference_decode(payload, strict)
    ]
    assert not set(actual) ^ set(expected) and len(actual) == len(expected)
