"""Tests for column expressions. The malformed JSON inputs are synthetic."""

import json
from datetime import UTC, date, datetime, timedelta, timezone

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firmlink.functions import json_text
from firmlink.functions.dates import (
    parse_date,
    has_ended,
    minutes_since,
    resolve_utc_now,
)
from firmlink.functions.text import (
    employee_label,
    normalize_text,
    ngrams,
    normalize_words,
)
from tests.awkward_tables import INVALID_DATES
from tests.helpers import create_df

JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.text(),
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(st.text(), inner, max_size=3),
    max_leaves=8,
)


def evaluate_expression(spark, expression, inputs, data_type="string"):
    result_df = create_df(
        spark, f"x {data_type}", [(value,) for value in inputs]
    ).select(expression)
    return result_df.toArrow().column(0).to_pylist()


def test_parse_date_accepts_only_valid_dates_in_supported_formats(spark):
    valid_dates = {
        "2020-02-29": date(2020, 2, 29),
        "9999-12-31 23:59:59": date(9999, 12, 31),
    }
    parsed = evaluate_expression(
        spark, parse_date("x"), [*valid_dates, None, "0000-01-01", *INVALID_DATES]
    )
    assert parsed == [*valid_dates.values()] + [None] * (len(INVALID_DATES) + 2)


def test_employment_ending_today_is_current(spark):
    end_dates = [date(2024, 1, 31), date(2024, 2, 1), date(2024, 2, 2), None]
    ended = evaluate_expression(
        spark, has_ended("x", date(2024, 2, 1)), end_dates, "date"
    )
    assert ended == [True, False, False, False]


def test_minutes_are_truncated_toward_zero(spark):
    now = datetime(2024, 2, 1, tzinfo=UTC)
    timestamps = [now - timedelta(seconds=s) for s in (959.999999, 960, -59, -60)]
    assert evaluate_expression(
        spark, minutes_since(F.col("x"), now), timestamps, "timestamp"
    ) == [15, 16, 0, -1]


def test_resolve_utc_now_normalizes_to_utc():
    late_evening = datetime(2024, 1, 31, 23, tzinfo=timezone(timedelta(hours=-5)))
    assert resolve_utc_now(late_evening).date() == date(2024, 2, 1)
    assert resolve_utc_now(datetime(2024, 2, 1)) == datetime(2024, 2, 1, tzinfo=UTC)


def test_employee_labels_and_text_normalization(spark):
    people = create_df(
        spark, "person_id long, employment_title string", [(0, "Head Cook"), (1, None)]
    )
    assert [row[0] for row in people.select(employee_label()).collect()] == [
        "0:Head_Cook",
        "1:",
    ]
    assert evaluate_expression(spark, normalize_text("x"), [" Sr.\t ÉLAN \n"]) == [
        "sr. élan \n"
    ]
    assert evaluate_expression(spark, normalize_words("x"), ["Sr. Cook_(Nights)"]) == [
        "sr cook nights"
    ]


def test_ngrams_count_code_points(spark):
    trigrams = evaluate_expression(
        spark, ngrams("x", 3), ["a\U0001f680b\nc", "aaaa", "ab"]
    )
    assert trigrams == [["a\U0001f680b", "\U0001f680b\n", "b\nc"], ["aaa"], []]


def test_parse_array_elements_rejects_trailing_content_and_non_arrays(spark):
    texts = [
        "[1] x",
        "[1],",
        "[1]]",
        "[1],[2]",
        "[1],[2]] x",
        "[1,]",
        "",
        "{}",
        "null",
        " [1]\n",
    ]
    elements = evaluate_expression(
        spark, json_text.parse_array_elements(F.col("x"), strict=True), texts
    )
    assert elements == [None] * 9 + [["1"]]


def test_parse_array_records_rejects_json_injection(spark):
    texts = [
        '[]],"values":[[],[]',
        '[{"a": 1}],[{"a": 2}]',
        '[{"a": "\\x"}]',
        '{"a": 1}',
        "null",
    ]
    texts += ['[{"a": 1}, null]', '[{"a": "1"}, 2, {"a": 3}]', "[]"]
    records = json_text.parse_array_records(
        F.col("x"), StructType().add("a", "long"), strict=True
    )
    assert evaluate_expression(spark, records["a"], texts) == [None] * 5 + [
        [1, None],
        [None, None, 3],
        [],
    ]


def test_unescaped_control_characters_are_valid_only_in_non_strict_mode(spark):
    validity_by_mode = F.array(
        *(json_text.is_json(F.col("x"), strict) for strict in (True, False))
    )
    assert evaluate_expression(spark, validity_by_mode, ['["a\tb"]', "[\t]"]) == [
        [False, True],
        [True, True],
    ]


def test_is_object_is_false_for_object_like_strings(spark):
    object_flags = F.transform(
        json_text.parse_array_elements(F.col("x"), True),
        lambda e: json_text.is_object(e),
    )
    texts = ['["{}", {}, null, " {}"]', '["\\u007b}", {"a": "{"}]']
    assert evaluate_expression(spark, object_flags, texts) == [
        [False, True, False, False],
        [False, True],
    ]


def test_duplicate_keys_keep_last_value(spark):
    element = '{"a": 1, "b": {"c": 1, "c": 2}, "a": "1", "A": true}'
    (fields,) = evaluate_expression(
        spark, json_text.parse_object_fields(F.col("x")), [element]
    )
    types = {field["name"]: field["json_type"] for field in fields}
    assert len(fields) == 3 and types == {"a": "string", "b": "object", "A": "boolean"}


def test_numeric_literals_are_preserved_when_parsed_as_strings(spark):
    numbers = [
        "0.12345678901234567890123",
        "1e999",
        "12345678.5",
        "1.50",
        "-0",
        "-1.0E-02",
    ]
    texts = [f'[{{"a": {n}, "b": [ {n}, {{"c": "x\\"{n}"}} ]}}]' for n in numbers]
    nested = [f'[{n},{{"c":"x\\"{n}"}}]' for n in numbers]

    fields = json_text.parse_object_fields(
        json_text.parse_array_elements(F.col("x"), strict=True)[0]
    )
    assert evaluate_expression(spark, fields["value"], texts) == list(
        map(list, zip(numbers, nested))
    )
    assert evaluate_expression(spark, fields["json_type"], texts) == [
        ["number", "array"]
    ] * len(texts)
    record = json_text.parse_array_records(
        F.col("x"), StructType.fromDDL("a string, b string"), True
    )[0]
    assert evaluate_expression(
        spark, record.dropFields("_seal"), [*texts, '[{"\\u0061": 1.50}]']
    ) == [{"a": a, "b": b} for a, b in [*zip(numbers, nested), ("1.50", None)]]


def test_duplicate_key_is_null_when_last_value_has_wrong_type(spark):
    schema = StructType.fromDDL(
        "a long, day date, geo struct<lat: double, name: string>"
    )
    texts = [
        '[{"a": 3, "a": "x", "day": "2020-02-29", "geo": {"lat": 1.5}, "geo": 7}]',
        '[{"a": "x", "a": -0, "geo": {"lat": 1, "lat": "1", "name": 2.50}}]',
        '[{"a": 3, "a": 3.0, "geo": {"lat": 2.50}}]',
    ]
    record = json_text.parse_array_records(F.col("x"), schema, strict=True)[
        0
    ].dropFields("_seal")
    assert evaluate_expression(spark, record, texts) == [
        {"a": None, "day": date(2020, 2, 29), "geo": None},
        {"a": 0, "day": None, "geo": {"lat": None, "name": "2.50"}},
        {"a": None, "day": None, "geo": {"lat": 2.5, "name": None}},
    ]


@settings(max_examples=8, deadline=None, derandomize=True)
@given(
    st.lists(
        st.dictionaries(st.text(), JSON_VALUES, max_size=4), min_size=5, max_size=15
    )
)
def test_arbitrary_json_objects_round_trip(spark, objects):
    elements = json_text.parse_array_elements(F.col("x"), strict=True)
    fields = F.transform(
        elements, lambda element: json_text.parse_object_fields(element)
    )
    (decoded,) = evaluate_expression(spark, fields, [json.dumps(objects)])

    def decode_value(field):
        return (
            field["value"]
            if field["json_type"] in ("string", "null")
            else json.loads(field["value"])
        )

    assert [
        {field["name"]: decode_value(field) for field in fields} for fields in decoded
    ] == objects
