"""Test PII detection against reference regexes and held-out examples. All values are synthetic."""

import hashlib
import random
import re
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from firmlink.llm import queries
from firmlink.llm.fitting import boost_trees, tree_to_sql, predict_tree
from firmlink.llm.pii import fit_pii
from firmlink.llm.pii_candidates import GENERATORS, with_candidates
from firmlink.llm.pii_examples import NUM_EXAMPLES, generate_synthetic_examples
from tests.helpers import create_df, rows
from tests.llm import plain
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    VERY_LONG_TEXT,
    read_table_rows,
    get_preserved_columns,
    with_conflicting_columns,
)
from tests.sql_check import assert_same_rows

FRAGMENTS = [
    *(
        "ann.b+c@mail.example.org",
        "x@y",
        "@",
        "a@b.c",
        ".",
        "-",
        " ",
        " ",
        "+",
        "(",
        ")",
        "\n",
    ),
    *(
        "10.0.0.255",
        "256",
        "1",
        "007",
        "4111 1111 1111 1111",
        "4111-1111-1111-1112",
        "ü",
        "🚀",
    ),
    *("+1 (555) 555-0100", "+49", "word", "_", "%"),
]


@pytest.fixture(scope="module")
def model(spark):
    return queries.fit_standard_pii_model(spark)


def detect_spans(spark, model, texts, certain_only=False):
    detections = (
        model.find(create_df(spark, DOCS_SCHEMA, enumerate(texts)))
        .select("doc_id", "pii")
        .collect()
    )
    return [
        [(s.kind, s.start, s.end) for s in spans if s.certain or not certain_only]
        for _, spans in sorted(detections)
    ]


def redact_texts(spark, model, texts):
    return [
        text
        for _, text in rows(
            model.redact(create_df(spark, DOCS_SCHEMA, enumerate(texts)))
        )
    ]


def test_certain_spans_match_reference_on_adjacent_fragments(spark, model):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 12))) for _ in range(2_000)
    ]
    assert detect_spans(spark, model, texts, certain_only=True) == list(
        map(plain.certain_spans, texts)
    )


def test_detects_pii_after_long_texts_and_repeated_characters(spark, model):
    prefixes = [
        VERY_LONG_TEXT,
        "a" * 200_000,
        "1 " * 100_000,
        "a." * 100_000,
        "7" * 200_000,
        "=" * 50_000,
    ]
    spans = detect_spans(
        spark, model, [f"{prefix}, a@b.org" for prefix in prefixes], certain_only=True
    )
    assert spans == [
        [("email", len(prefix) + 2, len(prefix) + 9)] for prefix in prefixes
    ]


def test_fully_redacts_text_with_many_spans(spark, model):
    assert redact_texts(spark, model, ["é a@b.org " * 20_000]) == [
        "é [EMAIL] " * 20_000
    ]


def test_context_resolves_ambiguous_formats(spark, model):
    cases = {
        "Please call me on 030 1234567 today": "Please call me on [PHONE] today",
        "Your invoice 030 1234567 is due": None,
        "her ssn is 078051120.": "her ssn is [NATIONAL_ID].",
        "the serial is 078051120.": None,
        "write to kim [at] example [dot] org soon": "write to [EMAIL] soon",
        'token = "3fdf5a35c7b8d733c0b5c7d364eda8ac88d929d1"': 'token = "[SECRET]"',
        "in commit 3fdf5a35c7b8d733c0b5c7d364eda8ac88d929d1": None,
        "on 2024-01-15, version 2.0 cost 1,299": None,
    }
    assert redact_texts(spark, model, cases) == [
        redacted or original for original, redacted in cases.items()
    ]


def test_candidates_equal_raw_regex_matches(spark):
    at_variants = [" at ", " AT ", "[at]", " (AT) ", "{at}", " <at>", "@", " "]
    dot_variants = [".", " dot ", " DOT ", " [dot] ", "(dot)", "{DOT}", " "]
    texts = [
        f"kim{at}example{dot}org" for at, dot in product(at_variants, dot_variants)
    ]
    texts += [*FRAGMENTS, "AKIA" + "X" * 16, "pwd=abcdefg", "fe::ab", "078-05-1120"]
    regex_matches = F.concat(
        *(F.regexp_extract_all("text", F.lit(g.pattern), 0) for g in GENERATORS)
    )
    candidates_df = with_candidates(create_df(spark, DOCS_SCHEMA, enumerate(texts)))
    for text, candidates, expected in candidates_df.select(
        "text", "candidates", regex_matches
    ).collect():
        assert [text[c.start : c.end] for c in candidates] == expected


def test_redacts_obfuscated_emails_but_not_website_mentions(spark, model):
    texts = ["write to kim at example [dot] org", "write to kim AT example(dot)org"]
    texts.append("write to kim at example.org")
    sites = [
        "look at example.org",
        "It is hosted at docs.example.org",
        "contact us at example.org",
    ]
    assert redact_texts(spark, model, texts + sites) == ["write to [EMAIL]"] * 3 + sites


def test_precision_and_recall_on_held_out_examples(spark, model):
    held_out_df = generate_synthetic_examples(spark, NUM_EXAMPLES + 1_500).offset(
        NUM_EXAMPLES
    )
    labeled, detected = set(), set()
    for row in model.find(held_out_df).collect():
        labeled |= {(row.text, *span) for span in row.spans}
        detected |= {(row.text, s.kind, s.start, s.end, s.certain) for s in row.pii}
    classifier_spans = {span[:-1] for span in detected if not span[-1]}
    assert len(classifier_spans & labeled) >= 0.97 * len(classifier_spans)
    assert len({span[:-1] for span in detected} & labeled) >= 0.95 * len(labeled)


def test_overlapping_spans_merge_into_one_placeholder(spark, model):
    texts = ["🚀 10.0.0.1@mail.example.org, +1 555 555 0100 ü", "a@b.org"]
    assert redact_texts(spark, model, texts) == ["🚀 [EMAIL], [PHONE] ü", "[EMAIL]"]


def test_job_counts_and_hashes_certain_spans_without_flagging_clean_texts(
    spark, medium_dir
):
    texts = dict(read_table_rows(medium_dir, "documents", "doc_id", "text"))
    result = rows(queries.personal_data(spark, medium_dir))
    assert [row[0] for row in result] == sorted(texts)
    for doc_id, *counts, digest, spans in result:
        expected_spans = plain.certain_spans(texts[doc_id])
        serialized = [f"{kind}:{start}:{end}" for kind, start, end in expected_spans]
        kinds = [kind for kind, _, _ in expected_spans]
        assert counts == list(map(kinds.count, ("email", "ip", "card", "phone")))
        assert digest == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        assert [span for span in spans.split(",") if span in serialized] == serialized
        assert not spans or re.search("[0-9@]|AKIA", texts[doc_id])


def test_find_and_redact_use_no_python_udfs_or_shuffles(spark, model, small_dir):
    docs = queries.read_table(spark, small_dir, "documents")
    for result in (model.find(docs), model.redact(docs)):
        plan = result._jdf.queryExecution().executedPlan().toString()
        assert not re.search("Python|Arrow|Pandas|Exchange", plan)


def test_preserves_edge_case_rows_and_conflicting_columns(spark, model):
    docs = create_df(spark, DOCS_SCHEMA, EDGE_CASE_DOCS)
    assert_same_rows(rows(model.redact(docs)), EDGE_CASE_DOCS)
    assert get_preserved_columns(model.find(with_conflicting_columns(docs))) == set(
        CONFLICTING_COLUMNS
    ) - {"pii"}
    assert model.find(docs.limit(0)).isEmpty()


def test_untrained_model_detects_only_certain_spans(spark):
    untrained = fit_pii(generate_synthetic_examples(spark, 0))
    assert redact_texts(spark, untrained, ["a@b.org, ssn 078-05-1120"]) == [
        "[EMAIL], ssn 078-05-1120"
    ]


def test_boosted_trees_learn_xor_and_match_sql_predictions(spark):
    features = np.random.default_rng(0).integers(0, 8, (500, 3))
    labels = (features[:, 0] > 2) ^ (features[:, 1] > 4)
    trees = boost_trees(features, labels, trees=10, depth=3)
    margins = sum(predict_tree(tree, features) for tree in trees)
    assert ((margins > 0) == labels).all()

    features_df = create_df(
        spark, "n long, f array<long>", enumerate(features.tolist())
    )
    sql_margins = rows(
        features_df.selectExpr(
            "n", " + ".join(tree_to_sql(tree, "f") for tree in trees)
        )
    )
    assert [margin for _, margin in sql_margins] == pytest.approx(margins)
