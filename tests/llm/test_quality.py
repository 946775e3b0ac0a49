"""Test quality metrics against reference counts, and rule ordering. Low-quality texts are synthetic."""

import random

import pyarrow as pa
import pytest

from firmlink.llm import quality, queries
from firmlink.llm.__main__ import main
from firmlink.llm.quality import (
    REPETITIVE,
    Rule,
    order_rules_by_cost,
    check_quality,
    plan_cascade,
)
from tests.helpers import create_df, rows
from tests.llm import plain
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    generate_text,
    read_table_rows,
    get_preserved_columns,
    with_conflicting_columns,
)
from tests.sql_check import assert_same_rows

REPORT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@pytest.fixture(scope="module")
def verdicts(spark, medium_dir):
    return rows(queries.quality_verdicts(spark, medium_dir))


def test_metrics_match_reference_on_edge_cases_and_random_texts(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "a ",
        "b ",
        "é",
        "\n",
        "\n",
        "\r\n",
        "\t",
        "#",
        "<|>",
        " ",
        "🚀",
        "\x0b",
    ]
    docs = EDGE_CASE_DOCS + [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 80)))) for n in range(1500)
    ]
    metrics_df = check_quality(
        create_df(spark, DOCS_SCHEMA, docs), report=REPORT_COLUMNS
    )
    expected = [(doc_id, *plain.compute_quality_metrics(text)) for doc_id, text in docs]
    assert_same_rows(rows(metrics_df, "doc_id", *REPORT_COLUMNS), expected)


def test_each_rule_rejects_matching_low_quality_text(spark):
    text = generate_text("fine", 80)
    text_by_rule = {
        None: text,
        "too_short": generate_text("short", 9),
        "repetitive": f"{text} {text[:80]}",
        "duplicate_lines": "\nmenu\n".join(generate_text(n, 9) for n in range(9)),
        "symbols": text.replace(" ", "# ", 20),
        "word_length": " ".join(
            generate_text(n, 9).replace(" ", "") for n in range(20)
        ),
        "few_letters": " ".join(map(str, range(100, 150))),
        "shouting": text.upper(),
    }
    result = check_quality(
        create_df(spark, DOCS_SCHEMA, enumerate(text_by_rule.values()))
    )
    expected = [(n, rule is None, rule) for n, rule in enumerate(text_by_rule)]
    assert rows(result, "doc_id", "kept", "rejected_by") == expected


def test_orders_rules_by_marginal_rejections_per_cost():
    outcomes = {
        frozenset({0, 1}): 50,
        frozenset({1}): 5,
        frozenset({2}): 20,
        frozenset(): 25,
    }
    assert order_rules_by_cost([1.0, 2.0, 2.0, 0.5], outcomes) == [0, 2, 1, 3]
    assert order_rules_by_cost([9.0, 2.0, 2.0, 0.5], outcomes) == [1, 2, 3, 0]


def test_plan_cascade_puts_most_selective_rule_first(spark):
    uppercase_rule = Rule("shouting", "n_capitals", per="n_letters", most=50)
    docs = create_df(
        spark,
        DOCS_SCHEMA,
        [(n, generate_text(n, 50).upper() if n % 2 else "") for n in range(400)],
    )
    assert plan_cascade(docs, [REPETITIVE, uppercase_rule], sample_rows=50) == [
        uppercase_rule,
        REPETITIVE,
    ]


def test_later_rules_skip_rejected_documents(monkeypatch):
    batch_sizes = []
    metric_fn = quality.MEASURES["n_repeat_words"]

    def metric_spy(texts):
        batch_sizes.append(len(texts))
        return metric_fn(texts)

    monkeypatch.setitem(quality.MEASURES, "n_repeat_words", metric_spy)
    texts = pa.array(["short", generate_text(1, 30), "", "echo " * 30])
    result = quality.run_cascade([quality.TOO_SHORT, REPETITIVE], (), texts)
    assert list(result["rejected_by"]) == ["too_short", None, "too_short", "repetitive"]
    assert batch_sizes == [2]


def test_job_reports_exact_metrics_and_rejects_base_rule_failures(verdicts, medium_dir):
    docs = sorted(read_table_rows(medium_dir, "documents", "doc_id", "text"))
    for (doc_id, text), (*reported, base_failed, kept) in zip(
        docs, verdicts, strict=True
    ):
        n_words, *_, n_repeat_words = metrics = plain.compute_quality_metrics(text)
        assert reported == [doc_id, *metrics]
        assert base_failed == (n_words < 10 or 100 * n_repeat_words > 20 * n_words)
        assert not (base_failed and kept)


def test_additional_rules_agree_with_quality_labels(verdicts, medium_dir):
    labels = dict(read_table_rows(medium_dir, "labels", "doc_id", "quality"))
    outcomes = [
        (labels.get(doc_id), kept)
        for doc_id, *_, base_failed, kept in verdicts
        if not base_failed
    ]
    assert outcomes.count((1, True)) > 30 * outcomes.count((1, False))
    assert outcomes.count((0, False)) > outcomes.count((0, True))


def test_cli_writes_job_output(spark, verdicts, medium_dir, tmp_path):
    main(["quality_verdicts", "--data", medium_dir, "--out", str(tmp_path / "out")])
    assert rows(spark.read.parquet(str(tmp_path / "out"))) == verdicts


def test_preserves_conflicting_columns_and_handles_empty_input(spark):
    docs = with_conflicting_columns(create_df(spark, DOCS_SCHEMA, EDGE_CASE_DOCS))
    assert get_preserved_columns(check_quality(docs)) == set(CONFLICTING_COLUMNS) - {
        "kept"
    }
    assert check_quality(docs.limit(0)).isEmpty()
