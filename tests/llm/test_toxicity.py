"""Test the toxicity tagger against brute-force enumeration and held-out labels. Insults are synthetic."""

import random
import shutil
import zlib
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from firmlink.llm import crf, queries
from firmlink.llm.toxicity import fit_toxicity
from tests.helpers import create_df, rows
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    VERY_LONG_TEXT,
    generate_text,
    read_table_rows,
    get_preserved_columns,
    with_conflicting_columns,
)
from tests.sql_check import assert_same_rows

INSULTS = ["zorkwit", "quagjaw", "wexhound"]
LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on document-level labels only, including null, duplicate and orphaned labels."""
    rng = random.Random(0)
    toxic = [
        (n, f"{generate_text(n, 20)} {rng.choice(INSULTS)} {generate_text(-n, 20)}")
        for n in range(200, 260)
    ]
    clean = [(n, generate_text(n, 40)) for n in range(260, 500)]
    labels = [(n, 1) for n, _ in toxic] + [(n, 0) for n, _ in clean + EDGE_CASE_DOCS]
    labels += [(200, 1), (300, None), (999, 1)]
    return fit_toxicity(
        create_df(spark, DOCS_SCHEMA, toxic + clean + EDGE_CASE_DOCS),
        create_df(spark, LABELS_SCHEMA, labels),
    )


@pytest.fixture(scope="module")
def scores(spark, medium_dir):
    return rows(queries.toxicity_scores(spark, medium_dir))


def predict_toxicity(spark, model, texts):
    predictions = rows(model.score(create_df(spark, DOCS_SCHEMA, enumerate(texts))))
    return [
        (score >= 0.5, [text[span["start"] : span["end"]] for span in spans])
        for _, text, score, spans in predictions
    ]


def test_forward_backward_matches_brute_force_enumeration():
    offsets = np.cumsum([0, 7, 0, 1, 9, 4, 10, 10, 8, 10, 9])
    coupling = 1.7
    emissions = np.random.default_rng(0).normal(-1, 3, offsets[-1])
    marginals = []
    expected_pairs = 0
    log_partition = 0
    for start, end in pairwise(offsets):
        tag_sequences = np.array(list(product((0, 1), repeat=end - start)))
        pair_counts = (tag_sequences[:, 1:] * tag_sequences[:, :-1]).sum(axis=1)
        weights = np.exp(tag_sequences @ emissions[start:end] + coupling * pair_counts)
        marginals += list(weights @ tag_sequences / weights.sum())
        expected_pairs += weights @ pair_counts / weights.sum()
        log_partition += np.log(weights.sum())

    actual = crf.forward_backward(emissions, coupling, offsets)
    assert actual[0] == pytest.approx(marginals)
    assert actual[1:] == pytest.approx((expected_pairs, log_partition))


def test_span_offsets_use_code_points(spark, model):
    texts = [
        f"🚀 über «{generate_text(1, 9)}» Zorkwit, {generate_text(2, 9)} quagjaw!",
        generate_text(3, 30),
        None,
    ]
    assert predict_toxicity(spark, model, texts) == [
        (True, ["Zorkwit", "quagjaw"]),
        *[(False, [])] * 2,
    ]


def test_long_text_is_fully_tagged_without_false_positives(spark, model):
    clean, (_, spans) = predict_toxicity(
        spark, model, [VERY_LONG_TEXT, f"{VERY_LONG_TEXT} wexhound and zorkwit"]
    )
    assert clean == (False, []) and spans == ["wexhound", "zorkwit"]


def test_learns_context_dependent_toxicity_from_span_labels(spark):
    prefix = generate_text("lead", 3) + " "
    spans = [{"start": len(prefix), "end": len(prefix + "utter zorkwit")}]
    docs = [(n, f"{prefix}utter zorkwit {generate_text(n, 20)}") for n in range(60)]
    docs += [
        (n, f"{prefix}{generate_text(n, 9)} utter {generate_text(-n, 9)}")
        for n in range(60, 240)
    ]
    labels = [(n, int(n < 60), spans if n < 60 else None) for n, _ in docs]
    labels_df = create_df(
        spark, f"{LABELS_SCHEMA}, spans array<struct<start: long, end: long>>", labels
    )
    model = fit_toxicity(create_df(spark, DOCS_SCHEMA, docs), labels_df, spans="spans")

    texts = [
        f"{generate_text('a', 9)} utter {word} {generate_text('b', 9)}"
        for word in ("zorkwit", "calm")
    ]
    assert predict_toxicity(spark, model, texts) == [
        (True, ["utter zorkwit"]),
        (False, []),
    ]


def test_held_out_f1_score_meets_threshold(scores, medium_dir):
    labels = dict(read_table_rows(medium_dir, "labels", "doc_id", "toxic"))
    assert [row[:1] for row in scores] == sorted(
        read_table_rows(medium_dir, "documents", "doc_id")
    )
    outcomes = []
    for doc_id, held_out, score, predicted, _ in scores:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.5)
        if held_out and doc_id in labels:
            outcomes.append((labels[doc_id], predicted))
    true_positives, false_negatives, false_positives = map(
        outcomes.count, [(1, 1), (1, 0), (0, 1)]
    )
    assert (
        2 * true_positives / (2 * true_positives + false_negatives + false_positives)
        >= 0.7
    )


def test_held_out_labels_do_not_leak_into_scores(spark, scores, medium_dir, tmp_path):
    flipped_labels = [
        {"doc_id": doc_id, "toxic": toxic ^ (zlib.crc32(str(doc_id).encode()) % 5 == 0)}
        for doc_id, toxic in read_table_rows(medium_dir, "labels", "doc_id", "toxic")
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    shutil.copy(f"{medium_dir}/documents.parquet", tmp_path)
    assert_same_rows(rows(queries.toxicity_scores(spark, str(tmp_path))), scores)


def test_scores_edge_cases_as_non_toxic_and_preserves_conflicting_columns(spark, model):
    docs = create_df(spark, DOCS_SCHEMA, EDGE_CASE_DOCS)
    assert_same_rows(
        rows(model.score(docs).where("score < 0.5"), *docs.columns), EDGE_CASE_DOCS
    )
    assert get_preserved_columns(model.score(with_conflicting_columns(docs))) == set(
        CONFLICTING_COLUMNS
    ) - {"score"}
    assert model.score(docs.limit(0)).isEmpty()


def test_untrained_model_predicts_non_toxic(spark):
    untrained = fit_toxicity(
        create_df(spark, DOCS_SCHEMA, []), create_df(spark, LABELS_SCHEMA, [])
    )
    assert predict_toxicity(spark, untrained, ["zorkwit", ""]) == [(False, [])] * 2
