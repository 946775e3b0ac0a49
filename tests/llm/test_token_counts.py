"""Test token counts against the `tokenizers` and SentencePiece unigram encoders on one vocabulary."""

import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from firmlink.llm import queries
from firmlink.llm.token_counts import SPACE_MARKER, UnigramCounter, count_tokens
from tests.helpers import create_df, rows
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    read_table_rows,
    get_preserved_columns,
    with_conflicting_columns,
)
from tests.sql_check import assert_same_rows

# Appending this protobuf message to a SentencePiece model sets its type to unigram.
UNIGRAM_MODEL_OVERRIDE = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def model_file():
    return queries.get_tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def encoded_length(model_file):
    """Return a reference token counter that encodes with `tokenizers` using the model's vocabulary."""
    processor = SentencePieceProcessor(model_file=model_file)
    ids = range(processor.vocab_size())
    min_score = min(map(processor.get_score, ids))
    vocab = [
        (processor.id_to_piece(n), processor.get_score(n) or min_score) for n in ids
    ]
    encoder = Unigram(vocab, unk_id=0, byte_fallback=True)
    return lambda text: len(encoder.tokenize(processor.normalize(text or "")))


@pytest.mark.parametrize("alphabet", ["ab", f"ab{SPACE_MARKER}"])
def test_counts_match_tokenizer_on_ties_and_unknown_characters(alphabet):
    rng = random.Random(0)
    for _ in range(200):
        pieces = ["".join(rng.choices(alphabet, k=rng.randint(1, 4))) for _ in range(9)]
        # Scores proportional to length produce many tied segmentations.
        scores = {piece: -float(len(piece) + (rng.random() < 0.2)) for piece in pieces}
        texts = [
            "".join(rng.choices(f"aaabbb{SPACE_MARKER}é", k=rng.randint(0, 16)))
            for _ in range(25)
        ]
        encoder = Unigram(
            [("<unk>", 0.0), *scores.items()], unk_id=0, byte_fallback=False
        )
        counts = UnigramCounter(scores, byte_fallback=False).count(texts)
        assert counts.tolist() == [len(encoder.tokenize(text)) for text in texts]


def test_job_matches_encoded_document_lengths(spark, medium_dir, encoded_length):
    docs = read_table_rows(medium_dir, "documents", "doc_id", "text")
    actual = rows(queries.token_counts(spark, medium_dir), "doc_id", "n_tokens")
    assert_same_rows(actual, [(doc_id, encoded_length(text)) for doc_id, text in docs])


def test_counts_match_sentencepiece_unigram_encoder(spark, model_file):
    encoder = SentencePieceProcessor(
        model_proto=Path(model_file).read_bytes() + UNIGRAM_MODEL_OVERRIDE
    )
    texts = [
        "Hello, world!",
        "Größere Bäume wachsen.",
        "tab\tand\nline",
        "a🚀🚀b",
        "<s>a</s>",
    ]
    actual = rows(
        count_tokens(create_df(spark, DOCS_SCHEMA, enumerate(texts)), model_file)
    )
    assert [count for *_, count in actual] == list(map(len, encoder.encode(texts)))


def test_handles_edge_case_rows_and_preserves_conflicting_columns(
    spark, model_file, encoded_length
):
    docs = with_conflicting_columns(create_df(spark, DOCS_SCHEMA, EDGE_CASE_DOCS))
    counts_df = count_tokens(docs, model_file)
    expected = [(doc_id, encoded_length(text)) for doc_id, text in EDGE_CASE_DOCS]
    assert_same_rows(rows(counts_df, "doc_id", "n_tokens"), expected)
    assert get_preserved_columns(counts_df) == set(CONFLICTING_COLUMNS) - {"n_tokens"}
    assert count_tokens(docs.limit(0), model_file).isEmpty()
