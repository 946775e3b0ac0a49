"""Test the output of each corpus pipeline stage. The injected email address is synthetic."""

import shutil
from collections import Counter
from fractions import Fraction

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from firmlink.llm import queries
from firmlink.scratch import write_table
from tests.helpers import rows, run_all
from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    mutate_text,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.sql_check import assert_same_rows

ORIGINAL, COPY, NEAR_COPY, PRIVATE = range(10**6, 10**6 + 4)
INJECTED_DOCS = [
    (ORIGINAL, generate_text("original", 200)),
    (COPY, generate_text("original", 200)),
    (NEAR_COPY, mutate_text(generate_text("original", 200), 0, 2)),
    (PRIVATE, f"{generate_text('private', 30)} kim@mail.example.org"),
    *((doc_id and -abs(doc_id), text) for doc_id, text in EDGE_CASE_DOCS),
]


def create_input_folder(tmp_path_factory, data_dir, documents):
    folder = tmp_path_factory.mktemp("corpus")
    shutil.copy(f"{data_dir}/labels.parquet", folder)
    pq.write_table(documents, folder / "documents.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def runs(spark, medium_dir, tmp_path_factory):
    base_docs = pq.read_table(f"{medium_dir}/documents.parquet")
    injected_docs = [{"doc_id": doc_id, "text": text} for doc_id, text in INJECTED_DOCS]
    documents = pa.concat_tables(
        [base_docs, pa.Table.from_pylist(injected_docs, base_docs.schema)]
    )
    full_dir, empty_dir = (
        create_input_folder(tmp_path_factory, medium_dir, d)
        for d in (documents, base_docs[:0])
    )

    def run_stages():
        docs = with_conflicting_columns(
            queries.read_table(spark, full_dir, "documents")
        )
        outputs = {"input": docs}
        for name, stage in corpus_pipeline.STAGES:
            outputs[name] = docs = write_table(
                stage(spark, docs, full_dir), f"{full_dir}/{name}"
            )
        return outputs

    jobs = {
        "stages": run_stages,
        "whole": lambda: corpus_pipeline.run(spark, full_dir),
        "empty": lambda: corpus_pipeline.run(spark, empty_dir),
    }
    return run_all(lambda name: jobs[name](), jobs)


@pytest.fixture
def after(runs):
    return runs["stages"].result()


def test_all_stages_except_last_preserve_schema(after):
    *doc_outputs, _ = after.values()
    assert all(docs.dtypes == after["input"].dtypes for docs in doc_outputs)


def test_toxicity_filter_drops_toxic_and_keeps_clean_documents(after, medium_dir):
    retained_rows = rows(after["toxicity"], "doc_id", "text")
    assert Counter(INJECTED_DOCS) <= Counter(retained_rows)
    ids = {doc_id for doc_id, _ in retained_rows}
    labels = read_table_rows(medium_dir, "labels", "doc_id", "toxic")
    confusion = Counter((toxic, doc_id in ids) for doc_id, toxic in labels)
    assert (
        confusion[1, False] > 2 * confusion[1, True]
        and confusion[0, True] > 30 * confusion[0, False]
    )


def test_deduplication_keeps_only_first_document_per_group(after):
    groups = plain.find_near_duplicate_groups(
        rows(after["toxicity"], "doc_id", "text"), 5, Fraction(4, 5)
    )
    deduplicated = rows(after["near_duplicates"], "doc_id", "text")
    ids = {doc_id for doc_id, _ in deduplicated}
    assert ids == {component for _, _, component, _ in groups} and len(
        set(deduplicated)
    ) == len(deduplicated)
    assert ids & {ORIGINAL, COPY, NEAR_COPY} == {ORIGINAL}


def test_redacts_well_formed_pii_without_dropping_documents(after):
    redacted = rows(after["personal_data"], "doc_id", "text", "n_chars")
    assert [row[:1] for row in redacted] == rows(after["near_duplicates"], "doc_id")
    assert (PRIVATE, f"{generate_text('private', 30)} [EMAIL]") in [
        row[:2] for row in redacted
    ]
    for _, text, n_chars in redacted:
        assert not plain.certain_spans(text) and n_chars == len(text or "")


def test_source_mix_resamples_documents_and_preserves_corpus_size(after):
    before, mixed = (
        rows(after[s], "doc_id", "text") for s in ("personal_data", "source_mix")
    )
    assert set(mixed) < set(before) and max(Counter(mixed).values()) == 3
    word_counts = [
        sum(len(plain.words(text)) for _, text in docs) for docs in (before, mixed)
    ]
    assert word_counts[1] == pytest.approx(word_counts[0], rel=0.25)


def test_packing_preserves_token_count(after):
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path("byte_bpe_50k.json"))
    texts = [text or "" for (text,) in rows(after["source_mix"], "text")]
    lengths = plain.sequence_lengths(
        rows(after["packing"], "sequence_id", "offset", "length")
    )
    assert max(lengths) == queries.SEQUENCE_TOKENS
    assert sum(lengths) == sum(len(ids) + 1 for ids in tokenizer.encode_batch(texts))


def test_end_to_end_run_matches_staged_run(runs, after):
    columns = ("doc_id", "piece", "length", "ids_crc32")
    assert_same_rows(
        rows(runs["whole"].result(), *columns), rows(after["packing"], *columns)
    )


def test_empty_input_produces_no_sequences(runs):
    assert runs["empty"].result().isEmpty()
