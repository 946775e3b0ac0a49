"""Test token IDs against the tokenizer, and packing against its invariants and a lower bound."""

import math
import random
import struct
import zlib
from collections import defaultdict
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from firmlink.llm import queries
from firmlink.llm.packing import assemble_sequences, best_fit_decreasing, pack_pieces
from firmlink.llm.tokenizing import TextEncoder
from tests.helpers import create_df, rows
from tests.llm import plain
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    read_table_rows,
    get_preserved_columns,
    with_conflicting_columns,
)
from tests.sql_check import assert_same_rows

CHUNK_COLUMNS = ("doc_id", "piece", "start", "length", "ids_crc32")
PLACEMENT_COLUMNS = ("sequence_id", "offset", "length")


def expected_chunks(docs):
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path("byte_bpe_50k.json"))
    chunks = []
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for chunk_index, (start, end) in enumerate(
            pairwise([0, *reversed(range(len(ids), 0, -1024))])
        ):
            checksum = zlib.crc32(struct.pack(f"<{end - start}I", *ids[start:end]))
            chunks.append((doc_id, chunk_index, start, end - start, checksum))
    return chunks


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    rng = random.Random(0)
    path = queries.get_tokenizer_path(name)
    fragments = [
        *"    \n\n\t\r'.,-é🚀中  \u0085\x1c\0",
        "word",
        "'s",
        "42",
        "<|endoftext|>",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(3_000)
    ]
    ids, offsets = TextEncoder(Path(path).read_text("utf-8")).encode(pa.array(texts))
    tokenizer = Tokenizer.from_file(path)
    for text, (start, end) in zip(texts, pairwise(offsets), strict=True):
        assert (
            ids[start:end].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


@settings(derandomize=True, deadline=None)
@given(st.lists(st.integers(1, 20), min_size=1))
def test_best_fit_decreasing_matches_linear_scan_reference(sizes):
    bin_ids, offsets = best_fit_decreasing(np.array(sizes), 20)
    bin_loads = plain.sequence_lengths(zip(bin_ids, offsets, sizes, strict=True))
    assert sorted(bin_loads) == sorted(plain.best_fit_decreasing(sizes, 20))


def test_merging_underfilled_bins_reduces_sequence_count_to_near_optimal(spark):
    rng = random.Random(0)
    lengths = [rng.randint(1, 60) for _ in range(4_000)]
    chunks_df = create_df(spark, "n long, length long", enumerate(lengths))
    merged_df = pack_pieces(chunks_df, 256, group_pieces=60)
    unmerged_df = pack_pieces(chunks_df, 256, group_pieces=60, nearly_full=0)

    assert rows(merged_df, "n", "length") == list(enumerate(lengths))
    seq_lengths = plain.sequence_lengths(rows(merged_df, *PLACEMENT_COLUMNS))
    assert max(seq_lengths) <= 256 and len(seq_lengths) <= 1.02 * math.ceil(
        sum(lengths) / 256
    )
    assert len(
        plain.sequence_lengths(rows(unmerged_df, *PLACEMENT_COLUMNS))
    ) > 1.04 * len(seq_lengths)


def test_chunks_over_half_capacity_get_separate_sequences(spark):
    packed_df = pack_pieces(
        spark.range(500).selectExpr("6 AS length"), 10, group_pieces=20
    )
    assert plain.sequence_lengths(rows(packed_df, *PLACEMENT_COLUMNS)) == [6] * 500


def test_packing_job_packs_every_token_once_into_nearly_full_sequences(
    spark, medium_dir
):
    packed_df = queries.packed_pieces(spark, medium_dir)
    docs = read_table_rows(medium_dir, "documents", "doc_id", "text")
    assert_same_rows(rows(packed_df, *CHUNK_COLUMNS), expected_chunks(docs))
    seq_lengths = plain.sequence_lengths(rows(packed_df, *PLACEMENT_COLUMNS))
    assert max(seq_lengths) == 1024 and len(seq_lengths) <= 1.01 * math.ceil(
        sum(seq_lengths) / 1024
    )


def test_edge_case_rows_round_trip_through_assembled_sequences(spark):
    docs_df = with_conflicting_columns(create_df(spark, DOCS_SCHEMA, EDGE_CASE_DOCS))
    packed_df = pack_pieces(queries.tokenize_into_pieces(docs_df), 1024)
    sequences = defaultdict(
        bytes, rows(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    actual_chunks = [
        (*chunk, length, zlib.crc32(sequences[sequence_id][4 * offset :][: 4 * length]))
        for *chunk, sequence_id, offset, length in rows(
            packed_df, *CHUNK_COLUMNS[:3], *PLACEMENT_COLUMNS
        )
    ]
    assert_same_rows(actual_chunks, expected_chunks(EDGE_CASE_DOCS))


def test_treats_null_lengths_as_zero_and_rejects_oversized_chunks(spark):
    chunks_df = with_conflicting_columns(
        create_df(spark, "length int", [(None,), (0,), (4,), (4,)])
    )
    packed_df = pack_pieces(chunks_df, 8)
    assert [count for _, count in rows(packed_df.groupBy("sequence_id").count())] == [4]
    assert get_preserved_columns(packed_df) == set(CONFLICTING_COLUMNS) - {
        "sequence_id",
        "offset",
    }
    assert pack_pieces(chunks_df.limit(0), 8).isEmpty()
    with pytest.raises(ValueError, match="2 pieces do not fit"):
        pack_pieces(chunks_df, 3)
