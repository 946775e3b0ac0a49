"""Test substring deduplication against brute force, and BWT merging against a naive suffix sort."""

import hashlib
import random
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from firmlink.llm import queries
from firmlink.llm.substring_dedup import remove_repeats
from firmlink.llm.suffixes import burrows_wheeler, merge_transforms
from tests.helpers import create_df, rows, run_all
from tests.llm import plain
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    mutate_text,
    generate_text,
    read_table_rows,
    get_preserved_columns,
    with_conflicting_columns,
)
from tests.sql_check import assert_same_rows

_rng = random.Random(0)
_PASSAGE = generate_text("passage", 60).replace("ü", "u")
# Per case: the texts, the minimum match length, and options forcing many shards and key collisions.
CASES = {
    "two letters": (
        ["".join(_rng.choices("ab", k=_rng.randint(0, 70))) for _ in range(60)],
        {"min_bytes": 12, "shard_bytes": 256, "key_segments": 8},
    ),
    "single bytes": (["abca", "dé", "èb"], {"min_bytes": 1}),
    "passages": (
        [
            f"{generate_text(n, 20)}{_PASSAGE[n % 7 :][: 90 + n]}{generate_text(-n, 20)}"
            for n in range(120)
        ]
        + [mutate_text(generate_text("copy", 150), n, n % 4) for n in range(60)]
        + [
            generate_text("split", 30)[:95],
            generate_text("split", 30)[95:],
            generate_text("split", 30)[:190],
        ],
        {"min_bytes": 100, "shard_bytes": 2_048, "key_segments": 16},
    ),
    "odd": (
        [*EDGE_CASE_TEXTS, VERY_LONG_TEXT[-150:], "abc" * 400, "a" * 100, "a" * 99],
        {"min_bytes": 100},
    ),
    "empty": ([], {"min_bytes": 100}),
}


def with_random_ids(texts):
    return list(
        zip(random.Random(1).sample(range(-99, 999), len(texts)), texts, strict=True)
    )


def collect_dedup_results(df):
    collected = df.select("doc_id", "removed", "kept").collect()
    return [
        (doc_id, (list(map(tuple, removed)), bytes(kept)))
        for doc_id, removed, kept in collected
    ]


@pytest.fixture(scope="module")
def runs(brisk):
    def run_case(name):
        texts, options = CASES[name]
        return collect_dedup_results(
            remove_repeats(
                create_df(brisk, DOCS_SCHEMA, with_random_ids(texts)), **options
            )
        )

    return run_all(run_case, CASES)


@settings(derandomize=True, deadline=None)
@given(
    st.lists(st.lists(st.text("ab", max_size=12), min_size=1, max_size=4), min_size=1)
)
def test_merged_bwt_order_and_lcp_match_naive_suffix_sort(shards):
    transforms, suffixes = [], []
    for strings in shards:
        text = "".join(string + "\0" for string in strings)
        transform, positions = burrows_wheeler(
            np.frombuffer(text.encode(), np.uint8), longest=13
        )
        transforms.append(transform)
        suffixes += [text[pos:].partition("\0")[0] for pos in positions]

    merged = merge_transforms(transforms, depth=13)
    assert merged.order.tolist() == sorted(
        range(len(suffixes)), key=suffixes.__getitem__
    )
    lcp_lengths = merged.common_prefixes(merged.order[:-1], merged.order[1:])
    for length, (left, right) in zip(
        lcp_lengths, pairwise(sorted(suffixes)), strict=True
    ):
        assert (
            length > len(left)
            if left == right
            else length == len(commonprefix([left, right]))
        )


@pytest.mark.parametrize("name", CASES)
def test_remove_repeats_matches_brute_force(runs, name):
    texts, options = CASES[name]
    assert dict(runs[name].result()) == plain.deduplicate_substrings(
        with_random_ids(texts), options["min_bytes"]
    )


def test_job_matches_brute_force(spark, small_dir):
    docs = read_table_rows(small_dir, "documents", "doc_id", "text")
    expected = []
    for doc_id, (spans, kept) in plain.deduplicate_substrings(docs, 100).items():
        removed_bytes = sum(end - start for start, end in spans)
        digest = hashlib.sha256(kept).hexdigest()
        expected.append(
            (doc_id, len(kept) + removed_bytes, removed_bytes, len(spans), digest)
        )
    assert_same_rows(rows(queries.repeated_passages(spark, small_dir)), expected)


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    shared_prefix = generate_text("other", 60)
    data = [
        (None, _PASSAGE),
        (5, _PASSAGE),
        (5, _PASSAGE),
        (6, shared_prefix + "!"),
        (6, shared_prefix + "?"),
    ]
    result = remove_repeats(
        with_conflicting_columns(create_df(spark, DOCS_SCHEMA, data))
    )
    full_length = len(shared_prefix.encode()) + 1
    assert_same_rows(
        [(doc_id, len(kept)) for doc_id, (_, kept) in collect_dedup_results(result)],
        [(None, 0), (5, len(_PASSAGE)), (5, len(_PASSAGE)), (6, 1), (6, full_length)],
    )
    assert get_preserved_columns(result) == set(CONFLICTING_COLUMNS) - {
        "removed",
        "kept",
    }
