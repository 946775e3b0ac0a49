"""Test that data mixtures meet their targets and shards are distributed as in a global shuffle."""

import random
from collections import Counter, defaultdict
from itertools import cycle

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from firmlink.llm import queries
from firmlink.llm.mixing import Mixer, compute_shard_quota, allocate_by_weight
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

WEIGHTS = {"hot": 1, "books": 3, "rare": 2, None: 1, "unwanted": 0}
MAX_DOC_LENGTH = 60


@pytest.fixture(scope="module")
def sized(spark):
    rng = random.Random(0)
    sources = rng.choices(list(WEIGHTS), [60, 25, 1, 10, 4], k=6_000)
    data = [
        (n, source, rng.randint(0, MAX_DOC_LENGTH)) for n, source in enumerate(sources)
    ]
    return create_df(spark, "doc_id long, source string, words long", data)


@pytest.fixture(scope="module")
def mixed(sized):
    return run_mixer(sized)


def run_mixer(docs_df, seed=0):
    mixer = Mixer(docs_df, F.col("words"), seed=seed)
    allocations = mixer.shares(WEIGHTS)
    return allocations, mixer.mix(allocations, shard_size=20_000).collect()


@settings(derandomize=True, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 1000), st.integers(1, 9)), max_size=8))
def test_targets_match_iterative_redistribution(sources):
    sizes = {name: size for name, (size, _) in enumerate(sources)}
    weights = {name: weight for name, (_, weight) in enumerate(sources)}
    allocations = allocate_by_weight(sizes, weights, sum(sizes.values()), max_passes=3)
    assert {
        name: allocation.target for name, allocation in allocations.items()
    } == plain.compute_target_sizes(sizes, weights)


def test_shard_quotas_sum_exactly_and_have_hypergeometric_variance():
    quotas = np.array([60_000, 0, 30_000, 9_999, 1])
    num_shards = 500
    offsets, counts = np.stack(
        [compute_shard_quota(quotas, num_shards, n, seed=0) for n in range(num_shards)],
        axis=1,
    )
    assert (counts.sum(axis=0) == quotas).all() and (counts.sum(axis=1) == 200).all()
    assert (offsets == counts.cumsum(axis=0) - counts).all()
    assert counts[:, 0].var() == pytest.approx(200 * 0.6 * 0.4, rel=0.2)


def test_each_source_is_within_half_a_document_of_target(mixed):
    allocations, samples = mixed
    assert (
        allocations["rare"].target == 3 * allocations["rare"].size
        and allocations["unwanted"].target == 0
    )
    for source, allocation in allocations.items():
        sampled_words = sum(row.words for row in samples if row.source == source)
        assert abs(sampled_words - allocation.target) <= MAX_DOC_LENGTH / 2


def test_documents_repeat_only_after_full_pass_over_source(mixed):
    allocations, samples = mixed
    passes_by_doc = defaultdict(list)
    for row in samples:
        passes_by_doc[row.source, row.doc_id].append(row.pass_no)
    for (source, _), pass_numbers in passes_by_doc.items():
        assert sorted(pass_numbers) == list(range(len(pass_numbers)))
        assert (
            abs(
                len(pass_numbers)
                - allocations[source].target / allocations[source].size
            )
            < 1
        )


def test_shards_are_balanced_shuffled_and_match_global_mixture(mixed):
    allocations, samples = mixed
    total = sum(allocation.target for allocation in allocations.values())
    shards = defaultdict(list)
    for row in samples:
        shards[row.shard].append(row)
    assert sorted(shards) == list(range(-(-total // 20_000)))
    for shard_rows in shards.values():
        shard_words = sum(row.words for row in shard_rows)
        book_words = sum(row.words for row in shard_rows if row.source == "books")
        assert shard_words == pytest.approx(total / len(shards), rel=0.2)
        assert book_words / shard_words == pytest.approx(
            allocations["books"].target / total, abs=0.15
        )
        assert (
            abs(
                np.corrcoef([row.doc_id for row in shard_rows], range(len(shard_rows)))[
                    0, 1
                ]
            )
            < 0.2
        )


def test_mixture_depends_on_seed_but_not_partitioning(sized, mixed):
    assert Counter(run_mixer(sized.repartition(5))[1]) == Counter(mixed[1])
    assert Counter(run_mixer(sized, seed=1)[1]) != Counter(mixed[1])


def test_source_mix_job_reports_sizes_targets_and_sampled_words(spark, medium_dir):
    documents = read_table_rows(medium_dir, "documents", "doc_id", "source", "text")
    doc_sizes = sorted(
        (doc_id, source, len(plain.words(text))) for doc_id, source, text in documents
    )
    source_sizes, sampled_words = Counter(), Counter()
    for _, source, size in doc_sizes:
        source_sizes[source] += size
    targets = plain.compute_target_sizes(
        source_sizes, dict(zip(sorted(source_sizes), cycle((1, 2, 3))))
    )

    result = rows(queries.source_mix(spark, medium_dir))
    for (doc_id, source, size), row in zip(doc_sizes, result, strict=True):
        assert row[:4] == (doc_id, size, source_sizes[source], float(targets[source]))
        assert row[4] in (0, size, 2 * size, 3 * size)
        sampled_words[source] += row[4]
    assert sampled_words == pytest.approx(
        {source: float(t) for source, t in targets.items()}, rel=0.02
    )


def test_full_pass_includes_all_edge_case_rows_and_preserves_conflicting_columns(spark):
    docs_df = with_conflicting_columns(
        create_df(spark, DOCS_SCHEMA, EDGE_CASE_DOCS).withColumn("source", F.lit(None))
    )
    mixer = Mixer(docs_df)
    assert mixer.sizes == {
        None: sum(len(plain.words(text)) for _, text in EDGE_CASE_DOCS)
    }
    mixed_df = mixer.mix(mixer.shares({None: 1}, total=2 * mixer.sizes[None]))
    assert Counter(rows(mixed_df, "doc_id", "text")) == Counter(EDGE_CASE_DOCS * 2)
    assert get_preserved_columns(mixed_df) == set(CONFLICTING_COLUMNS) - {
        "pass_no",
        "shard",
    }


@pytest.mark.parametrize("data", [[], [(1, None, "web"), (2, "", None)]])
def test_mixture_is_empty_when_input_has_no_words(spark, data):
    mixer = Mixer(create_df(spark, f"{DOCS_SCHEMA}, source string", data))
    assert mixer.mix(queries.get_standard_allocations(mixer)).isEmpty()
