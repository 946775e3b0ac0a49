"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction

import pytest

from firmlink.llm import queries
from firmlink.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similar_groups,
)
from firmlink.llm.metric_join import REGION_WEIGHT, join_similar_sets
from firmlink.scratch import materialize
from tests.helpers import create_df, rows, run_all
from tests.llm import plain
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    VERY_LONG_TEXT,
    mutate_text,
    generate_text,
    read_table_rows,
    get_preserved_columns,
    with_conflicting_columns,
)
from tests.sql_check import assert_same_rows


def numbered(texts: list[str]) -> list[tuple]:
    return list(
        zip(
            random.Random(0).sample(range(-500, 10_000), len(texts)), texts, strict=True
        )
    )


_CHAIN_WORDS = generate_text("scroll", 700).split()
_EXACT_WORDS = generate_text("exact", 23).split()
CORPORA = {
    # Each text overlaps the next, so a single connected component spans all Voronoi cells.
    "chain": numbered([" ".join(_CHAIN_WORDS[i : i + 60]) for i in range(0, 640, 2)]),
    "crowd": numbered(
        [mutate_text(generate_text("crowd", 150), n, n % 5) for n in range(250)]
        + [
            f"{generate_text('passage', 60)} {generate_text(n, n % 40)}"
            for n in range(120)
        ]
        + [mutate_text(generate_text(n // 3, 90), n, 1) for n in range(90)]
    ),
    # Each text samples three shared passages, producing one large, sparsely connected region.
    "mosaic": numbered(
        [
            " ".join(
                generate_text(p, 30) for p in random.Random(n).sample(range(90), 3)
            )
            for n in range(400)
        ]
    ),
    "odd": [
        *EDGE_CASE_DOCS,
        *enumerate(
            [
                mutate_text(VERY_LONG_TEXT, 0, 200),
                "",
                "X",
                "É",
                "é",
                "Two\twords",
                "two  WORDS",
            ],
            200,
        ),
        *enumerate(
            [
                " ".join(_EXACT_WORDS),
                " ".join(_EXACT_WORDS[:20]),
                " ".join(_EXACT_WORDS[4:]),
            ],
            300,
        ),
        (None, generate_text("one text of an id", 60)),
    ],
    "empty": [],
}
CASES = [
    ("chain", 4, 0.85, 20_000),
    ("crowd", 4, 0.85, 20_000),
    ("crowd", 5, 0.8, REGION_WEIGHT),
    ("crowd", 2, 1.0, REGION_WEIGHT),
    ("mosaic", 3, 0.45, 9_000),
    ("odd", 4, 0.85, REGION_WEIGHT),
    ("empty", 4, 0.85, REGION_WEIGHT),
]


@pytest.fixture(scope="module")
def runs(brisk):
    def run_similarity_join(case):
        corpus, shingle_size, threshold, region_weight = case
        docs_df = create_df(brisk, DOCS_SCHEMA, CORPORA[corpus])
        return rows(
            find_similar_groups(
                docs_df,
                SimilarityConfig(shingle_size, threshold),
                region_weight=region_weight,
            )
        )

    return run_all(run_similarity_join, CASES)


@pytest.mark.parametrize("case", CASES, ids=str)
def test_groups_and_link_counts_match_brute_force(runs, case):
    corpus, shingle_size, threshold, _ = case
    expected = plain.find_near_duplicate_groups(
        CORPORA[corpus], shingle_size, Fraction(str(threshold))
    )
    assert_same_rows(runs[case].result(), expected)


def test_similarity_threshold_is_inclusive(runs):
    components = {
        row[0]: row[2] for row in runs["odd", 4, 0.85, REGION_WEIGHT].result()
    }
    assert [components[doc_id] for doc_id in (300, 301, 302)] == [300, 300, 302]


def test_counts_links_in_dense_clusters_without_pairwise_comparison(brisk):
    clusters_df = brisk.range(9_000).selectExpr(
        *("0L AS region", "id AS node", "100L AS size", "1L AS copies"),
        *("array(id % 3) AS circles", "3000L AS circle_sizes"),
        "transform(array_remove(sequence(0L, 99L), id % 100), e -> 3 * e + id % 3) AS elements",
    )
    links_df = materialize(
        join_similar_sets(clusters_df, Fraction(85, 100), region_weight=20_000)
    )
    assert rows(links_df.groupBy("node").sum("links")) == [
        (node, 2_999) for node in range(9_000)
    ]
    assert links_df.where("node % 3 != leader % 3").isEmpty()
    # Pairwise comparison would emit one row per set for each of roughly 50 tiles.
    assert links_df.count() < 8 * 9_000


def test_similar_documents_job_matches_brute_force(spark, medium_dir):
    docs = read_table_rows(medium_dir, "documents", "doc_id", "text")
    expected = plain.find_near_duplicate_groups(docs, 4, Fraction(85, 100))
    assert_same_rows(rows(queries.similar_documents(spark, medium_dir)), expected)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(brisk):
    duplicates = [
        (7, mutate_text(generate_text("repeated row", 60), 0, 1)),
        (None, "X"),
        (101, ""),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(
            create_df(brisk, DOCS_SCHEMA, EDGE_CASE_DOCS + duplicates)
        )
    )
    assert_same_rows(
        rows(deduplicated_df, "doc_id", "text"), [*set(EDGE_CASE_DOCS), (101, "")]
    )
    assert get_preserved_columns(deduplicated_df) == set(CONFLICTING_COLUMNS)


@pytest.mark.parametrize("settings", [(0, 0.8), (5, 0), (5, 1.1)])
def test_rejects_invalid_config(settings):
    with pytest.raises(ValueError):
        SimilarityConfig(*settings)
