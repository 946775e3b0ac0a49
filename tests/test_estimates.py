"""Check that approximate results are within their stated error bounds of the exact results."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from firmlink.operators.similarity import substring_join, find_similar_texts
from firmlink.plans import estimates
from tests.helpers import create_df, rows
from tests.sql_check import run_query


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def exact_similar_pairs(texts, threshold):
    trigrams = {
        t: {t[i : i + 3] for i in range(len(t) - 2)} for t in texts if t and len(t) >= 3
    }
    pairs = {}
    for a, b in combinations(sorted(trigrams), 2):
        overlap = len(trigrams[a] & trigrams[b])
        if (
            jaccard := overlap / (len(trigrams[a]) + len(trigrams[b]) - overlap)
        ) >= threshold:
            pairs[a, b] = jaccard
    return pairs


def assert_high_recall(actual, exact):
    assert all(exact[a, b] == similarity for a, b, similarity in actual)
    assert len(set(actual)) == len(actual) >= len(exact) - math.ceil(0.05 * len(exact))


def test_people_counts(spark, data_dir):
    exact = run_query(
        data_dir,
        """SELECT company_id, count(*), count(DISTINCT person_id) FROM employment_rows
           WHERE company_id IS NOT NULL AND person_id IS NOT NULL
           GROUP BY ROLLUP (company_id) ORDER BY 1 NULLS FIRST""",
    )
    estimated = rows(estimates.approx_people_counts(spark, data_dir))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for (_, _, estimate), (_, _, exact_count) in zip(estimated, exact):
        assert abs(estimate - exact_count) <= max(1, 0.05 * exact_count)


def test_tenure_quantiles(spark, data_dir):
    exact = run_query(
        data_dir,
        """SELECT company_id, list_sort(list(end_day - start_day)) FROM stints
           WHERE ended AND start_day <= end_day GROUP BY 1 ORDER BY 1""",
    )
    estimated = rows(estimates.approx_tenure_quantiles(spark, data_dir))
    assert [row[:2] for row in estimated] == [
        (company, len(days)) for company, days in exact
    ]
    for (_, n, *quantiles), (_, days) in zip(estimated, exact):
        for q, value in zip((0.25, 0.5, 0.9), quantiles):
            assert (
                value
                in days[
                    max(math.floor((q - 0.01) * n), 1) - 1 : math.ceil((q + 0.01) * n)
                ]
            )


def test_frequent_titles(spark, data_dir):
    raw = run_query(data_dir, "SELECT coalesce(employment_title, '') FROM employments")
    exact = Counter(re.sub("[ \t]+", " ", title.lower()).strip(" ") for (title,) in raw)
    del exact[""]
    error_bound = exact.total() / 1000
    estimated = dict(rows(estimates.approx_frequent_titles(spark, data_dir)))
    assert {title for title, n in exact.items() if n >= 2 * error_bound} <= set(
        estimated
    )
    for title, estimate in estimated.items():
        assert abs(estimate - exact[title]) <= error_bound <= exact[title]


def test_related_counts(spark, data_dir):
    neighbors = defaultdict(set)
    for src, dst in run_query(data_dir, "FROM deal_arcs WHERE src <> dst"):
        neighbors[src].add(dst)
    estimated = rows(estimates.approx_related_counts(spark, data_dir))
    assert [row[:1] for row in estimated] == run_query(
        data_dir, "FROM known ORDER BY 1"
    )
    for company, degree, estimate in estimated:
        reachable = {company}
        for _ in range(3):
            reachable = reachable.union(*(neighbors[node] for node in reachable))
        assert degree == len(neighbors[company]) <= estimate
        assert abs(estimate - (len(reachable) - 1)) <= 0.1 * (len(reachable) - 1)


def test_similar_company_names(spark, data_dir):
    raw = run_query(
        data_dir,
        "SELECT company_name FROM organizations WHERE company_name IS NOT NULL",
    )
    names = {re.sub("[ \t_]+", " ", name.lower()).strip(" ") for (name,) in raw}
    actual = rows(estimates.similar_company_names(spark, data_dir))
    assert_high_recall(actual, exact_similar_pairs(names, 0.8))


def test_splitting_skewed_buckets_preserves_all_pairs(spark):
    names = [
        f"{n} international consulting and trading group" for n in range(0, 2000, 13)
    ]
    names += ["abcdef", "abcdefg", "ab", None, "\U0001f680" * 3, "\U0001f680" * 4]
    names_df = create_df(spark, "name string", [(name,) for name in names])
    actual = rows(find_similar_texts(names_df, crowded_bucket=3))
    assert actual == rows(find_similar_texts(names_df, crowded_bucket=1000))
    assert_high_recall(actual, exact_similar_pairs(names, 0.8))


@pytest.mark.parametrize("few_fragments", [1, 100])
def test_substring_join_result_is_independent_of_fragment_threshold(
    spark, few_fragments
):
    texts = ["alder works", "100% oak", "a_a_a", "\U0001f680 up", "", None]
    fragments = ["a", "%", "_a", "a_a", "der wor", "der x", "\U0001f680", "", None, "a"]
    matches_df = substring_join(
        create_df(spark, "text string", [(text,) for text in texts]),
        create_df(spark, "fragment string", [(fragment,) for fragment in fragments]),
        few_fragments,
    )
    assert rows(matches_df) == sorted(
        {(t, f) for t in texts for f in fragments if t and f and f in t}
    )
