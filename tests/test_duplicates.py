"""Check company entity resolution against brute-force pairwise scores on synthetic companies."""

import math
import random
from collections import Counter
from datetime import date
from itertools import permutations

import pytest

from firmlink import RecordGraph
from firmlink.learning.duplicates import MERGE_THRESHOLD, resolve_companies
from tests.helpers import create_df, rows


def build_record_graph(spark, companies, employments):
    return RecordGraph(
        create_df(
            spark,
            "seq long, company_id long, company_name string, headcount long",
            [(key, key, *fields) for key, fields in companies.items()],
        ),
        create_df(
            spark, "seq long, parent_company_id long, acquired_company_id long", []
        ),
        create_df(
            spark,
            "seq long, person_id long, company_id long, start_date string, end_date string",
            [
                (seq, *employment, None, None)
                for seq, employment in enumerate(employments)
            ],
        ),
        date(2024, 2, 1),
    )


def expected_same_name_scores(companies, employments):
    name_counts = Counter(name for name, _ in companies.values())
    employees = {
        key: {person for person, company in employments if company == key}
        for key in companies
    }
    for (a, (name_a, headcount_a)), (b, (name_b, headcount_b)) in permutations(
        companies.items(), 2
    ):
        if name_a == name_b:
            overlap = len(employees[a] & employees[b]) / (
                min(len(employees[a]), len(employees[b])) + 3
            )
            score = 1.5 / (1 + math.log10(name_counts[name_a] / 2)) + 4 * math.sqrt(
                overlap
            )
            if (min_headcount := min(headcount_a or 0, headcount_b or 0)) > 0:
                log_ratio = abs(math.log(headcount_a / headcount_b))
                score += min(math.log10(min_headcount) / 2, 1.5) * math.exp(
                    -10 * log_ratio
                )
                score -= min(log_ratio / math.log(5), 1)
            yield a, b, score


@pytest.mark.parametrize(
    "merge_score", [MERGE_THRESHOLD, 0.7], ids=["usual", "a name is enough"]
)
def test_all_pairs_meeting_threshold_are_merged_regardless_of_sort_order(
    brisk, merge_score
):
    rng = random.Random(0)
    companies = {1: ("Acme Tools", 5), 2: ("Acme Tools", 6), 3: ("Acme Tools", 7)}
    employments = [
        (0, 1),
        (0, 2),
        (0, 3),
        *((100 * key + n, key) for key in (1, 2) for n in range(60)),
    ]
    names = (
        ["Rowan Foods"] * 5
        + ["Nine Elms"] * 20
        + ["Many Pines"] * 90
        + ["Hornbeam"] * 250
    )
    for key, name in enumerate(names, 10):
        companies[key] = name, rng.choice(
            [None, 0, 1, 30, *rng.sample(range(800, 1300), 6)]
        )
        employments += [
            (person, key) for person in rng.sample(range(1000, 1500), rng.randrange(8))
        ]

    resolved = resolve_companies(
        build_record_graph(brisk, companies, employments), merge_score
    )
    actual = rows(resolved, "company_id", "canonical_id", "score")
    canonical_ids = {key: canonical_id for key, canonical_id, _ in actual}
    best_scores = {}
    for a, b, score in expected_same_name_scores(companies, employments):
        if score >= merge_score:
            assert canonical_ids[a] == canonical_ids[b]
            best_scores[a] = max(score, best_scores.get(a, score))
    assert {
        key: score for key, _, score in actual if score is not None
    } == pytest.approx(best_scores)
