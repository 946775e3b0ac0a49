"""Test that models beat simple baselines on holdout data and clustering recovers known groups.

All company names and job titles in this module are fictional.
"""

import math
import shutil
from collections import Counter, defaultdict
from datetime import date
from itertools import islice, pairwise
from pathlib import Path
from statistics import mean, median

import pytest

from firmlink import RecordGraph
from firmlink.learning import acquirer, duplicates, next_employer, occupations
from firmlink.plans import models, reports
from firmlink.scratch import get_shared_folder
from tests.helpers import create_df, rows, run_all
from tests.sql_check import assert_same_rows, connect, run_query

PREDICTION_JOBS = ("impute_headcount", "predict_acquirer", "predict_next_employer")
CLUSTERING_JOBS = (
    "company_communities",
    "cluster_job_titles",
    "staff_by_occupation",
    "occupation_moves",
)

# One table per prediction job, with expressions that overwrite its holdout labels to detect leakage.
LABEL_PERTURBATION_EXPRS = {
    "companies": "if(company_id % 5 = 0 AND headcount >= 0, 77777, headcount) AS headcount",
    "acquisitions": """if(acquired_company_id % 5 = 0 AND parent_company_id <> acquired_company_id
        AND parent_company_id IN (SELECT company_id FROM companies), 101, parent_company_id)
        AS parent_company_id""",
    "employments": "if(start_date >= '2022', 101, company_id) AS company_id, 'soon' AS end_date",
}


@pytest.fixture(scope="module")
def scrambled_dirs(awkward_dir, tmp_path_factory):
    folders = {
        name: str(tmp_path_factory.mktemp("models") / name) for name in PREDICTION_JOBS
    }
    for folder, (table, replace_expr) in zip(
        folders.values(), LABEL_PERTURBATION_EXPRS.items(), strict=True
    ):
        shutil.copytree(awkward_dir, folder)
        statement = f"COPY (SELECT * REPLACE ({replace_expr}) FROM {table}) TO '{folder}/{table}.parquet'"
        connect(awkward_dir).execute(statement)
    return folders


@pytest.fixture(scope="module")
def output(spark, medium_dir, awkward_dir, scrambled_dirs):
    cases = [(name, medium_dir) for name in CLUSTERING_JOBS + PREDICTION_JOBS]
    cases += [(name, awkward_dir) for name in PREDICTION_JOBS]
    cases += scrambled_dirs.items()
    futures = run_all(
        lambda case: rows(getattr(models, case[0])(spark, case[1])), cases
    )
    return lambda name, data_dir: futures[name, data_dir].result()


def collect_ranked_predictions(prediction_rows):
    rankings = defaultdict(list)
    for entity_id, rank_no, candidate in prediction_rows:
        rankings[entity_id].append(candidate)
        assert rank_no == len(rankings[entity_id])
    return rankings


def group_by_key(pairs):
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return groups


def rank_by_frequency(values):
    return [
        value
        for value, _ in sorted(Counter(values).items(), key=lambda kv: (-kv[1], kv[0]))
    ]


def get_top_five(ranking, excluded):
    return set(islice((value for value in ranking if value not in excluded), 5))


def query_employments_by_date(data_dir, comparison_op):
    statement = f"""SELECT person_id, company_id FROM dated_employments
        WHERE load_no = 1 AND person_id IS NOT NULL AND company_id IN (FROM known)
        AND start_day {comparison_op} DATE '2022-01-01'"""
    return group_by_key(run_query(data_dir, statement))


def query_holdout_acquirers(data_dir):
    statement = "SELECT acquired, parent FROM deals WHERE parent <> acquired AND acquired % 5 = 0"
    return group_by_key(run_query(data_dir, statement))


def test_headcount_imputation_beats_median_baseline(output, medium_dir):
    result = output("impute_headcount", medium_dir)
    train_median = median(
        headcount for _, split, headcount, _ in result if split == "train"
    )
    holdout = [
        (headcount, pred) for _, split, headcount, pred in result if split == "test"
    ]
    model_error = mean(
        abs(math.log1p(pred) - math.log1p(headcount)) for headcount, pred in holdout
    )
    baseline_error = mean(
        abs(math.log1p(train_median) - math.log1p(headcount))
        for headcount, _ in holdout
    )
    assert len(holdout) >= 200 and model_error <= 0.8 * baseline_error


def test_imputes_finite_headcount_for_every_organization(output, awkward_dir):
    result = output("impute_headcount", awkward_dir)
    expected = run_query(
        awkward_dir,
        """SELECT company_id, CASE WHEN coalesce(headcount, -1) < 0 THEN 'missing'
                  WHEN company_id % 5 = 0 THEN 'test' ELSE 'train' END, headcount
           FROM organizations""",
    )
    assert_same_rows([row[:3] for row in result], expected)
    assert all(0 <= pred < math.inf for *_, pred in result)


def test_next_employer_model_beats_popularity_baseline(output, medium_dir):
    history = query_employments_by_date(medium_dir, "<")
    holdout = query_employments_by_date(medium_dir, ">=")
    popular_employers = rank_by_frequency(
        company for employers in history.values() for company in employers
    )
    predictions = collect_ranked_predictions(
        output("predict_next_employer", medium_dir)
    )
    hits = sum(bool(holdout[person] & set(predictions[person])) for person in history)
    baseline_hits = sum(
        bool(holdout[person] & get_top_five(popular_employers, history[person]))
        for person in history
    )
    assert hits >= 1.3 * baseline_hits > 0


def test_predicts_up_to_five_new_employers_per_person(output, awkward_dir):
    history = query_employments_by_date(awkward_dir, "<")
    all_employers = set().union(*history.values())
    predictions = collect_ranked_predictions(
        output("predict_next_employer", awkward_dir)
    )
    assert set(predictions) <= set(history)
    for person, past_employers in history.items():
        assert len(set(predictions[person]) & (all_employers - past_employers)) == len(
            predictions[person]
        )
        assert len(predictions[person]) == min(5, len(all_employers - past_employers))


def test_earliest_employer_in_long_history_contributes_candidates(spark):
    histories = {1: [10, 11, 12, 13, 14], 2: [10, 99]} | {n: [n] for n in range(20, 80)}
    jobs = [
        (p, c, f"{2000 + n}-01-01")
        for p, employers in histories.items()
        for n, c in enumerate(employers)
    ]
    employments_df = create_df(
        spark, "person_id long, company_id long, start_date string", jobs
    )
    company_ids_df = spark.range(100).toDF("company_id")
    predictions_df = next_employer.predict_next_employer(
        company_ids_df, employments_df, date(2022, 1, 1), count=2
    )
    assert collect_ranked_predictions(rows(predictions_df))[1] == [99, 20]


def test_acquirer_model_learns_from_two_training_examples(spark):
    # In both training examples, staff moved from the acquirer to the target, whereas the
    # untrained weights favour companies that the target's staff moved to.
    transitions = [(100 + n, n) for n in (1, 2, 3)] + [(n, 200 + n) for n in (1, 2, 3)]
    jobs = [
        (person, company, date(2000 + step, 1, 1), None)
        for person, transition in enumerate(transitions)
        for step, company in enumerate(transition)
    ]
    stints_df = create_df(
        spark, "person_id long, company_id long, start_day date, end_day date", jobs
    )
    acquisitions_df = create_df(
        spark, "parent long, acquired long", [(101, 1), (102, 2)]
    )
    predictions_df = acquirer.predict_acquirer(
        spark.range(3, 4), acquisitions_df, spark.range(300), stints_df, 1
    )
    assert rows(predictions_df) == [(3, 1, 103)]


def test_acquirer_model_beats_frequency_baseline(output, medium_dir):
    holdout = query_holdout_acquirers(medium_dir)
    train_rows = run_query(
        medium_dir, "FROM deals WHERE parent <> acquired AND acquired % 5 <> 0"
    )
    frequent_acquirers = rank_by_frequency(parent for parent, _ in train_rows)
    predictions = collect_ranked_predictions(output("predict_acquirer", medium_dir))
    hits = sum(
        bool(acquirers & set(predictions[company]))
        for company, acquirers in holdout.items()
    )
    baseline_hits = sum(
        bool(acquirers & get_top_five(frequent_acquirers, {company}))
        for company, acquirers in holdout.items()
    )
    assert len(holdout) >= 50 and hits >= 1.5 * baseline_hits > 0


def test_predicts_five_distinct_acquirers_excluding_target(output, awkward_dir):
    company_ids = {company for (company,) in run_query(awkward_dir, "FROM known")}
    predictions = collect_ranked_predictions(output("predict_acquirer", awkward_dir))
    assert set(predictions) == set(query_holdout_acquirers(awkward_dir))
    assert all(
        len(set(ranking) & (company_ids - {target})) == len(ranking) == 5
        for target, ranking in predictions.items()
    )


@pytest.mark.parametrize("name", PREDICTION_JOBS)
def test_holdout_labels_do_not_leak_into_predictions(
    output, awkward_dir, scrambled_dirs, name
):
    def get_predictions(data_dir):
        return [(*row[:2], row[-1]) for row in output(name, data_dir)]

    assert_same_rows(
        get_predictions(scrambled_dirs[name]), get_predictions(awkward_dir)
    )


def test_company_communities_have_high_modularity(output, medium_dir):
    result = output("company_communities", medium_dir)
    assert [row[:1] for row in result] == run_query(medium_dir, "FROM known ORDER BY 1")
    communities = group_by_key(
        (community, company) for company, community, *_ in result
    )
    assert all(
        (community, size) == (min(communities[community]), len(communities[community]))
        for _, community, size, *_ in result
    )

    community_by_company = {company: community for company, community, *_ in result}
    transitions = run_query(
        medium_dir,
        """SELECT lag(company_id) OVER career AS origin, company_id
           FROM stints WHERE start_day IS NOT NULL AND company_id IN (FROM known)
           WINDOW career AS (PARTITION BY person_id ORDER BY start_day, company_id)
           QUALIFY origin <> company_id""",
    )
    internal_count = sum(
        community_by_company[src] == community_by_company[dst]
        for src, dst in transitions
    )
    volumes = Counter(
        community_by_company[company]
        for transition in transitions
        for company in transition
    )
    expected_fraction = sum(
        (volume / volumes.total()) ** 2 for volume in volumes.values()
    )
    assert sum(row[-1] for row in result) == 2 * internal_count
    assert internal_count / len(transitions) - expected_fraction > 0.35


def test_title_variants_cluster_with_base_title(spark):
    occupation_by_title = {
        "Pastry Chef": "pastry chef",
        "Sr. PASTRY  CHEF (nights)": "pastry chef",
        "x " * 2000 + "pastry chef": "pastry chef",
        "Data Engineer": "data engineer",
        "Lead Data Engineer - Oak team": "data engineer",
        "Trainee": "trainee",
        "Trainee Welder": "welder",
        "Chargé d'études": "chargé d études",
        "Head of Research and Development": "head of research and development",
        "Acting Head of Research and Development (nights)": "head of research and development",
    }
    titles = [*occupation_by_title, None, "", " - "] + [
        "Pastry Chef",
        "Data Engineer",
        "Trainee",
    ] * 3
    clustered_df = occupations.cluster_titles(
        create_df(spark, "employment_title string", [(t,) for t in titles])
    )
    assert (
        dict(rows(clustered_df, "employment_title", "occupation"))
        == occupation_by_title
    )


def test_occupation_staff_and_transition_counts_match_reference(output, medium_dir):
    occupation_by_title = {
        title: name for title, name, _ in output("cluster_job_titles", medium_dir)
    }
    assert len(set(occupation_by_title.values())) < len(occupation_by_title) / 20
    stints = run_query(
        medium_dir,
        """SELECT person_id, company_id, employment_title, start_day,
                  NOT ended AND company_id IN (FROM known)
           FROM stints ORDER BY person_id, start_day NULLS FIRST, company_id""",
    )

    latest_titles = {
        (person, company): title
        for person, company, title, _, is_current in stints
        if is_current
    }
    staff_counts = Counter(
        (company, occupation_by_title[t])
        for (_, company), t in latest_titles.items()
        if t in occupation_by_title
    )
    company_totals = Counter(company for company, _ in staff_counts.elements())
    expected_shares = [
        (*key, count, count / company_totals[key[0]])
        for key, count in staff_counts.items()
    ]
    assert_same_rows(output("staff_by_occupation", medium_dir), expected_shares)

    job_history = [
        (person, occupation_by_title[title], company)
        for person, company, title, start_day, _ in stints
        if start_day and title in occupation_by_title
    ]
    employer_change_flags = defaultdict(list)
    for prev_job, next_job in pairwise(job_history):
        if prev_job[0] == next_job[0]:
            employer_change_flags[prev_job[1], next_job[1]].append(
                prev_job[2] != next_job[2]
            )
    expected_transitions = [
        (*key, len(flags), sum(flags)) for key, flags in employer_change_flags.items()
    ]
    assert_same_rows(output("occupation_moves", medium_dir), expected_transitions)


def test_deduplication_keeps_acquisition_parties_distinct_and_writes_remapped_edges(
    spark, medium_dir
):
    existing_dirs = set(
        Path(get_shared_folder(spark).removeprefix("file:")).glob("resolved-*")
    )
    resolved_df = models.resolve_duplicate_companies(spark, medium_dir)
    id_map = dict(rows(resolved_df, "company_id", "canonical_id"))
    assert [(key,) for key in id_map] == run_query(medium_dir, "FROM known ORDER BY 1")
    canonical_ids = set(id_map.values())
    assert {id_map[key] for key in canonical_ids} == canonical_ids < set(id_map)

    expected = Counter()
    for edge_type, src, dst in rows(reports.all_edges(spark, medium_dir)):
        remapped = id_map[src] if edge_type == "ACQUIRED" else src, id_map.get(dst, dst)
        assert edge_type != "ACQUIRED" or (remapped[0] == remapped[1]) == (src == dst)
        expected[edge_type, *remapped] += remapped != (src, dst)
    (output_dir,) = (
        set(Path(get_shared_folder(spark).removeprefix("file:")).glob("resolved-*"))
        - existing_dirs
    )
    written_edges = rows(spark.read.parquet(f"{output_dir}/edges"))
    assert written_edges == sorted(
        (*edge, remapped_count) for edge, remapped_count in expected.items()
    )


def test_deduplication_requires_evidence_beyond_name_match(spark):
    companies = {
        1: ("Hornbeam Logistics Ltd", 400),
        2: ("HORNBEAM_LOGISTICS, Inc.", None),
        3: ("Hornbeam Logistic", 398),
        4: ("Hornbeam Logistics", 9000),
        5: ("Hornbeam Logistics GmbH", 403),
        6: ("Self-employed", 1),
        7: ("self employed", 1),
        8: ("Rowan Foods", None),
        9: ("Rowan Foods", None),
        10: (None, 1),
        11: ("", 1),
        12: ("Acme Tools", 5),
        13: ("Acme Tools", 6),
        14: ("Acme Tools", 7),
    }
    same_name_groups = {
        100: ("Nine Elms", 9),
        200: ("Ten Oaks", 10),
        1000: ("Many Pines", 3000),
    }
    for first_id, (name, size) in same_name_groups.items():
        companies |= dict.fromkeys(range(first_id, first_id + size), (name, 5000))
    jobs = [
        (20, 1),
        (21, 1),
        (21, 2),
        (22, 6),
        (22, 7),
        *((n, 13) for n in range(50, 90)),
    ]
    jobs += [(person, company) for person in range(30, 40) for company in (12, 14)]
    graph = RecordGraph(
        create_df(
            spark,
            "seq long, company_id long, company_name string, headcount long",
            [(key, key, *fields) for key, fields in companies.items()],
        ),
        create_df(
            spark,
            "seq long, parent_company_id long, acquired_company_id long",
            [(1, 1, 5), (2, 3, 8)],
        ),
        create_df(
            spark,
            "seq long, person_id long, company_id long, start_date string, end_date string",
            [(seq, *job, None, None) for seq, job in enumerate(jobs)],
        ),
        date(2024, 2, 1),
    )
    resolved_df = duplicates.resolve_companies(graph)
    expected = {key: key for key in companies} | {2: 1, 3: 1, 14: 12}
    expected |= dict.fromkeys(range(100, 109), 100) | dict.fromkeys(
        range(200, 210), 200
    )
    assert dict(rows(resolved_df, "company_id", "canonical_id")) == expected
