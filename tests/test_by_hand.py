"""Tests for report queries against hand-computed results for eleven synthetic matches."""

from datetime import datetime
from math import log, nan, sqrt

import pytest

from matchform.plans import audits, evaluation, features, preparation, profiles
from tests.comparing import assert_same_rows
from tests.made_up import match, write_tables

LN_2 = log(2)
SECOND_BOOKMAKER_ODDS = {"bk2h": 3.0, "bk2d": 1.5, "bk2a": 3.0}

# Implied probabilities are 1/2, 1/4, 1/4 (reversed for match 4). The model table contains matches
# 2 to 5, with results H, D, A, H. Their home teams' prior points per game are 3, 3, 1/3 and 5/2.
VALID_FILE_ROWS = [
    match(1, 0, "A", "B", (1, 0)),
    match(2, 1, "A", "B", (2, 0), **SECOND_BOOKMAKER_ODDS),
    match(3, 2, "A", "B", (0, 0), **SECOND_BOOKMAKER_ODDS),
    match(4, 3, "B", "A", (0, 1), division="SP1", b365h="4", b365a="2"),
    match(5, 40, "A", "B", (0, 1), division=None, ftr=" h"),
]
INVALID_FILE_ROWS = [
    match(6, 45, "C", "D", match_date="TBC", division="ZZ"),
    match(7, 45, "C", None),
    match(8, 50, "C", "D", score=None),
    match(9, 50, "C", "D", ftr=None),
    match(10, 60, "C", "D", ftr="X"),
    match(11, 60, "C", "E", b365h="0"),
]


def kickoff(month: int, day: int) -> datetime:
    return datetime(2018, month, day, 15)


def forecast(forecast_id: int, match_id: int, prediction: int) -> dict:
    probs = {"p_h": 0.25, "p_d": 0.25, "p_a": 0.25} | {
        "p_d" if prediction else "p_h": 0.5
    }
    ids = {"forecast_id": forecast_id, "match_id": match_id}
    return {**ids, "model_name": "m", "prediction": prediction, **probs}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    values = [1.0, nan, 3.0, None, 5.0, 7.0, 9.0]
    tables = {
        "raw_matches": VALID_FILE_ROWS
        + [row | {"source_file": "bad.csv"} for row in INVALID_FILE_ROWS],
        # In order: two correct, one incorrect and its duplicate, invalid result, invalid prediction.
        "forecasts": [
            forecast(*args)
            for args in [
                (1, 2, 0),
                (2, 3, 1),
                (3, 4, 0),
                (3, 4, 0),
                (4, 10, 0),
                (5, 2, 3),
            ]
        ],
        "events": [
            {"event_id": n, "user_id": 1, "ts": kickoff(1, 1 + n // 2), "value": value}
            for n, value in enumerate(values)
        ],
    }
    return write_tables(tmp_path_factory.mktemp("by-hand"), tables)


# Maps each query to a filter condition and the rows expected after filtering.
CASES = {
    # 34 columns: the 17 match columns, kickoff, result and 15 features.
    profiles.table_shape: ("true", [(4, 34)]),
    profiles.class_balance: (
        "true",
        [("H", 0, 2, 0.5, 1), ("D", 1, 1, 0.25, 2), ("A", 2, 1, 0.25, 3)],
    ),
    profiles.division_counts: (
        "true",
        [("E0", 2, 1, 1, 0, 2), ("SP1", 1, 0, 0, 1, 2), (None, 1, 1, 0, 0, 2)],
    ),
    profiles.feature_histogram_by_class: (
        "feature = 'home_pts_roll'",
        [
            ("home_pts_roll", *cell, 1 / 3, 3.0)
            for cell in [
                ("H", 19, 1, 0.5),
                ("H", 16, 1, 0.5),
                ("D", 19, 1, 1.0),
                ("A", 0, 1, 1.0),
            ]
        ],
    ),
    profiles.feature_pair_bins: (
        "feature_x = 'imp_h' AND feature_y = 'home_pts_roll'",
        [
            ("imp_h", "home_pts_roll", *cell, 1)
            for cell in [("H", 19, 19), ("H", 19, 16), ("D", 19, 19), ("A", 0, 0)]
        ],
    ),
    profiles.season_drift: (
        "measure = 'is_h'",
        [(2017, "is_h", 3, 1 / 3, sqrt(2) / 3, 0.5), (2018, "is_h", 1, 1.0, 0.0, 0.5)],
    ),
    profiles.odds_vs_outcome: (
        "true",
        [
            *(("H", 2, 1, 0.25, 0.0), ("H", 5, 3, 0.5, 2 / 3), ("D", 2, 4, 0.25, 0.25)),
            *(("A", 2, 3, 0.25, 0.0), ("A", 5, 1, 0.5, 1.0)),
        ],
    ),
    preparation.one_hot_division: (
        "match_id BETWEEN 3 AND 6",
        [(3, "E0", 3, 0), (4, "SP1", 3, 1), (5, None, 3, 2), (6, "ZZ", 3, None)],
    ),
    preparation.balanced_weights: (
        "true",
        [(2, 0, 2 / 3), (3, 1, 4 / 3), (4, 2, 4 / 3), (5, 0, 2 / 3)],
    ),
    audits.quarantine_matches: (
        "true",
        [
            (1, "1819_E0.csv", "no_history", True),
            *((6, "bad.csv", "no_kickoff", False), (7, "bad.csv", "no_team", False)),
            *((8, "bad.csv", "no_score", False), (9, "bad.csv", "no_result", False)),
            *((10, "bad.csv", "bad_label", True), (11, "bad.csv", "bad_odds", True)),
        ],
    ),
    audits.source_file_yield: (
        "true",
        [
            ("1819_E0.csv", 5, 5, 5, 5, 4, kickoff(6, 1), kickoff(7, 11)),
            ("bad.csv", 6, 2, 1, 0, 0, kickoff(7, 31), kickoff(7, 31)),
        ],
    ),
    audits.duplicate_matches: (
        "true",
        [(8, 9, "E0", kickoff(7, 21), "C", "D", 2, True)],
    ),
    audits.result_conflicts: ("true", [(5, "1819_E0.csv", 0, 1, "H", "A")]),
    audits.same_kickoff_games: ("true", [(11, 1, "C", kickoff(7, 31), 2, 1)]),
    features.user_event_form: (
        "true",
        [
            (n, 1, min(n, 5), mean)
            for n, mean in enumerate([None, 1.0, 1.0, 2.0, 2.0, 3.0, 5.0])
        ],
    ),
    evaluation.confusion_matrix: (
        "predicted_class != 'A'",
        [
            *(
                ("m", "H", "H", 1, 1.0),
                ("m", "H", "D", 0, 0.0),
                ("m", "D", "H", 0, 0.0),
            ),
            *(
                ("m", "D", "D", 1, 1.0),
                ("m", "A", "H", 2, 1.0),
                ("m", "A", "D", 0, 0.0),
            ),
        ],
    ),
    evaluation.classification_report: (
        "true",
        [
            ("m", "H", 1 / 3, 1.0, 0.5, 1),
            ("m", "D", 1.0, 1.0, 1.0, 1),
            ("m", "A", 0.0, 0.0, 0.0, 2),
            ("m", "accuracy", 0.5, 0.5, 0.5, 4),
            ("m", "macro avg", 4 / 9, 2 / 3, 0.5, 4),
            ("m", "weighted avg", 1 / 3, 0.5, 0.375, 4),
        ],
    ),
    evaluation.baseline_scores: (
        "true",
        [
            ("market", 4, 0.75, 0.6, 0.65, 1.25 * LN_2),
            ("form", 4, 0.75, 0.6, 0.65, 1.25 * LN_2),
            # Half of the actual outcomes have predicted probability 0, which is clipped to 2**-52.
            ("home", 4, 0.5, 2 / 9, 1 / 3, 26 * LN_2),
        ],
    ),
    evaluation.division_scores: (
        "true",
        [("m", "E0", 2, 1.0, 1.0, 1.0), ("m", "SP1", 2, 0.0, 0.0, 0.0)],
    ),
    evaluation.forecast_calibration: (
        "true",
        [
            *(("m", "H", 2, 1, 0.25, 0.0), ("m", "H", 5, 3, 0.5, 1 / 3)),
            *(
                ("m", "D", 2, 3, 0.25, 0.0),
                ("m", "D", 5, 1, 0.5, 1.0),
                ("m", "A", 2, 4, 0.25, 0.5),
            ),
        ],
    ),
    evaluation.model_vs_market: ("true", [("m", 4, 1, 1, 2, 1.5 * LN_2, 1.25 * LN_2)]),
    evaluation.bookmaker_comparison: (
        "true",
        [
            ("b365", "E0", 2, 1.0, 0.5, 1.5 * LN_2),
            ("bk2", "E0", 2, 4 / 3, 0.5, 1.5 * LN_2),
        ],
    ),
}


@pytest.mark.parametrize("query", CASES, ids=lambda query: query.__name__)
def test_query_matches_hand_computed_results(spark, data_dir, query):
    condition, expected = CASES[query]
    assert_same_rows(query(spark, data_dir).filter(condition), expected)
