"""Tests for column expressions against hand-computed values. Malformed inputs are synthetic."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from matchform.columns import MARKET_FEATURES, PROBABILITY_COLUMNS
from matchform.functions import outcomes, parsing, scoring
from matchform.operators.odds import with_implied_probabilities
from matchform.operators.rows import create_local_table
from tests.made_up import NAN


@pytest.fixture
def evaluate(spark):
    """Apply an expression to the keys of `cases`, and return the results under the same keys."""

    def evaluate_cases(expr_fn, ddl: str, cases: dict) -> dict:
        input_df = create_local_table(
            spark, [k if isinstance(k, tuple) else (k,) for k in cases], ddl
        )
        results = (
            input_df.select(expr_fn(*map(F.col, input_df.columns)))
            .toArrow()[0]
            .to_pylist()
        )
        return dict(zip(cases, results))

    return evaluate_cases


def test_kickoff(evaluate):
    bad_dates = [
        "31/02/2022",
        "29/2/1900",
        "0/1/20",
        "1/13/20",
        "3/4",
        "3/4/202",
        "3-4-2022",
    ]
    bad_dates += [
        "31/12/1677",
        "1/1/2262",
        "1/1/0069",
        "٣/4/2022",
        "\u00a03/4/22",
        "3/ 4/22",
    ]
    bad_dates += ["TBC", "", None]
    bad_times = ["24:00", "15:60", "15:0", "15", "15:00:00", "-1:00", "", None]
    cases = {
        ("03/04/2022", "15:00"): datetime(2022, 4, 3, 15),
        ("\x0b3/4/22\r\n", "\t9:05\x0c"): datetime(2022, 4, 3, 9, 5),
        ("1/1/68", "0:00"): datetime(2068, 1, 1),
        ("1/1/69", "23:59"): datetime(1969, 1, 1, 23, 59),
        ("29/2/00", "00:00"): datetime(2000, 2, 29),
        ("1/1/1678", "0:00"): datetime(1678, 1, 1),
        ("31/12/2261", "23:59"): datetime(2261, 12, 31, 23, 59),
        **{(date, "15:00"): None for date in bad_dates},
        **{("03/04/2022", time): None for time in bad_times},
    }
    assert evaluate(parsing.kickoff, "date string, time string", cases) == cases


def test_kickoff_defaults_to_midnight_without_time_column(evaluate):
    cases = {"03/04/2022": datetime(2022, 4, 3), "bad": None}
    assert evaluate(parsing.kickoff, "date string", cases) == cases


def test_decimal_number(evaluate):
    cases = {
        " 2.5\t": 2.5,
        "2.50e+00": 2.5,
        "-3": -3.0,
        "+.5": 0.5,
        "2.": 2.0,
        "0": 0.0,
    }
    bad_values = [
        "n/a",
        "NaN",
        "Infinity",
        "1e999",
        "5/2",
        "2,5",
        "2d",
        "0x1p3",
        ".",
        "1e",
        "",
        None,
    ]
    cases |= dict.fromkeys(bad_values)
    assert evaluate(parsing.decimal_number, "text string", cases) == cases


def test_whole_number(evaluate):
    cases = {
        "2": 2,
        "2.0": 2,
        " 1e1 ": 10,
        "-2147483648": -(2**31),
        "2147483647": 2**31 - 1,
    }
    cases |= dict.fromkeys(["2.5", "2147483648", "1e999", "two", "NaN", None])
    assert evaluate(parsing.whole_number, "text string", cases) == cases


def test_results_are_cleaned_encoded_and_decoded(evaluate):
    clean_cases = {"H": "H", "\th ": "H", "\u00a0d\u2003": "D", "a\n": "A"}
    clean_cases |= dict.fromkeys(["X", "", "H H", "home", None])
    assert evaluate(outcomes.clean_result, "ftr string", clean_cases) == clean_cases
    encode_cases = {"H": 0, "D": 1, "A": 2, "X": None, None: None}
    assert evaluate(outcomes.encode_label, "y_ftr string", encode_cases) == encode_cases
    decode_cases = {0: "H", 1: "D", 2: "A", 3: None, -1: None, None: None}
    assert evaluate(outcomes.decode_label, "label int", decode_cases) == decode_cases


def test_league_points(evaluate):
    cases = {(2, 1): 3, (0, 0): 1, (0, 4): 0, (None, 1): None}
    assert evaluate(outcomes.league_points, "scored int, conceded int", cases) == cases


def test_seasons_begin_in_july(evaluate):
    cases = {datetime(2022, 6, 30, 23, 59): 2021, datetime(2022, 7, 1): 2022}
    assert evaluate(outcomes.season_year, "kickoff timestamp_ntz", cases) == cases


def test_argmax_breaks_ties_by_lowest_class_index(evaluate):
    cases = {
        (0.4, 0.4, 0.2): 0,
        (0.2, 0.4, 0.4): 1,
        (0.4, 0.2, 0.4): 0,
        (0.3, 0.2, 0.5): 2,
    }
    ddl = "p_h double, p_d double, p_a double"
    assert (
        evaluate(lambda *_: outcomes.argmax_class(PROBABILITY_COLUMNS), ddl, cases)
        == cases
    )


def test_log_loss_is_clipped_and_requires_all_probabilities(evaluate):
    cases = {
        (1, 0.25, 0.5, 0.25): pytest.approx(0.693147),
        (2, 1.0, 0.0, 0.0): pytest.approx(36.043653),
        (0, 1.5, 0.0, 0.0): pytest.approx(0, abs=1e-15),
        (0, 0.5, None, 0.5): None,
        (0, 0.5, 0.5, NAN): None,
    }
    ddl = "label int, p_h double, p_d double, p_a double"
    assert evaluate(lambda label, *_: scoring.log_loss(label), ddl, cases) == cases


def test_format_mean_std_rounds_half_to_even(evaluate):
    cases = {
        (0.52, 0.01): "0.520 ± 0.010",
        (0.0625, 0.1875): "0.062 ± 0.188",
        (None, None): None,
    }
    cases[36.0, 1e-17] = "36.000 ± 0.000"
    assert evaluate(scoring.format_mean_std, "mean double, std double", cases) == cases


def test_implied_probabilities(spark):
    all_nulls = (None,) * 4
    cases = {
        ("2", "4", "4"): (0.5, 0.25, 0.25, 1.0),
        ("1.6", "3.2", "3.2"): (0.5, 0.25, 0.25, 1.25),
        ("1", "-2", "2"): (1.0, -0.5, 0.5, 1.0),
        ("2", "0", "4"): all_nulls,
        ("2", "-4", "-4"): all_nulls,
        ("2", "1e-320", "4"): all_nulls,
        ("2", None, "4"): all_nulls,
    }
    odds_df = create_local_table(spark, cases, "home string, draw string, away string")
    actual = with_implied_probabilities(odds_df, odds_df.columns).select(
        *MARKET_FEATURES
    )
    assert actual.collect() == list(cases.values())
