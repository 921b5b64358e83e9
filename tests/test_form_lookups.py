"""Tests that looking up form as of a kickoff uses only a small subset of the history."""

from matchform.operators import form
from matchform.operators.model_table import (
    fixture_features,
    filter_fixtures,
    with_kickoff,
)
from tests.comparing import to_sorted_rows
from tests.made_up import to_arrow_table, match


def test_sparse_as_of_lookups_prune_history_and_find_latest_prior_game(spark):
    played_days = [*range(0, 700, 7), 693, *range(900, 1_600, 7)]
    played_rows = [
        match(n, day, "A", "B", (n, 0)) for n, day in enumerate(sorted(played_days))
    ]
    played_df = spark.createDataFrame(to_arrow_table("raw_matches", played_rows))
    history = form.build_form_history(with_kickoff(played_df), window=1)
    fixture_days = [0, 1, *range(300, 316), 693, 694, 800, 900, 1_500, 5_000]
    fixture_table = to_arrow_table(
        "raw_matches", [match(-day, day, "A", "B", None) for day in fixture_days]
    )
    fixtures_df = filter_fixtures(spark.createDataFrame(fixture_table))
    actual = fixture_features(fixtures_df, history).select("match_id", "home_gf_roll")
    expected = [
        (-day, sum(d < day for d in played_days) - 1.0 if day else None)
        for day in fixture_days
    ]
    assert to_sorted_rows(actual) == to_sorted_rows(expected)
    lookups = fixtures_df.selectExpr("home_team AS team", "kickoff")
    assert form._get_relevant_history(lookups, history).count() < len(played_days) / 5
