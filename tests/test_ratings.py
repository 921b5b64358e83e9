"""Test Elo ratings against a month-by-month reference implementation."""

from collections import defaultdict

from matchform.operators import ratings
from matchform.operators.rows import create_local_table
from matchform.plans import features, features_sql
from tests import made_up
from tests.comparing import assert_same_rows, run_sql


def reference_ratings(matches: list[dict]) -> list[tuple]:
    team_ratings = defaultdict(lambda: 1500.0)
    matches_by_month = defaultdict(list)
    rows = []
    for match in matches:
        if None not in (match["kickoff"], match["home_team"], match["away_team"]):
            matches_by_month[match["kickoff"].year, match["kickoff"].month].append(
                match
            )
    for month in sorted(matches_by_month):
        residuals_by_team = defaultdict(list)
        for match in matches_by_month[month]:
            home_elo = team_ratings[match["home_team"]]
            away_elo = team_ratings[match["away_team"]]
            expected_score = 1 / (1 + 10 ** ((away_elo - home_elo) / 400))
            rows.append(
                (
                    match["match_id"],
                    match["kickoff"],
                    home_elo,
                    away_elo,
                    expected_score,
                )
            )
            if None not in (match["fthg"], match["ftag"], match["ftr"]):
                actual_score = (
                    0.5
                    if match["fthg"] == match["ftag"]
                    else match["fthg"] > match["ftag"]
                )
                residuals_by_team[match["home_team"]].append(
                    actual_score - expected_score
                )
                residuals_by_team[match["away_team"]].append(
                    expected_score - actual_score
                )
        for team, residuals in residuals_by_team.items():
            team_ratings[team] += min(20, 700 / len(residuals)) * sum(residuals)
    return rows


def test_win_between_new_teams_affects_ratings_from_next_month(spark, tmp_path):
    days_and_scores = [(0, (1, 0)), (29, None), (30, None), (400, None)]
    matches = [
        made_up.match(day, day, "A", "B", score) for day, score in days_and_scores
    ]
    ratings_df = features.elo_ratings(
        spark, made_up.write_tables(tmp_path, {"raw_matches": matches})
    )
    expected = [(0, 1500, 1500), (29, 1500, 1500), (30, 1510, 1490), (400, 1510, 1490)]
    assert_same_rows(ratings_df.select("match_id", "home_elo", "away_elo"), expected)


def test_ratings_handle_edge_cases_and_high_monthly_match_counts(spark, tmp_path):
    matches = [
        row | {"match_date": f"1/{1 + i % 4}/2020"} if i % 100 else row
        for i, row in enumerate(made_up.make_edge_case_tables()["raw_matches"])
    ]
    data_dir = made_up.write_tables(tmp_path, {"raw_matches": matches})
    expected = reference_ratings(
        run_sql(f"{features_sql.FEATURE_CTES} FROM parsed", data_dir).to_pylist()
    )
    assert_same_rows(features.elo_ratings(spark, data_dir), expected)


def test_empty_input_returns_no_ratings(spark, tmp_path):
    data_dir = made_up.write_tables(tmp_path, {"raw_matches": []})
    assert features.elo_ratings(spark, data_dir).isEmpty()


def test_monthly_update_does_not_broadcast_ratings(spark):
    ratings_df = create_local_table(spark, [("A", 1500.0)], ratings._RATINGS_SCHEMA)
    matchups_df = create_local_table(
        spark, [("A", "B", 1, 1.0), ("B", "A", 1, 0.0)], ratings._MATCHUPS_SCHEMA
    )
    updated_df = ratings._update_ratings(ratings_df, matchups_df)
    assert sorted(updated_df.collect()) == [("A", 1510), ("B", 1490)]
    assert "Broadcast" not in updated_df._jdf.queryExecution().executedPlan().toString()
