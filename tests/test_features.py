"""Tests for the model table, using synthetic matches and hand-computed expected values."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from matchform.columns import FEATURES, FORM_FEATURES
from matchform.operators import form
from matchform.operators.model_table import (
    feature_matrix,
    model_table,
    model_table_windows,
    with_kickoff,
)
from matchform.plans import features
from matchform.sources import tables
from tests.comparing import assert_same_rows, to_sorted_rows
from tests.made_up import to_arrow_table, match, write_tables


@pytest.fixture
def load(spark):
    return lambda *rows: spark.createDataFrame(
        to_arrow_table("raw_matches", list(rows))
    )


def test_form_is_rolling_mean_of_up_to_five_previous_games(load):
    goals = [2, 1, 0, 3, 1, 4, 0]
    matches = load(
        *(match(-day, day, "A", f"B{day}", (n, 1)) for day, n in enumerate(goals))
    )
    games = (
        form.compute_team_form(with_kickoff(matches))
        .filter("team = 'A'")
        .orderBy("kickoff")
    )
    assert [game.gf_roll for game in games.collect()] == [
        None,
        2,
        1.5,
        1,
        1.5,
        1.4,
        1.8,
    ]


def test_form_includes_invalid_matches_but_excludes_incomplete_ones(load):
    matches = load(
        match(1, 1, "A", "B", (4, 0)),
        match(2, 2, "A", "B", (2, 0), b365h="n/a"),
        match(3, 3, "B", "A", (0, 0), ftr="X", division="E1"),
        match(4, 4, "A", "B", (9, 0), ftr=None),
        match(5, 5, "A", "B", (9, 0), match_time=None),
        match(6, 6, "A", "B", (0, 1), division=None),
    )
    (valid_row,) = model_table(matches).collect()
    assert (valid_row.match_id, valid_row.division, valid_row.y_ftr) == (6, None, "A")
    expected = [0.5, 0.25, 0.25, 1, 2, 0, 7 / 3, 2 / 3, 0, 2, 1 / 3, 1 / 3, 2, 2, -2]
    assert [valid_row[name] for name in FEATURES] == pytest.approx(expected)


def test_home_games_sort_first_on_kickoff_ties(load):
    matches = load(match(1, 1, "B", "A", (0, 1)), match(2, 1, "A", "C", (5, 0)))
    games = form.compute_team_form(with_kickoff(matches)).filter("team = 'A'")
    assert to_sorted_rows(games.select("match_id", "gf_roll")) == [(1, 5.0), (2, None)]


def test_duplicate_match_fans_out_only_on_natural_key_join(spark, tmp_path):
    rows = [match(1, 1, "A", "B"), match(2, 2, "A", "B"), match(3, 2, "A", "B")]
    data_dir = write_tables(tmp_path, {"raw_matches": rows})
    assert features.feature_matrix(spark, data_dir).count() == 2
    assert (
        features.attach_form_by_key(spark, data_dir).filter("match_id > 1").count() == 8
    )


def test_score_does_not_leak_into_same_or_earlier_match_features(load):
    def collect_features_by_id(score):
        rows = [
            match(day, day, "A", "B", score if day == 3 else (1, 1)) for day in range(6)
        ]
        table = model_table(load(*rows)).select("match_id", *FEATURES)
        return {row.match_id: row for row in table.collect()}

    before = collect_features_by_id((1, 1))
    after = collect_features_by_id((7, 0))
    assert {match_id for match_id in before if before[match_id] != after[match_id]} == {
        4,
        5,
    }


def test_extra_columns_pass_through_but_are_excluded_from_feature_matrix(load):
    matches = load(match(1, 1, "A", "B"), match(2, 2, "A", "B", home_shots=17))
    table = model_table(matches.withColumn("Goals>2.5", F.lit("no")))
    assert table.select("home_shots", "`Goals>2.5`").collect() == [(17, "no")]
    assert feature_matrix(table).columns == ["match_id", *FEATURES, "division", "label"]


def test_accepts_custom_odds_string_goals_and_missing_time_column(load):
    matches = load(
        *(match(day, day, "A", "B", bk2h=4.0, bk2d=4.0, bk2a=2.0) for day in (0, 1))
    )
    matches = matches.drop("match_time").withColumn("fthg", F.lit("2.0"))
    (row,) = model_table(matches, odds=["bk2h", "bk2d", "bk2a"]).collect()
    assert (row.kickoff, row.fthg, row.imp_a) == (datetime(2018, 6, 2), 2, 0.5)


def test_error_lists_missing_columns(load):
    with pytest.raises(ValueError, match="required columns: away_team, ftr$"):
        model_table(load().drop("ftr", "away_team", "b365d"))
    with pytest.raises(ValueError, match="odds columns: b365d$"):
        model_table(load().drop("b365d"))


def test_multi_window_features_match_single_window_features(spark, awkward_dir):
    matches = tables.raw_matches(spark, awkward_dir)
    multi_window_df = model_table_windows(matches.repartition(5), [2, 9])
    assert_same_rows(
        multi_window_df.select(
            "match_id", *(form.windowed_column_name(name, 9) for name in FORM_FEATURES)
        ),
        model_table(matches, window=9).select("match_id", *FORM_FEATURES),
    )


def test_plan_uses_column_pruning_predicate_pushdown_and_no_python_udfs(
    spark, sample_dir, capsys
):
    features.feature_matrix(spark, sample_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count(") Exchange") == 3
    assert "IsNotNull(home_team)" in plan
    assert not any(unwanted in plan for unwanted in ("remarks", "Python", "Broadcast"))
