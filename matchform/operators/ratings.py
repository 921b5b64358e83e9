"""Elo ratings, which unlike form account for opponent strength and the full match history.

Ratings are updated only between calendar months, so each month's games are applied as one batch.
Each month runs as a small job over its games and one row per team, and its result is persisted.
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchform.columns import SIDES
from matchform.operators.form import to_team_games
from matchform.operators.rows import create_local_table
from matchform.operators.skew import salted_lookup_join
from matchform.sources import filesystem
from matchform.sources.scratch import materialize, scratch_path

INITIAL_RATING = 1500.0

# Maximum rating change from a single game, and from all of a team's games in one month.
_K_FACTOR_PER_GAME = 20
_MAX_K_FACTOR_PER_MONTH = 700

_RATINGS_SCHEMA = "team string, rating double"
_MATCHUPS_SCHEMA = "team string, opponent string, n_games bigint, score double"


def expected_score(rating: Column, opponent_rating: Column) -> Column:
    """Return the Elo expected score, between 0 and 1, for `rating` against `opponent_rating`."""
    return 1 / (1 + F.pow(10.0, (opponent_rating - rating) / 400))


def with_ratings(matches: DataFrame) -> DataFrame:
    """Compute `home_elo`, `away_elo` and `home_expected` for matches with a kickoff and both teams.

    Ratings are as of the start of the kickoff month, whether or not the match has been played.
    """
    match_teams_df = matches.select(
        "match_id", "kickoff", "home_team", "away_team", _month()
    )
    rated_df = materialize(match_teams_df.dropna(), "dated")
    months = sorted(row.month for row in rated_df.select("month").distinct().collect())
    history = _monthly_ratings(to_team_games(matches), months)
    for side in SIDES:
        side_ratings_df = history.toDF(f"{side}_team", f"{side}_elo", "month")
        rated_df = salted_lookup_join(
            rated_df, side_ratings_df, [f"{side}_team", "month"], "match_id", "left"
        )
    elo_cols = ["home_elo", "away_elo"]
    home_expected = expected_score(*map(F.col, elo_cols)).alias("home_expected")
    return rated_df.fillna(INITIAL_RATING, elo_cols).select(
        "match_id", "kickoff", *elo_cols, home_expected
    )


def _month() -> Column:
    return (100 * F.year("kickoff") + F.month("kickoff")).alias("month")


def _monthly_ratings(games: DataFrame, months: list[int]) -> DataFrame:
    """Return `team`, `rating` and `month` at the start of each month, for teams with prior games."""
    spark = games.sparkSession
    matchups_path = scratch_path(spark, "meetings")
    ratings_path = scratch_path(spark, "ratings")
    score = F.when(F.col("points") == 1, 0.5).otherwise(F.signum("points"))
    matchups = games.groupBy("team", "opponent", _month()).agg(
        F.count("*").alias("n_games"), F.sum(score).alias("score")
    )
    matchups.hint("rebalance", "month").write.partitionBy("month").parquet(
        matchups_path
    )
    filesystem.make_folder(spark, ratings_path)

    def read_partition(base_path: str, month: int, schema: str) -> DataFrame:
        if filesystem.exists(spark, path := f"{base_path}/month={month}"):
            return spark.read.schema(schema).parquet(path)
        return create_local_table(spark, [], schema)

    for month, next_month in pairwise(months):
        updated_df = _update_ratings(
            read_partition(ratings_path, month, _RATINGS_SCHEMA),
            read_partition(matchups_path, month, _MATCHUPS_SCHEMA),
        )
        updated_df.write.parquet(f"{ratings_path}/month={next_month}")
    return spark.read.schema(f"{_RATINGS_SCHEMA}, month int").parquet(ratings_path)


def _update_ratings(ratings: DataFrame, matchups: DataFrame) -> DataFrame:
    """Apply one month of matchups to the ratings.

    Each matchup has a row for both teams, so one join and a window provide both ratings. The join
    inputs are plain scans, which lets adaptive query execution split skewed partitions. The merge
    hint avoids a broadcast, which would send all ratings through the driver for every month.
    """
    rated_df = matchups.join(ratings.hint("merge"), "team", "left").fillna(
        INITIAL_RATING, ["rating"]
    )
    matchup_window = Window.partitionBy(
        F.least("team", "opponent"), F.greatest("team", "opponent")
    )
    opponent_rating = 2 * F.avg("rating").over(matchup_window) - F.col("rating")
    residual = F.col("score") - F.col("n_games") * expected_score(
        F.col("rating"), opponent_rating
    )
    residuals_df = rated_df.select(
        "team", "rating", "n_games", residual.alias("surprise")
    )
    k_factor = F.least(
        F.lit(_K_FACTOR_PER_GAME), _MAX_K_FACTOR_PER_MONTH / F.sum("n_games")
    )
    new_rating = F.max("rating") + F.coalesce(k_factor * F.sum("surprise"), F.lit(0.0))
    grouped_by_team = residuals_df.unionByName(
        ratings, allowMissingColumns=True
    ).groupBy("team")
    return grouped_by_team.agg(new_rating.alias("rating"))
