"""Data quality queries for dropped, duplicate and inconsistent matches."""

from pyspark.sql import DataFrame, SparkSession

from matchform.operators import audits
from matchform.operators.model_table import with_features
from matchform.operators.rows import quoted
from matchform.sources import tables
from matchform.sources.outputs import Outputs


def quarantine_matches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every match dropped from the model table, with the first reason that applies.

    The written table includes the original columns, so that rows can be repaired and reloaded.
    """
    matches = tables.raw_matches(spark, data_dir)
    quarantined = audits.get_quarantined_rows(with_features(matches))
    output_df = quarantined.select(
        *map(quoted, matches.columns), "reason", "feeds_form"
    )
    written = Outputs.at(spark, output_dir).table("quarantine", output_df)
    return written.select("match_id", "source_file", "reason", "feeds_form")


def source_file_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows from each source file that pass each filter."""
    return audits.count_rows_by_source_file(
        with_features(tables.raw_matches(spark, data_dir))
    )


def duplicate_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matches that were loaded more than once, and so count more than once in form."""
    match_key = ("division", "kickoff", "home_team", "away_team")
    duplicates = audits.find_duplicate_matches(tables.raw_matches(spark, data_dir))
    return duplicates.select(
        "first_match_id", "last_match_id", *match_key, "n_copies", "scores_differ"
    )


def result_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find results that contradict the goals. Form uses goals, but models train on the result."""
    conflicts = audits.find_result_conflicts(tables.raw_matches(spark, data_dir))
    return conflicts.select(
        "match_id", "source_file", "fthg", "ftag", "y_ftr", "score_result"
    )


def same_kickoff_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect data leakage: games whose form includes a result with the same kickoff time."""
    games = audits.find_same_kickoff_games(tables.raw_matches(spark, data_dir))
    return games.select("match_id", "is_home", "team", "kickoff", "n_tied", "n_leaked")
