"""Streaming jobs that maintain the match, odds, team form and feature tables."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.columns import (
    IMPLIED_PROB_COLUMNS,
    MARKET_FEATURES,
    MATCH_FIELDS,
    MATCH_ID_KEY,
    ODDS_COLUMNS,
    OUTCOMES,
)
from matchform.jobs.stores import FeatureStore
from matchform.operators import form
from matchform.operators.model_table import (
    filter_labelled_matches,
    require_columns,
    with_kickoff,
)
from matchform.operators.odds import filter_valid_odds
from matchform.operators.pruning import filter_by_keys
from matchform.operators.revisions import MATCH_VERSION, newer_than_stored
from matchform.operators.rows import alias_columns, filter_without_pushdown
from matchform.sources import season_csv
from matchform.sources.versioned_table import VersionedTable
from matchform.streaming.live_table import LiveTable, table_path

OPENING_PROBABILITY_COLUMNS = ("open_h", "open_d", "open_a")


def ingest_files(files_df: DataFrame, folder: str) -> LiveTable:
    """Parse each incoming season file using its own header and append its records."""
    return LiveTable.appending(season_csv.read_records(files_df), folder)


def latest_states(updates: DataFrame, folder: str) -> LiveTable:
    """Maintain the latest update per match. Late-arriving updates never overwrite newer ones.

    Each micro-batch is merged directly into the table, so the stream is stateless.
    """

    def filter_newer_updates(batch_df: DataFrame, table: VersionedTable) -> DataFrame:
        return newer_than_stored(
            batch_df, table.read_if_exists(), "match_id", MATCH_VERSION
        )

    snapshots_df = updates.select("match_id", *MATCH_VERSION, *MATCH_FIELDS)
    return LiveTable.upserting(snapshots_df, folder, MATCH_ID_KEY, filter_newer_updates)


def opening_and_closing_odds(updates: DataFrame, folder: str) -> LiveTable:
    """Maintain each match's first and last pre-kickoff implied probabilities.

    The table stores both quotes with their versions, so the stream is stateless.
    """

    def merge_quotes(batch_df: DataFrame, table: VersionedTable) -> DataFrame:
        if (existing_df := table.read_if_exists()) is not None:
            batch_df = batch_df.unionByName(
                filter_by_keys(existing_df, batch_df, "match_id")
            )
        aggregations = F.min("opening").alias("opening"), F.max("closing").alias(
            "closing"
        )
        return batch_df.groupBy("match_id").agg(*aggregations)

    quote = F.struct(*MATCH_VERSION, *MARKET_FEATURES)
    pre_kickoff_df = filter_without_pushdown(
        with_kickoff(filter_valid_odds(updates)), F.col("sent_at") < F.col("kickoff")
    )
    quotes_df = pre_kickoff_df.select(
        "match_id", quote.alias("opening"), quote.alias("closing")
    )
    output_columns = {
        "closed_at": F.col("closing.sent_at"),
        **{
            name: F.col("opening")[prob_column]
            for name, prob_column in zip(
                OPENING_PROBABILITY_COLUMNS, IMPLIED_PROB_COLUMNS
            )
        },
        **{name: F.col("closing")[name] for name in MARKET_FEATURES},
    }
    live_table = LiveTable.upserting(quotes_df, folder, MATCH_ID_KEY, merge_quotes)
    return replace(
        live_table,
        read=lambda: live_table.read().select(
            "match_id", *alias_columns(output_columns)
        ),
    )


def weekly_balance(matches: DataFrame, folder: str) -> LiveTable:
    """Maintain the result count and outcome distribution per week. Weeks start on Monday."""
    results_df = filter_without_pushdown(
        with_kickoff(filter_labelled_matches(matches)), F.col("kickoff").isNotNull()
    )
    week_start = F.trunc(F.col("kickoff").cast("date"), "week").alias("week_start")
    outcome_shares = {
        f"share_{outcome.lower()}": F.avg((F.col("y_ftr") == outcome).cast("int"))
        for outcome in OUTCOMES
    }
    weekly_df = results_df.groupBy(week_start).agg(
        *alias_columns({"n_matches": F.count("*"), **outcome_shares})
    )
    # The state holds only one row per week, regardless of input volume.
    return LiveTable.upserting(weekly_df, folder, ["week_start"], state_partitions=4)


def current_team_form(matches: DataFrame, folder: str) -> LiveTable:
    """Maintain each team's current form ahead of its next match.

    Each row stores the team's last five games, which is enough to merge late-arriving matches.
    """

    def merge_team_form(batch_df: DataFrame, table: VersionedTable) -> DataFrame:
        existing_df = table.read_if_exists()
        if existing_df is not None:
            existing_df = existing_df.join(
                form.get_team_names(batch_df).distinct(), "team", "left_semi"
            )
        return form.with_current_form(
            form.collect_recent_games(batch_df, earlier=existing_df)
        )

    complete_df = form.filter_complete_matches(with_kickoff(matches)).drop(
        "match_date", "match_time", *ODDS_COLUMNS
    )
    return LiveTable.upserting(complete_df, folder, ["team"], merge_team_form)


def model_table(matches: DataFrame, folder: str) -> LiveTable:
    """Maintain the model table for all matches, recomputing form affected by late arrivals."""
    require_columns(matches.columns)
    feature_store = FeatureStore(matches.sparkSession, table_path(folder))
    return LiveTable.per_batch(
        matches, folder, feature_store.apply, feature_store.model_table
    )
