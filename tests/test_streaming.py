"""Test that streaming results are unaffected by late data, restarts and replayed batches."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from matchform.columns import FILE_ROW_KEY
from matchform.plans import streams, streams_sql
from matchform.sources import raw_folder, tables
from matchform.streaming import forecasts, matches
from tests.comparing import assert_same_rows, to_sorted_rows, run_sql

JOBS = {
    "states": (
        matches.latest_states,
        ["match_updates"],
        streams_sql.STREAM_UPSERT_MATCHES,
    ),
    "odds": (
        matches.opening_and_closing_odds,
        ["match_updates"],
        streams_sql.STREAM_CLOSING_ODDS,
    ),
    "balance": (
        matches.weekly_balance,
        ["raw_matches"],
        streams_sql.STREAM_CLASS_BALANCE,
    ),
    "form": (matches.current_team_form, ["raw_matches"], streams_sql.STREAM_TEAM_FORM),
    "features": (matches.model_table, ["raw_matches"], streams_sql.STREAM_MODEL_TABLE),
    "scores": (
        forecasts.monthly_scores,
        ["forecasts"],
        streams_sql.STREAM_FORECAST_SCORES,
    ),
    "settled": (
        forecasts.settled_forecasts,
        ["forecasts", "match_updates"],
        streams_sql.STREAM_SETTLE_FORECASTS,
    ),
}


def delete_checkpoint_commit(job_dir: Path, batch_id: int) -> None:
    """Delete a checkpoint commit to simulate a crash between writing and committing a batch."""
    for file_name in (f"{batch_id}", f".{batch_id}.crc"):
        (job_dir / "checkpoint" / "commits" / file_name).unlink()


def run_with_restarts(spark, data_dir, job_dir, job, feed_names, *static_dfs):
    """Process the feeds in two interleaved batches, replay the second, and return the output table."""

    def write_batch(offset: int) -> None:
        for feed in feed_names:
            feed_table = pq.read_table(tables.parquet_path(data_dir, feed))
            (job_dir / feed).mkdir(exist_ok=True)
            pq.write_table(feed_table[offset::2], job_dir / feed / f"{offset}.parquet")

    def process_available_data():
        readers = {
            feed: spark.readStream.schema(tables.FEED_SCHEMAS[feed])
            for feed in feed_names
        }
        stream_dfs = (
            reader.parquet(str(job_dir / feed)) for feed, reader in readers.items()
        )
        return job(*stream_dfs, *static_dfs, str(job_dir)).catch_up()

    for offset in (1, 0):
        write_batch(offset)
        process_available_data()
    delete_checkpoint_commit(job_dir, 1)
    return process_available_data()


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_late_data_and_batch_replay(
    spark, awkward_dir, tmp_path, configure, name
):
    job, feed_names, sql = JOBS[name]
    static_dfs = [tables.raw_matches(spark, awkward_dir)] if name == "scores" else []
    partition_counts = iter([2, 9, 3])

    def run_with_next_partition_count(*args):
        configure("spark.sql.shuffle.partitions", next(partition_counts))
        return job(*args)

    df = run_with_restarts(
        spark,
        awkward_dir,
        tmp_path,
        run_with_next_partition_count,
        feed_names,
        *static_dfs,
    )
    expected = run_sql(sql, awkward_dir)
    assert_same_rows(df.select(expected.column_names), expected)
    state_file_suffixes = {
        path.suffix for path in tmp_path.glob("checkpoint/state/**/1.*")
    }
    assert (".changelog" in state_file_suffixes) == (
        name in ("balance", "scores", "settled")
    )
    assert ".delta" not in state_file_suffixes
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_each_file_is_ingested_exactly_once_using_its_own_header(spark, tmp_path):
    def process_available_data():
        file_stream = raw_folder.watch_files(
            spark, str(tmp_path / "raw"), files_per_batch=5
        )
        return matches.ingest_files(file_stream, str(tmp_path)).catch_up()

    (tmp_path / "raw").mkdir()
    assert process_available_data().count() == 0
    csv_files = {"_a.csv": "FTR,Crowd,Div\nA,900,D1\n", "b.csv": "Div,FTR\nE0,H\n"}
    for file_name, content in csv_files.items():
        (tmp_path / "raw" / file_name).write_text(content)
        (tmp_path / "raw" / f"{file_name}.bak").write_text(content)
        process_available_data()
    delete_checkpoint_commit(tmp_path, 1)
    loaded_df = process_available_data().selectExpr(
        *FILE_ROW_KEY, "division", "ftr", "other_fields.Crowd"
    )
    assert to_sorted_rows(loaded_df) == [
        ("_a.csv", 1, "D1", "A", "900"),
        ("b.csv", 1, "E0", "H", None),
    ]


def test_feed_missing_required_column_is_rejected(spark, awkward_dir, tmp_path):
    raw_matches = pq.read_table(tables.parquet_path(awkward_dir, "raw_matches"))
    pq.write_table(
        raw_matches.drop_columns("ftag"), tables.parquet_path(tmp_path, "raw_matches")
    )
    with pytest.raises(ValueError, match="required columns: ftag"):
        streams.stream_model_table(spark, str(tmp_path))
