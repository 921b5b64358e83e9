"""Test data builders. All clubs, odds, forecasts and corrupted values are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

NAN, INF = float("nan"), float("inf")

_TEXT = pa.string()
_INT = pa.int32()
_LONG = pa.int64()
_DOUBLE = pa.float64()
_TIMESTAMP = pa.timestamp("us")
_MATCH_FIELDS = {
    **dict.fromkeys(
        ["division", "match_date", "match_time", "home_team", "away_team"], _TEXT
    ),
    **dict.fromkeys(["fthg", "ftag"], _INT),
    **dict.fromkeys(["ftr", "b365h", "b365d", "b365a"], _TEXT),
}
SCHEMAS = {
    "raw_matches": {
        "match_id": _LONG,
        "source_file": _TEXT,
        **_MATCH_FIELDS,
        "home_shots": _INT,
        **dict.fromkeys(["bk2h", "bk2d", "bk2a"], _DOUBLE),
    },
    "match_updates": {
        "update_id": _LONG,
        "match_id": _LONG,
        "sent_at": _TIMESTAMP,
        **_MATCH_FIELDS,
    },
    "forecasts": {
        "forecast_id": _LONG,
        "model_name": _TEXT,
        "match_id": _LONG,
        "issued_at": _TIMESTAMP,
        **dict.fromkeys(["fold", "prediction"], _INT),
        **dict.fromkeys(["p_h", "p_d", "p_a"], _DOUBLE),
    },
    "events": {"event_id": _LONG, "ts": _TIMESTAMP, "user_id": _LONG, "value": _DOUBLE},
    "season_files": {
        "file_name": _TEXT,
        "fetched_at": _TIMESTAMP,
        "file_bytes": pa.binary(),
    },
    "file_downloads": {
        "download_id": _LONG,
        **dict.fromkeys(["season", "division"], _TEXT),
        "fetched_at": _TIMESTAMP,
        "file_bytes": pa.binary(),
    },
}

_FIRST_ID = 2**40
_START_DATE = datetime(2018, 6, 1)
_CLUBS = [f"Club {letter}" for letter in "ABCDEFGHIJ"] + [
    "club a",
    "Club A ",
    "Ñu, Upper",
    "",
]
_BAD_ODDS = [None, "", "n/a", "NaN", "5/2", "2,5", "0", "1e999", "2d"]
_UNUSUAL_ODDS = ["-4", " 2.5\t", "2.5e+00", ".5"]
_DIRTY_VALUES = {
    "division": [None, "", "e0", "Ü1", "Only once"],
    "match_date": [
        None,
        "",
        "TBC",
        "31/02/2022",
        " 1/2/19 ",
        "01/01/99",
        "3/4/0020",
        "3/4/202",
    ],
    "match_time": [None, "", "25:00", "24:00", "9:30", "9:3", " 15:00\n", "15:00:00"],
    "home_team": [None, "Newcomer"],
    "away_team": [None],
    "fthg": [None, -1, 2**31 - 1],
    "ftag": [None],
    "ftr": [None, "", "X", "h", " d\t", "\u00a0A", "HH", "D"],
    **dict.fromkeys(["b365h", "b365d", "b365a"], _BAD_ODDS + _UNUSUAL_ODDS),
    "bk2h": [None, NAN, INF, 0.0],
}


def match(
    match_id: int, day: int, home: str, away: str, score=(1, 0), **overrides
) -> dict:
    """Build a well-formed match row dated `day` days after 1 June 2018."""
    fthg, ftag = score or (None, None)
    return {
        "match_id": match_id,
        "source_file": "1819_E0.csv",
        "division": "E0",
        "match_date": f"{_START_DATE + timedelta(days=day):%d/%m/%Y}",
        "match_time": "15:00",
        "home_team": home,
        "away_team": away,
        "fthg": fthg,
        "ftag": ftag,
        "ftr": score and ("H" if fthg > ftag else "D" if fthg == ftag else "A"),
        "b365h": "2",
        "b365d": "4",
        "b365a": "4",
        **overrides,
    }


def to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, pa.schema(SCHEMAS[name]))


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            to_arrow_table(name, rows),
            output_dir / f"{name}.parquet",
            write_statistics=False,
        )
    return str(output_dir)


def _random_match(rng: random.Random, match_id: int, day: int) -> dict:
    home, away = (
        "Reserves" if rng.random() < 0.3 else rng.choice(_CLUBS) for _ in range(2)
    )
    score = None if rng.random() < 0.15 else (rng.randrange(4), rng.randrange(3))
    row = match(
        match_id, day, home, away, score, division=rng.choice(["E0", "SP1", "D1"])
    )
    row["source_file"] = f"{day // 365}_{row['division']}.csv"
    row |= {name: f"{rng.uniform(1.5, 6):.2f}" for name in ("b365h", "b365d", "b365a")}
    row |= {name: round(rng.uniform(1.5, 6), 2) for name in ("bk2h", "bk2d", "bk2a")}
    return row | {
        name: rng.choice(values)
        for name, values in _DIRTY_VALUES.items()
        if rng.random() < 0.04
    }


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    day_by_match_id = {_FIRST_ID + i: rng.randrange(0, 2400, 12) for i in range(760)}
    matches = [
        _random_match(rng, match_id, day)
        for match_id, day in list(day_by_match_id.items())[:700]
    ]
    # Add 12 duplicates of one match whose kickoff time doesn't exist in the test time zone.
    duplicate_match = match(
        0, 156, "Club B", "Reserves", match_time="0:30", division=None
    )
    matches += [
        duplicate_match | {"match_id": i, "fthg": 1 + (i == 3)} for i in range(12)
    ]

    def sample_match_id_and_timestamp() -> tuple[int, datetime]:
        match_id = _FIRST_ID + (700 if rng.random() < 0.3 else rng.randrange(640, 760))
        return match_id, _START_DATE + timedelta(
            days=day_by_match_id[match_id] + rng.randrange(-8, 3)
        )

    updates = []
    for update_id in range(240):
        match_id, sent_at = sample_match_id_and_timestamp()
        match_row = _random_match(rng, match_id, day_by_match_id[match_id])
        updates.append(match_row | {"update_id": update_id, "sent_at": sent_at})

    forecasts = []
    for forecast_id in range(900):
        match_id, issued_at = sample_match_id_and_timestamp()
        probs = [rng.choice([0.0, 1.0, 1.5, None, NAN, 0.3, 0.7]), 0.2, 0.1]
        probs = (
            probs if rng.random() < 0.3 else [rng.random() / 2, 0.25, rng.random() / 2]
        )
        forecasts.append(
            {
                "forecast_id": forecast_id,
                "model_name": rng.choice(
                    ["alpha", "Alpha", ' b, "c"\\ ', "é\r\nf", ""]
                ),
                "match_id": (
                    match_id if forecast_id % 2 else _FIRST_ID + rng.randrange(760)
                ),
                "issued_at": issued_at,
                "fold": rng.choice([0, 1, 2, None]),
                "prediction": rng.choice([0, 0, 0, 1, 2, 2, 3, None]),
                **dict(zip(["p_h", "p_d", "p_a"], probs)),
            }
        )
    forecast_without_probs = {
        "model_name": "silent",
        "match_id": 1,
        "issued_at": _START_DATE,
        "fold": 0,
    }
    forecasts.append(forecast_without_probs | {"forecast_id": 900, "prediction": 1})

    events = [
        {
            "event_id": rng.randrange(40),
            "ts": rng.choice(
                [None, *(_START_DATE + timedelta(hours=hour) for hour in range(12))]
            ),
            "user_id": rng.choice([1, 1, 1, 2, 3, None]),
            "value": rng.choice([None, NAN, INF, -INF, 0.5, 1.0, 7.25, -3.0]),
        }
        for _ in range(300)
    ]
    events += [{"event_id": 5, "ts": _START_DATE, "user_id": 1, "value": 2.0}] * 150
    return {
        "raw_matches": rng.sample(matches, len(matches)),
        "match_updates": updates + rng.sample(updates, 30),
        "forecasts": forecasts + rng.sample(forecasts, 60),
        "events": events,
    }


def make_labelled_points(n_rows: int, seed: int = 0) -> pd.DataFrame:
    """Generate points with noisy class labels that depend on `x`, `y` squared and the division."""
    rng = np.random.default_rng(seed)
    x, y = rng.normal(size=(2, n_rows)).round(2)
    division = rng.choice(8, n_rows, p=[0.4, 0.2, 0.1, 0.1, 0.1, 0.05, 0.04, 0.01])
    scores = np.stack(
        [x + 0.5, y**2 - 1.5 + 2 * (division % 3 == 2), -x]
    ) + rng.gumbel(size=(3, n_rows))
    division_names = np.array(["E0", "SP1", None, "D1", "F1", "", "é", "rare"], object)
    return pd.DataFrame(
        {
            "match_id": np.arange(n_rows),
            "x": x,
            "y": y,
            "x_plus_y": (x + y).round(2),
            "constant": 0.1,
            "division": division_names[division],
            "label": scores.argmax(axis=0).astype(np.int32),
        }
    )


POINT_FEATURES = ("x", "y", "x_plus_y", "constant")
