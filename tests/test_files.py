"""Tests for landing and reading season files. All file contents, valid or corrupt, are synthetic."""

import random
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from matchform import settings
from matchform.columns import CSV_COLUMNS, FILE_ROW_KEY
from matchform.sources import raw_folder, season_csv
from tests.brute_force import read_csv
from tests.comparing import assert_same_rows
from tests.made_up import write_tables

HEADER = "Div,Date,Time,HomeTeam,AwayTeam,FTHG,FTAG,FTR,B365H,B365D,B365A"
ROW = "E0,1/8/21,15:00,A,B,1,0,H,2,4,4"
FILE_TEXTS = {
    "2122_E0.csv": f"{HEADER}\n{ROW}\n\n{ROW}\n",
    "2223_SP1.csv": (
        '\r\n \t\r\nAwayTeam,Div,HomeTeam,Goals>2.5,,\r\nMálaga,,"A, ""B""\r\nC",NA,x,y,z'
    ),
    "2324_D1.csv": 'Div,Div,div,kickoff,a`b, FTR\nfirst,second, x ,n/a,"",None\n,,\nshort\n""\n',
    "2122_e0.csv": 'Home,Res,Div\nO"Neil,"a"b,"open\nto the end',
    "2425_I1_b.csv": HEADER,
    "empty.csv": "",
    "blank.csv": " \n" * 30,
    "_hidden é [1]: 100%2F/..x.csv": "Div\nodd name\n",
    "_b.csv": "Div\nunderscore\n",
    "._c=1.csv": "Div\ndot\n",
    "_d=1.csv": "Div\nlike a partition\n",
    "50%25 \\.csv": f"{' ' * 3_000}\n{'x' * 3_000},Div\n1,long header\n",
    "2122_F1.CSV": f"{HEADER}\n{ROW}\n",
    "notes.txt": "Checked by hand.\n",
}
CSV_FILES = {
    name: text.encode("latin-1")
    for name, text in FILE_TEXTS.items()
    if name.endswith(".csv")
}


def timestamp_at_hour(hour: int) -> datetime:
    return datetime(2024, 1, 1, hour)


def make_download(
    download_id: int, file_stem: str, fetched_hour: int, text: str | None
) -> dict:
    season, division = file_stem.split("_")
    file_fields = {
        "fetched_at": timestamp_at_hour(fetched_hour),
        "file_bytes": text and text.encode(),
    }
    return {
        "download_id": download_id,
        "season": season,
        "division": division,
        **file_fields,
    }


DOWNLOADS = [
    make_download(1, "2122_E0", 5, "Div\nsame hour\n"),
    make_download(2, "2122_E0", 5, "Div\nsame hour, later"),
    make_download(3, "2223_SP1", 4, "Div\nolder\n"),
    make_download(4, "2223_SP1", 9, None),
    make_download(5, "2324_D1", 8, ""),
    make_download(6, "2324_D1", 7, "Div\nsuperseded\n"),
    make_download(7, "2526_N1", 1, "FTR\nH\nA\n"),
]
LATEST_DOWNLOADS = {
    "2122_E0.csv": DOWNLOADS[1],
    "2324_D1.csv": DOWNLOADS[4],
    "2526_N1.csv": DOWNLOADS[6],
}
LATEST_DOWNLOAD_IDS = {
    name: download["download_id"] for name, download in LATEST_DOWNLOADS.items()
}
FINAL_FILES = CSV_FILES | {
    name: download["file_bytes"] or b"" for name, download in LATEST_DOWNLOADS.items()
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    season_files = [
        {
            "file_name": name,
            "fetched_at": timestamp_at_hour(5),
            "file_bytes": text.encode("latin-1"),
        }
        for name, text in FILE_TEXTS.items()
    ]
    output_dir = tmp_path_factory.mktemp("files")
    return write_tables(
        output_dir, {"season_files": season_files, "file_downloads": DOWNLOADS}
    )


def expected_records(
    contents: dict[str, bytes], headers=tuple(CSV_COLUMNS)
) -> list[tuple]:
    return [
        (name, row_no, *map(record.get, headers))
        for name, content in contents.items()
        for row_no, record in enumerate(read_csv(content)[1], 1)
    ]


def make_random_csv(rng: random.Random, n_tokens: int) -> bytes:
    tokens = [
        "a",
        "b",
        "é",
        " ",
        "NA",
        ",",
        ",",
        ',"',
        '",',
        '"',
        '""',
        "\n",
        "\n",
        "\r\n",
    ]
    header = rng.choice(["a,b,c\n", '\n"c",a\r\n', '"x\ny",b\n'])
    return "".join([header, *rng.choices(tokens, k=n_tokens)]).encode("latin-1")


@pytest.mark.parametrize(
    "piece_bytes, n_files, n_tokens", [(10**6, 150, 40), (64, 4, 500), (3, 4, 20)]
)
def test_fuzzed_csv_matches_reference_parser_regardless_of_split_size(
    spark, tmp_path, configure, piece_bytes, n_files, n_tokens
):
    configure(settings.FILE_PIECE_BYTES, piece_bytes)
    rng = random.Random(piece_bytes)
    contents = {f"{i} x.csv": make_random_csv(rng, n_tokens) for i in range(n_files)}
    contents |= {"blank.csv": b" \n" * 5, "tiny.csv": b"a\n1"}
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    file_splits = raw_folder.read_files(spark, str(tmp_path))
    records = season_csv.read_records(file_splits, {"a": "a", "b": "b"})
    actual = records.select(
        *FILE_ROW_KEY, "a", "b", F.col(season_csv.OTHER_FIELDS)["c"]
    )
    assert_same_rows(actual, expected_records(contents, "abc"))
    assert (file_splits.count() > len(contents)) == (piece_bytes < 100)
