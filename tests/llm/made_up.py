"""Synthetic test documents and reference implementations for the operators."""

import re
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()

# Column names that collide with the operators' own columns or require quoting.
CLASHING_NAMES = (
    *(
        "row",
        "score",
        "Margin",
        "label",
        "quality",
        "toxic",
        "matches",
        "mentions",
        "number",
    ),
    *(
        "class_id",
        "digest",
        "text_hash",
        "stays",
        "word",
        "mask",
        "key",
        "count",
        "kind",
        "start",
    ),
    *(
        "shard",
        "slot",
        "row_number",
        "fingerprint",
        "token_ids",
        "n_tokens",
        "_salt",
        "_0",
        "a.b",
    ),
)


def generate_text(seed: int, n_words: int, line_words: int = 12) -> str:
    """Generate lines of random nonsense words."""
    rng = Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    lines = (" ".join(words[i : i + line_words]) for i in range(0, n_words, line_words))
    return "\n".join(f"{line.capitalize()}." for line in lines)


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def table(spark: SparkSession, rows, id_column: str = "doc_id") -> DataFrame:
    """Create a DataFrame from `(id, text)` rows."""
    ids, texts = list(zip(*rows)) or [(), ()]
    columns = {
        id_column: pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    return spark.createDataFrame(pa.table(columns))


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns(dict.fromkeys(CLASHING_NAMES, F.lit("mine")))


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, empty and very long texts, duplicates and boundary IDs."""
    return [
        (1, None),
        (2, ""),
        (3, " \n\t "),
        (4, "?!"),
        (5, generate_text(5, 30)),
        (5, generate_text(5, 30)),
        (None, generate_text(6, 30)),
        (None, None),
        (-(2**63), "Zwölf 猫 😀 é\x00"),
        (2**63 - 1, generate_text(7, 60_000)),
        (8, "x" * 100_000),
    ]


def shingle_set(text: str | None, n: int = 5) -> frozenset:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    shingles = (tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1)))
    return frozenset(shingles) if words else frozenset([text or ""])
