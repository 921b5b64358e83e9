"""Inputs for the named queries and the pipeline: tables, vocabularies and a secret key."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.llm.byte_pairs import BytePairVocabulary
from matchform.llm.token_counts import UnigramVocabulary
from matchform.sources.tables import read_table

# Spark redacts settings with "secret" in their names from its logs.
SURROGATE_SECRET_CONF = "spark.matchform.surrogateSecret"
# Makes trial runs reproducible, but is public: anyone can use it to brute-force the real values.
_DEFAULT_PUBLIC_SECRET = "matchform-trial"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: `doc_id`, `text`, `source` and any other columns."""
    return read_table(spark, data_dir, "documents")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must be excluded from training: `item_id` and `text`."""
    return read_table(spark, data_dir, "benchmark")


def is_held_out() -> Column:
    """Return a predicate for the deterministic 20% holdout, whose labels are never trained on."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the 0/1 `quality` and `toxic` labels for a subset of the non-holdout documents."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def get_surrogate_key(spark: SparkSession) -> bytes:
    return spark.conf.get(SURROGATE_SECRET_CONF, _DEFAULT_PUBLIC_SECRET).encode()


def load_byte_pair_vocabulary(tokenizer_dir: str | None = None) -> BytePairVocabulary:
    return BytePairVocabulary.load(
        _get_tokenizer_path(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")
    )


def load_unigram_vocabulary(tokenizer_dir: str | None = None) -> UnigramVocabulary:
    return UnigramVocabulary.load(
        _get_tokenizer_path(tokenizer_dir, "piece_bpe_32k.model")
    )


def _get_tokenizer_path(tokenizer_dir: str | None, filename: str) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
