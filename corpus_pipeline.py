"""Convert raw documents to training tokens: `spark-submit corpus_pipeline.py DATA_DIR OUTPUT`.

Each stage reads the previous stage's output and is materialized before the next one starts.
DATA_DIR contains the `documents`, `labels` and `benchmark` tables. See the operator docstrings for
null and duplicate handling. Empty input produces empty output, and every stage except the last
preserves its input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from matchform.llm import inputs
from matchform.llm.byte_pairs import round_trip, token_digests
from matchform.llm.decontamination import ContainmentSearch
from matchform.llm.jaccard_join import JaccardJoin
from matchform.llm.quality import QUALITY_THRESHOLD, fit_quality
from matchform.llm.surrogates import replace_entities
from matchform.session import build_session
from matchform.sources.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on `labels`. Null text is scored as empty."""
    classifier = fit_quality(
        inputs.read_documents(spark, sf_dir), inputs.read_training_labels(spark, sf_dir)
    )
    return classifier.keep(docs, lowest=QUALITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id per group and all null-id rows."""
    return JaccardJoin().deduplicate(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null or empty text never matches."""
    return ContainmentSearch().drop_contaminated(
        docs, inputs.read_benchmark(spark, sf_dir)
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values. All rows are kept; rows without PII are unchanged."""
    return replace_entities(docs, inputs.get_surrogate_key(spark), spans=None)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids per row (empty for null text), with digests of the ids and decoded text."""
    encoded = round_trip(docs, inputs.load_byte_pair_vocabulary())
    return encoded.select("doc_id", *token_digests(), "token_ids")


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pii", replace_personal_data),
    ("byte_pair_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the tokenized output."""
    docs = inputs.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument("data_dir", help="the folder of the input tables")
    parser.add_argument("output", help="a new folder for the tokens, as Parquet")
    options = parser.parse_args()
    run(build_session("corpus-pipeline"), options.data_dir).write.parquet(
        options.output
    )


if __name__ == "__main__":
    main()
