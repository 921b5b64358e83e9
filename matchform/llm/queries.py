"""Named queries that apply each operator to the full `documents` table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.llm import inputs
from matchform.llm.byte_pairs import round_trip, token_digests
from matchform.llm.decontamination import ContainmentSearch
from matchform.llm.jaccard_join import JaccardJoin
from matchform.llm.quality import QUALITY_THRESHOLD, fit_quality
from matchform.llm.sharding import assign_shards
from matchform.llm.surrogates import replace_entities
from matchform.llm.texts import text_or_empty
from matchform.llm.token_counts import count_tokens
from matchform.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity

N_SHARDS = 16


def _format_spans(findings: Column) -> Column:
    spans = F.transform(findings, lambda f: F.concat_ws(":", f.kind, f.start, f.end))
    return F.concat_ws(",", spans)


def _apply_threshold(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scores.select(
        "doc_id", inputs.is_held_out().alias("held_out"), "score", predicted
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its IDs and decoded text."""
    vocabulary = inputs.load_byte_pair_vocabulary(tokenizer_dir)
    encoded_df = round_trip(inputs.read_documents(spark, data_dir), vocabulary)
    return encoded_df.select("doc_id", *token_digests())


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it passes the filter."""
    docs = inputs.read_documents(spark, data_dir)
    classifier = fit_quality(docs, inputs.read_training_labels(spark, data_dir))
    return _apply_threshold(classifier.score(docs), QUALITY_THRESHOLD)


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, CRC and position in 16 shuffled shards of equal row counts."""
    metadata_df = inputs.read_documents(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("bigint") + 1).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
    )
    return assign_shards(
        metadata_df, N_SHARDS, tie_breakers=["size", "text_crc32"]
    ).select(
        *metadata_df.columns,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, along with their spans."""
    replaced_df = replace_entities(
        inputs.read_documents(spark, data_dir), inputs.get_surrogate_key(spark)
    )
    return replaced_df.select(
        "doc_id", "text", F.size("entities").alias("n_entities"), "entities"
    )


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count under a 32,000-piece unigram model."""
    vocabulary = inputs.load_unigram_vocabulary(tokenizer_dir)
    return count_tokens(inputs.read_documents(spark, data_dir), vocabulary)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic and whether it is classified as toxic."""
    docs = inputs.read_documents(spark, data_dir)
    classifier = fit_toxicity(docs, inputs.read_training_labels(spark, data_dir))
    return _apply_threshold(classifier.score(docs), TOXICITY_THRESHOLD)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and its link count."""
    return JaccardJoin().classes(inputs.read_documents(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain `benchmark` items and list the matching items."""
    benchmark_df = inputs.read_benchmark(spark, data_dir)
    matches_df = ContainmentSearch().mark(
        inputs.read_documents(spark, data_dir), benchmark_df
    )
    return matches_df.select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.size("matches").alias("n_items"),
        F.coalesce(F.array_max("matches.containment"), F.lit(0.0)).alias(
            "max_containment"
        ),
        "matches",
    )
