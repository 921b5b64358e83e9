import hashlib
from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from matchform.llm import inputs
from matchform.llm.entities import EntityDetector
from matchform.sources.scratch import materialize
from tests.llm.made_up import with_clashing_columns
from tests.llm.test_decontamination import brute_force_matches
from tests.llm.test_jaccard_join import brute_force_clusters


def stage_outputs(spark, docs, data_dir):
    """Collect each stage's output, asserting that all but the last stage preserve the schema."""
    results, input_dtypes = [], docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, data_dir))
        results.append(docs.collect())
    return results


def test_each_stage_processes_previous_stage_output(spark, corpus_dir):
    *outputs, tokens = stage_outputs(
        spark, inputs.read_documents(spark, corpus_dir), corpus_dir
    )
    filtered, deduped, clean, masked = (
        {row.doc_id: row.text for row in rows} for rows in outputs
    )
    labels = pq.read_table(f"{corpus_dir}/labels.parquet").to_pylist()
    assert sum(
        (row["doc_id"] in filtered) != row["quality"] for row in labels
    ) <= 0.01 * len(labels)
    assert (
        deduped
        == {row[1]: filtered[row[1]] for row in brute_force_clusters(filtered)}
        != filtered
    )
    benchmark = pq.read_table(f"{corpus_dir}/benchmark.parquet").to_pydict()
    matches = brute_force_matches(
        deduped, dict(zip(benchmark["item_id"], benchmark["text"]))
    )
    assert (
        clean
        == {doc_id: deduped[doc_id] for doc_id in deduped if not matches[doc_id]}
        != deduped
    )
    changed = {doc_id: text != clean[doc_id] for doc_id, text in masked.items()}
    assert changed == {
        doc_id: bool(EntityDetector().mentions(text)) for doc_id, text in clean.items()
    }
    assert all(row.n_chars == len(row.text) for row in outputs[-1])
    assert {row.doc_id: row.decoded_sha256 for row in tokens} == {
        doc_id: hashlib.sha256(text.encode()).hexdigest()
        for doc_id, text in masked.items()
    }


def test_all_stages_handle_edge_case_rows(spark, sample_dir, odd_docs):
    docs = with_clashing_columns(
        inputs.read_documents(spark, sample_dir).filter("doc_id > 9")
    )
    docs = docs.unionByName(odd_docs, allowMissingColumns=True)
    *_, clean, masked, tokens = stage_outputs(spark, docs, sample_dir)
    id_counts = [
        Counter(row.doc_id for row in rows) for rows in (clean, masked, tokens)
    ]
    assert id_counts[0] == id_counts[1] == id_counts[2] and len(tokens) > 100
    assert all(
        count == 1 for doc_id, count in id_counts[0].items() if doc_id is not None
    )


def test_empty_corpus_produces_no_tokens(spark, sample_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        empty = pq.read_table(f"{sample_dir}/{name}.parquet").slice(0, 0)
        pq.write_table(empty, tmp_path / f"{name}.parquet")
    tokens = corpus_pipeline.run(spark, str(tmp_path))
    assert tokens.columns[:2] == ["doc_id", "n_tokens"] and tokens.collect() == []
