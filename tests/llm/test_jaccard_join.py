from collections import Counter
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest

from matchform.llm import queries
from matchform.llm.components import find_component_roots
from matchform.llm.jaccard_join import JaccardJoin
from matchform.llm.shingles import Banding, hash_shingles
from tests.llm.made_up import (
    apply_random_edits,
    edge_case_rows,
    generate_text,
    shingle_set,
    table,
)


def roots_of(nodes, edges):
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def brute_force_edges(texts):
    shingle_sets = {doc_id: shingle_set(text) for doc_id, text in sorted(texts.items())}
    edges = {}
    for (a, set_a), (b, set_b) in combinations(shingle_sets.items(), 2):
        if 5 * min(len(set_a), len(set_b)) >= 4 * max(len(set_a), len(set_b)):
            overlap = len(set_a & set_b)
            if (jaccard := overlap / (len(set_a) + len(set_b) - overlap)) >= 0.8:
                edges[a, b] = jaccard
    return edges


def brute_force_clusters(texts):
    edges = brute_force_edges(texts)
    roots = roots_of(texts, edges)
    degrees = Counter(node for edge in edges for node in edge)
    exact_roots = roots_of(
        texts, [edge for edge, jaccard in edges.items() if jaccard == 1]
    )
    return sorted(
        (doc_id, roots[doc_id], degrees[doc_id], exact_roots[doc_id])
        for doc_id in texts
    )


@pytest.fixture(scope="module")
def texts():
    """Build exact duplicates, a dense near-threshold cluster, an edit chain and boilerplate."""
    chain = [generate_text(2, 200)]
    for step in range(25):
        chain.append(apply_random_edits(chain[-1], step, 3))
    corpus = [
        *[generate_text(1, 150)] * 150,
        generate_text(1, 150).upper().replace(".", " ;"),
        *(
            apply_random_edits(generate_text(1, 150), seed, 1 + seed % 4)
            for seed in range(120)
        ),
        *chain,
        *(
            f"{generate_text(seed, 60)} {generate_text(3, 60)}"
            for seed in range(100, 200)
        ),
        *("one two", "One, two!", "one two three", "?", "!", "", None),
    ]
    Random(0).shuffle(corpus)
    return dict(enumerate(corpus))


@pytest.mark.parametrize("join", [JaccardJoin(), JaccardJoin(block_documents=16)])
def test_clusters_and_degrees_match_brute_force(spark, texts, join):
    assert sorted(
        join.classes(table(spark, texts.items())).collect()
    ) == brute_force_clusters(texts)


def test_edges_between_distinct_shingle_sets_are_emitted_once(spark, texts):
    representatives = {row[3]: texts[row[3]] for row in brute_force_clusters(texts)}
    actual = (
        JaccardJoin(block_shingles=3_000).links(table(spark, texts.items())).collect()
    )
    assert sorted(actual) == [
        (*edge, j) for edge, j in brute_force_edges(representatives).items()
    ]


def test_query_matches_brute_force(spark, corpus_dir, corpus_texts):
    actual = queries.near_duplicate_classes(spark, corpus_dir).collect()
    assert sorted(actual) == brute_force_clusters(corpus_texts)


def test_deduplication_with_small_blocks_finds_all_clusters(spark, texts):
    deduped = JaccardJoin(block_documents=2).deduplicate(table(spark, texts.items()))
    cluster_ids = {cluster_id for _, cluster_id, *_ in brute_force_clusters(texts)}
    assert sorted(row.doc_id for row in deduped.collect()) == sorted(cluster_ids)


@pytest.fixture
def tile_sizes(monkeypatch):
    """Record the number of shingle sets in each tile compared during a test."""
    original_tiles, sizes = JaccardJoin._tiles, []

    def tiles_spy(*args):
        tiles = original_tiles(*args)
        sizes.extend(row["count"] for row in tiles.count().collect())
        return tiles

    monkeypatch.setattr(JaccardJoin, "_tiles", tiles_spy)
    return sizes


def test_dense_cluster_is_deduplicated_in_small_tiles_with_linear_work(
    spark, tile_sizes
):
    join = JaccardJoin(block_documents=50)
    docs = table(spark, [(n, f"{generate_text(1, 100)} page{n}") for n in range(600)])
    assert [row.doc_id for row in join.deduplicate(docs).collect()] == [0]
    assert max(tile_sizes) < 100 and sum(tile_sizes) <= 600 * join.banding.bands


def test_dense_cluster_edges_are_counted_with_linear_work(spark, tile_sizes):
    docs = table(
        spark, [(n, f"{generate_text(1, 100)} page{n % 2_000}") for n in range(2_500)]
    )
    actual = JaccardJoin(block_documents=50).classes(docs).collect()
    assert sorted(actual) == [(n, 0, 2_499, n % 2_000) for n in range(2_500)]
    assert max(tile_sizes) < 100 and sum(tile_sizes) <= 2 * 2_000


def test_banding_achieves_target_recall_at_threshold():
    assert Banding.for_recall(0.8, 0.9999, 192) == Banding(bands=31, rows=6)
    banding = Banding.for_recall(0.8, 0.9, 64)
    starts = [(200 * pair, 200 * pair + 10) for pair in range(2_000)]
    texts = [
        " ".join(map(str, range(start, start + 94)))
        for pair in starts
        for start in pair
    ]
    buckets = banding.buckets(hash_shingles(pa.array(texts)))
    observed_recall = (buckets[::2] == buckets[1::2]).any(axis=1).mean()
    assert observed_recall == pytest.approx(banding.recall(0.8), abs=0.02)
    with pytest.raises(ValueError, match="can't reach"):
        Banding.for_recall(0.1, 0.999, 8)


def test_deduplication_keeps_one_edge_case_row_per_cluster(spark, odd_docs, no_docs):
    same_id_docs = table(
        spark, [(9, generate_text(90, 20)), (9, generate_text(91, 20))]
    )
    docs = odd_docs.unionByName(same_id_docs, allowMissingColumns=True)
    deduped = JaccardJoin().deduplicate(docs)
    assert deduped.columns == docs.columns
    expected = Counter({doc_id for doc_id, _ in edge_case_rows()} - {2}) + Counter(
        [None, 9]
    )
    assert Counter(row.doc_id for row in deduped.collect()) == expected
    null_id_docs = JaccardJoin().classes(docs).filter("doc_id IS NULL")
    assert null_id_docs.collect() == [(None, None, 0, None)] * 2
    assert JaccardJoin().classes(no_docs).collect() == []


def test_connected_components_of_path_and_star_graphs(spark):
    path = Random(0).sample(range(1_000), 40)
    edges = [
        *zip(path, path[1:]),
        *((5_000, n) for n in range(2_000, 2_500)),
        (7_000, 7_000),
    ]
    roots = roots_of({node for edge in edges for node in edge}, edges)
    actual = find_component_roots(
        spark.createDataFrame(edges, "a long, b long")
    ).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )
