from random import Random

import pyarrow.parquet as pq
import pytest

from matchform.llm import queries
from matchform.llm.decontamination import ContainmentSearch
from tests.llm.made_up import (
    apply_random_edits,
    generate_text,
    shingle_set,
    table,
    with_clashing_columns,
)


def brute_force_matches(texts, items, threshold=0.8):
    items = {item_id: shingle_set(text) for item_id, text in sorted(items.items())}
    matches = {}
    for doc_id, text in texts.items():
        shingles = shingle_set(text)
        scores = (
            (item_id, len(item & shingles) / len(item))
            for item_id, item in items.items()
        )
        matches[doc_id] = [match for match in scores if match[1] >= threshold]
    return matches


@pytest.fixture(scope="module")
def items():
    sizes = [5, 6, 8, 13, 14, 20, 21, 37, 60, 130, 400, 1_500]
    return {
        n: generate_text(1_000 + n, size, line_words=10**6)
        for n, size in enumerate(sizes)
    }


@pytest.fixture(scope="module")
def texts(items):
    """Embed complete, edited, truncated or split items in up to 30,000 words of filler text."""
    rng = Random(0)
    corpus = [generate_text(seed, 200) for seed in range(50)]
    for item in items.values():
        words = item.split(" ")
        middle = len(words) // 2
        split_item = " ".join(
            [*words[middle - 2 :], generate_text(60, 900), *words[: middle + 2]]
        )
        truncated = [
            " ".join(words[: int(fraction * len(words))])
            for fraction in (0.5, 0.8, 0.87)
        ]
        for variant in (
            item.upper(),
            apply_random_edits(item, 1, 1),
            apply_random_edits(item, 2, 3),
            split_item,
            *truncated,
        ):
            prefix, suffix = (
                generate_text(rng.random(), rng.choice([0, 7, 300])) for _ in "ab"
            )
            corpus.append(f"{prefix} {variant} {suffix}")
    return dict(
        enumerate([*corpus, " ".join([generate_text(70, 30_000), *items.values()])])
    )


@pytest.mark.parametrize(
    "search",
    [
        ContainmentSearch(),
        ContainmentSearch(threshold=0.4),
        ContainmentSearch(block_bytes=9_000),
    ],
)
def test_containment_search_matches_brute_force(spark, texts, items, search):
    actual = search.mark(
        table(spark, texts.items()), table(spark, items.items(), "item_id")
    )
    assert dict(actual.collect()) == brute_force_matches(texts, items, search.threshold)


def test_query_finds_all_contaminated_documents(spark, corpus_dir, corpus_texts):
    benchmark = pq.read_table(f"{corpus_dir}/benchmark.parquet").to_pydict()
    expected = brute_force_matches(
        corpus_texts, dict(zip(benchmark["item_id"], benchmark["text"]))
    )
    rows = queries.benchmark_contamination(spark, corpus_dir).collect()
    assert {row.doc_id: row.matches for row in rows} == expected
    assert (
        0 < sum(row.contaminated for row in rows) == sum(map(bool, expected.values()))
    )


def test_handles_edge_case_documents_and_benchmark_items(spark, odd_docs, no_docs):
    two_words = " ".join(generate_text(7, 60_000).split(" ")[:2])
    items = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, two_words),
        (None, generate_text(6, 30)),
    ]
    benchmark = with_clashing_columns(
        table(spark, items + [(5, generate_text(5, 30))] * 2, "item_id")
    )
    search = ContainmentSearch()
    flagged = [
        tuple(row) for row in search.mark(odd_docs, benchmark).collect() if row.matches
    ]
    assert flagged == [(5, [(5, 1.0)]), (5, [(5, 1.0)]), (None, [(None, 1.0)])]
    clean = [
        row
        for row in odd_docs.collect()
        if row.text not in (generate_text(5, 30), generate_text(6, 30))
    ]
    assert search.drop_contaminated(odd_docs, benchmark).collect() == clean
    empty_benchmark = table(spark, [], "item_id")
    assert (
        search.drop_contaminated(odd_docs, empty_benchmark).collect()
        == odd_docs.collect()
    )
    assert search.mark(no_docs, benchmark).collect() == []
