import math

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import Unigram

from matchform.llm import queries, token_counts
from matchform.llm.token_counts import UnigramVocabulary, count_tokens
from tests.llm.made_up import edge_case_rows


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir):
    return UnigramVocabulary.load(tokenizer_dir / "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def expected_count(vocabulary):
    """Return a reference token counter that runs the Hugging Face Unigram model on the full text."""
    byte_fallback = [
        (f"<0x{byte:02X}>", vocabulary.unknown_score) for byte in range(256)
    ]
    model = Unigram(
        [("<unk>", 0.0), *vocabulary.scores.items(), *byte_fallback], 0, True
    )
    return lambda text: len(model.tokenize(" " + text)) if text else 0


def score_segmentations(word, vocabulary):
    """Yield the score and negated token count of every possible segmentation of a word."""
    if not word:
        yield 0.0, 0
    for end in range(1, len(word) + 1):
        candidates = (
            [(vocabulary.scores[word[:end]], 1)]
            if word[:end] in vocabulary.scores
            else []
        )
        candidates += (
            [(vocabulary.unknown_score, len(word[0].encode()))] if end == 1 else []
        )
        for score, count in candidates:
            yield from (
                (score + s, n - count)
                for s, n in score_segmentations(word[end:], vocabulary)
            )


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=3), st.integers(-4, -1).map(float)
    ),
    st.lists(st.text("abé", max_size=7), max_size=8),
)
def test_score_words_matches_brute_force_segmentation(scores, words):
    vocabulary = UnigramVocabulary(scores)
    actual = zip(*token_counts.score_words(pa.array(words, pa.string()), vocabulary))
    for word, (score, count) in zip(words, actual, strict=True):
        assert (score, -count) == max(score_segmentations(word, vocabulary))
        assert (score, count) == vocabulary.segment(word)


def test_piece_ranks_are_converted_to_probabilities(vocabulary):
    assert sum(map(math.exp, vocabulary.scores.values())) == pytest.approx(1)
    n_pre_tokens, n_tokens, _ = vocabulary.count(pa.array(["the cat sat", ""]))
    assert n_pre_tokens.tolist() == n_tokens.tolist() == [3, 0]


def test_shared_prefix_is_scored_once(vocabulary, monkeypatch):
    original_below = token_counts._Level.below
    level_sizes = []

    def spy_below(level, edges, vocabulary):
        level_sizes.append(len(edges))
        return original_below(level, edges, vocabulary)

    monkeypatch.setattr(token_counts._Level, "below", spy_below)
    vocabulary.count(pa.array(["tea team ten tea", "tea to"]))
    assert level_sizes == [1, 1, 2, 2, 1]


def test_unigram_token_counts_match_reference_tokenizers(
    spark, corpus_dir, corpus_texts, expected_count, tokenizer_dir
):
    rows = queries.unigram_token_counts(spark, corpus_dir).collect()
    counts = {row.doc_id: row.n_tokens for row in rows}
    assert counts == {
        doc_id: expected_count(text) for doc_id, text in corpus_texts.items()
    }
    bpe_tokenizer = sentencepiece.SentencePieceProcessor(
        str(tokenizer_dir / "piece_bpe_32k.model")
    )
    n_bpe_tokens = sum(
        map(len, bpe_tokenizer.encode(list(corpus_texts.values()), num_threads=1))
    )
    assert sum(counts.values()) == pytest.approx(n_bpe_tokens, rel=0.06)


def test_count_tokens_handles_edge_cases_and_empty_input(
    odd_docs, no_docs, vocabulary, expected_count
):
    actual = count_tokens(odd_docs, vocabulary).select("doc_id", "n_tokens").collect()
    assert actual == [
        (doc_id, expected_count(text)) for doc_id, text in edge_case_rows()
    ]
    assert count_tokens(no_docs, vocabulary).collect() == []
