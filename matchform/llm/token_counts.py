"""Count tokens in the Viterbi segmentation of a unigram language model (Kudo, 2018).

The best score of a prefix is independent of what follows it. Each task therefore inserts the
distinct pre-tokens of a slice of texts into a trie. A node's forward score and token count are
computed once from its ancestors and reused by all pre-tokens with that prefix. The trie is built
level by level with vectorized operations, and a pre-token's count is read from its terminal
node. Tokens are never materialized, and no shuffle is needed.
"""

import math
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from matchform.llm.batches import map_texts
from matchform.llm.characters import Characters
from matchform.llm.ragged import Ragged

# SentencePiece's space symbol, and its unknown-character penalty relative to the lowest score.
_SPACE_MARKER = "▁"
_UNKNOWN_PENALTY = 10.0
# The first code points that take two, three and four bytes in UTF-8.
_UTF8_STEPS = (0x80, 0x800, 0x10000)

# A trie edge is packed into one integer: parent * _EDGE_BASE + code point.
_EDGE_BASE = 2**21
_NO_MATCH = -1
# Deeper levels have too few nodes to vectorize, so longer pre-tokens are segmented individually.
_TRIE_DEPTH = 48


class UnigramVocabulary:
    """Pieces and their log probabilities, with byte fallback for unknown characters."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.unknown_score = min(scores.values(), default=0.0) - _UNKNOWN_PENALTY
        prefixes = sorted(
            {"", *(piece[: n + 1] for piece in scores for n in range(len(piece)))}
        )
        self._matches = {prefix: prefix_id for prefix_id, prefix in enumerate(prefixes)}
        edges = (
            self._matches[prefix[:-1]] * _EDGE_BASE + ord(prefix[-1])
            for prefix in prefixes[1:]
        )
        self._edges = pd.Index([_NO_MATCH, *edges])
        self.match_scores = np.array(
            [scores.get(prefix, -np.inf) for prefix in [*prefixes, None]]
        )

    @classmethod
    def load(cls, path: str | Path) -> "UnigramVocabulary":
        """Load the non-special pieces of a SentencePiece model. Executors don't need the file.

        A BPE model's scores are integer ranks, so its pieces are assigned Zipf probabilities
        based on their position in the file. The distribution is flattened so that one piece is
        more likely than any two pieces replacing it, which mimics BPE merging.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=str(path))
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = [
            n
            for n in range(len(model))
            if not any(check(n) for check in special_checks)
        ]
        scores = np.array([model.get_score(n) for n in ids])
        if np.all(scores == scores.round()):
            weights = 1 / (np.arange(len(ids)) + math.sqrt(len(ids)))
            scores = np.log(weights / weights.sum())
        pieces = (model.id_to_piece(n).replace(_SPACE_MARKER, " ") for n in ids)
        return cls(dict(zip(pieces, scores.tolist(), strict=True)))

    def extend(self, prefix_ids: np.ndarray, code_points: np.ndarray) -> np.ndarray:
        """Return the id of each piece prefix extended by one character. 0 is the empty prefix."""
        return self._edges.get_indexer(prefix_ids * _EDGE_BASE + code_points)

    def segment(self, word: str) -> tuple[float, int]:
        """Return the best score and token count of one pre-token, in time linear in its length."""
        best = [(0.0, 0)] + [(-math.inf, 0)] * len(word)
        for start, character in enumerate(word):
            (score, neg_count), end = best[start], start + 1
            byte_fallback = score + self.unknown_score, neg_count - len(
                character.encode()
            )
            best[end] = max(best[end], byte_fallback)
            while end <= len(word) and (piece := word[start:end]) in self._matches:
                best[end] = max(
                    best[end],
                    (score + self.scores.get(piece, -math.inf), neg_count - 1),
                )
                end += 1
        return best[-1][0], -best[-1][1]

    def count(self, texts: pa.StringArray) -> list[np.ndarray]:
        """Return each text's pre-token count, token count and log probability."""
        pre_tokens = pre_tokenize(texts)
        encoded = pre_tokens.values.dictionary_encode()
        offsets = pre_tokens.offsets.to_numpy()
        scores, counts = score_words(encoded.dictionary, self)
        per_text = (
            Ragged(array[encoded.indices.to_numpy()], offsets)
            for array in (counts, scores)
        )
        return [np.diff(offsets), *(values.sums() for values in per_text)]


def pre_tokenize(texts: pa.StringArray) -> pa.ListArray:
    """Split each text into words with their leading spaces. Pieces never cross these boundaries.

    As in SentencePiece, an extra space is prepended to non-empty texts.
    """
    prefixed = pc.binary_join_element_wise(
        "", pc.replace_substring(texts, _SPACE_MARKER, " "), " "
    )
    chars = Characters.of(pc.if_else(pc.equal(texts, ""), texts, prefixed))
    is_space = chars.codes == ord(" ")
    is_space[chars.separators] = False
    is_word_start = is_space & ~np.roll(is_space, 1)
    is_boundary = is_word_start.copy()
    is_boundary[chars.separators] = True
    words = chars.cut(np.flatnonzero(is_boundary)).filter(is_word_start[is_boundary])
    return pa.ListArray.from_arrays(
        chars.text_offsets(np.flatnonzero(is_word_start)), words
    )


@dataclass(frozen=True)
class _Level:
    """The trie nodes at one depth, one per row. Column `k` describes the ancestor `k` levels up.

    The arrays hold that ancestor's forward score and token count, and the id of the piece prefix
    matched by the characters after it. Column 0 is the node itself.
    """

    matches: np.ndarray
    scores: np.ndarray
    counts: np.ndarray

    def below(self, edges: np.ndarray, vocabulary: UnigramVocabulary) -> "_Level":
        parents, code_points = np.divmod(edges, _EDGE_BASE)
        matches, scores, counts = (
            array.take(parents, axis=0) for array in vars(self).values()
        )
        best_scores = scores[:, 0] + vocabulary.unknown_score
        best_counts = (
            counts[:, 0] + 1 + np.searchsorted(_UTF8_STEPS, code_points, "right")
        )
        lookback = 0
        for k in range(matches.shape[1]):
            nodes = np.flatnonzero(matches[:, k] != _NO_MATCH)
            matches[nodes, k] = prefix_ids = vocabulary.extend(
                matches[nodes, k], code_points[nodes]
            )
            score = scores[nodes, k] + vocabulary.match_scores[prefix_ids]
            count = counts[nodes, k]
            is_better = (score > best_scores[nodes]) | (
                (score == best_scores[nodes]) & (count < best_counts[nodes])
            )
            best_scores[nodes[is_better]], best_counts[nodes[is_better]] = (
                score[is_better],
                count[is_better] + 1,
            )
            lookback = k + 1 if np.any(prefix_ids != _NO_MATCH) else lookback
        columns = zip(
            (np.zeros_like(code_points), best_scores, best_counts),
            (matches, scores, counts),
            strict=True,
        )
        return _Level(
            *(
                np.column_stack([current, ancestors[:, :lookback]])
                for current, ancestors in columns
            )
        )


def score_words(
    words: pa.StringArray, vocabulary: UnigramVocabulary
) -> tuple[np.ndarray, ...]:
    """Insert words into a trie and return the score and token count at each terminal node."""
    chars = Characters.of(words)
    lengths = pc.utf8_length(words).to_numpy()
    starts = chars.separators - lengths
    scores = np.zeros(len(words))
    counts = np.zeros(len(words), np.int64)
    for i in np.flatnonzero(lengths > _TRIE_DEPTH):
        scores[i], counts[i] = vocabulary.segment(words[i].as_py())

    level = _Level(*(np.zeros((1, 1), dtype) for dtype in (np.int64, float, np.int64)))
    active = np.flatnonzero((lengths > 0) & (lengths <= _TRIE_DEPTH))
    nodes = np.zeros(len(active), np.int64)
    for depth in range(lengths[active].max(initial=0)):
        nodes, edges = pd.factorize(
            nodes * _EDGE_BASE + chars.codes[starts[active] + depth]
        )
        level = level.below(edges, vocabulary)
        is_terminal = lengths[active] == depth + 1
        scores[active[is_terminal]] = level.scores[nodes[is_terminal], 0]
        counts[active[is_terminal]] = level.counts[nodes[is_terminal], 0]
        active = active[~is_terminal]
        nodes = nodes[~is_terminal]
    return scores, counts


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Return `doc_id`, `n_pre_tokens`, `n_tokens` and `log_prob` for each row's best segmentation.

    Ties are broken by the fewest tokens. Null or empty text yields zero for all three metrics,
    and duplicate rows get the same counts. Texts are not normalized.
    """
    schema = "n_pre_tokens bigint, n_tokens bigint, log_prob double"
    return map_texts(docs, vocabulary.count, schema, keep=["doc_id"])
