"""Compression-based toxicity classifier.

One Zstandard dictionary is trained on ordinary text and another on toxic text. Each window of a
document is compressed twice: with the ordinary dictionary alone, and with the toxic dictionary
prepended to it, since even a toxic window consists mostly of ordinary words. The margin is based
on the bytes saved in the document's most toxic passage, and calibration sets the threshold.

Each word and its stems are first encoded as fixed-width hash codes. In raw text, a back-reference
to a short insult costs as much as it saves, and substrings match inside harmless words.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from matchform.llm.batches import iter_slices
from matchform.llm.characters import split_words
from matchform.llm.ragged import Ragged
from matchform.llm.shingles import Banding, mix64, hash_shingles, string_hashes
from matchform.llm.supervised import SampleLimit, TextClassifier, fit_classifier

# Minimum score for a document to be classified as toxic.
TOXICITY_THRESHOLD = 0.5

# A word is encoded as one 64-bit code per prefix length below, plus one for the full word.
_STEM_LETTERS = (4, 6)
WORD_BYTES = 8 * (len(_STEM_LETTERS) + 1)

_WINDOW_BYTES = 32 * WORD_BYTES
# Consecutive windows per passage. Scoring by passage keeps long documents from diluting toxicity.
_PASSAGE_WINDOWS = 8
_DICTIONARY_BYTES = 110 * 2**10
# Zstandard stores a block raw unless compression saves a few bytes. This padding ensures it does.
_TAIL_PADDING = bytes(48)

_MIN_ODDS_RATIO = 20
_MAX_EXPECTED_FALSE_POSITIVES = 1.0
_DEDUP_BANDING = Banding(bands=16, rows=2)


def encode_words(texts: pa.StringArray) -> Ragged:
    """Encode each text as one row per word, holding the codes of its stems and the full word."""
    codes, sizes = [], []
    for rows in iter_slices(texts):
        words = split_words(texts[rows])
        encoded = words.values.dictionary_encode()
        stems = (
            pc.utf8_slice_codeunits(encoded.dictionary, 0, n) for n in _STEM_LETTERS
        )
        hashes = np.column_stack([*map(string_hashes, (*stems, encoded.dictionary))])
        # Salt by column so that a short word, which equals its stems, still gets distinct codes.
        salted = mix64(hashes + np.arange(hashes.shape[1], dtype=np.uint64))
        codes.append(salted[encoded.indices.to_numpy()])
        sizes.append(pc.list_value_length(words).to_numpy())
    return Ragged.of_sizes(np.concatenate(codes), np.concatenate(sizes))


def _drop_near_duplicates(texts: pa.StringArray) -> pa.StringArray:
    """Drop near-duplicates, which would make one text's rare words look typical of the class."""
    seen, is_first = set(), []
    for rows in iter_slices(texts):
        for buckets in _DEDUP_BANDING.buckets(hash_shingles(texts[rows])).tolist():
            is_first.append(seen.isdisjoint(buckets))
            seen.update(buckets)
    return texts.filter(is_first)


def _distinct_codes_per_text(texts: Ragged, column: int) -> np.ndarray:
    """Return the codes in one column of the word encoding, deduplicated within each text."""
    return Ragged(texts.values[:, column], texts.offsets).distinct().values


def _select_discriminative_codes(
    toxic_codes: np.ndarray, ordinary_codes: np.ndarray
) -> np.ndarray:
    """Return the codes that are significantly overrepresented in toxic texts.

    A code's odds ratio must exceed `_MIN_ODDS_RATIO`. In addition, among codes at least as
    frequent, the number expected to be this skewed by chance (using the Chernoff bound) must not
    exceed `_MAX_EXPECTED_FALSE_POSITIVES`.
    """
    codes, n_total = np.unique(
        np.concatenate([toxic_codes, ordinary_codes]), return_counts=True
    )
    n_toxic = np.bincount(np.searchsorted(codes, toxic_codes), minlength=len(codes))
    n_ordinary = n_total - n_toxic
    base_rate = (len(toxic_codes) + 1) / (n_total.sum() + 2)
    log_likelihood_ratio = sum(
        count * np.log(np.maximum(count, 1) / (n_total * expected_rate))
        for count, expected_rate in ((n_toxic, base_rate), (n_ordinary, 1 - base_rate))
    )
    n_comparisons = len(n_total) - np.searchsorted(np.sort(n_total), n_total)
    has_high_odds = n_toxic * (1 - base_rate) > _MIN_ODDS_RATIO * n_ordinary * base_rate
    return codes[
        has_high_odds
        & (
            log_likelihood_ratio
            >= np.log(n_comparisons / _MAX_EXPECTED_FALSE_POSITIVES)
        )
    ]


def _extract_toxic_words(toxic: Ragged, ordinary: Ragged) -> bytes:
    """Return the unique codes that distinguish toxic texts from ordinary ones, as bytes.

    Labels apply to whole documents, in which only a few words may be toxic. A dictionary trained
    on the full text would only relearn the general vocabulary.
    """
    columns = range(toxic.values.shape[1])
    discriminative = [
        _select_discriminative_codes(
            _distinct_codes_per_text(toxic, i), _distinct_codes_per_text(ordinary, i)
        )
        for i in columns
    ]
    codes = pa.array(toxic.values.ravel())
    selected = codes.filter(pc.is_in(codes, pa.array(np.concatenate(discriminative))))
    return selected.unique().to_numpy().tobytes()


def _train_dictionary(text: bytes) -> bytes:
    """Train a Zstandard dictionary of the text's most frequent segments.

    The trainer needs multiple samples and far more input than the dictionary size. Short texts
    are therefore repeated and use long segments, which split fewer words.
    """
    if len(text) <= _DICTIONARY_BYTES:
        samples = [text.ljust(256)] * 8
        segment_size = max(len(text), 256)
    else:
        samples = [text[start : start + 4096] for start in range(0, len(text), 4096)]
        segment_size = 64
    dict_size = min(max(len(text), 256), _DICTIONARY_BYTES) + 512
    return zstandard.train_dictionary(
        dict_size, samples, k=segment_size, d=6, split_point=1.0
    ).as_bytes()


def _make_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor with a five-byte minimum match and dictionary-independent literal cost."""
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        window_log=18,
        hash_log=18,
        chain_log=18,
        search_log=4,
        min_match=5,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def split_windows(text: bytes) -> list[bytes]:
    """Split an encoded text into windows at word boundaries. Empty text yields one window."""
    return [
        text[start : start + _WINDOW_BYTES]
        for start in range(0, max(len(text), 1), _WINDOW_BYTES)
    ]


@dataclass(frozen=True)
class CompressionModel:
    toxic_dictionary: bytes
    ordinary_dictionary: bytes

    def __reduce__(self):
        return type(self), (self.toxic_dictionary, self.ordinary_dictionary)

    @classmethod
    def fit(cls, texts: pa.StringArray, labels: np.ndarray) -> "CompressionModel":
        toxic = encode_words(_drop_near_duplicates(texts.filter(labels)))
        ordinary = encode_words(texts.filter(~labels))
        return cls(
            _train_dictionary(_extract_toxic_words(toxic, ordinary)),
            _train_dictionary(ordinary.values.tobytes()),
        )

    @cached_property
    def _compressors(self) -> tuple[zstandard.ZstdCompressor, zstandard.ZstdCompressor]:
        ordinary = self.ordinary_dictionary
        return _make_compressor(ordinary), _make_compressor(
            self.toxic_dictionary + ordinary
        )

    def savings(self, text: bytes) -> np.ndarray:
        """Return the bytes saved per window by adding the toxic dictionary."""
        blocks = [window + _TAIL_PADDING for window in split_windows(text)]
        ordinary_sizes, toxic_sizes = (
            np.fromiter(
                map(len, map(compressor.compress, blocks)), np.int64, len(blocks)
            )
            for compressor in self._compressors
        )
        return ordinary_sizes - toxic_sizes

    def margins(self, texts: pa.StringArray) -> np.ndarray:
        """Return log1p of the bytes saved per 1,000 in each text's most toxic passage."""
        rates = []
        for text in encode_words(texts):
            savings = self.savings(text.tobytes()).clip(min=0)
            kernel = np.ones(min(len(savings), _PASSAGE_WINDOWS))
            max_savings = np.convolve(savings, kernel, "valid").max()
            rates.append(max_savings / (len(kernel) + 2) / _WINDOW_BYTES)
        return np.log1p(1000 * np.array(rates))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    bound: SampleLimit = SampleLimit(),
) -> TextClassifier:
    """Train a toxicity classifier (1 = toxic), with dictionaries from a sample limited by `bound`.

    Case and punctuation are ignored. See `fit_classifier` for how invalid labels are handled.
    With no labels, no text is classified as toxic.
    """
    return fit_classifier(docs, labels, label, CompressionModel.fit, bound, usual=0)
