"""Byte-level BPE encoding and decoding, without special tokens.

Each task pre-tokenizes its texts with vectorized operations, applies BPE merges once per distinct
pre-token, and maps the resulting ids back to each occurrence. No shuffle is required.
"""

import base64
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.llm.batches import map_texts
from matchform.llm.merging import PairMerger
from matchform.llm.pretokens import PreTokens
from matchform.llm.ragged import Ragged

_TOKENS_SCHEMA = "token_ids array<int>, token_starts array<int>"


class BytePairVocabulary:
    """A token-to-rank vocabulary. A token's rank is both its id and its merge priority."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self.ranks = ranks
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )
        self._lengths = pc.binary_length(self._tokens).fill_null(0).to_numpy()

    def __reduce__(self):
        return type(self), (self.ranks,)

    @classmethod
    def load(cls, path: str | Path) -> "BytePairVocabulary":
        """Load a rank file with one Base64 token and rank per line. Only the driver needs it."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    @cached_property
    def _merger(self) -> PairMerger:
        return PairMerger(self.ranks)

    def encode(self, texts: pa.StringArray) -> tuple[pa.ListArray, pa.ListArray]:
        """Return each text's token ids and the UTF-8 byte offset at which each token starts."""
        pretokens = PreTokens.of(texts)
        pieces = pretokens.pieces.cast(pa.binary()).dictionary_encode()
        ids_by_piece = self._merger.ids(pieces.dictionary).take(pieces.indices)
        ids = Ragged(
            ids_by_piece.values.to_numpy(),
            ids_by_piece.offsets.to_numpy()[pretokens.offsets],
        )
        byte_offsets = np.concatenate([[0], np.cumsum(self._lengths[ids.values])])
        starts = byte_offsets[:-1] - np.repeat(byte_offsets[ids.starts], ids.sizes)
        return ids.to_arrow(), Ragged(starts.astype(np.int32), ids.offsets).to_arrow()

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of ids to bytes, or to null if it contains a null or unknown id."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(in_range, flat_ids, None))
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        return pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), b"")


def _decode_slice(vocabulary: BytePairVocabulary, ids: pa.ListArray) -> list[pa.Array]:
    return [vocabulary.decode(ids)]


def _round_trip_slice(
    vocabulary: BytePairVocabulary, texts: pa.StringArray
) -> list[pa.Array]:
    ids, starts = vocabulary.encode(texts)
    buffers = 4 * ids.offsets.to_numpy(), ids.values.to_numpy().astype("<u4")
    packed_ids = pa.Array.from_buffers(
        pa.binary(), len(ids), [None, *map(pa.py_buffer, buffers)]
    )
    return [ids, starts, packed_ids, vocabulary.decode(ids)]


def encode(docs: DataFrame, vocabulary: BytePairVocabulary) -> DataFrame:
    """Tokenize each row, returning `doc_id`, `token_ids` and `token_starts` (UTF-8 byte offsets).

    Null or empty text produces no tokens, and duplicate rows produce identical tokens.
    """
    return map_texts(docs, vocabulary.encode, _TOKENS_SCHEMA, keep=["doc_id"])


def decode(encoded: DataFrame, vocabulary: BytePairVocabulary) -> DataFrame:
    """Decode `token_ids` into a `decoded` column: empty for a null list, null for an unknown id.

    The column is binary rather than string because a partial document may end mid-character.
    """
    ids = F.coalesce(F.col("token_ids"), F.array())
    return map_texts(
        encoded, partial(_decode_slice, vocabulary), "decoded binary", source=ids
    )


def tokens_between(start: Column, end: Column) -> Column:
    """Select the `token_ids` that start in the byte range [start, end), for partial decoding."""
    starts = F.col("token_starts")
    return F.filter("token_ids", lambda _, i: F.get(starts, i).between(start, end - 1))


def round_trip(docs: DataFrame, vocabulary: BytePairVocabulary) -> DataFrame:
    """Encode and decode in one pass so that every document's token ids can be verified.

    Also returns `packed_ids`, the ids in the little-endian 32-bit layout that loaders memory-map.
    """
    output_ddl = f"{_TOKENS_SCHEMA}, packed_ids binary, decoded binary"
    return map_texts(
        docs, partial(_round_trip_slice, vocabulary), output_ddl, keep=["doc_id"]
    )


def token_digests() -> list[Column]:
    """Return the token count and SHA-256 digests of the ids and decoded text from `round_trip`."""
    return [
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]
