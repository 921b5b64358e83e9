import hashlib
import itertools
import struct
import sys

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from matchform.llm import byte_pairs, inputs, merging, queries
from matchform.llm.pretokens import PreTokens
from tests.llm.made_up import edge_case_rows, generate_text, table

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def vocabulary():
    return inputs.load_byte_pair_vocabulary()


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    ranks = vocabulary.ranks
    encoding = tiktoken.Encoding(
        "own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def test_pretokenizer_matches_regex_on_all_short_strings():
    texts = [
        "".join(t) for n in range(6) for t in itertools.product("'srel1! \n", repeat=n)
    ]
    pretokens = PreTokens.of(pa.array(texts))
    assert pa.ListArray.from_arrays(
        pretokens.offsets, pretokens.pieces
    ).to_pylist() == list(map(regex.compile(PATTERN).findall, texts))


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.text(st.characters(codec="utf-8") | st.sampled_from("' stdmvel\x1c\x85\xa0"))
    )
)
def test_encoding_matches_tiktoken_and_round_trips(vocabulary, expected_ids, texts):
    ids, _ = vocabulary.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(expected_ids, texts))
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_character_classes_match_tiktoken_across_unicode_planes(
    vocabulary, expected_ids
):
    code_points = itertools.chain(
        range(0, 0xD800, 3), range(0xE000, sys.maxunicode + 1, 37)
    )
    text = "".join(f"a{chr(code_point)}'s" for code_point in code_points)
    assert vocabulary.encode(pa.array([text]))[0].to_pylist() == [expected_ids(text)]


def test_full_cache_does_not_change_token_ids(vocabulary, expected_ids, monkeypatch):
    monkeypatch.setattr(merging, "_CACHE_BYTES", 20_000)
    for text in (generate_text(seed, 100) for seed in range(6)):
        assert vocabulary.encode(pa.array([text]))[0].to_pylist() == [
            expected_ids(text)
        ]


def test_query_returns_token_id_and_text_digests(
    spark, corpus_dir, corpus_texts, expected_ids
):
    rows = queries.byte_pair_round_trip(spark, corpus_dir).collect()
    assert len(rows) == len(corpus_texts)
    for row in rows:
        text = corpus_texts[row.doc_id]
        ids = expected_ids(text)
        assert row.n_tokens == len(ids)
        assert (
            row.ids_sha256
            == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        )
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_edge_case_rows_round_trip(odd_docs, no_docs, vocabulary, expected_ids):
    rows = byte_pairs.decode(
        byte_pairs.encode(odd_docs, vocabulary), vocabulary
    ).collect()
    assert [(row.doc_id, row.token_ids, row.decoded.decode()) for row in rows] == [
        (doc_id, expected_ids(text or ""), text or "")
        for doc_id, text in edge_case_rows()
    ]
    assert byte_pairs.round_trip(no_docs, vocabulary).collect() == []


def test_decodes_passage_selected_by_byte_offsets(spark, vocabulary):
    encoded = byte_pairs.encode(
        table(spark, [(1, "ab"), (2, "Größe zählt, oder?")]), vocabulary
    )
    start = len("Größe".encode())
    end = len("Größe zählt,".encode())
    passage = encoded.select(
        byte_pairs.tokens_between(F.lit(start), F.lit(end)).alias("token_ids")
    )
    decoded = byte_pairs.decode(passage, vocabulary).collect()
    assert [row.decoded.decode() for row in decoded] == ["", " zählt,"]


def test_unknown_ids_decode_to_null(spark, vocabulary):
    rows = [[[-1]], [[10**6]], [[None]], [None], [[vocabulary.ranks[b"a"]]]]
    decoded = byte_pairs.decode(
        spark.createDataFrame(rows, "token_ids array<int>"), vocabulary
    )
    assert [row.decoded for row in decoded.collect()] == [None, None, None, b"", b"a"]


def test_invalid_utf8_bytes_become_replacement_characters(spark, vocabulary):
    # The text deliberately contains invalid UTF-8.
    docs = spark.sql("SELECT 1L AS doc_id, cast(X'61FF62' AS string) AS text")
    assert byte_pairs.round_trip(docs, vocabulary).first().decoded.decode() == "a�b"
