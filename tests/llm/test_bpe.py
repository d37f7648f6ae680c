import os

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from fundtally.llm import bpe, queries
from tests.compare import sort_rows, get_query_plan, rows
from tests.llm import corpora

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
EDGE_CASE_TEXTS = [
    "it's we'll 'S  two   spaces \n\n x\t y \u00a0 \u3000z é é  ",
    " 123 4.5e6 ½ ١٢ <|endoftext|> ?! ' s",
    " ",
    "a" * 20_001,
    " " * 3_000 + "x",
]


@pytest.fixture(scope="module")
def ranks():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the vocabularies")
    return queries.vocabulary()


def make_tiktoken_encoding(ranks, pattern=bpe.SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    merged=st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=12),
    word=st.text("ab", min_size=1, max_size=40),
)
def test_merges_match_tiktoken_for_any_vocabulary(merged, word):
    ranks = BYTE_RANKS | {
        token.encode(): rank for rank, token in enumerate(merged, start=256)
    }
    assert bpe.encode_word(word.encode(), ranks) == make_tiktoken_encoding(
        ranks, "[ab]+"
    ).encode_ordinary(word)


@settings(max_examples=500, deadline=None, database=None)
@given(
    texts=st.lists(
        st.text("  'stlA1.\n\u00a0\u00e9\u00bd\x1c@[", max_size=12), min_size=1
    )
)
def test_chunking_does_not_change_pretokenization(texts):
    chunks, _ = bpe._chunk_texts(pa.array(texts, pa.large_string()), bpe.SPLIT_PATTERN)
    words, _ = bpe._pretokenize(chunks, bpe.SPLIT_PATTERN)
    expected = [
        word.encode()
        for text in texts
        for word in regex.findall(bpe.SPLIT_PATTERN, text)
    ]
    assert words.to_pylist() == expected


def test_token_ids_match_tiktoken_and_round_trip(spark, ranks):
    docs = corpora.pairs(corpora.make_edge_case_documents()) + list(
        enumerate(EDGE_CASE_TEXTS, start=50)
    )
    docs_df = corpora.with_conflicting_columns(corpora.make_documents_df(spark, docs))
    result = bpe.decode(bpe.encode(docs_df, ranks, shard_bytes=20_000), ranks)
    encode = make_tiktoken_encoding(ranks).encode_ordinary
    expected = [
        (doc_id, encode(text or ""), (text or "").encode()) for doc_id, text in docs
    ]
    assert rows(result) == sort_rows(expected)
    assert (
        get_query_plan(result)
        .partition("== Initial Plan ==")[0]
        .count("MapInArrow pack")
        == 1
    )


def test_encodes_with_custom_pattern_and_large_token_ids(spark):
    ranks = BYTE_RANKS | {b"a ": 70_000, b"a b": 900_000}
    docs = [(1, "a b\na c"), (2, "")]
    result = bpe.encode(
        corpora.make_documents_df(spark, docs), ranks, pattern=r"[^\n]+|\n"
    )
    assert rows(result) == [(1, [900_000, 10, 70_000, 99]), (2, [])]


def test_encodes_corpus_of_only_null_and_empty_texts(spark):
    assert rows(
        bpe.encode(corpora.make_documents_df(spark, [(1, None), (2, "")]), BYTE_RANKS)
    ) == [(1, []), (2, [])]


def test_unknown_and_missing_ids_decode_to_null(spark):
    encoded = [
        (1, [104, 105]),
        (2, [104, 999]),
        (3, None),
        (4, []),
        (5, [None]),
        (6, [195]),
    ]
    result = bpe.decode(
        spark.createDataFrame(encoded, "n int, token_ids array<long>"), BYTE_RANKS
    )
    decoded = [text for _, text in rows(result, "n", "decoded")]
    assert decoded == [b"hi", None, None, b"", None, b"\xc3"]


def test_rejects_vocabulary_missing_single_byte_tokens():
    with pytest.raises(ValueError, match="single byte"):
        bpe.build_token_table({b"a": 0})
