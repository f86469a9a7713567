"""Tests for Simple-8b encoding, token files and byte-level BPE, using round trips and reference tokenizers."""

import base64
import hashlib
import zlib
from pathlib import Path

import numpy as np
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quotemill.llm import queries, simple8b
from quotemill.llm.byte_bpe import (
    SPLIT_PATTERN,
    BytePairCodec,
    split_at_safe_boundaries,
)
from quotemill.llm.token_files import read_token_files, write_token_files
from quotemill.llm.word_tokenizer import WordTokenizer
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_input_preserved,
    make_corpus,
    make_edge_case_corpus,
)

token_id_runs = st.lists(
    st.tuples(
        st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1)),
        st.sampled_from([1, 1, 2, 7, 130]),
    ),
    max_size=30,
)


@pytest.fixture(scope="module")
def word_ids():
    reference_tokenizer = Tokenizer.from_file(
        queries.vocabulary_path(queries.WORD_BPE_VOCABULARY)
    )
    return lambda text: np.array(
        [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 1],
        "<u4",
    )


@pytest.fixture(scope="module")
def byte_ids():
    lines = (
        Path(queries.vocabulary_path(queries.BYTE_BPE_RANKS)).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    reference_tokenizer = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(reference_tokenizer.encode_ordinary(text or ""), "<u4")


@pytest.fixture(scope="module")
def codec(spark):
    return BytePairCodec(
        spark, queries.vocabulary_path(queries.BYTE_BPE_RANKS), chunk_chars=7
    )


def read_document_texts(spark, data_dir):
    return [
        row.text
        for row in queries.read_table(spark, data_dir, "documents")
        .orderBy("doc_id")
        .collect()
    ]


@settings(deadline=None, database=None)
@given(token_id_runs, st.sampled_from([1, 5, 256]), st.sampled_from([3, 15, 60]))
def test_simple8b_round_trips_full_array_and_single_block(
    runs, block_size, max_slot_bits
):
    ids = np.array([value for value, count in runs for _ in range(count)], np.uint32)
    packed = simple8b.encode(ids, block_size, max_slot_bits)
    assert packed.decode().tolist() == ids.tolist()
    if len(ids):
        block = len(ids) // 2 // block_size
        assert (
            packed.decode(block, block + 1).tolist()
            == ids[block * block_size :][:block_size].tolist()
        )


@pytest.mark.parametrize("selector", range(16))
def test_each_selector_packs_its_slots_into_one_word(selector):
    max_id = min(max(2 ** int(simple8b.BITS_PER_SLOT[selector]) - 2, 0), 2**32 - 1)
    packed = simple8b.encode(
        np.full(simple8b.SLOTS_PER_WORD[selector], max_id, np.uint32), max_slot_bits=60
    )
    assert (packed.words >> 60).tolist() == [selector]


def test_large_id_is_escaped_instead_of_widening_slots():
    packed = simple8b.encode(np.array([*[5] * 9, 49_000, *[5] * 10], np.uint32))
    assert (len(packed.words), packed.escapes.tolist()) == (1, [49_000])


def test_token_file_query_matches_reference_tokenizer(spark, small_dir, word_ids):
    expected, offset = [], 0
    for ids in map(word_ids, read_document_texts(spark, small_dir)):
        expected.append((offset, len(ids), zlib.crc32(ids.tobytes())))
        offset += len(ids)
    assert [
        row[1:]
        for row in queries.token_file_round_trip(spark, small_dir)
        .orderBy("doc_id")
        .collect()
    ] == expected


def test_edge_case_rows_are_written_in_order_across_files(spark, word_ids, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    documents = make_edge_case_corpus(session)
    tokenizer = WordTokenizer(
        session, queries.vocabulary_path(queries.WORD_BPE_VOCABULARY)
    )
    write_token_files(documents, str(tmp_path), tokenizer, end_id=1)
    assert len(list(tmp_path.glob("*.s8b"))) > 1
    # Simulate a partial file left behind by a lost executor.
    (tmp_path / "tokens-000000-lost.s8b").write_bytes(b"half a file")

    rows = read_token_files(session, str(tmp_path)).orderBy("start").collect()
    assert [row.doc_id for row in rows] == [
        None,
        None,
        *range(len(EDGE_CASE_TEXTS)),
        50,
        50,
    ]
    assert [row.start for row in rows] == np.cumsum(
        [0, *(row.n_tokens for row in rows[:-1])]
    ).tolist()
    expected = {
        (row.doc_id, word_ids(row.text).tobytes()) for row in documents.collect()
    }
    assert {(row.doc_id, bytes(row.token_ids)) for row in rows} == expected


def test_empty_corpus_produces_no_tokens(spark, codec, tmp_path):
    write_token_files(make_corpus(spark, []), str(tmp_path), codec, end_id=1)
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    assert codec.encode(make_corpus(spark, [])).isEmpty()


def test_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="word by word"):
        WordTokenizer(spark, queries.vocabulary_path("byte_bpe_50k.json"))


@settings(deadline=None, database=None, max_examples=500)
@given(st.text("ab'str1.,$ \n\t\u00a0\x1c文。"), st.integers(1, 5))
def test_chunking_preserves_pretokenization(text, chunk_chars):
    pretokens = [
        pretoken
        for chunk in split_at_safe_boundaries(text, chunk_chars)
        for pretoken in regex.findall(SPLIT_PATTERN, chunk)
    ]
    assert pretokens == regex.findall(SPLIT_PATTERN, text)


def test_byte_bpe_query_matches_reference_tokenizer(spark, small_dir, byte_ids):
    rows = queries.byte_bpe_round_trip(spark, small_dir).orderBy("doc_id").collect()
    for row, text in zip(rows, read_document_texts(spark, small_dir), strict=True):
        ids = byte_ids(text)
        assert row[1:] == (
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )


def test_chunked_encoding_matches_unchunked_for_edge_case_texts(spark, codec, byte_ids):
    for row in assert_input_preserved(
        codec.decode(codec.encode(make_edge_case_corpus(spark)))
    ):
        assert (row.token_ids, row.decoded) == (
            byte_ids(row.text).tobytes(),
            (row.text or "").encode(),
        )


def test_round_trips_whitespace_run_that_overflows_reference_tokenizer(spark, codec):
    text = " " * 1_500_000 + "end"
    assert (
        codec.encode(make_corpus(spark, [text]), round_trip=True).first().decoded
        == text.encode()
    )


def test_decode_returns_raw_bytes_or_null(spark, codec, byte_ids):
    partial_char_ids = byte_ids("🙂")[:1].tobytes()
    ids_df = spark.createDataFrame(
        [(partial_char_ids,), (None,), (b"\xff" * 4,), (b"abc",)], "token_ids BINARY"
    )
    partial_char_bytes, *invalid_results = [
        row.decoded for row in codec.decode(ids_df).collect()
    ]
    assert 0 < len(partial_char_bytes) < 4 and "🙂".encode().startswith(
        partial_char_bytes
    )
    assert invalid_results == [None] * 3
