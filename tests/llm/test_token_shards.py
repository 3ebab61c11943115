import os
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from plumbline.llm import queries
from plumbline.llm.token_shards import TokenShards, write_token_shards
from plumbline.llm.tokenizing import CachedWordEncoder
from plumbline.llm.wavelet_matrix import WaveletMatrix
from tests.comparison import assert_rows_equal, data_dir, collect_rows
from tests.llm import corpora

TRICKY_TEXTS = [
    "It's, 'll don't' s",
    ", a... b,c !, @. [. Z.\u0301 1.5 é,",
    "e ́ é ΟΔΟΣ ΟΔΟΣ. İ x\x1cy\x85z  ",
    "a<|endoftext|>b <|startoftext|> 12345!! \x7f a\x7f",
]


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_texts(texts: list, path: str, eos_id: int) -> list[list[int]]:
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], False, False
    )
    return [[*encoding.ids, eos_id] for encoding in encodings]


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 3) | st.integers(0, 70_000), min_size=1, max_size=200),
    st.data(),
)
def test_wavelet_matrix_queries_match_list_operations(tokens, data):
    tokens = tokens * data.draw(st.integers(1, 9))
    matrix = WaveletMatrix.build(np.array(tokens, np.uint32))
    assert (
        matrix.tokens().tolist()
        == matrix.access(np.arange(len(tokens))).tolist()
        == tokens
    )
    start, end = (data.draw(st.integers(0, len(tokens) + 2)) for _ in range(2))
    for token in {*tokens[:4], 1, 99_999}:
        assert matrix.count(token, start, end) == tokens[start:end].count(token)
        positions = [i for i, value in enumerate(tokens) if value == token]
        assert matrix.occurrences(token).tolist() == positions


def test_bit_plane_size_is_close_to_token_entropy():
    tokens = np.random.default_rng(5).zipf(1.5, 200_000) % 50_000
    probabilities = np.unique(tokens, return_counts=True)[1] / len(tokens)
    matrix = WaveletMatrix.build(tokens)
    n_bits = 8 * sum(len(plane.packed) for plane in matrix.planes)
    assert n_bits / len(tokens) < -(probabilities * np.log2(probabilities)).sum() + 0.1
    assert np.array_equal(matrix.tokens(), tokens)


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_shards_round_trip_and_support_token_queries(spark, tmp_path, name, by_word):
    texts = [row["text"] for row in corpora.load_sample_rows(scale="sf0.001")[:60]]
    rows = [
        *enumerate(texts + corpora.EDGE_CASE_TEXTS + TRICKY_TEXTS, -5),
        (99, "twice"),
        (99, "twice"),
    ]
    rows.append((None, "no id"))
    docs_df = corpora.with_conflicting_columns(
        corpora.create_df(spark, rows), "part start ids"
    )
    write_token_shards(
        docs_df, str(tmp_path), tokenizer_path(name), 70_000, by_word, 2_000
    )
    shards = TokenShards(spark, str(tmp_path))
    assert len(list(tmp_path.glob("shards/*.parquet"))) > 10

    encoded_docs = encode_texts(
        [text for _, text in rows], tokenizer_path(name), 70_000
    )
    doc_spans = list(
        zip(
            (doc_id for doc_id, _ in rows),
            accumulate(map(len, encoded_docs), initial=0),
            encoded_docs,
        )
    )
    expected = [
        (doc_id, start, len(token_ids), pack_token_ids(token_ids))
        for doc_id, start, token_ids in doc_spans
    ]
    assert_rows_equal(collect_rows(shards.documents()), expected)

    stream = [token for token_ids in encoded_docs for token in token_ids]
    positions = range(0, len(stream), 97)
    result_df = shards.tokens_at([*positions, -1, len(stream)])
    assert_rows_equal(collect_rows(result_df), [(i, stream[i]) for i in positions])
    query_tokens = {*stream[:9], 70_000, 80_000}
    expected_counts = [
        (token, stream[500:40_000].count(token)) for token in query_tokens
    ]
    assert_rows_equal(
        collect_rows(shards.counts(list(query_tokens), 500, 40_000)), expected_counts
    )
    expected_occurrences = [
        (start + offset, doc_id, offset)
        for doc_id, start, token_ids in doc_spans
        for offset, token in enumerate(token_ids)
        if token == stream[1]
    ]
    assert_rows_equal(collect_rows(shards.occurrences(stream[1])), expected_occurrences)


def test_sample_corpus_produces_contiguous_token_stream(spark):
    encoded_docs = encode_texts(
        [row["text"] for row in corpora.load_sample_rows()], tokenizer_path(), 2
    )
    starts = accumulate(map(len, encoded_docs), initial=0)
    expected = [
        (start, len(token_ids), zlib.crc32(pack_token_ids(token_ids)))
        for start, token_ids in zip(starts, encoded_docs)
    ]
    actual = collect_rows(queries.token_stream(spark, data_dir("sf0.01")))
    assert [row[1:] for row in sorted(actual)] == expected


def test_empty_input_writes_empty_stream_and_overwrite_is_rejected(spark, tmp_path):
    args = corpora.create_df(spark, []), str(tmp_path), tokenizer_path(), 2
    assert write_token_shards(*args).documents().isEmpty()
    with pytest.raises(Exception, match="already exists"):
        write_token_shards(*args)


@pytest.mark.parametrize("room", [50_000, 1 << 30])
def test_token_ids_are_unaffected_by_word_cache_eviction(monkeypatch, room):
    monkeypatch.setattr("plumbline.llm.tokenizing.MAX_REMEMBERED_BYTES", room)
    encoder = CachedWordEncoder(Tokenizer.from_file(tokenizer_path()).to_str())
    texts = [
        row["text"] for row in corpora.load_sample_rows(scale="sf0.001")[:40]
    ] + TRICKY_TEXTS
    actual = [
        [*encoder.encode(pa.array([text], pa.string()))[0], 2] for text in texts * 2
    ]
    assert actual == encode_texts(texts, tokenizer_path(), 2) * 2


def test_cached_word_encoder_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        CachedWordEncoder(
            Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json")).to_str()
        )
