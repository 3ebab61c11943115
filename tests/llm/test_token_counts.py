import os
import random
from base64 import b64decode
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from plumbline.llm import queries, token_counts
from plumbline.llm.token_counts import count_tokens
from tests.comparison import assert_rows_equal, data_dir, collect_rows
from tests.llm import corpora

TOKENIZER_FILES = ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
RANK_FILES = ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
RANK_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TEXT_FRAGMENTS = [
    "the",
    "ing",
    "A",
    " ",
    " ",
    "  ",
    "\n",
    "'",
    "ll",
    "é",
    "é",
    "漢",
    "😀",
    "𠀀",
    "7",
    ".",
]
SPECIAL_TOKENS = ["<s>", "</s>", "▁", "<|endoftext|>", "<|startoftext|>", "<0x41>"]


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_counts(name: str, texts: list) -> list[int]:
    texts = [text or "" for text in texts]
    if name.endswith(".model"):
        return list(
            map(
                len,
                SentencePieceProcessor(model_file=tokenizer_path(name)).encode(texts),
            )
        )
    if name.endswith(".tiktoken"):
        lines = map(bytes.split, Path(tokenizer_path(name)).read_bytes().splitlines())
        ranks = {b64decode(token): int(rank) for token, rank in lines}
        encoding = Encoding(
            name, pat_str=RANK_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        return list(map(len, encoding.encode_ordinary_batch(texts)))
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return list(map(len, tokenizer.encode_batch(texts, add_special_tokens=False)))


@pytest.fixture
def overlaps(monkeypatch) -> list[int]:
    """Record the chunk overlap used in each encoding pass."""
    recorded_overlaps = []
    original_encode = token_counts._encoded_chunks

    def encode_spy(*args):
        recorded_overlaps.append(args[-1])
        return original_encode(*args)

    monkeypatch.setattr(token_counts, "_encoded_chunks", encode_spy)
    return recorded_overlaps


@pytest.mark.parametrize("name", TOKENIZER_FILES + RANK_FILES)
def test_chunked_counts_match_full_text_counts(spark, name):
    rng = random.Random(3)

    def random_fragment() -> str:
        return rng.choice(TEXT_FRAGMENTS * 4 + SPECIAL_TOKENS) * rng.choice(
            [1] * 60 + [3, 20, 90]
        )

    texts = [
        "".join(random_fragment() for _ in range(rng.randint(1, 900)))
        for _ in range(400)
    ]
    texts += [
        row["text"] for row in corpora.load_sample_rows()[:100]
    ] + corpora.EDGE_CASE_TEXTS
    docs_df = corpora.create_df(spark, list(enumerate(texts)))
    result_df = count_tokens(
        docs_df, tokenizer_path(name), chunk_chars=101, overlap_chars=70
    )
    assert_rows_equal(
        collect_rows(result_df, "doc_id", "n_tokens"),
        list(enumerate(reference_token_counts(name, texts))),
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@pytest.mark.parametrize(
    "run, widened", [(0, [100]), (600, [100, 800]), (5000, [100, 800, 6400])]
)
def test_overlap_grows_only_as_needed_for_text_without_boundaries(
    spark, overlaps, name, run, widened
):
    text = "some words " * 700 + "x" * run + " more words" * 3_000
    docs_df = corpora.create_df(spark, [(1, text)])
    result_df = count_tokens(
        docs_df, tokenizer_path(name), chunk_chars=333, overlap_chars=100
    )
    assert collect_rows(result_df, "n_tokens") == [
        tuple(reference_token_counts(name, [text]))
    ]
    assert overlaps == widened


def test_large_document_is_distributed_across_partitions(spark):
    tokenizer_bytes = Path(tokenizer_path(TOKENIZER_FILES[1])).read_bytes()
    tokenizer = token_counts._HuggingFaceTokenizer(tokenizer_bytes)
    texts_df = spark.range(1).selectExpr(
        "repeat('many short words ', 60000) AS text", "id AS row"
    )
    chunks_df = token_counts._encoded_chunks(texts_df, lambda: tokenizer, 1_000, 100)
    partition_sizes = [
        size for _, size in chunks_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 1_020 and max(partition_sizes) < 200


def test_sample_corpus_counts_match_reference_tokenizer(spark):
    rows = corpora.load_sample_rows()
    counts = reference_token_counts(
        queries.COUNTING_TOKENIZER_FILE, [row["text"] for row in rows]
    )
    expected = [
        (row["doc_id"], len((row["text"] or "").encode()), count, count > 4096)
        for row, count in zip(rows, counts)
    ]
    result_df = queries.document_token_counts(spark, data_dir("sf0.01"))
    assert result_df.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    assert_rows_equal(collect_rows(result_df), expected)


def test_handles_null_and_duplicate_ids_conflicting_columns_and_empty_input(spark):
    rows = [
        *enumerate(corpora.EDGE_CASE_TEXTS),
        *[(None, "again " * 9_000), (7, "other " * 8_000)] * 2,
    ]
    docs_df = corpora.with_conflicting_columns(
        corpora.create_df(spark, rows), "n_tokens row start c1"
    )
    counts = reference_token_counts(TOKENIZER_FILES[0], [text for _, text in rows])
    result_df = count_tokens(docs_df, tokenizer_path(TOKENIZER_FILES[0]))
    expected = [(*row, "row", "a.b", count) for row, count in zip(rows, counts)]
    assert_rows_equal(
        collect_rows(result_df, "doc_id", "text", "row", "a.b", "n_tokens"), expected
    )
    assert count_tokens(docs_df.limit(0), tokenizer_path(TOKENIZER_FILES[0])).isEmpty()
    with pytest.raises(ValueError, match="json"):
        count_tokens(docs_df, tokenizer_path("vocabulary.txt"))
