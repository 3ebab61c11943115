"""Queries that run each corpus operator with production settings on a directory of tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    crc32,
    floor,
    forall,
    isnotnull,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sha2,
    size,
    substring,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    try_sum,
    when,
    zip_with,
)

from plumbline.llm.decontamination import find_contamination
from plumbline.llm.edits import splice_next_text_endings
from plumbline.llm.fingerprints import compare_texts
from plumbline.llm.jaccard_join import JaccardJoin
from plumbline.llm.language_id import fit_language_identifier
from plumbline.llm.lexical_search import write_search_index
from plumbline.llm.line_dedup import deduplicate_lines
from plumbline.llm.maxent import fit_maxent_model
from plumbline.llm.mixing import mix_sources, with_word_counts
from plumbline.llm.pseudonyms import pseudonymize
from plumbline.llm.sharding import assign_shards, build_shard_grid, shard_for_key
from plumbline.llm.token_counts import count_tokens
from plumbline.llm.token_shards import write_token_shards
from plumbline.llm.whitening import fit_whitener
from plumbline.session import create_scratch_dir, materialize_and_clean_shuffle

N_SHARDS = 40
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
COUNTING_TOKENIZER_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
N_COMPONENTS = 16
# Weight sources almost uniformly, subject to a limit of 1.5 epochs per source.
MIX_TARGETS = {"target_entropy": 0.9999, "max_epochs": 1.5}
REPORTED_LANES = 64

_RECORD_OVERHEAD_BYTES = 16
# Scale (steps per unit) and zero point used to quantize embeddings to integers before whitening.
_GRID_STEPS, _GRID_ORIGIN = 64, 1_000_000


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity of 0.85 on four-word shingles."""
    return JaccardJoin(
        read_table(spark, data_dir), n_words=4, threshold=0.85
    ).components()


def pseudonymized_documents(
    spark: SparkSession, data_dir: str, key: bytes | None = None
) -> DataFrame:
    """Return each document's pseudonymized text and the replaced spans.

    The secret `key` must be at least 16 bytes. If it is omitted, `PLUMBLINE_PSEUDONYM_KEY` must be
    set.
    """
    key = key or os.environ["PLUMBLINE_PSEUDONYM_KEY"].encode()
    pseudonymized_df = pseudonymize(
        read_table(spark, data_dir).select("doc_id", "text"), key
    )
    return pseudonymized_df.withColumn("n_replaced", size("pii_spans").cast("long"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and its shard after scaling out by one shard."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    records_df = read_table(spark, data_dir).select(
        "doc_id",
        (length(text_bytes).cast("long") + _RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    sharded_df = assign_shards(
        records_df, build_shard_grid(N_SHARDS), tie_breakers=["text_crc32"]
    )
    return sharded_df.select(
        *records_df.columns,
        lit("key").alias("law"),
        "shard",
        "slot",
        shard_for_key("doc_id", build_shard_grid(N_SHARDS + 1)).alias("grown_shard"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document occurrence in a temperature-sampled mix with the corpus's word count."""
    docs = read_table(spark, data_dir).select("doc_id", "source", "text")
    return mix_sources(with_word_counts(docs, keep_text=False), **MIX_TARGETS)


def token_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's offset and checksum in the corpus's token shards."""
    return round_trip_token_shards(read_table(spark, data_dir))


def round_trip_token_shards(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token shards, read them back, and return `doc_id, start, n_tokens, ids_crc32`.

    Shards are written to `output_dir`, which defaults to a scratch directory. The vocabulary is
    loaded from `tokenizer_dir`, which defaults to the `TOKENIZER_DIR` environment variable.
    """
    tokenizer_path = _tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    output_dir = output_dir or create_scratch_dir(docs.sparkSession, "tokens")
    stored_df = write_token_shards(
        docs, output_dir, tokenizer_path, END_ID, by_word=True
    ).documents()
    return stored_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language, using models trained with one of five folds held out."""
    docs = read_table(spark, data_dir).withColumn("held_out", _in_fold(0, 5))
    identifier = fit_language_identifier(docs.filter(~col("held_out")))
    return identifier.identify(docs.select("doc_id", "held_out", "text")).drop("text")


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each text's fingerprint with those of its edited version and of the next text.

    `splice_next_text_endings` applies the edit. Similarities are computed from the full vectors.
    The output strings are the first `REPORTED_LANES` lanes in hex, which are themselves updatable
    fingerprints.
    """
    edited_df = splice_next_text_endings(read_table(spark, data_dir))
    edited_df = edited_df.withColumn("edited_sha256", sha2("edited", 256))
    fingerprint_cols = "fingerprint", "edited_fingerprint"
    hex_prefixes = (
        lower(F.hex(substring(name, 1, 4 * REPORTED_LANES))).alias(name)
        for name in fingerprint_cols
    )
    compared_df = compare_texts(edited_df, {"edited": "edited", "next": "next"})
    return compared_df.select(
        "doc_id", "n_chars", "edited_sha256", *hex_prefixes, "near_edited", "near_next"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under a model trained with one of seven folds held out."""
    docs = read_table(spark, data_dir).select(
        "doc_id", _in_fold(2, 7).alias("held_out"), "text"
    )
    model = fit_maxent_model(docs.filter(~col("held_out")))
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's verbatim overlap with benchmark items: amount, items and locations."""
    docs = read_table(spark, data_dir).select("doc_id", "text")
    return find_contamination(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
        "matches",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line.

    The allowed edit distance is 1 for lines of at least 10 code points, 2 from 20 and 3 from 30.
    """
    return deduplicate_lines(read_table(spark, data_dir).select("doc_id", "text"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's leading whitened components, fitted on the deduplicated vectors.

    Vectors are quantized first. A vector is dropped if it is null or has an element that is null,
    non-finite or too large to quantize to 64 bits. `deviation` is the exact squared distance from
    the mean times `n` squared, or null if that overflows 64 bits.
    """

    def quantize(element: Column) -> Column:
        scaled = element.cast("double") * _GRID_STEPS
        return when(F.abs(scaled) < 2.0**62, floor(scaled) + _GRID_ORIGIN)

    quantized = transform("embedding", quantize).alias("embedding")
    vectors_df = read_table(spark, data_dir, "embeddings").select("vec_id", quantized)
    vectors_df = materialize_and_clean_shuffle(vectors_df).filter(
        forall("embedding", isnotnull)
    )
    distinct_df = materialize_and_clean_shuffle(
        vectors_df.select("embedding").distinct()
    )
    whitener = fit_whitener(distinct_df, N_COMPONENTS)

    training_df = distinct_df.filter(size("embedding") == len(whitener.mean))
    dimension_sums = (
        training_df.select(posexplode("embedding"))
        .groupBy("pos")
        .agg(try_sum("col"))
        .collect()
    )
    n = lit(whitener.n).cast("long")
    scaled_diffs = zip_with(
        "embedding",
        lit([total for _, total in sorted(dimension_sums)]).cast("array<long>"),
        lambda element, total: try_subtract(try_multiply(n, element), total),
    )
    deviation = aggregate(
        scaled_diffs,
        lit(0).cast("long"),
        lambda acc, x: try_add(acc, try_multiply(x, x)),
    )
    explained_variance = lit(whitener.explained.tolist()).cast("array<double>")
    whitened_df = whitener.transform(
        vectors_df.withColumn("deviation", deviation), keep_vector=False
    )
    return whitened_df.select("vec_id", "deviation", posexplode("whitened")).select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        col("col").alias("whitened"),
        explained_variance[col("pos")].alias("explained"),
        lit(whitener.identity_error(distinct_df)).alias("identity_error"),
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context window."""
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes")
    docs = read_table(spark, data_dir).select("doc_id", n_bytes, "text")
    tokenizer_path = _tokenizer_path(COUNTING_TOKENIZER_FILE, tokenizer_dir)
    counts_df = count_tokens(docs, tokenizer_path, keep_text=False)
    return counts_df.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents by BM25 score for each benchmark item."""
    docs = read_table(spark, data_dir)
    benchmark_df = read_table(spark, data_dir, "benchmark")
    return write_search_index(
        docs, create_scratch_dir(spark, "index"), benchmark_df
    ).search(benchmark_df)


def _tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _in_fold(fold: int, n_folds: int) -> Column:
    """Test fold membership by the CRC-32 of `doc_id` as a string. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )
