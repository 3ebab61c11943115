"""Build a training stream from raw documents: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes the session, the previous stage's output and the input table directory. All but
the last return unmodified input rows. Each stage's result is materialized, so losing an executor
only recomputes part of one stage. Empty input produces empty output at every stage. Texts are
never truncated, and extra input columns cannot collide with a stage's internal column names.
"""

from pyspark.sql import DataFrame, SparkSession

from plumbline.llm.decontamination import decontaminate
from plumbline.llm.jaccard_join import JaccardJoin
from plumbline.llm.language_id import fit_language_identifier
from plumbline.llm.mixing import mix_sources, compute_reading_order, with_word_counts
from plumbline.llm.queries import MIX_TARGETS, read_table, round_trip_token_shards
from plumbline.session import create_scratch_dir, materialize_and_clean_shuffle


def filter_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labelled documents and keep texts in a known language.

    Null texts and texts without letters are dropped. Unlabelled documents are classified too.
    """
    return fit_language_identifier(docs).accepted(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate cluster (Jaccard 0.8 on five-word shingles).

    Texts without words and rows with a null id are not clustered and are always kept.
    """
    return JaccardJoin(docs, n_words=5, threshold=0.8).deduplicated()


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words from `benchmark`. Null texts are kept."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Apply temperature sampling: downsample large sources and upsample small ones.

    Returns one row per sampled occurrence. A null source is treated as a separate source, and
    texts without words are dropped. Rows with duplicate ids are distinguished by content.
    """
    aliases = [f"c{i}" for i in range(len(docs.columns))]
    for required_col in ("doc_id", "source", "text"):
        aliases[docs.columns.index(required_col)] = required_col
    mixed_df = mix_sources(with_word_counts(docs.toDF(*aliases)), **MIX_TARGETS)
    return mixed_df.select(*aliases).toDF(*docs.columns)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write token ids for all rows, including repeats, and return their locations and checksums.

    Shards are sorted by `doc_id` (nulls last, ties broken by text hash) to support lookups. A null
    text is encoded as just the end token. A `reading_order` table next to the shards lists rows
    in training order, with sources interleaved and a document's repeats one epoch apart.
    """
    output_dir = output_dir or create_scratch_dir(spark, "tokens")
    word_counts_df = with_word_counts(docs.select("doc_id", "source", "text"))
    reading_order_df = compute_reading_order(word_counts_df).orderBy(
        "position", "source"
    )
    reading_order_df.write.parquet(f"{output_dir}/reading_order")
    return round_trip_token_shards(docs, output_dir)


STAGES = [
    ("language_id", filter_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_to_target_weights),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, writing shards to `output_dir` or a scratch directory."""
    docs = read_table(spark, sf_dir)
    *cleaning_stages, (_, output_stage) = STAGES
    for _, stage in cleaning_stages:
        docs = materialize_and_clean_shuffle(stage(spark, docs, sf_dir))
    return output_stage(spark, docs, sf_dir, output_dir)
