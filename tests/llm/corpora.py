"""Small test corpora. All text is synthetic."""

import random
import re
import string

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.comparison import data_dir

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "ONE",
    "Éa éa b 漢字 😀\x00c",
    "x" * 70_000,
    "again " * 3_000,
]


def create_df(
    spark: SparkSession, rows: list[tuple], columns: str = "doc_id text"
) -> DataFrame:
    """Create a three-partition DataFrame. `n_*` and `*_id` columns are bigint, the rest string."""
    names = columns.split()
    types = [
        pa.int64() if re.search("^n_|_id$", name) else pa.string() for name in names
    ]
    arrays = [
        pa.array([row[i] for row in rows], dtype) for i, dtype in enumerate(types)
    ]
    return spark.createDataFrame(pa.table(arrays, names)).repartition(3)


def with_conflicting_columns(docs_df: DataFrame, names: str) -> DataFrame:
    """Add the named columns and a dotted `a.b` column, each with its own name as the value."""
    return docs_df.withColumns({name: lit(name) for name in [*names.split(), "a.b"]})


def load_sample_rows(name: str = "documents", scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{data_dir(scale)}/{name}.parquet").to_pylist()


def split_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_ASCII_LOWERCASE_MAP))


def generate_random_words(
    rng: random.Random, count: int, alphabet: str = "abcdefgh"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(1, 11))) for _ in range(count)]


def apply_random_edits(
    rng: random.Random, tokens: list[str], n_edits: int, vocabulary: list[str]
) -> list[str]:
    """Return a copy of `tokens` with random insertions, deletions and substitutions."""
    tokens = list(tokens)
    for _ in range(n_edits):
        position = rng.randrange(len(tokens) + 1)
        n_deleted, n_inserted = rng.choice([(0, 1), (1, 0), (1, 1)])
        tokens[position : position + n_deleted] = rng.choices(vocabulary, k=n_inserted)
    return tokens


def reference_connected_components(ids, edges) -> dict:
    """Compute connected components by propagating the minimum label until convergence."""
    labels = {node: node for node in ids}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if labels[a] != labels[b]:
                labels[a] = labels[b] = min(labels[a], labels[b])
                changed = True
    return labels
