import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from plumbline.llm.queries import read_table
from plumbline.session import materialize
from tests.comparison import collect_rows
from tests.llm import corpora


def write_input_tables(input_dir, docs: list[dict], items: list[str]) -> str:
    schema = pa.Table.from_pylist(corpora.load_sample_rows()[:1]).schema
    pq.write_table(pa.Table.from_pylist(docs, schema), input_dir / "documents.parquet")
    benchmark = pa.table({"item_id": range(len(items)), "text": items})
    pq.write_table(benchmark, input_dir / "benchmark.parquet")
    return str(input_dir)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict[str, pa.Table]:
    """Return each stage's output for 300 clean synthetic documents plus bad ones (ids 1000+)."""
    rng = random.Random(11)
    texts = [" ".join(corpora.generate_random_words(rng, 150)) for _ in range(303)]
    question = " ".join(corpora.generate_random_words(rng, 20))
    injected_texts = {
        1000: None,
        1001: "12 34",
        1002: " ".join(corpora.generate_random_words(rng, 150, "абвгд")),
        1003: texts[0],
        1004: texts[1] + " abc",
        1005: f"{texts[300]} {question}",
        None: texts[301] * 100,
    }
    docs = [
        {
            "doc_id": n,
            "text": texts[n],
            "lang": "x",
            "source": "web" if n % 10 else None,
        }
        for n in [*range(300), 7]
    ]
    docs += [
        {"doc_id": doc_id, "text": text} for doc_id, text in injected_texts.items()
    ]
    input_dir = write_input_tables(tmp_path_factory.mktemp("corpus"), docs, [question])

    df = corpora.with_conflicting_columns(
        read_table(spark, input_dir), "score id weight n_tokens c1"
    )
    tables = {"input": df.toArrow()}
    for name, stage in corpus_pipeline.STAGES:
        df = materialize(stage(spark, df, input_dir))
        tables[name] = df.toArrow()
    return tables


def test_each_filter_drops_exactly_its_injected_rows(results):
    id_counts = [Counter(table["doc_id"].to_pylist()) for table in results.values()]
    dropped = [
        sorted((before - after).elements())
        for before, after in zip(id_counts, id_counts[1:4])
    ]
    assert dropped == [[1000, 1001, 1002], [7, 1003, 1004], [1005]]


def test_all_stages_but_the_last_return_input_rows_unchanged(results):
    input_table, *stage_outputs, _ = results.values()
    for table in stage_outputs:
        assert table.column_names == input_table.column_names
        assert set(collect_rows(table)) <= set(collect_rows(input_table))


def test_mixing_rebalances_sources_and_all_mixed_rows_are_encoded(results):
    source_counts = Counter(results["source_mixing"]["source"].to_pylist())
    assert source_counts["web"] < 270 and source_counts[None] > 31
    mixed_ids, encoded_ids = (
        results[name]["doc_id"].to_pylist() for name in list(results)[-2:]
    )
    assert Counter(mixed_ids) == Counter(encoded_ids)


def test_empty_corpus_produces_empty_token_stream(spark, tmp_path):
    actual = corpus_pipeline.run(
        spark, write_input_tables(tmp_path, [], ["a question"]), f"{tmp_path}/tokens"
    )
    assert actual.isEmpty() and (tmp_path / "tokens" / "manifest.json").exists()


def test_reading_order_interleaves_sources_and_separates_epochs(
    spark, results, tmp_path
):
    mixed = results["source_mixing"]
    corpus_pipeline.write_tokens(spark, spark.createDataFrame(mixed), "", str(tmp_path))
    order = pq.read_table(sorted(tmp_path.glob("reading_order/*.parquet"))).to_pylist()
    assert Counter(row["doc_id"] for row in order) == Counter(
        mixed["doc_id"].to_pylist()
    )
    assert {row["source"] for row in order[:20]} == {"web", None}
    epochs = [row["epoch"] for row in order if row["source"] is None]
    assert epochs == sorted(epochs) and epochs[-1] == 1
