"""Test that the operators run when this package is not importable on the executors."""

import os
import subprocess
import sys
from pathlib import Path

from tests.comparison import data_dir

SCRIPT = """
import sys

root, folder = sys.argv[1:]
sys.path.insert(0, root)

from plumbline.llm import queries
from plumbline.session import session_builder

settings = {"spark.ui.enabled": "false", "spark.sql.shuffle.partitions": "2"}
spark = session_builder().master("local[2]").config(map=settings).getOrCreate()
assert queries.language_model_scores(spark, folder).collect()
assert queries.whitened_embeddings(spark, folder).collect()
assert queries.document_token_counts(spark, folder).collect()
assert queries.benchmark_search(spark, folder).collect()
"""


def test_models_and_helpers_are_serialized_with_tasks(tmp_path):
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    command = [
        sys.executable,
        "-c",
        SCRIPT,
        str(Path(__file__).parents[2]),
        data_dir("sf0.001"),
    ]
    subprocess.run(command, cwd=tmp_path, env=env, check=True, timeout=600)
