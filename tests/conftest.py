import pytest

from plumbline.session import session_builder
from plumbline.sources.schemas import conform_to_schema
from tests.builders import build_arrow_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "2g",
        # Most plans run once on a few rows, so full JIT optimization costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "960k",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = (
        session_builder("tests").master("local[*]").config(map=spark_conf).getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory for DataFrames with a declared table's schema. Omitted columns are null."""

    def build_table(name: str, columns: str = "", *rows: tuple):
        records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
        return conform_to_schema(
            spark.createDataFrame(build_arrow_table(name, records)), name
        )

    return build_table
