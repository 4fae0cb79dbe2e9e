import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lapwing.llm.cells import CELL_RECORDS, FAN_OUT
from lapwing.llm.decontamination import MAX_BROADCAST_SEEDS
from lapwing.llm.near_duplicates import TILE_BYTES
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, documents, make_edge_case_rows
from tests.support.sessions import create_session_with_conf


@pytest.fixture(scope="session")
def cramped(spark) -> SparkSession:
    """Create a session with low limits so a few hundred rows trigger large-corpus code paths."""
    conf = {
        CELL_RECORDS.name: 100,
        FAN_OUT.name: 12,
        TILE_BYTES.name: 20_000,
        MAX_BROADCAST_SEEDS.name: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 3,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 37,
    }
    return create_session_with_conf(spark, conf)


@pytest.fixture(params=["spark", "cramped"])
def session(request) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory) -> DataFrame:
    """Return `make_edge_case_rows` documents with extra columns that clash with internal names."""
    path = str(tmp_path_factory.mktemp("odd") / "documents.parquet")
    extra_cols = (lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    documents(spark, make_edge_case_rows()).select("*", *extra_cols).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def source(data_dir) -> str:
    return str(data_dir / "sf0.01")
