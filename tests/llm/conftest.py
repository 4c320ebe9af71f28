"""Shared fixtures for the operator tests."""

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import DataFrame

from hirelens.llm import counting
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, with_clashing_columns

# Disable timing checks: Spark's background work makes per-example timings unreliable.
settings.register_profile(
    "beside spark",
    deadline=None,
    database=None,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("beside spark")


@pytest.fixture(scope="session")
def odd_documents(spark, tmp_path_factory) -> DataFrame:
    """Edge-case documents with null, empty, very large and duplicate texts and ids, plus clashing column names."""
    path = str(tmp_path_factory.mktemp("corpus") / "odd")
    with_clashing_columns(make_documents_df(spark, EDGE_CASE_ROWS)).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture
def no_documents(spark) -> DataFrame:
    return make_documents_df(spark, [])


@pytest.fixture(scope="session")
def tables(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def table_texts(spark, tables) -> dict[int, str]:
    return dict(
        spark.read.parquet(f"{tables}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )


@pytest.fixture
def tiny_chunks(monkeypatch) -> None:
    """Lower the size limits so that a small corpus is split into many chunks and blocks, like a large one."""
    monkeypatch.setattr(counting, "CHUNK_BYTES", 20_000)
    monkeypatch.setattr(counting, "BLOCK_KEYS", 2_000)


@pytest.fixture(params=["direct", "relayed"])
def either_exchange(request, monkeypatch, tiny_chunks) -> None:
    """Run a test once with a direct chunk-to-block exchange and once with an intermediate relay stage."""
    if request.param == "relayed":
        monkeypatch.setattr(counting, "MAX_DIRECT_CHUNKS", 0)
