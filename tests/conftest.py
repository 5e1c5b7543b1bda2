import os
import uuid
from datetime import datetime
from pathlib import Path

import pytest

from millrace.session import build_session, session_settings
from millrace.sinks.warehouse import Warehouse
from millrace.sources import nutrition_xml
from tests.awkward_data import NUTRITION_XML, generate_edge_case_tables
from tests.helpers import LARGE_DATA_CONFIG, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "millrace-tests",
        {
            # Retry a failed task once to mimic cluster behavior.
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "4g",
            # Inputs are too small to benefit from the optimizing JIT compiler, and the same plans recur.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with a March DST transition to verify that results don't depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def bulky_feed_dir(spark, tmp_path_factory):
    """Write 100 synthetic nutrition files of two foods each, padded to 10 MB total and read by one task."""
    files = [
        (file_id, datetime(2026, 1, 1), NUTRITION_XML.ljust(100_000))
        for file_id in range(100)
    ]
    return write_tables(tmp_path_factory.mktemp("bulky"), {"nutrition_files": files})


@pytest.fixture
def low_memory_spark(spark, monkeypatch):
    """Return a session with fresh settings and patch the nutrition parser to fail on XML batches over 4 MB."""
    original_slices = nutrition_xml._slices

    def slice_with_memory_limit(bodies):
        if bodies.nbytes > 4_000_000:
            raise MemoryError(f"received {bodies.nbytes} bytes of XML at once")
        return original_slices(bodies)

    monkeypatch.setattr(nutrition_xml, "_slices", slice_with_memory_limit)
    return spark.newSession()


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_DATA_CONFIG):
        yield


@pytest.fixture(params=["as_small", "as_if_large"])
def either_scale(request, spark):
    with session_settings(
        spark, LARGE_DATA_CONFIG if request.param == "as_if_large" else {}
    ):
        yield


@pytest.fixture(
    params=["sample", "awkward", pytest.param("empty", marks=pytest.mark.thorough)]
)
def data_dir(request, spark):
    """Yield each dataset directory. The edge-case dataset exercises the large-data code paths."""
    with session_settings(
        spark, LARGE_DATA_CONFIG if request.param == "awkward" else {}
    ):
        yield request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "ware house"))


@pytest.fixture(params=["warehouse", "database"])
def store(request):
    return request.getfixturevalue(request.param)
