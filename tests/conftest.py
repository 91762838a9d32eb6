import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from dotmend import build_session
from tests.odd_tables import make_edge_case_tables
from tests.support import write_source

# Each example runs a slow Spark job over many generated rows, so use only a few large examples.
settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large],
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with daylight saving time to expose session time zone dependencies.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample data for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sources(data_dir, tmp_path_factory) -> dict[str, str]:
    """Return the paths of three complete source datasets: realistic, edge-case and empty."""
    return {
        "sample": str(data_dir / "sf0.01"),
        "odd": write_source(
            str(tmp_path_factory.mktemp("odd")), **make_edge_case_tables(seed=1)
        ),
        "empty": write_source(str(tmp_path_factory.mktemp("empty")), file_store=[]),
    }


@pytest.fixture(params=["sample", "odd", "empty"])
def any_source(sources, request) -> str:
    return sources[request.param]


@pytest.fixture
def source(tmp_path) -> str:
    return str(tmp_path / "source")


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")
