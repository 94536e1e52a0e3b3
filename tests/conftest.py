"""Shared Spark session and test data fixtures."""

import pytest
from pyspark.sql import SparkSession

from tapweave import TicketData
from tapweave.session import start_session
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Start a local session in a time zone with daylight saving, which must not affect results."""
    options = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = start_session("tapweave tests", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small tables covering many edge cases and return their directory."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), seed=1)


@pytest.fixture(scope="session")
def odd_data(spark: SparkSession, odd_dir: str) -> TicketData:
    """Load the edge-case tables as `TicketData`."""
    return TicketData.from_folder(spark, odd_dir)
