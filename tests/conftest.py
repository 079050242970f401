import pytest
from pyspark.sql import SparkSession

from fairtouch.runtime import configured
from tests.support import LARGE_DATA_CONF


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with daylight saving time to expose results that depend on the session zone.
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    """Lower all size thresholds so that small inputs exercise the large-data code paths."""
    with configured(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=["small", "as_if_large"])
def either_size(request):
    """Run a test once with the default size thresholds and once with lowered thresholds."""
    if request.param == "as_if_large":
        request.getfixturevalue("as_if_large")
