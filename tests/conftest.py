import os

import pytest
from pyspark.sql import SparkSession

from tests.hostile_data import HOT_KEY_ROWS, write_adversarial_tables
from touchline.operators.skew import HOT_KEY_ROWS_SETTING
from touchline.session import CHECKPOINT_DIR, overridden

JAVA_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Compiling generated code takes longer than running it here, so all sessions share one large codegen cache.
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "4000")
        # Thousands of tiny jobs do not benefit from the optimizing JIT and would fill the default JVM code cache.
        .config("spark.driver.extraJavaOptions", JAVA_OPTIONS)
        # Use a zone far from UTC with daylight saving to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(CHECKPOINT_DIR, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


def get_data_dir(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny_tables():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_tables():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def medium_tables():
    return get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def hostile_tables(tmp_path_factory):
    return write_adversarial_tables(tmp_path_factory.mktemp("hostile"))


@pytest.fixture
def busy_keys_split(spark):
    """Lower the hot-key threshold so that only the most frequent keys in the adversarial tables are hot."""
    with overridden(spark, {HOT_KEY_ROWS_SETTING: HOT_KEY_ROWS}):
        yield


@pytest.fixture(params=[None, 1], ids=["whole", "split"])
def either_route(request, spark):
    """Run a test once with no hot keys and once with every key treated as hot."""
    with overridden(spark, {HOT_KEY_ROWS_SETTING: request.param}):
        yield
