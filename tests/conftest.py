import os

import pytest
from pyspark.sql import SparkSession

from loyalens.ml.model import save_model
from tests.odd_tables import build_tables
from tests.samples import CHURN_MODEL, SEGMENT_MODEL, VALUE_MODEL


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession in a time zone far from UTC, since results must be time zone independent."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", "-Xms2g -XX:+UseParallelGC")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_dir / "checkpoints"))
        .config("spark.sql.warehouse.dir", str(tmp_dir / "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def small_data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def built_dir(spark, tmp_path_factory):
    return build_tables(spark, str(tmp_path_factory.mktemp("built")))


@pytest.fixture(scope="session", params=["data_dir", "built_dir"])
def tables(request):
    """Parametrize a test over the shared dataset and the small generated edge-case dataset."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_models(spark, tmp_path_factory):
    """Return the path to a model store containing the three hard-coded sample models."""
    model_store = str(tmp_path_factory.mktemp("models"))
    for name, model in (
        ("churn", CHURN_MODEL),
        ("value", VALUE_MODEL),
        ("segment", SEGMENT_MODEL),
    ):
        save_model(spark, model, model_store, name)
    return model_store


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)
