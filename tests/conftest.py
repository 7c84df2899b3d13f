import tempfile

import pytest
from pyspark.sql import SparkSession

from marketlens.session import apply_recommended_conf


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[*]")
               .appName("marketlens-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    apply_recommended_conf(session)
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="marketlens-tests-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture()
def scratch():
    """A new folder for one test's output."""
    return tempfile.mkdtemp(prefix="marketlens-run-")
