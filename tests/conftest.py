import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    spark = (SparkSession.builder.master("local[*]")
             .config("spark.sql.shuffle.partitions", "8")
             .config("spark.ui.enabled", "false")
             .config("spark.sql.session.timeZone", "UTC")
             .getOrCreate())
    spark.sparkContext.setLogLevel("ERROR")
    if not (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()):
        path = tempfile.mkdtemp(prefix="reportfold-test-")
        spark.conf.set("spark.checkpoint.dir", path)
        spark.sparkContext.setCheckpointDir(path)
    yield spark


@pytest.fixture()
def scratch(spark):
    """A fresh folder under the session's checkpoint folder for one test's written tables."""
    from reportfold.session import output_dir

    base = output_dir(spark, "tests")
    os.makedirs(base.replace("file:", ""), exist_ok=True)
    return tempfile.mkdtemp(prefix="run-", dir=base.replace("file:", ""))
