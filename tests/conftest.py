import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    from reelhouse.session import RECOMMENDED_CONF

    root = tempfile.mkdtemp(prefix="reelhouse-tests-")
    builder = SparkSession.builder.master("local[4]").appName("reelhouse-tests")
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    s = (
        builder.config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", root)
        .getOrCreate()
    )
    s.sparkContext.setCheckpointDir(root + "/checkpoints")
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir):
    return f"{data_dir}/sf0.001"
