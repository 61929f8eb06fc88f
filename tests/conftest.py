import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tagtide.plans.checkpoints import BROADCAST_LIMIT_SETTING
from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """A session with a non-UTC time zone and a non-UTF-8 JVM charset, to catch results that depend on either."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    # The suite's hundreds of tiny jobs run faster without the optimizing (C2) JIT compiler.
    jvm_options = "-Xmx4g -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    os.environ.setdefault("_JAVA_OPTIONS", f"{jvm_options} -Dfile.encoding=US-ASCII")
    session = SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return odd_tables.write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return odd_tables.write(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture(scope="session")
def salting_spark(spark) -> SparkSession:
    """A session with broadcast joins disabled, to simulate large tables on a cluster."""
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session
