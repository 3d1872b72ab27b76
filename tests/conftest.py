import os
import tempfile

import pytest

from freightlens.session import build_session


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="freightlens-test-")
    session = build_session("local[*]", shuffle_partitions=8, extra={
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        "spark.driver.memory": "8g",
    })
    # spark.checkpoint.dir is fixed at start-up; use the cluster's folder, else a local one for this run
    folder = session.conf.get("spark.checkpoint.dir", None) or os.path.join(scratch, "checkpoints")
    session.sparkContext.setCheckpointDir(folder)
    session.sparkContext.setLogLevel("ERROR")
    yield session
