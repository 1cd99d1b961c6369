import os
import tempfile

import pytest

from ledgerline.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="ledgerline-tests-")
    session = build_session("local[4]", "ledgerline-tests", {
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": f"{scratch}/checkpoints",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
