"""One local Spark session with a fresh shared folder for the tests of training-data operators."""

from __future__ import annotations

import os
import tempfile

import pytest

from lodgeflow.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session("lodgeflow-llm-tests", master="local[4]",
                            extra={"spark.sql.shuffle.partitions": "4",
                                   "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
                                   "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
