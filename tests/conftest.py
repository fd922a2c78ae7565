import os
import tempfile

import pytest

from eavflow.session import local_session


@pytest.fixture(scope="session")
def spark():
    os.environ["TEST_DATA_DIR"]  # the folder holding sf0.001, sf0.01 and sf0.1; no default
    s = local_session(cores=8, checkpoint_dir=tempfile.mkdtemp(prefix="eavflow-ckpt-"))
    yield s
    s.stop()
