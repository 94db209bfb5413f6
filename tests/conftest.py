import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    from sluice.session import build_session
    ckpt = tempfile.mkdtemp(prefix="sluice-test-ckpt-")
    s = build_session("local[4]", app_name="sluice-tests", shuffle_partitions=8,
                      extra_conf={"spark.checkpoint.dir": ckpt,
                                  "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="sluice-test-wh-")})
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")
