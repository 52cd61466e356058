import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from carelake.session import build_session
    s = build_session("local[4]", app_name="carelake-tests", shuffle_partitions=4)
    s.sparkContext.setLogLevel("ERROR")
    if not (s.conf.get("spark.checkpoint.dir", None) or s.sparkContext.getCheckpointDir()):
        d = tempfile.mkdtemp(prefix="carelake-test-")
        s.conf.set("spark.checkpoint.dir", d)
        s.sparkContext.setCheckpointDir(d)
    yield s


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def smallest(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture()
def export_schema():
    return "source_file string, source_row bigint, header array<string>, cells array<string>, file_modified_at timestamp"
