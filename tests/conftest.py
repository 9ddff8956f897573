import os
import tempfile

import pytest

from geomart.session import build_session, ensure_checkpoint_dir

PROJECT_TABLES = ("regioes", "estados", "intermediarias", "imediatas", "municipios", "distritos",
                  "subdistritos", "populacao", "respostas")


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    s = build_session("geomart-tests", master="local[4]", conf={"spark.sql.shuffle.partitions": "8"})
    s.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(s, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield s


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return data_dir("sf0.001")


@pytest.fixture()
def scratch(spark):
    """A fresh folder under the shared checkpoint folder, for jobs that write tables."""
    from geomart.session import shared_dir
    root = shared_dir(spark).replace("file:", "")
    return tempfile.mkdtemp(prefix="t-", dir=root if os.path.isdir(root) else None)
