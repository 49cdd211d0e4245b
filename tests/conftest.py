import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from reelscope.session import build_session

    s = build_session("local[4]", "tests", **{"spark.sql.shuffle.partitions": "8"})
    s.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (TEST_DATA_DIR)."""
    d = os.environ.get("TEST_DATA_DIR")
    if not d:
        pytest.skip("TEST_DATA_DIR is not set")
    return d


@pytest.fixture
def backend():
    """A model client made up for the tests: fails for empty files, names one brand for all others."""

    class Client:
        def _check(self, size):
            if not size:
                raise ValueError("file is empty")

        def complete(self, analysis, key, uri, size, prompt, schema):
            self._check(size)
            return {"primary_brand": "Acme"}

        def transcribe(self, key, uri, size):
            self._check(size)
            return {"text": "Acme again."}

        def complete_text(self, analysis, key, instructions, text, schema):
            return {"brand_mentions": [{"brand_name": "Acme"}]}

    return Client
