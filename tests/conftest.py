import json
import os
import tempfile
import uuid

import pytest

from threadvec.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, app_name="threadvec-tests")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="threadvec-test-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)


@pytest.fixture()
def recording_client(tmp_path):
    """Makes a store client that records its calls, and a function that lists those of one method."""
    def make():
        folder = str(tmp_path / uuid.uuid4().hex)
        os.makedirs(folder)

        class Client:
            def __init__(self):
                self.calls = []

            def put(self, *args):
                self.calls.append(["put", *args])

            def hset(self, *args):
                self.calls.append(["hset", *args])

            def close(self):
                with open(f"{folder}/{uuid.uuid4().hex}", "w") as file:
                    json.dump(self.calls, file)

        def sent(method):
            calls = [call for name in os.listdir(folder) for call in json.load(open(f"{folder}/{name}"))]
            return [tuple(args) for name, *args in calls if name == method]

        return Client, sent
    return make
