import tempfile

import pytest

from sluice.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="sluice-test-")
    session = build_session("local[4]", app_name="sluice-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": scratch})
    yield session
    session.stop()
