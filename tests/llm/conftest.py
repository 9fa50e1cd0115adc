import pickle

import pytest
from pyspark import SparkContext


@pytest.fixture(autouse=True)
def executors_lack_the_package(monkeypatch):
    """Assert that broadcast values do not reference ``coursepulse`` classes.

    Their classes are pickled by reference, so executors would need the package installed.
    """
    original_broadcast = SparkContext.broadcast

    def checked_broadcast(context, value):
        assert isinstance(value, bytes) or b"coursepulse" not in pickle.dumps(value)
        return original_broadcast(context, value)

    monkeypatch.setattr(SparkContext, "broadcast", checked_broadcast)
