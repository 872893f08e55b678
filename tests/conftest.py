import math
import os
import sys
import tempfile
from collections import Counter

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from dialtrail.session import CHECKPOINT_CONF, build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, checkpoint=tempfile.mkdtemp(prefix="dialtrail-test-checkpoints-"))
    assert session.sparkContext.getConf().get(CHECKPOINT_CONF)
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def normalise(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if hasattr(value, "is_integer") and not isinstance(value, (int, bool)):
        return round(float(value), 6)
    return value


def rows_of(df) -> Counter:
    return Counter(tuple(normalise(v) for v in r) for r in df.collect())
