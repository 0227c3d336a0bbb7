import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from airshed.session import local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = local_session(4, shared_folder=str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


def rows_equal(left, right, key, tol=1e-9):
    """Compare two pandas frames row by row after sorting on ``key``."""
    import math

    assert list(left.columns) == list(right.columns)
    a = left.sort_values(key).reset_index(drop=True)
    b = right.sort_values(key).reset_index(drop=True)
    assert len(a) == len(b), (len(a), len(b))
    for col in a.columns:
        for x, y in zip(a[col].tolist(), b[col].tolist()):
            if x is None or y is None or (isinstance(x, float) and math.isnan(x)):
                assert (x is None or x != x) and (y is None or y != y), (col, x, y)
            elif isinstance(x, float) or isinstance(y, float):
                assert abs(float(x) - float(y)) <= tol * max(1.0, abs(float(y))), (col, x, y)
            else:
                assert x == y, (col, x, y)
