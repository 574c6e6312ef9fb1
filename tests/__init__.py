import os

import pytest

# The brute-force fits are small, and idle BLAS threads would busy-wait on cores that Spark needs.
os.environ.setdefault("OPENBLAS_NUM_THREADS", "1")
pytest.register_assert_rewrite("tests.support")
