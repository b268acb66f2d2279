import math

import numpy as np
import pytest
from topicloom.lda.persistence import load_model
from topicloom.lda.special import log_gamma
from topicloom.plans.prediction import predict_matrix
from topicloom.runtime.batches import create_local_dataframe

LINES = ["1e300 0 1 0", "2 3 0 0", "0 1 4 0", "0 1e-300 0 1e150"]


def make_lines_df(spark, lines):
    rows = [("matrix", line_no, line) for line_no, line in enumerate(lines, 1)]
    return create_local_dataframe(
        spark, rows, "file_name string, line_no bigint, line string"
    )


def test_log_gamma_is_accurate_across_extreme_magnitudes():
    x = 10.0 ** np.arange(-199.5, 301, 20)
    np.testing.assert_allclose(log_gamma(x), list(map(math.lgamma, x)), rtol=1e-11)
