"""Saved value models, live scores, ranges and user forecasts on the small logs."""

import numpy as np
import pytest
from clickworth.plans import baskets
from clickworth.streaming import scores
from tests.compare import assert_same

QUICK = {"leaf_limited": {"trees": 15, "learning_rate": 0.2, "leaves": 12, "depth": 5},
         "regularized": {"trees": 15, "learning_rate": 0.2, "depth": 4, "leaf_penalty": 0.5}}


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def test_open_carts(spark, data_dir):
    assert_same(baskets.open_carts_job(spark, data_dir), baskets.OPEN_CARTS_SQL, data_dir)
