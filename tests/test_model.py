"""Tests for model inputs, the random forest and hyperparameter tuning."""

import random
import re

import numpy as np
import pytest
from quotemill.ml.inputs import zero_filled_features
from tests.samples import INF, NAN, day


def test_null_and_non_finite_features_are_zero_filled(spark):
    features_df = spark.createDataFrame(
        [(NAN, -INF, None, 0.0)], "rsi DOUBLE, adx DOUBLE, cdldoji INT, volume DOUBLE"
    )
    assert tuple(zero_filled_features(features_df, keep=[]).first()) == (0, 0, 0, 0)
