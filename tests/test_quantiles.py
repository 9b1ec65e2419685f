"""Exact global quantiles by repeated narrowing, against NumPy.  All values are made up."""

from __future__ import annotations

import numpy as np
import pytest

from ordercast.operators.quantiles import exact_quantile, trim_upper_quantile


@pytest.mark.parametrize("kind", ["normal", "skewed", "ties", "huge and tiny"])
def test_narrowing_equals_numpy(spark, kind):
    random = np.random.default_rng(4)
    values = {"normal": random.normal(size=4_000), "skewed": np.exp(random.normal(size=4_000) * 5),
              "ties": np.append(np.full(3_000, 7.0), np.arange(2_000)), "huge and tiny": np.append(random.normal(size=3_000) * 1e-200, [1e300, -1e300])}[kind]
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "y double")
    shares = [0.0, 0.25, 0.5, 0.85, 0.999, 1.0]
    for most in (50, 100_000):  # the first forces several steps, the second needs none
        got = spark.range(1).select(exact_quantile(df, "y", shares, most)).first()[0]
        assert np.allclose(got, np.quantile(values, shares), rtol=1e-12, atol=0)


def test_whole_numbers_and_single_share(spark):
    df = spark.range(1_000).selectExpr("id * id as y")
    assert spark.range(1).select(exact_quantile(df, "y", 0.5, 10)).first()[0] == (499 ** 2 + 500 ** 2) / 2


def test_trim_of_nothing_and_of_equal_values(spark):
    df = spark.createDataFrame([(1.0,)] * 5, "y double")
    assert trim_upper_quantile(df, "y").collect() == trim_upper_quantile(df.where("false"), "y").collect() == []
