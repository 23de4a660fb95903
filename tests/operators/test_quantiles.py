"""Tests that compare exact quantiles with nearest-rank values from sorted lists."""

import math
from fractions import Fraction
from random import Random
from statistics import fmean

import pytest

from ticketlake.operators.quantiles import compute_exact_distribution

QUANTILES = {"median": Fraction(1, 2), "p90": Fraction(9, 10), "largest": Fraction(1)}


@pytest.mark.parametrize("bucket_width", [0.5, 1000])
def test_quantiles_are_independent_of_bucket_width(spark, bucket_width):
    rng = Random(2)
    groups = {
        "spread": [rng.uniform(-5, 40) for _ in range(300)],
        "ties": [float(rng.randint(0, 3)) for _ in range(100)],
        "pair": [1.0, 2.0],
        None: [7.0],
    }
    df = spark.createDataFrame(
        [(name, x) for name in groups for x in groups[name]], "name string, x double"
    )
    actual = {
        row.name: row
        for row in compute_exact_distribution(
            df, ["name"], "x", QUANTILES, bucket_width
        ).collect()
    }
    assert actual.keys() == groups.keys()
    for name, values in groups.items():
        assert (actual[name]["count"], actual[name].mean) == (
            len(values),
            pytest.approx(fmean(values)),
        )
        for column, probability in QUANTILES.items():
            assert (
                actual[name][column]
                == sorted(values)[math.ceil(probability * len(values)) - 1]
            )
