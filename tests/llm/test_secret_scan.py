"""Tests for secret scanning. All credentials are synthetic."""

import random

import numpy as np
import pytest

from tests.llm.corpora import documents
from windlake.llm.randomness import (
    ENCODINGS,
    assess_randomness,
    runs_p_value,
    serial_correlation_p_value,
    symbol_uniformity_p_value,
)


@pytest.mark.parametrize("encoding", ["decimal", "hex", "base32", "base62"])
def test_p_values_of_random_strings_are_approximately_uniform(encoding):
    rng = random.Random(0)
    alphabet = "".join(ENCODINGS[encoding])
    detected_encodings, p_values = zip(
        *(assess_randomness("".join(rng.choices(alphabet, k=40))) for _ in range(1000))
    )
    assert set(detected_encodings) == {encoding}
    assert np.quantile(p_values, [0.05, 0.5, 0.9]) == pytest.approx(
        [0.05, 0.5, 0.9], abs=0.07
    )


def test_each_randomness_test_detects_its_target_pattern():
    assert symbol_uniformity_p_value([20, 20], 16) < 1e-9
    assert symbol_uniformity_p_value([30, 10], 2) == pytest.approx(0.001565, rel=1e-3)
    assert runs_p_value([0, 15] * 20, 16) < 1e-6
    assert serial_correlation_p_value(range(40)) < 1e-6
    assert serial_correlation_p_value([3] * 40) == 0
