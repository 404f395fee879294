"""Comparing kinds of forecasters: the same rows for all, none from the future, the best published."""

from __future__ import annotations

import math

import pytest
from salescast.models import comparison
from salescast.models.boosted import BoostedSettings
from salescast.operators import features, split


def test_the_first_of_the_least_errors_wins():
    assert comparison.least_error({"a": 2.0, "b": 1.0, "c": 1.0}) == "b"
    assert comparison.least_error({"a": None, "b": 3.0}) == "b"
    assert comparison.least_error({"a": None, "b": None}) == "a"
    assert comparison.least_error({"a": 1.0, "b": 0.0}) == "b"
