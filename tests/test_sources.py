"""Source helpers that need no table data: date slices for parallel database reads."""

from __future__ import annotations

from datetime import date, timedelta

from hypothesis import given
from hypothesis import strategies as st

from salescast.sources.jdbc import date_slices, slice_predicates


@given(
    st.dates(min_value=date(1990, 1, 1), max_value=date(2040, 1, 1)),
    st.integers(min_value=0, max_value=2000),
    st.integers(min_value=1, max_value=64),
)
def test_slices_cover_the_range_once(start, length, slices):
    end = start + timedelta(days=length)
    parts = date_slices(start, end, slices)
    covered = [lo + timedelta(days=i) for lo, hi in parts for i in range((hi - lo).days)]
    assert covered == [start + timedelta(days=i) for i in range(length)]
    assert len(parts) <= slices


def test_predicates_are_half_open_and_contiguous():
    preds = slice_predicates("ordered_on", date(2024, 1, 1), date(2026, 1, 1), 4)
    assert len(preds) == 4
    assert preds[0].startswith("ordered_on >= DATE '2024-01-01' AND ordered_on < DATE '")
    assert preds[-1].endswith("ordered_on < DATE '2026-01-01'")
    for a, b in zip(preds, preds[1:]):
        assert a.split("< DATE ")[1] == b.split(">= DATE ")[1].split(" AND")[0]
