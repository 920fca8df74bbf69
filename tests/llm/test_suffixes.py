"""Tests that both suffix sorting algorithms match a naive comparison sort."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from paystrata.llm.suffixes import DIFFERENCE_COVER, PERIOD, CoverSorter, suffix_array

REPETITIVE_BYTES_STRATEGY = st.lists(
    st.sampled_from([b"a", b"b", b"\x00", b"\xff", b"ab" * 20, b"a" * 70])
)


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@given(st.lists(st.integers(-2, 1)))
def test_prefix_doubling_sorts_all_suffixes(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols, np.int32)).tolist() == expected


@settings(deadline=None)
@given(REPETITIVE_BYTES_STRATEGY.map(b"".join), st.sampled_from([64, 1000]))
def test_sorted_buckets_form_suffix_array_with_long_common_prefixes(text, bucket_size):
    text += b"$"
    sorter = CoverSorter(np.frombuffer(text, np.uint8))
    order = np.concatenate(
        list(sorter.sorted_buckets(np.arange(len(text)), bucket_size))
    )
    assert order.tolist() == sorted(range(len(text)), key=lambda start: text[start:])
