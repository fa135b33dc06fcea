from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeward.llm.minhash import compute_parity_sketches

SHINGLES = st.sets(st.integers(0, 2**64 - 1))


@settings(deadline=None, database=None)
@given(SHINGLES, SHINGLES, SHINGLES)
def test_sketch_hamming_distance_is_at_most_symmetric_difference_size(
    common, left_extra, right_extra
):
    left = common | left_extra
    right = common | right_extra
    hashes = np.array([*left, *right], np.uint64)
    left_sketch, right_sketch = compute_parity_sketches(
        hashes, np.array([0, len(left), len(hashes)])
    )
    assert np.unpackbits((left_sketch ^ right_sketch).view(np.uint8)).sum() <= len(
        left ^ right
    )
