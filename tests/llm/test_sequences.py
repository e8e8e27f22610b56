import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from portledger.llm.sequences import (
    RaggedArray,
    unique_with_inverse,
    slice_by_bytes,
    shingle_sets,
    word_hashes,
)
from tests.llm.samples import make_shingles, split_words

TEXTS = st.lists(st.none() | st.text("ab é\t\n\v\x1c\xa0\0", max_size=40), max_size=6)


@given(TEXTS)
def test_hashed_shingle_overlap_matches_reference(texts):
    hashed = shingle_sets(
        word_hashes(pa.array(["sliced off", *texts], pa.string())[1:]), 3
    )
    expected = [make_shingles(split_words(text), 3) for text in texts]
    assert [
        [len(np.intersect1d(hashed[a], hashed[b])) for b in range(len(expected))]
        for a in range(len(expected))
    ] == [[len(a & b) for b in expected] for a in expected]
    assert hashed.lengths.tolist() == list(map(len, expected))


@given(st.lists(st.lists(st.integers(0, 2**32 - 1), max_size=4), max_size=5))
def test_pack_unpack_round_trip(lists):
    packed = RaggedArray.of_lengths(
        np.array(sum(lists, []), np.uint32), np.array(list(map(len, lists)), int)
    ).pack()
    unpacked = RaggedArray.unpack(packed, np.uint32)
    assert [unpacked[n].tolist() for n in range(len(unpacked))] == lists


@given(
    st.lists(
        st.integers(0, 9)
        | st.integers(2**64 - 9, 2**64 - 1)
        | st.integers(0, 2**64 - 1),
        max_size=40,
    )
)
def test_unique_with_inverse_distinguishes_low_order_bits(hashes):
    distinct, inverse = unique_with_inverse(np.array(hashes, np.uint64))
    assert (
        distinct.tolist() == sorted(set(hashes))
        and distinct[inverse].tolist() == hashes
    )


@given(TEXTS)
def test_slices_cover_all_rows_and_exceed_byte_limit_by_at_most_one_row(texts):
    batches = [
        texts[row_slice]
        for row_slice in slice_by_bytes(pa.array(texts, pa.string()), 20)
    ]
    assert sum(batches, []) == texts
    assert all(
        len("".join(filter(None, batch[:-1])).encode()) < 20 for batch in batches
    )
