import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm import arrays
from tablewright.llm.texts import iter_blocks
from tests.llm.corpus import split_ascii_words

no_deadline = settings(deadline=None, database=None)


@no_deadline
@given(st.lists(st.lists(st.integers(0, 2**63 - 1), max_size=6), max_size=6))
def test_varint_round_trip_preserves_values_and_offsets(chunks):
    values = np.array([value for chunk in chunks for value in chunk], np.int64)
    offsets = arrays.lengths_to_offsets(
        np.array([len(chunk) for chunk in chunks], np.int64)
    )
    decoded, decoded_offsets = arrays.unpack_varints(
        arrays.pack_varints(values, offsets)
    )
    assert (decoded.tolist(), decoded_offsets.tolist()) == (
        values.tolist(),
        offsets.tolist(),
    )


@no_deadline
@given(st.lists(st.tuples(st.integers(0, 20), st.integers(0, 10))))
def test_interval_mask_matches_union_of_intervals(intervals):
    starts, lengths = np.array(intervals, np.int64).reshape(-1, 2).T
    expected = {
        start + offset for start, length in intervals for offset in range(length)
    }
    assert (
        set(np.flatnonzero(arrays.interval_mask(starts, starts + lengths, 30)))
        == expected
    )


@no_deadline
@given(
    st.lists(st.text("ab\0é \n", max_size=40), min_size=1, max_size=8),
    st.integers(1, 99),
)
def test_words_are_split_hashed_and_joined_per_text(texts, block_size):
    joined, hashes = [], []
    for block in iter_blocks(
        [pa.record_batch({"text": ["skipped", *texts]}).slice(1)], block_size
    ):
        words = block.words()
        joined += words.joined(np.ones(len(words.starts), bool)).to_pylist()
        hashes += words.hashes().tolist()
    assert joined == [" ".join(split_ascii_words(text)) for text in texts]
    all_words = split_ascii_words(" ".join(texts))
    assert (
        len(set(zip(all_words, hashes, strict=True)))
        == len(set(all_words))
        == len(set(hashes))
    )
