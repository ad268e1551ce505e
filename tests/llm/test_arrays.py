import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from sessionweave.llm import arrays
from tests.llm.support import split_words

without_deadline = settings(deadline=None, database=None)


@without_deadline
@given(st.lists(st.none() | st.text("ab\x00é \n\t\x0e", max_size=40), max_size=6))
def test_word_hashes_match_iff_words_are_equal(texts):
    result = arrays.split_words(pa.array(["sliced off", *texts], pa.string())[1:])
    words = [word for text in texts for word in split_words(text)]
    assert np.diff(result.offsets).tolist() == [
        len(split_words(text)) for text in texts
    ]
    assert (
        len(set(zip(words, result.hashes, strict=True)))
        == len(set(words))
        == len(set(result.hashes))
    )


@without_deadline
@given(
    st.lists(st.text("ab", max_size=30), max_size=5),
    st.integers(1, 5),
    st.integers(0, 5),
)
def test_runs_cover_each_window_once_and_equal_windows_share_minimizer(
    texts, k, extra_length
):
    length = k + extra_length
    data, offsets = arrays.flatten_to_bytes(pa.array(texts, pa.string()))
    anchor_by_window, covered_starts = {}, []
    for _, start, n_windows, minimizer_pos, minimizer in zip(
        *arrays.minimizer_runs(data, offsets, k, length), strict=True
    ):
        for window_start in range(start, start + n_windows):
            anchor = (minimizer_pos - window_start, minimizer)
            assert (
                anchor_by_window.setdefault(
                    data[window_start : window_start + length].tobytes(), anchor
                )
                == anchor
            )
            covered_starts.append(window_start)
    assert covered_starts == [
        pos
        for i in range(len(texts))
        for pos in range(offsets[i], offsets[i + 1] - length + 1)
    ]


@without_deadline
@given(st.lists(st.integers(0, 4), max_size=30), st.integers(1, 7))
def test_rebatch_by_key_never_splits_key_across_batches(keys, batch_size):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_size
    )
    keys_per_batch = [
        batch["key"].to_pylist() for batch in arrays.rebatch_by_key(batches, "key")
    ]
    assert [key for batch_keys in keys_per_batch for key in batch_keys] == sorted(keys)
    assert sum(len(set(batch_keys)) for batch_keys in keys_per_batch) == len(set(keys))
