"""Tests for the array helpers against pure Python equivalents."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from wharfline.llm import arrays
from wharfline.llm.words import Words

TEXTS = st.lists(
    st.none() | st.text("ab Zé\t\n\x0b\x00\u00a0,—😀7", max_size=60), max_size=6
)


def to_word_lists(words: Words) -> list[list[str]]:
    tokens = [
        bytes(words.data[start:end]).decode()
        for start, end in zip(words.starts, words.ends)
    ]
    return [tokens[start:end] for start, end in zip(words.offsets, words.offsets[1:])]


@given(TEXTS)
def test_splits_on_whitespace_and_hashes_words(texts):
    words = Words.between_spaces(pa.array(["cut off", *texts], pa.string())[1:])

    expected = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    assert to_word_lists(words) == expected
    tokens = sum(expected, [])
    hashes = words.hashes().tolist()
    assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))


@given(TEXTS)
def test_normalised_words_preserve_character_offsets(texts):
    words = Words.normalised(pa.array(texts, pa.string()))

    matches_per_text = [
        list(re.finditer(r"\w+", (text or "").lower())) for text in texts
    ]
    assert to_word_lists(words) == [
        [match[0] for match in matches] for matches in matches_per_text
    ]
    starts = [match.start() for matches in matches_per_text for match in matches]
    assert words.character_places(words.starts).tolist() == starts


@given(st.lists(st.integers(1, 2), max_size=60), st.integers(1, 12))
def test_window_hashes_match_iff_windows_are_equal(values, width):
    hashes = arrays.window_hashes(arrays.mix64(np.array(values)), width).tolist()

    windows = [
        tuple(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    assert len(hashes) == len(windows)
    assert len(set(windows)) == len(set(hashes)) == len(set(zip(windows, hashes)))


def test_text_slices_cover_each_text_once_without_splitting():
    texts = pa.array(["x" * length for length in (10, 5000, 0, 900, 900, 900)])

    slices = arrays.text_slices(texts, size=1000)

    assert len(slices) > 2
    assert pa.concat_arrays([texts[row_slice] for row_slice in slices]) == texts
