"""Compare substring deduplication with a brute-force count of every sliding window."""

from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    TextGenerator,
    documents,
    preserves_conflicting_columns,
    records,
)
from wharfline.llm import arrays, substring_dedup
from wharfline.llm.recompression import NO_ANCHOR, window_anchors


def windows(words, window_size):
    return [
        tuple(words[i : i + window_size]) for i in range(len(words) - window_size + 1)
    ]


def brute_force(rows, window_size):
    tokenized = [(doc_id, (text or "").split()) for doc_id, text in rows]
    counts = Counter(
        ngram for _, words in tokenized for ngram in windows(words, window_size)
    )
    for doc_id, words in tokenized:
        removed_mask = np.zeros(len(words), dtype=bool)
        for start, ngram in enumerate(windows(words, window_size)):
            removed_mask[start : start + window_size] |= counts[ngram] > 1
        remaining_words = tuple(
            word for word, is_removed in zip(words, removed_mask) if not is_removed
        )
        yield doc_id, len(words), removed_mask.sum(), remaining_words


def generate_repetitive_words(generator, vocabulary, min_length):
    """Generate a word sequence with many runs, periodic patterns and duplicated spans."""
    words = generator.choices(vocabulary, k=50)
    while len(words) < min_length:
        start = generator.randrange(len(words))
        words += generator.choice(
            [
                words[start : start + generator.randint(1, 80)],
                words[start : start + generator.randint(1, 5)]
                * generator.randint(2, 12),
                generator.choices(vocabulary, k=generator.randint(1, 40)),
            ]
        )
    return words


@pytest.mark.parametrize("window", [1, 2, 8, 35])
@pytest.mark.parametrize("kinds", [2, 3, 1000])
def test_equal_windows_get_equal_anchors(window, kinds):
    for seed in range(5):
        words = generate_repetitive_words(
            TextGenerator(seed), range(seed * kinds, (seed + 1) * kinds), 5000
        )

        anchor_hashes, anchors = window_anchors(
            arrays.mix64(np.array(words) + 1), window
        )

        hash_by_ngram, occurrences = {}, set()
        for ngram, anchor in zip(windows(words, window), anchors.tolist(), strict=True):
            anchor_hash = None if anchor == NO_ANCHOR else anchor_hashes[anchor]
            assert hash_by_ngram.setdefault(ngram, anchor_hash) == anchor_hash
            assert anchor_hash is None or (ngram, anchor) not in occurrences
            occurrences.add((ngram, anchor))


def test_few_anchors_cover_nearly_all_windows():
    _, anchors = window_anchors(arrays.mix64(np.arange(50_000)), 35)

    assert np.mean(anchors == NO_ANCHOR) < 0.02
    assert len(set(anchors.tolist())) < len(anchors) / 6


def test_substring_dedup_matches_brute_force(spark):
    generator = TextGenerator(1)
    passage = generator.words(35)
    long_doc = generator.words(200_000)
    texts = [
        generate_repetitive_words(generator, generator.words(vocab_size), 400)
        for vocab_size in (2, 3, 50, 500) * 5
    ]
    texts += [
        passage,
        [*generator.words(9), *passage],
        passage[:34],
        passage[:20],
        passage[20:],
    ]
    texts += [long_doc, long_doc[-50:], ["x"] * 35, ["y"] * 36, []]
    rows = [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    rows += [(90, generator.text(60))] * 2
    rows += [(90, generator.text(60)), (None, generator.text(60)), (91, None)]

    result = records(substring_dedup.remove_repeats(documents(spark, rows), window=35))

    assert Counter(
        (
            row["doc_id"],
            row["n_words"],
            row["n_removed"],
            tuple((row["text"] or "").split()),
        )
        for row in result
    ) == Counter(brute_force(rows, 35))
    assert preserves_conflicting_columns(result)


def test_preserves_whitespace_in_remaining_text(spark):
    docs = documents(
        spark, [(1, " é\n\na b  c\tz \n"), (2, "y a b c"), (3, None), (4, "")]
    )

    result = records(substring_dedup.remove_repeats(docs, window=3).orderBy("doc_id"))

    assert [row["text"] for row in result] == [" é\n\nz \n", "y ", None, ""]
    assert [row["removed_spans"] for row in result] == [
        [{"start": 1, "end": 4}]
    ] * 2 + [[], []]


def test_handles_empty_input(spark):
    assert substring_dedup.remove_repeats(documents(spark, [])).isEmpty()
