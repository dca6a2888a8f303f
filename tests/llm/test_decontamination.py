"""Compare spaced-seed decontamination with brute-force alignment of every benchmark item."""

import re
from collections import Counter
from itertools import combinations

from tests.llm.corpus import (
    TextGenerator,
    documents,
    preserves_conflicting_columns,
    records,
)
from tests.support import bag, frame
from wharfline.llm import decontamination
from wharfline.llm.decontamination import (
    SEED_MASKS,
    MIN_MATCHES,
    MIN_ITEM_WORDS,
    SPAN_WORDS,
)

ITEM_SCHEMA = "item_id long, text string"


def overlaps(text, item):
    doc_words, item_words = (
        re.findall(r"\w+", (value or "").lower()) for value in (text, item)
    )
    min_matches, span = (
        (MIN_MATCHES, SPAN_WORDS)
        if len(item_words) >= MIN_MATCHES
        else (len(item_words), len(item_words))
    )
    for offset in range(-len(item_words), len(doc_words)):
        positions = range(
            max(0, -offset), min(len(item_words), len(doc_words) - offset)
        )
        matches = [
            pos for pos in positions if item_words[pos] == doc_words[pos + offset]
        ]
        if any(
            last - first < span
            for first, last in zip(matches, matches[min_matches - 1 :])
        ):
            return len(item_words) >= MIN_ITEM_WORDS
    return False


def test_seed_masks_cover_all_substitution_patterns():
    placements = [
        {offset + pos for pos, bit in enumerate(mask) if bit == "1"}
        for mask in SEED_MASKS
        for offset in range(SPAN_WORDS - len(mask) + 1)
    ]

    for substituted in combinations(range(SPAN_WORDS), SPAN_WORDS - MIN_MATCHES):
        assert any(
            seed_positions.isdisjoint(substituted) for seed_positions in placements
        )


def test_contamination_flags_match_brute_force(spark):
    generator = TextGenerator(1)
    items = [generator.text(length) for length in (7, 8, 12, 13, 14, 20, 30, 60)] + [
        "",
        None,
    ]
    texts = []
    for item in items[:8] * 15:
        words = generator.edited(
            item, generator.randint(0, item.count(" ") // 3)
        ).split()
        passage = generator.choice([" ", ", ", " —\n"]).join(
            words[generator.choice([0, 0, 3]) :]
        )
        prefix, suffix = (generator.text(generator.choice([0, 30])) for _ in range(2))
        texts.append(f"{prefix} {passage.upper()} {suffix}")
    item_words = items[3].split()
    texts += [
        " ".join(item_words[:7]),
        " ".join(item_words[7:]),
        f"{items[5]} {items[6]}",
        "",
        None,
    ]
    docs = documents(spark, enumerate(texts))
    benchmark = frame(spark, ITEM_SCHEMA, enumerate(items))

    result = records(decontamination.mark_contaminated(docs, benchmark))

    assert len(result) == len(texts) and preserves_conflicting_columns(result)
    assert 30 < sum(row["contaminated"] for row in result) < 100
    for row in result:
        expected = {
            item_id for item_id, item in enumerate(items) if overlaps(row["text"], item)
        }
        assert {overlap["item_id"] for overlap in row["overlaps"]} == expected
        assert row["contaminated"] == bool(expected)


def test_overlap_offsets_in_long_text_with_duplicate_rows_and_items(spark):
    generator = TextGenerator(2)
    words = generator.words(20)
    item = " ".join(words)
    leaked_text = " ".join([*words[:9], "other", *words[10:]])
    text = f"{generator.text(1000)} " * 200 + leaked_text
    docs = documents(spark, [(1, text), (1, text), (1, "clean"), (None, leaked_text)])
    benchmark = frame(spark, ITEM_SCHEMA, [(7, item), (7, item), (None, item)])

    result = records(decontamination.mark_contaminated(docs, benchmark))

    actual = [
        (row["doc_id"], *overlap.values())
        for row in result
        for overlap in row["overlaps"]
    ]
    assert Counter(actual) == {
        (1, 7, 200_000, 200_020, 19, 20): 2,
        (1, None, 200_000, 200_020, 19, 20): 2,
        (None, 7, 0, 20, 19, 20): 1,
        (None, None, 0, 20, 19, 20): 1,
    }
    clean_df = decontamination.drop_contaminated(docs, benchmark)
    assert bag(clean_df) == bag(docs.filter("text = 'clean'"))


def test_handles_empty_inputs(spark):
    text = TextGenerator(3).text(20)
    docs = documents(spark, [(1, text)])
    benchmark = frame(spark, ITEM_SCHEMA, [(1, text)])

    assert bag(decontamination.drop_contaminated(docs, benchmark.limit(0))) == bag(docs)
    assert decontamination.mark_contaminated(docs.limit(0), benchmark).isEmpty()
