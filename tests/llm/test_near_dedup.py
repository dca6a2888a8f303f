"""Compare near-duplicate clustering with a brute-force all-pairs reference."""

from collections import Counter
from operator import eq

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    TextGenerator,
    reference_components,
    documents,
    preserves_conflicting_columns,
    records,
)
from tests.support import bag, frame, tuples
from wharfline.llm import buckets, near_dedup
from wharfline.llm.workspace import CheckpointWorkspace


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def test_clusters_match_brute_force(spark):
    generator = TextGenerator(1)
    base_text = generator.text(150)
    long_text = generator.text(40_000)
    variants = [
        generator.edited(base_text, generator.randint(0, 5)) for _ in range(120)
    ]
    two_hop_variants = [generator.edited(text, 1) for text in variants[:60]]
    edit_chain = [generator.text(100)]
    for _ in range(40):
        edit_chain.append(generator.edited(edit_chain[-1], 1))
    words = generator.words(24)
    threshold_cases = [" ".join(part) for part in (words, words[:21], words[4:])]
    edge_cases = [
        None,
        None,
        "",
        " \n",
        "one two",
        "ONE\ttwo",
        "one two three",
        "É",
        "é",
        "a " * 50,
    ]
    texts = [*variants, *two_hop_variants, *edit_chain, *threshold_cases, *edge_cases]
    texts += [
        long_text,
        generator.edited(long_text, 300),
        generator.edited(long_text, 1500),
    ]
    generator.shuffle(texts)
    docs = documents(spark, enumerate(texts))

    clusters_df = near_dedup.near_duplicate_classes(
        docs, near_dedup.MinHash(threshold=0.85)
    )

    shingle_sets = list(map(shingles, texts))
    assert sorted(tuples(clusters_df)) == [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in enumerate(reference_components(shingle_sets, percent=85))
    ]


def test_keeps_one_row_per_cluster(spark):
    generator = TextGenerator(2)
    text = generator.text(200)
    other_text = generator.text(200)
    null_id_text = generator.text(50)
    rows = [
        (5, text),
        (5, text),
        (None, text),
        (9, generator.edited(text, 1)),
        (9, other_text),
    ]
    rows += [(None, null_id_text), (1, None), (2, "")]

    result = records(near_dedup.drop_near_duplicates(documents(spark, rows)))

    expected = [(5, text), (9, other_text), (None, null_id_text), (1, None), (2, "")]
    assert Counter((row["doc_id"], row["text"]) for row in result) == Counter(expected)
    assert preserves_conflicting_columns(result)


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs = documents(spark, [(3, "a b"), (3, "a b"), (None, "a b"), (None, "c")])

    assert bag(near_dedup.near_duplicate_classes(docs)) == Counter(
        [(3, 1, 3, True), (3, 1, 3, True), (None, 1, 3, False), (None, 1, None, False)]
    )
    assert near_dedup.near_duplicate_classes(docs.limit(0)).isEmpty()


def test_odd_sketches_estimate_high_jaccard_similarity_within_tolerance(spark):
    generator = TextGenerator(3)
    base_text = generator.text(1000)
    texts = [generator.edited(base_text, num_edits) for num_edits in range(20)]
    sketches_df = near_dedup.compute_sketches(
        documents(spark, enumerate(texts)), near_dedup.MinHash()
    )
    base_sketch = lit(sketches_df.filter("doc_id = 0").first().sketch)

    estimates_df = sketches_df.select(
        "doc_id", near_dedup.estimated_similarity(base_sketch, col("sketch"))
    )

    for doc_id, estimate in tuples(estimates_df):
        a = shingles(base_text)
        b = shingles(texts[doc_id])
        assert estimate == pytest.approx(len(a & b) / len(a | b), abs=0.05)


def test_tiling_generates_exactly_the_cross_cluster_pairs(spark):
    members = [(7, node, 40, 0) for node in range(40)]
    shared_df = frame(spark, "bucket long, node long, size long, pivot long", members)
    roots = {node: 0 if node < 28 else node // 2 for node in range(1, 40)}
    unresolved_df = buckets.find_unresolved_buckets(
        shared_df, frame(spark, "node long, root long", roots.items())
    )
    profiles_df = shared_df.selectExpr("node", "0 AS profile")

    with CheckpointWorkspace(spark) as workspace:
        pairs = tuples(
            buckets.remaining_pairs(
                unresolved_df, profiles_df, eq, workspace, tile_size=4
            )
        )

    expected = [(a, b) for a in roots for b in roots if a < b and roots[a] != roots[b]]
    assert sorted(pairs) == expected
