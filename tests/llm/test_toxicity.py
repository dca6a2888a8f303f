"""Tests for segment search against a reference implementation and the model on unseen documents."""

import os
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    TextGenerator,
    documents,
    preserves_conflicting_columns,
    records,
)
from tests.support import bag, frame, tuples
from wharfline.llm import queries, tables
from wharfline.llm.toxicity import ToxicityModel, maximal_segments

# Nonsense words used as placeholders for toxic terms.
INSULTS = ["blargh", "snorfle", "grubnik"]
VOCABULARY = TextGenerator(0).words(300)


def generate_clean_text(generator, count):
    return " ".join(generator.choices(VOCABULARY, k=count))


def reference_maximal_segments(scores, start, end):
    spans = combinations(range(start, end + 1), 2)
    total, _, low, high = max(
        ((sum(scores[a:b]), a - b, a, b) for a, b in spans), default=[0] * 4
    )
    if total <= 0:
        return []
    left_segments = reference_maximal_segments(scores, start, low)
    return [
        *left_segments,
        (low, high, total),
        *reference_maximal_segments(scores, high, end),
    ]


@pytest.fixture(scope="module")
def model(spark):
    generator = TextGenerator(1)
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(500)]
    rows = [
        (
            doc_id,
            f"{generate_clean_text(generator, 40)} {generator.choice(INSULTS) * toxic} {generate_clean_text(generator, 20)}",
        )
        for doc_id, toxic in labels
    ]
    labels += [(0, 0), (None, 1), (1, None), (500, 1), (501, 0), (999, 1)]
    docs = documents(spark, [*rows, rows[0], (500, None), (501, ""), (None, "unnamed")])
    return ToxicityModel.train(docs, frame(spark, "doc_id long, toxic int", labels))


@given(st.lists(st.integers(-5, 4), max_size=25))
def test_maximal_segments_matches_reference(scores):
    assert maximal_segments(np.array(scores)) == reference_maximal_segments(
        scores, 0, len(scores)
    )


def test_finds_all_toxic_passages_in_long_text(spark, model):
    generator = TextGenerator(2)
    filler = generate_clean_text(generator, 90_000)
    text = f"é {filler} «Blargh, SNORFLE!» {filler} grubnik blargh"

    toxic, clean = records(
        model.score(
            documents(spark, [(1, text), (2, generate_clean_text(generator, 9000))])
        )
    )

    passages = [
        text[passage["start"] : passage["end"]] for passage in toxic["passages"]
    ]
    assert passages == ["Blargh, SNORFLE", "grubnik blargh"]
    assert toxic["score"] > 0.9
    assert clean["score"] < 0.1 and clean["passages"] == []


def test_scores_and_filters_edge_case_rows(spark, model):
    toxic_rows = [(None, "blargh"), (4, "grubniks"), (4, "grubniks")]
    docs = documents(spark, [(1, None), (2, ""), (3, "?!"), *toxic_rows])

    scored = records(model.score(docs))

    assert [round(row["score"]) for row in scored] == [0, 0, 0, 1, 1, 1]
    assert preserves_conflicting_columns(scored)
    assert bag(model.drop_toxic(docs, 0.5)) == bag(docs.filter("doc_id < 4"))
    assert model.score(docs.limit(0)).isEmpty()


def test_model_trained_without_labels_returns_neutral_score(spark):
    docs = documents(spark, [(1, "some words")])

    untrained_model = ToxicityModel.train(
        docs, frame(spark, "doc_id long, toxic int", [])
    )

    assert tuples(untrained_model.score(docs).select("score", "passages")) == [
        (0.5, [])
    ]


def test_accuracy_on_held_out_labels(spark):
    dataset_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores_df = queries.toxicity_scores(spark, dataset_dir).filter("held_out")

    labelled_df = scores_df.join(tables.load(spark, dataset_dir, "labels"), "doc_id")

    confusion_matrix = bag(labelled_df.select("toxic", "predicted"))
    assert confusion_matrix[1, 1] >= 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.005 * confusion_matrix[0, 0]
