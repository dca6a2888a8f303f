"""Tests for HTML main-text extraction. All pages defined here are synthetic."""

import html
import re
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.support import frame, tuples
from wharfline.llm import html_extraction, tables
from wharfline.llm.boosting import BoostedTrees
from wharfline.llm.dom import Forest
from wharfline.llm.html_extraction import Extractor

FIRST_PARAGRAPH = (
    "The harbour reopened on Monday after three weeks of repairs to the outer wall. "
    * 3
)
SECOND_PARAGRAPH = (
    "Ferries will return to their usual timetable once the channel has been dredged. "
    * 2
)
BODY = f"<h1>Harbour reopens</h1><p>{FIRST_PARAGRAPH}</p>{{}}<h2>What next</h2><p>{SECOND_PARAGRAPH}</p>"
ARTICLE = (
    f"Harbour reopens\n{FIRST_PARAGRAPH.strip()}\nWhat next\n{SECOND_PARAGRAPH.strip()}"
)
LINKS = "<ul><li><a href=/>Home</a><li><a href=/n>News</a><li><a href=/s>Sport</a></ul>"
COMMENT = "<p>I have waited for this for weeks, and I still think that it took far too long.</p>"

LAYOUTS = [
    f"""<header><h1>The Gazette</h1><nav>{LINKS}</nav></header><main><article>
        {BODY.format("<aside>Read our guide to the best beaches.</aside>")}</article>
        <section id=comments><h3>Comments</h3><article>{COMMENT * 9}</article></section></main>
        <footer><p>All rights reserved.</p></footer>""",
    f"""<div class=cookieBanner>We use cookies to improve this site.<button>OK</button></div>
        <div class="wrap with-sidebar"><div id=story>
        {BODY.format('<div class="ad-slot"><p>Buy two, get one free.</p></div>')}
        <div class=comment-list><div>{COMMENT}</div><div>{COMMENT}</div></div></div>
        <div class=sidebar><p>About us: a small paper by the sea.</p>{LINKS}</div></div>""",
    f"""<div class=x1>{LINKS}</div><div class=x2>
        {BODY.format("<form><p>Get our newsletter</p><input></form>")}</div>
        <div class=x3><a href=/i>Imprint</a> &copy; Gazette</div>""",
]


@pytest.fixture(scope="module")
def extractor(spark, sample_dir):
    return Extractor.train_without_labels(
        tables.load(spark, sample_dir, "pages"), max_pages=20
    )


def extract(spark, extractor, pages):
    df = frame(spark, "html string, text int", [(page, 0) for page in pages])
    return [text for (text,) in tuples(df.select(extractor.main_text(col("html"))))]


def test_extracts_article_from_handwritten_layouts(spark, extractor):
    assert extract(spark, extractor, LAYOUTS) == [ARTICLE] * len(LAYOUTS)


def test_accuracy_on_held_out_layouts(spark, extractor):
    pages_df = html_extraction.generate_synthetic_pages(
        spark, first_seed=10_000, count=300
    )

    pairs = tuples(pages_df.select("text", extractor.main_text(col("html"))))

    blocks = [[set(text.split("\n")) for text in pair] for pair in pairs]
    num_correct = sum(len(expected & actual) for expected, actual in blocks)
    assert (
        num_correct / sum(len(expected | actual) for expected, actual in blocks) > 0.97
    )


def test_extracts_articles_from_sample_pages(spark, extractor, sample_dir):
    pages_df = tables.load(spark, sample_dir, "pages")

    for page, text in tuples(pages_df.select("html", extractor.main_text(col("html")))):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split()) for part in re.split("<.*?>", article)
        )
        assert text == "\n".join(filter(None, blocks))


def test_handles_null_empty_large_and_duplicate_pages(spark, extractor):
    long_page = f"<article><h1>Log</h1>{f'<p>{FIRST_PARAGRAPH}' * 5000}</article>"
    nested_page = f"{'<div>' * 3000}<article>{BODY.format('')}"
    pages = [None, "", f"<nav>{LINKS}</nav>", nested_page, nested_page, long_page]

    texts = extract(spark, extractor, pages)

    assert texts == [
        "",
        "",
        "",
        ARTICLE,
        ARTICLE,
        "Log" + f"\n{FIRST_PARAGRAPH.strip()}" * 5000,
    ]
    assert extract(spark, extractor, []) == []


def test_parses_text_blocks_from_malformed_html():
    page = """<title>T</title><script>x = "</p>"</script></div>
        <p><b>a &amp;\n b&#33;<p>c<i>d</i><br>e
        <![odd]><!-- f --><span hidden>g</span><ul><li>h<li>i<ul><li>j</ul></ul>k
        <p style="display: none">l<p>m"""
    forest = Forest.parse([page])

    (text,) = forest.page_texts(np.ones(len(forest.texts), dtype=bool))

    assert text.split("\n") == ["a & b!", "cd", "e", "h", "i", "j", "k", "m"]


def test_decode_finds_optimal_tree_consistent_labelling():
    forest = Forest.parse(["<div><p>a<p>b</div><div>c<p>d</div>"])
    labellings = np.array(list(product([False, True], repeat=len(forest.texts))))
    valid_labellings = labellings[
        (labellings <= labellings[:, forest.parent]).all(axis=1)
    ]

    for log_odds in np.random.default_rng(1).normal(size=(50, len(forest.texts))):
        expected = valid_labellings[(valid_labellings @ log_odds).argmax()]
        assert html_extraction.decode(forest, log_odds).tolist() == expected.tolist()


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(2).random((3, 4000), dtype=np.float32)
    labels = (features[0] > 0.3) ^ (features[1] > 0.6)

    model = BoostedTrees.fit(features[:, :3000], labels[:3000], trees=10, depth=3)

    assert np.mean((model.log_odds(features[:, 3000:]) > 0) == labels[3000:]) > 0.97
