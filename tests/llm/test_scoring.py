"""Compare the PPM and unigram models with reference implementations."""

import math
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import TextGenerator, documents, records
from wharfline.llm import scoring
from wharfline.llm.ppm import BOUNDARY, PpmModel


def context_byte_pairs(text, order):
    data = BOUNDARY * order + (text or "").encode() + BOUNDARY
    return [(data[i - order : i], data[i]) for i in range(order, len(data))]


class ReferencePpm:
    def __init__(self, texts, order):
        self.order = order
        self.trie = defaultdict(Counter)
        for text in texts:
            for context, byte in context_byte_pairs(text, order):
                for backoff in range(order + 1):
                    self.trie[context[backoff:]][byte] += 1

    def probability(self, context, byte):
        escape_prob, excluded = 1.0, set()
        for backoff in range(self.order + 1):
            successors = self.trie[context[backoff:]].items()
            counts = {
                symbol: count for symbol, count in successors if symbol not in excluded
            }
            if byte in counts:
                return escape_prob * (counts[byte] - 0.5) / sum(counts.values())
            if counts:
                escape_prob *= 0.5 * len(counts) / sum(counts.values())
            excluded |= set(counts)
        return escape_prob / (256 - len(excluded))

    def log10(self, text):
        events = Counter(context_byte_pairs(text, self.order))
        return sum(
            count * math.log10(self.probability(*event))
            for event, count in events.items()
        )


def tokens(text):
    return [*(text or "").encode().lower().split(), "end"]


@pytest.mark.parametrize(("order", "broadcast_events"), [(4, 30), (2, 10**6)])
def test_scores_match_reference_regardless_of_broadcast_limit(
    spark, order, broadcast_events
):
    generator = TextGenerator(order)
    vocabulary = [*generator.words(30), "Éa", "éa", "THE", "the"]
    train_texts = [" ".join(generator.choices(vocabulary, k=60)) for _ in range(20)]
    train_texts += [None, "", "", "\0"]
    texts = [
        *train_texts[:3],
        generator.text(40),
        "日本語\n😀",
        None,
        "",
        " ",
        "the \0" * 100_000,
    ]
    rows = [*enumerate(texts), (3, texts[3]), (3, "same id"), (None, "no id")]
    train_df = documents(spark, enumerate(train_texts))
    models = {
        "ppm": PpmModel.train(train_df, order),
        "words": scoring.UnigramModel.train(train_df),
    }

    result = records(scoring.score(documents(spark, rows), models, broadcast_events))

    reference_ppm = ReferencePpm(train_texts, order)
    counts = Counter(sum(map(tokens, train_texts), []))
    total = counts.total() + 0.5 * (len(counts) + 1)
    text_by_id_and_length = {
        (doc_id, len(context_byte_pairs(text, order))): text for doc_id, text in rows
    }
    assert Counter(row["doc_id"] for row in result) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in result:
        text = text_by_id_and_length[row["doc_id"], row["ppm"]["events"]]
        token_counts = [counts[token] for token in tokens(text)]
        assert row["ppm"]["log10"] == pytest.approx(reference_ppm.log10(text))
        assert row["words"] == {
            "events": len(token_counts),
            "known": sum(count > 0 for count in token_counts),
            "log10": pytest.approx(
                sum(math.log10((count + 0.5) / total) for count in token_counts)
            ),
        }


def test_probabilities_sum_to_one_for_each_context(spark):
    model = PpmModel.train(documents(spark, [(1, "abracadabra"), (2, "cab")]), order=2)
    contexts = [
        int.from_bytes(context, "little") for context in (b"ab", b"ra", b"za", b"zz")
    ]
    events_df = spark.range(256).selectExpr(
        "id", f"explode(array{tuple(contexts)}) AS context"
    )

    log_probs_df = model.probabilities(
        events_df.selectExpr("id * 65536 + context AS event")
    )

    probs_df = log_probs_df.selectExpr(
        "event % 65536 AS context", "pow(10, log10) AS chance"
    )
    totals = [total for _, total in probs_df.groupBy("context").sum("chance").collect()]
    assert totals == pytest.approx([1] * 4)


def test_handles_empty_inputs(spark):
    empty_df = documents(spark, [])
    models = {
        "ppm": PpmModel.train(empty_df),
        "words": scoring.UnigramModel.train(empty_df),
    }

    (row,) = records(scoring.score(documents(spark, [(1, "abc")]), models))

    assert row["ppm"] == {
        "events": 4,
        "known": 0,
        "log10": pytest.approx(-4 * math.log10(256)),
    }
    assert row["words"] == {"events": 2, "known": 0, "log10": 0}
    assert scoring.score(empty_df, models).isEmpty()
