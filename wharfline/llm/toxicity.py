"""Detect toxic passages as maximal scoring segments and use them to score documents.

Each word's score is its log-odds of coming from a toxic document, minus a constant drift. A linear
scan finds all maximal segments with a positive sum, so a short insult is detected even in a long,
otherwise clean text. In clean text of ``n`` words, about ``K n exp(-lambda s)`` segments reach a
score ``s``, so the maximum follows an extreme-value distribution (Karlin and Altschul, 1990). This
distribution identifies significant passages, which are aggregated into a per-document evidence
score. Logistic regression then calibrates that score to a probability.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    arrow_udf,
    broadcast,
    col,
    exp,
    greatest,
    lit,
    ln,
    log1p,
    struct,
    transform,
    xxhash64,
)

from wharfline.functions.evaluation import evaluate_once
from wharfline.llm import arrays
from wharfline.llm.documents import unpack_row
from wharfline.llm.frequent import is_frequent
from wharfline.llm.words import Words
from wharfline.llm.workspace import CheckpointWorkspace

# Dirichlet prior weights, in pseudo-documents. Stems are smoothed towards the corpus estimate and
# words towards their stem's, so rare variants of an insult contribute but one-off words do not.
_PRIOR_WEIGHTS = (3.0, 10.0)
_STEM_BYTES = 4
# Subtracted from each word's log-odds so that ordinary text has a negative expected score.
_DRIFT = 1.5
# A passage is significant if clean text of the same length reaches its score less often than this.
_SIGNIFICANCE = 0.05

_SCAN_SCHEMA = (
    "n_words long, segments array<struct<start: long, end: long, score: double>>"
)


class ExtremeValueDistribution(NamedTuple):
    """Distribution of segment scores in clean text: ``rate`` is K and ``decay`` is lambda."""

    rate: float
    decay: float

    def surprise(self, scan: Column, segment: Column) -> Column:
        """Return the negative log E-value (the expected count of such segments in clean text)."""
        return self.decay * segment["score"] - ln(self.rate * scan["n_words"])

    def passages(self, scan: Column) -> Column:
        """Return the statistically significant segments."""
        threshold = -math.log(_SIGNIFICANCE)
        return F.filter(
            scan["segments"], lambda segment: self.surprise(scan, segment) >= threshold
        )

    def evidence(self, scan: Column) -> Column:
        """Return ``log1p`` of the passages' total surprisal, falling back to the top segment's."""
        surprisals = transform(
            scan["segments"], lambda segment: self.surprise(scan, segment)
        )
        significant = F.filter(
            surprisals, lambda surprisal: surprisal >= -math.log(_SIGNIFICANCE)
        )
        total = aggregate(significant, lit(0.0), lambda acc, surprisal: acc + surprisal)
        return log1p(greatest(total, array_max(surprisals)))


@dataclass(frozen=True)
class ToxicityModel:
    """Per-class word and stem counts, with extreme-value and logistic calibration parameters."""

    lexicon: Broadcast
    extremes: ExtremeValueDistribution
    intercept: float
    slope: float

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_labels: int = 250_000,
        max_terms: int = 2**20,
    ) -> Self:
        """Train on the documents that ``labels`` marks as ``toxic`` (1) or clean (0).

        At most ``max_labels`` ids are sampled by hash, and the vocabulary is limited to the
        ``max_terms`` most frequent words and stems. Null labels and ids are ignored, an id with
        conflicting labels is treated as toxic, and identical texts are deduplicated. Without
        labels, every score is 0.5.
        """
        with CheckpointWorkspace(docs.sparkSession) as workspace:
            examples = workspace.keep(
                _build_training_examples(docs, labels, max_labels)
            )
            counts = workspace.keep(_count_terms(examples))
            terms = counts.where(is_frequent(counts, max_terms)).toArrow()
            lexicon = docs.sparkSession.sparkContext.broadcast(
                [terms[name].to_numpy() for name in ("term", "count", "toxic")]
            )
            # Leave-one-out: exclude each example's own counts so it is scored like unseen text.
            scan = _scan(lexicon, col("text"), own_label=col("toxic"))
            scans = workspace.keep(examples.select("toxic", scan.alias("scan")))
            distribution = _fit_extreme_value_distribution(scans.where("toxic = 0"))
            evidence = F.round(distribution.evidence(col("scan")), 2)
            histogram = scans.groupBy(evidence, "toxic").count().collect()
        return cls(lexicon, distribution, *_fit_logistic(sorted(histogram)))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (the toxicity probability) and ``passages`` columns.

        Each passage has a half-open character range from ``start`` to ``end`` and its own
        ``score``. Existing columns with the same names are overwritten. Texts are never truncated.
        Null and empty texts have no passages and get the lowest score. Scores depend only on the
        text, so duplicate rows get the same score. Empty input produces empty output.
        """
        results = {
            "score": self._probability(),
            "passages": self.extremes.passages(col("scan")),
        }
        return unpack_row(self._scanned(docs), results)

    def drop_toxic(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the input rows whose toxicity score is below ``threshold``, unchanged."""
        return (
            self._scanned(docs).where(self._probability() < threshold).select("row.*")
        )

    def _scanned(self, docs: DataFrame) -> DataFrame:
        packed_df = docs.select(struct("*").alias("row"))
        return packed_df.withColumn(
            "scan", evaluate_once(_scan(self.lexicon, col("row.text"), lit(None)))
        )

    def _probability(self) -> Column:
        return 1 / (
            1 + exp(-self.intercept - self.slope * self.extremes.evidence(col("scan")))
        )


class _CandidateSegment(NamedTuple):
    """A segment with the cumulative scores ``before`` and ``after`` it.

    ``lower`` is the index of the nearest preceding candidate with a smaller ``before``, or -1.
    """

    start: int
    end: int
    before: float
    after: float
    lower: int


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Find all maximal scoring segments in linear time (Ruzzo and Tompa, 1999).

    Returns ``(start, end, sum)`` tuples. If nested segments have the same sum, the shorter is kept.
    """
    positions = np.flatnonzero(scores > 0)
    if not len(positions):
        return []
    totals = np.concatenate([[0], np.cumsum(scores)])
    steps = zip(
        positions.tolist(), totals[positions].tolist(), totals[positions + 1].tolist()
    )
    candidates: list[_CandidateSegment] = []
    for position, before, after in steps:
        start, prev_index = position, len(candidates) - 1
        while True:
            while prev_index >= 0 and candidates[prev_index].before >= before:
                prev_index = candidates[prev_index].lower
            if prev_index < 0 or candidates[prev_index].after >= after:
                break
            previous = candidates[prev_index]
            del candidates[prev_index:]
            start = previous.start
            before = previous.before
            prev_index = previous.lower
        candidates.append(
            _CandidateSegment(start, position + 1, before, after, prev_index)
        )
    return [
        (segment.start, segment.end, segment.after - segment.before)
        for segment in candidates
    ]


class _Lexicon:
    """Total and toxic document frequencies for each word and stem."""

    def __init__(
        self, terms: np.ndarray, counts: np.ndarray, toxic: np.ndarray
    ) -> None:
        self._terms = pd.Index(terms)
        self._counts = np.append(counts, 0)
        self._toxic = np.append(toxic, 0)
        self._share = (toxic.sum() + 1) / (counts.sum() + 2)

    def scan(self, texts: pa.Array, own_labels: pa.Array) -> pa.StructArray:
        """Find each text's maximal segments, scoring labelled (training) texts leave-one-out."""
        words = Words.normalised(texts)
        labels = np.repeat(own_labels.fill_null(-1).to_numpy(), words.counts)
        scores = self._log_odds(words, labels) - _DRIFT
        text_segments = [
            maximal_segments(row) for row in np.split(scores, words.offsets[1:])[:-1]
        ]
        offsets = arrays.lengths_to_offsets(
            [len(segments) for segments in text_segments]
        )
        table = np.array(
            [segment for segments in text_segments for segment in segments]
        ).reshape(-1, 3)
        start_word, end_word = (
            table[:, :2].astype(int).T + words.offsets[arrays.row_indices(offsets)]
        )
        start, end = words.character_places(
            np.stack([words.starts[start_word], words.ends[end_word - 1]])
        )
        segments = arrays.struct(start=start, end=end, score=table[:, 2])
        return arrays.struct(
            n_words=words.counts, segments=arrays.to_lists(segments, offsets)
        )

    def _log_odds(self, words: Words, own_labels: np.ndarray) -> np.ndarray:
        toxic_rate = self._share
        for terms, prior_weight in zip(_terms(words), _PRIOR_WEIGHTS):
            term_indices = self._terms.get_indexer(terms)
            counts = np.maximum(self._counts[term_indices] - (own_labels >= 0), 0)
            toxic_counts = np.maximum(self._toxic[term_indices] - (own_labels == 1), 0)
            toxic_rate = (toxic_counts + prior_weight * toxic_rate) / (
                counts + prior_weight
            )
        return np.log(toxic_rate / (1 - toxic_rate)) - math.log(
            self._share / (1 - self._share)
        )


def _terms(words: Words) -> list[np.ndarray]:
    """Return the stem hashes and the word hashes."""
    return [
        words.stems(_STEM_BYTES).hashes(1).view(np.int64),
        words.hashes().view(np.int64),
    ]


def _scan(lexicon: Broadcast, text: Column, own_label: Column) -> Column:
    @arrow_udf(_SCAN_SCHEMA)
    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        scanner = _Lexicon(*lexicon.value)
        for texts, labels in batches:
            slices = arrays.text_slices(texts)
            yield pa.concat_arrays(
                [scanner.scan(texts[rows], labels[rows]) for rows in slices]
            )

    return scan(text, own_label.cast("int"))


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_labels: int
) -> DataFrame:
    sample = (
        labels.select("doc_id", col("toxic").cast("int"))
        .where("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_labels)
    )
    return (
        docs.select("doc_id", "text")
        .where("text IS NOT NULL")
        .join(broadcast(sample), "doc_id")
        .groupBy(xxhash64("text"))
        .agg(F.min("text").alias("text"), F.max("toxic").alias("toxic"))
        .select("text", "toxic")
    )


def _count_terms(examples: DataFrame) -> DataFrame:
    """Compute each term's document frequency in all (``count``) and toxic (``toxic``) examples."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, 4 * arrays.SLICE_BYTES):
            words = Words.normalised(batch["text"])
            for hashes in _terms(words):
                doc_terms, offsets = arrays.distinct_per_row(hashes, words.offsets)
                codes, terms = pd.factorize(doc_terms)
                toxic_codes = codes[
                    np.repeat(batch["toxic"].to_numpy() == 1, np.diff(offsets))
                ]
                toxic_counts = np.bincount(toxic_codes, minlength=len(terms))
                yield pa.record_batch(
                    {"term": terms, "count": np.bincount(codes), "toxic": toxic_counts}
                )

    partial_counts = examples.mapInArrow(
        count_batches, "term long, count long, toxic long"
    )
    return partial_counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in ("count", "toxic"))
    )


def _fit_extreme_value_distribution(clean_scans: DataFrame) -> ExtremeValueDistribution:
    """Fit by maximum likelihood, adding a pseudo-segment of score 1 so a fit always exists."""
    n_words, n_segments, total_score = clean_scans.selectExpr(
        "coalesce(sum(scan.n_words), 0)",
        "coalesce(sum(size(scan.segments)), 0)",
        "coalesce(sum(aggregate(scan.segments.score, 0D, (so_far, score) -> so_far + score)), 0)",
    ).first()
    return ExtremeValueDistribution(
        rate=(n_segments + 1) / (n_words + 1),
        decay=(n_segments + 1) / (total_score + 1),
    )


def _fit_logistic(histogram: list[tuple[float, int, int]]) -> tuple[float, float]:
    """Fit an L2-regularised logistic regression using Newton's method.

    Takes ``(evidence, label, count)`` tuples and returns the intercept and slope.
    """
    evidence, labels, counts = np.array(histogram, dtype=float).reshape(-1, 3).T
    features = np.stack([np.ones_like(evidence), evidence])
    ridge = 0.1
    weights = np.zeros(2)
    for _ in range(50):
        probs = 1 / (1 + np.exp(-weights @ features))
        gradient = features @ (counts * (probs - labels)) + ridge * weights
        hessian = (
            features * counts * probs * (1 - probs)
        ) @ features.T + ridge * np.eye(2)
        weights -= np.linalg.solve(hessian, gradient)
    return float(weights[0]), max(float(weights[1]), 0.0)
