"""Per-index document ranking with BM25 (Robertson and Zaragoza, 2009)."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    avg,
    coalesce,
    col,
    count,
    crc32,
    explode,
    expr,
    lit,
    pmod,
    sort_array,
    substring,
)

from wharfline.functions.text import terms
from wharfline.operators.joins import lookup
from wharfline.operators.ordering import PRESHUFFLE_RANK_LIMIT, top_per_group
from wharfline.scratch import checkpoint, spool
from wharfline.search.corpus import DOCUMENT_KEY, Corpus
from wharfline.search.fields import CONTENT, Field

# BM25 parameters for term frequency saturation and document length normalization.
K1 = 1.2
B = 0.75

DEFAULT_HITS = 10

# Size of the hash filter applied during the scan for a batch of searches, regardless of the number
# of query terms. False positives are dropped in the join.
_FILTER_BYTES = 2**17


def tokenize_query(spark: SparkSession, text: str) -> list[str]:
    """Split a query into ordered terms using the same tokenizer as the documents."""
    return spark.sql("VALUES (0)").select(terms(lit(text))).first()[0]


def with_term_stats(
    corpus: Corpus, query_terms: list[str], field: Field = CONTENT
) -> Corpus:
    """Add each version's token count as ``length`` and its query term occurrences as ``terms``."""
    return _tokenize_and_filter(corpus, field, lambda term: term.isin(query_terms))


def compute_term_scores(
    documents: DataFrame, strategy: str | None = "broadcast"
) -> DataFrame:
    """Compute the BM25 ``score`` per document and term, given all documents' ``with_term_stats``.

    The statistics have one row per index and query term, and are broadcast by default, which suits
    a single query. For arbitrarily many terms, pass ``strategy=None`` to let Spark choose the join
    strategy by size.
    """
    index_stats = (
        documents.filter("length > 0")
        .groupBy("index_name")
        .agg(count("*").alias("documents"), avg("length").alias("mean_length"))
    )
    # Sorting makes equal terms adjacent, so term frequencies are run lengths within each row.
    run_starts = "filter(sequence(0, size(terms)), i -> NOT (get(terms, i) <=> get(terms, i - 1)))"
    postings = (
        documents.filter("size(terms) > 0")
        .withColumn("terms", sort_array("terms"))
        .withColumn("starts", expr(run_starts))
        .selectExpr("*", "posexplode(slice(starts, 2, size(starts))) AS (run, after)")
        .selectExpr(
            *DOCUMENT_KEY,
            "length",
            "terms[after - 1] AS term",
            "after - starts[run] AS frequency",
        )
    )
    doc_freqs = postings.groupBy("index_name", "term").agg(
        count("*").alias("document_frequency")
    )
    term_stats = doc_freqs.join(index_stats, "index_name")
    postings_with_stats = lookup(
        postings, term_stats, ["index_name", "term"], strategy=strategy
    )
    return postings_with_stats.select(*DOCUMENT_KEY, "term", bm25().alias("score"))


def bm25() -> Column:
    """Compute a term's BM25 score from document, term and index statistics."""
    return expr(
        f"""ln(1 + (documents - document_frequency + 0.5D) / (document_frequency + 0.5D))
            * ({K1}D + 1) * frequency
            / (frequency + {K1}D * (1 - {B}D + {B}D * length / mean_length))"""
    )


def relevance_order() -> list[Column]:
    """Return the sort keys for hits: descending score, then document ID.

    Scores are rounded to six decimals so that floating-point summation order does not affect
    the ranking.
    """
    return [F.round("score", 6).desc(), col("doc_id")]


def top_hits_per_index(term_scores: DataFrame, size: int) -> DataFrame:
    """Sum ``compute_term_scores`` output per document and keep each index's top ``size`` hits."""
    scores = term_scores.groupBy(*DOCUMENT_KEY).agg(F.sum("score").alias("score"))
    top_hits = top_per_group(scores, ["index_name"], relevance_order(), size)
    return top_hits.select("index_name", "place", "doc_id", "score")


def rank(corpus: Corpus, text: str, size: int = DEFAULT_HITS) -> DataFrame:
    """Return the top ``size`` documents per index that match any query term."""
    query_terms = tokenize_query(corpus.versions.sparkSession, text)
    documents = checkpoint(
        with_term_stats(corpus, query_terms).current("length", "terms")
    )
    return top_hits_per_index(compute_term_scores(documents), size)


def rank_saved(corpus: Corpus, searches: DataFrame) -> DataFrame:
    """Run a batch of saved searches in a single pass over the documents.

    For each ``search_id``, returns the top ``max_hits`` documents in its ``index_name`` for its
    ``query_text``.
    """
    query_terms = searches.select(
        "search_id",
        "index_name",
        coalesce("max_hits", lit(DEFAULT_HITS)).alias("max_hits"),
        explode(array_distinct(terms("query_text"))).alias("term"),
    ).filter("max_hits > 0")
    tokenized = _tokenize_and_filter(corpus, CONTENT, _build_term_filter(query_terms))
    scores = (
        compute_term_scores(
            checkpoint(tokenized.current("length", "terms")), strategy=None
        )
        .join(query_terms, ["index_name", "term"])
        .groupBy("search_id", "max_hits", "doc_id")
        .agg(F.sum("score").alias("score"))
    )
    # Rank searches with a large ``max_hits`` separately, so only their candidates are fully sorted.
    needs_full_sort = col("max_hits") >= PRESHUFFLE_RANK_LIMIT
    limits = dict(
        query_terms.groupBy(needs_full_sort).agg(F.max("max_hits")).collect()
    ) or {False: 0}
    scores = spool(scores) if len(limits) > 1 else scores
    ranked = (
        top_per_group(
            scores.filter(needs_full_sort == full_sort),
            ["search_id"],
            relevance_order(),
            limit,
        )
        for full_sort, limit in limits.items()
    )
    top_hits = reduce(DataFrame.unionByName, ranked)
    return top_hits.filter("place <= max_hits").select(
        "search_id", "place", "doc_id", "score"
    )


def _tokenize_and_filter(
    corpus: Corpus, field: Field, predicate: Callable[[Column], Column]
) -> Corpus:
    corpus = corpus.derive("terms", terms(field.string())).derive(
        "length", array_size("terms")
    )
    return corpus.derive("terms", F.filter("terms", predicate))


def _build_term_filter(query_terms: DataFrame) -> Callable[[Column], Column]:
    """Build a Bloom-style filter on ``term`` with no false negatives and few false positives."""

    def hash_bucket(term: Column | str) -> Column:
        return pmod(crc32(term), lit(_FILTER_BYTES)).cast("int")

    byte_mask = bytearray(_FILTER_BYTES)
    for (bucket,) in query_terms.select(hash_bucket("term")).distinct().collect():
        byte_mask[bucket] = 1
    return lambda term: substring(lit(byte_mask), hash_bucket(term) + 1, 1) == lit(
        b"\1"
    )
