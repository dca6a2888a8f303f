"""A persisted inverted index, and approximate term counts for unindexed corpora."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    explode_outer,
    expr,
    inline,
    inline_outer,
)

from wharfline.functions.text import terms
from wharfline.scratch import spool_and_count
from wharfline.search import ranking
from wharfline.search.corpus import DOCUMENT_KEY, Corpus
from wharfline.search.fields import CONTENT
from wharfline.session import changed_settings
from wharfline.sources.catalog import Database

# A posting takes about 100 bytes during a sort, several times its size in a shuffle.
POSTINGS_PER_TASK = 1_000_000

# Spark packs files into tasks by size, and a stored posting takes only a few bytes. But with more
# than 200 shuffle partitions, a map task buffers all its rows in memory to sort them by partition.
_ONE_FILE_PER_TASK = {
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.files.openCostInBytes": "128m",
}

_POSTINGS = "term_postings"
_DICTIONARY = "term_dictionary"


@dataclass(frozen=True)
class TermIndex:
    """Postings and dictionary tables that serve term queries without reading any documents.

    Postings are sorted by term, so a lookup skips nearly all Parquet row groups, while a very
    common term is still distributed across many files.
    """

    database: Database

    def build(self, corpus: Corpus) -> None:
        """Index the current documents, replacing all existing entries."""
        spark = self.database.spark
        # Materialize the postings so that sampling the sort keys does not tokenize all text again.
        with changed_settings(
            spark, {"spark.sql.files.maxRecordsPerFile": str(POSTINGS_PER_TASK)}
        ):
            postings_df, num_postings = spool_and_count(_postings(corpus))
        num_partitions = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(num_postings / POSTINGS_PER_TASK),
        )
        sort_keys = ("term", *DOCUMENT_KEY)
        with changed_settings(spark, _ONE_FILE_PER_TASK):
            sorted_df = postings_df.repartitionByRange(
                num_partitions, *sort_keys
            ).sortWithinPartitions(*sort_keys)
            dictionary_df = (
                self.database.publish(_POSTINGS, sorted_df)
                .groupBy("index_name", "term")
                .agg(
                    count("*").alias("document_frequency"),
                    F.sum("frequency").alias("occurrences"),
                    expr("count_if(first_position = 1) AS documents_begun"),
                )
            )
            self.database.publish(_DICTIONARY, dictionary_df)

    def entries(self) -> DataFrame:
        """Return one row per term and document containing it. Filter on ``term`` for a lookup."""
        doc_frequency_df = self.database.table(_DICTIONARY).select(
            "index_name", "term", "document_frequency"
        )
        return self.database.table(_POSTINGS).join(
            doc_frequency_df, ["index_name", "term"]
        )

    def rank(self, text: str, size: int = ranking.DEFAULT_HITS) -> DataFrame:
        """Return the same result as ``ranking.rank``, reading only the query terms' postings."""
        dictionary_df = self.database.table(_DICTIONARY)
        index_stats_df = dictionary_df.groupBy("index_name").agg(
            expr("sum(documents_begun) AS documents"),
            expr("sum(occurrences) / sum(documents_begun) AS mean_length"),
        )
        is_query_term = col("term").isin(
            ranking.tokenize_query(self.database.spark, text)
        )
        query_terms_df = dictionary_df.filter(is_query_term).join(
            index_stats_df, "index_name"
        )
        postings_df = self.database.table(_POSTINGS).filter(is_query_term)
        entries_df = postings_df.join(query_terms_df, ["index_name", "term"])
        return ranking.top_hits_per_index(
            entries_df.withColumn("score", ranking.bm25()), size
        )


def frequent_terms(corpus: Corpus, min_share: float = 0.002) -> DataFrame:
    """Return each index's frequent terms with estimated ``occurrences`` and exact ``total_terms``.

    Includes every term that makes up at least ``min_share`` of the index's tokens, and none below
    half that. Each task keeps one fixed-size sketch per index, so the vocabulary is not shuffled.
    """
    # The sketch's error is below 4 / max_tracked of all tokens, which is a tenth of min_share.
    max_tracked = math.ceil(40 / min_share)
    top_k = math.ceil(2 / min_share)
    return (
        _explode_terms(corpus)
        .groupBy("index_name")
        .agg(
            expr(f"approx_top_k(term, {top_k}, {max_tracked}) AS top"),
            count("*").alias("total_terms"),
        )
        .select("index_name", inline("top").alias("term", "occurrences"), "total_terms")
        .filter(col("occurrences") >= col("total_terms") * min_share * 0.75)
    )


def _postings(corpus: Corpus) -> DataFrame:
    """Build one posting per document and term, computing frequencies within each document's row.

    Sorting a document's tokens by term and position gives one contiguous run per term. A task thus
    holds one document in memory at a time, whereas a groupBy would hold every document's postings.
    """
    sorted_tokens_sql = "sort_array(arrays_zip(terms, positions))"
    run_starts_sql = """filter(
        sequence(0, length), i -> NOT (get(sorted, i).terms <=> get(sorted, i - 1).terms))"""
    postings_sql = """transform(slice(starts, 2, size(starts)), (after, run) -> struct(
        sorted[starts[run]].terms AS term,
        after - starts[run] AS frequency,
        sorted[starts[run]].positions AS first_position))"""
    return (
        _tokenize_documents(corpus)
        .withColumn("positions", expr("slice(sequence(1, length), 1, length)"))
        .withColumn("sorted", expr(sorted_tokens_sql))
        .withColumn("starts", expr(run_starts_sql))
        .select(*DOCUMENT_KEY, "length", inline_outer(expr(postings_sql)))
        .filter("term IS NOT NULL")
        .select("index_name", "term", "doc_id", "length", "frequency", "first_position")
    )


def _explode_terms(corpus: Corpus) -> DataFrame:
    return (
        _tokenize_documents(corpus)
        .select("index_name", explode_outer("terms").alias("term"))
        .filter("term IS NOT NULL")
    )


def _tokenize_documents(corpus: Corpus) -> DataFrame:
    return (
        corpus.current(CONTENT.string().alias("content"))
        .withColumn("terms", terms("content"))
        .withColumn("length", array_size("terms"))
    )
