"""Spelling variants of search query terms."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    concat,
    count,
    explode,
    left,
    length,
    levenshtein,
    lit,
    sequence,
    substr,
    transform,
)

from wharfline.functions.text import terms
from wharfline.search.corpus import Corpus
from wharfline.search.fields import CONTENT


def find_spelling_variants(corpus: Corpus, searches: DataFrame) -> DataFrame:
    """For each ``term`` of each search, find the terms in its index at edit distance 1.

    ``documents`` is the document frequency of each ``variant``. This reveals both misspelled
    queries and misspelled documents that a query misses. The symmetric delete algorithm avoids
    comparing against the whole vocabulary: two words one edit apart become equal after deleting at
    most one character from each, so their deletion variants serve as the join key.
    """
    query_terms = searches.select(
        "search_id",
        "index_name",
        explode(array_distinct(terms("query_text"))).alias("term"),
    )
    max_term_length = query_terms.agg(F.max(length("term"))).scalar()
    vocabulary = (
        corpus.current(CONTENT.string().alias("content"))
        .select(
            "index_name", explode(array_distinct(terms("content"))).alias("variant")
        )
        .filter(length("variant") <= max_term_length + 1)
        .groupBy("index_name", "variant")
        .agg(count("*").alias("documents"))
        .withColumn("form", explode(_generate_deletion_variants("variant")))
    )
    return (
        query_terms.withColumn("form", explode(_generate_deletion_variants("term")))
        .join(vocabulary, ["index_name", "form"])
        .filter(levenshtein("term", "variant", 1) == 1)
        .select("search_id", "term", "variant", "documents")
        .distinct()
    )


def _generate_deletion_variants(term_col: str) -> Column:
    """Return every single-character deletion of the term, followed by the term itself."""
    return transform(
        sequence(lit(0), length(term_col)),
        lambda offset: concat(left(term_col, offset), substr(term_col, offset + 2)),
    )
