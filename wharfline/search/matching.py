"""Finding phrases, misspelt words, and the saved searches that a document satisfies."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_min,
    array_size,
    explode,
    get,
    greatest,
    length,
    levenshtein,
    lit,
    lower,
    struct,
    transform,
    when,
)

from wharfline.functions.text import terms
from wharfline.search.corpus import DOCUMENT_KEY, Corpus
from wharfline.search.fields import CONTENT, Field
from wharfline.search.ranking import tokenize_query


def match_phrase(
    corpus: Corpus, text: str, context: int = 3, field: Field = CONTENT
) -> DataFrame:
    """Find documents that contain the terms of ``text`` consecutively and in order.

    ``first_position`` is a 1-based term position, and ``snippet`` shows the first occurrence with
    ``context`` terms on either side.
    """
    tokens = tokenize_query(corpus.versions.sparkSession, text)
    if not tokens:
        raise ValueError(f"the phrase has no terms: {text!r}")

    def position_if_match(_: Column, offset: Column) -> Column:
        token_matches = (
            get("terms", offset + i) == token for i, token in enumerate(tokens)
        )
        return when(reduce(and_, token_matches), offset + 1)

    first_pos = get("positions", 0)
    start = greatest(first_pos - context, lit(1))
    snippet = array_join(
        F.slice("terms", start, first_pos - start + len(tokens) + context), " "
    )
    return (
        corpus.derive("terms", terms(field.string()))
        .derive("positions", array_compact(transform("terms", position_if_match)))
        .current(
            array_size("positions").alias("occurrences"),
            first_pos.alias("first_position"),
            snippet.alias("snippet"),
        )
        .filter("occurrences > 0")
        .drop("seq")
    )


def match_fuzzy(
    corpus: Corpus, word: str, max_distance: int = 2, field: Field = CONTENT
) -> DataFrame:
    """Find documents with a term within ``max_distance`` edits of ``word``.

    ``best_term`` is the closest matching term in each document.
    """

    def edit_distance(term: Column) -> Column:
        return levenshtein(term, lower(lit(word)), max_distance)

    def is_fuzzy_match(term: Column) -> Column:
        return (F.abs(length(term) - len(word.lower())) <= max_distance) & (
            edit_distance(term) >= 0
        )

    def with_distance(term: Column) -> Column:
        return struct(edit_distance(term).alias("distance"), term.alias("best_term"))

    return (
        corpus.derive("near", F.filter(terms(field.string()), is_fuzzy_match))
        .current(
            array_min(transform("near", with_distance)).alias("best"),
            array_size("near").alias("matches"),
        )
        .filter("matches > 0")
        .select(*DOCUMENT_KEY, "best.best_term", "best.distance", "matches")
    )


def satisfied_searches(corpus: Corpus, searches: DataFrame) -> DataFrame:
    """Match every document version, current or not, against the saved searches for its index.

    A version matches a search if it contains all of the query terms.
    """
    query_terms = searches.withColumn(
        "terms", array_distinct(terms("query_text"))
    ).select(
        "search_id",
        "index_name",
        array_size("terms").alias("needed"),
        explode("terms").alias("term"),
    )
    document_terms = corpus.versions.select(
        "seq",
        *DOCUMENT_KEY,
        explode(array_distinct(terms(CONTENT.string()))).alias("term"),
    )
    return (
        query_terms.join(document_terms, ["index_name", "term"])
        .groupBy("search_id", "seq", *DOCUMENT_KEY, "needed")
        .count()
        .filter("count = needed")
        .drop("needed", "count")
    )
