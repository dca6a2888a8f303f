"""Search requests that combine full-text queries, field filters and aggregations."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    avg,
    col,
    count,
    create_map,
    explode,
    lit,
    when,
)

from wharfline.operators.ordering import top_per_group, with_places
from wharfline.scratch import checkpoint, spool
from wharfline.search import ranking
from wharfline.search.corpus import DOCUMENT_KEY, Corpus
from wharfline.search.fields import CONTENT, Field


@dataclass(frozen=True)
class SearchRequest:
    """Criteria for matching documents. An empty request matches all documents.

    A hit belongs to ``index``, satisfies the ``where`` filter, and contains any term of ``text``
    in ``field``, or every term if ``all_terms`` is set. For example::

        search = SearchRequest("reviews", "late refund", where=Field("rating").between(1, 3))
        search.top(corpus, title=Field("title").string())
        search.aggregate(corpus, {"tag": Field("tags").by_value()}, rating=Field("rating").number())
    """

    index: str | None = None
    text: str | None = None
    where: Column | None = None
    all_terms: bool = False
    field: Field = CONTENT

    def hits(self, corpus: Corpus, /, **columns: Column) -> DataFrame:
        """Return all hits, unranked, with their document key, ``seq`` and the named columns."""
        documents = self._marked(corpus).current("is_hit", *_mask_non_hits(columns))
        return documents.filter("is_hit").drop("is_hit")

    def pages(self, corpus: Corpus, size: int = ranking.DEFAULT_HITS) -> DataFrame:
        """Paginate all hits by document ID, adding ``source``, ``page`` and per-index ``total``."""
        # Sort and number only the keys, so the source text is shuffled just once, in the join.
        numbered = with_places(spool(self.hits(corpus)), ["index_name"], ["doc_id"])
        return corpus.with_sources(numbered).selectExpr(
            *DOCUMENT_KEY,
            "seq",
            f"(place - 1) DIV {size:d} + 1 AS page",
            "group_size AS total",
            "source",
        )

    def top(
        self,
        corpus: Corpus,
        /,
        size: int = ranking.DEFAULT_HITS,
        offset: int = 0,
        **columns: Column,
    ) -> DataFrame:
        """Return a page of hits per index by descending ``score``, with ``place`` and ``columns``.

        The ``where`` filter does not affect scores: term statistics cover the whole index.
        """
        if self.text is None:
            scored = self.hits(corpus, **columns).withColumn("score", lit(0.0))
        else:
            documents = checkpoint(
                self._marked(corpus).current(
                    "is_hit", "length", "terms", *_mask_non_hits(columns)
                )
            )
            scores = ranking.compute_term_scores(documents).groupBy(*DOCUMENT_KEY)
            scores = scores.agg(F.sum("score").alias("score"))
            scored = documents.filter("is_hit").join(scores, DOCUMENT_KEY)
        ranked = top_per_group(
            scored, ["index_name"], ranking.relevance_order(), offset + size
        )
        return ranked.filter(col("place") > offset).select(
            *DOCUMENT_KEY, "place", "score", *columns
        )

    def aggregate(
        self, corpus: Corpus, facets: Mapping[str, Column], /, **measures: Column
    ) -> DataFrame:
        """Count the ``hits`` per bucket for all facets in a single pass.

        Each facet is a column from one of the ``Field.by_*`` methods. Each named measure ``x``
        adds ``mean_x``, ``sum_x``, ``min_x`` and ``max_x``.
        """
        entries = (
            part for name, buckets in facets.items() for part in (lit(name), buckets)
        )
        agg_functions = {"mean": avg, "sum": F.sum, "min": F.min, "max": F.max}
        return (
            self.hits(corpus, facets=create_map(*entries), **measures)
            .select(
                *measures, "index_name", explode("facets").alias("facet", "buckets")
            )
            .withColumn("facet_value", explode("buckets"))
            .groupBy("index_name", "facet", "facet_value")
            .agg(
                count("*").alias("hits"),
                *(
                    agg_fn(measure).alias(f"{name}_{measure}")
                    for measure in measures
                    for name, agg_fn in agg_functions.items()
                ),
            )
        )

    def _marked(self, corpus: Corpus) -> Corpus:
        # Flag versions instead of filtering: dropping the latest would make a stale one current.
        if self.index is not None:
            corpus = corpus.index(self.index)
        is_hit = lit(True) if self.where is None else self.where
        if self.text is not None:
            query_terms = sorted(
                set(ranking.tokenize_query(corpus.versions.sparkSession, self.text))
            )
            min_matches = max(len(query_terms), 1) if self.all_terms else 1
            corpus = ranking.with_term_stats(corpus, query_terms, self.field)
            is_hit = (array_size(array_distinct("terms")) >= min_matches) & is_hit
        return corpus.derive("is_hit", is_hit)


def _mask_non_hits(columns: Mapping[str, Column]) -> list[Column]:
    return [when(col("is_hit"), column).alias(name) for name, column in columns.items()]
