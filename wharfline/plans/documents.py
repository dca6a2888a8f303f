"""Plans for document storage and search."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, array_size, col, expr, get

from wharfline.functions import json_values
from wharfline.operators.bags import union_with_label
from wharfline.plans import inputs
from wharfline.scratch import create_scratch_dir
from wharfline.search import (
    customer_documents,
    linked_tables,
    matching,
    ranking,
    spelling,
    structure,
    term_index,
)
from wharfline.search.corpus import DOCUMENT_KEY
from wharfline.search.fields import Field
from wharfline.search.request import SearchRequest
from wharfline.search.store import DocumentStore

DATABASE = "documents_db"

TITLE = Field("title")
CATEGORY = Field("category")
TAGS = Field("tags")
RATING = Field("rating")
AUTHOR_COUNTRY = Field("author", "country")


def upserted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the writes into a store in two half-year batches and return the stored documents."""
    store = DocumentStore(spark, create_scratch_dir(spark, "documents"))
    in_first_half = expr("written_at < TIMESTAMP '2024-07-01 00:00:00Z'")
    for batch_filter in (in_first_half, ~in_first_half):
        store.apply(inputs.writes(spark, data_dir).filter(batch_filter))
    store.compact()
    documents_df = store.corpus().current(
        "written_at", TITLE.string().alias("title"), "source"
    )
    return documents_df.join(store.versions(), DOCUMENT_KEY).select(
        *DOCUMENT_KEY, "seq", "written_at", "version", "title", "source"
    )


def document_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate all documents in each index, ten per page, with an exact total count."""
    return SearchRequest().pages(inputs.corpus(spark, data_dir))


def flat_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the flattened documents as a typed table for SQL users, and read it back by name."""
    flattened_df = structure.flatten_documents(inputs.corpus(spark, data_dir))
    return inputs.create_scratch_database(spark, DATABASE).publish(
        "documents", flattened_df
    )


def linked_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the documents into one table per array and return the cells of every table."""
    database = inputs.create_scratch_database(spark, "documents_linked")
    tables = linked_tables.publish(
        inputs.corpus(spark, data_dir), database, "documents"
    )
    return linked_tables.cells(list(tables.values()))


def indexed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each customer as a document of contacts and purchases, and read the index back."""
    store = DocumentStore(spark, create_scratch_dir(spark, "documents"))
    customer_documents.rebuild_index(
        inputs.create_snapshot_database(spark, data_dir), store
    )
    purchases = json_values.cast(
        "json", "array<struct<product: string, orders: long>>", "purchases"
    )
    documents = (
        store.corpus().index(customer_documents.INDEX).derive("purchases", purchases)
    )
    return documents.current(
        array_size(json_values.elements("json", "emails")).alias("email_count"),
        array_size("purchases").alias("product_count"),
        expr(
            "aggregate(purchases.orders, 0L, (total, orders) -> total + orders) AS order_count"
        ),
        get("purchases", 0)["product"].alias("top_product"),
        col("source").alias("document"),
    ).drop("index_name", "seq")


def field_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the field paths in each index with their JSON types and any type conflicts."""
    return structure.field_mapping(inputs.corpus(spark, data_dir))


def composed_search(
    spark: SparkSession, data_dir: str, request: SearchRequest | None = None
) -> DataFrame:
    """Return a search request's top hits and its facet buckets by month, star rating and tag.

    The default request searches for "late refund" in non-draft reviews with low ratings.
    """
    corpus = inputs.corpus(spark, data_dir)
    if request is None:
        request = SearchRequest(
            "reviews", "late refund", RATING.between(1, 3) & ~TAGS.equals("draft")
        )
    facets = {
        "month": Field("published").by_month(),
        "stars": RATING.by_range(1),
        "tag": TAGS.by_value(),
    }
    return union_with_label(
        "section",
        {
            "hit": request.top(corpus, title=TITLE.string()),
            "bucket": request.aggregate(corpus, facets, rating=RATING.number()),
        },
    )


def service_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find non-draft shipping, billing or returns documents rated 2-4.5 with an author country."""
    category = CATEGORY.string()
    rating = RATING.number()
    country = AUTHOR_COUNTRY.string()
    request = SearchRequest(
        where=category.isin("shipping", "billing", "returns")
        & rating.between(2, 4.5)
        & country.isNotNull()
        & ~TAGS.equals("draft")
    )
    corpus = inputs.corpus(spark, data_dir)
    return request.hits(
        corpus, category=category, rating=rating, author_country=country
    )


def top_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents in each index for the query "late delivery refund"."""
    return ranking.rank(inputs.corpus(spark, data_dir), "late delivery refund")


def saved_search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-ranked documents for each saved search."""
    corpus = inputs.corpus(spark, data_dir)
    searches_df = inputs.saved_searches(spark, data_dir)
    return ranking.rank_saved(corpus, searches_df)


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find indexed terms at edit distance 1 from a term in a saved search."""
    corpus = inputs.corpus(spark, data_dir)
    searches_df = inputs.saved_searches(spark, data_dir)
    return spelling.find_spelling_variants(corpus, searches_df)


def phrase_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents containing the phrase "late delivery", with a snippet of context."""
    return matching.match_phrase(inputs.corpus(spark, data_dir), "late delivery")


def fuzzy_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents with an exact or fuzzy match for "warranty"."""
    return matching.match_fuzzy(inputs.corpus(spark, data_dir), "warranty")


def refund_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate documents matching "refund" by category, tag and author country."""
    facets = {
        "category": array_compact(array(CATEGORY.string())),
        "tag": TAGS.by_value(),
        "country": array_compact(array(AUTHOR_COUNTRY.string())),
    }
    corpus = inputs.corpus(spark, data_dir)
    buckets_df = SearchRequest(text="refund").aggregate(
        corpus, facets, rating=RATING.number()
    )
    return buckets_df.select(
        "index_name", "facet", "facet_value", "hits", "mean_rating"
    )


def term_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the inverted index, and return all of its postings."""
    return _build_term_index(spark, data_dir).entries().drop("length")


def best_documents_by_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the same result as ``top_documents`` using the stored inverted index."""
    return _build_term_index(spark, data_dir).rank("late delivery refund")


def frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent terms in each index, with approximate counts."""
    return term_index.frequent_terms(inputs.corpus(spark, data_dir))


def _build_term_index(spark: SparkSession, data_dir: str) -> term_index.TermIndex:
    index = term_index.TermIndex(inputs.create_scratch_database(spark, DATABASE))
    index.build(inputs.corpus(spark, data_dir))
    return index
