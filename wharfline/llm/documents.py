"""Document keys, and helpers for joining per-document results back to the input rows.

A document's key combines its id with a digest of its text. Different texts with a null or shared id
are therefore still evaluated independently, and duplicate rows get the same result.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from wharfline.operators.joins import lookup

DOC_KEY = ("doc_number", "doc_digest")
DOC_KEY_SCHEMA = "doc_number long, doc_digest long"


def select_with_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the ``DOC_KEY`` columns, followed by the given columns."""
    return docs.select(
        coalesce(col("doc_id").cast("long"), lit(0)).alias("doc_number"),
        xxhash64("doc_id", "text").alias("doc_digest"),
        *columns,
    )


def join_results(
    docs: DataFrame, results: DataFrame, merge_repeats: bool = False
) -> DataFrame:
    """Pack each document into a ``row`` struct and left join ``results`` on ``DOC_KEY``.

    ``results`` must have at most one row per key. The struct keeps the caller's column names from
    colliding with intermediate columns. ``merge_repeats`` deduplicates rows by id and text.
    """
    keyed_docs = select_with_key(docs, struct("*").alias("row"))
    if merge_repeats:
        return keyed_docs.dropDuplicates(list(DOC_KEY)).join(
            results, list(DOC_KEY), "left"
        )
    return lookup(keyed_docs, results, DOC_KEY, "left")


def unpack_row(joined: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Expand the ``row`` struct and add ``results``, overwriting columns of the same name."""
    # Compute the results in a separate projection, where the caller's columns are out of scope.
    computed = joined.select(
        "row", *(result.alias(name) for name, result in results.items())
    )
    columns = {
        name.lower(): computed["row"][name].alias(name)
        for name in joined.schema["row"].dataType.names
    }
    return computed.select(
        *(columns | {name: computed[name] for name in results}).values()
    )
