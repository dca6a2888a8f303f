"""Load training data stored as one Parquet file or directory per table, ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from wharfline.session import configure
from wharfline.sources.snapshot import get_table_path


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one of the following tables. Each may have additional columns.

    - ``documents``: ``doc_id``, ``text``, ``n_chars``
    - ``labels``: ``doc_id``, ``toxic`` (0 or 1), for a subset of the documents
    - ``benchmark``: ``item_id``, ``text``
    - ``embeddings``: ``vec_id``, ``embedding``
    - ``pages``: ``page_id``, ``url``, ``html``
    - ``conversations``: ``conv_id``, ``turn``, ``role``, ``text``
    """
    return configure(spark).read.parquet(get_table_path(data_dir, table))
