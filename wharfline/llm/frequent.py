"""Select a size-bounded set of the most frequent rows in a count table for broadcasting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import floor, lit, log2


def is_frequent(counts: DataFrame, max_rows: int) -> Column:
    """Return a predicate on ``count`` that selects at most ``max_rows`` of the most frequent rows.

    The threshold comes from a histogram with fewer than 256 log-scale bins, avoiding a table sort.
    """
    log_bin = floor(4 * log2("count"))
    cumulative_rows = 0
    for bin_index, row_count in sorted(
        counts.groupBy(log_bin).count().collect(), reverse=True
    ):
        cumulative_rows += row_count
        if cumulative_rows > max_rows:
            return log_bin > bin_index
    return lit(True)
