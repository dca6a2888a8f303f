"""Record version history (SCD Type 2), which merging a delivery does not preserve."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    isnotnull,
    lit,
    regexp_substr,
    struct,
    when,
)

from wharfline.functions.dates import iso_day
from wharfline.operators import json_lines
from wharfline.operators.keys import get_latest_records
from wharfline.operators.mapping import Mapping
from wharfline.operators.ordering import with_neighbours
from wharfline.operators.series import join_as_of
from wharfline.scratch import spool
from wharfline.warehouse import shop

_DELIVERY_ORDER = ["file_name", "line_no"]


def build_version_history(lines: DataFrame, mapping: Mapping, key: str) -> DataFrame:
    """Return one row per version of each key, collapsing consecutive identical records.

    A ``version`` is valid from ``from_file`` to ``until_file``, which is null for the current one.
    ``changed`` lists the columns that differ from the previous version, if there is one.
    """
    value_cols = [target for _, _, target, _ in mapping if target != key]
    records = spool(
        json_lines.parse_and_map_records(lines, mapping, _DELIVERY_ORDER).select(
            key, *_DELIVERY_ORDER, struct(*value_cols).alias("record")
        )
    ).filter(isnotnull(key))
    current = col("record")
    previous = col("previous_record")
    diff_exprs = (
        when(~current[name].eqNullSafe(previous[name]), name) for name in value_cols
    )
    changed_cols = when(previous.isNotNull(), concat_ws(",", *diff_exprs))
    changes = spool(
        with_neighbours(records, [key], _DELIVERY_ORDER, ["record"])
        .filter(~current.eqNullSafe(previous))
        .select(*records.columns, changed_cols.alias("changed"))
    )
    return with_neighbours(changes, [key], _DELIVERY_ORDER, ["file_name"]).select(
        key,
        col("place").alias("version"),
        "record.*",
        "changed",
        col("file_name").alias("from_file"),
        col("next_file_name").alias("until_file"),
    )


def join_orders_to_customers_as_of(
    order_lines: DataFrame, customer_lines: DataFrame
) -> DataFrame:
    """Join each delivered order to its customer's details as of the order date.

    The effective date, ``known_from``, is parsed from the customer file's name. If a customer has
    several records for the same date, the latest is used.
    """
    sort_cols = _DELIVERY_ORDER
    orders = json_lines.parse_and_map_records(
        order_lines, shop.ORDER_MAPPING, sort_cols
    ).select(
        *sort_cols, "order_id", "customer_id", iso_day("order_date").alias("order_day")
    )
    known_from = iso_day(regexp_substr("file_name", lit(r"\d{4}-\d\d-\d\d")))
    dated_lines = customer_lines.withColumn("known_from", known_from).filter(
        "known_from IS NOT NULL"
    )
    customers = json_lines.parse_and_map_records(
        dated_lines, shop.CUSTOMER_MAPPING, [*sort_cols, "known_from"]
    )
    versions = get_latest_records(
        customers, ["customer_id", "known_from"], struct(*sort_cols)
    ).selectExpr(
        "customer_id", "name AS customer_name", "email", "country", "known_from"
    )
    return join_as_of(orders, versions, "customer_id", "order_day", "known_from")
