"""Filter predicates and aggregation buckets for document fields."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    flatten,
    floor,
    is_variant_null,
    lit,
    transform,
)

from wharfline.functions import json_values
from wharfline.functions.dates import iso_month


class Field:
    """A JSON field at any nesting depth, such as ``Field("author", "country")``.

    As in a search engine, arrays are multi-valued fields: a predicate is true if any value
    matches. Types are never coerced. Predicates never evaluate to null and can be combined with
    ``&``, ``|`` and ``~``.
    """

    def __init__(self, *path: str) -> None:
        self.path = path

    @classmethod
    def named(cls, dotted_path: str) -> "Field":
        """Create a field from a dot-separated path, such as ``author.country``."""
        return cls(*dotted_path.split("."))

    def string(self) -> Column:
        """Return the field's value if it is a single string."""
        return json_values.string("json", *self.path)

    def number(self) -> Column:
        """Return the field's value if it is a single number."""
        return json_values.number("json", *self.path)

    def exists(self) -> Column:
        """Check whether the field has a non-null value."""
        return self._any(lambda value: ~is_variant_null(value))

    def equals(self, expected: str | float | bool) -> Column:
        """Check whether any value of the field equals ``expected``."""
        accessors = {str: json_values.string, bool: json_values.boolean}
        accessor = accessors.get(type(expected), json_values.number)
        return self._any(lambda value: accessor(value) == expected)

    def between(self, low: str | float, high: str | float) -> Column:
        """Check whether any value of the field is in the inclusive numeric or string range."""
        accessor = json_values.string if isinstance(low, str) else json_values.number
        return self._any(lambda value: accessor(value).between(low, high))

    def by_value(self) -> Column:
        """Return the field's distinct string values as aggregation buckets."""
        return self._buckets(json_values.string)

    def by_month(self) -> Column:
        """Return the months of the field's ``yyyy-MM-dd`` dates as aggregation buckets."""
        return self._buckets(lambda value: iso_month(json_values.string(value)))

    def by_range(self, width: float) -> Column:
        """Return fixed-width histogram buckets for the field's numbers, keyed by lower bound."""
        return self._buckets(
            lambda value: (floor(json_values.number(value) / width) * width).cast(
                "string"
            )
        )

    def _values(self) -> Column:
        values = array("json")
        for name in self.path:
            values = flatten(transform(values, _make_member_extractor(name)))
        return array_compact(values)

    def _any(self, predicate: Callable[[Column], Column]) -> Column:
        return coalesce(F.exists(self._values(), predicate), lit(False))

    def _buckets(self, bucket_fn: Callable[[Column], Column]) -> Column:
        buckets = transform(self._values(), lambda value: bucket_fn(value))
        return array_distinct(array_compact(buckets))


def _make_member_extractor(name: str) -> Callable[[Column], Column]:
    return lambda parent: coalesce(
        json_values.elements(parent, name), array(json_values.member(parent, name))
    )


# Default field for full-text search.
CONTENT = Field("content")
