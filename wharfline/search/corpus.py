"""The versioned document corpus that searches run against."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame

from wharfline.functions import json_values
from wharfline.operators.keys import get_latest_records

DOCUMENT_KEY = ["index_name", "doc_id"]


@dataclass(frozen=True)
class Corpus:
    """Versioned JSON documents, where the highest ``seq`` per key is the current version.

    ``versions`` holds the document key, ``seq``, ``written_at``, the raw text in ``source`` and the
    parsed object in ``json``. A search projects the columns it needs, so finding the current
    version shuffles only those columns and not the source text. The optional ``unparsed``
    provides the same source text, one row per version, without the cost of parsing it.
    """

    versions: DataFrame
    only_current: bool = False
    unparsed: DataFrame | None = None

    @classmethod
    def from_writes(cls, writes: DataFrame) -> "Corpus":
        """Build a corpus from a write log, ignoring sources that are not JSON objects."""
        parsed = json_values.with_json(writes, "source")
        return cls(parsed.filter(json_values.is_object("json")), unparsed=writes)

    def index(self, name: str) -> "Corpus":
        """Filter the corpus to a single index."""
        return replace(
            self, versions=self.versions.filter(self.versions["index_name"] == name)
        )

    def derive(self, name: str, value: Column) -> "Corpus":
        """Add a derived column for downstream expressions to reuse."""
        return replace(self, versions=self.versions.withColumn(name, value))

    def current(self, *columns: Column | str) -> DataFrame:
        """Return the key, ``seq`` and given columns for the latest version of each document."""
        projected = self.versions.select(*DOCUMENT_KEY, "seq", *columns)
        return (
            projected
            if self.only_current
            else get_latest_records(projected, DOCUMENT_KEY, "seq")
        )

    def with_sources(self, df: DataFrame) -> DataFrame:
        """Add the ``source`` column by joining on the document key and ``seq``."""
        join_keys = [*DOCUMENT_KEY, "seq"]
        if self.unparsed is not None:
            return df.join(self.unparsed.select(*join_keys, "source"), join_keys)
        return df.join(self.versions.select(*join_keys, "source").distinct(), join_keys)
