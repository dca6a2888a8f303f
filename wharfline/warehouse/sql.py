"""Run user-supplied SQL against catalog tables."""

import re
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor, wait
from functools import partial
from typing import Any, TypeVar

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import ParseException, PySparkException
from pyspark.sql import DataFrame, SparkSession

from wharfline.scratch import checkpoint
from wharfline.sources import delimited
from wharfline.sources.catalog import quote_identifier

SESSION_CATALOG = "spark_catalog"

_STRING_OR_COMMENT_PATTERN = r"'(?:[^'\\]|\\.)*'|--[^\n]*|/\*.*?\*/"
_IDENTIFIER_PATTERN = r'(?:\w+|"[^"]+"|`[^`]+`)'

Result = TypeVar("Result")


class StatementFailed(Exception):
    """Raised when a statement fails to parse, resolve or execute, or times out.

    ``reason`` is the error message. ``number`` is the statement's 1-based position in its script.
    """

    def __init__(self, statement: str, cause: Exception, number: int = 1) -> None:
        self.statement = statement
        self.number = number
        self.reason = (
            cause.java_exception.getMessage()
            if isinstance(cause, Py4JJavaError)
            else str(cause)
        )
        super().__init__(self.reason)


def select(
    spark: SparkSession,
    query: str,
    database: str | None = None,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a Spark SQL query, binding its ``:name`` parameters. Non-query statements are rejected.

    Unqualified table names resolve in ``database``. The query runs in an isolated session with the
    caller's catalog and config, so the caller's current database is unchanged and the caller's
    temporary views cannot shadow a table. As in ANSI SQL, "x" is a quoted identifier.
    """
    session = _create_isolated_session(spark, database)
    try:
        _parse_as_query(session, query)
        return session.sql(query, args=dict(parameters or {}))
    except (PySparkException, Py4JJavaError) as error:
        raise StatementFailed(query, error) from error


def run_script(
    spark: SparkSession, statements: Sequence[str], database: str | None = None
) -> list[DataFrame]:
    """Run statements of any kind, once each and in order, and return their results.

    The statements share one isolated session, configured as in ``select``. Query results are
    eagerly checkpointed to shared storage, so later statements cannot change them. The script
    stops at the first failure.
    """
    session = _create_isolated_session(spark, database)
    results = []
    try:
        for statement in statements:
            result = session.sql(statement)
            results.append(
                checkpoint(result) if _is_query(session, statement) else result
            )
    except (PySparkException, Py4JJavaError) as error:
        raise StatementFailed(
            statements[len(results)], error, len(results) + 1
        ) from error
    finally:
        # The caller's session caches file listings for tables it has read, which may now be stale.
        spark._jsparkSession.sessionState().catalog().invalidateAllCachedTables()
    return results


def export(
    spark: SparkSession,
    query: str,
    output_path: str,
    database: str | None = None,
    separator: str = delimited.CSV,
    timeout_seconds: float | None = None,
    compressed: bool = False,
) -> DataFrame:
    """Export a query's full result as delimited text, and read it back as string columns.

    A query that exceeds the timeout is cancelled to free cluster resources.
    Plain text is many times the size of a stored table, so set ``compressed`` for large results.
    """
    df = select(spark, query, database)
    write = partial(delimited.write_export, df, output_path, separator, compressed)
    try:
        columns = _run_with_timeout(timeout_seconds, df.sparkSession, write)
    except (PySparkException, Py4JJavaError, TimeoutError) as error:
        raise StatementFailed(query, error) from error
    return delimited.read_export(spark, output_path, columns, separator)


def replace_catalog_alias(query: str, alias: str) -> str:
    """Replace ``alias`` with the session catalog in a query's ``catalog.database.table`` names."""
    name = re.escape(alias)
    prefix = rf'(?<![\w.])(?:{name}|"{name}"|`{name}`)(?=\.{_IDENTIFIER_PATTERN}\.{_IDENTIFIER_PATTERN})'
    pattern = re.compile(
        f"({_STRING_OR_COMMENT_PATTERN})|{prefix}", re.IGNORECASE | re.DOTALL
    )
    return pattern.sub(lambda match: match[1] or SESSION_CATALOG, query)


def _parse_as_query(session: SparkSession, statement: str) -> None:
    """Raise ``ParseException`` for non-queries. Strips semicolons, which ``parseQuery`` rejects."""
    session._jsparkSession.sessionState().sqlParser().parseQuery(
        statement.replace(";", " ")
    )


def _is_query(session: SparkSession, statement: str) -> bool:
    try:
        _parse_as_query(session, statement)
    except ParseException:
        return False
    return True


def _create_isolated_session(spark: SparkSession, database: str | None) -> SparkSession:
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.doubleQuotedIdentifiers", "true")
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    session.catalog.setCurrentDatabase(
        quote_identifier(database or spark.catalog.currentDatabase())
    )
    return session


def _run_with_timeout(
    seconds: float | None, session: SparkSession, action: Callable[[], Result]
) -> Result:
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(inheritable_thread_target(session)(action))
        if wait([future], seconds).done:
            return future.result()
        # An interrupt only cancels currently running jobs, so repeat it until the action ends.
        while not wait([future], 0.2).done:
            session.interruptAll()
    raise TimeoutError(f"cancelled after {seconds} seconds")
