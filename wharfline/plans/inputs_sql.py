"""Shared DuckDB SQL fragments for computing expected plan results from the snapshot tables."""


def is_json(text: str) -> str:
    """Return SQL that checks for strictly valid JSON. DuckDB accepts NaN and trailing commas."""
    outside_strings = rf"""regexp_replace({text}, '"(?:[^"\\]|\\.)*"', '""', 'g')"""
    is_nonstandard = rf"regexp_matches({outside_strings}, '(?i),\s*[\]}}]|nan|inf')"
    return f"coalesce(json_valid({text}) AND NOT {is_nonstandard}, false)"


def parsed(text: str) -> str:
    """Return SQL that parses the text as JSON, yielding null if it is invalid."""
    return f"(CASE WHEN {is_json(text)} THEN {text} END)::JSON"


def member(value: str, *path: str) -> str:
    """Return SQL for the value at a path, using the last duplicate key (DuckDB uses the first)."""
    for key in path:
        key_mask = f"list_transform(json_keys({value}), lambda k: k = '{key}')"
        value = f"list_where(json_extract({value}, '$.*'), {key_mask})[-1]"
    return value


def kind(value: str) -> str:
    """Return SQL for the value's standard JSON type name."""
    return f"""CASE json_type({value})
        WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number'
        WHEN 'DOUBLE' THEN 'number' ELSE lower(json_type({value})) END"""


def string(value: str, *path: str) -> str:
    """Return SQL that extracts the string at a JSON path."""
    value = member(value, *path)
    return f"CASE WHEN json_type({value}) = 'VARCHAR' THEN json_extract_string({value}, '$') END"


def number(value: str, *path: str) -> str:
    """Return SQL that extracts the number at a JSON path as a double."""
    return f"try_cast(regexp_extract({member(value, *path)}, '^-?[0-9].*') AS DOUBLE)"


def number_text(value: str, *path: str) -> str:
    """Return SQL that extracts the number or plain decimal string at a JSON path as text."""
    pattern = r'^(-?[0-9].*|"-?[0-9]+(\.[0-9]+)?")$'
    return f"""trim(regexp_extract({member(value, *path)}, '{pattern}'), '"')"""


def elements(value: str, *path: str) -> str:
    """Return SQL that extracts the elements of the array at a JSON path."""
    value = member(value, *path)
    return (
        f"CASE WHEN json_type({value}) = 'ARRAY' THEN json_extract({value}, '$[*]') END"
    )


def day(text: str) -> str:
    """Return SQL that parses a strict yyyy-MM-dd date, yielding null if it is invalid."""
    return rf"""CASE WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d') AND {text} >= '0001'
        THEN try_cast({text} AS DATE) END"""


def utc_day(timestamp: str) -> str:
    """Return SQL that converts a timestamp to its UTC date."""
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def terms(text: str) -> str:
    """Return SQL that tokenizes the text into lowercase alphanumeric terms."""
    tokens = rf"regexp_extract_all(coalesce({text}, ''), '[\pL\pN]+')"
    return f"list_transform({tokens}, lambda run: lower(run))"


def _text_field(name: str) -> str:
    value = member("doc", name)
    return rf"""CASE {kind(value)}
        WHEN 'string' THEN json_extract_string({value}, '$')
        WHEN 'boolean' THEN json_extract_string({value}, '$')
        WHEN 'number' THEN regexp_extract(line, '.*"{name}"\s*:\s*([-+.0-9eE]+)', 1)
        END AS {name}"""


def _lines(table: str) -> str:
    return f"""(
        SELECT '{table}' AS table_name, *, {parsed("line")} AS doc
        FROM raw_{table}
        WHERE ends_with(file_name, '.json') AND NOT contains(file_name, '/')
    )"""


CUSTOMER_LINES = _lines("customers")
ORDER_LINES = _lines("orders")
ALL_LINES = f"(FROM {CUSTOMER_LINES} UNION ALL FROM {ORDER_LINES})"

CUSTOMER_RECORDS = f"""(
    SELECT file_name, line_no, {_text_field("customer_id")}, {_text_field("name")},
           {_text_field("email")}, {_text_field("country")}
    FROM {CUSTOMER_LINES}
    WHERE json_type(doc) = 'OBJECT'
)"""

ORDER_RECORDS = f"""(
    SELECT file_name, line_no, {_text_field("order_id")}, {_text_field("customer_id")},
           {_text_field("product")}, {number_text("doc", "amount")} AS digits,
           CASE WHEN isfinite(try_cast(digits AS DOUBLE)) THEN digits::DOUBLE END AS amount,
           {_text_field("order_date")}
    FROM {ORDER_LINES}
    WHERE json_type(doc) = 'OBJECT'
)"""

CUSTOMER_COLUMNS = "customer_id, name, email, country"
ORDER_COLUMNS = "order_id, customer_id, product, amount, order_date"
JOINED_COLUMNS = "order_id, customer_id, name AS customer_name, email, country, product, amount, order_date"

JOINED = f"""(
    SELECT {JOINED_COLUMNS} FROM warehouse_orders JOIN warehouse_customers USING (customer_id)
)"""

DATED_ORDERS = f"""(
    SELECT *, {day("order_date")} AS order_day FROM warehouse_orders WHERE order_day IS NOT NULL
)"""

PURCHASES = f"(FROM {DATED_ORDERS} WHERE customer_id IS NOT NULL)"

DELIVERIES = f"(SELECT *, {parsed('body')} AS doc FROM queue_messages)"

EVENTS = f"""(
    SELECT *, {string("doc", "event")} AS event, {string("doc", "customer_id")} AS customer_id,
           {string("doc", "order_id")} AS order_id, {number("doc", "amount")} AS amount
    FROM (SELECT DISTINCT * FROM {DELIVERIES})
)"""

ACCEPTED_WRITES = f"""(
    SELECT *, {terms(string("doc", "content"))} AS terms
    FROM (SELECT *, {parsed("source")} AS doc FROM document_writes)
    WHERE json_type(doc) = 'OBJECT'
)"""

DOCUMENTS = f"""(
    SELECT *, count(*) OVER (PARTITION BY index_name, doc_id) AS version
    FROM {ACCEPTED_WRITES}
    QUALIFY seq = max(seq) OVER (PARTITION BY index_name, doc_id)
)"""
