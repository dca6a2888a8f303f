"""Python fallback for the rare JSON documents that Spark's parser cannot handle.

Spark's parser is limited to 1,000 nesting levels, 1,000-digit numbers, 50,000-character keys and
20-million-character strings, and it cannot drop duplicate keys without reformatting the values.
Only those documents are routed here. This parser is iterative and has none of these limits.
"""

import json
import re
import struct
import sys
from collections.abc import Callable, Iterable
from itertools import accumulate
from typing import TypeVar

from pyspark import cloudpickle

# Spark's variant functions are recursive, so containers at this depth or beyond are stored empty.
MAX_VARIANT_DEPTH = 1000

_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_TOKEN = re.compile(rf"({_STRING}|{_NUMBER}|true|false|null)|[^ \t\r\n]")
_CLOSING_BRACKETS = {"[": "]", "{": "}"}

# Header bytes of the Parquet variant encoding. Sizes and offsets always use four bytes.
_LITERALS = {"null": b"\x00", "true": b"\x04", "false": b"\x08"}
_LONG = b"\x18"
_DOUBLE = b"\x1c"
_DECIMAL = b"\x28"
_TEXT = b"\x40"
_ARRAY = b"\x1f"
_OBJECT = b"\x7e"
_METADATA = b"\xc1"
_MAX_DECIMAL_PRECISION = 38

Result = TypeVar("Result")

# Pickle this module by value so the package does not have to be installed on every executor.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def variant(text: str, numbers_as_strings: bool = False) -> dict[str, bytes] | None:
    """Encode one JSON value as variant ``value`` and ``metadata``, or return None if invalid."""
    key_ids: dict[bytes, int] = {}

    def encode_scalar(token: str) -> bytes:
        if token in _LITERALS:
            return _LITERALS[token]
        if token[0] != '"' and not numbers_as_strings:
            return _encode_number(token)
        data = (json.loads(token) if token[0] == '"' else token).encode(
            errors="replace"
        )
        return _TEXT + _pack_uint32([len(data)]) + data

    def encode_container(
        bracket: str, entries: list[tuple[str, bytes]], depth: int
    ) -> bytes:
        entries = entries if depth < MAX_VARIANT_DEPTH else []
        if bracket == "[":
            return (
                _ARRAY
                + _pack_uint32([len(entries)])
                + _pack_with_offsets([value for _, value in entries])
            )
        fields = {
            json.loads(key).encode(errors="replace"): value for key, value in entries
        }
        sorted_keys = sorted(fields, key=lambda key: key.decode().encode("utf-16-be"))
        ids = [key_ids.setdefault(key, len(key_ids)) for key in sorted_keys]
        return (
            _OBJECT
            + _pack_uint32([len(ids), *ids])
            + _pack_with_offsets([fields[key] for key in sorted_keys])
        )

    value = _fold_json(text, encode_scalar, encode_container)
    metadata = (
        _METADATA + _pack_uint32([len(key_ids)]) + _pack_with_offsets(list(key_ids))
    )
    return None if value is None else {"value": value, "metadata": metadata}


def without_repeats(text: str) -> str | None:
    """Deduplicate JSON keys, keeping the last occurrence and each value's original formatting."""

    def serialize_container(
        bracket: str, entries: list[tuple[str, str]], _: int
    ) -> str:
        if bracket == "[":
            return f"[{','.join(value for _, value in entries)}]"
        fields = {json.loads(key): f"{key}:{value}" for key, value in entries}
        return f"{{{','.join(fields.values())}}}"

    return _fold_json(text, str, serialize_container)


def _fold_json(
    text: str,
    on_scalar: Callable[[str], Result],
    on_container: Callable[[str, list[tuple[str, Result]], int], Result],
) -> Result | None:
    """Fold a JSON value bottom-up. Return None unless the text is exactly one valid JSON value."""
    bracket, entries, key, stack = "", [], "", []
    expected, can_close = "value", False
    for match in _TOKEN.finditer(text):
        token, is_scalar = match[0], match[1] is not None
        if can_close and token == _CLOSING_BRACKETS.get(bracket):
            value = on_container(bracket, entries, len(stack))
            bracket, entries, key = stack.pop()
            entries.append((key, value))
            expected = ","
        elif expected == "value" and token in _CLOSING_BRACKETS:
            stack.append((bracket, entries, key))
            bracket = token
            entries = []
            expected = "name" if token == "{" else "value"
        elif expected == "value" and is_scalar:
            entries.append((key, on_scalar(token)))
            expected = ","
        elif expected == "name" and is_scalar and token[0] == '"':
            key, expected = token, ":"
        elif token == expected and bracket:
            expected = "name" if (token, bracket) == (",", "{") else "value"
        else:
            return None
        can_close = expected == "," or token in _CLOSING_BRACKETS
    return entries[0][1] if entries and not stack else None


def _encode_number(token: str) -> bytes:
    """Encode a number as the first of long, decimal or double that fits, matching Spark's parser."""
    integer_part, _, fraction = token.removeprefix("-").partition(".")
    digits = (integer_part + fraction).lstrip("0") or "0"
    if not digits.isdigit() or max(len(digits), len(fraction)) > _MAX_DECIMAL_PRECISION:
        return _DOUBLE + struct.pack("<d", float(token))
    unscaled = -int(digits) if token[0] == "-" else int(digits)
    if not fraction and -(2**63) <= unscaled < 2**63:
        return _LONG + struct.pack("<q", unscaled)
    return (
        _DECIMAL + bytes([len(fraction)]) + unscaled.to_bytes(16, "little", signed=True)
    )


def _pack_uint32(values: Iterable[int]) -> bytes:
    return b"".join(struct.pack("<I", value) for value in values)


def _pack_with_offsets(parts: list[bytes]) -> bytes:
    return _pack_uint32(accumulate(map(len, parts), initial=0)) + b"".join(parts)
