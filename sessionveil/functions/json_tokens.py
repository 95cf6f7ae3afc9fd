"""Parse and serialise JSON of any size or depth in Python, as a fallback for Spark's parsers.

The implementation is iterative and preserves number literals verbatim, so parsing is lossless.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from decimal import Decimal
from json.decoder import scanstring
from typing import Any

WHITESPACE = " \t\r\n"

_TOKEN_PATTERN = re.compile(
    r'[ \t\r\n]*([\[\]{},:"]|true|false|null|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)'
)
_LITERALS = {"true": True, "false": False, "null": None}
# Token kinds are single characters: the punctuation itself, a quote for strings, or one of these.
_SCALAR, _END = "s", "$"
_VALUE, _KEY = '"[{' + _SCALAR, '"'


class JsonNumber(str):
    """A JSON number stored as its original literal."""


_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    JsonNumber: "number",
    bool: "boolean",
}


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


_SHALLOW_DECODER = json.JSONDecoder(
    parse_int=JsonNumber, parse_float=JsonNumber, parse_constant=_reject_constant
)


def parse(text: str) -> Any:
    """Parse exactly one JSON value, raising ``ValueError`` for any other input."""
    try:
        return _SHALLOW_DECODER.decode(text)
    except RecursionError:
        return parse_tokens(text)


def _tokenize(text: str) -> Iterator[tuple[str, Any]]:
    """Yield ``(kind, value)`` for each token. An opening bracket's value is an empty container."""
    position = 0
    while match := _TOKEN_PATTERN.match(text, position):
        token, position = match[1], match.end()
        if token == '"':
            string, position = scanstring(text, position)
            yield token, string
        elif token in "[]{},:":
            yield token, {"[": [], "{": {}}.get(token)
        else:
            yield _SCALAR, _LITERALS.get(token, JsonNumber(token))
    if text[position:].strip(WHITESPACE):
        raise ValueError(f"no JSON token at position {position}")


def parse_tokens(text: str) -> Any:
    """Parse JSON like ``parse``, using an explicit stack to support unlimited nesting depth."""
    stack: list = [[]]
    key, expected = None, _VALUE
    for kind, value in _tokenize(text):
        if kind not in expected:
            raise ValueError("a JSON token is out of place")
        in_object = isinstance(stack[-1], dict)
        if kind in ",:":
            expected = _KEY if kind == "," and in_object else _VALUE
        elif kind == _KEY and _SCALAR not in expected:
            key, expected = value, ":"
        else:
            if kind in "]}":
                stack.pop()
            elif in_object:
                stack[-1][key] = value
            else:
                stack[-1].append(value)
            if kind in "[{":
                stack.append(value)
                expected = _VALUE + "]" if kind == "[" else _KEY + "}"
            else:
                expected = (
                    _END
                    if len(stack) == 1
                    else ",}" if isinstance(stack[-1], dict) else ",]"
                )
    if expected != _END:
        raise ValueError("the JSON text is cut off")
    return stack[0][0]


def serialise(value: Any) -> str:
    """Serialise a parsed value as compact JSON."""
    parts, stack = [], [("", value)]
    while stack:
        prefix, *rest = stack.pop()
        parts.append(prefix)
        for value in rest:
            if isinstance(value, (dict, list)):
                opening, closing = "{}" if isinstance(value, dict) else "[]"
                parts.append(opening)
                stack += [(closing,), *reversed(_prefixed_members(value))]
            else:
                parts.append(_serialise_scalar(value))
    return "".join(parts)


def _prefixed_members(container: dict | list) -> list[tuple[str, Any]]:
    """Return ``(prefix, value)`` per member, where the prefix holds any leading comma and key."""
    if isinstance(container, list):
        return [("," * bool(i), value) for i, value in enumerate(container)]
    entries = enumerate(container.items())
    return [
        (f"{',' * bool(i)}{_serialise_scalar(key)}:", value)
        for i, (key, value) in entries
    ]


def _serialise_scalar(value: Any) -> str:
    return (
        value
        if isinstance(value, JsonNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def json_type(value: Any) -> str:
    return _TYPES.get(type(value), "null")


def as_text(value: Any) -> bytes | None:
    """Encode a string, number or boolean as UTF-8. Unpaired surrogates become '?', as in Spark."""
    if isinstance(value, bool):
        return b"true" if value else b"false"
    return value.encode(errors="replace") if isinstance(value, str) else None


def whole_part(value: Any) -> int | None:
    """Truncate a JSON number to a 64-bit integer. Return ``None`` for non-numbers or overflow."""
    if not isinstance(value, JsonNumber) or abs(float_value := float(value)) > 2**64:
        return None
    int_value = int(Decimal(value)) if float_value else 0
    return int_value if -(2**63) <= int_value < 2**63 else None
