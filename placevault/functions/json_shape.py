"""Infer the shape of a JSON object: its field paths and their types.

A single regex pass in the JVM strips the values from a line, leaving its keys and punctuation.
Lines are grouped by the resulting shape string, so only distinct shapes need to be parsed.
"""

import json
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, contains, lit, regexp_replace, when

from placevault.functions import ColumnOrName

# Terminates every key and value in a shape string. Never occurs in well-formed JSON.
_MARKER = "\x01"
_STRING_BODY = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+'
_WHITESPACE = r"[ \t\r\n]*+"
# Captures a key, a string's quotes, a number's decimal point and e/E, or "ee" for a boolean.
_KEY_OR_VALUE = (
    rf'("{_STRING_BODY}"{_WHITESPACE}:)|("){_STRING_BODY}(")|(?<![.eE])'
    r"(?:-?(?:0|[1-9]\d*+)(?:(\.)\d++)?+(?:([eE])[+-]?\d++)?+|(?:tru|fals)((e)))"
)
_SHAPE_TOKEN = (
    rf'(?s){_WHITESPACE}(?:(?P<key>"{_STRING_BODY}"){_WHITESPACE}:{_MARKER}|(?P<null>null)'
    rf'|(?:(?P<string>"")|(?P<boolean>ee)|(?P<double>\.[eE]?|[eE])|(?P<long>)){_MARKER}'
    r"|(?P<object>\{)|(?P<array>\[)|(?P<comma>,)|(?P<close>[\]}])|(?P<other>.))"
)


def json_shape(text: ColumnOrName) -> Column:
    """Reduce JSON text to its shape string. Group by it before calling :func:`shape_paths`."""
    shape = regexp_replace(text, _KEY_OR_VALUE, f"$1$2$3$4$5$6$7{_MARKER}")
    return when(~contains(text, lit(_MARKER)), shape)


def shape_paths(shape: ColumnOrName) -> Column:
    """Return a shape's ``(path, json_type)`` pairs, or null unless it is exactly one JSON object.

    Paths look like ``closures[].from``. This uses an Arrow UDF because no built-in function
    traverses arbitrarily nested documents. The UDF is a closure so that it can run on executors
    where this package is not installed.
    """

    def parse_shape(shape_text: str) -> list[tuple[str, str]] | None:
        typed_paths = set()
        stack = []
        path = None
        expected = {"object"}
        value_kinds = {"object", "array", "string", "boolean", "double", "long", "null"}
        for token in re.finditer(_SHAPE_TOKEN, shape_text):
            kind = token.lastgroup
            if (
                kind not in expected
                or kind == "close"
                and stack.pop()[1] != token[kind]
            ):
                return None
            if kind in value_kinds and kind != "null" and stack:
                typed_paths.add((path.encode(errors="replace").decode(), kind))
            if kind in ("object", "array"):
                stack.append((path, "}" if kind == "object" else "]"))

            if kind == "key":
                parent = stack[-1][0]
                name = json.loads(token[kind])
                path = name if parent is None else f"{parent}.{name}"
                expected = value_kinds
            elif kind in ("object", "array", "comma"):
                parent, closing_bracket = stack[-1]
                path = f"{parent}[]"
                expected = {"key"} if closing_bracket == "}" else value_kinds
                expected = expected if kind == "comma" else {*expected, "close"}
            else:
                expected = {"comma", "close"} if stack else set()
        return None if expected else sorted(typed_paths)

    @arrow_udf("array<struct<path: string, json_type: string>>")
    def paths(shapes: pa.Array) -> pa.Array:
        pair_type = pa.struct([("path", pa.string()), ("json_type", pa.string())])
        return pa.array(
            [parse_shape(s or "") for s in shapes.to_pylist()], pa.list_(pair_type)
        )

    return paths(shape)
