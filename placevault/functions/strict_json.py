"""Strictly parse JSON text against a declared schema, entirely within the JVM.

``from_json`` alone is too permissive for a load that must account for every line: it ignores
trailing content after the first value, coerces objects and booleans to strings, reformats numbers,
and drops later fields after an array element of the wrong type. This module enforces these rules:

* the input must be exactly one well-formed JSON value;
* keys are case-sensitive, unknown keys are ignored and the last duplicate key takes precedence;
* a type mismatch nulls only the affected field, or the whole array if it is in an array element;
* a number in a string field keeps its original formatting.

The fast path is a single ``from_json`` call. Only input that it may have misparsed falls back to a
second parse, with each string tagged as ``"s..."`` and each number converted to a string
``"n..."``. Every value can then be read as a string whose first character identifies its JSON type.

The parser stops at the end of the first value. To detect trailing content, the input is parsed as
the first element of an array whose second element is a random sentinel that senders cannot guess.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from placevault.functions.binding import let_sql, literal, quoted, type_sql

_STRICT_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    " 'columnNameOfCorruptRecord', '_damage')"
)
_END_SENTINEL = secrets.randbits(62)

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_COLON = r"[ \t\r\n]*+:"
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_NEXT_STRING = rf'\G((?:[^"]++|"{_STRING_BODY}"(?={_COLON}))*+)"({_STRING_BODY})"'
_NEXT_NUMBER = rf'\G((?:[^"\d-]++|"{_STRING_BODY}")*+)({_NUMBER})(?!{_COLON})'
# JSON has no non-finite numbers, so Spark writes them as strings. These are their tagged forms.
_NON_FINITE = "('sNaN', 'sInfinity', 's-Infinity')"


def parse_json_value(column: str) -> Column:
    """Return ``column`` with its scalars type-tagged, or null unless it is exactly one JSON value."""
    return expr(_single_value_sql(quoted(column)))


def parse_json_record(
    column: str, schema: StructType, *, non_finite: bool = False
) -> Column:
    """Parse ``column`` into a ``schema`` struct, or null unless it is exactly one JSON object.

    The schema may contain nested structs and arrays of string, bigint, double and boolean. With
    ``non_finite``, double fields also accept ``"NaN"``, ``"Infinity"`` and ``"-Infinity"``.
    """
    json_sql = quoted(column)
    entry_schema = StructType([*schema.fields, StructField("_end", LongType())])
    record = "get(quick.entries, 0)"
    is_clean = (
        f"quick._damage IS NULL AND get(quick.entries, 1)._end = {_END_SENTINEL}"
        f" AND ({_may_be_coerced_sql(record, schema)}) IS NOT TRUE"
    )
    fast_path = _struct_sql(
        record, {name: f"{record}.{quoted(name)}" for name in schema.names}
    )
    fallback = let_sql(
        "marked",
        _single_value_sql(json_sql),
        _strict_cast_sql("marked", schema, non_finite),
    )
    parsed = _parse_with_sentinel_sql(
        json_sql, f'{{"_end":{_END_SENTINEL}}}', type_sql(entry_schema)
    )
    return expr(let_sql("quick", parsed, f"if({is_clean}, {fast_path}, {fallback})"))


def _from_json_sql(json_sql: str, ddl: str) -> str:
    return f"from_json({json_sql}, {literal(ddl)}, {_STRICT_OPTIONS})"


def _parse_with_sentinel_sql(json_sql: str, sentinel: str, entry_ddl: str) -> str:
    wrapped = f"""concat('{{"entries":[', {json_sql}, ',{sentinel}]}}')"""
    return _from_json_sql(wrapped, f"entries ARRAY<{entry_ddl}>, _damage STRING")


def _single_value_sql(json_sql: str) -> str:
    for pattern, tag in ((_NEXT_STRING, "s"), (_NEXT_NUMBER, "n")):
        json_sql = f"""regexp_replace({json_sql}, {literal(pattern)}, '$1"{tag}$2"')"""
    return let_sql(
        "pair",
        _parse_with_sentinel_sql(json_sql, f'"{_END_SENTINEL}"', "STRING"),
        f"CASE WHEN pair._damage IS NULL AND get(pair.entries, 1) = '{_END_SENTINEL}'"
        " THEN coalesce(pair.entries[0], 'void') END",
    )


def _may_be_coerced_sql(value: str, data_type: DataType) -> str:
    """Build a SQL predicate for whether ``from_json`` may have coerced any part of ``value``."""
    if isinstance(data_type, StructType):
        checks = (
            _may_be_coerced_sql(f"{value}.{quoted(f.name)}", f.dataType)
            for f in data_type
        )
        return " OR ".join(checks)
    if isinstance(data_type, ArrayType):
        return f"exists({value}, entry -> {_may_be_coerced_sql('entry', data_type.elementType)})"
    if data_type == DoubleType():
        return f"abs({value}) >= double('Infinity')"
    if data_type == StringType():
        # Match the coerced form of an object or array, overflowing number, boolean, -0 or decimal.
        return (
            f"ascii({value}) IN (ascii('['), ascii('{{'), ascii('\"'))"
            f" OR {value} IN ('true', 'false', '0') OR ({value} < ':' AND contains({value}, '.'))"
        )
    return "false"


def _strict_cast_sql(tagged: str, data_type: DataType, non_finite: bool) -> str:
    """Build SQL that casts a tagged value to ``data_type``, or to null on a JSON type mismatch."""

    def when_starts_with(prefix: str, value: str) -> str:
        return f"CASE WHEN startswith({tagged}, '{prefix}') THEN {value} END"

    untagged = f"substr({tagged}, 2)"
    match data_type:
        case StructType():
            fields_ddl = ", ".join(f"{quoted(name)} STRING" for name in data_type.names)
            fields = {
                field.name: _strict_cast_sql(
                    f"members.{quoted(field.name)}", field.dataType, non_finite
                )
                for field in data_type
            }
            parsed_object = when_starts_with("{", _from_json_sql(tagged, fields_ddl))
            return let_sql("members", parsed_object, _struct_sql("members", fields))
        case ArrayType():
            element_cast = _strict_cast_sql("entry", data_type.elementType, non_finite)
            cast_fn = f"entry -> named_struct('sent', entry IS NOT NULL, 'typed', {element_cast})"
            return let_sql(
                "tries",
                when_starts_with(
                    "[",
                    f"transform({_from_json_sql(tagged, 'ARRAY<STRING>')}, {cast_fn})",
                ),
                "CASE WHEN NOT exists(tries, one -> one.sent AND one.typed IS NULL)"
                " THEN tries.typed END",
            )
        case StringType():
            return f"CASE WHEN left({tagged}, 1) IN ('s', 'n') THEN {untagged} END"
        case DoubleType() if non_finite:
            finite_cast = _strict_cast_sql(tagged, data_type, non_finite=False)
            return f"if({tagged} IN {_NON_FINITE}, double({untagged}), {finite_cast})"
        case LongType() | DoubleType():
            return when_starts_with(
                "n", f"try_cast({untagged} AS {type_sql(data_type)})"
            )
        case BooleanType():
            return f"CASE {tagged} WHEN 'true' THEN true WHEN 'false' THEN false END"
    raise TypeError(f"JSON has no values of type {data_type.simpleString()}")


def _struct_sql(source: str, fields: dict[str, str]) -> str:
    struct_args = ", ".join(
        f"{literal(name)}, {value}" for name, value in fields.items()
    )
    return f"CASE WHEN {source} IS NOT NULL THEN named_struct({struct_args}) END"
