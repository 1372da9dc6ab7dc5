"""Tests for strict JSON parsing and shape discovery against Python's JSON parser.

All malformed inputs are synthetic.
"""

import json
import re
from random import Random

import pytest
from pyspark.sql.functions import col, isnotnull
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructType,
)

from placevault.functions.json_shape import json_shape, shape_paths
from placevault.functions.strict_json import parse_json_record, parse_json_value
from tests.support.execution import get_query_plan
from tests.support.rows import evaluate_expression, frozen

SCHEMA = (
    "id bigint, name string, x double, open boolean, tags array<string>,"
    " home struct<name: string, id: bigint>, visits array<struct<name: string, id: bigint>>"
)
INVALID_JSON = object()

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "{",
        "}",
        "{}",
        "{}{}",
        "{},{}",
        "{} x",
        "{}]",
        "{}]}",
        "[{}]",
        "null",
        "1,2",
    ),
    *(
        '{"id":1,}',
        "{'id':1}",
        "{id:1}",
        '{"id":01}',
        '{"id":+1}',
        '{"x":NaN}',
        '{"x":.5}',
    ),
    *(
        '{"id":1} // note',
        '{"name":"a\nb"}',
        '{"name":"\\x"}',
        '{"other":"\\x"}',
        '\ufeff{"id":1}',
    ),
    *(
        '\n\t{"id" : 1}\r\n',
        '{"i\\u0064":1}',
        '{"ID":1}',
        '{"id":1},{"_hash":1}',
        '{"_hash":"x"}',
    ),
    *(
        '{"id":1,"id":2}',
        '{"id":1,"id":null}',
        '{"id":1,"id":"2"}',
        '{"id":"1","id":2}',
    ),
    *(
        '{"id":1.0}',
        '{"id":1e2}',
        '{"id":-0}',
        '{"id":"1"}',
        '{"id":""}',
        '{"damage":"x","id":1}',
    ),
    *(f'{{"id":{n},"name":{n},"x":{n}}}' for n in (2**63 - 1, 2**63, -(2**63), 10**30)),
    *('{"x":"NaN"}', '{"x":1e-7}', '{"x":4,"open":1}', '{"x":51.260039,"open":"true"}'),
    *(
        '{"name":2750}',
        '{"name":2750.0}',
        '{"name":2750.0,"id":[]}',
        '{"name":-1.5,"id":[]}',
    ),
    *(
        '{"name":true}',
        '{"name":"true"}',
        '{"name":{}}',
        '{"name":"{}"}',
        '{"name":"\\"a"}',
    ),
    *(
        '{"tags":["a",1,null]}',
        '{"tags":["a",[]],"id":1}',
        '{"tags":"a"}',
        '{"tags":{}}',
    ),
    *(
        '{"visits":["shut"],"id":1}',
        '{"visits":[null,{"id":"x","name":"a"}]}',
        '{"visits":{}}',
    ),
    *('{"home":[]}', '{"home":""}', '{"home":{"id":{"id":5},"name":"a"},"id":1}'),
    *(
        '{"name":-0}',
        '{"name":1E3}',
        '{"name":1e999}',
        '{"tags":[1.50,"s","n1"]}',
        "{1.5:2}",
    ),
    *(
        '{"x":1.}',
        '{"x":-}',
        '{"x":e5}',
        '{"x":true5}',
        '{"x":1 2}',
        '{"x":\x01}',
        '{"x"::1}',
    ),
    *(
        '{"x":[1,]}',
        '{"x":[1}}',
        '{"x"}',
        '{"x":"a":1}',
        '{"name":"a\\"b\\\\","id":"1"}',
    ),
    *("1", '"a"'),
    f'{{"id":1,"name":{"7" * 4400}}}',
]


class RawNumber(str):
    """A JSON number preserved as its source text."""


def random_value(rng: Random, depth: int) -> object:
    scalars = [None, True, 7, 2**63, rng.randrange(-99, 99) / 8, "", "7", "é\n", "[x"]
    if depth == 0 or rng.random() < 0.5:
        return rng.choice(scalars)
    if rng.random() < 0.5:
        return random_object(rng, depth)
    return [random_value(rng, depth - 1) for _ in range(rng.randrange(3))]


def random_object(rng: Random, depth: int = 4) -> dict:
    field_names = ["id", "name", "x", "open", "tags", "home", "visits", "other"]
    return {name: random_value(rng, depth - 1) for name in rng.sample(field_names, 3)}


def parse_reference_json(text: str | None) -> object:
    try:
        return json.loads(
            text or "", parse_constant=int, parse_int=RawNumber, parse_float=RawNumber
        )
    except ValueError:
        return INVALID_JSON


def coerce_to_type(value: object, target_type: DataType) -> object:
    value_type = type(value)
    match target_type:
        case StructType() if value_type is dict:
            return {
                field.name: coerce_to_type(value.get(field.name), field.dataType)
                for field in target_type
            }
        case ArrayType() if value_type is list:
            elements = [
                coerce_to_type(element, target_type.elementType) for element in value
            ]
            return elements if elements.count(None) == value.count(None) else None
        case StringType() if value_type in (str, RawNumber):
            return str(value)
        case DoubleType() if value_type is RawNumber:
            return float(value)
        case LongType() if value_type is RawNumber and re.fullmatch(
            r"-?\d{1,19}", value
        ):
            return int(value) if -(2**63) <= int(value) < 2**63 else None
        case BooleanType() if value_type is bool:
            return value
    return None


def test_parse_json_record_matches_python_parser(spark):
    texts = EDGE_CASE_TEXTS + [
        json.dumps(random_object(Random(seed))) for seed in range(5000)
    ]
    schema = StructType.fromDDL(SCHEMA)
    records = evaluate_expression(
        spark, parse_json_record("text", schema), "text string", texts
    )
    assert dict(zip(texts, records)) == {
        text: coerce_to_type(parse_reference_json(text), schema) for text in texts
    }


def test_parse_json_value_requires_entire_input_to_be_valid(spark):
    is_parsed = evaluate_expression(
        spark, parse_json_value("text").isNotNull(), "text string", EDGE_CASE_TEXTS
    )
    assert dict(zip(EDGE_CASE_TEXTS, is_parsed)) == {
        t: parse_reference_json(t) is not INVALID_JSON for t in EDGE_CASE_TEXTS
    }


def test_parse_json_record_rejects_unsupported_type(spark):
    with pytest.raises(TypeError, match="date"):
        parse_json_record("text", StructType.fromDDL("day date"))


def test_shape_paths_returns_distinct_path_type_pairs(spark):
    text = '{"a": {"b": [1, 2, 2.0, null, [true]]}, "c": null, "d": [{"e": "x"}, {"e": 1e3}]}'
    [paths] = evaluate_expression(
        spark, shape_paths(json_shape("text")), "text string", [text]
    )
    assert sorted(frozen(paths)) == [
        ("a", "object"),
        ("a.b", "array"),
        ("a.b[]", "array"),
        ("a.b[]", "double"),
        ("a.b[]", "long"),
        ("a.b[][]", "boolean"),
        ("d", "array"),
        ("d[]", "object"),
        ("d[].e", "double"),
        ("d[].e", "string"),
    ]


def test_shape_paths_is_null_for_non_objects(spark):
    has_paths = evaluate_expression(
        spark, isnotnull(shape_paths(json_shape("t"))), "t string", EDGE_CASE_TEXTS
    )
    assert has_paths == [
        isinstance(parse_reference_json(text), dict) for text in EDGE_CASE_TEXTS
    ]


def test_number_in_string_field_is_preserved_regardless_of_other_fields(spark):
    numbers = ["12.10", "1234567.123456789012", "1e3", "-0"]
    texts = [
        f'{{"name":{n},"open":{open_value}}}'
        for open_value in ("true", '"yes"')
        for n in numbers
    ]
    record = parse_json_record("text", StructType.fromDDL(SCHEMA))
    assert (
        evaluate_expression(spark, record["name"], "text string", texts) == numbers * 2
    )


def test_shape_paths_handles_long_numbers_and_deep_nesting(spark):
    texts = [f'{{"a":{"7" * 4400}}}', f'{{"a":{"[" * 3000}0.5{"]" * 3000}}}']
    number_paths, nested_paths = evaluate_expression(
        spark, shape_paths(json_shape("text")), "text string", texts
    )
    assert frozen(number_paths) == (("a", "long"),)
    assert len(nested_paths) == 3001 and frozen(nested_paths[-1]) == (
        "a" + "[]" * 3000,
        "double",
    )


def test_json_shape_ignores_values_and_uses_no_python_udf(spark):
    texts = ['{"a":"x","b":[1,-2.5,true]}', '{"a":"\\"y","b":[30,0.125,false]}']
    assert (
        len(set(evaluate_expression(spark, json_shape("text"), "text string", texts)))
        == 1
    )
    assert "Python" not in get_query_plan(
        spark.range(1).select(json_shape(col("id").cast("string")))
    )
