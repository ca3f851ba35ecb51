"""Tests for JSON type decoding. The malformed JSON here is synthetic."""

import pytest
from pyspark.sql.functions import col, to_json

from spokelake.functions import json_types as types
from tests.builders import collect_rows, table

JSON_VALUES = [
    *(
        "null",
        "true",
        "false",
        "0",
        "1",
        "-7",
        "10.0",
        "1e2",
        "10.5",
        "99999999999999999999",
    ),
    *('""', '"1"', '"+07"', '" 1"', '"1.5"', '"true"', '"NaN"', '"yes"', '"1\\n"'),
    *("[]", '["a"]', '["a", null]', "[1]", "{}", '{"b": [1]}'),
]
STRING_VALUES = {
    value: value[1:-1].replace("\\n", "\n") for value in JSON_VALUES if value[0] == '"'
}
INTEGER_VALUES = {
    "true": 1,
    "false": 0,
    "0": 0,
    "1": 1,
    "-7": -7,
    "10.0": 10,
    "1e2": 100,
}
NUMBER_VALUES = {value: float(value) for value in JSON_VALUES[3:10]}

ACCEPTED_BY_TYPE = {
    "text": STRING_VALUES,
    "integer": INTEGER_VALUES | {'"1"': 1, '"+07"': 7},
    "number": NUMBER_VALUES | {'"1"': 1.0, '"+07"': 7.0, '"1.5"': 1.5},
    "boolean": dict.fromkeys(["true", "1", '"1"', '"true"'], True)
    | {"false": False, "0": False},
    "text_or_texts": {key: [text] for key, text in STRING_VALUES.items()}
    | {"[]": [], '["a"]': ["a"]},
}
ACCEPTED_AS_JSON_BY_TYPE = {
    "integer_or_text": {key: key for key in STRING_VALUES}
    | {key: str(n) for key, n in INTEGER_VALUES.items()},
    "any_object": {"{}": "{}", '{"b": [1]}': '{"b":[1]}'},
}


def decoded(spark, json_strings, json_type):
    source_df = table(spark, "source string", [(text,) for text in json_strings])
    document = types.decode_document(col("source"), json_type)
    return source_df.withColumn("document", document).select("source", "document.*")


@pytest.mark.parametrize("name", ACCEPTED_BY_TYPE)
def test_each_type_accepts_only_expected_values(spark, name):
    accepted_df = decoded(spark, JSON_VALUES, getattr(types, name)).filter(
        "value IS NOT NULL"
    )
    assert dict(collect_rows(accepted_df, "source", "value")) == ACCEPTED_BY_TYPE[name]


@pytest.mark.parametrize("name", ACCEPTED_AS_JSON_BY_TYPE)
def test_json_valued_types_accept_only_expected_values(spark, name):
    accepted_df = decoded(spark, JSON_VALUES, getattr(types, name)).filter(
        "value IS NOT NULL"
    )
    assert (
        dict(collect_rows(accepted_df.select("source", to_json("value"))))
        == ACCEPTED_AS_JSON_BY_TYPE[name]
    )


def test_rejects_malformed_json_and_duplicate_keys(spark):
    valid = ["null", ' {"a": 1, "A": 2}\n', "[[]]"]
    invalid = [
        None,
        "",
        "{",
        '{"a": 1} x',
        '{"a": 1}}',
        "{}{}",
        "{},{}",
        "{}]",
        "1,2]",
        "NaN",
    ]
    invalid += [
        "{'a': 1}",
        '{"a": 1,}',
        '{"a": 1, "a": 1}',
        '{"x": [{"a": 1, "a": 2}]}',
    ]
    actual = dict(
        collect_rows(decoded(spark, valid + invalid, types.text), "source", "is_json")
    )
    assert actual == dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)


def test_record_reports_first_invalid_field(spark):
    record_type = types.Record(
        types.Field("a", types.integer, preferred_key="alias"),
        types.Field("b", types.list_of(types.text), optional=True),
    )
    cases = {
        '{"a": 1, "other": []}': None,
        '{"a": 1, "b": null}': None,
        '{"a": "x", "alias": 1, "b": []}': None,
        '{"a": 1, "alias": null}': "a",
        '{"A": 1, "b": 5}': "a",
        '{"a": 1, "b": "x"}': "b",
        "[]": types.NOT_AN_OBJECT,
        "null": types.NOT_AN_OBJECT,
    }
    validated_df = decoded(spark, cases, record_type.inspected)
    assert dict(collect_rows(validated_df, "source", "value.bad_field")) == cases


def test_integer_members_require_integer_in_well_formed_object(spark):
    cases = {'{"n": 3}': 3, '{"é": {"n": 1}, "n": "-2"} \n': -2}
    invalid = [
        None,
        "",
        "{}",
        '{"n": 1.0}',
        '{"n": true}',
        '{"n": "x"}',
        '{"n": 1',
        '[{"n": 1}]',
    ]
    invalid += ['{"n": 1} x', '{"n": 1}{"n": 2}', '{"n": 1, "m": {"k": 1}']
    cases |= dict.fromkeys(invalid)
    df = table(spark, "text string", [(text,) for text in cases])
    assert dict(collect_rows(types.with_integer_members(df, "text", "n"))) == cases
