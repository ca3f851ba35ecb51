"""JVM-side parsing of typed values from JSON.

Documents are parsed to Spark variants, which distinguish `1`, `"1"` and `true`. A `JsonType`
converts a variant to a typed value, or to null if it is missing or has the wrong type.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    create_map,
    forall,
    inline,
    is_variant_null,
    length,
    lit,
    schema_of_variant,
    struct,
    substring,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# The `bad_field` value reported when an inspected record is not a JSON object.
NOT_AN_OBJECT = "entry"


@dataclass(frozen=True)
class JsonType:
    """A `read` function applied to a variant after casting it to the Spark type `shape`.

    Objects and arrays nest their members' Spark types so that one cast unpacks the whole document.
    Casting level by level would copy all nested data at each level.
    """

    read: Callable[[Column], Column]
    shape: str = "variant"


def decode_document(json_text: Column, json_type: JsonType) -> Column:
    """Parse JSON text into a struct of `is_json` and the typed `value`.

    `is_json` is false if the text is malformed or contains an object with duplicate keys.
    """
    # Spark stops parsing after the first value and ignores trailing garbage. To detect it, wrap the
    # text in an array with its hash as a final sentinel, which the parser only reaches on valid input.
    sentinel = xxhash64(json_text)
    wrapped = concat(lit("["), json_text, lit(","), sentinel.cast("string"), lit("]"))

    def unwrap(parsed: Column) -> Column:
        is_json = try_variant_get(parsed, "$[1]", "long").eqNullSafe(sentinel)
        value = json_type.read(try_variant_get(parsed, "$[0]", json_type.shape))
        return struct(is_json.alias("is_json"), when(is_json, value).alias("value"))

    return _bind(try_parse_json(wrapped), unwrap)


def with_integer_members(df: DataFrame, json_column: str, *keys: str) -> DataFrame:
    """Extract the given keys of a JSON object into numeric columns.

    A value is null unless it is an integer literal, quoted or not, in a well-formed object.
    """

    def read_members(members: Column) -> Column:
        return struct(*(written_integer.read(members[key]).alias(key) for key in keys))

    schema = f"struct<{','.join(f'`{key}`:variant' for key in keys)}>"
    document = decode_document(col(json_column), JsonType(read_members, schema))
    return df.select("*", inline(array(document["value"])))


def json_kind(value: Column) -> Column:
    """Return a variant's JSON type: null, boolean, number, string, array or object."""
    kinds = {
        "VOI": "null",
        "BOO": "boolean",
        "STR": "string",
        "ARR": "array",
        "OBJ": "object",
    }
    kind_by_prefix = create_map(*(lit(part) for pair in kinds.items() for part in pair))
    prefix = substring(schema_of_variant(value), 1, 3)
    return coalesce(try_element_at(kind_by_prefix, prefix), lit("number"))


def unchecked_type(spark_type: str) -> JsonType:
    """Return a type that casts to `spark_type` without validation; uncastable parts become null."""
    return JsonType(lambda value: value, spark_type)


@JsonType
def text(value: Column) -> Column:
    """Accept strings only."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


@JsonType
def integer(value: Column) -> Column:
    """Parse whole numbers, booleans and optionally signed digit strings as 64-bit integers."""
    variant_type = schema_of_variant(value)
    as_long = value.try_cast("long")
    is_exact = (
        when(variant_type == "BIGINT", True)
        .when(
            variant_type == "STRING", value.try_cast("string").rlike(_INTEGER_PATTERN)
        )
        .otherwise(as_long == value.try_cast("double"))
    )
    return when(is_exact, as_long)


@JsonType
def written_integer(value: Column) -> Column:
    """Parse integers of any size and optionally signed digit strings as doubles. Rejects `1.0`."""
    digits = value.try_cast("string")
    is_integer = schema_of_variant(value).isin("BIGINT", "STRING") | (
        length(digits) > 18
    )
    return when(is_integer & digits.rlike(_INTEGER_PATTERN), digits.try_cast("double"))


@JsonType
def number(value: Column) -> Column:
    """Parse numbers and decimal strings as doubles."""
    is_number = ~schema_of_variant(value).isin("STRING", "BOOLEAN")
    is_decimal_text = value.try_cast("string").rlike(_DECIMAL_PATTERN)
    return when(is_number | is_decimal_text, value.try_cast("double"))


@JsonType
def boolean(value: Column) -> Column:
    """Parse true, false, 1 and 0, quoted or not, as booleans."""
    return _bind(
        value.try_cast("string"),
        lambda token: when(token.isin("true", "1"), True).when(
            token.isin("false", "0"), False
        ),
    )


@JsonType
def integer_or_text(value: Column) -> Column:
    """Accept any string, falling back to `integer`. The result stays a variant."""
    is_passthrough = schema_of_variant(value).isin("STRING", "BIGINT")
    return when(is_passthrough, value).otherwise(integer.read(value).cast("variant"))


@JsonType
def any_object(value: Column) -> Column:
    """Accept any JSON object. The result stays a variant."""
    return when(schema_of_variant(value).startswith("OBJECT"), value)


@JsonType
def text_or_texts(value: Column) -> Column:
    """Accept an array of strings, or wrap a single string in an array."""
    return list_of(text).read(coalesce(value.try_cast("array<variant>"), array(value)))


def entries(element_type: JsonType) -> JsonType:
    """Return an array type that parses elements as `element_type`; the caller validates them."""
    return JsonType(
        lambda items: transform(items, element_type.read),
        f"array<{element_type.shape}>",
    )


def list_of(element_type: JsonType) -> JsonType:
    """Return an array type that requires every element to be a valid `element_type`."""

    def require_all_valid(items: Column) -> Column:
        return when(forall(items, lambda element: element.isNotNull()), items)

    array_type = entries(element_type)
    return JsonType(
        lambda items: _bind(array_type.read(items), require_all_valid), array_type.shape
    )


@dataclass(frozen=True)
class Field:
    """A field of a JSON object. `preferred_key`, when present, takes precedence over `name`."""

    name: str
    type: JsonType
    optional: bool = False
    preferred_key: str | None = None

    @property
    def keys(self) -> tuple[str, ...]:
        return (self.preferred_key, self.name) if self.preferred_key else (self.name,)

    @property
    def shape(self) -> str:
        """The initial cast type. Optional fields stay variants to distinguish missing from invalid."""
        return "variant" if self.optional else self.type.shape

    def read(self, members: Column) -> Column:
        return self.type.read(self._given(members).try_cast(self.type.shape)).alias(
            self.name
        )

    def is_broken(self, members: Column, parsed: Column) -> Column:
        """Return whether the field is invalid, or required but missing."""
        is_null = parsed[self.name].isNull()
        if not self.optional:
            return is_null
        raw_value = self._given(members)
        return is_null & raw_value.isNotNull() & ~is_variant_null(raw_value)

    def _given(self, members: Column) -> Column:
        return coalesce(*(members[key] for key in self.keys))


class Record:
    """The schema of a JSON object. Keys are case-sensitive; unknown keys are ignored.

    The `sound` type yields a struct of the fields, or null if any is invalid. The `inspected` type
    yields a struct of the parsed `fields` and `bad_field`, the name of the first invalid one, if any.
    """

    def __init__(self, *fields: Field) -> None:
        self.fields = fields
        self.keys = tuple(key for field in fields for key in field.keys)
        fields_ddl = ",".join(
            f"`{key}`:{field.shape}" for field in fields for key in field.keys
        )
        self.sound = JsonType(self._read_sound, f"struct<{fields_ddl}>")
        self.inspected = JsonType(self._inspect, f"struct<{fields_ddl}>")

    def _read_sound(self, value: Column) -> Column:
        return self._decode(
            value, lambda parsed, bad_field: when(bad_field.isNull(), parsed)
        )

    def _inspect(self, value: Column) -> Column:
        return self._decode(
            value,
            lambda parsed, bad_field: struct(
                parsed.alias("fields"), bad_field.alias("bad_field")
            ),
        )

    def _decode(
        self, value: Column, build_result: Callable[[Column, Column], Column]
    ) -> Column:
        return _bind(
            value,
            lambda members: _bind(
                struct(*(field.read(members) for field in self.fields)),
                lambda parsed: build_result(
                    parsed, self._first_broken(members, parsed)
                ),
            ),
        )

    def _first_broken(self, members: Column, parsed: Column) -> Column:
        bad_field = when(members.isNull(), NOT_AN_OBJECT)
        for field in self.fields:
            bad_field = bad_field.when(field.is_broken(members, parsed), field.name)
        return bad_field


def _bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once however often `func` references it."""
    return transform(array(value), func)[0]
