"""Strict JSON parsing: the entire input must be valid, and fields with a mismatched JSON type become null.

On its own, ``from_json`` ignores trailing content after the first value, coerces numbers and objects
to strings, and does not distinguish a type mismatch from a truncated document.

For duplicate keys, the last value wins at every nesting level. By default Spark fails on duplicate keys
in a nested value, so using these functions disables that check for the session.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    create_map,
    forall,
    from_json,
    get,
    ifnull,
    lit,
    map_keys,
    map_values,
    reverse,
    schema_of_variant,
    size,
    struct,
    substring_index,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from lakeward.frames import with_column_evaluated_once
from lakeward.session import ALLOW_DUPLICATE_JSON_KEYS_CONF

# Envelope field names are randomized so that no input can close the envelope early or spoof it.
_PAIR, _ERROR, _END = (
    f"{role}_{secrets.token_hex(8)}" for role in ("pair", "error", "end")
)

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _ERROR,
}

_PRIMITIVE_TYPES = ("string", "boolean", "bigint", "double")

# Matches strings that from_json may have coerced from a non-string JSON value.
_COERCED_STRING_PATTERN = (
    r'^(?:[\[{"]|(?:true|false|-?Infinity|-?\d[\d.]*+(?:[eE][+-]?\d++)?)\z)'
)

# Variant types accepted for each declared type. Dates and timestamps arrive as strings.
_ACCEPTED_VARIANT_TYPES = (
    (BooleanType, "^BOOLEAN"),
    (IntegralType, "^BIGINT"),
    (FractionalType, "^(?:BIGINT|DECIMAL|DOUBLE)"),
    (ArrayType, "^ARRAY"),
    ((StructType, MapType), "^OBJECT"),
    (VariantType, ""),
    (DataType, "^STRING"),
)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once no matter how often it is referenced."""
    return transform(F.array(value), func)[0]


def _add_sentinel(data_type: DataType) -> tuple[DataType, str]:
    """Return the type extended to hold the end sentinel, and the sentinel as JSON of that type."""
    if isinstance(data_type, StructType):
        return (
            StructType([*data_type, StructField(_END, BooleanType())]),
            f'{{"{_END}":true}}',
        )
    if isinstance(data_type, ArrayType):
        element_type, sentinel = _add_sentinel(data_type.elementType)
        return ArrayType(element_type), f"[{sentinel}]"
    return data_type, f'{{"{_END}":[]}}'


def _is_sentinel(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, ArrayType):
        return _is_sentinel(get(value, 0), data_type.elementType)
    return value[_END].isNotNull()


def _parse_with_sentinel(text: Column, data_type: DataType) -> Column:
    """Parse the text as an array's first element. The sentinel comes second only if the text is a single value."""
    # Evaluation is lazy, so the config must stay set after the job function returns. User-set values are respected.
    if (conf := SparkSession.active().conf).get(
        ALLOW_DUPLICATE_JSON_KEYS_CONF, None
    ) is None:
        conf.set(ALLOW_DUPLICATE_JSON_KEYS_CONF, "true")
    extended_type, sentinel = _add_sentinel(data_type)
    envelope_schema = StructType(
        [
            StructField(_PAIR, ArrayType(extended_type)),
            StructField(_ERROR, StringType()),
        ]
    )
    return from_json(
        concat(lit(f'{{"{_PAIR}":['), text, lit(f",{sentinel}]}}")),
        envelope_schema,
        _JSON_OPTIONS,
    )


def _unwrap_parsed_value(parsed: Column, data_type: DataType) -> Column:
    """Extract the parsed value, or null unless the entire input was a single JSON value of the given type."""
    pair = parsed[_PAIR]
    is_valid = (
        parsed[_ERROR].isNull()
        & (size(pair) == 2)
        & _is_sentinel(get(pair, 1), data_type)
    )
    return when(is_valid, get(pair, 0))


def _parse_strict(text: Column, data_type: DataType) -> Column:
    return _evaluate_once(
        _parse_with_sentinel(text, data_type),
        lambda parsed: _unwrap_parsed_value(parsed, data_type),
    )


def _to_variant_schema(schema: StructType) -> StructType:
    return StructType([StructField(name, VariantType()) for name in schema.names])


def variant_matches_type(variant: Column, data_type: DataType) -> Column:
    """Check whether a JSON value is compatible with the declared type. For example, 1.5 is not a valid integer."""
    type_pattern = next(
        pattern
        for type_class, pattern in _ACCEPTED_VARIANT_TYPES
        if isinstance(data_type, type_class)
    )
    return schema_of_variant(variant).rlike(type_pattern)


def _cast_variants_to_struct(
    schema: StructType, get_variant: Callable[[str], Column]
) -> Column:
    fields = []
    for field in schema:
        variant = get_variant(field.name)
        fields.append(
            when(
                variant_matches_type(variant, field.dataType),
                variant.try_cast(field.dataType),
            ).alias(field.name)
        )
    return struct(*fields)


def with_json_object(
    df: DataFrame, name: str, text: Column, schema: StructType
) -> DataFrame:
    """Add a struct column with the declared fields of a JSON object, or null if the text is not a JSON object.

    Parsing directly into the declared types is three times as fast as parsing via variants, so the
    variant fallback is used only when the fast path fails or may have coerced a value to a string.
    """
    fast_result, fallback_result = (
        _unwrap_parsed_value(col(col_name), schema)
        for col_name in ("_quick", "_careful")
    )
    needs_fallback = fast_result.isNull() | lit(
        any(field.dataType.simpleString() not in _PRIMITIVE_TYPES for field in schema)
    )
    for field in schema:
        if isinstance(field.dataType, StringType):
            needs_fallback |= get(col("_quick")[_PAIR], 0)[field.name].rlike(
                _COERCED_STRING_PATTERN
            )
    parsed_df = df.withColumn("_quick", _parse_with_sentinel(text, schema))
    parsed_df = parsed_df.withColumn(
        "_careful",
        when(needs_fallback, _parse_with_sentinel(text, _to_variant_schema(schema))),
    )
    fields = when(col("_careful").isNull(), fast_result.dropFields(_END))
    fields = fields.when(
        fallback_result.isNotNull(),
        _cast_variants_to_struct(schema, fallback_result.getField),
    )
    return with_column_evaluated_once(parsed_df, name, fields).drop(
        "_quick", "_careful"
    )


def parse_json_page(text: Column, schema: StructType) -> Column:
    """Parse a page of JSON records into an array of structs, or null if its layout is unsupported.

    A page is either row-oriented (an array of objects) or columnar (an object of equal-length arrays).
    """

    def from_rows(rows: Column) -> Column:
        records = transform(
            rows, lambda row: _cast_variants_to_struct(schema, row.getField)
        )
        return when(forall(rows, lambda row: row.isNotNull()), records)

    def from_columns(column_map: Column) -> Column:
        arrays = map_values(column_map)
        first_array = coalesce(get(arrays, 0), F.array())

        def get_last_array(name: str) -> Column:
            return get(
                arrays,
                size(arrays)
                - array_position(reverse(map_keys(column_map)), name).cast("int"),
            )

        records = transform(
            first_array,
            lambda _, index: _cast_variants_to_struct(
                schema, lambda name: get(get_last_array(name), index)
            ),
        )
        has_equal_lengths = forall(
            arrays, lambda array: array.isNotNull() & (size(array) == size(first_array))
        )
        return when(has_equal_lengths, records)

    rows = _parse_strict(text, ArrayType(_to_variant_schema(schema)))
    columns = _parse_strict(text, MapType(StringType(), ArrayType(VariantType())))
    return when(text.rlike(r"^\s*\["), _evaluate_once(rows, from_rows)).otherwise(
        _evaluate_once(columns, from_columns)
    )


def parse_json_map(text: Column) -> Column:
    """Parse a JSON object into a map of variants, or null if the text is not a JSON object."""
    return _parse_strict(text, MapType(StringType(), VariantType()))


def json_type(variant: Column) -> Column:
    """Return the JSON type name of a variant value."""
    type_names = {
        "STRING": "string",
        "BOOLEAN": "boolean",
        "ARRAY": "array",
        "OBJECT": "object",
        "VOID": "null",
    }
    type_name_map = create_map(
        *[lit(part) for pair in type_names.items() for part in pair]
    )
    top_level_type = substring_index(
        ifnull(schema_of_variant(variant), lit("VOID")), "<", 1
    )
    return ifnull(try_element_at(type_name_map, top_level_type), lit("number"))
