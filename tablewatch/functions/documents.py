"""Strict JSON parsing.

Spark's parsers stop after the first value and ignore trailing content. To validate the entire input, it is
parsed as the first element of an array whose second element is a sentinel containing the input's hash. The sentinel
is parsed as the second element only if the input was exactly one JSON value.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType, VariantType

from tablewatch.functions.columns import ColumnOrName, as_column

_SENTINEL_FIELD = "_seal"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_object(text: ColumnOrName, fields: Iterable[str]) -> Column:
    """Parse the given fields of a JSON object into a struct of variants; null unless the input is exactly one object.

    Variants preserve each value's JSON type, so callers can distinguish the number 5 from the string "5". For
    duplicate keys, the last value is used.
    """
    schema = StructType(
        [
            *(StructField(name, VariantType()) for name in fields),
            StructField(_SENTINEL_FIELD, LongType()),
        ]
    )
    pair = F.from_json(
        _wrap_with_sentinel(text), ArrayType(schema), _STRICT_JSON_OPTIONS
    )
    return _evaluate_once(
        pair,
        lambda parsed: F.when(
            F.get(parsed, 1)[_SENTINEL_FIELD] == F.xxhash64(text), F.get(parsed, 0)
        ),
    )


def parse_objects(text: ColumnOrName, fields: Sequence[str]) -> Column:
    """Parse each element of a JSON array as ``parse_object`` does; null unless the input is exactly one array."""
    element_type = StructType([StructField(name, VariantType()) for name in fields])

    def parse_from_variant(parsed: Column) -> Column:
        is_single_value = F.to_json(
            F.try_variant_get(parsed, "$[1]", "variant")
        ) == _build_sentinel(text)
        return F.when(
            is_single_value,
            F.try_variant_get(parsed, "$[0]", f"array<struct<{element_type.toDDL()}>>"),
        )

    def parse_from_strings(parsed: Column) -> Column:
        valid_json = F.when(F.get(parsed, 1) == _build_sentinel(text), as_column(text))
        # In array<string>, an object and a string containing a serialized object are indistinguishable. Quotes inside
        # a string must be escaped, so once escapes are masked only real objects and arrays still contain a quote.
        masked_json = F.regexp_replace(valid_json, r"\\.", "_")
        return F.zip_with(
            *(
                F.from_json(json_array, "array<string>")
                for json_array in (valid_json, masked_json)
            ),
            lambda element, masked: F.when(
                masked.contains('"'),
                parse_object(element, fields).dropFields(_SENTINEL_FIELD),
            ),
        )

    # The variant parser rejects duplicate keys, so fall back to parsing such input element by element.
    fallback = _evaluate_once(
        F.from_json(_wrap_with_sentinel(text), "array<string>", _STRICT_JSON_OPTIONS),
        parse_from_strings,
    )
    variant = F.try_parse_json(_wrap_with_sentinel(text))
    return _evaluate_once(
        variant,
        lambda parsed: F.when(parsed.isNull(), fallback).otherwise(
            parse_from_variant(parsed)
        ),
    )


def is_present(value: Column) -> Column:
    """Return true unless the field is missing or a JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def json_string(value: Column) -> Column:
    """Return the decoded value of a JSON string, or null for any other JSON type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_number(value: Column) -> Column:
    """Return the variant if it is a JSON number, or null for any other JSON type."""
    return F.when(F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)"), value)


def _build_sentinel(text: ColumnOrName) -> Column:
    return F.to_json(F.struct(F.xxhash64(text).alias(_SENTINEL_FIELD)))


def _wrap_with_sentinel(text: ColumnOrName) -> Column:
    return F.concat(F.lit("["), text, F.lit(","), _build_sentinel(text), F.lit("]"))


def _evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Bind an expensive expression to a lambda variable so that ``func`` can reuse it without recomputing it."""
    return F.get(F.transform(F.array(expr), func), 0)
