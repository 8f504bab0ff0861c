"""Strict JSON parsing: a value is returned only if it has the requested JSON type."""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    size,
    transform,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructField, StructType, VariantType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_KEY = "_seal"


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Configure Spark to keep the last value of a duplicate key instead of failing the parse.

    Spark reads this setting at query execution time, so it must stay set in the session.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_complete_object(text: Column, schema: StructType) -> Column:
    """Parse ``text`` with ``schema``, returning null unless it is exactly one JSON object.

    Spark's parser stops at the object's closing brace and ignores trailing content. To detect
    this, the text is parsed as the first element of a two-element array. The second is a sentinel
    holding a hash of the text, which appears at that index only if the text was exactly one value.
    """
    checksum = xxhash64(text)
    wrapped = concat(
        lit("["),
        text,
        lit(f',{{"{_SENTINEL_KEY}":'),
        checksum.cast("string"),
        lit("}]"),
    )
    wrapped_schema = ArrayType(
        StructType([*schema.fields, StructField(_SENTINEL_KEY, VariantType())])
    )

    def unwrap(pair: Column) -> Column:
        is_valid = (size(pair) == 2) & (
            json_integer(get(pair, 1)[_SENTINEL_KEY]) == checksum
        )
        return when(is_valid, get(pair, 0).dropFields(_SENTINEL_KEY))

    # The single-element transform binds the parsed value to a variable so it is evaluated once.
    return transform(
        array(from_json(wrapped, wrapped_schema, _STRICT_JSON_OPTIONS)), unwrap
    )[0]


def json_integer(variant: Column, path: str = "$") -> Column:
    """Return the unquoted 64-bit integer at ``path`` in a variant, or null."""
    return _get_typed_value(variant, path, "BIGINT")


def json_string(variant: Column, path: str = "$") -> Column:
    """Return the unescaped string at ``path`` in a variant, or null."""
    return _get_typed_value(variant, path, "STRING")


def json_list(variant: Column, path: str = "$") -> Column:
    """Return the array at ``path`` in a variant, or null."""
    return try_variant_get(variant, path, "array<variant>")


def _get_typed_value(variant: Column, path: str, sql_type: str) -> Column:
    value = variant if path == "$" else try_variant_get(variant, path, "variant")
    return when(schema_of_variant(value) == sql_type, value.try_cast(sql_type))
