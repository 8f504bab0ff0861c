"""Schema validation and enforcement for DataFrames."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DoubleType,
    FloatType,
    NullType,
    ShortType,
    StructType,
)

from grinboard.functions.time import format_utc_time
from grinboard.schemas import INT, LONG, STRING, TIMESTAMP

_WIDENING_CHAINS = (
    (ByteType(), ShortType(), INT, LONG),
    (FloatType(), DoubleType()),
    (TIMESTAMP, STRING),
)


def require_columns(df: DataFrame, schema: StructType) -> None:
    """Raise ``ValueError`` unless every field exists with its type or one that widens to it."""
    actual_types = {field.name: field.dataType for field in df.schema}
    missing = [field.name for field in schema if field.name not in actual_types]
    if missing:
        raise ValueError(f"the input lacks the columns {', '.join(missing)}")
    for field in schema:
        if not _can_widen(actual_types[field.name], field.dataType):
            raise ValueError(
                f"column {field.name} is {actual_types[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Match columns to ``schema`` by name, widen their types and drop all other columns.

    A missing column is an error and is never filled with nulls. Timestamps converted to strings
    are formatted in UTC with second precision.
    """
    require_columns(df, schema)
    columns = []
    for field in schema:
        needs_formatting = (df.schema[field.name].dataType, field.dataType) == (
            TIMESTAMP,
            STRING,
        )
        column = (
            format_utc_time(field.name)
            if needs_formatting
            else col(field.name).cast(field.dataType)
        )
        columns.append(column.alias(field.name))
    return df.select(columns)


def conform_descending(df: DataFrame, schema: StructType) -> DataFrame:
    """Apply ``conform_to_schema`` and order the columns by name, descending."""
    return conform_to_schema(df, schema).select(
        sorted(schema.fieldNames(), reverse=True)
    )


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with ``schema`` that the optimizer prunes from unions and joins."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(null_columns).limit(0)


def _can_widen(source: DataType, target: DataType) -> bool:
    if isinstance(source, ArrayType) and isinstance(target, ArrayType):
        return _can_widen(source.elementType, target.elementType)
    if isinstance(source, NullType) or source.simpleString() == target.simpleString():
        return True
    return any(
        source in chain and target in chain[chain.index(source) :]
        for chain in _WIDENING_CHAINS
    )
