"""Detect schema drift in the raw feed: added fields, removed fields and type changes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    flatten,
    inline,
    left,
    lit,
    map_entries,
    regexp_count,
    schema_of_variant,
    sequence,
    struct,
    transform,
    try_parse_json,
    when,
)
from pyspark.sql.types import DateType, DoubleType, VariantType

from grinboard.functions.json_values import allow_duplicate_keys, parse_complete_object
from grinboard.functions.time import utc_day
from grinboard.operators.conform import conform_to_schema
from grinboard.schemas import LONG, STRING, record
from grinboard.sinks.files import read_csv, write_csv
from grinboard.sources.tables import read_table
from grinboard.workspace import create_scratch_dir, materialize

FIELD_USAGE_SCHEMA = record(
    received_day=DateType(),
    path=STRING,
    json_type=STRING,
    first_day=DateType(),
    lines=LONG,
    share=DoubleType(),
)

_ROOT_PATH = "$"
_FIELD_KEYS = ["path", "json_type"]
# Maps the first three letters of a Spark type name to its JSON type.
_JSON_TYPES = {
    "OBJ": "object",
    "ARR": "array",
    "STR": "string",
    "BOO": "boolean",
    "VOI": "null",
}


def compute_field_usage(lines: DataFrame) -> DataFrame:
    """Return the number of ``lines`` and their ``share`` per UTC day, path and JSON type.

    Only payloads that are one complete JSON object count. Paths look like ``$.entities.hashtags[]``.
    Once seen, a path and type pair has a row on every later day that has such payloads.
    """
    allow_duplicate_keys(lines.sparkSession)
    is_object = parse_complete_object(
        col("payload"), record(any=VariantType())
    ).isNotNull()
    counts = materialize(
        lines.filter(is_object)
        .select(
            utc_day("received_at").alias("received_day"),
            inline(_extract_fields(col("payload"))),
        )
        .groupBy("received_day", *_FIELD_KEYS)
        .agg(count("*").alias("lines"))
    )
    days = counts.filter(col("path") == _ROOT_PATH)
    fields = counts.filter(col("path") != _ROOT_PATH)
    # The collected list has only one entry per day, regardless of the number of lines.
    calendar = days.agg(
        collect_list(struct("received_day", col("lines").alias("payloads")))
    )
    usage = (
        fields.groupBy(_FIELD_KEYS)
        .agg(F.min("received_day").alias("first_day"))
        .withColumn("calendar", calendar.scalar())
        .select(*_FIELD_KEYS, "first_day", inline("calendar"))
        .filter(col("received_day") >= col("first_day"))
        .join(fields, ["received_day", *_FIELD_KEYS], "left")
        .na.fill({"lines": 0})
    )
    return conform_to_schema(
        usage.withColumn("share", col("lines") / col("payloads")), FIELD_USAGE_SCHEMA
    )


def feed_schema_drift(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    save_mode: str = "error",
) -> DataFrame:
    """Write a CSV report of the captured feed's daily fields and types, and read it back."""
    path = f"{folder or create_scratch_dir(spark, 'schema-drift')}/fields"
    write_csv(
        compute_field_usage(read_table(spark, data_dir, "feed_lines")), path, save_mode
    )
    return read_csv(spark, path, FIELD_USAGE_SCHEMA)


def _extract_fields(payload: Column) -> Column:
    """Collect a payload's distinct path and type pairs breadth-first, including the root."""

    def visit_level(state: Column, _: Column) -> Column:
        fields = transform(
            state.nodes, lambda node: struct(node.path, _json_type(node.value))
        )
        return _traversal_state(
            array_union(state.found, fields),
            flatten(transform(state.nodes, _child_nodes)),
        )

    empty_fields = array().cast("array<struct<path: string, json_type: string>>")
    initial_state = _traversal_state(
        empty_fields, array(_node_struct(lit(_ROOT_PATH), try_parse_json(payload)))
    )
    # The number of opening brackets is an upper bound on the nesting depth.
    depths = sequence(lit(0), regexp_count(payload, lit(r"[{\[]")))
    return aggregate(depths, initial_state, visit_level).found


def _child_nodes(node: Column) -> Column:
    entries = map_entries(node.value.try_cast("map<string, variant>"))
    elements = node.value.try_cast("array<variant>")
    return coalesce(
        transform(
            entries,
            lambda entry: _node_struct(
                concat_ws(".", node.path, entry.key), entry.value
            ),
        ),
        transform(
            elements,
            lambda element: _node_struct(concat(node.path, lit("[]")), element),
        ),
        array(),
    )


def _json_type(value: Column) -> Column:
    type_prefix = coalesce(left(schema_of_variant(value), lit(3)), lit("VOI"))
    cases = (
        when(type_prefix == prefix, json_type)
        for prefix, json_type in _JSON_TYPES.items()
    )
    return coalesce(*cases, lit("number")).alias("json_type")


def _node_struct(path: Column, value: Column) -> Column:
    return struct(path.alias("path"), value.alias("value"))


def _traversal_state(fields: Column, nodes: Column) -> Column:
    return struct(fields.alias("found"), nodes.alias("nodes"))
