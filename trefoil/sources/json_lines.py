"""Reader for newline-delimited JSON from external systems, tolerating NaN values and malformed lines."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    col,
    collect_set,
    concat,
    desc,
    expr,
    forall,
    from_json,
    get,
    inline,
    isnotnull,
    left,
    lit,
    map_entries,
    map_filter,
    nullif,
    octet_length,
    regexp_replace,
    size,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from trefoil.functions.dates import parse_iso_date, parse_utc_timestamp
from trefoil.functions.numbers import parse_number, parse_whole_number
from trefoil.functions.text import is_blank
from trefoil.sources.deliveries import ACCEPTED, REJECTED, read_delivered_text
from trefoil.sources.scratch import materialize

# Maximum number of keys that get their own column in an inferred schema. The rest go into a map column.
MAX_INFERRED_COLUMNS = 1000
OTHER_FIELDS = "other_fields"

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_UP_TO_BARE_NAN = rf'\G((?:[^"N]++|"{_STRING_BODY}")*+)NaN'
_UP_TO_BARE_INFINITY = rf'\G((?:[^"I-]++|-(?!I)|"{_STRING_BODY}")*+)-?Infinity'
# The parser rejects numbers of 1,000 characters, so numbers approaching that length are quoted.
_LONG_NUMBER = 900
_UP_TO_LONG_NUMBER = (
    rf'\G((?:[^"\d-]++|"{_STRING_BODY}"|[-+.\deE]{{1,{_LONG_NUMBER}}}+(?![-+.\deE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*[,\]}])"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
_PARSERS = {
    DoubleType(): parse_number,
    DateType(): parse_iso_date,
    TimestampType(): parse_utc_timestamp,
}


def read_json_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `file_name` and text (`line`) of each non-blank line in a delivery folder."""
    lines_df = read_delivered_text(spark, folder).select(
        "file_name", col("value").alias("line")
    )
    return lines_df.filter(~is_blank("line"))


def build_string_schema(keys: Iterable[str]) -> StructType:
    """Build a schema that reads each key as a string, regardless of its JSON type."""
    return StructType([StructField(key, StringType()) for key in keys])


def parse_json_object(line: Column, schema: StructType | MapType) -> Column:
    """Parse a line into a struct or map of strings, returning null unless it is exactly one JSON object.

    Unquoted NaN becomes null. `from_json` stops after the first value, so the line is parsed in an array between
    two sentinel objects. They remain its neighbours only if the line neither closes the array nor leaves anything
    unclosed. Each sentinel contains the hash of the line, so the line cannot forge one.
    """
    is_struct = isinstance(schema, StructType)
    sentinel_key = (
        _make_unique_column_names([*schema.names, "seal"])[-1] if is_struct else "seal"
    )
    schema = build_string_schema([*schema.names, sentinel_key]) if is_struct else schema
    digest = xxhash64(line).cast("string")
    sentinel = concat(lit(f'{{{json.dumps(sentinel_key)}:"'), digest, lit('"}'))
    without_nan = _replaced(line, line.contains("NaN"), _UP_TO_BARE_NAN, "$1null")
    line = _replaced(
        without_nan, octet_length(line) > _LONG_NUMBER, _UP_TO_LONG_NUMBER, '$1"$2"'
    )
    wrapped_json = concat(
        lit('{"objects":['), sentinel, lit(","), line, lit(","), sentinel, lit("]}")
    )
    envelope = from_json(
        wrapped_json,
        StructType().add("objects", ArrayType(schema)).add("broken", "string"),
        _STRICT_JSON_OPTIONS,
    )

    def extract_object(parsed: Column) -> Column:
        before, payload, after = (get(parsed["objects"], index) for index in range(3))
        has_valid_sentinels = (
            (size(parsed["objects"]) == 3)
            & (before[sentinel_key] == digest)
            & (after[sentinel_key] == before[sentinel_key])
        )
        return when(
            parsed["broken"].isNull() & has_valid_sentinels,
            payload.dropFields(sentinel_key) if is_struct else payload,
        )

    # Transforming a one-element array binds the envelope to a lambda variable, so the line is parsed only once.
    return get(transform(array(envelope), extract_object), 0)


def with_typed_fields(
    df: DataFrame, text: Column, schema: StructType, infinities: bool = False
) -> DataFrame:
    """Parse JSON `text`, adding an `is_object` flag and a typed `fields` struct matched to the schema by exact name.

    `NaN`, `NaT` and values that cannot be cast become null. If `infinities` is set, so do unquoted infinities.
    """
    if infinities:
        text = _replaced(
            text, text.contains("Infinity"), _UP_TO_BARE_INFINITY, "$1null"
        )
    parsed_df = df.withColumn("json", text).withColumn(
        "values", parse_json_object(col("json"), build_string_schema(schema.names))
    )
    fields = struct(
        *(_cast_field(field.name, field.dataType).alias(field.name) for field in schema)
    )
    return parsed_df.select(
        *df.columns, isnotnull("values").alias("is_object"), fields.alias("fields")
    )


def _replaced(
    text: Column, condition: Column, pattern: str, replacement: str
) -> Column:
    return when(condition, regexp_replace(text, pattern, replacement)).otherwise(text)


def _cast_field(key: str, data_type: DataType) -> Column:
    value = col("values")[key]
    if data_type in _PARSERS:
        return _PARSERS[data_type](value)
    if isinstance(data_type, IntegralType):
        return parse_whole_number(value).try_cast(data_type)
    if data_type == BooleanType():
        # true and "true" are identical once read as strings, so reparse the rare object containing the quoted form.
        is_ambiguous = col("json").contains(concat(lit('"'), value, lit('"')))
        strict_value = from_json("json", StructType().add(key, data_type))[key]
        return when(
            value.isin("true", "false"),
            when(is_ambiguous, strict_value).otherwise(value == "true"),
        )
    return nullif(value, lit("NaN")).try_cast(data_type)


def parse_json_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse lines into `Landing` records. Keys must match schema field names exactly.

    A line is rejected only if it is not a JSON object; an invalid value becomes null without affecting other fields.
    """
    return with_typed_fields(lines_df, col("line"), schema).select(
        "file_name",
        "fields.*",
        when(~col("is_object"), col("line")).alias("record"),
        when(col("is_object"), ACCEPTED).otherwise(REJECTED).alias("status"),
    )


def infer_fields(lines_df: DataFrame) -> DataFrame:
    """Infer the type and count the values of each top-level key in a single pass over all lines.

    Returns `field`, `detected_type` (boolean, integer, float, nested or string), `value_count`,
    `missing_count`, and a `column_type` that fits every value. Strings are never inferred as numbers.
    """
    # Prefix every string with a letter to distinguish "12" from 12 once both are read as strings.
    tagged_line = regexp_replace("line", f'"({_STRING_BODY})"', '"s$1"')
    # Append a null-key entry to each object so that objects are counted in the same pass.
    entries = array_append(
        map_entries(
            parse_json_object(tagged_line, MapType(StringType(), StringType()))
        ),
        expr("struct(string(null) AS key, string(null) AS value)"),
    )
    value = col("value")
    first_char = left(value, lit(1))
    value_type = (
        when(value.isNull(), None)
        .when(first_char == "s", "string")
        .when(first_char.isin("t", "f"), "boolean")
        .when(first_char.isin("{", "["), "nested")
        .when(~value.rlike(r"\A-?\d+\z"), "float")
        .when(value.try_cast("long").isNotNull(), "integer")
        .otherwise("huge integer")
    )
    type_counts_df = (
        lines_df.select(inline(entries))
        .groupBy(substr("key", lit(2)).alias("field"), value_type.alias("kind"))
        .count()
    )
    return _describe_fields(materialize(type_counts_df))


def _describe_fields(type_counts_df: DataFrame) -> DataFrame:
    def has_only_types(*allowed_types: str) -> Column:
        return (size("kinds") > 0) & forall(
            "kinds", lambda value_type: value_type.isin(*allowed_types)
        )

    detected_type = (
        when(has_only_types("boolean"), "boolean")
        .when(has_only_types("integer", "huge integer"), "integer")
        .when(has_only_types("integer", "huge integer", "float"), "float")
        .when(has_only_types("nested"), "nested")
        .otherwise("string")
    )
    column_type = (
        when(has_only_types("boolean"), "boolean")
        .when(has_only_types("integer"), "bigint")
        .when(detected_type == "float", "double")
        .otherwise("string")
    )
    object_count = (
        type_counts_df.filter(col("field").isNull()).agg(F.sum("count")).scalar()
    )
    non_null_count = when(col("kind").isNotNull(), col("count")).otherwise(0)
    return (
        type_counts_df.filter(col("field").isNotNull())
        .groupBy("field")
        .agg(
            collect_set("kind").alias("kinds"),
            F.sum(non_null_count).alias("value_count"),
        )
        .select(
            "field",
            detected_type.alias("detected_type"),
            "value_count",
            (object_count - col("value_count")).alias("missing_count"),
            column_type.alias("column_type"),
        )
    )


def parse_with_inferred_schema(
    lines_df: DataFrame, fields_df: DataFrame, max_columns: int = MAX_INFERRED_COLUMNS
) -> DataFrame:
    """Return one row per JSON object, with its `file_name` and a typed column for each field from `infer_fields`.

    Nested values and integers that overflow 64 bits are kept as JSON strings. If there are more than `max_columns`
    keys, the most populated ones become columns and the rest are stored as strings in the `other_fields` map.
    """
    top_fields = (
        fields_df.orderBy(desc("value_count"), "field")
        .select("field", "column_type")
        .take(max_columns + 1)
    )
    columns = sorted(top_fields[:max_columns])
    keys = [key for key, _ in columns]
    leading_columns = {"file_name": col("file_name")}
    if len(top_fields) > max_columns:
        all_fields = parse_json_object(col("line"), MapType(StringType(), StringType()))
        leading_columns[OTHER_FIELDS] = map_filter(
            all_fields, lambda key, _: ~key.isin(keys)
        )
    # Explode to drop malformed lines; a filter would be pushed down and parse each line twice.
    objects = array_compact(
        array(parse_json_object(col("line"), build_string_schema(keys or ["unused"])))
    )
    aliases = [f"value_{index}" for index in range(max(1, len(keys)))]
    parsed_df = lines_df.select("file_name", "line", inline(objects).alias(*aliases))
    typed_columns = (
        col(alias).try_cast(column_type)
        for alias, (_, column_type) in zip(aliases, columns)
    )
    return parsed_df.select(*leading_columns.values(), *typed_columns).toDF(
        *_make_unique_column_names([*leading_columns, *keys])
    )


def _make_unique_column_names(keys: Iterable[str]) -> list[str]:
    """Return column names for JSON keys, appending underscores to avoid collisions in the case-insensitive catalog."""
    used_names: dict[str, str] = {}
    for key in keys:
        while not key or key.lower() in used_names:
            key += "_"
        used_names[key.lower()] = key
    return list(used_names.values())
