"""Strict parsing of JSON string columns.

Spark's parsers stop after the first value and would accept ``{"a": 1} rubbish``. Each string is therefore wrapped in an
array whose second element is a sentinel, which is found only if the string is exactly one JSON value. The sentinel is
randomly generated so that the input cannot spoof it.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    MapType,
    StructField,
    StructType,
)

from tallylake.functions.evaluation import evaluate_once
from tallylake.sources.files import STRICT_JSON_OPTIONS
from tallylake.sources.schemas import to_ddl
from tallylake.storage import unique_name

_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_OBJECT_LIKE_STRING_ELEMENT = r'[\[,]\s*+"(?=\{|\\u007[bB])'


def with_json_object(
    df: DataFrame, output_col: str, json_text: Column, fields: Mapping[str, str]
) -> DataFrame:
    """Parse ``json_text`` into the struct column ``output_col``.

    The struct is null unless the text is a well-formed JSON object. A missing or mistyped field nulls only that field,
    and undeclared fields are ignored.
    """
    sentinel = unique_name("end")
    wrapped_json = F.concat(F.lit("["), json_text, F.lit(f',{{"{sentinel}":true}}]'))
    schema = StructType.fromDDL(to_ddl(fields))
    sentinel_field = StructField(sentinel, BooleanType())
    parsed_df = df.withColumn(
        output_col,
        evaluate_once(
            F.from_json(
                wrapped_json,
                ArrayType(StructType([*schema, sentinel_field])),
                STRICT_JSON_OPTIONS,
            )
        ),
    )
    document = F.get(output_col, 0)
    has_sentinel = F.get(output_col, 1)[sentinel]
    # Inside a declared field, the parser treats a syntax error as a type mismatch, sets a null and continues. The few
    # documents containing a null are therefore reparsed with a sentinel-only schema, where any error fails the parse.
    is_well_formed = F.get(
        F.from_json(
            wrapped_json, ArrayType(StructType([sentinel_field])), STRICT_JSON_OPTIONS
        ),
        1,
    )[sentinel]
    is_valid = has_sentinel & (_is_fully_populated(document, schema) | is_well_formed)
    return parsed_df.withColumn(
        output_col, evaluate_once(F.when(is_valid, document.dropFields(sentinel)))
    )


def explode_json_array(
    df: DataFrame, column: str, fields: Mapping[str, str]
) -> DataFrame:
    """Replace the JSON ``column`` with one row per array element: a 1-based ``element_no`` and the declared fields.

    Input that is not a well-formed array produces no rows. A non-object element produces a row of nulls. Duplicate
    keys resolve to the last value, and a number in a string field keeps its original formatting.
    """
    other_cols = [name for name in df.columns if name != column]
    sentinel = unique_name("end")
    string_field_pattern = "|".join(
        re.escape(name) for name, data_type in fields.items() if data_type == "string"
    )
    # Parsing array elements as strings reformats numbers and unquotes strings. So first quote numbers in string fields,
    # and prefix a space to strings that would be mistaken for objects. Neither changes whether the JSON is well-formed.
    escaped_json = F.regexp_replace(
        column,
        rf'("(?:{string_field_pattern})"\s*+:\s*+)({_NUMBER})(?=\s*+[,}}])',
        '$1"$2"',
    )
    escaped_json = F.regexp_replace(escaped_json, _OBJECT_LIKE_STRING_ELEMENT, "$0 ")
    wrapped_array = F.from_json(
        F.concat(F.lit("["), escaped_json, F.lit(f',["{sentinel}"]]')),
        "array<array<string>>",
        STRICT_JSON_OPTIONS,
    )
    valid_df = df.withColumn(column, evaluate_once(wrapped_array)).filter(
        F.get(F.get(column, 1), 0) == sentinel
    )
    exploded_df = valid_df.select(
        *other_cols, F.posexplode(F.get(column, 0)).alias("_index", column)
    )
    parsed_element = F.from_json(
        F.when(F.col(column).startswith("{"), F.col(column)),
        to_ddl(fields),
        STRICT_JSON_OPTIONS,
    )
    parsed_df = exploded_df.withColumn(column, evaluate_once(parsed_element))
    return parsed_df.select(
        *other_cols, (F.col("_index") + 1).alias("element_no"), f"{column}.*"
    )


def _is_fully_populated(value: Column, data_type: DataType) -> Column:
    """Check that a value has no nulls at any depth. Arrays and maps conservatively evaluate to false."""
    if isinstance(data_type, StructType):
        return reduce(
            operator.and_,
            (
                _is_fully_populated(value[field.name], field.dataType)
                for field in data_type
            ),
        )
    return (
        F.lit(False)
        if isinstance(data_type, ArrayType | MapType)
        else value.isNotNull()
    )
