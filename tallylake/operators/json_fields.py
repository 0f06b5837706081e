"""JSON profiling to detect schema drift. Reading with a schema silently ignores new fields and nulls changed ones.

Documents are traversed in Python: Spark has no function that recurses to arbitrary depth, and its variant type rejects
documents that have duplicate keys or are very large, which are exactly the ones that need reporting.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from tallylake.sources.schemas import to_ddl

ROOT, UNREADABLE = "$", "unreadable"
_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "integer",
    float: "number",
    bool: "boolean",
    type(None): "null",
}


def count_json_values(
    df: DataFrame, json_text: Column, *keep_cols: str, tell_integers: bool = False
) -> DataFrame:
    """Return ``keep_cols`` followed by each ``field_path``, ``json_type`` and ``value_count`` in each row's JSON.

    The root path is ``$``; an object member appends a dot and its key, and an array element appends ``[]``. Duplicate
    keys resolve to the last value. Text that is not exactly one JSON value is reported as ``unreadable`` at ``$``. With
    ``tell_integers``, numbers without a fraction or exponent have the type ``integer``.
    """
    return_type = DataType.fromDDL(
        "array<struct<field_path: string, json_type: string, value_count: bigint>>"
    )

    def count_values(batch: pa.Array) -> pa.Array:
        # Only the type of an integer matters, and converting a very long one would exceed Python's digit limit.
        decoder = json.JSONDecoder(
            parse_int=len if tell_integers else float,
            parse_constant=_reject_json_constant,
        )
        return pa.array(
            [_tally(raw_json, decoder) for raw_json in batch.to_pylist()],
            to_arrow_type(return_type),
        )

    counts = df.select(
        *keep_cols,
        F.arrow_udf(count_values, return_type)(json_text.cast("binary")).alias(
            "_tally"
        ),
    )
    return counts.select(*keep_cols, F.inline_outer("_tally"))


def profile_json_fields(
    df: DataFrame, json_text: Column, fields: Mapping[str, str]
) -> DataFrame:
    """Count the ``documents`` for each ``field`` and ``json_type``, and add the field's ``declared_type``, if any.

    Nested fields are named by their dotted path. Non-object and unparseable documents are counted under ``$``.
    """
    declared_types = dict(_flatten_schema(StructType.fromDDL(to_ddl(fields))))
    value_counts = count_json_values(df, json_text, tell_integers=True)
    value_counts = value_counts.where(
        (F.col("field_path") != ROOT) | (F.col("json_type") != "object")
    )
    field = F.regexp_replace("field_path", r"\A\$\.", "").alias("field")
    document_counts = value_counts.groupBy(field, "json_type").agg(
        F.count("*").alias("documents")
    )
    type_lookup = F.map_from_arrays(
        F.lit(list(declared_types)), F.lit(list(declared_types.values()))
    )
    return document_counts.withColumn(
        "declared_type", F.try_element_at(type_lookup, "field")
    )


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _tally(
    raw_json: bytes | None, decoder: json.JSONDecoder
) -> list[tuple[bytes, str, int]]:
    try:
        stack = [(ROOT, decoder.decode((raw_json or b"").decode(errors="replace")))]
    except (ValueError, RecursionError):
        return [(ROOT.encode(), UNREADABLE, 1)]
    counts: Counter[tuple[bytes, str]] = Counter()
    while stack:
        path, value = stack.pop()
        counts[path.encode(errors="replace"), _JSON_TYPES[type(value)]] += 1
        if isinstance(value, dict):
            stack += [(f"{path}.{key}", child) for key, child in value.items()]
        elif isinstance(value, list):
            stack += [(f"{path}[]", element) for element in value]
    return [(*path_and_type, count) for path_and_type, count in counts.items()]


def _flatten_schema(schema: StructType, prefix: str = "") -> Iterator[tuple[str, str]]:
    for field in schema:
        yield prefix + field.name, field.dataType.typeName()
        if isinstance(field.dataType, StructType):
            yield from _flatten_schema(field.dataType, f"{prefix}{field.name}.")
