"""Tests for JSON parsing. The malformed documents are synthetic."""

from __future__ import annotations

import json
import re
from itertools import product

from pyspark.sql import functions as F

from tallylake.operators.documents import explode_json_array, with_json_object
from tallylake.sensors.messages import MESSAGE_FIELDS
from tests.support import make_df, sort_rows, collect_sorted_rows

MESSAGE = '{"id": "17", "timestamp": "t", "value": {"sensor_id": "s", "temperature": 21.5, "humidity": 6}, "x": [1, {}]}'
LARGE_BODY_SQL = """concat('[{"id": "large", "x": "', repeat('x', int(id)), '"}]')"""


def parse_messages(spark, texts):
    df = make_df(spark, "text string", [(text,) for text in texts])
    return dict(
        collect_sorted_rows(
            with_json_object(df, "document", F.col("text"), MESSAGE_FIELDS)
        )
    )


def is_json_object(text):
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


def test_accepts_only_single_json_objects(spark):
    invalid_inputs = [
        None,
        "",
        " ",
        "ping",
        "null",
        "5",
        '"a"',
        "[]",
        "[{}]",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{'id': 'a'}",
    ]
    invalid_inputs += [
        '{"value": {"temperature": NaN}}',
        '{"id": "a",}',
        '{"value": {"humidity": 07}}',
    ]
    results = parse_messages(spark, [*invalid_inputs, "{}", " \n{}\n "])
    assert [text for text, document in results.items() if document is not None] == [
        " \n{}\n ",
        "{}",
    ]


def test_object_validation_matches_strict_parser_on_mutated_json(spark):
    truncations = [MESSAGE[:end] for end in range(len(MESSAGE))]
    deletions = [MESSAGE[:pos] + MESSAGE[pos + 1 :] for pos in range(len(MESSAGE))]
    insertions = [
        MESSAGE[:pos] + char + MESSAGE[pos:]
        for pos in range(len(MESSAGE) + 1)
        for char in '{}[]",:x'
    ]
    results = parse_messages(spark, [*truncations, *deletions, *insertions])
    assert [
        text
        for text, document in results.items()
        if (document is not None) != is_json_object(text)
    ] == []


def test_type_mismatch_nulls_only_affected_field(spark):
    nested_json = '{"id": "1", "ID": "2", "value": {"temperature": "21", "humidity": 55.5, "pressure": 9, "sensor_id": "s"}}'
    expected_value = {
        "sensor_id": "s",
        "temperature": None,
        "humidity": None,
        "pressure": 9,
    }
    flat_json = '{"value": 5, "timestamp": "t"}'
    assert parse_messages(spark, [nested_json, flat_json]) == {
        nested_json: {"id": "1", "timestamp": None, "value": expected_value},
        flat_json: {"id": None, "timestamp": "t", "value": None},
    }


def test_filters_on_parsed_fields_do_not_reparse_json(spark, small_data):
    messages_df = spark.read.parquet(f"{small_data}/sensor_messages.parquet")
    parsed_df = with_json_object(
        messages_df, "document", F.col("payload").cast("string"), MESSAGE_FIELDS
    )
    filtered_df = parsed_df.filter(
        "document.id IS NOT NULL AND document.value.temperature > 0"
    ).select("document.*")
    plans = [
        df._jdf.queryExecution().optimizedPlan().toString()
        for df in (parsed_df, filtered_df)
    ]
    assert plans[1].count("from_json") == plans[0].count("from_json")


def test_explode_preserves_positions_for_all_element_types(spark):
    elements = [
        {"id": "a", "rank": 1},
        None,
        5,
        '{"id": "text"}',
        [{"id": "deep"}],
        {"ID": "b", "rank": "2"},
    ]
    elements += [{"rank": 2.5}, {"rank": 2**31}, {"rank": True}, {"id": "a", "rank": 1}]
    bodies = [
        json.dumps(elements),
        None,
        "",
        "[]",
        '{"id": "a"}',
        '[{"id": "a"}',
        '[{"id": "a"}] x',
        "[1],[2]",
    ]
    df = make_df(spark, "call int, body string", enumerate(bodies))
    records = collect_sorted_rows(
        explode_json_array(df, "body", {"id": "string", "rank": "int"})
    )
    assert records == [
        (0, 1, "a", 1),
        *[(0, pos, None, None) for pos in range(2, 10)],
        (0, 10, "a", 1),
    ]


def test_input_cannot_spoof_end_marker(spark):
    df = make_df(spark, "text string", [])
    plan = (
        with_json_object(df, "document", F.col("text"), MESSAGE_FIELDS)
        ._jdf.queryExecution()
        .analyzed()
        .toString()
    )
    previous_marker = re.search(r'"(\w+)":true', plan)[1]
    assert list(
        parse_messages(
            spark, [f'{MESSAGE},{{"{previous_marker}":true}}] rubbish']
        ).values()
    ) == [None]


def test_explode_handles_duplicate_keys_and_large_bodies_and_preserves_number_formatting(
    spark,
):
    bodies = [
        '[{"id": "a", "x": 1, "x": 2}, {"id": "first", "id": "last"}]',
        '[{"id":1.50}, {"id" : 1e3 , "rank": 2}, {"id": -0}, {"id": "say \\"id\\": 5, \\"{"}, "\\u007b\\"id\\": 1}"]',
        '[{"id": 01}]',
        '[{"id": 1.}]',
    ]
    df = make_df(spark, "body string", zip(bodies)).union(
        spark.range(17 << 20, (17 << 20) + 1).selectExpr(LARGE_BODY_SQL)
    )
    exploded_df = explode_json_array(df, "body", {"id": "string", "rank": "int"}).drop(
        "element_no"
    )
    unranked_ids = ["a", "last", "1.50", "-0", 'say "id": 5, "{', None, "large"]
    assert collect_sorted_rows(exploded_df) == sort_rows(
        [("1e3", 2), *[(record_id, None) for record_id in unranked_ids]]
    )


def test_array_validation_matches_strict_parser(spark):
    def count_elements(text):
        try:
            return len(value) if isinstance(value := json.loads(text), list) else 0
        except ValueError:
            return 0

    body = '[{"id": 1.5, "rank": 1, "x": [{}]}, "{"]'
    edits = product(range(len(body) + 1), (0, 1), ["", *'{}[]",:x0'])
    texts = {
        body[:pos] + char + body[pos + delete_count :]
        for pos, delete_count, char in edits
    }
    df = make_df(spark, "text string, body string", zip(texts, texts))
    counts_df = (
        explode_json_array(df, "body", {"id": "string", "rank": "int"})
        .groupBy("text")
        .count()
    )
    assert dict(collect_sorted_rows(counts_df)) == {
        text: count_elements(text) for text in texts if count_elements(text)
    }
