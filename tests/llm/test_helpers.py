from __future__ import annotations

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import functions as F

from tallylake.llm import membership, texts
from tallylake.llm.prefix_sums import with_exclusive_prefix_sum
from tests.llm.support import make_corpus_df
from tests.support import get_executed_plan, make_df, collect_sorted_rows


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(0, 20_000, 20)
    matched_df = spark.range(20_000).filter(
        membership.bloom_might_contain(F.col("id").cast("int"), keys_df)
    )
    matched_ids = {value for (value,) in collect_sorted_rows(matched_df)}
    assert (
        matched_ids >= set(range(0, 20_000, 20))
        and len(matched_ids) < 1000 + 0.02 * 19_000
    )


def test_saturated_bloom_filter_does_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(membership, "MAX_WORDS", 1)
    docs_df = make_corpus_df(
        spark,
        [*[(i, "text") for i in range(600)], (3, "text"), (None, "a"), (None, "b")],
    )
    keep_flags_df = docs_df.select(
        "doc_id", F.coalesce(F.col("doc_id") % 3 == 0, F.lit(True)).alias("kept")
    )
    filtered_df = membership.filter_kept_documents(docs_df, keep_flags_df)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df.select("doc_id")) == [
        (None,),
        (None,),
        *[(i,) for i in range(0, 600, 3)],
    ]


def test_prefix_sums_carry_across_range_partitions_of_large_group(spark, chance):
    rows = sorted(
        (chance.choice("aaab"), chance.random(), chance.randrange(9))
        for _ in range(500)
    )
    df = make_df(
        spark,
        "group string, place double, amount bigint",
        chance.sample(rows, len(rows)),
    )
    actual = collect_sorted_rows(
        with_exclusive_prefix_sum(df, "group", F.col("place"), [], F.col("amount"))
    )
    for group in "ab":
        expected = [
            0,
            *accumulate(amount for group_key, _, amount in rows if group_key == group),
        ][:-1]
        assert [
            prefix_sum
            for group_key, _, _, prefix_sum in sorted(actual)
            if group_key == group
        ] == expected


def test_splits_batches_by_byte_size_without_dropping_rows(monkeypatch):
    monkeypatch.setattr(texts, "SLICE_BYTES", 10)
    batch = pa.array(["abcd", None, "abcd", "abcd", "x" * 50, ""])
    assert [
        batch[batch_slice].to_pylist() for batch_slice in texts.bounded_slices(batch)
    ] == [
        ["abcd", None, "abcd", "abcd"],
        ["x" * 50],
        [""],
    ]


def test_arrow_udf_is_evaluated_once_for_multiple_references(spark):
    def get_length_and_uppercase(batch):
        return [(len(text), text.upper()) for text in batch.to_pylist()]

    udf_column = texts.arrow_column(
        get_length_and_uppercase, "size long, loud string", "text"
    )
    result_df = (
        make_corpus_df(spark, [(1, "ab")])
        .select(udf_column.alias("both"))
        .select("both.*")
    )
    assert collect_sorted_rows(result_df) == [(2, "AB")]
    assert get_executed_plan(result_df).count("ArrowEvalPython") == 1


def test_arrow_udf_batch_size_is_bounded(spark):
    def get_batch_bytes(batch: pa.Array) -> pa.Array:
        return pa.repeat(batch.nbytes, len(batch))

    texts.arrow_column(list, "string", "text")
    long_texts_df = spark.range(100_000, 100_200, numPartitions=1).selectExpr(
        "repeat('x', int(id)) AS text"
    )
    max_batch_bytes = long_texts_df.select(
        F.max(F.arrow_udf(get_batch_bytes, "long")("text"))
    ).first()[0]
    assert max_batch_bytes < 1.1 * texts.SLICE_BYTES
