from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallylake.llm.mixing import MixConfig, mix_documents, plan_mix, source_mix
from tests.llm.support import (
    NO_BROADCAST_SETTINGS,
    make_corpus_df,
    read_stored_rows,
    split_words,
)
from tests.support import collect_sorted_rows, settings


def test_source_totals_are_within_half_a_document_of_target_regardless_of_partitioning(
    spark, rough_corpus
):
    plan_df = source_mix(spark, rough_corpus)
    word_counts = {
        row["doc_id"]: len(split_words(row["text"]))
        for row in read_stored_rows(rough_corpus)
    }
    assert dict(collect_sorted_rows(plan_df.select("doc_id", "size"))) == word_counts
    source_stats = collect_sorted_rows(
        plan_df.groupBy("source", "source_size", "target").agg(
            F.sum("taken"), F.sum("size"), F.max("size")
        )
    )
    assert sum(target for _, _, target, *_ in source_stats) == pytest.approx(
        1.5 * sum(word_counts.values())
    )
    for _, source_size, target, sampled_size, total_size, max_doc_size in source_stats:
        assert (
            source_size == total_size
            and target <= 2 * total_size
            and abs(sampled_size - target) <= max_doc_size / 2
        )
    with settings(spark, NO_BROADCAST_SETTINGS | {"spark.sql.shuffle.partitions": 3}):
        assert collect_sorted_rows(
            source_mix(spark, rough_corpus)
        ) == collect_sorted_rows(plan_df)


def test_assigns_weights_round_robin_in_code_point_order_and_redistributes_excess_twice(
    spark,
):
    doc_counts = {"B": 10, "a": 100, "b": 400, "é": 390, None: 300}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    plan_df = plan_mix(
        make_corpus_df(
            spark,
            [(doc_id, "word", None, source) for doc_id, source in enumerate(sources)],
        )
    )
    summary_df = plan_df.groupBy("source").agg(
        F.round(F.max("target"), 2), F.sum("taken"), F.min("copies"), F.max("copies")
    )
    assert collect_sorted_rows(summary_df) == [
        (None, 533.33, 533, 1, 2),
        ("B", 20.0, 20, 2, 2),
        ("a", 200.0, 200, 2, 2),
        ("b", 266.67, 267, 0, 1),
        ("é", 780.0, 780, 2, 2),
    ]


def test_partial_epoch_sampling_is_weighted_by_quality(spark):
    docs_df = make_corpus_df(
        spark, [(doc_id, "word", None, "web") for doc_id in range(4000)]
    )
    quality = F.when(F.col("doc_id") < 2000, 4.0).when(F.col("doc_id") < 3900, 1.0)
    plan_df = plan_mix(docs_df, MixConfig({"web": 1}, volume=0.1), quality)
    bucket_counts = Counter(
        doc_id // 100
        for (doc_id,) in collect_sorted_rows(
            plan_df.filter("copies = 1").select("doc_id")
        )
    )
    assert bucket_counts.total() == 400 and bucket_counts[39] == 0
    assert sum(bucket_counts[bucket] for bucket in range(20)) == pytest.approx(
        320, abs=25
    )


def test_mixed_output_matches_planned_copy_counts(spark):
    rows = [
        (doc_id, "some words" + " ###" * (doc_id % 4), "en", "ab"[doc_id % 2])
        for doc_id in range(60)
    ]
    rows += [
        rows[0],
        (None, "no id", None, "a"),
        (70, None, None, None),
        (71, "unnamed source", None, "c"),
    ]
    docs_df = make_corpus_df(spark, rows)
    config = MixConfig({"a": 3, "b": 1, None: 1}, volume=1.0)
    planned_copies = Counter()
    for doc_id, copies in collect_sorted_rows(
        plan_mix(docs_df, config).select("doc_id", "copies")
    ):
        planned_copies[doc_id] += copies
    mixed_df = mix_documents(docs_df, config)
    assert mixed_df.columns == docs_df.columns
    assert (
        Counter(doc_id for (doc_id,) in collect_sorted_rows(mixed_df.select("doc_id")))
        == +planned_copies
    )
    assert (
        planned_copies[0] in (2, 4)
        and planned_copies[None] in (1, 2)
        and planned_copies[70] == planned_copies[71] == 0
    )


def test_empty_input_returns_empty_plan(spark):
    assert plan_mix(make_corpus_df(spark, [])).count() == 0
