from __future__ import annotations

from pyspark.sql import functions as F

from tallylake.llm import exact_dedup
from tallylake.llm.crosscheck_sql import EXACT_DUPLICATE_GROUPS
from tests.llm.support import (
    NO_BROADCAST_SETTINGS,
    assert_matches_corpus_sql,
    make_corpus_df,
    generate_random_words,
)
from tests.support import collect_sorted_rows, settings


def test_groups_match_reference_sql(spark, rough_corpus):
    with settings(spark, NO_BROADCAST_SETTINGS):
        groups_df = exact_dedup.exact_duplicate_groups(spark, rough_corpus)
        assert_matches_corpus_sql(groups_df, EXACT_DUPLICATE_GROUPS, rough_corpus)


def test_handles_nulls_duplicate_rows_case_and_long_common_prefixes(spark):
    prefix = "x" * 1_000_000
    rows = [
        (1, prefix + "a"),
        (2, prefix + "b"),
        (3, prefix + "a"),
        (4, None),
        (5, ""),
        (6, "Ab"),
        (7, "ab"),
        (7, "ab"),
    ]
    assert collect_sorted_rows(
        exact_dedup.group_exact_duplicates(make_corpus_df(spark, [*rows, (None, "ab")]))
    ) == [
        (None, None, 1, True),
        (1, 1, 2, True),
        (2, 2, 1, True),
        (3, 1, 2, False),
        (4, 4, 2, True),
        (5, 4, 2, False),
        (6, 6, 1, True),
        (7, 7, 2, True),
        (7, 7, 2, True),
    ]


def test_skips_full_hash_for_most_unique_texts(spark, chance):
    words = generate_random_words(chance, 1000)
    groups_df = exact_dedup.group_exact_duplicates(
        make_corpus_df(spark, enumerate(words + words[:10]))
    )
    hashed_df = spark.read.parquet(*groups_df.inputFiles()).filter(
        F.col("_digest").isNotNull()
    )
    assert 20 <= hashed_df.count() < 40
    assert groups_df.filter("NOT kept").count() == 10


def test_empty_input_returns_no_groups(spark):
    assert exact_dedup.group_exact_duplicates(make_corpus_df(spark, [])).count() == 0
