from __future__ import annotations

import re

from tallylake.llm.crosscheck_sql import TEXTS_WITHOUT_FREQUENT_LINES
from tallylake.llm.line_dedup import drop_frequent_lines, frequent_line_removal
from tests.llm.support import (
    NO_BROADCAST_SETTINGS,
    assert_matches_corpus_sql,
    make_corpus_df,
)
from tests.support import get_executed_plan, collect_sorted_rows, settings


def test_matches_reference_sql_without_python_udfs(spark, rough_corpus):
    with settings(spark, NO_BROADCAST_SETTINGS):
        cleaned_df = frequent_line_removal(spark, rough_corpus)
        assert_matches_corpus_sql(
            cleaned_df, TEXTS_WITHOUT_FREQUENT_LINES, rough_corpus
        )
        assert not re.search("Python|Arrow|Pandas", get_executed_plan(cleaned_df))


def test_document_frequency_ignores_duplicate_lines_and_rows(spark):
    rows = [
        (1, "Menu\n\nfirst\n MENU\r"),
        (2, "menu\n\ntwice\ntwice\nÉ"),
        (2, "menu\n\ntwice\ntwice\nÉ"),
        (None, "twice\n\nmenu\né\n"),
        (0, "é\n" + "menu\n" * 200_000 + "last"),
        (3, None),
        (4, ""),
        (5, "menu"),
    ]
    assert collect_sorted_rows(
        drop_frequent_lines(make_corpus_df(spark, rows), min_docs=3)
    ) == [
        (None, 5, 1, "twice\n\né\n"),
        (0, 200_002, 200_000, "é\nlast"),
        (1, 4, 2, "\nfirst"),
        (2, 5, 1, "\ntwice\ntwice\nÉ"),
        (2, 5, 1, "\ntwice\ntwice\nÉ"),
        (3, 1, 0, ""),
        (4, 1, 0, ""),
        (5, 1, 1, ""),
    ]


def test_preserves_passthrough_columns_despite_name_collisions(spark):
    docs_df = make_corpus_df(
        spark, [(1, "menu\none", "en"), (2, "two\nmenu", None), (3, "three", "fr")]
    )
    cleaned_df = drop_frequent_lines(docs_df, min_docs=2, carry=["lang", "positions"])
    assert collect_sorted_rows(
        cleaned_df.select("doc_id", "text", "lang", "positions")
    ) == [
        (1, "one", "en", "extra"),
        (2, "two", None, "extra"),
        (3, "three", "fr", "extra"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_frequent_lines(make_corpus_df(spark, [])).count() == 0
