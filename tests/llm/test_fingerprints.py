from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tallylake.llm import fingerprints
from tallylake.llm.fingerprints import (
    build_lexicon,
    document_fingerprints,
    estimate_similarity,
    with_fingerprint,
)
from tests.llm.support import make_corpus_df, generate_random_words, read_stored_rows
from tests.support import make_df, collect_sorted_rows


def compute_fingerprints(docs_df, lexicon):
    return dict(
        collect_sorted_rows(
            with_fingerprint(docs_df, lexicon).select("doc_id", "fingerprint")
        )
    )


def test_fingerprints_match_iff_terms_in_idf_range_match(spark, rough_corpus):
    texts = {doc["doc_id"]: doc["text"] or "" for doc in read_stored_rows(rough_corpus)}
    terms_by_doc = {
        doc_id: set(re.findall(r"[^\W_]+", text.lower()))
        for doc_id, text in texts.items()
    }
    inverted_index = {}
    for doc_id, terms in terms_by_doc.items():
        for term in terms:
            inverted_index.setdefault(term, []).append(doc_id)
    lexicon_terms = {
        term
        for term, doc_ids in inverted_index.items()
        if 10 * len(doc_ids) <= len(terms_by_doc)
    }
    actual = dict(collect_sorted_rows(document_fingerprints(spark, rough_corpus)))
    pairs = {
        (frozenset(terms & lexicon_terms or terms), actual[doc_id])
        for doc_id, terms in terms_by_doc.items()
    }
    assert len(pairs) == len(dict(pairs)) == len(set(actual.values()))


def test_lexicon_lookup_uses_scalar_subquery_without_python_udf_or_join(
    spark, small_data
):
    plan = (
        document_fingerprints(spark, small_data)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert not re.search("Python|Arrow|Pandas|Join", plan)
    assert re.search(r"lambdafunction\(array_contains\(scalar-subquery", plan)


def test_ignores_word_order_case_and_terms_outside_idf_range(spark, monkeypatch):
    texts = ["the red fox ran", "Ran, FOX: red red the rarity", "the red fox"]
    texts += ["the ran", "the", "the unheard", None, "?"]
    docs_df = make_corpus_df(
        spark, [*enumerate(texts), (None, texts[0]), (0, texts[0])]
    )
    lexicon = build_lexicon(docs_df, min_idf=0.2, max_idf=0.9)
    actual = compute_fingerprints(docs_df, lexicon)
    assert lexicon.size == 3
    assert actual[0] == actual[1] == actual[None] and actual[6] == actual[7]
    assert len(set(actual.values())) == 6
    monkeypatch.setattr(fingerprints, "MAX_TERMS_IN_MEMORY", 2)
    joined_df = with_fingerprint(docs_df, lexicon)
    assert (
        joined_df.columns == [*docs_df.columns, "fingerprint"]
        and joined_df.count() == 10
    )
    assert compute_fingerprints(docs_df, lexicon) == actual


def test_estimates_jaccard_similarity_across_document_lengths(spark, chance):
    cases = [
        (size, similarity)
        for size in (60, 1000, 60_000)
        for similarity in (0, 0.5, 0.9, 1)
    ]
    rows = []
    for i, (size, similarity) in enumerate(cases):
        words = generate_random_words(chance, size)
        num_unshared = round(size * (1 - similarity) / 2)
        rows += [
            (2 * i, " ".join(words[num_unshared:])),
            (2 * i + 1, " ".join(words[: size - num_unshared])),
        ]
    docs_df = make_corpus_df(spark, rows)
    actual = compute_fingerprints(docs_df, build_lexicon(docs_df, min_idf=0))
    pairs = [
        (similarity, actual[2 * i], actual[2 * i + 1])
        for i, (_, similarity) in enumerate(cases)
    ]
    estimates_df = make_df(spark, "share double, a string, b string", pairs).select(
        "share", estimate_similarity(F.col("a"), F.col("b"))
    )
    for similarity, estimate in collect_sorted_rows(estimates_df):
        assert estimate == pytest.approx(
            similarity, abs=0.2 if 0 < similarity < 1 else 0
        )


def test_empty_input_returns_no_fingerprints(spark):
    docs_df = make_corpus_df(spark, [])
    assert compute_fingerprints(docs_df, build_lexicon(docs_df)) == {}
