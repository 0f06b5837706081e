"""Tests for secret scanning. All keys and passwords are synthetic."""

from __future__ import annotations

import hashlib
import re
import string

import numpy as np
import pytest
from hypothesis import given, settings, strategies

from tallylake.llm import secret_scan
from tallylake.llm.secret_scan import (
    RULE_KINDS,
    find_secrets,
    generate_training_samples,
    train_secret_model,
)
from tallylake.llm.tables import read_corpus
from tests.llm.support import make_corpus_df, read_stored_rows
from tests.support import make_df, collect_sorted_rows

RULES = [
    (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    ("(AKIA[A-Z0-9]+)", 18),
    ("([0-9a-f]+)", 16),
]
FRAGMENTS = [*" =:\"'.é📦ſ", "Token", "api_KEY=", "AKIA", "0123abcd", "Z9Z9Z9Z"]
IDENTIFIERS = """getCustomerAccountBalance MAX_CONNECTION_RETRIES internationalization src/main/resources/config
    test_parses_empty_input HttpServletRequestWrapper release-notes-2024-03-15 backup_final_version2
    Donaudampfschifffahrt XMLHttpRequestFactory""".split()


def find_expected_spans(text):
    matches = [
        (match.start(), rule_index, match.end())
        for rule_index, (pattern, min_length) in enumerate(RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return [
        (RULE_KINDS[rule_index], start, end)
        for start, rule_index, end in sorted(matches)
    ]


@pytest.fixture(scope="module")
def model(spark, small_data):
    return train_secret_model(generate_training_samples(read_corpus(spark, small_data)))


def test_report_matches_reference_regexes(spark, rough_corpus):
    report = {
        doc_id: fields
        for doc_id, *fields in collect_sorted_rows(
            secret_scan.document_secrets(spark, rough_corpus)
        )
    }
    for doc in read_stored_rows(rough_corpus):
        spans = find_expected_spans(doc["text"])
        formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        *counts, digest, all_spans = report.pop(doc["doc_id"])
        assert counts == [sum(span[0] == kind for span in spans) for kind in RULE_KINDS]
        assert digest == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        assert set(formatted_spans) <= set(all_spans.split(","))
    assert not report


@settings(database=None, deadline=None, max_examples=500)
@given(pieces=strategies.lists(strategies.sampled_from(FRAGMENTS)))
def test_optimized_scan_matches_reference_regexes(model, pieces):
    text = "".join(pieces)
    assert [
        span for span in model.spans(text, 0.5) if span[0] in RULE_KINDS
    ] == find_expected_spans(text)


def test_model_distinguishes_unseen_keys_from_identifiers(model, chance):
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + string.digits,
        "0123456789ABCDEF",
    ]
    keys = [
        "".join(chance.choices(alphabet, k=32))
        for alphabet in alphabets
        for _ in range(200)
    ]
    assert np.mean([("random", 0, 32) in model.spans(key, 0.5) for key in keys]) > 0.95
    assert [name for name in IDENTIFIERS if model.spans(name, 0.5)] == []


def test_scan_handles_null_duplicate_and_long_texts(spark, model):
    key = "q7Zk2LxV9bTn4RfW8mJc"
    prefix_length = 3_000_000
    rows = [
        (1, None),
        (2, ""),
        *[(None, f"📦 {key}")] * 2,
        (3, "é" * prefix_length + "passwd: correct.horse"),
    ]
    assert collect_sorted_rows(find_secrets(make_corpus_df(spark, rows), model)) == [
        *[(None, [{"kind": "random", "start": 2, "end": 22}])] * 2,
        (1, []),
        (2, []),
        (3, [{"kind": "assign", "start": prefix_length, "end": prefix_length + 21}]),
    ]


def test_model_trained_without_both_classes_adds_no_detections(spark):
    samples_df = make_df(
        spark,
        "sample string, is_secret boolean",
        [("q7Zk2é", True), (None, False), ("word", None)],
    )
    assert train_secret_model(samples_df).spans("q7Zk2LxV9bTn4RfW8mJc", 0.5) == []
    empty_df = make_corpus_df(spark, [])
    assert (
        find_secrets(
            empty_df, train_secret_model(generate_training_samples(empty_df))
        ).count()
        == 0
    )
