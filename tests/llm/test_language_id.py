from __future__ import annotations

import zlib

import numpy as np
import pytest

from tallylake.llm import language_id
from tallylake.llm.language_id import (
    LanguageFilter,
    iter_ngram_hashes,
    identify_languages,
    train_language_filter,
)
from tests.llm.support import (
    make_corpus_df,
    generate_random_words,
    read_stored_rows,
    write_corpus,
)
from tests.support import collect_sorted_rows


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_data, tmp_path
):
    docs = read_stored_rows(sample_data)
    masked = [
        (
            doc["doc_id"],
            doc["text"],
            "leak" if is_held_out(doc["doc_id"]) else doc["lang"],
        )
        for doc in docs
    ]
    predictions = collect_sorted_rows(
        language_id.document_languages(spark, write_corpus(tmp_path, documents=masked))
    )
    labels = {doc["doc_id"]: doc["lang"] for doc in docs}
    assert [(doc_id, held_out) for doc_id, held_out, *_ in predictions] == [
        (n, is_held_out(n)) for n in sorted(labels)
    ]
    assert all(
        language != "leak" and 0 <= score <= 1 for *_, language, score in predictions
    )
    assert (
        np.mean(
            [
                language == labels[doc_id]
                for doc_id, held_out, language, _ in predictions
                if held_out
            ]
        )
        > 0.98
    )


def test_handles_more_than_eight_languages_and_edge_case_rows(spark, chance):
    alphabets = {
        f"l{i}": "".join(chr(0x4E00 + 4 * i + offset) for offset in range(4))
        for i in range(11)
    }

    def generate_text(language, num_words):
        return " ".join(generate_random_words(chance, num_words, alphabets[language]))

    training_rows = [
        (doc_id, generate_text(language, 500), language)
        for doc_id, language in enumerate(alphabets)
    ]
    model = train_language_filter(
        make_corpus_df(
            spark, [*training_rows, (20, None, "l0"), (None, "unlabelled", None)]
        )
    )
    rows = [
        (1, generate_text("l9", 3)),
        (2, generate_text("l2", 50) + generate_text("l10", 200_000)),
        (None, generate_text("l0", 3)),
    ]
    rows += [rows[0], (3, None), (4, ""), (5, "12 ?! 📦"), (6, "unknown letters")]
    predictions = collect_sorted_rows(
        identify_languages(make_corpus_df(spark, rows), model)
    )
    assert [language for _, language, _ in predictions[:7]] == [
        "l0",
        "l9",
        "l9",
        "l10",
        "und",
        "und",
        "und",
    ]
    assert [score for *_, score in predictions[4:7]] == [0, 0, 0]
    assert predictions[7][1] in alphabets and predictions[7][2] < 0.2


def test_scores_are_corrected_for_bloom_filter_false_positives(chance, monkeypatch):
    monkeypatch.setattr(language_id, "SLOTS_PER_GRAM", 1)
    text = " ".join(generate_random_words(chance, 2000))
    [ngram_hashes] = iter_ngram_hashes(text)
    random_hashes = np.random.default_rng(0).integers(
        1 << 32, size=120_000, dtype=np.uint32
    )
    model = LanguageFilter.holding(
        ["crowded", "right"], [random_hashes, ngram_hashes[-len(ngram_hashes) // 3 :]]
    )
    assert model.false_positive_rates[0] > 0.6
    assert model.identify(text) == ("right", pytest.approx(1 / 3, abs=0.02))


def test_tie_break_prefers_language_with_more_documents(spark):
    model = train_language_filter(
        make_corpus_df(spark, [(1, "same", "a"), (2, "same", "b"), (3, "same", "b")])
    )
    assert model.identify("same") == ("b", 1.0)


def test_chunking_preserves_ngram_hashes(chance, monkeypatch):
    text = ", ".join(generate_random_words(chance, 40))
    [unchunked_hashes] = iter_ngram_hashes(text)
    monkeypatch.setattr(language_id, "_CHARS_AT_ONCE", 16)
    assert sorted(np.concatenate(list(iter_ngram_hashes(text)))) == sorted(
        unchunked_hashes
    )


def test_predicts_undetermined_without_training_data(spark):
    model = train_language_filter(make_corpus_df(spark, []))
    assert collect_sorted_rows(
        identify_languages(make_corpus_df(spark, [(1, "words")]), model)
    ) == [(1, "und", 0.0)]
    assert identify_languages(make_corpus_df(spark, []), model).count() == 0
