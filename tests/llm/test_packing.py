from __future__ import annotations

import zlib
from collections import Counter
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from tallylake.llm import tokens
from tallylake.llm.packing import (
    VOCABULARY_FILE,
    assemble_sequences,
    tokenize_and_chunk,
    packed_pieces,
    assign_chunks_to_sequences,
)
from tallylake.llm.packing_plan import plan_layouts, solve_repeat_counts
from tallylake.llm.tokens import Encoder, pack_ids, tokenizer_file
from tests.llm.support import make_corpus_df, generate_random_words, read_stored_rows
from tests.support import make_df, collect_sorted_rows


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_file(VOCABULARY_FILE))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture(scope="module", params=[VOCABULARY_FILE, "byte_bpe_50k.json"])
def encoder_and_tokenizer(request):
    return Encoder(tokenizer_file(request.param)), Tokenizer.from_file(
        tokenizer_file(request.param)
    )


def test_packing_covers_each_token_once_with_high_utilization(
    spark, rough_corpus, ids_of
):
    chunks = collect_sorted_rows(packed_pieces(spark, rough_corpus))
    token_ids_by_doc = {
        doc["doc_id"]: ids_of(doc["text"]) for doc in read_stored_rows(rough_corpus)
    }
    token_counts = Counter()
    for doc_id, start, length, checksum, doc_tokens, _, _ in chunks:
        assert (start, doc_tokens) == (
            token_counts[doc_id],
            len(token_ids_by_doc[doc_id]),
        )
        assert checksum == zlib.crc32(
            pack_ids(token_ids_by_doc[doc_id][start : start + length])
        )
        token_counts[doc_id] += length
    assert token_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }

    assignments = sorted(
        (sequence_id, offset, length)
        for _, _, length, _, _, sequence_id, offset in chunks
    )
    for index, (sequence_id, sequence_chunks) in enumerate(
        groupby(assignments, lambda assignment: assignment[0])
    ):
        _, offsets, lengths = zip(*sequence_chunks)
        assert (
            sequence_id == index
            and list(offsets) == [0, *accumulate(lengths)][:-1]
            and sum(lengths) <= 2048
        )
    assert token_counts.total() > 0.98 * 2048 * (assignments[-1][0] + 1)


def test_sequences_round_trip_and_are_padded_unless_length_is_power_of_two(
    spark, ids_of
):
    rows = [
        (1, "one two three four"),
        (1, "one two three four"),
        (None, "no id"),
        (2, None),
        (3, ""),
        (4, "a " * 10),
    ]
    assigned_df = assign_chunks_to_sequences(
        tokenize_and_chunk(
            make_corpus_df(spark, rows), tokenizer_file(VOCABULARY_FILE), window=12
        ),
        window=12,
    )
    unpacked = Counter()
    for _, n_tokens, doc_ids, offsets, packed_ids in collect_sorted_rows(
        assemble_sequences(assigned_df, window=12, pad_id=7)
    ):
        token_ids = np.frombuffer(packed_ids, "<u4").tolist()
        assert token_ids[n_tokens:] == [7] * (
            0 if n_tokens.bit_count() == 1 else 12 - n_tokens
        )
        for doc_id, start, end in zip(doc_ids, offsets, [*offsets[1:], n_tokens]):
            unpacked[doc_id, *token_ids[start:end]] += 1
    assert unpacked == Counter((doc_id, *ids_of(text)) for doc_id, text in rows)


def test_packing_handles_empty_corpus_and_rejects_oversized_chunks(spark):
    empty_chunks_df = tokenize_and_chunk(
        make_corpus_df(spark, []), tokenizer_file(VOCABULARY_FILE)
    )
    assert assemble_sequences(assign_chunks_to_sequences(empty_chunks_df)).count() == 0
    with pytest.raises(ValueError, match="from 1 to 8"):
        assign_chunks_to_sequences(
            make_df(spark, "doc_id bigint, start bigint, length bigint", [(1, 0, 9)]),
            window=8,
        )


@settings(database=None, deadline=None, max_examples=400)
@given(
    texts=strategies.lists(
        strategies.text(" \t\n\x0b\x1c ́'sSΣİé1.^<|>📦", max_size=12), max_size=5
    )
)
def test_word_cache_preserves_token_ids(encoder_and_tokenizer, texts):
    encoder, tokenizer = encoder_and_tokenizer
    texts = [*texts, "an <|endoftext|> or <|ENDOFTEXT|> inside<|endoftext|>"]
    expected = [
        pack_ids(tokenizer.encode(text, add_special_tokens=False).ids) for text in texts
    ]
    assert encoder.by_word == (tokenizer.normalizer is not None)
    assert encoder.encode(pa.array(["sliced off", *texts])[1:]).to_pylist() == expected


@settings(database=None, deadline=None, max_examples=40)
@given(
    strategies.dictionaries(strategies.integers(1, 32), strategies.integers(1, 10**12))
)
def test_plan_assigns_each_chunk_once_without_exceeding_window(histogram):
    assigned_counts = Counter()
    for layout, repeats in plan_layouts(histogram, 32):
        assert (
            repeats > 0
            and sum(length * count for length, count in layout.items()) <= 32
        )
        assigned_counts.update(
            {length: count * repeats for length, count in layout.items()}
        )
    assert assigned_counts == histogram


def test_least_squares_finds_exact_fit_missed_by_greedy_packing():
    assert plan_layouts({40: 1000, 30: 2000}, 100) == [({40: 1, 30: 2}, 1000)]


def test_least_squares_reconstructs_exactly_packable_histogram(chance):
    histogram = Counter()
    for _ in range(3000):
        low, high = sorted(chance.sample(range(1, 512), 2))
        for length in (low, high - low, 512 - high):
            histogram[length] += 1000
    combinations, repeats = solve_repeat_counts(histogram, 512)
    reconstructed = np.bincount(combinations.ravel(), np.repeat(repeats, 3), 513)
    assert (repeats > 0).all() and (combinations.sum(axis=1) == 512).all()
    assert (
        sum(abs(reconstructed[length] - count) for length, count in histogram.items())
        < 0.002 * histogram.total()
    )


def test_cache_eviction_preserves_token_ids_and_retains_frequent_words(
    monkeypatch, chance, ids_of
):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 50)
    encoder = Encoder(tokenizer_file(VOCABULARY_FILE))
    for _ in range(5):
        text = " often ".join(generate_random_words(chance, 40))
        assert encoder.encode(pa.array([text])).to_pylist() == [
            pack_ids(ids_of(text)[:-1])
        ]
        assert len(encoder._words) <= 50 and "often" in encoder._words.to_pylist()
