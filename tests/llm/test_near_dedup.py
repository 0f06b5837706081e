from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallylake.llm import set_links
from tallylake.llm.crosscheck_sql import NEAR_DUPLICATE_GROUPS
from tallylake.llm.near_dedup import group_near_duplicates, near_duplicate_groups
from tallylake.llm.shingles import MinHash, shingle_set
from tallylake.storage import materialize
from tests.llm.support import (
    NO_BROADCAST_SETTINGS,
    assert_matches_corpus_sql,
    make_corpus_df,
    generate_random_words,
    split_words,
)
from tests.support import sort_rows, collect_sorted_rows, settings


def make_shingles(text, width=5):
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def cluster_by_brute_force(texts):
    shingle_sets, component_ids = [make_shingles(text) for text in texts], list(
        range(len(texts))
    )
    for i, j in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 5 * overlap >= 4 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            min_label, max_label = sorted((component_ids[i], component_ids[j]))
            component_ids = [
                min_label if label == max_label else label for label in component_ids
            ]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, label == doc_id)
        for doc_id, label in enumerate(component_ids)
    ]


def apply_random_edits(rng, words, num_edits):
    edited_words = list(words)
    for index, word in zip(
        rng.sample(range(len(words)), num_edits), generate_random_words(rng, num_edits)
    ):
        edited_words[index] = word
    return edited_words


def make_unlinked_sets(spark, word_lists):
    docs_df = make_corpus_df(spark, enumerate(map(" ".join, word_lists)))
    shingles_df = docs_df.select(
        "doc_id", "doc_id", MinHash().shingles(F.col("text"))
    ).toDF("doc_id", "component", "shingles")
    return materialize(shingles_df, "sets")


def test_groups_match_reference_sql(spark, rough_corpus):
    assert_matches_corpus_sql(
        near_duplicate_groups(spark, rough_corpus), NEAR_DUPLICATE_GROUPS, rough_corpus
    )


def test_large_clusters_near_similarity_threshold_match_brute_force(
    spark, chance, monkeypatch
):
    monkeypatch.setattr(set_links, "BLOCK_SHINGLES", 10 * set_links.MIN_DOC_SHINGLES)
    base_words, shared_prefix, chain_words, boundary_words = (
        generate_random_words(chance, count) for count in (150, 100, 400, 104)
    )
    word_lists = [
        apply_random_edits(chance, base_words, chance.randint(1, 4)) for _ in range(150)
    ]
    word_lists += [
        shared_prefix + generate_random_words(chance, chance.randint(8, 30))
        for _ in range(100)
    ]
    word_lists += [chain_words[start : start + 100] for start in range(0, 300, 8)]
    word_lists += [boundary_words, boundary_words[:84], boundary_words[21:]]
    texts = [
        *map(" ".join, word_lists),
        None,
        None,
        "",
        " ",
        "Two words",
        "two\tWORDS",
        "Élan",
        "élan",
    ]
    chance.shuffle(texts)
    expected = cluster_by_brute_force(texts)
    rows = [*enumerate(texts), (7, texts[7]), (None, "two words")]
    with settings(spark, NO_BROADCAST_SETTINGS):
        actual = collect_sorted_rows(group_near_duplicates(make_corpus_df(spark, rows)))
    assert actual == sort_rows([*expected, expected[7], (None, 1, None, True)])


def test_shared_passage_alone_produces_no_candidate_pairs(spark, chance):
    passage = generate_random_words(chance, 100)
    shingles_df = make_unlinked_sets(
        spark, [passage + generate_random_words(chance, 14) for _ in range(2000)]
    )
    assert (
        set_links._link_by_rare_shingles(shingles_df, MinHash().threshold).count() == 0
    )


def test_minhash_signatures_estimate_similarity_and_reject_dissimilar_pairs(
    spark, chance
):
    words = generate_random_words(chance, 3000)
    minhash = MinHash(words=1)
    docs_df = make_corpus_df(
        spark, [(size, " ".join(words[:size])) for size in (3000, 2400, 900)]
    )
    signature = minhash.sketch(F.col("text"))["signature"]
    ref_signature = minhash.sketch(F.lit(" ".join(words)))["signature"]
    pairs_df = docs_df.select(
        "doc_id",
        signature,
        ref_signature,
        minhash.signatures_agree(signature, ref_signature),
    )
    for size, signature_bytes, ref_bytes, is_candidate in collect_sorted_rows(pairs_df):
        hash_matches = np.frombuffer(signature_bytes, np.uint16) == np.frombuffer(
            ref_bytes, np.uint16
        )
        assert hash_matches.mean() == pytest.approx(size / 3000, abs=0.12)
        assert is_candidate == (size >= 2400)


@pytest.mark.parametrize(
    "text", ["", "a", "a b a b a b a b", "A\x0bb\x0cc\rd e f", "a b c\x1cd É é x y"]
)
def test_shingle_count_matches_reference(text):
    assert len(shingle_set(text.encode(), 5)) == len(make_shingles(text))


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(make_corpus_df(spark, [])).count() == 0
