"""End-to-end tests for the corpus pipeline. The toxic words are synthetic."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from tallylake.storage import materialize
from tests.llm.support import make_corpus_df, generate_random_words, write_corpus
from tests.support import collect_sorted_rows


def test_each_stage_processes_previous_stage_output(spark, chance, tmp_path):
    vocabulary = generate_random_words(chance, 500)

    def generate_text(num_words):
        return " ".join(chance.choices(vocabulary, k=num_words))

    clean_rows = [(i, generate_text(100), "en", "ab"[i % 2]) for i in range(40)]
    toxic_rows = [
        (100 + i, generate_text(100) + " blorp snarf", "en", "a") for i in range(20)
    ]
    duplicate_rows = [
        (200, clean_rows[1][1].upper(), None, "a"),
        (201, clean_rows[2][1] + " more", None, None),
        clean_rows[3],
    ]
    edge_case_rows = [
        (300, None),
        (301, ""),
        (None, "no id"),
        (302, generate_text(30_000), None, "b"),
    ]
    labels = [*[(i, 1, 0) for i in range(30)], *[(100 + i, 1, 1) for i in range(15)]]
    data_dir = write_corpus(tmp_path, documents=clean_rows + toxic_rows, labels=labels)

    docs_df = make_corpus_df(
        spark, clean_rows + toxic_rows + duplicate_rows + edge_case_rows
    )
    ids_by_stage = {}
    columns = docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        per_doc_df = docs_df.filter("start = 0") if name == "packing" else docs_df
        ids_by_stage[name] = Counter(
            doc_id for (doc_id,) in collect_sorted_rows(per_doc_df.select("doc_id"))
        )

    assert ids_by_stage["toxicity"] == Counter(
        row[0] for row in clean_rows + duplicate_rows + edge_case_rows
    )
    assert ids_by_stage["exact_dedup"] == ids_by_stage["toxicity"] - Counter(
        [1, 3, 300]
    )
    assert ids_by_stage["near_dedup"] == ids_by_stage["exact_dedup"] - Counter([201])
    assert (
        ids_by_stage["mixing"].keys() <= ids_by_stage["near_dedup"].keys()
        and max(ids_by_stage["mixing"].values()) == 2
    )
    assert ids_by_stage["packing"] == ids_by_stage["mixing"]


def test_empty_corpus_produces_no_chunks(spark, tmp_path):
    chunks_df = corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert chunks_df.count() == 0 and {"doc_id", "ids", "sequence_id", "offset"} <= set(
        chunks_df.columns
    )
