from __future__ import annotations

import random

import pytest

from tests.llm.support import read_stored_rows, write_corpus

# Synthetic texts covering edge cases that the operators must handle.
EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    " \t\r\n",
    "One",
    "ONE",
    "one two",
    "Élan vital",
    "élan vital",
    "a b c\x1cd",
    "📦 12 #",
]


@pytest.fixture
def chance():
    return random.Random(11)


@pytest.fixture(scope="session")
def rough_corpus(tmp_path_factory, small_data):
    """Write the smallest sample plus edge-case texts, very long texts, nulls, and one text in a third of the rows."""
    rows = [tuple(row.values()) for row in read_stored_rows(small_data)]
    duplicated_text = rows[0][1]
    long_text = "\n".join(row[1] for row in rows)
    extra_texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text + " more",
        *[duplicated_text] * (len(rows) // 2),
    ]
    rows += [
        (10_000 + i, text, None, None if i % 2 else "src0")
        for i, text in enumerate(extra_texts)
    ]
    random.Random(3).shuffle(rows)
    labels = [tuple(row.values()) for row in read_stored_rows(small_data, "labels")]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=rows,
        labels=[*labels, (10_000, None, None)],
    )
