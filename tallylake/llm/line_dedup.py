"""Removal of boilerplate: lines that recur in many documents. Uses built-in functions only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.llm.membership import bloom_might_contain
from tallylake.llm.tables import read_corpus
from tallylake.llm.texts import WHITE_SPACE, fold_ascii, text_or_empty
from tallylake.operators.skew import salted_join
from tallylake.storage import materialize

_DOCUMENT_KEY = ["owner", "version"]


def drop_frequent_lines(
    docs: DataFrame,
    min_docs: int = 10,
    min_chars: int = 1,
    carry: Sequence[Column | str] = (),
) -> DataFrame:
    """Drop frequent lines, returning ``doc_id``, ``n_lines``, ``n_dropped`` and the remaining ``text`` for each row.

    Lines are compared after trimming whitespace and lowercasing ASCII letters. A line of at least ``min_chars``
    characters that occurs in at least ``min_docs`` documents is dropped everywhere. Only line hashes, line positions
    and the affected texts are shuffled. ``carry`` lists columns of ``docs`` to pass through, which avoids the shuffle
    of joining them back.

    Null or empty text counts as one empty line. Duplicate rows count as one document, but all are returned. Rows with
    a null id are distinguished by their text.
    """
    split_docs = docs.select(
        "doc_id",
        F.coalesce("doc_id", F.lit(0)).alias("owner"),
        F.xxhash64("doc_id", "text").alias("version"),
        F.split(text_or_empty(), "\n").alias("lines"),
        F.struct(*carry).alias("carried"),
    )
    frequent_positions = materialize(
        _find_frequent_line_positions(split_docs, min_docs, min_chars),
        "frequent_positions",
    )
    is_candidate = bloom_might_contain(
        F.col("owner"), frequent_positions.select("owner")
    )
    annotated = split_docs.filter(is_candidate).join(
        frequent_positions, _DOCUMENT_KEY, "left"
    )
    annotated = annotated.unionByName(
        split_docs.filter(~is_candidate), allowMissingColumns=True
    )

    dropped_positions = F.coalesce("positions", F.array().cast("array<int>"))
    retained_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), dropped_positions
    )
    return annotated.select(
        "doc_id",
        F.size("lines").cast("long").alias("n_lines"),
        F.size(dropped_positions).cast("long").alias("n_dropped"),
        F.array_join(
            F.transform(retained_positions, lambda position: F.get("lines", position)),
            "\n",
        ).alias("text"),
        "carried.*",
    )


def frequent_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents, and return each document's line counts and cleaned text hash."""
    cleaned = drop_frequent_lines(read_corpus(spark, data_dir))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def _find_frequent_line_positions(
    split_docs: DataFrame, min_docs: int, min_chars: int
) -> DataFrame:
    lines = split_docs.select(
        *_DOCUMENT_KEY, F.posexplode_outer("lines").alias("position", "line")
    )
    trimmed = F.btrim("line", F.lit(WHITE_SPACE))
    line_hash = F.unhex(F.md5(fold_ascii(trimmed))).alias("line_hash")
    hashed = materialize(
        lines.filter(F.length(trimmed) >= min_chars).select(
            *_DOCUMENT_KEY, "position", line_hash
        ),
        "lines",
    )

    doc_counts = hashed.groupBy("line_hash").agg(
        F.count_distinct(*_DOCUMENT_KEY).alias("n_docs")
    )
    frequent_hashes = materialize(
        doc_counts.filter(F.col("n_docs") >= min_docs).select("line_hash"),
        "frequent_lines",
    )
    candidates = hashed.filter(bloom_might_contain(F.col("line_hash"), frequent_hashes))
    matches = salted_join(candidates, frequent_hashes, ["line_hash"], "left_semi")
    return matches.groupBy(*_DOCUMENT_KEY).agg(
        F.collect_set("position").alias("positions")
    )
