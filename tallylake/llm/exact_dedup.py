"""Exact deduplication in stages: compare lengths, then prefix hashes, then full hashes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.llm.membership import bloom_might_contain
from tallylake.llm.tables import read_corpus
from tallylake.llm.texts import fold_ascii, text_or_empty
from tallylake.operators.skew import aggregate_by_key, salted_join
from tallylake.storage import materialize


def group_exact_duplicates(
    docs: DataFrame,
    fold_case: bool = False,
    keep_largest: bool = False,
    prefix_chars: int = 128,
    carry: Sequence[Column] = (),
) -> DataFrame:
    """Group identical texts, returning ``doc_id``, the canonical ``keep_id``, ``group_size`` and ``kept`` per row.

    The first pass computes each text's length and prefix hash. Only texts that match another on both get a full
    SHA-256 hash, and only their hashes are shuffled. The smallest id in each group is kept, or the largest with
    ``keep_largest``. ``fold_case`` ignores ASCII case. ``carry`` adds pass-through columns computed from ``docs``.

    Null and empty texts are equal. Duplicate rows each count towards ``group_size`` and get the same ``kept`` flag.
    A row with a null id forms its own group and is kept.
    """
    text = text_or_empty()
    normalise = fold_ascii if fold_case else lambda column: column
    length = F.octet_length(text)
    prefix_hash = F.xxhash64(length, normalise(F.substring(text, 1, prefix_chars)))

    prefixes = materialize(
        docs.select(length.alias("length"), prefix_hash.alias("head")), "heads"
    )
    same_length = prefixes.filter(
        bloom_might_contain(F.col("length"), _find_duplicate_keys(prefixes, "length"))
    )
    is_candidate = F.col("doc_id").isNotNull() & bloom_might_contain(
        prefix_hash, _find_duplicate_keys(same_length, "head"), prefixes.count() // 2
    )
    digest = F.when(is_candidate, F.unhex(F.sha2(normalise(text), 256)))
    hashed = materialize(
        docs.select("doc_id", digest.alias("_digest"), *carry), "digests"
    )

    candidates = hashed.filter(F.col("_digest").isNotNull())
    keep_id = F.max("doc_id") if keep_largest else F.min("doc_id")
    groups = aggregate_by_key(
        candidates,
        ["_digest"],
        keep_id.alias("keep_id"),
        F.count("*").alias("group_size"),
    )
    singletons = hashed.filter(F.col("_digest").isNull()).withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1)}
    )
    grouped = salted_join(candidates, groups, ["_digest"]).unionByName(singletons)
    is_canonical = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return grouped.select(
        "doc_id",
        "keep_id",
        "group_size",
        is_canonical.alias("kept"),
        *hashed.columns[2:],
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicate documents, ignoring ASCII case, and mark the largest id in each group as kept."""
    digest = F.sha2(fold_ascii(text_or_empty()), 256).alias("text_sha256")
    return group_exact_duplicates(
        read_corpus(spark, data_dir), fold_case=True, keep_largest=True, carry=[digest]
    )


def _find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).count().filter(F.col("count") > 1).select(key)
