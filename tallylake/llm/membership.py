"""Filtering rows by key with a Bloom pre-filter, to avoid shuffling non-matching rows.

Texts are much larger than the keys they are filtered by. A bounded-size Bloom filter eliminates most rows during the
scan, and an exact join resolves the rest. Too many keys saturate the filter, which affects speed but not correctness.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.storage import materialize

KEYS_PER_WORD = 4
BITS_PER_KEY = 3
MAX_WORDS = 1 << 20


def build_lookup_array(entries: DataFrame, slots: int, agg_expr: Column) -> Column:
    """Aggregate ``entries`` by ``slot`` with ``agg_expr`` into an array (a scalar subquery) that any task can index."""
    all_slots = entries.sparkSession.range(slots, numPartitions=1).toDF("slot")
    per_slot = (
        entries.unionByName(all_slots, allowMissingColumns=True)
        .groupBy("slot")
        .agg(agg_expr.alias("content"))
    )
    return per_slot.select(
        F.sort_array(F.collect_list(F.struct("slot", "content")))["content"]
    ).scalar()


def bloom_might_contain(
    value: Column, keys: DataFrame, max_keys: int | None = None
) -> Column:
    """Test ``value`` against a Bloom filter (at most 8 MB) of the single-column ``keys``. May give false positives.

    ``max_keys`` is an upper bound on the number of keys. If omitted, the keys are counted.
    """
    num_words = min(
        (keys.count() if max_keys is None else max_keys) // KEYS_PER_WORD + 1, MAX_WORDS
    )

    def hash_to_word_and_mask(key: Column) -> tuple[Column, Column]:
        key_hash = F.xxhash64(key.cast(keys.schema[0].dataType))
        positions = (
            F.shiftrightunsigned(key_hash, 58 - 6 * index).bitwiseAND(63)
            for index in range(BITS_PER_KEY)
        )
        bits = (
            F.call_function("shiftleft", F.lit(1).cast("long"), position.cast("int"))
            for position in positions
        )
        return F.pmod(key_hash, F.lit(num_words)), reduce(
            lambda mask, bit: mask.bitwiseOR(bit), bits
        )

    bitmap = build_lookup_array(
        keys.select(*hash_to_word_and_mask(keys[0])).toDF("slot", "mask"),
        num_words,
        F.bit_or("mask"),
    )
    word_index, mask = hash_to_word_and_mask(value)
    return (
        F.bitwise_not(F.get(bitmap, word_index.cast("int")))
        .bitwiseAND(mask)
        .eqNullSafe(0)
    )


def select_texts_by_id(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text`` for documents in ``ids``, deduplicated by id. ``ids`` is read several times."""
    doc_ids = ids.select("doc_id")
    candidates = docs.select("doc_id", "text").filter(
        bloom_might_contain(F.col("doc_id"), doc_ids)
    )
    return candidates.join(doc_ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def filter_kept_documents(docs: DataFrame, flags: DataFrame) -> DataFrame:
    """Return one row per id flagged ``kept``, plus all null-id rows. ``flags`` needs one row per row of ``docs``."""
    per_id = flags.groupBy("doc_id").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("rows")
    )
    affected = materialize(
        per_id.filter(~F.col("kept") | (F.col("rows") > 1)), "affected"
    )
    is_candidate = F.col("doc_id").isNotNull() & bloom_might_contain(
        F.col("doc_id"), affected.select("doc_id")
    )
    dropped_ids = affected.filter(~F.col("kept")).select("doc_id")
    retained = (
        docs.filter(is_candidate)
        .join(dropped_ids, "doc_id", "left_anti")
        .dropDuplicates(["doc_id"])
    )
    return docs.filter(~is_candidate).unionByName(retained)
