"""I-Match fingerprints with randomised lexicons. Uses only built-in Spark functions.

I-Match (Chowdhury et al., 2002) hashes a text's sorted distinct terms, excluding those that are common or rare in the
corpus. A single changed term changes that hash, so additional hashes are computed over random subsets of the lexicon
(Kolcz et al., 2004). Here the subsets are grouped into tiers, each half the size of the previous one. For any text
length, some tier has about one of the text's terms per subset, and the number of matching hashes measures similarity.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.functions.evaluation import evaluate_once
from tallylake.llm.membership import build_lookup_array
from tallylake.llm.tables import read_corpus
from tallylake.llm.texts import text_or_empty
from tallylake.operators.skew import aggregate_by_key, salted_join
from tallylake.storage import materialize, unique_name

TIERS = 16
SUBSETS_PER_TIER = 16
MAX_TERMS_IN_MEMORY = 2_000_000
_TERM_BITS = 48
_SUBSET_HASH_BITS = 24


@dataclass(frozen=True)
class Lexicon:
    """Terms within the IDF range. ``terms`` has one hashed ``term`` per row, and ``size`` is its row count."""

    terms: DataFrame
    size: int


def build_lexicon(
    docs: DataFrame, min_idf: float = 1.0, max_idf: float = 4.0
) -> Lexicon:
    """Build a lexicon of the terms whose base-10 inverse document frequency is between ``min_idf`` and ``max_idf``.

    Terms are lowercased alphanumeric tokens. Each row counts as a document. Regardless of corpus size, the lexicon
    has at most ``10 ** max_idf`` times as many terms as the average document.
    """
    idf = F.log10(F.lit(docs.count()) / F.col("count"))
    doc_frequencies = (
        docs.select(F.explode(_terms(text_or_empty())).alias("term"))
        .groupBy("term")
        .count()
    )
    terms = materialize(
        doc_frequencies.filter(idf.between(min_idf, max_idf)).select("term"), "lexicon"
    )
    return Lexicon(terms, terms.count())


def with_fingerprint(
    rows: DataFrame, lexicon: Lexicon, text: str = "text", name: str = "fingerprint"
) -> DataFrame:
    """Set the column ``name`` to the fingerprint of the column ``text``.

    A fingerprint is a space-separated list of hex hashes: one over all the text's lexicon terms, then one per non-empty
    subset. A text with no lexicon terms falls back to hashing all of its terms, so that such texts do not all collide.
    Null texts and texts without terms share one fingerprint. No other column is read.

    Lexicons of up to ``MAX_TERMS_IN_MEMORY`` terms are held by every task to avoid a shuffle. Larger ones are joined.
    """
    terms_col = unique_name("terms")
    filtered_col = unique_name("kept")
    with_terms = rows.withColumn(terms_col, evaluate_once(_terms(text_or_empty(text))))
    filter_terms = (
        _filter_terms_by_lookup
        if lexicon.size <= MAX_TERMS_IN_MEMORY
        else _filter_terms_by_join
    )
    terms_to_hash = F.when(F.size(filtered_col) > 0, F.col(filtered_col)).otherwise(
        F.col(terms_col)
    )
    encoded = filter_terms(with_terms, lexicon, terms_col, filtered_col).withColumn(
        filtered_col, F.sort_array(F.transform(terms_to_hash, _encode_term))
    )
    with_offsets = encoded.withColumn(terms_col, _subset_starts(F.col(filtered_col)))
    return with_offsets.withColumn(
        name, _hash_subsets(F.col(filtered_col), F.col(terms_col))
    ).drop(terms_col, filtered_col)


def estimate_similarity(one: Column, other: Column) -> Column:
    """Estimate the Jaccard similarity of two texts' terms from their fingerprints. Identical fingerprints score 1.

    Across all tiers, long texts with Jaccard similarity J match on ``SUBSETS_PER_TIER * log2(1 / (1 - J))`` subsets on
    average. Short texts populate too few subsets for that estimate, so they use the fraction of matching hashes.
    """
    left_hashes = F.split(one, " ")
    right_hashes = F.split(other, " ")
    num_matches = F.size(F.array_intersect(left_hashes, right_hashes))
    match_ratio = num_matches / F.greatest(F.size(left_hashes), F.size(right_hashes))
    return F.greatest(match_ratio, 1 - F.pow(2.0, -num_matches / SUBSETS_PER_TIER))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document using a lexicon built from the same corpus."""
    docs = read_corpus(spark, data_dir)
    return with_fingerprint(docs, build_lexicon(docs)).select("doc_id", "fingerprint")


def _terms(text: Column) -> Column:
    tokens = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)
    return F.array_distinct(F.transform(tokens, lambda token: F.xxhash64(token)))


def _filter_terms_by_lookup(
    rows: DataFrame, lexicon: Lexicon, terms: str, kept: str
) -> DataFrame:
    num_buckets = lexicon.size // 2 + 1
    entries = lexicon.terms.select(
        F.pmod("term", F.lit(num_buckets)).alias("slot"), "term"
    )
    lookup_table = build_lookup_array(entries, num_buckets, F.collect_list("term"))

    def is_in_lexicon(term: Column) -> Column:
        return F.array_contains(
            F.get(kept, F.pmod(term, F.lit(num_buckets)).cast("int")), term
        )

    # Spark disallows subqueries inside lambdas, so pass it through a column and let the optimizer inline it.
    return rows.withColumn(kept, lookup_table).withColumn(
        kept, F.filter(terms, is_in_lexicon)
    )


def _filter_terms_by_join(
    rows: DataFrame, lexicon: Lexicon, terms: str, kept: str
) -> DataFrame:
    join_key = unique_name("term_list")
    keyed = rows.withColumn(join_key, F.md5(F.col(terms).cast("string")))
    matched = salted_join(
        keyed.select(join_key, F.explode(terms).alias("term")),
        lexicon.terms,
        ["term"],
        "left_semi",
    )
    return salted_join(
        keyed,
        aggregate_by_key(matched, [join_key], F.collect_set("term").alias(kept)),
        [join_key],
        "left",
    ).drop(join_key)


def _encode_term(term: Column) -> Column:
    """Pack a term's subset id above the high bits of its hash, so that terms sort by subset and then by hash.

    The hash's low bits select the subset within a tier; the trailing zero count of the remaining bits selects the tier.
    """
    tier_bits = F.shiftrightunsigned(term, SUBSETS_PER_TIER.bit_length() - 1).bitwiseOR(
        1 << (TIERS - 1)
    )
    tier = F.bit_count(tier_bits.bitwiseXOR(tier_bits - 1)) - 1
    subset_id = tier * SUBSETS_PER_TIER + term.bitwiseAND(SUBSETS_PER_TIER - 1)
    return F.shiftleft(subset_id, _TERM_BITS).bitwiseOR(
        F.shiftrightunsigned(term, 64 - _TERM_BITS)
    )


def _subset_starts(codes: Column) -> Column:
    """Return the start offset of each subset, followed by the end offset of the last one."""

    def is_subset_boundary(index: Column) -> Column:
        return F.coalesce(
            F.get(codes, index).bitwiseXOR(F.get(codes, index - 1)) >= 1 << _TERM_BITS,
            F.lit(True),
        )

    return F.filter(F.sequence(F.lit(0), F.size(codes)), is_subset_boundary)


def _hash_subsets(codes: Column, offsets: Column) -> Column:
    def hash_subset(start: Column, index: Column) -> Column:
        digest = F.xxhash64(
            F.slice(codes, start + 1, F.get(offsets, index + 1) - start)
        )
        subset_prefix = F.shiftleft(
            F.shiftright(F.get(codes, start), _TERM_BITS), _SUBSET_HASH_BITS
        )
        return F.hex(
            subset_prefix.bitwiseOR(
                F.shiftrightunsigned(digest, 64 - _SUBSET_HASH_BITS)
            )
        )

    return F.concat_ws(
        " ",
        F.hex(F.xxhash64(codes)),
        F.transform(F.slice(offsets, 1, F.size(offsets) - 1), hash_subset),
    )
