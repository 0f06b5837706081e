"""Packs tokenized documents into fixed-length training sequences with little padding."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.llm.packing_plan import Layout, plan_layouts
from tallylake.llm.prefix_sums import with_exclusive_prefix_sum
from tallylake.llm.tables import read_corpus
from tallylake.llm.texts import text_or_empty, uniform_hash
from tallylake.llm.tokens import ID_BYTES, pack_ids, token_ids, tokenizer_file
from tallylake.operators.frames import create_literal_df
from tallylake.storage import materialize

CONTEXT_LENGTH = 2048
VOCABULARY_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
_PLACEMENT_COLUMNS = dict.fromkeys(
    ("length", "first_rank", "end_rank", "repeats", "first_sequence", "first_offset"),
    "bigint",
)


def tokenize_and_chunk(
    docs: DataFrame,
    vocabulary_file: str,
    window: int = CONTEXT_LENGTH,
    eos_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each row, append ``eos_id``, and split rows longer than ``window`` into full chunks and a remainder.

    Each chunk has a ``doc_id``, a ``start`` and ``length`` within the document's ``doc_tokens`` tokens, and its token
    ``ids`` as little-endian unsigned 32-bit integers. Null or empty text yields only the EOS token. All rows are
    processed, including duplicates and rows with a null id.
    """
    ids = F.concat(
        token_ids(text_or_empty(), vocabulary_file), F.lit(pack_ids([eos_id]))
    )
    encoded = docs.select("doc_id", ids.alias("ids"))
    encoded = encoded.withColumn(
        "doc_tokens", (F.octet_length("ids") / ID_BYTES).cast("long")
    )
    exploded = encoded.withColumn(
        "start", F.explode(F.sequence(F.lit(0), F.col("doc_tokens") - 1, F.lit(window)))
    )
    length = F.least(F.col("doc_tokens") - F.col("start"), F.lit(window))
    chunk = F.col("ids").substr(
        (F.col("start") * ID_BYTES + 1).cast("int"), F.lit(window * ID_BYTES)
    )
    return exploded.select(
        "doc_id", "start", length.alias("length"), chunk.alias("ids"), "doc_tokens"
    )


def assign_chunks_to_sequences(
    chunks: DataFrame, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` in that sequence. Both start at 0 and leave no gaps.

    Only the length histogram (at most ``window`` rows) is collected to the driver, and the packing plan's size is also
    bounded by the window. Chunks of each length are ranked in a deterministic pseudo-random order, and the plan maps
    each rank to a position. Extra columns are passed through in one shuffle.
    """
    spark = chunks.sparkSession
    chunks = chunks.drop("sequence_id", "offset")
    materialized = materialize(
        chunks.select("length", F.struct("*").alias("piece")), "pieces"
    )
    histogram = dict(
        materialized.groupBy(F.least("length", F.lit(window + 1))).count().collect()
    )
    if not all(0 < length <= window for length in histogram):
        raise ValueError(f"Every piece must have from 1 to {window} tokens")
    placements = create_literal_df(
        spark,
        _PLACEMENT_COLUMNS,
        list(_iter_placements(plan_layouts(histogram, window))),
    )

    chunk_key = ["piece.doc_id", "piece.start"]
    ranked = with_exclusive_prefix_sum(
        materialized, "length", uniform_hash(*chunk_key), chunk_key, F.lit(1)
    )
    assigned = ranked.join(F.broadcast(placements), "length").filter(
        "before >= first_rank AND before < end_rank"
    )
    return assigned.selectExpr(
        "piece.*",
        "first_sequence + (before - first_rank) % repeats AS sequence_id",
        "first_offset + (before - first_rank) DIV repeats * length AS offset",
    )


def assemble_sequences(
    assigned_chunks: DataFrame, window: int = CONTEXT_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Concatenate chunks by ``sequence_id``, returning ``n_tokens``, ``doc_ids``, ``offsets`` and the token ``ids``.

    Sequences are padded to ``window`` tokens unless their length is already a power of two.
    """
    chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    grouped = assigned_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), chunks.alias("pieces")
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        window
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return grouped.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        F.rpad(
            ids, (padded_length * ID_BYTES).cast("int"), F.lit(pack_ids([pad_id]))
        ).alias("ids"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences, and return each chunk's position and token id checksum."""
    chunks = tokenize_and_chunk(
        read_corpus(spark, data_dir), tokenizer_file(VOCABULARY_FILE, tokenizer_dir)
    )
    return assign_chunks_to_sequences(
        chunks.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def _iter_placements(layouts: Iterable[Layout]) -> Iterator[tuple[int, ...]]:
    """Yield the range of chunk ranks and the first chunk's position for each length in each layout."""
    next_rank: Counter[int] = Counter()
    first_sequence = 0
    for length_counts, repeats in layouts:
        offset = 0
        for length, count in length_counts.items():
            yield length, next_rank[length], next_rank[
                length
            ] + count * repeats, repeats, first_sequence, offset
            next_rank[length] += count * repeats
            offset += count * length
        first_sequence += repeats
