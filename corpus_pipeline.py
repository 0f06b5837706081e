"""Build packed training data from raw documents: toxicity filtering, deduplication, source mixing and packing.

Run it as ``spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallylake.llm.exact_dedup import group_exact_duplicates
from tallylake.llm.membership import filter_kept_documents
from tallylake.llm.mixing import mix_documents
from tallylake.llm.near_dedup import group_near_duplicates
from tallylake.llm.packing import (
    VOCABULARY_FILE,
    assemble_sequences,
    tokenize_and_chunk,
    assign_chunks_to_sequences,
)
from tallylake.llm.tables import read_corpus
from tallylake.llm.tokens import tokenizer_file
from tallylake.llm.toxicity import train_corpus_toxicity_model, drop_toxic
from tallylake.session import build_session
from tallylake.storage import RollingCheckpoint, cleanup_scratch


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on the labels in ``sf_dir``.

    Documents with null text are kept. If there are no labels, all documents are kept.
    """
    return drop_toxic(docs, train_corpus_toxicity_model(spark, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact duplicates, ignoring ASCII case and keeping one row with the largest id per group.

    Null text is treated as empty. Rows with a null id are kept.
    """
    return filter_kept_documents(
        docs, group_exact_duplicates(docs, fold_case=True, keep_largest=True)
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping one row with the smallest id per group.

    The threshold is 80% similarity on five-word shingles. Rows with no words or a null id are kept.
    """
    return filter_kept_documents(docs, group_near_duplicates(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the target source weights.

    Each document appears at most twice and keeps its id. A null source counts as a separate source.
    """
    return mix_documents(docs)


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk every row, including duplicates, and assign the chunks to sequences.

    Null text produces only the end-of-text token.
    """
    return assign_chunks_to_sequences(
        tokenize_and_chunk(docs, tokenizer_file(VOCABULARY_FILE))
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each result to shared storage.

    Every stage except the last preserves its input columns. Empty input produces empty output.
    """
    docs = read_corpus(spark, sf_dir)
    checkpoint = RollingCheckpoint(spark, "corpus")
    for _, stage in STAGES:
        docs = checkpoint.save(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline and write the packed sequences."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the sequences")
    arguments = parser.parse_args()
    spark = build_session()
    try:
        assemble_sequences(run(spark, arguments.data)).write.parquet(arguments.output)
    finally:
        cleanup_scratch(spark)


if __name__ == "__main__":
    main()
